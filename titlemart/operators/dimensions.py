"""Building blocks of a star schema: dimensions with surrogate keys, fact tables and bridge tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from titlemart.functions import ColumnOrName
from titlemart.operators.joins import lookup_join
from titlemart.operators.ordering import with_position
from titlemart.operators.tabular import require


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension table derived from a single source column.

    ``extract`` maps a non-null source value to a member, or to an array of members if ``many`` is set.
    ``attributes`` derives the dimension's attribute columns from the member column.
    """

    table: str
    key: str
    member: str
    source: str
    extract: Callable[[str], Column] = col
    many: bool = False
    attributes: Callable[[str], dict[str, Column]] | None = None

    def with_member(self, source_df: DataFrame) -> DataFrame:
        """Add the member column, exploding multi-valued rows into one row per member."""
        member_expr = self.extract(self.source)
        return source_df.withColumn(
            self.member, explode(member_expr) if self.many else member_expr
        )

    def with_attributes(self, df: DataFrame) -> DataFrame:
        """Add the dimension's attribute columns to a DataFrame that has the member column."""
        return df.withColumns(self.attributes(self.member)) if self.attributes else df

    def members(self, source_df: DataFrame) -> DataFrame:
        """Return the distinct non-null members. Multi-valued sources are deduplicated so each list is split once."""
        values_df = source_df.select(self.source).distinct() if self.many else source_df
        return (
            self.with_member(require(values_df, self.source))
            .select(self.member)
            .distinct()
        )

    def build(self, source_df: DataFrame) -> DataFrame:
        """Build the dimension table. Surrogate keys are assigned from 1 in member order, so they are deterministic."""
        return self._number(self.members(source_df), first_key=1)

    def additions(self, source_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return dimension rows for members missing from ``existing_df``, continuing its surrogate key sequence."""
        max_key = existing_df.agg(F.max(self.key)).first()[0] or 0
        return self._number(
            self.members(source_df).join(existing_df, self.member, "left_anti"),
            first_key=max_key + 1,
        )

    def with_key(self, source_df: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Add the member and its surrogate key to source rows. Members missing from ``dim_df`` get a null key."""
        return lookup_join(
            self.with_member(source_df),
            dim_df.select(self.member, self.key),
            [self.member],
            "left",
        )

    def _number(self, members_df: DataFrame, first_key: int) -> DataFrame:
        return self.with_attributes(
            with_position(members_df, [self.member], self.key, first_key)
        )


def build_fact(
    df: DataFrame,
    dim_tables: Mapping[Dimension, DataFrame],
    columns: Sequence[ColumnOrName],
) -> DataFrame:
    """Build a fact table with one row per source row. ``columns`` may reference source columns and dimension keys."""
    for dimension, dim_df in dim_tables.items():
        df = dimension.with_key(df, dim_df)
    return df.select(*columns)


def build_bridge(
    source_df: DataFrame, id_col: str, dimension: Dimension, dim_df: DataFrame
) -> DataFrame:
    """Build a bridge table with one (id, key) row per member of each source row. Duplicates and null ids are kept."""
    return dimension.with_key(
        source_df.select(id_col, dimension.source), dim_df
    ).select(id_col, dimension.key)


def with_dimensions(
    fact_df: DataFrame, dim_tables: Mapping[Dimension, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join dimension tables to a fact or bridge table on their surrogate keys. An inner join drops null keys."""
    for dimension, dim_df in dim_tables.items():
        fact_df = lookup_join(fact_df, dim_df, [dimension.key], how)
    return fact_df


def aggregate_over_bridge(
    fact_df: DataFrame,
    bridge_df: DataFrame,
    id_col: str,
    member_col: str,
    by: Sequence[str] = (),
    **measures: Column
) -> DataFrame:
    """Compute the row count (``n_matches``) and measure sums of the fact-bridge join, grouped by member and ``by``.

    An id with f fact rows and b bridge rows yields f * b matches. Both sides are pre-aggregated and their totals
    multiplied, which avoids join fan-out, so a duplicated id costs no more than a unique one.
    """
    sum_exprs = (F.sum(measure).alias(name) for name, measure in measures.items())
    fact_totals_df = (
        require(fact_df, id_col)
        .groupBy(id_col, *by)
        .agg(count("*").alias("n_matches"), *sum_exprs)
    )
    bridge_counts_df = (
        require(bridge_df, id_col)
        .groupBy(id_col, member_col)
        .agg(count("*").alias("_n_links"))
    )
    weighted_sums = (
        F.sum(col(name) * col("_n_links")).alias(name)
        for name in ("n_matches", *measures)
    )
    return (
        fact_totals_df.join(bridge_counts_df, id_col)
        .groupBy(member_col, *by)
        .agg(*weighted_sums)
    )
