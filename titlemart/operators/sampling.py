"""Reproducible random sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, lit, xxhash64

from titlemart.operators.joins import lookup_join
from titlemart.operators.ordering import first_k_per_group


def sample_per_group(
    df: DataFrame, group_col: str, id_col: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of ``sample_size`` rows per group, with a sampling ``weight`` column.

    Smaller groups are included in full. Rows are selected by the smallest hashes of their unique IDs, so the result
    is independent of row order and partitioning. Only rows below a hash threshold are sorted; the threshold's
    margin keeps the probability of an undersized sample below 1e-40.
    """
    with_counts = lookup_join(
        df, df.groupBy(group_col).agg(count("*").alias("_n")), [group_col], "inner"
    )
    hashed = with_counts.withColumn("_draw", xxhash64(lit(seed), id_col))
    candidates = hashed.where(
        col("_draw") / 2.0**64 + 0.5 <= (2 * sample_size + 200) / col("_n")
    )
    sampled = first_k_per_group(
        candidates, [group_col], ["_draw", id_col], sample_size, "_place"
    )
    return sampled.select(
        *df.columns, greatest(col("_n") / sample_size, lit(1.0)).alias("weight")
    )
