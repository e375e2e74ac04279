"""The warehouse job: resumable full loads and incremental appends to the stored star schema."""

from functools import partial

from pyspark.sql import DataFrame

from titlemart.operators.dimensions import Dimension
from titlemart.operators.sizing import repartition_if_small
from titlemart.plans.star import (
    BRIDGE_TABLE,
    DIMENSIONS,
    FACT_TABLE,
    STAGING_TABLE,
    Warehouse,
    bridge_rows,
    fact_rows,
    open_warehouse,
)
from titlemart.schema import STAGING, STAGING_COLUMNS
from titlemart.session import run_concurrently
from titlemart.sources.scratch import scratch_scope
from titlemart.sources.store import Store

_KEYED_TABLE_BUILDERS = {FACT_TABLE: fact_rows, BRIDGE_TABLE: bridge_rows}


def _staging_rows(titles: DataFrame) -> DataFrame:
    return repartition_if_small(titles.select(*STAGING_COLUMNS).to(STAGING))


class WarehouseBuild:
    """A resumable full load of the warehouse. Each step runs its upstream steps first.

    Tables completed by an earlier attempt with the same ``load_id`` are reused, so the id must change
    whenever the input does. Readers see the previous snapshot, if there is one, until ``finish`` returns.
    """

    def __init__(
        self, titles: DataFrame, root: str, load_id: str | None = None
    ) -> None:
        self._titles = titles
        self._spark = titles.sparkSession
        self._load_id = load_id
        self._draft = Store(self._spark, root).draft()
        self._draft.start_over()

    def store_staging(self) -> DataFrame:
        """Materialize the input so that it is parsed once and downstream tables read only the columns they need."""
        return self._draft.replace_once(
            STAGING_TABLE, self._load_id, partial(_staging_rows, self._titles)
        )

    def store_dimensions(self) -> dict[Dimension, DataFrame]:
        """Write the four dimension tables."""
        staging = self.store_staging()
        steps = (
            partial(
                self._draft.replace_once,
                dimension.table,
                self._load_id,
                partial(dimension.build, staging),
            )
            for dimension in DIMENSIONS
        )
        with scratch_scope(self._spark):
            return dict(zip(DIMENSIONS, run_concurrently(self._spark, steps)))

    def finish(self) -> Warehouse:
        """Write the fact and bridge tables, then publish all seven tables atomically."""
        dimensions = self.store_dimensions()
        staging = self._draft.read(STAGING_TABLE)
        steps = (
            partial(
                self._draft.replace_once,
                name,
                self._load_id,
                partial(build_table, staging, dimensions),
            )
            for name, build_table in _KEYED_TABLE_BUILDERS.items()
        )
        with scratch_scope(self._spark):
            run_concurrently(self._spark, steps)
        if self._load_id is not None:
            self._draft.mark_applied(self._load_id)
        return Warehouse(self._draft.publish())


def build_warehouse(
    titles: DataFrame, root: str, load_id: str | None = None
) -> Warehouse:
    """Build the warehouse from cleaned titles, replacing any existing one. Pass a ``load_id`` to allow resuming."""
    return WarehouseBuild(titles, root, load_id).finish()


def append_to_warehouse(titles: DataFrame, root: str, load_id: str) -> Warehouse:
    """Append cleaned titles to a warehouse, preserving existing rows and keys. Idempotent per ``load_id``."""
    spark = titles.sparkSession
    warehouse = open_warehouse(spark, root)
    if warehouse.tables.has_applied(load_id):
        return warehouse
    draft = warehouse.tables.draft()
    batch = draft.append(STAGING_TABLE, _staging_rows(titles))

    def append_members(dimension: Dimension) -> DataFrame:
        draft.append(
            dimension.table,
            dimension.additions(batch, warehouse.table(dimension.table)),
        )
        return draft.read(dimension.table)

    def append_keyed_table(name: str, dimensions: dict[Dimension, DataFrame]) -> None:
        draft.append(name, _KEYED_TABLE_BUILDERS[name](batch, dimensions))

    with scratch_scope(spark):
        updated = dict(
            zip(
                DIMENSIONS,
                run_concurrently(
                    spark, (partial(append_members, dim) for dim in DIMENSIONS)
                ),
            )
        )
        run_concurrently(
            spark,
            (
                partial(append_keyed_table, name, updated)
                for name in _KEYED_TABLE_BUILDERS
            ),
        )
    draft.mark_applied(load_id)
    return Warehouse(draft.publish())
