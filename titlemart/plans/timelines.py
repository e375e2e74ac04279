"""Per-title event histories from the feeds. Feeds can be heavily skewed, so hot keys are split across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    make_dt_interval,
    struct,
    to_date,
    when,
)

from titlemart.operators.joins import find_hot_keys
from titlemart.operators.ordering import latest_per_key
from titlemart.operators.running import as_of_join, greatest, least, order_groups, total
from titlemart.plans.changes import CHANGE_ORDER, has_id, is_delete
from titlemart.plans.cleaning import cleaned
from titlemart.plans.readings import READING_ORDER

TRACKED_COLUMNS = ("title", "type", "rated", "genre", "country")


def title_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each title's tracked columns, with a validity interval per version.

    Changes that leave the tracked values unchanged, such as vote-only updates, do not create a new version.
    """
    state = when(
        ~is_delete(), struct(*(cleaned(name).alias(name) for name in TRACKED_COLUMNS))
    )
    states = changes.where(has_id()).select(
        "imdb_id", *CHANGE_ORDER, state.alias("state")
    )
    deduplicated = latest_per_key(
        states, ["imdb_id", "changed_at"], ["change_id"]
    ).drop("change_id")
    transitions = (
        order_groups(
            deduplicated,
            ["imdb_id"],
            ["changed_at"],
            find_hot_keys(states, ["imdb_id"]),
        )
        .before(previous=greatest(struct("changed_at", "state")))
        .where(~col("state").eqNullSafe(col("previous.state")))
        .before(n_earlier=total(isnotnull("state").cast("bigint")))
        .after(valid_to=least("changed_at"))
        .rows()
    )
    return transitions.where(isnotnull("state")).selectExpr(
        "imdb_id",
        "n_earlier + 1 AS version_no",
        "changed_at AS valid_from",
        "valid_to",
        "state.*",
    )


def readings_with_title_version(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """As-of join each reading to the change in effect at ``read_at``, adding that change's type and certificate."""
    versions = changes.where(has_id()).select(
        "imdb_id",
        *CHANGE_ORDER,
        when(is_delete(), "removed").otherwise("edited").alias("state"),
        *(when(~is_delete(), cleaned(name)).alias(name) for name in ("type", "rated")),
    )
    distinct_readings = readings.select("reading_id", "imdb_id", "read_at").distinct()
    hot_keys = find_hot_keys(
        readings.select("imdb_id").union(versions.select("imdb_id")), ["imdb_id"]
    )
    matched = as_of_join(
        distinct_readings,
        versions.distinct(),
        "imdb_id",
        READING_ORDER,
        CHANGE_ORDER,
        hot_keys,
    )
    return matched.drop("changed_at").fillna("unchanged", ["state"])


def lateness_by_day(readings: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Count distinct, duplicate, late and out-of-order readings per arrival date, and report the maximum delay."""
    distinct = readings.groupBy("reading_id", "imdb_id", "read_at", "arrived_at").agg(
        count("*").alias("n_rows")
    )
    # Break ties by event time so that simultaneous arrivals are never out of order relative to each other.
    arrivals = order_groups(
        distinct,
        ["imdb_id"],
        ["arrived_at", *READING_ORDER],
        find_hot_keys(readings, ["imdb_id"]),
    )
    delay = col("arrived_at") - col("read_at")
    return (
        arrivals.before(newest_seen=greatest("read_at"))
        .rows()
        .groupBy(to_date("arrived_at").alias("arrival_date"))
        .agg(
            count("*").alias("n_readings"),
            F.sum(col("n_rows") - 1).alias("n_copies"),
            count_if(delay > make_dt_interval(secs=lit(late_after_seconds))).alias(
                "n_late"
            ),
            F.max(delay)
            .cast("decimal(20, 6)")
            .cast("double")
            .alias("max_delay_seconds"),
            expr(
                "count_if(imdb_id IS NOT NULL AND newest_seen > read_at) AS n_overtaken"
            ),
        )
    )
