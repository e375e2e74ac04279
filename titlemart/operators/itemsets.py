"""Frequent itemset mining over weighted baskets, with no limit on itemset size.

MLlib's FP-growth doesn't support weights, so it would cache and scan every row. Here identical baskets are
pre-aggregated into one row with counts, which shrinks catalog data by orders of magnitude before candidate generation.
"""

from collections.abc import Sequence
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    collect_list,
    explode,
    size,
    sort_array,
    zeroifnull,
)

from titlemart.operators.joins import lookup_join
from titlemart.operators.tabular import union_all
from titlemart.sources.scratch import materialize

# Add several items between pruning passes, as counting some infrequent candidates is cheaper than extra Spark jobs.
_MAX_ITEMS_PER_PASS = 6
_MAX_EXTENSIONS = 4096


def find_frequent_itemsets(
    baskets_df: DataFrame, count_cols: Sequence[str], min_count: int
) -> DataFrame:
    """Return the sorted ``items`` and summed ``count_cols`` of every itemset where any count reaches ``min_count``.

    Each basket has an array of distinct ``items``. Itemsets are extended in item order, from frequent prefixes only.
    """
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    is_frequent = array_max(array(*count_cols)) >= min_count

    def count_and_prune(candidates_df: DataFrame) -> DataFrame:
        return candidates_df.groupBy("items").agg(*sum_exprs).where(is_frequent)

    basket_counts_df = baskets_df.groupBy(sort_array("items").alias("basket")).agg(
        *sum_exprs
    )
    items_df = basket_counts_df.withColumn("items", explode("basket"))
    frequent_items_df = lookup_join(
        items_df, count_and_prune(items_df).select("items"), ["items"], "left_semi"
    )
    prefixes_df = frequent_items_df.groupBy("basket", *count_cols).agg(
        sort_array(collect_list("items")).alias("rest")
    )
    prefixes_df = prefixes_df.selectExpr(
        "slice(rest, 1, 0) AS items", "rest", *count_cols
    )
    frequent_itemsets = []
    while True:
        prefixes_df = materialize(prefixes_df)
        max_remaining = prefixes_df.agg(zeroifnull(F.max(size("rest")))).first()[0]
        n_items = _choose_items_per_pass(max_remaining)
        candidates_df = _extend_itemsets(prefixes_df, count_cols, n_items)
        frequent_itemsets.append(materialize(count_and_prune(candidates_df)))
        if n_items >= max_remaining:
            return union_all(frequent_itemsets)
        prefixes_df = lookup_join(
            candidates_df.where("size(rest) > 0"),
            frequent_itemsets[-1].select("items"),
            ["items"],
            "left_semi",
        )


def _choose_items_per_pass(n_available: int) -> int:
    """Return how many items to add in one pass: as many as the item and extension limits allow, but at least one."""
    sizes = range(1, min(n_available, _MAX_ITEMS_PER_PASS) + 1)
    feasible_sizes = (
        n
        for n in sizes
        if sum(comb(n_available, k) for k in range(n + 1)) <= _MAX_EXTENSIONS
    )
    return max(feasible_sizes, default=1)


def _extend_itemsets(
    itemsets_df: DataFrame, count_cols: Sequence[str], n_items: int
) -> DataFrame:
    """Generate all extensions of each itemset by up to ``n_items`` of its basket's remaining items (``rest``)."""
    for step in range(n_items):
        # After the first step, include the index just past the end. It adds no item and empties ``rest``,
        # which preserves the shorter itemsets.
        index_expr = f"explode(sequence(1, size(rest) + {min(step, 1)})) AS place"
        itemsets_df = itemsets_df.selectExpr("*", index_expr).selectExpr(
            "concat(items, slice(rest, place, 1)) AS items",
            "slice(rest, place + 1, size(rest)) AS rest",
            *count_cols,
        )
    return itemsets_df
