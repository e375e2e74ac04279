"""Exact Jaccard similarity self-join on word shingles, and grouping of the linked documents.

1. ``shingles`` sorts each document's shingles by frequency, and ``prefix_filter`` selects its prefix. A document is
   pruned if every shingle in its prefix is unique to it, since it cannot match any other.
2. Exact duplicates collapse into one set, as do documents that differ only in unique shingles, such as a serial number.
3. All sets with a given shingle in their basic prefix form a block, keyed by the smallest set id. Linked sets share
   such a shingle and therefore a block, and each set is shuffled once per block instead of once per shingle.
4. Large blocks are split into slices, and each tile (a pair of slices) is joined in one task. A tile returns one row
   per set rather than per pair, so the links within a large near-duplicate cluster are never materialized.
5. The per-tile components are merged into global connected components.

Counting every link requires all tiles of a block. Finding the groups does not: see ``_find_spanning_links``.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    zeroifnull,
)

from titlemart.llm.frames import stored, text_key
from titlemart.llm.prefix_filter import (
    LINK_COLUMNS,
    PREFIX_COLUMNS,
    choose_prefixes,
    link_tile,
)
from titlemart.llm.shingles import map_shared_shingles
from titlemart.operators.graph import connected_components
from titlemart.operators.joins import lookup_join, sparse_lookup_join
from titlemart.session import get_shuffle_partitions

_SHINGLES_PER_SLICE = 2**19
_NEIGHBOURING_SLICES = 4


def jaccard_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    count_links: bool = True,
    sets_per_slice: int = 768,
) -> DataFrame:
    """Return (doc_id, text_key, n_shingles, component_id, is_linked, is_first) per row, and optionally ``n_links``.

    Two rows are linked if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``,
    compared using integer arithmetic. ``component_id`` is the smallest id in the row's connected component, including
    its own. ``is_first`` flags the row with that id or, if there are several, those with the smallest text key.

    Text is split on ASCII whitespace and ASCII letters are lowercased. Text shorter than ``width`` words forms one
    shingle, and text is never truncated. Null or blank text is never linked. Each row is a separate document, so
    duplicate rows are linked to each other. Null ids sort last. Empty input gives empty output. Other columns are
    ignored.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    prefixes = stored(
        map_shared_shingles(
            docs, width, partial(choose_prefixes, threshold=ratio), PREFIX_COLUMNS
        )
    )
    prefixes = prefixes.withColumn(
        "own", struct(isnull("doc_id").alias("has_no_id"), "doc_id", "text_key")
    )
    sets = _deduplicate_sets(prefixes.where("basic_prefix > 0"))
    links = (_find_all_links if count_links else _find_spanning_links)(
        sets, _assign_blocks(sets, sets_per_slice), ratio
    )

    documents = prefixes.select(
        "doc_id", "text_key", "n_shingles", "fingerprint", "own"
    )
    return lookup_join(
        documents, _summarize_linked_sets(sets, links, ratio), ["fingerprint"]
    ).selectExpr(
        "doc_id",
        "text_key",
        "n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "first IS NOT NULL AS is_linked",
        "coalesce(first, own) = own AS is_first",
        *(["coalesce(n_links, 0) AS n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the first row of each ``jaccard_groups`` group, preserving all columns regardless of their names.

    Among rows with the same id and text, an arbitrary one is kept. Rows without words have no group and are all kept.
    """
    linked = jaccard_groups(docs, threshold, width, count_links=False).where(
        "is_linked"
    )
    join_key = struct(col("doc_id").cast("bigint").alias("doc_id"), "text_key").alias(
        "key"
    )
    key_counts = linked.groupBy(join_key, "is_first").count()
    duplicate_keys = stored(key_counts.where("NOT is_first OR count > 1").drop("count"))

    keyed = docs.select(
        struct("*").alias("row"), "doc_id", text_key("text").alias("text_key")
    ).select("row", join_key)
    unique_rows = sparse_lookup_join(
        keyed, duplicate_keys.select("key"), ["key"], "left_anti"
    )
    tied_first_rows = sparse_lookup_join(
        keyed,
        stored(duplicate_keys.where("is_first").select("key")),
        ["key"],
        "left_semi",
    )
    return unique_rows.unionByName(tied_first_rows.dropDuplicates(["key"])).select(
        "row.*"
    )


def _deduplicate_sets(prefixes: DataFrame) -> DataFrame:
    sets = prefixes.groupBy(
        "fingerprint", "n_shingles", "basic_prefix", "n_matches"
    ).agg(
        count("*").alias("n_copies"),
        F.min("own").alias("first"),
        any_value("shared").alias("shared"),
    )
    return stored(
        sets.withColumns(
            {"set_id": monotonically_increasing_id(), "n_shared": size("shared")}
        )
    )


def _assign_blocks(sets: DataFrame, sets_per_slice: int) -> DataFrame:
    """Return (block, set_id, earlier_blocks, n_slices, slice) for each block that may yield a new candidate pair."""
    postings = sets.selectExpr(
        "set_id", "n_shingles", "explode(slice(shared, 1, basic_prefix)) AS shingle"
    )
    index = postings.groupBy("shingle").agg(
        F.min("set_id").alias("block"), count("*").alias("n_sets")
    )
    assignments = lookup_join(
        postings, stored(index.where("n_sets > 1").drop("n_sets")), ["shingle"], "inner"
    )
    blocks_by_set = stored(
        assignments.groupBy("set_id", "n_shingles").agg(
            collect_set("block").alias("blocks")
        )
    )
    members = blocks_by_set.withColumn("block", explode("blocks"))

    slice_fraction = least(col("n_shingles") / _SHINGLES_PER_SLICE, lit(1))
    slices_needed = greatest(count("*") / sets_per_slice, F.sum(slice_fraction))
    first_block = array_min("blocks")
    is_redundant = (F.min(first_block) == F.max(first_block)) & (
        F.min(first_block) < col("block")
    )
    blocks = members.groupBy("block").agg(
        ceil(slices_needed).alias("n_slices"), is_redundant.alias("have_all_met")
    )
    required_blocks = stored(blocks.where("NOT have_all_met").drop("have_all_met"))
    members = members.selectExpr(
        "block", "set_id", "filter(blocks, other -> other < block) AS earlier_blocks"
    )
    return lookup_join(members, required_blocks, ["block"], "inner").withColumn(
        "slice", expr("pmod(xxhash64(set_id), n_slices)")
    )


def _find_all_links(
    sets: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    return _join_tiles(sets, members, "0", "n_slices - 1", threshold)


def _find_spanning_links(
    sets: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find a subset of links with the same connected components, in linear time on a large near-duplicate cluster.

    Each slice is first joined with a few neighbours, which connects the cluster. Further links within a block's
    largest component are redundant, so only the sets outside it are then compared with the whole block.
    """
    radius = _NEIGHBOURING_SLICES
    slice_bounds = (
        f"greatest(slice - {radius}, 0)",
        f"least(slice + {radius}, n_slices - 1)",
    )
    local_links = _join_tiles(sets, members, *slice_bounds, threshold)
    large_block_members = members.where(col("n_slices") > radius + 1)
    if large_block_members.isEmpty():
        return local_links

    component_members = stored(_with_components(large_block_members, local_links))
    component_sizes = component_members.groupBy(
        "block", "n_slices", "component"
    ).count()
    blocks = component_sizes.groupBy("block").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        expr(
            "ceil(max(n_slices) * (sum(count) - max(count)) / sum(count)) AS n_stray_slices"
        ),
    )
    # Move sets outside the largest component into separate slices with negative indices.
    resliced = lookup_join(
        component_members,
        stored(blocks.where("n_stray_slices > 0")),
        ["block"],
        "inner",
    ).withColumn(
        "slice",
        expr(
            "IF(component = largest, slice, -1 - pmod(xxhash64(set_id), n_stray_slices))"
        ),
    )
    return local_links.union(
        _join_tiles(
            sets,
            resliced,
            "-n_stray_slices",
            "IF(slice < 0, n_slices - 1, -1)",
            threshold,
        )
    )


def _join_tiles(
    sets: DataFrame,
    members: DataFrame,
    first_slice: str,
    last_slice: str,
    threshold: Fraction,
) -> DataFrame:
    """Join each member's slice with slices ``first_slice`` through ``last_slice``, both given as SQL expressions."""
    member_sets = members.join(sets.drop("fingerprint", "first"), "set_id")
    tiles = member_sets.selectExpr(
        "*", f"explode(sequence({first_slice}, {last_slice})) AS partner"
    ).selectExpr(
        "*",
        "least(slice, partner) AS low_slice",
        "greatest(slice, partner) AS high_slice",
    )
    tile_keys = ["block", "low_slice", "high_slice"]
    # Tiles are small but CPU-intensive, so set the partition count explicitly to prevent AQE from coalescing them.
    by_tile = tiles.repartition(
        get_shuffle_partitions(sets.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return stored(
        by_tile.applyInArrow(
            lambda tile: link_tile(tile.sort_by("set_id"), threshold), LINK_COLUMNS
        )
    )


def _with_components(df: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(
        links.selectExpr("set_id AS src", "root AS dst")
    ).toDF("set_id", "component")
    return df.join(components, "set_id", "left").withColumn(
        "component", coalesce("component", "set_id")
    )


def _summarize_linked_sets(
    sets: DataFrame, links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (fingerprint, n_links, first) per set with linked documents; ``first`` is its component's representative."""
    intersection_size = col("n_shared").cast("bigint")
    union_size = expr("2 * n_shingles - n_shared")
    n_internal_links = when(
        intersection_size * threshold.denominator >= union_size * threshold.numerator,
        col("n_copies") - 1,
    ).otherwise(0)
    degrees = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    link_counts = sets.join(degrees, "set_id", "left").withColumn(
        "n_links", zeroifnull("n_links") + n_internal_links
    )
    linked_sets = _with_components(link_counts.where("n_links > 0"), links)
    linked_sets = stored(
        linked_sets.select("fingerprint", "first", "n_links", "component")
    )
    representatives = stored(
        linked_sets.groupBy("component").agg(F.min("first").alias("first"))
    )
    return stored(
        lookup_join(linked_sets.drop("first"), representatives, ["component"]).drop(
            "component"
        )
    )
