"""Algorithms on undirected graphs represented as edge tables with ``src`` and ``dst`` columns.

Every step is an aggregation or a ``lookup_join``, so high-degree nodes don't cause task skew. Intermediate state is
materialized to shared storage, which truncates query plans and makes recovery from executor loss cheap.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from titlemart.operators.joins import find_hot_keys, lookup_join, salted_join
from titlemart.operators.sizing import fits_broadcast
from titlemart.operators.tabular import with_column_once
from titlemart.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 5
_MEMBERS_PER_CHUNK = 64


def build_cooccurrence_edges(
    df: DataFrame, members: Column, **measures: Column
) -> DataFrame:
    """Build edges in both directions between members that co-occur in an array, summing measures over shared rows.

    Each distinct array is expanded into pairs only once, and long arrays are chunked across several tasks.
    """
    members_df = with_column_once(df, "_members", sort_array(members))
    chunk_starts = when(
        size("_members") > 1,
        sequence(lit(1), size("_members"), lit(_MEMBERS_PER_CHUNK)),
    )
    grouped_chunks = members_df.withColumn("_start", explode(chunk_starts)).groupBy(
        "_members", "_start"
    )
    chunk_totals_df = grouped_chunks.agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    src_df = chunk_totals_df.withColumn(
        "src", explode(F.slice("_members", col("_start"), _MEMBERS_PER_CHUNK))
    )
    edges_df = src_df.withColumn("dst", explode("_members")).where("src <> dst")
    return edges_df.groupBy("src", "dst").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, component) for every node with an edge to another. Each component is labelled by one of its nodes.

    Each iteration draws a new random node order, relabels every node with the minimum of itself and its neighbours,
    and contracts nodes with the same label. The graph shrinks by a constant factor in expectation, so even a
    long path takes O(log n) iterations (Bögeholz, Brand and Todor, 2020: randomised contraction).
    """
    merges = []
    contracted_df = edges_df.where("src <> dst")
    for iteration in count():
        contracted_df = materialize(
            contracted_df.select(least("src", "dst"), greatest("src", "dst"))
            .toDF("src", "dst")
            .distinct()
        )
        if merges and contracted_df.isEmpty():
            return _resolve_merges(merges).withColumnRenamed("parent", "component")
        sort_keys = (
            struct(xxhash64(lit(iteration), endpoint), col(endpoint).alias("name"))
            for endpoint in ("src", "dst")
        )
        endpoints_df = contracted_df.select(
            explode(array("src", "dst")).alias("node"), least(*sort_keys).alias("first")
        )
        merges.append(
            materialize(
                endpoints_df.groupBy("node").agg(F.min("first")["name"].alias("parent"))
            )
        )
        contracted_df = _relabel_nodes(contracted_df, merges[-1], "src", "dst").where(
            "src <> dst"
        )


def pagerank(
    edges_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank as (node, degree, score), with a mean score of 1.

    Edges must have a ``weight`` and be listed in both directions.
    """
    nodes_df = edges_df.groupBy(col("src").alias("node")).agg(
        F.count("*").alias("degree"), F.sum("weight").alias("volume")
    )
    # Numeric ids are cheaper than names to shuffle and sort on every iteration. Materialize them to keep them stable.
    nodes_df = materialize(nodes_df.withColumn("id", monotonically_increasing_id()))
    transitions_df = lookup_join(
        edges_df, nodes_df.selectExpr("node AS src", "id", "volume"), ["src"]
    )
    transitions_df = lookup_join(
        transitions_df, nodes_df.selectExpr("node AS dst", "id AS receiver"), ["dst"]
    )
    transitions_df = materialize(
        transitions_df.selectExpr("id", "receiver", "weight / volume AS share")
    )
    hot_key_hashes = (
        [] if fits_broadcast(transitions_df) else find_hot_keys(transitions_df, ["id"])
    )

    next_score = (1 - damping) + damping * F.sum(col("score") * col("share"))
    scores_df = nodes_df.select("id", lit(1.0).alias("score"))
    for iteration in range(1, iterations + 1):
        contributions_df = salted_join(
            transitions_df, scores_df, ["id"], "inner", hot_key_hashes
        )
        scores_df = (
            contributions_df.groupBy("receiver").agg(next_score).toDF("id", "score")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores_df = materialize(scores_df)
    return nodes_df.join(scores_df, "id").select("node", "degree", "score")


def detect_communities(edges_df: DataFrame, min_weight_ratio: float = 0.1) -> DataFrame:
    """Return (node, community) for each node. Edges must have a ``weight`` and be listed in both directions.

    Communities start as single nodes and merge level by level. A community merges into a higher-volume neighbour if
    that increases modularity and their edge weight is at least ``min_weight_ratio`` of its internal weight. In a large
    graph, modularity alone would merge any two groups that share an edge (the resolution limit). A merge target
    defers its own merge to the next level, so all communities stay connected. Each is labelled by its root node.
    The loop ends when no merges are proposed; the lowest-volume community with a proposed merge is never itself a
    target, so every level makes progress.
    """
    nodes_df = edges_df.groupBy("src").agg(F.sum("weight").alias("volume"))
    (total_weight,) = nodes_df.agg(zeroifnull(F.sum("volume"))).first()
    merges = [nodes_df.selectExpr("src AS node", "src AS parent")]
    while not (
        proposed_merges_df := materialize(
            _find_best_merges(edges_df, float(total_weight), min_weight_ratio)
        )
    ).isEmpty():
        merges.append(
            proposed_merges_df.join(
                proposed_merges_df.selectExpr("parent AS node").distinct(),
                "node",
                "left_anti",
            )
        )
        relabelled_df = _relabel_nodes(edges_df, merges[-1], "src", "dst")
        edges_df = materialize(
            relabelled_df.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )
    return _resolve_merges(merges).withColumnRenamed("parent", "community")


def _find_best_merges(
    edges_df: DataFrame, total_weight: float, min_weight_ratio: float
) -> DataFrame:
    """Return each community's best eligible merge, if any, as (node, parent). Self-loops hold internal weights."""
    internal_weight = expr("sum(IF(src = dst, weight, 0)) AS inner")
    volumes_df = edges_df.groupBy("src").agg(
        F.sum("weight").cast("double").alias("own"), internal_weight
    )
    if not fits_broadcast(volumes_df):
        volumes_df = materialize(volumes_df)
    edge_volumes_df = lookup_join(
        lookup_join(edges_df, volumes_df, ["src"]),
        volumes_df.selectExpr("src AS dst", "own AS other"),
        ["dst"],
    )
    dst_is_larger = expr(
        "other > own OR (other = own AND xxhash64(dst) > xxhash64(src))"
    )
    increases_modularity = col("weight") * total_weight > col("own") * col("other")
    candidates_df = edge_volumes_df.where(
        dst_is_larger
        & increases_modularity
        & (col("weight") >= col("inner") * min_weight_ratio)
    )
    best_target = max_by("dst", struct(col("weight") / col("other"), xxhash64("dst")))
    return candidates_df.groupBy(col("src").alias("node")).agg(
        best_target.alias("parent")
    )


def _relabel_nodes(df: DataFrame, parents_df: DataFrame, *columns: str) -> DataFrame:
    """Relabel the nodes in ``columns`` using a (node, parent) mapping. Unmapped nodes are left unchanged."""
    for column in columns:
        joined_df = lookup_join(df, parents_df.toDF(column, "_parent"), [column])
        df = joined_df.withColumn(column, coalesce("_parent", column)).drop("_parent")
    return df


def _resolve_merges(merges: Sequence[DataFrame]) -> DataFrame:
    """Compose (node, parent) mappings in order, returning the final parent of each node in the first mapping."""
    parents_df, *later_merges = merges
    for merge_df in later_merges:
        parents_df = _relabel_nodes(parents_df, merge_df, "parent")
        if not fits_broadcast(merge_df):
            parents_df = materialize(parents_df)
    return parents_df
