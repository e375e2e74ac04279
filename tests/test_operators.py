"""Tests for generic operators on skewed, multi-partition data."""

import random
from collections import Counter
from itertools import accumulate, combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, spark_partition_id

from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from titlemart.operators import (
    graph,
    joins,
    key_filter,
    ordering,
    quantiles,
    running,
    tabular,
)
from titlemart.operators.clustering import ClusterConvergenceError, with_clusters
from titlemart.operators.itemsets import find_frequent_itemsets
from titlemart.operators.key_filter import KeyBloomFilter
from titlemart.operators.keyed_table import DELETED, KeyedTable
from titlemart.operators.neighbours import nearest_neighbours
from titlemart.operators.sampling import sample_per_group
from titlemart.operators.sizing import repartition_if_small
from titlemart.operators.tabular import create_local_table
from titlemart.session import settings
from titlemart.sources.store import Store

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return 120,000 rows: half with key 0, a quarter with a null key, and the rest with unique keys."""
    return spark.range(120_000, numPartitions=16).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, how):
    lookup = spark.range(0, 120_000, 3).selectExpr("id AS key", "-id AS found")
    actual = joins.lookup_join(skewed, lookup, ["key"], how)
    assert Counter(collect_rows(actual)) == Counter(
        collect_rows(skewed.join(lookup, "key", how).select(*actual.columns))
    )


def test_lookup_join_reduces_skew_from_hot_and_null_keys(spark, skewed):
    lookup = spark.range(120_000).selectExpr("id AS key", "-id AS found")
    assert largest_partition_share(skewed.join(lookup, "key", "left")) > 0.5
    assert largest_partition_share(joins.lookup_join(skewed, lookup, ["key"])) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_join_matches_standard_join_with_saturated_bloom_filter(
    spark, skewed, how, monkeypatch
):
    monkeypatch.setattr(key_filter, "_MAX_WORDS", 1500)
    lookup = spark.range(0, 120_000, 3).selectExpr(
        "nullif(id, 3) AS key", "-id AS found"
    )
    actual = joins.sparse_lookup_join(skewed, lookup, ["key"], how)
    assert Counter(collect_rows(actual)) == Counter(
        collect_rows(skewed.join(lookup, "key", how).select(*actual.columns))
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_df = (
        KeyBloomFilter(spark.range(20_000), ["id"])
        .mark(spark.range(120_000), ["id"], "passes")
        .where("passes")
    )
    n_true_positives, n_false_positives = matched_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert n_true_positives == 20_000 and n_false_positives < 1000


def test_repartitions_only_small_inputs_with_few_files(spark, tmp_path):
    hashes_df = spark.range(40_000).selectExpr("sha2(string(id), 256) AS text")
    hashes_df.coalesce(1).write.parquet(str(tmp_path / "one-file"))
    single_file_df = spark.read.parquet(str(tmp_path / "one-file"))
    large_df = spark.range(10**12)
    assert largest_partition_share(repartition_if_small(single_file_df)) < 0.6
    assert repartition_if_small(large_df) is large_df


def test_positions_follow_sort_order_with_many_duplicate_keys(skewed):
    numbered_df = ordering.with_position(
        skewed.select("key"), [asc_nulls_last("key")], start=5
    )
    keys = [0] * 60_000 + list(range(1, 120_000, 4)) + [None] * 30_000
    assert sorted(collect_rows(numbered_df)) == list(enumerate(keys, start=5))


def test_top_k_puts_nulls_last_and_breaks_ties(spark):
    df = create_local_table(
        spark, [(None, "a"), (2, None), (2, "b"), (1, "c")], "n int, name string"
    )
    assert collect_rows(ordering.top_k(df, "n", 3, ["name"])) == [
        (2, "b"),
        (2, None),
        (1, "c"),
    ]


@pytest.mark.parametrize("only_hot", [False, True])
def test_running_aggregates_continue_across_slices(spark, only_hot):
    rng = random.Random(1)
    keys = ["hot"] * 60 + [None] * 30 + [f"k{number}" for number in range(30)]
    rows = [(rng.choice(keys), index, rng.randrange(-9, 99)) for index in range(900)]
    df = create_local_table(spark, rows, "key string, at int, value int")
    groups = running.order_groups(
        df, ["key"], ["at"], joins.find_hot_keys(df, ["key"]) if only_hot else None
    )
    actual = groups.before(total=running.total("value"), top=running.greatest("value"))
    actual = actual.after(low=running.least("value"))

    expected = []
    for key, index, value in rows:
        preceding = [other for other_key, _, other in rows[:index] if other_key == key]
        following = [
            other for other_key, _, other in rows[index + 1 :] if other_key == key
        ]
        expected.append(
            (
                key,
                index,
                value,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert groups.split_groups
    assert_same_rows(actual.rows(), expected)


def test_as_of_join_matches_latest_version_at_or_before_event_time(spark):
    events = [("a", 9, 1), ("a", 10, 2), ("a", 25, 3), (None, 99, 4)]
    events = create_local_table(spark, events, "key string, at int, row_id int")
    versions = [
        ("a", 10, 8, "second"),
        ("a", 10, 7, "first"),
        ("a", 20, 5, "third"),
        (None, 1, 6, "nobody's"),
    ]
    versions = create_local_table(
        spark, versions, "key string, since int, version_id int, name string"
    )
    joined_df = running.as_of_join(
        events, versions, "key", ["at", "row_id"], ["since", "version_id"]
    )
    assert dict(joined_df.select("row_id", "name").collect()) == {
        1: None,
        2: "second",
        3: "third",
        4: None,
    }


def test_exact_quantiles(spark):
    rng = np.random.default_rng(2)
    groups = {
        "wide": rng.normal(size=3001),
        "ties": rng.integers(0, 4, 500) * 1.0,
        "one": np.array([7.0]),
    }
    fractions = [0.0, 0.25, 0.5, 0.9, 1.0]
    df = create_local_table(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "key string, x double",
    )
    cumulative_df = quantiles.with_cumulative_counts(
        quantiles.value_counts(df, ["key"], "x"), ["key"], "x"
    )
    actual = cumulative_df.groupBy("key").agg(
        *(quantiles.quantile("x", fraction) for fraction in fractions)
    )
    assert_same_rows(
        actual,
        [
            (key, *np.quantile(values, fractions).tolist())
            for key, values in groups.items()
        ],
    )


def test_pivot_mean_fills_missing_values_and_preserves_case(spark):
    rows = [
        ("q1", "Movie", 1.0),
        ("q1", "movie", 2.0),
        ("q1", "movie", 4.0),
        ("q2", "a.`b", 5.0),
    ]
    wide = tabular.pivot_mean(
        create_local_table(spark, rows, "period string, type string, n double"),
        "period",
        "type",
        "n",
    )
    assert wide.columns == ["period", "Movie", "a.`b", "movie"]
    assert_same_rows(wide, [("q1", 1.0, 0.0, 3.0), ("q2", 0.0, 5.0, 0.0)])


def test_frequent_itemsets_avoid_combinatorial_explosion_on_large_rare_basket(spark):
    frequent = [(first, first + 1, first + 2) for first in range(0, 300, 3)] + [
        tuple(range(1000, 1009))
    ]
    baskets = [(items, 5) for items in frequent] + [(tuple(range(300)), 1)]
    actual = find_frequent_itemsets(
        create_local_table(spark, baskets, "items array<int>, n long"),
        ["n"],
        min_count=5,
    )
    itemsets = [
        itemset
        for items in frequent
        for size in range(1, 10)
        for itemset in combinations(items, size)
    ]
    assert_same_rows(
        actual, [(list(itemset), 6 if itemset[0] < 300 else 5) for itemset in itemsets]
    )


def test_cooccurrence_edges_include_all_pairs_in_long_list(spark):
    lists = [list(range(150)), [3, 2], [2, 3], [7], [], None]
    edges_df = graph.build_cooccurrence_edges(
        create_local_table(spark, zip(lists), "members array<int>"),
        col("members"),
        weight=lit(1),
    )
    expected = Counter(
        pair for members in lists for pair in permutations(members or [], 2)
    )
    assert {(src, dst): weight for src, dst, weight in edges_df.collect()} == expected


def test_connected_components_handle_long_chain_and_large_star(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 400)]
        + [(1000, 1001), (1001, 1000)]
    )
    components = graph.connected_components(
        create_local_table(spark, edges, "src bigint, dst bigint")
    )
    summary_df = (
        components.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert_same_rows(summary_df, [(0, 300, 301), (-399, -1, 399), (1000, 1001, 2)])


def test_community_detection_separates_cliques_connected_by_hub(spark):
    cliques = [
        [f"{clique}-{member}" for member in range(5 if clique else 30)]
        for clique in range(12)
    ]
    edges = [
        (a, b, 3) for members in cliques for a in members for b in members if a < b
    ]
    edges += [("hub", members[0], 1) for members in cliques]
    edges_df = create_local_table(
        spark,
        edges + [(b, a, weight) for a, b, weight in edges],
        "src string, dst string, weight long",
    )
    community_by_node = dict(graph.detect_communities(edges_df).collect())
    assert all(
        len({community_by_node[member] for member in members}) == 1
        for members in cliques
    )
    assert len({community_by_node[members[0]] for members in cliques}) == len(cliques)


def test_community_detection_merges_until_convergence(spark):
    chain = [(f"n{i}", f"n{i + 1}", 10 + i) for i in range(4)]
    edges = chain + [(f"a{i}", f"b{i}", 1) for i in range(400)]
    edges_df = create_local_table(
        spark,
        edges + [(b, a, weight) for a, b, weight in edges],
        "src string, dst string, weight long",
    )
    community_by_node = dict(graph.detect_communities(edges_df).collect())
    assert all(community_by_node[a] == community_by_node[b] for a, b, _ in edges)


def test_clustering_raises_when_not_converged(spark):
    with pytest.raises(ClusterConvergenceError):
        with_clusters(
            create_local_table(spark, [(0.0,), (1.0,)], "x double"),
            ["x"],
            k=2,
            max_repairs=0,
        )


def test_finds_all_hot_keys_with_many_shuffle_partitions(spark):
    conf = {
        "spark.sql.shuffle.partitions": "800",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with settings(spark, conf):
        assert (
            len(
                joins.find_hot_keys(
                    spark.range(45_000).selectExpr("id % 1500 AS key"), ["key"]
                )
            )
            == 1500
        )


@pytest.mark.parametrize("shape", ["cloud", "copies", "line", "three", "one"])
def test_nearest_neighbours_are_exact(spark, shape):
    rng = np.random.default_rng(3)
    points = {
        "cloud": np.vstack([rng.normal(size=(700, 3)), [[40.0, -40.0, 0.0]]]),
        "copies": np.vstack([np.zeros((250, 3)), rng.integers(0, 5, (450, 3))]),
        "line": np.array([[x, x, 1.0] for x in accumulate(rng.integers(1, 9, 200))]),
        "three": rng.normal(size=(3, 3)),
        "one": rng.normal(size=(1, 3)),
    }[shape]
    ids = rng.permutation(len(points))
    df = create_local_table(
        spark,
        [(i, *point) for i, point in zip(ids, points)],
        "n long, x double, y double, z double",
    )
    actual = nearest_neighbours(df, "n", ["x", "y", "z"], k=5, cell_size=64)
    assert_same_rows(actual, brute_force.nearest(ids, points, 5))


@pytest.mark.parametrize("n_distinct", [1, 4, 6, 9])
def test_clustering_uses_all_possible_clusters_with_duplicate_points(spark, n_distinct):
    points = spark.range(20_000).selectExpr(
        f"IF(id < {n_distinct}, pow(100, -id), 1D) AS x", "0.1D AS y"
    )
    clustered = with_clusters(points, ["x", "y"], k=6).distinct().collect()
    assert len(clustered) == n_distinct
    assert len({row.cluster_id for row in clustered}) == min(n_distinct, 6)
    assert {row.cluster_id for row in clustered} <= set(range(6))


@pytest.mark.parametrize("n_points", [1, 2, 5])
def test_fewer_points_than_clusters(spark, n_points):
    values = np.random.default_rng(6).normal(size=(n_points, 4))
    points = create_local_table(spark, values, "a double, b double, c double, d double")
    clustered = with_clusters(points, points.columns, k=6).select(
        "cluster_id", "distance"
    )
    assert_same_rows(clustered, [(cluster_id, 0.0) for cluster_id in range(n_points)])


def test_stratified_sample_has_exact_size_and_ignores_row_order(spark):
    df = spark.range(30_000).selectExpr("id", "IF(id < 40, 'few', 'many') AS kind")
    sample = collect_rows(sample_per_group(df, "kind", "id", 100))
    assert Counter((kind, weight) for _, kind, weight in sample) == {
        ("few", 1.0): 40,
        ("many", 299.6): 100,
    }
    assert_same_rows(sample_per_group(df.repartition(5), "kind", "id", 100), sample)
    assert set(collect_rows(sample_per_group(df, "kind", "id", 100, seed=1))) != set(
        sample
    )


@pytest.mark.parametrize(("n_untouched", "is_folded"), [(1, True), (50_000, False)])
def test_keyed_table_merges_batches_before_and_after_compaction(
    spark, tmp_path, n_untouched, is_folded
):
    table = KeyedTable("things", ["key"], tidy_every=3)
    store = Store(spark, str(tmp_path))
    rows = [(1, "old"), (1, "twin"), (2, "old"), (None, "no key")]
    untouched_df = spark.range(100, 100 + n_untouched).selectExpr(
        "id AS key", "'other' AS value"
    )
    draft = store.draft()
    table.replace(
        draft,
        create_local_table(spark, rows, "key long, value string").union(untouched_df),
    )
    initial_folders = draft.publish().folders("things")

    for batch in (
        [(1, "new", False), (2, None, True)],
        [(2, "back", False), (3, "a", False)],
        [(3, "b", False)] * 2,
    ):
        draft = store.draft()
        table.merge(
            draft,
            create_local_table(
                spark, batch, f"key long, value string, {DELETED} boolean"
            ),
        )
        rows = [row for row in rows if row[0] not in {key for key, *_ in batch}]
        rows += [(key, value) for key, value, is_deleted in batch if not is_deleted]
        current_df = table.read(draft.publish())
        assert_same_rows(current_df.where("value <> 'other'"), rows)
        assert current_df.count() == len(rows) + n_untouched
    assert (store.snapshot().folders("things") != initial_folders) == is_folded
