"""Director tables and analytics. The dimension grows with the catalog, and one shared pseudonym can cause heavy skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, posexplode, size, zeroifnull

from titlemart.functions.text import distinct_items
from titlemart.operators import graph
from titlemart.operators.dimensions import Dimension, with_dimensions
from titlemart.operators.joins import lookup_join
from titlemart.operators.tabular import (
    explode_distinct,
    pivot_mean,
    require,
    with_column_once,
)
from titlemart.schema import CONTENT_TYPES
from titlemart.sources.scratch import materialize, scratch_scope
from titlemart.sources.store import Snapshot, Store

DIRECTOR = Dimension(
    "dim_director",
    "director_sk",
    "director_name",
    "director",
    extract=distinct_items,
    many=True,
)
DIRECTOR_BRIDGE_TABLE = "bridge_title_director"


def store_director_tables(titles: DataFrame, location: str) -> Snapshot:
    """Publish the director dimension and a bridge table with each credit's order and allocation weight."""
    with_directors = with_column_once(titles, "team", distinct_items("director"))
    credits = with_directors.select(
        "record_id",
        size("team").alias("k"),
        posexplode("team").alias("place", DIRECTOR.member),
    )
    draft = Store(titles.sparkSession, location).draft()
    with scratch_scope(titles.sparkSession):
        keyed_credits = lookup_join(
            credits,
            draft.replace(DIRECTOR.table, DIRECTOR.build(titles)),
            [DIRECTOR.member],
        )
        bridge = keyed_credits.selectExpr(
            "record_id",
            DIRECTOR.key,
            "bigint(place + 1) AS credit_order",
            "1 / k AS weight",
        )
        draft.write(DIRECTOR_BRIDGE_TABLE, bridge)
    return draft.publish()


def credits_with_names(snapshot: Snapshot) -> DataFrame:
    """Read the director bridge table and join in the director names."""
    joined = with_dimensions(
        snapshot.read(DIRECTOR_BRIDGE_TABLE), {DIRECTOR: snapshot.read(DIRECTOR.table)}
    )
    return joined.select(
        "record_id", DIRECTOR.member, DIRECTOR.key, "credit_order", "weight"
    )


def director_type_matrix(
    titles: DataFrame, content_types: Sequence[str] = CONTENT_TYPES
) -> DataFrame:
    """Pivot each director's mean rating by content type, using 0 where they have no rated title."""
    rated = require(titles, "imdb_rating").where(col("type").isin(*content_types))
    return pivot_mean(
        DIRECTOR.with_member(rated),
        DIRECTOR.member,
        "type",
        "imdb_rating",
        content_types,
    )


def director_track_record(titles: DataFrame) -> DataFrame:
    """Return each credit with statistics on the director's rated titles from prior years.

    Titles are pre-aggregated by year, so window partitions stay small even for the most prolific director.
    """
    credits = explode_distinct(
        require(titles, "year", "imdb_rating"), "director", "director_name"
    )
    credits = credits.select(
        "record_id", "director_name", "imdb_rating", col("year").cast("bigint")
    )
    yearly_totals = credits.groupBy("director_name", "year").agg(
        count("*").alias("n"), F.sum("imdb_rating").alias("ratings")
    )
    prior_window = (
        Window.partitionBy("director_name")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_stats = yearly_totals.select(
        "director_name",
        "year",
        zeroifnull(F.sum("n").over(prior_window)).alias("n_earlier"),
        (F.sum("ratings").over(prior_window) / F.sum("n").over(prior_window)).alias(
            "earlier_avg_rating"
        ),
        (col("year") - F.max("year").over(prior_window)).alias("years_since_last"),
    )
    return lookup_join(credits, prior_stats, ["director_name", "year"]).drop("year")


def build_collaboration_edges(titles: DataFrame) -> DataFrame:
    """Build (src, dst, weight) edges in both directions between co-directors."""
    co_directed = titles.where(col("director").contains(","))
    return materialize(
        graph.build_cooccurrence_edges(
            co_directed, distinct_items("director"), weight=lit(1)
        )
    )


def director_influence(titles: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the weighted PageRank of every director with at least one co-director."""
    return graph.pagerank(build_collaboration_edges(titles), iterations).toDF(
        "director_name", "n_partners", "score"
    )


def director_communities(titles: DataFrame) -> DataFrame:
    """Assign every director with a co-director to a community, labelled with the name of its seed member.

    ``inside_share`` is the fraction of the director's edge weight that falls within their own community.
    """
    edges = build_collaboration_edges(titles)
    communities = materialize(graph.detect_communities(edges))
    labelled_edges = lookup_join(
        lookup_join(edges, communities.toDF("src", "community"), ["src"]),
        communities.toDF("dst", "other"),
        ["dst"],
    )
    members = labelled_edges.groupBy(
        col("src").alias("director_name"), "community"
    ).agg(
        count("*").alias("n_partners"),
        expr("sum(IF(community = other, weight, 0)) / sum(weight) AS inside_share"),
    )
    with_sizes = lookup_join(
        members,
        communities.groupBy("community").agg(count("*").alias("community_size")),
        ["community"],
    )
    return with_sizes.select(
        "director_name", "community", "community_size", "n_partners", "inside_share"
    )
