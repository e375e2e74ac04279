"""URL-based page filtering using only built-in Spark functions.

Matching allow/block rules take precedence. Other pages are classified using the host link graph: trust propagates
forward from trusted hosts (TrustRank; Gyongyi et al., 2004), and distrust propagates backward from blocked hosts
(Anti-TrustRank; Krishnan and Raj, 2006). Both are personalised PageRank and are computed in the same pass.

A blocked host's distrust is split among all hosts that link to it, so each host in a large link farm gets almost none.
Verdicts therefore use exposure: distrust normalized by the receiving host's out-degree instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    startswith,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from titlemart.functions import ColumnOrName
from titlemart.llm.frames import ascii_lower, stored
from titlemart.operators.joins import lookup_join
from titlemart.operators.tabular import union_all
from titlemart.sources.scratch import bucketed

RULE_COLUMNS = "verdict string, host string, path string"

# A host is a blocked seed if any dot- or hyphen-delimited token in its name is one of these words.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")

_SOURCE_KEY = ("seed", "host")
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)??href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]++)"""
)


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return coalesce(ascii_lower(regexp_extract(url, "://([^/?#]*)", 1)), lit(""))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the URL path, excluding the query string and fragment; empty if absent."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    min_distrust: float = 0.01,
    damping: float = 0.85,
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, trust, distrust) for each (page_id, url, html) row.

    ``rules`` has the schema ``RULE_COLUMNS``. A rule matches pages on its host and all subdomains by path prefix.
    The longest match takes precedence, and ties resolve to block. Hosts fully covered by a rule are trust or distrust
    seeds, and hosts containing a blocked word are distrust seeds. A page with no matching rule is blocked if its host
    is a distrust seed, or if its exposure exceeds its trust and is at least ``min_distrust`` times a seed's initial
    exposure. By default that ratio is 0.85 for a host that links only to blocked seeds, regardless of their in-degree.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null HTML has no links, and HTML is
    never truncated. Rules containing nulls are ignored. Every row is classified regardless of its id, and links are
    deduplicated. Empty input produces an empty result. Other columns are ignored.
    """
    parsed_pages = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "html",
    )
    links = stored(extract_host_links(parsed_pages))
    hostnames = (
        parsed_pages.select("host")
        .union(links.select("dst"))
        .where("host <> ''")
        .distinct()
    )
    hosts = stored(
        _join_host_rules(hostnames, rules).withColumn(
            "seed", _seed_label(blocked_words)
        )
    )
    scores = propagate_trust(
        links,
        hosts.where("seed IS NOT NULL").select("host", "seed"),
        damping,
        with_exposure=True,
    )

    is_distrusted = (col("exposure") >= min_distrust * (1 - damping)) & (
        col("exposure") > col("trust")
    )
    host_verdict = when((col("seed") == "block") | is_distrusted, "block").otherwise(
        "allow"
    )
    scored_pages = lookup_join(
        parsed_pages.drop("html"), stored(hosts.join(scores, "host", "left")), ["host"]
    )
    return scored_pages.withColumn("best", _most_specific_rule(col("path"))).select(
        "page_id",
        "host",
        "path",
        "best.rule",
        coalesce("best.verdict", host_verdict).alias("verdict"),
        zeroifnull("trust").alias("trust"),
        zeroifnull("distrust").alias("distrust"),
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct cross-host (src, dst) links from the anchor tags in (host, html) rows."""
    linked_hosts = array_distinct(
        regexp_extract_all("html", lit(_LINK_HOST_PATTERN), 1)
    )
    links = pages.select(col("host").alias("src"), explode(linked_hosts).alias("dst"))
    return (
        links.withColumn("dst", ascii_lower("dst"))
        .where("src <> '' AND src <> dst")
        .distinct()
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    links_per_bundle: int = 10_000,
    with_exposure: bool = False,
) -> DataFrame:
    """Return (host, trust, distrust) for every host reachable from the "allow" or "block" (host, seed) rows.

    Each seed starts with a mass of 1, so scores don't shrink as the graph grows. In each iteration, a host retains
    ``1 - damping`` of its incoming mass and splits the rest evenly across its links; dangling nodes discard the rest.
    Each iteration is materialized, and the loop stops once no score can grow by ``tolerance`` or more in total.

    ``with_exposure`` adds an ``exposure`` column: ``damping`` times the mean exposure of a host's link targets, plus
    ``1 - damping`` for a blocked seed. This is the probability that a random walk from the host ends on a blocked seed.

    Links are bucketed once, so each iteration shuffles only the masses. To limit skew, a high-degree host's links are
    salted across buckets in groups of about ``links_per_bundle``, which does not affect the scores.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("Damping must be from 0 to below 1, and the tolerance above 0")
    forward_edges = links.selectExpr(
        "'allow' AS seed", "src AS host", "dst AS receiver"
    )
    edges = forward_edges.union(links.selectExpr("'block'", "dst", "src"))
    degrees = edges.groupBy(*_SOURCE_KEY).agg(count("*").alias("n_links"))
    degrees = stored(
        degrees.withColumn("n_bundles", ceil(col("n_links") / links_per_bundle))
    )
    hubs = stored(degrees.where("n_bundles > 1").drop("n_links"))
    salted_key = _bundle_key(pmod(xxhash64("receiver"), "n_bundles"))
    receiver_degrees = degrees.where("seed = 'allow'").selectExpr(
        "host AS receiver", "n_links AS n_receiver_links"
    )
    edges = lookup_join(
        lookup_join(edges, degrees, _SOURCE_KEY), receiver_degrees, ["receiver"]
    )

    seed_score = lit(1.0 - damping)
    steps = [
        stored(
            seeds.withColumns(
                {
                    "kept": seed_score,
                    "exposure": when(col("seed") == "block", seed_score),
                }
            )
        )
    ]
    with bucketed(
        edges.select(salted_key, "receiver", "n_links", "n_receiver_links"), "bundle"
    ) as bucketed_edges:
        while _residual_bound(steps[-1], damping) >= tolerance:
            steps.append(
                stored(_propagate_step(steps[-1], bucketed_edges, hubs, damping))
            )
    by_host = union_all(steps).groupBy("host")
    totals = by_host.agg(
        expr("sum(IF(seed = 'allow', kept, 0)) AS trust"),
        expr("sum(IF(seed = 'block', kept, 0)) AS distrust"),
        zeroifnull(F.sum("exposure")).alias("exposure"),
    )
    return totals if with_exposure else totals.drop("exposure")


def _residual_bound(masses: DataFrame, damping: float) -> float:
    """Return an upper bound on how much the remaining iterations can add to any host's score.

    All mass of one seed type could still reach a single host. Exposure is averaged, so its maximum can't increase.
    """
    bounds = masses.groupBy("seed").agg(
        greatest(F.sum("kept"), F.max("exposure")).alias("bound")
    )
    return (
        max((row.bound for row in bounds.collect()), default=0.0)
        * damping
        / (1 - damping)
    )


def _bundle_key(salt: ColumnOrName) -> Column:
    return concat_ws(" ", salt, *_SOURCE_KEY).alias("bundle")


def _propagate_step(
    masses: DataFrame, bucketed_edges: DataFrame, hubs: DataFrame, damping: float
) -> DataFrame:
    """Propagate the masses one hop and return (seed, host, kept, exposure)."""
    salts = expr("sequence(0, coalesce(n_bundles, 1) - 1)")
    salted_masses = lookup_join(masses, hubs, _SOURCE_KEY).withColumn(
        "number", explode(salts)
    )
    contributions = bucketed_edges.join(
        salted_masses.select(_bundle_key("number"), "seed", "kept", "exposure"),
        "bundle",
    )
    by_receiver = contributions.groupBy("seed", col("receiver").alias("host"))
    return by_receiver.agg(
        (damping * F.sum(col("kept") / col("n_links"))).alias("kept"),
        (damping * F.sum(col("exposure") / col("n_receiver_links"))).alias("exposure"),
    )


def _join_host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each host's matching ``rules`` by joining on its domain suffixes, which scales to any blocklist size."""
    rules = (
        rules.select("verdict", ascii_lower("host").alias("domain"), "path")
        .dropna()
        .distinct()
    )
    rule_text = concat("domain", "path")
    entry = struct(
        length(rule_text).alias("length"), "verdict", rule_text.alias("rule"), "path"
    )
    rules = stored(rules.select("domain", entry.alias("entry")))
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_depth + 1)))
    )
    host_rules = lookup_join(
        hosts.withColumn("domain", explode(domains)), rules, ["domain"]
    )
    return host_rules.groupBy("host").agg(collect_list("entry").alias("rules"))


def _most_specific_rule(path: Column) -> Column:
    return array_max(F.filter("rules", lambda entry: startswith(path, entry["path"])))


def _seed_label(blocked_words: Sequence[str]) -> Column:
    has_blocked_word = arrays_overlap(
        split("host", "[^a-z0-9]"), lit(list(blocked_words))
    )
    return when(has_blocked_word, "block").otherwise(
        _most_specific_rule(lit("/"))["verdict"]
    )
