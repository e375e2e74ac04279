"""Test URL rules and compare trust and distrust scores with the exact PageRank solution. All hosts are synthetic."""

import random

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm import corpora
from titlemart.llm import queries
from titlemart.llm.url_filter import RULE_COLUMNS, filter_urls, propagate_trust
from titlemart.operators.tabular import create_local_table

_PAGE_COLUMNS = "page_id bigint, url string, html string"


def _run_url_filter(spark, links, rules):
    anchors = {
        host: "".join(f'<a href="//{target}">' for target in targets)
        for host, targets in links.items()
    }
    pages_df = corpora.documents(
        spark,
        [(1, f"http://{host}/", html) for host, html in anchors.items()],
        _PAGE_COLUMNS,
    )
    return {
        row.host: row
        for row in filter_urls(
            pages_df, create_local_table(spark, rules, RULE_COLUMNS)
        ).collect()
    }


def test_applies_longest_matching_rule_to_edge_case_urls(spark, tmp_path):
    cases = [
        (
            "HTTP://Blog.Example.ORG/es/x?a=/b",
            "blog.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12#top",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?u=http://a.com/de/", "example.org", "", None, "allow"),
        ("://com/de/", "com", "/de/", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://casino-x.com/fr/1", "casino-x.com", "/fr/1", "com/fr/", "allow"),
        ("http://casino-x.com/en/1", "casino-x.com", "/en/1", None, "block"),
        ("example.org/es/", "", "", None, "allow"),
        *2 * [(None, "", "", None, "allow")],
    ]
    rows = [
        (None, url, html)
        for (url, *_), html in zip(cases, [None, "", "<a " * 50_000] * 4)
    ]
    verdicts_df = queries.url_verdicts(
        spark, corpora.write_table(spark, tmp_path, "pages", rows, _PAGE_COLUMNS)
    )
    assert_same_rows(
        verdicts_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_outweighs_distrust(spark):
    links = {
        "good.test": '<a class="x" href="https://News.test/a">',
        "news.test": "<a href='//bad.test'>",
        "farm.test": "<A HREF=http://bad.test/1><a href=http://bad.test/2>",
        "feeder.test": '<a href="http://farm.test">',
        "bad.test": '<a href="http://victim.test">',
        "victim.test": '<a href="/local"> http://bad.test <a data-href="http://bad.test">',
    }
    pages_df = corpora.documents(
        spark,
        [(1, f"http://{host}/", html) for host, html in links.items()],
        _PAGE_COLUMNS,
    )
    rules = [
        ("allow", "good.test", "/"),
        ("block", "bad.test", "/"),
        ("block", None, "/"),
    ]
    verdicts = dict(
        filter_urls(pages_df, create_local_table(spark, rules, RULE_COLUMNS))
        .select("host", "verdict")
        .collect()
    )
    assert {host for host in links if verdicts[host] == "block"} == {
        "bad.test",
        "farm.test",
        "feeder.test",
    }


def test_verdicts_are_independent_of_link_farm_size(spark):
    links, rules, expected = {}, [], {}
    for size in (12, 13, 2000):
        farm_hosts = [f"farm{i}.of{size}.test" for i in range(size)]
        neutral_hosts = [f"shop{i}.test" for i in range(200)]
        links |= dict.fromkeys(farm_hosts, [f"bad{size}.test"]) | {
            f"feeder{size}.test": farm_hosts[:1]
        }
        links |= {
            f"portal{size}.test": [farm_hosts[0], *neutral_hosts],
            f"good{size}.test": [farm_hosts[1], *neutral_hosts],
        }
        rules += [("block", f"bad{size}.test", "/"), ("allow", f"good{size}.test", "/")]
        expected |= dict.fromkeys([*farm_hosts, f"feeder{size}.test"], "block")
        expected |= dict.fromkeys([f"portal{size}.test", f"good{size}.test"], "allow")
    assert_same_rows(
        [
            (host, row.verdict)
            for host, row in _run_url_filter(spark, links, rules).items()
        ],
        [*expected.items()],
    )


@pytest.mark.parametrize("verdict, score", [("block", "distrust"), ("allow", "trust")])
def test_small_contributions_accumulate_after_high_fan_out(spark, verdict, score):
    farm_hosts = [f"farm{i}.test" for i in range(2000)]
    source, sink = (
        ("directory.test", "seed.test")
        if verdict == "block"
        else ("seed.test", "directory.test")
    )
    rows_by_host = _run_url_filter(
        spark,
        {source: farm_hosts, sink: []} | dict.fromkeys(farm_hosts, [sink]),
        [(verdict, "seed.test", "/")],
    )
    assert rows_by_host["directory.test"][score] == pytest.approx(0.15 * 0.85**2)
    assert rows_by_host["directory.test"].verdict == verdict


def test_scores_match_exact_pagerank_on_graph_with_cycles_and_hub(
    spark, as_on_a_cluster
):
    rng, n_hosts, damping = random.Random(0), 60, 0.4
    edges = {tuple(rng.sample(range(n_hosts), 2)) for _ in range(90)} | {
        (host, 0) for host in range(1, 50)
    }
    seeds = {1: "allow", 2: "allow", 0: "block"}
    links_df = create_local_table(
        spark, [(str(src), str(dst)) for src, dst in edges], "src string, dst string"
    )
    seeds_df = create_local_table(
        spark,
        [(str(host), verdict) for host, verdict in seeds.items()],
        "host string, seed string",
    )
    actual = np.zeros((n_hosts, 2))
    for host, *scores in propagate_trust(
        links_df, seeds_df, damping, links_per_bundle=8
    ).collect():
        actual[int(host)] = scores

    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for scores, matrix, verdict in zip(
        actual.T, (adjacency, adjacency.T), ("allow", "block")
    ):
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        teleport = np.array([seeds.get(host) == verdict for host in range(n_hosts)]) * (
            1 - damping
        )
        assert scores == pytest.approx(
            np.linalg.solve(np.eye(n_hosts) - damping * transition.T, teleport),
            abs=2e-4,
        )


def test_empty_pages_and_rules_return_no_rows(spark):
    assert filter_urls(
        corpora.documents(spark, [], _PAGE_COLUMNS),
        create_local_table(spark, [], RULE_COLUMNS),
    ).isEmpty()
