"""Tests for URL rules on hand-written cases, and for score propagation against a direct linear solve."""

import numpy as np

from scholarloom.llm import jobs
from scholarloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    compute_host_scores,
    evaluate_urls,
)
from tests.llm.support import (
    PAGES_SCHEMA,
    make_dataframe,
    sorted_rows,
    with_clashing_columns,
)
from tests.support import load_rows


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.NET/en/a?x=/#y": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/a": ("example.net", "/EN/a", "net/", BLOCK),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "x://example.com/de/#://org/fr/": (
            "example.com",
            "/de/",
            "example.com/de/",
            BLOCK,
        ),
        "x://example.com/des": ("example.com", "/des", None, ALLOW),
        "://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", ALLOW),
        "http://planet?/": ("planet", "", None, ALLOW),
        "example.net/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(cases)] + [
        (None, None, "")
    ] * 2
    verdicts_df = evaluate_urls(
        with_clashing_columns(make_dataframe(spark, rows, PAGES_SCHEMA)), jobs.URL_RULES
    )
    assert sorted_rows(verdicts_df.drop("trust", "distrust")) == sorted_rows(
        (page_id, *cases[url]) for page_id, url, _ in rows
    )


def test_classifies_unmatched_hosts_by_their_links(spark):
    links = {
        "good": ["cited", "careless"],
        "cited": [],
        "careless": ["farm"],
        "farm": ["BAD", "farm"],
        "feeder": ["farm"],
        "bad": ["victim"],
        "victim": [],
        "dealer": ["uncrawled.bad"],
        "alone": [],
    }
    pages = [
        (
            page_id,
            f"http://{host}/",
            "".join(f"<A class=x HREF='https://{target}/page'>" for target in targets),
        )
        for page_id, (host, targets) in enumerate(links.items())
    ]
    verdicts_df = evaluate_urls(
        make_dataframe(spark, pages, PAGES_SCHEMA),
        [Rule(ALLOW, "good", "/"), Rule(BLOCK, "bad", "/")],
    )
    assert {row.host for row in verdicts_df.collect() if row.verdict == BLOCK} == {
        "bad",
        "farm",
        "feeder",
        "dealer",
    }


def test_host_scores_satisfy_pagerank_equations(spark, as_if_large):
    n_hosts, rng = 30, np.random.default_rng(0)
    edges = np.vstack(
        [
            rng.integers(n_hosts, size=(70, 2)),
            [(source, 0) for source in range(n_hosts)] * 2,
        ]
    )
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[edges[:, 0], edges[:, 1]] = 1
    np.fill_diagonal(adjacency, 0)

    def solve_pagerank(graph: np.ndarray, seeds: list[int]) -> np.ndarray:
        transition_matrix = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(n_hosts) - 0.5 * transition_matrix.T,
            np.isin(np.arange(n_hosts), seeds),
        )

    links_df = make_dataframe(
        spark, edges.astype(str).tolist(), "source string, target string"
    )
    seeds_df = make_dataframe(
        spark, [("1", ALLOW), ("2", ALLOW), ("0", BLOCK)], "host string, verdict string"
    )
    scores = np.zeros((n_hosts, 2))
    for host, *host_scores in compute_host_scores(
        links_df, seeds_df, damping=0.5
    ).collect():
        scores[int(host)] = host_scores
    np.testing.assert_allclose(
        scores.T,
        [solve_pagerank(adjacency, [1, 2]), solve_pagerank(adjacency.T, [0])],
        atol=1e-3,
    )


def test_unrelated_seeds_do_not_stop_propagation_early(spark):
    links_df = make_dataframe(
        spark, [("a", "b"), ("b", "seed0")], "source string, target string"
    )
    seeds_df = make_dataframe(
        spark, [(f"seed{i}", BLOCK) for i in range(9000)], "host string, verdict string"
    )
    distrust = dict(
        compute_host_scores(links_df, seeds_df).select("host", "distrust").collect()
    )
    np.testing.assert_allclose(
        [distrust.get(host, 0) for host in "ab"], [0.85**2, 0.85]
    )


def test_returns_verdict_for_every_sample_page(spark, sample):
    verdicts = jobs.url_verdicts(spark, sample).collect()
    assert sorted(row.page_id for row in verdicts) == sorted(
        row["page_id"] for row in load_rows(sample, "pages")
    )
    assert {(row.rule, row.verdict) for row in verdicts} >= {
        (host + path, verdict) for verdict, host, path in jobs.URL_RULES
    }


def test_handles_no_pages_or_no_rules(spark):
    assert evaluate_urls(
        make_dataframe(spark, [], PAGES_SCHEMA), jobs.URL_RULES
    ).isEmpty()
    assert (
        evaluate_urls(
            make_dataframe(spark, [(1, "http://a/", "<a " * 100_000)], PAGES_SCHEMA), []
        )
        .first()
        .verdict
        == ALLOW
    )
