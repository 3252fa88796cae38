"""Test URL rules on handwritten cases, and trust/distrust scores against dense power iteration."""

import random

import numpy as np
import pytest

from reelmart.llm import queries
from reelmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    Rule,
    host_scores,
    classify_urls,
)
from tests.llm.corpus import (
    sort_rows,
    with_conflicting_columns,
    frame,
    uses_python_workers,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/es/x?q=/#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "https://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            BLOCK,
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "https://example.org?x=/es/": ("example.org", "", None, ALLOW),
        "https://example.org:80/es/": ("example.org:80", "/es/", None, ALLOW),
        "x://com/de/\n://org/": ("com", "/de/\n://org/", "com/de/", BLOCK),
        "http://casino.example.com/fr/": (
            "casino.example.com",
            "/fr/",
            "com/fr/",
            ALLOW,
        ),
        "http://casino.example.com/en/": ("casino.example.com", "/en/", None, BLOCK),
        "http://Édouards.example#/de/": ("Édouards.example", "", None, ALLOW),
        "example.com/de/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(n or None, url, None) for n, url in enumerate(cases)] * 2
    result_df = classify_urls(
        with_conflicting_columns(frame(spark, PAGES_SCHEMA, rows)), queries.URL_RULES
    )
    assert sort_rows(result_df.drop("trust", "distrust")) == sort_rows(
        (n, *cases[url]) for n, url, _ in rows
    )


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trust_is_higher(spark):
    # The hosts are made up for the test.
    html_by_host = {
        "good.test": "<a href='https://news.test/x'>",
        "news.test": '<A class="b" HREF="//Bad.test">',
        "farm.test": "<p>" * 300_000 + '<a href=http://bad.test/><a href="/own">',
        "feeder.test": '<a href="https://farm.test?from=feeder">',
        "bad.test": '<a href="https://victim.test/">',
        "victim.test": '<img src="http://bad.test/"> <a data-href="http://bad.test/">',
    }
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [(1, f"http://{host}/", html) for host, html in html_by_host.items()],
    )
    actual = classify_urls(
        pages_df, [Rule(ALLOW, "good.test"), Rule(BLOCK, "bad.test")]
    ).collect()
    blocked = {row.host for row in actual if row.verdict == BLOCK}
    assert blocked == {"bad.test", "farm.test", "feeder.test"}


def test_host_scores_match_dense_power_iteration(spark):
    rng = random.Random(1)
    edges = {(rng.randrange(30), rng.choice([0, rng.randrange(30)])) for _ in range(90)}
    links_df = frame(spark, "host long, target long", edges)
    seeds_df = frame(
        spark, "host long, is_trust boolean", [(1, True), (2, True), (0, False)]
    )
    actual = np.zeros((30, 2))
    for host, *scores in host_scores(
        links_df, seeds_df, PropagationConfig(iterations=4)
    ).collect():
        actual[host] = scores

    adjacency = np.zeros((30, 30))
    adjacency[tuple(zip(*edges))] = 1
    for column, matrix, seed_hosts in [(0, adjacency, [1, 2]), (1, adjacency.T, [0])]:
        scores = restart = 0.15 * np.isin(np.arange(30), seed_hosts)
        for _ in range(4):
            scores = (
                restart + 0.85 * (scores / np.maximum(matrix.sum(axis=1), 1)) @ matrix
            )
        assert actual[:, column] == pytest.approx(scores)


def test_empty_input_and_rules_return_no_rows(spark):
    assert classify_urls(frame(spark, PAGES_SCHEMA, []), [], []).count() == 0


def test_query_classifies_every_page_without_python_workers(spark, corpus_dir):
    result_df = queries.url_verdicts(spark, corpus_dir)
    assert result_df.count() == queries.read_table(spark, corpus_dir, "pages").count()
    assert sort_rows(result_df.select("verdict").distinct()) == [(ALLOW,), (BLOCK,)]
    assert not uses_python_workers(result_df)
