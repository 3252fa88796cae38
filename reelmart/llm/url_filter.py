"""URL filtering with allow/block rules and trust scores propagated over the host link graph.

Trust is a personalised PageRank seeded from trusted hosts (TrustRank). Distrust is seeded from
blocked hosts and runs on the reversed graph, since a host is responsible for its outlinks but not
its inlinks (Anti-TrustRank). The module uses only built-in SQL functions.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.rows import text_or_empty
from reelmart.operators.joins import lookup_join
from reelmart.runtime import materialize, release

ALLOW, BLOCK = "allow", "block"

# Keywords for gambling, adult, pharmacy and advertising hosts, matched as whole hostname tokens.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


class PropagationConfig(NamedTuple):
    """Score propagation settings and the distrust threshold for blocking a host.

    Every seed starts with ``1 - damping``, so the threshold is independent of graph size.
    Propagation stops early once no host gains more than ``tolerance`` in an iteration.
    """

    damping: float = 0.85
    iterations: int = 20
    tolerance: float = 1e-6
    distrust_threshold: float = 0.01


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest matching rule applies, and block rules win ties. If no rule matches, a host is
    blocked when its distrust reaches the threshold and exceeds its trust. The seeds are hosts
    that match a host-wide rule or have a blocked word in their name.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed. Null HTML has
    no links. Ids are only passed through; duplicate rows are each classified but add no links.
    """
    url = text_or_empty("url")
    parsed_pages = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        text_or_empty("html").alias("html"),
    )
    links = materialize(_host_links(parsed_pages))
    hosts = parsed_pages.select("host").union(links.select("target")).distinct()
    scores = host_scores(
        links, _select_seed_hosts(hosts, rules, blocked_words), propagation
    )
    release(links)

    trust = F.col("trust")
    distrust = F.col("distrust")
    is_distrusted = (distrust >= propagation.distrust_threshold) & (distrust > trust)
    rule = _longest_matching_rule(rules, F.col("path"))
    scored_pages = lookup_join(parsed_pages, scores, "host").fillna(
        0.0, ["trust", "distrust"]
    )
    return scored_pages.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(
            rule["verdict"], F.when(is_distrusted, BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
        trust,
        distrust,
    )


def host_scores(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from a seed.

    ``links`` has distinct (``host``, ``target``) rows and ``seeds`` has distinct (``host``,
    ``is_trust``) rows. Both scores propagate in the same joins. Dangling nodes propagate nothing.
    """
    forward = links.select(F.lit(True).alias("is_trust"), "host", "target")
    bidirectional = forward.union(links.select(F.lit(False), "target", "host"))
    keys = ["is_trust", "host"]
    edges = materialize(
        lookup_join(bidirectional, bidirectional.groupBy(*keys).count(), keys)
    )

    restart = F.lit(1.0 - propagation.damping)
    state = materialize(
        seeds.select(*keys, restart.alias("score"), restart.alias("fresh"))
    )
    for _ in range(propagation.iterations):
        contribution = propagation.damping * F.col("fresh") / F.col("count")
        active_edges = lookup_join(edges, state.filter("fresh > 0"), keys, "inner")
        next_state = (
            state.withColumn("fresh", F.lit(0.0))
            .union(
                active_edges.select("is_trust", "target", contribution, contribution)
            )
            .groupBy(*keys)
            .agg(F.sum("score").alias("score"), F.sum("fresh").alias("fresh"))
        )
        previous, state = state, materialize(next_state)
        release(previous)
        if state.filter(F.col("fresh") > propagation.tolerance).isEmpty():
            break
    release(edges)
    return state.groupBy("host").agg(
        F.sum(F.when(F.col("is_trust"), F.col("score")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(~F.col("is_trust"), F.col("score")).otherwise(0.0)).alias(
            "distrust"
        ),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_links(parsed_pages: DataFrame) -> DataFrame:
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST)))
    return (
        parsed_pages.filter(F.col("host") != "")
        .select("host", F.explode(targets).alias("target"))
        .withColumn("target", _ascii_lower(F.col("target")))
        .filter(F.col("host") != F.col("target"))
        .distinct()
    )


def _longest_matching_rule(rules: Sequence[Rule], path: Column) -> Column:
    """Return the longest rule (``name``, ``verdict``) matching ``host`` and ``path``, or null."""
    dotted_host = F.concat(F.lit("."), "host")
    ordered = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in ordered
    ]
    return F.coalesce(*matches, F.lit(None)).cast(
        "struct<name: string, verdict: string>"
    )


def _select_seed_hosts(
    hosts: DataFrame, rules: Sequence[Rule], blocked_words: Sequence[str]
) -> DataFrame:
    tokens = F.split("host", "[^a-z]+")
    has_blocked_word = F.arrays_overlap(
        tokens, F.lit(list(blocked_words)).cast("array<string>")
    )
    is_allowed = _longest_matching_rule(rules, F.lit("/"))["verdict"] == ALLOW
    return hosts.withColumn(
        "is_trust", F.when(has_blocked_word, False).otherwise(is_allowed)
    ).dropna()
