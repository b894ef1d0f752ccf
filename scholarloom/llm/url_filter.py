"""Classify URLs by explicit rules, falling back to host reputation in the link graph when no rule matches.

Trust propagates along links from trusted hosts, since good sites rarely link to bad ones (Gyöngyi et al., 2004).
Distrust propagates backwards from blocked hosts to the hosts that link to them (Krishnan and Raj, 2006). Both scores
are personalised PageRank and are computed in the same loop.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    stack,
    struct,
    transform,
    when,
)

from scholarloom.functions.columns import sum_if
from scholarloom.llm.columns import ascii_lower, empty_if_null
from scholarloom.operators.partitioning import broadcast_if_small, prepare_join_side
from scholarloom.sources.workspace import (
    release_materialised,
    materialise,
    materialise_and_measure,
)

ALLOW, BLOCK = "allow", "block"
DAMPING = 0.85
MIN_DISTRUST = 1e-3
TOLERANCE = MIN_DISTRUST / 100

_URL = "://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url_col: str) -> Column:
    """Extract the lower-cased host between a URL's first ``://`` and its path, or an empty string if there is none."""
    return ascii_lower(regexp_extract(empty_if_null(url_col), _URL, 1))


def evaluate_urls(
    pages: DataFrame, rules: Sequence[Rule], *, min_distrust: float = MIN_DISTRUST
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust`` per page.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, a page is blocked when its
    host's distrust exceeds its trust and is at least ``min_distrust`` (seeds start with a score of 1). A host is a seed
    if the rules allow, or block, more than half of its pages. Hosts seen only in links are evaluated on the root path.

    Every row gets a result, including duplicates and rows with a null id. A URL that is null or lacks ``://`` has an
    empty host and path, is excluded from the graph and is allowed. Null HTML has no links. Other columns are ignored.
    """
    targets = transform(
        regexp_extract_all(empty_if_null("html"), lit(_LINKED_HOST)), ascii_lower
    )
    parsed = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        regexp_extract(empty_if_null("url"), _URL, 2).alias("path"),
        array_distinct(targets).alias("targets"),
    )
    with_rules = materialise(parsed).withColumn(
        "fit", _longest_matching_rule(rules, col("host"), col("path"))
    )
    crawled = with_rules.filter(col("host") != "")
    links = crawled.select(
        col("host").alias("source"), explode("targets").alias("target")
    )
    scores = prepare_join_side(
        compute_host_scores(links, _label_seed_hosts(crawled, links, rules)),
        octet_length("host"),
    )

    trust = coalesce("trust", lit(0.0))
    distrust = coalesce("distrust", lit(0.0))
    graph_verdict = when(
        (distrust >= min_distrust) & (distrust > trust), BLOCK
    ).otherwise(ALLOW)
    return with_rules.join(scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", graph_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def compute_host_scores(
    links: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from the seeds (``host``, ``verdict``).

    A host's score is 1 if it is a seed, plus ``damping`` times its neighbours' scores, each divided by that neighbour's
    degree in the direction of propagation. This is personalised PageRank, scaled so that scores do not shrink as the
    graph grows. Iteration continues until every score is within ``tolerance`` of its limit, regardless of the number
    of seeds. Links (``source``, ``target``) are deduplicated and self-loops are ignored.
    """
    directions = stack(
        lit(2), lit(ALLOW), "source", "target", lit(BLOCK), "target", "source"
    )
    edges = (
        links.filter(col("source") != col("target"))
        .select("source", "target")
        .distinct()
    )
    arcs = materialise(edges).select(directions.alias("verdict", "host", "neighbour"))
    host_bytes = octet_length("host")
    weights = prepare_join_side(
        arcs.groupBy("verdict", "host").agg((damping / count("*")).alias("share")),
        host_bytes,
    )
    transitions = materialise(arcs.join(weights, ["verdict", "host"]))

    def materialise_scores(scores: DataFrame) -> tuple[DataFrame, dict]:
        totals = {
            verdict: sum_if(col("verdict") == verdict, col("gain"))
            for verdict in (ALLOW, BLOCK)
        }
        materialised, metrics = materialise_and_measure(
            scores, rows=count("*"), bytes=F.sum(host_bytes), **totals
        )
        return materialised, {name: value or 0 for name, value in metrics.items()}

    seed_hosts = seeds.select("verdict", "host").dropna().distinct()
    scores, metrics = materialise_scores(
        seed_hosts.withColumns({"score": lit(1.0), "gain": lit(1.0)})
    )
    contribution = col("gain") * col("share")
    # Each iteration propagates at most ``damping`` times the previous gains. Check their total, because many small
    # gains can accumulate in a single host.
    while damping * max(metrics[ALLOW], metrics[BLOCK]) > (1 - damping) * tolerance:
        frontier = broadcast_if_small(
            scores.filter(col("gain") > 0), metrics["rows"], metrics["bytes"]
        )
        messages = transitions.join(frontier, ["verdict", "host"]).select(
            "verdict",
            col("neighbour").alias("host"),
            contribution.alias("score"),
            contribution.alias("gain"),
        )
        previous = scores
        per_host = messages.unionByName(scores.withColumn("gain", lit(0.0))).groupBy(
            "verdict", "host"
        )
        scores, metrics = materialise_scores(
            per_host.agg(F.sum("score").alias("score"), F.sum("gain").alias("gain"))
        )
        release_materialised(previous)
    return scores.groupBy("host").agg(
        sum_if(col("verdict") == ALLOW, col("score")).alias("trust"),
        sum_if(col("verdict") == BLOCK, col("score")).alias("distrust"),
    )


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule as a struct, or null if none matches."""

    def match_rule(rule: Rule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _label_seed_hosts(
    crawled: DataFrame, links: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Label each ``host`` with the majority rule ``verdict`` of its pages, or that of its root path if not crawled."""
    pages = crawled.select("host", "fit.verdict", lit(True).alias("crawled"))
    host_rows = pages.unionByName(
        links.select(col("target").alias("host")), allowMissingColumns=True
    )
    num_pages = count("crawled")
    majorities = [
        when(2 * count_if(col("verdict") == verdict) > num_pages, verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    root_verdict = when(
        num_pages == 0, _longest_matching_rule(rules, col("host"), lit("/"))["verdict"]
    )
    return host_rows.groupBy("host").agg(
        coalesce(*majorities, root_verdict).alias("verdict")
    )
