"""Allow or block pages by rule, falling back to the host's reputation in the link graph when no rule matches.

Rule verdicts seed two personalised PageRanks. Trust propagates forward along links from allowed hosts. Distrust
propagates backward from blocked hosts, since a host controls its outbound links but not its inbound links.

A url that is null or has no ``://`` has an empty host and path; it is excluded from the graph and allowed. Null html
has no links, and long html is not truncated. Every row gets a verdict, even with a null or duplicate id, and links are
deduplicated. A host exactly at the threshold is allowed. Columns other than page_id, url and html are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from querytrail.llm.frames import stored
from querytrail.operators.lookup import join_lookup
from querytrail.scratch import temporary_folder

ALLOW, BLOCK = "allow", "block"

_URL = r"://([^/?#]*+)([^?#]*+)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)??href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
)
_PARENT_DOMAIN = r"^[^.]++\.([^.]++\..*\p{L})$"
# Common country-code second-level domains, such as co.uk, under which unrelated owners register their sites.
_COUNTRY_REGISTRY = r"^(?:ac|co|com|edu|go|gob|gov|mil|ne|net|or|org)\.[a-z]{2}$"
_STEPS_PER_WRITE = 5


class Rule(NamedTuple):
    """A ``verdict`` for a lowercase host and all its subdomains, applied to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    threshold: float = 1.0,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matching ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest matching rule applies, and block rules win ties. A host's seed weight for each verdict is the fraction
    of its pages given that verdict by rules. Pass large host lists in ``seeds`` (``host``, ``side``, ``weight``).
    If no rule matches, a page is blocked when its host's distrust exceeds its trust by more than ``threshold``.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    url = coalesce("url", lit(""))
    linked_hosts = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST))).alias(
        "linked"
    )
    host = _ascii_lower(regexp_extract(url, _URL, 1)).alias("host")
    path = regexp_extract(url, _URL, 2).alias("path")
    parsed = stored(
        pages.select("page_id", host, path, linked_hosts).withColumn(
            "ruling", _match_rule(rules)
        )
    )

    pages_with_host = parsed.filter("host != ''")
    has_verdict = col("ruling.verdict").eqNullSafe
    shares = [
        struct(lit(side), avg(has_verdict(side).cast("int"))) for side in (ALLOW, BLOCK)
    ]
    rule_seeds = (
        pages_with_host.groupBy("host")
        .agg(array(*shares).alias("shares"))
        .select("host", inline("shares"))
    )
    all_seeds = rule_seeds.toDF("host", "side", "weight")
    if seeds is not None:
        all_seeds = all_seeds.union(
            seeds.select(_ascii_lower(col("host")), "side", "weight")
        )
    reputations = compute_host_reputations(
        _build_host_edges(pages_with_host), all_seeds, damping, iterations
    )

    reputation_verdict = when(
        col("distrust") - col("trust") > threshold, BLOCK
    ).otherwise(ALLOW)
    verdict = coalesce("ruling.verdict", reputation_verdict).alias("verdict")
    scored_pages = join_lookup(parsed, reputations, ["host"]).fillna(
        0.0, ["trust", "distrust"]
    )
    return scored_pages.select(
        "page_id", "host", "path", "ruling.rule", verdict, "trust", "distrust"
    )


def compute_host_reputations(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` in ``edges`` (``src``, ``dst``) or ``seeds``.

    A random walk restarts at a seed of its side, chosen by weight, with probability 1 - ``damping`` and at dangling
    nodes. Scores cover walks of up to ``iterations`` edges. They average 1 across hosts, or 0 for a side without seeds.
    """
    forward = struct(
        lit(ALLOW).alias("side"), col("src").alias("host"), col("dst").alias("next")
    )
    backward = struct(
        lit(BLOCK).alias("side"), col("dst").alias("host"), col("src").alias("next")
    )
    keys = ["side", "host"]
    with temporary_folder(edges.sparkSession, "reputations") as folder:
        transitions = stored(
            edges.filter("src != dst")
            .select(inline(array(forward, backward)))
            .distinct(),
            folder,
        )
        seeds = stored(
            seeds.select(*keys, col("weight").cast("double"))
            .dropna()
            .filter("weight >= 0"),
            folder,
        )
        transition_probs = transitions.groupBy(*keys).agg(
            (damping / count("*")).alias("share")
        )
        transitions = stored(
            join_lookup(transitions, transition_probs, keys, "inner"), folder
        )

        ranks = seeds.groupBy(*keys).agg(F.sum("weight").alias("weight"))
        for iteration in range(1, iterations + 1):
            contribs = join_lookup(transitions, ranks, keys, "inner").select(
                "side", "next", col("weight") * col("share")
            )
            ranks = (
                seeds.union(contribs)
                .groupBy(*keys)
                .agg(F.sum("weight").alias("weight"))
            )
            if iteration % _STEPS_PER_WRITE == 0:
                ranks = stored(ranks, folder)

        sides = {"trust": ALLOW, "distrust": BLOCK}
        sums = [
            F.sum(when(col("side") == s, col("weight")).otherwise(0.0)).alias(n)
            for n, s in sides.items()
        ]
        scores = stored(
            ranks.union(transitions.select(*keys, lit(0.0))).groupBy("host").agg(*sums)
        )
    means = scores.agg(*map(avg, sides)).first()
    return scores.withColumns(
        {name: col(name) / (mean or 1.0) for name, mean in zip(sides, means)}
    )


def _build_host_edges(pages: DataFrame) -> DataFrame:
    """Build hyperlink edges between hosts, plus bidirectional edges to parent domains to connect a site's hosts.

    Country-code second-level domains are excluded as parents, or all sites under one would share their reputation.
    """
    links = pages.select(col("host").alias("src"), explode("linked").alias("dst"))
    parents = pages.select(
        "host", regexp_extract("host", _PARENT_DOMAIN, 1).alias("parent")
    )
    parents = parents.filter(
        (col("parent") != "") & ~col("parent").rlike(_COUNTRY_REGISTRY)
    )
    return (
        links.withColumn("dst", _ascii_lower(col("dst")))
        .union(parents)
        .union(parents.select("parent", "host"))
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    host = concat(lit("."), "host")
    path = col("path")
    matches = [
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
