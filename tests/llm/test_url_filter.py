"""Test URL rules and host reputations using synthetic hosts and pages."""

import random

import numpy as np
import pytest

from querytrail.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    compute_host_reputations,
    classify_urls,
)
from tests.builders import make_df, in_order, values
from tests.llm.corpus import with_conflicting_columns

SEEDS_SCHEMA = "host string, side string, weight double"


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


def test_reputations_converge_to_random_walk_stationary_distribution(spark):
    rng, hosts = random.Random(0), range(25)
    edges = {
        *[tuple(rng.sample(hosts, 2)) for _ in range(30)],
        *[(host, 0) for host in hosts[1:]],
    }
    seeds = {ALLOW: {3: 1.0, 4: 3.0}, BLOCK: {0: 0.5, 9: 1.0}}

    def solve_personalized_pagerank(links, weights):
        restart = np.array([weights.get(host, 0) for host in hosts]) / sum(
            weights.values()
        )
        transitions = np.array(
            [[(src, dst) in links for dst in hosts] for src in hosts], float
        )
        transitions = np.array(
            [row / row.sum() if row.any() else restart for row in transitions]
        )
        return len(hosts) * np.linalg.solve(
            np.eye(len(hosts)) - 0.3 * transitions.T, 0.7 * restart
        )

    link_rows = [(f"h{src:02}", f"h{dst:02}") for src, dst in [*edges, *edges, (5, 5)]]
    seed_rows = [
        (f"h{host:02}", side, weight)
        for side in seeds
        for host, weight in seeds[side].items()
    ]
    links_df = make_df(spark, "src string, dst string", [*link_rows, (None, "h01")])
    reputations_df = compute_host_reputations(
        links_df,
        make_df(spark, SEEDS_SCHEMA, [*seed_rows, (None, BLOCK, 1.0)]),
        damping=0.3,
        iterations=12,
    )
    _, trust, distrust = zip(*values(reputations_df))
    assert trust == pytest.approx(
        solve_personalized_pagerank(edges, seeds[ALLOW]), abs=1e-4
    )
    assert distrust == pytest.approx(
        solve_personalized_pagerank({edge[::-1] for edge in edges}, seeds[BLOCK]),
        abs=1e-4,
    )


def test_host_linking_to_blocked_host_is_blocked_unless_sufficiently_trusted(spark):
    cases = {
        "spam": ('<a href="https://victim/">', BLOCK),
        "victim": ("", ALLOW),
        "feeder": (f"{'<p>filler</p>' * 30_000}<A class=x HREF = '//SPAM/buy'>", BLOCK),
        "watchdog": ('<a href="http://spam">', ALLOW),
        "library": ("<a href=http://watchdog/report>", ALLOW),
        "mentions": (
            '<a href="/go?to=http://spam/" data-href="http://spam/"> http://spam/',
            ALLOW,
        ),
        "listed": (None, BLOCK),
    }
    rows = [
        (page_id, f"https://{host}/page", html)
        for page_id, (host, (html, _)) in enumerate(cases.items())
    ]
    rules = [Rule(BLOCK, "spam"), Rule(ALLOW, "library")]
    seeds_df = make_df(spark, SEEDS_SCHEMA, [("Listed", BLOCK, 1.0)])
    classified_df = classify_urls(
        pages(spark, rows), rules, seeds_df, threshold=0.5, iterations=3
    )
    assert dict(values(classified_df, "host", "verdict")) == {
        host: verdict for host, (_, verdict) in cases.items()
    }


def test_distrust_propagates_to_hosts_in_the_same_domain(spark):
    rows = [
        (1, "http://a.farm.test/", None),
        (2, "http://b.farm.test/", None),
        (3, "http://b.other.test/", None),
    ]
    classified_df = classify_urls(
        pages(spark, rows), [Rule(BLOCK, "a.farm.test")], iterations=2
    )
    distrust = dict(values(classified_df, "page_id", "distrust"))
    assert distrust[1] > distrust[2] > distrust[3] == 0


def test_longest_rule_takes_precedence_and_ties_prefer_block(spark):
    rules = [
        Rule(ALLOW, "a.test", "/"),
        Rule(BLOCK, "test", "/x/"),
        Rule(ALLOW, "test", "/x/y"),
    ]
    rows = [
        (page_id, f"http://a.test{path}", "")
        for page_id, path in enumerate(["/", "/x/", "/x/y", ""])
    ]
    classified_df = classify_urls(pages(spark, rows), rules, iterations=0)
    assert values(classified_df, "page_id", "rule") == [
        (0, "a.test/"),
        (1, "test/x/"),
        (2, "test/x/y"),
        (3, None),
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [
            (1, None, None),
            (1, None, None),
            (None, "no scheme", "<a href="),
            (2, "", ""),
        ],
        [],
    ],
)
def test_edge_case_rows_without_a_host_are_allowed(spark, rows):
    expected = in_order((page_id, "", "", None, ALLOW, 0, 0) for page_id, *_ in rows)
    assert values(classify_urls(pages(spark, rows), [], iterations=1)) == expected


def test_distrust_propagates_within_a_domain_but_not_across_a_public_suffix(spark):
    hosts = ["shop.spam.co.uk", "blog.spam.co.uk", "spam.co.uk", "bakery.co.uk"]
    rows = [(page_id, f"https://{host}/", None) for page_id, host in enumerate(hosts)]
    classified_df = classify_urls(
        pages(spark, rows), [Rule(BLOCK, hosts[0])], iterations=4
    )
    assert [
        distrust > 0 for _, distrust in values(classified_df, "page_id", "distrust")
    ] == [True, True, True, False]
