"""Test connected components against a reference depth-first search."""

from __future__ import annotations

from collections import defaultdict
from random import Random

from leadledger.llm import link_graph
from leadledger.llm.link_graph import connected_components
from tests.builders import make_df
from tests.compare import assert_rows_equal

LINKS_SCHEMA = "left bigint, right bigint"


def reference_connected_components(
    links: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    neighbours, labels = defaultdict(set), {}
    for left, right in links:
        if None not in (left, right) and left != right:
            neighbours[left].add(right)
            neighbours[right].add(left)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return list(labels.items())


def test_labels_components_with_min_id_for_chain_random_and_edge_case_links(spark):
    rng = Random(3)
    links = [(n, n + 1) for n in range(1000, 1300)]
    links += [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(220)]
    links += [
        (-(2**63), 2**63 - 1),
        (2**63 - 1, -(2**63)),
        (900, 900),
        (901, None),
        (None, None),
    ]
    assert_rows_equal(
        connected_components(make_df(spark, LINKS_SCHEMA, links * 2)),
        reference_connected_components(links),
    )


def test_large_star_graph_converges_in_one_iteration(spark, monkeypatch):
    steps, original_merges = [], link_graph._merges
    monkeypatch.setattr(
        link_graph,
        "_merges",
        lambda edges, step: steps.append(step) or original_merges(edges, step),
    )
    star_df = spark.range(1, 50_001).selectExpr(
        "id AS left", "77777L AS right", "'x' AS label"
    )
    assert_rows_equal(
        connected_components(star_df).groupBy("label").count(), [(1, 50_001)]
    )
    assert steps == [0]


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(connected_components(make_df(spark, LINKS_SCHEMA, [])), [])
