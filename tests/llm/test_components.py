"""Test connected components against a brute-force search at different per-task edge limits."""

import random

import pytest

from paysentry.llm.components import connected_components
from paysentry.schemas import LONG, build_schema
from paysentry.sources.tables import create_local_dataframe
from tests.llm.support import brute_force_components
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("links_per_task", [1_000_000, 60])
def test_matches_brute_force_on_paths_stars_and_degenerate_edges(spark, links_per_task):
    shuffled_nodes = random.Random(0).sample(range(200, 280), 80)
    edges = [(n, n + 1) for n in range(-20, 60)] + [(199, n) for n in range(100, 199)]
    edges += list(zip(shuffled_nodes, shuffled_nodes[1:], strict=False)) + [
        (1, 0),
        (1, 0),
    ]
    edges_df = create_local_dataframe(
        spark, [*edges, (500, 500), (None, 501)], build_schema(x=LONG, y=LONG)
    )
    symmetric_edges = {*edges, *((b, a) for a, b in edges)}
    expected = brute_force_components(
        {a: a for a, _ in symmetric_edges}, lambda a, b: (a, b) in symmetric_edges
    )
    assert collect_sorted_tuples(connected_components(edges_df, links_per_task)) == [
        (node, component) for node, (component, _) in sorted(expected.items())
    ]
