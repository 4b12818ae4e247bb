"""Test tiled cosine similarity search against a brute-force all-pairs comparison."""

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from paysentry.llm import queries, queries_sql
from paysentry.llm.cosine_tiles import CosineTiles, l2_normalize
from paysentry.llm.embedding_dedup import group_similar_embeddings
from paysentry.schemas import DOUBLE, LONG, build_schema
from paysentry.sources.tables import create_local_dataframe
from tests.llm.support import brute_force_components, with_clashing_columns
from tests.support import assert_same_rows, collect_rows, run_sql, collect_sorted_tuples

VECTOR = build_schema(vec_id=LONG, embedding=ArrayType(DOUBLE))


def make_clustered_vectors(count, dimensions, noise):
    """Generate clustered vectors with many cosine similarities just above or below 0.9."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(count // 6, dimensions))
    vectors = rng.choice(centroids, count) + noise * rng.normal(
        size=(count, dimensions)
    )
    return vectors * np.linspace(2, 0.5, dimensions)


@pytest.mark.parametrize("axes", [70, 20], ids=["all axes", "leading axes only"])
def test_pruning_keeps_all_similar_pairs(axes):
    vectors = make_clustered_vectors(1_300, 70, noise=0.33)
    tiles = CosineTiles(
        vectors, np.linalg.svd(l2_normalize(vectors), full_matrices=False).Vh[:axes].T
    )
    actual = np.concatenate(
        [np.stack(pairs) for pairs in tiles.links(np.arange(1_300), None, 0.9)], 1
    )
    expected = np.argwhere(
        np.triu(l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9, 1)
    )
    assert len(expected) > 1_000 and sorted(actual.T.tolist()) == expected.tolist()


@pytest.mark.usefixtures("as_at_scale")
def test_results_are_independent_of_partitioning(spark):
    vectors = make_clustered_vectors(420, 8, noise=0.3)
    vectors = np.concatenate(
        [vectors, vectors[:30], np.outer(np.arange(1, 200), vectors[7])]
    )
    df = create_local_dataframe(spark, enumerate(vectors.tolist()), VECTOR).repartition(
        3
    )
    similarities = (l2_normalize(vectors) @ l2_normalize(vectors).T).tolist()
    expected = brute_force_components(
        {n: n for n in range(len(vectors))}, lambda a, b: similarities[a][b] >= 0.9
    )
    assert collect_sorted_tuples(
        group_similar_embeddings(df, block_values=8 * 50, sample_values=8 * 300)
    ) == [
        (n, degree, component, n == component)
        for n, (component, degree) in expected.items()
    ]


def test_handles_edge_case_vectors_and_threshold_boundary(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [infinity, 0.0],
    ] * 2
    rows = [(100 + n, vector) for n, vector in enumerate(invalid_vectors)] + [
        (1, [1.0, 0.0]),
        (2, [3.0, 4.0]),
        (3, [0.0, 1e300]),
        (4, [-1e-300, 0.0]),
        (4, [-1e-300, 0.0]),
        (5, [1.0, 0.0, 0.0]),
        (6, [2.0] * 5_000),
        (7, [3.0] * 5_000),
        (None, [1.0, 0.0]),
    ]
    df = with_clashing_columns(create_local_dataframe(spark, rows, VECTOR))
    assert collect_sorted_tuples(group_similar_embeddings(df, threshold=0.6)) == [
        (None, 0, None, True),
        *[(1, 1, 1, True), (2, 2, 1, False), (3, 1, 1, False)],
        *[
            (4, 1, 4, True),
            (4, 1, 4, True),
            (5, 0, 5, True),
            (6, 1, 6, True),
            (7, 1, 6, False),
        ],
        *[(n, 0, n, True) for n in range(100, 112)],
    ]
    assert group_similar_embeddings(df.limit(0)).isEmpty()


def test_query_matches_reference_sql(spark, tiny_dir):
    expected = run_sql(tiny_dir, queries_sql.EMBEDDING_DUPLICATES)
    assert_same_rows(
        collect_rows(queries.find_embedding_duplicates(spark, tiny_dir)), expected
    )
