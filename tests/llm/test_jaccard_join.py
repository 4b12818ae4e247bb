"""Test the prefix-tree Jaccard join against a brute-force all-pairs comparison."""

import random
import string
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysentry.llm import jaccard_join, queries, queries_sql, shingle_runs
from paysentry.llm.jaccard_join import drop_near_duplicates, group_by_jaccard
from paysentry.llm.prefix_tree import PrefixTree
from tests.llm.support import (
    documents,
    brute_force_components,
    edge_case_rows,
    prose,
    with_clashing_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
    collect_sorted_values,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_jaccard_groups(texts, width, threshold):
    shingle_sets = {}
    for doc_id, text in enumerate(texts):
        words = split_words(text.translate(ASCII_LOWER))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    groups = brute_force_components(
        shingle_sets, lambda a, b: a and len(a & b) >= threshold * len(a | b)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), *groups[doc_id]) for doc_id in shingle_sets
    ]


def make_near_duplicate_chains(seed, count, num_words):
    """Generate near-duplicate chains by replacing or dropping at most one word of an earlier text."""
    rng = random.Random(seed)
    variants = [prose(seed, num_words).split()]
    while len(variants) < count:
        variant = list(rng.choice(variants))
        index = rng.randrange(len(variant))
        variant[index : index + 1] = rng.choice(
            [[], ["x"], ["X"], [f"w{len(variants)}"], variant[:1]]
        )
        variants.append(variant or ["x"])
    return [" ".join(variant) for variant in variants]


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)), min_size=1
    ),
    st.lists(st.integers(1, 4), min_size=8, max_size=8),
    st.lists(st.booleans(), min_size=8, max_size=8),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
)
@settings(deadline=None, database=None)
def test_prefix_tree_returns_similar_pairs_for_owned_tokens(
    sets, weights, owned_token_mask, threshold
):
    sizes = [
        sum(weights[token] for token in tokens) + unshared_count
        for tokens, unshared_count in sets
    ]
    set_ids = np.arange(len(sets))
    sorted_tokens = [np.array(sorted(tokens)) for tokens, _ in sets]
    tree = PrefixTree(sorted_tokens, np.array(sizes), np.array(weights), set_ids)
    matches = tree.matches(set_ids, threshold, np.array(owned_token_mask))
    expected = []
    for a, b in np.ndindex(len(sets), len(sets)):
        common = sets[a][0] & sets[b][0]
        overlap = sum(weights[token] for token in common)
        if (
            overlap >= threshold * (sizes[a] + sizes[b] - overlap)
            and owned_token_mask[min(common)]
        ):
            expected.append((a, b))
    assert (
        sorted((a, b) for a, similar in matches for b in similar.tolist()) == expected
    )


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize(
    ("width", "threshold"), [(5, Fraction(3, 4)), (2, Fraction(1, 2))]
)
def test_results_are_independent_of_partitioning(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(shingle_runs, "_BUCKET_TEXT_BYTES", 20_000)
    monkeypatch.setattr(shingle_runs, "_TASK_TEXT_BYTES", 40_000)
    texts = (
        make_near_duplicate_chains(1, 120, 70)
        + make_near_duplicate_chains(2, 60, 25)
        + make_near_duplicate_chains(3, 30, 5)
    )
    texts += [f"{prose(4, 40)} serial{n}" for n in range(40)] + texts[:9] * 3
    texts += [prose(5, 34), *(f"{prose(5, 34)} {prose(n, 9)}" for n in range(10, 14))]
    texts += [f"{prose(6, 34)} {prose(n, 9)}" for n in range(20, 24)]
    random.Random(0).shuffle(texts)
    groups_df = group_by_jaccard(
        documents(spark, texts), width, float(threshold), block_load=4_000
    )
    assert collect_sorted_tuples(groups_df) == brute_force_jaccard_groups(
        texts, width, threshold
    )


def test_large_cluster_needs_few_tasks_without_link_counts(spark, monkeypatch):
    rng = random.Random(0)
    base_words = prose(1, 150).split()
    near_duplicates = [
        " ".join(word for index, word in enumerate(base_words) if index not in dropped)
        for dropped in (rng.sample(range(150), 2) for _ in range(400))
    ]
    near_threshold = [f"{near_duplicates[n]} {prose(n, 44)}" for n in range(3, 9)]
    texts = near_duplicates + near_threshold + make_near_duplicate_chains(2, 20, 40)
    task_counts = []
    original_search = jaccard_join._search_blocks

    def count_tasks(blocks, partners, threshold):
        pairs = blocks.select("shard", "block", F.explode(partners).alias("partner"))
        task_counts.append(pairs.filter("block <= partner").distinct().count())
        return original_search(blocks, partners, threshold)

    monkeypatch.setattr(jaccard_join, "_search_blocks", count_tasks)
    monkeypatch.setattr(jaccard_join, "bucket_count", lambda _: 1)
    groups_df = group_by_jaccard(
        documents(spark, texts), block_load=3_000, count_links=False
    )
    assert collect_sorted_tuples(groups_df) == [
        row[:3] for row in brute_force_jaccard_groups(texts, 5, 0.75)
    ]
    num_blocks = (task_counts[0] + 1) // 2
    assert num_blocks > 25 and sum(task_counts) < 5 * num_blocks


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    edge_case_texts = ["a b c d e f g", "A b\tc d e f\ng h", "a b c d e f g x y"]
    edge_case_texts += ["É", "é", "é ", "p q", "p\xa0q"]
    docs = with_clashing_columns(
        documents(spark, [*edge_case_texts, *edge_case_rows()])
    )
    assert collect_sorted_tuples(
        group_by_jaccard(docs), "doc_id", "component_id", "n_links"
    ) == [
        *[(None, None, 0)] * 2,
        *[(-908, -908, 0)] * 2,
        *[
            (0, 0, 1),
            (1, 0, 1),
            (2, 2, 0),
            (3, 3, 0),
            (4, 4, 1),
            (5, 4, 1),
            (6, 6, 0),
            (7, 7, 0),
        ],
        *[(n, n, 0) for n in (900, 901, 902, 903, 904, 906)],
        *[(907, 907, 1)] * 2,
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_values(deduplicated_df, "doc_id") == [
        *(None, None, -908, 0, 2, 3, 4, 6, 7),
        *(900, 901, 902, 903, 904, 906, 907),
    ]


def test_long_texts_are_compared_without_truncation(spark):
    prefix = prose(1, 30_000)
    texts = [
        prefix + prose(2, 20_000),
        prefix + prose(3, 20_000),
        "new " + prefix + prose(2, 20_000),
    ]
    assert collect_sorted_tuples(
        group_by_jaccard(documents(spark, texts))
    ) == brute_force_jaccard_groups(texts, 5, 0.75)


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, texts):
    actual = collect_sorted_tuples(group_by_jaccard(documents(spark, texts)))
    assert actual == [(n, 0, n, 0) for n in range(len(texts))]


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, queries_sql.NEAR_DUPLICATE_GROUPS)
    assert any(row["n_links"] for row in expected)
    assert_same_rows(
        collect_rows(queries.find_near_duplicate_groups(spark, data_dir)), expected
    )
