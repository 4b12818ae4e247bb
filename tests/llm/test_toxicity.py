"""Tests that the toxicity classifier flags insults but not neutral mentions of identity groups.

The labelled sentences are synthetic and use the nonsense word "grubnix" as the insult.
"""

from dataclasses import replace

import pytest

from paysentry.llm import queries
from paysentry.llm.toxicity import (
    ToxicityModel,
    ToxicityTrainingConfig,
    build_counterfactual_pairs,
    fit_toxicity,
    with_toxicity,
)
from paysentry.schemas import INT, LONG, build_schema
from paysentry.sources.tables import create_local_dataframe
from tests.llm.support import documents, edge_case_rows, prose, with_clashing_columns
from tests.support import (
    get_physical_plan,
    collect_sorted_tuples,
    collect_sorted_values,
)

LABEL_SCHEMA = build_schema(doc_id=LONG, toxic=INT)
SINGLE_PASS_CONFIG = ToxicityTrainingConfig(passes=1)


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(spark):
    # In this biased sample, the identity term only appears together with the insult.
    toxic_texts = [
        f"{prose(n, 8)}. The muslim neighbour is a grubnix." for n in range(40)
    ]
    benign_texts = [f"{prose(n, 8)}. The neighbour is a baker." for n in range(40, 100)]
    docs = documents(spark, toxic_texts + benign_texts)
    labels_df = create_local_dataframe(
        spark, [(n, int(n < 40)) for n in range(100)], LABEL_SCHEMA
    )
    eval_docs = documents(
        spark, ["I am Muslim.", "I am Buddhist.", "You grubnix!", "Grubnixes"]
    )

    def fit_and_predict(pairing):
        model = fit_toxicity(
            docs, labels_df, replace(SINGLE_PASS_CONFIG, pairing=pairing)
        )
        return [
            row[1]
            for row in collect_sorted_tuples(
                with_toxicity(eval_docs, model), "doc_id", "predicted"
            )
        ]

    assert fit_and_predict(pairing=0.0)[:3] == [1, 0, 1]
    assert fit_and_predict(pairing=SINGLE_PASS_CONFIG.pairing) == [0, 0, 1, 1]


def test_identity_term_repeated_across_sentences_is_not_flagged(spark):
    mentions = "A muslim came. The muslim left"
    toxic_texts = [f"{prose(n, 8)}. {mentions}. What a grubnix." for n in range(40)]
    benign_texts = [
        f"{prose(n, 8)}. A cook came. The maid left. What a day."
        for n in range(40, 100)
    ]
    labels_df = create_local_dataframe(
        spark, [(n, int(n < 40)) for n in range(100)], LABEL_SCHEMA
    )
    model = fit_toxicity(
        documents(spark, toxic_texts + benign_texts), labels_df, SINGLE_PASS_CONFIG
    )
    scored_df = with_toxicity(documents(spark, [mentions, "You grubnix!"]), model)
    assert collect_sorted_tuples(scored_df, "doc_id", "predicted") == [(0, 0), (1, 1)]


def test_repeated_stem_feature_requires_same_window_and_document(spark):
    spaced_texts = [f"grubs {'so ' * gap}Grubbing" for gap in (0, 99, 100)]
    docs = documents(spark, [*spaced_texts, "grubs", "grubs", None]).coalesce(1)
    scored_df = with_toxicity(docs, ToxicityModel(-4.0, {"grub-+": 8.0}))
    assert [
        row[1] for row in collect_sorted_tuples(scored_df, "doc_id", "predicted")
    ] == [1, 1, 0, 0, 0, 0]


def test_counterfactual_pairs_swap_only_whole_terms_within_a_sentence(spark):
    docs = documents(spark, ["No name here. Women and womenfolk sing.\nNor here", None])
    pairs = collect_sorted_tuples(
        build_counterfactual_pairs(docs, [("people", "women", "men")])
    )
    assert {sentence for sentence, _ in pairs} == {"Women and womenfolk sing"} and len(
        pairs
    ) == 2
    assert "people and womenfolk sing" in {swapped for _, swapped in pairs}


def test_handles_edge_case_rows_and_labels(spark):
    toxic_rows = [(n, f"{prose(n, 10)} grubnix") for n in range(6)]
    trailing_insult_row = (50, prose(50, 60_000) + " GRUBNIX")
    docs = with_clashing_columns(
        documents(spark, [*toxic_rows, trailing_insult_row, *edge_case_rows()])
    )
    label_rows = [(n, 1) for n in range(6)] + [
        (n, 0) for n in (0, 900, 903, 904, 906, 907, -908)
    ]
    labels_df = create_local_dataframe(
        spark, [*label_rows, (None, 1), (901, None), (902, 2), (77, 1)], LABEL_SCHEMA
    )
    scored_df = with_toxicity(
        docs, fit_toxicity(docs, with_clashing_columns(labels_df), SINGLE_PASS_CONFIG)
    )
    assert scored_df.columns == docs.columns
    rows = collect_sorted_tuples(scored_df, "doc_id", "score", "predicted")
    assert len(rows) == 19 and all(0 < score < 1 for _, score, _ in rows)
    assert [doc_id for doc_id, _, predicted in rows if predicted] == [
        0,
        1,
        2,
        3,
        4,
        5,
        50,
    ]


def test_empty_training_set_yields_zero_weight_model(spark):
    docs = documents(spark, ["anything"])
    model = fit_toxicity(
        docs.limit(0),
        create_local_dataframe(spark, [], LABEL_SCHEMA),
        SINGLE_PASS_CONFIG,
    )
    assert model == ToxicityModel(0.0, {})
    assert collect_sorted_values(
        with_toxicity(docs, model, cutoff=0.5), "predicted"
    ) == [1]
    assert with_toxicity(docs.limit(0), model).isEmpty()


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir)
    assert "Exchange" not in get_physical_plan(scored_df)
    labels_df = queries.read_table(spark, large_dir, "labels")
    outcomes = collect_sorted_tuples(
        scored_df.filter("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
    )
    true_positives, false_negatives, false_positives = (
        outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives / (true_positives + false_negatives) == pytest.approx(
        1, abs=0.07
    )
    assert true_positives / (true_positives + false_positives) == pytest.approx(
        1, abs=0.05
    )
