"""Tests for cross-parsing against a brute-force reference and for language identification."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysentry.llm import queries
from paysentry.llm.language import (
    LanguageModel,
    fit_language_model,
    filter_by_language,
    with_language,
)
from paysentry.llm.suffix_automaton import SEGMENT_BYTES, SuffixAutomaton, count_phrases
from tests.llm.support import documents, edge_case_rows, prose, with_clashing_columns
from tests.support import (
    get_physical_plan,
    collect_rows,
    collect_sorted_tuples,
    collect_sorted_values,
)


def brute_force_phrase_count(text, exemplar):
    count = 0
    for start in range(0, len(text), SEGMENT_BYTES):
        remaining = text[start : start + SEGMENT_BYTES]
        while remaining:
            length = 1
            while length < len(remaining) and remaining[: length + 1] in exemplar:
                length += 1
            count, remaining = count + 1, remaining[length:]
    return count


def two_languages(spark):
    rows = [
        (n, prose(n, lang=lang), lang) for n, lang in enumerate(["aa"] * 9 + ["bb"] * 6)
    ]
    return documents(spark, [(*row, "web") for row in rows])


@given(st.text("abé", max_size=80), st.lists(st.text("abcé", max_size=40), max_size=5))
@settings(deadline=None, database=None)
def test_automaton_phrase_counts_match_brute_force(exemplar, texts):
    texts = [*texts, *(text * 20 for text in texts)]
    counts = count_phrases(
        pa.array(texts, pa.string()), [SuffixAutomaton(exemplar.encode())]
    )
    expected = [
        brute_force_phrase_count(text.encode(), exemplar.encode()) for text in texts
    ]
    assert counts[:, 0].tolist() == expected


def test_identifies_language_of_held_out_documents(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "lang"
    )
    predictions_df = queries.predict_languages(spark, data_dir)
    assert "Exchange" not in get_physical_plan(predictions_df)
    rows = collect_rows(predictions_df.join(labels_df, "doc_id"))
    is_correct = [row["lang"] == row["lang_pred"] for row in rows if row["held_out"]]
    assert len(is_correct) > 200 and sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_exemplars_are_bounded_and_independent_of_partitioning(spark):
    limits = {"sample_documents": 5, "total_bytes": 1_000}
    model = fit_language_model(two_languages(spark), **limits)
    assert [(lang, len(text)) for lang, text in model.exemplars.items()] == [
        ("aa", 500),
        ("bb", 500),
    ]
    assert fit_language_model(two_languages(spark).coalesce(1), **limits) == model


def test_handles_edge_case_rows(spark):
    mixed_language_row = (1, prose(1, 2_000) + prose(2, 20_000, "bb"), "aa", "web")
    docs = with_clashing_columns(
        documents(spark, [mixed_language_row, (2, "霧雨"), *edge_case_rows()])
    )
    model = fit_language_model(
        two_languages(spark).union(documents(spark, edge_case_rows()))
    )
    assert collect_sorted_tuples(
        with_language(docs, model).filter("doc_id != 2"), "doc_id", "lang_pred"
    ) == [
        *[
            (-908, "aa"),
            (-908, "und"),
            (1, "bb"),
            (900, "und"),
            (901, "und"),
            (902, "und"),
        ],
        *[(n, "aa") for n in (903, 904, 906, 907, 907)],
    ]
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns and set(
        collect_sorted_values(filtered_df, "score")
    ) == {"extra"}
    assert collect_sorted_values(filtered_df, "doc_id") == [
        None,
        -908,
        1,
        903,
        904,
        906,
        907,
        907,
    ]
    assert collect_sorted_values(
        filter_by_language(docs, model, wanted=["bb"]), "doc_id"
    ) == [1]


def test_ties_and_missing_training_data(spark):
    docs = documents(spark, ["ab"])
    tied_df = with_language(docs, LanguageModel({"zz": b" ab ", "aa": b" ab "}))
    assert collect_sorted_tuples(tied_df, "lang_pred", "score") == [
        ("zz", pytest.approx(0.5, abs=0.001))
    ]
    untrained_model = fit_language_model(docs.withColumn("lang", F.lit(None)))
    assert collect_sorted_tuples(
        with_language(docs, untrained_model), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert with_language(docs.limit(0), fit_language_model(docs.limit(0))).isEmpty()
