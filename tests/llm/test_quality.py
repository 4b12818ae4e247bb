"""Tests for text statistics and robust covariance against Python and NumPy references."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from paysentry.llm import queries, queries_sql
from paysentry.llm.quality import drop_low_quality, evaluate_quality, text_statistics
from paysentry.llm.robust_covariance import chi_square_quantile, fit_robust_covariance
from paysentry.schemas import DOUBLE, LONG, build_schema
from paysentry.sources.tables import create_local_dataframe
from tests.llm.support import (
    documents,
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


def compute_text_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_robust_fit(points):
    """Compute a reference robust centre and covariance for 2D points by sorting all distances."""

    def squared_mahalanobis(centre, covariance):
        centred = points - centre
        return np.einsum("ni,ij,nj->n", centred, np.linalg.inv(covariance), centred)

    def estimate_moments(inliers, fraction):
        consistency_factor = fraction / (
            fraction + (1 - fraction) * np.log(1 - fraction)
        )
        return inliers.mean(axis=0), np.cov(
            inliers.T, bias=True
        ) * consistency_factor + np.eye(2)

    estimate = np.median(points, axis=0), np.eye(2)
    for _ in range(30):
        estimate = estimate_moments(
            points[np.argsort(squared_mahalanobis(*estimate))[: len(points) // 2]], 0.5
        )
    return estimate_moments(
        points[squared_mahalanobis(*estimate) <= -2 * np.log(0.025)], 0.975
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def test_text_statistics_match_python_reference(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a",
        "a a",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "A b c a b c",
    ]
    texts += [
        "x\n\nx\n \n \nx \nx\r\nx",
        "é\xa0😀 <#>\x0b&\x1cz\x85y\u2028z",
        prose(1, 20_000) * 2,
    ]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = collect_sorted_tuples(text_statistics(documents(spark, texts)), *columns)
    assert actual == [
        (doc_id, *compute_text_counts(text)) for doc_id, text in enumerate(texts)
    ]


@pytest.mark.usefixtures("as_at_scale")
def test_fit_is_robust_to_one_third_outliers_and_identical_points(spark):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([10, -5], [[100, 90], [90, 100]], 2_000)
    points = np.concatenate([inliers, rng.normal([40, -40], 1, (1_000, 2))])
    rows = [(1, point, n) for n, point in enumerate(points.tolist())] + [
        (2, [3.0, 4.0], 0)
    ] * 9
    df = create_local_dataframe(
        spark, rows, build_schema(cohort=LONG, point=ArrayType(DOUBLE), spread=LONG)
    )
    estimates = {
        row["cohort"]: row["estimate"]
        for row in collect_rows(fit_robust_covariance(df, 2))
    }
    centre, covariance = reference_robust_fit(points)
    assert centre == pytest.approx([10, -5], abs=1)
    assert estimates[1]["centre"] == pytest.approx(centre, abs=0.2)
    assert estimates[1]["precision"] == pytest.approx(
        np.linalg.inv(covariance).ravel(), rel=0.03
    )
    assert estimates[1]["log_determinant"] == pytest.approx(
        np.linalg.slogdet(covariance)[1], abs=0.03
    )
    assert estimates[2]["centre"] + estimates[2]["precision"] == pytest.approx(
        [3, 4, 1, 0, 0, 1]
    )


def test_filters_outliers_per_source_and_handles_edge_case_rows(spark):
    def make_tabular_text(seed):
        return prose(seed).replace(" ", " | ")

    rows = [(n, prose(n), "aa", "web") for n in range(80)]
    rows += [(n, make_tabular_text(n), "aa", "tables") for n in range(100, 140)]
    outliers = [
        (200, make_tabular_text(0), "aa", "web"),
        (201, prose(0), "aa", "tables"),
    ]
    outliers += [
        (202, make_tabular_text(1), "aa", "rare"),
        (203, make_tabular_text(2), "cc", "rare"),
    ]
    docs = with_clashing_columns(documents(spark, rows + outliers + edge_case_rows()))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    expected = [None, -908, *(row[0] for row in rows), 903, 904, 906, 907, 907]
    assert collect_sorted_values(filtered_df, "doc_id") == expected


@pytest.mark.parametrize(
    "texts", [[], ["too short"]], ids=["no rows", "nothing to fit"]
)
def test_handles_input_without_valid_documents(spark, texts):
    actual = collect_sorted_tuples(
        evaluate_quality(documents(spark, texts)), "base_failed", "distance", "kept"
    )
    assert actual == [(True, None, False)] * len(texts)


@pytest.mark.usefixtures("without_python")
def test_query_matches_reference_sql_and_labels(spark, data_dir):
    rows = collect_rows(queries.quality_verdicts(spark, data_dir).drop("distance"))
    verdicts = {row["doc_id"]: (row.pop("kept"), row["n_words"]) for row in rows}
    assert_same_rows(rows, run_sql(data_dir, queries_sql.TEXT_STATISTICS))
    labels = run_sql(data_dir, "SELECT doc_id, quality FROM labels")
    is_correct = [
        verdicts[r["doc_id"]][0] == r["quality"]
        for r in labels
        if verdicts[r["doc_id"]][1] >= 50
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) > 300
