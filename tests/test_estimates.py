"""Approximate metrics stay within their error bounds relative to the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from paysentry.model.evaluation import approx_roc_curve
from paysentry.plans import analysis, analysis_sql, evaluation, evaluation_sql
from paysentry.schemas import DOUBLE, INT, build_schema
from paysentry.sources.tables import create_local_dataframe
from tests.newton import extract_labels, pairwise_auc
from tests.support import run_sql, collect_sorted_tuples


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, probabilities, sorted_values):
    assert list(estimates) == sorted(estimates)
    rank_tolerance = 0.001 * len(sorted_values) + 1
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= probability * len(sorted_values)
            <= max_rank + rank_tolerance
        )


def test_active_users(spark, folder):
    exact_rows = run_sql(folder, analysis_sql.EXACT_ACTIVE_USERS)
    result = collect_sorted_tuples(analysis.approx_active_users(spark, folder))
    for (*key, active, flagged), expected in zip(result, exact_rows, strict=True):
        assert key == [expected["grain"], expected["start"], expected["total"]]
        assert active == pytest.approx(expected["active"], rel=0.05, abs=2)
        assert flagged == pytest.approx(
            expected["flagged"], rel=0.05, abs=2 if expected["flagged"] else 0
        )


def test_score_quantiles(spark, folder):
    exact_rows = run_sql(folder, analysis_sql.SORTED_SCORES_PER_DATE_AND_TYPE)
    result = collect_sorted_tuples(analysis.approx_score_quantiles(spark, folder))
    for row, expected in zip(result, exact_rows, strict=True):
        assert row[:3] == (expected["date"], expected["type"], len(expected["scores"]))
        assert_quantiles(row[3:], (0.5, 0.9, 0.99), expected["scores"])


def test_ingest_lag(spark, folder):
    lags = defaultdict(list)
    for table_name in ("stored_transactions", "stored_alerts"):
        for row in run_sql(folder, f"FROM {table_name}"):
            hour = row["created_at"].replace(minute=0, second=0, microsecond=0)
            lag_ms = (row["created_at"] - row["event_time"]) / timedelta(milliseconds=1)
            lags[table_name, hour].append(int(lag_ms))
    result = collect_sorted_tuples(analysis.approx_ingest_lag(spark, folder))
    assert [row[:2] for row in result] == sorted(lags)
    for row in result:
        exact_lags = sorted(lags[row[:2]])
        assert row[2:5] == (
            len(exact_lags),
            sum(lag_ms > 600_000 for lag_ms in exact_lags),
            exact_lags[-1],
        )
        assert_quantiles(row[5:], (0.5, 0.95, 0.99), exact_lags)


def test_roc_curve(spark, folder):
    rows = run_sql(folder, evaluation_sql.SCORED_LABELS)
    scores = np.array([row["fraud_score"] for row in rows])
    labels = extract_labels(rows)
    curve = collect_sorted_tuples(evaluation.approx_roc_curve(spark, folder))
    indices, thresholds, fpr, tpr, auc_values = zip(*curve, strict=True)
    assert indices == tuple(range(len(curve))) and len(curve) <= 1003
    assert curve[0][1:4] == (None, 0.0, 0.0) and curve[-1][2:4] == (1.0, 1.0)
    assert all(higher > lower for higher, lower in pairwise(thresholds[1:]))
    for _, threshold, *rates, _ in curve[1:]:
        predictions = scores >= threshold
        assert rates == pytest.approx(
            [predictions[labels == label].mean() for label in (0, 1)], abs=0.001
        )
    assert set(auc_values) == {auc_values[0]} and auc_values[0] == pytest.approx(
        np.trapezoid(tpr, fpr)
    )
    assert auc_values[0] == pytest.approx(pairwise_auc(rows, scores), abs=0.002)


def test_roc_curve_requires_both_classes(spark):
    single_class_df = create_local_dataframe(
        spark, [(0, 0.2)], build_schema(fraud_label=INT, fraud_score=DOUBLE)
    )
    assert approx_roc_curve(single_class_df).isEmpty()
