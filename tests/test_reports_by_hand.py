"""Tests for reports on small synthetic datasets with hand-computed expected results."""

import json
from datetime import date
from math import log

import pytest
from pyspark.sql import functions as F

from paysentry.model.diagnostics import score_drift
from paysentry.model.evaluation import threshold_sweep
from paysentry.model.logistic import TERM_SCHEMA, FraudModel
from paysentry.operators import history, investigation, trends, uniqueness
from paysentry.plans.export import TABLES
from paysentry.schemas import DOUBLE, INT, NUMERIC_FEATURES, build_schema
from paysentry.sources.tables import create_local_dataframe
from tests.support import at, table, collect_sorted_tuples

SECONDS_PER_DAY = 86_400


def stored(spark, *rows):
    """Build stored transactions from (transaction ID, second, overrides), flagged by default."""
    defaults = {
        "user_id": "u",
        "transaction_amount": 1.0,
        "fraud_flag": 1,
        "fraud_score": 0.7,
    }
    records = [
        {
            "transaction_id": transaction_id,
            "id": row_id,
            "event_time": at(second),
            "created_at": at(second),
        }
        | defaults
        | overrides
        for row_id, (transaction_id, second, overrides) in enumerate(rows)
    ]
    return table(spark, TABLES["stored_transactions"], records)


def test_alert_context(spark):
    transactions_df = stored(
        spark,
        ("too old", 399.999999, {"transaction_amount": 1e30}),
        ("at the edge", 400, {"transaction_amount": 2.0}),
        ("tie, lower id", 999, {"transaction_amount": 4.0, "fraud_flag": 2}),
        (
            "tie, higher id",
            999,
            {"transaction_amount": 8.0, "fraud_flag": 0, "location": "Oslo"},
        ),
        ("same moment", 1000, {"transaction_amount": 16.0}),
    )
    alerts_df = stored(
        spark,
        ("a", 1000, {}),
        ("b", 9000, {}),
        ("c", 0, {}),
        ("d", 1000, {"fraud_flag": 0}),
    )
    assert collect_sorted_tuples(
        investigation.alert_context(alerts_df, transactions_df)
    ) == [
        ("a", "u", 3, 14.0, 1, "tie, higher id", at(999), "Oslo"),
        ("b", "u", 0, 0.0, 0, "same moment", at(1000), None),
        ("c", "u", 0, 0.0, 0, None, None, None),
    ]


def test_recent_amount_keeps_precision_with_large_history(spark):
    old_transaction_df = stored(spark, ("old", 0, {"transaction_amount": 1e9}))
    history_df = old_transaction_df.withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    )
    transactions_df = history_df.union(
        stored(spark, ("recent", 700, {"transaction_amount": 19.99}))
    )
    context_df = investigation.alert_context(
        stored(spark, ("a", 800, {})), transactions_df
    )
    assert collect_sorted_tuples(context_df, "recent_count", "recent_amount") == [
        (1, 19.99)
    ]


def test_alert_bursts(spark):
    alerts_df = stored(
        spark,
        ("a", 0, {"fraud_score": 0.9}),
        ("b", 600, {"transaction_amount": 2.0}),
        ("unflagged bridge", 900, {"fraud_flag": 0}),
        ("c", 1200.5, {"fraud_score": 0.91}),
        ("d", 1, {"user_id": "U"}),
    )
    assert collect_sorted_tuples(investigation.alert_bursts(alerts_df)) == [
        ("U", at(1), at(1), 1, 1.0, 0.7, "medium"),
        ("u", at(0), at(600), 2, 3.0, 0.9, "medium"),
        ("u", at(1200.5), at(1200.5), 1, 1.0, 0.91, "high"),
    ]


def test_alert_budget_cutoffs(spark):
    scores = [0.95, 0.8, 0.6, 0.6, *[0.1] * 17]
    transactions_df = stored(
        spark, *((str(n), 0, {"fraud_score": s}) for n, s in enumerate(scores))
    )
    day = date(2024, 1, 30)
    assert collect_sorted_tuples(trends.alert_budget_cutoffs(transactions_df)) == [
        (day, 1, 21, 0.95, 1, 2, 1),
        (day, 5, 21, 0.8, 2, 2, 1),
        (day, 10, 21, 0.6, 4, 2, 1),
    ]


@pytest.fixture
def over_a_day(spark):
    """Return a flagged row, a row arriving over a day late, and a row exactly 24h after the first."""
    return stored(
        spark,
        ("a", 0, {"fraud_score": 0.75}),
        ("late", -2 * SECONDS_PER_DAY, {"created_at": at(60)}),
        ("b", SECONDS_PER_DAY, {"fraud_flag": 0, "fraud_score": 0.25}),
    )


def test_kpi_history(over_a_day):
    rows = collect_sorted_tuples(
        history.kpi_history(over_a_day, at(-3600), at(SECONDS_PER_DAY + 3600))
    )
    kpis_by_hour = {row[0]: row[1:] for row in rows}
    assert len(kpis_by_hour) == 27
    assert kpis_by_hour[at(-3600)] == (0, 0, 0.0, 0.0)
    assert (
        kpis_by_hour[at(0)]
        == kpis_by_hour[at(SECONDS_PER_DAY - 3600)]
        == (1, 1, 100.0, 0.75)
    )
    assert kpis_by_hour[at(SECONDS_PER_DAY)] == (1, 1, 100.0, 0.5)
    assert kpis_by_hour[at(SECONDS_PER_DAY + 3600)] == (1, 0, 0.0, 0.25)


def test_kpis_after_each_insert(over_a_day):
    assert collect_sorted_tuples(history.kpis_after_each_insert(over_a_day)) == [
        ("a", at(0), 1, 1, 100.0, 0.75),
        ("b", at(SECONDS_PER_DAY), 1, 1, 100.0, 0.5),
        ("late", at(60), 1, 1, 100.0, 0.75),
    ]


def test_reconcile_alerts(spark):
    transactions_df = stored(
        spark,
        *((transaction_id, 0, {}) for transaction_id in "abcd"),
        ("unflagged", 0, {"fraud_flag": 0}),
    )
    alerts_df = stored(
        spark,
        ("b", 1, {"fraud_score": 0.8}),
        ("c", 0, {"fraud_flag": 2}),
        ("d", 0, {}),
        ("D", 0, {"fraud_flag": 0}),
    )
    assert collect_sorted_tuples(
        investigation.reconcile_alerts(transactions_df, alerts_df)
    ) == [
        ("D", "missing_transaction", None, 0.7),
        ("a", "missing_alert", 0.7, None),
        ("b", "different_payment", 0.7, 0.8),
        ("c", "different_verdict", 0.7, 0.7),
    ]


def test_user_risk_profile(spark):
    transactions_df = stored(
        spark,
        ("a", 5, {"location": "b", "transaction_amount": -3.0}),
        ("b", 9, {"location": "B", "fraud_flag": 2, "fraud_score": 0.9}),
        ("c", 1, {}),
        ("d", 2, {"fraud_flag": 0}),
    )
    alerts_df = stored(spark, ("a", 5, {}), ("x", 0, {"user_id": "v", "fraud_flag": 0}))
    assert collect_sorted_tuples(
        investigation.user_risk_profile(transactions_df, alerts_df)
    ) == [
        ("u", 4, 0.0, 2, -2.0, 0.9, at(1), at(9), "B", 1),
        ("v", 0, 0.0, 0, 0.0, None, None, None, None, 0),
    ]


def test_score_drift(spark):
    def make_payments(*risk_scores):
        default_features = dict.fromkeys(NUMERIC_FEATURES, 0)
        rows = [
            default_features | {"risk_score": risk, "event_time": at(0)}
            for risk in risk_scores
        ]
        return table(spark, TABLES["payments"], rows)

    # The model maps risk scores of 0 and 1 to fraud scores of 1/2 and 3/4.
    model = FraudModel(
        "odds",
        create_local_dataframe(spark, [("risk_score", None, log(3))], TERM_SCHEMA),
    )
    ((day, *metrics),) = collect_sorted_tuples(
        score_drift(make_payments(1.0, 1.0, None), make_payments(0.0, 0.0), model)
    )
    assert day == date(2024, 1, 30)
    assert metrics == pytest.approx([2, 0.75, 1.0, 2 * (3 / 12 - 1 / 12) * log(3)])


def test_threshold_sweep(spark):
    schema = build_schema(
        fraud_label=INT, fraud_score=DOUBLE, transaction_amount=DOUBLE
    )
    scored_df = create_local_dataframe(
        spark, [(1, 0.6, 10.0), (1, 0.3, -4.0), (0, 0.57, 1.0)], schema
    )
    sweep = {
        row[0]: row[1:] for row in collect_sorted_tuples(threshold_sweep(scored_df))
    }
    assert list(sweep) == list(range(1, 100))
    assert sweep[1] == sweep[29] == (2, 1, 0, 0, 2 / 3, 1.0, 6.0)
    assert sweep[30] == sweep[56] == (1, 1, 1, 0, 0.5, 0.5, 10.0)
    assert sweep[57] == sweep[59] == (1, 0, 1, 1, 1.0, 0.5, 10.0)
    assert sweep[60] == sweep[99] == (0, 0, 2, 1, None, 0.0, 0.0)


def test_scored_message_outcomes(spark):
    def make_payload(transaction_id, **overrides):
        required_fields = [
            "User_ID",
            "Transaction_Amount",
            "event_time",
            "fraud_flag",
            "fraud_score",
        ]
        return json.dumps(
            dict.fromkeys(required_fields, "1")
            | {"Transaction_ID": transaction_id}
            | overrides
        )

    messages = [
        ("fraud_alerts", make_payload("a", fraud_flag=None)),
        ("fraud_alerts", make_payload("a")),
        ("fraud_alerts", make_payload("a")),
        ("fraud_alerts", make_payload("known")),
        ("fraud_alerts", make_payload("known ")),
        ("elsewhere", make_payload("a")),
    ]
    rows = [
        {"message_id": n, "topic": t, "payload": p} for n, (t, p) in enumerate(messages)
    ]
    tables_by_topic = {"fraud_alerts": stored(spark, ("known", 0, {}))}
    outcomes_df = uniqueness.classify_messages(
        table(spark, TABLES["scored_messages"], rows), tables_by_topic
    )
    assert collect_sorted_tuples(
        outcomes_df, "message_id", "outcome", "missing_fields", "kept_message_id"
    ) == [
        (0, "rejected", ["fraud_flag"], None),
        (1, "inserted", [], 1),
        (2, "repeat", [], 1),
        (3, "already_stored", [], None),
        (4, "inserted", [], 4),
        (5, "ignored", [], None),
    ]
