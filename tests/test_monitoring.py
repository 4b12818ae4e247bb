"""Tests for dashboard metric edge cases and physical plans."""

from datetime import datetime

from pyspark.sql import functions as F

from paysentry.functions.numbers import round_half_up
from paysentry.operators import monitoring, throughput
from paysentry.plans import dashboard, scoring
from paysentry.plans.export import CLOCK, TABLES
from tests.support import at, get_physical_plan, table, collect_sorted_tuples


def stored(spark, *rows):
    defaults = {"fraud_flag": 1, "fraud_score": 0.5, "event_time": at(1)}
    records = [
        defaults | {"transaction_id": f"t{n}", "id": n} | row
        for n, row in enumerate(rows)
    ]
    return table(spark, TABLES["stored_transactions"], records)


def test_metrics_are_zero_for_empty_tables(spark):
    empty_df = stored(spark)
    empty_log_df = table(spark, TABLES["ingest_log"], [])
    assert collect_sorted_tuples(monitoring.fraud_kpis(empty_df, CLOCK)) == [
        (0, 0, 0.0, 0.0, 24)
    ]
    assert collect_sorted_tuples(monitoring.alert_kpis(empty_df, CLOCK)) == [
        (0, 0, None)
    ]
    assert collect_sorted_tuples(
        monitoring.health_summary(empty_df, empty_df, CLOCK)
    ) == [(0, 0, 0)]
    assert collect_sorted_tuples(
        throughput.processing_metrics(empty_log_df, CLOCK)
    ) == [
        ("lifetime", 0, 0, False),
        ("since_reset", 0, 0, False),
    ]


def test_row_at_lookback_start_counts_as_fraud_but_not_in_total(spark):
    transactions_df = stored(
        spark, {"event_time": at(-1)}, {"event_time": at(0)}, {"event_time": at(1e6)}
    )
    assert collect_sorted_tuples(monitoring.fraud_kpis(transactions_df, CLOCK)) == [
        (1, 2, 200.0, 0.5, 24)
    ]


def test_hourly_stats_treats_naive_datetime_as_utc_with_custom_lookback(spark):
    transactions_df = stored(
        spark, *({"event_time": at(second)} for second in (3599, 3600, 10800))
    )
    hourly_df = monitoring.hourly_stats(
        transactions_df, datetime(2024, 1, 30, 4), hours=3
    )
    assert collect_sorted_tuples(hourly_df) == [(at(3600), 1, 1), (at(10800), 1, 1)]


def test_round_half_up_uses_scaled_floating_point_value(spark):
    values = [round_half_up(F.lit(value), 2) for value in (1.005, 0.125, -0.125)]
    assert tuple(spark.range(1).select(*values).first()) == (1.0, 0.13, -0.12)


def test_location_shares_are_computed_before_top_n_limit(spark):
    alerts_df = stored(spark, *({"location": name} for name in "fedcba"))
    shares = collect_sorted_tuples(
        monitoring.location_share(alerts_df), "location", "percentage"
    )
    assert shares == [(name, 16.7) for name in "abcde"]


def test_health_summary_counts_old_alerts_up_to_list_limit(spark):
    old_alerts_df = stored(spark, *[{"event_time": at(-7 * 86_400)}] * 60)
    assert collect_sorted_tuples(
        monitoring.health_summary(old_alerts_df, old_alerts_df, CLOCK)
    ) == [(0, 50, 0)]


def test_lookback_filter_is_pushed_down_to_scan(spark, tiny_dir):
    plan = get_physical_plan(dashboard.fraud_kpis(spark, tiny_dir))
    assert "GreaterThanOrEqual(event_time" in plan
    assert "struct<event_time:timestamp,fraud_flag:int,fraud_score:double>" in plan


def test_listing_and_scoring_jobs_do_not_shuffle(spark, tiny_dir):
    for job in (
        dashboard.recent_transactions,
        scoring.score_payments,
        scoring.explain_alerts,
    ):
        assert "Exchange" not in get_physical_plan(job(spark, tiny_dir))
