"""Analysis and investigation reports over the full history of the stores."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from paysentry.operators import history, investigation, trends
from paysentry.plans.export import (
    CLOCK,
    STORE_TABLES,
    TRAFFIC_START,
    read_table,
    stored_alerts,
    stored_transactions,
)


def kpi_history(
    spark: SparkSession,
    data_dir: str,
    start: datetime = TRAFFIC_START + timedelta(hours=1),
    end: datetime = CLOCK,
    hours: int = 24,
) -> DataFrame:
    """Compute point-in-time KPIs at each hour boundary."""
    return history.kpi_history(stored_transactions(spark, data_dir), start, end, hours)


def kpi_push_replay(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Replay the KPI update pushed after each transaction insert."""
    return history.kpis_after_each_insert(stored_transactions(spark, data_dir), hours)


def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and flagged amount by type, device, location and merchant category."""
    return trends.fraud_rate_by_segment(stored_transactions(spark, data_dir))


def daily_location_share(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the top `n` alert locations per day, with their shares and high-severity counts."""
    return trends.daily_location_share(stored_alerts(spark, data_dir), n)


def alert_budget_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily score cutoffs for review budgets of 1%, 5% and 10%."""
    return trends.alert_budget_cutoffs(stored_transactions(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active and flagged users per hour, per day and overall."""
    return trends.approx_active_users(stored_transactions(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles per day and transaction type."""
    return trends.approx_score_quantiles(stored_transactions(spark, data_dir))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly ingestion lag quantiles for each store."""
    stores = {name: read_table(spark, data_dir, name) for name in STORE_TABLES.values()}
    return trends.approx_ingest_lag(stores)


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's stored transactions and alerts."""
    stores = stored_transactions(spark, data_dir), stored_alerts(spark, data_dir)
    return investigation.user_risk_profile(*stores)


def reconcile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discrepancies between the transaction and alert stores."""
    stores = stored_transactions(spark, data_dir), stored_alerts(spark, data_dir)
    return investigation.reconcile_alerts(*stores)


def alert_context(
    spark: SparkSession, data_dir: str, lookback_seconds: int = 600
) -> DataFrame:
    """Summarize the user's activity leading up to each flagged alert."""
    stores = stored_alerts(spark, data_dir), stored_transactions(spark, data_dir)
    return investigation.alert_context(*stores, lookback_seconds)


def alert_bursts(
    spark: SparkSession, data_dir: str, gap_seconds: int = 600
) -> DataFrame:
    """Sessionize each user's flagged alerts into bursts."""
    return investigation.alert_bursts(stored_alerts(spark, data_dir), gap_seconds)
