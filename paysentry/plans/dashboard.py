"""Reports for the monitoring dashboard."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from paysentry.operators import monitoring, throughput
from paysentry.plans.export import CLOCK, read_table, stored_alerts, stored_transactions


def fraud_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK, hours: int = 24
) -> DataFrame:
    """Compute transaction and fraud counts, fraud rate and mean score for the lookback window."""
    return monitoring.fraud_kpis(stored_transactions(spark, data_dir), as_of, hours)


def hourly_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK, hours: int = 24
) -> DataFrame:
    """Count total and flagged transactions per clock hour in the lookback window."""
    return monitoring.hourly_stats(stored_transactions(spark, data_dir), as_of, hours)


def hourly_trend_chart(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK, hours: int = 12
) -> DataFrame:
    """Return the trend chart's data points in chronological order, with axis labels."""
    return monitoring.hourly_trend(stored_transactions(spark, data_dir), as_of, hours)


def alert_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK, hours: int = 24
) -> DataFrame:
    """Compute total and flagged alert counts and the mean flagged score for the lookback window."""
    return monitoring.alert_kpis(stored_alerts(spark, data_dir), as_of, hours)


def hourly_alert_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK, hours: int = 24
) -> DataFrame:
    """Count total and flagged alerts per clock hour in the lookback window."""
    return monitoring.hourly_alert_stats(stored_alerts(spark, data_dir), as_of, hours)


def fraud_count_by_user(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK, hours: int = 24
) -> DataFrame:
    """Rank all users with flagged alerts in the lookback window by flagged alert count."""
    return monitoring.fraud_count_by_user(stored_alerts(spark, data_dir), as_of, hours)


def high_risk_users(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CLOCK,
    hours: int = 24,
    n: int = 10,
) -> DataFrame:
    """Return the top `n` users by flagged alert count in the lookback window."""
    return monitoring.high_risk_users(stored_alerts(spark, data_dir), as_of, hours, n)


def location_share(
    spark: SparkSession, data_dir: str, n_recent: int = 50, n: int = 5
) -> DataFrame:
    """Return the top `n` locations and their shares among the latest `n_recent` flagged alerts."""
    return monitoring.location_share(stored_alerts(spark, data_dir), n_recent, n)


def location_share_all_time(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return the top `n` locations among all flagged alerts, as a baseline for `location_share`."""
    return monitoring.location_share(stored_alerts(spark, data_dir), None, n)


def health_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Compute health check metrics: 24-hour transaction volume and recent flagged alert counts."""
    stores = stored_transactions(spark, data_dir), stored_alerts(spark, data_dir)
    return monitoring.health_summary(*stores, as_of)


def processing_metrics(
    spark: SparkSession, data_dir: str, reset_at: datetime = CLOCK - timedelta(hours=24)
) -> DataFrame:
    """Compute the stored message count and mean processing time, overall and since `reset_at`."""
    return throughput.processing_metrics(
        read_table(spark, data_dir, "ingest_log"), reset_at
    )


def recent_transactions(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the latest `n` stored transactions."""
    return monitoring.recent_transactions(stored_transactions(spark, data_dir), n)


def recent_alerts(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the latest `n` stored alerts, flagged or not."""
    return monitoring.recent_alerts(stored_alerts(spark, data_dir), n)


def recent_fraud_alerts(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Return the latest `n` flagged alerts."""
    return monitoring.recent_fraud_alerts(stored_alerts(spark, data_dir), n)


def alert_feed(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the last `n` alerts by arrival order, with their severity."""
    return monitoring.alert_feed(stored_alerts(spark, data_dir), n)


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Compute all panels of the dashboard's initial view in one run."""
    stores = stored_transactions(spark, data_dir), stored_alerts(spark, data_dir)
    return monitoring.dashboard_snapshot(*stores, as_of)
