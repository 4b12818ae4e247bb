"""Dashboard metrics computed from the transaction and alert stores.

Lookback windows have no upper bound, so future-dated rows are included. The lower bound is
exclusive for totals but inclusive for fraud counts and mean scores. Existing dashboards depend on
this behavior, even though it allows the fraud rate to exceed 100%.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions.decisions import alert_severity, is_flagged
from paysentry.functions.fields import location_label
from paysentry.functions.numbers import (
    indicator,
    percentage,
    ratio_or_zero,
    round_half_up,
    sum_or_zero,
)
from paysentry.functions.times import (
    HOUR,
    format_12_hour_time,
    hours_before,
    period_start,
    format_utc_timestamp,
)
from paysentry.operators.ordered import latest, top_n, with_row_number
from paysentry.session import truncate_lineage

KPI_MEASURES = ("transactions", "frauds", "score_sum")


def filter_lookback(
    df: DataFrame, as_of: datetime, hours: int, inclusive: bool = True
) -> DataFrame:
    """Filter to rows whose `event_time` is no more than `hours` before `as_of`.

    Stores are partitioned by `event_date`, so filter on it too, if present, for partition pruning.
    """
    event_time = F.col("event_time")
    cutoff = hours_before(as_of, hours)
    if "event_date" in df.columns:
        df = df.filter(F.col("event_date") >= cutoff.date())
    return df.filter(event_time >= cutoff if inclusive else event_time > cutoff)


def filter_flagged(df: DataFrame) -> DataFrame:
    """Filter to rows flagged as fraud."""
    return df.filter(is_flagged())


def with_kpi_measures(df: DataFrame) -> DataFrame:
    """Add the per-row KPI measures, which can be pre-aggregated by event time."""
    values = F.lit(1), indicator(is_flagged()), F.col("fraud_score")
    return df.withColumns(dict(zip(KPI_MEASURES, values, strict=True)))


def kpi_columns(
    total: Column,
    frauds: Column,
    score_sum: Column,
    scores: Column,
    rounded: bool = True,
) -> list[Column]:
    """Build the four KPI columns from summed measures. An undefined rate or mean defaults to 0."""
    rate = percentage(frauds, total)
    mean_score = ratio_or_zero(score_sum, scores)
    return [
        total.alias("total_transactions"),
        frauds.alias("fraud_detected"),
        (round_half_up(rate, 2) if rounded else rate).alias("fraud_rate"),
        (round_half_up(mean_score, 3) if rounded else mean_score).alias(
            "average_fraud_score"
        ),
    ]


def aggregate_kpis(measures_df: DataFrame, as_of: datetime, hours: int) -> DataFrame:
    """Aggregate the output of `with_kpi_measures` into a single row of KPIs."""
    after_cutoff = F.col("event_time") > hours_before(as_of, hours)
    kpis = kpi_columns(
        total=sum_or_zero("transactions", after_cutoff),
        frauds=sum_or_zero("frauds"),
        score_sum=F.sum("score_sum"),
        scores=F.sum("transactions"),
    )
    return filter_lookback(measures_df, as_of, hours).agg(
        *kpis, F.lit(hours).alias("time_range_hours")
    )


def aggregate_hourly_trend(
    measures_df: DataFrame, as_of: datetime, hours: int
) -> DataFrame:
    """Aggregate the output of `with_kpi_measures` into hourly transaction and fraud counts."""
    return (
        filter_lookback(measures_df, as_of, hours)
        .groupBy(period_start("event_time", HOUR).alias("hour_start"))
        .agg(
            F.sum("transactions").alias("total_transactions"),
            F.sum("frauds").alias("fraud_count"),
        )
    )


def fraud_kpis(transactions: DataFrame, as_of: datetime, hours: int = 24) -> DataFrame:
    """Compute the transaction count, fraud count, fraud rate and mean score in a single scan."""
    return aggregate_kpis(with_kpi_measures(transactions), as_of, hours)


def hourly_stats(
    transactions: DataFrame, as_of: datetime, hours: int = 24
) -> DataFrame:
    """Count total and flagged transactions per clock hour, omitting hours with no rows."""
    return aggregate_hourly_trend(with_kpi_measures(transactions), as_of, hours)


def hourly_trend(
    transactions: DataFrame, as_of: datetime, hours: int = 12
) -> DataFrame:
    """Return `hourly_stats` sorted by hour, with 12-hour clock labels for charting."""
    per_hour = hourly_stats(transactions, as_of, hours)
    return per_hour.withColumn("label", format_12_hour_time("hour_start")).orderBy(
        "hour_start"
    )


def hourly_alert_stats(
    alerts: DataFrame, as_of: datetime, hours: int = 24
) -> DataFrame:
    """Count total and flagged alerts per clock hour."""
    per_hour = hourly_stats(alerts, as_of, hours)
    return per_hour.withColumnRenamed("total_transactions", "total_alerts")


def alert_kpis(alerts: DataFrame, as_of: datetime, hours: int = 24) -> DataFrame:
    """Return one row with the alert count, flagged alert count and mean score of flagged alerts."""
    return filter_lookback(alerts, as_of, hours).agg(
        F.count_if(F.col("event_time") > hours_before(as_of, hours)).alias(
            "alert_count"
        ),
        F.count_if(is_flagged()).alias("flagged_alert_count"),
        F.avg(F.when(is_flagged(), F.col("fraud_score"))).alias("average_alert_score"),
    )


def fraud_count_by_user(
    alerts: DataFrame, as_of: datetime, hours: int = 24
) -> DataFrame:
    """Rank every user with flagged alerts by their count, storing the rank in `place`."""
    user_counts = truncate_lineage(_count_flagged_per_user(alerts, as_of, hours))
    return with_row_number(user_counts, "place", _risk_sort_order())


def high_risk_users(
    alerts: DataFrame, as_of: datetime, hours: int = 24, n: int = 10
) -> DataFrame:
    """Return the top `n` users by flagged alert count."""
    return top_n(_count_flagged_per_user(alerts, as_of, hours), n, _risk_sort_order())


def recent_transactions(transactions: DataFrame, n: int = 100) -> DataFrame:
    """Return the latest `n` transactions by event time."""
    return latest(transactions, n, "event_time", "transaction_id")


def recent_alerts(alerts: DataFrame, n: int = 100) -> DataFrame:
    """Return the latest `n` alerts by event time, whether flagged or not."""
    return latest(alerts, n, "event_time", "transaction_id")


def recent_fraud_alerts(alerts: DataFrame, n: int = 50) -> DataFrame:
    """Return the latest `n` flagged alerts, with no lookback limit."""
    return recent_alerts(filter_flagged(alerts), n)


def alert_feed(alerts: DataFrame, n: int = 20) -> DataFrame:
    """Return the `n` most recently inserted alerts with their severity."""
    return latest(alerts, n, "id").select(
        "place",
        "transaction_id",
        "user_id",
        "event_time",
        "transaction_amount",
        "fraud_score",
        alert_severity(F.col("fraud_score")).alias("severity"),
        "location",
    )


def rank_top_locations(alerts: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` locations by alert count, each with its percentage of all given alerts.

    The rollup computes the grand total in the same pass, as a null-location row that always ranks
    first.
    """
    count = F.col("alert_count")
    locations = alerts.select(location_label())
    counts = locations.rollup("location").agg(F.count("*").alias("alert_count"))
    total = F.first(count).over(Window.orderBy("place"))
    return (
        top_n(counts, n + 1, [count.desc(), "location"])
        .withColumn("percentage", round_half_up(percentage(count, total), 1))
        .withColumn("place", F.col("place") - 1)
        .filter("place > 0")
    )


def location_share(alerts: DataFrame, recent: int | None = 50, n: int = 5) -> DataFrame:
    """Return the top locations among the latest `recent` flagged alerts (all of them if `None`)."""
    flagged = (
        filter_flagged(alerts)
        if recent is None
        else recent_fraud_alerts(alerts, recent)
    )
    return rank_top_locations(flagged, n)


def health_summary(
    transactions: DataFrame, alerts: DataFrame, as_of: datetime, recent: int = 50
) -> DataFrame:
    """Return one row with the 24-hour volume, review list size and 24-hour flagged alert count."""
    volume = (
        filter_lookback(transactions, as_of, 24, inclusive=False)
        .agg(F.count("*"))
        .scalar()
    )
    flagged_counts = filter_flagged(alerts).agg(
        F.least(F.count("*"), F.lit(recent)).alias("recent_fraud_alerts"),
        F.count_if(F.col("event_time") >= hours_before(as_of, 24)).alias(
            "flagged_alerts_24h"
        ),
    )
    return flagged_counts.select(volume.alias("total_transactions_24h"), "*")


def store_trend(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute hourly transaction, fraud and alert counts and mean score over the full history."""
    combined = with_kpi_measures(transactions).unionByName(
        alerts.select("event_time", F.lit(1).alias("alerts")), allowMissingColumns=True
    )
    return combined.groupBy(period_start("event_time", HOUR).alias("hour_start")).agg(
        F.count("transactions").alias("total_transactions"),
        sum_or_zero("frauds").alias("fraud_count"),
        F.avg("score_sum").alias("average_fraud_score"),
        F.count("alerts").alias("alert_count"),
    )


def dashboard_snapshot(
    transactions: DataFrame, alerts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the dashboard's overview panels, with one row per `panel`, `item` and `metric`."""
    hour_label = F.substring_index(format_utc_timestamp("hour_start"), ":", 2)
    flagged = truncate_lineage(recent_fraud_alerts(alerts, 50))
    locations = rank_top_locations(flagged)
    panels = [
        _unpivot_panel(
            "kpis",
            fraud_kpis(transactions, as_of),
            F.lit("all"),
            [
                "total_transactions",
                "fraud_detected",
                "fraud_rate",
                "average_fraud_score",
            ],
        ),
        _unpivot_panel(
            "hours",
            hourly_stats(transactions, as_of, hours=12),
            hour_label,
            ["total_transactions", "fraud_count"],
        ),
        _unpivot_panel(
            "alerts",
            flagged.filter("place <= 20"),
            F.col("transaction_id"),
            ["fraud_score"],
        ),
        _unpivot_panel(
            "locations", locations, F.col("location"), ["alert_count", "percentage"]
        ),
        _unpivot_panel(
            "users",
            high_risk_users(alerts, as_of, n=5),
            F.col("user_id"),
            ["fraud_count"],
        ),
    ]
    return reduce(DataFrame.unionByName, panels)


def _unpivot_panel(
    name: str, report: DataFrame, item: Column, metrics: Sequence[str]
) -> DataFrame:
    metric_cols = [F.col(metric).cast("double") for metric in metrics]
    wide = report.select(F.lit(name).alias("panel"), item.alias("item"), *metric_cols)
    return wide.unpivot(["panel", "item"], list(metrics), "metric", "figure")


def _count_flagged_per_user(
    alerts: DataFrame, as_of: datetime, hours: int
) -> DataFrame:
    flagged = filter_flagged(filter_lookback(alerts, as_of, hours))
    return flagged.groupBy("user_id").agg(F.count("*").alias("fraud_count"))


def _risk_sort_order() -> list[Column]:
    return [-F.col("fraud_count"), F.col("user_id")]
