"""Alert investigation queries: user profiles, alert context, bursts and store reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions.decisions import alert_severity, is_flagged
from paysentry.functions.numbers import floor_div, indicator, sum_or_zero
from paysentry.functions.times import MICROS_PER_SECOND
from paysentry.operators.monitoring import filter_flagged
from paysentry.operators.ordered import with_running_aggregates

_WHOLE, _HEAD, _TAIL = range(3)


def user_risk_profile(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Summarize each user in either store: totals, time span, top location and flagged alerts."""
    per_location = transactions.groupBy("user_id", "location").agg(
        F.count("*").alias("total_transactions"),
        F.sum("transaction_amount").alias("total_amount"),
        F.count_if(is_flagged()).alias("fraud_count"),
        sum_or_zero("transaction_amount", is_flagged()).alias("fraud_amount"),
        F.max("fraud_score").alias("max_fraud_score"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    alert_flags = alerts.select(
        "user_id", indicator(is_flagged()).alias("flagged_alerts")
    )
    location_sort_key = F.when(
        F.col("location").isNotNull(),
        F.struct(-F.col("total_transactions"), "location"),
    )
    sum_cols = ["total_transactions", "total_amount", "fraud_count", "fraud_amount"]
    return (
        per_location.unionByName(alert_flags, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            *(sum_or_zero(name).alias(name) for name in sum_cols),
            F.max("max_fraud_score").alias("max_fraud_score"),
            F.min("first_event_time").alias("first_event_time"),
            F.max("last_event_time").alias("last_event_time"),
            F.min(location_sort_key)["location"].alias("usual_location"),
            sum_or_zero("flagged_alerts").alias("flagged_alerts"),
        )
    )


def reconcile_alerts(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return mismatches between the two stores by transaction id, classified in `finding`."""

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        payment = F.struct("user_id", "transaction_amount", "event_time")
        return df.select(
            "transaction_id",
            payment.alias(f"{prefix}_payment"),
            F.col("fraud_flag").alias(f"{prefix}_flag"),
            F.col("fraud_score").alias(f"{prefix}_score"),
        )

    def differs(field: str) -> Column:
        return F.col(f"transaction_{field}") != F.col(f"alert_{field}")

    finding = (
        F.when(
            F.col("alert_payment").isNull() & (F.col("transaction_flag") == 1),
            "missing_alert",
        )
        .when(F.col("transaction_payment").isNull(), "missing_transaction")
        .when(differs("payment"), "different_payment")
        .when(differs("flag") | differs("score"), "different_verdict")
    )
    return (
        select_with_prefix(transactions, "transaction")
        .join(select_with_prefix(alerts, "alert"), "transaction_id", "full")
        .select(
            "transaction_id",
            finding.alias("finding"),
            "transaction_score",
            "alert_score",
        )
        .filter(F.col("finding").isNotNull())
    )


def alert_bursts(alerts: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Sessionize each user's flagged alerts into bursts with no gap longer than `gap_seconds`.

    Alerts in the same `gap_seconds` time bucket always share a burst, so they are pre-aggregated.
    This bounds the rows per user, e.g. to 144 per day for a ten-minute gap.
    """
    time_bucket = floor_div(F.unix_seconds("event_time"), gap_seconds).alias("stretch")
    per_bucket = (
        filter_flagged(alerts)
        .groupBy("user_id", time_bucket)
        .agg(
            F.min("event_time").alias("burst_start"),
            F.max("event_time").alias("burst_end"),
            F.count("*").alias("alert_count"),
            F.sum("transaction_amount").alias("total_amount"),
            F.max("fraud_score").alias("max_fraud_score"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("stretch")
    gap = F.unix_micros("burst_start") - F.unix_micros(
        F.lag("burst_end").over(user_window)
    )
    return (
        per_bucket.withColumn(
            "starts_burst", indicator(gap > gap_seconds * MICROS_PER_SECOND)
        )
        .withColumn("burst", F.sum("starts_burst").over(user_window))
        .groupBy("user_id", "burst")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("alert_count").alias("alert_count"),
            F.sum("total_amount").alias("total_amount"),
            F.max("max_fraud_score").alias("max_fraud_score"),
            alert_severity(F.max("max_fraud_score")).alias("severity"),
        )
        .drop("burst")
    )


def alert_context(
    alerts: DataFrame, transactions: DataFrame, seconds: int = 600
) -> DataFrame:
    """Return the user's previous transaction and trailing `seconds` totals for each flagged alert.

    To avoid a range join, alerts are unioned with transactions as probe rows that read running
    aggregates from three timelines per user. `_WHOLE` provides the previous transaction. The other
    two are split into buckets of `seconds`: `_HEAD` gives the prefix sum of the alert's bucket,
    and `_TAIL` the suffix sum of the previous bucket. Older amounts therefore never enter the sum.
    """
    window_micros = seconds * MICROS_PER_SECOND
    timeline_id = F.col("lane")
    event_micros = F.unix_micros("event_time")
    is_unbounded = timeline_id == _WHOLE
    is_suffix = timeline_id == _TAIL
    timeline_ids = F.explode(F.lit([_WHOLE, _HEAD, _TAIL]))
    previous = F.struct("event_time", "id", "transaction_id", "location")
    history = transactions.withColumn("lane", timeline_ids).select(
        "user_id",
        "lane",
        event_micros.alias("moment"),
        "id",
        "transaction_amount",
        "fraud_flag",
        F.when(is_unbounded, previous).alias("previous"),
    )
    alert_probes = (
        filter_flagged(alerts)
        .withColumn("lane", timeline_ids)
        .withColumn(
            "moment",
            F.when(is_suffix, event_micros - window_micros).otherwise(event_micros),
        )
        .select("user_id", "lane", "moment", "id", "transaction_id")
    )
    timestamp = F.col("moment")
    is_history = F.col("transaction_id").isNull()
    time_bucket = F.when(~is_unbounded, floor_div(timestamp, window_micros))
    measures = {
        "recent_count": indicator(is_history),
        "recent_amount": F.col("transaction_amount"),
        "recent_fraud_count": indicator(is_flagged()),
    }
    # Only the suffix sum includes transactions with the same timestamp as the probe row.
    running_totals = with_running_aggregates(
        history.unionByName(alert_probes, allowMissingColumns=True).withColumn(
            "stride", time_bucket
        ),
        order_by=[
            F.when(is_suffix, -timestamp).otherwise(timestamp),
            is_history != is_suffix,
            "id",
        ],
        partition_by=["user_id", "lane", "stride"],
        sums=measures,
        maxima={"previous": F.col("previous")},
    )
    return (
        running_totals.filter(~is_history)
        .groupBy("transaction_id", "user_id")
        .agg(
            *(sum_or_zero(name, ~is_unbounded).alias(name) for name in measures),
            *(
                F.max("previous")[name].alias(f"previous_{name}")
                for name in ("transaction_id", "event_time", "location")
            ),
        )
    )
