"""Loader throughput and processing time metrics, computed from the ingest log.

Each log entry represents one message, unless a `messages` column provides the count.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions.numbers import sum_or_zero, truncating_div
from paysentry.functions.times import HOUR, as_utc, period_start
from paysentry.schemas import LONG, TIME, build_schema
from paysentry.settings import ALERTS_TOPIC, TRANSACTIONS_TOPIC

SLOW_MESSAGE_MS = 100

STORED_ENTRY = build_schema(
    entry_id=LONG, logged_at=TIME, messages=LONG, elapsed_ms=LONG
)


def stored_entries(log: DataFrame) -> DataFrame:
    """Return the log entries for stored messages of all topics, with the `STORED_ENTRY` schema."""
    message_count = (
        F.col("messages") if "messages" in log.columns else F.lit(1).cast("long")
    )
    stored = log.filter(F.col("outcome") == "stored")
    return stored.select(
        "entry_id", "logged_at", message_count.alias("messages"), "elapsed_ms"
    )


def processing_metrics(log: DataFrame, reset_at: datetime) -> DataFrame:
    """Return the message count and mean processing time per scope: `lifetime` and `since_reset`."""

    def metrics(scope: str, condition: Column) -> Column:
        message_count = sum_or_zero("messages", condition)
        mean_ms = _mean_ms(sum_or_zero("elapsed_ms", condition), message_count)
        return F.struct(F.lit(scope).alias("scope"), *_figures(message_count, mean_ms))

    scopes = F.array(
        metrics("lifetime", F.lit(True)),
        metrics("since_reset", F.col("logged_at") >= as_utc(reset_at)),
    )
    return (
        stored_entries(log)
        .distinct()
        .agg(scopes.alias("scopes"))
        .select(F.inline("scopes"))
    )


def deployment_metrics(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row of stored counts and mean processing time for a deployment's two loaders."""
    message_count = sum_or_zero("messages")
    elapsed_ms = sum_or_zero("elapsed_ms")
    processed_count, mean_ms, warning = _figures(
        message_count, _mean_ms(elapsed_ms, message_count)
    )
    return log.filter(F.col("outcome") == "stored").agg(
        sum_or_zero("messages", F.col("topic") == TRANSACTIONS_TOPIC).alias(
            "transactions_stored"
        ),
        sum_or_zero("messages", F.col("topic") == ALERTS_TOPIC).alias("alerts_stored"),
        processed_count,
        elapsed_ms.alias("total_time_ms"),
        mean_ms,
        warning,
        F.lit("HEALTHY").alias("status"),
        F.lit(as_utc(as_of)).alias("last_updated"),
    )


def hourly_totals(entries: DataFrame) -> DataFrame:
    """Sum log entries per clock hour. The result can be re-aggregated with additional entries."""
    return entries.groupBy(period_start("logged_at", HOUR).alias("logged_at")).agg(
        F.sum("messages").alias("messages"),
        sum_or_zero("elapsed_ms").alias("elapsed_ms"),
    )


def hourly_processing_metrics(totals: DataFrame) -> DataFrame:
    """Compute hourly and running message counts and mean processing times from `hourly_totals`."""
    message_count = F.col("messages")
    elapsed_ms = F.col("elapsed_ms")
    running_window = Window.orderBy("logged_at")
    running_messages = F.sum(message_count).over(running_window)
    return totals.select(
        F.col("logged_at").alias("hour_start"),
        *_figures(message_count, _mean_ms(elapsed_ms, message_count)),
        running_messages.alias("running_messages"),
        _mean_ms(F.sum(elapsed_ms).over(running_window), running_messages).alias(
            "running_time_ms"
        ),
    )


def _mean_ms(elapsed_ms: Column, message_count: Column) -> Column:
    return truncating_div(elapsed_ms, F.greatest(message_count, F.lit(1)))


def _figures(message_count: Column, mean_ms: Column) -> list[Column]:
    return [
        message_count.alias("messages_processed"),
        mean_ms.alias("processing_time_ms"),
        (mean_ms > SLOW_MESSAGE_MS).alias("warning"),
    ]
