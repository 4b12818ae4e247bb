"""Per-user rolling features and the weekend indicator."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.functions.numbers import indicator, ratio_or_zero
from paysentry.functions.times import (
    HOUR,
    event_date,
    is_weekend,
    period_start,
    utc_date,
)
from paysentry.operators.frames import WindowFrame, with_trailing_sums
from paysentry.settings import DEPLOYED, TRIGGER_SECONDS, ScoringRules

# Payments near the end of a time block are copied into the next so frames can span the boundary.
ROLLING_FEATURES_SQL = """
WITH timed AS (SELECT *, unix_seconds(event_time) AS _second FROM {payments}),
blocks AS (
    SELECT *, posexplode(array_distinct(array(
        floor(_second / {block_seconds}), floor((_second + {frame_seconds}) / {block_seconds})
    ))) AS (_lent, _block)
    FROM timed
),
featured AS (
    SELECT *,
           coalesce(avg(transaction_amount) OVER frame, 0) AS avg_transaction_amount_10m,
           count_if(risk_score >= {high_risk}) OVER frame AS failed_transaction_count_10m
    FROM blocks
    WINDOW frame AS (
        PARTITION BY user_id, _block ORDER BY _second
        RANGE BETWEEN {frame_seconds} PRECEDING AND CURRENT ROW
    )
)
SELECT * EXCEPT (_second, _lent, _block) FROM featured WHERE _lent = 0
"""


def frame_measures(rules: ScoringRules) -> dict[str, Column]:
    """Return the per-payment measures to sum over each window frame."""
    amount = F.col("transaction_amount")
    return {
        "payments": F.lit(1),
        "amounts": indicator(amount.isNotNull()),
        "amount_sum": F.coalesce(amount, F.lit(0.0)),
        "high_risks": indicator(F.col("risk_score") >= rules.high_risk),
    }


def frame_features(frame_sums: Column) -> dict[str, Column]:
    """Derive the two model features from a struct of summed `frame_measures`.

    Despite its wire name, `failed_transaction_count_10m` counts high-risk payments, not failures.
    """
    return {
        "avg_transaction_amount_10m": _mean_amount(frame_sums),
        "failed_transaction_count_10m": frame_sums["high_risks"],
    }


def with_frames(
    payments: DataFrame,
    row_id: str,
    frames: Mapping[str, WindowFrame],
    rules: ScoringRules = DEPLOYED,
    row_count: int | None = None,
) -> DataFrame:
    """Add a struct column per window frame with the user's rolling sums of `frame_measures`."""
    return with_trailing_sums(
        payments, "user_id", row_id, frame_measures(rules), frames, row_count
    )


def with_rolling_features(
    payments: DataFrame,
    row_id: str,
    rules: ScoringRules = DEPLOYED,
    within: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add the user's mean amount and high-risk count over each payment's trailing window.

    Window bounds are inclusive and in whole seconds. The mean is 0 if the window has no amounts.
    `within` lists additional partition columns, and `row_id` must name a unique column.
    """
    frames = {"_frame": WindowFrame(rules.frame_seconds, within)}
    windowed = with_frames(payments, row_id, frames, rules, row_count)
    return windowed.withColumns(frame_features(F.col("_frame"))).drop("_frame")


def rolling_features_sql(
    payments: DataFrame, rules: ScoringRules = DEPLOYED
) -> DataFrame:
    """Compute the rolling features in SQL, using a sliding window per user and time block.

    Each frame is recomputed from scratch, so this is slower than `with_rolling_features` for
    high-volume users.
    """
    return payments.sparkSession.sql(
        ROLLING_FEATURES_SQL,
        payments=payments,
        high_risk=rules.high_risk,
        frame_seconds=rules.frame_seconds,
        block_seconds=max(HOUR, rules.frame_seconds),
    )


def with_batch_start(
    payments: DataFrame, trigger_seconds: int = TRIGGER_SECONDS
) -> DataFrame:
    """Add `batch_start`, the start of the scoring micro-batch that received each payment."""
    return payments.withColumn(
        "batch_start", period_start("received_at", trigger_seconds)
    )


def long_frame_features(
    payments: DataFrame,
    row_id: str,
    frames: Mapping[str, int],
    rules: ScoringRules = DEPLOYED,
) -> DataFrame:
    """Compute the payment count, mean amount and high-risk count over several trailing windows.

    `frames` maps each output column suffix to its window length in seconds.
    """
    valid_payments = payments.dropna(subset=["user_id", "event_time"])
    windowed = with_frames(
        valid_payments,
        row_id,
        {name: WindowFrame(n) for name, n in frames.items()},
        rules,
    )
    columns = []
    for suffix in frames:
        frame_sums = F.col(suffix)
        columns += [
            frame_sums["payments"].alias(f"payment_count_{suffix}"),
            _mean_amount(frame_sums).alias(f"avg_amount_{suffix}"),
            frame_sums["high_risks"].alias(f"high_risk_count_{suffix}"),
        ]
    return windowed.select(row_id, *columns)


def with_is_weekend(payments: DataFrame) -> DataFrame:
    """Set `is_weekend` from the UTC date of `event_time`."""
    return payments.withColumn("is_weekend", is_weekend(utc_date("event_time")))


def audit_weekend_flag(payments: DataFrame) -> DataFrame:
    """Count, per date, how often the sender's weekend flag matches the derived one."""
    stated = F.col("stated_weekend")
    derived = F.col("is_weekend")
    timestamped = payments.filter(F.col("event_time").isNotNull())
    return (
        with_is_weekend(timestamped.withColumnRenamed("is_weekend", "stated_weekend"))
        .groupBy(event_date(), derived.alias("derived_weekend"))
        .agg(
            F.count("*").alias("payment_count"),
            F.count_if(stated == derived).alias("agreeing"),
            F.count_if(stated != derived).alias("disagreeing"),
            F.count_if(stated.isNull()).alias("missing"),
        )
    )


def _mean_amount(frame_sums: Column) -> Column:
    return ratio_or_zero(frame_sums["amount_sum"], frame_sums["amounts"])
