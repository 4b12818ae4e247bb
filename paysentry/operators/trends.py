"""Full-history reports on the stores: segments, locations, budgets and approximate metrics."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions.decisions import is_flagged
from paysentry.functions.fields import location_label, coalesce_unknown
from paysentry.functions.numbers import percentage, sum_or_zero, truncating_div
from paysentry.functions.times import DAY, HOUR, event_date, period_start
from paysentry.operators.monitoring import filter_flagged
from paysentry.operators.ordered import SLICE, Slices
from paysentry.settings import DEPLOYED, HIGH_SEVERITY, LATENESS_SECONDS, STANDALONE
from paysentry.sources.tables import broadcast_if_small

SEGMENT_DIMENSIONS = (
    "transaction_type",
    "device_type",
    "location",
    "merchant_category",
)

# 2^14 HLL registers give a standard error of 0.8%; quantile rank error is at most 1/5000.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 5_000

_SCORE_SLICES_PER_TASK = 16
_MAX_BROADCAST_BUDGETS = 20_000


def fraud_rate_by_segment(
    transactions: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Compute fraud count, amount, rate and mean score per dimension value and overall (`all`)."""
    segments = {name: coalesce_unknown(name) for name in dimensions} | {
        "all": F.lit("all")
    }
    measures = ["fraud_flag", "fraud_score", "transaction_amount"]
    return (
        transactions.withColumns(segments)
        .unpivot(measures, list(segments), "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("total_transactions"),
            F.count_if(is_flagged()).alias("fraud_count"),
            sum_or_zero("transaction_amount", is_flagged()).alias("fraud_amount"),
            percentage(F.count_if(is_flagged()), F.count("*")).alias("fraud_rate"),
            F.avg("fraud_score").alias("average_fraud_score"),
        )
    )


def daily_location_share(alerts: DataFrame, n: int = 5) -> DataFrame:
    """Return each date's top `n` locations by flagged alerts, with their share of the daily total.

    Daily totals are joined in rather than computed over the ranking window, so Spark can limit each
    task to `n` locations per date before the shuffle.
    """
    counts = (
        filter_flagged(alerts)
        .groupBy(event_date(), location_label())
        .agg(
            F.count("*").alias("alert_count"),
            F.count_if(F.col("fraud_score") > HIGH_SEVERITY).alias(
                "high_severity_count"
            ),
        )
    )
    window = Window.partitionBy("event_date").orderBy(F.desc("alert_count"), "location")
    top_counts = counts.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= n
    )
    daily_totals = (
        filter_flagged(alerts).groupBy(event_date()).agg(F.count("*").alias("total"))
    )
    return top_counts.join(daily_totals, "event_date").select(
        "event_date",
        "place",
        "location",
        "alert_count",
        "high_severity_count",
        percentage(F.col("alert_count"), F.col("total")).alias("percentage"),
    )


def alert_budget_cutoffs(
    transactions: DataFrame, budget_percents: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Compute exact daily score cutoffs per review budget, and counts above the fixed thresholds.

    Two passes avoid a global sort. The first counts each date's rows in narrow score slices, and
    the second ranks only the rows in slices that contain a cutoff.
    """
    score = F.col("fraud_score")
    row_count = F.col("rows")
    budget = F.col("budget")
    daily_scores = transactions.select(event_date(), "fraud_score")
    sliced_scores = Slices(
        daily_scores, ["fraud_score"], per_task=_SCORE_SLICES_PER_TASK
    ).rows
    date_window = Window.partitionBy("event_date")
    budgets = (
        sliced_scores.groupBy("event_date", SLICE)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(score > DEPLOYED.fraud_threshold).alias("above_deployed"),
            F.count_if(score > STANDALONE.fraud_threshold).alias("above_standalone"),
        )
        .withColumns(
            {
                "total_transactions": F.sum(row_count).over(date_window),
                "above_deployed": F.sum("above_deployed").over(date_window),
                "above_standalone": F.sum("above_standalone").over(date_window),
                "above_slice": F.sum(row_count).over(date_window.orderBy(F.desc(SLICE)))
                - row_count,
            }
        )
        .withColumn("budget_percent", F.explode(F.lit(list(budget_percents))))
        .withColumn(
            "budget", F.expr("(total_transactions * budget_percent + 99) div 100")
        )
        .filter((budget - F.col("above_slice")).between(1, row_count))
        .drop("rows")
    )
    budgets = broadcast_if_small(budgets, _MAX_BROADCAST_BUDGETS)
    join_keys = ["event_date", SLICE]
    score_window = Window.partitionBy("event_date", "budget_percent").orderBy(
        score.desc()
    )
    return (
        sliced_scores.join(budgets, join_keys, "left_semi")
        .groupBy(*join_keys, "fraud_score")
        .agg(F.count("*").alias("rows"))
        .join(budgets, join_keys)
        .withColumn(
            "alert_count", F.col("above_slice") + F.sum(row_count).over(score_window)
        )
        .filter((F.col("alert_count") - budget).between(0, row_count - 1))
        .select(
            "event_date",
            "budget_percent",
            "total_transactions",
            score.alias("cutoff_score"),
            "alert_count",
            "above_deployed",
            "above_standalone",
        )
    )


def approx_active_users(transactions: DataFrame) -> DataFrame:
    """Estimate distinct active and flagged users at the `hour`, `day` and `all` grains.

    HyperLogLog sketches are built once per hour and merged for the coarser grains. User IDs are
    hashed first because the sketch ignores empty strings.
    """
    user_hash = F.xxhash64("user_id")
    hour = F.col("hour")
    hourly_sketches = transactions.groupBy(
        period_start("event_time", HOUR).alias("hour")
    ).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(user_hash, _SKETCH_BITS).alias("active"),
        F.hll_sketch_agg(F.when(is_flagged(), user_hash), _SKETCH_BITS).alias(
            "flagged"
        ),
    )
    day = period_start(hour, DAY)
    periods = {"hour": hour, "day": day, "all": F.lit(None).cast("timestamp")}
    return (
        hourly_sketches.withColumns({"date_start": day, **periods})
        .unpivot(
            ["date_start", "rows", "active", "flagged"],
            list(periods),
            "grain",
            "period",
        )
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("date_start")).alias("period_start"),
            F.sum("rows").alias("total_transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("active")).alias("active_users"),
            F.hll_sketch_estimate(F.hll_union_agg("flagged")).alias("flagged_users"),
        )
        .drop("period")
    )


def approx_score_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 fraud scores per date and transaction type."""
    quantiles = _quantiles(
        "fraud_score", {"score_p50": 0.5, "score_p90": 0.9, "score_p99": 0.99}
    )
    return (
        transactions.groupBy(
            event_date(), coalesce_unknown("transaction_type").alias("transaction_type")
        )
        .agg(F.count("*").alias("total_transactions"), quantiles)
        .select("event_date", "transaction_type", "total_transactions", "quantiles.*")
    )


def approx_ingest_lag(stores: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize ingestion lag (`event_time` to `created_at`) per store and ingestion hour."""
    lag_ms = truncating_div(
        F.unix_micros("created_at") - F.unix_micros("event_time"), 1000
    )
    lag_dfs = [
        df.select(
            F.lit(name).alias("store_name"),
            period_start("created_at", HOUR).alias("hour_start"),
            lag_ms.alias("lag_ms"),
        )
        for name, df in stores.items()
    ]
    return (
        reduce(DataFrame.unionByName, lag_dfs)
        .groupBy("store_name", "hour_start")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("lag_ms") > LATENESS_SECONDS * 1000).alias("late_count"),
            F.max("lag_ms").alias("max_lag_ms"),
            _quantiles(
                "lag_ms", {"lag_p50_ms": 0.5, "lag_p95_ms": 0.95, "lag_p99_ms": 0.99}
            ),
        )
        .select(
            "store_name",
            "hour_start",
            "row_count",
            "late_count",
            "max_lag_ms",
            "quantiles.*",
        )
    )


def _quantiles(column: str, levels: Mapping[str, float]) -> Column:
    """Build a `quantiles` struct of named approximate quantiles, computed from a single sketch."""
    estimates = F.percentile_approx(column, list(levels.values()), _QUANTILE_ACCURACY)
    return F.struct(*(estimates[i].alias(name) for i, name in enumerate(levels))).alias(
        "quantiles"
    )
