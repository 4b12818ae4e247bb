"""Point-in-time KPIs, reconstructed from the rows that had been stored at each point."""

from datetime import datetime
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.functions.decisions import is_flagged
from paysentry.functions.numbers import (
    split_for_exact_sum,
    floor_div,
    indicator,
    sum_or_zero,
)
from paysentry.functions.times import HOUR, MICROS_PER_SECOND, as_utc, hours_before
from paysentry.operators.monitoring import kpi_columns
from paysentry.operators.ordered import with_running_aggregates
from paysentry.session import truncate_lineage


def kpi_history(
    transactions: DataFrame, start: datetime, end: datetime, hours: int = 24
) -> DataFrame:
    """Compute hourly KPI snapshots from `start` through `end`, inclusive.

    A row counts from the first snapshot at or after its insertion until its event time leaves the
    lookback window. Rows are pre-aggregated by snapshot range before the ranges are exploded, so
    the table is scanned once and only the aggregates are replicated.
    """
    start, end = as_utc(start), as_utc(end)
    num_snapshots = int((end - start).total_seconds()) // HOUR + 1
    start_micros = F.unix_micros(F.lit(start))
    insert_offset = F.unix_micros("created_at") - start_micros
    expiry_offset = (
        F.unix_micros("event_time") - start_micros + hours * HOUR * MICROS_PER_SECOND
    )

    def last_snapshot_index(micros: Column) -> Column:
        return F.least(
            floor_div(micros, HOUR * MICROS_PER_SECOND), F.lit(num_snapshots - 1)
        )

    range_totals = (
        transactions.filter(F.col("created_at") <= end)
        .filter(F.col("event_time") >= hours_before(start, hours))
        .groupBy(
            F.greatest(
                -floor_div(-insert_offset, HOUR * MICROS_PER_SECOND), F.lit(0)
            ).alias("shown_from"),
            last_snapshot_index(expiry_offset).alias("shown_until"),
            last_snapshot_index(expiry_offset - 1).alias("totalled_until"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_flagged()).alias("frauds"),
            F.sum("fraud_score").alias("score_sum"),
        )
        .filter(F.col("shown_from") <= F.col("shown_until"))
    )
    exploded = range_totals.withColumn(
        "report", F.explode(F.sequence("shown_from", "shown_until"))
    )
    snapshot_spine = transactions.sparkSession.range(
        num_snapshots, numPartitions=1
    ).toDF("report")
    kpis = kpi_columns(
        total=sum_or_zero("rows", F.col("report") <= F.col("totalled_until")),
        frauds=sum_or_zero("frauds"),
        score_sum=F.sum("score_sum"),
        scores=F.sum("rows"),
    )
    as_of = F.timestamp_micros(
        start_micros + F.col("report") * HOUR * MICROS_PER_SECOND
    ).alias("as_of")
    return (
        exploded.unionByName(snapshot_spine, allowMissingColumns=True)
        .groupBy(as_of)
        .agg(*kpis)
    )


def kpis_after_each_insert(transactions: DataFrame, hours: int = 24) -> DataFrame:
    """Compute the unrounded KPIs immediately after each transaction was inserted.

    KPIs are running sums of deltas: a row is added on insertion and retracted when its event time
    leaves the lookback window. It is retracted from the total one microsecond earlier than from
    the other KPIs. Retractions with the same expiry time are pre-aggregated.
    """
    insert_time = F.unix_micros("created_at")
    expiry = F.unix_micros("event_time") + hours * HOUR * MICROS_PER_SECOND
    score = F.when(insert_time <= expiry, F.col("fraud_score")).otherwise(0.0)
    score_parts = {
        f"score_{i}": part for i, part in enumerate(split_for_exact_sum(score))
    }
    measures = {
        "totalled": indicator(insert_time < expiry),
        "rows": indicator(insert_time <= expiry),
        "frauds": indicator((insert_time <= expiry) & is_flagged()),
        **score_parts,
    }
    delta_cols = {"moment": insert_time, "expiry": expiry, **measures}
    deltas = truncate_lineage(
        transactions.withColumns(delta_cols).select("id", "transaction_id", *delta_cols)
    )
    inserts = deltas.drop("expiry")
    expiry_deltas = deltas.groupBy("expiry").agg(
        *((-F.sum(name)).alias(name) for name in measures)
    )
    delay = F.col("delay")
    retractions = (
        truncate_lineage(expiry_deltas)
        .withColumn("delay", F.explode(F.lit([0, 1])))
        .select(
            (F.col("expiry") + delay).alias("moment"),
            *(
                F.when(delay == int(n != "totalled"), F.col(n)).alias(n)
                for n in measures
            ),
        )
    )
    # Retractions have a null id, so they sort before inserts with the same timestamp.
    running_totals = with_running_aggregates(
        inserts.unionByName(retractions, allowMissingColumns=True),
        order_by=["moment", "id"],
        sums={name: F.col(name) for name in measures},
    )
    kpis = kpi_columns(
        total=F.col("totalled"),
        frauds=F.col("frauds"),
        score_sum=reduce(add, map(F.col, score_parts)),
        scores=F.col("rows"),
        rounded=False,
    )
    return running_totals.filter(F.col("id").isNotNull()).select(
        "transaction_id", F.timestamp_micros("moment").alias("created_at"), *kpis
    )
