"""Stateful rolling features, computed over each user's earlier payments across micro-batches."""

from dataclasses import replace
from functools import cached_property, partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions import arrival_sums
from paysentry.functions.numbers import floor_div
from paysentry.functions.times import MICROS_PER_SECOND, period_start
from paysentry.operators.features import frame_features, frame_measures
from paysentry.operators.ordered import SLICE, Slices
from paysentry.schemas import DOUBLE, LONG, ROLLING_FEATURES, TEXT, build_schema
from paysentry.session import truncate_lineage, side_by_side
from paysentry.settings import DEPLOYED, LATENESS_SECONDS, ScoringRules
from paysentry.sources.folders import Folder
from paysentry.sources.tables import BatchTable
from paysentry.sources.topics import arrival_seq
from paysentry.streaming.jobs import Batch, StreamJob
from paysentry.streaming.scorer import Scorer

# Pickle the helper module by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(arrival_sums)

USER_FEATURES = build_schema(
    arrival_seq=LONG,
    user_id=TEXT,
    frame_rows=LONG,
    avg_transaction_amount_10m=DOUBLE,
    failed_transaction_count_10m=LONG,
)

_ARRIVAL_ORDER = ("user_id", "received", "arrival_seq")
_MIN_TIMESTAMP = -(2**62)


class UserHistory:
    """Per-second aggregates of each user's recent payments, persisted between batches.

    Payments must arrive in `received_at` order. Those with a null user or event time, or received
    more than `lateness_seconds` late, are excluded from all window frames. This bounds how far
    back a later frame can extend.

    Each batch reads only its own users' history and appends its aggregates. The first batch in
    each minute of arrival time compacts the history instead, evicting expired state.
    """

    def __init__(
        self,
        progress: Folder,
        rules: ScoringRules = DEPLOYED,
        lateness_seconds: int = LATENESS_SECONDS,
    ):
        self.spark = progress.spark
        self._folder = progress / "history"
        self._rules = rules
        self._lateness = lateness_seconds
        self._measures = list(frame_measures(rules))
        self._schema = build_schema(
            user_id=TEXT, second=LONG, **dict.fromkeys(self._measures, DOUBLE)
        )
        self._written: dict[str, list[Folder]] = {}

    def is_timely(self) -> Column:
        """Return a predicate for payments that have a user and are within the allowed lateness."""
        delay = F.unix_micros("received_at") - F.unix_micros("event_time")
        return F.col("user_id").isNotNull() & (
            delay <= self._lateness * MICROS_PER_SECOND
        )

    def before(self, batch: Batch | None = None) -> DataFrame | None:
        """Read the state preceding `batch` (default: the next batch), or `None` if none exists."""
        partitions = self._parts_before(batch)
        paths = [(self._folder / f"part={partition}").path for partition in partitions]
        return self.spark.read.schema(self._schema).parquet(*paths) if paths else None

    def features(self, batch: Batch, row_count: int | None = None) -> DataFrame:
        """Compute `USER_FEATURES` for a batch's on-time payments, keyed by unique `arrival_seq`.

        Pass the number of on-time payments as `row_count`, if known, to avoid counting them.
        """
        measures_df = self._measured(batch.rows)
        history_df = self.before(batch)
        if history_df is not None:
            user_history_df = history_df.join(
                measures_df.select("user_id").distinct(), "user_id", "left_semi"
            )
            user_history_df = truncate_lineage(user_history_df)
            measures_df = measures_df.unionByName(
                user_history_df, allowMissingColumns=True
            )
            if row_count is not None:
                row_count += user_history_df.count()
        return self._features(measures_df, row_count)

    def remember(self, batch: Batch) -> int:
        """Add a batch's on-time payments to the history and return their count."""
        measures_df = self._measured(batch.rows)
        row_count, max_received = measures_df.agg(
            F.count("*"), F.max("received")
        ).first()
        if max_received is None:
            return 0
        minute = str(max_received // (60 * MICROS_PER_SECOND))
        partitions = self._parts_before(batch)
        if partitions and minute != _parse_partition_minute(partitions[-1]):
            measures_df = measures_df.unionByName(
                self.before(batch), allowMissingColumns=True
            )
        retained_df = self._per_second(
            measures_df.where(F.col("second") >= self._needed_from(F.lit(max_received)))
        )
        folder = self._folder / f"part={batch.number:010d}_{minute}"
        folder.publish(retained_df.write.parquet)
        self._written.setdefault(minute, []).append(folder)
        # Retain the previous minute's partitions, which are needed if this batch is replayed.
        for expired_minute in list(self._written)[:-2]:
            for folder in self._written.pop(expired_minute):
                folder.discard()
        return row_count

    def _parts_before(self, batch: Batch | None) -> list[str]:
        partitions = self._folder.labels("part")
        partitions = [
            p for p in partitions if batch is None or p < f"{batch.number:010d}"
        ]
        return [
            p
            for p in partitions
            if _parse_partition_minute(p) == _parse_partition_minute(partitions[-1])
        ]

    def _measured(self, payments: DataFrame) -> DataFrame:
        return payments.where(self.is_timely()).select(
            "user_id",
            F.unix_micros("received_at").alias("received"),
            "arrival_seq",
            F.unix_seconds("event_time").alias("second"),
            *(
                expr.cast("double").alias(name)
                for name, expr in frame_measures(self._rules).items()
            ),
        )

    def _needed_from(self, received: Column) -> Column:
        """Return the earliest second needed by a payment arriving at or after `received`."""
        lookback_seconds = self._lateness + self._rules.frame_seconds
        return F.coalesce(
            floor_div(received, MICROS_PER_SECOND) - lookback_seconds,
            F.lit(_MIN_TIMESTAMP),
        )

    def _features(self, measures_df: DataFrame, row_count: int | None) -> DataFrame:
        """Compute rolling features in arrival order.

        History rows have a null arrival time, so they sort before the same user's payments.
        """
        slices = Slices(measures_df, _ARRIVAL_ORDER, row_count=row_count)
        df = slices.rows
        if slices.cuts:
            df = df.unionByName(self._earlier_slices(slices), allowMissingColumns=True)
        sorted_df = (
            slices.one_per_task(df)
            .sortWithinPartitions(*_ARRIVAL_ORDER)
            .select(
                "user_id",
                F.coalesce("arrival_seq", F.lit(0)).alias("arrival_seq"),
                F.col("received").isNotNull().alias("is_payment"),
                self._needed_from(F.col("received")).alias("needed_from"),
                "second",
                *self._measures,
            )
        )
        compute_rolling_sums = partial(
            arrival_sums.sum_earlier_arrivals,
            measures=self._measures,
            frame_seconds=self._rules.frame_seconds,
        )
        sums_schema = build_schema(
            USER_FEATURES[:2], **dict.fromkeys(self._measures, DOUBLE)
        )
        features = {"frame_rows": F.col("payments")} | frame_features(
            F.struct(*self._measures)
        )
        return sorted_df.mapInPandas(compute_rolling_sums, sums_schema).withColumns(
            features
        )

    def _earlier_slices(self, slices: Slices) -> DataFrame:
        """Return the aggregates to carry into each slice when a user spans multiple slices."""
        slice_id = F.col("id").cast("int")
        first_key = slices.first_key(slice_id)
        boundaries_df = self.spark.range(
            1, len(slices.cuts) + 1, numPartitions=1
        ).select(
            slice_id.alias("later"),
            first_key["key0"].alias("first_user"),
            self._needed_from(first_key["key1"]).alias("needed_from"),
        )
        join_condition = (
            (F.col("user_id") == F.col("first_user"))
            & (F.col(SLICE) < F.col("later"))
            & (F.col("second") >= F.col("needed_from"))
        )
        # With only one row per slice boundary, the table is small enough to broadcast.
        per_second_df = self._per_second(
            slices.rows.join(F.broadcast(boundaries_df), join_condition, "left_semi"),
            SLICE,
        )
        carryover_df = self._per_second(
            per_second_df.join(F.broadcast(boundaries_df), join_condition), "later"
        )
        return carryover_df.withColumnRenamed("later", SLICE)

    def _per_second(self, df: DataFrame, *keys: str) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self._measures)
        return df.groupBy("user_id", "second", *keys).agg(*sums)


class UserFeatureJob(StreamJob):
    """Emits features once, on arrival, for each payment that `UserHistory` considers on time."""

    def __init__(
        self,
        spark: SparkSession,
        payments: DataFrame,
        progress_folder: str,
        sink_folder: str,
        rules: ScoringRules = DEPLOYED,
        lateness_seconds: int = LATENESS_SECONDS,
    ):
        super().__init__(spark, progress_folder)
        self.sink = BatchTable(spark, sink_folder, USER_FEATURES)
        self.history = UserHistory(self.progress, rules, lateness_seconds)
        self._payments = payments

    def stream(self) -> DataFrame:
        """Return the stream of on-time payments."""
        return self._payments.where(self.history.is_timely())

    def process(self, batch: Batch) -> None:
        """Write a batch's features to the sink and update the history."""
        side_by_side(
            self.spark,
            [
                lambda: self.sink.append(self.history.features(batch), batch.key),
                lambda: self.history.remember(batch),
            ],
        )


class HistoryScorer(Scorer):
    """A scorer whose rolling features include the user's earlier messages across batches.

    Lateness is checked against event time truncated to seconds. A message that fails the check
    gets features computed from that message alone.
    """

    @cached_property
    def history(self) -> UserHistory:
        """The scorer's persisted per-user state."""
        return UserHistory(self.progress, self.rules)

    def with_features(self, valid_batch: Batch, row_count: int) -> DataFrame:
        """Add rolling features to a batch of valid messages and update the history."""
        df = valid_batch.rows.withColumns(
            {
                "arrival_seq": arrival_seq(self.source),
                "event_time": period_start("event_time", 1),
            }
        )
        batch = replace(valid_batch, rows=df)
        on_time_count = self.history.remember(batch)
        features_df = self.history.features(batch, on_time_count).select(
            "arrival_seq", *ROLLING_FEATURES
        )
        single_row_measures = F.struct(
            *(expr.alias(name) for name, expr in frame_measures(self.rules).items())
        )
        return df.join(features_df, "arrival_seq", "left").withColumns(
            {
                name: F.coalesce(name, fallback).cast(USER_FEATURES[name].dataType)
                for name, fallback in frame_features(single_row_measures).items()
            }
        )


def _parse_partition_minute(partition: str) -> str:
    return partition.partition("_")[2]
