"""Dashboard reports that refresh after every loader batch.

Each report is a loader listener that writes its current results to a `SnapshotTable`. It also
maintains a small, incrementally updated summary, so refresh cost scales with the size of the batch
rather than the size of the store.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.decisions import alert_severity
from paysentry.functions.times import hours_before, period_start, utc_now
from paysentry.operators import monitoring, throughput
from paysentry.operators.ordered import top_n
from paysentry.schemas import TEXT, build_schema
from paysentry.sources.database import DatabaseStore
from paysentry.sources.stores import Insertion, UniqueTable
from paysentry.sources.tables import BatchTable, SnapshotTable
from paysentry.streaming.jobs import Batch, StreamJob

FEED_LENGTH = 20


class LiveReport(ABC):
    """A report on a store as of `clock`, truncated to the second. The clock must be monotonic."""

    hours: int | None = None

    def __init__(
        self,
        store: UniqueTable | DatabaseStore,
        folder: str,
        clock: Callable[[], datetime] = utc_now,
    ):
        self.store = store
        self._clock = clock
        self._figures = SnapshotTable(store.spark, f"{folder}/figures")
        self._summaries = SnapshotTable(store.spark, f"{folder}/summary")
        self._summary: DataFrame | None = None
        self._summarised_at: datetime | None = None

    def __call__(self, insert_result: Insertion) -> None:
        """Refresh the report after a batch."""
        as_of = self._clock().replace(microsecond=0)
        self._figures.replace(self.report(self._summarise(insert_result, as_of), as_of))

    def read(self) -> DataFrame:
        """Read the results of the latest refresh."""
        return self._figures.read()

    def project(self, df: DataFrame) -> DataFrame:
        """Project stored rows onto the summary schema."""
        return df

    def condense(self, summary: DataFrame, as_of: datetime) -> DataFrame:
        """Merge summary rows and evict those that no future refresh needs."""
        return summary

    @abstractmethod
    def report(self, summary: DataFrame, as_of: datetime) -> DataFrame:
        """Compute the report from the summary."""

    def _summarise(self, insert_result: Insertion, as_of: datetime) -> DataFrame:
        """Update the summary. On startup or replay it is unreliable, so rebuild from the store."""
        if self._summary is None or insert_result.replayed:
            summary = self.project(self._stored(as_of))
        else:
            summary = self._summary.unionByName(self._changes(insert_result, as_of))
        self._summary = self._summaries.replace(self.condense(summary, as_of))
        self._summarised_at = as_of
        return self._summary

    def _changes(self, insert_result: Insertion, as_of: datetime) -> DataFrame:
        return self.project(insert_result.rows)

    def _stored(self, as_of: datetime) -> DataFrame:
        return self.store.read(
            None if self.hours is None else hours_before(as_of, self.hours)
        )


class LiveKpis(LiveReport):
    """KPIs for the last 24 hours. The summary has at most two rows per second."""

    hours = 24

    def project(self, df: DataFrame) -> DataFrame:
        """Bucket KPI measures by second, keeping exact seconds separate for lookback bounds."""
        event_time = F.col("event_time")
        second_start = period_start("event_time", 1)
        time_bucket = F.least(
            event_time, second_start + F.expr("INTERVAL 1 MICROSECOND")
        )
        return monitoring.with_kpi_measures(df).select(
            time_bucket.alias("event_time"), *monitoring.KPI_MEASURES
        )

    def condense(self, summary: DataFrame, as_of: datetime) -> DataFrame:
        """Sum the measures for each time bucket still in the lookback window."""
        in_window = monitoring.filter_lookback(summary, as_of, self.hours)
        return in_window.groupBy("event_time").agg(
            *(F.sum(n).alias(n) for n in monitoring.KPI_MEASURES)
        )

    def report(self, summary: DataFrame, as_of: datetime) -> DataFrame:
        """Return a single row of KPIs."""
        return monitoring.aggregate_kpis(summary, as_of, self.hours)


class LiveHourlyStats(LiveKpis):
    """The 12-hour trend. There is no watermark, so late rows still count in their event hour."""

    hours = 12

    def report(self, summary: DataFrame, as_of: datetime) -> DataFrame:
        """Return one row per hour."""
        return monitoring.aggregate_hourly_trend(summary, as_of, self.hours)


class LiveHighRiskUsers(LiveReport):
    """The top ten users by fraud count in the last 24 hours. The summary has one count per user.

    A refresh reads from the store only the time range that has expired from the lookback window
    since the previous refresh, and subtracts its alerts from the counts.
    """

    hours = 24

    def project(self, df: DataFrame) -> DataFrame:
        """Emit a count of one for each flagged alert."""
        return monitoring.filter_flagged(df).select(
            "user_id", F.lit(1).alias("fraud_count")
        )

    def condense(self, summary: DataFrame, as_of: datetime) -> DataFrame:
        """Sum the counts per user and drop users with no alerts."""
        counts = summary.groupBy("user_id").agg(
            F.sum("fraud_count").alias("fraud_count")
        )
        return counts.filter("fraud_count > 0")

    def report(self, summary: DataFrame, as_of: datetime) -> DataFrame:
        """Return one row for each of the top ten users."""
        return top_n(summary, 10, [F.desc("fraud_count"), "user_id"])

    def _changes(self, insert_result: Insertion, as_of: datetime) -> DataFrame:
        added = monitoring.filter_lookback(
            insert_result.rows, self._summarised_at, self.hours
        )
        expired = self._stored(self._summarised_at).filter(
            F.col("event_time") < hours_before(as_of, self.hours)
        )
        retractions = self.project(expired).withColumn("fraud_count", F.lit(-1))
        return self.project(added).unionByName(retractions)


class LiveAlertFeed(LiveReport):
    """The latest alerts loaded from messages, with their severity."""

    def condense(self, summary: DataFrame, as_of: datetime) -> DataFrame:
        """Keep the latest `FEED_LENGTH` alerts that have a `message_id`."""
        loaded = summary.filter(F.col("message_id").isNotNull())
        return loaded.orderBy(F.desc("id")).limit(FEED_LENGTH)

    def report(self, summary: DataFrame, as_of: datetime) -> DataFrame:
        """Return one row per alert."""
        return monitoring.alert_feed(summary, FEED_LENGTH)


class LiveLocationShare(LiveAlertFeed):
    """The top locations among the alerts in the feed."""

    def report(self, summary: DataFrame, as_of: datetime) -> DataFrame:
        """Return one row per location."""
        return monitoring.rank_top_locations(summary)


class LiveProcessingMetrics(LiveReport):
    """Hourly and cumulative processing times, computed from a table of log entries."""

    def project(self, df: DataFrame) -> DataFrame:
        """Select each entry's timestamp, message count and duration."""
        return df.select("logged_at", "messages", "elapsed_ms")

    def condense(self, summary: DataFrame, as_of: datetime) -> DataFrame:
        """Aggregate the summary to hourly totals."""
        return throughput.hourly_totals(summary)

    def report(self, summary: DataFrame, as_of: datetime) -> DataFrame:
        """Return one row per hour."""
        return throughput.hourly_processing_metrics(summary)


class AlertPush:
    """A listener that appends each newly stored alert to a downstream table exactly once."""

    def __init__(self, store: UniqueTable | DatabaseStore, folder: str):
        self.sink = BatchTable(
            store.spark, folder, build_schema(store.schema, severity=TEXT)
        )

    def __call__(self, insert_result: Insertion) -> None:
        """Append one batch's alerts to the sink, with their severity."""
        severity = alert_severity(F.col("fraud_score"))
        self.sink.append(
            insert_result.rows.withColumn("severity", severity), insert_result.batch_key
        )


class LogFollower(StreamJob):
    """Consumes the loaders' audit log and keeps `metrics` up to date.

    Entries are deduplicated against a table rather than within a watermark, so each is counted once
    no matter how late its duplicates arrive.
    """

    def __init__(
        self, spark: SparkSession, log: DataFrame, progress_folder: str, folder: str
    ):
        super().__init__(spark, progress_folder)
        self._log = log
        self._seen = UniqueTable(
            spark, f"{folder}/entries", throughput.STORED_ENTRY, "entry_id", "logged_at"
        )
        self.metrics = LiveProcessingMetrics(self._seen, folder)

    def stream(self) -> DataFrame:
        """Stream the log entries for stored messages."""
        return throughput.stored_entries(self._log)

    def process(self, batch: Batch) -> None:
        """Add the batch's new entries to the metrics."""
        self.metrics(self._seen.insert(batch.rows, "entry_id", batch.key))
