"""Jobs that load and repair the stores, and live reports refreshed by the loaders."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.decisions import is_flagged
from paysentry.functions.numbers import floor_div
from paysentry.functions.times import HOUR, as_utc, hours_before
from paysentry.plans.export import (
    CLOCK,
    LAST_DAY,
    STORE_TABLES,
    read_table,
    stored_transactions,
)
from paysentry.schemas import ALERT, TRANSACTION
from paysentry.session import truncate_lineage, new_workspace_path, side_by_side
from paysentry.settings import ALERTS_TOPIC, TRANSACTIONS_TOPIC
from paysentry.sources.database import Database, DatabaseStore, sync_to_store
from paysentry.sources.stores import Store
from paysentry.streaming import live, recovery
from paysentry.streaming.deployment import Deployment
from paysentry.streaming.jobs import running
from paysentry.streaming.loader import Listener
from paysentry.streaming.replay import Replay, run_replays

# The serving application's table name and schema for each topic.
_DATABASE_TABLES = {
    TRANSACTIONS_TOPIC: ("transactions", TRANSACTION),
    ALERTS_TOPIC: ("fraud_alerts", ALERT),
}


class _Backlog:
    """One topic's recorded messages and exported store. Uses a new deployment by default."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        topic: str,
        deployment: Deployment | None = None,
    ):
        self.system = deployment or Deployment(
            spark, new_workspace_path(spark, "loader")
        )
        self._spark = spark
        self._data_dir = data_dir
        self._topic = topic

    def restore_store(self) -> Store:
        """Load the exported rows into the deployment's store and return it."""
        store = self.system.store(self._topic)
        store.adopt(read_table(self._spark, self._data_dir, STORE_TABLES[self._topic]))
        return store

    def replay(self, batches: int, condition: Column | bool = True) -> Replay:
        """Build a replay of the topic's recorded messages, optionally filtered by `condition`."""
        recorded_df = read_table(self._spark, self._data_dir, "scored_messages")
        messages = recorded_df.filter(
            (F.col("topic") == self._topic) & F.lit(condition)
        )
        return Replay(
            messages, "message_id", self.system.topic(self._topic).table, batches
        )

    def prepare(self, batches: int) -> tuple[Store, Replay]:
        """Restore the store and build the replay concurrently, and return both."""
        return tuple(
            side_by_side(
                self._spark, [self.restore_store, partial(self.replay, batches)]
            )
        )

    def load(
        self,
        replay: Replay,
        store: Store | DatabaseStore,
        listeners: Sequence[Listener] = (),
    ) -> None:
        """Run the loader until the replay completes."""
        with running(self.system.loader(self._topic, store, listeners)) as queries:
            run_replays([replay], queries)


def stream_ingest_transactions(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Ingest the transaction topic into its store and return the stored rows."""
    return _ingest_topic(spark, data_dir, TRANSACTIONS_TOPIC, batches)


def stream_ingest_alerts(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Ingest the alert topic into its store and return the stored rows."""
    return _ingest_topic(spark, data_dir, ALERTS_TOPIC, batches)


def stream_ingest_restart(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Test recovery of both loaders: stop, inject a failure after a write, then replay all messages."""

    def run_recovery_scenario(topic: str) -> DataFrame:
        backlog = _Backlog(spark, data_dir, topic)
        deployment, (store, replay) = backlog.system, backlog.prepare(batches)
        replay.deliver()
        deployment.loader(topic).catch_up()
        recovery.run_expecting_failure(
            deployment.loader(topic, listeners=[recovery.fail]), replay.deliver()
        )
        backlog.load(replay, deployment.store(topic))
        deployment.loader(topic, progress="progress-of-replay").catch_up()
        return store.read().withColumn("store_name", F.lit(STORE_TABLES[topic]))

    def aggregate_by_date(df: DataFrame) -> DataFrame:
        return df.groupBy("store_name", "event_date").agg(
            F.count("*").alias("row_count"),
            F.count_distinct("transaction_id").alias("distinct_ids"),
            F.count("message_id").alias("new_rows"),
            F.count_if(is_flagged()).alias("flagged_rows"),
            F.sum("transaction_amount").alias("amount_sum"),
        )

    store_dfs = side_by_side(
        spark, [partial(run_recovery_scenario, topic) for topic in STORE_TABLES]
    )
    return reduce(DataFrame.unionByName, map(aggregate_by_date, store_dfs))


def load_alerts_to_database(
    spark: SparkSession, data_dir: str, url: str = ""
) -> DataFrame:
    """Load the alert topic into its database table, replay it from the start, and return the table.

    Uses `Database.from_session` if no `url` is given.
    """
    return _load_to_database(spark, data_dir, ALERTS_TOPIC, url)


def load_transactions_to_database(
    spark: SparkSession, data_dir: str, url: str = ""
) -> DataFrame:
    """Load the transaction topic into its database table. See `load_alerts_to_database`."""
    return _load_to_database(spark, data_dir, TRANSACTIONS_TOPIC, url)


def sync_database_to_store(
    spark: SparkSession, data_dir: str, url: str = "", pause_at: datetime = LAST_DAY
) -> DataFrame:
    """Sync both database tables to stores in three runs and tag each row with the run that copied it.

    The first run sees only the exported rows created before `pause_at`; later runs see all rows.
    """
    database = Database(url) if url else Database.from_session(spark)
    deployment = Deployment(spark, new_workspace_path(spark, "sync"))
    before_cutoff = F.col("created_at") < as_utc(pause_at)
    synced_dfs = []
    for topic, table_name in STORE_TABLES.items():
        table = DatabaseStore(spark, database, *_DATABASE_TABLES[topic])
        store = deployment.store(topic)
        conditions_by_run = {1: before_cutoff, 2: ~before_cutoff, 3: None}
        for run, condition in conditions_by_run.items():
            if condition is not None:
                table.adopt(read_table(spark, data_dir, table_name).filter(condition))
            sync_to_store(table, store, f"sync-{run}")
        for run in conditions_by_run:
            audit_columns = {
                "store_name": F.lit(table_name),
                "copied_in_run": F.lit(run),
            }
            synced_dfs.append(
                store.read_batch(f"sync-{run}").withColumns(audit_columns)
            )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), synced_dfs
    )
    return combined_df.select(
        "store_name", *TRANSACTION.names, "id", "created_at", "copied_in_run"
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test compaction on a transaction store with one batch per insertion hour.

    The first attempt fails and the second succeeds. All transactions are then reinserted and
    skipped as duplicates. Returns each row with its file path before and after compaction.
    """
    transactions = stored_transactions(spark, data_dir)
    store = Store(
        spark, new_workspace_path(spark, "store"), TRANSACTION, retention_seconds=0
    )
    store.adopt(transactions, apart_by=floor_div(F.unix_seconds("created_at"), HOUR))
    with suppress(recovery.RehearsedFailure):
        store.compact(check=recovery.fail)
    before_df = truncate_lineage(
        store.read().select("id", F.input_file_name().alias("file_before"))
    )
    store.compact()
    store.insert(transactions.withColumnRenamed("id", "arrival"), "arrival")
    after_df = store.read().withColumn("file_after", F.input_file_name())
    store_columns = [*store.fields, "id", "created_at", "event_date"]
    return after_df.join(before_df, "id", "left").select(
        *store_columns, "file_before", "file_after"
    )


def deployment_metrics_report(
    spark: SparkSession, data_dir: str, pause_at: datetime = LAST_DAY
) -> DataFrame:
    """Snapshot the running loaders' metrics at the `pause_at` cutoff and after all messages."""
    deployment = Deployment(spark, new_workspace_path(spark, "loader"))
    backlogs = {
        topic: _Backlog(spark, data_dir, topic, deployment) for topic in STORE_TABLES
    }
    stores = side_by_side(
        spark, [backlog.restore_store for backlog in backlogs.values()]
    )
    before_cutoff = F.col("received_at") < as_utc(pause_at)
    reports = []
    with running(*map(deployment.loader, backlogs, stores)) as queries:
        for report_no, condition in enumerate([before_cutoff, ~before_cutoff], start=1):
            run_replays(
                [backlog.replay(1, condition) for backlog in backlogs.values()], queries
            )
            report = deployment.metrics().select(
                F.lit(report_no).alias("report_no"), "*"
            )
            reports.append(truncate_lineage(report))
    return reduce(DataFrame.union, reports)


def store_lookback_scan(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK, hours: int = 24
) -> DataFrame:
    """Load the transaction table into a store twice and return the rows in the lookback window."""
    backlog = _Backlog(spark, data_dir, TRANSACTIONS_TOPIC)
    backlog.restore_store()
    return (
        backlog.restore_store()
        .read(since=hours_before(as_of, hours))
        .drop("message_id")
    )


def repair_missing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing alerts for flagged transactions and return all stored alerts."""
    alert_store = _Backlog(spark, data_dir, ALERTS_TOPIC).restore_store()
    is_repaired = (F.col("id") > alert_store.last_id()).alias("repaired")
    recovery.repair_missing_alerts(stored_transactions(spark, data_dir), alert_store)
    return alert_store.read().select(*alert_store.fields, is_repaired)


def live_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK, batches: int = 2
) -> DataFrame:
    """Refresh the 24-hour KPIs as transactions stream into the store."""
    return _run_live_report(
        _Backlog(spark, data_dir, TRANSACTIONS_TOPIC), live.LiveKpis, as_of, batches
    )


def live_hourly_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK, batches: int = 2
) -> DataFrame:
    """Refresh hourly statistics for the last 12 hours as transactions stream into the store."""
    backlog = _Backlog(spark, data_dir, TRANSACTIONS_TOPIC)
    return _run_live_report(backlog, live.LiveHourlyStats, as_of, batches)


def live_high_risk_users(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK, batches: int = 2
) -> DataFrame:
    """Refresh the top 10 high-risk users of the last 24 hours as alerts stream into the store."""
    return _run_live_report(
        _Backlog(spark, data_dir, ALERTS_TOPIC), live.LiveHighRiskUsers, as_of, batches
    )


def live_location_share(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Refresh each location's share of the latest 20 newly stored alerts after every batch."""
    return _run_live_report(
        _Backlog(spark, data_dir, ALERTS_TOPIC), live.LiveLocationShare, CLOCK, batches
    )


def live_alert_feed(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Push each newly stored alert once and maintain a feed of the latest 20."""
    backlog = _Backlog(spark, data_dir, ALERTS_TOPIC)
    store, replay = backlog.prepare(batches)
    output_dir = f"{backlog.system.root}/live"
    feed = live.LiveAlertFeed(store, f"{output_dir}/alert_feed")
    push_listener = live.AlertPush(store, f"{output_dir}/pushed_alerts")
    backlog.load(replay, store, [push_listener, feed])
    return feed.read()


def _ingest_topic(
    spark: SparkSession, data_dir: str, topic: str, batches: int
) -> DataFrame:
    backlog = _Backlog(spark, data_dir, topic)
    store, replay = backlog.prepare(batches)
    backlog.load(replay, store)
    return store.read().select(*store.fields, "message_id")


def _load_to_database(
    spark: SparkSession, data_dir: str, topic: str, url: str
) -> DataFrame:
    database = Database(url) if url else Database.from_session(spark)
    store = DatabaseStore(spark, database, *_DATABASE_TABLES[topic])
    backlog = _Backlog(spark, data_dir, topic)
    backlog.load(backlog.replay(batches=1), store)
    backlog.system.loader(topic, store, progress="progress-of-replay").catch_up()
    return store.read().drop("message_id")


def _run_live_report(
    backlog: _Backlog, report_cls: type[live.LiveReport], as_of: datetime, batches: int
) -> DataFrame:
    store, replay = backlog.prepare(batches)
    report = report_cls(
        store, f"{backlog.system.root}/live/report", clock=lambda: as_of
    )
    backlog.load(replay, store, [report])
    return report.read()
