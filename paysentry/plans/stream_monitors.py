"""Stateful streaming jobs, run by replaying recorded tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.plans.export import read_table
from paysentry.session import new_workspace_path
from paysentry.settings import ALERTS_TOPIC, TRANSACTIONS_TOPIC
from paysentry.sources.tables import BATCH, BatchTable
from paysentry.sources.topics import FolderTopic
from paysentry.streaming.delivery import AlertDeliveryMonitor
from paysentry.streaming.jobs import running
from paysentry.streaming.lateness import LatenessSplitter
from paysentry.streaming.live import LogFollower
from paysentry.streaming.replay import Replay, run_replays
from paysentry.streaming.user_features import UserFeatureJob


def stream_user_features(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Compute each payment's ten-minute rolling features on arrival, across micro-batches."""
    root = new_workspace_path(spark, "user-features")
    payments = read_table(spark, data_dir, "payments").select(
        "arrival_seq",
        "received_at",
        "user_id",
        "event_time",
        "transaction_amount",
        "risk_score",
    )
    source = BatchTable(spark, f"{root}/payments", payments.schema)
    job = UserFeatureJob(
        spark, source.read_stream(), f"{root}/progress", f"{root}/features"
    )
    with running(job) as queries:
        run_replays(
            [Replay(payments, F.unix_micros("received_at"), source, batches)], queries
        )
    return job.sink.read().drop(BATCH)


def stream_late_payments(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Route payments over ten minutes behind stream time to a late-data sink and return them."""
    root = new_workspace_path(spark, "lateness")
    payments = read_table(spark, data_dir, "payments")
    source = BatchTable(spark, f"{root}/payments", payments.schema)
    job = LatenessSplitter(spark, source.read_stream(), f"{root}/progress", root)
    with running(job) as queries:
        run_replays([Replay(payments, "arrival_seq", source, batches)], queries)
    return job.late.read().select(
        "arrival_seq",
        "transaction_id",
        "user_id",
        "event_time",
        "stream_time",
        "seconds_behind",
    )


def stream_undelivered_alerts(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Return flagged transaction messages with no matching alert within ten minutes."""
    root = new_workspace_path(spark, "delivery")
    messages = read_table(spark, data_dir, "scored_messages")
    arrival = F.unix_micros("received_at")
    topics = {
        n: FolderTopic(spark, f"{root}/{n}") for n in (TRANSACTIONS_TOPIC, ALERTS_TOPIC)
    }
    replays = [
        Replay(messages.filter(F.col("topic") == name), arrival, topic.table, batches)
        for name, topic in topics.items()
    ]
    monitor = AlertDeliveryMonitor(
        spark,
        transactions=topics[TRANSACTIONS_TOPIC],
        alerts=topics[ALERTS_TOPIC],
        progress_folder=f"{root}/progress",
        sink_folder=f"{root}/findings",
    )
    with running(monitor) as queries:
        run_replays(replays, queries)
    monitor.close()
    return monitor.findings.read().drop(BATCH)


def live_processing_metrics(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Compute hourly and cumulative processing times, updated as the ingest log streams in."""
    root = new_workspace_path(spark, "log-follower")
    log = read_table(spark, data_dir, "ingest_log")
    source = BatchTable(spark, f"{root}/log", log.schema)
    follower = LogFollower(
        spark, source.read_stream(), f"{root}/progress", f"{root}/metrics"
    )
    with running(follower) as queries:
        run_replays([Replay(log, "entry_id", source, batches)], queries)
    return follower.metrics.read()
