"""Streaming scoring jobs, run by replaying the recorded incoming topic."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.times import as_utc
from paysentry.model.splits import is_usable
from paysentry.model.training import deploy
from paysentry.operators.messages import decode_scored, is_complete, parse_transactions
from paysentry.operators.monitoring import store_trend
from paysentry.plans.export import (
    TRAFFIC_MIDPOINT,
    TRAFFIC_START,
    read_table,
    load_saved_model,
)
from paysentry.schemas import NUMERIC_FEATURES, ROLLING_FEATURES, SCORED_PAYMENT
from paysentry.session import new_workspace_path
from paysentry.settings import (
    ALERTS_TOPIC,
    INCOMING_TOPIC,
    STANDALONE,
    TRANSACTIONS_TOPIC,
)
from paysentry.sources.tables import BATCH
from paysentry.sources.topics import FolderTopic
from paysentry.streaming.deployment import Deployment
from paysentry.streaming.jobs import StreamJob, running
from paysentry.streaming.recovery import FailingRoute, run_expecting_failure
from paysentry.streaming.replay import Replay, run_replays
from paysentry.streaming.scorer import Route
from paysentry.streaming.user_features import HistoryScorer

_SCORED_COLUMNS = [name.lower() for name in SCORED_PAYMENT.names]


def stream_score_and_route(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Score the stream, publishing every result to one topic and flagged ones to another."""
    deployment = _create_deployment(spark, data_dir)
    _run_jobs(
        deployment, _read_raw_messages(spark, data_dir), batches, deployment.scorer()
    )
    return _read_published_messages(deployment).select(
        "topic", "message_id", *_SCORED_COLUMNS
    )


def stream_score_single_topic(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Score with the stricter standalone rules and publish all results to the alerts topic."""
    deployment = _create_deployment(spark, data_dir)
    scorer = deployment.scorer(
        STANDALONE, routes=[Route(deployment.topic(ALERTS_TOPIC))]
    )
    _run_jobs(deployment, _read_raw_messages(spark, data_dir), batches, scorer)
    return _read_published_messages(deployment).select(
        "message_id", "topic", *_SCORED_COLUMNS
    )


def stream_score_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = TRAFFIC_MIDPOINT
) -> DataFrame:
    """Test recovery: stop the scorer, inject a failure between its topic writes, then resume."""
    deployment = _create_deployment(spark, data_dir)
    before, after = _split_replays_at(
        deployment, _read_raw_messages(spark, data_dir), stop_at
    )
    with running(deployment.scorer()) as queries:
        run_replays([before], queries)
    last_batch_id = deployment.published().agg(F.max(BATCH)).first()[0] or ""

    after.deliver(len(after))
    pending = _read_raw_messages(spark, data_dir).filter(
        F.col("received_at") >= as_utc(stop_at)
    )
    expect_failure = not parse_transactions(pending).filter(is_complete()).isEmpty()
    transactions_route, alerts_route = deployment.routes()
    run_expecting_failure(
        deployment.scorer(
            routes=[transactions_route, FailingRoute(alerts_route.topic)]
        ),
        expect_failure,
    )
    deployment.scorer().catch_up()
    return (
        _read_published_messages(deployment)
        .groupBy("topic", "message_id", "transaction_id", "fraud_score", "fraud_flag")
        .agg(
            (F.min(BATCH) > last_batch_id).alias("resumed"),
            F.count("*").alias("deliveries"),
        )
    )


def stream_score_model_swap(
    spark: SparkSession, data_dir: str, swap_at: datetime = TRAFFIC_MIDPOINT
) -> DataFrame:
    """Hot-swap from the lean model to the deployed model while the scorer is running."""
    deployment = _create_deployment(spark, data_dir, "lean")
    before, after = _split_replays_at(
        deployment, _read_raw_messages(spark, data_dir), swap_at
    )
    with running(
        deployment.scorer(routes=[Route(deployment.topic(TRANSACTIONS_TOPIC))])
    ) as queries:
        run_replays([before], queries)
        deployment.models.save(load_saved_model(spark, data_dir, "deployed"))
        run_replays([after], queries)
    return _read_published_messages(deployment).select(
        "message_id", "transaction_id", "model_name", "fraud_score", "fraud_flag"
    )


def score_ingest_monitor(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Run the full pipeline, from raw messages through both stores to the hourly fraud trend."""
    deployment = _create_deployment(spark, data_dir)
    _run_jobs(
        deployment, _read_raw_messages(spark, data_dir), batches, *deployment.jobs()
    )
    return store_trend(
        deployment.store(TRANSACTIONS_TOPIC).read(),
        deployment.store(ALERTS_TOPIC).read(),
    )


def train_deploy_score(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Retrain on all usable labelled payments, save the model and score the stream with it."""
    deployment = Deployment(spark, new_workspace_path(spark, "scorer"))
    train_df = read_table(spark, data_dir, "labeled_payments").filter(is_usable())
    deploy(train_df, NUMERIC_FEATURES, deployment.models, "retrained")
    _run_jobs(
        deployment, _read_raw_messages(spark, data_dir), batches, deployment.scorer()
    )
    results = decode_scored(deployment.topic(TRANSACTIONS_TOPIC).read())
    return results.select(
        "message_id", "transaction_id", "user_id", "fraud_score", "fraud_flag"
    )


def stream_score_with_history(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Score with the rolling-feature model, keeping ten minutes of user history across batches."""
    deployment = _create_deployment(spark, data_dir, "rolling")
    messages = _read_raw_messages(spark, data_dir)
    incoming = deployment.topic(INCOMING_TOPIC).table
    with running(deployment.scorer(kind=HistoryScorer)) as queries:
        run_replays(
            [Replay(messages, F.unix_micros("received_at"), incoming, batches)], queries
        )
    payment_cols = ["transaction_id", "user_id", "transaction_amount", "event_time"]
    return _read_published_messages(deployment).select(
        "topic",
        "message_id",
        *payment_cols,
        *ROLLING_FEATURES,
        "fraud_score",
        "fraud_flag",
    )


def stream_start_at_latest(
    spark: SparkSession,
    data_dir: str,
    start_at: datetime = TRAFFIC_START + timedelta(days=1),
    stop_at: datetime = TRAFFIC_MIDPOINT,
) -> DataFrame:
    """Start the scorer at the latest offset, restart it, and report each message's outcome.

    Messages received before `start_at` are already in the topic when the scorer first starts.
    Messages received at or after `stop_at` arrive while the scorer is down.
    """
    deployment = _create_deployment(spark, data_dir)
    messages = _read_raw_messages(spark, data_dir)
    source = FolderTopic(
        spark, f"{deployment.root}/topics/{INCOMING_TOPIC}", from_latest=True
    )
    is_backlog = F.col("received_at") < as_utc(start_at)
    source.publish(messages.filter(is_backlog), "backlog")
    live_replay, downtime_replay = _split_replays_at(
        deployment, messages.filter(~is_backlog), stop_at
    )
    with running(deployment.scorer(source=source)) as queries:
        run_replays([live_replay], queries)
    downtime_replay.deliver(len(downtime_replay))
    scorer = deployment.scorer(source=source)
    scorer.catch_up()

    published = _read_published_messages(deployment).select(
        "message_id", "topic", "transaction_id", "fraud_score"
    )
    outputs = [published, scorer.quarantine.read().select("message_id", "reason")]
    outcome = (
        F.when(F.bool_or(F.col("topic") == ALERTS_TOPIC), "alerted")
        .when(F.count("topic") > 0, "published")
        .when(F.count("reason") > 0, "quarantined")
        .otherwise("skipped")
    )
    agg_exprs = (F.max(name).alias(name) for name in ("transaction_id", "fraud_score"))
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    combined_df = reduce(union_by_name, outputs, messages.select("message_id"))
    return combined_df.groupBy("message_id").agg(outcome.alias("outcome"), *agg_exprs)


def _read_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_messages")


def _create_deployment(
    spark: SparkSession, data_dir: str, model_name: str = "deployed"
) -> Deployment:
    deployment = Deployment(spark, new_workspace_path(spark, "scorer"))
    deployment.models.save(load_saved_model(spark, data_dir, model_name))
    return deployment


def _run_jobs(
    deployment: Deployment, messages: DataFrame, batches: int, *jobs: StreamJob
) -> None:
    replay = Replay(
        messages, "message_id", deployment.topic(INCOMING_TOPIC).table, batches
    )
    with running(*jobs) as queries:
        run_replays([replay], queries)


def _split_replays_at(
    deployment: Deployment, messages: DataFrame, cutoff: datetime
) -> list[Replay]:
    """Return two replays: messages received before `cutoff`, and those at or after it."""
    incoming = deployment.topic(INCOMING_TOPIC).table
    is_before = F.col("received_at") < as_utc(cutoff)
    return [
        Replay(messages.filter(cond), "message_id", incoming, 1)
        for cond in (is_before, ~is_before)
    ]


def _read_published_messages(deployment: Deployment) -> DataFrame:
    count_col = "failed_transaction_count_10m"
    return decode_scored(deployment.published()).withColumn(
        count_col, F.col(count_col).cast("long")
    )
