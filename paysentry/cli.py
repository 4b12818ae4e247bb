"""The command line: train, score, load, report and keep the stores in order."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paysentry.functions.times import hours_before, utc_now
from paysentry.model.logistic import FraudModel
from paysentry.model.pipelines import to_pipeline, import_pipeline, save_pipeline
from paysentry.model.registry import ModelFolder
from paysentry.model.scoring import backfill
from paysentry.model.training import train_from_csv
from paysentry.operators import investigation, monitoring, trends
from paysentry.operators.messages import parse_transactions
from paysentry.schemas import (
    ALERT,
    CATEGORICAL_FEATURES,
    FEATURE_SETS,
    LABEL,
    PAYMENT,
    TRANSACTION,
)
from paysentry.session import build_session
from paysentry.settings import (
    ALERTS_TOPIC,
    DEPLOYED,
    STANDALONE,
    TRANSACTIONS_TOPIC,
    TRIGGER_SECONDS,
    ScoringRules,
)
from paysentry.sources.database import Database, DatabaseStore, sync_to_store
from paysentry.sources.folders import Folder
from paysentry.sources.stores import Store
from paysentry.sources.tables import SnapshotTable
from paysentry.sources.topics import Topic, arrival_seq, open_topic
from paysentry.sources.training_files import schema_from_header
from paysentry.streaming import recovery
from paysentry.streaming.delivery import AlertDeliveryMonitor
from paysentry.streaming.deployment import Deployment
from paysentry.streaming.jobs import StreamJob, running
from paysentry.streaming.lateness import LatenessSplitter
from paysentry.streaming.loader import Loader
from paysentry.streaming.scorer import Route, Scorer
from paysentry.streaming.user_features import HistoryScorer, UserFeatureJob

STORE_KINDS = {
    "transactions": (TRANSACTIONS_TOPIC, TRANSACTION, "transactions"),
    "alerts": (ALERTS_TOPIC, ALERT, "fraud_alerts"),
}

# A report is given those of `transactions`, `alerts`, `as_of`, `hours` and `n` that it names.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    "dashboard": monitoring.dashboard_snapshot,
    "kpis": monitoring.fraud_kpis,
    "hourly": monitoring.hourly_trend,
    "health": monitoring.health_summary,
    "recent-transactions": monitoring.recent_transactions,
    "recent-alerts": monitoring.recent_alerts,
    "fraud-alerts": monitoring.recent_fraud_alerts,
    "alert-feed": monitoring.alert_feed,
    "alert-kpis": monitoring.alert_kpis,
    "high-risk-users": monitoring.high_risk_users,
    "locations": monitoring.location_share,
    "segments": trends.fraud_rate_by_segment,
    "budget-cutoffs": trends.alert_budget_cutoffs,
    "user-profiles": investigation.user_risk_profile,
    "alert-context": investigation.alert_context,
    "alert-bursts": investigation.alert_bursts,
    "reconcile": investigation.reconcile_alerts,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, in the active Spark session or a new one."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("paysentry").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"paysentry {options.command}"
    )
    options.run(spark, options)


def train(spark: SparkSession, options: Namespace) -> None:
    """Train the classifier from labelled CSV files, evaluate it and save it."""
    layout = schema_from_header(spark, options.input)
    lacking = {LABEL, *FEATURE_SETS[options.feature_set], *CATEGORICAL_FEATURES}
    lacking -= {name.lower() for name in layout.names}
    if lacking:
        raise SystemExit(f"the header of the files lacks {', '.join(sorted(lacking))}")
    folders = options.input, options.model_folder
    train_from_csv(spark, *folders, options.feature_set, layout).show(vertical=True)


def import_model(spark: SparkSession, options: Namespace) -> None:
    """Make a saved MLlib pipeline, or a model from a table of terms, the current model."""
    if options.pipeline:
        model = import_pipeline(spark, options.pipeline, options.name)
    else:
        model = FraudModel.from_catalogue(
            spark.read.parquet(options.terms), options.name
        )
    ModelFolder(spark, options.model_folder).save(model)


def export_model(spark: SparkSession, options: Namespace) -> None:
    """Save the current model as a standard MLlib pipeline, and print the folder to load."""
    model = ModelFolder(spark, options.model_folder).load()
    print(save_pipeline(spark, to_pipeline(model), options.output))


def score(spark: SparkSession, options: Namespace) -> None:
    """Score a topic of raw messages. Without a transaction topic, all results go to the alerts."""
    routes = [
        Route(open_topic(spark, options.alerts_topic), bool(options.transactions_topic))
    ]
    if options.transactions_topic:
        routes.append(Route(open_topic(spark, options.transactions_topic)))
    scorer = (HistoryScorer if options.with_history else Scorer)(
        spark,
        source=open_topic(spark, options.source, options.from_latest),
        routes=routes,
        model_folder=options.model_folder,
        progress_folder=options.progress,
        audit_folder=options.audit,
        rules=_rules(options),
    )
    _run_streaming_jobs(spark, [scorer], options)


def load(spark: SparkSession, options: Namespace) -> None:
    """Load a topic of scored messages into a store."""
    loader = Loader(
        spark,
        name=STORE_KINDS[options.kind][0],
        source=open_topic(spark, options.source),
        store=_open_store(spark, options.kind, options.store),
        progress_folder=options.progress,
        audit_folder=options.audit,
    )
    _run_streaming_jobs(spark, [loader], options)


def run(spark: SparkSession, options: Namespace) -> None:
    """Run the scorer, both loaders and the live dashboard tables under one folder."""
    system = Deployment(spark, options.root, options.broker)
    _run_streaming_jobs(spark, system.jobs(_rules(options), dashboard=True), options)


def watch(spark: SparkSession, options: Namespace) -> None:
    """Report flagged transactions whose alert doesn't reach the alert topic in time."""
    job = AlertDeliveryMonitor(
        spark,
        transactions=open_topic(spark, options.transactions_topic),
        alerts=open_topic(spark, options.alerts_topic),
        progress_folder=options.progress,
        sink_folder=options.output,
        max_lag_seconds=options.max_lag_seconds,
    )
    _run_streaming_jobs(spark, [job], options)


def user_features(spark: SparkSession, options: Namespace) -> None:
    """Give each payment of a raw topic its rolling features over all earlier batches."""
    payments = _parse_payment_stream(
        open_topic(spark, options.source), Folder(spark, options.progress)
    )
    job = UserFeatureJob(
        spark, payments, options.progress, options.output, _rules(options)
    )
    _run_streaming_jobs(spark, [job], options)


def divert_late(spark: SparkSession, options: Namespace) -> None:
    """Split the payments of a raw topic into those on time and those that fell behind."""
    topic = open_topic(spark, options.source)
    payments = _parse_payment_stream(topic, Folder(spark, options.progress))
    order = (
        ["received_at", "arrival_seq"]
        if "received_at" in topic.arrival
        else ["arrival_seq"]
    )
    job = LatenessSplitter(
        spark, payments, options.progress, options.output, arrival=order
    )
    _run_streaming_jobs(spark, [job], options)


def report(spark: SparkSession, options: Namespace) -> None:
    """Show a report over the stores, or write it as the next version of a table."""
    compute = REPORTS[options.name]
    inputs = {}
    for name, parameter in inspect.signature(compute).parameters.items():
        given = getattr(options, name, None)
        inputs[name] = parameter.default if given is None else given
        if inputs[name] is parameter.empty:
            raise SystemExit(f"report {options.name} needs --{name}")
    since = hours_before(options.as_of, inputs["hours"]) if "hours" in inputs else None
    for kind in inputs.keys() & STORE_KINDS:
        inputs[kind] = _read_store(spark, kind, inputs[kind], since)
    if options.output:
        SnapshotTable(spark, options.output).replace(compute(**inputs))
    else:
        compute(**inputs).show(200, truncate=60)


def metrics(spark: SparkSession, options: Namespace) -> None:
    """Show how many messages a deployment's loaders have stored, and their mean handling time."""
    if not Folder(spark, options.root).exists():
        raise SystemExit(f"there is no deployment at {options.root}")
    Deployment(spark, options.root).metrics().show(vertical=True, truncate=False)


def rescore(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the scored history from a Parquet table of decoded payments."""
    model = ModelFolder(spark, options.model_folder).load()
    backfill(
        spark.read.parquet(options.payments), model, options.output, _rules(options)
    )


def repair(spark: SparkSession, options: Namespace) -> None:
    """Add the lost alerts of flagged transactions. Stop the alert loader first."""
    transactions = _read_store(spark, "transactions", options.transactions)
    alerts = _open_store(spark, "alerts", options.alerts)
    added = recovery.repair_missing_alerts(transactions, alerts)
    print(f"added {added.rows.count()} alerts")


def sync(spark: SparkSession, options: Namespace) -> None:
    """Copy the rows of a database table that a folder store lacks."""
    _, fields, name = STORE_KINDS[options.kind]
    table = DatabaseStore(spark, Database(options.database), name, fields)
    print(f"copied {sync_to_store(table, Store(spark, options.store, fields))} rows")


def compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite a folder store into few, large files, and print the folders it no longer needs."""
    rows = _read_store(spark, options.kind, options.store)
    store = Store(spark, options.output or options.store, STORE_KINDS[options.kind][1])
    if options.output:
        store.adopt(rows.repartitionByRange("event_time", "transaction_id"))
    else:
        store.compact()
    print(*store.segments.unlisted(), sep="\n")


def _open_store(spark: SparkSession, kind: str, address: str) -> Store | DatabaseStore:
    _, fields, table = STORE_KINDS[kind]
    if address.startswith("jdbc:"):
        return DatabaseStore(spark, Database(address), table, fields)
    return Store(spark, address, fields)


def _read_store(
    spark: SparkSession, kind: str, address: str, since: datetime | None = None
) -> DataFrame:
    """The rows of a store. A mistyped folder must not pass for a store without any fraud."""
    if not (address.startswith("jdbc:") or Folder(spark, address).exists()):
        raise SystemExit(f"there is no store at {address}")
    return _open_store(spark, kind, address).read(since)


def _parse_payment_stream(topic: Topic, progress: Folder) -> DataFrame:
    parsed = parse_transactions(topic.read_stream(progress))
    return parsed.select(
        arrival_seq(topic).alias("arrival_seq"), "received_at", *PAYMENT.names
    )


def _rules(options: Namespace) -> ScoringRules:
    given = {name: getattr(options, name) for name in ("fraud_threshold", "high_risk")}
    preset = STANDALONE if options.standalone else DEPLOYED
    return replace(
        preset, **{name: value for name, value in given.items() if value is not None}
    )


def _run_streaming_jobs(
    spark: SparkSession, jobs: Sequence[StreamJob], options: Namespace
) -> None:
    if options.once:
        for job in jobs:
            job.catch_up()
        return
    spark.streams.resetTerminated()
    with running(*jobs, trigger_seconds=options.trigger_seconds):
        spark.streams.awaitAnyTermination()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="paysentry",
        description="A topic is a folder or kafka://host:port/name, a store a folder or JDBC URL.",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    streaming = ArgumentParser(add_help=False)
    streaming.add_argument("--trigger-seconds", type=float, default=TRIGGER_SECONDS)
    streaming.add_argument(
        "--once", action="store_true", help="work off what is there and stop"
    )
    rules = ArgumentParser(add_help=False)
    rules.add_argument(
        "--standalone", action="store_true", help="use the stricter thresholds"
    )
    rules.add_argument("--fraud-threshold", type=float, help="flag scores above this")
    rules.add_argument(
        "--high-risk", type=float, help="count risk scores from this on as high"
    )

    def command(
        action: Callable, *required: str, parents: Sequence = ()
    ) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        summary = action.__doc__
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=action)
        for option in required:
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    training = command(train, "input", "model-folder")
    training.add_argument("--feature-set", choices=FEATURE_SETS, default="eight")

    importing = command(import_model, "name", "model-folder")
    origin = importing.add_mutually_exclusive_group(required=True)
    origin.add_argument("--pipeline", help="folder of a saved MLlib pipeline")
    origin.add_argument("--terms", help="Parquet table of model terms")

    command(export_model, "model-folder", "output")

    folders = ("model-folder", "progress", "audit")
    scoring = command(
        score, "source", "alerts-topic", *folders, parents=[streaming, rules]
    )
    scoring.add_argument("--transactions-topic")
    scoring.add_argument(
        "--from-latest", action="store_true", help="skip a folder's backlog"
    )
    scoring.add_argument(
        "--with-history", action="store_true", help="features across batches"
    )

    loading = command(load, "source", "store", "progress", "audit", parents=[streaming])
    loading.add_argument("kind", choices=STORE_KINDS)

    system = command(run, "root", parents=[streaming, rules])
    system.add_argument(
        "--broker", help="Kafka servers; without them, topics are folders"
    )

    watching = command(
        watch,
        "transactions-topic",
        "alerts-topic",
        "progress",
        "output",
        parents=[streaming],
    )
    watching.add_argument(
        "--max-lag-seconds", type=int, help="how far the alert topic may lag"
    )

    command(user_features, "source", "progress", "output", parents=[streaming, rules])
    command(divert_late, "source", "progress", "output", parents=[streaming])

    reporting = command(report)
    reporting.add_argument("name", choices=REPORTS)
    reporting.add_argument("--transactions", help="the transaction store")
    reporting.add_argument("--alerts", help="the alert store")
    reporting.add_argument("--as-of", type=datetime.fromisoformat, default=utc_now())
    reporting.add_argument("--hours", type=int, help="length of the look-back")
    reporting.add_argument("-n", type=int, help="length of a list")
    reporting.add_argument("--output", help="folder to write to instead of printing")

    command(rescore, "payments", "model-folder", "output", parents=[rules])
    command(repair, "transactions", "alerts")
    command(metrics, "root")
    command(sync, "database", "store").add_argument("kind", choices=STORE_KINDS)

    compacting = command(compact, "store")
    compacting.add_argument("kind", choices=STORE_KINDS)
    compacting.add_argument("--output", help="write a compact copy here instead")
    return parser
