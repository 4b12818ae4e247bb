"""Standard deployment layout for the full pipeline under one root directory."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.times import utc_now
from paysentry.model.registry import ModelFolder
from paysentry.operators.throughput import deployment_metrics
from paysentry.settings import (
    ALERTS_TOPIC,
    DEPLOYED,
    INCOMING_TOPIC,
    TRANSACTIONS_TOPIC,
    ScoringRules,
)
from paysentry.sources.database import DatabaseStore
from paysentry.sources.stores import Store, alert_store, transaction_store
from paysentry.sources.tables import BatchTable
from paysentry.sources.topics import FolderTopic, KafkaTopic, Topic
from paysentry.streaming.jobs import StreamJob
from paysentry.streaming.live import (
    AlertPush,
    LiveAlertFeed,
    LiveHighRiskUsers,
    LiveHourlyStats,
    LiveKpis,
    LiveLocationShare,
    LogFollower,
)
from paysentry.streaming.loader import LOG_ENTRY, Listener, Loader
from paysentry.streaming.scorer import Route, Scorer

_STORES = {TRANSACTIONS_TOPIC: transaction_store, ALERTS_TOPIC: alert_store}
_DASHBOARD = {
    TRANSACTIONS_TOPIC: {"kpis": LiveKpis, "hourly_stats": LiveHourlyStats},
    ALERTS_TOPIC: {
        "pushed_alerts": AlertPush,
        "alert_feed": LiveAlertFeed,
        "location_share": LiveLocationShare,
        "high_risk_users": LiveHighRiskUsers,
    },
}


class Deployment:
    """Wires the model, topics, stores and jobs together under `root`.

    Topics use Kafka if `broker` is set, and directories under `root` otherwise.
    """

    def __init__(self, spark: SparkSession, root: str, broker: str | None = None):
        self.spark = spark
        self.root = root
        self.model_folder = f"{root}/model"
        self._broker = broker

    @property
    def models(self) -> ModelFolder:
        """The registry the scorer loads its model from."""
        return ModelFolder(self.spark, self.model_folder)

    def topic(self, name: str) -> FolderTopic | KafkaTopic:
        """Return the topic with the given name."""
        if self._broker:
            return KafkaTopic(self.spark, self._broker, name)
        return FolderTopic(self.spark, f"{self.root}/topics/{name}")

    def published(self) -> DataFrame:
        """Read the messages from both scored topics, adding a `topic` name column."""
        transactions, alerts = (
            self.topic(name).read().withColumn("topic", F.lit(name)) for name in _STORES
        )
        return transactions.unionByName(alerts)

    def store(self, topic: str) -> Store:
        """Return the target store for a scored topic."""
        return _STORES[topic](self.spark, f"{self.root}/stores/{topic}")

    def routes(self) -> list[Route]:
        """Route all results to the transaction topic, and flagged ones to the alert topic too."""
        alert_route = Route(self.topic(ALERTS_TOPIC), flagged_only=True)
        return [Route(self.topic(TRANSACTIONS_TOPIC)), alert_route]

    def scorer(
        self,
        rules: ScoringRules = DEPLOYED,
        source: Topic | None = None,
        routes: Sequence[Route] | None = None,
        kind: type[Scorer] = Scorer,
    ) -> Scorer:
        """Build the scorer. By default it reads the incoming topic and writes both scored ones."""
        return kind(
            self.spark,
            source=source or self.topic(INCOMING_TOPIC),
            routes=routes or self.routes(),
            model_folder=self.model_folder,
            progress_folder=f"{self.root}/progress/scorer",
            audit_folder=f"{self.root}/audit/scorer",
            rules=rules,
        )

    def loader(
        self,
        topic: str,
        store: Store | DatabaseStore | None = None,
        listeners: Sequence[Listener] = (),
        progress: str = "progress",
    ) -> Loader:
        """Build the loader for a scored topic. A new `progress` name starts a fresh checkpoint."""
        return Loader(
            self.spark,
            name=topic,
            source=self.topic(topic),
            store=store or self.store(topic),
            progress_folder=f"{self.root}/{progress}/{topic}",
            audit_folder=f"{self.root}/audit/{topic}",
            listeners=listeners,
        )

    def jobs(
        self, rules: ScoringRules = DEPLOYED, dashboard: bool = False
    ) -> list[StreamJob]:
        """Build the scorer and both loaders, upstream first, optionally with the live dashboard."""
        loaders = []
        for topic, reports in _DASHBOARD.items():
            store = self.store(topic)
            enabled = reports.items() if dashboard else ()
            listeners = [
                report(store, f"{self.root}/live/{name}") for name, report in enabled
            ]
            loaders.append(self.loader(topic, store, listeners))
        log_followers = [self._log_follower(loaders)] if dashboard else []
        return [self.scorer(rules), *loaders, *log_followers]

    def metrics(self) -> DataFrame:
        """Compute the current `deployment_metrics` from the loaders' audit logs."""
        logs = (
            BatchTable(self.spark, f"{self.root}/audit/{t}/log", LOG_ENTRY)
            for t in _STORES
        )
        return deployment_metrics(
            reduce(DataFrame.union, map(BatchTable.read, logs)), utc_now()
        )

    def _log_follower(self, loaders: Sequence[Loader]) -> LogFollower:
        log = reduce(
            DataFrame.unionByName, (loader.log.read_stream() for loader in loaders)
        )
        folders = f"{self.root}/progress/log", f"{self.root}/live/processing_metrics"
        return LogFollower(self.spark, log, *folders)
