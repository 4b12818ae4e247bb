"""Monitor alert delivery for flagged transactions, since the scorer's dual write isn't atomic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.decisions import is_flagged
from paysentry.functions.fields import all_of, salt
from paysentry.functions.numbers import floor_div
from paysentry.functions.times import MICROS_PER_SECOND
from paysentry.operators.messages import decode_scored, is_loadable
from paysentry.schemas import DOUBLE, LONG, TEXT, TIME, build_schema
from paysentry.sources.tables import BatchTable
from paysentry.sources.topics import Topic
from paysentry.streaming.jobs import Batch, BatchStateTable, StreamJob

UNDELIVERED = build_schema(
    message_id=LONG,
    transaction_id=TEXT,
    user_id=TEXT,
    fraud_score=DOUBLE,
    received_at=TIME,
)

_MIN_TIMESTAMP = -(2**62)


def find_undelivered_alerts(
    flagged: DataFrame, alerts: DataFrame, within_seconds: int
) -> DataFrame:
    """Return flagged messages with no alert for the same transaction id within `within_seconds`.

    Alerts are pre-aggregated to the min and max timestamp per id and time bucket of that width.
    Each message then joins against at most three buckets, however often its id is repeated, and
    salting spreads duplicates of a message across tasks.
    """
    tolerance_us = within_seconds * MICROS_PER_SECOND
    received_us = F.unix_micros("received_at")
    time_bucket = floor_div(received_us, tolerance_us)
    join_keys = ["transaction_id", "stretch", "salt"]
    salted = flagged.withColumns({"stretch": time_bucket, "salt": salt("message_id")})
    alert_ranges = (
        alerts.groupBy("transaction_id", time_bucket.alias("stretch"))
        .agg(
            (F.min(received_us) - tolerance_us).alias("from"),
            (F.max(received_us) + tolerance_us).alias("until"),
        )
        .withColumn(
            "stretch", F.explode(F.sequence(F.col("stretch") - 1, F.col("stretch") + 1))
        )
        .join(salted.select(*join_keys).distinct(), join_keys[:2])
        .select(F.struct(*join_keys, "from", "until").alias("cover"))
    )
    alert_range = F.col("cover")
    keys_match = all_of(F.col(name) == alert_range[name] for name in join_keys)
    join_condition = keys_match & received_us.between(
        alert_range["from"], alert_range["until"]
    )
    return salted.join(alert_ranges, join_condition, "left_anti").drop(
        "stretch", "salt"
    )


class AlertDeliveryMonitor(StreamJob):
    """Appends flagged transaction messages with a late or missing alert to `findings`.

    Each topic must be ordered by `received_at`, but one may lag behind the other: a message is
    only reported once the alert topic's watermark passes its deadline. Set `max_lag_seconds` to
    cap the assumed lag, so that a stalled alert topic is also detected.
    """

    def __init__(
        self,
        spark: SparkSession,
        *,
        transactions: Topic,
        alerts: Topic,
        progress_folder: str,
        sink_folder: str,
        within_seconds: int = 600,
        max_lag_seconds: int | None = None,
    ):
        super().__init__(spark, progress_folder)
        self.findings = BatchTable(spark, sink_folder, UNDELIVERED)
        self.pending = BatchStateTable(self.progress)
        self._transactions = transactions
        self._alerts = alerts
        self._within = within_seconds
        self._max_lag = max_lag_seconds

    def stream(self) -> DataFrame:
        """Union both topics. Rows that aren't `relevant` still advance their topic's watermark."""
        if self.findings.batch_folder(self._closing_key).exists():
            raise ValueError(
                "this watch has been closed; start it with a new progress folder"
            )
        transactions = self._transactions.read_stream(self.progress / "transactions")
        alerts = self._alerts.read_stream(self.progress / "alerts")
        messages = transactions.withColumn("is_alert", F.lit(False)).unionByName(
            alerts.withColumn("is_alert", F.lit(True))
        )
        is_relevant = is_loadable() & (F.col("is_alert") | is_flagged())
        decoded = decode_scored(messages)
        return decoded.select(
            *UNDELIVERED.names, "is_alert", is_relevant.alias("relevant")
        )

    def process(self, batch: Batch) -> None:
        """Report overdue messages; keep pending ones and alerts that may still match in state."""
        messages = batch.rows
        previous_state = self.pending.before(batch)
        if previous_state is not None:
            messages = messages.unionByName(
                previous_state.filter("NOT overdue").drop("overdue")
            )
        is_alert = F.col("is_alert")
        deadline = F.unix_micros("received_at") + self._within * MICROS_PER_SECOND
        watermarks = messages.groupBy(is_alert).agg(
            F.max("received_at").alias("received_at")
        )
        transaction_watermark, alert_watermark = self._read_clocks(watermarks)
        alerts = messages.filter(F.col("relevant") & is_alert)
        new_state = self.pending.hand_on(
            batch,
            find_undelivered_alerts(
                messages.filter(_expects_alert()), alerts, self._within
            )
            .unionByName(alerts.filter(deadline >= transaction_watermark))
            .unionByName(
                watermarks.withColumn("relevant", F.lit(False)),
                allowMissingColumns=True,
            )
            .withColumn("overdue", _expects_alert() & (deadline < alert_watermark)),
        )
        self.findings.append(new_state.filter("overdue"), batch.key)

    def close(self) -> None:
        """Report all pending messages. Call after the topics have ended and the job has stopped."""
        state = self.pending.before()
        if state is not None:
            pending = state.filter(_expects_alert() & ~F.col("overdue"))
            self.findings.append(pending, self._closing_key)

    @property
    def _closing_key(self) -> str:
        return f"{self.job_id}-closing"

    def _read_clocks(self, watermarks: DataFrame) -> tuple[int, int]:
        """Return the transaction and alert topic watermarks in epoch microseconds."""
        by_topic = dict(
            watermarks.select("is_alert", F.unix_micros("received_at")).collect()
        )
        transaction_watermark = by_topic.get(False, _MIN_TIMESTAMP)
        alert_watermark = by_topic.get(True, _MIN_TIMESTAMP)
        if self._max_lag is not None:
            alert_watermark = max(
                alert_watermark,
                transaction_watermark - self._max_lag * MICROS_PER_SECOND,
            )
        return transaction_watermark, alert_watermark


def _expects_alert() -> Column:
    """Check whether a message is a flagged transaction, which requires an alert."""
    return F.col("relevant") & ~F.col("is_alert")
