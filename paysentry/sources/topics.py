"""Message topics backed by Kafka or a shared directory.

Both backends expose `message_id`, `received_at` and `payload`. A published message also identifies
its source message and the model that scored it. A topic's `arrival` lists the columns that sort
its messages in arrival order.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from paysentry.schemas import INT, LONG, MESSAGE, TEXT, TIME, build_schema
from paysentry.sources.folders import Folder
from paysentry.sources.tables import BATCH, BatchTable, conform_to_schema

PUBLISHED_MESSAGE = build_schema(MESSAGE, model_name=TEXT)

# Record schema returned by Spark's Kafka connector.
KAFKA_RECORD = build_schema(
    partition=INT,
    offset=LONG,
    timestamp=TIME,
    value=BinaryType(),
    headers=ArrayType(build_schema(key=TEXT, value=BinaryType())),
)

# Offsets are only ordered within a partition, so sort by broker timestamp first.
BROKER_ARRIVAL = ("received_at", "partition_no", "record_offset")

_OFFSET_BITS = 47


class Topic(Protocol):
    """Interface for consuming and publishing messages."""

    arrival: tuple[str, ...]

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def read_stream(self, progress: Folder) -> DataFrame:
        """Stream messages for the job that checkpoints under `progress`."""

    def publish(self, messages: DataFrame, batch_key: str) -> None:
        """Publish a batch of messages with at-least-once delivery."""


class FolderTopic:
    """A topic backed by Parquet files. Publishing is idempotent per batch key.

    With `from_latest`, a job skips existing batches on its first start.
    """

    arrival = ("message_id",)

    def __init__(self, spark: SparkSession, path: str, from_latest: bool = False):
        self.table = BatchTable(spark, path, PUBLISHED_MESSAGE)
        self._from_latest = from_latest

    def read(self) -> DataFrame:
        """Read all published messages, including their `batch` key."""
        return self.table.read()

    def read_stream(self, progress: Folder) -> DataFrame:
        """Stream messages for the job that checkpoints under `progress`."""
        messages = self.table.read_stream()
        skipped_folder = progress / "skipped"
        if self._from_latest and not (progress / "checkpoint").exists():
            skipped_folder.publish(
                self.table.read().select(BATCH).distinct().write.parquet
            )
        if skipped_folder.exists():
            batch_key = F.regexp_extract(
                "_metadata.file_path", f"/{BATCH}=([^/]*)/[^/]*$", 1
            )
            skipped_batches = self.table.spark.read.parquet(skipped_folder.path)
            messages = messages.withColumn(BATCH, batch_key).join(
                skipped_batches, BATCH, "left_anti"
            )
        return messages.select(*MESSAGE.names)

    def publish(self, messages: DataFrame, batch_key: str) -> None:
        """Publish a batch of messages unless `batch_key` has already been published."""
        self.table.append(messages, batch_key)


class ArchivedTopic:
    """A read-only Parquet archive of Kafka records, decoded the same way as a live topic."""

    arrival = BROKER_ARRIVAL

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, KAFKA_RECORD)

    def read(self) -> DataFrame:
        """Read all archived messages."""
        return from_kafka_records(self.table.read())

    def read_stream(self, progress: Folder) -> DataFrame:
        """Stream the archived messages batch by batch."""
        return from_kafka_records(self.table.read_stream())

    def publish(self, messages: DataFrame, batch_key: str) -> None:
        """Raise `TypeError`, since only a broker can assign partitions and offsets."""
        raise TypeError("an archived topic can only be read")


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires the `spark-sql-kafka` package on the classpath.

    `options` are passed to the connector, e.g. `maxOffsetsPerTrigger` or security settings.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    arrival = BROKER_ARRIVAL

    def read_options(self) -> dict[str, str]:
        """Return the Kafka source options, starting from the latest offsets by default."""
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "latest",
            "includeHeaders": "true",
        }
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read all messages still retained by the broker."""
        options = self.read_options() | {"startingOffsets": "earliest"}
        return from_kafka_records(
            self.spark.read.format("kafka").options(**options).load()
        )

    def read_stream(self, progress: Folder) -> DataFrame:
        """Stream messages from the topic. Spark tracks the offsets in its checkpoint."""
        records = (
            self.spark.readStream.format("kafka").options(**self.read_options()).load()
        )
        return from_kafka_records(records)

    def publish(self, messages: DataFrame, batch_key: str) -> None:
        """Publish a batch of messages. Replaying a batch produces duplicates."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with `partition_no` and `record_offset` columns.

    Records published by this library keep the message id and model name from their headers. Other
    records use `record_position` as their id.
    """

    def get_header(name: str) -> Column:
        matches = F.filter("headers", lambda header: header["key"] == name)
        return F.get(matches, 0)["value"].cast("string")

    renames = {"partition": "partition_no", "offset": "record_offset"}
    return (
        conform_to_schema(records, KAFKA_RECORD)
        .withColumnsRenamed(renames)
        .select(
            F.coalesce(
                get_header("message_id").try_cast(LONG), record_position()
            ).alias("message_id"),
            F.col("timestamp").alias("received_at"),
            F.col("value").cast("string").alias("payload"),
            get_header("model_name").alias("model_name"),
            *renames.values(),
        )
    )


def record_position() -> Column:
    """Pack partition and offset into a topic-unique id that sorts by partition, then offset."""
    return F.shiftleft(F.col("partition_no").cast(LONG), _OFFSET_BITS) + F.col(
        "record_offset"
    )


def arrival_seq(topic: Topic) -> Column:
    """Return a topic-unique sequence number that breaks ties on `received_at`."""
    return record_position() if topic.arrival == BROKER_ARRIVAL else F.col("message_id")


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, unkeyed so high-volume users can't skew partitions."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ("message_id", "model_name")
    ]
    return conform_to_schema(messages, PUBLISHED_MESSAGE).select(
        F.col("payload").cast("binary").alias("value"),
        F.array(*headers).alias("headers"),
    )


def open_topic(spark: SparkSession, uri: str, from_latest: bool = False) -> Topic:
    """Open a topic from `kafka://host:port/name?option=value`, `archive:folder` or a plain path.

    With `from_latest`, a job skips a folder topic's existing batches on first start, as with Kafka.
    """
    parts = urlsplit(uri)
    if parts.scheme == "archive":
        return ArchivedTopic(spark, uri.removeprefix("archive:"))
    if parts.scheme == "kafka":
        return KafkaTopic(
            spark, parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query))
        )
    return FolderTopic(spark, uri, from_latest)
