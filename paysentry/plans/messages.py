"""Batch jobs that process messages and training files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.operators import messages, uniqueness
from paysentry.plans.export import (
    STORE_TABLES,
    read_table,
    stored_transactions,
    restore_training_files,
)
from paysentry.schemas import PAYMENT, TRANSACTION
from paysentry.session import new_workspace_path
from paysentry.sources import training_files
from paysentry.sources.tables import SnapshotTable, write_split
from paysentry.streaming.deployment import Deployment
from paysentry.streaming.recovery import republish


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw messages into typed columns, with nulls for unparseable values."""
    parsed_df = messages.parse_transactions(read_table(spark, data_dir, "raw_messages"))
    return parsed_df.select("message_id", *PAYMENT.names, "timestamp_text")


def quarantine_raw_messages(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write valid messages as typed rows, quarantine the rest, and return the quarantined rows."""
    output = output or new_workspace_path(spark, "quarantine")
    parsed_df = messages.parse_transactions(read_table(spark, data_dir, "raw_messages"))
    validated_df = messages.with_rejection_reason(parsed_df, messages.REQUIRED_TO_SCORE)
    quarantine_dir = SnapshotTable(spark, f"{output}/quarantine").next_folder()
    payments_dir = SnapshotTable(spark, f"{output}/payments").next_folder()
    write_split(validated_df, messages.is_rejected(), quarantine_dir, payments_dir)
    quarantined_df = spark.read.schema(messages.REJECTED_MESSAGE_SCHEMA).parquet(
        quarantine_dir.path
    )
    return quarantined_df.select("message_id", "reason", "missing_fields", "payload")


def normalize_scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize scored messages from both topics and return the loadable rows."""
    normalized_df = messages.normalize_scored(
        read_table(spark, data_dir, "scored_messages")
    )
    loadable_df = normalized_df.filter(messages.is_loadable())
    return loadable_df.select("message_id", "topic", *TRANSACTION.names, "time_layout")


def scored_message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each backlog message as inserted, rejected, already stored or a duplicate."""
    store_dfs = {
        topic: read_table(spark, data_dir, name) for topic, name in STORE_TABLES.items()
    }
    return uniqueness.classify_messages(
        read_table(spark, data_dir, "scored_messages"), store_dfs
    )


def first_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by transaction ID, keeping the first arrival and counting duplicates and conflicts."""
    return uniqueness.deduplicate_transactions(read_table(spark, data_dir, "payments"))


def republish_scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored transactions to both topics and read back the published messages."""
    deployment = Deployment(spark, new_workspace_path(spark, "republish"))
    republish(stored_transactions(spark, data_dir), deployment.routes())
    fields = F.col("fields")
    return (
        deployment.published()
        .withColumn("fields", F.from_json("payload", "map<string,string>"))
        .select(
            "topic",
            fields["Transaction_ID"].alias("transaction_id"),
            "payload",
            fields["event_time"].alias("event_time_text"),
            F.size(fields).alias("field_count"),
        )
    )


def read_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled CSV files as typed records."""
    return training_files.read_training_csv(
        spark, restore_training_files(spark, data_dir)
    )
