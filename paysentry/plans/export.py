"""Schemas, readers and default timestamps for jobs that run on an export of the system's tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from paysentry.model.logistic import TERM_SCHEMA, FraudModel
from paysentry.schemas import (
    ALERT,
    INT,
    LONG,
    MESSAGE,
    PAYMENT,
    TEXT,
    TIME,
    TRANSACTION,
    build_schema,
)
from paysentry.session import new_workspace_path
from paysentry.settings import ALERTS_TOPIC, TRANSACTIONS_TOPIC
from paysentry.sources.training_files import write_training_files

# The export's snapshot time, and the start and midpoint of the traffic it covers.
CLOCK = datetime(2024, 1, 31, tzinfo=UTC)
TRAFFIC_START = datetime(2024, 1, 17, tzinfo=UTC)
TRAFFIC_MIDPOINT = datetime(2024, 1, 24, tzinfo=UTC)

# Start of the export's last day, used as the cutoff by jobs that run in two steps.
LAST_DAY = datetime(2024, 1, 30, tzinfo=UTC)

# Time-based train/test splits hold out labelled payments at or after this timestamp.
TEST_START = datetime(2024, 1, 13, tzinfo=UTC)

STORE_TABLES = {
    TRANSACTIONS_TOPIC: "stored_transactions",
    ALERTS_TOPIC: "stored_alerts",
}

TABLES = {
    "raw_messages": MESSAGE,
    "payments": build_schema(build_schema(arrival_seq=LONG, received_at=TIME), PAYMENT),
    "training_lines": build_schema(line_id=LONG, file_name=TEXT, line_text=TEXT),
    "labeled_payments": build_schema(
        build_schema(row_id=LONG), PAYMENT, fraud_label=INT
    ),
    "model_terms": build_schema(TERM_SCHEMA, model_name=TEXT),
    "scored_messages": build_schema(MESSAGE, topic=TEXT),
    "stored_transactions": build_schema(TRANSACTION, id=LONG, created_at=TIME),
    "stored_alerts": build_schema(ALERT, id=LONG, created_at=TIME),
    "ingest_log": build_schema(
        entry_id=LONG, topic=TEXT, outcome=TEXT, elapsed_ms=LONG, logged_at=TIME
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the export using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported transaction store."""
    return read_table(spark, data_dir, "stored_transactions")


def stored_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported alert store."""
    return read_table(spark, data_dir, "stored_alerts")


def load_saved_model(
    spark: SparkSession, data_dir: str, name: str = "deployed"
) -> FraudModel:
    """Load an exported model by name."""
    return FraudModel.from_catalogue(read_table(spark, data_dir, "model_terms"), name)


def restore_training_files(spark: SparkSession, data_dir: str) -> str:
    """Write the exported training lines back to CSV files and return their directory."""
    output_dir = new_workspace_path(spark, "training-files")
    write_training_files(read_table(spark, data_dir, "training_lines"), output_dir)
    return output_dir
