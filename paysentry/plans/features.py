"""Feature engineering jobs for parsed payments."""

from pyspark.sql import DataFrame, SparkSession

from paysentry.functions.times import DAY, HOUR
from paysentry.operators import features
from paysentry.plans.export import read_table
from paysentry.schemas import ROLLING_FEATURES
from paysentry.settings import STANDALONE


def rolling_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-minute rolling mean amount and high-risk count over each user's full history."""
    payments = read_table(spark, data_dir, "payments")
    features_df = features.with_rolling_features(payments, "arrival_seq")
    return features_df.select("arrival_seq", "user_id", "event_time", *ROLLING_FEATURES)


def rolling_features_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-minute rolling features in Spark SQL using the standalone rules."""
    features_df = features.rolling_features_sql(
        read_table(spark, data_dir, "payments"), STANDALONE
    )
    return features_df.select("arrival_seq", *ROLLING_FEATURES)


def rolling_features_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling features within each 5-second micro-batch, matching the standalone scorer."""
    payments = features.with_batch_start(read_table(spark, data_dir, "payments"))
    features_df = features.with_rolling_features(
        payments, "arrival_seq", STANDALONE, ["batch_start"]
    )
    return features_df.select("arrival_seq", "batch_start", *ROLLING_FEATURES)


def rolling_features_long_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-hour and 24-hour rolling features to capture fraud spanning more than 10 minutes."""
    payments = read_table(spark, data_dir, "payments")
    return features.long_frame_features(
        payments, "arrival_seq", {"1h": HOUR, "24h": DAY}
    )


def weekend_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily mismatches between the producer's weekend flag and the event time."""
    return features.audit_weekend_flag(read_table(spark, data_dir, "payments"))
