"""Batch scoring and diagnostics jobs for the saved models."""

from pyspark.sql import DataFrame, SparkSession

from paysentry.model import diagnostics, scoring
from paysentry.model.logistic import FraudModel
from paysentry.operators.features import with_batch_start
from paysentry.plans.export import read_table, load_saved_model
from paysentry.schemas import ROLLING_FEATURES
from paysentry.session import new_workspace_path


def score_payments(
    spark: SparkSession, data_dir: str, model: str = "deployed"
) -> DataFrame:
    """Return each payment's fraud score, prediction, alert flag and severity."""
    scored_df = scoring.score_payments(
        *_load_payments_and_model(spark, data_dir, model)
    )
    return scored_df.select(
        "arrival_seq",
        "transaction_id",
        "fraud_score",
        "prediction",
        "fraud_flag",
        "severity",
    )


def backfill_rolling_scores(
    spark: SparkSession, data_dir: str, model: str = "rolling", output: str = ""
) -> DataFrame:
    """Validate, deduplicate and score the full payment history, and write the results."""
    output = output or new_workspace_path(spark, "backfill")
    return scoring.backfill(
        *_load_payments_and_model(spark, data_dir, model), output
    ).select(
        "transaction_id",
        "arrival_seq",
        "user_id",
        "event_time",
        "transaction_amount",
        *ROLLING_FEATURES,
        "fraud_score",
        "fraud_flag",
    )


def batch_stats(
    spark: SparkSession, data_dir: str, model: str = "deployed"
) -> DataFrame:
    """Count total, flagged, legitimate and unscored payments per 5-second scoring micro-batch."""
    payments, fraud_model = _load_payments_and_model(spark, data_dir, model)
    return scoring.batch_stats(
        fraud_model.score(with_batch_start(payments)), by=["batch_start"]
    )


def explain_alerts(
    spark: SparkSession, data_dir: str, model: str = "deployed", n: int = 3
) -> DataFrame:
    """Return the top `n` feature contributions to each flagged payment's score."""
    payments, fraud_model = _load_payments_and_model(spark, data_dir, model)
    return diagnostics.explain_alerts(payments, fraud_model, "arrival_seq", n)


def compare_model_decisions(
    spark: SparkSession,
    data_dir: str,
    model: str = "deployed",
    challenger: str = "lean",
) -> DataFrame:
    """Compare the alert decisions of two saved models by date."""
    challenger_model = load_saved_model(spark, data_dir, challenger)
    return diagnostics.compare_model_decisions(
        *_load_payments_and_model(spark, data_dir, model), challenger_model
    )


def batch_feature_shortfall(
    spark: SparkSession, data_dir: str, model: str = "rolling"
) -> DataFrame:
    """Count decisions that change because streaming features are limited to one micro-batch."""
    return diagnostics.batch_feature_shortfall(
        *_load_payments_and_model(spark, data_dir, model)
    )


def unseen_categories(
    spark: SparkSession, data_dir: str, model: str = "deployed"
) -> DataFrame:
    """Find unseen category values in live traffic, which the saved model silently ignores."""
    return diagnostics.unseen_categories(
        *_load_payments_and_model(spark, data_dir, model)
    )


def score_drift(
    spark: SparkSession, data_dir: str, model: str = "deployed"
) -> DataFrame:
    """Compare each day's score distribution with the labelled baseline."""
    payments, fraud_model = _load_payments_and_model(spark, data_dir, model)
    baseline = read_table(spark, data_dir, "labeled_payments")
    return diagnostics.score_drift(payments, baseline, fraud_model)


def _load_payments_and_model(
    spark: SparkSession, data_dir: str, model: str
) -> tuple[DataFrame, FraudModel]:
    return read_table(spark, data_dir, "payments"), load_saved_model(
        spark, data_dir, model
    )
