"""Column expressions for fraud scores, predictions, alert flags and severity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysentry.functions.numbers import indicator
from paysentry.settings import DEPLOYED, HIGH_SEVERITY, PREDICTION_THRESHOLD


def fraud_probability(margin: Column) -> Column:
    """Convert a logistic regression margin to a probability with the sigmoid function."""
    return 1.0 / (1.0 + F.exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute per-row log loss (base e) from the margin, so it stays finite at scores of 0 or 1."""
    neg_signed_margin = F.when(label == 1, -margin).otherwise(margin)
    return F.greatest(neg_signed_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(neg_signed_margin))
    )


def prediction(score: Column, threshold: float = PREDICTION_THRESHOLD) -> Column:
    """Return the predicted label, or null if the score is null."""
    return (score > threshold).cast("int")


def fraud_flag(score: Column, threshold: float = DEPLOYED.fraud_threshold) -> Column:
    """Return 1 if the score is strictly above the threshold, else 0 (including for null scores)."""
    return indicator(score > threshold)


def alert_severity(score: Column, threshold: float = HIGH_SEVERITY) -> Column:
    """Return `high` if the score is strictly above the threshold, else `medium`."""
    return F.when(score > threshold, "high").otherwise("medium")


def is_flagged() -> Column:
    """Check whether `fraud_flag` is exactly 1. Upstream scorers also send other values."""
    return F.col("fraud_flag") == 1
