"""Jobs that evaluate a saved model on the labeled payments."""

from pyspark.sql import DataFrame, SparkSession

from paysentry.model import evaluation
from paysentry.model.splits import is_usable
from paysentry.plans.export import read_table, load_saved_model


def confusion_matrix(
    spark: SparkSession, data_dir: str, model: str = "deployed"
) -> DataFrame:
    """Compute the model's confusion matrix."""
    return evaluation.confusion_matrix(_score_labeled_payments(spark, data_dir, model))


def roc_auc(spark: SparkSession, data_dir: str, model: str = "deployed") -> DataFrame:
    """Compute the exact area under the model's ROC curve."""
    return evaluation.roc_auc(_score_labeled_payments(spark, data_dir, model))


def approx_roc_curve(
    spark: SparkSession, data_dir: str, model: str = "deployed", num_points: int = 1000
) -> DataFrame:
    """Compute the model's ROC curve, downsampled for plotting, and the area under it."""
    return evaluation.approx_roc_curve(
        _score_labeled_payments(spark, data_dir, model), num_points
    )


def weighted_precision_recall(
    spark: SparkSession, data_dir: str, model: str = "deployed"
) -> DataFrame:
    """Compute class-weighted precision and recall at the evaluation and both alert thresholds."""
    return evaluation.weighted_precision_recall(
        _score_labeled_payments(spark, data_dir, model)
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, model: str = "deployed"
) -> DataFrame:
    """Compute detected fraud and false positives at each candidate alert threshold."""
    return evaluation.threshold_sweep(_score_labeled_payments(spark, data_dir, model))


def score_calibration(
    spark: SparkSession, data_dir: str, model: str = "deployed"
) -> DataFrame:
    """Compare the model's scores with observed fraud rates."""
    return evaluation.score_calibration(_score_labeled_payments(spark, data_dir, model))


def segment_model_quality(
    spark: SparkSession, data_dir: str, model: str = "deployed"
) -> DataFrame:
    """Evaluate the model's ranking and alerting performance per segment."""
    return evaluation.segment_model_quality(
        _score_labeled_payments(spark, data_dir, model)
    )


def _score_labeled_payments(
    spark: SparkSession, data_dir: str, model: str
) -> DataFrame:
    valid_payments = read_table(spark, data_dir, "labeled_payments").filter(is_usable())
    return load_saved_model(spark, data_dir, model).score(valid_payments)
