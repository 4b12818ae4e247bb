"""Training jobs and experiments on the labelled data."""

from datetime import datetime
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.decisions import prediction
from paysentry.model import categories, experiments, pipelines, training
from paysentry.model.encoding import FeatureEncoder, non_zero_entries
from paysentry.model.registry import ModelFolder
from paysentry.model.splits import (
    is_usable,
    side,
    split_by_key,
    split_by_time,
    split_by_transaction,
)
from paysentry.operators.features import with_rolling_features
from paysentry.plans.export import (
    TEST_START,
    read_table,
    load_saved_model,
    restore_training_files,
)
from paysentry.schemas import FEATURE_SETS, LABEL, NUMERIC_FEATURES, ROLLING_FEATURES
from paysentry.session import truncate_lineage, new_workspace_path, side_by_side
from paysentry.sources.training_files import parse_training_lines, read_training_csv


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Split payments 80/20 reproducibly, keeping duplicate transactions in the same split."""
    split_df = split_by_transaction(
        _read_labeled_payments(spark, data_dir), "row_id", seed
    )
    return split_df.select("row_id", "transaction_id", LABEL, "split")


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical feature by descending frequency."""
    return categories.index_categories(_read_labeled_payments(spark, data_dir))


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode live payments as feature vectors, using an encoder fitted on the labelled payments."""
    payments = read_table(spark, data_dir, "payments").dropna(
        subset=list(NUMERIC_FEATURES)
    )
    vectors = FeatureEncoder(_read_labeled_payments(spark, data_dir)).with_vectors(
        payments, NUMERIC_FEATURES
    )
    entries = non_zero_entries(F.col("features"))
    return vectors.withColumns(entries).select("arrival_seq", *entries)


def train_fraud_model(
    spark: SparkSession,
    data_dir: str,
    feature_set: str = "eight",
    model_folder: str = "",
) -> DataFrame:
    """Train the classifier from the CSV files, save it and evaluate it on the held-out records."""
    model_folder = model_folder or new_workspace_path(spark, "model")
    files = restore_training_files(spark, data_dir)
    return training.train_from_csv(spark, files, model_folder, feature_set)


def train_lean_model(
    spark: SparkSession, data_dir: str, model_folder: str = ""
) -> DataFrame:
    """Train and save the classifier without the sender's risk score, then score both splits."""
    numeric_cols = FEATURE_SETS["five"]
    registry = ModelFolder(spark, model_folder or new_workspace_path(spark, "model"))
    df = split_by_key(
        _read_labeled_payments(spark, data_dir).filter(is_usable(numeric_cols)),
        "row_id",
    )
    training.train_and_save(df, numeric_cols, registry, "lean")
    prediction_col = prediction(F.col("fraud_score")).alias("prediction")
    return (
        registry.load()
        .score(df)
        .select("row_id", LABEL, "split", "fraud_score", prediction_col)
    )


def train_with_rolling_features(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime = TEST_START,
    model_folder: str = "",
) -> DataFrame:
    """Train and save a model with ten-minute rolling features, then score both splits."""
    registry = ModelFolder(spark, model_folder or new_workspace_path(spark, "model"))
    valid_df = _read_labeled_payments(spark, data_dir).filter(
        is_usable([*NUMERIC_FEATURES, "user_id"])
    )
    df = truncate_lineage(
        with_rolling_features(split_by_time(valid_df, test_from), "row_id")
    )
    training.deploy(side(df, "train"), FEATURE_SETS["eight"], registry, "rolling")
    scored_df = registry.load().score(df)
    return scored_df.select("row_id", LABEL, "split", *ROLLING_FEATURES, "fraud_score")


def train_class_weighted(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_START
) -> DataFrame:
    """Train with balanced class weights, then score the train and test splits."""
    df = split_by_time(
        _read_labeled_payments(spark, data_dir).filter(is_usable()), test_from
    )
    fit_result = training.fit_classifier(side(df, "train"), balance_labels=True)
    return fit_result.model.score(df).select(
        "row_id", LABEL, "split", "fraud_score", "fraud_flag"
    )


def fit_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on all usable labelled payments and return its weights."""
    train_df = _read_labeled_payments(spark, data_dir).filter(is_usable())
    return training.build_weight_table(training.fit_classifier(train_df), train_df)


def compare_feature_sets(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_START
) -> DataFrame:
    """Evaluate the classifier's three feature sets on the same time-based test split."""
    records = read_training_csv(spark, restore_training_files(spark, data_dir))
    return experiments.compare_feature_sets(records, test_from)


def cross_validate_penalty(
    spark: SparkSession, data_dir: str, folds: int = 3
) -> DataFrame:
    """Cross-validate the classifier's regularisation strength."""
    return experiments.cross_validate_penalty(
        _read_labeled_payments(spark, data_dir), folds=folds
    )


def daily_retrain_backtest(
    spark: SparkSession, data_dir: str, days: int = 5
) -> DataFrame:
    """Backtest nightly retraining against the saved model, evaluating on the following day."""
    deployed = load_saved_model(spark, data_dir)
    return experiments.daily_retrain_backtest(
        _read_labeled_payments(spark, data_dir), deployed, days
    )


def import_saved_pipeline(
    spark: SparkSession, data_dir: str, pipeline_dir: str = ""
) -> DataFrame:
    """Import an MLlib pipeline and score payments with both the imported and original models.

    If `pipeline_dir` is not given, a pipeline is first fitted on the labelled payments and
    saved.
    """
    if not pipeline_dir:
        fitted = pipelines.fit_pipeline(
            _read_labeled_payments(spark, data_dir).filter(is_usable())
        )
        pipeline_dir = pipelines.save_pipeline(
            spark, fitted, new_workspace_path(spark, "pipeline")
        )
    registry = ModelFolder(spark, new_workspace_path(spark, "model"))
    pipeline = pipelines.load_pipeline(spark, pipeline_dir)
    registry.save(pipelines.to_fraud_model(spark, pipeline, "imported"))
    payments = pipelines.with_pipeline_score(
        read_table(spark, data_dir, "payments"), pipeline
    )
    columns = [
        "arrival_seq",
        "transaction_id",
        "fraud_score",
        "pipeline_score",
        "fraud_flag",
    ]
    return registry.load().score(payments).select(*columns)


def export_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Export each saved model as an MLlib pipeline and use it to score the CSV records."""
    output_dir = output_dir or new_workspace_path(spark, "pipelines")
    records = parse_training_lines(read_table(spark, data_dir, "training_lines"))

    def export_and_score(name: str) -> DataFrame:
        pipeline = pipelines.to_pipeline(load_saved_model(spark, data_dir, name))
        loaded = PipelineModel.load(
            pipelines.save_pipeline(spark, pipeline, f"{output_dir}/{name}")
        )
        score = F.col("pipeline_score")
        scored_df = pipelines.with_pipeline_score(records, loaded).filter(
            score.isNotNull()
        )
        model_name_col = F.lit(name).alias("model_name")
        return scored_df.select(
            model_name_col, "line_id", score.alias("fraud_score"), "prediction"
        )

    export_jobs = [
        partial(export_and_score, name) for name in ("deployed", "lean", "rolling")
    ]
    return reduce(DataFrame.union, side_by_side(spark, export_jobs))


def _read_labeled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_payments")
