"""Fitting the classifier with MLlib, and the job that trains, evaluates and saves it."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysentry.functions.decisions import log_loss
from paysentry.model.encoding import FeatureEncoder
from paysentry.model.evaluation import holdout_report
from paysentry.model.logistic import INTERCEPT, TERM_SCHEMA, FraudModel
from paysentry.model.registry import ModelFolder
from paysentry.model.splits import is_usable, side, split_at_random
from paysentry.schemas import (
    CATEGORICAL_FEATURES,
    FEATURE_SETS,
    LABEL,
    NUMERIC_FEATURES,
    TRAINING_RECORD,
)
from paysentry.session import truncate_lineage, side_by_side
from paysentry.sources.tables import create_local_dataframe
from paysentry.sources.training_files import read_training_csv

log = logging.getLogger(__name__)

MAX_ITERATIONS = 50
TOLERANCE = 1e-6

# With only one class, the optimal intercept is infinite; this is equivalent at double precision.
_SATURATION_MARGIN = 40.0

_ROW_WEIGHT_COLUMN = "row_weight"


@dataclass(frozen=True)
class FitResult:
    """A fitted model with its iteration count and training row count."""

    model: FraudModel
    iterations: int
    row_count: int


def fit_classifier(
    training: DataFrame,
    numbers: Sequence[str] = NUMERIC_FEATURES,
    *,
    name: str = "fitted",
    balance_labels: bool = False,
) -> FitResult:
    """Fit an unregularised logistic regression on usable rows.

    Only the numeric features in `numbers` and the categorical features are used, so columns such
    as ids and timestamps can't leak into the model. With `balance_labels`, each class gets half of
    the total sample weight. Empty training data yields a model that scores every row 0.5.
    """
    encoder = FeatureEncoder(training)
    if not encoder.row_count:
        return _empty_fit_result(training.sparkSession, name)
    vectors = _vectors(training, encoder, numbers)
    if balance_labels:
        fraud_rate = training.agg(F.avg(LABEL)).first()[0]
        class_frequency = F.when(F.col(LABEL) == 1, fraud_rate).otherwise(
            1 - fraud_rate
        )
        vectors = vectors.withColumn(_ROW_WEIGHT_COLUMN, 0.5 / class_frequency)
    return _fit(vectors, encoder, numbers, name, penalty=0.0)


def fit_penalised(
    training: DataFrame, penalties: Mapping[str, float]
) -> list[FitResult]:
    """Fit a model per named L2 penalty on standardised features, encoding the rows only once."""
    spark = training.sparkSession
    encoder = FeatureEncoder(training)
    if not encoder.row_count:
        return [_empty_fit_result(spark, name) for name in penalties]
    vectors = _vectors(training, encoder, NUMERIC_FEATURES)
    fit_tasks = [
        partial(_fit, vectors, encoder, NUMERIC_FEATURES, *named_penalty)
        for named_penalty in penalties.items()
    ]
    return side_by_side(spark, fit_tasks)


def train_and_save(
    split_df: DataFrame, numbers: Sequence[str], registry: ModelFolder, name: str
) -> DataFrame:
    """Fit on the training set, replace the current model, and evaluate it on the test set.

    Evaluation uses the model as reloaded from the registry, and the report is saved alongside it.
    """
    version = deploy(side(split_df, "train"), numbers, registry, name)
    scored_df = registry.load(version).score(side(split_df, "test"))
    return registry.save_report(version, holdout_report(scored_df))


def deploy(
    training: DataFrame, numbers: Sequence[str], registry: ModelFolder, name: str
) -> int:
    """Fit a model on usable rows, make it the registry's current model and return its version."""
    fit_result = fit_classifier(training, numbers, name=name)
    if not fit_result.row_count:
        raise ValueError(
            "there are no usable rows to train on; the saved model is left as it is"
        )
    version = registry.save(fit_result.model)
    log.info(
        "saved model %s as version %d after %d iterations",
        name,
        version,
        fit_result.iterations,
    )
    return version


def train_from_csv(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    feature_set: str = "eight",
    schema: StructType = TRAINING_RECORD,
) -> DataFrame:
    """Train on a random 80% of the usable CSV records, save the model and evaluate it on the rest.

    Returns one row with the train, test and skipped row counts and the `holdout_report` metrics.
    """
    numeric_cols = FEATURE_SETS[feature_set]
    records_df = read_training_csv(spark, input_dir, schema).select(
        LABEL, *numeric_cols, *CATEGORICAL_FEATURES
    )
    split_df = truncate_lineage(split_at_random(records_df))
    usable = is_usable(numeric_cols)
    counts = split_df.agg(
        F.count_if(usable & (F.col("split") == "train")).alias("train_rows"),
        F.count_if(usable & (F.col("split") == "test")).alias("test_rows"),
        F.count_if(~usable).alias("skipped_rows"),
    ).first()
    registry = ModelFolder(spark, model_dir)
    report_df = train_and_save(
        split_df.filter(usable), numeric_cols, registry, feature_set
    )
    return report_df.select(
        *(F.lit(n).cast("long").alias(k) for k, n in counts.asDict().items()), "*"
    )


def build_weight_table(fit_result: FitResult, training: DataFrame) -> DataFrame:
    """Return each term's readable name and weight, with the mean log loss and iteration count."""
    mean_loss_df = fit_result.model.with_margin(training).agg(
        F.avg(log_loss(F.col("margin"), F.col(LABEL)))
    )
    return fit_result.model.terms.select(
        F.concat_ws("=", "feature", "category").alias("term"),
        "weight",
        mean_loss_df.scalar().alias("log_loss"),
        F.lit(fit_result.iterations).alias("iterations"),
    )


def _vectors(
    training: DataFrame, encoder: FeatureEncoder, numbers: Sequence[str]
) -> DataFrame:
    """Build and checkpoint feature vectors; MLlib reads them twice, and again on executor loss."""
    vectors = encoder.with_vectors(
        training.select(LABEL, *numbers, *CATEGORICAL_FEATURES), numbers
    )
    return truncate_lineage(
        vectors.select(LABEL, "features", F.lit(1.0).alias(_ROW_WEIGHT_COLUMN))
    )


def _fit(
    vectors: DataFrame,
    encoder: FeatureEncoder,
    numbers: Sequence[str],
    name: str,
    penalty: float,
) -> FitResult:
    lr_model = LogisticRegression(
        labelCol=LABEL,
        weightCol=_ROW_WEIGHT_COLUMN,
        family="binomial",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        regParam=penalty,
    ).fit(vectors)
    intercept = float(
        np.clip(lr_model.intercept, -_SATURATION_MARGIN, _SATURATION_MARGIN)
    )
    terms_df = encoder.terms(numbers, intercept, lr_model.coefficients.toArray())
    return FitResult(
        FraudModel(name, terms_df), lr_model.summary.totalIterations, encoder.row_count
    )


def _empty_fit_result(spark: SparkSession, name: str) -> FitResult:
    terms_df = create_local_dataframe(spark, [(INTERCEPT, None, 0.0)], TERM_SCHEMA)
    return FitResult(FraudModel(name, terms_df), iterations=0, row_count=0)
