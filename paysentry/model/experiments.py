"""Multi-model experiments: feature set comparison, L2 tuning and nightly retraining backtests.

The fits within an experiment are independent, so they run concurrently on the cluster.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType

from paysentry.functions.decisions import log_loss
from paysentry.functions.times import utc_date
from paysentry.model.evaluation import roc_auc
from paysentry.model.logistic import FraudModel
from paysentry.model.splits import is_usable, side, split_by_time
from paysentry.model.training import FitResult, fit_classifier, fit_penalised
from paysentry.schemas import (
    CATEGORICAL_FEATURES,
    DOUBLE,
    FEATURE_SETS,
    INT,
    LABEL,
    LONG,
    NUMERIC_FEATURES,
    build_schema,
)
from paysentry.session import truncate_lineage, side_by_side
from paysentry.sources.tables import create_local_dataframe

_FOLD_LOSS_SCHEMA = build_schema(
    penalty_exponent=INT,
    fold=INT,
    train_rows=LONG,
    test_rows=LONG,
    test_log_loss=DOUBLE,
    chosen=BooleanType(),
)
_BACKTEST_DAY_SCHEMA = build_schema(
    test_date=DateType(),
    train_rows=LONG,
    test_rows=LONG,
    deployed_roc_auc=DOUBLE,
    retrained_roc_auc=DOUBLE,
)


def compare_feature_sets(labelled_df: DataFrame, test_start: datetime) -> DataFrame:
    """Train and evaluate a model for each feature set on the same time-based train/test split."""
    largest_feature_set = max(FEATURE_SETS.values(), key=len)
    split_df = split_by_time(
        labelled_df.filter(is_usable(largest_feature_set)), test_start
    )
    features_df = truncate_lineage(
        split_df.select("split", LABEL, *largest_feature_set, *CATEGORICAL_FEATURES)
    )
    fit_tasks = [
        partial(fit_classifier, side(features_df, "train"), numeric_cols, name=name)
        for name, numeric_cols in FEATURE_SETS.items()
    ]
    margins_df = _compute_margins(
        features_df, side_by_side(features_df.sparkSession, fit_tasks), ["split"]
    )
    is_train = F.col("split") == "train"
    stats_df = margins_df.groupBy("model").agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_if(~is_train).alias("test_rows"),
        F.avg(F.when(is_train, log_loss(F.col("margin"), F.col(LABEL)))).alias(
            "train_log_loss"
        ),
    )
    auc_df = roc_auc(side(margins_df, "test"), by=["model"]).select("model", "roc_auc")
    return stats_df.join(auc_df, "model", "left").withColumnsRenamed(
        {"model": "feature_set", "roc_auc": "test_roc_auc"}
    )


def cross_validate_penalty(
    labelled_df: DataFrame, exponents: Sequence[int] = (-4, -3, -2, -1), folds: int = 3
) -> DataFrame:
    """Compute holdout log loss per fold and L2 penalty `10^exponent`; mark the best as `chosen`.

    Folds are assigned by day of month, so a burst of related payments isn't split between the
    training and test sets.
    """
    spark = labelled_df.sparkSession
    usable_df = labelled_df.filter(
        is_usable([*NUMERIC_FEATURES, "event_time"])
    ).withColumn("fold", F.dayofmonth(utc_date("event_time")) % folds)
    fold_sizes = dict(usable_df.groupBy("fold").count().collect())
    if not fold_sizes:
        return create_local_dataframe(spark, [], _FOLD_LOSS_SCHEMA)
    penalties = {str(exponent): 10.0**exponent for exponent in exponents}

    def evaluate_fold(fold: int) -> DataFrame:
        fit_results = fit_penalised(usable_df.filter(F.col("fold") != fold), penalties)
        return (
            _compute_margins(
                usable_df.filter(F.col("fold") == fold), fit_results, ["fold"]
            )
            .groupBy(F.col("model").cast("int").alias("penalty_exponent"), "fold")
            .agg(
                F.lit(sum(fold_sizes.values()) - fold_sizes[fold])
                .cast("long")
                .alias("train_rows"),
                F.count("*").alias("test_rows"),
                F.avg(log_loss(F.col("margin"), F.col(LABEL))).alias("test_log_loss"),
            )
        )

    exponent = F.col("penalty_exponent")
    mean_loss = F.avg("test_log_loss").over(Window.partitionBy(exponent))
    best_exponent = F.first(exponent).over(Window.orderBy("mean_loss", exponent.desc()))
    return (
        reduce(
            DataFrame.unionByName,
            side_by_side(spark, [partial(evaluate_fold, fold) for fold in fold_sizes]),
        )
        .withColumn("mean_loss", mean_loss)
        .withColumn("chosen", exponent == best_exponent)
        .select(*_FOLD_LOSS_SCHEMA.names)
    )


def daily_retrain_backtest(
    labelled_df: DataFrame, deployed_model: FraudModel, num_days: int = 5
) -> DataFrame:
    """Compare the ROC AUC of the deployed and retrained models on the last `num_days` dates.

    For each date, the retrained model is fitted on all earlier rows.
    """
    spark = labelled_df.sparkSession
    usable_df = labelled_df.filter(
        is_usable([*NUMERIC_FEATURES, "event_time"])
    ).withColumn("test_date", utc_date("event_time"))
    prior_dates_window = Window.orderBy("test_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    train_rows = F.sum("test_rows").over(prior_dates_window).alias("train_rows")
    test_days = (
        usable_df.groupBy("test_date")
        .agg(F.count("*").alias("test_rows"))
        .select("test_date", train_rows, "test_rows")
        .filter(F.col("train_rows") > 0)
        .orderBy(F.desc("test_date"))
        .take(num_days)
    )
    if not test_days:
        return create_local_dataframe(spark, [], _BACKTEST_DAY_SCHEMA)

    def retrain_and_score(day: date) -> DataFrame:
        model = fit_classifier(usable_df.filter(F.col("test_date") < day)).model
        return model.with_margin(
            usable_df.filter(F.col("test_date") == day), "retrained_roc_auc"
        )

    daily_margin_dfs = side_by_side(
        spark, [partial(retrain_and_score, day.test_date) for day in test_days]
    )
    model_cols = ["deployed_roc_auc", "retrained_roc_auc"]
    margins_df = deployed_model.with_margin(
        reduce(DataFrame.unionByName, daily_margin_dfs), "deployed_roc_auc"
    )
    unpivoted_df = margins_df.unpivot(
        ["test_date", LABEL], model_cols, "model", "margin"
    )
    auc_df = roc_auc(unpivoted_df, by=["test_date", "model"])
    return create_local_dataframe(spark, test_days, _BACKTEST_DAY_SCHEMA[:3]).join(
        auc_df.groupBy("test_date").pivot("model", model_cols).max("roc_auc"),
        "test_date",
    )


def _compute_margins(
    df: DataFrame, fit_results: Sequence[FitResult], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and model, with the `model` name and `margin`, in one scan."""
    models = [result.model for result in fit_results]
    for model in models:
        df = model.with_margin(df, model.name)
    return df.unpivot(
        [LABEL, *keep_cols], [model.name for model in models], "model", "margin"
    )
