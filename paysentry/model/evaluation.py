"""Model evaluation metrics. All functions take usable labelled rows from `FraudModel.score`."""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paysentry.functions.decisions import fraud_probability, prediction
from paysentry.functions.fields import coalesce_unknown
from paysentry.functions.literals import typed_literal
from paysentry.functions.numbers import ratio_or_zero, sum_or_zero
from paysentry.model.categories import unpivot_categories
from paysentry.operators.ordered import SLICE, Slices
from paysentry.schemas import CATEGORICAL_FEATURES, DOUBLE, INT, LABEL, build_schema
from paysentry.session import truncate_lineage
from paysentry.settings import DEPLOYED, PREDICTION_THRESHOLD, ScoringRules
from paysentry.sources.tables import create_local_dataframe

SCORE_BINS = 10

_CLASSES = ("positives", "negatives")
_SLICES_PER_TASK = 8

_ROC_POINT_SCHEMA = build_schema(
    point_no=INT,
    cutoff=DOUBLE,
    false_positive_rate=DOUBLE,
    true_positive_rate=DOUBLE,
    roc_auc=DOUBLE,
)


def confusion_matrix(
    scored_df: DataFrame, threshold: float = PREDICTION_THRESHOLD
) -> DataFrame:
    """Count the rows for each observed combination of label and prediction."""
    predicted = prediction(F.col("fraud_score"), threshold).alias("prediction")
    return scored_df.groupBy(LABEL, predicted).agg(F.count("*").alias("row_count"))


def roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `positives`, `negatives` and the exact `roc_auc` per group, counting ties as half.

    Rows are ranked by margin, because scores near 1 round to the same double.
    """
    metrics_df = _ranking_metrics(
        _partition_by_margin(scored_df, by), by, PREDICTION_THRESHOLD
    )
    return metrics_df.drop("true_positives", "false_positives")


def segment_model_quality(
    scored_df: DataFrame, rules: ScoringRules = DEPLOYED
) -> DataFrame:
    """Compute class counts, alert counts and ROC AUC for each value of each categorical feature.

    Rows are shuffled once, before they are unpivoted into one row per segment.
    """
    unpivoted_df = unpivot_categories(
        _partition_by_margin(scored_df, CATEGORICAL_FEATURES),
        keep=[*_CLASSES, "margin", SLICE],
    )
    segments_df = unpivoted_df.withColumn("segment", coalesce_unknown("category"))
    return _ranking_metrics(segments_df, ["feature", "segment"], rules.fraud_threshold)


def holdout_report(scored_df: DataFrame) -> DataFrame:
    """Return one row with confusion matrix counts, ROC AUC, and weighted precision and recall."""
    return (
        _ranking_metrics(
            _partition_by_margin(scored_df, keep=()), (), PREDICTION_THRESHOLD
        )
        .select(
            "true_positives",
            "false_positives",
            (F.col("positives") - F.col("true_positives")).alias("false_negatives"),
            (F.col("negatives") - F.col("false_positives")).alias("true_negatives"),
            "roc_auc",
        )
        .select("*", *_weighted_metrics())
    )


def threshold_sweep(scored_df: DataFrame) -> DataFrame:
    """Compute fraud detection and false alert metrics for each threshold from 1% to 99%.

    Each row is counted once, in the bucket of the highest threshold it exceeds. The totals are
    cumulative sums over the 100 buckets in descending order.
    """
    score = F.col("fraud_score")
    nearest_percent = F.rint(score * 100).cast("int")
    highest_exceeded = F.greatest(
        nearest_percent - (score <= nearest_percent / 100).cast("int"), F.lit(0)
    )
    thresholds_df = scored_df.sparkSession.range(1, 100, numPartitions=1).select(
        F.col("id").cast("int").alias("threshold_percent")
    )
    bucket_totals_df = (
        scored_df.select(
            highest_exceeded.alias("threshold_percent"), LABEL, "transaction_amount"
        )
        .unionByName(thresholds_df, allowMissingColumns=True)
        .groupBy("threshold_percent")
        .agg(
            *_class_counts(),
            sum_or_zero("transaction_amount", F.col(LABEL) == 1).alias("amount"),
        )
    )
    desc_window = Window.orderBy(F.desc("threshold_percent"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tp, fp = (F.sum(name).over(desc_window) for name in ("positives", "negatives"))
    positives, negatives = (
        F.sum(name).over(full_window) for name in ("positives", "negatives")
    )
    return bucket_totals_df.select(
        "threshold_percent",
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        (positives - tp).alias("false_negatives"),
        (negatives - fp).alias("true_negatives"),
        F.try_divide(tp, tp + fp).alias("fraud_precision"),
        F.try_divide(tp, positives).alias("fraud_recall"),
        F.sum("amount").over(desc_window).alias("caught_amount"),
    ).filter(F.col("threshold_percent") > 0)


def weighted_precision_recall(
    scored_df: DataFrame, threshold_percents: Sequence[int] = (50, 60, 80)
) -> DataFrame:
    """Compute precision and recall at each threshold, weighted by class support."""
    sweep_df = threshold_sweep(scored_df).filter(
        F.col("threshold_percent").isin(*threshold_percents)
    )
    return sweep_df.select("threshold_percent", *_weighted_metrics())


def score_bin() -> Column:
    """Assign `fraud_score` to one of `SCORE_BINS` equal-width bins."""
    bin_index = F.floor(F.col("fraud_score") * SCORE_BINS)
    return F.least(bin_index, F.lit(SCORE_BINS - 1)).cast("int").alias("score_bin")


def score_calibration(scored_df: DataFrame) -> DataFrame:
    """Compare the mean score with the observed fraud rate in each score bin."""
    score, label = F.col("fraud_score"), F.col(LABEL)
    return scored_df.groupBy(score_bin()).agg(
        F.count("*").alias("row_count"),
        F.count_if(label == 1).alias("fraud_count"),
        F.avg(score).alias("mean_score"),
        F.avg(label).alias("observed_rate"),
        F.avg((score - label) * (score - label)).alias("brier_score"),
    )


def approx_roc_curve(scored_df: DataFrame, num_points: int = 1000) -> DataFrame:
    """Approximate the ROC curve and its AUC using about `num_points` cutoffs.

    Each class's score quantiles supply half the cutoffs, which keeps the steps in both rates small
    regardless of class imbalance. The rates at the cutoffs are exact. Returns an empty DataFrame
    if either class has no rows.
    """
    cutoffs = _class_quantiles(scored_df, num_points // 2)
    if not cutoffs:
        return create_local_dataframe(scored_df.sparkSession, [], _ROC_POINT_SCHEMA)
    edges = [float("-inf"), *cutoffs, float("inf")]
    bucketizer = Bucketizer(splits=edges, inputCol="fraud_score", outputCol="bucket")
    bucket_counts_df = (
        bucketizer.transform(scored_df).groupBy("bucket").agg(*_class_counts())
    )
    bucket_cutoffs = [
        (float(bucket), cutoff) for bucket, cutoff in enumerate([*cutoffs, None], 1)
    ]
    cutoffs_df = create_local_dataframe(
        scored_df.sparkSession,
        bucket_cutoffs,
        build_schema(bucket=DOUBLE, cutoff=DOUBLE),
    )

    desc_window = Window.orderBy(F.desc("bucket"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def cumulative_rate(count_col: str) -> Column:
        return ratio_or_zero(
            F.sum(count_col).over(desc_window), F.sum(count_col).over(full_window)
        )

    fpr = F.col("false_positive_rate")
    tpr = F.col("true_positive_rate")
    trapezoid_area = (
        (fpr - F.lag(fpr).over(desc_window)) * (tpr + F.lag(tpr).over(desc_window)) / 2
    )
    return (
        cutoffs_df.join(bucket_counts_df, "bucket", "left")
        .withColumns(
            {
                "point_no": F.row_number().over(desc_window) - 1,
                "false_positive_rate": cumulative_rate("negatives"),
                "true_positive_rate": cumulative_rate("positives"),
            }
        )
        .withColumn("strip", trapezoid_area)
        .withColumn("roc_auc", F.sum("strip").over(full_window))
        .select(*_ROC_POINT_SCHEMA.names)
    )


def _partition_by_margin(scored_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Convert labels to `positives` and `negatives` counts and partition by narrow margin ranges.

    If many rows share a margin, identical rows are pre-aggregated to avoid partition skew.
    """
    label = F.col(LABEL)
    counts_df = scored_df.select(
        *keep, "margin", label.alias("positives"), (1 - label).alias("negatives")
    )
    slices = Slices(truncate_lineage(counts_df), ["margin"], _SLICES_PER_TASK)
    counts_df = slices.rows
    if slices.has_hot_key:
        counts_df = counts_df.groupBy(*keep, "margin", SLICE).agg(
            *(F.sum(c).alias(c) for c in _CLASSES)
        )
    return counts_df.repartition(SLICE)


def _ranking_metrics(
    partitioned_df: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    """Compute class counts, counts scoring above `threshold`, and ROC AUC per group.

    AUC is derived from net concordance (the `lead` column): the number of pairs where the positive
    ranks above the negative, minus the number where it ranks below. The total is the sum of the
    net concordance within each slice and between slices.
    """
    positives, negatives = map(F.col, _CLASSES)

    def net_concordance(window: WindowSpec) -> Column:
        concordant_or_tied = positives * F.sum(negatives).over(window).cast("double")
        return concordant_or_tied - negatives * F.sum(positives).over(window).cast(
            "double"
        )

    above_threshold = fraud_probability(F.col("margin")) > threshold
    # Put a hash first so the sort compares one number instead of the string group keys.
    group_cols = ["_digest", SLICE, *by]
    slice_metrics_df = (
        partitioned_df.withColumn("_digest", F.xxhash64(SLICE, *by))
        .withColumn(
            "lead", net_concordance(Window.partitionBy(*group_cols).orderBy("margin"))
        )
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in (*_CLASSES, "lead")),
            sum_or_zero(positives, above_threshold).alias("true_positives"),
            sum_or_zero(negatives, above_threshold).alias("false_positives"),
        )
    )
    cross_slice_concordance = net_concordance(Window.partitionBy(*by).orderBy(SLICE))
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        slice_metrics_df.withColumn("lead", F.col("lead") + cross_slice_concordance)
        .groupBy(*by)
        .agg(
            *(
                sum_or_zero(c).alias(c)
                for c in (*_CLASSES, "true_positives", "false_positives")
            ),
            F.try_divide(pair_count + F.sum("lead"), 2 * pair_count).alias("roc_auc"),
        )
    )


def _class_quantiles(scored_df: DataFrame, num_quantiles: int) -> list[float]:
    """Return sorted cutoffs at each class's minimum score and evenly spaced quantiles.

    Each cutoff is slightly below an actual score, so it selects the same rows even if that score
    is recomputed with different floating-point rounding.
    """
    probabilities = typed_literal(
        [i / num_quantiles for i in range(1, num_quantiles + 1)], "array<double>"
    )
    quantiles = F.percentile_approx("fraud_score", probabilities, 40 * num_quantiles)
    class_quantiles = (
        scored_df.groupBy(LABEL)
        .agg(F.array_append(quantiles, F.min("fraud_score")))
        .collect()
    )
    if len(class_quantiles) < 2:
        return []
    return sorted(
        {score * (1 - 1e-10) for _, scores in class_quantiles for score in scores}
    )


def _class_counts() -> list[Column]:
    label = F.col(LABEL)
    return [
        F.count_if(label == 1).alias("positives"),
        F.count_if(label == 0).alias("negatives"),
    ]


def _weighted_metrics() -> list[Column]:
    """Build weighted precision and recall columns from the confusion matrix counts.

    A class that is never predicted has a precision of 0.
    """
    tp = F.col("true_positives")
    fp = F.col("false_positives")
    fn = F.col("false_negatives")
    tn = F.col("true_negatives")
    row_count = tp + fp + fn + tn
    weighted_precision_sum = ratio_or_zero(tp, tp + fp) * (tp + fn) + ratio_or_zero(
        tn, tn + fn
    ) * (tn + fp)
    return [
        F.try_divide(weighted_precision_sum, row_count).alias("weighted_precision"),
        F.try_divide(tp + tn, row_count).alias("weighted_recall"),
    ]
