"""Diagnostics for monitoring a saved model on unlabelled live traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.functions.decisions import fraud_probability
from paysentry.functions.fields import all_not_null
from paysentry.functions.times import event_date
from paysentry.model.categories import unpivot_categories
from paysentry.model.evaluation import SCORE_BINS, score_bin
from paysentry.model.logistic import FraudModel
from paysentry.operators.features import frame_features, with_batch_start, with_frames
from paysentry.operators.frames import WindowFrame
from paysentry.schemas import NUMERIC_FEATURES
from paysentry.settings import DEPLOYED, ScoringRules


def explain_alerts(
    payments: DataFrame,
    model: FraudModel,
    row_id: str,
    top_n: int = 3,
    rules: ScoringRules = DEPLOYED,
) -> DataFrame:
    """Return the `top_n` features that contribute most to each flagged payment's margin."""
    negated_contributions = [
        F.struct((-F.col(column)).alias("negated"), F.lit(feature).alias("feature"))
        for feature, column in model.contributions.items()
    ]
    top_features = F.slice(F.sort_array(F.array(*negated_contributions)), 1, top_n)
    return (
        model.with_contributions(payments)
        .withColumn("fraud_score", fraud_probability(F.col("margin")))
        .filter(F.col("fraud_score") > rules.fraud_threshold)
        .select(
            row_id, "fraud_score", F.posexplode(top_features).alias("position", "input")
        )
        .select(
            row_id,
            (F.col("position") + 1).alias("place"),
            "input.feature",
            (0.0 - F.col("input.negated")).alias("contribution"),
            "fraud_score",
        )
    )


def compare_model_decisions(
    payments: DataFrame,
    first_model: FraudModel,
    second_model: FraudModel,
    rules: ScoringRules = DEPLOYED,
) -> DataFrame:
    """Count the payments flagged by both models, by only one, and by neither, per date."""
    valid_df = payments.filter(all_not_null(["event_time", *NUMERIC_FEATURES]))
    margins_df = second_model.with_margin(
        first_model.with_margin(valid_df, "first"), "second"
    )
    scores_df = margins_df.withColumns(
        {name: fraud_probability(F.col(name)) for name in ("first", "second")}
    )
    first_flag, second_flag = (
        F.col(name) > rules.fraud_threshold for name in ("first", "second")
    )
    return scores_df.groupBy(event_date()).agg(
        F.count("*").alias("payment_count"),
        F.count_if(first_flag & second_flag).alias("flagged_by_both"),
        F.count_if(first_flag & ~second_flag).alias(f"{first_model.name}_only"),
        F.count_if(~first_flag & second_flag).alias(f"{second_model.name}_only"),
        F.count_if(~first_flag & ~second_flag).alias("flagged_by_neither"),
        F.avg(F.abs(F.col("first") - F.col("second"))).alias("mean_score_gap"),
    )


def batch_feature_shortfall(
    payments: DataFrame, model: FraudModel, rules: ScoringRules = DEPLOYED
) -> DataFrame:
    """Compare daily features and flags between full and scoring-batch-limited window frames."""
    df = with_batch_start(
        payments.filter(all_not_null(["user_id", "event_time", *NUMERIC_FEATURES]))
    )
    frames = {
        "full": WindowFrame(rules.frame_seconds),
        "batch": WindowFrame(rules.frame_seconds, within=["batch_start"]),
    }
    df = with_frames(df, "arrival_seq", frames, rules)
    flags = {}
    for frame in frames:
        df = model.with_margin(
            df.withColumns(frame_features(F.col(frame))), f"{frame}_margin"
        )
        flags[frame] = (
            fraud_probability(F.col(f"{frame}_margin")) > rules.fraud_threshold
        )
    return df.groupBy(event_date()).agg(
        F.count("*").alias("payment_count"),
        F.count_if(F.col("batch.payments") < F.col("full.payments")).alias(
            "short_frames"
        ),
        F.count_if(flags["full"]).alias("flagged_full"),
        F.count_if(flags["batch"]).alias("flagged_batch"),
        F.count_if(flags["full"] & ~flags["batch"]).alias("missed_flags"),
    )


def unseen_categories(payments: DataFrame, model: FraudModel) -> DataFrame:
    """Return the categories the model has no term for, with their volume and first arrival time."""
    total_count = payments.agg(F.count("*")).scalar()
    return (
        unpivot_categories(payments, keep=["received_at"])
        .filter(F.col("category").isNotNull())
        .groupBy("feature", "category")
        .agg(
            F.count("*").alias("payment_count"),
            F.min("received_at").alias("first_received_at"),
        )
        .join(model.terms, ["feature", "category"], "left_anti")
        .select(
            "feature",
            "category",
            "payment_count",
            (F.col("payment_count") / total_count).alias("share"),
            "first_received_at",
        )
    )


def score_drift(
    payments: DataFrame,
    baseline: DataFrame,
    model: FraudModel,
    rules: ScoringRules = DEPLOYED,
) -> DataFrame:
    """Compute the daily population stability index (PSI) of the scores against `baseline`."""

    def score_and_bin(df: DataFrame) -> DataFrame:
        return model.score(df.filter(all_not_null(NUMERIC_FEATURES)), rules).select(
            "*", score_bin()
        )

    baseline_shares = score_and_bin(baseline).agg(_bin_shares()).scalar()
    psi_terms = F.zip_with(
        "shares",
        "expected",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    return (
        score_and_bin(payments.filter(F.col("event_time").isNotNull()))
        .groupBy(event_date())
        .agg(
            F.count("*").alias("payment_count"),
            F.avg("fraud_score").alias("mean_score"),
            F.avg("fraud_flag").alias("flag_rate"),
            _bin_shares().alias("shares"),
        )
        .withColumn("expected", baseline_shares)
        .withColumn(
            "stability_index",
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x),
        )
        .drop("shares", "expected")
    )


def _bin_shares() -> Column:
    """Return the fraction of rows in each score bin, with add-one smoothing to avoid empty bins."""
    smoothed_total = F.count("*") + SCORE_BINS
    return F.array(
        *(
            (F.count_if(F.col("score_bin") == bin_index) + 1) / smoothed_total
            for bin_index in range(SCORE_BINS)
        )
    )
