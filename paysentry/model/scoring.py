"""Batch scoring of payments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.functions.decisions import alert_severity, is_flagged, prediction
from paysentry.functions.fields import all_not_null, missing_fields
from paysentry.model.logistic import FraudModel
from paysentry.operators.features import with_rolling_features
from paysentry.operators.monitoring import filter_flagged
from paysentry.operators.uniqueness import first_arrivals
from paysentry.schemas import NUMERIC_FEATURES
from paysentry.session import truncate_lineage
from paysentry.settings import DEPLOYED, ScoringRules
from paysentry.sources.tables import SnapshotTable

REQUIRED_TO_BACKFILL = ("transaction_id", "user_id", "event_time", *NUMERIC_FEATURES)


def score_payments(
    payments_df: DataFrame, model: FraudModel, rules: ScoringRules = DEPLOYED
) -> DataFrame:
    """Add the score, the `prediction`, the alert flag and, for flagged rows, the `severity`."""
    score = F.col("fraud_score")
    return model.score(payments_df, rules).withColumns(
        {
            "prediction": prediction(score),
            "severity": F.when(is_flagged(), alert_severity(score)),
        }
    )


def batch_stats(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the scored, flagged, legitimate and unscored payments per group."""
    scored_count = F.count("fraud_score")
    flagged_count = F.count_if(is_flagged())
    return scored_df.groupBy(*by).agg(
        scored_count.alias("total_count"),
        flagged_count.alias("fraud_count"),
        (scored_count - flagged_count).alias("legitimate_count"),
        (F.count("*") - scored_count).alias("unscored_count"),
    )


def backfill(
    payments_df: DataFrame,
    model: FraudModel,
    output_dir: str,
    rules: ScoringRules = DEPLOYED,
) -> DataFrame:
    """Recompute features and scores over the full history and return the written scored table.

    Writes three `SnapshotTable`s under `output_dir`, replacing them on a rerun: `scored` holds
    valid rows deduplicated by transaction id (keeping the first arrival), `flagged` holds the
    flagged subset, and `quarantine` holds the invalid rows.
    """
    scored_table, flagged_table, quarantine_table = (
        SnapshotTable(payments_df.sparkSession, f"{output_dir}/{name}")
        for name in ("scored", "flagged", "quarantine")
    )
    is_valid = all_not_null(REQUIRED_TO_BACKFILL)
    missing_field_names = missing_fields({name: name for name in REQUIRED_TO_BACKFILL})
    reason_cols = {
        "reason": F.lit("missing_fields"),
        "missing_fields": missing_field_names,
    }
    quarantine_table.replace(payments_df.filter(~is_valid).withColumns(reason_cols))

    deduplicated_df = truncate_lineage(
        first_arrivals(payments_df.filter(is_valid), "transaction_id", "arrival_seq")
    )
    features_df = with_rolling_features(deduplicated_df, "arrival_seq", rules)
    scored_df = scored_table.replace(model.score(features_df, rules).drop("margin"))
    flagged_table.replace(filter_flagged(scored_df))
    return scored_df
