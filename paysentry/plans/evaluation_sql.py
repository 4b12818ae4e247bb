"""Expected results of the evaluation jobs, in DuckDB SQL."""

from paysentry.plans.shared_sql import (
    HAS_NUMERIC_FEATURES,
    unpivot_categories_sql,
    scored,
)

_SCORED = scored(
    f"(SELECT * FROM labeled_payments WHERE fraud_label IN (0, 1) AND {HAS_NUMERIC_FEATURES})"
)

_CLASS_COUNTS = """count(*) FILTER (fraud_label = 1) AS positives,
    count(*) FILTER (fraud_label = 0) AS negatives"""

# Compute ROC AUC from the Mann-Whitney U statistic, using mean ranks for ties.
_AUC = """(sum(mean_rank) FILTER (fraud_label = 1) - positives * (positives + 1) / 2)
    / nullif(positives * negatives, 0) AS roc_auc"""

SCORED_LABELS = f"SELECT fraud_label, fraud_score FROM {_SCORED}"

CONFUSION_MATRIX = f"""
SELECT fraud_label, (fraud_score > 0.5)::INT AS prediction, count(*) AS row_count
FROM {_SCORED} GROUP BY ALL
"""

ROC_AUC = f"""
SELECT {_CLASS_COUNTS}, {_AUC}
FROM (
    SELECT fraud_label, (rank() OVER by_margin + count(*) OVER by_margin) / 2 AS mean_rank
    FROM {_SCORED} WINDOW by_margin AS (ORDER BY margin)
)
"""

SEGMENT_MODEL_QUALITY = f"""
SELECT feature, segment, {_CLASS_COUNTS},
       count(*) FILTER (fraud_label = 1 AND fraud_score > 0.6) AS true_positives,
       count(*) FILTER (fraud_label = 0 AND fraud_score > 0.6) AS false_positives, {_AUC}
FROM (
    SELECT *, (rank() OVER by_margin + count(*) OVER by_margin) / 2 AS mean_rank
    FROM (SELECT *, coalesce(category, 'UNKNOWN') AS segment FROM {unpivot_categories_sql(_SCORED)})
    WINDOW by_margin AS (PARTITION BY feature, segment ORDER BY margin)
)
GROUP BY feature, segment
"""

THRESHOLD_SWEEP = f"""
SELECT threshold_percent::INT AS threshold_percent,
       count(*) FILTER (flagged AND fraud_label = 1) AS true_positives,
       count(*) FILTER (flagged AND fraud_label = 0) AS false_positives,
       count(*) FILTER (NOT flagged AND fraud_label = 1) AS false_negatives,
       count(*) FILTER (NOT flagged AND fraud_label = 0) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS fraud_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS fraud_recall,
       coalesce(sum(transaction_amount) FILTER (flagged AND fraud_label = 1), 0) AS caught_amount
FROM (
    SELECT *, fraud_score > threshold_percent / 100 AS flagged
    FROM (SELECT *, unnest(range(1, 100)) AS threshold_percent FROM {_SCORED})
)
GROUP BY threshold_percent
"""

WEIGHTED_PRECISION_RECALL = f"""
WITH predicted AS (
    SELECT *, (fraud_score > threshold_percent / 100)::INT AS prediction, unnest([0, 1]) AS class
    FROM (SELECT *, unnest([50, 60, 80]) AS threshold_percent FROM {_SCORED})
), classes AS (
    SELECT threshold_percent, count(*) FILTER (fraud_label = class) / count(*) AS share,
           count(*) FILTER (fraud_label = class AND prediction = class) AS hits,
           coalesce(hits / nullif(count(*) FILTER (prediction = class), 0), 0) AS class_precision,
           coalesce(hits / nullif(count(*) FILTER (fraud_label = class), 0), 0) AS class_recall
    FROM predicted GROUP BY threshold_percent, class
)
SELECT threshold_percent, sum(share * class_precision) AS weighted_precision,
       sum(share * class_recall) AS weighted_recall
FROM classes GROUP BY threshold_percent
"""

SCORE_CALIBRATION = f"""
SELECT least(floor(fraud_score * 10), 9)::INT AS score_bin, count(*) AS row_count,
       count(*) FILTER (fraud_label = 1) AS fraud_count, avg(fraud_score) AS mean_score,
       fraud_count / row_count AS observed_rate,
       avg(pow(fraud_score - fraud_label, 2)) AS brier_score
FROM {_SCORED} GROUP BY 1
"""
