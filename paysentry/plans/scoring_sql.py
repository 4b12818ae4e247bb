"""Expected results of the batch scoring jobs, in DuckDB SQL."""

from paysentry.plans.shared_sql import (
    BATCH_START,
    HAS_NUMERIC_FEATURES,
    SEVERITY,
    unpivot_categories_sql,
    window_frame_sql,
    rolling_features_sql,
    scored,
    weight,
)
from paysentry.schemas import CATEGORICAL_FEATURES, FEATURE_SETS, NUMERIC_FEATURES

_SCORABLE_PAYMENTS = (
    f"(SELECT * FROM payments WHERE event_time IS NOT NULL AND {HAS_NUMERIC_FEATURES})"
)
_BATCHED_PAYMENTS = f"(SELECT *, {BATCH_START} AS batch_start FROM {_SCORABLE_PAYMENTS} WHERE user_id IS NOT NULL)"
_DEDUPLICATED_PAYMENTS = f"""(
    SELECT * FROM {_BATCHED_PAYMENTS} WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_seq) = 1
)"""


def _rolling_scores_sql(relation: str, window: str) -> str:
    features_sql = f"(SELECT *, count(*) OVER {window} AS size, {rolling_features_sql(window)} FROM {relation})"
    return scored(features_sql, "rolling", FEATURE_SETS["eight"])


SCORE_PAYMENTS = f"""
SELECT arrival_seq, transaction_id, fraud_score, (fraud_score > 0.5)::INT AS prediction,
       coalesce(fraud_score > 0.6, false)::INT AS fraud_flag,
       CASE WHEN fraud_score > 0.6 THEN {SEVERITY} END AS severity
FROM {scored("payments")}
"""

BACKFILL_ROLLING_SCORES = f"""
SELECT transaction_id, arrival_seq, user_id, event_time, transaction_amount,
       avg_transaction_amount_10m, failed_transaction_count_10m, fraud_score,
       (fraud_score > 0.6)::INT AS fraud_flag
FROM {_rolling_scores_sql(_DEDUPLICATED_PAYMENTS, window_frame_sql())}
"""

BATCH_STATS = f"""
SELECT {BATCH_START} AS batch_start, count(fraud_score) AS total_count,
       count(*) FILTER (fraud_score > 0.6) AS fraud_count,
       count(*) FILTER (fraud_score <= 0.6) AS legitimate_count,
       count(*) FILTER (fraud_score IS NULL) AS unscored_count
FROM {scored("payments")} GROUP BY 1
"""

_CONTRIBUTIONS = ", ".join(
    [f"r.{name} * {weight('deployed', name)}" for name in NUMERIC_FEATURES]
    + [weight("deployed", name) for name in CATEGORICAL_FEATURES]
)

EXPLAIN_ALERTS = f"""
SELECT arrival_seq,
       row_number() OVER (PARTITION BY arrival_seq ORDER BY contribution DESC, feature)::INT
           AS place,
       feature, contribution, fraud_score
FROM (
    SELECT arrival_seq, fraud_score, unnest({[*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]}) AS feature,
           unnest([{_CONTRIBUTIONS}]) AS contribution
    FROM {scored("payments")} r WHERE fraud_score > 0.6
)
QUALIFY place <= 3
"""

COMPARE_MODEL_DECISIONS = f"""
SELECT d.event_time::DATE AS event_date, count(*) AS payment_count,
       count(*) FILTER (d.fraud_score > 0.6 AND l.fraud_score > 0.6) AS flagged_by_both,
       count(*) FILTER (d.fraud_score > 0.6 AND l.fraud_score <= 0.6) AS deployed_only,
       count(*) FILTER (d.fraud_score <= 0.6 AND l.fraud_score > 0.6) AS lean_only,
       count(*) FILTER (d.fraud_score <= 0.6 AND l.fraud_score <= 0.6) AS flagged_by_neither,
       avg(abs(d.fraud_score - l.fraud_score)) AS mean_score_gap
FROM {scored(_SCORABLE_PAYMENTS)} d JOIN {scored(_SCORABLE_PAYMENTS, "lean")} l USING (arrival_seq)
GROUP BY 1
"""

BATCH_FEATURE_SHORTFALL = f"""
SELECT f.event_time::DATE AS event_date, count(*) AS payment_count,
       count(*) FILTER (b.size < f.size) AS short_frames,
       count(*) FILTER (f.fraud_score > 0.6) AS flagged_full,
       count(*) FILTER (b.fraud_score > 0.6) AS flagged_batch,
       count(*) FILTER (f.fraud_score > 0.6 AND b.fraud_score <= 0.6) AS missed_flags
FROM {_rolling_scores_sql(_BATCHED_PAYMENTS, window_frame_sql())} f
JOIN {_rolling_scores_sql(_BATCHED_PAYMENTS, window_frame_sql(keys="user_id, batch_start"))} b USING (arrival_seq)
GROUP BY 1
"""

UNSEEN_CATEGORIES = f"""
SELECT feature, category, count(*) AS payment_count,
       count(*) / (SELECT count(*) FROM payments) AS share, min(received_at) AS first_received_at
FROM {unpivot_categories_sql("payments")}
ANTI JOIN (SELECT * FROM model_terms WHERE model_name = 'deployed') USING (feature, category)
WHERE category IS NOT NULL
GROUP BY feature, category
"""

SCORE_DRIFT = f"""
WITH live AS (
    SELECT event_time::DATE AS event_date, fraud_score, least(floor(fraud_score * 10), 9) AS bin
    FROM {scored(_SCORABLE_PAYMENTS)}
), baseline AS (
    SELECT least(floor(fraud_score * 10), 9) AS bin
    FROM {scored("labeled_payments")} WHERE fraud_score IS NOT NULL
), date_bins AS (
    SELECT event_date, count(*) AS payment_count, avg(fraud_score) AS mean_score,
           avg((fraud_score > 0.6)::INT) AS flag_rate, unnest(range(10)) AS bin
    FROM live GROUP BY event_date
), shares AS (
    SELECT d.*,
        (SELECT count(*) + 1 FROM live l WHERE l.event_date = d.event_date AND l.bin = d.bin)
            / (payment_count + 10) AS p,
        (SELECT count(*) + 1 FROM baseline WHERE baseline.bin = d.bin)
            / (SELECT count(*) + 10 FROM baseline) AS b
    FROM date_bins d
)
SELECT event_date, payment_count, mean_score, flag_rate, sum((p - b) * ln(p / b)) AS stability_index
FROM shares GROUP BY ALL
"""
