"""DuckDB reference queries for the streaming scoring jobs."""

from paysentry.plans.shared_sql import (
    COMPLETE_PAYMENTS,
    window_frame_sql,
    rolling_features_sql,
    scored,
)
from paysentry.schemas import FEATURE_SETS, SCORED_PAYMENT

_TRAFFIC_MIDPOINT = "TIMESTAMPTZ '2024-01-24 00:00:00+00'"
_SCORED_FIELDS = ", ".join(SCORED_PAYMENT.names).lower()
_DEDUPLICATE_BY_ID = (
    "QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY message_id) = 1"
)


def _scored_payments_sql(model_name: str) -> str:
    return f"""(SELECT *, '{model_name}' AS model_name, (fraud_score > 0.6)::INT AS fraud_flag
        FROM {scored(COMPLETE_PAYMENTS, model_name)})"""


def _single_batch_messages_sql(
    fraud_threshold: float, high_risk_threshold: float
) -> str:
    return f"""(SELECT *, (fraud_score > {fraud_threshold})::INT AS fraud_flag,
            {rolling_features_sql(window_frame_sql(), high_risk_threshold)},
            unnest(['all_transactions', 'fraud_alerts']) AS topic
        FROM {scored(COMPLETE_PAYMENTS)})"""


SINGLE_BATCH_ROUTED_MESSAGES = f"""
SELECT topic, message_id, {_SCORED_FIELDS} FROM {_single_batch_messages_sql(0.6, 0.75)}
WHERE topic = 'all_transactions' OR fraud_flag = 1
"""

SINGLE_BATCH_STANDALONE_MESSAGES = f"""
SELECT message_id, topic, {_SCORED_FIELDS} FROM {_single_batch_messages_sql(0.8, 0.7)}
WHERE topic = 'fraud_alerts'
"""

STREAM_SCORE_RESTART = f"""
SELECT topic, message_id, transaction_id, fraud_score, fraud_flag,
       received_at >= {_TRAFFIC_MIDPOINT} AS resumed, 1::BIGINT AS deliveries
FROM (SELECT *, unnest(['all_transactions', 'fraud_alerts']) AS topic FROM {_scored_payments_sql("deployed")})
WHERE topic = 'all_transactions' OR fraud_flag = 1
"""

STREAM_SCORE_MODEL_SWAP = f"""
SELECT message_id, transaction_id, model_name, fraud_score, fraud_flag
FROM (SELECT * FROM {_scored_payments_sql("lean")} WHERE received_at < {_TRAFFIC_MIDPOINT}
      UNION ALL SELECT * FROM {_scored_payments_sql("deployed")} WHERE received_at >= {_TRAFFIC_MIDPOINT})
"""

_WITH_HISTORY = f"""(
WITH messages AS (
    SELECT *, received_at <= event_time + INTERVAL 600 SECOND AS timely,
           row_number() OVER (ORDER BY received_at, message_id) AS position
    FROM {COMPLETE_PAYMENTS}
),
frames AS (
    SELECT own.message_id, avg(seen.transaction_amount) AS avg_transaction_amount_10m,
           count(*) FILTER (seen.risk_score >= 0.75) AS failed_transaction_count_10m
    FROM messages own JOIN messages seen
        ON seen.user_id = own.user_id AND seen.position <= own.position
        AND seen.event_time BETWEEN own.event_time - INTERVAL 600 SECOND AND own.event_time
    WHERE seen.position = own.position OR (own.timely AND seen.timely)
    GROUP BY ALL
)
SELECT * FROM messages JOIN frames USING (message_id)
)"""

STREAM_SCORE_WITH_HISTORY = f"""
SELECT topic, message_id, transaction_id, user_id, transaction_amount, event_time,
       avg_transaction_amount_10m, failed_transaction_count_10m, fraud_score,
       (fraud_score > 0.6)::INT AS fraud_flag
FROM (SELECT *, unnest(['all_transactions', 'fraud_alerts']) AS topic
      FROM {scored(_WITH_HISTORY, "rolling", FEATURE_SETS["eight"])})
WHERE topic = 'all_transactions' OR fraud_score > 0.6
"""

STREAM_START_AT_LATEST = f"""
WITH messages AS (
    SELECT message_id, received_at < TIMESTAMPTZ '2024-01-18 00:00:00+00' AS is_backlog
    FROM raw_messages
)
SELECT m.message_id,
       CASE WHEN is_backlog THEN 'skipped' WHEN fraud_flag = 1 THEN 'alerted'
            WHEN fraud_flag = 0 THEN 'published' ELSE 'quarantined' END AS outcome,
       CASE WHEN NOT is_backlog THEN transaction_id END AS transaction_id,
       CASE WHEN NOT is_backlog THEN fraud_score END AS fraud_score
FROM messages m LEFT JOIN {_scored_payments_sql("deployed")} r USING (message_id)
"""

SCORE_INGEST_MONITOR = f"""
WITH results AS {_scored_payments_sql("deployed")},
transactions AS (SELECT *, false AS is_alert FROM results {_DEDUPLICATE_BY_ID}),
alerts AS (SELECT *, true AS is_alert FROM results WHERE fraud_flag = 1 {_DEDUPLICATE_BY_ID})
SELECT date_trunc('hour', event_time) AS hour_start,
       count(*) FILTER (NOT is_alert) AS total_transactions,
       count(*) FILTER (NOT is_alert AND fraud_flag = 1) AS fraud_count,
       avg(fraud_score) FILTER (NOT is_alert) AS average_fraud_score,
       count(*) FILTER (is_alert) AS alert_count
FROM (SELECT * FROM transactions UNION ALL SELECT * FROM alerts) GROUP BY 1
"""
