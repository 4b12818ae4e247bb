"""DuckDB reference queries for the analysis reports."""

from paysentry.plans.shared_sql import kpi_aggregates_sql

KPI_HISTORY = f"""
SELECT as_of, {kpi_aggregates_sql("as_of - INTERVAL 24 HOUR")}
FROM generate_series(TIMESTAMPTZ '2024-01-17 01:00:00+00', TIMESTAMPTZ '2024-01-31 00:00:00+00',
                     INTERVAL 1 HOUR) hours (as_of)
LEFT JOIN stored_transactions ON created_at <= as_of AND event_time >= as_of - INTERVAL 24 HOUR
GROUP BY as_of
"""

KPI_PUSH_REPLAY = """
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY created_at, id) AS position,
           created_at - INTERVAL 24 HOUR AS since
    FROM stored_transactions
)
SELECT own.transaction_id, own.created_at,
       count(*) FILTER (seen.event_time > own.since) AS total_transactions,
       count(*) FILTER (seen.fraud_flag = 1) AS fraud_detected,
       coalesce(fraud_detected * 100 / nullif(total_transactions, 0), 0) AS fraud_rate,
       coalesce(avg(seen.fraud_score), 0) AS average_fraud_score
FROM ordered own
LEFT JOIN ordered seen ON seen.position <= own.position AND seen.event_time >= own.since
GROUP BY own.transaction_id, own.created_at
"""

FRAUD_RATE_BY_SEGMENT = """
SELECT dimension, coalesce(value, 'UNKNOWN') AS segment, count(*) AS total_transactions,
       count(*) FILTER (fraud_flag = 1) AS fraud_count,
       coalesce(sum(transaction_amount) FILTER (fraud_flag = 1), 0) AS fraud_amount,
       fraud_count * 100 / total_transactions AS fraud_rate,
       avg(fraud_score) AS average_fraud_score
FROM (
    SELECT *,
        unnest(['transaction_type', 'device_type', 'location', 'merchant_category', 'all'])
            AS dimension,
        unnest([transaction_type, device_type, location, merchant_category, 'all']) AS value
    FROM stored_transactions
)
GROUP BY 1, 2
"""

DAILY_LOCATION_SHARE = """
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, label)::INT AS place,
       label AS location, count(*) AS alert_count,
       count(*) FILTER (fraud_score > 0.9) AS high_severity_count,
       count(*) * 100 / sum(count(*)) OVER (PARTITION BY event_date) AS percentage
FROM (
    SELECT *, event_time::DATE AS event_date, coalesce(nullif(location, ''), 'Unknown') AS label
    FROM stored_alerts WHERE fraud_flag = 1
)
GROUP BY event_date, label QUALIFY place <= 5
"""

ALERT_BUDGET_CUTOFFS = """
WITH dates AS (
    SELECT event_time::DATE AS event_date, list(fraud_score ORDER BY fraud_score DESC) AS scores
    FROM stored_transactions GROUP BY 1
), cutoffs AS (
    SELECT event_date, budget_percent,
           scores[(len(scores) * budget_percent + 99) // 100] AS cutoff_score
    FROM (SELECT *, unnest([1, 5, 10]) AS budget_percent FROM dates)
)
SELECT event_date, budget_percent, count(*) AS total_transactions, cutoff_score,
       count(*) FILTER (fraud_score >= cutoff_score) AS alert_count,
       count(*) FILTER (fraud_score > 0.6) AS above_deployed,
       count(*) FILTER (fraud_score > 0.8) AS above_standalone
FROM cutoffs JOIN stored_transactions ON event_time::DATE = event_date
GROUP BY ALL
"""

USER_RISK_PROFILE = """
WITH users AS (SELECT user_id FROM stored_transactions UNION SELECT user_id FROM stored_alerts)
SELECT u.user_id, count(t.id) AS total_transactions,
       coalesce(sum(transaction_amount), 0) AS total_amount,
       count(*) FILTER (fraud_flag = 1) AS fraud_count,
       coalesce(sum(transaction_amount) FILTER (fraud_flag = 1), 0) AS fraud_amount,
       max(fraud_score) AS max_fraud_score,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       (SELECT l.location FROM stored_transactions l
        WHERE l.user_id = u.user_id AND l.location IS NOT NULL
        GROUP BY l.location ORDER BY count(*) DESC, l.location LIMIT 1) AS usual_location,
       (SELECT count(*) FROM stored_alerts a
        WHERE a.user_id = u.user_id AND a.fraud_flag = 1) AS flagged_alerts
FROM users u LEFT JOIN stored_transactions t ON t.user_id = u.user_id
GROUP BY u.user_id
"""

RECONCILE_ALERTS = """
SELECT transaction_id,
       CASE WHEN a.id IS NULL AND t.fraud_flag = 1 THEN 'missing_alert'
            WHEN t.id IS NULL THEN 'missing_transaction'
            WHEN t.user_id <> a.user_id OR t.transaction_amount <> a.transaction_amount
                 OR t.event_time <> a.event_time THEN 'different_payment'
            WHEN t.fraud_flag <> a.fraud_flag OR t.fraud_score <> a.fraud_score
                 THEN 'different_verdict'
       END AS finding,
       t.fraud_score AS transaction_score, a.fraud_score AS alert_score
FROM stored_transactions t FULL JOIN stored_alerts a USING (transaction_id)
WHERE finding IS NOT NULL
"""

ALERT_CONTEXT = """
WITH history AS (
    SELECT a.transaction_id AS alert_id, a.user_id AS alert_user, t.*,
           t.event_time >= a.event_time - INTERVAL 600 SECOND AS recent,
           row_number() OVER (PARTITION BY a.id ORDER BY t.event_time DESC, t.id DESC) AS age
    FROM stored_alerts a
    LEFT JOIN stored_transactions t ON t.user_id = a.user_id AND t.event_time < a.event_time
    WHERE a.fraud_flag = 1
)
SELECT alert_id AS transaction_id, alert_user AS user_id, count(*) FILTER (recent) AS recent_count,
       coalesce(sum(transaction_amount) FILTER (recent), 0) AS recent_amount,
       count(*) FILTER (recent AND fraud_flag = 1) AS recent_fraud_count,
       max(history.transaction_id) FILTER (age = 1) AS previous_transaction_id,
       max(event_time) FILTER (age = 1) AS previous_event_time,
       max(location) FILTER (age = 1) AS previous_location
FROM history GROUP BY alert_id, alert_user
"""

ALERT_BURSTS = """
WITH gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS gap
    FROM stored_alerts WHERE fraud_flag = 1
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 600 SECOND)
              OVER (PARTITION BY user_id ORDER BY event_time) AS burst
    FROM gaps
)
SELECT user_id, min(event_time) AS burst_start, max(event_time) AS burst_end,
       count(*) AS alert_count, sum(transaction_amount) AS total_amount,
       max(fraud_score) AS max_fraud_score,
       CASE WHEN max_fraud_score > 0.9 THEN 'high' ELSE 'medium' END AS severity
FROM numbered GROUP BY user_id, burst
"""

# Exact baselines for validating the approximate reports.

EXACT_ACTIVE_USERS = """
SELECT grain, min(date_trunc(if(grain = 'hour', 'hour', 'day'), event_time)) AS start,
       count(*) AS total, count(DISTINCT user_id) AS active,
       count(DISTINCT user_id) FILTER (fraud_flag = 1) AS flagged
FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM stored_transactions)
GROUP BY grain, date_trunc(nullif(grain, 'all'), event_time) ORDER BY 1, 2
"""

SORTED_SCORES_PER_DATE_AND_TYPE = """
SELECT event_time::DATE AS date, coalesce(transaction_type, 'UNKNOWN') AS type,
       list(fraud_score ORDER BY fraud_score) AS scores
FROM stored_transactions GROUP BY 1, 2 ORDER BY 1, 2
"""
