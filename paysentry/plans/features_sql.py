"""Expected results of the feature jobs, in DuckDB SQL."""

from paysentry.plans.shared_sql import (
    BATCH_START,
    window_frame_sql,
    rolling_features_sql,
)

ROLLING_USER_FEATURES = f"""
SELECT arrival_seq, user_id, event_time, {rolling_features_sql(window_frame_sql())} FROM payments
"""

ROLLING_FEATURES_IN_SQL = (
    f"SELECT arrival_seq, {rolling_features_sql(window_frame_sql(), 0.7)} FROM payments"
)

ROLLING_FEATURES_PER_BATCH = f"""
SELECT arrival_seq, batch_start, {rolling_features_sql(window_frame_sql(keys="user_id, batch_start"), 0.7)}
FROM (SELECT *, {BATCH_START} AS batch_start FROM payments)
"""

ROLLING_FEATURES_LONG_FRAMES = f"""
SELECT arrival_seq,
       count(*) OVER one_hour AS payment_count_1h,
       coalesce(avg(transaction_amount) OVER one_hour, 0) AS avg_amount_1h,
       count(*) FILTER (risk_score >= 0.75) OVER one_hour AS high_risk_count_1h,
       count(*) OVER one_day AS payment_count_24h,
       coalesce(avg(transaction_amount) OVER one_day, 0) AS avg_amount_24h,
       count(*) FILTER (risk_score >= 0.75) OVER one_day AS high_risk_count_24h
FROM payments WHERE user_id IS NOT NULL AND event_time IS NOT NULL
WINDOW one_hour AS {window_frame_sql(3_600)}, one_day AS {window_frame_sql(86_400)}
"""

WEEKEND_FLAG_AUDIT = """
SELECT event_date, derived_weekend, count(*) AS payment_count,
       count(*) FILTER (is_weekend = derived_weekend) AS agreeing,
       count(*) FILTER (is_weekend <> derived_weekend) AS disagreeing,
       count(*) FILTER (is_weekend IS NULL) AS missing
FROM (
    SELECT *, event_time::DATE AS event_date, (isodow(event_time) >= 6)::INT AS derived_weekend
    FROM payments WHERE event_time IS NOT NULL
)
GROUP BY ALL
"""
