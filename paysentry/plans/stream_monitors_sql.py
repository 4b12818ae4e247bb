"""DuckDB reference queries for the final results of the stateful streaming jobs."""

from paysentry.plans.shared_sql import LOADABLE_MESSAGES, SECOND

STREAM_USER_FEATURES = f"""
WITH kept AS (
    SELECT *, {SECOND} AS second, row_number() OVER (ORDER BY received_at, arrival_seq) AS position
    FROM payments WHERE user_id IS NOT NULL AND received_at <= event_time + INTERVAL 600 SECOND
)
SELECT own.arrival_seq, own.user_id, count(*) AS frame_rows,
       coalesce(avg(seen.transaction_amount), 0) AS avg_transaction_amount_10m,
       count(*) FILTER (seen.risk_score >= 0.75) AS failed_transaction_count_10m
FROM kept own JOIN kept seen
    ON seen.user_id = own.user_id AND seen.position <= own.position
    AND seen.second BETWEEN own.second - 600 AND own.second
GROUP BY ALL
"""

STREAM_LATE_PAYMENTS = """
SELECT arrival_seq, transaction_id, user_id, event_time, stream_time,
       (epoch_us(stream_time) - epoch_us(event_time)) // 1000000 AS seconds_behind
FROM (
    SELECT *, max(event_time) OVER (
        ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM payments
)
WHERE event_time < stream_time - INTERVAL 600 SECOND
"""

STREAM_UNDELIVERED_ALERTS = f"""
WITH messages AS {LOADABLE_MESSAGES}
SELECT message_id, transaction_id, user_id, fraud_score, received_at
FROM messages t
WHERE topic = 'all_transactions' AND fraud_flag = 1 AND NOT EXISTS (
    SELECT 1 FROM messages a
    WHERE a.topic = 'fraud_alerts' AND a.transaction_id = t.transaction_id
      AND abs(epoch_us(a.received_at) - epoch_us(t.received_at)) <= 600000000
)
"""

LIVE_PROCESSING_METRICS = """
WITH hours AS (
    SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS messages,
           coalesce(sum(elapsed_ms), 0) AS elapsed
    FROM (SELECT DISTINCT * FROM ingest_log WHERE outcome = 'stored') GROUP BY 1
)
SELECT hour_start, messages AS messages_processed,
       (elapsed // messages)::BIGINT AS processing_time_ms, processing_time_ms > 100 AS warning,
       (sum(messages) OVER so_far)::BIGINT AS running_messages,
       (sum(elapsed) OVER so_far // sum(messages) OVER so_far)::BIGINT AS running_time_ms
FROM hours WINDOW so_far AS (ORDER BY hour_start)
"""
