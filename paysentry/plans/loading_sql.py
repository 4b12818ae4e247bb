"""Expected results of the loading jobs and live reports, in DuckDB SQL."""

from paysentry.plans.dashboard_sql import (
    alert_feed_sql,
    hourly_stats_sql,
    kpis_sql,
    top_locations_sql,
    high_risk_users_sql,
)
from paysentry.plans.shared_sql import (
    ALERT_FIELDS,
    LOADABLE_MESSAGES,
    SINCE,
    TRANSACTION_FIELDS,
)


def _inserted_rows_sql(topic: str, store_table: str, columns: str) -> str:
    return f"""SELECT {columns}, message_id FROM {LOADABLE_MESSAGES}
    WHERE topic = '{topic}' AND transaction_id NOT IN (SELECT transaction_id FROM {store_table})
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY message_id) = 1"""


_NEW_ALERTS = _inserted_rows_sql("fraud_alerts", "stored_alerts", ALERT_FIELDS)

STREAM_INGEST_TRANSACTIONS = f"""
SELECT {TRANSACTION_FIELDS}, NULL::BIGINT AS message_id FROM stored_transactions
UNION ALL {_inserted_rows_sql("all_transactions", "stored_transactions", TRANSACTION_FIELDS)}
"""

STREAM_INGEST_ALERTS = f"""
SELECT {ALERT_FIELDS}, NULL::BIGINT AS message_id FROM stored_alerts UNION ALL {_NEW_ALERTS}
"""

STREAM_INGEST_RESTART = f"""
SELECT store_name, event_time::DATE AS event_date, count(*) AS row_count,
       count(DISTINCT transaction_id) AS distinct_ids, count(message_id) AS new_rows,
       count(*) FILTER (fraud_flag = 1) AS flagged_rows, sum(transaction_amount) AS amount_sum
FROM (SELECT 'stored_transactions' AS store_name, * FROM ({STREAM_INGEST_TRANSACTIONS})
      UNION ALL BY NAME SELECT 'stored_alerts' AS store_name, * FROM ({STREAM_INGEST_ALERTS}))
GROUP BY ALL
"""

FIRST_LOADABLE_ALERTS = f"""
SELECT {ALERT_FIELDS} FROM {LOADABLE_MESSAGES} WHERE topic = 'fraud_alerts'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY message_id) = 1
"""

FIRST_LOADABLE_TRANSACTIONS = f"""
SELECT {TRANSACTION_FIELDS} FROM {LOADABLE_MESSAGES} WHERE topic = 'all_transactions'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY message_id) = 1
"""

SYNC_DATABASE_TO_STORE = f"""
SELECT store_name, {TRANSACTION_FIELDS}, id, created_at,
       CASE WHEN created_at < {SINCE} THEN 1 ELSE 2 END AS copied_in_run
FROM (SELECT 'stored_transactions' AS store_name, * FROM stored_transactions
      UNION ALL BY NAME SELECT 'stored_alerts' AS store_name, * FROM stored_alerts)
"""

# Covers only the counts in `deployment_metrics_report`, since its timings are measured at runtime.
STORED_COUNTS_PER_REPORT = f"""
WITH unstored AS (
    SELECT topic, min(received_at) AS received_at FROM {LOADABLE_MESSAGES}
    WHERE CASE topic
        WHEN 'fraud_alerts' THEN transaction_id NOT IN (SELECT transaction_id FROM stored_alerts)
        ELSE transaction_id NOT IN (SELECT transaction_id FROM stored_transactions) END
    GROUP BY topic, transaction_id
)
SELECT report_no, count(*) FILTER (topic = 'all_transactions') AS transactions_stored,
       count(*) FILTER (topic = 'fraud_alerts') AS alerts_stored
FROM (VALUES (1), (2)) reports (report_no)
LEFT JOIN unstored ON report_no = 2 OR received_at < {SINCE}
GROUP BY ALL
"""

STORE_LOOKBACK_SCAN = f"""
SELECT {TRANSACTION_FIELDS}, id, created_at, event_time::DATE AS event_date
FROM stored_transactions WHERE event_time >= {SINCE}
"""

REPAIR_MISSING_ALERTS = f"""
SELECT {ALERT_FIELDS}, false AS repaired FROM stored_alerts
UNION ALL
SELECT {ALERT_FIELDS}, true FROM stored_transactions
WHERE fraud_flag = 1 AND transaction_id NOT IN (SELECT transaction_id FROM stored_alerts)
"""

LIVE_KPIS = kpis_sql(f"({STREAM_INGEST_TRANSACTIONS})")
LIVE_HOURLY_STATS = hourly_stats_sql(
    f"({STREAM_INGEST_TRANSACTIONS})", f"{SINCE} + INTERVAL 12 HOUR"
)
LIVE_HIGH_RISK_USERS = high_risk_users_sql(f"({STREAM_INGEST_ALERTS})")
LIVE_ALERT_FEED = alert_feed_sql(f"({_NEW_ALERTS})", "message_id")
LIVE_LOCATION_SHARE = top_locations_sql(f"({LIVE_ALERT_FEED})")
