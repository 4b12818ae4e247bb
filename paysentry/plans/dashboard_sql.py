"""DuckDB reference queries for the dashboard reports."""

from paysentry.plans.shared_sql import (
    ALERT_FIELDS,
    SEVERITY,
    SINCE,
    TRANSACTION_FIELDS,
    kpi_aggregates_sql,
)

_FLAGGED_ALERTS = "(SELECT * FROM stored_alerts WHERE fraud_flag = 1)"


def kpis_sql(transactions: str) -> str:
    """Build a query for the 24-hour KPIs of `transactions`."""
    return f"""SELECT {kpi_aggregates_sql(SINCE)}, 24 AS time_range_hours
    FROM {transactions} WHERE event_time >= {SINCE}"""


def hourly_stats_sql(
    source: str, since: str = SINCE, total: str = "total_transactions"
) -> str:
    """Build a query for hourly total and flagged counts of transactions or alerts."""
    return f"""SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS {total},
        count(*) FILTER (fraud_flag = 1) AS fraud_count
    FROM {source} WHERE event_time >= {since} GROUP BY 1"""


def ranked_users_sql(alerts: str) -> str:
    """Build a query that ranks users by flagged alert count in the last 24 hours."""
    return f"""SELECT user_id, count(*) AS fraud_count,
        row_number() OVER (ORDER BY count(*) DESC, user_id) AS place
    FROM {alerts} WHERE fraud_flag = 1 AND event_time >= {SINCE} GROUP BY user_id"""


def high_risk_users_sql(alerts: str) -> str:
    """Build a query for the top 10 users from `ranked_users_sql`."""
    return f"""SELECT place::INT AS place, user_id, fraud_count
    FROM ({ranked_users_sql(alerts)}) WHERE place <= 10"""


def top_locations_sql(alerts: str) -> str:
    """Build a query for the top 5 locations by alert count."""
    return f"""SELECT row_number() OVER (ORDER BY count(*) DESC, label)::INT AS place,
        label AS location, count(*) AS alert_count,
        floor(count(*) * 1000 / sum(count(*)) OVER () + 0.5) / 10 AS percentage
    FROM (SELECT coalesce(nullif(location, ''), 'Unknown') AS label FROM {alerts})
    GROUP BY label QUALIFY place <= 5"""


def alert_feed_sql(alerts: str, order_col: str) -> str:
    """Build a query for the last 20 alerts, using `order_col` as the arrival order."""
    return f"""SELECT row_number() OVER (ORDER BY {order_col} DESC)::INT AS place, transaction_id,
        user_id, event_time, transaction_amount, fraud_score, {SEVERITY} AS severity, location
    FROM {alerts} QUALIFY place <= 20"""


def _latest_rows_sql(source: str, fields: str, n: int) -> str:
    return f"""SELECT row_number() OVER (ORDER BY event_time DESC, transaction_id)::INT AS place,
        {fields}, id, created_at
    FROM {source} QUALIFY place <= {n}"""


FRAUD_KPIS = kpis_sql("stored_transactions")
HOURLY_STATS = hourly_stats_sql("stored_transactions")
HOURLY_ALERT_STATS = hourly_stats_sql("stored_alerts", total="total_alerts")
FRAUD_COUNT_BY_USER = ranked_users_sql("stored_alerts")
HIGH_RISK_USERS = high_risk_users_sql("stored_alerts")
RECENT_TRANSACTIONS = _latest_rows_sql("stored_transactions", TRANSACTION_FIELDS, 100)
RECENT_ALERTS = _latest_rows_sql("stored_alerts", ALERT_FIELDS, 100)
RECENT_FRAUD_ALERTS = _latest_rows_sql(_FLAGGED_ALERTS, ALERT_FIELDS, 50)
LOCATION_SHARE = top_locations_sql(f"({RECENT_FRAUD_ALERTS})")
LOCATION_SHARE_ALL_TIME = top_locations_sql(_FLAGGED_ALERTS)
ALERT_FEED = alert_feed_sql("stored_alerts", "id")

HOURLY_TREND_CHART = f"""
SELECT *, strftime(hour_start, '%I:%M %p') AS label
FROM ({HOURLY_STATS}) WHERE hour_start >= {SINCE} + INTERVAL 12 HOUR ORDER BY hour_start
"""

ALERT_KPIS = f"""
SELECT count(*) FILTER (event_time > {SINCE}) AS alert_count,
       count(*) FILTER (fraud_flag = 1) AS flagged_alert_count,
       avg(fraud_score) FILTER (fraud_flag = 1) AS average_alert_score
FROM stored_alerts WHERE event_time >= {SINCE}
"""

HEALTH_SUMMARY = f"""
SELECT
    (SELECT count(*) FROM stored_transactions WHERE event_time > {SINCE}) AS total_transactions_24h,
    (SELECT count(*) FROM ({RECENT_FRAUD_ALERTS})) AS recent_fraud_alerts,
    (SELECT count(*) FROM {_FLAGGED_ALERTS} WHERE event_time >= {SINCE}) AS flagged_alerts_24h
"""

PROCESSING_METRICS = f"""
SELECT scope, count(entry_id) AS messages_processed,
       coalesce(sum(elapsed_ms) // count(entry_id), 0)::BIGINT AS processing_time_ms,
       processing_time_ms > 100 AS warning
FROM (VALUES ('lifetime'), ('since_reset')) scopes (scope)
LEFT JOIN (SELECT DISTINCT * FROM ingest_log WHERE outcome = 'stored')
    ON scope = 'lifetime' OR logged_at >= {SINCE}
GROUP BY scope
"""


def _panel_sql(name: str, source: str, item_expr: str, *metrics: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS panel, {item_expr} AS item, '{metric}' AS metric,
            {metric}::DOUBLE AS figure FROM {source}""" for metric in metrics
    )


DASHBOARD_SNAPSHOT = " UNION ALL ".join(
    [
        _panel_sql(
            "kpis",
            f"({FRAUD_KPIS})",
            "'all'",
            "total_transactions",
            "fraud_detected",
            "fraud_rate",
            "average_fraud_score",
        ),
        _panel_sql(
            "hours",
            f"({HOURLY_STATS}) WHERE hour_start >= {SINCE} + INTERVAL 12 HOUR",
            "strftime(hour_start, '%Y-%m-%d %H:00')",
            "total_transactions",
            "fraud_count",
        ),
        _panel_sql(
            "alerts",
            f"({RECENT_FRAUD_ALERTS}) WHERE place <= 20",
            "transaction_id",
            "fraud_score",
        ),
        _panel_sql(
            "locations", f"({LOCATION_SHARE})", "location", "alert_count", "percentage"
        ),
        _panel_sql(
            "users", f"({HIGH_RISK_USERS}) WHERE place <= 5", "user_id", "fraud_count"
        ),
    ]
)
