"""Expected results of the message jobs, in DuckDB SQL."""

from paysentry.plans.shared_sql import (
    DECODED_MESSAGES,
    LOADABLE_MESSAGES,
    PARSED_PAYMENTS,
    TRANSACTION_FIELDS,
)


def _missing_fields_sql(*fields: str) -> str:
    columns = ["event_time" if field == "Timestamp" else field for field in fields]
    return " || ".join(
        f"CASE WHEN {column} IS NULL THEN ['{field}'] ELSE [] END"
        for field, column in zip(fields, columns, strict=True)
    )


_MISSING_SCORING_FIELDS = _missing_fields_sql(
    "Transaction_ID",
    "User_ID",
    "Transaction_Amount",
    "Timestamp",
    "Account_Balance",
    "Card_Age",
    "Transaction_Distance",
    "Risk_Score",
    "Is_Weekend",
)
_MISSING_LOADING_FIELDS = _missing_fields_sql(
    "Transaction_ID",
    "User_ID",
    "Transaction_Amount",
    "event_time",
    "fraud_flag",
    "fraud_score",
)

PARSE_TRANSACTIONS = f"""
SELECT message_id, transaction_id, user_id, transaction_amount, transaction_type, event_time,
       account_balance, device_type, location, merchant_category, card_type, card_age,
       transaction_distance, authentication_method, risk_score, is_weekend, timestamp_text
FROM {PARSED_PAYMENTS}
"""

QUARANTINE_RAW_MESSAGES = f"""
SELECT message_id,
       CASE WHEN object IS NULL THEN 'not_an_object' ELSE 'missing_fields' END AS reason,
       {_MISSING_SCORING_FIELDS} AS missing_fields, payload
FROM {PARSED_PAYMENTS} WHERE len(missing_fields) > 0
"""

NORMALIZE_SCORED_MESSAGES = f"""
SELECT message_id, topic, {TRANSACTION_FIELDS}, time_layout FROM {LOADABLE_MESSAGES}
"""

SCORED_MESSAGE_OUTCOMES = f"""
WITH checked AS (SELECT *, {_MISSING_LOADING_FIELDS} AS missing_fields FROM {DECODED_MESSAGES}),
known AS (
    SELECT 'all_transactions' AS topic, transaction_id, true AS is_stored FROM stored_transactions
    UNION ALL SELECT 'fraud_alerts', transaction_id, true FROM stored_alerts
), judged AS (
    SELECT *, min(message_id) FILTER (len(missing_fields) = 0)
              OVER (PARTITION BY topic, transaction_id) AS first_id
    FROM checked LEFT JOIN known USING (topic, transaction_id)
)
SELECT message_id, topic, transaction_id,
       CASE WHEN topic NOT IN ('all_transactions', 'fraud_alerts') THEN 'ignored'
            WHEN len(missing_fields) > 0 THEN 'rejected'
            WHEN is_stored THEN 'already_stored'
            WHEN first_id < message_id THEN 'repeat'
            ELSE 'inserted' END AS outcome,
       missing_fields,
       CASE WHEN outcome IN ('repeat', 'inserted') THEN first_id END AS kept_message_id
FROM judged
"""

DEDUPLICATE_TRANSACTIONS = """
WITH winners AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_seq) = 1
)
SELECT w.transaction_id, w.arrival_seq, w.user_id, w.transaction_amount, w.event_time,
       count(*) FILTER (p.user_id IS NOT DISTINCT FROM w.user_id
           AND p.transaction_amount IS NOT DISTINCT FROM w.transaction_amount
           AND p.event_time IS NOT DISTINCT FROM w.event_time) - 1 AS repeats,
       count(*) - 1 - repeats AS conflicts
FROM winners w JOIN payments p ON p.transaction_id = w.transaction_id
GROUP BY 1, 2, 3, 4, 5
"""
