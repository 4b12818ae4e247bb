"""DuckDB SQL fragments shared by the jobs' queries. All assume the UTC time zone."""

from paysentry.schemas import (
    CATEGORICAL_FEATURES,
    DOUBLE,
    INT,
    NUMERIC_FEATURES,
    RAW_PAYMENT,
    SCORED_PAYMENT,
)

SINCE = "TIMESTAMPTZ '2024-01-30 00:00:00+00'"
HAS_NUMERIC_FEATURES = " AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_FEATURES)
SEVERITY = "CASE WHEN fraud_score > 0.9 THEN 'high' ELSE 'medium' END"
SECOND = "CAST(floor(epoch(event_time)) AS BIGINT)"
BATCH_START = "to_timestamp(floor(epoch(received_at) / 5) * 5)"

ALERT_FIELDS = """transaction_id, user_id, transaction_amount, transaction_type, event_time,
    fraud_flag, fraud_score, location"""
TRANSACTION_FIELDS = f"""{ALERT_FIELDS}, device_type, merchant_category, account_balance,
    risk_score, avg_transaction_amount_10m, failed_transaction_count_10m"""


def window_frame_sql(seconds: int = 600, keys: str = "user_id") -> str:
    """Build a trailing range window over event time in whole seconds, partitioned by `keys`."""
    return f"(PARTITION BY {keys} ORDER BY {SECOND} RANGE {seconds} PRECEDING)"


def rolling_features_sql(window: str, high_risk_threshold: float = 0.75) -> str:
    """Build the rolling mean amount and high-risk count expressions over `window`."""
    return f"""
    coalesce(avg(transaction_amount) OVER {window}, 0) AS avg_transaction_amount_10m,
    count(*) FILTER (risk_score >= {high_risk_threshold}) OVER {window} AS failed_transaction_count_10m"""


def unpivot_categories_sql(relation: str) -> str:
    """Build a subquery that unpivots the categorical columns into `feature` and `category`."""
    return f"""(SELECT *, unnest({list(CATEGORICAL_FEATURES)}) AS feature,
        unnest([{", ".join(CATEGORICAL_FEATURES)}]) AS category FROM {relation})"""


def weight(model: str, feature: str) -> str:
    """Build a lookup of a model's feature weight. Categorical features match on row `r`'s value."""
    category_filter = (
        f"AND t.category = r.{feature}" if feature in CATEGORICAL_FEATURES else ""
    )
    return f"""coalesce((SELECT sum(t.weight) FROM model_terms t
        WHERE t.model_name = '{model}' AND t.feature = '{feature}' {category_filter}), 0)"""


def scored(
    relation: str,
    model: str = "deployed",
    numeric_features: tuple[str, ...] = NUMERIC_FEATURES,
) -> str:
    """Build a subquery that adds `margin` and `fraud_score` using a saved model."""
    terms = [f"r.{name} * {weight(model, name)}" for name in numeric_features]
    terms += [weight(model, name) for name in ("intercept", *CATEGORICAL_FEATURES)]
    return f"""(SELECT *, 1 / (1 + exp(-margin)) AS fraud_score
        FROM (SELECT r.*, {" + ".join(terms)} AS margin FROM {relation} r))"""


def kpi_aggregates_sql(since: str) -> str:
    """Build the four rounded KPI aggregates for input rows at or after `since`."""
    total_count = f"count(*) FILTER (event_time > {since})"
    fraud_count = "count(*) FILTER (fraud_flag = 1)"
    return f"""{total_count} AS total_transactions, {fraud_count} AS fraud_detected,
    floor(coalesce({fraud_count} * 100 / nullif({total_count}, 0), 0) * 100 + 0.5) / 100 AS fraud_rate,
    floor(coalesce(avg(fraud_score), 0) * 1000 + 0.5) / 1000 AS average_fraud_score"""


def _json_objects_sql(table: str) -> str:
    return f"""(SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]')
        THEN payload END AS object FROM {table})"""


def _raw_field_sql(name: str) -> str:
    expr = f"(object ->> '{name}')"
    json_type = f"json_type(object, '$.{name}')"
    casts_by_type = {
        DOUBLE: f"CASE WHEN {json_type} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN {expr}::DOUBLE END",
        INT: f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({expr} AS INT) END",
    }
    return f"{casts_by_type.get(RAW_PAYMENT[name].dataType, expr)} AS {name.lower()}"


def try_cast_sql(expr: str, data_type: object) -> str:
    """Build SQL that casts a string expression to `data_type`, yielding null if invalid."""
    casts_by_type = {
        DOUBLE: f"CASE WHEN isfinite(TRY_CAST({expr} AS DOUBLE)) THEN {expr}::DOUBLE END",
        INT: f"CASE WHEN {expr} SIMILAR TO '\\s*[+-]?\\d+\\s*' THEN TRY_CAST({expr} AS INT) END",
    }
    return casts_by_type.get(data_type, expr)


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses a producer's timestamp string, yielding null if invalid."""
    pattern = r"^\s*(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?)\s*$"
    return f"TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS TIMESTAMPTZ)"


PARSED_PAYMENTS = f"""(
SELECT *, timestamp AS timestamp_text, {parse_timestamp_sql("timestamp")} AS event_time
FROM (SELECT *, {", ".join(map(_raw_field_sql, RAW_PAYMENT.names))} FROM {_json_objects_sql("raw_messages")})
)"""

COMPLETE_PAYMENTS = f"""(
SELECT * REPLACE (date_trunc('second', event_time) AS event_time) FROM {PARSED_PAYMENTS}
WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
  AND {HAS_NUMERIC_FEATURES}
)"""

_SCORED_FIELDS = ", ".join(
    try_cast_sql(f"(object ->> '{field.name}')", field.dataType)
    + f" AS {field.name.lower()}"
    for field in SCORED_PAYMENT
)

DECODED_MESSAGES = (
    f"(SELECT *, {_SCORED_FIELDS} FROM {_json_objects_sql('scored_messages')})"
)

LOADABLE_MESSAGES = rf"""(
WITH shaped AS (
    SELECT *, regexp_replace(event_time, '^\s+|\s+$', '', 'g') AS written,
           regexp_replace(written, '\d', '9', 'g') AS shape,
           CASE WHEN shape = '9999-99-99 99:99:99' THEN 'space'
                WHEN shape SIMILAR TO '9999-99-99T99:99(:99(\.9+)?)?' THEN 'iso'
                WHEN shape SIMILAR TO '9999-99-99T99:99:99\.999(Z|[+-]99:99)' THEN 'offset'
           END AS layout,
           CASE WHEN layout IS NOT NULL AND written[12:13] < '24' THEN
               TRY_CAST(CASE layout WHEN 'offset' THEN written[:23] ELSE written END AS TIMESTAMPTZ)
           END AS reading
    FROM {DECODED_MESSAGES}
    WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND transaction_amount IS NOT NULL
      AND event_time IS NOT NULL AND fraud_flag IS NOT NULL AND fraud_score IS NOT NULL
)
SELECT * REPLACE (coalesce(reading, received_at) AS event_time,
                  coalesce(transaction_type, 'UNKNOWN') AS transaction_type,
                  coalesce(location, 'UNKNOWN') AS location),
       CASE WHEN reading IS NULL THEN 'none' ELSE layout END AS time_layout
FROM shaped
)"""
