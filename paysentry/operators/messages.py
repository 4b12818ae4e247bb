"""Decoding, validation and encoding of the JSON messages passed between pipeline stages."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from paysentry.functions.fields import all_not_null, missing_fields, coalesce_unknown
from paysentry.functions.numbers import finite_or_null, try_parse_as
from paysentry.functions.payloads import is_single_json_object, parse_json_object
from paysentry.functions.times import (
    parse_scored_time,
    parse_sender_time,
    detect_scored_time_layout,
    format_utc_timestamp,
)
from paysentry.schemas import (
    DOUBLE,
    MESSAGE,
    RAW_PAYMENT,
    SCORED_PAYMENT,
    TEXT,
    build_schema,
)

# Required message fields, each mapped to the decoded column that is null when the field is missing.
REQUIRED_TO_SCORE = {
    "Transaction_ID": "transaction_id",
    "User_ID": "user_id",
    "Transaction_Amount": "transaction_amount",
    "Timestamp": "event_time",
    "Account_Balance": "account_balance",
    "Card_Age": "card_age",
    "Transaction_Distance": "transaction_distance",
    "Risk_Score": "risk_score",
    "Is_Weekend": "is_weekend",
}
REQUIRED_TO_LOAD = {
    "Transaction_ID": "transaction_id",
    "User_ID": "user_id",
    "Transaction_Amount": "transaction_amount",
    "event_time": "event_time_text",
    "fraud_flag": "fraud_flag",
    "fraud_score": "fraud_score",
}

REJECTED_MESSAGE_SCHEMA = build_schema(
    MESSAGE, reason=TEXT, missing_fields=ArrayType(TEXT)
)


def parse_transactions(messages: DataFrame) -> DataFrame:
    """Parse each raw `payload` into typed columns, and add `event_time` and `is_object`.

    No messages are dropped. Missing or mistyped fields are null, and all fields are null if the
    payload is not a single JSON object.
    """
    return _expand_struct(
        _with_parsed_fields(messages, RAW_PAYMENT), messages.columns, _raw_row()
    )


def decode_scored(messages: DataFrame) -> DataFrame:
    """Parse each scored `payload` into typed columns, without defaults, and add `is_object`.

    Quoted numbers are parsed as numbers. `event_time_text` holds the original timestamp string and
    `time_layout` its detected format. An unparseable timestamp is null, with the format `none`.
    """
    string_schema = build_schema(**dict.fromkeys(SCORED_PAYMENT.names, TEXT))
    time_text = F.col("_fields.event_time")
    parsed = (
        _with_parsed_fields(messages, string_schema)
        .withColumn("_layout", detect_scored_time_layout(time_text))
        .withColumn("_time", parse_scored_time(time_text, F.col("_layout")))
    )
    return _expand_struct(parsed, messages.columns, _scored_row())


def normalize_scored(messages: DataFrame) -> DataFrame:
    """Decode scored messages into store rows, filling in a missing type, location or timestamp.

    Unparseable timestamps default to `received_at`, not the wall clock, for deterministic replays.
    """
    return decode_scored(messages).withColumns(
        {
            "transaction_type": coalesce_unknown("transaction_type"),
            "location": coalesce_unknown("location"),
            "event_time": F.coalesce("event_time", "received_at"),
        }
    )


def is_complete() -> Column:
    """Check whether a parsed raw message has all fields required for scoring and storage."""
    return all_not_null(REQUIRED_TO_SCORE.values())


def is_loadable() -> Column:
    """Check whether a decoded scored message has all fields required for storage."""
    return all_not_null(REQUIRED_TO_LOAD.values())


def with_rejection_reason(
    decoded: DataFrame,
    required: Mapping[str, str],
    sink_constraint: Column | bool = True,
) -> DataFrame:
    """Add the rejection `reason` and `missing_fields`; both are null for valid messages.

    `sink_constraint` is an additional condition required by the destination. The payload is
    retained only for rejected messages.
    """
    reason = (
        F.when(~F.col("is_object"), "not_an_object")
        .when(~all_not_null(required.values()), "missing_fields")
        .when(~F.lit(sink_constraint), "does_not_fit")
    )
    error_details = {
        "missing_fields": missing_fields(required),
        "payload": F.col("payload"),
    }
    return (
        decoded.withColumn("reason", reason)
        .withColumns(
            {
                name: F.when(is_rejected(), value)
                for name, value in error_details.items()
            }
        )
        .drop("is_object")
    )


def is_rejected() -> Column:
    """Check whether `with_rejection_reason` marked a message as rejected."""
    return F.col("reason").isNotNull()


def split_rejects(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `with_rejection_reason` into accepted and rejected messages."""
    return validated.filter(~is_rejected()), validated.filter(is_rejected())


def encode_scored(scored: DataFrame) -> DataFrame:
    """Serialize the scored fields to a JSON `payload` in wire order, omitting null fields."""
    fields = {name: F.col(name.lower()) for name in SCORED_PAYMENT.names}
    fields["event_time"] = format_utc_timestamp("event_time")
    message = F.struct(*(value.alias(name) for name, value in fields.items()))
    return scored.withColumn(
        "payload", F.to_json(message, {"ignoreNullFields": "true"})
    )


def _with_parsed_fields(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add the `_fields` struct, which is null unless the payload is a single JSON object."""
    payload = F.col("payload")
    parsed = F.col("_parsed")
    return messages.withColumn(
        "_parsed", parse_json_object(payload, schema)
    ).withColumn("_fields", F.when(is_single_json_object(payload, parsed), parsed))


@cache
def _raw_row() -> Column:
    fields = {}
    for field in RAW_PAYMENT:
        value = F.col(f"_fields.{field.name}")
        fields[field.name.lower()] = (
            finite_or_null(value) if field.dataType == DOUBLE else value
        )
    fields["timestamp_text"] = fields.pop("timestamp")
    return _row(**fields, event_time=parse_sender_time(fields["timestamp_text"]))


@cache
def _scored_row() -> Column:
    fields = {
        field.name.lower(): try_parse_as(F.col(f"_fields.{field.name}"), field.dataType)
        for field in SCORED_PAYMENT
    }
    fields["event_time_text"] = fields.pop("event_time")
    time_format = F.when(F.isnotnull("_time"), F.col("_layout")).otherwise("none")
    return _row(**fields, event_time=F.col("_time"), time_layout=time_format)


def _row(**fields: Column) -> Column:
    fields["is_object"] = F.isnotnull("_fields")
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _expand_struct(
    parsed: DataFrame, envelope_cols: list[str], struct_col: Column
) -> DataFrame:
    """Flatten a struct into columns using a single-row generator to block predicate pushdown.

    Spark pushes filters through a projection by inlining its expressions, which would parse each
    payload once per filtered field. Filters on a generator's output are not pushed down.
    """
    return parsed.select(*envelope_cols, F.inline(F.array(struct_col)))
