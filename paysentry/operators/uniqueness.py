"""Deduplication by key, since file formats don't enforce unique constraints."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions.fields import missing_fields, salt
from paysentry.operators.messages import REQUIRED_TO_LOAD, decode_scored
from paysentry.session import MAX_BROADCAST_BYTES, truncate_lineage

# One or more columns, most significant first, whose ascending sort gives the arrival order.
ArrivalOrder = str | Sequence[str]


def arrival_columns(arrival: ArrivalOrder) -> list[str]:
    """Normalize an arrival order to a list of column names."""
    return [arrival] if isinstance(arrival, str) else list(arrival)


def first_arrivals(rows: DataFrame, key: str, arrival: ArrivalOrder) -> DataFrame:
    """Keep the first arrival per key. Partial aggregation reduces duplicates before the shuffle."""
    value_cols = [name for name in rows.columns if name != key]
    first_row = F.min_by(
        F.struct(*value_cols), F.struct(*arrival_columns(arrival))
    ).alias("first")
    return rows.groupBy(key).agg(first_row).select(key, "first.*")


def deduplicate_new_rows(
    rows: DataFrame, stored: DataFrame, key: str, arrival: ArrivalOrder, key_bytes: int
) -> DataFrame:
    """Return the first arrival of each key that is not in `stored`, which must have unique keys.

    If `key_bytes`, the measured size of the incoming keys, is small enough, the keys are broadcast.
    The store is then only scanned, and already stored rows are dropped before any shuffle.
    Otherwise both sides are shuffled, after deduplicating the input to reduce skew from hot keys.
    """
    stored_keys = stored.select(key)
    if key_bytes > MAX_BROADCAST_BYTES:
        return first_arrivals(rows, key, arrival).join(stored_keys, key, "left_anti")
    stored_keys = stored_keys.join(F.broadcast(rows.select(key)), key, "left_semi")
    return first_arrivals(
        rows.join(F.broadcast(stored_keys), key, "left_anti"), key, arrival
    )


def deduplicate_transactions(payments: DataFrame) -> DataFrame:
    """Return the first arrival per transaction ID, with counts of its `repeats` and `conflicts`.

    A later row with the same user, amount and event time is a repeat. Any other is a conflict: a
    different payment with a reused ID, which a store would silently drop.
    """
    payment_cols = ["user_id", "transaction_amount", "event_time"]
    distinct_payments = (
        payments.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id", *payment_cols)
        .agg(F.min("arrival_seq").alias("arrival_seq"), F.count("*").alias("copies"))
    )
    first_row = F.min_by(
        F.struct("arrival_seq", *payment_cols, "copies"), "arrival_seq"
    )
    return (
        distinct_payments.groupBy("transaction_id")
        .agg(first_row.alias("first"), F.sum("copies").alias("arrivals"))
        .select(
            "transaction_id",
            *(f"first.{name}" for name in ["arrival_seq", *payment_cols]),
            (F.col("first.copies") - 1).alias("repeats"),
            (F.col("arrivals") - F.col("first.copies")).alias("conflicts"),
        )
    )


def classify_messages(
    messages: DataFrame, stores: Mapping[str, DataFrame]
) -> DataFrame:
    """Classify each scored message by its expected load outcome, given the store for each topic.

    The outcome is `ignored` (no store for the topic), `rejected`, `already_stored`, `repeat` or
    `inserted`. For the last two, `kept_message_id` identifies the message that is inserted.
    """
    validated = truncate_lineage(
        decode_scored(messages).select(
            "message_id",
            "topic",
            "transaction_id",
            missing_fields(REQUIRED_TO_LOAD).alias("missing_fields"),
            salt("message_id").alias("salt"),
        )
    )
    has_required_fields = F.size("missing_fields") == 0
    candidates = (
        validated.filter(has_required_fields)
        .groupBy("topic", "transaction_id", "salt")
        .agg(F.min("message_id").alias("first_message_id"))
    )
    stored_ids = [
        store.select(
            F.lit(topic).alias("topic"), "transaction_id", F.lit(True).alias("stored")
        )
        for topic, store in stores.items()
    ]
    # Window partitions stay small regardless of duplicates: each ID has at most one candidate per
    # salt and one stored row.
    id_window = Window.partitionBy("topic", "transaction_id")
    dedup_lookup = (
        reduce(
            lambda left, right: left.unionByName(right, True), stored_ids, candidates
        )
        .withColumns(
            {
                "first_message_id": F.min("first_message_id").over(id_window),
                "stored": F.count("stored").over(id_window) > 0,
            }
        )
        .filter(F.col("salt").isNotNull())
    )
    outcome = (
        F.when(~F.col("topic").isin(list(stores)), "ignored")
        .when(~has_required_fields, "rejected")
        .when(F.col("stored"), "already_stored")
        .when(F.col("message_id") > F.col("first_message_id"), "repeat")
        .otherwise("inserted")
    )
    kept_message_id = F.when(
        outcome.isin("repeat", "inserted"), F.col("first_message_id")
    )
    return validated.join(
        dedup_lookup, ["topic", "transaction_id", "salt"], "left"
    ).select(
        "message_id",
        "topic",
        "transaction_id",
        outcome.alias("outcome"),
        "missing_fields",
        kept_message_id.alias("kept_message_id"),
    )
