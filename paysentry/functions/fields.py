"""Column expressions for null handling, key salting and broadcast size estimation."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysentry.settings import BLANK_LOCATION_LABEL, MISSING_LABEL

NUM_SALT_BUCKETS = 64

_HASH_TABLE_ENTRY_BYTES = 48


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all the columns are non-null."""
    return all_of(map(F.isnotnull, columns))


def missing_fields(required: Mapping[str, str]) -> Column:
    """Return an array of the keys in `required` whose mapped column is null, preserving order."""
    names = (
        F.when(F.isnull(column), field).otherwise("")
        for field, column in required.items()
    )
    return F.array_remove(F.array(*names), "")


def salt(row_id: Column | str) -> Column:
    """Hash a row into one of `NUM_SALT_BUCKETS` buckets to reduce skew. Stable across retries."""
    return F.pmod(F.hash(row_id), F.lit(NUM_SALT_BUCKETS))


def estimate_broadcast_bytes(key: str) -> Column:
    """Estimate the size in bytes of a key's entry in a broadcast hash table."""
    return F.octet_length(F.col(key).cast("string")) + _HASH_TABLE_ENTRY_BYTES


def coalesce_unknown(column: Column | str) -> Column:
    """Replace nulls with the stores' missing-value label. Empty strings are unchanged."""
    return F.coalesce(column, F.lit(MISSING_LABEL))


def location_label() -> Column:
    """Return `location` for reports, mapping nulls and empty strings to the same label."""
    location = F.col("location")
    return (
        F.when(location != "", location)
        .otherwise(BLANK_LOCATION_LABEL)
        .alias("location")
    )
