"""Strict JSON parsing on top of Spark's permissive parser."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysentry.schemas import TEXT, build_schema

_CORRUPT_RECORD_COLUMN = "_complaint"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(payload: Column, schema: StructType) -> Column:
    """Parse top-level JSON fields, with null for type mismatches. See `is_single_json_object`."""
    options = _STRICT_JSON_OPTIONS | {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN
    }
    return F.from_json(
        payload, build_schema(schema, **{_CORRUPT_RECORD_COLUMN: TEXT}), options
    )


def is_single_json_object(payload: Column, parsed: Column) -> Column:
    """Check whether a payload is exactly one JSON object, given its `parse_json_object` result.

    Spark marks both type mismatches and truncated payloads as corrupt, and ignores anything after
    the first object. Payloads that parse cleanly and end at their first closing brace take the
    fast path; only the rest are parsed again.
    """
    passes_fast_path = (
        parsed.isNotNull()
        & parsed[_CORRUPT_RECORD_COLUMN].isNull()
        & (
            F.octet_length(F.substring_index(payload, "}", 1))
            == F.octet_length(payload) - 1
        )
    )
    passes_reparse = payload.rlike(r"\A\s*\{") & _is_single_json_value(payload)
    return F.when(passes_fast_path, True).when(passes_reparse, True).otherwise(False)


def _is_single_json_value(payload: Column) -> Column:
    """Check for a single JSON value: `[payload, sentinel]` must parse to exactly two elements."""
    sentinel = F.xxhash64(payload).cast("string")
    wrapped = F.concat(F.lit("["), payload, F.lit(","), sentinel, F.lit("]"))
    return F.slice(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    ) == F.array(sentinel)
