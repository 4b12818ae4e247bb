"""Timestamp parsing, formatting and bucketing in UTC, regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysentry.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
HOUR = 3_600
DAY = 86_400

_WHITE_SPACE = " \t\n\r\f\v"
_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_OF_DAY = r"\d{2}:\d{2}:\d{2}"
_OFFSET = r"(Z|[+-]\d{2}:\d{2})"
_VALID_OFFSET = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"

# Supported event time formats in scored messages.
_SCORED_LAYOUTS = {
    "space": rf"{_DATE} {_TIME_OF_DAY}\z",
    "iso": rf"{_DATE}T\d{{2}}:\d{{2}}(:\d{{2}}(\.\d+)?)?\z",
    "offset": rf"{_DATE}T{_TIME_OF_DAY}\.\d{{3}}{_VALID_OFFSET}\z",
}


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def hours_before(as_of: datetime, hours: int) -> datetime:
    """Return the start of a lookback window of `hours` ending at `as_of`."""
    return as_utc(as_of) - timedelta(hours=hours)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Round a timestamp down to a multiple of `period_seconds`."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(period_seconds))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_seconds(timestamp), DAY).cast("int"))


def event_date() -> Column:
    """Return the UTC date of `event_time`, aliased as `event_date`."""
    return utc_date("event_time").alias("event_date")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def from_utc_ntz(timestamp_ntz: Column | str) -> Column:
    """Convert a `timestamp_ntz` to a timestamp, interpreting it as UTC."""
    days = F.unix_date(F.to_date(timestamp_ntz)).cast("long")
    minutes = (days * 24 + F.hour(timestamp_ntz)) * 60 + F.minute(timestamp_ntz)
    micros = (F.date_part(F.lit("SECOND"), timestamp_ntz) * MICROS_PER_SECOND).cast(
        "long"
    )
    return F.timestamp_micros(minutes * 60 * MICROS_PER_SECOND + micros)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return to_utc_ntz(period_start(timestamp, 1)).cast("string")


def format_12_hour_time(timestamp: Column | str) -> Column:
    """Format a timestamp as 12-hour time, such as `03:00 PM`, for chart axes and feeds."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(DAY))
    hour = floor_div(second_of_day, HOUR)
    return F.format_string(
        "%02d:%02d %s",
        (hour + 11) % 12 + 1,
        floor_div(second_of_day, 60) % 60,
        F.when(hour < 12, "AM").otherwise("PM"),
    )


def is_weekend(date: Column | str) -> Column:
    """Return 1 for a Saturday or Sunday, else 0."""
    return (F.weekday(date) >= 5).cast("int")


def parse_sender_time(text: Column) -> Column:
    """Parse a sender's date or timestamp string, returning null if it is invalid.

    Fractional seconds and the UTC offset are optional. The offset is applied if present.
    """
    trimmed = F.btrim(text, F.lit(_WHITE_SPACE))
    datetime_pattern = rf"{_DATE}[ T]{_TIME_OF_DAY}(\.\d+)?"
    suffix = (
        F.when(trimmed.rlike(rf"{datetime_pattern}\z"), "Z")
        .when(trimmed.rlike(rf"{datetime_pattern}{_OFFSET}\z"), "")
        .when(trimmed.rlike(rf"{_DATE}\z"), " 00:00:00Z")
    )
    return F.concat(trimmed, suffix).try_cast("timestamp")


def detect_scored_time_layout(text: Column) -> Column:
    """Return the name of the format matching a scored message's event time, or null."""
    trimmed = F.btrim(text, F.lit(_WHITE_SPACE))
    return F.coalesce(
        *(
            F.when(trimmed.rlike(pattern), name)
            for name, pattern in _SCORED_LAYOUTS.items()
        )
    )


def parse_scored_time(text: Column, layout: Column) -> Column:
    """Parse a scored message's event time as UTC, returning null if it is invalid.

    Any offset is discarded, because the stores keep the wall-clock time as the scorer wrote it.
    """
    trimmed = F.btrim(text, F.lit(_WHITE_SPACE))
    without_offset = F.regexp_replace(trimmed, rf"{_OFFSET}\z", "")
    local_time = F.when(layout == "offset", without_offset).when(
        layout.isNotNull(), trimmed
    )
    suffix = F.when(F.length(local_time) == len("yyyy-MM-ddTHH:mm"), ":00Z").otherwise(
        "Z"
    )
    return F.concat(local_time, suffix).try_cast("timestamp")
