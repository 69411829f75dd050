"""Helpers for message and client timestamps. All use UTC, regardless of the session time zone."""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirhouse.columns import CLIENT_TIME_FIELD, CLIENT_TIME_FORMAT
from weirhouse.settings import require_positive

MINUTE = 60
HALF_HOUR = 30 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_STRICT_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"
_LENIENT_TIME_PATTERN = r"\A((?:19|2\d)\d\d-\d\d?-\d\d?[T ]\d\d?:\d\d?:\d\d?)(?:\.\d+)?(Z|[+-]\d\d:[0-5]\d)?\z"
_FORMAT_FIELDS = ("yyyy", "MM", "dd", "HH", "mm", "ss")
_FORMAT_TOKEN_PATTERN = re.compile(r"'([^']+)'|(([A-Za-z])\3*)|(.)")
_EPOCH_MILLIS_PATTERN = r"\A\d{13}\z"


def time_bucket_index(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing ``timestamp``, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def slot_start(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the start of the time bucket containing ``timestamp``."""
    return F.timestamp_seconds(
        time_bucket_index(timestamp, bucket_seconds) * bucket_seconds
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def date_label(timestamp: Column | str) -> Column:
    """Format the date of ``timestamp`` as ``yyyy-MM-dd``."""
    return utc_date(timestamp).cast("string")


def hour_label(timestamp: Column | str) -> Column:
    """Format the hour of ``timestamp`` as ``00`` to ``23``."""
    return _pad_two_digits(F.pmod(time_bucket_index(timestamp, HOUR), 24))


def minute_label(timestamp: Column | str, bucket_minutes: int = 30) -> Column:
    """Format the minute as two digits, rounded down to a multiple of ``bucket_minutes``.

    Buckets restart every hour: with a width of 7 the last one is ``56``, and a width of 60 or
    more always gives ``00``.
    """
    require_positive("the bucket width", bucket_minutes)
    minute = F.pmod(time_bucket_index(timestamp, MINUTE), 60)
    return _pad_two_digits(minute - minute % bucket_minutes)


def time_partitions(
    timestamp: Column | str, bucket_minutes: int = 30
) -> dict[str, Column]:
    """Return the ``dt``, ``hour`` and ``minute`` partition columns for a topic table."""
    return {
        "dt": date_label(timestamp),
        "hour": hour_label(timestamp),
        "minute": minute_label(timestamp, bucket_minutes),
    }


def client_time(
    text: Column | str = CLIENT_TIME_FIELD, time_format: str = CLIENT_TIME_FORMAT
) -> Column:
    """Parse text strictly as ``time_format``, returning null for a mismatch or an invalid date."""
    text = F.col(text) if isinstance(text, str) else text
    if time_format != CLIENT_TIME_FORMAT:
        pattern = time_format_to_regex(time_format)
        iso_text = F.regexp_replace(
            text, pattern, "${yyyy}-${MM}-${dd}T${HH}:${mm}:${ss}"
        )
        text = F.when(text.rlike(pattern), iso_text)
    valid_text = F.when(text.rlike(_STRICT_TIME_PATTERN), text)
    # Subtracting the epoch as TIMESTAMP_NTZ avoids a UTC time zone lookup for every row.
    since_epoch = valid_text.try_cast("timestamp_ntz") - F.expr(
        "TIMESTAMP_NTZ '1970-01-01'"
    )
    return F.timestamp_seconds(since_epoch.cast("long"))


def time_format_to_regex(time_format: str) -> str:
    """Convert a time format to a regular expression with a named group for each field.

    The format must contain ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and ``ss`` exactly once each.
    It may contain one ``S`` per digit of fractional seconds, which are discarded. Other letters
    must be in single quotes.
    """
    fields, pattern = [], ""
    for quoted_literal, field, letter, literal_char in _FORMAT_TOKEN_PATTERN.findall(
        time_format
    ):
        if not field:
            pattern += rf"\Q{quoted_literal or literal_char}\E"
        elif letter == "S":
            pattern += rf"\d{{{len(field)}}}"
        else:
            fields.append(field)
            pattern += rf"(?<{field}>\d{{{len(field)}}})"
    if sorted(fields) != sorted(_FORMAT_FIELDS):
        raise ValueError(
            f"{time_format!r} must have just the fields {', '.join(_FORMAT_FIELDS)}"
        )
    return rf"\A{pattern}\z"


def parse_lenient_time(text: Column) -> Column:
    """Parse a timestamp in the years 1900 to 2999, allowing unpadded fields and a UTC offset.

    Fractional seconds are accepted and discarded.
    """
    local = F.regexp_extract(text, _LENIENT_TIME_PATTERN, 1)
    zone = F.regexp_extract(text, _LENIENT_TIME_PATTERN, 2)
    zoned = F.concat(local, F.when(zone == "", "Z").otherwise(zone))
    return F.when(local != "", zoned.try_cast("timestamp"))


def parse_epoch_millis(text: Column) -> Column:
    """Parse a 13-digit string as epoch milliseconds, truncated to seconds."""
    seconds = F.substring(text, 1, 10).try_cast("long")
    return F.when(text.rlike(_EPOCH_MILLIS_PATTERN), F.timestamp_seconds(seconds))


def lag_seconds(received_at: Column | str, sent_at: Column | str) -> Column:
    """Return seconds from a second-precision client timestamp to ``received_at``, rounded down."""
    return F.unix_seconds(received_at) - F.unix_seconds(sent_at)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole milliseconds from ``start`` to ``end``, assuming ``end >= start``."""
    return F.call_function("div", micros_between(start, end), F.lit(1_000))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, assuming ``end >= start``."""
    return F.call_function("div", micros_between(start, end), F.lit(1_000_000))


def period_number(time_col: str, boundaries: Sequence[datetime]) -> Column:
    """Return the period index: the number of ``boundaries`` at or before the timestamp."""
    return sum(
        ((F.col(time_col) >= F.lit(boundary)).cast("int") for boundary in boundaries),
        F.lit(0),
    )


def in_period(time_col: str, boundaries: Sequence[datetime], period: int) -> Column:
    """Build a predicate for one ``period_number`` that can be pushed down to a Parquet scan."""
    at_or_after_start = (
        F.col(time_col) >= boundaries[period - 1] if period > 0 else F.lit(True)
    )
    before_end = (
        F.col(time_col) < boundaries[period]
        if period < len(boundaries)
        else F.lit(True)
    )
    return at_or_after_start & before_end


def _pad_two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")
