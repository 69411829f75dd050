"""Conversions between bytes, text and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_hex(data: Column | str) -> Column:
    """Encode bytes as a lowercase hex string."""
    return F.lower(F.hex(data))


def byte_length(data: Column | str) -> Column:
    """Return the length in bytes, or 0 for null."""
    return F.coalesce(F.octet_length(data), F.lit(0)).cast("long")


def parse_unsigned_long(text: Column) -> Column:
    """Parse a string or binary value of 1 to 18 ASCII digits as a long; otherwise return null."""
    digits = text.cast("string")
    return F.when(digits.rlike(r"\A\d{1,18}\z"), digits.try_cast("long"))


def sorted_entries(mapping: Column | str) -> Column:
    """Return map entries as an array sorted by key, since maps cannot be compared directly."""
    return F.sort_array(F.map_entries(mapping))
