"""Message value framing: a zero magic byte followed by a big-endian schema id, usually 4 bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirhouse.columns import HEADER_BYTES

MAGIC_BYTE = b"\x00"
_MAX_SUBSTRING_LENGTH = 2**31 - 1


def strip_header(
    value: Column | str = "msg_value", header_bytes: int = HEADER_BYTES
) -> Column:
    """Return the payload after the header, without validating the header."""
    return F.substring(value, header_bytes + 1, _MAX_SUBSTRING_LENGTH)


def header_id(
    value: Column | str = "msg_value", header_bytes: int = HEADER_BYTES
) -> Column:
    """Return the header's schema id, or null if the value is too short or lacks the magic byte."""
    has_header = (F.octet_length(value) >= header_bytes) & (
        F.substring(value, 1, 1) == F.lit(MAGIC_BYTE)
    )
    id_text = F.conv(F.hex(F.substring(value, 2, header_bytes - 1)), 16, 10)
    return F.when(has_header, id_text.try_cast("long"))


def add_header(payload: Column, schema_id: int) -> Column:
    """Prepend the magic byte and schema id to an encoded Avro record."""
    return F.concat(F.lit(MAGIC_BYTE + schema_id.to_bytes(4, "big")), payload)
