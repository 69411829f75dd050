"""Non-vectorized reference Avro codec written from the specification. Shares no code with the library."""

import struct
from datetime import date, datetime, timedelta
from decimal import Decimal
from io import BytesIO

EPOCH = datetime(1970, 1, 1)


class MalformedAvroError(Exception):
    pass


def decode(schema, body):
    """Decode the record at the start of ``body``, or return None if it is malformed."""
    try:
        return _read(schema, BytesIO(body))
    except (MalformedAvroError, UnicodeDecodeError):
        return None


def encode_varint(number):
    zigzag = (number << 1) ^ (number >> 63)
    out = bytearray()
    while zigzag > 0x7F:
        out.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*out, zigzag])


def encode(schema, value):
    """Encode ``value`` as Avro binary. Dates, times and timestamps must be given as integers.

    Raises ``MalformedAvroError`` if the value does not match the schema.
    """
    if isinstance(schema, list):
        for index, branch in enumerate(schema):
            try:
                return encode_varint(index) + encode(branch, value)
            except MalformedAvroError:
                continue
        raise MalformedAvroError(value)
    avro_type = schema if isinstance(schema, str) else schema["type"]
    if isinstance(value, Decimal):
        unscaled = int(f"{value:.{schema['scale']}f}".replace(".", ""))
        size = schema.get("size") or max(unscaled, ~unscaled).bit_length() // 8 + 1
        value = unscaled.to_bytes(size, "big", signed=True)
    match avro_type, value:
        case "null", None:
            return b""
        case "boolean", bool():
            return bytes([value])
        case "int", int() if -(2**31) <= value < 2**31:
            return encode_varint(value)
        case "long", int():
            return encode_varint(value)
        case "float" | "double", float():
            return struct.pack("<" + avro_type[0], value)
        case "string", str():
            return encode_varint(len(value.encode())) + value.encode()
        case "bytes", bytes():
            return encode_varint(len(value)) + value
        case "fixed", bytes():
            return value
        case "enum", str() if value in schema["symbols"]:
            return encode_varint(schema["symbols"].index(value))
        case "record", dict():
            return b"".join(
                encode(f["type"], value.get(f["name"])) for f in schema["fields"]
            )
        case "array", list():
            return _block([encode(schema["items"], item) for item in value])
        case "map", dict():
            return _block(
                [
                    encode("string", k) + encode(schema["values"], value[k])
                    for k in value
                ]
            )
    raise MalformedAvroError(value)


def _block(items):
    return (encode_varint(len(items)) + b"".join(items) if items else b"") + b"\0"


def _check(condition):
    if not condition:
        raise MalformedAvroError


def _read_bytes(stream, size):
    _check(0 <= size <= len(stream.getbuffer()) - stream.tell())
    return stream.read(size)


def _read_varint(stream, bits=64):
    zigzag = 0
    for shift in range(0, bits, 7):
        byte = _read_bytes(stream, 1)[0]
        zigzag |= (byte & 0x7F) << shift
        if byte < 0x80:
            _check(zigzag < 2**bits)
            return (zigzag >> 1) ^ -(zigzag & 1)
    raise MalformedAvroError


def _read_choice(stream, options, bits):
    index = _read_varint(stream, bits)
    _check(0 <= index < len(options))
    return options[index]


def _read_items(stream, read_item):
    while count := _read_varint(stream):
        if count < 0:
            _read_varint(stream)
        for _ in range(abs(count)):
            yield read_item()


def _read(schema, stream):
    if isinstance(schema, list):
        branch = _read_choice(stream, schema, 64)
        value = _read(branch, stream)
        non_null_types = [member for member in schema if member != "null"]
        is_promotable = sorted(map(str, non_null_types)) in (
            ["int", "long"],
            ["double", "float"],
        )
        if value is None or len(non_null_types) == 1 or is_promotable:
            return value
        return {
            f"member{i}": value if member == branch else None
            for i, member in enumerate(non_null_types)
        }
    node = {"type": schema} if isinstance(schema, str) else schema
    value = _read_base_type(node, stream)
    match node.get("logicalType", "").removeprefix("local-"):
        case "decimal":
            unscaled = int.from_bytes(value, "big", signed=True)
            _check(value and abs(unscaled) < 10 ** node["precision"])
            return Decimal(f"{unscaled}E-{node['scale']}")
        case "date":
            return date(1970, 1, 1) + timedelta(days=value)
        case "timestamp-millis":
            return EPOCH + timedelta(milliseconds=value)
        case "timestamp-micros":
            return EPOCH + timedelta(microseconds=value)
    return value


def _read_base_type(node, stream):
    match node["type"]:
        case "null":
            return None
        case "boolean":
            byte = _read_bytes(stream, 1)[0]
            _check(byte < 2)
            return bool(byte)
        case "int":
            return _read_varint(stream, 32)
        case "long":
            return _read_varint(stream)
        case "float":
            return struct.unpack("<f", _read_bytes(stream, 4))[0]
        case "double":
            return struct.unpack("<d", _read_bytes(stream, 8))[0]
        case "bytes":
            return _read_bytes(stream, _read_varint(stream))
        case "string":
            return _read_bytes(stream, _read_varint(stream)).decode()
        case "fixed":
            return _read_bytes(stream, node["size"])
        case "enum":
            return _read_choice(stream, node["symbols"], 32)
        case "record":
            return {
                field["name"]: _read(field["type"], stream) for field in node["fields"]
            }
        case "array":
            return list(_read_items(stream, lambda: _read(node["items"], stream)))
    return dict(
        _read_items(
            stream, lambda: (_read("string", stream), _read(node["values"], stream))
        )
    )
