"""Encode rows as Avro records using a single Spark SQL expression that runs in the JVM.

Each helper returns SQL that evaluates to the encoded bytes, or null if the value is invalid for
its type. ``concat`` propagates nulls, so any invalid value makes the whole record null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StructType

from weirhouse.functions.avro_schema import AvroType
from weirhouse.functions.types import quoted

_NULL_BINARY_SQL = "binary(null)"
_MAX_LONG_DIGITS = 18


def encode_avro(schema: StructType, record_type: AvroType) -> Column:
    """Encode rows of ``schema`` as Avro, matching fields by name. Missing fields are null."""
    return F.expr(_fields("", schema, record_type, 0))


def _fields(prefix: str, schema: StructType, record_type: AvroType, depth: int) -> str:
    spark_types = {field.name: field.dataType for field in schema}
    encoded_fields = [
        _value(prefix + quoted(name), spark_types.get(name, NullType()), member, depth)
        for name, member in zip(record_type.names, record_type.members)
    ]
    return "concat(" + ", ".join(["X''", *encoded_fields]) + ")"


def _value(sql: str, spark_type: DataType, avro_type: AvroType, depth: int) -> str:
    is_null_type = spark_type == NullType()
    if avro_type.kind == "union":
        return _encode_union(
            "null" if is_null_type else sql, spark_type, avro_type, depth
        )
    if is_null_type:
        return "X''" if avro_type.kind == "null" else _NULL_BINARY_SQL
    if avro_type.logical == "decimal":
        sql = _encode_decimal(sql, avro_type)
    elif avro_type.logical == "date":
        sql = f"unix_date({sql})"
    elif avro_type.logical:
        instant = (
            f"timestamp(concat(string({sql}), 'Z'))"
            if "local" in avro_type.logical
            else sql
        )
        sql = f"unix_{avro_type.logical.rpartition('-')[2]}({instant})"

    match avro_type.kind:
        case "null":
            return f"if({sql} is null, X'', null)"
        case "boolean":
            return f"case {sql} when true then X'01' when false then X'00' end"
        case "int":
            return _encode_varint(f"try_cast({sql} as int)", 5)
        case "long":
            return _encode_varint(f"try_cast({sql} as bigint)", 10)
        case "float":
            return _encode_float(f"float({sql})", "Float", "floatToIntBits", 4)
        case "double":
            return _encode_float(f"double({sql})", "Double", "doubleToLongBits", 8)
        case "bytes" | "string":
            return f"concat({_encode_varint(f'octet_length({sql})', 5)}, binary({sql}))"
        case "fixed":
            return f"if(octet_length({sql}) = {avro_type.size}, {sql}, null)"
        case "enum":
            symbols = ", ".join(
                f"string(X'{name.encode().hex()}')" for name in avro_type.names
            )
            codes = ", ".join(map(_index, range(len(avro_type.names))))
            return f"try_element_at(map_from_arrays(array({symbols}), array({codes})), {sql})"
        case "record":
            return f"if({sql} is null, null, {_fields(sql + '.', spark_type, avro_type, depth)})"
    return _encode_collection(sql, spark_type, avro_type, depth)


def _encode_union(
    sql: str, spark_type: DataType, avro_type: AvroType, depth: int
) -> str:
    null_indices = [
        index for index, member in enumerate(avro_type.members) if member.kind == "null"
    ]
    non_null_indices = [
        index for index in range(len(avro_type.members)) if index not in null_indices
    ]
    if spark_type == NullType():
        branches = []
    elif avro_type.is_tagged_union():
        branches = [
            (i, f"{sql}.{field.name}", field.dataType)
            for i, field in zip(non_null_indices, spark_type)
        ]
    else:
        widest = [
            i
            for i in non_null_indices
            if avro_type.members[i].column_type() == avro_type.column_type()
        ]
        branches = [(i, sql, spark_type) for i in widest]
    cases = [
        f"when {sql} is null then {_index(null_indices[0]) if null_indices else _NULL_BINARY_SQL}"
    ] + [
        f"when {value} is not null "
        f"then concat({_index(i)}, {_value(value, value_type, avro_type.members[i], depth)})"
        for i, value, value_type in branches
    ]
    return f"case {' '.join(cases)} end"


def _encode_collection(
    sql: str, spark_type: DataType, avro_type: AvroType, depth: int
) -> str:
    """Encode an array or map as one block with a positive count, followed by the end marker."""
    item = f"item_{depth}"
    if avro_type.kind == "map":
        items = f"map_entries({sql})"
        key = _value(f"{item}.key", spark_type.keyType, AvroType("string"), depth + 1)
        value = _value(
            f"{item}.value", spark_type.valueType, avro_type.members[0], depth + 1
        )
        encoded = f"concat({key}, {value})"
    else:
        items = sql
        encoded = _value(item, spark_type.elementType, avro_type.members[0], depth + 1)
    # array_join only accepts strings. An invalid item becomes '?', which makes unhex return null.
    block = f"unhex(array_join(transform({items}, {item} -> hex({encoded})), '', '?'))"
    count = _encode_varint(f"array_size({items})", 5)
    return f"concat({count}, {block}, if(array_size({items}) = 0, X'', X'00'))"


def _encode_varint(number: str, max_bytes: int) -> str:
    """Encode a zigzag varint: 7-bit groups, lowest first, with the top bit set on all but the last."""
    zigzag = f"(shiftleft(bigint({number}), 1) ^ shiftright(bigint({number}), 63))"
    groups = [
        f"(shiftrightunsigned({zigzag}, {7 * i}) & 127 | 128)"
        for i in range(max_bytes - 1)
    ]
    continuation_hex = ", ".join(f"hex({group})" for group in groups)
    last_index = f"int((length(bin({zigzag})) - 1) div 7)"
    return (
        f"if({zigzag} between 0 and 127, binary(chr({zigzag})), "
        f"concat(substring(unhex(concat({continuation_hex})), 1, {last_index}), "
        f"binary(chr(shiftrightunsigned({zigzag}, 7 * {last_index})))))"
    )


def _index(number: int) -> str:
    return f"X'{2 * number:02x}'" if number < 64 else _encode_varint(str(number), 5)


def _encode_float(
    number: str, java_class: str, java_method: str, num_bytes: int
) -> str:
    """Encode a float or double via Java reflection, since Spark has no float-to-bits function."""
    bits = f"bigint(reflect('java.lang.{java_class}', '{java_method}', {number}))"
    hex_bytes = f"regexp_extract_all(right(lpad(hex({bits}), 16, '0'), {2 * num_bytes}), '..', 0)"
    return f"if({number} is null, null, unhex(array_join(reverse({hex_bytes}), '')))"


def _encode_decimal(number: str, avro_type: AvroType) -> str:
    """Encode a decimal's unscaled value in big-endian two's complement."""
    rounded = f"try_cast({number} as decimal({avro_type.precision}, {avro_type.scale}))"
    exact = f"if({rounded} = {number}, {rounded}, null)"
    if avro_type.precision <= _MAX_LONG_DIGITS:
        hex_digits = f"lpad(hex(bigint({exact} * {10**avro_type.scale})), 16, '0')"
    else:
        # Multiplication would round, so strip the decimal point from the formatted string instead.
        unscaled_text = (
            f"translate(format_number({exact}, {avro_type.scale}), ',.', '')"
        )
        unscaled = f"cast({unscaled_text} as decimal(38, 0))"
        high = f"hex({unscaled} div {2**64} - if({unscaled} % {2**64} < 0, 1, 0))"
        low = f"conv(string(pmod({unscaled}, {2**64})), 10, 16)"
        hex_digits = f"concat(lpad({high}, 16, '0'), lpad({low}, 16, '0'))"
    if avro_type.kind == "fixed":
        padding = f"repeat(if({number} < 0, 'F', '0'), {2 * avro_type.size})"
        return f"unhex(right(concat({padding}, {hex_digits}), {2 * avro_type.size}))"
    return f"unhex(regexp_replace({hex_digits}, '^(00)+(?=[0-7].)|^(FF)+(?=[89A-F].)', ''))"
