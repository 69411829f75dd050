"""Avro schema resolution as Spark expressions: convert values from writer to reader schema."""

import json
from dataclasses import replace
from decimal import Decimal
from functools import reduce
from operator import and_
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirhouse.functions.avro import record_type
from weirhouse.functions.avro_schema import AvroType

# Allowed type promotions, from writer type to reader types.
_PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}


class ResolvedValue(NamedTuple):
    """A converted ``value`` that is valid only in rows where ``fits`` is true."""

    value: Column
    fits: Column


def resolvable(avro: AvroType) -> AvroType:
    """Return a wire-compatible type that preserves the information ``resolve`` needs.

    Union branches stay distinguishable, even between int and long. Record fields are renamed to
    their ordinal positions because Spark matches field names case-insensitively.
    """
    if avro.kind == "record":
        avro = replace(avro, names=tuple(map(str, range(len(avro.names)))))
    members = tuple(map(resolvable, avro.members))
    if len(_filled(avro)) > 1:
        members = tuple(
            (
                member
                if member.kind == "null"
                else AvroType("record", ("value",), (member,))
            )
            for member in members
        )
    return replace(avro, members=members)


def resolve(value: Column, writer: AvroType, reader: AvroType) -> ResolvedValue:
    """Convert a value decoded as ``resolvable(writer)`` to the ``reader`` schema.

    Fields match by name and then by the reader's aliases; unmatched fields use their default.
    Numeric types only widen, enums match by symbol, and unions resolve by their active branch.
    """
    if writer.kind == "union":
        return _resolve_writer_union(value, writer, reader)
    if reader.kind == "union":
        return _resolve_reader_union(value, writer, reader)
    if not _is_compatible(writer, reader):
        return _unresolved_value(reader)
    match reader.kind:
        case "record":
            return _record(value, writer, reader)
        case "array" | "map":
            return _resolve_collection(value, writer.members[0], reader)
        case "enum":
            default_symbol = json.loads(reader.defaults[0] or "null")
            symbol = F.when(value.isin(*reader.names), value).otherwise(default_symbol)
            return ResolvedValue(symbol, symbol.isNotNull())
        case "string":
            return ResolvedValue(
                value.cast("string"), F.is_valid_utf8(value.cast("string"))
            )
    return ResolvedValue(value.cast(record_type(reader)), F.lit(True))


def _is_compatible(writer: AvroType, reader: AvroType) -> bool:
    """Return whether the ``writer`` type can be read as the ``reader`` type.

    Timestamps may change unit and decimals gain precision, as both decode to logical values.
    """
    if writer.logical == reader.logical == "decimal":
        return writer.scale == reader.scale and writer.precision <= reader.precision
    if writer.logical or reader.logical:
        return writer.column_type() == reader.column_type()
    return reader.kind in (writer.kind, *_PROMOTIONS.get(writer.kind, ()))


def _unresolved_value(reader: AvroType) -> ResolvedValue:
    return ResolvedValue(F.lit(None).cast(record_type(reader)), F.lit(False))


def _filled(avro: AvroType) -> list[AvroType]:
    return [
        member
        for member in avro.members
        if avro.kind == "union" and member.kind != "null"
    ]


def _resolve_writer_union(
    value: Column, writer: AvroType, reader: AvroType
) -> ResolvedValue:
    result = resolve(F.lit(None), AvroType("null"), reader)
    non_null_branches = _filled(writer)
    for index, branch in enumerate(non_null_branches):
        branch_col = value[f"member{index}"] if len(non_null_branches) > 1 else value
        resolved = resolve(
            branch_col["value"] if len(non_null_branches) > 1 else branch_col,
            branch,
            reader,
        )
        pairs = zip(resolved, result, strict=True)
        result = ResolvedValue(
            *(F.when(branch_col.isNotNull(), new).otherwise(old) for new, old in pairs)
        )
    return result


def _resolve_reader_union(
    value: Column, writer: AvroType, reader: AvroType
) -> ResolvedValue:
    compatible_branches = [
        branch for branch in reader.members if _is_compatible(writer, branch)
    ]
    if not compatible_branches:
        return _unresolved_value(reader)
    branch = min(
        compatible_branches,
        key=lambda member: (member.kind != writer.kind, member.name != writer.name),
    )
    converted, is_valid = resolve(value, writer, branch)
    return ResolvedValue(_wrap_union_branch(converted, branch, reader), is_valid)


def _wrap_union_branch(value: Column, branch: AvroType, union: AvroType) -> Column:
    if union.is_tagged_union() and branch.kind != "null":
        value = F.struct(
            *(value if member is branch else F.lit(None) for member in _filled(union))
        )
    return value.cast(record_type(union))


def _record(value: Column, writer: AvroType, reader: AvroType) -> ResolvedValue:
    writer_fields = dict(zip(writer.names, writer.members, strict=True))
    fields = {}
    reader_fields = zip(
        reader.names, reader.members, reader.aliases, reader.defaults, strict=True
    )
    for name, member, aliases, default in reader_fields:
        if source := next(
            (candidate for candidate in (name, *aliases) if candidate in writer_fields),
            None,
        ):
            fields[name] = resolve(
                value[str(writer.names.index(source))], writer_fields[source], member
            )
        elif default is None:
            fields[name] = _unresolved_value(member)
        else:
            fields[name] = ResolvedValue(
                _default_literal(json.loads(default), member), F.lit(True)
            )
    converted = F.struct(*(field.value.alias(name) for name, field in fields.items()))
    return ResolvedValue(
        converted, reduce(and_, (field.fits for field in fields.values()), F.lit(True))
    )


def _resolve_collection(
    value: Column, writer_item: AvroType, reader: AvroType
) -> ResolvedValue:
    def resolve_item(item: Column) -> ResolvedValue:
        return resolve(item, writer_item, reader.members[0])

    if reader.kind == "map":
        converted = F.transform_values(value, lambda _, item: resolve_item(item).value)
        value = F.map_values(value)
    else:
        converted = F.transform(value, lambda item: resolve_item(item).value)
    return ResolvedValue(
        converted, F.forall(value, lambda item: resolve_item(item).fits)
    )


def _default_literal(default: Any, avro: AvroType) -> Column:
    """Convert an Avro schema default to a Spark literal.

    Bytes defaults are Latin-1 strings, and union defaults use the first branch's type.
    """
    if default is None:
        value = F.lit(None)
    elif avro.kind == "union":
        branch = _filled(avro)[0]
        value = _wrap_union_branch(_default_literal(default, branch), branch, avro)
    elif avro.kind == "record":
        field_defaults = (
            json.loads(default_json or "null") for default_json in avro.defaults
        )
        value = F.struct(
            *map(
                _default_literal,
                map(default.get, avro.names, field_defaults),
                avro.members,
            )
        )
    elif avro.kind == "array":
        value = F.array(*(_default_literal(item, avro.members[0]) for item in default))
    elif avro.kind == "map":
        items = F.array(
            *(_default_literal(item, avro.members[0]) for item in default.values())
        )
        value = F.map_from_arrays(F.lit(list(default)), items)
    elif avro.logical == "decimal":
        unscaled = int.from_bytes(default.encode("latin-1"), signed=True)
        value = F.lit(Decimal(f"{unscaled}E-{avro.scale}"))
    elif avro.logical == "date":
        value = F.date_from_unix_date(F.lit(default))
    elif avro.logical:
        micros = default * (1000 if avro.logical.endswith("millis") else 1)
        epoch_suffix = (
            "_NTZ '1970-01-01'"
            if "local" in avro.logical
            else "_LTZ '1970-01-01 00:00:00Z'"
        )
        value = F.timestamp_add(
            "MICROSECOND", F.lit(micros), F.expr(f"TIMESTAMP{epoch_suffix}")
        )
    else:
        value = F.lit(
            default.encode("latin-1") if avro.kind in ("bytes", "fixed") else default
        )
    return value.cast(record_type(avro))
