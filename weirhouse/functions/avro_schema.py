"""Avro schema parsing and column type mapping, following Spark's Avro connector."""

import json
from dataclasses import dataclass, replace

import pyarrow as pa

_PRIMITIVES = {
    "null": pa.null(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "bytes": pa.binary(),
    "string": pa.string(),
}
_BYTE_WIDTHS = {"null": 0, "boolean": 1, "float": 4, "double": 8}
_TEMPORAL_TYPES = {
    ("int", "date"): pa.date32(),
    ("long", "timestamp-millis"): pa.timestamp("us", "UTC"),
    ("long", "timestamp-micros"): pa.timestamp("us", "UTC"),
    ("long", "local-timestamp-millis"): pa.timestamp("us"),
    ("long", "local-timestamp-micros"): pa.timestamp("us"),
}
_PROMOTED_UNIONS = {
    frozenset({pa.int32(), pa.int64()}): pa.int64(),
    frozenset({pa.float32(), pa.float64()}): pa.float64(),
}


class InvalidSchemaError(ValueError):
    """Raised when the input is not an Avro record schema that maps to a table schema."""


@dataclass(frozen=True)
class AvroType:
    """A type in a parsed Avro schema.

    ``names`` are a record's field names or an enum's symbols. ``members`` are a record's field
    types, a union's branches or the item type of an array or map. A record has ``aliases`` and
    ``defaults`` for each field; an enum has a single default. Defaults are JSON strings or None.
    """

    kind: str
    names: tuple[str, ...] = ()
    members: tuple["AvroType", ...] = ()
    logical: str = ""
    size: int = 0
    precision: int = 0
    scale: int = 0
    name: str = ""
    aliases: tuple[tuple[str, ...], ...] = ()
    defaults: tuple[str | None, ...] = ()

    def width(self) -> int | None:
        """Return the encoded size in bytes, or None for a variable-width type."""
        if self.kind == "record":
            widths = [member.width() for member in self.members]
            return None if None in widths else sum(widths)
        return self.size if self.kind == "fixed" else _BYTE_WIDTHS.get(self.kind)

    def column_type(self) -> pa.DataType:
        """Return the Arrow column type for this Avro type."""
        if self.logical == "decimal":
            return pa.decimal128(self.precision, self.scale)
        if self.logical:
            return _TEMPORAL_TYPES[self.kind, self.logical]
        members = [member.column_type() for member in self.members]
        match self.kind:
            case "record":
                return pa.struct(zip(self.names, members))
            case "array":
                return pa.list_(members[0])
            case "map":
                return pa.map_(pa.string(), members[0])
            case "union":
                non_null = [member for member in members if member != pa.null()] or [
                    pa.null()
                ]
                if self.is_tagged_union():
                    return pa.struct(
                        (f"member{i}", member) for i, member in enumerate(non_null)
                    )
                return _PROMOTED_UNIONS.get(frozenset(non_null), non_null[0])
        return _PRIMITIVES[
            {"enum": "string", "fixed": "bytes"}.get(self.kind, self.kind)
        ]

    def is_tagged_union(self) -> bool:
        """Return whether this is a union whose branches have no common type.

        Such a union maps to a struct with fields ``member0``, ``member1`` and so on.
        """
        non_null = [
            member.column_type() for member in self.members if member.kind != "null"
        ]
        is_promotable = len(non_null) == 2 and frozenset(non_null) in _PROMOTED_UNIONS
        return self.kind == "union" and len(non_null) > 1 and not is_promotable


def parse_record(schema_json: str) -> AvroType:
    """Parse a record schema from JSON. Recursive types have no column type and are rejected."""
    try:
        record = _parse(json.loads(schema_json), "", {})
    except (ValueError, LookupError, TypeError, AttributeError) as error:
        raise InvalidSchemaError(f"not a usable Avro schema: {error!r}") from error
    if record.kind != "record":
        raise InvalidSchemaError(f"expected a record schema, not {record.kind}")
    return record


def _parse(
    node: str | list | dict, namespace: str, named_types: dict[str, AvroType]
) -> AvroType:
    if isinstance(node, list):
        return AvroType(
            "union",
            members=tuple(_parse(branch, namespace, named_types) for branch in node),
        )
    if isinstance(node, str):
        if node in _PRIMITIVES:
            return AvroType(node)
        return named_types.get(f"{namespace}.{node}") or named_types[node]

    kind = node["type"]
    if kind in ("array", "map"):
        item = node["items" if kind == "array" else "values"]
        return AvroType(kind, members=(_parse(item, namespace, named_types),))
    if kind not in ("record", "enum", "fixed"):
        return _apply_logical_type(_parse(kind, namespace, named_types), node)

    name = node["name"]
    if "." not in name:
        name = f"{node.get('namespace', namespace) or ''}.{name}".lstrip(".")
    if kind == "record":
        names = tuple(field["name"] for field in node["fields"])
        if len(set(names)) < len(names) or not all(
            isinstance(field_name, str) for field_name in names
        ):
            raise ValueError(f"the fields of {name} need distinct names")
        record_namespace = name.rpartition(".")[0]
        members = tuple(
            _parse(field["type"], record_namespace, named_types)
            for field in node["fields"]
        )
        aliases = tuple(tuple(field.get("aliases") or ()) for field in node["fields"])
        defaults = tuple(map(_get_default_json, node["fields"]))
        named_types[name] = AvroType(
            kind, names, members, aliases=aliases, defaults=defaults
        )
    elif kind == "enum":
        named_types[name] = AvroType(
            kind, tuple(node["symbols"]), defaults=(_get_default_json(node),)
        )
    else:
        named_types[name] = _apply_logical_type(
            AvroType(kind, size=int(node["size"])), node
        )
    named_types[name] = replace(named_types[name], name=name.rpartition(".")[2])
    return named_types[name]


def _get_default_json(node: dict) -> str | None:
    return json.dumps(node["default"]) if "default" in node else None


def _apply_logical_type(base: AvroType, node: dict) -> AvroType:
    """Apply a logical type, ignoring unknown or malformed ones as the Avro spec requires."""
    logical = node.get("logicalType")
    if (base.kind, logical) in _TEMPORAL_TYPES:
        return replace(base, logical=logical)
    if logical == "decimal" and base.kind in ("bytes", "fixed"):
        precision = node.get("precision", 0)
        scale = node.get("scale", 0)
        if precision > 38:
            raise ValueError("a decimal column holds at most 38 digits")
        if precision > 0 and 0 <= scale <= precision:
            return replace(base, logical=logical, precision=precision, scale=scale)
    return base
