"""Schema evolution for topic tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    StructField,
    StructType,
)

_MAX_DECIMAL_PRECISION = 38
_TYPE_PROMOTIONS = {
    frozenset({IntegerType(), LongType()}): LongType(),
    frozenset({FloatType(), DoubleType()}): DoubleType(),
    frozenset({IntegerType(), DoubleType()}): DoubleType(),
}


class IncompatibleTypesError(ValueError):
    """Raised when the old and new column types have no common supertype."""


class FieldClash(ValueError):
    """Raised when a payload field name collides with another field or a reserved table column."""


def merge_types(old: DataType, new: DataType, path: str = "row") -> DataType:
    """Return the narrowest common type. Fields are matched by name and new ones are appended."""
    match old, new:
        case StructType(), StructType():
            fields = {field.name.lower(): (field.name, field.dataType) for field in old}
            for field in new:
                name, dtype = fields.get(
                    field.name.lower(), (field.name, field.dataType)
                )
                fields[name.lower()] = name, merge_types(
                    dtype, field.dataType, f"{path}.{name}"
                )
            return StructType(
                [StructField(name, dtype) for name, dtype in fields.values()]
            )
        case ArrayType(), ArrayType():
            return ArrayType(merge_types(old.elementType, new.elementType, path))
        case MapType(), MapType() if old.keyType == new.keyType:
            return MapType(old.keyType, merge_types(old.valueType, new.valueType, path))
        case DecimalType(), DecimalType():
            scale = max(old.scale, new.scale)
            precision = scale + max(
                old.precision - old.scale, new.precision - new.scale
            )
            if precision <= _MAX_DECIMAL_PRECISION:
                return DecimalType(precision, scale)
        case (NullType(), other) | (other, NullType()):
            return other
        case _ if old == new:
            return old
        case _ if frozenset({old, new}) in _TYPE_PROMOTIONS:
            return _TYPE_PROMOTIONS[frozenset({old, new})]
    raise IncompatibleTypesError(
        f"{path} cannot go from {old.simpleString()} to {new.simpleString()}"
    )


def can_merge(schema: StructType, field: StructField) -> bool:
    """Return whether ``field`` can be merged into ``schema`` by adding or widening a column."""
    try:
        merge_types(schema, StructType([field]))
    except IncompatibleTypesError:
        return False
    return True


def as_struct(schema: StructType | str) -> StructType:
    """Return ``schema`` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def quoted(name: str) -> str:
    """Quote a column name with backticks so it is read literally, even if it contains a dot."""
    return "`" + name.replace("`", "``") + "`"


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast columns to match ``schema``, filling those missing from ``df`` with null.

    Nested struct fields are also matched by name.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column | str:
        name = quoted(field.name)
        source_type = source_types.get(field.name, NullType())
        if (
            source_type.simpleString() == field.dataType.simpleString()
            and field.name in source_types
        ):
            return name
        return _convert(F.col(name), source_type, field.dataType).alias(field.name)

    return df.select(*map(conform_column, as_struct(schema)))


def _convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    match source_type, target_type:
        case NullType(), _:
            return F.lit(None).cast(target_type)
        case StructType(), StructType():
            field_types = {field.name: field.dataType for field in source_type}
            fields = [
                _convert(
                    value[f.name], field_types.get(f.name, NullType()), f.dataType
                ).alias(f.name)
                for f in target_type
            ]
            return F.when(value.isNotNull(), F.struct(*fields))
        case ArrayType(), ArrayType():
            item_types = source_type.elementType, target_type.elementType
            return F.transform(value, lambda item: _convert(item, *item_types))
        case MapType(), MapType():
            item_types = source_type.valueType, target_type.valueType
            return F.transform_values(
                value, lambda _, item: _convert(item, *item_types)
            )
    return value.cast(target_type)
