"""Decode binary columns containing Avro records."""

from collections.abc import Callable, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, ByteType, DataType, StructType
from pyspark.sql.avro.functions import from_avro
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from weirhouse.functions import avro_reader, avro_schema
from weirhouse.functions.avro_reader import read_batch
from weirhouse.functions.avro_schema import AvroType, parse_record

# Serialize the reader with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(avro_reader)
cloudpickle.register_pickle_by_value(avro_schema)

NULL, EMPTY, FILLED = range(3)


def record_type(schema: AvroType) -> StructType:
    """Return the Spark struct type for an Avro record schema."""
    return from_arrow_type(schema.column_type(), prefer_timestamp_ntz=True)


def decode_avro(body: Column | str, schema_json: str, strict: bool = False) -> Column:
    """Decode ``body`` with a single schema, ignoring trailing bytes.

    A body that does not begin with a complete, valid record decodes to null, or fails the job
    if ``strict`` is set. A null body always decodes to null.
    """
    schema = parse_record(schema_json)
    decoded = decode_avro_by(F.lit(0), body, {0: schema}, record_type(schema))
    if not strict:
        return decoded
    decode_error = F.when(
        F.isnotnull(body), F.raise_error(F.lit("malformed Avro record"))
    )
    return F.coalesce(decoded, decode_error)


def decode_avro_by(
    key: Column, body: Column | str, schemas: Mapping[int, AvroType], fields: StructType
) -> Column:
    """Decode each row into ``fields`` in a single pass, using the schema selected by ``key``.

    The whole record is validated, but only ``fields`` are returned to the JVM. Fields are
    matched by name; those missing from a schema are null.
    """
    return _decode_with_udf(key, body, schemas, lambda records: records, fields)


def decodes_by(key: Column, body: Column, schemas: Mapping[int, AvroType]) -> Column:
    """Return whether each row can be decoded with the schema selected by ``key``."""
    is_valid = _decode_with_udf(
        key, body, schemas, lambda records: records.is_valid(), BooleanType()
    )
    return F.coalesce(is_valid, F.lit(False))


def decode_field_states(
    key: Column, body: Column, schemas: Mapping[int, AvroType]
) -> Column:
    """Return ``NULL``, ``EMPTY`` or ``FILLED`` for each top-level field in the row's schema."""

    def classify_fields(records: pa.StructArray) -> pa.Array:
        states = np.full((len(records), records.type.num_fields), FILLED, np.int8)
        for index, field in enumerate(records.flatten()):
            if field.type in (pa.string(), pa.binary()):
                states[pc.binary_length(field).fill_null(0).to_numpy() == 0, index] = (
                    EMPTY
                )
            elif isinstance(field, pa.ListArray):
                states[np.diff(field.offsets.to_numpy()) == 0, index] = EMPTY
            states[field.is_null().to_numpy(zero_copy_only=False), index] = NULL
        offsets = np.arange(len(records) + 1, dtype=np.int32) * states.shape[1]
        return pa.ListArray.from_arrays(offsets, states.ravel(), mask=records.is_null())

    return _decode_with_udf(key, body, schemas, classify_fields, ArrayType(ByteType()))


@cache
def has_connector(context: SparkContext) -> bool:
    """Return whether the application was started with the spark-avro package."""
    spark_utils = getattr(context._jvm, "org.apache.spark.util.Utils")
    return spark_utils.classIsLoadable("org.apache.spark.sql.avro.AvroDataToCatalyst")


def decode_with_connector(body: Column, schema_json: str) -> Column:
    """Decode in the JVM with the spark-avro package.

    The connector returns an all-null record on failure, so any such record is treated as
    undecodable. It also does not validate length prefixes or strings, so strict modes avoid it.
    """
    record = from_avro(body, schema_json, {"mode": "PERMISSIVE"})
    non_null_flags = [
        record[name].isNotNull() for name in parse_record(schema_json).names
    ]
    return F.when(F.array_contains(F.array(*non_null_flags), True), record)


def _decode_with_udf(
    key: Column,
    body: Column | str,
    schemas: Mapping[int, AvroType],
    convert: Callable[[pa.StructArray], pa.Array],
    result_type: DataType,
) -> Column:
    arrow_type = to_arrow_type(result_type)

    def read_avro(keys: pa.Array, bodies: pa.Array) -> pa.Array:
        return read_batch(keys, bodies, schemas, convert, arrow_type)

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from inlining
    # it into every filter on its result, which would decode each message twice.
    return F.arrow_udf(read_avro, result_type).asNondeterministic()(key, body)
