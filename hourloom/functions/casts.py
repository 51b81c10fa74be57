"""Safe casts between column types that return null instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, get, lit, to_json, transform, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from hourloom.functions.columns import json_key
from hourloom.functions.times import format_iso_timestamp, to_utc_date

# When a column mixes objects and scalars, this struct field stores the scalars as strings.
PLAIN_VALUE = "_plain_value"

_NESTED_TYPES = (StructType, ArrayType, MapType)
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def first_element(values: Column) -> Column:
    """Return the first element of an array, or null if it is empty."""
    return get(values, 0)


def json_text(value: Column) -> Column:
    """Serialize a nested value as compact JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false", "timeZone": "UTC"})


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert a value from `source_type` to `target_type`, returning null if it cannot be converted.

    Converting an array to a non-array takes its first element; the reverse wraps the value in a
    single-element array. Structs are matched by field name, or serialized as JSON for a string target.
    """
    if source_type.simpleString() == target_type.simpleString():
        return value
    match source_type, target_type:
        case NullType(), _:
            return lit(None).cast(target_type)
        case ArrayType(), ArrayType():
            return transform(
                value,
                lambda item: convert(
                    item, source_type.elementType, target_type.elementType
                ),
            )
        case ArrayType(), _:
            return convert(first_element(value), source_type.elementType, target_type)
        case _, ArrayType():
            return when(
                value.isNotNull(),
                array(convert(value, source_type, target_type.elementType)),
            )
        case StructType(), StructType():
            fields = [
                _convert_field(value, source_type, field).alias(field.name)
                for field in target_type
            ]
            return when(value.isNotNull(), F.struct(*fields))
        case _, StructType() if PLAIN_VALUE in target_type.names:
            wrapped = when(value.isNotNull(), F.struct(value.alias(PLAIN_VALUE)))
            return convert(
                wrapped,
                StructType([StructField(PLAIN_VALUE, source_type)]),
                target_type,
            )
        case StructType() | MapType(), StringType():
            return json_text(value)
        case MapType(), MapType():
            return value.try_cast(target_type)
        case _ if isinstance(source_type, _NESTED_TYPES) or isinstance(
            target_type, _NESTED_TYPES
        ):
            return lit(None).cast(target_type)
        case _:
            return _convert_scalar(value, source_type, target_type)


def find_field(struct: StructType, name: str) -> StructField | None:
    """Return the struct field with the same JSON key as `name`, or None if there is no match."""
    key = json_key(name)
    return next(
        (
            field
            for field in struct
            if field.name.startswith(key) and json_key(field.name) == key
        ),
        None,
    )


def _convert_field(
    value: Column, source_type: StructType, target_field: StructField
) -> Column:
    if (source_field := find_field(source_type, target_field.name)) is None:
        return lit(None).cast(target_field.dataType)
    return convert(
        value[source_field.name], source_field.dataType, target_field.dataType
    )


def _convert_scalar(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    match source_type, target_type:
        case StringType(), IntegralType():
            return when(value.rlike(_INTEGER_PATTERN), value.try_cast(target_type))
        case DoubleType() | FloatType(), LongType():
            # Spark's overflow check accepts exactly 2^63 and clamps it to the maximum bigint.
            return when(value < float(2**63), value.try_cast(target_type))
        case TimestampType(), DateType():
            return to_utc_date(value)
        case TimestampType(), StringType():
            return format_iso_timestamp(value)
        case DateType(), TimestampType():
            return concat(value.cast("string"), lit("T00:00:00Z")).try_cast(target_type)
        case NumericType() | BooleanType(), NumericType() | BooleanType():
            return value.try_cast(target_type)
        case _:
            # Cast via string so that unsupported casts, such as date to number, return null.
            return value.cast("string").try_cast(target_type)
