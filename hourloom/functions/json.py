"""Strict JSON parsing using Spark's `variant` type.

`from_json` accepts truncated input, coerces numbers to strings and cannot distinguish a missing key
from a null value. A variant preserves each value's type, so an invalid value does not affect others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    is_variant_null,
    lit,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from hourloom.functions.columns import json_key
from hourloom.functions.times import parse_iso_timestamp, parse_iso_date

_END_SENTINEL = "end of document"


def parse_document(text: Column | str) -> Column:
    """Parse a JSON string for use with `is_complete_object` and `get_member`.

    The parser stops after the first value and ignores trailing content. To detect that, the input is
    parsed as the first element of an array whose second element must be the end sentinel.
    """
    return try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))


def is_complete_object(document: Column | str) -> Column:
    """Return whether the parsed input was exactly one JSON object. Never null."""
    has_end_sentinel = try_variant_get(document, "$[1]", "string").eqNullSafe(
        _END_SENTINEL
    )
    return has_end_sentinel & try_variant_get(document, "$[0]", "struct<>").isNotNull()


def get_member(document: Column | str, key: str, data_type: str) -> Column:
    """Extract a top-level value from the parsed object, or null if it is missing or cannot be cast to `data_type`."""
    return try_variant_get(document, f'$[0]["{key}"]', data_type)


def _get_variant_field(value: Column, name: str) -> Column:
    # Unlike a JSON path, a struct cast supports arbitrary key names.
    return value.try_cast(StructType([StructField(name, VariantType())]))[name]


def cast_variant(
    value: Column, data_type: DataType, wrap_in_array: bool = False
) -> Column:
    """Cast a variant to `data_type`, returning null wherever the JSON type does not match.

    Dates and timestamps are parsed from ISO strings. `VariantType` accepts any value, returning
    strings unchanged and other values as JSON. If `wrap_in_array` is set, a single value becomes a
    single-element array where an array is expected.
    """
    actual_type = schema_of_variant(value)
    match data_type:
        case NullType():
            return lit(None)
        case VariantType():
            return value.cast("string")
        case StringType():
            return when(actual_type == "STRING", value.cast("string"))
        case BooleanType():
            return when(actual_type == "BOOLEAN", value.try_cast("boolean"))
        case IntegralType():
            return when(actual_type == "BIGINT", value.try_cast(data_type))
        case FractionalType():
            return when(
                ~actual_type.isin("STRING", "BOOLEAN"), value.try_cast(data_type)
            )
        case DateType():
            return parse_iso_date(value.cast("string"))
        case TimestampType():
            return parse_iso_timestamp(value.cast("string"))
        case ArrayType(elementType=element_type):
            items = value.try_cast("array<variant>")
            if wrap_in_array:
                items = coalesce(items, when(actual_type != "VOID", array(value)))
            return transform(
                items, lambda item: cast_variant(item, element_type, wrap_in_array)
            )
        case StructType(fields=fields):
            values = [
                cast_variant(
                    _get_variant_field(value, json_key(f.name)),
                    f.dataType,
                    wrap_in_array,
                ).alias(f.name)
                for f in fields
            ]
            return when(value.try_cast("struct<>").isNotNull(), struct(*values))
        case _:
            return value.try_cast(data_type)


def count_type_mismatches(
    value: Column, data_type: DataType, wrap_in_array: bool = False
) -> Column:
    """Count the values in a variant, at any depth, that `cast_variant` converts to null."""
    nested_count = lit(0)
    if isinstance(data_type, ArrayType):
        items = coalesce(value.try_cast("array<variant>"), array(value))
        nested_count = aggregate(
            items,
            nested_count,
            lambda acc, item: acc
            + count_type_mismatches(item, data_type.elementType, wrap_in_array),
        )
    elif isinstance(data_type, StructType):
        nested_count = sum(
            count_type_mismatches(
                _get_variant_field(value, json_key(f.name)), f.dataType, wrap_in_array
            )
            for f in data_type
        )
    is_null = value.isNull() | is_variant_null(value)
    return (
        when(is_null, 0)
        .when(cast_variant(value, data_type, wrap_in_array).isNull(), 1)
        .otherwise(nested_count)
    )
