"""Schema evolution: merge a stored table's schema with that of an incoming batch."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from hourloom.functions.casts import PLAIN_VALUE, convert, find_field
from hourloom.functions.columns import column, json_key, disambiguate_case

log = logging.getLogger(__name__)

# Parquet cannot store an empty struct, so `{}` gets a placeholder field until a real field appears.
EMPTY_OBJECT = StructType([StructField("_no_fields", NullType())])

FieldPath = tuple[str, ...]

# Resolves a conflict between a field's stored type and its incoming type.
TypePolicy = Callable[[FieldPath, DataType, DataType], DataType]


class TypeChangeError(ValueError):
    """Raised when a batch contains values that the stored column type cannot represent."""


def holds(stored: DataType, arriving: DataType) -> bool:
    """Return whether the stored type can represent every value of a different incoming type."""
    match stored, arriving:
        case StringType(), _:
            return not isinstance(arriving, ArrayType)
        case (DoubleType(), NumericType()) | (
            LongType() | DecimalType(),
            IntegralType(),
        ):
            return True
        case _:
            return False


def _describe_change(path: FieldPath, stored: DataType, arriving: DataType) -> str:
    return f"{'.'.join(path)} is stored as {stored.simpleString()} but arrives as {arriving.simpleString()}"


def refuse_change(path: FieldPath, stored: DataType, arriving: DataType) -> DataType:
    """Keep the stored type, raising `TypeChangeError` if that could lose data."""
    if not holds(stored, arriving):
        raise TypeChangeError(_describe_change(path, stored, arriving))
    return stored


def keep_type(path: FieldPath, stored: DataType, arriving: DataType) -> DataType:
    """Keep the stored type, and warn that incompatible values become null."""
    if not holds(stored, arriving):
        log.warning(
            "%s; values that do not fit become null",
            _describe_change(path, stored, arriving),
        )
    return stored


def widen_type(path: FieldPath, stored: DataType, arriving: DataType) -> DataType:
    """Widen to the narrowest common type: an array, a wider numeric type, or string as a fallback."""
    if isinstance(stored, ArrayType):
        return ArrayType(evolve_type(stored.elementType, arriving, widen_type, path))
    if isinstance(arriving, ArrayType):
        return ArrayType(evolve_type(stored, arriving.elementType, widen_type, path))
    if holds(stored, arriving):
        return stored
    return arriving if holds(arriving, stored) else StringType()


def _innermost_element_type(data_type: DataType) -> DataType:
    return (
        _innermost_element_type(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else data_type
    )


def hold_objects(path: FieldPath, stored: DataType, arriving: DataType) -> DataType:
    """Keep the stored type, but widen scalar/struct conflicts to fit both the scalar and all struct fields."""
    if not any(
        isinstance(_innermost_element_type(data_type), StructType)
        for data_type in (stored, arriving)
    ):
        return stored
    if isinstance(stored, ArrayType):
        return ArrayType(evolve_type(stored.elementType, arriving, hold_objects, path))
    if isinstance(arriving, ArrayType):
        return ArrayType(evolve_type(stored, arriving.elementType, hold_objects, path))
    struct_type = stored if isinstance(stored, StructType) else arriving
    return evolve_type(
        struct_type, build_struct_type({PLAIN_VALUE: StringType()}), keep_type
    )


def evolve_type(
    stored: DataType,
    arriving: DataType,
    policy: TypePolicy = refuse_change,
    path: FieldPath = (),
) -> DataType:
    """Return the stored type or schema with new incoming fields appended, recursively.

    Fields are never dropped or reordered. A field that has only contained nulls is untyped and
    adopts the first incoming type. Type conflicts are resolved by `policy`.
    """
    match stored, arriving:
        case _, NullType():
            return stored
        case NullType(), _:
            return arriving
        case ArrayType(), ArrayType():
            return ArrayType(
                evolve_type(stored.elementType, arriving.elementType, policy, path)
            )
        case StructType(), StructType():
            field_types = _field_types(stored)
            stored_names = {json_key(name): name for name in field_types}
            for name, new_type in _field_types(arriving).items():
                name = stored_names.get(json_key(name), name)
                field_types[name] = evolve_type(
                    field_types.get(name, NullType()), new_type, policy, (*path, name)
                )
            return build_struct_type(field_types) if field_types else EMPTY_OBJECT
        case _:
            return (
                stored
                if stored.simpleString() == arriving.simpleString()
                else policy(path, stored, arriving)
            )


def is_append_only_change(stored: StructType, evolved: StructType) -> bool:
    """Return whether the evolved schema starts with the stored columns, unchanged."""
    return evolved[: len(stored)].simpleString() == stored.simpleString()


def types_compatible(stored: DataType, arriving: DataType) -> bool:
    """Return whether two types match on all fields that are typed in both, ignoring field order."""
    conflicts = []
    evolve_type(
        stored,
        arriving,
        lambda path, stored_type, _: conflicts.append(path) or stored_type,
    )
    return not conflicts


def build_struct_type(field_types: dict[str, DataType]) -> StructType:
    """Build a struct type, renaming any field whose name differs from an earlier one only in case."""
    fields = {}
    for name, data_type in field_types.items():
        if name.upper().casefold() in fields:
            name = disambiguate_case(name)
        fields[name.upper().casefold()] = StructField(name, data_type)
    return StructType(list(fields.values()))


def type_at(data_type: DataType, path: FieldPath) -> DataType | None:
    """Return the type at a field path, unwrapping arrays, or None if the field does not exist."""
    data_type = _innermost_element_type(data_type)
    if not path:
        return data_type
    field = (
        find_field(data_type, path[0]) if isinstance(data_type, StructType) else None
    )
    return field and type_at(field.dataType, path[1:])


def _field_types(struct: StructType) -> dict[str, DataType]:
    return (
        {}
        if struct == EMPTY_OBJECT
        else {field.name: field.dataType for field in struct}
    )


def field_paths(
    data_type: DataType, parent_path: FieldPath = ()
) -> Iterator[FieldPath]:
    """Recursively yield the JSON key path of every field, parents first, unwrapping arrays."""
    if isinstance(data_type, ArrayType):
        yield from field_paths(data_type.elementType, parent_path)
    elif isinstance(data_type, StructType):
        for name, child_type in _field_types(data_type).items():
            if name != PLAIN_VALUE:
                yield (*parent_path, json_key(name))
                yield from field_paths(child_type, (*parent_path, json_key(name)))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema exactly. Missing columns and failed casts become null."""
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    source_fields = {json_key(field.name): field for field in df.schema}

    def conform_column(target_field: StructField) -> Column:
        if (source_field := source_fields.get(json_key(target_field.name))) is None:
            return lit(None).cast(target_field.dataType)
        return convert(
            column(source_field.name), source_field.dataType, target_field.dataType
        )

    return df.select(*[conform_column(field).alias(field.name) for field in schema])
