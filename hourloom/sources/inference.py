"""Schema inference for JSON records, using a single aggregation over all records in all batches."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    bool_and,
    coalesce,
    col,
    create_map,
    explode,
    explode_outer,
    inline,
    lit,
    map_entries,
    regexp_extract,
    schema_of_variant,
    schema_of_variant_agg,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    NullType,
    Row,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from hourloom.functions.columns import json_key
from hourloom.functions.times import parse_iso_timestamp, parse_iso_date
from hourloom.operators.schema import (
    EMPTY_OBJECT,
    FieldPath,
    TypePolicy,
    evolve_type,
    keep_type,
    build_struct_type,
    type_at,
)
from hourloom.sources.schemas import COLLECTION_FIELDS, COMMON_FIELDS

# Maps Spark's JSON type names to our type kinds. `VARIANT` means the values have conflicting types.
_JSON_TYPE_KINDS = {
    "VOID": "void",
    "BOOLEAN": "boolean",
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "struct",
    "VARIANT": "mixed",
}

# Used for integers that overflow a bigint.
LARGE_INTEGER = DecimalType(38, 0)

# Exceeding this limit means the JSON keys are data values, and are too many to store as columns.
_MAX_FIELDS = 1_000_000


def _json_type_kind(json_type: Column) -> Column:
    kind_by_type = create_map(
        *[lit(name) for pair in _JSON_TYPE_KINDS.items() for name in pair]
    )
    return kind_by_type[regexp_extract(json_type, "^[A-Z]+", 0)]


def profile_fields(records: DataFrame, batch_key: Sequence[str]) -> DataFrame:
    """Return one row per batch and top-level `field`, with its full `json_type` and simplified `kind`.

    `all_dates` and `all_instants` indicate whether all non-null values are ISO date or timestamp strings,
    respectively. Empty records produce a row with a null `field`.
    """
    text = col("text")
    value_type = col("own_type")
    is_null = value_type.isNull() | (value_type == "VOID")
    # A variant stores both 9600.0 and a 20-digit integer as a decimal with scale 0.
    overflows_bigint = (
        value_type.rlike(r"^DECIMAL\(\d+,0\)")
        & col("value").try_cast("bigint").isNull()
    )
    is_large_integer = col("all_whole") & col("json_type").startswith("DECIMAL")
    return (
        records.select(*batch_key, explode_outer("record").alias("field", "value"))
        .withColumn("own_type", schema_of_variant("value"))
        .withColumn("text", when(value_type == "STRING", col("value").cast("string")))
        .groupBy(*batch_key, "field")
        .agg(
            schema_of_variant_agg("value").alias("json_type"),
            bool_and(is_null | parse_iso_date(text).isNotNull()).alias("all_dates"),
            bool_and(is_null | parse_iso_timestamp(text).isNotNull()).alias(
                "all_instants"
            ),
            bool_and(value_type.isin("VOID", "BIGINT") | overflows_bigint).alias(
                "all_whole"
            ),
        )
        .withColumn(
            "kind",
            when(is_large_integer, "bigint").otherwise(
                _json_type_kind(col("json_type"))
            ),
        )
    )


def _collect_fields(fields: DataFrame) -> list[Row]:
    rows = fields.limit(_MAX_FIELDS + 1).collect()
    if len(rows) > _MAX_FIELDS:
        raise ValueError(f"the records have more than {_MAX_FIELDS} different fields")
    return rows


def infer_schemas(
    records: DataFrame, batch_key: Sequence[str]
) -> dict[tuple, StructType]:
    """Infer the schema of each non-empty batch, keyed and sorted by its `batch_key` values.

    All-null fields are typed as `void`, and fields with conflicting types as `variant`. Only one row per
    batch and field is collected to the driver.
    """
    batches: dict[tuple, dict[str, DataType]] = {}
    for row in _collect_fields(profile_fields(records, batch_key)):
        fields = batches.setdefault(tuple(row[name] for name in batch_key), {})
        if row.field is not None:
            fields[row.field] = _column_type(row)
    return {
        batch: build_struct_type(dict(sorted(batches[batch].items())))
        for batch in sorted(batches)
    }


def _column_type(profile: Row) -> DataType:
    if profile.kind == "string":
        if profile.all_dates:
            return DateType()
        return TimestampType() if profile.all_instants else StringType()
    if profile.kind == "bigint":
        return LongType() if profile.json_type == "BIGINT" else LARGE_INTEGER
    # Skip backtick-quoted field names, which can contain arbitrary text.
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", profile.json_type
    )
    return _replace_types(DataType.fromDDL(ddl), DecimalType, DoubleType())


def _replace_types(data_type: DataType, old: type[DataType], new: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_types(data_type.elementType, old, new))
    if isinstance(data_type, StructType):
        return (
            build_struct_type(
                {f.name: _replace_types(f.dataType, old, new) for f in data_type}
            )
            or EMPTY_OBJECT
        )
    return new if isinstance(data_type, old) else data_type


def to_storage_type(data_type: DataType) -> DataType:
    """Convert an inferred type to its storage type, replacing variants (mixed types) with strings."""
    return _replace_types(data_type, VariantType, StringType())


def to_read_type(data_type: DataType) -> DataType:
    """Replace strings with variants so that they accept any JSON value. The inverse of `to_storage_type`."""
    return _replace_types(data_type, StringType, VariantType())


def _collect_value_kinds(records: DataFrame, keys: Sequence[str]) -> Iterator[Row]:
    """Yield each distinct (`path`, `kind`) under the given keys. A null path segment denotes an array element."""
    value = col("value")
    members = map_entries(value.try_cast("map<string, variant>"))
    null_key = lit(None).cast("string").alias("key")
    elements = transform(
        value.try_cast("array<variant>"),
        lambda item: struct(null_key, item.alias("value")),
    )
    level_df = (
        records.select(explode("record"))
        .filter(col("key").isin(keys))
        .withColumn("path", array("key"))
    )
    while rows := _collect_fields(
        level_df.select(
            "path", _json_type_kind(schema_of_variant(value)).alias("kind")
        ).distinct()
    ):
        yield from sorted(rows, key=repr)
        level_df = level_df.select("path", inline(coalesce(members, elements)))
        level_df = level_df.withColumn("path", array_append("path", col("key")))


def resolve_mixed_types(
    records: DataFrame, inferred: StructType, policy: TypePolicy
) -> StructType:
    """Resolve each mixed-type field by applying `policy` to all of its observed types.

    Only mixed-type fields are rescanned, once per nesting level.
    """
    mixed_keys = [
        json_key(field.name)
        for field in inferred
        if to_storage_type(field.dataType) != field.dataType
    ]
    schema = build_struct_type(
        {
            f.name: NullType() if json_key(f.name) in mixed_keys else f.dataType
            for f in inferred
        }
    )
    container_types = {"struct": EMPTY_OBJECT, "array": ArrayType(NullType())}
    for path, kind in _collect_value_kinds(records, mixed_keys) if mixed_keys else ():
        observed_type = container_types.get(kind) or DataType.fromDDL(kind or "void")
        for key in reversed(path):
            observed_type = (
                ArrayType(observed_type)
                if key is None
                else build_struct_type({key: observed_type})
            )
        schema = evolve_type(schema, observed_type, policy)
    return build_struct_type(
        {
            f.name: (
                to_read_type(f.dataType)
                if json_key(f.name) in mixed_keys
                else f.dataType
            )
            for f in schema
        }
    )


def _documented_schema(endpoint: str) -> StructType:
    return StructType.fromDDL(COLLECTION_FIELDS.get(endpoint, COMMON_FIELDS))


def with_documented_types(inferred: StructType, endpoint: str) -> StructType:
    """Apply a collection's documented field types and order to an inferred schema.

    This prevents one malformed value from widening a whole column to string. Undocumented fields,
    including nested ones, come last. Fields missing from the batch are not added.
    """
    return _select_batch_fields(
        inferred,
        evolve_type(_documented_schema(endpoint), inferred, _prefer_first_type),
    )


def build_read_schema(
    inferred: StructType, endpoint: str, stored: StructType, policy: TypePolicy
) -> StructType:
    """Build the schema for reading a JSON batch into a table. `stored` is empty for a new table.

    A field's expected type is its stored type, falling back to its documented type. `policy` resolves
    conflicts with the incoming type. String columns accept any value as a string, except that under
    `keep_type`, fields documented as strings accept only strings.
    """
    documented = _documented_schema(endpoint)

    def resolve_type(
        path: FieldPath, expected: DataType, incoming: DataType
    ) -> DataType:
        resolved = policy(path, expected, incoming)
        enforce_documented_type = policy is keep_type and type_at(
            documented, path
        ) == type_at(resolved, ())
        return resolved if enforce_documented_type else to_read_type(resolved)

    return _select_batch_fields(
        inferred,
        evolve_type(
            evolve_type(stored, documented, _prefer_first_type), inferred, resolve_type
        ),
    )


def _prefer_first_type(path: FieldPath, first: DataType, second: DataType) -> DataType:
    return first


def _select_batch_fields(batch_schema: StructType, schema: StructType) -> StructType:
    keys = set(map(json_key, batch_schema.names))
    return StructType([field for field in schema if json_key(field.name) in keys])
