"""Helpers for tables whose column names come from the data."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, inline, struct, when


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def make_unique_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Generate a temporary column name that does not collide with `existing_names`, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    name = f"_{base_name}"
    while name.lower() in lowercase_names:
        name += "_"
    return name


def disambiguate_case(key: str) -> str:
    """Append a hash to distinguish JSON keys that differ only in case, as Spark column names are case-insensitive."""
    return f"{key}~{zlib.crc32(key.encode()):08x}"


def json_key(name: str) -> str:
    """Return the original JSON key for a column or field name."""
    key = name.rpartition("~")[0]
    return key if name == disambiguate_case(key) else name


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a projected expression into every filter that uses it, which would parse
    the same string several times. Wrapping the expressions in a generator prevents this.
    """
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", inline(array(struct(*fields))))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
