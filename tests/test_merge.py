from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, create_map, lit
from pyspark.sql.types import StructType

from hourloom.operators.dedupe import keep_first, keep_latest
from hourloom.operators.merge import upsert_rows
from hourloom.operators.schema import (
    TypeChangeError,
    evolve_type,
    field_paths,
    keep_type,
    widen_type,
)
from hourloom.session import create_summary_df
from tests.support import rows_of

key_strategy = st.none() | st.integers(0, 4)
values = st.none() | st.integers(0, 2)


def test_keep_first_and_keep_latest_select_different_duplicates(spark):
    df = create_summary_df(
        spark,
        [(key, n, n) for n, key in enumerate("abaa")],
        "id string, seq int, updatedAt int",
    )
    assert rows_of(keep_first(df, ["id"], ["seq"]), "seq") == [(0,), (1,)]
    assert rows_of(keep_latest(df, "id", "seq"), "seq") == [(1,), (3,)]


def test_keep_latest_breaks_ties_by_first_arrival_and_avoids_temp_column_collisions(
    spark,
):
    versions = [(1, None, 1, "a"), (1, 5, 2, "b"), (1, 5, 3, "c"), (None, 9, 4, "d")]
    df = create_summary_df(
        spark, versions, "id int, updated_at int, seq int, _place string"
    )
    assert rows_of(keep_latest(df, "id", "seq")) == [(1, 5, 2, "b")]


def test_keep_latest_without_arrival_order_breaks_ties_by_smallest_row_even_with_maps(
    spark,
):
    df = spark.range(3).select(
        lit(1).alias("key"), create_map(lit("k"), 2 - col("id")).alias("m")
    )
    assert keep_latest(df, "key").first().m == {"k": 0}


@given(
    st.lists(st.tuples(key_strategy, values, values), min_size=3),
    st.dictionaries(st.integers(0, 6), values),
    st.booleans(),
)
def test_upsert_matches_row_by_row_merge_and_is_idempotent(
    spark, target, batch, unique
):
    if unique:
        target = [*{row[0]: row for row in target}.values(), (None, 1, 1)]
    expected = [
        (k, batch[k], old, "n") if k in batch else (k, v, old, None)
        for k, v, old in target
    ]
    expected += [
        (k, v, None, "n")
        for k, v in batch.items()
        if k not in {row[0] for row in target}
    ]

    staged = create_summary_df(
        spark,
        [(k, v, "n") for k, v in batch.items()],
        "`my.key` int, v int, new string",
    )
    merged = upsert_rows(
        create_summary_df(spark, target, "`my.key` bigint, v int, old int"),
        staged,
        "my.key",
        unique=unique,
    )
    assert merged.columns == ["my.key", "v", "old", "new"]
    assert Counter(rows_of(merged)) == Counter(expected)
    assert rows_of(upsert_rows(merged, staged, "my.key", unique=unique)) == rows_of(
        merged
    )


def evolve_from_ddl(stored_ddl, incoming_ddl, *policy):
    return evolve_type(
        StructType.fromDDL(stored_ddl), StructType.fromDDL(incoming_ddl), *policy
    )


def test_new_fields_are_appended_at_any_depth(spark):
    schema = evolve_from_ddl(
        "z int, s array<struct<a: int>>, n void",
        "s array<struct<b: int>>, n struct<x: int>, new int",
    )
    assert (
        schema.simpleString()
        == "struct<z:int,s:array<struct<a:int,b:int>>,n:struct<x:int>,new:int>"
    )
    assert [".".join(path) for path in field_paths(schema)] == [
        "z",
        "s",
        "s.a",
        "s.b",
        "n",
        "n.x",
        "new",
    ]


def test_lossy_type_change_raises_or_warns(spark, caplog):
    assert evolve_from_ddl(
        "a double, b string", "a bigint, b boolean"
    ) == StructType.fromDDL("a double, b string")
    with pytest.raises(
        TypeChangeError, match="s.a is stored as bigint but arrives as string"
    ):
        evolve_from_ddl("s struct<a: bigint>", "s struct<a: string>")
    assert evolve_from_ddl("a bigint", "a string", keep_type) == StructType.fromDDL(
        "a bigint"
    )
    assert "become null" in caplog.text


@pytest.mark.parametrize(
    ("one", "other", "widened"),
    [
        ("bigint", "double", "double"),
        ("bigint", "string", "string"),
        ("boolean", "date", "string"),
        ("bigint", "array<double>", "array<double>"),
        ("struct<a: int>", "bigint", "string"),
    ],
)
def test_type_widening_is_commutative(spark, one, other, widened):
    expected = StructType.fromDDL(f"v {widened}")
    assert (
        evolve_from_ddl(f"v {one}", f"v {other}", widen_type)
        == evolve_from_ddl(f"v {other}", f"v {one}", widen_type)
        == expected
    )
