from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array, expr, lit, parse_json
from pyspark.sql.types import DataType

from hourloom.functions.casts import convert
from hourloom.functions.json import is_complete_object, parse_document, cast_variant
from hourloom.functions.numbers import (
    format_factor,
    format_percentage,
    integer_divide,
    to_rounded_hours,
)
from hourloom.functions.text import WHITE_SPACE, normalize_text
from hourloom.functions.times import (
    Period,
    parse_iso_timestamp,
    parse_iso_date,
    to_utc_date,
    workday_number,
)


def evaluate(spark, expression):
    return (
        spark.range(1, numPartitions=1)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()[0]
    )


def test_rounded_hours_match_python_round(spark):
    seconds_df = spark.range(-4000, 90_000).union(spark.range(10**12, 10**12 + 4000))
    result = (
        seconds_df.select("id", to_rounded_hours("id").alias("hours"))
        .toArrow()
        .to_pydict()
    )
    assert result["hours"] == [round(seconds / 3600, 2) for seconds in result["id"]]


def test_ratio_formatting_matches_python(spark):
    ratios_df = spark.range(2001).select(
        "id", format_percentage("id", lit(2000)), format_factor(lit(2000), "id")
    )
    for value, percentage, factor in ratios_df.collect():
        assert percentage == f"{value / 2000 * 100:.1f}%"
        assert factor == (f"{2000 / value:.2f}x" if value else None)
    assert evaluate(spark, format_percentage(lit(0), lit(0))) == "0%"


def test_integer_divide_truncates_toward_zero(spark):
    assert evaluate(
        spark, array(*[integer_divide(lit(seconds), 60) for seconds in (59, 119, -90)])
    ) == [0, 1, -1]


@pytest.mark.parametrize(
    "text", [WHITE_SPACE + "Ana@X" + WHITE_SPACE, "\u200bA b\u200b", "İΣ ÉAΣ", ""]
)
def test_normalize_text_matches_python_lower_and_strip(spark, text):
    assert evaluate(spark, normalize_text(lit(text))) == text.lower().strip()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2024-01-15T23:30:00-06:00", datetime(2024, 1, 16, 5, 30, tzinfo=UTC)),
        (
            "2024-02-29T00:00:00.1234567Z",
            datetime(2024, 2, 29, 0, 0, 0, 123456, tzinfo=UTC),
        ),
        ("2024-01-15T23:30:00", None),
        ("2024-01-15T23:30:00Z\n", None),
        ("2023-02-29T00:00:00Z", None),
        ("2024-01-15", None),
    ],
)
def test_parse_iso_timestamp_requires_full_time_and_offset(spark, text, expected):
    assert evaluate(spark, parse_iso_timestamp(lit(text))) == expected


def test_dates_are_parsed_strictly_and_use_utc(spark):
    parsed_dates = [
        parse_iso_date(lit(text))
        for text in ("2024-03-04", "2024-3-4", "2024", "0000-01-01")
    ]
    assert evaluate(spark, array(*parsed_dates)) == [date(2024, 3, 4), None, None, None]
    assert evaluate(
        spark, to_utc_date(parse_iso_timestamp(lit("1969-12-31T23:59:59.5Z")))
    ) == date(1969, 12, 31)


def test_workday_number_skips_weekends(spark):
    assert (
        evaluate(
            spark,
            workday_number(lit(date(2024, 1, 8)))
            - workday_number(lit(date(2024, 1, 5))),
        )
        == 1
    )


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2024, 2, 1), date(2024, 1, 1))


def test_is_complete_object_requires_single_valid_json_object(spark):
    # Synthetic examples of corrupted response bodies.
    invalid_bodies = [
        None,
        "",
        "[]",
        "3",
        '{"a": 1',
        '{"a": 1}{"b": 2}',
        '{"a": 1},{}',
        "{}]}",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    valid_bodies = ["{}", ' {"a": [1]}\n', '{"a": 1, "a": 2}']
    checks = [
        is_complete_object(parse_document(lit(body).cast("string")))
        for body in invalid_bodies + valid_bodies
    ]
    assert evaluate(spark, array(*checks)) == [False] * len(invalid_bodies) + [
        True
    ] * len(valid_bodies)


@pytest.mark.parametrize(
    ("json_text", "data_type", "expected"),
    [
        (
            '[1, "1", 1.0, true, null, 99999999999999999999]',
            "array<bigint>",
            [1, None, None, None, None, None],
        ),
        (
            '[1, 1.5, 1e2, "1", true, [1]]',
            "array<double>",
            [1.0, 1.5, 100.0, None, None, None],
        ),
        ('["a", 1, {}, null]', "array<string>", ["a", None, None, None]),
        ('["a", 1, {"b": [2]}, null]', "array<variant>", ["a", "1", '{"b":[2]}', None]),
        ('[true, "true", 1]', "array<boolean>", [True, None, None]),
        (
            '{"a.\\"b": 1, "C": 2}',
            'struct<`a."b`: bigint, c: bigint>',
            {'a."b': 1, "c": None},
        ),
        ("5", "struct<a: bigint>", None),
        ("5", "array<bigint>", None),
    ],
)
def test_cast_variant_returns_null_on_type_mismatch(
    spark, json_text, data_type, expected
):
    assert (
        evaluate(
            spark, cast_variant(parse_json(lit(json_text)), DataType.fromDDL(data_type))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("value", "target", "expected"),
    [
        ("array('7', '8')", "bigint", 7),
        ("cast(array() as array<string>)", "bigint", None),
        ("array('x')", "bigint", None),
        ("array('1', 'x')", "array<bigint>", [1, None]),
        ("array(named_struct('a', 1, 'b', null))", "string", '{"a":1,"b":null}'),
        ("named_struct('a', 1)", "bigint", None),
        ("named_struct('a', 1)", "struct<b: int, a: string>", {"b": None, "a": "1"}),
        ("5", "array<string>", ["5"]),
        ("-1.9D", "bigint", -1),
        ("double('NaN')", "bigint", None),
        ("date'2024-03-04'", "bigint", None),
        ("date'2024-03-04'", "timestamp", datetime(2024, 3, 4, tzinfo=UTC)),
        ("timestamp'2024-03-04T23:00:00Z'", "string", "2024-03-04T23:00:00.000000Z"),
    ],
)
def test_convert_returns_null_instead_of_raising(spark, value, target, expected):
    source_type = spark.range(1).select(expr(value)).schema[0].dataType
    assert (
        evaluate(spark, convert(expr(value), source_type, DataType.fromDDL(target)))
        == expected
    )
