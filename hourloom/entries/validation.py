"""Data quality rules that a raw entry must pass to produce a reliable fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, unix_micros, when

from hourloom.entries.facts import ENTRY_KEY, with_entry_id
from hourloom.functions.numbers import SECONDS_PER_DAY, null_to_zero
from hourloom.functions.text import is_blank
from hourloom.functions.times import MICROS_PER_SECOND, parse_iso_timestamp
from hourloom.operators.dedupe import first_arrival_of_duplicates
from hourloom.operators.joins import sparse_lookup_join
from hourloom.storage import materialize


def _rule_violation_conditions() -> dict[str, Column]:
    start = parse_iso_timestamp("timeInterval.start")
    end = parse_iso_timestamp("timeInterval.end")
    duration = col("timeInterval.duration")
    elapsed_seconds = (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
    is_end_missing = is_blank("timeInterval.end")
    return {
        "no_id": is_blank(ENTRY_KEY),
        "repeated_id": col("seq") > col("first_arrival"),
        "no_user": is_blank("userId") | is_blank("userEmail"),
        "bad_start": start.isNull(),
        "no_end": is_end_missing,
        "bad_end": ~is_end_missing & (end.isNull() | (end < start)),
        "bad_duration": ~null_to_zero(duration).between(1, SECONDS_PER_DAY),
        "duration_mismatch": F.abs(duration - elapsed_seconds) > 1,
    }


def with_rule_violations(raw_df: DataFrame) -> DataFrame:
    """Add `entry_id` and a `broken_rules` array of failed rule names, which is empty for valid entries.

    Duplicates are detected from the ids alone, so very few entries with a unique id are shuffled.
    """
    key_cols = ["extract_no", ENTRY_KEY]
    entries_df = with_entry_id(raw_df)
    duplicates_df = materialize(
        first_arrival_of_duplicates(
            entries_df.filter(~is_blank(ENTRY_KEY)), key_cols, "seq"
        )
    )
    violations = array_compact(
        array(
            *[
                when(condition, name)
                for name, condition in _rule_violation_conditions().items()
            ]
        )
    )
    return sparse_lookup_join(entries_df, duplicates_df, key_cols).select(
        *entries_df.columns, violations.alias("broken_rules")
    )
