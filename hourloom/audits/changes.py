"""Detect changes between pulls to recover the history that is lost when a table is overwritten in place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    create_map,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    row_number,
    size,
    struct,
    when,
)

from hourloom.entries.facts import (
    EDITABLE_FIELDS,
    ENTRY_KEY,
    deduplicate_within_pulls,
    flatten,
    with_entry_id,
)
from hourloom.functions.columns import concat_matching_names
from hourloom.functions.numbers import null_to_zero, total
from hourloom.functions.times import month_start, window_start
from hourloom.operators.dedupe import keep_first, newest_first
from hourloom.sources.extracts import get_adjacent_pulls, pull_dates


def _filter_entries_with_id(raw_df: DataFrame) -> DataFrame:
    return with_entry_id(raw_df).filter(col(ENTRY_KEY) != "")


def _with_adjacent_pulls(df: DataFrame, raw_df: DataFrame) -> DataFrame:
    # Safe to broadcast: the lookup has one row per pull, regardless of pull size.
    return df.join(broadcast(get_adjacent_pulls(raw_df)), "extract_no")


def _build_change_struct(
    extract_no_col: str,
    change_kind: str,
    changed_fields: Column,
    seconds_change: Column,
) -> Column:
    return struct(
        col(extract_no_col).alias("extract_no"),
        col(ENTRY_KEY),
        lit(change_kind).alias("change_kind"),
        changed_fields.alias("changed_fields"),
        seconds_change.alias("seconds_change"),
    )


def detect_entry_changes(raw_df: DataFrame) -> DataFrame:
    """Return the entries added, edited or deleted in each pull, compared with the previous pull.

    An entry missing from a pull counts as deleted only if its date is still in that pull's trailing window.
    """
    entry_window = Window.partitionBy(ENTRY_KEY).orderBy("extract_no")
    snapshots_df = flatten(
        deduplicate_within_pulls(_filter_entries_with_id(raw_df)), ["extract_no"]
    ).withColumns(
        {
            "before": lag(struct("extract_no", *EDITABLE_FIELDS)).over(entry_window),
            "next_seen_in": lead("extract_no").over(entry_window),
        }
    )
    seconds = col("duration_seconds")
    changed_fields = concat_matching_names(
        {name: ~col(name).eqNullSafe(col("before")[name]) for name in EDITABLE_FIELDS}
    )
    in_previous = col("before.extract_no").eqNullSafe(col("previous.extract_no"))
    in_next = col("next_seen_in").eqNullSafe(col("next.extract_no"))
    expected_in_next = col("date").between(
        window_start("next.pulled_on"), col("next.pulled_on")
    )

    edit_struct = _build_change_struct(
        "extract_no",
        "edited",
        changed_fields,
        seconds - null_to_zero("before.duration_seconds"),
    )
    changes = array(
        when(
            ~in_previous, _build_change_struct("extract_no", "added", lit(""), seconds)
        ),
        when(
            in_previous & col("before").isNotNull() & (changed_fields != ""),
            edit_struct,
        ),
        when(
            ~in_next & expected_in_next,
            _build_change_struct("next.extract_no", "deleted", lit(""), -seconds),
        ),
    )
    return (
        _with_adjacent_pulls(snapshots_df, raw_df)
        .select(inline(changes))
        .dropna(subset="change_kind")
    )


def summarize_late_entries_per_user(raw_df: DataFrame) -> DataFrame:
    """Summarize late-arriving entries per user: those dated before the pull that preceded their first appearance."""
    first_seen_df = flatten(
        keep_first(_filter_entries_with_id(raw_df), [ENTRY_KEY], ["extract_no", "seq"]),
        ["extract_no"],
    )
    days_late = datediff("previous.pulled_on", "date").cast("bigint")
    is_late = days_late > 0
    return (
        _with_adjacent_pulls(first_seen_df, raw_df)
        .filter(col("previous").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("new_entries"),
            count_if(is_late).alias("late_entries"),
            total("duration_seconds", is_late).alias("late_seconds"),
            F.max(when(is_late, days_late)).alias("max_days_late"),
        )
    )


def find_deleted_records(df: DataFrame) -> DataFrame:
    """Return the ids in a landed planner table that are missing from its latest pull."""
    extract_numbers = df.select(collect_set("extract_no")).scalar()
    missed_count = size(
        F.filter("pulls", lambda extract_no: extract_no > col("last_extract"))
    )
    return (
        df.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min("extract_no").alias("first_extract"),
            F.max("extract_no").alias("last_extract"),
            count_distinct("extract_no").alias("extracts_seen"),
        )
        .withColumn("pulls", extract_numbers)
        .withColumn("extracts_missed", missed_count.cast("bigint"))
        .filter(col("extracts_missed") > 0)
        .drop("pulls")
    )


def build_record_history(df: DataFrame, tracked_cols: Sequence[str]) -> DataFrame:
    """Build the SCD Type 2 history of a landed planner table, with a new version whenever `tracked_cols` change.

    Rows are deduplicated first, so each id's window partition holds at most one row per pull.
    """
    snapshots_df = keep_first(
        df.filter(col("id").isNotNull()),
        ["id", "extract_no"],
        [*newest_first(df), "seq"],
    )
    id_window = Window.partitionBy("id").orderBy("extract_no")
    tracked_values = struct(*tracked_cols)
    return (
        snapshots_df.withColumn(
            "opens", ~tracked_values.eqNullSafe(lag(tracked_values).over(id_window))
        )
        .filter("opens")
        .select(
            "id",
            row_number().over(id_window).cast("bigint").alias("version_no"),
            *tracked_cols,
            col("extract_no").alias("from_extract"),
            lead("extract_no").over(id_window).alias("to_extract"),
        )
        .withColumn("is_current", col("to_extract").isNull())
    )


def compute_monthly_restatements(raw_df: DataFrame) -> DataFrame:
    """Compute each month's totals as of every pull that changed them.

    Each entry snapshot is added to its month and reverses the previous snapshot, so one pass yields all
    historical totals. `after_close` flags changes from pulls made after month end. The initial load
    is not a restatement, since nothing had been reported before it.
    """
    billable_seconds = when(col("is_billable"), col("duration_seconds")).otherwise(0)
    state = struct(
        month_start("date").alias("month_start"),
        "duration_seconds",
        billable_seconds.alias("billable"),
    )
    previous_state = lag(state).over(
        Window.partitionBy(ENTRY_KEY).orderBy("extract_no")
    )
    snapshots_df = flatten(
        deduplicate_within_pulls(with_entry_id(raw_df)), ["extract_no"]
    )
    sign = col("sign")
    deltas = {
        "entries": sign,
        "seconds": sign * col("state.duration_seconds"),
        "billable_seconds": sign * col("state.billable"),
    }
    changes_df = (
        snapshots_df.withColumn(
            "signed", create_map(lit(1), state, lit(-1), previous_state)
        )
        .select("extract_no", explode("signed").alias("sign", "state"))
        .filter(col("state.month_start").isNotNull())
        .groupBy("state.month_start", "extract_no")
        .agg(*[F.sum(delta).alias(f"{name}_change") for name, delta in deltas.items()])
        .filter(greatest(*[F.abs(f"{name}_change") for name in deltas]) > 0)
        .join(pull_dates(raw_df), "extract_no")
    )
    is_initial_load = col("extract_no") == raw_df.select(F.min("extract_no")).scalar()
    cumulative_window = Window.partitionBy("month_start").orderBy("extract_no")
    return changes_df.select(
        "month_start",
        "extract_no",
        *[
            F.sum(f"{name}_change").over(cumulative_window).alias(name)
            for name in deltas
        ],
        *[f"{name}_change" for name in deltas],
        (~is_initial_load & (month_start("pulled_on") > col("month_start"))).alias(
            "after_close"
        ),
    )
