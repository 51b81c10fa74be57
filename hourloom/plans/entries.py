"""Jobs that expose the intermediate steps between a raw extract and its load."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    col,
    count,
    explode,
    lit,
    min_by,
    size,
    struct,
    when,
)

from hourloom.audits.billable import (
    summarize_billable_flags,
    get_billable_flag_examples,
)
from hourloom.audits.tables import find_duplicate_positions
from hourloom.entries.facts import (
    ENTRY_KEY,
    get_current_facts,
    entry_id,
    get_facts_in_range,
    flatten,
    with_entry_id,
    with_surrogate_ids,
)
from hourloom.entries.lookups import Lookups, join_lookup, person_lookup, project_lookup
from hourloom.entries.profile import (
    compute_link_coverage,
    profile,
    reconcile,
    list_users_and_projects,
)
from hourloom.entries.validation import with_rule_violations
from hourloom.functions.text import normalize_text, strip
from hourloom.functions.times import (
    DayRange,
    format_range_end,
    format_range_start,
    to_utc_date,
)
from hourloom.layouts import ByColumn
from hourloom.operators.dedupe import UPDATE_TIME_COLUMNS, version_column
from hourloom.operators.joins import union_with_source
from hourloom.operators.numbering import paginate
from hourloom.session import setting
from hourloom.sources.landing import LandingZone
from hourloom.sources.pages import report_entries
from hourloom.sources.paging import REPORT_PAGE_SIZE
from hourloom.warehouse import Warehouse

log = logging.getLogger(__name__)

PULL_KEYS = ["extract_no"]


def _read_all_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten(
        LandingZone(spark, data_dir).table("time_entries"), ["extract_no", "seq"]
    )


def flatten_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every raw entry into an unlinked fact row, keeping its `seq`."""
    return _read_all_facts(spark, data_dir).drop("extract_no")


def filter_date_window(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Filter raw entries from all extracts by UTC start date, defaulting to the 91 days up to the latest extract."""
    raw_df = LandingZone(spark, data_dir).table("time_entries")
    as_of_date = lit(
        end_date or raw_df.select(to_utc_date(F.max("pulled_at"))).first()[0]
    ).cast("date")
    date_range = DayRange.trailing(as_of_date, start_date)
    return get_facts_in_range(raw_df, date_range, ["seq"]).select(
        "seq",
        ENTRY_KEY,
        "start_time",
        format_range_start(date_range.first).alias("range_start"),
        format_range_end(date_range.last).alias("range_end"),
    )


def planning_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planner id and the number of candidate ids for each email and project name."""
    lookups = LandingZone(spark, data_dir).lookups()
    return union_with_source(
        {"person": lookups.people, "project": lookups.projects}, "kind"
    )


def link_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw entry's planner ids by exact join key, as the sync does, and by normalized join key."""
    lookups = LandingZone(spark, data_dir).lookups()
    joined_df = join_lookup(
        _read_all_facts(spark, data_dir),
        lookups.people,
        normalize_text("user_email"),
        "cleaned_person_id",
    )
    joined_df = join_lookup(
        joined_df, lookups.projects, strip("project_name"), "cleaned_project_id"
    )
    # Lookup keys are already normalized, so a match is exact if and only if normalization leaves the value unchanged.
    exact_person_id = when(
        normalize_text("user_email") == col("user_email"), col("cleaned_person_id")
    )
    exact_project_id = when(
        strip("project_name") == col("project_name"), col("cleaned_project_id")
    )
    return joined_df.select(
        "seq",
        exact_person_id.alias("plan_person_id"),
        exact_project_id.alias("plan_project_id"),
        exact_person_id.isNotNull().alias("person_matched_by_email"),
        exact_project_id.isNotNull().alias("project_matched_by_name"),
        "cleaned_person_id",
        "cleaned_project_id",
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version of each planner record that a single merge of all extracts would keep."""

    def get_latest_versions(df: DataFrame) -> DataFrame:
        version_col = version_column(df)
        version_time = (
            col(version_col)
            if version_col in UPDATE_TIME_COLUMNS
            else lit(None).cast("timestamp")
        )
        sort_key = struct(
            version_time.alias("version_time"), bitwise_not("seq"), "seq", "extract_no"
        )
        return (
            df.filter(col("id").isNotNull())
            .groupBy("id")
            .agg(F.max(sort_key).alias("best"), count("*").alias("copies"))
            .withColumn("version_column", lit(version_col))
            .select(
                "id",
                "version_column",
                "best.seq",
                "best.extract_no",
                "best.version_time",
                "copies",
            )
        )

    tables = LandingZone(spark, data_dir).planner_tables()
    return union_with_source(
        {name: get_latest_versions(df) for name, df in tables.items()}, "table_name"
    )


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate entries within each extract, returning the first occurrence and the occurrence count."""
    entries_df = with_entry_id(LandingZone(spark, data_dir).table("time_entries"))
    key_cols = ["extract_no", ENTRY_KEY]
    payload = struct(
        "seq",
        "billable",
        col("timeInterval.start").alias("start_text"),
        "timeInterval.duration",
    )
    deduped_df = entries_df.groupBy(key_cols).agg(
        min_by(payload, "seq").alias("first"), count("*").alias("copies")
    )
    return deduped_df.select(*key_cols, "first.*", "copies")


def duplicate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each duplicate entry and its first occurrence within the extract."""
    return find_duplicate_positions(
        _read_all_facts(spark, data_dir), ENTRY_KEY, PULL_KEYS, "seq"
    )


def sorted_pages(
    spark: SparkSession, data_dir: str, page_size: int = REPORT_PAGE_SIZE
) -> DataFrame:
    """Sort the latest extract by start time and split it into report pages."""
    facts_df = flatten(
        LandingZone(spark, data_dir).newest("time_entries"), ["seq"]
    ).select("seq", ENTRY_KEY, "start_time")
    paginated_df = paginate(facts_df, [asc_nulls_last("start_time"), "seq"], page_size)
    return paginated_df.select("seq", "page_no", "pos", ENTRY_KEY, "start_time")


def first_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract's first billable and first non-billable entry, before and after flattening."""
    return get_billable_flag_examples(
        LandingZone(spark, data_dir).table("time_entries")
    )


def billable_diagnostic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the billable flag from the raw pages to the facts, logging two examples per extract."""
    summary_df = summarize_billable_flags(
        report_entries(LandingZone(spark, data_dir).table("report_pages"))
    )
    # Collect the summary (one row per extract) to avoid parsing every page again for the result.
    summary_table = summary_df.toArrow()
    for row in summary_table.sort_by("extract_no").to_pylist():
        for example in row["examples"]:
            log.info(
                "pull %d: %s is flattened to %s",
                row["extract_no"],
                example["raw"],
                example["fact"],
            )
    return spark.createDataFrame(summary_table.drop_columns("examples"))


def profile_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw extract: billable share, hours, duplicates, and distinct users, projects and ids."""
    return profile(_read_all_facts(spark, data_dir), PULL_KEYS)


def distinct_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each extract's distinct users and projects, sorted and numbered."""
    return list_users_and_projects(_read_all_facts(spark, data_dir), PULL_KEYS)


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries in each extract that match planner records from the same extract."""
    landing = LandingZone(spark, data_dir)
    people_df = person_lookup(landing.table("people"), PULL_KEYS)
    projects_df = project_lookup(landing.table("projects"), PULL_KEYS)
    return compute_link_coverage(
        _read_all_facts(spark, data_dir), Lookups(people_df, projects_df), PULL_KEYS
    )


def reconcile_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each extract's raw hours with the hours a load would store, flagging differences over 0.1."""
    return reconcile(_read_all_facts(spark, data_dir), PULL_KEYS)


def validate_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split raw entries into accepted and quarantined views, and return one row per rule violation."""
    warehouse = Warehouse(spark, out_dir)
    checked_df = with_rule_violations(
        LandingZone(spark, data_dir).table("time_entries")
    )
    status = when(size("broken_rules") > 0, "quarantined").otherwise("accepted")
    # Allow more concurrent writers than there are partition values, so tasks can write without sorting first.
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "3"):
        warehouse.replace(
            "checked_entries",
            checked_df.withColumn("verdict", status),
            ByColumn("verdict"),
        )
    for name in ("accepted", "quarantined"):
        query = f"SELECT * EXCEPT (verdict) FROM {{source}} WHERE verdict = '{name}'"
        warehouse.create_view(f"{name}_entries", "checked_entries", query)
    rule_name = explode("broken_rules").alias("rule_name")
    return warehouse.read("quarantined_entries").select(
        "seq", rule_name, "extract_no", ENTRY_KEY
    )


def recover_idless_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate ids to entries the sync drops for having no id, and return them as linked facts."""
    landing = LandingZone(spark, data_dir)
    raw_df = landing.table("time_entries")
    return landing.lookups().link(
        get_current_facts(with_surrogate_ids(raw_df.filter(entry_id(raw_df) == "")))
    )
