"""Export facts as JSON Lines, partitioned by month and billable flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hourloom.entries.facts import FACT_SCHEMA
from hourloom.functions.times import ISO_TIMESTAMP_FORMAT, format_year_month
from hourloom.storage import FileSystem

_JSON_OPTIONS = {
    "timestampFormat": ISO_TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def export_by_month(facts: DataFrame, export_dir: str) -> None:
    """Write `<export_dir>/entry_month=<YYYY-MM>/billable=<flag>`, overwriting the months present in `facts`.

    Spark's dynamic partition overwrite would leave stale data in a `billable` partition that no longer has
    any entries. Files are therefore written to a staging directory and swapped in one whole month at a time.
    Replaced data is kept under `_history`, which readers skip.
    """
    fs = FileSystem(facts.sparkSession, export_dir)
    work_dir = fs.new_folder(f"{export_dir}/_history", "export").path
    is_billable = col("is_billable").eqNullSafe(True)
    export_df = facts.withColumns(
        {"entry_month": format_year_month("date"), "billable": is_billable}
    )
    export_df.write.options(**_JSON_OPTIONS).partitionBy(
        "entry_month", "billable"
    ).json(f"{work_dir}/new")

    for name in fs.children(f"{work_dir}/new"):
        if name.startswith("entry_month="):
            if fs.exists(f"{export_dir}/{name}"):
                fs.move(f"{export_dir}/{name}", f"{work_dir}/{name}")
            fs.move(f"{work_dir}/new/{name}", f"{export_dir}/{name}")


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read exported facts with their partition columns, failing on malformed lines."""
    reader = spark.read.schema(f"{FACT_SCHEMA}, entry_month string, billable boolean")
    return reader.options(mode="FAILFAST", **_JSON_OPTIONS).json(export_dir)
