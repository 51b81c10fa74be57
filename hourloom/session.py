"""Spark session setup, required configuration and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CONCURRENT_JOBS = 16

RUNTIME_SETTINGS = {
    # Split skewed join partitions across tasks, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches and schema summaries have a few thousand groups per task; avoid the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # JSON objects may contain duplicate keys. The last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The JVM does not JIT-compile larger methods, so wide projections run better as several small ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A landed page can be close to 1 MB, so the default batch of 4,096 rows would not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Unlike legacy INT96, this encoding has column statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Registering partitions would otherwise list all their files to gather statistics that no query uses.
    "spark.sql.hive.gatherFastStats": "false",
    # Push filters down to the API data source so that only matching pages are requested.
    "spark.sql.python.filterPushdown.enabled": "true",
    # Streaming state grows with the input, so keep it on disk and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each state partition preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session without overriding any that are already set."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring its previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the one passed to `spark-submit`."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Recording the Python call site of every column expression makes plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Avoid recompiling the same generated code in runs with many tables or batches.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # No job adds classes to its session. Per-session class loaders would force each stream to recompile
        # its generated code, and make the compiler query the driver for every class lookup.
        "spark.sql.artifact.isolation.enabled": "false",
        # Adaptive query execution resends the full plan description to listeners after every stage.
        "spark.sql.ui.explainMode": "simple",
    }
    builder = SparkSession.builder.appName("hourloom").config(
        map=defaults | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> Generator[Any, None, None]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Results are yielded in the order of `actions`. On failure, actions that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    try:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)


def create_summary_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a job summary DataFrame with one row per table or field. Uses Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )
