"""Checkpointing of intermediate tables to shared storage, and bounded sampling."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, shiftrightunsigned, xxhash64

from hourloom.session import configure, setting
from hourloom.storage import (
    brief_scratch_folder,
    materialize,
    materialize_measured,
    scratch_folder,
)

# Directory for intermediate checkpoints that are only needed until the enclosing result is saved.
_CHECKPOINT_DIR: ContextVar[str | None] = ContextVar("work_folder", default=None)


def _shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    return setting(
        configure(spark),
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    )


def checkpoint_step(rows: DataFrame) -> DataFrame:
    """Write the rows under `spark.checkpoint.dir` and return them as a scan.

    Nothing can need the step's shuffle files after that, so Spark is told to free them at once.
    """
    with _shuffle_cleanup(rows.sparkSession):
        return materialize(rows, _CHECKPOINT_DIR.get())


@contextmanager
def brief_step(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `checkpoint_step`, but delete the checkpoint when the context exits."""
    with brief_scratch_folder(rows.sparkSession, "step") as folder:
        with _shuffle_cleanup(rows.sparkSession):
            checkpointed = materialize(rows, folder)
        yield checkpointed


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `checkpoint_step`, but also return the given aggregate metrics and `n_rows`."""
    with _shuffle_cleanup(rows.sparkSession):
        return materialize_measured(
            rows, _CHECKPOINT_DIR.get(), n_rows=count("*"), **metrics
        )


def checkpoint_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Like `checkpoint_step`, but bucket by `key` so that joins on it only shuffle the other side."""
    spark = rows.sparkSession
    table = f"step_{uuid.uuid4().hex}"
    with _shuffle_cleanup(spark):
        writer = rows.write.bucketBy(
            int(spark.conf.get("spark.sql.shuffle.partitions")), key
        )
        writer.saveAsTable(
            table,
            "parquet",
            path=f"{_CHECKPOINT_DIR.get() or scratch_folder(spark, 'step')}/{table}",
        )
    checkpointed = spark.table(table)
    # The scan has already resolved the bucket spec, and dropping an external table leaves its files in place.
    spark.sql(f"DROP TABLE {table}")
    return checkpointed


def checkpoint_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of `compute`, then delete the intermediate checkpoints it created."""
    with brief_scratch_folder(spark, "work") as folder:
        reset_token = _CHECKPOINT_DIR.set(folder)
        try:
            rows = compute()
        finally:
            _CHECKPOINT_DIR.reset(reset_token)
        return checkpoint_step(rows)


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def bounded_sample(
    rows: DataFrame, total_rows: int, max_rows: int, key: str
) -> DataFrame:
    """Deterministically sample at most `max_rows` out of `total_rows` by hashing the unique `key`."""
    candidates = rows.filter(
        deterministic_uniform(key) * total_rows < 2 * max_rows + 64
    )
    return candidates.orderBy(deterministic_uniform(key), key).limit(max_rows)
