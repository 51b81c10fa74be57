"""Adapters between the library's readers and Spark's Python data source API."""

from __future__ import annotations

import uuid
from abc import abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import StructType

import hourloom
from hourloom.session import configure

Offset = dict[str, Any]


class PullStreamReader(DataSourceStreamReader):
    """Base class for stream readers that process one pull per micro-batch.

    The offset identifies the last pull consumed and is initially empty. Spark stores offsets in the
    checkpoint. After a restart it first replans the last batch, which tells the reader where to resume.
    """

    _taken: Offset | None = None

    @abstractmethod
    def following(self, offset: Offset) -> Offset | None:
        """Return the offset of the next pull, or None if none is available yet."""

    @abstractmethod
    def work(self, end: Offset) -> Sequence[Any]:
        """Return one input partition value per task for the pull at offset `end`."""

    def initialOffset(self) -> Offset:
        return {}

    def latestOffset(self) -> Offset:
        current_offset = self._taken or self.initialOffset()
        return self.following(current_offset) or current_offset

    def partitions(self, start: Offset, end: Offset) -> Sequence[InputPartition]:
        self._taken = end
        return (
            [] if start == end else [InputPartition(value) for value in self.work(end)]
        )


def load(
    spark: SparkSession,
    reader: DataSourceReader | DataSourceStreamReader,
    output_schema: StructType,
) -> DataFrame:
    """Register the reader as a data source and load it as a batch or streaming DataFrame.

    Each reader gets its own data source because it holds user-supplied functions, which cannot be passed
    as string options.
    """
    source_name = f"hourloom_{uuid.uuid4().hex}"

    class Source(DataSource):
        @classmethod
        def name(cls):
            return source_name

        def schema(self):
            return output_schema

        def reader(self, schema):
            return reader

        streamReader = reader

    # Serialize the reader's code with the tasks so that executors do not need the package installed.
    cloudpickle.register_pickle_by_value(hourloom)
    configure(spark).dataSource.register(Source)
    return (
        (spark.readStream if isinstance(reader, DataSourceStreamReader) else spark.read)
        .format(source_name)
        .load()
    )
