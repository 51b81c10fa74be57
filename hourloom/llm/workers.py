"""Helpers for running numpy code on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def slices(values: pa.Array, size: int, row_cost: int = 16) -> Iterator[slice]:
    """Split a string or binary array into row slices of about `size` bytes, including `row_cost` overhead per row."""
    row_bytes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + row_cost
    )
    slice_ids = (np.cumsum(row_bytes) - row_bytes) // size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def make_batched_udf(
    func: Callable[..., Iterable],
    return_type: str,
    size: int = 4 << 20,
    row_cost: int = 16,
) -> Callable[..., Column]:
    """Create an Arrow UDF from `func`, which takes one list per argument and returns one value per row.

    To bound task memory, `func` is called on slices of each batch, sized by the first argument.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns):
        chunks = [
            pa.array(
                list(func(*(values[row_slice].to_pylist() for values in columns))),
                arrow_type,
            )
            for row_slice in slices(columns[0], size, row_cost)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(process_batch, spark_type)
