"""Moving between Arrow columns, NumPy arrays and rows inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_ROWS, BATCH_BYTES = 4096, 2**23


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of batches with narrow columns."""
    return (row for batch in batches for row in batch.to_pylist())


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Gather rows into batches that hold a bounded number of them and of binary bytes. Absent values are null."""
    gathered, size = [], 0
    for row in rows:
        gathered.append(row)
        size += sum(len(value) for value in row.values() if isinstance(value, bytes))
        if len(gathered) == BATCH_ROWS or size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(gathered, schema)
            gathered, size = [], 0
    if gathered:
        yield pa.RecordBatch.from_pylist(gathered, schema)


def chunked_arrow_udf(
    compute: Callable[..., pa.Array], result_type: str, rows: int
) -> Callable[..., Column]:
    """An Arrow UDF that works through each batch a few ``rows`` at a time, which keeps temporary arrays small."""

    def in_slices(*columns: pa.Array) -> pa.Array:
        slices = (
            [column.slice(start, rows) for column in columns]
            for start in range(0, len(columns[0]), rows)
        )
        return pa.concat_arrays([compute(*part) for part in slices])

    in_slices.__name__ = compute.__name__.strip("_")
    return F.arrow_udf(in_slices, result_type)


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return np.asarray(pc.list_flatten(lists)).reshape(-1, width)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Cut flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The length of each list. None may be null."""
    return np.asarray(pc.list_value_length(lists)).astype(np.int64)


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of flattened lists, the number of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)`` for each pair, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
