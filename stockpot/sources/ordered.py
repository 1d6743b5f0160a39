"""Read key ranges from a sorted Parquet table without Spark or a full scan."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from stockpot.sources.files import list_dir, resolve_file_system


class _FooterStats(NamedTuple):
    """Parquet footer metadata, with the minimum and maximum key of each row group."""

    metadata: pq.FileMetaData
    lows: list[int]
    highs: list[int]


def _open_parquet(uri: str, metadata: pq.FileMetaData | None = None) -> pq.ParquetFile:
    file_system, path = resolve_file_system(uri)
    return pq.ParquetFile(path, filesystem=file_system, metadata=metadata)


def _read_footer(uri: str, key: str) -> _FooterStats:
    with _open_parquet(uri) as file:
        metadata = file.metadata
    # Accessing metadata.schema would create a reference cycle that only the garbage collector can free.
    key_index = pq.ParquetSchema(metadata).names.index(key)
    key_stats = [
        metadata.row_group(row_group).column(key_index).statistics
        for row_group in range(metadata.num_row_groups)
    ]
    return _FooterStats(
        metadata, [stats.min for stats in key_stats], [stats.max for stats in key_stats]
    )


_read_footer_cached = lru_cache(maxsize=64)(_read_footer)


@lru_cache(maxsize=2**16)
def _read_max_key(uri: str, key: str) -> int:
    """Return the maximum key in a file, or -1 if it is empty. Only the first file of a table can be empty."""
    return max(_read_footer(uri, key).highs, default=-1)


class SortedTable:
    """Reader for a Parquet table that Spark wrote sorted by a non-negative integer ``key``.

    The part files are in key order, so two binary searches over the footer statistics locate the row groups for a key.
    Recently used footers are cached for later lookups, unless ``read_once`` is set.
    """

    def __init__(self, folder: str, key: str, read_once: bool = False):
        names = [name for name in list_dir(folder) if name.startswith("part-")]
        names.sort(key=lambda name: (int(name.split("-")[1]), len(name), name))
        self._files = [f"{folder}/{name}" for name in names]
        self._key = key
        self._read_once = read_once

    @property
    def end(self) -> int:
        """The exclusive upper bound of the table's keys (maximum key + 1)."""
        return _read_max_key(self._files[-1], self._key) + 1

    def read(self, start: int = 0, stop: float = math.inf) -> Iterator[pa.Table]:
        """Yield the rows with keys in ``[start, stop)`` in key order, one row group at a time."""
        for file_index in range(
            bisect_left(self._files, start, key=partial(_read_max_key, key=self._key)),
            len(self._files),
        ):
            footer = (_read_footer if self._read_once else _read_footer_cached)(
                self._files[file_index], self._key
            )
            with _open_parquet(self._files[file_index], footer.metadata) as file:
                for row_group in range(
                    bisect_left(footer.highs, start), bisect_left(footer.lows, stop)
                ):
                    rows = file.read_row_group(row_group, use_threads=False)
                    start_row, stop_row = (
                        rows[self._key]
                        .to_numpy()
                        .searchsorted([start, min(stop, footer.highs[row_group] + 1)])
                    )
                    if start_row < stop_row:
                        yield rows[start_row:stop_row]
            if _read_max_key(self._files[file_index], self._key) >= stop:
                return
