"""Split CSV files with quoted line breaks into byte ranges that can be read in parallel.

A range owns the lines that start in it, but cannot tell whether its first line continues a quoted field. The first pass
therefore computes its record count and final quote state for both cases. A prefix scan over these summaries gives each
range its actual initial state and first record number, and the second pass reads the records. No CSV text is shuffled.
"""

from __future__ import annotations

import codecs
import io
import math
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stockpot.functions.arrays import iter_rows, to_record_batches
from stockpot.operators.partitioning import get_shuffle_partitions
from stockpot.sources.files import open_file, resolve_file_system
from stockpot.sources.listing import repartition_by_path
from stockpot.storage import materialize

MIN_RANGE_BYTES, MAX_RANGE_BYTES = 2**14, 2**27

_BLOCK_BYTES = 2**21
# Compressed files are not splittable, so each is read as a single range.
_COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".zst", ".lz4")
_QUOTE, _COMMA, _RETURN, _LINE_FEED = b'",\r\n'
_RECORD_SCHEMA = pa.schema(
    {"file_no": pa.int64(), "record_no": pa.int64(), "record": pa.binary()}
)


def _iter_line_blocks(uri: str, start: int, stop: float) -> Iterator[bytes]:
    """Yield the complete lines that start in the byte range ``[start, stop)``, in blocks of a few megabytes."""
    file_system, path = resolve_file_system(uri)
    is_compressed = uri.endswith(_COMPRESSED_EXTENSIONS)
    with (
        io.BufferedReader(file_system.open_input_stream(path))
        if is_compressed
        else open_file(uri)
    ) as stream:
        position, stop = start and stream.seek(start - 1), (
            math.inf if is_compressed else stop
        )
        while start and position < stop and (skipped := stream.readline(_BLOCK_BYTES)):
            position += len(skipped)
            if skipped.endswith(b"\n"):
                break
        while position < stop and (
            block := stream.read(min(_BLOCK_BYTES, stop - position))
        ):
            block += b"" if block.endswith(b"\n") else stream.readline()
            lines = block if position else block.removeprefix(codecs.BOM_UTF8)
            yield lines if lines.endswith(b"\n") else lines + b"\r\n"
            position += len(block)


class _LineBlock:
    """Line boundaries and quote states of a block.

    In each matrix, row 0 assumes the block starts outside quotes and row 1 assumes it starts inside.
    """

    def __init__(self, block: bytes):
        data = np.frombuffer(block, np.uint8)
        self.ends = np.flatnonzero(data == _LINE_FEED) + 1
        self.end_quoted = self._quoted_at_ends(data)
        lengths = np.diff(self.ends, prepend=0)
        is_empty = lengths == 1 + (data[self.ends - lengths] == _RETURN)
        self.start_record = (
            ~np.column_stack([[False, True], self.end_quoted[:, :-1]]) & ~is_empty
        )

    def _quoted_at_ends(self, data: np.ndarray) -> np.ndarray:
        """Return whether each line ends inside quotes, for both initial states.

        Only odd-length runs of quotes matter. A run after a separator toggles the state; any other resets it to unquoted.
        """
        quote_offsets = np.flatnonzero(data == _QUOTE)
        run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
        odd_runs = quote_offsets[
            run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
        ]
        is_toggle = np.isin(data[odd_runs - 1], (_COMMA, _LINE_FEED))
        runs_before_end = np.searchsorted(odd_runs, self.ends)
        last_reset = np.maximum.accumulate(
            np.arange(len(odd_runs) + 1) * np.append(False, ~is_toggle)
        )[runs_before_end]
        in_quotes = (runs_before_end - last_reset) % 2 == 1
        return np.array([in_quotes, in_quotes ^ (last_reset == 0)])


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each range's record ``counts`` and final quote ``states``, indexed by initial state (0 unquoted, 1 quoted)."""

    def scan_range(uri: str, start: int, stop: int) -> list[np.ndarray]:
        counts = np.zeros(2, np.int64)
        states = np.arange(2)
        for lines in map(_LineBlock, _iter_line_blocks(uri, start, stop)):
            counts += lines.start_record[states].sum(axis=1)
            states = lines.end_quoted[states, -1].astype(np.int64)
        return [counts, states]

    for batch in batches:
        counts, states = zip(
            *(
                scan_range(row["path"], row["start"], row["stop"])
                for row in batch.to_pylist()
            )
        )
        yield batch.append_column("counts", pa.array(counts)).append_column(
            "states", pa.array(states)
        )


def _iter_records(uri: str, start: int, state: int) -> Iterator[bytes]:
    """Yield the records that begin at or after byte ``start``, without line terminators.

    A final record that is truncated inside quotes is also yielded.
    """
    fragments, owns_record = [], not state
    for block in _iter_line_blocks(uri, start, math.inf):
        lines = _LineBlock(block)
        boundaries = [0, *lines.ends[~lines.end_quoted[state]].tolist()]
        for begin, end in pairwise(boundaries):
            if owns_record and (
                record := b"".join([*fragments, block[begin : end - 1]]).removesuffix(
                    b"\r"
                )
            ):
                yield record
            fragments, owns_record = [], True
        fragments.append(block[boundaries[-1] :])
        state = int(lines.end_quoted[state, -1])
    if state and owns_record:
        yield b"".join(fragments)


def plan_ranges(files_df: DataFrame, range_bytes: int | None = None) -> DataFrame:
    """Split files (``file_no, path, size_bytes``) into byte ranges, keeping those in which a record starts.

    Each range has a ``start`` offset, the quote ``state`` at that offset, a count of ``records`` and ``first_no``, the
    zero-based index of its first record in the file. By default a file gets about one range per shuffle partition.
    """
    even_split_sql = (
        f"1 + size_bytes div {get_shuffle_partitions(files_df.sparkSession)}"
    )
    step = (
        range_bytes
        or f"least({MAX_RANGE_BYTES}, greatest({MIN_RANGE_BYTES}, {even_split_sql}))"
    )
    max_start_sql = f"if('.' || substring_index(path, '.', -1) IN {_COMPRESSED_EXTENSIONS}, 0, size_bytes)"
    starts_df = files_df.selectExpr(
        "file_no",
        "path",
        f"{step} AS step",
        f"explode(sequence(0L, {max_start_sql}, {step})) AS start",
    )
    ranges_df = repartition_by_path(
        starts_df.selectExpr("file_no", "path", "start", "start + step AS stop"),
        "start",
    )
    preceding_window = "OVER (PARTITION BY file_no ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    # A range toggles the quote state, preserves it, or resets it to a fixed value. A reset cancels all earlier toggles.
    return materialize(
        ranges_df.mapInArrow(
            _scan_ranges,
            f"{ranges_df.schema.toDDL()}, counts array<bigint>, states array<bigint>",
        )
        .withColumn("flips", F.expr(f"coalesce(sum(states[0]) {preceding_window}, 0)"))
        .withColumn(
            "voided",
            F.expr(
                f"coalesce(max(if(states[0] = states[1], flips, 0)) {preceding_window}, 0)"
            ),
        )
        .withColumn("state", F.expr("int((flips - voided) % 2)"))
        .selectExpr("file_no", "path", "start", "state", "counts[state] AS records")
        .withColumn("first_no", F.expr(f"coalesce(sum(records) {preceding_window}, 0)"))
        .where("records > 0")
    )


def read_ranges(ranges_df: DataFrame) -> DataFrame:
    """Read planned ranges as rows of ``file_no``, ``record_no`` and raw ``record`` bytes, skipping empty lines."""

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for byte_range in iter_rows(batches):
            records = islice(
                _iter_records(
                    byte_range["path"], byte_range["start"], byte_range["state"]
                ),
                byte_range["records"],
            )
            for record_no, record in enumerate(records, byte_range["first_no"]):
                yield {
                    "file_no": byte_range["file_no"],
                    "record_no": record_no,
                    "record": record,
                }

    schema = from_arrow_schema(_RECORD_SCHEMA)
    return repartition_by_path(ranges_df, "start").mapInArrow(
        lambda batches: to_record_batches(read_records(batches), _RECORD_SCHEMA), schema
    )


def read_first_records(ranges_df: DataFrame) -> DataFrame:
    """Read only the first record of each file, with the same schema as :func:`read_ranges`."""
    return read_ranges(ranges_df.where("first_no = 0").withColumn("records", F.lit(1)))
