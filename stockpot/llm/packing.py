"""Pack documents into sequences using bounded-space best-fit bin packing (Csirik and Johnson 2001)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpot.functions.arrays import concatenated_ranges, list_parent_indices
from stockpot.functions.tokens import END_OF_TEXT_ID, resolve_vocabulary_path
from stockpot.llm.corpus import select_id_and_text
from stockpot.llm.token_ids import (
    TOKENIZE_SLICE_BYTES,
    slice_ids_to_binary,
    tokenize_with_end_id,
)
from stockpot.llm.words import map_text_batches
from stockpot.operators.partitioning import estimate_input_bytes, get_shuffle_partitions

# A lane is a logical partition with its own packer. Each receives the partial chunks of about this many documents.
_DOCUMENTS_PER_LANE = 2**12
# Chunks that fill a sequence need no packing, so they are spread across a fixed number of additional lanes.
_FULL_LANES = 2**16
_TASK_INPUT_BYTES = 2**25


class BestFitPacker:
    """An online best-fit bin packer that keeps at most ``max_open`` bins open.

    Bit ``n`` of a bitset is set if some open bin has ``n`` free slots, so the best fit for a length is the lowest set
    bit at or above it. If no bin fits and the open bin limit is reached, the fullest bin (lowest set bit) is closed.
    """

    def __init__(self, capacity: int, max_open: int):
        self.capacity, self.max_open = capacity, max_open
        self.started = self.open = 0
        self._bitset = 0
        self._bins: dict[int, list[int]] = defaultdict(list)

    def _take_fullest(self, min_free: int) -> tuple[int, int]:
        candidate_bits = self._bitset >> min_free
        free = min_free + (candidate_bits & -candidate_bits).bit_length() - 1
        bin_id = self._bins[free].pop()
        if not self._bins[free]:
            self._bitset ^= 1 << free
        self.open -= 1
        return bin_id, free

    def place(self, length: int) -> tuple[int, int]:
        """Permanently assign an item to a bin. Return the bin ID and the item's offset within the bin."""
        if self._bitset >> length:
            bin_id, free = self._take_fullest(length)
        else:
            if self.open == self.max_open and length < self.capacity:
                self._take_fullest(1)
            bin_id, free = self.started, self.capacity
            self.started += 1
        if free > length:
            self._bins[free - length].append(bin_id)
            self._bitset |= 1 << (free - length)
            self.open += 1
        return bin_id, self.capacity - free


def _tokenize_and_chunk(
    batch: pa.RecordBatch, capacity: int, tokenizer_path: str, end_id: int
) -> dict:
    token_ids, token_counts = tokenize_with_end_id(
        batch["text"], tokenizer_path, end_id, "<u4"
    )
    chunk_counts = -(-token_counts // capacity)
    doc_indices = list_parent_indices(chunk_counts)
    chunk_indices = concatenated_ranges(np.zeros_like(chunk_counts), chunk_counts)
    ends = (
        token_counts[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "piece": chunk_indices.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
        "ids": slice_ids_to_binary(token_ids, np.cumsum(lengths) - lengths),
    }


def _pack_lanes(
    batches: Iterator[pa.RecordBatch], capacity: int, open_bins: int
) -> Iterator[pa.RecordBatch]:
    current_lane = packer = None
    for batch in batches:
        sequence_ids, offsets = np.empty((2, len(batch)), np.int64)
        for row, (lane, length) in enumerate(
            zip(batch["lane"].tolist(), batch["length"].tolist())
        ):
            if lane != current_lane:
                current_lane = lane
                packer = BestFitPacker(capacity, open_bins)
            bin_id, offsets[row] = packer.place(length)
            sequence_ids[row] = lane << 32 | bin_id
        packed_batch = batch.drop_columns("lane").append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        yield packed_batch.append_column("offset", pa.array(offsets))


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    open_bins: int = 1024,
    tokenizer_path: str | None = None,
    end_id: int = END_OF_TEXT_ID,
    payload: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Pack each document's token IDs, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first chunk holds the remainder and the rest are full.
    Chunks are hash-partitioned into lanes, and a :class:`BestFitPacker` packs each lane one chunk at a time. It receives
    them in runs of about twice ``open_bins`` chunks, each sorted longest first so that short chunks fill the gaps.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length``, ``ids`` (32-bit little-endian), ``sequence_id`` and ``offset``. ``payload`` replaces ``ids`` with columns
    computed from it before the shuffle. The result does not depend on the input partitioning. A null or empty text
    becomes the single token ``end_id``. Input rows are handled as in ``deduplicate_by_id``, other columns are ignored,
    and empty input returns no rows.
    """
    if min(capacity, open_bins) < 1:
        raise ValueError("There must be an open bin with room for a token")
    docs = select_id_and_text(docs)
    num_docs = max(1, docs.count())
    num_lanes = -(-num_docs // _DOCUMENTS_PER_LANE)
    runs_per_lane = -(-num_docs // (num_lanes * 2 * open_bins))
    chunk_batch = partial(
        _tokenize_and_chunk,
        capacity=capacity,
        tokenizer_path=tokenizer_path or resolve_vocabulary_path(),
        end_id=end_id,
    )
    chunks_df = map_text_batches(
        docs,
        chunk_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
        TOKENIZE_SLICE_BYTES,
    )
    if payload is not None:
        chunks_df = chunks_df.select(
            *chunks_df.columns[:-1],
            *(column.alias(name) for name, column in payload.items()),
        )
    chunk_hash = "xxhash64(doc_id, piece)"
    lane = F.expr(
        f"int(if(length < {capacity}, pmod({chunk_hash}, {num_lanes}), {num_lanes} + pmod({chunk_hash}, {_FULL_LANES})))"
    )
    # Use one task per lane, or more when documents are so long that full chunks make up most of the data.
    num_tasks = max(num_lanes, (estimate_input_bytes(docs) or 0) // _TASK_INPUT_BYTES)
    return (
        chunks_df.withColumn("lane", lane)
        .repartitionById(
            min(num_tasks, get_shuffle_partitions(docs.sparkSession)), "lane"
        )
        .sortWithinPartitions(
            "lane",
            F.expr(f"pmod(hash(doc_id), {runs_per_lane})"),
            F.desc("length"),
            "doc_id",
            "piece",
        )
        .mapInArrow(
            partial(_pack_lanes, capacity=capacity, open_bins=open_bins),
            f"{chunks_df.schema.toNullable().toDDL()}, sequence_id bigint, offset bigint",
        )
    )


def assemble_sequences(chunks_df: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        chunks_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
