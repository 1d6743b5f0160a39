"""Blocked Bloom filters (Putze, Sanders and Singler 2007) over a vocabulary, sharded by word length.

Each word sets a few bits in a single 64-bit block, so a lookup takes one memory access. The filters are concatenated
and sent to tasks in segments with a bounded number of blocks, regardless of the vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpot.llm.words import mix

BITS_PER_WORD = 32
BLOCKS_PER_SEGMENT = 2**22

# Words of this length or longer share the last shard.
_LAST_SHARD = 64
# Precomputed masks of four random bits each. Every word sets the bits of two masks.
_BIT_MASKS = np.bitwise_or.reduce(
    np.uint64(1) << mix(np.arange(2**14, dtype=np.uint64)).reshape(-1, 4) % 64, axis=1
)


def _get_blocks_and_masks(
    shard_offsets: np.ndarray, keys: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's block index and bit mask. A shard spans the blocks from its offset up to the next offset."""
    hashes = mix(keys)
    shards = np.minimum(lengths, _LAST_SHARD)
    block_indices = shard_offsets[shards] + (
        (hashes >> 32) * np.diff(shard_offsets)[shards] >> 32
    )
    signed_hashes = hashes.view(np.int64)
    return (
        block_indices,
        _BIT_MASKS[signed_hashes & 4095] | _BIT_MASKS[signed_hashes >> 12 & 4095],
    )


@dataclass(frozen=True)
class BloomFilterSegment:
    """A range of filter blocks starting at ``first``, followed by an empty sentinel block for out-of-range lookups."""

    starts: np.ndarray
    first: int
    blocks: np.ndarray

    def covers(self, length: Column) -> Column:
        """Return whether this segment overlaps the shard for the given word length."""
        shard_range = (
            np.searchsorted(
                self.starts,
                [self.first, self.first + len(self.blocks) - 2],
                side="right",
            )
            - 1
        )
        return F.least(length, F.lit(_LAST_SHARD)).between(*shard_range.tolist())

    def might_hold(self, keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Test membership. A vocabulary word matches in exactly one segment; false positives are rare."""
        block_indices, masks = _get_blocks_and_masks(self.starts, keys, lengths)
        # The subtraction is unsigned, so indices before this segment wrap around and are also clamped to the sentinel.
        local_indices = np.minimum(
            block_indices - np.uint64(self.first), len(self.blocks) - 1
        )
        return self.blocks[local_indices.view(np.int64)] & masks == masks


def build_filter_segments(
    words_df: DataFrame,
    bits_per_word: int = BITS_PER_WORD,
    wave_blocks: int = BLOCKS_PER_SEGMENT,
) -> Iterator[BloomFilterSegment]:
    """Yield filter segments for rows with a 64-bit ``key`` and a ``length``. Each is computed lazily in Spark."""
    word_counts = dict(
        words_df.groupBy(F.least("length", F.lit(_LAST_SHARD))).count().collect()
    )
    shard_sizes = [
        1 + word_counts.get(shard, 0) * bits_per_word // 64
        for shard in range(_LAST_SHARD + 1)
    ]
    shard_offsets = np.cumsum([0, *shard_sizes], dtype=np.uint64)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_indices, masks = _get_blocks_and_masks(
                shard_offsets,
                np.asarray(batch["key"]).view(np.uint64),
                np.asarray(batch["length"]),
            )
            yield pa.record_batch(
                {"block": block_indices.view(np.int64), "bits": masks.view(np.int64)}
            )

    for first_block in range(0, sum(shard_sizes), wave_blocks):
        segment = BloomFilterSegment(
            shard_offsets,
            first_block,
            np.zeros(min(wave_blocks, sum(shard_sizes) - first_block) + 1, np.uint64),
        )
        block_bits = (
            words_df.filter(segment.covers(F.col("length")))
            .select("key", "length")
            .mapInArrow(assign_blocks, "block bigint, bits bigint")
            .filter(F.col("block").between(first_block, first_block + wave_blocks - 1))
            .groupBy("block")
            .agg(F.bit_or("bits").alias("bits"))
            .toArrow()
        )
        segment.blocks[np.asarray(block_bits["block"]) - first_block] = np.asarray(
            block_bits["bits"]
        ).view(np.uint64)
        yield segment
