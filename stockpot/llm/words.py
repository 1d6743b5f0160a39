"""Tokenize and hash the texts in an Arrow batch, in slices of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpot.functions.arrays import list_parent_indices
from stockpot.session import ship_package

SLICE_BYTES = 2**21

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def slice_by_size(sizes: np.ndarray, slice_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose ``sizes`` sum to roughly ``slice_size`` each."""
    starts = np.unique((np.cumsum(sizes) - sizes) // slice_size, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_by_bytes(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Split ``texts`` into contiguous slices of roughly ``slice_bytes`` each, keeping every text whole."""
    return slice_by_size(np.asarray(pc.binary_length(texts), np.int64), slice_bytes)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``df`` in slices of roughly ``slice_bytes`` of text and return the columns it produces."""

    def map_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch(func(batch[part]))
                for part in slice_by_bytes(batch["text"], slice_bytes)
            )

    ship_package(df.sparkSession)
    return df.mapInArrow(map_slices, schema)


def text_udf(
    func: Callable[..., dict], schema: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that takes a non-null text column, plus any other columns, and returns a struct."""

    def map_slices(*columns: pa.Array) -> pa.Array:
        parts = (
            [column[part] for column in columns]
            for part in slice_by_bytes(columns[0], slice_bytes)
        )
        return pa.concat_arrays(
            [pa.record_batch(func(*part)).to_struct_array() for part in parts]
        )

    return F.arrow_udf(map_slices, schema)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values + _GOLDEN
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def hash_pairs(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with the corresponding value into an order-sensitive hash."""
    return mix(hashes * _GOLDEN + values.astype(np.uint64, copy=False))


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts as a flat array. Text ``i`` has the words ``flat[offsets[i]:offsets[i + 1]]``."""

    flat: pa.Array
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts into words on ASCII whitespace. The texts must not be null."""
        parts = pc.ascii_split_whitespace(texts)
        is_word = np.asarray(pc.binary_length(parts.values)) > 0
        offsets = np.asarray(parts.offsets)
        flat = parts.values if is_word.all() else parts.values.filter(is_word)
        return cls(flat, offsets - np.searchsorted(np.flatnonzero(~is_word), offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return list_parent_indices(self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.flat))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.flat.cast(pa.binary()).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[encoded.indices]

    def window_hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of the ``size``-word window starting at each word, truncated at the end of its text."""
        hashes = self.hashes()
        remaining = self.remaining()
        windows = hashes.copy()
        for shift in range(1, size):
            windows *= _GOLDEN
            windows[:-shift] += np.where(remaining[:-shift] > shift, hashes[shift:], 0)
        return mix(windows)
