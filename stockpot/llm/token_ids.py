"""Tokenize a batch of documents into a flat array of token ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stockpot.functions.tokens import load_tokenizer

# Repeated words in a slice cost nothing to tokenize, so larger slices are faster. Memory use is 16x the slice size.
TOKENIZE_SLICE_BYTES = 2**22


def tokenize_with_end_id(
    texts: pa.Array, tokenizer_path: str, end_id: int, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with ``end_id`` appended to each text, and the number of ids per text."""
    encoded = load_tokenizer(tokenizer_path).encode(texts)
    offsets = np.asarray(encoded.offsets, np.int64)
    return (
        np.insert(np.asarray(encoded.values).astype(dtype), offsets[1:], end_id),
        np.diff(offsets) + 1,
    )


def slice_ids_to_binary(ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``ids`` at ``starts`` into an Arrow binary array without copying the data."""
    offsets = np.append(starts, len(ids)).astype(np.int64) * ids.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )
