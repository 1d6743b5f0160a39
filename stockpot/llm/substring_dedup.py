"""Substring deduplication: remove passages that already appear in an earlier document."""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.functions.arrays import (
    concatenated_ranges,
    list_lengths,
    list_parent_indices,
)
from stockpot.llm.corpus import ASCII_WHITESPACE, select_id_and_text
from stockpot.llm.recompression import compute_window_anchors
from stockpot.llm.words import TokenizedTexts, map_text_batches
from stockpot.operators.partitioning import salted_join
from stockpot.storage import Store, materialize, temporary_tables

# A span is the text covered by ``windows`` consecutive sliding windows, beginning at word index ``start``.
_SPAN_SCHEMA = "doc_id bigint, start int, windows int, high bigint, low bigint"
_DIGEST_COLUMNS = ["high", "low"]
_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_WORD_AND_SPACE = re.compile(f"[^{ASCII_WHITESPACE}]+[{ASCII_WHITESPACE}]*")


def _hash_spans(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    doc_idx: np.ndarray,
    starts: np.ndarray,
    windows: np.ndarray,
    window: int,
) -> dict:
    """Return the spans beginning at the batch word indices ``starts``, each with both halves of its 128-bit digest."""
    text = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words.flat)], words.flat), " "
    )[0].as_buffer()
    byte_offsets = np.append(0, np.cumsum(np.asarray(pc.binary_length(words.flat)) + 1))
    slices = map(
        slice,
        byte_offsets[starts].tolist(),
        (byte_offsets[starts + windows + window - 1] - 1).tolist(),
    )
    digests = np.frombuffer(
        b"".join(
            map(xxhash.xxh3_128_digest, map(text.to_pybytes().__getitem__, slices))
        ),
        np.int64,
    )
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "start": (starts - words.offsets[doc_idx]).astype(np.int32),
        "windows": windows.astype(np.int32),
        "high": digests[::2],
        "low": digests[1::2],
    }


def _build_anchored_spans(batch: pa.RecordBatch, window: int) -> dict:
    """Group all windows in the batch into spans of consecutive windows that share an anchor."""
    words = TokenizedTexts.split(batch["text"])
    starts = np.flatnonzero(words.remaining() >= window)
    anchors = compute_window_anchors(words.hashes(), window)[starts].view(np.int64)
    doc_idx = words.owners()[starts]
    span_idx = np.flatnonzero(
        (np.diff(anchors, prepend=0) != 0) | (np.diff(doc_idx, prepend=-1) != 0)
    )
    spans = _hash_spans(
        batch,
        words,
        doc_idx[span_idx],
        starts[span_idx],
        np.diff(span_idx, append=len(starts)),
        window,
    )
    return spans | {"anchor": anchors[span_idx]}


def _split_spans_into_windows(batch: pa.RecordBatch, window: int) -> dict:
    """Explode the spans in the batch's ``stretches`` column into single-window spans."""
    words = TokenizedTexts.split(batch["text"])
    spans = batch["stretches"].flatten()
    doc_idx = list_parent_indices(list_lengths(batch["stretches"]))
    counts = np.asarray(spans.field("windows"))
    starts = concatenated_ranges(
        words.offsets[doc_idx] + np.asarray(spans.field("start")), counts
    )
    return _hash_spans(
        batch, words, np.repeat(doc_idx, counts), starts, np.ones_like(starts), window
    )


def _join_first_doc_id(
    spans: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Return the spans whose ``key`` occurs in multiple documents, with the smallest such ``doc_id`` as ``first``.

    A left join also keeps the remaining spans, with a null ``first``.
    """
    doc_id_bounds = spans.groupBy(*key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_keys = materialize(doc_id_bounds.filter("first < last").drop("last"))
    return salted_join(spans, shared_keys, key, how, salt_by=["doc_id", "start"])


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(struct(start, windows))) AS stretches")
    )


def _find_duplicate_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return spans covering exactly the windows that also occur in a document with a smaller id."""
    spans = map_text_batches(
        docs,
        partial(_build_anchored_spans, window=window),
        f"{_SPAN_SCHEMA}, anchor bigint",
    )
    candidates = materialize(
        _join_first_doc_id(materialize(spans), ["anchor"]).drop("first")
    )
    # Exact copies of a whole span need no window-level check. The first document's span represents them from here on.
    candidates = _join_first_doc_id(candidates, _DIGEST_COLUMNS, "left")
    candidates = materialize(
        candidates.selectExpr(
            "doc_id", "start", "windows", "anchor", "doc_id > first AS copied"
        )
    )
    unresolved = _join_first_doc_id(candidates.filter("copied IS NOT TRUE"), ["anchor"])
    to_verify = docs.join(materialize(_group_spans_by_document(unresolved)), "doc_id")
    windows = materialize(
        map_text_batches(
            to_verify, partial(_split_spans_into_windows, window=window), _SPAN_SCHEMA
        )
    )
    duplicates = _join_first_doc_id(windows, _DIGEST_COLUMNS).filter("doc_id > first")
    return (
        candidates.filter("copied")
        .unionByName(duplicates, allowMissingColumns=True)
        .select("doc_id", "start", "windows")
    )


def _get_covered_word_ranges(
    spans: pa.ListScalar, window: int
) -> list[tuple[int, int]]:
    """Merge one document's sorted spans into disjoint ranges of word indices."""
    if not spans.is_valid:
        return []
    starts, windows = map(np.asarray, spans.values.flatten())
    ends = starts + windows + window - 1
    gaps = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
        )
    )


def _remove_word_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    if not ranges:
        return text
    words = _WORD_AND_SPACE.findall(text)
    bounds = [0, *(bound for pair in ranges for bound in pair), len(words)]
    return "".join(
        "".join(words[start:end]) for start, end in zip(bounds[::2], bounds[1::2])
    ).rstrip(ASCII_WHITESPACE)


def _remove_spans(batch: pa.RecordBatch, window: int) -> dict:
    removed_ranges = [
        _get_covered_word_ranges(spans, window) for spans in batch["stretches"]
    ]
    return {
        "doc_id": batch["doc_id"],
        "text": pa.array(
            map(_remove_word_ranges, batch["text"].to_pylist(), removed_ranges),
            pa.string(),
        ),
        "n_words": TokenizedTexts.split(batch["text"]).counts,
        "n_removed": [
            sum(end - start for start, end in ranges) for ranges in removed_ranges
        ],
        "removed": pa.array(removed_ranges, _RANGES_TYPE),
    }


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Recompression assigns each window a high-level symbol as its anchor, and identical windows are guaranteed to share
    one. The first shuffle therefore only compares anchors, ruling out windows whose anchor occurs in no other document.
    For shared anchors, 128-bit digests verify whole spans, falling back to individual windows only where the spans
    differ. No document pairs are generated. Windows are matched against the original input, and repeats within a
    single document are kept.

    Returns one row per document: ``doc_id``, the remaining ``text``, the input word count ``n_words``, ``n_removed``,
    and ``removed``, the half-open ranges of removed word indices. Retained words keep their trailing whitespace. Texts
    shorter than one window are unchanged, and null text becomes an empty string. Input rows are treated as in
    ``deduplicate_by_id``. Other columns are ignored, and empty input produces no rows.
    """
    if window < 1:
        raise ValueError("A window must hold a word")
    docs = select_id_and_text(docs)
    with temporary_tables(docs.sparkSession):
        duplicates = Store(docs.sparkSession).save(
            "repeated", _group_spans_by_document(_find_duplicate_spans(docs, window))
        )
    schema = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>"
    return map_text_batches(
        docs.join(duplicates, "doc_id", "left"),
        partial(_remove_spans, window=window),
        schema,
    )
