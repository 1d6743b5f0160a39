"""Token overlap counts between generated and ground-truth texts.

Both texts of a pair are in the same row, so no shuffle is needed. The counts are computed on Arrow batches because
exploding n-grams or alignment states into rows would increase the data volume several hundred times.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stockpot.functions.arrays import (
    from_matrix,
    list_lengths,
    list_parent_indices,
    chunked_arrow_udf,
)
from stockpot.functions.stemming import stem

MAX_NGRAM_ORDER = 4

_PAIRS_PER_CHUNK = 64


def _encode_tokens(
    generated: pa.Array, truth: pa.Array
) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Dictionary-encode both columns and return the flat token IDs, the vocabulary and the length of each text."""
    texts = pa.concat_arrays([generated, truth.cast(generated.type)])
    encoded = texts.flatten().dictionary_encode()
    return (
        np.asarray(encoded.indices).astype(np.int64),
        encoded.dictionary.to_pylist(),
        list_lengths(texts),
    )


def _iter_token_pairs(
    tokens: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[list, list]]:
    texts = np.split(tokens, np.cumsum(lengths)[:-1])
    return (
        (generated.tolist(), truth.tolist())
        for generated, truth in zip(texts, texts[len(texts) // 2 :])
    )


def _ngram_matches(generated: pa.Array, truth: pa.Array) -> pa.Array:
    token_ids, vocab, lengths = _encode_tokens(generated, truth)
    text_ids = list_parent_indices(lengths)
    is_truth, pair_ids = np.divmod(text_ids, len(generated))
    text_ends = np.cumsum(lengths)[text_ids]
    matches = np.zeros((len(generated), MAX_NGRAM_ORDER), np.int32)
    # An n-gram is keyed by its prefix ID (the pair ID for unigrams) and last token. Only shared n-grams are extended.
    positions = np.arange(len(token_ids))
    ngram_ids = pair_ids
    for order in range(MAX_NGRAM_ORDER):
        unique_keys, ngram_ids = np.unique(
            ngram_ids * len(vocab) + token_ids[positions], return_inverse=True
        )
        clipped_counts = (
            np.bincount(
                2 * ngram_ids + is_truth[positions], minlength=2 * len(unique_keys)
            )
            .reshape(-1, 2)
            .min(axis=1)
        )
        ngram_to_pair = np.zeros(len(unique_keys), np.int64)
        ngram_to_pair[ngram_ids] = pair_ids[positions]
        matches[:, order] = np.bincount(ngram_to_pair, clipped_counts, len(generated))
        can_extend = (clipped_counts[ngram_ids] > 0) & (
            positions + 1 < text_ends[positions]
        )
        positions = positions[can_extend] + 1
        ngram_ids = ngram_ids[can_extend]
    return from_matrix(matches)


def count_ngram_matches(generated: Column, truth: Column) -> Column:
    """Count clipped n-gram matches for n from 1 to 4, summing the smaller of each distinct n-gram's two counts."""
    return chunked_arrow_udf(_ngram_matches, "array<int>", _PAIRS_PER_CHUNK)(
        generated, truth
    )


def _lcs_length(first: list, second: list) -> int:
    """Compute the LCS length with the bit-parallel algorithm of Hyyrö (2004), storing a DP row in one integer."""
    shorter, longer = sorted((first, second), key=len)
    position_masks = {}
    for position, token in enumerate(shorter):
        position_masks[token] = position_masks.get(token, 0) | 1 << position
    row = full_mask = (1 << len(shorter)) - 1
    for token in longer:
        if match_bits := row & position_masks.get(token, 0):
            row = ((row + match_bits) | (row - match_bits)) & full_mask
    return len(shorter) - row.bit_count()


def _stemmed_lcs_length_batch(generated: pa.Array, truth: pa.Array) -> pa.Array:
    token_ids, vocab, lengths = _encode_tokens(generated, truth)
    stems = np.array([stem(word) if len(word) > 3 else word for word in vocab], object)
    return pa.array(
        [_lcs_length(*pair) for pair in _iter_token_pairs(stems[token_ids], lengths)],
        pa.int32(),
    )


def stemmed_lcs_length(generated: Column, truth: Column) -> Column:
    """Return the longest common subsequence length after stemming tokens longer than three characters."""
    return F.arrow_udf(_stemmed_lcs_length_batch, "int")(generated, truth)


def _match_tokens(
    generated: dict[int, str],
    truth: dict[int, str],
    get_candidates: Callable[[str], Iterable[str]] | None = None,
) -> dict:
    """Greedily match generated tokens, right to left, to the last unmatched truth token that is equal or a candidate."""
    unmatched, alignment = defaultdict(list), {}
    for position, word in truth.items():
        unmatched[word].append(position)
    for position, word in reversed(generated.items()):
        if get_candidates:
            word = max(
                (
                    candidate
                    for candidate in get_candidates(word)
                    if unmatched[candidate]
                ),
                key=lambda candidate: unmatched[candidate][-1],
                default=None,
            )
        if truth_positions := unmatched.get(word):
            alignment[position] = truth_positions.pop()
    return alignment


def _align_tokens(
    generated: list[str], truth: list[str], fallback_stages: Sequence[tuple]
) -> tuple[int, int]:
    """Align exact matches, then apply each ``(word_forms, get_candidates)`` fallback stage to the unmatched tokens."""
    alignment = _match_tokens(dict(enumerate(generated)), dict(enumerate(truth)))
    for word_forms, get_candidates in fallback_stages:
        matched_truth = set(alignment.values())
        alignment |= _match_tokens(
            {
                position: word_forms[word]
                for position, word in enumerate(generated)
                if position not in alignment and word in word_forms
            },
            {
                position: word_forms[word]
                for position, word in enumerate(truth)
                if position not in matched_truth and word in word_forms
            },
            get_candidates,
        )
    return len(alignment), sum(
        alignment.get(position - 1) != truth_position - 1
        for position, truth_position in alignment.items()
    )


def align_words(
    generated: Column, truth: Column, synonym_pairs: Sequence[tuple[str, str]]
) -> Column:
    """Align words by exact match, then stem, then synonym. Return the counts of ``matches`` and contiguous ``chunks``."""
    synonyms = {}
    for left, right in synonym_pairs:
        synonyms.setdefault(left, set()).add(right)
        synonyms.setdefault(right, set()).add(left)

    def align(generated: pa.Array, truth: pa.Array) -> pa.Array:
        token_ids, vocab, lengths = _encode_tokens(generated, truth)
        stems = {word: stem(word) if len(word) > 2 else word for word in vocab}
        stages = [
            (stems, None),
            ({word: word for word in vocab if word in synonyms}, synonyms.get),
        ]
        counts = [
            _align_tokens(*pair, stages)
            for pair in _iter_token_pairs(np.array(vocab, object)[token_ids], lengths)
        ]
        return pa.array(
            counts, pa.struct({"matches": pa.int32(), "chunks": pa.int32()})
        )

    return F.arrow_udf(align, "matches int, chunks int")(generated, truth)
