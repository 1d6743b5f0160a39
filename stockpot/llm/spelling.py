"""Group rare spelling variants under a more frequent word at edit distance 1."""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.functions.arrays import list_parent_indices
from stockpot.llm.bloom import (
    BITS_PER_WORD,
    BLOCKS_PER_SEGMENT,
    BloomFilterSegment,
    build_filter_segments,
)
from stockpot.llm.words import slice_by_bytes, mix, text_udf
from stockpot.operators.partitioning import skew_join, repartition_if_small
from stockpot.session import ship_package
from stockpot.storage import (
    Store,
    materialize,
    materialize_with_metric,
    temporary_tables,
)

MIN_LENGTH = 6

_SLICE_BYTES = 2**16
_EDITS_SCHEMA = "id bigint, place bigint, letter string, key bigint"


def extract_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for each maximal run of at least ``min_length`` letters in the full text.

    Letters are ASCII letters and U+00C0 to U+00FF. Only A to Z are lowercased. A null text produces no rows.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(rf"[A-Za-z\xC0-\xFF]{{{min_length},}}+"), 0
    )
    ascii_lower_expr = (
        f"translate(run, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    word_expr = (
        f"if(length(run) = octet_length(run), lower(run), {ascii_lower_expr}) AS word"
    )
    return docs.select("doc_id", F.explode(matches).alias("run")).selectExpr(
        "doc_id", word_expr
    )


class _EncodedWords:
    """A batch of words as code points, each keyed by a position-weighted sum that edits can update incrementally."""

    def __init__(self, words: pa.Array):
        self.codes = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        lengths = np.asarray(pc.utf8_length(words), np.int64)
        starts = np.cumsum(lengths) - lengths
        self.owner = list_parent_indices(lengths)
        self.length, self.place = (
            lengths[self.owner],
            np.arange(len(self.codes)) - starts[self.owner],
        )
        self.weight = mix(self.place.view(np.uint64))
        self.keys = np.add.reduceat(self.codes * self.weight, starts)

    def _deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and resulting key of each single-letter deletion.

        Only the first letter in a run of equal letters is deleted, since the others would give the same word.
        """
        idx = np.flatnonzero((self.place == 0) | (self.codes != np.roll(self.codes, 1)))
        weights = self.weight, mix((self.place - 1).view(np.uint64))
        sums, shifted_sums = (
            np.insert(np.cumsum(self.codes * weight), 0, 0) for weight in weights
        )
        start = idx - self.place[idx]
        return (
            idx,
            sums[idx]
            - sums[start]
            + shifted_sums[start + self.length[idx]]
            - shifted_sums[idx + 1],
        )

    def edits(
        self, alphabet: str
    ) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each replacement letter (empty for deletions), the edit positions, and the resulting keys and lengths.

        Edits are symmetric, so each pair is generated from one side only: an insertion is a deletion from the other
        word, and a letter is only substituted with a higher code point.
        """
        idx, keys = self._deletions()
        yield "", idx, keys, self.length[idx] - 1
        base_keys = self.keys[self.owner] - self.codes * self.weight
        for letter in alphabet:
            idx = np.flatnonzero(self.codes < ord(letter))
            yield letter, idx, base_keys[idx] + np.uint64(ord(letter)) * self.weight[
                idx
            ], self.length[idx]


def _vocabulary(words: DataFrame, min_length: int, min_count: int) -> DataFrame:
    # A standalone length predicate would be pushed below the aggregation and run per occurrence instead of per word.
    counts = (
        words.groupBy("word")
        .count()
        .filter(f"if(length(word) >= {min_length}, count, 0) >= {min_count}")
    )
    key_udf = text_udf(
        lambda batch: {"key": _EncodedWords(batch).keys.view(np.int64)},
        "key bigint",
        _SLICE_BYTES,
    )
    columns = {
        "id": F.monotonically_increasing_id(),
        "length": F.length("word"),
        "key": key_udf("word")["key"],
    }
    return materialize(counts.withColumnRenamed("count", "n").withColumns(columns))


def _find_candidate_edits(
    vocabulary: DataFrame, segment: BloomFilterSegment, alphabet: str
) -> DataFrame:
    """Return the edits that pass a Bloom filter segment: word ``id``, ``place``, and the new ``letter`` and ``key``."""
    segment_bc = vocabulary.sparkSession.sparkContext.broadcast(segment)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in (
            batch[part]
            for batch in batches
            for part in slice_by_bytes(batch["word"], _SLICE_BYTES)
        ):
            encoded = _EncodedWords(words["word"])
            results = []
            for letter, idx, keys, lengths in encoded.edits(alphabet):
                mask = segment_bc.value.might_hold(keys, lengths)
                idx, keys = idx[mask], keys[mask].view(np.int64)
                columns = [
                    words["id"].take(encoded.owner[idx]),
                    encoded.place[idx],
                    pa.repeat(letter, len(idx)),
                    keys,
                ]
                results.append(
                    pa.record_batch(columns, ["id", "place", "letter", "key"])
                )
            yield pa.concat_batches(results)

    eligible = vocabulary.filter(
        segment.covers(F.col("length")) | segment.covers(F.col("length") - 1)
    )
    candidates = materialize(
        repartition_if_small(eligible.select("id", "word"), "id").mapInArrow(
            probe, _EDITS_SCHEMA
        )
    )
    segment_bc.destroy()
    return candidates


def _find_neighbors(vocabulary: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the neighbor count and most frequent neighbor (``best``) of each word that has any.

    Candidate edits are verified against the vocabulary to remove false positives.
    """
    pairs = (
        candidates.join(
            vocabulary.selectExpr("key", "word AS other", "n AS other_n"), "key"
        )
        .join(vocabulary.select("id", "word", "n"), "id")
        .filter("overlay(word, letter, int(place) + 1, 1) = other")
        .selectExpr(
            "stack(2, word, other, other_n, other, word, n) AS (word, other, n)"
        )
    )
    best = F.expr("min_by(struct(other, n), struct(-n, other)) AS best")
    return pairs.groupBy("word").agg(F.count("*").alias("n_near"), best)


def _roots(edges: DataFrame) -> DataFrame:
    """Resolve ``word`` to ``root`` edges to their final roots by pointer jumping, doubling the distance each step."""
    changed = True
    while changed:
        joined = skew_join(
            edges, edges.toDF("root", "further"), "root", "left", salt_by=["word"]
        )
        joined, changed = materialize_with_metric(joined, F.count("further"))
        edges = joined.selectExpr("word", "coalesce(further, root) AS root")
    return edges


def _group_variants(
    vocabulary: DataFrame, neighbors: DataFrame, dominance: float
) -> DataFrame:
    with_forms = materialize(
        vocabulary.join(neighbors, "word", "left")
        .withColumn(
            "best", F.when(F.col("best.n") >= dominance * F.col("n"), F.col("best"))
        )
        .selectExpr(
            "word",
            "best.other AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            "best.n AS form_n",
        )
    )
    roots = _roots(with_forms.selectExpr("word", "form AS root").dropna())
    return with_forms.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_spelling_variants(
    words: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 5,
    dominance: float = 5,
    bits_per_word: int = BITS_PER_WORD,
    blocks_per_segment: int = BLOCKS_PER_SEGMENT,
) -> DataFrame:
    """Find the canonical spelling of each word, given one row per ``word`` occurrence (see :func:`extract_words`).

    The vocabulary contains the words of at least ``min_length`` code points that occur at least ``min_count`` times.
    Two words are neighbors if they differ by one inserted, deleted or substituted code point. Tasks check all edits
    against Bloom filters of the vocabulary, and only those that pass are shuffled for an exact join with it.
    ``bits_per_word`` and ``blocks_per_segment`` size the filters and their broadcasts, and never affect the result.

    Returns one row per ``word`` with its count ``n``, its neighbor count ``n_near``, and its most frequent neighbor
    ``form`` with that neighbor's count ``form_n``. The last two are null unless ``form_n`` is at least ``dominance``
    times ``n``. Ties are broken by code point order. ``root`` is the last word in the chain of ``form`` links.

    Null and empty words are ignored, and there is no maximum word length. Duplicate rows count as separate
    occurrences. Other columns are ignored, and empty input produces no rows.
    """
    if min(min_length, min_count) < 1 or dominance <= 1:
        raise ValueError(
            "A word needs a letter and an occurrence, and its form must be commoner than it"
        )
    ship_package(words.sparkSession)
    with temporary_tables(words.sparkSession):
        vocabulary = _vocabulary(words, min_length, min_count)
        letters = vocabulary.selectExpr(
            "explode(array_distinct(split(word, '')))"
        ).distinct()
        alphabet = "".join(letter for (letter,) in letters.collect())
        segments = build_filter_segments(vocabulary, bits_per_word, blocks_per_segment)
        candidates = reduce(
            DataFrame.union,
            (_find_candidate_edits(vocabulary, seg, alphabet) for seg in segments),
        )
        groups = _group_variants(
            vocabulary, _find_neighbors(vocabulary, candidates), dominance
        )
        return Store(words.sparkSession).save("variants", groups)
