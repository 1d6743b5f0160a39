"""Document quality filtering based on character and common-word distributions relative to per-language references."""

from __future__ import annotations

import string
import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpot.functions.arrays import from_matrix
from stockpot.llm.corpus import ASCII_WHITESPACE, text_or_empty
from stockpot.llm.expressions import nested_literal, let, expand_struct
from stockpot.llm.words import TokenizedTexts, hash_pairs, map_text_batches, text_udf
from stockpot.operators.ordering import top_n_per_group
from stockpot.operators.partitioning import salted_join
from stockpot.session import ship_package
from stockpot.storage import materialize, materialize_with_count

CHARACTER_CLASSES = (
    "space",
    "markup",
    "exclamation",
    "upper",
    "letter",
    "digit",
    "punctuation",
    "symbol",
    "other",
)
_CHARACTERS_BY_CLASS = {
    "space": ASCII_WHITESPACE,
    "markup": "#*$%&|<>",
    "exclamation": "!",
}
_CLASS_BY_UNICODE_CATEGORY = {
    "Lu": "upper",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}

# Broadcast the reference profiles up to this many languages (more than ISO 639-3 lists); use a shuffle join above it.
MAX_BROADCAST_LANGUAGES = 10_000

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_HISTOGRAMS_SCHEMA = "chars array<bigint>, words array<bigint>"
_REPEAT_NGRAM_SIZE = 5
_DEFAULT_LANGUAGE = ""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`evaluate_quality`.

    To allow for sampling noise, the distance threshold for a histogram with ``k`` bins over a text of ``n`` words is
    ``sqrt(max_distance ** 2 + noise * k / n)``. The character check is skipped for texts below ``min_chars``, and the
    word check for texts below ``min_histogram_words``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.25
    max_word_distance: float = 0.3
    noise: float = 0.25
    min_chars: int = 40
    min_histogram_words: int = 30


@dataclass(frozen=True)
class ReferenceProfiles:
    """A materialized ``table`` with one reference profile per language, and its row count, ``languages``.

    A fully fitted table has ``lang``, its ``common_words``, their expected ``word_shares`` and the ``char_shares`` of
    the character classes. The common word ``""`` represents punctuation-only tokens, and the last word share covers all
    other words. The language ``""`` holds the corpus-wide character shares.
    """

    table: DataFrame
    languages: int

    def attach(self, rows: DataFrame, salt_column: str) -> DataFrame:
        """Left-join the profiles on ``lang``, falling back to the corpus-wide character shares where missing."""
        if self.languages <= MAX_BROADCAST_LANGUAGES:
            joined = rows.join(F.broadcast(self.table), "lang", "left")
        else:
            joined = salted_join(
                rows, self.table, "lang", "left", salt_by=[salt_column]
            )
        if "char_shares" not in self.table.columns:
            return joined
        default_shares = (
            self.table.filter(F.col("lang") == _DEFAULT_LANGUAGE)
            .agg(F.first("char_shares"))
            .first()[0]
        )
        return joined.withColumn(
            "char_shares",
            F.coalesce("char_shares", nested_literal(default_shares, "array<double>")),
        )


@cache
def _build_character_class_table() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    get_class_index = cache(
        lambda name: CHARACTER_CLASSES.index(
            _CLASS_BY_UNICODE_CATEGORY.get(name)
            or _CLASS_BY_UNICODE_CATEGORY.get(name[0], "other")
        )
    )
    table = np.fromiter(map(get_class_index, categories), np.uint8)
    for name, characters in _CHARACTERS_BY_CLASS.items():
        table[list(map(ord, characters))] = CHARACTER_CLASSES.index(name)
    return table


def _count_character_classes(text: str) -> np.ndarray:
    classes = _build_character_class_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    )
    return np.bincount(classes, minlength=len(CHARACTER_CLASSES))


def _normalize_words(words: TokenizedTexts) -> pa.Array:
    """Lowercase each word and strip leading and trailing ASCII punctuation."""
    return pc.utf8_lower(pc.ascii_trim(words.flat, string.punctuation))


def _compute_histograms(
    texts: pa.Array, languages: pa.Array, common_words: pa.Array
) -> dict:
    """Compute each text's character-class and common-word histograms. The last word bin counts all other words."""
    words, languages = TokenizedTexts.split(texts), languages.to_pylist()
    row_by_lang = {language: row for row, language in enumerate(languages)}
    vocab_by_lang = {
        language: pa.array(common_words[row].as_py() or [], pa.string())
        for language, row in row_by_lang.items()
    }
    batch_vocab = pa.concat_arrays(vocab_by_lang.values()).unique()
    word_ids = np.asarray(
        pc.index_in(_normalize_words(words), batch_vocab).fill_null(-1)
    )
    bins_by_lang = {
        language: np.append(
            pc.index_in(batch_vocab, vocab).fill_null(len(vocab)), len(vocab)
        )
        for language, vocab in vocab_by_lang.items()
    }
    word_counts = [
        np.bincount(
            bins_by_lang[language][doc_word_ids],
            minlength=len(vocab_by_lang[language]) + 1,
        )
        for language, doc_word_ids in zip(
            languages, np.split(word_ids, words.offsets[1:-1])
        )
    ]
    char_counts = np.array(
        [_count_character_classes(text) for text in texts.to_pylist()]
    )
    return {"chars": from_matrix(char_counts), "words": pa.array(word_counts)}


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(ASCII_WHITESPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_ngram_words(words: TokenizedTexts) -> np.ndarray:
    """For each text, count the words covered by an n-gram that occurs more than once in that text."""
    doc_indices = words.owners()
    starts = np.flatnonzero(words.remaining() >= _REPEAT_NGRAM_SIZE)
    keys = hash_pairs(words.window_hashes(_REPEAT_NGRAM_SIZE), doc_indices)[starts]
    sorted_keys = np.sort(keys)
    repeated_starts = starts[
        np.asarray(
            pc.is_in(
                keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
            )
        )
    ]
    is_covered = np.zeros(len(doc_indices), bool)
    is_covered[repeated_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return np.bincount(doc_indices[is_covered], minlength=len(words.counts))


def _compute_text_metrics(
    texts: pa.Array, languages: pa.Array, common_words: pa.Array
) -> dict:
    words = TokenizedTexts.split(texts)
    histograms = _compute_histograms(texts, languages, common_words)
    char_counts = dict(
        zip(
            CHARACTER_CLASSES,
            np.asarray(histograms["chars"].values).reshape(len(texts), -1).T,
        )
    )
    return {
        "n_words": words.counts,
        "word_chars": sum(char_counts.values()) - char_counts["space"],
        "n_symbols": char_counts["markup"],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts.to_pylist()],
        "n_repeat_words": _count_repeated_ngram_words(words),
        **histograms,
    }


def _count_document_frequencies(batch: pa.RecordBatch) -> dict:
    """Compute the document frequency of each word per language within a batch."""
    words = TokenizedTexts.split(batch["text"])
    languages = batch["lang"].dictionary_encode()
    normalized = _normalize_words(words).dictionary_encode()
    doc_word_keys = np.sort(words.owners() << 32 | np.asarray(normalized.indices))
    doc_word_keys = doc_word_keys[np.diff(doc_word_keys, prepend=-1) != 0]
    lang_ids = np.asarray(languages.indices, np.int64)[doc_word_keys >> 32]
    keys, counts = np.unique(
        lang_ids << 32 | doc_word_keys & 0xFFFFFFFF, return_counts=True
    )
    word_values = normalized.dictionary.take(keys & 0xFFFFFFFF)
    return {
        "lang": languages.dictionary.take(keys >> 32),
        "word": word_values,
        "documents": counts,
    }


def _text_and_language_columns() -> list[Column]:
    return [
        text_or_empty().alias("text"),
        F.coalesce("lang", F.lit(_DEFAULT_LANGUAGE)).alias("lang"),
    ]


def _array_sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda total, count: total + count)


def _shares(counts: Column) -> Column:
    return let(
        _array_sum(counts),
        lambda total: F.transform(counts, lambda count: F.try_divide(count, total)),
    )


def jensen_shannon_distance(one: Column, other: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) of two unnormalized histograms, or null if either is null or all zero."""

    def half_kl_term(prob: Column, prob_sum: Column) -> Column:
        return F.when(prob == 0, 0.0).otherwise(prob * F.log2(2 * prob / prob_sum) / 2)

    terms = F.zip_with(
        _shares(one),
        _shares(other),
        lambda p, q: half_kl_term(p, p + q) + half_kl_term(q, p + q),
    )
    return F.sqrt(F.abs(_array_sum(terms)))


def _find_common_words(
    texts: DataFrame, count: int, min_documents: int
) -> ReferenceProfiles:
    batch_counts = map_text_batches(
        texts, _count_document_frequencies, "lang string, word string, documents bigint"
    )
    totals = batch_counts.groupBy("lang", "word").agg(
        F.sum("documents").alias("documents")
    )
    frequent_words = totals.filter(
        f"documents >= {min_documents} AND word != '' AND lang != '{_DEFAULT_LANGUAGE}'"
    )
    top_words = top_n_per_group(
        frequent_words, ["lang"], [F.desc("documents"), "word"], count
    )
    word_list = F.expr(
        "array_append(sort_array(collect_list(struct(place, word))).word, '') AS common_words"
    )
    return ReferenceProfiles(
        *materialize_with_count(top_words.groupBy("lang").agg(word_list))
    )


def _aggregate_bin_shares(
    profiles: DataFrame, unit: str, agg_func: str, min_documents: int
) -> DataFrame:
    """Aggregate each bin's share per language with ``agg_func``.

    Shares are quantized to integer ten-thousandths, which keeps the aggregates exact and their state small.
    """
    shares = profiles.select(
        "lang", F.posexplode(_shares(F.col(f"{unit}s"))).alias("bin", "share")
    )
    share_agg = F.expr(f"{agg_func}(int(share * 10000 + 0.5)) / 10000 AS share")
    bins = (
        shares.groupBy("lang", "bin")
        .agg(share_agg, F.count("*").alias("n"))
        .filter(f"n >= {min_documents}")
    )
    return bins.groupBy("lang").agg(
        F.expr(f"sort_array(collect_list(struct(bin, share))).share AS {unit}_shares")
    )


def fit_reference_profiles(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    common_words: int = 32,
    min_documents: int = 10,
) -> ReferenceProfiles:
    """Fit a reference profile for each ``lang`` from a corpus, which may be unfiltered.

    Common words are those with the highest document frequency. Shares are averaged over the documents whose character
    distribution is close to the language's median, after deduplicating identical histograms, so neither outliers nor
    duplicates bias them. A language with fewer than ``min_documents`` such documents gets no reference of its own.
    """
    texts = docs.select(*_text_and_language_columns())
    vocabularies = _find_common_words(texts, common_words, min_documents)
    histograms = text_udf(_compute_histograms, _HISTOGRAMS_SCHEMA)(
        "text", "lang", "common_words"
    )
    profiles = expand_struct(
        vocabularies.attach(texts, "text"), histograms, F.struct("lang")
    )
    profiles = materialize(
        profiles.filter(
            _array_sum(F.col("words")) >= rules.min_histogram_words
        ).distinct()
    )
    profiles = profiles.withColumn(
        "lang", F.explode(F.array_distinct(F.array("lang", F.lit(_DEFAULT_LANGUAGE))))
    )
    medians = ReferenceProfiles(
        *materialize_with_count(
            _aggregate_bin_shares(profiles, "char", "median", min_documents)
        )
    )
    distance = jensen_shannon_distance(F.col("chars"), F.col("char_shares"))
    inliers = medians.attach(profiles, "chars").filter(
        distance <= rules.max_char_distance / 2
    )
    word_shares = vocabularies.table.join(
        _aggregate_bin_shares(inliers, "word", "avg", min_documents), "lang", "left"
    )
    table = word_shares.join(
        _aggregate_bin_shares(inliers, "char", "avg", min_documents), "lang", "full"
    )
    return ReferenceProfiles(*materialize_with_count(table))


def _distance(counts: Column, shares_column: str, min_count: int) -> Column:
    """Return the distance from the reference in ``shares_column``, or null with fewer than ``min_count`` observations."""
    return F.when(
        _array_sum(counts) >= min_count,
        jensen_shannon_distance(counts, F.col(shares_column)),
    )


def _apply_quality_rules(metrics: Column, rules: QualityRules) -> Column:
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < rules.min_words) | is_repetitive

    def exceeds_threshold(
        distance: Column, threshold: float, histogram_field: str
    ) -> Column:
        sampling_noise = F.try_divide(
            rules.noise * F.size(metrics[histogram_field]), metrics["n_words"]
        )
        return F.coalesce(
            distance > F.sqrt(threshold**2 + sampling_noise), F.lit(False)
        )

    def build_result(distances: Column) -> Column:
        char_dist, word_dist = distances[0], distances[1]
        is_outlier = exceeds_threshold(
            char_dist, rules.max_char_distance, "chars"
        ) | exceeds_threshold(word_dist, rules.max_word_distance, "words")
        return F.struct(
            *(metrics[name].alias(name) for name in _COUNT_COLUMNS),
            base_failed.alias("base_failed"),
            (~base_failed & ~is_outlier).alias("kept"),
            char_dist.alias("char_distance"),
            word_dist.alias("word_distance"),
        )

    char_distance = _distance(metrics["chars"], "char_shares", rules.min_chars)
    word_distance = _distance(
        metrics["words"], "word_shares", rules.min_histogram_words
    )
    return let(F.array(char_distance, word_distance), build_result)


def evaluate_quality(
    docs: DataFrame,
    references: ReferenceProfiles | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document. By default, references are fitted on ``docs``.

    Adds ``n_words``, ``word_chars``, ``n_symbols`` (count of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that
    duplicate an earlier one) and ``n_repeat_words`` (words covered by repeated 5-grams). ``base_failed`` is true if the
    text is too short or repetitive. Otherwise it is kept unless ``char_distance`` or ``word_distance``, the
    Jensen-Shannon distances between its histograms and the reference for its ``lang``, exceeds its threshold.

    A distance is null, and never causes rejection, if the text is too short or there is no reference. For a null or
    rare language, only the character distance is checked, against the corpus-wide reference. A null or empty text has
    no words and fails. Long texts are not truncated. Every row is evaluated, including duplicates, and other columns
    are preserved. Empty input produces empty output.
    """
    ship_package(docs.sparkSession)
    references = references or fit_reference_profiles(docs, rules)
    joined = references.attach(
        docs.select(*_text_and_language_columns(), F.struct("*").alias("row")), "text"
    )
    schema = ", ".join(
        [*(f"{name} bigint" for name in _COUNT_COLUMNS), _HISTOGRAMS_SCHEMA]
    )
    text_metrics = text_udf(_compute_text_metrics, schema)(
        "text", "lang", "common_words"
    )
    return expand_struct(
        joined,
        let(text_metrics, lambda metrics: _apply_quality_rules(metrics, rules)),
        F.col("row"),
    )
