"""Divergence between the term distributions of sources within a language.

The distance between two sources is the L1 distance between their term shares. Within a source, every missing term has
the same smoothed share, called the floor. The sum therefore starts from a baseline in which both sources lack every
term, then adds a correction for the terms in each source and another for the terms they share. Only the last correction
needs term counts from both sources, and a frequent-pattern tree (FP-tree) computes it once for all terms whose counts
have a common prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpot.functions.arrays import list_lengths
from stockpot.llm.pattern_tree import PatternTree
from stockpot.llm.words import TokenizedTexts, map_text_batches, slice_by_size
from stockpot.operators.ordering import top_n_per_group, number_rows
from stockpot.operators.partitioning import salted_join
from stockpot.storage import Store, materialize, temporary_tables

SCALE = 10**9

_GROUP_COLUMNS = ["lang", "source"]
_SLICE_BYTES = 2**22
_MAX_TREE_ITEMS = 2**19
# Lowercases ASCII letters, replaces other ASCII bytes with a space and leaves non-ASCII UTF-8 bytes unchanged.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


def _count_terms(batch: pa.RecordBatch) -> dict:
    """Compute term frequency and document frequency per language, source and term within a batch."""
    normalized = [
        text.translate(_TERM_TRANSLATION_TABLE)
        for text in batch["text"].cast(pa.binary()).to_pylist()
    ]
    words = TokenizedTexts.split(pa.array(normalized, pa.binary()).view(pa.string()))
    terms = words.flat.dictionary_encode()
    lang_ids, source_ids = (
        np.asarray(batch[name].dictionary_encode().indices, np.int64)
        for name in _GROUP_COLUMNS
    )
    doc_order = np.argsort(group_ids := lang_ids * len(batch) + source_ids)
    occurrences = np.sort(
        np.asarray(terms.indices, np.int64) << 32
        | np.argsort(doc_order)[words.owners()]
    )
    term_ids = occurrences >> 32
    doc_indices = doc_order[occurrences & 0xFFFFFFFF]
    starts = np.flatnonzero(
        np.diff(term_ids, prepend=-1) | np.diff(group_ids[doc_indices], prepend=-1)
    )
    return {
        **{name: batch[name].take(doc_indices[starts]) for name in _GROUP_COLUMNS},
        "term": terms.dictionary.take(term_ids[starts]),
        "count": np.diff(starts, append=len(occurrences)),
        "documents": np.add.reduceat(
            np.diff(occurrences, prepend=-1) != 0, starts, dtype=np.int64
        ),
    }


def _count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return the nonzero per-source counts and ``lang_count`` of terms found in at least ``min_documents`` documents.

    ``is_first`` flags exactly one row per language and term.
    """
    schema = "lang string, source string, term string, count bigint, documents bigint"
    term_window = "OVER (PARTITION BY lang, term)"
    return (
        map_text_batches(texts, _count_terms, schema, _SLICE_BYTES)
        .groupBy(*_GROUP_COLUMNS, "term")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .selectExpr(
            "* EXCEPT (documents)",
            f"sum(count) {term_window} AS lang_count",
            f"source = min(source) {term_window} AS is_first",
            f"sum(documents) {term_window} AS lang_documents",
        )
        .filter(f"lang_documents >= {min_documents}")
        .drop("lang_documents")
    )


def _smoothed_share(count_expr: str, total_expr: str, smoothing: int) -> Column:
    """Return a smoothed share in integer billionths. Uses decimals to avoid 64-bit overflow on large corpora."""
    smoothed_count = f"({count_expr} + {smoothing})::decimal(19, 0)"
    return F.expr(
        f"1 + {smoothed_count} * {SCALE} div greatest(1, {total_expr} + {smoothing} * terms)"
    )


def _compute_group_totals(
    texts: DataFrame, counts: DataFrame, smoothing: int
) -> DataFrame:
    """Return one row per language and source, with a sequential ``group`` ID and the totals used to compute shares."""
    totals = (
        counts.selectExpr(*_GROUP_COLUMNS, "count", "is_first")
        .union(texts.selectExpr(*_GROUP_COLUMNS, "0L", "false"))
        .groupBy(*_GROUP_COLUMNS)
        .agg(F.sum("count").alias("total"), F.count_if("is_first").alias("firsts"))
        .withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang")))
        .withColumn("terms", F.sum("firsts").over(Window.partitionBy("lang")))
        .withColumn("floor", _smoothed_share("0", "total", smoothing))
    )
    return number_rows(totals.drop("firsts"), *_GROUP_COLUMNS).rows.withColumnRenamed(
        "pos", "group"
    )


def _compute_tree_corrections(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield, for each pair of groups, the distance corrections for shared terms that were counted as disjoint."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(list_lengths(batch["path"]), _MAX_TREE_ITEMS)
    ):
        group, share, floor = map(np.asarray, pc.list_flatten(chunk["path"]).flatten())
        tree = PatternTree.grow(
            group << 32 | share, list_lengths(chunk["path"]), np.asarray(chunk["count"])
        )
        group = group[tree.place]
        share = share[tree.place]
        floor = floor[tree.place]
        for node, ancestor in tree.ancestry():
            shared_distance = abs(share[node] - share[ancestor]) + abs(
                floor[node] - floor[ancestor]
            )
            disjoint_distance = abs(share[node] - floor[ancestor]) + abs(
                floor[node] - share[ancestor]
            )
            corrections = pa.table(
                {
                    "one": group[ancestor],
                    "other": group[node],
                    "value": tree.weight[node] * (shared_distance - disjoint_distance),
                }
            )
            pair_totals = corrections.group_by(
                ["one", "other"], use_threads=False
            ).aggregate([("value", "sum")])
            yield from pair_totals.rename_columns({"value_sum": "value"}).to_batches()


def _compute_shared_term_corrections(shares: DataFrame) -> DataFrame:
    """Compute the distance corrections for shared terms using FP-trees.

    Identical paths are inserted once, and sorting each partition puts paths with a common prefix in the same tree.
    """
    paths = shares.groupBy("lang", "term").agg(
        F.expr("sort_array(collect_list(struct(group, share, floor))) AS path")
    )
    sorted_paths = paths.groupBy("path").count().sortWithinPartitions("path")
    return sorted_paths.mapInArrow(
        _compute_tree_corrections, "one bigint, other bigint, value bigint"
    )


def _compute_disjoint_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute each group's contribution to its distance from every other group in its language, assuming no shared terms.

    A group's shares sum to about one billion, so it has fewer than 100,000 distinct share values.
    """
    profiles = shares.groupBy("group", "share").count().groupBy("group")
    profiles = groups.join(
        profiles.agg(F.expr("collect_list(struct(share, count)) AS profile")),
        "group",
        "left",
    )
    other_groups = groups.selectExpr("lang", "group AS partner", "floor AS rival")
    baseline_expr = "if(group < partner, terms * abs(floor - rival), 0)"
    merge_expr = "(value, own) -> value + own.count * (abs(own.share - rival) - abs(floor - rival))"
    return (
        salted_join(materialize(profiles), other_groups, "lang", salt_by=["group"])
        .filter("group != partner")
        .selectExpr(
            "least(group, partner) AS one",
            "greatest(group, partner) AS other",
            f"aggregate(coalesce(profile, array()), {baseline_expr}, {merge_expr}) AS value",
            *_GROUP_COLUMNS,
        )
    )


def _compute_pairwise_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    contributions = _compute_disjoint_distances(shares, groups).unionByName(
        _compute_shared_term_corrections(shares), allowMissingColumns=True
    )
    label_aggs = (
        F.min("lang").alias("lang"),
        F.min("source").alias("first"),
        F.max("source").alias("second"),
    )
    return (
        contributions.groupBy("one", "other")
        .agg(*label_aggs, F.sum("value").alias("value"))
        .selectExpr(
            "lang",
            "stack(2, first, 'pair', second, second, 'pair', first) AS (source, part, item)",
            "value",
        )
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(*_GROUP_COLUMNS).orderBy(F.desc("value"), "item")
            ),
        )
    )


def _rank_overrepresented_terms(shares: DataFrame, top_terms: int) -> DataFrame:
    excess_shares = shares.selectExpr(
        *_GROUP_COLUMNS, "'term' AS part", "term AS item", "share - lang_share AS value"
    )
    ranked_terms = top_n_per_group(
        excess_shares.filter("value > 0"),
        _GROUP_COLUMNS,
        [F.desc("value"), "item"],
        top_terms,
    )
    return ranked_terms.withColumnRenamed("place", "rank")


def audit_sources(
    docs: DataFrame, min_documents: int = 30, smoothing: int = 5, top_terms: int = 50
) -> DataFrame:
    """Compute each ``source``'s distance from the others in its ``lang`` and list its overrepresented terms.

    A term is a maximal run of ASCII letters and non-ASCII characters, with A to Z lowercased. A language's vocabulary
    consists of the terms found in at least ``min_documents`` of its documents. For each source, and for the language as
    a whole, a term's share is its count plus ``smoothing``, in billionths of the smoothed total, rounded down, plus
    one. No other step rounds.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Where ``part`` is ``pair``, the item is
    another source in the language and the value is the L1 distance between their shares. Where ``part`` is ``term``,
    the items are the source's ``top_terms`` whose shares most exceed the language's, and the value is the difference.
    Ranks start at 1 in descending order of value, with ties broken by item in UTF-8 byte order.

    A null text, language or source is treated as an empty string. Sources without terms are still compared, and a
    language with an empty vocabulary has distances of 0. Long texts are not truncated. Every row counts as a document,
    including duplicates, and other columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(
        *(F.coalesce(name, F.lit("")).alias(name) for name in (*_GROUP_COLUMNS, "text"))
    )
    with temporary_tables(docs.sparkSession):
        counts = materialize(_count_frequent_terms(texts, min_documents))
        groups = _compute_group_totals(texts, counts, smoothing)
        shares = salted_join(
            counts, groups, _GROUP_COLUMNS, salt_by=["term"]
        ).withColumns(
            {
                "share": _smoothed_share("count", "total", smoothing),
                "lang_share": _smoothed_share("lang_count", "lang_total", smoothing),
            }
        )
        audit_df = _compute_pairwise_distances(shares, groups).unionByName(
            _rank_overrepresented_terms(shares, top_terms)
        )
        return Store(docs.sparkSession).save("audit", audit_df)
