"""Near-duplicate detection using a Jaccard similarity self-join on word shingles."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.llm.chosen_path import ChosenPathSearch
from stockpot.llm.corpus import select_id_and_text
from stockpot.llm.link_counts import BLOCK_TOKENS, count_links, plan_blocks
from stockpot.llm.words import TokenizedTexts, map_text_batches
from stockpot.operators.components import connected_components
from stockpot.operators.partitioning import salted_join
from stockpot.storage import Store, materialize, temporary_tables

_BITMAP_WORDS = 2**21


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = TokenizedTexts.split(texts)
    hashes = words.window_hashes(shingle_words).view(np.int64)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(words.offsets.tolist(), counts.tolist())
    )
    return [
        np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        for shingles in sorted_hashes
    ]


def _sketch_shingle_sets(
    batch: pa.RecordBatch, shingle_words: int, search: ChosenPathSearch
) -> dict:
    shingle_sets = _build_shingle_sets(batch["text"], shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    return {
        "doc_id": batch["doc_id"].filter(sizes > 0),
        "size": sizes[sizes > 0],
        "digest": pa.array(
            [
                xxhash.xxh3_128_digest(shingles)
                for shingles in shingle_sets
                if len(shingles)
            ],
            pa.binary(),
        ),
        **search.sample(np.concatenate(shingle_sets), sizes[sizes > 0]),
    }


def _replace_text_with_tokens(batch: pa.RecordBatch, shingle_words: int) -> dict:
    tokens = pa.array(
        _build_shingle_sets(batch["text"], shingle_words), pa.list_(pa.int64())
    )
    return {name: batch[name] for name in batch.schema.names if name != "text"} | {
        "tokens": tokens
    }


def _deduplicate_shingle_sets(
    docs: DataFrame, search: ChosenPathSearch, shingle_words: int
) -> DataFrame:
    """Return each document with a non-empty shingle set, with that set's smallest ``id`` and number of ``copies``."""
    sketch_batch = partial(
        _sketch_shingle_sets, shingle_words=shingle_words, search=search
    )
    schema = "doc_id bigint, size bigint, digest binary, samples binary, sketch binary"
    sketches_df = materialize(map_text_batches(docs, sketch_batch, schema))
    groups_df = sketches_df.groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies")
    )
    return materialize(
        salted_join(sketches_df, groups_df, "digest", salt_by=["doc_id"]).drop("digest")
    )


def _prefilter_by_bitmap(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Filter ``df`` to rows whose ``id`` is in ``ids_df``, allowing a few false positives.

    Broadcasts a bitmap of bounded size to avoid shuffling ``df``.
    """
    word = F.expr(f"pmod(shiftright(xxhash64(id), 6), {_BITMAP_WORDS}) AS word")
    bit = "int(xxhash64(id) & 63)"
    bitmap_df = ids_df.groupBy(word).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit})) AS bits")
    )
    joined_df = df.select("*", word).join(F.broadcast(bitmap_df), "word")
    return joined_df.filter(f"getbit(bits, {bit}) = 1").select(df.columns)


def _join_tokens(
    candidates: DataFrame, docs: DataFrame, shingle_words: int
) -> DataFrame:
    """Add each candidate's shingle hashes as ``tokens``.

    Candidate rows are narrow but grow with the corpus, so this uses a shuffle hash join, which avoids sorting the text.
    """
    texts_df = _prefilter_by_bitmap(docs.withColumnRenamed("doc_id", "id"), candidates)
    texts_df = texts_df.join(candidates.hint("shuffle_hash"), "id")
    schema = f"{texts_df.drop('text').schema.toDDL()}, tokens array<bigint>"
    return map_text_batches(
        texts_df,
        partial(_replace_text_with_tokens, shingle_words=shingle_words),
        schema,
    )


def _build_clusters(links_df: DataFrame) -> DataFrame:
    """For each linked set, return the smallest ID in its connected component and its total link count."""
    components_df = connected_components(links_df.select("id", "root"))
    min_ids_df = components_df.groupBy("component").agg(F.min("id").alias("class_id"))
    labeled_df = salted_join(
        components_df, min_ids_df, "component", salt_by=["id"]
    ).drop("component")
    return labeled_df.join(
        links_df.groupBy("id").agg(F.sum("links").alias("links")), "id"
    )


def _run_similarity_join(
    docs: DataFrame, search: ChosenPathSearch, shingle_words: int, block_tokens: int
) -> DataFrame:
    sets_df = _deduplicate_shingle_sets(docs, search, shingle_words)
    distinct_df = sets_df.filter("doc_id = id")
    with_tokens = partial(_join_tokens, docs=docs, shingle_words=shingle_words)
    cells_df = search.cells(distinct_df.select("id", "samples", "sketch"), with_tokens)
    candidates_df = materialize(
        connected_components(cells_df).join(
            distinct_df.select("id", "size", "copies"), "id"
        )
    )
    full_sets_df = with_tokens(plan_blocks(candidates_df, block_tokens))
    clusters_df = _build_clusters(
        count_links(full_sets_df, cells_df, search.threshold, block_tokens)
    )
    doc_clusters_df = salted_join(
        sets_df.select("doc_id", "id", "copies"),
        clusters_df,
        "id",
        "left",
        salt_by=["doc_id"],
    )
    return (
        docs.join(doc_clusters_df, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "coalesce(class_id, id, doc_id) AS class_id",
            "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
        )
        .withColumn("kept", F.expr("doc_id = class_id"))
    )


def find_near_duplicates(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = 5,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Link documents whose sets of ``shingle_words``-word shingles meet the Jaccard threshold of ``search``.

    Documents with identical sets are deduplicated before the search. Chosen Path search generates candidates, which
    are verified against their full sets of 64-bit shingle hashes. Links may be missed within the search's recall, but
    no reported link is based on an estimate.

    Returns one row per document: ``doc_id``, ``class_id`` (the smallest ID in its cluster of transitively linked
    documents), ``n_links`` (the number of other documents it is linked to, including copies) and ``kept`` (whether it
    has the smallest ID in its cluster). A text shorter than a shingle is treated as a single shingle. Null, empty and
    blank texts have no shingles and are never linked. Very long texts are compared in full. Input rows are handled as
    in ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("A shingle must hold a word")
    with temporary_tables(docs.sparkSession):
        return Store(docs.sparkSession).save(
            "classes",
            _run_similarity_join(
                select_id_and_text(docs), search, shingle_words, block_tokens
            ),
        )
