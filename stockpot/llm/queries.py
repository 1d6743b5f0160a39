"""Queries that run the LLM data operators on the full tables in a data directory and return auditable results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.llm.corpus import read_documents, text_or_empty
from stockpot.llm.exact_dedup import find_exact_duplicates
from stockpot.llm.near_duplicates import find_near_duplicates
from stockpot.llm.packing import pack_documents
from stockpot.llm.pii import find_pii
from stockpot.llm.pii_candidates import BASE_GENERATORS, PII_KINDS
from stockpot.llm.quality import evaluate_quality
from stockpot.llm.sentence_pieces import encode_pieces
from stockpot.llm.sharding import assign_shards
from stockpot.llm.source_divergence import audit_sources
from stockpot.llm.spelling import extract_words, find_spelling_variants
from stockpot.llm.substring_dedup import remove_repeated_passages
from stockpot.llm.token_shards import with_shard_paths, write_token_shards
from stockpot.llm.top_k import top_k_search
from stockpot.operators.partitioning import repartition_if_small
from stockpot.sources.tables import Tables
from stockpot.storage import Store, materialize

__all__ = [
    "token_shard_index",
    "near_duplicate_classes",
    "quality_verdicts",
    "shard_assignment",
    "packed_pieces",
    "exact_duplicate_groups",
    "sentence_piece_ids",
    "personal_data_spans",
    "repeated_passage_removals",
    "source_divergences",
    "nearest_embeddings",
    "spelling_groups",
]

NUM_SHARDS = 24
PACKING_END_ID = 2
QUERY_SAMPLE_INTERVAL = 100

_ROW_OVERHEAD_BYTES = 8


def _load_texts(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read the documents, repartitioning them if there are too few input files to use all cores."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", *extra_columns)
    return (
        docs
        if len(docs.inputFiles()) >= spark.sparkContext.defaultParallelism
        else repartition_if_small(docs, "doc_id")
    )


def token_shard_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as binary shards of 1,024-token sequences in training order and return an index of locations."""
    store = Store(spark, output_dir)
    return with_shard_paths(
        write_token_shards(read_documents(spark, data_dir), store.folder), store
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, at Jaccard similarity 0.8 over 5-word shingles."""
    return find_near_duplicates(_load_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from its language's reference profile, and ``kept`` flag."""
    return evaluate_quality(_load_texts(spark, data_dir, "lang")).drop("text", "lang")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot after shuffling into 24 shards balanced by row count."""
    doc_stats = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + _ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(materialize(doc_stats), NUM_SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens and return each chunk's position and token ID checksum."""
    return pack_documents(
        _load_texts(spark, data_dir),
        end_id=PACKING_END_ID,
        payload={"ids_crc32": F.crc32("ids")},
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace, with their text digest."""
    return find_exact_duplicates(read_documents(spark, data_dir), with_digest=True)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode back to the original text."""
    return encode_pieces(_load_texts(spark, data_dir)).selectExpr(
        "doc_id", "size(ids) AS n_tokens", "ids", "round_trip"
    )


def _listed(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and then by start."""

    def to_sortable_entry(span: Column) -> Column:
        formatted = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias(
            "written"
        )
        return F.struct(
            F.array_position(F.lit(list(PII_KINDS)), span["kind"]),
            span["start"],
            formatted,
        )

    return F.array_join(
        F.sort_array(F.transform(spans, to_sortable_entry))["written"], ","
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest of well-formed PII, along with all spans to redact."""
    kinds = [generator.kind for generator in BASE_GENERATORS]
    return find_pii(_load_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in kinds
        ),
        F.sha2(_listed(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        _listed(F.col("spans")).alias("spans"),
    )


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a digest of the remaining text."""
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_passages(_load_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source distances within each language and each source's 50 most overrepresented terms."""
    return audit_sources(_load_texts(spark, data_dir, "lang", "source"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product, excluding self, for each vector whose ID is divisible by 100."""
    vectors = spark.read.parquet(Tables(spark, data_dir).path("embeddings"))
    return top_k_search(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def document_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of a word that is long enough for spelling comparison."""
    return extract_words(_load_texts(spark, data_dir))


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to a much more frequent spelling at edit distance 1, if one exists."""
    return find_spelling_variants(document_words(spark, data_dir))
