"""Read, deduplicate and filter corpus documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.sources.tables import Tables

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        Tables(spark, data_dir).path("documents")
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``.

    Among rows with the same ID, the one with the lexicographically greatest text is kept. Rows with a null ID cannot
    be referenced and are dropped. The text is shuffled only if duplicate IDs exist.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    if not docs.groupBy("doc_id").count().filter("count > 1").count():
        return docs
    rows_df = docs.select("doc_id", F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct("row.text", F.to_json("row")))
    return rows_df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select a 64-bit ``doc_id`` and a non-null ``text``, deduplicated by ID."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def filter_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Deduplicate documents by ID and drop those with ``kept`` false in ``decisions_df``, preserving all columns."""
    # The dropped IDs are narrow but scale with the corpus, so use a shuffle hash join, which avoids sorting the text.
    dropped_ids_df = (
        decisions_df.filter("NOT kept").select("doc_id").hint("shuffle_hash")
    )
    rows_df = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    return rows_df.join(dropped_ids_df, "doc_id", "left_anti").select("row.*")
