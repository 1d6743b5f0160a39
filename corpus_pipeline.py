"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory. All stages except
the last preserve the input columns. From the second stage on, rows with the same ``doc_id`` are treated as one document
and rows with a null ``doc_id`` are dropped. The first stage drops null and empty texts. Empty input gives empty output.
No stage truncates long texts, and extra input columns never collide with a stage's internal column names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.llm.corpus import filter_documents, read_documents
from stockpot.llm.exact_dedup import find_exact_duplicates
from stockpot.llm.near_duplicates import find_near_duplicates
from stockpot.llm.packing import pack_documents
from stockpot.llm.pii import find_pii, redact_spans
from stockpot.llm.quality import evaluate_quality
from stockpot.llm.queries import PACKING_END_ID
from stockpot.session import build_session
from stockpot.storage import Store


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language."""
    return (
        evaluate_quality(docs.select("text", "lang", F.struct("*").alias("row")))
        .filter("kept")
        .select("row.*")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace differences, keeping the longest and breaking ties by smallest ID."""
    return filter_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each connected component."""
    return filter_documents(docs, find_near_duplicates(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars`` for the redacted texts."""
    spans_df = find_pii(docs.select("text", F.struct("*").alias("row")))
    redacted_df = spans_df.withColumn(
        "text", redact_spans(F.col("text"), F.col("spans"))
    )
    updated_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return redacted_df.select(
        F.when(F.size("spans") > 0, updated_row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack texts into 1,024-token sequences. Return one row per segment with its token IDs and position."""
    return pack_documents(
        docs,
        end_id=PACKING_END_ID,
        payload={"ids": F.col("ids"), "ids_crc32": F.crc32("ids")},
    )


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    store = Store(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store.save(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line or under spark-submit."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the result of each stage")
    options = parser.parse_args()
    print(
        f"Packed {run(build_session(), options.data, options.output).count()} pieces into {options.output}"
    )


if __name__ == "__main__":
    main()
