"""Small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "result",
    "kept",
    "id",
    "key",
    "count",
    "ids",
    "spans",
    "shard",
    "pos",
    "start",
    "_salt",
    "a.b",
)


def generate_words(seed, count):
    """Generate random words that are mostly unique to the seed, mixed with a few stop words."""
    rng = random.Random(seed)
    stop_words = ["the", "the", "the", "of", "of", "and", "to", "in"]
    return [
        (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices("abcdefghilmnorstu", k=6))
        )
        for _ in range(count)
    ]


def replace_words(words, *indices):
    return [
        f"edit{index}" if index in indices else word for index, word in enumerate(words)
    ]


EDGE_CASE_TEXTS = {
    -(2**63): " ".join(generate_words(1, 70)),
    -1: None,
    0: "",
    1: " \t\r\n\x0b\x0c",
    2: "one",
    3: "one",
    4: "o n e",
    5: "\n" + "\t ".join(generate_words(1, 70)) + "\r\n",
    6: "café\u00a0crème \U0001f370 東京\u3000x \x00 \x1c \x85 \ufeff <|endoftext|>",
    7: "again " * 200,
    8: "again " * 60 + "and so on\nand so on\n \n \nand so on\r\n",
    9: " ".join(generate_words(2, 30_000)),
    10: " ".join(replace_words(generate_words(2, 30_000), 0, 15_000, 15_030, 29_999)),
    11: "x" * 20_000,
    12: "#*$%&|<> a b c d e a b c d e f",
    2**63 - 1: " ".join(generate_words(3, 20) + generate_words(1, 70)[:50]),
}


def documents(spark, texts):
    """Build a documents DataFrame from a dict of texts keyed by id, or from (id, text) pairs."""
    pairs = list(texts.items() if isinstance(texts, dict) else texts)
    ids = pa.array([pair[0] for pair in pairs], pa.int64())
    texts = pa.array([pair[1] for pair in pairs], pa.string())
    df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(3)
    return df.selectExpr(
        "*", "'en' AS lang", "'test' AS source", "bigint(length(text)) AS n_chars"
    )


def make_edge_case_documents(spark):
    """Build documents from ``EDGE_CASE_TEXTS`` with conflicting columns, nulls, a duplicate row, a duplicate id and a null id."""
    df = documents(
        spark,
        [*EDGE_CASE_TEXTS.items(), (3, "one"), (3, "an earlier text"), (None, "no id")],
    )
    nullable_columns = {
        name: F.when(F.col("doc_id") > 5, F.col(name))
        for name in ("lang", "source", "n_chars")
    }
    return df.withColumns(
        nullable_columns | {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def get_texts_by_id(dataset):
    return {row["doc_id"]: row["text"] for row in dataset.rows("documents")}


def run_duckdb_query(dataset, query, table="documents"):
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(dataset.path(table)))
        return connection.sql(query).to_arrow_table().to_pylist()
