from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from stockpot.llm.corpus import deduplicate_by_id
from stockpot.llm.expressions import prefix_scan, expand_struct
from stockpot.llm.feistel import permute
from stockpot.llm.words import TokenizedTexts, slice_by_bytes
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, make_edge_case_documents


@settings(deadline=None)
@given(strategies.lists(strategies.text(" \t\n\x0b\x0c\r\x1c\x85\u00a0aé"), max_size=6))
def test_tokenizer_splits_on_ascii_whitespace_only(texts):
    words = TokenizedTexts.split(pa.array(["skipped text", *texts])[1:])
    assert words.flat.to_pylist() == [
        word for text in texts for word in plain.words(text)
    ]
    assert words.counts.tolist() == [len(plain.words(text)) for text in texts]


def test_slice_by_bytes_covers_each_text_exactly_once():
    texts = pa.array(["", "aaaa", "b" * 30, "", "cc", "d" * 9, ""])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in slice_by_bytes(texts, 10)
    ]
    assert len(batches) > 1 and sum(batches, []) == texts.to_pylist()


def test_prefix_scan_carries_across_block_boundaries(spark):
    lists = [
        [(7 * value) % 11 for value in range(size)]
        for size in (0, 1, 127, 128, 129, 256, 1000)
    ]
    df = spark.createDataFrame(
        pa.table({"values": pa.array(lists, pa.list_(pa.int32()))})
    )
    scanned_df = df.select(
        "values", prefix_scan(df["values"]), prefix_scan(df["values"], F.greatest)
    )
    for values, sums, maxima in scanned_df.collect():
        assert (sums, maxima) == (
            list(accumulate(values, initial=0)),
            list(accumulate(values, max, initial=0)),
        )


@pytest.mark.parametrize("count", [1, 2, 3, 5, 16, 17, 10_001])
def test_feistel_network_permutes_any_range(spark, count):
    slots = spark.range(count).select(permute(F.col("id"), count, 7)).collect()
    assert sorted(row[0] for row in slots) == list(range(count))


def test_permutation_is_uncorrelated_with_input_and_across_keys(spark):
    permuted_df = spark.range(10_001).select(
        "id", *(permute(F.col("id"), 10_001, key).alias(f"key{key}") for key in (1, 2))
    )
    assert (
        max(
            map(
                abs,
                permuted_df.select(
                    F.corr("id", "key1"), F.corr("key1", "key2")
                ).first(),
            )
        )
        < 0.04
    )


def test_permutation_handles_a_trillion_rows(spark):
    count = 10**12 + 1
    slots = {
        row[0]
        for row in spark.range(count - 1000, count)
        .select(permute(F.col("id"), count, 7))
        .collect()
    }
    assert len(slots) == 1000 and 0 <= min(slots) < count / 100 < max(slots) < count


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    docs = make_edge_case_documents(spark)
    deduplicated_df = deduplicate_by_id(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        map(tuple, deduplicated_df.select("doc_id", "text").collect())
    ) == sorted(EDGE_CASE_TEXTS.items())


def test_expand_struct_replaces_only_matching_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "row int, KEPT int, `a.b` int")
    assert expand_struct(df, F.expr("struct(row + 8 AS kept)")).first().asDict() == {
        "row": 1,
        "a.b": 3,
        "kept": 9,
    }
