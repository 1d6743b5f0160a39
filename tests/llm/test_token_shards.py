import zlib
from pathlib import Path

import numpy as np

from stockpot.llm import queries
from stockpot.llm.token_shards import read_token_shards, write_token_shards
from stockpot.storage import Store, session_settings
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    get_texts_by_id,
)
from tests.plain import token_ids
from tests.support import assert_same_rows, collect_rows


def assert_round_trip(index, folder, texts, end_id=50256):
    index, sequences = sorted(collect_rows(index), key=lambda row: row["slot"]), list(
        read_token_shards(folder)
    )
    assert [row["slot"] for row in index] == list(range(len(sequences)))
    assert [row["ids_crc32"] for row in index] == [zlib.crc32(ids) for ids in sequences]
    unshuffled = sorted(index, key=lambda row: row["sequence"])
    assert unshuffled != index and [
        row["slot"] for row in unshuffled
    ] == plain.feistel_permutation(len(index), 42)
    token_stream = np.concatenate(
        [sequences[row["slot"]][: row["n_tokens"]] for row in unshuffled]
    ).tolist()
    assert token_stream == [
        token
        for doc_id in sorted(texts)
        for token in (*token_ids(texts[doc_id] or ""), end_id)
    ]
    assert (
        sequences[unshuffled[-1]["slot"]][unshuffled[-1]["n_tokens"] :] == end_id
    ).all()
    return index, sequences


def test_shards_contain_entire_corpus(spark, tiny, output, compiled):
    index = queries.token_shard_index(spark, tiny.dir, output)
    assert_round_trip(
        index, Store(spark, output).require("token_shards"), get_texts_by_id(tiny)
    )
    assert {row.path for row in index.collect()} == {
        f"file:{file}" for file in Path(output).rglob("*.bin")
    }


def test_shards_support_random_access_by_slot(spark, output):
    index = write_token_shards(
        make_edge_case_documents(spark), output, sequence_length=333, shard_sequences=50
    )
    folder = Store(spark, output).require("token_shards")
    index, sequences = assert_round_trip(index, folder, EDGE_CASE_TEXTS)
    files = sorted(Path(folder).glob("*.bin"))
    assert {file.stat().st_size for file in files[:-1]} == {50 * 333 * 2}
    for row in index[::37]:
        assert (
            np.fromfile(files[row["shard"]], "<u2", 333, offset=row["byte_offset"])
            == sequences[row["slot"]]
        ).all()
    for slot in (1, 50, 149, len(sequences) - 1, len(sequences)):
        assert np.array_equal(list(read_token_shards(folder, slot)), sequences[slot:])


def test_shuffle_order_depends_on_seed_not_partitioning(spark, tiny):
    docs = documents(spark, get_texts_by_id(tiny))
    baseline = collect_rows(write_token_shards(docs))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(write_token_shards(docs.repartition(7)), baseline)
    assert (
        sum(row in baseline for row in collect_rows(write_token_shards(docs, seed=1)))
        < 10
    )


def test_large_token_ids_use_wider_dtype(spark, output):
    texts = {doc_id: f"text number {doc_id}" for doc_id in range(20)}
    index = write_token_shards(
        documents(spark, texts), output, sequence_length=7, end_id=70_000
    )
    assert_round_trip(
        index, Store(spark, output).require("token_shards"), texts, 70_000
    )


def test_empty_corpus_has_no_sequences(spark, output):
    assert write_token_shards(documents(spark, {}), output).count() == 0
    assert not list(read_token_shards(Store(spark, output).require("token_shards")))
