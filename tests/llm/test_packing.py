import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings, strategies

from stockpot.llm import queries
from stockpot.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from stockpot.storage import session_settings
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    get_texts_by_id,
)
from tests.support import assert_same_rows, index_by, collect_rows


def get_sequence_fill(rows, capacity):
    token_counts = Counter()
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == token_counts[row["sequence_id"]]
        token_counts[row["sequence_id"]] += row["length"]
    assert max(token_counts.values()) <= capacity
    return token_counts


def expected_pieces(texts, capacity, end_id, digest=bytes):
    return {
        (doc_id, piece): (start, len(ids), digest(np.array(ids, "<u4").tobytes()))
        for doc_id, text in texts.items()
        for piece, (start, ids) in enumerate(plain.pieces(text, capacity, end_id))
    }


@settings(deadline=None)
@given(strategies.lists(strategies.integers(1, 20)), strategies.integers(1, 4))
def test_packer_selects_best_fit_bin_and_evicts_fullest(lengths, max_open):
    packer, fill_levels, bins_started = BestFitPacker(20, max_open), [], 0
    for length in lengths:
        level = max((level for level in fill_levels if level + length <= 20), default=0)
        if level:
            fill_levels.remove(level)
        elif len(fill_levels) == max_open and length < 20:
            fill_levels.remove(max(fill_levels))
        bins_started += not level
        fill_levels += [level + length] * (level + length < 20)
        assert packer.place(length)[1] == level
        assert (packer.started, packer.open) == (
            bins_started,
            len(fill_levels),
        ) and packer.open <= max_open


def test_packs_entire_corpus_with_little_padding(spark, data, compiled):
    rows = collect_rows(queries.packed_pieces(spark, data.dir))
    pieces = {
        key: (row["start"], row["length"], row["ids_crc32"])
        for key, row in index_by(rows, "doc_id", "piece").items()
    }
    assert pieces == expected_pieces(get_texts_by_id(data), 1024, 2, zlib.crc32)
    token_counts = get_sequence_fill(rows, 1024)
    assert len(token_counts) < 1.01 * token_counts.total() / 1024


def test_packs_and_assembles_edge_cases(spark):
    packed_df = pack_documents(
        make_edge_case_documents(spark), capacity=101, open_bins=2
    )
    rows = collect_rows(packed_df)
    pieces = {
        key: (row["start"], row["length"], row["ids"])
        for key, row in index_by(rows, "doc_id", "piece").items()
    }
    assert pieces == expected_pieces(EDGE_CASE_TEXTS, 101, 50256)
    sequences = index_by(collect_rows(assemble_sequences(packed_df)), "sequence_id")
    assert {
        key: len(row["ids"]) // 4 for key, row in sequences.items()
    } == get_sequence_fill(rows, 101)
    assert all(
        sequences[row["sequence_id"]]["ids"][4 * row["offset"] :].startswith(row["ids"])
        for row in rows
    )
    assert pack_documents(documents(spark, {})).count() == 0


def test_packing_is_independent_of_partitioning(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "repeat(' a', int(id % 23)) AS text"
    )
    baseline = collect_rows(pack_documents(docs, capacity=16, open_bins=64, payload={}))
    token_counts = get_sequence_fill(baseline, 16)
    assert len(token_counts) < 1.02 * token_counts.total() / 16
    with session_settings(spark, {"spark.sql.shuffle.partitions": "19"}):
        assert_same_rows(
            pack_documents(docs.repartition(5), capacity=16, open_bins=64, payload={}),
            baseline,
        )
