import numpy as np

import corpus_pipeline
from stockpot.storage import Store, materialize
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_edge_case_documents,
    generate_words,
)
from tests.support import index_by, collect_rows


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, output, compiled):
    clean = {seed: " ".join(generate_words(seed, 400)) for seed in range(30)}
    # The email address and the corrupted texts are synthetic test data.
    with_pii = {30: " ".join(generate_words(30, 200)) + " someone@example.org"}
    low_quality = {40: "too short", 41: clean[1].upper(), 42: None}
    duplicates = {
        50: clean[2] + "\n",
        51: " ".join(replace_words(generate_words(3, 400), 200)),
    }
    docs = documents(spark, clean | with_pii | low_quality | duplicates)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    pieces = collect_rows(corpus_pipeline.run(spark, str(tmp_path), output))
    stage_dfs = {
        name: Store(spark, output).load(name) for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(df.dtypes == docs.dtypes for df in stage_dfs.values())
    stage_rows = {
        name: index_by(collect_rows(df), "doc_id") for name, df in stage_dfs.items()
    }
    assert stage_rows["quality"].keys() == {*range(31), 50, 51}
    assert stage_rows["exact_dedup"].keys() == stage_rows["quality"].keys() - {2}
    assert stage_rows["near_dedup"].keys() == stage_rows["exact_dedup"].keys() - {51}
    redacted = with_pii[30].replace("someone@example.org", "[EMAIL]")
    assert stage_rows["pii"] == stage_rows["near_dedup"] | {
        30: stage_rows["near_dedup"][30] | {"text": redacted, "n_chars": len(redacted)}
    }
    assert {
        (row["doc_id"], row["start"]): np.frombuffer(row["ids"], "<u4").tolist()
        for row in pieces
    } == {
        (doc_id, start): ids
        for doc_id, row in stage_rows["pii"].items()
        for start, ids in plain.pieces(row["text"], 1024, 2)
    }


def test_stages_handle_edge_cases_and_preserve_columns(spark):
    docs = materialize(make_edge_case_documents(spark))
    input_rows, counts = collect_rows(docs), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = collect_rows(stage(spark, docs, ""))
        assert all(row in input_rows for row in rows)
        counts[name] = len(rows)
    assert counts == {"quality": 5, "exact_dedup": 11, "near_dedup": 13, "pii": 19}
    expected_piece_count = sum(
        len(plain.pieces(text, 1024, 2)) for text in EDGE_CASE_TEXTS.values()
    )
    assert (
        corpus_pipeline.pack_sequences(spark, docs, "").count() == expected_piece_count
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
