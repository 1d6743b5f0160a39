from itertools import product

from stockpot.llm import exact_dedup, queries, sql
from stockpot.llm.exact_dedup import find_exact_duplicates
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    run_duckdb_query,
    get_texts_by_id,
)
from tests.support import assert_same_rows, collect_rows


def test_query_matches_sql_and_brute_force(spark, data, compiled):
    rows = collect_rows(queries.exact_duplicate_groups(spark, data.dir))
    texts = get_texts_by_id(data)
    assert_same_rows(rows, run_duckdb_query(data, sql.EXACT_DUPLICATE_GROUPS))
    digests = {
        doc_id: {"text_sha256": plain.sha256("".join(plain.words(text)))}
        for doc_id, text in texts.items()
    }
    assert_same_rows(
        rows, (row | digests[row["doc_id"]] for row in plain.exact_duplicates(texts))
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = find_exact_duplicates(
        documents(spark, {1: "ab", 2: "a b", 3: "ab\n", 4: "Ab", 5: None, 6: " "})
    ).collect()
    assert sorted(rows) == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
    ]


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_BUCKETS", 1)
    texts = dict(
        enumerate(
            "".join(text)
            for length in range(6)
            for text in product("aé ", repeat=length)
        )
    )
    assert_same_rows(
        find_exact_duplicates(documents(spark, texts), block_bytes=3),
        plain.exact_duplicates(texts),
    )


def test_handles_skewed_duplicate_group(spark, as_if_large):
    texts = {
        doc_id: "same start " + ("and same end" if doc_id % 3 == 0 else str(doc_id))
        for doc_id in range(6000)
    }
    assert_same_rows(
        find_exact_duplicates(documents(spark, texts), block_bytes=8),
        plain.exact_duplicates(texts),
    )


def test_handles_edge_cases(spark):
    assert_same_rows(
        find_exact_duplicates(make_edge_case_documents(spark)),
        plain.exact_duplicates(EDGE_CASE_TEXTS),
    )
    assert find_exact_duplicates(documents(spark, {})).count() == 0
