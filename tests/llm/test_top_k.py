import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockpot.llm import queries, sql, top_k
from stockpot.llm.top_k import top_k_search
from tests.llm import plain
from tests.llm.corpora import run_duckdb_query
from tests.support import assert_same_rows


def embeddings(spark, pairs):
    df = spark.createDataFrame(
        list(pairs), "vec_id bigint, embedding array<double>"
    ).coalesce(2)
    return df.withColumns(
        {
            name: F.lit(name)
            for name in ("id", "vector", "block", "low", "score", "rank", "x")
        }
    )


def test_nearest_embeddings_matches_sql_and_brute_force(spark, data, compiled):
    result_df = queries.nearest_embeddings(spark, data.dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        result_df, run_duckdb_query(data, sql.NEAREST_EMBEDDINGS, "embeddings")
    )
    vectors = {row["vec_id"]: row["embedding"] for row in data.rows("embeddings")}
    assert_same_rows(
        result_df,
        plain.top_k(
            {key: vec for key, vec in vectors.items() if key % 100 == 0}, vectors
        ),
    )


@pytest.mark.parametrize("size", [0.003, 30, 3e5])
def test_tiled_search_on_skewed_vectors_matches_brute_force_at_any_magnitude(
    spark, as_if_large, size
):
    samples = np.random.default_rng(0).uniform(-size, size, (600, 6)).tolist()
    vectors = {7 * key - 900: samples[key if key % 3 else 0] for key in range(600)}
    query_vectors = dict(list(vectors.items())[::7])
    result_df = top_k_search(
        embeddings(spark, query_vectors.items()),
        embeddings(spark, vectors.items()),
        12,
        block_values=300,
    )
    assert_same_rows(result_df, plain.top_k(query_vectors, vectors, 12))


def test_later_passes_prune_low_scoring_blocks(spark, monkeypatch):
    visit_counts = []
    original_score = top_k._TileGrid.score

    def score_spy(grid, visits_df, *args):
        visit_counts.append(visits_df.count())
        return original_score(grid, visits_df, *args)

    monkeypatch.setattr(top_k._TileGrid, "score", score_spy)
    vectors_df = embeddings(
        spark, enumerate(np.random.default_rng(1).normal(size=(799, 4)).tolist())
    )
    assert (
        top_k_search(
            vectors_df.filter("vec_id < 5"), vectors_df, k=1, block_values=32
        ).count()
        == 5
    )
    assert (
        visit_counts[0] == 5 * 100
        and len(visit_counts) > 2
        and max(visit_counts[1:]) < 10
        and visit_counts[-1] == 5
    )


def test_handles_edge_case_duplicate_and_invalid_rows(spark):
    valid = {
        -(2**63): [1.0, -0.0001],
        0: [],
        1: [0.0, 0.0],
        2: [0.5],
        3: [0.25] * 5000,
        2**63 - 1: [-1.0, 2.0],
    }
    invalid = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf, 0.0]),
        (None, [1.0]),
        (2, [0.1, 9.0]),
    ]
    vectors_df = embeddings(spark, [*valid.items(), *valid.items(), *invalid])
    assert_same_rows(top_k_search(vectors_df, vectors_df), plain.top_k(valid, valid))


@pytest.mark.parametrize(
    ("asked", "held"), [([], []), ([1], []), ([], [1]), ([1], [1])]
)
def test_returns_no_rows_for_empty_input_or_self_match(spark, asked, held):
    assert (
        top_k_search(
            *(embeddings(spark, [(key, [1.0]) for key in ids]) for ids in (asked, held))
        ).collect()
        == []
    )


def test_raises_on_possible_score_overflow(spark):
    vectors_df = embeddings(spark, [(1, [1e30]), (2, [1.0])])
    with pytest.raises(ValueError, match="64 bits"):
        top_k_search(vectors_df, vectors_df)
