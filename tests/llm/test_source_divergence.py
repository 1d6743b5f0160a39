import random
from collections import Counter

import numpy as np
import pytest

from stockpot.llm import queries, source_divergence, sql
from stockpot.llm.pattern_tree import ROOT, PatternTree
from stockpot.llm.source_divergence import audit_sources
from tests.llm import plain
from tests.llm.corpora import make_edge_case_documents, run_duckdb_query
from tests.support import assert_same_rows


def corpus(spark, rows):
    return spark.createDataFrame(rows, "lang string, source string, text string")


def test_query_matches_sql_and_brute_force(spark, data, compiled):
    audit_df = queries.source_divergences(spark, data.dir)
    assert audit_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_same_rows(audit_df, run_duckdb_query(data, sql.SOURCE_DIVERGENCES))
    rows = [(row["lang"], row["source"], row["text"]) for row in data.rows("documents")]
    assert_same_rows(audit_df, plain.source_audit(rows))


def test_handles_many_sources_skew_ties_and_groups_without_terms(spark, as_if_large):
    rng = random.Random(0)
    terms = [
        "The",
        "the",
        "É",
        "é",
        "東京",
        "\U0001f370",
        "￮",
        "a b",
        "x_y",
        "it's",
        *"bcdfghjk",
    ]
    sources = ["hot"] * 20 + [
        None,
        "",
        "\U0001f370",
        "￮",
        *(f"site{number}" for number in range(36)),
    ]
    rows = [
        (
            rng.choice(["en", "de", None]),
            rng.choice(sources),
            "1,".join(rng.choices(terms, k=rng.randrange(6))),
        )
        for _ in range(900)
    ]
    rows += [
        ("en", "mute", None),
        ("en", "silent", "1 2 3"),
        ("xx", "a", "rare"),
        ("xx", "b", ""),
        ("yy", "a", "b"),
    ]
    assert_same_rows(
        audit_sources(corpus(spark, rows), 20, top_terms=3),
        plain.source_audit(rows, 20, 3),
    )


def test_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    assert_same_rows(
        audit_sources(docs, 1),
        plain.source_audit(docs.select("lang", "source", "text").collect(), 1),
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("count", [0, 10**13 + 1])
def test_smoothed_share_is_exact_when_product_exceeds_64_bits(spark, count):
    totals_df = spark.createDataFrame(
        [(count, 3 * 10**14, 10**8)], "count bigint, total bigint, terms bigint"
    )
    share = totals_df.select(
        source_divergence._smoothed_share("count", "total", 5)
    ).first()[0]
    assert share == 1 + 10**9 * (count + 5) // (3 * 10**14 + 5 * 10**8)


def test_pattern_tree_has_one_node_per_prefix_and_visits_each_ancestor_once():
    rows = {(1, 5, 9): 2, (1, 5): 3, (1, 6, 9): 1, (5, 9): 10}
    items = np.concatenate(list(rows))
    tree = PatternTree.grow(
        items, np.array([*map(len, rows)]), np.array([*rows.values()])
    )

    def get_path(node):
        return (
            ()
            if node == ROOT
            else (*get_path(tree.parent[node]), items[tree.place[node]])
        )

    prefixes = Counter(
        row[:size]
        for row, count in rows.items()
        for size in [*range(1, len(row) + 1)] * count
    )
    assert sorted(
        (get_path(node), weight) for node, weight in enumerate(tree.weight)
    ) == sorted(prefixes.items())
    visited = [
        (get_path(node), get_path(ancestor))
        for step in tree.ancestry()
        for node, ancestor in zip(*step)
    ]
    assert sorted(visited) == sorted(
        (prefix, prefix[:size]) for prefix in prefixes for size in range(1, len(prefix))
    )
