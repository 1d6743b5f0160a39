from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockpot.functions.ingredients import parse_ingredient_items, parse_list_literal
from stockpot.operators.ingredients import estimate_top_items
from stockpot.plans import ingredients, timing
from tests import plain
from tests.support import assert_same_rows, index_by, collect_rows

FRAGMENTS = [
    "1",
    "/",
    "2",
    " ",
    "\u00a0",
    "\n",
    ",",
    "'",
    "[",
    "cup",
    "s",
    ".",
    "OZ",
    "diced",
    "plus more",
    "É",
    "x",
]


def evaluate_column(spark, column, texts):
    return [
        row[0]
        for row in spark.createDataFrame([(text,) for text in texts], "text string")
        .select(column)
        .collect()
    ]


@pytest.mark.parametrize(
    ("text", "items", "tidy_items"),
    [
        ("1/2 teaspoon Salt, divided", ["salt"], ["salt"]),
        ("2 cups flour, 3 cloves garlic", ["s flour", "s garlic"], ["flour", "garlic"]),
        (
            "1 lb. beef, 2 cupcakes, 1 1/2 cups",
            [". beef", "cakes", "1 1/2 cups"],
            ["beef", "2 cupcakes", "1 1/2 cups"],
        ),
        (
            "['1 cup rice', '1 large onion, diced']",
            ["[1 cup rice", "onion", "diced]"],
            ["rice", "onion"],
        ),
        ("1 cup chopped", [], []),
        ("[]", ["[]"], []),
    ],
)
def test_parsing_matches_known_examples(spark, text, items, tidy_items):
    parsed_col = F.array(
        parse_ingredient_items("text"), parse_ingredient_items("text", tidy=True)
    )
    assert evaluate_column(spark, parsed_col, [text]) == [[items, tidy_items]]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=100,
        max_size=150,
    )
)
def test_parsing_matches_reference(spark, texts):
    assert evaluate_column(spark, parse_ingredient_items("text"), texts) == [
        plain.items(text) for text in texts
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(st.characters(codec="utf-8", max_codepoint=0xFFFF))),
        min_size=20,
        max_size=30,
    )
)
def test_list_literals_round_trip(spark, lists):
    texts = [*map(repr, lists), *map(ascii, lists)]
    assert (
        evaluate_column(spark, parse_list_literal(F.col("text")), texts)
        == lists + lists
    )


def test_list_literal_escape_sequence_edge_cases(spark):
    text = r"['\x4', '\u12', '\q', '\\n', '\ud83c\udf72', '\ud83c']"
    assert evaluate_column(spark, parse_list_literal(F.col("text")), [text]) == [
        [r"\x4", r"\u12", r"\q", r"\n", "🍲", "\N{REPLACEMENT CHARACTER}"]
    ]


def test_list_literals_are_decoded(spark, tables):
    expected = []
    for recipe_id, recipe in tables.keyed("recipes").items():
        entries = plain.list_entries(recipe["ingredients"])
        raw = recipe["ingredients"] if entries is None else None
        expected.append(
            {
                "recipe_id": recipe_id,
                "is_list": entries is not None,
                "entries": entries,
                "raw": raw,
            }
        )
    assert_same_rows(ingredients.decode_ingredient_lists(spark, tables.dir), expected)


def assert_within_sketch_error(rows, texts):
    counts = Counter(item for text in texts for item in plain.items(text))
    rows = sorted(rows, key=lambda row: (-row["estimate"], row["item"]))
    assert [row["place"] for row in rows] == list(range(1, min(25, len(counts)) + 1))
    assert all(
        abs(row["estimate"] - counts[row["item"]]) <= counts.total() / 1000
        for row in rows
    )
    max_omitted_count = max(
        (counts[item] for item in counts.keys() - index_by(rows, "item").keys()),
        default=0,
    )
    assert (
        max_omitted_count - min(counts[row["item"]] for row in rows)
        <= counts.total() / 500
    )


def test_approx_counts_are_within_error_bound(spark, tables):
    rows = collect_rows(ingredients.top_ingredients_approx(spark, tables.dir))
    assert_within_sketch_error(
        rows, [recipe["ingredients"] for recipe in tables.rows("recipes")]
    )


@pytest.mark.parametrize("common_items", [3, 40])
def test_error_bound_holds_when_cardinality_exceeds_sketch_capacity(
    spark, common_items
):
    ingredients_expr = (
        f"concat('a', id, ', b', id, ', common ', int(sqrt(id % {common_items**2})))"
    )
    recipes_df = spark.range(60_000, numPartitions=3).selectExpr(
        "id AS recipe_id", f"{ingredients_expr} AS ingredients"
    )
    assert_within_sketch_error(
        collect_rows(estimate_top_items(recipes_df)),
        [row["ingredients"] for row in collect_rows(recipes_df)],
    )


def test_time_estimates_match_known_values(spark, own):
    cases = [
        ("Mix. Bake 20 minutes. Cool 1 hour.", "Medium", (6, 80, 106)),
        ("Simmer 1.5 hours.", "hard", (5, 300, 335)),
        ("Roast 3-4 hours", "unrated", (5, 240, 255)),
        ("Take a 10-minute rest.", "Easy", (5, 0, 15)),
        ("Wait 0000000000001 minutes", None, (5, None, None)),
    ]
    own.add(
        "recipes",
        [
            {"recipe_id": n, "instructions": case[0], "difficulty": case[1]}
            for n, case in enumerate(cases)
        ],
    )
    assert [
        row[2:] for row in sorted(timing.estimate_times(spark, own.dir).collect())
    ] == [case[2] for case in cases]


def test_approx_time_quantiles_are_within_rank_error(spark, tables):
    recipes = tables.keyed("recipes")
    minutes_by_difficulty = {}
    for row in tables.sql("estimate_times"):
        difficulty = (recipes[row["recipe_id"]]["difficulty"] or "").lower()
        if row["total_minutes"] is not None:
            minutes_by_difficulty.setdefault(
                difficulty if difficulty in ("easy", "medium", "hard") else "other", []
            ).append(row["total_minutes"])
    rows = index_by(
        collect_rows(timing.time_quantiles_approx(spark, tables.dir)), "difficulty"
    )
    assert rows.keys() == minutes_by_difficulty.keys()
    for difficulty, row in rows.items():
        minutes, count = sorted(minutes_by_difficulty[difficulty]), len(
            minutes_by_difficulty[difficulty]
        )
        assert (row["recipe_count"], row["min_minutes"], row["max_minutes"]) == (
            count,
            minutes[0],
            minutes[-1],
        )
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            allowed_values = [
                value
                for rank, value in enumerate(minutes, 1)
                if abs(rank - quantile * count) <= count / 200 + 1
            ]
            assert row[name] in allowed_values
