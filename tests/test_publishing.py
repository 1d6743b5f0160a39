from itertools import product

import pyarrow as pa
import pytest

from stockpot.operators import repair
from stockpot.plans import publishing
from stockpot.storage import Store
from tests import plain
from tests.support import assert_same_rows, collect_rows, read_text_report

TEMPLATES = [
    ("pork", "TITLE: Roast\nINGREDIENTS: pork"),
    ("default", "TITLE: Bowl\nINGREDIENTS: rice"),
]


def make_generation_df(spark, path, text):
    return spark.createDataFrame(
        [(path, text)], "image_path string, text string"
    ).coalesce(1)


@pytest.mark.parametrize(
    ("path", "text", "recipe"),
    [
        (
            "pie.jpg",
            "TITLE: Pie\nINGREDIENTS: ['egg', 'egg', 'salt']\nINSTRUCTIONS: Mix.\nBake.\nBake.",
            "TITLE: Pie\nINGREDIENTS: egg, salt\nINSTRUCTIONS: Mix. Bake.",
        ),
        ("pie.jpg", "hello", "TITLE: Unknown\nINGREDIENTS: None\nINSTRUCTIONS: None"),
        (
            "pork/pie.jpg",
            "INSTRUCTIONS: Preheat oven.",
            "[SIMULATED]\nTITLE: Bowl\nINGREDIENTS: rice",
        ),
        (
            "Pork-pie.jpg",
            "INSTRUCTIONS: Preheat oven.",
            "TITLE: Roast\nINGREDIENTS: None\nINSTRUCTIONS: Preheat oven.",
        ),
        ("pork-pie.jpg", None, "[SIMULATED]\nTITLE: Roast\nINGREDIENTS: pork"),
    ],
)
def test_repair_matches_known_examples(spark, path, text, recipe):
    assert (
        repair.repair_recipes(make_generation_df(spark, path, text), TEMPLATES)
        .first()
        .recipe
        == recipe
    )


def test_missing_title_is_derived_from_file_name(spark):
    titled_df = repair.enforce_titles(
        make_generation_df(spark, "a/plum_tart-mini.jpg", "Bake.")
    )
    assert titled_df.first().recipe == "TITLE: Plum Tart-Mini\nBake."


def test_repair_requires_default_template(spark):
    with pytest.raises(ValueError, match="default"):
        repair.repair_recipes(make_generation_df(spark, "a.jpg", None), TEMPLATES[:1])


def test_ingredient_line_splitting_matches_reference(spark):
    lines = [
        "".join(line)
        for length in range(6)
        for line in product("é ,-.'", repeat=length)
    ]
    generations = pa.table(
        {
            "image_path": ["a.jpg"] * len(lines),
            "text": [f"INGREDIENTS: {line}" for line in lines],
        }
    )
    for row in collect_rows(
        repair.restructure(spark.createDataFrame(generations).repartition(4), TEMPLATES)
    ):
        assert row["recipe"] == plain.restructure_generation(row, TEMPLATES)


def test_restructure_recipes_matches_reference(spark, tables):
    templates = tables.keywords("template")
    expected = [
        {
            "generation_id": generation_id,
            "recipe": plain.restructure_generation(row, templates),
        }
        for generation_id, row in tables.keyed("generations").items()
        if row["text"] is not None
    ]
    assert_same_rows(publishing.restructure_recipes(spark, tables.dir), expected)


def assert_published(spark, tables, output, job, status_column, get_expected):
    expected = []
    for generation_id, row in sorted(tables.keyed("generations").items()):
        status, recipe = get_expected(row)
        key = {"generation_id": generation_id, "run_id": row["run_id"]}
        expected.append(
            key
            | {
                status_column: status,
                "recipe": recipe,
                "block": plain.block(row, recipe),
            }
        )
    assert_same_rows(job(spark, tables.dir, output), expected)
    reports_dir = Store(spark, output).latest("inference_reports")
    for run_id in {row["run_id"] for row in expected}:
        blocks = [row["block"] + "\n" for row in expected if row["run_id"] == run_id]
        assert read_text_report(f"{reports_dir}/run_id={run_id}") == "".join(blocks)


def test_repaired_recipes_are_published(spark, tables, output):
    templates = tables.keywords("template")
    assert_published(
        spark,
        tables,
        output,
        publishing.run_inference,
        "is_fallback",
        lambda row: plain.repaired(row, templates),
    )


def test_titled_recipes_are_published(spark, tables, output):
    def get_expected(row):
        if row["text"] is None:
            return "failed", f"Error: Failed to generate recipe for {row['image_path']}"
        return "kept" if plain.titled(row) == row["text"] else "titled", plain.titled(
            row
        )

    assert_published(
        spark, tables, output, publishing.run_inference_titled, "status", get_expected
    )
