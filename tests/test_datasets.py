import math
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import PySparkException

from stockpot.operators import sampling
from stockpot.operators.titles import DISH_KEYWORDS
from stockpot.plans import datasets
from stockpot.storage import Store, session_settings
from tests import plain
from tests.odd_tables import GOOD_RECORD, HEADER
from tests.support import assert_same_rows, index_by, collect_rows


def get_candidates_by_id(dataset):
    return index_by(
        [row for row in dataset.sql("resolve_image_paths") if row["image_path"]],
        "recipe_id",
    )


def test_sample_has_exact_size(spark, tables):
    rows = collect_rows(datasets.sample_exact(spark, tables.dir))
    size = len(tables.rows("recipes")) * 3 // 5
    assert index_by(rows, "recipe_id").keys() == tables.keyed("recipes").keys()
    assert {row["sample_size"] for row in rows} == {size}
    assert sorted(row["draw_no"] for row in rows if row["draw_no"] is not None) == list(
        range(1, size + 1)
    )


def test_sampling_is_uniform_and_depends_only_on_ids_and_seed(spark):
    df = spark.range(20_000).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id % 50)) AS title"
    )
    for sample_fn in (
        lambda df, seed: sampling.draw_sample(df, ["id"], Fraction(1, 5), seed).filter(
            "draw_no > 0"
        ),
        lambda df, seed: sampling.stratified_split(
            df, ["id"], "title", Fraction(1, 5), seed
        ).filter("split = 'val'"),
    ):
        sampled_rows = collect_rows(sample_fn(df, 42))
        assert np.bincount(
            [row["id"] // 2000 for row in sampled_rows]
        ) == pytest.approx([400] * 10, rel=0.2)
        assert len(
            index_by(sampled_rows, "id").keys()
            & index_by(collect_rows(sample_fn(df, 7)), "id").keys()
        ) == pytest.approx(800, rel=0.15)
        no_coalesce_conf = {
            "spark.sql.shuffle.partitions": "19",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with session_settings(spark, no_coalesce_conf):
            assert_same_rows(sample_fn(df.repartition(3), 42), sampled_rows)


def test_random_split_has_exact_sizes(spark, tables):
    rows = collect_rows(datasets.split_random(spark, tables.dir))
    count = len(tables.rows("recipes"))
    assert Counter(row["split"] for row in rows) == {
        "train": count * 9 // 10,
        "val": count - count * 9 // 10,
    }


def test_stratified_split_meets_validation_quota_per_title(spark, tables):
    rows = collect_rows(datasets.split_stratified(spark, tables.dir))
    quotas = index_by(tables.sql("validation_quotas"), "title")
    assert (
        index_by(rows, "recipe_id", "title").keys()
        == index_by(tables.sql("recipes_with_images"), "recipe_id", "title").keys()
    )
    val_counts = Counter(row["title"] for row in rows if row["split"] == "val")
    assert all(
        row["val_quota"]
        == quotas[row["title"]]["val_quota"]
        == val_counts[row["title"]]
        for row in rows
    )


def test_classifier_data_is_labeled_and_stratified(spark, tables, output):
    paths, expected = tables.keyed("image_files"), []
    records = [
        record
        for file in tables.rows("recipe_files")
        for record in plain.strict_records(file)
    ]
    for record in records:
        candidate_paths = (
            [record["image_name"] + suffix for suffix in ("", ".jpg", ".jpeg", ".png")]
            if record["image_name"]
            else []
        )
        text_fields = {
            column: record[column] or f"No {column} available"
            for column in plain.TEXT_HEADERS
        }
        if path := next((name for name in candidate_paths if name in paths), None):
            expected.append(
                {
                    "file_id": record["file_id"],
                    "record_no": record["record_no"],
                    **text_fields,
                    "image_path": path,
                }
            )
    class_sizes = Counter(row["title"] for row in expected)
    labels = {title: label for label, title in enumerate(sorted(class_sizes))}

    rows = collect_rows(datasets.prepare_classifier_data(spark, tables.dir, output))
    val_counts = Counter(row["title"] for row in rows if row.pop("split") == "val")
    assert_same_rows(rows, [row | {"label": labels[row["title"]]} for row in expected])
    eligible_count = sum(size for size in class_sizes.values() if size > 1)
    quotas = {
        title: Fraction(math.ceil(eligible_count / 5) * size, eligible_count)
        for title, size in class_sizes.items()
        if size > 1
    }
    rounded_up = sorted(quotas, key=lambda title: (-(quotas[title] % 1), title))[
        : int(sum(quota % 1 for quota in quotas.values()))
    ]
    assert val_counts == Counter(
        {title: int(quota) + (title in rounded_up) for title, quota in quotas.items()}
    )

    store = Store(spark, output)
    assert {
        row.title: row.label for row in store.load("label_dictionary").collect()
    } == labels
    null_counts = index_by(collect_rows(store.load("missing_values")), "column_name")
    assert null_counts["title"]["null_rows"] == sum(
        record["title"] is None for record in records
    )


def test_jobs_raise_without_matching_images_or_two_titles(spark, own):
    own.add("recipes", [{"recipe_id": 1, "title": "Soup", "image_name": "soup"}])
    own.add("recipe_files", [{"file_id": 1, "content": HEADER + GOOD_RECORD}])
    for job in (datasets.materialize_recipe_lookup, datasets.prepare_classifier_data):
        with pytest.raises(ValueError, match="matching image"):
            job(spark, own.dir)
    own.add("image_files", [{"path": "soup.png"}])
    for job in (datasets.split_summary, datasets.prepare_classifier_data):
        with pytest.raises(ValueError, match="two titles"):
            job(spark, own.dir)


def test_lookup_is_rebuilt_after_partial_write_and_reused_when_complete(
    spark, odd, own, tmp_path
):
    incomplete_dir = tmp_path / "output/recipe_lookup/v00001"
    incomplete_dir.mkdir(parents=True)
    (incomplete_dir / "part-0.parquet").write_bytes(b"half a file")
    first_run_rows = collect_rows(
        datasets.materialize_recipe_lookup(spark, odd.dir, tmp_path / "output")
    )
    assert first_run_rows
    assert_same_rows(
        datasets.materialize_recipe_lookup(spark, own.dir, tmp_path / "output"),
        first_run_rows,
    )


def assert_backfilled(selected, num_matched, candidates, distinct_on, size=10):
    assert [row["slot"] for row in selected] == list(range(1, len(selected) + 1))
    assert all(
        row["image_path"] == candidates[row["recipe_id"]]["image_path"]
        for row in selected
    )
    matched_keys = {
        candidates[row["recipe_id"]][distinct_on] for row in selected[:num_matched]
    }
    eligible_ids = {
        recipe_id
        for recipe_id, row in candidates.items()
        if row[distinct_on] not in matched_keys
    }
    assert index_by(selected[num_matched:], "recipe_id").keys() <= eligible_ids
    assert len(selected) == min(size, num_matched + len(eligible_ids))


@pytest.mark.parametrize(
    ("job", "size"), [(datasets.select_diverse, 10), (datasets.select_for_inference, 5)]
)
def test_selection_covers_keywords(spark, tables, job, size):
    candidates = get_candidates_by_id(tables)
    recipes = tables.keyed("recipes")
    titles = {
        recipe_id: (recipes[recipe_id]["title"] or "").lower()
        for recipe_id in candidates
    }
    keywords = [
        keyword
        for keyword in DISH_KEYWORDS[:size]
        if any(keyword in title for title in titles.values())
    ]
    selected = collect_rows(job(spark, tables.dir).orderBy("slot"))
    assert [row["keyword"] for row in selected] == plain.pad_or_truncate(
        keywords, len(selected), None
    )
    assert all(
        keyword in titles[row["recipe_id"]] for keyword, row in zip(keywords, selected)
    )
    assert_backfilled(selected, len(keywords), candidates, "image_path", size)


def test_selects_all_candidates_when_fewer_than_requested(spark, own):
    own.add(
        "recipes",
        [
            {"recipe_id": recipe_id, "title": "Pork", "image_name": "a"}
            for recipe_id in (5, 2)
        ],
    )
    own.add("image_files", [{"path": "a.jpg"}])
    assert sorted(datasets.select_diverse(spark, own.dir).collect()) == [
        (1, None, 2, "a.jpg"),
        (2, None, 5, "a.jpg"),
    ]


def test_inference_selection_falls_back_to_image_files_when_recipes_are_unreadable(
    spark, own
):
    own.add(
        "image_files",
        [{"path": path} for path in ("a.jpg", "b.PNG", "notes.txt", "deep/c.jpg")],
    )
    (own.path("recipes") / "damaged.parquet").write_bytes(b"not a table")
    assert {
        row.image_path
        for row in datasets.select_for_inference(spark, own.dir).collect()
    } == {"a.jpg", "b.PNG"}


def test_inference_selection_propagates_other_errors(spark, odd, monkeypatch):
    def raise_disk_full(*_args):
        raise PySparkException(
            "No space left on device while reading /tables/recipes.parquet"
        )

    monkeypatch.setattr(datasets.selection, "pick_by_keyword", raise_disk_full)
    with pytest.raises(PySparkException, match="No space"):
        datasets.select_for_inference(spark, odd.dir)


def test_named_targets_select_first_match_per_pattern(spark, tables):
    candidates = get_candidates_by_id(tables)
    expected = []
    for pattern, _ in tables.keywords("target"):
        if matches := [
            key
            for key, row in candidates.items()
            if re.search(pattern, row["image_name"])
        ]:
            expected.append((pattern, min(matches)))
    selected = collect_rows(
        datasets.select_named_targets(spark, tables.dir).orderBy("slot")
    )
    assert [
        (row["pattern"], row["matched_id"]) for row in selected
    ] == plain.pad_or_truncate(expected, len(selected), (None, None))
    assert all(row["matched_id"] in (None, row["recipe_id"]) for row in selected)
    assert_backfilled(selected, len(expected), candidates, "image_name")
