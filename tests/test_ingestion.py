import hashlib
import tracemalloc
from collections import defaultdict
from itertools import product

import pytest

from stockpot.plans import corpus, ingestion
from stockpot.sources.archives import read_members
from stockpot.storage import Store
from tests import plain
from tests.files import tarred, zipped
from tests.odd_tables import GOOD_RECORD, HEADER
from tests.support import assert_same_rows, index_by, collect_rows, read_text_report


def test_columns_are_mapped_by_header_name(spark, tables):
    expected = [
        {"file_id": file["file_id"], **plain.parse_header(file["content"])[0]}
        for file in tables.rows("recipe_files")
    ]
    assert_same_rows(ingestion.conform_columns(spark, tables.dir), expected)


def test_strict_read_matches_csv_parser(spark, tables):
    expected = [
        record
        for file in tables.rows("recipe_files")
        for record in plain.strict_records(file)
    ]
    assert_same_rows(ingestion.ingest_recipe_files(spark, tables.dir), expected)


def test_lenient_read_matches_csv_parser(spark, tables):
    expected = [
        record
        for file in tables.rows("recipe_files")
        for record in plain.lenient_records(file)
    ]
    assert_same_rows(ingestion.read_recipes_lenient(spark, tables.dir), expected)


def test_rejected_files_are_quarantined_with_reason(spark, odd, output):
    ingestion.ingest_recipe_files(spark, odd.dir, output)
    assert {
        row.file_id: row.reason
        for row in Store(spark, output).load("quarantine").collect()
    } == {
        1: "no_header",
        2: "no_header",
        7: "invalid_utf8",
        8: "too_many_fields",
        9: "unclosed_quote",
        10: "missing_column",
        11: "no_image_column",
    }


def test_large_fields_and_files_are_not_truncated(spark, own):
    value = 'say "hi",\n' * 200_000
    content = (
        'Title,Ingredients,Instructions,Image_Name\na,b,"'
        + value.replace('"', '""')
        + '",d'
    )
    own.add(
        "recipe_files",
        [{"file_id": 1, "content": content.encode() + b"\n" + GOOD_RECORD * 50_000}],
    )
    records_df = ingestion.ingest_recipe_files(spark, own.dir)
    assert (
        records_df.count() == 50_001
        and records_df.filter("record_no = 1").first().instructions == value
    )


def test_quote_and_line_break_combinations_match_csv_parser(spark, own):
    tokens = [b'"', b",", b"\n", b"\r\n", b"a"]
    bodies = (
        b"".join(body) for length in range(6) for body in product(tokens, repeat=length)
    )
    files = [
        {"file_id": file_id, "content": HEADER + body}
        for file_id, body in enumerate(bodies)
    ]
    own.add("recipe_files", files)
    for job, parse in (
        (ingestion.ingest_recipe_files, plain.strict_records),
        (ingestion.read_recipes_lenient, plain.lenient_records),
    ):
        assert_same_rows(
            job(spark, own.dir), [record for file in files for record in parse(file)]
        )


def test_archives_are_unpacked(spark, tables):
    expected = [
        {
            "archive_id": archive_id,
            "member": name,
            "size_bytes": len(data),
            "md5": hashlib.md5(data).hexdigest(),
        }
        for archive_id, archive in tables.keyed("image_archives").items()
        for name, data in plain.archive_members(archive["content"]).items()
    ]
    assert_same_rows(ingestion.expand_archives(spark, tables.dir), expected)


def test_unreadable_archives_are_reported_and_stored_result_is_reused(
    spark, odd, own, output
):
    first_run_rows = collect_rows(ingestion.expand_archives(spark, odd.dir, output))
    assert sorted(
        row.archive_id
        for row in Store(spark, output).load("unreadable_archives").collect()
    ) == [3, 4, 5, 7, 8]
    assert_same_rows(ingestion.expand_archives(spark, own.dir, output), first_run_rows)


def test_image_index_prefers_latest_archive(spark, tables):
    paths_by_key = defaultdict(list)
    members_by_key = defaultdict(list)
    for path in filter(plain.is_picture_name, tables.keyed("image_files")):
        paths_by_key[plain.file_key(path)].append(path)
    for archive in tables.rows("image_archives"):
        for name in filter(
            plain.is_picture_name, plain.archive_members(archive["content"])
        ):
            members_by_key[plain.file_key(name)].append((archive["archive_id"], name))
    expected = []
    for key in paths_by_key.keys() | members_by_key.keys():
        archive_id, path = (
            max(members_by_key[key])
            if key in members_by_key
            else (None, max(paths_by_key[key]))
        )
        outcome = (
            "kept"
            if archive_id is None
            else "updated" if key in paths_by_key else "inserted"
        )
        expected.append(
            {
                "image_key": key,
                "path": path,
                "archive_id": archive_id,
                "outcome": outcome,
            }
        )
    assert_same_rows(ingestion.refresh_image_index(spark, tables.dir), expected)


def test_index_merge_is_idempotent_and_order_independent(spark, own, output):
    own.add("image_files", [{"path": "a.jpg"}, {"path": "b.jpg"}])
    own.add(
        "image_archives",
        [{"archive_id": 9, "content": zipped([("A.png", b""), ("c.png", b"")])}],
    )
    ingestion.refresh_image_index(spark, own.dir, output)
    own.add(
        "image_archives",
        [{"archive_id": 2, "content": zipped([("z/a.png", b""), ("b.png", b"")])}],
    )
    full_refresh_rows = collect_rows(ingestion.refresh_image_index(spark, own.dir))
    assert index_by(full_refresh_rows, "image_key")["a"]["path"] == "A.png"
    for _ in range(2):
        assert_same_rows(
            ingestion.refresh_image_index(spark, own.dir, output), full_refresh_rows
        )


def test_incremental_merge_preserves_unreadable_archives_report(spark, own, output):
    for archive_id in (1, 2, 2):
        own.add(
            "image_archives", [{"archive_id": archive_id, "content": b"no archive"}]
        )
        ingestion.refresh_image_index(spark, own.dir, output)
    assert sorted(
        row.archive_id
        for row in Store(spark, output).load("unreadable_archives").collect()
    ) == [1, 2]


def test_archive_members_are_decompressed_one_at_a_time():
    content = tarred([(f"{i}.bin", bytes(2**20)) for i in range(64)], compress=True)
    tracemalloc.start()
    sizes = [len(data) for _, data in read_members(content)]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [2**20] * 64 and peak_bytes < 8 * 2**20


def test_stage_counts_report_remaining_and_dropped_rows(spark, tables):
    files = sorted(tables.keyed("image_files").items())
    content_by_key = {
        plain.file_key(path): file["content"]
        for path, file in files
        if plain.is_picture_name(path)
    }
    recipes = tables.rows("recipes")
    complete = [
        row
        for row in recipes
        if None not in [row[name] for name in (*plain.TEXT_HEADERS, "image_name")]
    ]
    cleaned = [
        plain.image_key(row["image_name"])
        for row in complete
        if plain.clean_recipe_text(row)
    ]
    matched = [key for key in cleaned if key in content_by_key]
    readable = [
        key for key in matched if plain.picture(content_by_key[key]) is not None
    ]
    counts = [
        *map(len, (recipes, recipes, complete, cleaned, matched, readable)),
        round(len(readable) / 5),
    ]
    expected = [
        {
            "stage_no": stage_no,
            "stage": stage,
            "remaining": counts[stage_no],
            "dropped": counts[stage_no - 1] - counts[stage_no],
        }
        for stage_no, stage in enumerate(
            ["read", "complete", "cleaned", "matched", "readable", "sampled"], 1
        )
    ]
    assert_same_rows(corpus.stage_counts(spark, tables.dir), expected)


def test_manifest_has_header_and_replaces_previous_version(spark, odd, own, output):
    ingestion.write_manifest(spark, odd.dir, output)
    own.add("recipes", [{"recipe_id": 1, "title": 'A "pie"', "image_name": "a"}])
    own.add("image_files", [{"path": "a.jpg"}])
    assert ingestion.write_manifest(spark, own.dir, output).count() == 1
    assert plain.parse_csv_records(
        read_text_report(Store(spark, output).latest("manifest"))
    )[0] == [
        [
            "recipe_id",
            "Title",
            "Ingredients",
            "Instructions",
            "Image_Name",
            "image_path",
        ],
        ["1", 'A "pie"', "", "", "a", "a.jpg"],
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="recipe_files"):
        ingestion.ingest_recipe_files(spark, str(tmp_path))
