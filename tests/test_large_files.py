"""Tests for reading CSV files, archives and directories too large for one task. All corrupt files are synthetic."""

import gzip
import hashlib
import io
import random
import tracemalloc
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockpot.functions.arrays import BATCH_ROWS
from stockpot.plans.ingestion import (
    expand_archives,
    import_archive_folder,
    import_corpus,
)
from stockpot.sources import archive_files, csv_ranges, photos
from stockpot.sources.listing import list_files, list_pages
from stockpot.sources.recipe_csv import list_csv_files, read_recipe_csv
from stockpot.sources.zip_directory import list_zip, read_zip_member
from stockpot.storage import Store, exists
from tests import plain
from tests.files import make_bmp, tarred, zipped
from tests.support import assert_same_rows, collect_rows

HEADER = "Title,Ingredients,Instructions,Image_Name\n"
MEMBERS = [
    ("pie.jpg", b"old"),
    ("._pie.jpg", b""),
    ("_Crème brûlée.PNG", b"hot"),
    ("pie.jpg", b"new"),
    ("notes", b"n"),
]


def make_random_csv(seed, length):
    return "".join(
        random.Random(seed).choices(
            ['"', '"', '""', ",", "\n", "\r\n", "a", "é\\ "], k=length
        )
    )


def assert_matches_csv_parser(records, text):
    expected, is_truncated = plain.parse_csv_records(text)
    complete_count = len(expected) - is_truncated
    assert len(records) == len(expected)
    assert [
        plain.parse_csv_records(bytes(record).decode())[0]
        for record in records[:complete_count]
    ] == [[record] for record in expected[:complete_count]]


@pytest.mark.parametrize("range_bytes", [1, 50])
def test_byte_range_reads_match_sequential_read(spark, tmp_path, range_bytes):
    texts = [make_random_csv(seed, 400) for seed in range(8)] + [
        'a,"' + "no quote,\n\n" * 40 + '"\nb'
    ]
    for file_no, text in enumerate(texts):
        (tmp_path / f"{file_no}.csv").write_bytes(
            text.encode("utf-8-sig" if file_no % 2 else "utf-8")
        )
    ranges = csv_ranges.plan_ranges(list_csv_files(spark, str(tmp_path)), range_bytes)
    rows = sorted(
        csv_ranges.read_ranges(ranges)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    for file_no, text in enumerate(texts):
        file_rows = [row for row in rows if row.file_no == file_no]
        assert [row.record_no for row in file_rows] == list(range(len(file_rows)))
        assert_matches_csv_parser([row.record for row in file_rows], text)
    assert len({row.task for row in rows if row.file_no == 0}) > 3


def test_records_can_span_block_boundaries(tmp_path, monkeypatch):
    monkeypatch.setattr(csv_ranges, "_BLOCK_BYTES", 5)
    for seed in range(200):
        (tmp_path / "file.csv").write_bytes(
            (text := make_random_csv(seed, 60)).encode()
        )
        assert_matches_csv_parser(
            list(csv_ranges._iter_records(str(tmp_path / "file.csv"), 0, 0)), text
        )


def test_gzip_csv_is_read_sequentially_and_unclosed_quote_is_detected(spark, tmp_path):
    titles = [random.Random(seed).randbytes(40).hex() for seed in range(1000)]
    path = tmp_path / "recipes.csv.gz"
    path.write_bytes(
        gzip.compress((HEADER + "\n".join(titles) + '\n"cut\noff').encode())
    )
    assert [
        row.title
        for row in sorted(read_recipe_csv(spark, str(path), lenient=True).collect())
    ] == titles
    with pytest.raises(ValueError, match="Record 1001 .* ends inside quotes"):
        read_recipe_csv(spark, str(path))


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_zip_directory_reader_is_compatible_with_zipfile(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    content = io.BytesIO()
    methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    members = {f"é/{method}": bytes(range(method)) * 100 for method in methods}
    with zipfile.ZipFile(content, "w") as archive:
        archive.comment = b"a comment"
        archive.mkdir("é")
        for method, (name, data) in zip(methods, members.items()):
            archive.writestr(name, data, method)
    assert {
        entry["member"]: read_zip_member(content, entry)
        for entry in list(list_zip(content))
    } == members


def test_archive_is_unpacked_in_parallel_and_corrupt_member_is_reported(
    spark, tmp_path
):
    members = {f"{i}.jpg": random.Random(i).randbytes(300) for i in range(200)}
    (tmp_path / "zip").write_bytes(
        zipped(members.items()).replace(members["7.jpg"][:20], bytes(20))
    )
    (tmp_path / "tar").write_bytes(tarred(members.items()))
    archives_df = spark.createDataFrame(
        [(1, str(tmp_path / "zip")), (2, str(tmp_path / "tar"))], ["archive_id", "path"]
    )
    rows = (
        archive_files.unpack_archive_files(archives_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    for archive_id, expected in ((1, members | {"7.jpg": None}), (2, members)):
        archive_rows = [row for row in rows if row.archive_id == archive_id]
        assert {row.member: row.content for row in archive_rows} == expected and len(
            {row.task for row in archive_rows}
        ) > 2
    assert [(row.member, "CRC" in row.error) for row in rows if row.error] == [
        ("7.jpg", True)
    ]


@pytest.mark.parametrize(
    "pack", [zipped, tarred, lambda members: tarred(members, compress=True)]
)
def test_peak_memory_scales_with_member_size_not_archive_size(tmp_path, pack):
    (tmp_path / "archive").write_bytes(
        pack((str(n), random.Random(n).randbytes(2**16)) for n in range(128))
    )
    empty_entry = dict.fromkeys(archive_files._ENTRY_SCHEMA.names)
    sizes = []
    tracemalloc.start()
    for entry in archive_files._list_entries(
        [empty_entry | {"path": str(tmp_path / "archive")}]
    ):
        sizes.append(
            len(
                entry["content"]
                or list(archive_files._fetch_members([entry]))[0]["content"]
            )
        )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [2**16] * 128 and peak_bytes < 2**20


def test_imported_archive_files_match_inline_archives(spark, odd, tmp_path):
    (tmp_path / "files").mkdir()
    for archive in odd.rows("image_archives"):
        (tmp_path / "files" / str(archive["archive_id"])).write_bytes(
            archive["content"]
        )
    import_archive_folder(spark, str(tmp_path / "files"), str(tmp_path / "tables"))
    imported_df, inline_df = (
        expand_archives(spark, folder) for folder in (str(tmp_path / "tables"), odd.dir)
    )
    assert_same_rows(
        imported_df.drop("archive_id"), collect_rows(inline_df.drop("archive_id"))
    )


def test_flat_directory_listing_is_paginated_and_parallelized(spark, tmp_path):
    names = {".hidden", "_under", *map(str, range(2 * BATCH_ROWS))}
    for name in names:
        (tmp_path / name).touch()
    (tmp_path / "broken link").symlink_to(tmp_path / "nowhere")
    pages = list_pages([pa.record_batch({"path": [str(tmp_path)]})])
    assert [len(page) for page in pages] == [BATCH_ROWS, BATCH_ROWS, 3]
    listing_df = list_files(spark, [str(tmp_path)])
    assert sorted(
        row.path.rpartition("/")[2]
        for row in listing_df.filter("size_bytes = 0").collect()
    ) == sorted(names)
    assert len(listing_df.inputFiles()) > 4


def test_photos_are_converted_in_batches_and_temp_files_are_deleted(spark, monkeypatch):
    temp_dirs = []
    make_temp_dir = photos.temporary_folder
    monkeypatch.setattr(
        photos,
        "temporary_folder",
        lambda session: temp_dirs.append(make_temp_dir(session)) or temp_dirs[-1],
    )
    files_df = spark.createDataFrame(
        [(key, make_bmp(key % 9)) for key in range(12)], "key int, content binary"
    )
    converted = photos.convert_photos(files_df, "key", wave_photos=4).collect()
    assert {row.key: plain.picture(bytes(row.content)).max() for row in converted} == {
        n: n % 9 for n in range(12)
    }
    assert [exists(spark, temp_dir) for temp_dir in temp_dirs] == [
        True,
        False,
        False,
        False,
    ]


def summarize_file(name, content):
    return name, len(content), hashlib.md5(content).hexdigest()


@pytest.mark.parametrize("kind", ["zip", "tar.gz", "folder"])
def test_corpus_import_preserves_order_and_joins_images(
    spark, as_if_large, tmp_path, output, kind
):
    recipes_path = tmp_path / "recipes.csv"
    images_path = tmp_path / "my pictures"
    recipes_path.write_bytes(
        f'{HEADER}"A ""pie""\r\n", 9" pan \\,NA,PIE\n\nCrème,,,_crème brûlée\nNone,a,b,notes'.encode()
    )
    if kind == "folder":
        images_path.mkdir()
        for name, content in MEMBERS:
            (images_path / name).write_bytes(content)
    else:
        images_path.write_bytes(
            zipped(MEMBERS) if kind == "zip" else tarred(MEMBERS, compress=True)
        )
    assert sorted(
        import_corpus(spark, str(recipes_path), str(images_path), output).collect()
    ) == [
        (
            1,
            'A "pie"\r\n',
            ' 9" pan \\',
            None,
            "PIE",
            *summarize_file("pie.jpg", b"new"),
        ),
        (
            2,
            "Crème",
            None,
            None,
            "_crème brûlée",
            *summarize_file("_Crème brûlée.PNG", b"hot"),
        ),
        (3, None, "a", "b", "notes", None, None, None),
    ]
    members_df = Store(spark, output).load("corpus_members")
    assert sorted(members_df.select("member", "content").collect()) == sorted(
        dict(MEMBERS).items()
    )


def test_import_is_reused_until_source_changes_and_fails_on_missing_or_corrupt_source(
    spark, tmp_path, output
):
    recipes_path = tmp_path / "recipes.csv"
    images_path = tmp_path / "pictures.tar"
    store = Store(spark, output)
    recipes_path.write_text(HEADER)
    with pytest.raises(FileNotFoundError, match="pictures.tar"):
        import_corpus(spark, str(recipes_path), str(images_path), output)
    images_path.write_bytes(tarred(MEMBERS)[:2000])
    with pytest.raises(ValueError, match="is damaged"):
        import_corpus(spark, str(recipes_path), str(images_path), output)
    images_path.write_bytes(tarred(MEMBERS))
    for _ in range(2):
        assert (
            import_corpus(spark, str(recipes_path), str(images_path), output).collect()
            == []
        )
        assert (
            store.latest("corpus_records")[-1],
            store.latest("corpus_members")[-1],
        ) == ("1", "2")


def test_decoding_many_small_photos_uses_few_tasks(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    files_df = spark.range(100 * parallelism).select(
        F.expr("string(id) AS digest"), F.lit(make_bmp(7)).alias("content")
    )
    photos._decode_batch(files_df, str(tmp_path / "decoded"))
    assert (
        spark.read.parquet(str(tmp_path / "decoded")).filter("png IS NOT NULL").count()
        == 100 * parallelism
    )
    assert len(list((tmp_path / "decoded").glob("part-*"))) <= 2 * parallelism
