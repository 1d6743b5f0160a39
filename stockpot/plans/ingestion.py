"""Jobs that ingest CSV files and archives, and export recipes as CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.paths import has_image_extension
from stockpot.operators import catalog
from stockpot.operators.partitioning import skew_join, repartition_if_small
from stockpot.operators.pictures import describe_images
from stockpot.sources import deliveries, folders, recipe_csv
from stockpot.sources.archive_files import (
    unpack_archive_files,
    collapse_corrupt_archives,
)
from stockpot.sources.archives import unpack_archives
from stockpot.sources.listing import list_files
from stockpot.sources.manifest import load_manifest, save_manifest
from stockpot.sources.photos import convert_photos
from stockpot.sources.reports import save_rejects
from stockpot.sources.tables import Tables
from stockpot.storage import Store, materialize

__all__ = [
    "conform_columns",
    "ingest_recipe_files",
    "read_recipes_lenient",
    "expand_archives",
    "refresh_image_index",
    "write_manifest",
]

_IMPORTED_ARCHIVES_DIR = "imported_archives"
_CONTENT_STATS_EXPRS = "bigint(length(content)) AS size_bytes", "md5(content) AS md5"


def load_csv_deliveries(tables: Tables) -> DataFrame:
    """Load the input CSV files, repartitioned for parallel parsing."""
    return repartition_if_small(tables.read("recipe_files"), "file_id")


def ingest_records(tables: Tables, store: Store) -> DataFrame:
    """Save the valid records to ``records`` and the rejected files to ``quarantine``."""
    files = load_csv_deliveries(tables)
    parsed = materialize(deliveries.parse_files(files))
    save_rejects(
        files.join(parsed.select("file_id", "reason").dropna(), "file_id"),
        store,
        "quarantine",
    )
    return store.save("records", parsed.filter("record_no IS NOT NULL").drop("reason"))


def _get_import_store(tables: Tables) -> Store:
    return Store(tables.spark, f"{tables.folder}/{_IMPORTED_ARCHIVES_DIR}")


def _unpack_inline_archives(archives: DataFrame) -> DataFrame:
    return unpack_archives(
        repartition_if_small(archives.filter("content IS NOT NULL"), "archive_id")
    )


def _load_unpacked_members(
    tables: Tables, predicate: Column | str = "true"
) -> DataFrame:
    """Load the members of the archives matching ``predicate``.

    Members of archives that were imported from files are read from the import store next to the input tables.
    """
    unpacked = _unpack_inline_archives(tables.read("image_archives").filter(predicate))
    if _get_import_store(tables).latest("members"):
        return unpacked.unionByName(
            collapse_corrupt_archives(
                _get_import_store(tables).load("members").filter(predicate)
            )
        )
    return unpacked


def _report_unreadable_archives(unpacked: DataFrame, store: Store) -> None:
    """Merge the unreadable archives into the saved report."""
    unreadable = unpacked.filter("error IS NOT NULL").select("archive_id", "error")
    if store.latest("unreadable_archives"):
        unreadable = unreadable.union(store.load("unreadable_archives")).distinct()
    save_rejects(unreadable, store, "unreadable_archives")


def load_or_unpack_members(tables: Tables, store: Store) -> DataFrame:
    """Load the archive members from the store, unpacking the archives first if needed."""
    unpacked = store.reuse("archive_members", lambda: _load_unpacked_members(tables))
    if not store.latest("unreadable_archives"):
        _report_unreadable_archives(unpacked, store)
    return unpacked.filter("error IS NULL").drop("error")


def import_archive_folder(spark: SparkSession, folder: str, data_dir: str) -> DataFrame:
    """Import the archive files in ``folder`` into the tables at ``data_dir``, and return metadata for every member.

    The files may be of any size. They are registered in the ``image_archives`` table. Their members are saved next to
    it, both unmodified and with every photo converted to plain PNG, along with reports of unreadable archives and
    images. A member that is not a complete image keeps its row, with null ``format``, ``width``, ``height`` and
    ``mean_rgb``.
    """
    tables = Tables(spark, data_dir)
    archives = folders.list_input_files(spark, folder, "archive")
    archives.selectExpr("* EXCEPT (path)", "binary(NULL) AS content").write.parquet(
        tables.path("image_archives")
    )
    store = _get_import_store(tables)
    members = collapse_corrupt_archives(
        store.save("members", unpack_archive_files(archives))
    )
    photos = store.save("photos", convert_photos(members, "archive_id", "member"))
    _report_unreadable_archives(photos, store)
    image_metadata = materialize(
        describe_images(
            repartition_if_small(photos.filter("error IS NULL").drop("error"), "member")
        )
    )
    unreadable = image_metadata.filter(
        F.isnull("width") & (F.isnotnull("format") | has_image_extension("member"))
    )
    save_rejects(
        unreadable.select("archive_id", "member"), store, "unreadable_pictures"
    )
    enriched = skew_join(
        image_metadata, archives.drop("path"), "archive_id", salt_by=["member"]
    )
    return enriched.withColumn("format", F.expr("if(width IS NULL, NULL, format)"))


def load_delivered_photos(tables: Tables, store: Store) -> DataFrame:
    """Like :func:`load_or_unpack_members`, but use the converted photos for archives that were imported from files."""
    if not _get_import_store(tables).latest("photos"):
        return load_or_unpack_members(tables, store)
    photos = _get_import_store(tables).load("photos").drop("format")
    new_archives = tables.read("image_archives").join(
        photos.select("archive_id").distinct(), "archive_id", "left_anti"
    )
    new_members = store.reuse(
        "later_archive_members", lambda: _unpack_inline_archives(new_archives)
    )
    _report_unreadable_archives(new_members, store)
    return photos.unionByName(new_members).filter("error IS NULL").drop("error")


def _compute_listing_checksum(file_listing: DataFrame) -> int | None:
    """Compute a checksum that changes when a listed file is added, removed or overwritten."""
    return file_listing.agg(
        F.bit_xor(F.xxhash64("path", "modified_at", "size_bytes"))
    ).first()[0]


def import_corpus(
    spark: SparkSession,
    recipes_path: str,
    images_path: str,
    output_dir: str | None = None,
    lenient: bool = False,
) -> DataFrame:
    """Import a corpus from a recipe CSV file at ``recipes_path`` and an image archive or directory at ``images_path``.

    Both sources are read in parallel, so they may be of any size. The records are saved as ``corpus_records``, and
    every file in the image source, matched or not, as ``corpus_members``. Each table is reused while its source is
    unchanged. A missing source or corrupt archive raises an error, as does a malformed record unless ``lenient`` is set.

    Returns each record with its ``record_no`` (1-based, in file order), the ``member`` whose normalized name matches
    its normalized image name, and that file's ``size_bytes`` and ``md5``. The last three are null for unmatched records.
    """
    store = Store(spark, output_dir)
    csv_files = recipe_csv.list_csv_files(spark, recipes_path)
    image_files = list_files(spark, [images_path])
    records = store.given(
        source=_compute_listing_checksum(csv_files), lenient=lenient
    ).reuse("corpus_records", lambda: recipe_csv.parse_csv_files(csv_files, lenient))
    records = recipe_csv.filter_valid_records(records, lenient)
    members = store.given(source=_compute_listing_checksum(image_files)).reuse(
        "corpus_members",
        lambda: folders.read_members(image_files, images_path).selectExpr(
            "*", *_CONTENT_STATS_EXPRS
        ),
    )
    file_stats = folders.require_readable_members(members, images_path).selectExpr(
        "member AS path", "size_bytes", "md5"
    )
    index = catalog.build_folder_index(file_stats).join(
        file_stats, F.col("image_path") == F.col("path")
    )
    return catalog.join_on_image_key(records, index, "left").selectExpr(
        "recipe_id AS record_no",
        *deliveries.REQUIRED_HEADERS,
        "path AS member",
        "size_bytes",
        "md5",
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file's header and return the positions of the required columns or the rejection reason."""
    return deliveries.check_headers(Tables(spark, data_dir).read("recipe_files"))


def ingest_recipe_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the input CSV files into one typed table, quarantining each malformed file with its rejection reason.

    Ingestion is all-or-nothing per file: an invalid header, invalid UTF-8, an unclosed quote or a record with too many
    fields rejects the whole file.
    """
    return ingest_records(Tables(spark, data_dir), Store(spark, output_dir))


def read_recipes_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the input CSV files leniently, decoding them as Latin-1 and skipping malformed records."""
    return deliveries.salvaged_records(load_csv_deliveries(Tables(spark, data_dir)))


def expand_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the image archives into a saved table, and return each member with its size and checksum."""
    members = load_or_unpack_members(Tables(spark, data_dir), Store(spark, output_dir))
    return members.selectExpr("archive_id", "member", *_CONTENT_STATS_EXPRS)


def refresh_image_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert archive members into the saved index of image keys to files. The latest archive takes precedence.

    The first run initializes the index from the image directory. ``outcome`` indicates whether a key comes from the
    directory only (kept), from archives only (inserted) or from both (updated).
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, output_dir)
    index = store.reuse(
        "image_index", lambda: catalog.build_initial_index(tables.read("image_files"))
    )
    archive_ids = tables.read("image_archives").select("archive_id")
    predicate = F.lit(True)
    if store.latest("merged_archives"):
        # The merge is idempotent, so use a range predicate that Parquet can push down instead of the exact new ids.
        unmerged_ids = archive_ids.join(
            store.load("merged_archives"), "archive_id", "left_anti"
        )
        predicate = (
            F.col("archive_id") >= unmerged_ids.agg(F.min("archive_id")).first()[0]
        )
    members = materialize(_load_unpacked_members(tables, predicate).drop("content"))
    _report_unreadable_archives(members, store)
    index = store.save("image_index", catalog.merge_into_index(index, members))
    store.save("merged_archives", archive_ids)
    return index


def write_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the recipes with images as a CSV manifest with a header row, then read it back and return it."""
    tables = Tables(spark, data_dir)
    store = Store(spark, output_dir)
    save_manifest(
        catalog.filter_recipes_with_images(
            tables.read("recipes"), tables.read("image_files")
        ),
        store,
    )
    return load_manifest(store)
