"""Read recipe CSV files of any size from a file system. All files must have the same header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions import csv_text
from stockpot.functions.nutrition import MACRO_WEIGHTS
from stockpot.functions.paths import file_name
from stockpot.operators.ordering import number_rows
from stockpot.sources.csv_ranges import read_first_records, plan_ranges, read_ranges
from stockpot.sources.deliveries import HEADERS, REQUIRED_HEADERS
from stockpot.sources.listing import list_files
from stockpot.storage import is_file, materialize


def _header(ranges_df: DataFrame, record_text: Column) -> list[str]:
    """Return the shared header. Raises ``ValueError`` if headers differ, because fields are mapped by position."""
    headers_df = read_first_records(ranges_df).select(
        F.transform(csv_text.record_fields(record_text), csv_text.unquote)
    )
    distinct_headers = headers_df.distinct().take(2)
    if len(distinct_headers) > 1:
        raise ValueError(
            "The CSV files have different headers; import them as deliveries instead"
        )
    return [name.strip() for (names,) in distinct_headers for name in names]


def _resolve_header_positions(header_names: list[str]) -> dict[str, int]:
    positions = {
        column: header_names.index(header)
        for column, header in HEADERS.items()
        if header in header_names
    }
    image_positions = [
        index for index, name in enumerate(header_names) if "image" in name.lower()
    ]
    if image_positions:
        positions.setdefault("image_name", image_positions[0])
    if missing := [
        header for column, header in REQUIRED_HEADERS.items() if column not in positions
    ]:
        raise ValueError(f"The CSV header lacks {', '.join(missing)}")
    return positions


def list_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """List the file at ``path``, or the non-hidden files under it, with a ``file_no`` assigned in path order."""
    files_df = list_files(spark, [path])
    if is_file(spark, path):
        return files_df.withColumn("file_no", F.lit(0))
    return number_rows(
        files_df.filter(~file_name("path").rlike("^[._]")), "path"
    ).rows.withColumnRenamed("pos", "file_no")


def parse_csv_files(files_df: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse the files from :func:`list_csv_files` into ``recipes`` rows, flagging malformed records in ``problem``.

    ``recipe_id`` is consecutive from 1 in the first file and increases with gaps across later files. Short records
    are padded with nulls. If ``lenient`` is set, files are decoded as Latin-1, which accepts any byte sequence.
    """
    ranges_df = plan_ranges(files_df)
    record_text = (
        F.decode("record", "ISO-8859-1")
        if lenient
        else F.make_valid_utf8(F.col("record").cast("string"))
    )
    header = _header(ranges_df, record_text)
    positions = _resolve_header_positions(header)
    max_records_per_file = ranges_df.agg(F.expr("max(first_no + records)")).first()[0]
    parse_error = (
        F.when(
            F.expr(f"NOT {lenient} AND NOT is_valid_utf8(string(record))"),
            "is not UTF-8",
        )
        .when(csv_text.is_truncated(F.col("fields")), "ends inside quotes")
        .when(F.size("fields") > len(header), "has more fields than the header")
    )

    def parse_column(column: str) -> Column:
        field = F.expr(
            f"get(values, {positions[column]})"
            if column in positions
            else "string(NULL)"
        )
        return (
            csv_text.parse_decimal(field)
            if column in MACRO_WEIGHTS
            else csv_text.null_if_missing(field)
        ).alias(column)

    return (
        read_ranges(ranges_df)
        .filter("record_no > 0")
        .withColumn("fields", csv_text.record_fields(record_text))
        .withColumns(
            {"values": F.transform("fields", csv_text.unquote), "problem": parse_error}
        )
        .select(
            F.expr(f"file_no * {max_records_per_file} + record_no AS recipe_id"),
            *map(parse_column, HEADERS),
            "problem",
        )
    )


def filter_valid_records(records_df: DataFrame, lenient: bool = False) -> DataFrame:
    """Return the valid rows from the materialized output of :func:`parse_csv_files`.

    Raises ``ValueError`` for the first malformed record unless ``lenient`` is set.
    """
    if not lenient and (
        invalid_row := records_df.select("recipe_id", "problem")
        .dropna()
        .orderBy("recipe_id")
        .first()
    ):
        raise ValueError(
            f"Record {invalid_row.recipe_id} of the CSV input {invalid_row.problem}"
        )
    return records_df.filter("problem IS NULL").drop("problem")


def read_recipe_csv(spark: SparkSession, path: str, lenient: bool = False) -> DataFrame:
    """Read a CSV file or a folder of CSV files as the ``recipes`` table, with ids increasing in source order."""
    return filter_valid_records(
        materialize(parse_csv_files(list_csv_files(spark, path), lenient)), lenient
    )
