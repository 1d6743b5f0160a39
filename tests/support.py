"""Helpers for reading, building and comparing test tables."""

import math
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from stockpot.plans import sql
from stockpot.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ARROW_TYPES |= {
    f"array<{name}>": pa.list_(element_type)
    for name, element_type in _ARROW_TYPES.items()
}


class Dataset:
    """A directory of Parquet input tables, read and written without Spark."""

    def __init__(self, folder):
        self.dir = str(folder)

    @classmethod
    def empty(cls, folder):
        dataset = cls(folder)
        for table in SCHEMAS:
            dataset.path(table).mkdir(parents=True)
            dataset.add(table, [])
        return dataset

    def path(self, table):
        return Path(self.dir) / f"{table}.parquet"

    def add(self, table, rows):
        """Append rows to a table as a new Parquet file. Missing columns are written as null."""
        schema = pa.schema(
            {
                name: _ARROW_TYPES[dtype]
                for name, dtype in map(str.split, SCHEMAS[table].split(", "))
            }
        )
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema),
            self.path(table) / f"{uuid.uuid4().hex}.parquet",
        )

    def rows(self, table):
        return pq.read_table(self.path(table)).to_pylist()

    def keyed(self, table):
        """Return a table's rows indexed and deduplicated by the first column."""
        return {next(iter(row.values())): row for row in self.rows(table)}

    def keywords(self, list_name):
        rows = sorted(self.rows("keyword_lists"), key=lambda row: row["priority"])
        return [
            (row["keyword"], row["text"])
            for row in rows
            if row["list_name"] == list_name
        ]

    def sql(self, name):
        """Run the named SQL query in DuckDB and return its rows."""
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.register(table, pq.read_table(self.path(table)))
            return (
                connection.sql(sql.build_statement(name)).to_arrow_table().to_pylist()
            )


def collect_rows(df):
    return df.toArrow().to_pylist()


def index_by(rows, *key):
    """Index rows by the given key columns, asserting that the key is unique."""
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[name] for name in key): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    if isinstance(actual, list) and expected is not None:
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that a DataFrame or list of rows matches the expected rows, ignoring row order."""
    actual, expected = (
        actual if isinstance(actual, list) else collect_rows(actual)
    ), list(expected)
    assert len(actual) == len(expected)

    def contains_float(value):
        return isinstance(value, float) or (
            isinstance(value, list) and any(map(contains_float, value[:1]))
        )

    sort_columns = [
        name
        for name in (actual[0] if actual else ())
        if not any(contains_float(row[name]) for row in actual)
    ]
    for actual_row, expected_row in zip(
        *(
            sorted(rows, key=lambda row: [str(row[name]) for name in sort_columns])
            for rows in (actual, expected)
        )
    ):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert (
            not mismatches
        ), f"in the row that starts with {next(iter(actual_row.items()))}"


def read_text_report(folder):
    """Read a text report by concatenating its part files in file name order."""
    return "".join(
        path.read_bytes().decode() for path in sorted(Path(folder).glob("part-*"))
    )
