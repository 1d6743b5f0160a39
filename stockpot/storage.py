"""Storage for intermediate tables and job results.

All paths go through the Hadoop FileSystem API, so they may be local, on HDFS or in an object store.
"""

from __future__ import annotations

import io
import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockpot.sources.files import SUCCESS_MARKER, parse_version_numbers, version_path
from stockpot.sources.ordered import SortedTable

# Shuffle files are not needed once a result is written. By default, Spark keeps them until garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
ARRAYS_FILE = "arrays.npz"

_SETTINGS_FILE = "_settings.json"
_temp_paths: ContextVar[list[str]] = ContextVar("temporary")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in ``folder``, non-recursively. Return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return [status.getPath().getName() for status in statuses]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fails if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str, max_bytes: int = 2**29) -> bytes:
    """Read a small file. Raises ``ValueError`` if it is larger than ``max_bytes``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} has more than {max_bytes:,} bytes")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockpot-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the checkpoint directory. It is deleted when the application exits."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/stockpot-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _write_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    with session_settings(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def temporary_folder(spark: SparkSession) -> str:
    """Like :func:`create_scratch_dir`, but deleted as soon as the enclosing :func:`temporary_tables` block exits."""
    scratch_dir = create_scratch_dir(spark)
    _temp_paths.get([]).append(scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    return _write_table(rows, f"{temporary_folder(rows.sparkSession)}/rows", **options)


def materialize_sorted(
    rows: DataFrame, key: str, *secondary_keys: str, group_rows: int
) -> SortedTable:
    """Write ``rows`` to a sorted scratch table for task-side lookups by ``key``, with ``group_rows`` per row group."""
    path = qualify_path(
        rows.sparkSession, f"{temporary_folder(rows.sparkSession)}/rows"
    )
    _write_table(
        rows.orderBy(key, *secondary_keys),
        path,
        **{"parquet.block.row.count.limit": str(group_rows)},
    )
    return SortedTable(path, key)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` created in the block. Use a :class:`Store` to keep one."""
    created_dirs: list[str] = []
    token = _temp_paths.set(created_dirs)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for fs, hadoop_path in (
            _resolve_hadoop_path(spark, temp_dir) for temp_dir in created_dirs
        ):
            fs.delete(hadoop_path, True)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    return materialize_with_metric(rows, F.count("*"))


class Store:
    """A versioned store of named results, laid out as ``<folder>/<name>/v<number>/``.

    Saving adds a version and loading reads the latest complete one. Results are therefore replaced atomically, partial
    writes are never read, and nothing is deleted. If no folder is given, a scratch directory is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        settings: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else create_scratch_dir(spark)
        self._settings = settings or {}

    def path(self, name: str) -> str:
        """Return the directory that holds everything saved under ``name``."""
        return f"{self.folder}/{name}"

    def child(self, name: str) -> Store:
        """Return a nested store rooted at the subdirectory ``name``."""
        return Store(self.spark, self.path(name), self._settings)

    def given(self, **settings: Any) -> Store:
        """Return a view of this store for results that depend on ``settings``.

        The settings are recorded with every save. A result last saved with different settings is treated as missing.
        """
        return Store(
            self.spark,
            self.folder,
            self._settings | {name: str(value) for name, value in settings.items()},
        )

    def _record_settings(self, path: str) -> None:
        if self._settings:
            write_bytes(
                self.spark,
                f"{path}/{_SETTINGS_FILE}",
                json.dumps(self._settings).encode(),
            )

    def _has_settings(self, path: str) -> bool:
        settings_path = f"{path}/{_SETTINGS_FILE}"
        saved = (
            json.loads(read_bytes(self.spark, settings_path) or "{}")
            if exists(self.spark, settings_path)
            else {}
        )
        return saved.items() >= self._settings.items()

    def _versions(self, name: str) -> list[int]:
        return parse_version_numbers(list_names(self.spark, self.path(name)))

    def latest(self, name: str) -> str | None:
        """Return the path of the latest complete version, or ``None`` if there is none or its settings do not match."""
        paths = (
            version_path(self.path(name), version) for version in self._versions(name)
        )
        path = next(
            (path for path in paths if exists(self.spark, f"{path}/{SUCCESS_MARKER}")),
            None,
        )
        return (
            path if path and (not self._settings or self._has_settings(path)) else None
        )

    def require(self, name: str) -> str:
        """Return the path of the latest complete version. Raises ``FileNotFoundError`` if there is none."""
        path = self.latest(name)
        if path is None:
            raise FileNotFoundError(f"No complete '{name}' in {self.folder}")
        return path

    def next_version(self, name: str) -> str:
        """Return an unused path for the next version."""
        return version_path(self.path(name), max(self._versions(name), default=0) + 1)

    def save(self, name: str, rows: DataFrame, **options: str) -> DataFrame:
        """Write a new version of a Parquet table and return a DataFrame that reads it."""
        path = self.next_version(name)
        saved_df = _write_table(rows, path, **options)
        self._record_settings(path)
        return saved_df

    def load(self, name: str) -> DataFrame:
        """Read the latest complete version of a table."""
        return self.spark.read.parquet(self.require(name))

    def reuse(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Load a table if a complete version exists; otherwise build and save it."""
        return self.load(name) if self.latest(name) else self.save(name, build())

    def save_arrays(self, name: str, **arrays: np.ndarray) -> None:
        """Write small NumPy arrays, such as model parameters, to an ``.npz`` file."""
        buffer = io.BytesIO()
        np.savez(buffer, **arrays)
        path = self.next_version(name)
        write_bytes(self.spark, f"{path}/{ARRAYS_FILE}", buffer.getvalue())
        self._record_settings(path)
        write_bytes(self.spark, f"{path}/{SUCCESS_MARKER}", b"")

    def load_arrays(self, name: str) -> dict[str, np.ndarray]:
        """Read arrays written by :meth:`save_arrays`."""
        with np.load(
            io.BytesIO(read_bytes(self.spark, f"{self.require(name)}/{ARRAYS_FILE}"))
        ) as arrays:
            return dict(arrays)
