"""Schemas and readers for the Parquet input tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.operators.bounded import collect_bounded
from stockpot.operators.partitioning import estimate_input_bytes
from stockpot.session import ship_package
from stockpot.storage import exists, is_file

SCHEMAS = {
    "recipes": (
        "recipe_id bigint, title string, ingredients string, instructions string, image_name string, "
        "calories double, protein double, carbs double, fat double, difficulty string"
    ),
    "recipe_files": "file_id bigint, file_name string, content binary",
    "image_files": "path string, modified_at timestamp, content binary",
    "image_archives": "archive_id bigint, archive_name string, content binary",
    "cook_requests": (
        "request_id bigint, requested_at timestamp, kind string, title_term string, entries array<string>, "
        "calories bigint, protein bigint, carbs bigint, fat bigint"
    ),
    "plan_drafts": "request_id bigint, attempt int, slot int, recipe_id bigint",
    "generations": (
        "generation_id bigint, run_id bigint, recipe_id bigint, image_path string, text string, error string, "
        "created_at timestamp"
    ),
    "token_scores": "generation_id bigint, label_ids array<int>, log_probs array<float>",
    "batch_losses": (
        "log_id bigint, run_id bigint, epoch int, split string, step bigint, loss double, accuracy double, "
        "logged_at timestamp"
    ),
    "photo_features": "photo_id bigint, split string, title string, features array<float>",
    "model_weights": "layer string, unit int, title string, bias double, weights array<double>",
    "keyword_lists": "list_name string, priority int, keyword string, text string",
    "text_model": "prev2 bigint, prev1 bigint, token bigint, bias double, weights array<double>",
}

MAX_KEYWORDS = 200_000


class Tables:
    """Reader for a folder of input tables, each stored as a Parquet file or folder named ``<name>.parquet``.

    A DataFrame passed in ``overrides`` is read in place of the table with the same name.
    """

    def __init__(self, spark: SparkSession, folder: str, **overrides: DataFrame | None):
        ship_package(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._read = {name: df for name, df in overrides.items() if df is not None}

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{name}.parquet"

    def _existing_path(self, name: str) -> str:
        if not exists(self.spark, self.path(name)):
            raise FileNotFoundError(f"The table '{name}' is missing from {self.folder}")
        return self.path(name)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Its files are listed once, so a job sees a consistent snapshot."""
        if name not in self._read:
            self._read[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self._existing_path(name)
            )
        return self._read[name]

    def state(self, *names: str) -> str:
        """Return a fingerprint of the named tables' file paths and total sizes, used to detect stale results."""
        table_metadata = [
            (sorted(df.inputFiles()), estimate_input_bytes(df))
            for df in map(self.read, names)
        ]
        return hashlib.sha256(repr(table_metadata).encode()).hexdigest()

    def stream(self, name: str, files_per_batch: int = 10_000) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        path = self._existing_path(name)
        if is_file(self.spark, path):
            # The file source requires a folder or a glob, so use a glob that matches only this file.
            path = f"{self.folder}/{{{name}}}.parquet"
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path)
        )

    def requests(self, *kinds: str) -> DataFrame:
        """Return the deduplicated requests of the given kinds."""
        return (
            self.read("cook_requests")
            .filter(F.col("kind").isin(*kinds))
            .drop("requested_at")
            .distinct()
        )

    def generations(self) -> DataFrame:
        """Return the deduplicated text generations."""
        return self.read("generations").drop("error", "created_at").distinct()

    def keywords(self, list_name: str) -> list[tuple[str, str]]:
        """Collect a small keyword list as ``(keyword, text)`` pairs in ascending priority order."""
        keywords_df = self.read("keyword_lists").filter(F.col("list_name") == list_name)
        entries = collect_bounded(
            keywords_df, MAX_KEYWORDS, f"The keyword list '{list_name}'"
        ).to_pylist()
        by_priority = {
            entry["priority"]: (entry["keyword"], entry["text"]) for entry in entries
        }
        return [by_priority[priority] for priority in sorted(by_priority)]
