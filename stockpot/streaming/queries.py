"""Streaming query definitions. Each query is returned as stream writers that are configured except for the trigger.

No query sets a watermark, because late data must never be dropped. State therefore grows with the number of keys and
should be kept in the RocksDB state store, which :func:`stockpot.session.build_session` configures.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stockpot.functions.recipe_text import is_malformed
from stockpot.operators.ingredients import count_items, rank_items
from stockpot.operators.pantry import build_pantries
from stockpot.operators.pictures import with_classifier_input
from stockpot.storage import Store
from stockpot.streaming.loss_blocks import (
    BLOCK_KEY,
    BLOCK_TOTALS_SCHEMA,
    compute_block_totals,
)
from stockpot.streaming.upserts import UpsertTable

PANTRY_ANSWERS = "pantry_answers"
PREDICTIONS = "predictions"
INGREDIENT_RANKING = "ingredient_ranking"

_EPOCH_SCHEMA = "run_id bigint, epoch int, split string"
_RECORD_SCHEMA = "title string, image_name string, file_id bigint, record_no bigint, ingredients string, instructions string"
_RANKING_SCHEMA = (
    "place int, item string, occurrences bigint, first_recipe_id bigint, first_pos int"
)


def recipe_table(store: Store) -> UpsertTable:
    """Return the table that holds the latest delivered version of each recipe."""
    schema = f"{_RECORD_SCHEMA}, versions bigint"
    return UpsertTable(
        store, "current_recipes", ("title", "image_name"), schema, aggregated=True
    )


def quarantine_table(store: Store) -> UpsertTable:
    """Return the quarantine table for rejected files (null ``record_no``) and records with a missing key."""
    return UpsertTable(
        store,
        "quarantined_deliveries",
        ("file_id", "record_no"),
        f"{_RECORD_SCHEMA}, reason string",
    )


def format_error_table(store: Store) -> UpsertTable:
    """Return the table of failure and format error counts per run and day."""
    schema = "run_id bigint, created_day date, texts bigint, failed bigint, malformed bigint, error_rate double"
    return UpsertTable(
        store, "format_errors", ("run_id", "created_day"), schema, aggregated=True
    )


def ingredient_ranking(store: Store) -> DataFrame:
    """Read the stored ingredient ranking, which is empty until the first recipe is processed."""
    path = store.latest(INGREDIENT_RANKING)
    return store.spark.read.schema(_RANKING_SCHEMA).parquet(*([path] if path else []))


def _checkpointed_writer(rows: DataFrame, store: Store, name: str) -> DataStreamWriter:
    return rows.writeStream.option(
        "checkpointLocation", store.path(f"stream_checkpoints/{name}")
    )


def _foreach_batch_writer(
    rows: DataFrame, store: Store, name: str, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    return (
        _checkpointed_writer(rows, store, name)
        .outputMode("update")
        .foreachBatch(batch_fn)
    )


@contextmanager
def _persisted(rows: DataFrame) -> Iterator[None]:
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def rank_ingredients(recipes_df: DataFrame, store: Store) -> list[DataStreamWriter]:
    """Incrementally update :func:`ingredient_ranking` from a stream of recipes.

    An item can only move up when its count is updated, so only the previous top items and the changed items are ranked.
    """

    def update_ranking(changed_df: DataFrame, _batch_id: int) -> None:
        candidates_df = changed_df.unionByName(ingredient_ranking(store).drop("place"))
        latest_df = candidates_df.groupBy("item").agg(
            F.expr("max(struct(occurrences, first_recipe_id, first_pos)) AS count")
        )
        store.save(INGREDIENT_RANKING, rank_items(latest_df.select("item", "count.*")))

    return [
        _foreach_batch_writer(
            count_items(recipes_df).drop("recipe_count"),
            store,
            INGREDIENT_RANKING,
            update_ranking,
        )
    ]


def pantry_answers(
    requests_df: DataFrame, listed_items: Sequence[str], answers_df: DataFrame
) -> DataFrame:
    """Deduplicate pantry requests and join them to ``answers_df``, the fixed-size lookup table of all answers."""
    pantry_requests_df = requests_df.filter("kind = 'pantry'").select(
        "request_id", "requested_at", "entries"
    )
    return (
        build_pantries(pantry_requests_df.dropDuplicates(["request_id"]), listed_items)
        .join(F.broadcast(answers_df), "mask", "left")
        .select(
            "request_id", "requested_at", "status", "recipe_id", "matches", "missing"
        )
    )


def append_exactly_once(
    rows: DataFrame, store: Store, name: str
) -> list[DataStreamWriter]:
    """Append a stream to the Parquet table at ``store.path(name)``. The file sink log ensures exactly-once output."""
    return [
        _checkpointed_writer(rows, store, name)
        .format("parquet")
        .option("path", store.path(name))
    ]


def track_format_errors(
    generations_df: DataFrame, store: Store
) -> list[DataStreamWriter]:
    """Incrementally update :func:`format_error_table` from a stream of generated texts."""
    table = format_error_table(store)
    utc_day_expr = "date_from_unix_date(int(floor(unix_seconds(created_at) / 86400))) AS created_day"
    counts_df = (
        generations_df.select(
            "generation_id",
            "run_id",
            F.expr(utc_day_expr),
            F.isnull("text").alias("failed"),
            is_malformed(F.col("text")).alias("malformed"),
        )
        .dropDuplicates(["generation_id"])
        .groupBy(*table.key)
        .agg(
            F.count("*").alias("texts"),
            *(F.count_if(flag).alias(flag) for flag in ("failed", "malformed")),
        )
        .withColumn("error_rate", F.expr("100 * malformed / texts"))
    )
    return [_foreach_batch_writer(counts_df, store, table.name, table.upsert)]


def run_available_now(writers: Sequence[DataStreamWriter]) -> None:
    """Run the queries until all available data is processed. A later call resumes from their checkpoints."""
    active_queries = []
    try:
        active_queries.extend(
            writer.trigger(availableNow=True).start() for writer in writers
        )
        for query in active_queries:
            query.awaitTermination()
    finally:
        for query in active_queries:
            query.stop()
