import math
import random
from datetime import UTC, datetime
from itertools import product
from pathlib import Path
from unittest.mock import Mock, patch

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pandas.core.generic import NDFrame
from pyspark.errors import StreamingQueryException

from stockpot.plans import streams
from stockpot.plans.datasets import recipe_lookup
from stockpot.sources.tables import SCHEMAS, Tables
from stockpot.storage import Store, session_settings
from stockpot.streaming import queries, upserts
from stockpot.streaming.loss_blocks import STEPS_PER_BLOCK, _update_tile_state
from stockpot.streaming.upserts import UpsertTable
from tests import plain
from tests.odd_tables import HEADER
from tests.support import assert_same_rows, collect_rows

SOURCES = {
    "stream_recipe_upserts": "recipe_files",
    "stream_top_ingredients": "recipes",
    "stream_pantry_suggestions": "cook_requests",
    "stream_image_predictions": "image_files",
    "stream_epoch_losses": "batch_losses",
    "stream_format_errors": "generations",
}


def test_recipe_upserts_keep_latest_record_per_key(spark, tables, output):
    latest_by_key, expected_quarantined = {}, set()
    for _, file in sorted(tables.keyed("recipe_files").items()):
        for record in plain.strict_records(file):
            key = record["title"], record["image_name"]
            if None in key:
                expected_quarantined.add((record["file_id"], record["record_no"]))
            else:
                columns = (
                    "title",
                    "image_name",
                    "file_id",
                    "record_no",
                    "ingredients",
                    "instructions",
                )
                versions = latest_by_key.get(key, {}).get("versions", 0) + 1
                latest_by_key[key] = {name: record[name] for name in columns} | {
                    "versions": versions
                }
    assert_same_rows(
        streams.stream_recipe_upserts(spark, tables.dir, output), latest_by_key.values()
    )
    quarantined = queries.quarantine_table(Store(spark, output)).read().collect()
    assert {
        (row.file_id, row.record_no) for row in quarantined if row.reason == "no_key"
    } == expected_quarantined
    assert "unclosed_quote" in {row.reason for row in quarantined}


def save_classifier(spark, dataset):
    """Save the dataset's classifier weights and full recipe lookup, and return the model directory."""
    tables = Tables(spark, dataset.dir)
    store = Store(spark)
    store.save("model", tables.read("model_weights"))
    recipe_lookup(tables, store)
    return store.folder


@pytest.mark.parametrize("name", SOURCES)
def test_result_is_independent_of_input_order_batching_and_restarts(
    spark, odd, own, output, name
):
    job = getattr(streams, name)
    rows = odd.rows(SOURCES[name])
    for table in SCHEMAS.keys() - {SOURCES[name]}:
        own.add(table, odd.rows(table))
    random.Random(0).shuffle(rows)
    first_run_kwargs = (
        {"model_dir": save_classifier(spark, odd)}
        if job is streams.stream_image_predictions
        else {}
    )
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "Asia/Tokyo",
        },
    ):
        assert job(spark, own.dir, output, **first_run_kwargs).count() == 0
        for batch in (rows[::2], rows[1::2]):
            own.add(SOURCES[name], batch)
            result_df = job(spark, own.dir, output)
    assert_same_rows(result_df, collect_rows(job(spark, odd.dir)))


@pytest.mark.parametrize(
    "name",
    [
        "stream_recipe_upserts",
        "stream_top_ingredients",
        "stream_epoch_losses",
        "stream_format_errors",
    ],
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, odd, output, monkeypatch, name
):
    job = getattr(streams, name)
    method = "save" if name == "stream_top_ingredients" else "save_arrays"
    original_save = getattr(Store, method)

    def save_then_fail(*args, **kwargs):
        original_save(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Store, method, save_then_fail)
        job(spark, odd.dir, output)
    assert list(Path(output).glob("*/v00001/_SUCCESS"))
    assert_same_rows(job(spark, odd.dir, output), collect_rows(job(spark, odd.dir)))


def count_files_per_part(output):
    return {
        len(list(bucket_dir.glob("part-*")))
        for bucket_dir in Path(output).glob("*/parts/*/bucket=*")
    }


@pytest.mark.parametrize(
    "name", ["stream_recipe_upserts", "stream_epoch_losses", "stream_format_errors"]
)
def test_micro_batch_writes_one_file_per_bucket(spark, data, output, name):
    getattr(streams, name)(spark, data.dir, output)
    assert count_files_per_part(output) == {1}


def has_shuffle(df):
    """Execute ``df`` and return whether its final physical plan contains an exchange."""
    df.collect()
    return (
        "Exchange"
        in df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("name", "other_tables"),
    [
        ("stream_recipe_upserts", 1),
        ("stream_epoch_losses", 1),
        ("stream_format_errors", 0),
    ],
)
def test_aggregate_is_written_and_read_without_shuffle(
    spark, data, output, name, other_tables
):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism + 1)
    }
    with session_settings(spark, shuffle_conf), patch.object(
        upserts, "_gathered", wraps=upserts._gathered
    ) as spy:
        assert not has_shuffle(getattr(streams, name)(spark, data.dir, output))
    assert spy.call_count == other_tables
    assert count_files_per_part(output) == {1}


def test_recipe_upserts_deduplicate_and_quarantine_null_keys(spark, own, output):
    # The input files are synthetic test data.
    first = {
        "file_id": 1,
        "content": HEADER + b"Soup,a,b,soup\nPie,a,b,pie\n,a,b,bare\n",
    }
    same_id = {
        "file_id": 1,
        "content": HEADER + b"Soup,c,d,soup\nTart,a,b,tart\nBare,a,b,\n",
    }
    own.add("recipe_files", [first, first, same_id, {"file_id": 2, "content": None}])
    unchanged_rows = {
        ("Soup", "soup", 1, 1, "c", "d", 3),
        ("Tart", "tart", 1, 2, "a", "b", 1),
    }
    recipes_df = streams.stream_recipe_upserts(spark, own.dir, output)
    assert sorted(recipes_df.collect()) == sorted(
        {("Pie", "pie", 1, 2, "a", "b", 2), *unchanged_rows}
    )
    own.add("recipe_files", [{"file_id": 3, "content": HEADER + b"Pie,,e,pie\n"}])
    recipes_df = streams.stream_recipe_upserts(spark, own.dir, output)
    assert sorted(recipes_df.collect()) == sorted(
        {("Pie", "pie", 3, 1, None, "e", 3), *unchanged_rows}
    )
    quarantine_df = (
        queries.quarantine_table(Store(spark, output))
        .read()
        .select("file_id", "record_no")
    )
    assert sorted(quarantine_df.collect()) == [(1, 3), (2, None)]


def test_generations_with_nulls_and_duplicates_are_counted_once(spark, own, output):
    # The model output is synthetic test data.
    noon = datetime(2025, 3, 1, 12, tzinfo=UTC)
    valid = {
        "generation_id": 1,
        "run_id": 7,
        "created_at": noon,
        "text": "TITLE: INGREDIENTS: INSTRUCTIONS:",
    }
    with_null = [
        valid | {"generation_id": i} | {name: None} for i, name in enumerate(valid, 2)
    ]
    for batch in (
        [valid, valid, *with_null],
        [*with_null, valid | {"generation_id": 9, "run_id": None, "text": ""}],
    ):
        own.add("generations", batch)
        assert_same_rows(
            streams.stream_format_errors(spark, own.dir, output),
            own.sql("stream_format_errors"),
        )


def test_upsert_preserves_bucketing_when_manifest_omits_hash_function(spark):
    store = Store(spark)
    notes_df = spark.range(20).selectExpr("id AS key", "'old' AS note", "0L AS version")
    bucketed_df = notes_df.selectExpr("*", "pmod(xxhash64(key), 3) AS bucket")
    bucketed_df.write.partitionBy("bucket").parquet(store.path("notes/parts/first"))
    bucket_dirs = [f"notes/parts/first/bucket={bucket}" for bucket in range(3)]
    store.save_arrays("notes", count=3, buckets=[0, 1, 2], folders=bucket_dirs)
    table = UpsertTable(
        store, "notes", ["key"], "key bigint, note string", aggregated=True
    )
    updates_df = bucketed_df.where("bucket = 0").selectExpr("key", "'new' AS note")
    assert [table.upsert(updates_df, batch_id) for batch_id in (1, 2)] == [{0}, {0}]
    assert_same_rows(
        table.read(),
        collect_rows(
            bucketed_df.selectExpr("key", "if(bucket = 0, 'new', note) AS note")
        ),
    )


def test_compaction_keeps_latest_row_per_key(spark):
    table = UpsertTable(
        Store(spark), "notes", ["key"], "key int, note string", compact_every=2
    )
    assert table.read().count() == 0
    for batch_id, rows in enumerate(
        [[(1, "a"), (2, "b")], [(1, None)], [(3, "c")], [(2, "d")]]
    ):
        table.upsert(spark.createDataFrame(rows, table.columns), batch_id)
    assert sorted(table.read().collect()) == [(1, None), (2, "d"), (3, "c")]
    assert table.changes().count() == 3


def test_loss_micro_batch_reads_only_affected_buckets(spark, own, output, monkeypatch):
    def make_logs(first_id, run_epochs):
        steps = enumerate(product(run_epochs, range(3)), first_id)
        return [
            {
                "log_id": log_id,
                "run_id": run_id,
                "epoch": epoch,
                "split": "train",
                "step": step,
                "loss": 1.0,
            }
            for log_id, ((run_id, epoch), step) in steps
        ]

    own.add("batch_losses", make_logs(0, product(range(40), range(1, 11))))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        streams.stream_epoch_losses(spark, own.dir, output)
    scanned_files = []
    original_read = UpsertTable._read

    def spy_read(table, *args):
        df = original_read(table, *args)
        scanned_files.extend(path for path in df.inputFiles() if "loss_blocks" in path)
        return df

    monkeypatch.setattr(UpsertTable, "_read", spy_read)
    own.add("batch_losses", make_logs(10_000, [(7, 10), (900, 1)]))
    assert (
        streams.stream_epoch_losses(spark, own.dir, output).where("batches = 3").count()
        == 401
    )
    assert 1 <= len({Path(path).parent.name for path in scanned_files}) <= 2


def make_epoch_logs(entries):
    """Build log rows for a single epoch from ``(log_id, step, loss)`` tuples."""
    epoch_key = {"run_id": 7, "epoch": 1, "split": "train"}
    return [
        epoch_key | dict(zip(("log_id", "step", "loss"), entry)) for entry in entries
    ]


def test_long_epoch_is_updated_incrementally_from_block_totals(spark, own, output):
    steps = 2 * STEPS_PER_BLOCK
    own.add(
        "batch_losses",
        make_epoch_logs((100 + step, step, step / 7) for step in range(steps)),
    )
    streams.stream_epoch_losses(spark, own.dir, output)
    updated = (10**6, 0, 9.0)
    failed = (10**6 + 1, 1, math.inf)
    stale = (5, 2, None)
    new = (10**6 + 2, steps, 2.0)
    own.add("batch_losses", make_epoch_logs([updated, failed, stale, new]))
    curves = collect_rows(streams.stream_epoch_losses(spark, own.dir, output))
    assert_same_rows(curves, own.sql("stream_epoch_losses"))
    assert (curves[0]["batches"], curves[0]["failed"]) == (steps + 1, 1)
    row_count = sum(
        pq.read_metadata(path).num_rows
        for path in Path(output, "loss_blocks").rglob("part-*.parquet")
    )
    initial_blocks, changed_blocks = 3, 2
    assert row_count == initial_blocks + changed_blocks


def test_repeatedly_logged_step_is_counted_once(spark, own):
    entries = [(2**60 + i, 3, float(i)) for i in range(25_000)]
    random.Random(0).shuffle(entries)
    own.add("batch_losses", make_epoch_logs(entries))
    assert streams.stream_epoch_losses(spark, own.dir).collect() == [
        (7, 1, "train", 1, 0, 24_999.0)
    ]


def test_tile_state_update_creates_no_intermediate_dataframes():
    logs_pdf = pd.DataFrame(
        make_epoch_logs(
            [(1, 0, 9.0), (2, 1, math.nan), *((3 + n, 2 * n, 0.1) for n in range(10))]
        )
    )
    with patch.object(
        NDFrame, "__init__", autospec=True, side_effect=NDFrame.__init__
    ) as init_spy:
        (totals_pdf,) = _update_tile_state(
            ("train", 0, 0, 0), iter([logs_pdf]), Mock(exists=False)
        )
    block_key = {"run_id": 7, "epoch": 1, "split": "train", "block": 0}
    assert totals_pdf.to_dict("records") == [
        block_key | {"batches": 11, "failed": 1, "loss": 1.0}
    ]
    assert (
        sum(isinstance(call.args[0], pd.DataFrame) for call in init_spy.call_args_list)
        == 1
    )


def test_null_keys_and_duplicate_logs_do_not_affect_other_loss_curves(spark, own):
    (log,) = make_epoch_logs([(1, 0, 1.0)])
    null_keys = [
        log | {"log_id": 2, name: None} for name in ("run_id", "epoch", "split")
    ]
    null_step = make_epoch_logs([(3, None, 8.0), (4, None, 2.0)])
    null_id = make_epoch_logs([(5, 1, 8.0), (None, 1, 3.0)])
    all_failed = [log | {"log_id": 6, "run_id": -7, "step": -1, "loss": None}]
    own.add("batch_losses", [log, log, *null_keys, *null_step, *null_id, *all_failed])
    curves_df = streams.stream_epoch_losses(spark, own.dir)
    assert sorted(curves_df.collect()) == [
        (-7, 1, "train", 1, 1, 0.0),
        (7, 1, "train", 3, 0, 2.0),
    ]
