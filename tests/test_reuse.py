"""Tests for ordered reads of stored batches, reuse only when settings match, and output retention."""

import shutil
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from stockpot.cli import main
from stockpot.retention import find_expired_paths
from stockpot.storage import Store, materialize_sorted, session_settings
from stockpot.streaming.upserts import UpsertTable
from tests.support import assert_same_rows, collect_rows

TRAINER_SCRIPT = """
import sys
from stockpot.sources.feed import BatchFeed
print([(batch.step, batch.recipe_ids.tolist()) for batch in BatchFeed(sys.argv[1]).read(int(sys.argv[2]))])
assert not any(name.startswith(("pyspark", "stockpot.llm")) for name in sys.modules)
"""


def test_sorted_table_range_reads_span_files_and_row_groups(spark):
    keys = [row_id // 7 * 2 for row_id in range(300)]
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "11"}):
        table = materialize_sorted(
            spark.range(300).selectExpr("id div 7 * 2 AS key", "id"),
            "key",
            "id",
            group_rows=3,
        )
    assert table.end == keys[-1] + 1
    for start in range(table.end + 1):
        actual_ids = [
            row_id
            for batch in table.read(start, start + 3)
            for row_id in batch["id"].to_pylist()
        ]
        assert actual_ids == [
            row_id for row_id, key in enumerate(keys) if start <= key < start + 3
        ]


def test_deleting_expired_paths_preserves_live_versions_and_part_files(
    spark, output, capsys
):
    store = Store(spark, output)
    for size in (1, 2, 3, 4):
        store.child("job").save("rows", spark.range(size).coalesce(1))
    Path(output, "job/rows/v00004/_SUCCESS").unlink()
    table = UpsertTable(
        store.child("stream"), "notes", ["key"], "key int, note string", compact_every=2
    )
    for batch_id, keys in enumerate([range(20), [1], [2]]):
        table.upsert(
            spark.createDataFrame(
                [(key, str(batch_id)) for key in keys], table.columns
            ),
            batch_id,
        )
    expected_rows = collect_rows(table.read())
    live_files = table.changes().inputFiles()

    assert find_expired_paths(spark, output).collect() == []
    assert main(["expired", output, "--grace-hours", "0"]) == 0
    expired = dict(
        line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()
    )
    assert [reason for path, reason in expired.items() if "/job/" in path] == [
        "superseded",
        "superseded",
        "unfinished",
    ]
    assert "unlisted" in expired.values()
    for path in expired:
        shutil.rmtree(path.removeprefix("file:"))
    assert store.load("job/rows").count() == 3
    assert_same_rows(table.read(), expected_rows)
    assert len(list(Path(output, "stream").rglob("part-*"))) == len(live_files)
