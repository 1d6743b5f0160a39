"""Tests for partitioning, skew handling and the storage layer that jobs rely on."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stockpot.operators.bounded import collect_bounded
from stockpot.operators.item_sets import measure_pairs
from stockpot.operators.ordering import number_rows, shuffle_rows
from stockpot.operators.partitioning import skew_join, repartition_if_small
from stockpot.plans import corpus, evaluation, ingredients, meals, timing
from stockpot.sources.reports import (
    find_request_report,
    save_request_reports,
    save_run_reports,
)
from stockpot.sources.tables import Tables
from stockpot.storage import (
    Store,
    exists,
    materialize,
    session_settings,
    get_checkpoint_dir,
    temporary_tables,
)
from tests.support import assert_same_rows, collect_rows, read_text_report


@pytest.fixture
def uncoalesced(spark, as_if_large):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skew_join_distributes_hot_key_across_partitions(spark, uncoalesced, hot_key):
    left_df = spark.range(30_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    right_df = spark.range(20_000).selectExpr("id div 2 AS key", "id AS value")
    joined_df = skew_join(left_df, right_df, "key", "left", salt_by=["id"])
    assert largest_partition_fraction(left_df.join(right_df, "key", "left")) > 1 / 3
    assert largest_partition_fraction(joined_df) < 1 / 5
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key", "left")))


@pytest.mark.parametrize("ends", [("0L", "id"), ("id", "0L")])
def test_measure_pairs_distributes_skewed_pairs_across_partitions(
    spark, uncoalesced, ends
):
    item_sets_df = spark.range(20_000).selectExpr(
        "id", "array('salt', string(id)) AS items"
    )
    overlap_df = measure_pairs(
        spark.range(1, 20_000).selectExpr(*ends).toDF("left_id", "right_id"),
        item_sets_df,
        item_sets_df,
    )
    assert overlap_df.filter("shared = 1 AND combined = 3").count() == 19_999
    assert largest_partition_fraction(overlap_df) < 1 / 4


def test_temporary_tables_deletes_only_intermediates_in_scope(spark):
    existing_df = materialize(spark.range(3))
    with temporary_tables(spark):
        temp_df = materialize(existing_df.filter("id > 0"))
        result_df = Store(spark).save("result", temp_df)
    assert not any(exists(spark, path) for path in temp_df.inputFiles())
    assert (existing_df.count(), result_df.count()) == (3, 2)


def test_row_numbering_is_distributed_across_partitions(spark, uncoalesced):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    numbered_df, row_count = number_rows(df, "key", "id")
    assert [row.pos for row in numbered_df.orderBy("key", "id").collect()] == list(
        range(row_count)
    )
    assert largest_partition_fraction(numbered_df) < 1 / 4
    assert (
        largest_partition_fraction(
            shuffle_rows(df, ["id"], "test").rows.filter("pos >= 0")
        )
        < 1 / 4
    )


def test_only_small_inputs_are_repartitioned(spark, tiny, request):
    counts_df = Tables(spark, tiny.dir).read("recipes").groupBy("title").count()
    assert (
        repartition_if_small(counts_df, "title").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    request.getfixturevalue("as_if_large")
    assert repartition_if_small(counts_df, "title") is counts_df


@pytest.mark.parametrize(
    "job",
    [ingredients.parse_ingredients, timing.estimate_times, corpus.clean_recipe_text],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(
    spark, tiny, as_if_large, capsys, job
):
    plan = get_query_plan(job(spark, tiny.dir), capsys)
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [corpus.match_first_title, meals.meal_plan_groceries, evaluation.repair_effect],
)
def test_jobs_use_equi_joins_and_avoid_single_partition_stages(
    spark, tiny, as_if_large, capsys, job
):
    plan = get_query_plan(job(spark, tiny.dir), capsys)
    assert not any(
        node in plan
        for node in ("Cartesian", "NestedLoop", "SinglePartition", "BatchEvalPython")
    )


def test_resolve_image_paths_prunes_unused_columns(spark, tiny, capsys):
    plan = get_query_plan(corpus.resolve_image_paths(spark, tiny.dir), capsys)
    assert (
        "ReadSchema: struct<path:string>" in plan
        and "content" not in plan
        and "instructions" not in plan
    )


def test_collect_bounded_raises_above_row_limit(spark):
    assert collect_bounded(spark.range(5), 5, "The list").num_rows == 5
    with pytest.raises(ValueError, match="The list has more than 5"):
        collect_bounded(spark.range(6), 5, "The list")


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(9)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_large_run_report_is_written_in_parallel_and_preserves_order(spark, tmp_path):
    store = Store(spark, tmp_path)
    sections_df = (
        spark.range(9000)
        .repartition(5)
        .selectExpr(
            "least(id % 6, 2) AS run_id", "id AS position", "string(id) AS text"
        )
    )
    save_run_reports(sections_df, store, "reports")
    partition_dir = tmp_path / "reports/v00001/run_id=2"
    assert len(list(partition_dir.glob("part-*"))) > 3
    assert read_text_report(partition_dir).split() == [
        str(position) for position in range(9000) if position % 6 >= 2
    ]


def test_request_report_lookup_by_id(spark):
    store = Store(spark)
    reports = {1: "crème\r\n\nbrûlée\n", 10: "", -3: "minus", 2**62: "large"}
    save_request_reports(
        spark.createDataFrame(reports.items(), "request_id bigint, report string"),
        store,
        "reports",
    )
    assert {
        request_id: find_request_report(store, "reports", request_id)
        for request_id in reports
    } == reports
    assert (
        find_request_report(store, "reports", 2)
        is find_request_report(store, "reports", 700_000)
        is None
    )
