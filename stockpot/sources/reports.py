"""Job reporting: plain UTF-8 text reports per request and per run, and tables of rejected input rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stockpot.functions.text import render
from stockpot.operators.partitioning import choose_partition_count
from stockpot.storage import Store, exists

logger = logging.getLogger(__name__)

NUM_REQUEST_BUCKETS = 256
IDS_PER_RANGE = 50_000

_REPORT_HEADER = "===== request {request_id} =====\n"
_REPORT_FOOTER = "\n===== end of report =====\n"


def _request_bucket(request_id: int) -> int:
    return abs(request_id) // IDS_PER_RANGE % NUM_REQUEST_BUCKETS


def save_request_reports(reports_df: DataFrame, store: Store, name: str) -> None:
    """Write ``request_id, report`` rows as text, bucketed by request id into ``shelf=<n>`` partitions.

    Reports share files because one file per request would overwhelm the file system with small files. Each report is
    delimited by a header containing its request id and a footer.
    """
    rendered_df = reports_df.select(
        F.expr(f"abs(request_id) div {IDS_PER_RANGE}").alias("stretch"),
        render(_REPORT_HEADER + "{report}").alias("text"),
    )
    (
        rendered_df.repartition("stretch")
        .selectExpr(f"stretch % {NUM_REQUEST_BUCKETS} AS shelf", "text")
        .write.partitionBy("shelf")
        .text(store.next_version(name), lineSep=_REPORT_FOOTER)
    )


def find_request_report(store: Store, name: str, request_id: int) -> str | None:
    """Return the saved report for a request, or ``None`` if there is none. Only the request's bucket is scanned."""
    bucket_path = f"{store.require(name)}/shelf={_request_bucket(request_id)}"
    if not exists(store.spark, bucket_path):
        return None
    header = _REPORT_HEADER.format(request_id=request_id)
    row = (
        store.spark.read.text(bucket_path, lineSep=_REPORT_FOOTER)
        .filter(F.col("value").startswith(header))
        .first()
    )
    return row.value.removeprefix(header) if row else None


def save_run_reports(sections_df: DataFrame, store: Store, name: str) -> None:
    """Write ``run_id, position, text`` rows as text, partitioned by ``run_id`` and sorted by position, nulls first.

    A long report is written by several tasks. Concatenate its part files in name order to get the full text.
    """
    (
        sections_df.repartitionByRange(
            choose_partition_count(sections_df), "run_id", "position"
        )
        .sortWithinPartitions("run_id", "position")
        .select("run_id", "text")
        .write.partitionBy("run_id")
        .text(store.next_version(name))
    )


def save_rejects(rejects_df: DataFrame, store: Store, name: str) -> None:
    """Save a job's rejected input rows and log a warning with their count if there are any."""
    observation = Observation()
    store.save(name, rejects_df.observe(observation, F.count("*").alias("rows")))
    if count := observation.get["rows"]:
        logger.warning("%d rows were set aside in %s", count, store.path(name))
