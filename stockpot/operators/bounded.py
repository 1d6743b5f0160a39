"""Collect small DataFrames to the driver, guarded by a row limit."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    return df.toArrow() if df.count() <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table. Raises a ValueError that includes ``description`` if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"{description} has more than {max_rows:,} rows")
    return table
