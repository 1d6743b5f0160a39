"""Running loss totals over a stream of training logs, aggregated by blocks of consecutive steps.

When a training batch is logged again, its new loss must replace the old one in the sum, which chained streaming
aggregations cannot do. The state therefore holds the latest log of each batch, split into tiles (state groups) of at
most a few megabytes. Each incoming row updates a single tile, regardless of the length of its epoch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stockpot.operators.losses import BATCH_KEY, EPOCH_KEY

STEPS_PER_BLOCK = 2**15
BLOCK_KEY = (*EPOCH_KEY, "block")
BLOCK_TOTALS_SCHEMA = "run_id bigint, epoch int, split string, block bigint, batches bigint, failed bigint, loss double"

# One Python call per short epoch would be mostly overhead, so block 0 is small and shares a tile with block 0 of
# adjacent runs and epochs. Every other block has its own tile.
_OPENING_STEPS, _NEIGHBOURS = 512, 16
_LOG_DTYPE = np.dtype(
    [
        ("run_id", "<i8"),
        ("epoch", "<i4"),
        ("step", "<i8"),
        ("log_id", "<i8"),
        ("loss", "<f8"),
    ]
)


def _latest_log_indices(logs: pd.DataFrame | np.ndarray, *key: str) -> np.ndarray:
    """Return the index of the log with the highest ``log_id`` for each ``key``, in key order."""
    key_codes = np.array([pd.factorize(logs[name], sort=True)[0] for name in key])
    sort_order = np.lexsort([logs["log_id"], *key_codes[::-1]])
    is_last = np.ones(len(sort_order), bool)
    is_last[:-1] = np.diff(key_codes[:, sort_order]).any(axis=0)
    return sort_order[is_last]


def _drop_superseded_logs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate logs within each frame before the shuffle, so that a frequently logged batch does not cause skew."""
    return (pdf.take(_latest_log_indices(pdf, *BATCH_KEY)) for pdf in frames)


def _compute_changed_totals(
    logs: np.ndarray, is_new: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute totals for each run and epoch that has a new log. ``logs`` must be sorted by run, epoch and step."""
    is_epoch_start = np.append(
        True, (np.diff(logs["run_id"]) != 0) | (np.diff(logs["epoch"]) != 0)
    )
    group_ids = np.cumsum(is_epoch_start) - 1
    is_failed = ~np.isfinite(logs["loss"])
    totals = {
        "run_id": logs["run_id"][is_epoch_start],
        "epoch": logs["epoch"][is_epoch_start],
        "batches": np.bincount(group_ids),
        "failed": np.bincount(group_ids, is_failed).astype(int),
        # Unlike NumPy, pandas uses compensated summation, which limits rounding error.
        "loss": pd.Series(np.where(is_failed, 0, logs["loss"]))
        .groupby(group_ids, sort=False)
        .sum()
        .to_numpy(),
    }
    is_changed = np.bincount(group_ids, is_new) > 0
    return {name: values[is_changed] for name, values in totals.items()}


def _update_tile_state(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new logs into a tile's state and yield the changed totals.

    Losses are summed in step order, so the result does not depend on arrival order. This runs once per tile, so it
    uses NumPy arrays to avoid the high fixed overhead of pandas DataFrame operations.
    """
    split, block, run_group, epoch_group = key
    if pd.isna(run_group) or pd.isna(epoch_group):
        return  # Logs with a null run or epoch are not part of any loss curve.
    logs = np.frombuffer(state.get[0] if state.exists else b"", _LOG_DTYPE)
    is_new = np.zeros(len(logs), bool)
    for pdf in arrivals:
        new_logs = np.rec.fromarrays(
            [pdf[name].to_numpy() for name in _LOG_DTYPE.names], names=_LOG_DTYPE.names
        )
        logs = np.append(logs, new_logs)
        is_new = np.append(is_new, np.ones(len(new_logs), bool))
        latest_indices = _latest_log_indices(logs, "run_id", "epoch", "step")
        logs = logs[latest_indices]
        is_new = is_new[latest_indices]
    state.update((logs.astype(_LOG_DTYPE).tobytes(),))
    yield pd.DataFrame(
        _compute_changed_totals(logs, is_new) | {"split": split, "block": block}
    )


def compute_block_totals(logs_df: DataFrame) -> DataFrame:
    """Return the updated totals of each ``block`` that a micro-batch changes.

    The totals are the ``batches`` and ``failed`` counts and the summed ``loss`` of the batches that did not fail. For
    each training batch, only the log with the highest ``log_id`` is used, regardless of arrival order.
    """
    projected_df = logs_df.select(*BATCH_KEY, "log_id", "loss")
    tile_width = f"if(block = 0, {_NEIGHBOURS}, 1)"
    return (
        projected_df.mapInPandas(_drop_superseded_logs, projected_df.schema)
        .selectExpr(
            "*",
            f"step div {STEPS_PER_BLOCK} + bigint(sign(step div {_OPENING_STEPS})) AS block",
        )
        .selectExpr(
            "*", f"run_id div {tile_width} AS runs", f"epoch div {tile_width} AS epochs"
        )
        .groupBy("split", "block", "runs", "epochs")
        .applyInPandasWithState(
            _update_tile_state,
            BLOCK_TOTALS_SCHEMA,
            "logs binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
