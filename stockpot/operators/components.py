"""Connected components by randomized contraction (Bögeholz et al. 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.operators.partitioning import skew_join
from stockpot.storage import materialize, materialize_with_count

# Contraction stops at this many edges (about 4 MB) or fewer, and a single task processes the remaining graph.
MAX_LOCAL_EDGES = 250_000


def label_local_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node index in its component.

    Each row of ``edges`` is a pair of node indices.
    """
    root = np.arange(num_nodes)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(root, np.maximum(*edges.T), np.minimum(*edges.T))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    return root


def _compute_components_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [np.column_stack(batch.columns) for batch in batches]
    if edges:
        node_ids, indexed_edges = np.unique(np.concatenate(edges), return_inverse=True)
        yield pa.record_batch(
            {
                "id": node_ids,
                "component": node_ids[
                    label_local_components(indexed_edges, len(node_ids))
                ],
            }
        )


def _contract_graph(edges_df: DataFrame, iteration: int) -> tuple[DataFrame, DataFrame]:
    """Relabel each node with the id that has the smallest hash among itself and its neighbours.

    Returns the label mapping and the contracted edges. Each iteration removes a constant fraction of the nodes,
    regardless of graph topology.
    """
    labels_df = materialize(
        edges_df.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (id, other)")
        .groupBy("id")
        .agg(F.expr(f"min_by(other, xxhash64({iteration}, other)) AS name"))
    )
    src_relabeled_df = materialize(
        skew_join(edges_df, labels_df.toDF("a", "name"), "a", salt_by=["b"])
        .select("name", "b")
        .distinct()
    )
    relabeled_df = skew_join(
        src_relabeled_df, labels_df.toDF("b", "other"), "b", salt_by=["name"]
    ).filter("name != other")
    return (
        labels_df,
        relabeled_df.selectExpr(
            "least(name, other) AS a", "greatest(name, other) AS b"
        ).distinct(),
    )


def connected_components(
    edges_df: DataFrame, finishing_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Map every node ``id`` in the two-column ``edges_df`` to its ``component``, a representative node id."""
    edges_df, num_edges = materialize_with_count(edges_df.toDF("a", "b"))
    label_mappings = []
    while num_edges > finishing_edges:
        labels_df, contracted_df = _contract_graph(edges_df, len(label_mappings))
        label_mappings.append(labels_df)
        edges_df, num_edges = materialize_with_count(contracted_df)
    components_df = materialize(
        edges_df.coalesce(1).mapInArrow(
            _compute_components_in_partition, "id bigint, component bigint"
        )
    )
    for labels_df in reversed(label_mappings):
        joined_df = skew_join(
            labels_df,
            components_df.toDF("name", "component"),
            "name",
            "left",
            salt_by=["id"],
        )
        components_df = materialize(
            joined_df.selectExpr("id", "coalesce(component, name) AS component")
        )
    return components_df
