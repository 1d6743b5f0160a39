"""Count exact similarity links between candidate sets without materializing the pairs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.functions.arrays import list_lengths, list_parent_indices
from stockpot.llm.words import mix
from stockpot.operators.components import label_local_components
from stockpot.operators.partitioning import salted_join
from stockpot.storage import materialize, materialize_with_metric

BLOCK_TOKENS = 2**19

# Fixed cost added to each set's token count, which also bounds the number of sets per block.
_SET_OVERHEAD_TOKENS = 512
# Split medium-sized components into up to this many small blocks, so there are enough tiles to run in parallel.
_SPREAD_BLOCKS, _SMALL_BLOCK_SETS = 16, 128
_MATRIX_COLUMNS = 2048
_LINKS_SCHEMA = "id bigint, root bigint, links bigint"
# A set's tier in a multi-block component, stored in the high bits of its block ID. Any two core sets are linked,
# and no two outliers (_LONER) are.
_PLAIN, _CORE, _LONER = range(3)
_TIER_EXPR = "int(shiftright(block, 32))"


def _pairwise_intersection_sizes(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the tokens shared by each pair of sets. Tokens that occur in the same sets become one weighted column."""
    set_indices = list_parent_indices(sizes)
    token_ids = np.asarray(pa.array(tokens).dictionary_encode().indices)
    membership_hashes = np.zeros(token_ids.max() + 1, np.uint64)
    np.add.at(
        membership_hashes,
        token_ids,
        mix(np.arange(len(sizes), dtype=np.uint64))[set_indices],
    )
    shared_tokens = np.flatnonzero(np.bincount(token_ids) > 1)
    _, first_indices, weights = np.unique(
        membership_hashes[shared_tokens], return_index=True, return_counts=True
    )
    columns = np.full(len(membership_hashes), -1)
    columns[shared_tokens[first_indices]] = np.arange(len(first_indices))
    set_indices = set_indices[columns[token_ids] >= 0]
    columns = columns[token_ids][columns[token_ids] >= 0]
    overlaps = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(weights), _MATRIX_COLUMNS):
        chunk_weights = weights[start : start + _MATRIX_COLUMNS]
        in_chunk = (columns >= start) & (columns < start + len(chunk_weights))
        matrix = np.zeros((len(sizes), len(chunk_weights)))
        matrix[set_indices[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (matrix * chunk_weights) @ matrix.T
    return overlaps


def _search_tiles(placed: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare the sets in each ``block`` with those in their ``partner`` block, using one tile per pair of blocks."""

    def search_tile(tile: pa.Table) -> pa.Table:
        ids, block, partner = (
            np.asarray(tile[name]) for name in ("id", "block", "partner")
        )
        sizes = list_lengths(tile["tokens"])
        overlaps = _pairwise_intersection_sizes(
            np.asarray(tile["tokens"].combine_chunks().flatten()), sizes
        )
        numerator, denominator = threshold.as_integer_ratio()
        adjacency = (
            overlaps * (numerator + denominator)
            >= numerator * np.add.outer(sizes, sizes)
        ) & (partner[:, None] == block)
        np.fill_diagonal(adjacency, False)
        roots = ids[label_local_components(np.argwhere(np.triu(adjacency)), len(ids))]
        link_counts = adjacency @ np.asarray(tile["copies"])
        return pa.table({"id": ids, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )

    tiles_df = placed.selectExpr(
        "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
    )
    return tiles_df.groupBy("component", "low", "high").applyInArrow(
        search_tile, _LINKS_SCHEMA
    )


def _count_token_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each batch, yield the number of sets containing each token and their smallest ID, per component."""
    for batch in batches:
        exploded = pa.table(
            batch.drop_columns("tokens").take(batch["tokens"].value_parent_indices())
        )
        exploded = exploded.append_column("token", batch["tokens"].flatten())
        by_token = exploded.group_by(
            ["component", "members", "token"], use_threads=False
        )
        yield from by_token.aggregate([([], "count_all"), ("id", "min")]).to_batches()


def _assign_tiers(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's ``id, component, size, copies`` and a tier (``standing``) used to prune most comparisons.

    Core sets are within half the maximum distance of the centroid, the tokens found in most of the component's sets.
    Jaccard distance is a metric, so any two of them are linked. An outlier has more tokens unique to it than its share
    of the difference allowed between two linked sets, so no two outliers are linked.
    """
    token_stats_df = materialize(
        sets_df.select("component", "members", "id", "tokens")
        .mapInArrow(
            _count_token_frequencies,
            "component bigint, members bigint, token bigint, count_all bigint, id_min bigint",
        )
        .groupBy("component", "members", "token")
        .agg(F.sum("count_all").alias("votes"), F.min("id_min").alias("id"))
        .filter("votes = 1 OR 2 * votes > members")
        .groupBy("component", F.expr("if(votes = 1, id, NULL) AS id"))
        .agg(
            F.count("*").alias("alone"),
            F.expr("collect_list(if(votes > 1, token, NULL)) AS centre"),
        )
    )
    numerator, denominator = ((1 + threshold) / 2).as_integer_ratio()
    is_core = f"{numerator + denominator}L * size(array_intersect(tokens, centre)) >= {numerator}L * (size + size(centre))"
    numerator, denominator = threshold.as_integer_ratio()
    is_outlier = f"{denominator + numerator} * alone > {denominator - numerator} * size"
    columns = "id", "component", "size", "copies"
    centroids_df = token_stats_df.filter("id IS NULL").select("component", "centre")
    return materialize(
        salted_join(sets_df, centroids_df, "component", "left", salt_by=["id"])
        .selectExpr(*columns, f"centre IS NOT NULL AND {is_core} AS near")
        .join(token_stats_df.select("id", "alone").dropna(), "id", "left")
        .selectExpr(
            *columns,
            f"CASE WHEN near THEN {_CORE} WHEN {is_outlier} THEN {_LONER} ELSE {_PLAIN} END AS standing",
        )
    )


def _find_partner_blocks(cell_blocks_df: DataFrame) -> DataFrame:
    """For each ``id``, return every ``partner`` block in its cells that it must be compared with.

    Block IDs are shuffled as 64-bit bitmaps.
    """
    bitmaps_df = cell_blocks_df.groupBy(
        "cell",
        F.expr(f"{_TIER_EXPR} AS standing"),
        F.expr("shiftright(block, 6) AS word"),
    )
    bitmaps_df = bitmaps_df.agg(
        F.expr("bit_or(shiftleft(1L, int(block & 63))) AS bits")
    )
    partner_tiers = f"filter(array({_PLAIN}, {_CORE}, {_LONER}), other -> other = {_PLAIN} OR other != {_TIER_EXPR})"
    probe_df = cell_blocks_df.withColumn(
        "standing", F.expr(f"explode({partner_tiers})")
    )
    return (
        salted_join(probe_df, bitmaps_df, ["cell", "standing"], salt_by=["id"])
        .groupBy("id", "word")
        .agg(F.bit_or("bits").alias("bits"))
        .selectExpr(
            "*", "explode(filter(sequence(0, 63), bit -> getbit(bits, bit) = 1)) AS bit"
        )
        .selectExpr("id", "64 * word + bit AS partner")
    )


def _count_multi_block_links(
    sets_df: DataFrame, cells_df: DataFrame, threshold: Fraction, block_tokens: int
) -> DataFrame:
    """Count links in components that span multiple blocks. Each tier is assigned its own blocks."""
    planned_df = plan_blocks(
        _assign_tiers(sets_df, threshold), block_tokens, ("component", "standing")
    )
    block_expr = "shiftleft(bigint(standing), 32) + pmod(xxhash64(id), blocks) AS block"
    assignments_df = materialize(
        planned_df.selectExpr("id", "component", "copies", block_expr)
    )
    core_df = assignments_df.filter(f"{_TIER_EXPR} = {_CORE}")
    totals_df = core_df.groupBy("component").agg(
        F.min("id").alias("root"), F.sum("copies").alias("total")
    )
    core_links_df = salted_join(
        core_df, totals_df, "component", salt_by=["id"]
    ).selectExpr("id", "root", "total - copies AS links")
    partners_df = _find_partner_blocks(
        materialize(cells_df.join(assignments_df.select("id", "block"), "id"))
    ).join(assignments_df, "id")
    tile_links_df = _search_tiles(
        sets_df.select("id", "tokens").join(partners_df, "id"), threshold
    )
    return materialize(tile_links_df.union(core_links_df))


def plan_blocks(
    sets_df: DataFrame,
    block_tokens: int = BLOCK_TOKENS,
    group_cols: Sequence[str] = ("component",),
) -> DataFrame:
    """Add each group's number of ``members`` and ``blocks`` to ``sets_df``, which must have ``id`` and ``size``."""
    blocks_for_memory = f"ceil(sum(size + {_SET_OVERHEAD_TOKENS}) / {block_tokens})"
    blocks_for_parallelism = (
        f"least({_SPREAD_BLOCKS}, ceil(count(*) / {_SMALL_BLOCK_SETS}))"
    )
    aggregations = F.count("*").alias("members"), F.expr(
        f"greatest({blocks_for_memory}, {blocks_for_parallelism}) AS blocks"
    )
    return salted_join(
        sets_df,
        sets_df.groupBy(*group_cols).agg(*aggregations),
        group_cols,
        salt_by=["id"],
    )


def count_links(
    sets_df: DataFrame,
    cells_df: DataFrame,
    threshold: float,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Find every pair of sets that shares a cell and meets ``threshold``, and count the link once for each set.

    ``sets_df`` has the columns from :func:`plan_blocks`, where a component consists of all sets connected through
    cells, plus each set's distinct ``tokens`` and number of ``copies``. Returns rows of ``id``, ``root`` and ``links``.
    A set's ``links`` sum to the total copies of all sets it is linked to, and the edges from ``id`` to ``root`` form
    the same connected components as the links.

    A single-block component is searched as one tile. In larger components, a set is only shuffled to the blocks it
    shares a cell with, and core-to-core and outlier-to-outlier comparisons are skipped.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    sets_df, multi_block_count = materialize_with_metric(
        sets_df, F.count_if(F.col("blocks") > 1)
    )
    single_block_df = sets_df.filter("blocks = 1").selectExpr(
        "id", "component", "copies", "tokens", "0 AS block", "0 AS partner"
    )
    links_df = materialize(_search_tiles(single_block_df, exact_threshold))
    return (
        links_df.union(
            _count_multi_block_links(
                sets_df.filter("blocks > 1"), cells_df, exact_threshold, block_tokens
            )
        )
        if multi_block_count
        else links_df
    )
