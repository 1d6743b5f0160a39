"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg 1972), using only DataFrame functions."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpot.llm.corpus import ASCII_WHITESPACE, select_id_and_text
from stockpot.llm.expressions import let
from stockpot.operators.partitioning import estimate_salt_buckets, salted_join
from stockpot.storage import (
    Store,
    materialize,
    materialize_with_metric,
    temporary_tables,
)

_BUCKETS = 2**31


def remove_whitespace(text: Column) -> Column:
    """Normalize text for comparison by removing all ASCII whitespace."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), ASCII_WHITESPACE, text)


def _split_into_blocks(
    docs: DataFrame, block_bytes: int, with_digest: bool = False
) -> DataFrame:
    """Return one row per text block, with its bytes (``key``), index (``place``) and the text's block count (``width``).

    If ``with_digest`` is set, the first block also carries the ``text_sha256`` of the whole normalized text.
    """

    def split_bytes(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(block_bytes)
        )
        num_blocks = F.greatest(F.ceil(F.length(data) / block_bytes), F.lit(1))

        def build_block(start: Column, index: Column) -> Column:
            digest = F.when((index == 0) & with_digest, F.sha2(data, 256))
            return F.struct(
                index, num_blocks, F.substring(data, start, block_bytes), digest
            )

        return F.transform(starts, build_block)

    blocks = let(remove_whitespace(F.col("text")).cast("binary"), split_bytes)
    return docs.select(
        "doc_id", F.length("text").alias("chars"), blocks.alias("blocks")
    ).select(
        "doc_id",
        "chars",
        F.inline_outer("blocks").alias("place", "width", "key", "text_sha256"),
    )


def _assign_key_ids(
    rows: DataFrame, salt_buckets: Column | None
) -> tuple[DataFrame, int]:
    """Replace each distinct ``key`` with a unique integer ID (``name``). Also return the maximum ``width``.

    The hash only selects the bucket in which a key is sorted; the ID combines that bucket with the key's rank in it.
    A hot key is salted across ``salt_buckets`` buckets and then takes the smallest of the IDs it was assigned.
    """
    salt = (
        F.lit(0)
        if salt_buckets is None
        else F.pmod(F.hash("doc_id", "place"), salt_buckets)
    )
    bucket_window = Window.partitionBy("bucket").orderBy("key")
    ids_df = rows.withColumn("bucket", F.pmod(F.xxhash64("key", salt), F.lit(_BUCKETS)))
    ids_df = ids_df.withColumn(
        "name", F.shiftleft("bucket", 32) + F.dense_rank().over(bucket_window)
    )
    if salt_buckets is not None:
        is_first = F.row_number().over(bucket_window) == F.rank().over(bucket_window)
        ids_df = ids_df.withColumn(
            "hot_key", F.when(is_first & (salt_buckets > 1), F.col("key"))
        )
    ids_df, max_width = materialize_with_metric(
        ids_df.drop("key", "bucket"), F.coalesce(F.max("width"), F.lit(0))
    )
    if salt_buckets is None:
        return ids_df, max_width
    # Safe to broadcast: one row per salt bucket of a hot key, which scales with shuffle partitions, not data size.
    min_id = F.min("name").over(Window.partitionBy("hot_key")).alias("least")
    joined_df = ids_df.join(
        F.broadcast(ids_df.filter("hot_key IS NOT NULL").select("name", min_id)),
        "name",
        "left",
    )
    return (
        joined_df.withColumn("name", F.coalesce("least", "name")).drop(
            "least", "hot_key"
        ),
        max_width,
    )


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Combine each pair of adjacent IDs into a new ``key``. A trailing unpaired ID is padded with -1."""
    pair_ids = (
        F.max(F.when(F.col("place") % 2 == parity, F.col("name")).otherwise(-1))
        for parity in (0, 1)
    )
    next_level_cols = F.expr("place div 2 AS place"), F.expr(
        "(width + 1) div 2 AS width"
    )
    return ids_df.groupBy("doc_id", "chars", *next_level_cols).agg(
        F.struct(*pair_ids).alias("key")
    )


def _build_id_levels(
    docs: DataFrame, block_bytes: int, with_digest: bool
) -> list[DataFrame]:
    """Assign IDs to blocks, then to pairs of IDs, level by level until each document is reduced to a single ID."""
    salt_buckets = estimate_salt_buckets(
        docs, "key", derive=partial(_split_into_blocks, block_bytes=block_bytes)
    )
    ids_df, max_width = _assign_key_ids(
        _split_into_blocks(docs, block_bytes, with_digest), salt_buckets
    )
    levels = [ids_df]
    while max_width > 1:
        pairs_df = _pair_adjacent_ids(ids_df.filter("width > 1"))
        ids_df, max_width = _assign_key_ids(
            pairs_df, estimate_salt_buckets(pairs_df, "key")
        )
        levels.append(ids_df)
    return levels


def _get_root_ids(levels: list[DataFrame]) -> DataFrame:
    """Return each document's root ID (``name``) and the ``level`` at which it was reduced to that single ID."""
    root_dfs = (
        ids_df.filter("width = 1").withColumn("level", F.lit(level))
        for level, ids_df in enumerate(levels)
    )
    return materialize(
        reduce(
            DataFrame.union,
            (df.select("doc_id", "chars", "level", "name") for df in root_dfs),
        )
    )


def _assign_duplicate_groups(root_ids_df: DataFrame) -> DataFrame:
    keep_id = F.expr("min_by(doc_id, struct(-chars, doc_id)) AS keep_id")
    groups_df = (
        root_ids_df.groupBy("level", "name")
        .agg(keep_id, F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return salted_join(
        root_ids_df,
        materialize(groups_df),
        ["level", "name"],
        "left",
        salt_by=["doc_id"],
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
    )


def find_exact_duplicates(
    docs: DataFrame, block_bytes: int = 2048, with_digest: bool = False
) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Texts are split into blocks of ``block_bytes``, which are sorted and assigned integer IDs. Adjacent IDs are paired
    and assigned new IDs until each document has a single one. Equality never depends on a hash, and the text is
    shuffled only once.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size`` and ``kept``. Each group keeps the text with
    the most code points, breaking ties by smallest ID. Null, empty and blank texts form one group. Long texts only
    require more levels. Input rows are handled as in ``deduplicate_by_id``, other columns are ignored, and empty input
    returns no rows. ``with_digest`` adds the ``text_sha256`` of each normalized text, computed in the same pass.
    """
    if block_bytes < 1:
        raise ValueError("Blocks must not be empty")
    with temporary_tables(docs.sparkSession):
        levels = _build_id_levels(select_id_and_text(docs), block_bytes, with_digest)
        groups_df = _assign_duplicate_groups(_get_root_ids(levels))
        digests_df = levels[0].filter("place = 0").select("doc_id", "text_sha256")
        return Store(docs.sparkSession).save(
            "groups", groups_df.join(digests_df, "doc_id") if with_digest else groups_df
        )
