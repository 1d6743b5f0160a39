"""Selection of small samples of recipes with images for spot-checking a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.functions.paths import has_image_extension
from stockpot.functions.text import string_array_literal
from stockpot.operators.ordering import top_n_rows, random_key
from stockpot.operators.titles import match_title_terms
from stockpot.storage import materialize, materialize_with_count


def fill_with_random_candidates(
    selected_df: DataFrame, candidates_df: DataFrame, distinct_on: str, size: int
) -> DataFrame:
    """Assign a ``slot`` to the small ``selected_df`` by ``rank``, then pad to ``size`` with random unselected rows."""
    selected_df = selected_df.sparkSession.createDataFrame(
        selected_df.orderBy("rank").limit(size).toArrow()
    )
    unselected_df = candidates_df.join(
        F.broadcast(selected_df.select(distinct_on)), distinct_on, "left_anti"
    )
    ranked_df = selected_df.withColumn("is_fill", F.lit(False)).unionByName(
        unselected_df.withColumns(
            {"is_fill": F.lit(True), "rank": random_key("top up", "recipe_id")}
        ),
        allowMissingColumns=True,
    )
    return top_n_rows(
        ranked_df, ["is_fill", "rank", "recipe_id"], size
    ).withColumnRenamed("place", "slot")


def pick_by_keyword(
    candidates_df: DataFrame, keywords: Sequence[str], size: int
) -> DataFrame:
    """Select one random recipe per title keyword, padded to ``size``. Return all candidates if there are too few."""
    candidates_df, candidate_count = materialize_with_count(
        candidates_df.select("recipe_id", "title", "image_path")
    )
    if candidate_count < size:
        all_candidates_df = top_n_rows(candidates_df, ["recipe_id"], size)
        return all_candidates_df.selectExpr(
            "place AS slot", "string(NULL) AS keyword", "recipe_id", "image_path"
        )
    sort_key = F.struct(
        random_key("keyword", "term", "recipe_id"), "recipe_id", "image_path"
    )
    rank = F.array_position(
        string_array_literal([keyword.lower() for keyword in keywords]),
        F.col("keyword"),
    )
    selected_df = (
        match_title_terms(candidates_df, keywords)
        .groupBy(F.col("term").alias("keyword"))
        .agg(F.min(sort_key).alias("pick"))
        .select("keyword", "pick.recipe_id", "pick.image_path", rank.alias("rank"))
    )
    return fill_with_random_candidates(
        selected_df, candidates_df, "image_path", size
    ).select("slot", "keyword", "recipe_id", "image_path")


def match_image_names(candidates_df: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """For each regex that matches an image name, return its ``rank`` and the matching recipe with the lowest id."""
    match_flags = F.array(
        *(F.col("image_name").rlike(pattern) for pattern in patterns)
    ).cast("array<boolean>")
    return (
        candidates_df.select("*", F.posexplode(match_flags).alias("rank", "hit"))
        .filter("hit")
        .groupBy("rank")
        .agg(F.expr("min(struct(recipe_id, image_name, image_path)) AS pick"))
        .select(
            "rank",
            F.get(string_array_literal(patterns), F.col("rank")).alias("pattern"),
            "pick.*",
        )
    )


def pick_by_image_name(
    candidates_df: DataFrame, patterns: Sequence[str], size: int
) -> DataFrame:
    """Select the first recipe matching each image name pattern, padded to ``size`` with random candidates."""
    candidates_df = materialize(
        candidates_df.select("recipe_id", "image_name", "image_path")
    )
    selected_df = match_image_names(candidates_df, patterns).withColumn(
        "matched_id", F.col("recipe_id")
    )
    padded_df = fill_with_random_candidates(
        selected_df, candidates_df, "image_name", size
    )
    return padded_df.select("slot", "pattern", "matched_id", "recipe_id", "image_path")


def pick_random_files(files_df: DataFrame, size: int) -> DataFrame:
    """Select random top-level image files with the :func:`pick_by_keyword` schema, for when there are no recipes."""
    images_df = files_df.select("path").filter(
        has_image_extension("path") & ~F.col("path").contains("/")
    )
    return top_n_rows(
        images_df, [random_key("files", "path"), "path"], size
    ).selectExpr(
        "place AS slot",
        "string(NULL) AS keyword",
        "bigint(NULL) AS recipe_id",
        "path AS image_path",
    )
