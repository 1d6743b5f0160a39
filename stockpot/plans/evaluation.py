"""Jobs that evaluate generated recipes against the ground truth, per text and per run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.cards import render_result_block
from stockpot.functions.text import format_decimal, coalesce_text, render
from stockpot.operators import repair, scoring
from stockpot.operators.catalog import filter_recipes_with_images
from stockpot.operators.partitioning import repartition_for_compute
from stockpot.operators.selection import match_image_names
from stockpot.plans.datasets import EVALUATION_PICKS, load_target_patterns
from stockpot.sources.reports import save_run_reports
from stockpot.sources.tables import Tables
from stockpot.storage import Store, materialize

__all__ = [
    "pair_with_truth",
    "bleu4",
    "rouge_l",
    "meteor",
    "sequence_perplexity",
    "format_checks",
    "run_scoring",
    "run_scoring_raw",
    "run_scoring_named",
    "repair_effect",
]

logger = logging.getLogger(__name__)

MEAN_SCORE_COLUMNS = ("bleu4", "rouge_l", "meteor", "perplexity")

# Display names of the metrics in reports.
SCORE_LABELS = {
    "bleu4": "BLEU-4",
    "rouge_l": "ROUGE-L",
    "meteor": "METEOR",
    "perplexity": "Perplexity",
    "title_f1": "F1-Score (Title Presence)",
    "error_rate": "Error Rate (%)",
}


def load_text_pairs(tables: Tables, generations: DataFrame | None = None) -> DataFrame:
    """Join generations (the stored ones by default) to their ground truth and repartition them for scoring."""
    generations = tables.generations() if generations is None else generations
    return repartition_for_compute(
        scoring.with_ground_truth(generations, tables.read("recipes")), "generation_id"
    )


def score_runs(
    pairs: DataFrame,
    token_scores: DataFrame,
    tables: Tables,
    store: Store,
    format_metric: str,
    decimals: int,
) -> DataFrame:
    """Return each run's scorecard and write its report: the metrics to ``decimals`` places, then every recipe."""
    scored = materialize(
        scoring.score_pairs(pairs, token_scores, tables.keywords("synonym"))
    )
    scorecards = store.save("scorecards", scoring.scorecards(scored))
    metrics = (*MEAN_SCORE_COLUMNS, format_metric)
    metrics_template = "".join(
        f"{SCORE_LABELS[metric]}: {{{metric}}}\n" for metric in metrics
    )
    header = render(
        f"Model Performance Scores:\n{metrics_template}\nGenerated Recipes:",
        **{
            metric: coalesce_text(format_decimal(metric, decimals), "n/a")
            for metric in metrics
        },
    )
    result_blocks = scored.select(
        "run_id",
        F.col("generation_id").alias("position"),
        render_result_block(F.col("generated_text")).alias("text"),
    )
    report_sections = result_blocks.unionByName(
        scorecards.select("run_id", header.alias("text")), allowMissingColumns=True
    )
    save_run_reports(report_sections, store, "score_reports")
    return scorecards.select("run_id", "pairs", "dishes", *metrics)


def pair_with_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each generated text with its ground-truth recipe, rendered in the same format."""
    tables = Tables(spark, data_dir)
    pairs = scoring.with_ground_truth(tables.generations(), tables.read("recipes"))
    return pairs.select(
        "generation_id", "run_id", "recipe_id", "generated_text", "true_text"
    )


def bleu4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each generated recipe with smoothed sentence BLEU-4."""
    return scoring.with_bleu(load_text_pairs(Tables(spark, data_dir))).selectExpr(
        "generation_id",
        "size(generated_words) AS generated_tokens",
        "size(true_words) AS true_tokens",
        "bleu4 AS score",
    )


def rouge_l(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each generated recipe with ROUGE-L, based on the longest common subsequence of stemmed words."""
    return scoring.with_rouge(load_text_pairs(Tables(spark, data_dir))).selectExpr(
        "generation_id",
        "size(generated_terms) AS generated_tokens",
        "size(true_terms) AS true_tokens",
        "common_tokens",
        "rouge_l AS score",
    )


def meteor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each generated recipe with METEOR: exact, stem and synonym matches, penalized for fragmentation."""
    tables = Tables(spark, data_dir)
    scored = scoring.with_meteor(load_text_pairs(tables), tables.keywords("synonym"))
    return scored.selectExpr("generation_id", "alignment.*", "meteor AS score")


def sequence_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-entropy and perplexity of each ground-truth recipe from a model's token log-probabilities."""
    return scoring.compute_sequence_losses(Tables(spark, data_dir).read("token_scores"))


def format_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each run's raw output starts with a title and has all three section markers."""
    generations = Tables(spark, data_dir).read("generations")
    flags = generations.select(
        "generation_id", "run_id", *scoring.format_flags("text")
    ).distinct()
    return flags.groupBy("run_id").agg(
        F.count("*").alias("texts"),
        F.count_if("titled").alias("titled"),
        scoring.title_f1(),
        F.count_if("malformed").alias("malformed"),
        scoring.error_rate(),
    )


def run_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and report each run's title-enforced output: BLEU-4, ROUGE-L, METEOR, perplexity and title F1."""
    tables = Tables(spark, data_dir)
    store = Store(spark, output_dir)
    pairs = load_text_pairs(tables, repair.with_titled_text(tables.generations()))
    return score_runs(
        pairs, tables.read("token_scores"), tables, store, "title_f1", 4
    ).drop("dishes")


def run_scoring_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and report each run's raw output: BLEU-4, ROUGE-L, METEOR, perplexity and format error rate."""
    tables = Tables(spark, data_dir)
    store = Store(spark, output_dir)
    return score_runs(
        load_text_pairs(tables),
        tables.read("token_scores"),
        tables,
        store,
        "error_rate",
        2,
    ).drop("dishes")


def run_scoring_named(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and report each run on the fixed evaluation dishes only, so that results are comparable across models."""
    tables = Tables(spark, data_dir)
    store = Store(spark, output_dir)
    patterns = load_target_patterns(tables)
    matches = match_image_names(
        filter_recipes_with_images(tables.read("recipes"), tables.read("image_files")),
        patterns,
    )
    dishes = store.save(
        "named_dishes", matches.orderBy("rank").limit(EVALUATION_PICKS)
    ).collect()
    logger.info("Found %d of %d named dishes", len(dishes), len(patterns))
    generations = tables.generations().filter(
        F.col("recipe_id").isin([dish.recipe_id for dish in dishes])
    )
    return score_runs(
        load_text_pairs(tables, generations),
        tables.read("token_scores"),
        tables,
        store,
        "error_rate",
        2,
    )


def repair_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's raw, title-enforced and repaired output to measure the effect of post-processing."""
    tables = Tables(spark, data_dir)
    repaired = repair.repair_recipes(
        load_text_pairs(tables), tables.keywords("template")
    ).withColumnRenamed("recipe", "repaired")
    # Post-processing leaves most texts unchanged, so deduplicate each generation's variants before scoring.
    distinct_texts = (
        repair.with_titled_text(repaired)
        .withColumn(
            "texts",
            F.expr(
                "map('raw', generated_text, 'titled', coalesce(text, ''), 'repaired', repaired)"
            ),
        )
        .selectExpr(
            "run_id",
            "true_text",
            "texts",
            "explode(array_distinct(map_values(texts))) AS generated_text",
        )
        .selectExpr(
            "* EXCEPT (texts)",
            "map_keys(map_filter(texts, (variant, text) -> text = generated_text)) AS variants",
            "generated_text != texts['raw'] AS changed",
        )
    )
    return (
        scoring.with_bleu(distinct_texts)
        .select(
            "run_id",
            "changed",
            "bleu4",
            *scoring.format_flags("generated_text"),
            "variants",
        )
        .withColumn("variant", F.explode_outer("variants"))
        .groupBy("run_id", "variant")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if("changed").alias("changed"),
            F.avg("bleu4").alias("bleu4"),
            scoring.error_rate(),
        )
    )
