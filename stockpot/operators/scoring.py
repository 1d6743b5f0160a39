"""Metrics for evaluating generated recipes against the ground truth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpot.functions import overlap
from stockpot.functions.recipe_text import (
    is_malformed,
    format_recipe_text,
    starts_with_title,
)
from stockpot.functions.text import (
    SPACE_CHAR_CLASS,
    WORD_CHAR_CLASS,
    find_all,
    coalesce_text,
)
from stockpot.functions.tokens import IGNORED_LABEL
from stockpot.operators.partitioning import skew_join

PERPLEXITY_POSITIONS = 400

# Match count that BLEU substitutes when an n-gram order has no matches.
BLEU_SMOOTHING = 0.1

_WORD_OR_SYMBOL = f"[{WORD_CHAR_CLASS}]++|[^{SPACE_CHAR_CLASS}]"
_ASCII_WORD = "[a-z0-9]+"


def with_ground_truth(generations_df: DataFrame, recipes_df: DataFrame) -> DataFrame:
    """Inner-join generations to their recipes, adding ``true_text`` and ``generated_text`` (empty on failure)."""
    ground_truth_df = recipes_df.select(
        "recipe_id", "title", "ingredients", "instructions"
    )
    pairs_df = skew_join(
        generations_df, ground_truth_df, "recipe_id", salt_by=["generation_id"]
    )
    return pairs_df.select(
        *generations_df.columns,
        coalesce_text("text").alias("generated_text"),
        format_recipe_text().alias("true_text"),
    )


def _tokenize_pairs(
    pairs_df: DataFrame, pattern: str, suffix: str
) -> tuple[DataFrame, str, str]:
    """Add lowercase token columns for both texts, unless an earlier metric already added them."""
    generated_col = f"generated_{suffix}"
    true_col = f"true_{suffix}"
    if generated_col not in pairs_df.columns:
        source_cols = {generated_col: "generated_text", true_col: "true_text"}
        pairs_df = pairs_df.withColumns(
            {
                token_col: find_all(F.lower(text_col), pattern)
                for token_col, text_col in source_cols.items()
            }
        )
    return pairs_df, generated_col, true_col


def with_bleu(pairs_df: DataFrame) -> DataFrame:
    """Add ``bleu4``, the smoothed sentence BLEU-4, and its token arrays ``generated_words`` and ``true_words``."""
    pairs_df, generated_col, true_col = _tokenize_pairs(
        pairs_df, _WORD_OR_SYMBOL, "words"
    )
    precision_product = " * ".join(
        f"(greatest(_matches[{order}], {BLEU_SMOOTHING}D) / greatest(1, size({generated_col}) - {order}))"
        for order in range(overlap.MAX_NGRAM_ORDER)
    )
    brevity_penalty = f"exp(least(0, 1 - size({true_col}) / size({generated_col})))"
    bleu_sql = f"if(_matches[0] = 0, 0D, {brevity_penalty} * pow({precision_product}, 1 / {overlap.MAX_NGRAM_ORDER}))"
    match_counts_df = pairs_df.withColumn(
        "_matches", overlap.count_ngram_matches(F.col(generated_col), F.col(true_col))
    )
    return match_counts_df.withColumn("bleu4", F.expr(bleu_sql)).drop("_matches")


def with_rouge(pairs_df: DataFrame) -> DataFrame:
    """Add ``rouge_l``, its LCS length ``common_tokens`` and its token arrays ``generated_terms`` and ``true_terms``."""
    pairs_df, generated_col, true_col = _tokenize_pairs(pairs_df, _ASCII_WORD, "terms")
    lcs_df = pairs_df.withColumn(
        "common_tokens",
        overlap.stemmed_lcs_length(F.col(generated_col), F.col(true_col)),
    )
    return lcs_df.withColumn(
        "rouge_l",
        F.expr(
            f"2 * common_tokens / greatest(1, size({generated_col}) + size({true_col}))"
        ),
    )


def with_meteor(pairs_df: DataFrame, synonyms: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``meteor`` and the word ``alignment`` it is computed from."""
    pairs_df, generated_col, true_col = _tokenize_pairs(
        pairs_df, _WORD_OR_SYMBOL, "words"
    )
    harmonic_mean = (
        f"alignment.matches / (0.9D * size({true_col}) + 0.1D * size({generated_col}))"
    )
    penalty = "0.5D * pow(alignment.chunks / alignment.matches, 3)"
    aligned_df = pairs_df.withColumn(
        "alignment",
        overlap.align_words(F.col(generated_col), F.col(true_col), synonyms),
    )
    return aligned_df.withColumn(
        "meteor",
        F.expr(f"if(alignment.matches = 0, 0D, {harmonic_mean} * (1 - {penalty}))"),
    )


def compute_sequence_losses(token_scores_df: DataFrame) -> DataFrame:
    """Compute each generation's ``token_count``, mean ``loss`` and ``perplexity`` over its unmasked tokens.

    Perplexity covers only the first ``PERPLEXITY_POSITIONS`` positions. Loss and perplexity are null if they cover
    no tokens or any token without a finite log-probability.
    """

    def filter_unmasked_sql(log_probs: str) -> str:
        return f"filter({log_probs}, (value, index) -> label_ids[index] != {IGNORED_LABEL})"

    def mean_loss_sql(values: str) -> str:
        return f"try_divide(aggregate({values}, 0D, (sum, value) -> sum - value), size({values}))"

    def if_finite_sql(value: str, result: str) -> str:
        return f"if(abs({value}) < double('inf'), {result}, NULL)"

    return (
        token_scores_df.withColumn(
            "log_probs",
            F.expr("if(array_size(label_ids) = size(log_probs), log_probs, NULL)"),
        )
        .selectExpr(
            "generation_id",
            f"{filter_unmasked_sql('log_probs')} AS whole",
            f"{filter_unmasked_sql(f'slice(log_probs, 1, {PERPLEXITY_POSITIONS})')} AS start",
        )
        .selectExpr(
            "generation_id",
            "array_size(whole) AS token_count",
            f"{mean_loss_sql('whole')} AS loss",
            f"{mean_loss_sql('start')} AS start_loss",
        )
        .distinct()
        .selectExpr(
            "generation_id",
            "token_count",
            f"{if_finite_sql('loss', 'loss')} AS loss",
            f"{if_finite_sql('start_loss', 'exp(start_loss)')} AS perplexity",
        )
    )


def format_flags(text_col: str) -> tuple[Column, Column]:
    """Return the ``titled`` and ``malformed`` flag columns used by :func:`title_f1` and :func:`error_rate`."""
    return starts_with_title(F.col(text_col)).alias("titled"), is_malformed(
        F.col(text_col)
    ).alias("malformed")


def title_f1() -> Column:
    """Return an aggregate for the F1 score of title presence, assuming every text should start with a title."""
    return F.expr("2 * count_if(titled) / (count(*) + count_if(titled)) AS title_f1")


def error_rate() -> Column:
    """Return an aggregate for the percentage of texts that are missing a section marker."""
    return F.expr("100 * count_if(malformed) / count(*) AS error_rate")


def score_pairs(
    pairs_df: DataFrame, token_scores_df: DataFrame, synonyms: Sequence[tuple[str, str]]
) -> DataFrame:
    """Add ``bleu4``, ``rouge_l``, ``meteor`` and ``perplexity`` to each pair, dropping ``true_text`` and ``text``."""
    scored_df = with_meteor(with_rouge(with_bleu(pairs_df)), synonyms)
    perplexities_df = compute_sequence_losses(token_scores_df).select(
        "generation_id", "perplexity"
    )
    metrics_df = scored_df.select(
        *pairs_df.drop("true_text", "text").columns, "bleu4", "rouge_l", "meteor"
    )
    return metrics_df.join(perplexities_df, "generation_id", "left")


def scorecards(scored_df: DataFrame) -> DataFrame:
    """Aggregate by run: the ``pairs`` and ``dishes`` counts, the mean of each score, ``title_f1`` and ``error_rate``."""
    flagged_df = scored_df.select("*", *format_flags("generated_text"))
    return flagged_df.groupBy("run_id").agg(
        F.count("*").alias("pairs"),
        F.count_distinct("recipe_id").alias("dishes"),
        *(
            F.avg(metric).alias(metric)
            for metric in ("bleu4", "rouge_l", "meteor", "perplexity")
        ),
        title_f1(),
        error_rate(),
    )
