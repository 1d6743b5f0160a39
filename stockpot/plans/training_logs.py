"""Jobs that derive loss curves, best checkpoints and a run leaderboard from per-batch training logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.operators import losses
from stockpot.operators.ordering import number_rows
from stockpot.operators.scoring import with_bleu
from stockpot.plans.evaluation import format_checks, load_text_pairs
from stockpot.sources.tables import Tables

__all__ = ["epoch_losses", "best_epochs", "early_stop_epochs", "run_leaderboard"]


def epoch_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean loss and accuracy per run, epoch and split, using the latest log record for each batch."""
    return losses.epoch_means(
        losses.latest_batches(Tables(spark, data_dir).read("batch_losses"))
    )


def best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the epochs at which a run would save a new best model, by validation loss and by accuracy."""
    return losses.flag_best_epochs(epoch_losses(spark, data_dir))


def early_stop_epochs(
    spark: SparkSession, data_dir: str, patience: int = losses.PATIENCE
) -> DataFrame:
    """Find each run's early stopping epoch and the epoch it would restore.

    A run stops after ``patience`` epochs (five by default) without an improvement in loss.
    """
    return losses.early_stops(epoch_losses(spark, data_dir), patience)


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by best validation loss, including the BLEU-4 score and format error rate of their output."""
    ranked_runs, _ = number_rows(
        losses.best_per_run(epoch_losses(spark, data_dir)), "best_loss", "run_id"
    )
    bleu_scores = (
        with_bleu(load_text_pairs(Tables(spark, data_dir)))
        .groupBy("run_id")
        .agg(F.avg("bleu4").alias("bleu4"))
    )
    return (
        ranked_runs.join(bleu_scores, "run_id", "left")
        .join(format_checks(spark, data_dir), "run_id", "left")
        .selectExpr(
            "run_id",
            "pos + 1 AS place",
            "best_epoch",
            "best_loss",
            "last_epoch",
            "bleu4",
            "error_rate",
        )
    )
