"""Parse and estimate durations from cooking instructions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockpot.functions.text import SPACE_CHAR_CLASS, find_all

# Minutes added to every estimate, by difficulty. An unknown difficulty defaults to easy.
BASE_MINUTES = {"easy": 10, "medium": 20, "hard": 30}
MINUTES_PER_STEP = 2
MIN_PREP_MINUTES = 5
MAX_DIGITS = 12


def step_count(instructions: Column) -> Column:
    """Count the non-blank, period-delimited steps in the instructions."""
    return F.regexp_count(instructions, F.lit(f"[^.{SPACE_CHAR_CLASS}][^.]*+"))


def prep_minutes(num_steps: Column) -> Column:
    """Estimate the preparation time in minutes from the number of steps."""
    return F.greatest(
        F.lit(MIN_PREP_MINUTES), num_steps.cast("bigint") * MINUTES_PER_STEP
    )


def _parse_duration_minutes(duration: Column) -> Column:
    digits = F.regexp_extract(duration, "[0-9]+", 0)
    minutes_per_unit = F.when(duration.ilike("%hour"), 60).otherwise(1)
    return F.when(
        F.length(digits) <= MAX_DIGITS, digits.try_cast("bigint") * minutes_per_unit
    )


def cook_minutes(instructions: Column) -> Column:
    """Sum durations such as ``20 minutes`` and ``1 hour``. Return null if any has more than ``MAX_DIGITS`` digits.

    Only the digits immediately before the unit are parsed, so ``1.5 hours`` is read as five hours.
    """
    durations = find_all(
        instructions,
        f"[0-9](?<![0-9]{{2}})[0-9]*+[{SPACE_CHAR_CLASS}]*+(?i:minute|hour)",
    )
    return F.aggregate(
        durations,
        F.lit(0).cast("bigint"),
        lambda acc, duration: acc + _parse_duration_minutes(duration),
    )


def base_minutes(difficulty: Column) -> Column:
    """Look up the base minutes for a difficulty, ignoring case."""
    minutes_by_difficulty = F.create_map(
        *(F.lit(value) for pair in BASE_MINUTES.items() for value in pair)
    )
    return F.coalesce(
        F.try_element_at(minutes_by_difficulty, F.lower(difficulty)),
        F.lit(BASE_MINUTES["easy"]),
    )
