"""Scoring of daily meal plans against nutrition targets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tracked macros and the penalty for each percent of deviation from the target.
MACRO_WEIGHTS = {"calories": 3.0, "protein": 2.0, "carbs": 1.0, "fat": 1.0}
MACRO_UNITS = {"calories": "kcal", "protein": "g", "carbs": "g", "fat": "g"}

# Plans scoring below this threshold need no further optimization.
GOOD_SCORE_THRESHOLD = 10


def amounts() -> Column:
    """Combine a recipe's macro columns into an array, replacing nulls with 0."""
    return F.expr(
        f"array({', '.join(f'coalesce({macro}, 0D)' for macro in MACRO_WEIGHTS)})"
    )


def plan_score(totals: str = "totals", targets: str = "targets") -> Column:
    """Compute the weighted percentage deviation between two macro arrays given as SQL expressions. Lower is better."""
    terms = (
        f"{weight}D * (abs({totals}[{index}] - {targets}[{index}]) / greatest(1, {targets}[{index}]) * 100)"
        for index, weight in enumerate(MACRO_WEIGHTS.values())
    )
    return F.expr(" + ".join(terms))


def score_deviations(deviations: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute :func:`plan_score` for many plans in NumPy. ``deviations`` is totals minus targets, one macro per row."""
    return sum(
        weight * (np.abs(deviation) / max(1, target) * 100)
        for weight, deviation, target in zip(
            MACRO_WEIGHTS.values(), deviations, targets
        )
    )
