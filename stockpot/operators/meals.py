"""Score, select and report on meal plans.

A plan is a row with ``recipe_ids`` in slot order, the ``amounts`` of each slot, their ``totals`` and the request's
``targets``. Amounts, totals and targets are arrays in the order of ``MACRO_WEIGHTS``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpot.functions.cards import render_meal_card
from stockpot.functions.ingredients import parse_ingredient_items
from stockpot.functions.nutrition import (
    GOOD_SCORE_THRESHOLD,
    MACRO_WEIGHTS,
    MACRO_UNITS,
    amounts,
    plan_score,
)
from stockpot.functions.text import render
from stockpot.operators.catalog import get_recipe_details
from stockpot.operators.ordering import top_n_per_group
from stockpot.operators.partitioning import skew_join

TOTAL_COLUMNS = tuple(
    f"totals[{index}] AS {macro}" for index, macro in enumerate(MACRO_WEIGHTS)
)

_HAS_TARGETS = " AND ".join(f"{macro} IS NOT NULL" for macro in MACRO_WEIGHTS)
_TOTALS_SQL = f"aggregate(amounts, array_repeat(0D, {len(MACRO_WEIGHTS)}), (sum, meal) -> zip_with(sum, meal, (a, b) -> a + b))"


def get_meal_targets(requests: DataFrame) -> DataFrame:
    """Return ``request_id, targets`` for requests that specify all four targets."""
    return requests.filter(_HAS_TARGETS).select(
        "request_id", F.array(*MACRO_WEIGHTS).alias("targets")
    )


def get_incomplete_requests(requests: DataFrame) -> DataFrame:
    """Return ``request_id, missing_targets`` for requests with at least one null target."""
    missing_sql = ", ".join(
        f"if({macro} IS NULL, '{macro}', NULL)" for macro in MACRO_WEIGHTS
    )
    incomplete = requests.filter(f"NOT ({_HAS_TARGETS})")
    return incomplete.selectExpr(
        "request_id", f"array_compact(array({missing_sql})) AS missing_targets"
    )


def get_recipe_amounts(recipes: DataFrame) -> DataFrame:
    """Return ``recipe_id, amounts`` for every recipe."""
    return recipes.select("recipe_id", amounts().alias("amounts"))


def assemble_plans(meals: DataFrame, plan_key: Sequence[str]) -> DataFrame:
    """Aggregate ``slot, recipe_id, amounts`` rows into plans. Summing in slot order keeps the totals deterministic."""
    return (
        meals.groupBy(*plan_key)
        .agg(
            F.expr("sort_array(collect_set(struct(slot, recipe_id, amounts))) AS meals")
        )
        .selectExpr(
            *plan_key, "meals.recipe_id AS recipe_ids", "meals.amounts AS amounts"
        )
        .withColumn("totals", F.expr(_TOTALS_SQL))
    )


def score_drafts(
    drafts: DataFrame, targets: DataFrame, recipes: DataFrame
) -> DataFrame:
    """Compute the ``score`` of every draft plan that has targets. Unknown recipes contribute zero to the totals."""
    meals = skew_join(
        drafts,
        get_recipe_amounts(recipes),
        "recipe_id",
        "left",
        salt_by=["request_id", "attempt", "slot"],
    )
    meals = meals.withColumn(
        "amounts", F.expr(f"coalesce(amounts, array_repeat(0D, {len(MACRO_WEIGHTS)}))")
    )
    plans = assemble_plans(meals, ["request_id", "attempt"])
    return skew_join(plans, targets, "request_id", salt_by=["attempt"]).withColumn(
        "score", plan_score()
    )


def select_best_plans(scored_plans: DataFrame) -> DataFrame:
    """Select each request's first plan with a good score, falling back to the lowest score (earliest attempt on ties)."""
    order_by = [F.expr(f"if(score < {GOOD_SCORE_THRESHOLD}, 0, score)"), "attempt"]
    return top_n_per_group(scored_plans, ["request_id"], order_by, 1).drop("place")


def compare_totals_to_targets() -> Column:
    """Return each macro's total, target, difference, percentage and direction. Computed values truncate toward zero."""

    def build_comparison_sql(index: int, macro: str) -> str:
        total = f"totals[{index}]"
        target = f"targets[{index}]"
        return f"""struct(
            '{macro}' AS macro,
            '{MACRO_UNITS[macro]}' AS unit,
            try_cast({total} AS bigint) AS total,
            {target} AS target,
            try_cast({total} - {target} AS bigint) AS difference,
            try_cast(abs(({total} - {target}) / greatest(1, {target}) * 100) AS bigint) AS percent_off,
            if({total} - {target} > 0, 'over', 'under') AS direction
        )"""

    return F.expr(
        f"array({', '.join(build_comparison_sql(*entry) for entry in enumerate(MACRO_WEIGHTS))})"
    )


def build_grocery_lists(plans: DataFrame, recipes: DataFrame) -> DataFrame:
    """For each plan and item, count the ``meals`` that use the item and its total ``occurrences``."""
    meals = plans.selectExpr(
        "request_id", "attempt", "posexplode(recipe_ids) AS (slot, recipe_id)"
    )
    return (
        skew_join(
            meals,
            recipes.select("recipe_id", "ingredients"),
            "recipe_id",
            salt_by=["request_id", "slot"],
        )
        .withColumn("item", F.explode(parse_ingredient_items()))
        .groupBy("request_id", "item", "attempt")
        .agg(
            F.expr("int(count(DISTINCT slot)) AS meals"),
            F.expr("int(count(*)) AS occurrences"),
        )
    )


def build_plan_reports(
    plans: DataFrame, recipes: DataFrame, files: DataFrame
) -> DataFrame:
    """Return ``request_id, report``, where the report lists a plan's meals and compares its totals to the targets."""
    meals = plans.selectExpr(
        "request_id", "posexplode(recipe_ids) AS (slot, recipe_id)"
    )
    cards = get_recipe_details(recipes, files, meals).select(
        "recipe_id", render_meal_card().alias("card")
    )
    menus = (
        skew_join(meals, cards, "recipe_id", salt_by=["request_id", "slot"])
        .groupBy("request_id")
        .agg(F.expr("sort_array(collect_list(struct(slot, card))).card AS cards"))
    )

    def render_line(comparison: Column) -> Column:
        fields = ("total", "target", "unit", "difference", "percent_off", "direction")
        template = "  {name}: {total} / {target} {unit}, difference {difference} {unit} ({percent_off}% {direction})\n"
        return render(
            template,
            name=F.initcap(comparison["macro"]),
            **{name: comparison[name] for name in fields},
        )

    report = render(
        "Meal Plan\n\n{menu}\nTotals against targets:\n{lines}",
        menu=F.array_join("cards", "\n"),
        lines=F.transform(compare_totals_to_targets(), render_line),
    )
    return plans.join(menus, "request_id", "left").select(
        "request_id", report.alias("report")
    )
