"""Column expressions that render human-readable recipe cards, prediction cards and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from stockpot.functions.ingredients import parse_ingredient_items, parse_list_literal
from stockpot.functions.nutrition import MACRO_WEIGHTS
from stockpot.functions.text import (
    format_decimal,
    coalesce_text,
    render,
    format_integer,
)

MISSING_IMAGE_TEXT = "Not found"
MAX_INSTRUCTION_CHARS = 1000

_MACROS_LINE_TEMPLATE = (
    "Calories: {calories} kcal, Protein: {protein}g, Carbs: {carbs}g, Fat: {fat}g"
)
_RECIPE_BODY_TEMPLATE = "Ingredients:\n{items}\nInstructions:\n{instructions}\n\nMacros: {macros}\n\nImage: {image}\n"
_PREDICTION_CARD_TEMPLATE = "Recipe: {title}\nConfidence: {confidence}\n\nINGREDIENTS:\n{items}\n\nINSTRUCTIONS:\n{instructions}"
_PANTRY_REPORT_TEMPLATE = (
    "{ranking}\nYour Ingredients: {pantry}\n\nSuggested Recipe: {title}\n"
    "Matches {matches} of your ingredients: {pantry}\n\n"
    "Ingredients:\n{items}\nInstructions:\n{instructions}\n\nImage: {image}\n\n{closing}\n"
)
_TIME_REPORT_TEMPLATE = (
    "How long {title} takes\n\n"
    "Allow {total_minutes} minutes in all, with {prep_minutes} for preparing and {cook_minutes} for cooking.\n\n{body}"
)
_RESULT_BLOCK_TEMPLATE = "Image: {image_path}\nRecipe:\n{recipe}\n" + "-" * 50


def _render_macros_line() -> Column:
    return render(
        _MACROS_LINE_TEMPLATE,
        **{macro: format_integer(F.col(macro)) for macro in MACRO_WEIGHTS},
    )


def _render_recipe_body() -> Column:
    items = F.transform(
        parse_ingredient_items(), lambda item: render("- {item}\n", item=item)
    )
    return render(
        _RECIPE_BODY_TEMPLATE,
        items=items,
        macros=_render_macros_line(),
        image=coalesce_text("image_path", MISSING_IMAGE_TEXT),
    )


def render_recipe_card() -> Column:
    """Render the card for a recipe row. Requires an ``image_path`` column."""
    return render("Recipe: {title}\n{body}", body=_render_recipe_body())


def render_meal_card() -> Column:
    """Render the short recipe card used in meal plans."""
    template = "Meal: {title} ({difficulty})\n  {macros}\n  Image: {image}\n"
    return render(
        template,
        macros=_render_macros_line(),
        image=coalesce_text("image_path", MISSING_IMAGE_TEXT),
    )


def render_prediction_card() -> Column:
    """Render a prediction card from the ``title, confidence, ingredients, instructions`` columns."""
    bullets = F.transform(
        parse_list_literal(F.col("ingredients")),
        lambda entry: render("• {entry}", entry=entry),
    )
    limit = MAX_INSTRUCTION_CHARS
    return render(
        _PREDICTION_CARD_TEMPLATE,
        confidence=format_decimal("confidence", 2),
        items=F.coalesce(F.array_join(bullets, "\n"), "ingredients"),
        instructions=F.expr(
            f"if(length(instructions) > {limit}, left(instructions, {limit}) || '...', instructions)"
        ),
    )


def render_pantry_report(ranking: Sequence[Row], ranking_size: int) -> Column:
    """Render a pantry suggestion report. ``ranking`` lists the selectable items as ``place, item, occurrences`` rows."""
    ranking_text = f"Top {ranking_size} Most Common Ingredients:\n" + "".join(
        f"{row.place}. {row.item} ({row.occurrences} recipes)\n" for row in ranking
    )

    def render_item_line(item: Column) -> Column:
        availability = F.when(F.array_contains("pantry", item), "you have").otherwise(
            "need to get"
        )
        return render("- {item} ({state})\n", item=item, state=availability)

    footer = F.when(
        F.size("needed") == 0, "You have all the ingredients needed!"
    ).otherwise(
        render(
            "Additional Ingredients Needed: {needed}",
            needed=F.array_join("needed", ", "),
        )
    )
    return render(
        _PANTRY_REPORT_TEMPLATE,
        ranking=F.lit(ranking_text),
        pantry=F.array_join("pantry", ", "),
        items=F.transform("items", render_item_line),
        image=coalesce_text("image_path", MISSING_IMAGE_TEXT),
        closing=footer,
    )


def render_similarity_report(target_card: Column, cards: Column) -> Column:
    """Render a similarity report from the nullable target card and the ranked cards of the similar recipes."""
    results_section = render(
        "\nTop {count} Similar Recipes:\n\n{cards}",
        count=F.size(cards),
        cards=F.array_join(cards, "\n"),
    )
    return render(
        "Recipe Similarity Results\n{target}{answers}",
        target=F.concat(F.lit("\nTarget "), target_card),
        answers=F.when(F.size(cards) > 0, results_section).otherwise(
            "\nNo similar recipes found.\n"
        ),
    )


def render_time_report() -> Column:
    """Render a cooking time report from the request's ``title_term`` and the matched recipe's timings, if any."""
    minutes = {
        name: format_integer(F.col(name)) for name in ("cook_minutes", "total_minutes")
    }
    return F.when(
        F.isnull("recipe_id"), render("No recipe found for '{title_term}'.\n")
    ).otherwise(render(_TIME_REPORT_TEMPLATE, body=_render_recipe_body(), **minutes))


def render_result_block(recipe: Column) -> Column:
    """Render the entry for one image in a run report."""
    return render(_RESULT_BLOCK_TEMPLATE, recipe=recipe)
