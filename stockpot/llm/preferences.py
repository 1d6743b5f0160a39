"""Build prompts, completions and loss masks for preference training using only built-in DataFrame functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpot.llm.expressions import let, prefix_scan

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters used to render a turn, and the role whose turns contribute to the loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def _written(self, turn: Column) -> Column:
        return F.concat(self._header(turn), turn["text"], F.lit(self.after_text))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return F.array_join(F.transform(turns, self._written), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as ranges of :meth:`render` output: the text and end marker of each ``trained_role`` turn."""

        def build_loss_spans(offsets: Column) -> Column:
            def get_loss_span(turn: Column, index: Column) -> Column:
                start = offsets[index] + F.length(self._header(turn))
                end = offsets[index + 1]
                return F.when(
                    turn["role"] == self.trained_role,
                    F.struct(start.alias("start"), end.alias("end")),
                )

            return F.filter(
                F.transform(turns, get_loss_span), lambda span: span.isNotNull()
            )

        return let(
            prefix_scan(F.transform(turns, lambda turn: F.length(self._written(turn)))),
            build_loss_spans,
        )


def _align_turns(chosen_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Collect each side's sorted turns per conversation and add ``prompt_turns``, the length of their common prefix."""
    select_exprs = (
        "conv_id",
        "coalesce(turn, 0) AS turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    turns_df = chosen_df.selectExpr("'chosen' AS side", *select_exprs).union(
        rejected_df.selectExpr("'rejected'", *select_exprs)
    )
    agg_exprs = (
        f"sort_array(collect_set(if(side = '{side}', struct(turn, role, text), NULL)))"
        for side in _SIDES
    )
    turns_equal_expr = "zip_with(chosen, rejected, (one, other) -> one.role <=> other.role AND one.text <=> other.text)"
    return (
        turns_df.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(
            *(F.expr(agg_expr).alias(side) for agg_expr, side in zip(agg_exprs, _SIDES))
        )
        .withColumn(
            "prompt_turns",
            F.expr(
                f"int(array_position(array_append({turns_equal_expr}, false), false)) - 1"
            ),
        )
    )


def format_preferences(
    chosen_df: DataFrame,
    rejected_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Render each conversation pair as a shared prompt and two completions with loss masks.

    Both inputs have one row per turn: ``conv_id``, ``turn``, ``role``, ``text``. Conversations are paired on
    ``conv_id``. Their longest common prefix, compared by role and text, becomes the ``prompt``, which is
    ``prompt_turns`` turns long. The remaining turns become the ``chosen`` and ``rejected`` completions. ``chosen_mask``
    and ``rejected_mask`` list the ranges of each completion that contribute to the loss, in code points (end
    exclusive). A row is ``usable`` if both masks are non-empty.

    Turn numbers are only used to sort each side, so they may have gaps or differ between sides. Each pair produces one
    row with no truncation, so, like a document, it must fit in a single task's memory. Requires one shuffle.

    Identical conversations have empty completions, and a missing side is treated as empty. Rows are deduplicated, and
    ties on turn number are broken by role and text. A null turn defaults to 0, a null role to ``unknown`` and a null text
    to an empty string. Rows with a null ``conv_id`` are dropped, other columns are ignored, and empty inputs give no rows.
    """
    return (
        _align_turns(chosen_df, rejected_df)
        .withColumns(
            {
                f"{side}_rest": F.expr(f"slice({side}, prompt_turns + 1, size({side}))")
                for side in _SIDES
            }
        )
        .select(
            "conv_id",
            "prompt_turns",
            template.render(F.slice("chosen", 1, "prompt_turns")).alias("prompt"),
            *(template.render(F.col(f"{side}_rest")).alias(side) for side in _SIDES),
            *(
                template.mask(F.col(f"{side}_rest")).alias(f"{side}_mask")
                for side in _SIDES
            ),
        )
        .withColumn(
            "usable", F.expr("size(chosen_mask) > 0 AND size(rejected_mask) > 0")
        )
    )
