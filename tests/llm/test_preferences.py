"""Tests for preference pair formatting. All chat turns in this file are synthetic."""

import random
from collections import defaultdict
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from stockpot.llm.preferences import ChatTemplate, format_preferences
from tests.support import index_by, collect_rows

COMPACT_TEMPLATE = ChatTemplate("<", ">", ";", "bot")


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return df.withColumns(
        {name: F.lit(0) for name in ("side", "part", "chosen", "prompt")}
    )


def to_turn_rows(conversations):
    return [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]


def written(messages):
    return "".join(f"<{role}>{text};" for role, text in messages)


def test_renders_prompt_once_and_loss_mask_covers_only_responses(spark):
    prompt = [("user", "Hi \U0001f370"), ("assistant", "Hello"), ("user", "2+2?")]
    chosen = [
        *prompt,
        ("assistant", "4 \U0001f370"),
        ("user", "Thanks"),
        ("assistant", ""),
    ]
    turn_dfs = (
        make_turns_df(spark, to_turn_rows([messages]))
        for messages in (chosen, [*prompt, ("assistant", "5")])
    )
    (row,) = format_preferences(*turn_dfs).collect()
    assert (row.prompt_turns, row.usable) == (3, True)
    assert row.prompt.endswith("Hello<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n")
    assert (row.rejected, row.rejected_mask) == (
        "<|im_start|>assistant\n5<|im_end|>\n",
        [(22, 34)],
    )
    assert [row.chosen[start:end] for start, end in row.chosen_mask] == [
        "4 \U0001f370<|im_end|>\n",
        "<|im_end|>\n",
    ]


def assert_equals_brute_force(formatted_df, chosen, rejected):
    rows = index_by(collect_rows(formatted_df), "conv_id")
    assert rows.keys() == {
        conv_id for conv_id, pair in enumerate(zip(chosen, rejected)) if any(pair)
    }
    for conv_id, row in rows.items():
        prompt = commonprefix([chosen[conv_id], rejected[conv_id]])
        responses = []
        assert (row["prompt"], row["prompt_turns"]) == (written(prompt), len(prompt))
        for side, messages in (
            ("chosen", chosen[conv_id]),
            ("rejected", rejected[conv_id]),
        ):
            completion = messages[len(prompt) :]
            responses.append([f"{text};" for role, text in completion if role == "bot"])
            assert row[side] == written(completion)
            assert [
                row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]
            ] == responses[-1]
        assert row["usable"] == all(responses)


@pytest.mark.parametrize(
    "numbers",
    [
        ("turn", "turn"),
        ("2000 * turn", "turn + 5000"),
        ("nullif(turn, 0)", "turn * turn - 9"),
    ],
)
def test_random_pairs_match_brute_force_for_any_turn_numbering(spark, numbers):
    rng = random.Random(0)

    def generate_messages(length):
        return [
            (rng.choice(["me", "bot"]), rng.choice(["", "a", "é b"]))
            for _ in range(length)
        ]

    prefixes = [
        generate_messages(3000),
        [("me", "long " * 100_000)],
        *(generate_messages(rng.randrange(6)) for _ in range(300)),
    ]
    sides = [
        [prefix + generate_messages(rng.randrange(5)) for prefix in prefixes]
        for _ in numbers
    ]
    turn_dfs = (
        make_turns_df(spark, to_turn_rows(side)).withColumn("turn", F.expr(turn_expr))
        for side, turn_expr in zip(sides, numbers)
    )
    assert_equals_brute_force(format_preferences(*turn_dfs, COMPACT_TEMPLATE), *sides)


def test_dataset_conversations_paired_with_truncated_responses_match_brute_force(
    spark, data, compiled
):
    conversations = defaultdict(list)
    for row in sorted(data.rows("conversations"), key=lambda row: row["turn"]):
        conversations[row["conv_id"]].append(
            (row["role"].replace("assistant", "bot"), row["text"])
        )
    chosen = list(conversations.values())
    rejected = [
        [*messages[: i % len(messages)], ("bot", messages[-1][1][:9])]
        for i, messages in enumerate(chosen)
    ]
    formatted_df = format_preferences(
        make_turns_df(spark, to_turn_rows(chosen)),
        make_turns_df(spark, to_turn_rows(rejected)),
        COMPACT_TEMPLATE,
    )
    assert_equals_brute_force(formatted_df, chosen, rejected)


def test_handles_edge_cases(spark):
    shared = [
        (1, None, None, None),
        (1, 5, "me", "b"),
        (1, 5, "me", "a"),
        (None, 0, "me", "lost"),
        (2, 0, "bot", "same"),
    ]
    chosen = [*shared, *shared, (1, 6, "bot", "yes"), (3, 0, "bot", "alone")]
    rejected = [*shared, (1, 9, "bot", None)]
    rows = index_by(
        collect_rows(
            format_preferences(
                make_turns_df(spark, chosen),
                make_turns_df(spark, rejected),
                COMPACT_TEMPLATE,
            )
        ),
        "conv_id",
    )
    assert {
        key: (row["prompt"], row["chosen"], row["rejected"], row["usable"])
        for key, row in rows.items()
    } == {
        1: ("<unknown>;<me>a;<me>b;", "<bot>yes;", "<bot>;", True),
        2: ("<bot>same;", "", "", False),
        3: ("", "<bot>alone;", "", False),
    }
    assert (
        format_preferences(make_turns_df(spark, []), make_turns_df(spark, [])).collect()
        == []
    )
