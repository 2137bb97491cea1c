"""Tests for preference pair formatting. All chat turns are synthetic."""

import os
import random

from creditloom.llm.preferences import ChatTemplate, format_preferences
from tests.building import create_df
from tests.comparing import get_physical_plan
from tests.llm.corpus import with_conflicting_columns

CONVERSATION_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate(
    before_role="[", after_role="]", end_of_turn="$", after_turn=" "
)


def table(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return create_df(spark, CONVERSATION_SCHEMA, rows[::-1])


def render_turns(turns):
    return "".join(f"[{role}]{text}$ " for role, text in turns)


def get_masked_spans(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_default_template_is_chatml(spark):
    prompt_turns = [("system", "Be brief."), ("user", "2+2?")]
    chosen, rejected = (
        table(spark, {1: [*prompt_turns, ("assistant", answer)]}) for answer in "45"
    )
    formatted = format_preferences(chosen, rejected)
    (row,) = formatted.collect()
    assert row.prompt == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert row.chosen == "<|im_start|>assistant\n4<|im_end|>\n"
    assert get_masked_spans(row, "rejected") == ["5<|im_end|>"]
    assert (row.part, row.n_prompt_turns, row.trainable) == (0, 2, True)
    assert "Python" not in get_physical_plan(formatted)


def test_random_pairs_match_brute_force_regardless_of_turns_per_row(spark):
    rng = random.Random(5)
    turns = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("", "é😀", "long " * 300)
    ]
    chosen = {conv_id: rng.choices(turns, k=rng.randint(1, 9)) for conv_id in range(80)}
    rejected = {
        conv_id: [rng.choice([turn] * 4 + turns[:1]) for turn in chosen_turns * 2][
            : rng.choice([0, 5, len(chosen_turns)])
        ]
        for conv_id, chosen_turns in chosen.items()
    }
    inputs = table(spark, chosen), table(spark, rejected)
    for turns_per_row in (1024, 2):
        pairs = format_preferences(*inputs, SHORT_TEMPLATE, turns_per_row)
        actual = pairs.orderBy("part").collect()
        for conv_id in chosen:
            rows = [row for row in actual if row.conv_id == conv_id]
            common_prefix = os.path.commonprefix([chosen[conv_id], rejected[conv_id]])
            assert "".join(row.prompt for row in rows) == render_turns(common_prefix)
            assert sum(row.n_prompt_turns for row in rows) == len(common_prefix)
            for side, conversation in (
                ("chosen", chosen[conv_id]),
                ("rejected", rejected[conv_id]),
            ):
                completion = conversation[len(common_prefix) :]
                assert "".join(row[side] for row in rows) == render_turns(completion)
                answers = [
                    f"{text}$" for role, text in completion if role == "assistant"
                ]
                assert [
                    span for row in rows for span in get_masked_spans(row, side)
                ] == answers


def test_edits_produce_same_pairs_as_full_rejected_conversations(spark):
    rng = random.Random(6)
    turns = [
        (conv_id, i, "assistant", "yes")
        for conv_id in range(40)
        for i in (0, 1, 2, 3, None)
    ]
    edit_keys = [
        (conv_id, i)
        for conv_id in range(42)
        for i in (0, 1, 2, 3, 4, None)
        if rng.random() < 0.2
    ]
    edits = [(*key, "assistant", rng.choice(["yes", "no"])) for key in edit_keys]
    rejected = [turn for turn in turns if turn[:2] not in edit_keys] + edits
    chosen, edits, rejected = (
        create_df(spark, CONVERSATION_SCHEMA, rows) for rows in (turns, edits, rejected)
    )
    for turns_per_row in (1024, 2):
        actual = format_preferences(
            chosen, edits, SHORT_TEMPLATE, turns_per_row, rejected_as_edits=True
        )
        expected = format_preferences(chosen, rejected, SHORT_TEMPLATE, turns_per_row)
        assert sorted(actual.collect()) == sorted(expected.collect())


def test_turn_numbers_only_affect_ordering(spark):
    chosen = create_df(
        spark,
        CONVERSATION_SCHEMA,
        [(1, 1000, "user", "hi"), (1, 10**12, "assistant", "yes")],
    )
    rejected = create_df(
        spark,
        CONVERSATION_SCHEMA,
        [(1, 5000, "user", "hi"), (1, 5001, "assistant", "no")],
    )
    (row,) = format_preferences(chosen, rejected, SHORT_TEMPLATE).collect()
    assert row.prompt == "[user]hi$ "
    assert (get_masked_spans(row, "chosen"), get_masked_spans(row, "rejected")) == (
        ["yes$"],
        ["no$"],
    )


def test_splits_oversized_conversation_with_tied_turn_numbers(spark, as_if_large):
    turns = [("user", f"{number:03}") for number in range(300)]
    rows = [(1, 0 if i < 200 else None, *turn) for i, turn in enumerate(turns)]
    conversations = create_df(
        spark, CONVERSATION_SCHEMA, [*rows, *rows[:9], (2, 0, "user", "short")]
    )
    *long_rows, short_row = sorted(
        format_preferences(
            conversations, conversations, SHORT_TEMPLATE, turns_per_row=50
        ).collect()
    )
    assert [(row.part, row.n_prompt_turns) for row in long_rows] == [
        (part, 50) for part in range(6)
    ]
    assert "".join(row.prompt for row in long_rows) == render_turns(turns)
    assert (short_row.conv_id, short_row.part, short_row.prompt) == (
        2,
        0,
        "[user]short$ ",
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    rows += [
        (1, 1, "user", "a"),
        (None, 0, "user", "nobody's"),
        (2, 0, "assistant", "x" * 10**6),
    ]
    turns = with_conflicting_columns(create_df(spark, CONVERSATION_SCHEMA, rows))
    identical, chosen_only = sorted(
        format_preferences(turns, turns.filter("conv_id = 1"), SHORT_TEMPLATE).collect()
    )
    assert identical.prompt == "[unknown]$ [user]a$ [user]b$ [user]last$ "
    assert (
        identical.chosen,
        identical.rejected,
        identical.chosen_mask,
        identical.trainable,
    ) == ("", "", [], False)
    assert (chosen_only.prompt, chosen_only.rejected, chosen_only.trainable) == (
        "",
        "",
        False,
    )
    assert get_masked_spans(chosen_only, "chosen") == ["x" * 10**6 + "$"]


def test_empty_inputs_return_no_pairs(spark):
    assert format_preferences(table(spark, {}), table(spark, {})).collect() == []
