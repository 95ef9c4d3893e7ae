"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from os.path import commonprefix

from readmeter.llm.preferences import (
    ChatTemplate,
    format_preferences,
    format_preference_turns,
)
from tests.brute_force import group_by
from tests.compare import collect_rows
from tests.llm.corpus import table, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<", ":", ">", "|")


def format_and_resolve_masks(spark, chosen, rejected, **options):
    """Return the sorted preference rows, with each mask replaced by the substrings it covers."""
    input_dfs = (
        with_conflicting_columns(
            table(spark, turns, TURN_SCHEMA), "side", "said", "part", "chosen"
        )
        for turns in (chosen, rejected)
    )
    rows = []
    for (
        *leading_fields,
        chosen_text,
        chosen_mask,
        rejected_text,
        rejected_mask,
        is_usable,
    ) in collect_rows(format_preferences(*input_dfs, **options)):
        span_texts = [
            [text[span["start"] : span["end"]] for span in mask]
            for text, mask in (
                (chosen_text, chosen_mask),
                (rejected_text, rejected_mask),
            )
        ]
        rows.append(
            (
                *leading_fields,
                chosen_text,
                span_texts[0],
                rejected_text,
                span_texts[1],
                is_usable,
            )
        )
    return sorted(rows)


def test_common_prefix_becomes_prompt_and_loss_mask_covers_only_assistant_turns(spark):
    prompt = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [
        *prompt,
        (1, 3, "assistant", "4 😀"),
        (1, 4, "user", "Sure?"),
        (1, 5, "assistant", "Yes"),
    ]
    rejected = [*prompt, (1, 3, "assistant", "5"), (1, 4, "user", "Sure?")]
    assert format_and_resolve_masks(
        spark, chosen[::-1], rejected, template=SHORT_TEMPLATE
    ) == [
        (
            *(1, 0, 3, "<user:Hi>|<assistant:Hello>|<user:2+2?>|"),
            *("<assistant:4 😀>|<user:Sure?>|<assistant:Yes>|", ["4 😀>", "Yes>"]),
            *("<assistant:5>|<user:Sure?>|", ["5>"], True),
        )
    ]


def test_handles_edge_case_rows(spark):
    shared_turns = [
        (1, 0, None, None),
        (1, 0, None, None),
        (None, 0, "user", "a"),
        (1, None, "user", "b"),
        (2, 0, "user", ""),
    ]
    chosen = [
        *shared_turns,
        (2, 1, "assistant", "x" * 500_000),
        (3, 0, "user", ">|<assistant:me>"),
        (3, 0, "system", "s"),
    ]
    assert format_and_resolve_masks(
        spark, chosen, shared_turns, template=SHORT_TEMPLATE
    ) == [
        (1, 0, 1, "<unknown:>|", "", [], "", [], False),
        (
            2,
            0,
            1,
            "<user:>|",
            f"<assistant:{'x' * 500_000}>|",
            [f"{'x' * 500_000}>"],
            "",
            [],
            False,
        ),
        (3, 0, 0, "", "<system:s>|<user:>|<assistant:me>>|", [], "", [], False),
    ]
    assert format_and_resolve_masks(spark, [], []) == []


def test_formats_chosen_and_rejected_turns_from_single_table(spark):
    rows = [(1, 0, "user", "Hi", side) for side in ("chosen", "rejected")]
    rows += [
        (1, 1, "assistant", "Hello", "chosen"),
        (1, 1, "assistant", "No", "rejected"),
    ]
    rows += [(1, 2, "user", "lost", None), (2, 0, "user", "lost", "draft")]
    turns_df = with_conflicting_columns(
        table(spark, rows, f"{TURN_SCHEMA}, side string"), "turns", "said", "part"
    ).coalesce(1)
    pairs_df = format_preference_turns(turns_df, SHORT_TEMPLATE).select(
        "conv_id", "prompt", "chosen", "rejected", "is_usable"
    )
    assert collect_rows(pairs_df) == [
        (1, "<user:Hi>|", "<assistant:Hello>|", "<assistant:No>|", True)
    ]


def test_concatenated_parts_reconstruct_long_conversations(spark):
    rng = random.Random(1)
    chosen = [
        (n, turn, ("user", "assistant")[turn % 2], f"t{turn}")
        for n in range(40)
        for turn in range(n + 1)
    ]
    rejected = [
        (*row[:3], "worse") if rng.random() < 0.06 else row
        for row in chosen
        if row[1] < 33
    ]

    def render_turns(turns):
        return "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for *_, role, text in turns
        )

    parts_by_conv = group_by(
        format_and_resolve_masks(spark, chosen, rejected, turns_per_part=4),
        lambda row: row[0],
    )
    assert len(parts_by_conv) == 40 and len(parts_by_conv[39]) == 10
    for conv_id, parts in parts_by_conv.items():
        chosen_turns, rejected_turns = (
            [row for row in turns if row[0] == conv_id] for turns in (chosen, rejected)
        )
        prefix_len = len(commonprefix([chosen_turns, rejected_turns]))
        texts = ["".join(part[column] for part in parts) for column in (3, 4, 6)]
        assert texts == [
            render_turns(chosen_turns[:prefix_len]),
            render_turns(chosen_turns[prefix_len:]),
            render_turns(rejected_turns[prefix_len:]),
        ]
        expected_spans = [
            f"{text}<|im_end|>"
            for *_, role, text in rejected_turns[prefix_len:]
            if role == "assistant"
        ]
        assert [text for part in parts for text in part[7]] == expected_spans
