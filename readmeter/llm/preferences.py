"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns on each side form a
completion, with a character-level loss mask covering the assistant's text and end-of-turn markers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from readmeter.functions.arrays import running_totals
from readmeter.operators.skew import join_skew_aware
from readmeter.sources.scratch import materialise

SIDES = ("chosen", "rejected")
TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``after_role``, text, ``closing``, then ``between``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    between: str = "\n"
    learned_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply ``format_preference_turns`` to one table per side (``conv_id``, ``turn``, ``role``, ``text``)."""
    chosen_turns, rejected_turns = (
        df.select("conv_id", lit(side).alias("side"), "turn", "role", "text")
        for side, df in zip(SIDES, (chosen, rejected))
    )
    return format_preference_turns(
        chosen_turns.union(rejected_turns), template, turns_per_part
    )


def format_preference_turns(
    df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Aggregate a table of turns (``conv_id``, ``side``, ``turn``, ``role``, ``text``) to one row per ``conv_id``.

    The output columns are ``conv_id``, ``part``, ``prompt_turns``, ``prompt``, then ``chosen`` and ``rejected``, each
    with a ``_mask`` of ``(start, end)`` spans in code points, and ``is_usable``, true if both masks are non-empty. The
    prompt followed by a completion is exactly that side's rendered conversation.

    To bound row size, each range of ``turns_per_part`` turn numbers goes into a separate ``part``. Concatenating a
    conversation's parts in order gives its full texts; mask offsets are relative to their own part.

    Turns are common to both sides if their number, role and text match. Null text is treated as empty and a null role
    as ``unknown``; rows with a null id, a null turn number or a side not in ``SIDES`` are dropped. Rows are
    deduplicated, and conflicting turns with the same number are ordered by role and text. Identical conversations go
    entirely into the prompt, and a conversation missing one side has an empty prompt. Other columns are ignored, and
    empty input gives an empty result.
    """
    turns = _prepare_turns(df).withColumn(
        "part", floor(col("said.turn") / turns_per_part)
    )
    divergences = materialise(_find_early_divergences(turns))
    parts = join_skew_aware(
        _collect_turns_by_side(turns),
        divergences,
        ["conv_id"],
        "left",
        divergences.count(),
    )

    turn_matches = array_append(
        zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    prefix_len = when(col("part") > col("fork"), 0).otherwise(
        array_position(turn_matches, False) - 1
    )
    split = parts.withColumn("prompt_turns", prefix_len.cast("int"))

    columns = [
        _render_turns(F.slice("chosen", 1, col("prompt_turns")), template).alias(
            "prompt"
        )
    ]
    for side in SIDES:
        completion = F.slice(side, col("prompt_turns") + 1, size(side))
        columns += [
            _render_turns(completion, template).alias(side),
            _loss_mask_spans(completion, template).alias(f"{side}_mask"),
        ]
    is_usable = (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    return split.select("conv_id", "part", "prompt_turns", *columns).withColumn(
        "is_usable", is_usable
    )


def _prepare_turns(df: DataFrame) -> DataFrame:
    turn_struct = struct(
        col("turn").cast("long").alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    valid_df = df.dropna(subset=["conv_id", "turn"]).filter(col("side").isin(*SIDES))
    return valid_df.select("conv_id", "side", turn_struct.alias("said"))


def _collect_turns_by_side(turns: DataFrame) -> DataFrame:
    """Collect the sorted turns for each side of each part.

    Each side references its turns by hash, so a turn that a task sees on both sides is shuffled only once.
    """
    side_hashes = [
        collect_set(when(col("side") == side, xxhash64("said"))).alias(side)
        for side in SIDES
    ]
    parts = turns.groupBy("conv_id", "part").agg(
        sort_array(collect_set("said")).alias("turns"), *side_hashes
    )

    def filter_by_side(side: str) -> Column:
        return F.filter(
            "turns", lambda turn: array_contains(side, xxhash64(turn))
        ).alias(side)

    return parts.select("conv_id", "part", *map(filter_by_side, SIDES))


def _find_early_divergences(turns: DataFrame) -> DataFrame:
    """Find the first part where the sides diverge (``fork``), for the few conversations with more parts after it."""
    is_one_sided = F.min("side") == F.max("side")
    return (
        turns.groupBy("conv_id", "part", xxhash64("said"))
        .agg(when(is_one_sided, col("part")).alias("fork"))
        .groupBy("conv_id")
        .agg(F.min("fork").alias("fork"), F.max("part").alias("last_part"))
        .filter(col("fork") < col("last_part"))
        .drop("last_part")
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    suffix = lit(template.closing + template.between)
    return concat(
        lit(template.opening),
        turn["role"],
        lit(template.after_role),
        turn["text"],
        suffix,
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    return array_join(transform(turns, lambda turn: _render_turn(turn, template)), "")


def _loss_mask_spans(turns: Column, template: ChatTemplate) -> Column:
    """Compute loss mask spans from turn lengths, so that template markers inside the text cannot shift them."""

    def build_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.between)
        start = end - len(template.closing) - length(turn["text"])
        return when(
            turn["role"] == template.learned_role,
            struct(start.alias("start"), end.alias("end")),
        )

    turn_ends = running_totals(
        transform(turns, lambda turn: length(_render_turn(turn, template)))
    )
    return array_compact(zip_with(turns, turn_ends, build_span))
