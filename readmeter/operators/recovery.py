"""Recover valid messages from rejected lines where they are concatenated, wrapped or followed by other text."""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrow_udf,
    col,
    collect_list,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
)

from readmeter.functions.wire import TYPE_KEY
from readmeter.operators.decode import classify_lines
from readmeter.shipping import ship_library

_BRACE_OR_STRING = re.compile(r'[^"{}]*+("(?:[^"\\]++|\\.)*+"|[{}])', re.DOTALL)


def recover_messages(rejects: DataFrame) -> DataFrame:
    """Extract the valid messages embedded in each ``raw_line`` as ``seq``, 1-based ``position`` and ``message``.

    Substrings are extracted verbatim, from left to right and without overlap. A fast scan finds candidates with
    balanced braces, and the standard decoder validates them. ``seq`` must be unique.
    """
    ship_library(rejects.sparkSession)
    find_candidates_udf = arrow_udf(
        _find_candidates, "array<struct<start: bigint, line: string>>"
    )
    classified = classify_lines(
        rejects.select("seq", inline(find_candidates_udf("raw_line")))
    )
    end = col("start") + length("line")
    sorted_candidates = sort_array(
        collect_list(struct("start", end.alias("end"), "line"))
    )

    def append_if_disjoint(acc: Column, candidate: Column) -> Column:
        overlaps = candidate["start"] < try_element_at(acc, lit(-1))["end"]
        return when(overlaps, acc).otherwise(array_append(acc, candidate))

    empty_array = array().cast(
        "array<struct<start: bigint, end: bigint, line: string>>"
    )
    return (
        classified.filter(isnull("reason"))
        .groupBy("seq")
        .agg(
            aggregate(sorted_candidates, empty_array, append_if_disjoint)["line"].alias(
                "messages"
            )
        )
        .select("seq", posexplode("messages").alias("position", "message"))
        .withColumn("position", col("position") + 1)
    )


def _find_candidates(lines: pa.Array) -> pa.Array:
    candidate_type = pa.struct({"start": pa.int64(), "line": pa.string()})
    return pa.array(
        [_find_balanced_substrings(line or "") for line in lines.to_pylist()],
        pa.list_(candidate_type),
    )


def _find_balanced_substrings(line: str) -> list[tuple[int, str]]:
    """Return the offset and text of each brace-balanced substring that may have the type key at its top level.

    String boundaries depend on where parsing starts, so the scan restarts at every opening brace. Processing the
    braces from right to left lets each scan skip its nested objects.
    """
    end_by_start, candidates = {}, []
    for start in reversed([brace.start() for brace in re.finditer("{", line)]):
        offset, may_have_type = start + 1, False
        while offset and (match := _BRACE_OR_STRING.match(line, offset)):
            token, offset = match[1], match.end()
            if token == "}":
                end_by_start[start] = offset
                if may_have_type:
                    candidates.append((start, line[start:offset]))
                break
            if token == "{":
                offset = end_by_start.get(offset - 1)
            may_have_type |= token == f'"{TYPE_KEY}"' or "\\u" in token
    return candidates
