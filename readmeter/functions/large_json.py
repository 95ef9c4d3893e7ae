"""Rewrite JSON that exceeds Spark's parser limits, without changing whether it is valid.

The parser rejects more than 1,000 levels of nesting, 1,000 digits in a number or 50,000 characters in a key.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    concat,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from readmeter.functions.arrays import let, running_totals

MAX_PLAIN_CHARS = 1000
MAX_STRING_CHARS = 50_000
MAX_INLINE_DEPTH = 2

NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'


def flatten_json(text: Column, suffix: Column) -> Column:
    """Return the top two levels of ``text``, then ``suffix``, then each deeper array or object prefixed with a comma.

    Each extracted container is replaced by ``[]``. Oversized numbers and strings, except quoted numbers, are replaced
    by short placeholders. The parts are all valid if and only if the input is. Returns null if a string is malformed.
    """
    has_valid_strings = text.rlike(rf'^(?:[^"]++|{STRING_PATTERN})*+\z')
    token_pattern = (
        rf'{STRING_PATTERN}(?:[ \t\r\n]*+:)?|{NUMBER_PATTERN}|[^"\[\]{{}}\d-]++|.'
    )

    def flatten_tokens(tokens: Column) -> Column:
        depths = running_totals(
            transform(
                tokens,
                lambda token: _is_open_bracket(token).cast("int")
                - _is_close_bracket(token).cast("int"),
            )
        )
        suffix_fragment = _piece(lit(MAX_INLINE_DEPTH), size(tokens), suffix)
        fragments = array_append(
            flatten(transform(zip_with(tokens, depths, _with_level), _token_fragments)),
            suffix_fragment,
        )
        return array_join(sort_array(fragments)["text"], "")

    return when(
        has_valid_strings,
        let(regexp_extract_all(text, lit(token_pattern), 0), flatten_tokens),
    )


def _is_open_bracket(token: Column) -> Column:
    return token.isin("[", "{")


def _is_close_bracket(token: Column) -> Column:
    return token.isin("]", "}")


def _with_level(token: Column, depth_after: Column) -> Column:
    return struct(
        (depth_after + _is_close_bracket(token).cast("int")).alias("level"),
        token.alias("text"),
    )


def _piece(level: Column, place: Column, text: Column) -> Column:
    return struct(
        greatest(level, lit(MAX_INLINE_DEPTH)).alias("level"),
        place.alias("place"),
        text.alias("text"),
    )


def _token_fragments(token: Column, place: Column) -> Column:
    """Return a token's output fragment, plus a parent-level placeholder if it opens a deeply nested container."""
    level, text = token["level"], token["text"]
    opens_deep_container = _is_open_bracket(text) & (level > MAX_INLINE_DEPTH)
    is_long_string = (length(text) > MAX_STRING_CHARS) & text.rlike(
        rf'^"(?!{NUMBER_PATTERN}"\z)'
    )
    output_text = (
        when(opens_deep_container, concat(lit(","), text))
        .when(is_long_string, when(text.endswith(":"), '"…":').otherwise('"…"'))
        .when((length(text) > MAX_PLAIN_CHARS) & text.rlike(r"^-?\d"), " 0 ")
        .otherwise(text)
    )
    return array(
        _piece(level, place, output_text),
        _piece(level - 1, place, when(opens_deep_container, "[]")),
    )
