"""PII detection using built-in Spark functions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context words raise or
lower their score. Detection is a single projection with no shuffle, and runtime is roughly linear in text length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from readmeter.functions.arrays import let, running_totals

CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2
NEGATIVE_CONTEXT_WORDS = "example|sample|dummy|test|version|order|invoice|serial|isbn"


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _characters(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9A-Z]"), 0)


def passes_luhn(digits: Column) -> Column:
    """Check the Luhn checksum: doubling every second digit from the right must give a digit sum divisible by ten."""

    def luhn_value(digit: Column, index: Column) -> Column:
        return let(
            digit.cast("int") * (1 + index % 2),
            lambda value: when(value > 9, value - 9).otherwise(value),
        )

    return (
        aggregate(
            transform(_characters(reverse(digits)), luhn_value),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Check that an IBAN, with its first four characters moved to the end and A to Z as 10 to 35, is 1 modulo 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(_characters(rotated), lit(0), update_remainder) == 1


def _is_ip(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(match: Column) -> Column:
    return let(
        _digits(match),
        lambda digits: length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_phone(match: Column) -> Column:
    return length(_digits(match)).between(9, 15)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one PII type.

    Matches of ``pattern`` are found left to right and do not overlap. A match that fails ``confirm`` is dropped, and
    no part of it is rescanned. Every match must contain ``clue``, a cheaper pattern used as a prefilter.
    """

    kind: str
    pattern: str
    clue: str
    score: float
    supporting_words: str
    confirm: Callable[[Column], Column] | None = None


# The lookbehinds and possessive quantifiers do not change the matches. They prevent quadratic backtracking and stack
# overflows on very long runs of letters or digits.
CORE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        0.85,
        "e-?mail|contact|write",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"\.[0-9]",
        0.7,
        "ip|address|host|server|login",
        _is_ip,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9]",
        0.75,
        "card|credit|debit|visa|cvv|expires",
        _is_card,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+",
        0.75,
        "phone|tel|mobile|call|fax",
        _is_phone,
    ),
)

# The last two types are prone to false positives, so they reach the default threshold only with supporting words.
EXTENDED_RECOGNISERS = (
    *CORE_RECOGNISERS,
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        "[0-9]",
        0.85,
        "iban|account|bank|transfer",
        passes_mod_97,
    ),
    Recogniser(
        "credential",
        r"(?i)(?<=(?:password|passwd|secret|token|api_key)=)[^\s&;,]{8,}+",
        "=",
        0.75,
        "login|user|username|account",
    ),
    Recogniser(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "-[0-9]",
        0.3,
        "ssn|social security",
        _is_ssn,
    ),
    Recogniser(
        "local_number",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        "[0-9]",
        0.3,
        "phone|tel|mobile|call|fax",
    ),
)


def detect_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = EXTENDED_RECOGNISERS,
    min_score: float = 0.5,
    output_col: str = "spans",
) -> DataFrame:
    """Add or replace ``output_col`` with the ``(kind, start, end, score)`` of every PII span in ``text``.

    Offsets are zero-based code points, with exclusive ends. Spans are sorted by start, then by recogniser order; spans
    of different types may overlap. Negative context words never push a ``CORE_RECOGNISERS`` match below the default
    ``min_score``. Null or empty text has no spans. Rows are processed independently, and all rows and other columns
    are preserved.
    """
    text = coalesce(col("text"), lit(""))
    candidates = concat(
        *(
            _find_spans(text, recogniser, rank)
            for rank, recogniser in enumerate(recognisers)
        )
    )
    accepted = sort_array(F.filter(candidates, lambda span: span["score"] >= min_score))
    fields = ("kind", "start", "end", "score")
    spans = transform(
        accepted, lambda span: struct(*(span[name].alias(name) for name in fields))
    )
    return docs.withColumn(output_col, spans)


def _find_spans(text: Column, recogniser: Recogniser, rank: int) -> Column:
    """Return a span for every match of one recogniser. Matches that fail validation get a null score."""

    def locate_matches(segments: Column) -> Column:
        matches = segments["matches"]
        gaps = segments["gaps"]

        def build_span(end: Column, index: Column) -> Column:
            is_valid = (
                recogniser.confirm(matches[index]) if recogniser.confirm else lit(True)
            )
            return struct(
                (end - length(matches[index])).alias("start"),
                lit(rank).alias("rank"),
                lit(recogniser.kind).alias("kind"),
                end.alias("end"),
                when(is_valid, _score(recogniser, gaps[index], gaps[index + 1])).alias(
                    "score"
                ),
            )

        lengths = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        return transform(running_totals(lengths), build_span)

    segments = struct(
        regexp_extract_all(text, lit(recogniser.pattern), 0).alias("matches"),
        split(text, recogniser.pattern).alias("gaps"),
    )
    return when(text.rlike(recogniser.clue), let(segments, locate_matches)).otherwise(
        array()
    )


def _score(recogniser: Recogniser, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ", right(before, lit(CONTEXT_CHARS)), left(after, lit(CONTEXT_CHARS))
    )

    def in_context(words: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{words})\b").cast("int")

    score = (
        recogniser.score
        + CONTEXT_BOOST * in_context(recogniser.supporting_words)
        - CONTEXT_PENALTY * in_context(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(least(score, lit(1.0)), 2)
