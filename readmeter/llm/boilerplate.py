"""Remove boilerplate lines that a site repeats on many of its pages, such as menus and footers.

Line frequency is measured per host, so a quotation that is common across the web is kept. Only hashes are shuffled
for counting. Regardless of its page count, a host's number of boilerplate lines is bounded by its mean lines per page
divided by the ratio, so they can be joined to each of its pages as a single array.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_remove,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from readmeter.llm.columns import unique_column_name
from readmeter.llm.joins import join_lookup
from readmeter.shipping import ship_library
from readmeter.sources.scratch import materialise

BLANK = 0

# The HTML elements that begin or end a line of text.
BLOCK_ELEMENTS = "article|aside|blockquote|br|dd|div|dt|footer|h[1-6]|header|hr|li|main|nav|p|pre|section|title|tr"


def extract_host(url: Column) -> Column:
    """Return a URL's lower-cased host without user info, port or a leading ``www.``, or null if it has none."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    )
    return nullif(regexp_extract(lower(url), pattern, 1), lit(""))


def html_to_text(html: Column) -> Column:
    """Extract text, one line per block element. Scripts, styles and comments are removed; entities are not decoded."""
    visible = regexp_replace(
        html, r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))", ""
    )
    stripped = regexp_replace(
        visible, rf"(?i)<(?!/?(?:{BLOCK_ELEMENTS})\b)[!/a-z][^<>]*+>", ""
    )
    return btrim(
        regexp_replace(
            stripped, r"<[/a-zA-Z][^<>]*+>(?:\s*+<[/a-zA-Z][^<>]*+>)*+", "\n"
        ),
        lit("\n"),
    )


def drop_boilerplate(
    pages: DataFrame, ratio: float = 0.05, min_pages: int = 3
) -> DataFrame:
    """Remove ``text`` lines that appear on more than ``ratio`` of the ``host``'s pages and on at least ``min_pages``.

    ``n_lines`` and ``n_dropped`` are added or replaced. Lines are split on line feeds and compared after trimming
    whitespace; a line counts once per page however often it repeats. Blank lines and line order are preserved.

    Every row is a page, even if its ``page_id`` is null or duplicated. A null text stays null and has no lines, but
    counts towards its host's page total. Pages without a host keep all their lines. All rows and other columns are
    preserved, and empty input gives an empty result.
    """
    if not 0 < ratio <= 1:
        raise ValueError("The ratio must be above 0 and at most 1.")
    host = col("host")
    line = col("line")
    row_count = count("*").alias("rows")
    distinct_lines = array_remove(array_distinct(_line_hashes()), BLANK)
    # Append a null sentinel line to every page so that its count gives the host's page total.
    exploded = pages.filter(host.isNotNull()).select(
        host, explode(array_append(distinct_lines, None)).alias("line")
    )
    counts = materialise(
        exploded.groupBy(host, line)
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    totals = counts.groupBy(host.alias("key")).agg(
        F.max("pages").alias("fact"), row_count
    )
    line_stats = join_lookup(
        counts.filter(line.isNotNull()),
        host,
        totals,
        "total",
        line,
        octet_length("key"),
    )
    frequent = line_stats.filter(col("pages") / col("total") > ratio)
    lookup = frequent.groupBy(host.alias("key")).agg(
        collect_list(line).alias("fact"), F.max("total").alias("rows")
    )

    boilerplate_col = unique_column_name(pages, "_banned")
    cleaned_col = unique_column_name(pages, "_cleaned")
    joined = join_lookup(
        pages,
        host,
        lookup,
        boilerplate_col,
        col("page_id"),
        octet_length("key") + 8 * size("fact"),
    )
    ship_library(pages.sparkSession)
    strip_udf = arrow_udf(_remove_lines, "text string, n_lines long, n_dropped long")
    stripped = joined.withColumn(
        cleaned_col,
        strip_udf(
            "text", when(isnotnull(boilerplate_col), _line_hashes()), boilerplate_col
        ),
    )
    results = {
        name: col(cleaned_col)[name] for name in ("text", "n_lines", "n_dropped")
    }
    return stripped.withColumns(results).drop(boilerplate_col, cleaned_col)


def _line_hashes() -> Column:
    """Hash each trimmed line of ``text``, using ``BLANK`` for blank lines."""
    lines = transform(
        split(coalesce("text", lit("")), "\n"),
        lambda line: btrim(line, lit(" \t\v\f\r")),
    )
    return transform(
        lines, lambda line: when(line != "", xxhash64(line)).otherwise(BLANK)
    )


def _remove_lines(texts: pa.Array, hashes: pa.Array, boilerplate: pa.Array) -> pa.Array:
    """Drop boilerplate lines in Python, as Spark arrays have no hash lookup and would be quadratic on long pages."""
    pages = []
    for text, line_hashes, drop_hashes in zip(
        texts, hashes.to_numpy(False), boilerplate.to_numpy(False)
    ):
        text = text.as_py()
        lines = content_lines = text.split("\n") if text else []
        if drop_hashes is not None:
            drop_hashes = set(drop_hashes.tolist())
            content_lines = [
                line
                for line, key in zip(lines, line_hashes.tolist())
                if key not in drop_hashes
            ]
        pages.append(
            (
                text and "\n".join(content_lines),
                len(lines),
                len(lines) - len(content_lines),
            )
        )
    return pa.array(
        pages,
        pa.struct(
            {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
        ),
    )
