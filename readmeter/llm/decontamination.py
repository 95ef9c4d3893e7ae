"""Benchmark contamination detection using only built-in Spark functions.

Benchmark items are bucketed by length. For each non-empty bucket, a sliding window slightly shorter than its items
runs over the full text of every document, and each window is fingerprinted with SimHash. Item windows are indexed at
every offset, and the document stride never exceeds the number of offsets, so a verbatim copy always contains an exact
match for an indexed window. A lightly edited copy most likely contains a match within the Hamming radius. Each match
implies a start position for the item, and the item-length passage at that position is verified with exact similarity.
The first and last windows of a document are always included, so a copy truncated by either end of the document is
also detected, provided at least one full window remains.

Documents are scanned without a shuffle. Only candidate passages are shuffled.
"""

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_position,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from readmeter.functions.arrays import let
from readmeter.llm import simhash
from readmeter.llm.columns import row_key
from readmeter.llm.joins import join_lookup, filter_by_keys
from readmeter.sources.scratch import materialise

SHINGLE_WORDS = 5
MAX_PIECE_WORDS = 96
MAX_INDEX_ROWS = 2_000_000

# Window width -> stride, in words. An item needs at least width + stride - 1 words to use a given width.
STEPS = {5: 1, 7: 2, 11: 3, 15: 4, 23: 6, 31: 8, 47: 12, 63: 16}


def find_contamination(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, radius: int = 7
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) and benchmark item (``item_id``, ``text``) it contains.

    The output columns are ``doc_id``, ``row_key``, ``item_id``, the highest ``similarity``, and ``start``, the word
    offset of the first passage with that similarity. Similarity is the weighted Jaccard index of five-word shingles,
    where words are lower-cased runs of letters and digits. Items longer than ``MAX_PIECE_WORDS`` words are split into
    equal segments, and a match on any segment counts.

    Texts that are null or shorter than a shingle never match. Duplicate rows are reported once, and items with the
    same words are reported under their minimum id. Other columns are ignored, and empty input gives an empty result.
    """
    segments = materialise(_split_into_segments(items))
    candidates = _find_candidate_passages(docs, segments, radius)
    matched_segments = (
        candidates.groupBy("piece")
        .agg(count("*").alias("rows"))
        .join(segments, "piece")
    )
    item_struct = struct("item_id", _numbered_shingles(col("words")).alias("shingles"))
    lookup = matched_segments.select(
        col("piece").alias("key"), item_struct.alias("fact"), "rows"
    )
    item_bytes = octet_length(array_join("fact.shingles", "")) + 16 * size(
        "fact.shingles"
    )
    joined = join_lookup(
        candidates, col("piece"), lookup, "item", col("row_key"), item_bytes
    )

    def jaccard(left: Column) -> Column:
        right = col("item.shingles")
        return let(
            size(array_intersect(left, right)),
            lambda n: n / (size(left) + size(right) - n),
        )

    best_match = F.max(struct("similarity", (-col("start")).alias("earliness")))
    return (
        joined.withColumn(
            "similarity", let(_numbered_shingles(split("passage", " ")), jaccard)
        )
        .groupBy("doc_id", "row_key", col("item.item_id").alias("item_id"))
        .agg(
            best_match["similarity"].alias("similarity"),
            (-best_match["earliness"]).alias("start"),
        )
        .filter(col("similarity") >= threshold)
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, radius: int = 7
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns."""
    return filter_by_keys(
        docs,
        row_key(),
        find_contamination(docs, items, threshold, radius).select("row_key"),
        "anti",
    )


def _tokenize(text: str) -> Column:
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _with_hashes(rows: DataFrame) -> DataFrame:
    return rows.withColumn("hashes", transform("words", lambda word: xxhash64(word)))


def _split_into_segments(items: DataFrame) -> DataFrame:
    """Split items into distinct ``words`` segments, each with a ``piece`` key, ``item_id`` and window ``width``."""
    length = size("words").cast("long")
    num_segments = F.ceil(length / MAX_PIECE_WORDS)
    start, end = (
        (floor((col("number") + offset) * length / num_segments)).cast("int")
        for offset in (0, 1)
    )
    width = greatest(
        *(when(length >= width + stride - 1, width) for width, stride in STEPS.items())
    )
    return (
        items.select("item_id", _tokenize("text").alias("words"))
        .filter(length >= SHINGLE_WORDS)
        .withColumn("number", explode(sequence(lit(0), num_segments - 1)))
        .groupBy(F.slice("words", start + 1, end - start).alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumns({"piece": xxhash64("words"), "width": width})
    )


def _fingerprint_windows(rows: DataFrame, stride: Column, max_width: int) -> DataFrame:
    """Return one row per sliding window of ``width`` hashes, with its offset ``at`` and its ``fingerprint``.

    Windows advance by ``stride``. The window ending at the last word is always included, regardless of alignment.
    """
    last_start = size("hashes") - col("width")
    starts = array_union(sequence(lit(0), last_start, stride), array(last_start))
    windows = rows.withColumn("at", explode(when(last_start >= 0, starts)))
    return simhash.with_fingerprint(
        windows, F.slice("hashes", col("at") + 1, col("width")), max_width
    )


def _find_candidate_passages(
    docs: DataFrame, segments: DataFrame, radius: int
) -> DataFrame:
    """Return each document ``passage`` that may match a segment (``piece``), with its ``start`` offset.

    If the benchmark index is too large for one broadcast, it is sharded and the documents are scanned once per shard.
    """
    widths = sorted(
        row["width"] for row in segments.select("width").distinct().collect()
    ) or [max(STEPS)]
    index = materialise(
        _fingerprint_windows(_with_hashes(segments), lit(1), widths[-1]).select(
            "fingerprint",
            "piece",
            col("width").alias("filed_width"),
            col("at").alias("offset"),
            size("words").alias("length"),
        )
    )
    shards = max(
        1,
        ceil(
            index.count()
            * simhash.BLOCKS
            * len(simhash.block_flip_masks(radius))
            / MAX_INDEX_ROWS
        ),
    )

    buckets = array(
        *(
            struct(lit(width).alias("width"), lit(STEPS[width]).alias("step"))
            for width in widths
        )
    )
    texts = _with_hashes(
        docs.select(
            "doc_id", row_key().alias("row_key"), _tokenize("text").alias("words")
        )
    )
    windows = _fingerprint_windows(
        texts.select("*", inline(buckets)), col("step"), widths[-1]
    )
    raw_start = col("at") - col("offset")
    start = greatest(raw_start, lit(0))
    passage = array_join(
        F.slice("words", start + 1, col("length") + raw_start - start), " "
    )

    def probe_shard(shard: int) -> DataFrame:
        hits = simhash.join_within(
            windows,
            index.filter(pmod(xxhash64("piece", "offset"), shards) == shard),
            radius,
        )
        matches = hits.filter(col("width") == col("filed_width"))
        candidates = matches.select(
            "doc_id", "row_key", "piece", start.alias("start"), passage.alias("passage")
        )
        return materialise(candidates.distinct())

    return reduce(DataFrame.union, map(probe_shard, range(shards)))


def _numbered_shingles(words: Column) -> Column:
    """Return shingles prefixed with their occurrence index, so set intersection acts as multiset intersection."""

    def build_shingles(tokens: Column) -> Column:
        heads = F.slice(tokens, 1, greatest(size(tokens) - SHINGLE_WORDS + 1, lit(0)))
        return sort_array(
            transform(
                heads,
                lambda _, i: array_join(F.slice(tokens, i + 1, SHINGLE_WORDS), " "),
            )
        )

    def add_occurrence_index(shingles: Column) -> Column:
        return transform(
            shingles,
            lambda x, i: concat_ws(" ", i + 1 - array_position(shingles, x), x),
        )

    return let(let(words, build_shingles), add_occurrence_index)
