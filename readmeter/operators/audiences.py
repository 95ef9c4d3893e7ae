"""Find pairs of documents with overlapping audiences.

Both operators use a prefix-filtered similarity join (Chaudhuri et al., 2006) instead of a full self-join on reader.
Each audience is sorted by the number of documents per reader, ascending, and only its prefix (the *head*) is joined.
The suffix (the *tail*) holds as many readers as possible without meeting the threshold on their own, and is extended
to cover all *heavy* readers, such as crawlers. Tail readers are then looked up for the candidates that could still
qualify, so every reader is counted.

Documents that share only heavy readers are matched by equivalence class. For a given heavy reader, a class contains
the documents with the same audience size and the same number of readers sorted after that reader. Documents are paired
only if their classes could meet the threshold.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
    zeroifnull,
)

from readmeter.functions.integers import floor_div
from readmeter.operators.skew import join_skew_aware, with_running_aggregate
from readmeter.sources.scratch import checkpoint

# Readers with more documents than this are treated as heavy readers.
MAX_HEAD_BREADTH = 128
TILE_SIDE = 512
SIGNATURE_READERS = 128
SKETCH_SIZE_BITS = 10
# Tolerances: how many standard deviations a pair's signature overlap may fall below the expected value, and the
# fraction of the target similarity that its sketch estimate must reach.
SIGNATURE_DEVIATIONS = 2.5
SKETCH_MARGIN = Fraction(2, 3)


@dataclass(frozen=True)
class _Threshold:
    """Minimum overlap between two documents: a shared reader count (``readers``) and a Jaccard similarity (``part``).

    If ``sample`` is set, at most that many readers per audience are known, and the threshold is scaled down to match.
    """

    readers: int
    part: Fraction
    sample: int | None = None

    def __post_init__(self) -> None:
        if self.readers < 1 or not 0 < self.part <= 1:
            raise ValueError(
                "Documents must share at least one reader, and a part above 0 and at most 1."
            )

    def is_met_by(self, overlap: Column) -> Column:
        smaller, larger = (
            func("one.readers", "other.readers") for func in (least, greatest)
        )
        numerator, denominator = self.part.as_integer_ratio()
        is_similar = (
            overlap * (numerator + denominator) >= (smaller + larger) * numerator
        )
        if self.sample:
            sample_rate = self.sample / larger
            expected = (
                (smaller + larger) * sample_rate * numerator / (numerator + denominator)
            )
            min_overlap = expected - SIGNATURE_DEVIATIONS * F.sqrt(
                expected * (1 - sample_rate)
            )
            is_similar = when(sample_rate < 1, overlap >= min_overlap).otherwise(
                is_similar
            )
        return (
            (overlap >= self.readers)
            & (smaller * denominator >= larger * numerator)
            & is_similar
        )

    def too_few(self, audience_size: Column) -> Column:
        """Return the largest overlap that fails the threshold for this audience, regardless of the other document."""
        max_overlap = floor_div(
            audience_size * self.part.numerator - 1, self.part.denominator
        )
        if self.sample:
            expected = self.sample * self.part
            max_overlap = least(
                max_overlap,
                lit(ceil(expected - SIGNATURE_DEVIATIONS * sqrt(expected)) - 1),
            )
        return greatest(max_overlap, lit(self.readers - 1))


def find_overlapping_audiences(
    visits: DataFrame, min_shared: int = 3, min_jaccard: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Return the exact set of document pairs with at least ``min_shared`` shared readers and ``min_jaccard`` similarity."""
    reads = checkpoint(visits.select("document_id", "user_id").distinct())
    pairs = _find_qualifying_pairs(reads, reads, _Threshold(min_shared, min_jaccard))
    overlap = col("shared_readers")
    return pairs.withColumn(
        "jaccard", overlap / (col("readers_a") + col("readers_b") - overlap)
    )


def find_similar_audiences(
    visits: DataFrame, target: Fraction = Fraction(3, 20), min_readers: int = 10
) -> DataFrame:
    """Return the approximate set of document pairs with a Jaccard ``similarity`` of at least ``target``.

    A few qualifying pairs may be missed, and some pairs slightly below the target are included.

    Each document is represented by a bounded-size MinHash signature: its readers with the smallest hashes
    (Broder, 1997). Similar audiences are very likely to have a large signature overlap. Pairs with enough overlap are
    then compared using theta sketches, which are exact up to about a thousand readers.
    """
    reads = checkpoint(
        visits.select("document_id", xxhash64("user_id").alias("user_id")).distinct()
    )
    sketches = checkpoint(
        reads.groupBy("document_id")
        .agg(
            count("*").alias("readers"),
            theta_sketch_agg("user_id", SKETCH_SIZE_BITS).alias("sketch"),
        )
        .filter(col("readers") >= min_readers)
        .drop("readers")
    )
    # Spark applies the top-k limit within each task before the shuffle.
    hash_rank = row_number().over(Window.partitionBy("document_id").orderBy("user_id"))
    signatures = checkpoint(
        reads.withColumn("place", hash_rank)
        .filter(col("place") <= SIGNATURE_READERS)
        .join(sketches, "document_id", "left_semi")
        .drop("place")
    )
    min_shared = ceil(
        2 * min(min_readers, SIGNATURE_READERS // 4) * target / (1 + target)
    )
    candidates = _find_qualifying_pairs(
        reads, signatures, _Threshold(min_shared, target, SIGNATURE_READERS)
    )

    with_sketches = join_skew_aware(
        candidates, sketches.toDF("document_a", "sketch_a"), ["document_a"]
    )
    with_sketches = join_skew_aware(
        with_sketches, sketches.toDF("document_b", "sketch_b"), ["document_b"]
    )
    overlap = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    only_a = theta_sketch_estimate(theta_difference("sketch_a", "sketch_b"))
    only_b = theta_sketch_estimate(theta_difference("sketch_b", "sketch_a"))
    scored = with_sketches.select(
        "document_a",
        "document_b",
        (overlap / (overlap + only_a + only_b)).alias("similarity"),
    )
    return scored.filter(col("similarity") >= float(target * SKETCH_MARGIN))


def _find_qualifying_pairs(
    reads: DataFrame, reads_to_compare: DataFrame, threshold: _Threshold
) -> DataFrame:
    """Return the exact set of document pairs that meet the threshold in ``reads_to_compare``.

    ``reads_to_compare`` contains some or all of the distinct ``reads``.
    """
    members = _ordered_audiences(reads, reads_to_compare, threshold)
    candidates = _find_candidate_pairs(members, threshold)
    # Salt long tails into hash bands so that no single join key pairs a document's candidates with its entire tail.
    tails = members.filter(col("after") < col("tail")).select(
        col("document_id").alias("tail_of"),
        _hash_band("user_id", col("tail")).alias("band"),
        "user_id",
    )
    tail_matches = (
        candidates.select(
            "one", "other", col("one.document_id").alias("tail_of"), "other.document_id"
        )
        .withColumn("band", _explode_bands(col("one.tail")))
        .join(tails, ["tail_of", "band"])
        .join(members, ["document_id", "user_id"], "left_semi")
        .select("one", "other", lit(1).alias("shared"))
    )
    doc_a = least("one", "other")
    doc_b = greatest("one", "other")
    return (
        candidates.unionByName(tail_matches)
        .groupBy("one", "other")
        .agg(F.sum("shared").alias("shared_readers"))
        .filter(threshold.is_met_by(col("shared_readers")))
        .select(
            doc_a["document_id"].alias("document_a"),
            doc_b["document_id"].alias("document_b"),
            doc_a["readers"].alias("readers_a"),
            doc_b["readers"].alias("readers_b"),
            "shared_readers",
        )
    )


def _is_heavy_reader() -> Column:
    return col("breadth") > MAX_HEAD_BREADTH


def _hash_band(id_col: str, members: Column) -> Column:
    return pmod(xxhash64(id_col), floor_div(members, TILE_SIDE) + 1)


def _explode_bands(members: Column) -> Column:
    return explode(sequence(lit(0), floor_div(members, TILE_SIDE)))


def _ordered_audiences(
    reads: DataFrame, reads_to_compare: DataFrame, threshold: _Threshold
) -> DataFrame:
    """Return one row per document and reader, for readers that could be shared with another document.

    ``breadth`` is the reader's document count, ``readers`` and ``tail`` are the sizes of the audience and its tail,
    and ``after`` is the number of readers sorted after this one.
    """
    document_counts = (
        reads.groupBy("user_id")
        .agg(count("*").alias("breadth"))
        .filter(col("breadth") > 1)
    )
    members = checkpoint(
        join_skew_aware(reads_to_compare, document_counts, ["user_id"])
    )
    audience_size = col("readers")
    audiences = (
        reads.groupBy("document_id")
        .agg(count("*").alias("readers"))
        .filter(audience_size >= threshold.readers)
        .join(
            members.filter(_is_heavy_reader()).groupBy("document_id").count(),
            "document_id",
            "left",
        )
        .select(
            "document_id",
            audience_size,
            greatest(threshold.too_few(audience_size), "count").alias("tail"),
        )
    )
    ranked = with_running_aggregate(
        members, ["document_id"], ["breadth", "user_id"], F.sum, lit(1)
    ).select(
        *members.columns, (col("overall") - zeroifnull("earlier") - 1).alias("after")
    )
    return checkpoint(join_skew_aware(ranked, audiences, ["document_id"]))


def _find_candidate_pairs(members: DataFrame, threshold: _Threshold) -> DataFrame:
    """Return the pairs that could still meet the threshold, with their head overlap as ``shared``.

    ``one`` is the document whose head ends first in sort order. Shared readers up to that point are in both heads, so
    any remaining shared readers are in its tail.
    """
    overlap = col("shared")
    head_overlaps = (
        _meetings(members, threshold)
        .groupBy("one", "other")
        .agg(F.sum("shared").alias("shared"))
        .filter(threshold.is_met_by(overlap + greatest("one.tail", "other.tail")))
        .withColumns({"a": col("one.document_id"), "b": col("other.document_id")})
    )
    head_ends = members.filter(col("after") == col("tail")).select(
        "document_id", struct("breadth", "user_id")
    )
    with_head_ends = join_skew_aware(
        head_overlaps, head_ends.toDF("a", "end_a"), ["a"], "left"
    )
    with_head_ends = join_skew_aware(
        with_head_ends, head_ends.toDF("b", "end_b"), ["b"], "left"
    )
    a_ends_first = isnull("end_a") | (col("end_a") <= col("end_b"))
    ordered_pairs = with_head_ends.select(
        when(a_ends_first, col("one")).otherwise(col("other")).alias("one"),
        when(a_ends_first, col("other")).otherwise(col("one")).alias("other"),
        overlap,
    )
    return checkpoint(
        ordered_pairs.filter(threshold.is_met_by(overlap + col("one.tail")))
    )


def _meetings(members: DataFrame, threshold: _Threshold) -> DataFrame:
    """Return a row per candidate pair (``one``, ``other``) and matching reader.

    ``shared`` is 1 if the reader is in both heads, and 0 otherwise.
    """
    members = members.withColumn("one", struct("document_id", "readers", "tail"))
    heads = members.filter(col("after") >= col("tail")).select("user_id", "one")
    head_pairs = heads.join(heads.toDF("user_id", "other"), "user_id").select(
        "one", "other", lit(1).alias("shared")
    )
    pairs = head_pairs.union(
        _heavy_reader_candidates(members, threshold).select("one", "other", lit(0))
    )
    passes_size_filter = threshold.is_met_by(least("one.readers", "other.readers"))
    return pairs.filter(
        (col("one.document_id") < col("other.document_id")) & passes_size_filter
    )


def _heavy_reader_candidates(members: DataFrame, threshold: _Threshold) -> DataFrame:
    """Return document pairs that share a heavy reader and would qualify if all subsequent readers matched too."""
    can_match_first = _is_heavy_reader() & (
        col("after") >= threshold.too_few(col("readers"))
    )
    heavy_reads = members.filter(can_match_first).select(
        "user_id", "one", struct("readers", "after").alias("own")
    )
    class_sizes = heavy_reads.groupBy("user_id", "own").count()
    class_pairs = (
        class_sizes.toDF("user_id", "one", "own_size")
        .join(class_sizes.toDF("user_id", "other", "their_size"), "user_id")
        .filter(threshold.is_met_by(least("one.after", "other.after") + 1))
        .withColumnsRenamed({"one": "own", "other": "theirs"})
    )
    # Salt each class into hash bands so that each pair of bands gets its own join key.
    left_band = _hash_band("one.document_id", col("own_size"))
    right_band = _explode_bands(col("their_size"))
    matched = join_skew_aware(heavy_reads, class_pairs, ["user_id", "own"])
    salted = matched.select("user_id", "one", "own", left_band, "theirs", right_band)
    tile_keys = ["row_class", "row", "column_class", "column"]
    transposed = salted.toDF("user_id", "other", *tile_keys[2:], *tile_keys[:2])
    return salted.toDF("user_id", "one", *tile_keys).join(
        transposed.hint("merge"), ["user_id", *tile_keys]
    )
