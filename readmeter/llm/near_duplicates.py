"""Near-duplicate detection by weighted Jaccard similarity of word shingles.

1. In one pass, compute a digest of each text's bag of shingles and the LSH band keys of its BagMinHash signature.
2. Link texts with identical bags directly, and keep one representative for the remaining steps.
3. Treat texts that share a band key as candidates. Buckets with the same minimum id are merged into one cell, so a
   cluster is compared a few times rather than once per band.
4. Recompute the bags for candidates only, and verify them exactly with ``overlap``.
5. Take the connected components of all edges as the duplicate classes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    min_by,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from readmeter.llm.bagminhash import band_keys, build_shingle_bags, compute_signatures
from readmeter.llm.joins import join_lookup, filter_by_keys
from readmeter.llm.overlap import find_verified_edges
from readmeter.llm.tasks import Batches, map_batches, slices
from readmeter.operators.graphs import connected_components
from readmeter.operators.skew import join_skew_aware
from readmeter.sources.scratch import materialise

SLICE_BYTES = 2**19


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. With the defaults, LSH misses 3 in a million pairs exactly at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the other settings at least 1."
            )


def near_duplicate_classes(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for each row of ``docs`` (integer ``doc_id``, ``text``).

    A class is a connected component of near-duplicates, identified by its minimum id. Words are split on ASCII
    whitespace and lower-cased; a text shorter than a shingle only matches texts with the same words. A null or blank
    text forms a singleton class, and a null id has a null class. Rows sharing an id count as one document, linked to
    the matches of all its texts. Other columns are ignored, and empty input gives an empty result.
    """
    classes = _find_classes(docs, rule).withColumnRenamed("node", "doc_id")
    return join_skew_aware(docs.select("doc_id"), classes, ["doc_id"], "left").select(
        "doc_id",
        coalesce("component", "doc_id").alias("class_id"),
        coalesce("size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each class from ``near_duplicate_classes``, preserving all columns.

    If several rows share that id, the one with the smallest text hash is kept. Rows with a null id are always kept.
    """
    doc_id = col("doc_id")
    ids_to_drop = (
        _find_classes(docs, rule).filter(col("node") != col("component")).select("node")
    )
    canonical = filter_by_keys(docs, doc_id, ids_to_drop, "anti")
    id_counts = (
        docs.filter(doc_id.isNotNull()).groupBy(doc_id).agg(count("*").alias("rows"))
    )
    repeated_ids = materialise(id_counts.filter(col("rows") > 1).select(doc_id))
    if repeated_ids.isEmpty():
        return canonical
    chosen_row = min_by(struct("*"), xxhash64("text")).alias("chosen")
    deduped = (
        filter_by_keys(canonical, doc_id, repeated_ids, "semi")
        .groupBy(doc_id)
        .agg(chosen_row)
        .select("chosen.*")
    )
    return filter_by_keys(canonical, doc_id, repeated_ids, "anti").union(deduped)


def _find_classes(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    doc_id = col("doc_id")
    row_count = count("*").alias("rows")
    texts = docs.select(doc_id.cast("long"), "text").dropna()
    sketches = materialise(
        map_batches(
            texts,
            partial(_sketch, rule),
            "doc_id long, digest binary, weight long, bands binary",
        )
    )
    representatives = materialise(
        sketches.groupBy("digest").agg(
            F.min(doc_id).alias("doc_id"),
            row_count,
            *(any_value(name).alias(name) for name in ("weight", "bands"))
        )
    )
    lookup = representatives.filter(col("rows") > 1).select(
        col("digest").alias("key"), doc_id.alias("fact"), "rows"
    )
    dupes = join_lookup(
        sketches.select(doc_id, "digest"),
        col("digest"),
        lookup,
        "b",
        doc_id,
        may_broadcast=False,
    )

    keys = array(
        *(xxhash64(substring("bands", 8 * band + 1, 8)) for band in range(rule.bands))
    )
    banded = representatives.select(doc_id, "weight", explode(keys).alias("key"))
    buckets = (
        banded.groupBy("key")
        .agg(F.min(doc_id).alias("fact"), row_count)
        .filter(col("rows") > 1)
    )
    with_cell = join_lookup(
        banded, col("key"), buckets, "cell", doc_id, may_broadcast=False
    )
    members = materialise(
        with_cell.filter(isnotnull("cell")).select("cell", doc_id, "weight").distinct()
    )

    candidates = filter_by_keys(
        texts, doc_id, members.select(doc_id), "semi"
    ).distinct()
    token_sets = materialise(
        map_batches(
            candidates, partial(_token_sets, rule), "doc_id long, tokens array<long>"
        )
    )
    edges = (
        dupes.select(doc_id.alias("a"), "b")
        .dropna()
        .union(find_verified_edges(members, token_sets, rule.threshold))
    )
    return connected_components(edges)


def _sketch(rule: SimilarityConfig, batches: Batches) -> Batches:
    for batch in slices(batches, "text", SLICE_BYTES):
        bags = build_shingle_bags(batch["text"], rule.shingle_words)
        keys = band_keys(
            compute_signatures(bags, rule.bands * rule.band_rows), rule.bands
        )
        sketches = {
            "doc_id": batch["doc_id"],
            "digest": [
                xxh3_128_digest(bag) for bag in np.split(bags.hashes, bags.edges[1:-1])
            ],
            "weight": bags.weights,
            "bands": [row.tobytes() for row in keys],
        }
        yield pa.record_batch(sketches).filter(bags.weights > 0)


def _token_sets(rule: SimilarityConfig, batches: Batches) -> Batches:
    for batch in slices(batches, "text", SLICE_BYTES):
        bags = build_shingle_bags(batch["text"], rule.shingle_words)
        tokens = pa.ListArray.from_arrays(
            bags.edges.astype(np.int32), bags.numbered().view(np.int64)
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "tokens": tokens})
