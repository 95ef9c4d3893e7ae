"""Exact set similarity edges within candidate cells, without enumerating the pairs in each cell.

``members`` assigns each ``doc_id`` and its ``weight`` (token count) to a ``cell``, and ``sets`` holds each document's
``tokens``. A cell that fits in one task is verified there and yields at most one edge per member.

An oversized cell is either a large cluster of near-duplicates or many distinct texts that share a passage. Its members
are regrouped by their rarest tokens. This prefix filtering loses no similar pair (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008) and eliminates the second case. A cluster is then split into blocks, with its
representative replicated to each. Only members that are not connected to the representative within their own block
are compared against the other blocks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from readmeter.llm.joins import join_lookup, filter_by_keys
from readmeter.llm.tasks import map_groups, find_runs
from readmeter.operators.skew import join_skew_aware
from readmeter.sources.scratch import materialise

BLOCK_TOKENS = 2**20
BLOCK_MEMBERS = 512
MATRIX_COLUMNS = 4096


def find_verified_edges(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return edges ``(a, b)`` connecting any two members of a cell with Jaccard similarity of at least ``threshold``.

    The endpoints of an edge are always connected by a path of such pairs.
    """
    members, has_oversized_cells = _with_blocks(members)
    edges = _verify_cells(
        members.filter(col("blocks") == 1).withColumn("task", lit(0)), sets, threshold
    )
    if has_oversized_cells:
        skewed_sets = filter_by_keys(
            sets,
            col("doc_id"),
            members.filter(col("blocks") > 1).select("doc_id"),
            "semi",
        )
        edges = edges.union(
            _verify_candidate_groups(
                materialise(_build_candidate_groups(skewed_sets, threshold)),
                skewed_sets,
                threshold,
            )
        )
    return edges.select("a", "b")


def _blocks_needed() -> Column:
    return ceil(
        F.sum(greatest("weight", lit(BLOCK_TOKENS // BLOCK_MEMBERS))) / BLOCK_TOKENS
    )


def _with_blocks(members: DataFrame) -> tuple[DataFrame, bool]:
    """Add the number of ``blocks`` each member's cell needs, and return whether any cell needs more than one."""
    oversized = materialise(
        members.groupBy("cell")
        .agg(_blocks_needed().alias("blocks"))
        .filter(col("blocks") > 1)
    )
    count = oversized.count()
    return (
        join_skew_aware(members, oversized, ["cell"], "left", fact_count=count).fillna(
            {"blocks": 1}
        ),
        count > 0,
    )


def _build_candidate_groups(sets: DataFrame, threshold: float) -> DataFrame:
    """Assign sets to new cells, keyed by their representative's id, so that any two similar sets share a cell.

    Tokens are sorted by ascending document frequency. Two sets can overlap only in the suffix that starts at their
    first common token, so a set joins the group of every token whose suffix length (``rest``) is large enough.
    """
    weight = col("weight")
    suffix_len = col("rest")
    token = col("token")
    doc_columns = [
        col("doc_id"),
        size("tokens").alias("weight"),
        xxhash64("tokens").alias("version"),
    ]
    postings = (
        sets.select(*doc_columns, "tokens")
        .withColumn("token", explode("tokens"))
        .drop("tokens")
    )
    counts = postings.groupBy(token.alias("key")).agg(
        F.count("*").alias("fact"), F.count("*").alias("rows")
    )
    postings = join_lookup(
        postings,
        token,
        counts.filter(col("rows") > 1),
        "holders",
        col("doc_id"),
        may_broadcast=False,
    )
    sorted_tokens = sort_array(collect_list(struct("holders", "token")))["token"]
    shared = (
        postings.filter(isnotnull("holders"))
        .groupBy("doc_id", "weight", "version")
        .agg(sorted_tokens.alias("shared"))
    )
    prefix = F.slice(
        "shared",
        1,
        greatest(size("shared") - (weight * threshold).cast("int") + 1, lit(0)),
    )
    entries = materialise(
        shared.select(
            "doc_id",
            "weight",
            size("shared").alias("size"),
            posexplode(prefix).alias("place", "token"),
        )
        .select("token", "doc_id", "weight", (col("size") - col("place")).alias("rest"))
        .filter(suffix_len / weight >= threshold)
    )

    summary = struct(
        F.min(struct(-suffix_len / weight, "doc_id"))["doc_id"].alias("typical"),
        F.min(weight).alias("least_weight"),
        F.min(weight - suffix_len).alias("least_skipped"),
    )
    groups = entries.groupBy(token.alias("key")).agg(
        summary.alias("fact"), F.count("*").alias("rows")
    )
    grouped = join_lookup(
        entries,
        token,
        groups.filter(col("rows") > 1),
        "peers",
        col("doc_id"),
        may_broadcast=False,
    )
    min_union_size = greatest(
        weight + col("peers.least_skipped"),
        col("peers.least_weight") + weight - suffix_len,
    )
    candidates = grouped.filter(suffix_len / min_union_size >= threshold)
    return candidates.select(
        col("peers.typical").alias("cell"), "doc_id", "weight"
    ).distinct()


def _verify_candidate_groups(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    cell, doc_id = col("cell"), col("doc_id")

    def hash_bucket(count_col: str) -> Column:
        return pmod(xxhash64(doc_id), col(count_col))

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    non_representatives, has_split_cells = _with_blocks(members.filter(doc_id != cell))
    blocks = non_representatives.select(
        cell, hash_bucket("blocks").alias("task"), doc_id
    )
    edges = _verify_cells(
        blocks.union(blocks.select(cell, "task", cell.alias("doc_id")).distinct()),
        sets,
        threshold,
    )
    if not has_split_cells:
        return edges

    edges = materialise(edges)
    split_members = non_representatives.filter(col("blocks") > 1)
    matched = edges.filter(col("b") == cell).select(cell, col("a").alias("doc_id"))
    unmatched = materialise(split_members.join(matched, ["cell", "doc_id"], "anti"))
    bucket_counts = materialise(
        unmatched.groupBy("cell").agg(_blocks_needed().alias("parties"))
    )
    count = bucket_counts.count()
    if not count:
        return edges
    probes, targets = (
        join_skew_aware(df, bucket_counts, ["cell"], fact_count=count)
        for df in (unmatched, split_members)
    )
    probes = probes.select(
        cell,
        doc_id,
        hash_bucket("parties").alias("party"),
        explode_buckets("blocks").alias("block"),
    )
    targets = targets.select(
        cell,
        doc_id,
        explode_buckets("parties").alias("party"),
        hash_bucket("blocks").alias("block"),
    )
    return edges.union(
        _verify_cells(
            probes.union(targets).withColumn("task", xxhash64("party", "block")),
            sets,
            threshold,
        )
    )


def _verify_cells(
    assignments: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Group the token sets by ``cell`` and ``task``, and compute the edges within each group."""
    with_tokens = assignments.select("cell", "task", "doc_id").join(sets, "doc_id")
    return map_groups(
        with_tokens,
        ["cell", "task"],
        partial(_link_components, threshold),
        "cell long, a long, b long",
    )


def _link_components(threshold: float, block: pa.Table) -> pa.Table:
    """Link each member to its connected component's root: the cell's representative if present, else the lowest id."""
    cell = block["cell"][0].as_py()
    ids = block["doc_id"].to_numpy()
    order = np.lexsort((ids, ids != cell))
    ids = ids[order]
    tokens = block["tokens"].combine_chunks().take(order)
    weights = np.diff(tokens.offsets.to_numpy())
    overlaps = _intersection_sizes(tokens.flatten().to_numpy(), weights)
    is_similar = overlaps / (weights[:, None] + weights - overlaps) >= threshold

    labels = np.arange(len(ids))
    while True:
        min_labels = np.where(is_similar, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            break
        labels = min_labels[min_labels]
    non_roots = np.flatnonzero(ids[labels] != ids)
    return pa.table(
        {
            "cell": np.full(len(non_roots), cell),
            "a": ids[non_roots],
            "b": ids[labels[non_roots]],
        }
    )


def _intersection_sizes(tokens: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of the tokens found in multiple sets."""
    order = np.argsort(tokens)
    _, doc_freqs = find_runs(tokens[order])
    is_shared = doc_freqs > 1
    rows = np.repeat(np.arange(len(weights), dtype=np.int32), weights)[
        order[np.repeat(is_shared, doc_freqs)]
    ]
    width = np.count_nonzero(is_shared)
    columns = np.repeat(np.arange(width), doc_freqs[is_shared])
    overlaps = np.zeros((len(weights), len(weights)))
    for offset in range(0, width, MATRIX_COLUMNS):
        start, end = np.searchsorted(columns, [offset, offset + MATRIX_COLUMNS])
        incidence = np.zeros(
            (len(weights), min(MATRIX_COLUMNS, width - offset)), np.float32
        )
        incidence[rows[start:end], columns[start:end] - offset] = 1
        overlaps += incidence @ incidence.T
    return overlaps
