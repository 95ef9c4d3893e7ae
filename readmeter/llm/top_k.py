"""Exact top-k inner product search over quantised vectors.

Vectors are partitioned into blocks of bounded size, each stored as one row with its bit-sliced index. Each tile (a
pair of query block and index block) is searched independently and yields k candidates per query. The candidates are
then merged into the global top k.
"""

from decimal import Decimal
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from readmeter.llm.bit_slices import SlicedIndex, pack
from readmeter.llm.tasks import Batches, map_batches, concat_ranges
from readmeter.sources.scratch import materialise

SCALE = 1024
BLOCK_ROWS = 16384
BLOCK_QUERIES = 128
WORDS_PER_CHUNK = 1024

# Doubles cannot represent every integer above this limit. It also keeps scores within 38 decimal digits.
MAX_COMPONENT = 2**53


def top_k_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = SCALE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``. Each component x is quantised to floor(scale * x), and
    shorter vectors are zero-padded. Ties go to the smaller ``vec_id``, and a query never matches its own ID.

    Rows are dropped if the ID or vector is null, or a component is null, non-finite or exceeds ``MAX_COMPONENT`` after
    scaling. Scores that overflow 64 bits are ranked exactly but returned as null. Duplicate vectors remain separate
    candidates, while queries are deduplicated. Other columns are ignored, and empty input produces an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    corpus = _quantise(vectors, scale)
    query_df = materialise(_quantise(queries, scale).distinct())
    n_parts = max(1, ceil(vectors.count() / block_rows))
    n_groups = max(1, ceil(query_df.count() / BLOCK_QUERIES))

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    index = map_batches(
        corpus.repartition(n_parts),
        partial(_index, block_rows),
        "ids binary, minima binary, bits long, slices binary",
    )
    index = materialise(index.withColumn("part", spark_partition_id()))
    grouped = query_df.groupBy(
        pmod(xxhash64("vec_id", "values"), lit(n_groups)).cast("int").alias("group")
    ).agg(
        collect_list(
            struct("vec_id", xxhash64("values").alias("version"), "values")
        ).alias("queries")
    )
    grouped = grouped.withColumn("part", explode_range(n_parts))
    tiles = index.withColumn("group", explode_range(n_groups)).join(
        grouped, ["part", "group"]
    )
    # Tiles are small but compute-heavy, so AQE must not coalesce their partitions.
    n_tasks = min(
        n_parts * n_groups,
        int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    candidates = map_batches(
        tiles.repartition(n_tasks, "part", "group"),
        partial(_search, k),
        "query_id long, version long, vec_id long, score decimal(38, 0)",
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "version").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked.select(
        "query_id", "rank", "vec_id", col("score").try_cast("long").alias("score")
    )


def _quantise(vectors: DataFrame, scale: int) -> DataFrame:
    def is_valid(component: Column) -> Column:
        return coalesce(
            F.abs(component.cast("double") * scale) <= MAX_COMPONENT, lit(False)
        )

    values = transform(
        "embedding", lambda component: floor(component.cast("double") * scale)
    )
    valid_vectors = vectors.filter(isnotnull("vec_id") & forall("embedding", is_valid))
    return valid_vectors.select(col("vec_id").cast("long"), values.alias("values"))


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to ``width`` (default: the longest vector's length)."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 1)), np.int64)
    matrix.flat[concat_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :width]


def _index(block_rows: int, batches: Batches) -> Batches:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= block_rows:
            yield _index_block(buffer)
            buffer = []
    if buffer:
        yield _index_block(buffer)


def _index_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    block = pa.concat_batches(batches).sort_by("vec_id")
    index = SlicedIndex.of(_to_matrix(block["values"]))
    return pa.record_batch(
        {
            "ids": [block["vec_id"].to_numpy().tobytes()],
            "minima": [index.minima.tobytes()],
            "bits": [len(index.slices)],
            "slices": [index.slices.tobytes()],
        }
    )


def _search(k: int, batches: Batches) -> Batches:
    for batch in batches:
        for block, queries in zip(
            batch.drop_columns("queries").to_pylist(), batch["queries"]
        ):
            ids = np.frombuffer(block["ids"], np.int64)
            minima = np.frombuffer(block["minima"], np.int64)
            slices = np.frombuffer(block["slices"], "<u8").reshape(
                block["bits"], len(minima), -1
            )
            chunk_size = max(1, WORDS_PER_CHUNK // slices.shape[-1])
            for start in range(0, len(queries), chunk_size):
                query_ids, versions, values = queries.values[
                    start : start + chunk_size
                ].flatten()
                mask = pack(ids != query_ids.to_numpy()[:, None])
                query_idx, row_idx, scores = SlicedIndex(minima, slices).top(
                    _to_matrix(values, len(minima)), mask, k
                )
                yield pa.record_batch(
                    {
                        "query_id": query_ids.take(query_idx),
                        "version": versions.take(query_idx),
                        "vec_id": ids[row_idx],
                        "score": pa.array(map(Decimal, scores), pa.decimal128(38, 0)),
                    }
                )
