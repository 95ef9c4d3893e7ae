"""Store a corpus as a single token ID stream in grammar-compressed shards, with random access by document.

A store is a directory of two Parquet tables, so Spark's built-in writer can commit it on any file system:

``shards``
    One row per run of consecutive documents: their ``doc_ids`` and ``doc_lengths``, and a ``grammar.Grammar`` stored
    as ``terminals`` and the binary ``rules``, ``lengths`` and ``sequence``. Each binary value is a one-byte header
    giving the integer width in bytes, followed by the byte planes, least significant first. ``part`` is the ID of the
    partition that wrote the shard, and ``offset`` is the shard's token offset within that partition.
``index``
    The global token offset (``before``) of each ``part``. It is written last, so a store without it is incomplete.
"""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    col,
    crc32,
    length,
    xxhash64,
)

from readmeter.llm.grammar import Grammar, compress
from readmeter.llm.joins import with_prefix_sum
from readmeter.llm.subwords import get_encoder, broadcast_tokenizer
from readmeter.llm.tasks import Batches, map_batches, offsets, slices, to_binary
from readmeter.operators.skew import join_skew_aware
from readmeter.sources.scratch import materialise

SHARD_TEXT_BYTES = 2**22

_SHARD_SCHEMA = (
    "part long, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "terminals long, rules binary, lengths binary, sequence binary"
)

# Rows are about 1 MB each, so Parquet must check the page and row group sizes after every row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


def write_token_shards(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the IDs to a new ``path``, ordered by ``doc_id``.

    Null text is treated as empty, and null document IDs sort last. Duplicate rows are kept; rows sharing a ``doc_id``
    are ordered by text hash. A text that exceeds the shard size gets its own shard. Other columns are ignored, and
    empty input produces an empty store.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)

    def encode_shards(batches: Batches) -> Batches:
        offset = 0
        for batch in slices(batches, "text", shard_text_bytes):
            encoder = get_encoder(tokenizer.value)
            ids, doc_offsets = encoder.encode(batch["text"], end_id)
            grammar = compress(ids, max(encoder.size, end_id + 1))
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, batch.num_rows], batch["doc_id"]
                    ),
                    "doc_lengths": [np.diff(doc_offsets)],
                    "terminals": [grammar.terminals],
                    "rules": [_pack(grammar.rules.ravel())],
                    "lengths": [_pack(grammar.lengths)],
                    "sequence": [_pack(grammar.sequence)],
                }
            )
            offset += len(ids)

    order = [asc_nulls_last("doc_id"), col("text_hash")]
    keyed = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
    )
    shards = map_batches(
        keyed.repartitionByRange(*order).sortWithinPartitions(*order),
        encode_shards,
        _SHARD_SCHEMA,
    )
    bounds = {"first_doc": array_min("doc_ids"), "last_doc": array_max("doc_ids")}
    shards.withColumns(bounds).write.options(**_WRITE_OPTIONS).parquet(f"{path}/shards")

    parts = materialise(
        spark.read.parquet(f"{path}/shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    with_prefix_sum(parts, ["part"], col("n_tokens")).select(
        "part", "before"
    ).write.parquet(f"{path}/index")


def read_token_shards(
    spark: SparkSession, path: str, doc_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset in the stream, and ``ids`` as little-endian 32-bit integers.

    If an inclusive ``doc_range`` is given, shards outside it are pruned and only the requested range is decompressed.
    """
    shards = spark.read.parquet(f"{path}/shards")
    index = spark.read.parquet(f"{path}/index")
    if doc_range:
        shards = shards.filter(
            (col("last_doc") >= doc_range[0]) & (col("first_doc") <= doc_range[1])
        )

    def decode_shards(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _decode(batch.slice(row, 1).to_pylist()[0], doc_range)

    indexed_shards = join_skew_aware(shards, index, ["part"], fact_count=index.count())
    return map_batches(
        indexed_shards, decode_shards, "doc_id long, start long, ids binary"
    )


def token_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Decode the entire store and return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    return read_token_shards(spark, path).select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def _decode(shard: dict, doc_range: tuple[int, int] | None) -> pa.RecordBatch:
    doc_ids = pa.array(shard["doc_ids"], pa.int64())
    start, stop = 0, len(doc_ids)
    if doc_range:
        valid_ids = doc_ids.drop_null().to_numpy()
        start = np.searchsorted(valid_ids, doc_range[0])
        stop = np.searchsorted(valid_ids, doc_range[1], side="right")
    doc_offsets = offsets(shard["doc_lengths"])[start : max(start, stop) + 1]
    rules, lengths, sequence = (
        _unpack(shard[name]) for name in ("rules", "lengths", "sequence")
    )
    ids = Grammar(shard["terminals"], rules.reshape(-1, 2), lengths, sequence).expand(
        doc_offsets[0], doc_offsets[-1]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids[start:stop],
            "start": shard["before"] + shard["offset"] + doc_offsets[:-1],
            "ids": to_binary(
                ids.astype("<u4", copy=False), doc_offsets - doc_offsets[0]
            ),
        }
    )


def _pack(values: np.ndarray) -> bytes:
    width = (int(values.max(initial=1)).bit_length() + 7) // 8
    return bytes([width]) + b"".join(
        (values >> 8 * byte).astype(np.uint8).tobytes() for byte in range(width)
    )


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.split(np.frombuffer(packed, np.uint8)[1:], packed[0])
    return sum(plane.astype(np.uint32) << 8 * byte for byte, plane in enumerate(planes))
