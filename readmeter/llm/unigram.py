"""An exact word-level unigram model, used as a baseline for language model scores.

The vocabulary grows with the corpus, so it is kept as a DataFrame. Only the head (the most frequent words, up to a
fixed byte limit) is broadcast. It covers most tokens and all hot keys; the long tail is looked up with a join.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    xxhash64,
)

from readmeter.llm.columns import row_key
from readmeter.llm.tasks import (
    Batches,
    from_binary,
    map_batches,
    offsets,
    find_runs,
    slices,
    limit_batch_size,
    to_binary,
)
from readmeter.llm.vocabulary import UNKNOWN, Vocabulary, Words
from readmeter.session import override_config
from readmeter.sources.scratch import materialise

SMOOTHING = 0.1
SLICE_BYTES = 2**23
MAX_HEAD_BYTES = 2**24
MAX_COUNTED_BYTES = 2**25
ENTRY_BYTES = 12
LEVELS_PER_DOUBLING = 4
BUCKETS_PER_PARTITION = 4

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END = ""


def compute_unigram_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` per distinct ``doc_id`` and ``row_key``.

    ``text`` is ASCII-lowercased and split on ASCII whitespace, and an end token is appended. The score is the sum of
    log10((c + 0.1) / (N + 0.1 * (V + 1))) over the tokens, where ``training`` has N tokens, V distinct tokens and c
    occurrences of the scored token. Null text is treated as empty, and training rows are not deduplicated. Other
    columns are ignored, and either input may be empty.
    """
    with limit_batch_size(training.sparkSession, SLICE_BYTES):
        counts = materialise(_word_counts(training))
    count = col("count")
    level = floor(log2("count") * LEVELS_PER_DOUBLING)
    aggregates = [F.sum(count), F.count("*"), F.sum(octet_length("word") + ENTRY_BYTES)]
    train_tokens = 0
    vocab_size = 0
    total_bytes = 0
    max_tail_level = -1
    for level_id, *stats in sorted(
        counts.groupBy(level).agg(*aggregates).collect(), reverse=True
    ):
        train_tokens = train_tokens + stats[0]
        vocab_size = vocab_size + stats[1]
        total_bytes = total_bytes + stats[2]
        if total_bytes > MAX_HEAD_BYTES:
            max_tail_level = max(max_tail_level, level_id)
    head = docs.sparkSession.sparkContext.broadcast(
        _build_vocabulary(counts.filter(level > max_tail_level).toArrow())
    )

    texts = docs.select(col("doc_id").cast("long"), row_key().alias("row_key"), "text")
    schema = "doc_id long, row_key long, n_tokens long, n_known long, gain double, tail array<string>"
    with limit_batch_size(docs.sparkSession, SLICE_BYTES):
        head_scores = materialise(map_batches(texts, partial(_look_up, head), schema))
    tail = head_scores.select("doc_id", "row_key", explode("tail").alias("token"))
    tail = tail.join(
        counts.filter(level <= max_tail_level), _word_join_condition("token", "word")
    ).select(
        "doc_id",
        "row_key",
        lit(1).alias("n_known"),
        log10(1 + count / SMOOTHING).alias("gain"),
    )
    oov_log_prob = float(
        np.log10(SMOOTHING / (train_tokens + SMOOTHING * (vocab_size + 1)))
    )
    # Duplicate rows contribute equally to the sums, so dividing by their count avoids a deduplication shuffle.
    sums = [F.sum(name).alias(name) for name in ("n_tokens", "n_known", "gain")]
    n_tokens, n_known = (
        expr(f"{name} div copies").alias(name) for name in ("n_tokens", "n_known")
    )
    return (
        head_scores.drop("tail")
        .unionByName(tail, allowMissingColumns=True)
        .groupBy("doc_id", "row_key")
        .agg(*sums, F.count("n_tokens").alias("copies"))
        .select(
            "doc_id",
            "row_key",
            n_tokens,
            n_known,
            lit(train_tokens).cast("long").alias("train_tokens"),
            (n_tokens * oov_log_prob + col("gain") / col("copies")).alias("base_score"),
        )
    )


def _word_counts(training: DataFrame) -> DataFrame:
    """Return each distinct token as ``word``, with its ``count``.

    Shuffle cost scales with row count, so each task packs its counts into one row per hash bucket. There are at least
    as many buckets as tasks, so a bucket receives at most about one task's worth of data.
    """
    spark = training.sparkSession
    # With AQE enabled, getting the partition count would execute the plan's shuffles.
    with override_config(spark, {"spark.sql.adaptive.enabled": "false"}):
        n_tasks = training.select("text").rdd.getNumPartitions()
    n_buckets = max(
        n_tasks,
        BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    schema = "bucket long, content binary, lengths binary, counts binary"
    packed = map_batches(
        training.select("text"),
        lambda batches: _pack_by_bucket(_count_tokens(batches), n_buckets),
        schema,
    )
    return packed.groupBy("bucket").applyInArrow(
        _merge_counts, "word string, count long"
    )


def _word_join_condition(left: str, right: str) -> Column:
    """Build an equality condition whose only join key is a hash, so Spark can radix sort instead of comparing strings.

    The full words are still compared, using a range predicate because ``==`` would make them join keys too.
    """
    return (xxhash64(left) == xxhash64(right)) & col(left).between(
        col(right), col(right)
    )


def _count_tokens(batches: Batches) -> Batches:
    """Yield a task's partial token counts. A token is emitted again only after the memory limit forces a flush."""
    remaining = slices(batches, "text", SLICE_BYTES)
    while True:
        vocabulary, distinct, counts, n_texts = (
            Vocabulary(),
            [],
            np.zeros(0, np.int64),
            0,
        )
        for batch in remaining:
            ids, new_words = vocabulary.add(Words(pc.ascii_lower(batch["text"])))
            distinct.append(new_words)
            counts = np.pad(counts, (0, len(new_words))) + np.bincount(
                ids, minlength=len(vocabulary)
            )
            n_texts += batch.num_rows
            if (
                vocabulary.nbytes
                + counts.nbytes
                + sum(words.nbytes for words in distinct)
                > MAX_COUNTED_BYTES
            ):
                break
        if not n_texts:
            return
        tokens = pa.concat_arrays([*distinct, pa.array([END])])
        yield pa.record_batch({"word": tokens, "count": np.append(counts, n_texts)})


def _pack_by_bucket(token_counts: Batches, n_buckets: int) -> Batches:
    """Pack each batch into one row per hash bucket, holding the concatenated token bytes, lengths and counts."""
    for batch in token_counts:
        words = Words(batch["word"])
        bucket_ids = np.zeros(batch.num_rows, np.min_scalar_type(n_buckets))
        bucket_ids[np.diff(words.edges) > 0] = words.hashes() % n_buckets
        order = np.argsort(bucket_ids, kind="stable")
        tokens, (run_starts, run_lengths) = batch["word"].take(order), find_runs(
            bucket_ids.take(order)
        )
        lengths = pc.binary_length(tokens).to_numpy()
        bucket_offsets = offsets(run_lengths)
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[run_starts]].astype(np.int64),
                "content": to_binary(
                    np.frombuffer(tokens.buffers()[2], np.uint8),
                    offsets(lengths)[bucket_offsets],
                ),
                "lengths": to_binary(lengths, bucket_offsets),
                "counts": to_binary(
                    batch["count"].to_numpy().take(order), bucket_offsets
                ),
            }
        )


def _merge_counts(packed_counts: Batches) -> Batches:
    """Merge a bucket's packed partial counts into a total for each distinct token."""
    distinct = pa.array([], pa.binary())
    totals = np.zeros(0, np.int64)
    for batch in packed_counts:
        content, _ = from_binary(batch["content"], np.uint8)
        lengths, _ = from_binary(batch["lengths"], np.int32)
        counts, _ = from_binary(batch["counts"], np.int64)
        # Dictionary encoding assigns IDs in order of first appearance, so existing tokens keep their IDs.
        encoded = pa.concat_arrays(
            [distinct, to_binary(content, offsets(lengths))]
        ).dictionary_encode()
        ids = encoded.indices.to_numpy()[len(distinct) :]
        distinct = encoded.dictionary
        totals = np.pad(totals, (0, len(distinct) - len(totals)))
        np.add.at(totals, ids, counts)
    yield pa.record_batch({"word": distinct.view(pa.string()), "count": totals})


def _build_vocabulary(head: pa.Table) -> tuple[Vocabulary, np.ndarray]:
    """Build the head vocabulary and its counts by ID. The last two counts are for ``END`` and ``UNKNOWN`` (zero)."""
    # Insert the most frequent words first, since earlier entries are the fastest to look up.
    head = head.sort_by([("count", "descending")])
    vocabulary = Vocabulary()
    is_end = pc.equal(head["word"], END).to_numpy()
    ids, _ = vocabulary.add(Words(head["word"].combine_chunks()))
    counts = np.zeros(len(vocabulary) + 2, np.int64)
    head_counts = head["count"].to_numpy()
    counts[ids], counts[len(vocabulary)] = (
        head_counts[~is_end],
        head_counts[is_end].sum(),
    )
    return vocabulary, counts


def _look_up(head: Broadcast, batches: Batches) -> Batches:
    """Yield each text's ``gain`` from head words, relative to an all-unknown text, and its other words as ``tail``."""
    vocabulary, counts = head.value
    end_id = len(vocabulary)
    gains = np.log10(1 + counts / SMOOTHING)
    for batch in slices(batches, "text", SLICE_BYTES):
        words = Words(pc.ascii_lower(batch["text"]))
        ids = vocabulary.find(words)
        missing = np.flatnonzero(ids == UNKNOWN)
        tail = words.take(missing)
        tail_offsets = np.searchsorted(missing, words.edges)
        if not counts[end_id]:
            indices, tail_offsets = _append_end_token(
                np.arange(len(tail)), tail_offsets, len(tail)
            )
            tail = pa.concat_arrays([tail, pa.array([END])]).take(indices)
        ids, doc_offsets = _append_end_token(ids, words.edges, end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "n_tokens": np.diff(doc_offsets),
                "n_known": np.diff(doc_offsets - tail_offsets),
                "gain": np.add.reduceat(gains.take(ids), doc_offsets[:-1]),
                "tail": pa.ListArray.from_arrays(tail_offsets.astype(np.int32), tail),
            }
        )


def _append_end_token(
    ids: np.ndarray, doc_offsets: np.ndarray, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append the token ID ``end`` to each text and return the updated IDs and offsets."""
    return np.insert(ids, doc_offsets[1:], end), doc_offsets + np.arange(
        len(doc_offsets)
    )
