"""Distributed training of the ``attention`` model on a full corpus, and full-text scoring with it.

Texts are tokenised into subword ids once. Training sees every token once per epoch and uses federated averaging: in
each of a few phases, every task starts from the same weights and trains on its own partition, and the results are
averaged, weighted by token count (McMahan et al., "Communication-Efficient Learning of Deep Networks", 2017). Only the
weights, whose size is fixed by the config, are collected and broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from readmeter.llm.attention import Adam, Network, WindowPlan, fast_exp
from readmeter.llm.columns import row_key
from readmeter.llm.subwords import get_encoder, broadcast_tokenizer
from readmeter.llm.tasks import (
    Batches,
    map_batches,
    slices,
    limit_batch_size,
    to_binary,
    view_binary,
)
from readmeter.sources.scratch import materialise

SLICE_BYTES = 2**22
SLICE_IDS = 2**20
SCORING_STEP_TOKENS = 2**16
SMOOTHING = 0.1
CLASSES = 32
MODELS_PER_SUM = 8
KEPT_BYTES = 48 * 2**20

# The phases of an epoch, as ranges of hash buckets. Early phases are short because task weights diverge most at first.
LOTS = 16
PHASES = ((0, 1), (1, 4), (4, LOTS))


@dataclass(frozen=True)
class ModelConfig:
    """Model and training hyperparameters.

    The ``max_symbols`` most frequent ids get their own weights. The rest share one out-of-vocabulary symbol, whose
    probability is split in proportion to their counts.
    """

    width: int = 16
    context: int = 32
    stride: int = 24
    max_symbols: int = 8192
    step_tokens: int = 16384
    learning_rate: float = 0.03
    epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.context or self.width < 2:
            raise ValueError(
                "The stride must be from 1 to the context, and the width at least 2."
            )


@dataclass(frozen=True)
class EncodedTexts:
    """Tokenised ``rows`` (``doc_id``, ``row_key``, packed ``ids``). Each text ends in ``end_id``, the highest id."""

    rows: DataFrame
    end_id: int


@dataclass(frozen=True)
class AttentionModel:
    """A network with its weights and vocabulary mapping.

    For each id, ``symbol_of`` gives its network symbol and ``log_shares`` its log probability given that symbol.
    """

    settings: ModelConfig
    symbol_of: np.ndarray
    log_shares: np.ndarray
    network: Network
    weights: np.ndarray


def encode_texts(docs: DataFrame, tokenizer_file: str | None = None) -> EncodedTexts:
    """Tokenise each ``text`` in full and materialise the ids in shared storage.

    Null text is treated as empty, and other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    end_id = get_encoder(tokenizer.value).size

    def encode(batches: Batches) -> Batches:
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, offsets = get_encoder(tokenizer.value).encode(batch["text"], end_id)
            packed = to_binary(ids.astype(np.min_scalar_type(end_id)), offsets)
            yield batch.drop_columns("text").append_column("ids", packed)

    texts = docs.select(col("doc_id").cast("long"), row_key().alias("row_key"), "text")
    with limit_batch_size(docs.sparkSession, SLICE_BYTES):
        return EncodedTexts(
            materialise(
                map_batches(texts, encode, "doc_id long, row_key long, ids binary")
            ),
            end_id,
        )


def train_attention_model(
    training: EncodedTexts, config: ModelConfig = ModelConfig()
) -> AttentionModel:
    """Train on all rows, including duplicates. Empty input gives a uniform distribution over ids."""
    sc = training.rows.sparkSession.sparkContext
    num_partitions = training.rows.rdd.getNumPartitions()
    model = _init_model(_id_counts(training), config)
    for phase, (start, stop) in enumerate(PHASES * config.epochs):
        # Each task trains on about one input partition's worth of text, regardless of corpus size.
        num_tasks = max(
            sc.defaultParallelism, ceil(num_partitions * (stop - start) / LOTS)
        )
        subset = training.rows.filter(
            pmod("row_key", lit(LOTS)).between(start, stop - 1)
        ).select("ids")
        trained = map_batches(
            subset.coalesce(num_tasks),
            partial(_train, sc.broadcast(model), phase),
            "sums binary",
        )
        while num_tasks > 1:
            num_tasks = ceil(num_tasks / MODELS_PER_SUM)
            trained = map_batches(
                trained.repartition(num_tasks), _sum_weights, "sums binary"
            )
        for (packed,) in trained.collect():
            if (sums := np.frombuffer(packed))[0]:
                model = replace(model, weights=(sums[1:] / sums[0]).astype(np.float32))
    return model


def attention_scores(texts: EncodedTexts, model: AttentionModel) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``n_subwords`` and ``score``, the log10 probability of its ids.

    The end-of-text token counts as a subword, so an empty text has one. Empty input gives an empty result.
    """
    shared = texts.rows.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        texts.rows,
        partial(_score, shared),
        "doc_id long, row_key long, n_subwords long, score double",
    )


def _unpack_batches(
    batches: Batches, end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batch slices of about ``SLICE_IDS`` ids, each with its unpacked ids and per-text offsets."""
    id_type = np.min_scalar_type(end_id)
    for batch in slices(batches, "ids", SLICE_IDS * id_type.itemsize):
        yield batch, *view_binary(batch["ids"], id_type)


def _id_counts(texts: EncodedTexts) -> np.ndarray:
    vocab_size = texts.end_id + 1

    def count_ids(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for _, ids, _ in _unpack_batches(batches, vocab_size - 1):
            counts += np.bincount(ids, minlength=vocab_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_batches(
        texts.rows.select("ids"), count_ids, "id long, count long"
    )
    with limit_batch_size(texts.rows.sparkSession, SLICE_BYTES):
        totals = (
            partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
        )
    return np.bincount(totals["id"].to_numpy(), totals["count"].to_numpy(), vocab_size)


def _init_model(counts: np.ndarray, config: ModelConfig) -> AttentionModel:
    num_frequent = min(config.max_symbols, np.count_nonzero(counts), len(counts) - 1)
    symbol_of = np.full(len(counts), num_frequent, np.int32)
    symbol_of[np.argsort(-counts, kind="stable")[:num_frequent]] = np.arange(
        num_frequent
    )
    token_probs = (counts + SMOOTHING) / (counts + SMOOTHING).sum()
    symbol_probs = np.bincount(symbol_of, token_probs)
    # Giving each class an equal sum of sqrt(probability) minimises the expected size of a token's class.
    cumulative_sqrt = np.cumsum(np.sqrt(symbol_probs))
    class_starts = np.searchsorted(
        cumulative_sqrt, cumulative_sqrt[-1] * np.arange(CLASSES) / CLASSES
    )
    network = Network(
        np.unique(np.append(class_starts, num_frequent + 1)),
        config.width,
        config.context,
    )
    weights = network.initial_weights(symbol_probs, config.seed)
    return AttentionModel(
        config,
        symbol_of,
        np.log(token_probs / symbol_probs[symbol_of]),
        network,
        weights,
    )


def _split_minibatches(
    windows: np.ndarray, context: int, step_tokens: int
) -> Iterator[np.ndarray]:
    num_batches = ceil(len(windows) * context / step_tokens)
    return iter(np.array_split(windows, min(num_batches, len(windows))))


def _tune_allocator() -> None:
    """Raise the allocator's trim threshold so each step reuses memory instead of page-faulting it in again.

    glibc malloc returns free memory to the OS once it exceeds twice the largest block freed so far.
    """
    np.empty(KEPT_BYTES // 2, np.uint8)


def _train(shared: Broadcast, phase: int, batches: Batches) -> Batches:
    """Train on one partition and yield its token count, followed by the trained weights scaled by that count."""
    _tune_allocator()
    model = shared.value
    config = shared.value.settings
    optimiser = Adam(model.weights)
    rng = np.random.default_rng([config.seed, phase])
    num_tokens = 0
    for _, ids, offsets in _unpack_batches(batches, len(model.symbol_of) - 1):
        symbols = model.symbol_of.take(ids)
        plan = WindowPlan.over(offsets, config.context, config.context)
        for idx in _split_minibatches(
            rng.permutation(len(plan.starts)), config.context, config.step_tokens
        ):
            gradient = model.network.gradient(
                optimiser.weights, plan.cut(symbols, idx), fast_exp
            )
            optimiser.step(
                gradient, config.learning_rate / (1 + optimiser.steps / 100) ** 0.75
            )
        num_tokens += len(ids)
    yield pa.record_batch(
        {"sums": [(num_tokens * np.append(1.0, optimiser.weights)).tobytes()]}
    )


def _sum_weights(batches: Batches) -> Batches:
    total = sum(
        (np.frombuffer(sums.as_py()) for batch in batches for sums in batch["sums"]),
        np.zeros(1),
    )
    yield pa.record_batch({"sums": [total.tobytes()]})


def _score(shared: Broadcast, batches: Batches) -> Batches:
    _tune_allocator()
    model = shared.value
    config = shared.value.settings
    for batch, ids, offsets in _unpack_batches(batches, len(model.symbol_of) - 1):
        symbols, plan = model.symbol_of.take(ids), WindowPlan.over(
            offsets, config.context, config.stride
        )
        # Batch windows that skip the same positions together, so those positions are never computed.
        order = np.argsort(plan.skipped, kind="stable")
        minibatches = (
            plan.cut(symbols, idx)
            for idx in _split_minibatches(order, config.context, SCORING_STEP_TOKENS)
        )
        log_probs = np.concatenate(
            [
                model.network.log_likelihoods(model.weights, x, exp=fast_exp)
                for x in minibatches
            ]
        )
        totals = np.bincount(plan.owners[order], log_probs) + np.add.reduceat(
            model.log_shares.take(ids), offsets[:-1]
        )
        scored = batch.drop_columns("ids").append_column(
            "n_subwords", pa.array(np.diff(offsets))
        )
        yield scored.append_column("score", pa.array(totals / log(10)))
