import gc
import multiprocessing
import random
import re
import resource
import tracemalloc
import zlib
from collections import Counter
from dataclasses import replace
from math import log10
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from readmeter.llm import attention, lm_scoring, queries, unigram
from readmeter.llm.attention import Network, WindowPlan, Windows, fast_exp
from readmeter.llm.lm_scoring import (
    ModelConfig,
    attention_scores,
    encode_texts,
    train_attention_model,
)
from readmeter.llm.tasks import map_batches, offsets, to_binary
from readmeter.llm.unigram import compute_unigram_scores
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    random_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)

NETWORK = Network(np.array([0, 1, 4, 9]), width=5, context=6)


def random_weights():
    return np.random.default_rng(1).normal(
        0, 0.5, len(NETWORK.initial_weights(np.full(9, 1 / 9), 0))
    )


def reference_log_probability(weights, context_ids, target):
    """Compute one token's log probability from the standard formulas, without batching or masking."""
    embedding, position, query_weights, value_weights, class_weights, token_weights = (
        NETWORK.matrices(weights)
    )

    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    inputs = embedding[context_ids] + position[: len(context_ids)]
    hidden = np.append(
        (
            inputs[-1]
            + softmax(inputs @ (inputs[-1] @ query_weights)) @ inputs @ value_weights
        )[:-1],
        1,
    )
    class_id = NETWORK.class_of[target]
    start, end = NETWORK.class_edges[class_id : class_id + 2]
    return np.log(
        softmax(class_weights @ hidden)[class_id]
        * softmax(token_weights[start:end] @ hidden)[target - start]
    )


def reference_unigram_scores(docs, train_docs):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in train_docs for token in tokenize(text))
    total_tokens = counts.total()
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            log10((count + 0.1) / (total_tokens + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), total_tokens, pytest.approx(score, rel=1e-9)


@pytest.mark.parametrize("stride", [1, 4, 6])
def test_sliding_windows_score_each_token_once_with_causal_context(stride):
    rng = np.random.default_rng(stride)
    weights = random_weights()
    sequences = [[*rng.integers(1, 9, length), 0] for length in range(20)]
    plan = WindowPlan.over(
        offsets([len(sequence) for sequence in sequences]), 6, stride
    )
    windows = plan.cut(np.concatenate(sequences), np.arange(len(plan.starts)))
    expected = []
    for sequence in sequences:
        window_starts = [
            next(start for start in range(0, 99, stride) if i < start + 6)
            for i in range(len(sequence))
        ]
        contexts = [
            [0, *sequence][start : i + 1] for i, start in enumerate(window_starts)
        ]
        expected.append(
            sum(
                reference_log_probability(weights, *case)
                for case in zip(contexts, sequence)
            )
        )
    assert np.bincount(
        plan.owners, NETWORK.log_likelihoods(weights, windows)
    ) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    weights = random_weights()
    windows = Windows(*rng.integers(0, 9, (2, 4, 6)), rng.random((4, 6)) < 0.8)
    gradient = np.zeros_like(weights)
    baseline = NETWORK.log_likelihoods(weights, windows, gradient).sum()
    steps = np.eye(len(weights)) * 1e-6
    numerical_gradient = [
        (baseline - NETWORK.log_likelihoods(weights + step, windows).sum()) / 1e-6
        for step in steps
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-3)


@pytest.mark.parametrize("width", [4, 5])
def test_results_are_independent_of_window_block_size(monkeypatch, width):
    rng = np.random.default_rng(6)
    network = replace(NETWORK, width=width)
    weights = rng.normal(0, 0.5, len(network.initial_weights(np.full(9, 1 / 9), 0)))
    windows = Windows(
        *rng.integers(0, 9, (2, 7, 6)), (rng.random((7, 6)) < 0.8) & (np.arange(6) > 1)
    )
    baseline = network.log_likelihoods(weights, windows)
    steps = np.eye(len(weights)) * 1e-6
    numerical_gradient = [
        (baseline - network.log_likelihoods(weights + step, windows)).sum() / 1e-6
        for step in steps
    ]
    monkeypatch.setattr(attention, "BLOCK_WINDOWS", 3)
    gradient = np.zeros_like(weights)
    assert network.log_likelihoods(weights, windows) == pytest.approx(baseline)
    assert network.log_likelihoods(weights, windows, gradient) == pytest.approx(
        baseline
    )
    assert gradient == pytest.approx(numerical_gradient, abs=1e-3)
    assert network.gradient(weights, windows) == pytest.approx(gradient)


def test_training_step_peak_memory_is_bounded():
    model = lm_scoring._init_model(np.ones(1000), ModelConfig())
    shape = (512, 32)
    windows = Windows(
        *np.random.default_rng(7).integers(0, 1000, (2, *shape)), np.ones(shape, bool)
    )
    tracemalloc.start()
    try:
        model.network.log_likelihoods(
            model.weights, windows, np.zeros_like(model.weights), fast_exp
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 16 * 2**20


def test_scoring_does_not_materialize_softmax_for_all_positions():
    model = lm_scoring._init_model(np.ones(8000), ModelConfig())
    shape = (512, 32)
    windows = Windows(
        *np.random.default_rng(8).integers(0, 8000, (2, *shape)), np.ones(shape, bool)
    )
    tracemalloc.start()
    try:
        model.network.log_likelihoods(model.weights, windows, exp=fast_exp)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 8 * 2**20


@pytest.mark.parametrize("block_odds", [1, 40])
def test_results_are_independent_of_softmax_block_size(monkeypatch, block_odds):
    rng = np.random.default_rng(9)
    weights = random_weights().astype(np.float32)
    windows = Windows(*rng.integers(1, 9, (2, 7, 6)), rng.random((7, 6)) < 0.8)
    log_likelihoods = NETWORK.log_likelihoods(weights, windows, np.zeros_like(weights))
    gradient = NETWORK.gradient(weights, windows, fast_exp)
    monkeypatch.setattr(attention, "BLOCK_ODDS", block_odds)
    assert NETWORK.log_likelihoods(weights, windows) == pytest.approx(log_likelihoods)
    assert np.array_equal(NETWORK.gradient(weights, windows, fast_exp), gradient)


@pytest.mark.parametrize(("block_places", "block_odds"), [(1, 1), (5, 40)])
def test_blockwise_gradient_matches_single_block(monkeypatch, block_places, block_odds):
    rng = np.random.default_rng(10)
    weights = random_weights()
    windows = Windows(*rng.integers(0, 9, (2, 7, 6)), rng.random((7, 6)) < 0.8)
    expected_gradient = NETWORK.gradient(weights, windows)
    gradient = np.zeros_like(weights)
    monkeypatch.setattr(attention, "BLOCK_PLACES", block_places)
    monkeypatch.setattr(attention, "BLOCK_ODDS", block_odds)
    log_likelihoods = NETWORK.log_likelihoods(weights, windows, gradient)
    assert log_likelihoods == pytest.approx(NETWORK.log_likelihoods(weights, windows))
    assert gradient == pytest.approx(expected_gradient)


def test_gradient_at_block_size_plus_one_exactly_matches_single_block(monkeypatch):
    rng = np.random.default_rng(11)
    weights = random_weights().astype(np.float32)
    num_positions = attention.BLOCK_PLACES + 1
    loss_mask = np.arange(6 * num_positions).reshape(-1, 6) < num_positions
    batches = [
        Windows(*rng.integers(0, 9, (2, *loss_mask.shape)), loss_mask) for _ in range(5)
    ]
    blockwise_gradients = [NETWORK.gradient(weights, windows) for windows in batches]
    monkeypatch.setattr(attention, "BLOCK_PLACES", num_positions)
    assert np.array_equal(
        [NETWORK.gradient(weights, windows) for windows in batches], blockwise_gradients
    )


def count_shuffled_rows(spark, action):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup("measured")
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        sc._jsc.sc().statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
    )


def test_word_count_does_not_shuffle_one_row_per_word(spark):
    docs_df = table(
        spark,
        [
            (doc_id, " ".join(f"w{doc_id}x{n}" for n in range(2000)))
            for doc_id in range(10)
        ],
    )
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: compute_unigram_scores(docs_df, docs_df).collect()
        )
        < 2000
    )


def test_partial_counts_merge_into_balanced_buckets():
    words = [
        f"{prefix}{i}"
        for prefix in ("é", "words-with-one-long-beginning-")
        for i in range(400)
    ]
    texts = [
        " ".join(words[start::step] * step)
        for start, step in ((0, 1), (1, 2), (300, 3))
    ] + [None]
    partitions = [
        iter([pa.record_batch({"text": pa.array([text], pa.string())})])
        for text in texts
    ]
    packed_counts = pa.Table.from_batches(
        batch
        for partition in partitions
        for batch in unigram._pack_by_bucket(unigram._count_tokens(partition), 4)
    )
    buckets = [
        packed_counts.filter(packed_counts["bucket"].to_numpy() == i).to_batches()
        for i in range(4)
    ]
    merged_batches = [
        batch for bucket in buckets for batch in unigram._merge_counts(reversed(bucket))
    ]
    assert all(150 < batch.num_rows < 250 for batch in merged_batches)
    word_counts = [
        (row["word"], row["count"])
        for batch in merged_batches
        for row in batch.to_pylist()
    ]
    assert sorted(word_counts) == sorted(
        Counter(" ".join(texts[:3]).split() + [unigram.END] * 4).items()
    )


def test_duplicate_rows_do_not_change_scores(spark, monkeypatch):
    monkeypatch.setattr(unigram, "MAX_HEAD_BYTES", 30)
    docs = [(1, "red red red green blue"), (2, "red pink green"), (3, None)]
    scores_df = compute_unigram_scores(
        table(spark, docs * 3 + docs[:1] * 4), table(spark, docs[:1])
    )
    assert sorted(collect_rows(scores_df.drop("row_key"))) == list(
        reference_unigram_scores(docs, docs[:1])
    )


def test_worker_excludes_imported_modules_from_garbage_collection(spark):
    def check_gc_tracking(batches):
        for _ in batches:
            yield pa.record_batch(
                {"searched": [any(obj is np for obj in gc.get_objects())]}
            )

    assert_rows(
        map_batches(spark.range(1), check_gc_tracking, "searched boolean"), [(False,)]
    )


@pytest.mark.parametrize("binary", [pa.binary(), pa.large_binary()])
def test_unpacking_token_ids_is_zero_copy(monkeypatch, binary):
    monkeypatch.setattr(lm_scoring, "SLICE_IDS", 5)
    ids = np.arange(10, dtype=np.uint16)
    batch = pa.record_batch({"ids": to_binary(ids, offsets([1, 4, 2, 3])).cast(binary)})
    slices = list(lm_scoring._unpack_batches([batch[1:]], 300))
    assert [slice_ids.tolist() for _, slice_ids, _ in slices] == [
        [1, 2, 3, 4],
        [5, 6, 7, 8, 9],
    ]
    assert [slice_offsets.tolist() for _, _, slice_offsets in slices] == [
        [0, 4],
        [0, 2, 5],
    ]
    assert all(np.shares_memory(slice_ids, ids) for _, slice_ids, _ in slices)


def test_rare_word_join_sorts_by_hash_only(spark, monkeypatch, large_data_plans):
    monkeypatch.setattr(unigram, "MAX_HEAD_BYTES", 0)
    docs = [(1, "red green red"), (2, "blue red"), (3, None)]
    scores_df = compute_unigram_scores(table(spark, docs), table(spark, docs[:1]))
    sort_keys = re.findall(
        r"Sort \[(.*?)\]", scores_df._jdf.queryExecution().executedPlan().toString()
    )
    assert len(sort_keys) == 2
    assert all(
        re.fullmatch(r"xxhash64\([^)]*\) ASC NULLS FIRST", keys) for keys in sort_keys
    )
    assert sorted(collect_rows(scores_df.drop("row_key"))) == list(
        reference_unigram_scores(docs, docs[:1])
    )


def test_word_join_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", F.length)
    words_df = spark.createDataFrame([("ab",), ("ba",), ("",)], "word string")
    joined_df = words_df.toDF("token").join(
        words_df, unigram._word_join_condition("token", "word")
    )
    assert_rows(joined_df, [("", ""), ("ab", "ab"), ("ba", "ba")])


@pytest.mark.parametrize(("room", "rows"), [(2**20, 4), (0, 6)])
def test_task_preaggregates_word_counts_within_memory_limit(monkeypatch, room, rows):
    monkeypatch.setattr(unigram, "MAX_COUNTED_BYTES", room)
    batches = [
        pa.record_batch({"text": pa.array([text], pa.string())})
        for text in ("a b A", None, "b c")
    ]
    word_counts = pa.Table.from_batches(
        unigram._count_tokens(iter(batches))
    ).to_pydict()
    assert len(word_counts["word"]) == rows
    assert Counter(np.repeat(word_counts["word"], word_counts["count"])) == {
        "a": 2,
        "b": 2,
        "c": 1,
        unigram.END: 3,
    }


def test_fast_exp_approximates_exp():
    exponents = np.linspace(-30, 30, 60_000, dtype=np.float32).reshape(3, -1)
    assert fast_exp(exponents.copy()) == pytest.approx(np.exp(exponents), rel=0.03)


def page_faults_per_training_step(num_steps):
    config = ModelConfig()
    ids = np.random.default_rng(5).integers(
        0, 2000, num_steps * config.step_tokens, np.uint16
    )
    batch = pa.record_batch(
        {"ids": to_binary(ids, offsets([config.step_tokens] * num_steps))}
    )
    broadcast_stub = SimpleNamespace(
        value=lm_scoring._init_model(np.ones(2000), config)
    )
    faults_before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    list(lm_scoring._train(broadcast_stub, 0, [batch]))
    return (
        resource.getrusage(resource.RUSAGE_SELF).ru_minflt - faults_before
    ) / num_steps


def test_training_steps_reuse_memory():
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        assert pool.apply(page_faults_per_training_step, [40]) < 1000


def test_attention_learns_dependencies_beyond_previous_token(spark):
    rng = random.Random(3)
    colours = ["red", "green", "blue", "pink"]

    def make_text(choose_second):
        return " ".join(
            f"{first} is {choose_second(first)} ."
            for first in rng.choices(colours, k=8)
        )

    texts = [make_text(lambda first: first) for _ in range(4020)] + [
        make_text(lambda _: rng.choice(colours)) for _ in range(20)
    ]
    encoded = encode_texts(table(spark, enumerate(texts)))
    train_corpus = replace(encoded, rows=encoded.rows.filter("doc_id < 4000"))
    scores_df = attention_scores(
        encoded,
        train_attention_model(train_corpus, ModelConfig(step_tokens=256, epochs=3)),
    )
    held_out = [
        score for _, score in sorted(collect_rows(scores_df.select("doc_id", "score")))
    ][4000:]
    assert (
        np.mean(held_out[:20])
        > 12 * log10(1 / 4)
        > 16 * log10(1 / 4)
        > np.mean(held_out[20:])
    )


def test_untrained_model_scores_edge_case_rows_with_uniform_distribution(spark):
    docs = [(None, None), (1, ""), (2, "red"), (2, "red"), (3, "red " * 200_000)]
    encoded = encode_texts(
        with_conflicting_columns(table(spark, docs), "ids", "row_key", "score")
    )
    empty_corpus = encode_texts(table(spark, []))
    model = train_attention_model(empty_corpus)
    rows = collect_rows(attention_scores(encoded, model).drop("row_key"))
    assert Counter(row[:2] for row in rows) == Counter(
        [(None, 1), (1, 1), (2, 2), (2, 2), (3, 200_001)]
    )
    assert all(
        score == pytest.approx(-count * log10(encoded.end_id + 1))
        for _, count, score in rows
    )
    assert_rows(attention_scores(empty_corpus, model), [])


@pytest.mark.parametrize(("head_bytes", "trained_on"), [(0, 30), (500, 30), (500, 0)])
def test_unigram_scores_are_exact_regardless_of_broadcast_limit(
    spark, monkeypatch, head_bytes, trained_on
):
    monkeypatch.setattr(unigram, "MAX_HEAD_BYTES", head_bytes)
    rng = random.Random(4)
    texts = [
        None,
        "",
        "\tBA\x0bÉ é\u00a0ba \x1c",
        *(random_text(rng, 40) for _ in range(40)),
        random_text(rng, 50_000),
    ]
    docs = list(enumerate(texts))
    train_docs = docs[:trained_on] * 2
    scores_df = compute_unigram_scores(
        with_conflicting_columns(table(spark, docs + docs[:5]), "word", "tail"),
        table(spark, train_docs),
    )
    assert sorted(collect_rows(scores_df.drop("row_key"))) == list(
        reference_unigram_scores(docs, train_docs)
    )


def test_unigram_scores_and_held_out_perplexity_on_sample_data(spark, data_dir):
    docs = sorted(row[:2] for row in read_parquet_rows(data_dir, "documents"))
    train_docs = [row for row in docs if zlib.crc32(str(row[0]).encode()) % 10]
    rows = sorted(collect_rows(queries.text_likelihoods(spark, data_dir)))
    assert [(row[0], *row[2:6]) for row in rows] == list(
        reference_unigram_scores(docs, train_docs)
    )
    held_out = [row[6:] for row in rows if row[1]]
    assert len(held_out) == len(docs) - len(train_docs)
    # A baseline using only subword frequencies has a perplexity above 300.
    assert (
        10
        ** (-sum(score for score, _ in held_out) / sum(count for _, count in held_out))
        < 100
    )
