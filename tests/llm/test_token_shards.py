import os
import random
import tracemalloc
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from readmeter.llm import queries
from readmeter.llm.grammar import MIN_PAIR_COUNT, compress
from readmeter.llm.subwords import DEFAULT_TOKENIZER, LETTERS, STOPS, Encoder
from readmeter.llm.token_shards import read_token_shards, write_token_shards
from readmeter.session import override_config
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    random_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "~",
    "a ~ b~",
    "It'S 42\u00a0°C\x1c!",
    "e \u0301 ΟΔΟΣ İ 😀\x00",
]
EDGE_CASE_TEXTS += ["x<|endoftext|> y", "z" * 9000]


def read_tokenizer_file(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def expected_token_stream(docs):
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    start = 0
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, start, np.array(ids, "<u4").tobytes()
        start += len(ids)


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=6), st.integers(1, 30))),
    st.data(),
)
def test_grammar_expands_any_range_to_original_ids(phrase_counts, data):
    ids = np.array(
        [symbol for phrase, count in phrase_counts for symbol in phrase * count],
        np.uint32,
    )
    grammar = compress(ids, 4)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert np.array_equal(grammar.expand(0, len(ids)), ids)
    assert np.array_equal(grammar.expand(start, stop), ids[start:stop])
    assert all(
        count < MIN_PAIR_COUNT
        for (a, b), count in Counter(pairwise(grammar.sequence)).items()
        if a != b
    )


def test_repeated_sequences_compress_to_nested_rules():
    passage = np.random.default_rng(0).integers(0, 50_000, 3000)
    for ids in (np.tile(passage, 8), np.zeros(100_001, int)):
        grammar = compress(ids, 50_000)
        assert len(grammar.sequence) < 40
        assert np.array_equal(grammar.expand(0, len(ids)), ids)


def test_compression_peak_memory_is_bounded():
    ids = (np.random.default_rng(1).zipf(1.3, 300_000) % 50_000).astype(np.uint32)
    tracemalloc.start()
    try:
        grammar = compress(ids, 50_000)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(grammar.expand(0, len(ids)), ids)
    assert all(
        count < MIN_PAIR_COUNT
        for (a, b), count in Counter(pairwise(grammar.sequence)).items()
        if a != b
    )
    assert peak_bytes / len(ids) < 42


@pytest.mark.parametrize(
    ("name", "by_word"), [(DEFAULT_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_cached_word_ids_match_full_text_tokenization(name, by_word):
    encoder = Encoder(read_tokenizer_file(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))
    rng = random.Random(1)
    assert encoder.by_word == by_word
    for _ in range(3):
        texts = [
            *EDGE_CASE_TEXTS,
            *(
                "".join(rng.choices("ab'sT1.~é\u0301\u2003\x85 \t\n\x0b", k=60))
                for _ in range(40)
            ),
        ]
        ids, offsets = encoder.encode(
            pa.array(["cut off", *texts, random_text(rng, 900)])[1:], 2
        )
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert ids[start:end].tolist() == [
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                2,
            ]


def test_plain_word_fast_path_matches_tokenizer():
    encoder = Encoder(read_tokenizer_file())
    rng = random.Random(3)
    words = [
        "".join(rng.choices([*LETTERS, *"aeiouST" * 99], k=rng.randint(1, 7)))
        for _ in range(30_000)
    ]
    text = " ".join(
        word + "".join(rng.choices(STOPS, k=rng.randrange(3))) for word in words
    )
    assert encoder._plain is not None
    assert (
        encoder.encode(pa.array([text]), 2)[0].astype("<u4").tobytes()
        == next(expected_token_stream([(1, text)]))[2]
    )


def test_edge_case_rows_round_trip_in_order_and_by_range(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 60_000),
        *(random_text(rng, 80) for _ in range(60)),
    ]
    docs = (
        [(3 * i - 20, text) for i, text in enumerate(texts)]
        + [(500, "twice")] * 2
        + [(None, "no id")]
    )
    shuffled_df = with_conflicting_columns(
        table(spark, rng.sample(docs, len(docs))), "text_hash", "part", "ids"
    )
    with override_config(spark, {"spark.sql.adaptive.enabled": "false"}):
        write_token_shards(shuffled_df, str(tmp_path), 2, shard_text_bytes=4000)
    assert spark.read.parquet(f"{tmp_path}/index").count() == 3
    expected = list(expected_token_stream(docs))
    assert_rows(read_token_shards(spark, str(tmp_path)), expected)
    for min_id, max_id in ((41, 100), (47, 48)):
        expected_in_range = [row for row in expected[:-1] if min_id <= row[0] <= max_id]
        assert_rows(
            read_token_shards(spark, str(tmp_path), (min_id, max_id)), expected_in_range
        )


def test_empty_table_round_trips(spark, tmp_path):
    write_token_shards(table(spark, []), str(tmp_path), 2)
    assert_rows(read_token_shards(spark, str(tmp_path)), [])


def test_token_stream_query_matches_tokenizer(spark, data_dir):
    stream = expected_token_stream(
        sorted(row[:2] for row in read_parquet_rows(data_dir, "documents"))
    )
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids)) for doc_id, start, ids in stream
    ]
    assert sorted(collect_rows(queries.token_stream(spark, data_dir))) == expected
