import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from readmeter.llm import subwords
from readmeter.llm.subwords import Encoder
from readmeter.llm.tasks import offsets
from readmeter.llm.vocabulary import BLOCK_WORDS, UNKNOWN, Vocabulary, Words
from tests.llm.test_token_shards import read_tokenizer_file

TEXT_FRAGMENTS = [
    "a",
    "é",
    "\x00",
    "\x08",
    "\x0e",
    "\u00a0",
    "b" * 7,
    "b" * 8,
    "b" * 15,
    " ",
    "\t",
    "\x0b",
    "\r\n",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
)


def assert_ids_match_tokenizer(encoder, tokenizer, texts):
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    ids, text_offsets = encoder.encode(pa.array(texts, pa.string()), 2)
    assert [
        ids[start:end].tolist() for start, end in zip(text_offsets, text_offsets[1:])
    ] == expected


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(st.tuples(TEXTS_STRATEGY, st.integers(0, 20))))
def test_word_ids_are_stable_until_evicted(batches):
    vocabulary, known_words = Vocabulary(), []
    for texts, keep_count in batches:
        words_per_text = [
            [word.decode() for word in (text or "").encode().split()] for text in texts
        ]
        words, flat_words = Words(pa.array(["cut off", *texts])[1:]), [
            word for text_words in words_per_text for word in text_words
        ]
        assert (
            words.edges.tolist()
            == offsets([len(text_words) for text_words in words_per_text]).tolist()
        )
        assert vocabulary.find(words).tolist() == [
            known_words.index(word) if word in known_words else UNKNOWN
            for word in flat_words
        ]
        word_ids, new_words = vocabulary.add(words)
        known_words += new_words.to_pylist()
        assert len(known_words) == len(set(known_words)) == len(vocabulary)
        assert [known_words[word_id] for word_id in word_ids] == flat_words
        known_words = known_words[:keep_count]
        vocabulary.keep_first(len(known_words))


def test_vocabulary_grows_within_single_text():
    words = [f"{i % 150_000}{'x' * (i % 20)}" for i in range(4 * BLOCK_WORDS)]
    word_ids, new_words = Vocabulary().add(
        Words(pa.array([" ".join(words)], pa.large_string()))
    )
    assert len(new_words) == len(set(words))
    assert new_words.take(word_ids).to_pylist() == words


def test_each_normalized_word_is_tokenized_once(monkeypatch):
    encoder = Encoder(read_tokenizer_file())
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    tokenized_words = []
    original_learn = encoder._learn
    monkeypatch.setattr(
        encoder,
        "_learn",
        lambda words: tokenized_words.extend(words.to_pylist())
        or original_learn(words),
    )
    for texts in (
        ["Harbour, harbour", "HARBOUR)."],
        ["harbour). Ships,"],
        ["ships)."],
        [None, " "],
    ):
        assert_ids_match_tokenizer(encoder, tokenizer, texts)
    assert sorted(tokenized_words) == [").", ",", "harbour", "ships"]


@pytest.mark.parametrize("room", [0, 20_000, 2**20])
def test_token_ids_are_independent_of_cache_size(monkeypatch, room):
    monkeypatch.setattr(subwords, "MAX_REMEMBERED_BYTES", room)
    encoder = Encoder(read_tokenizer_file())
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    rng = random.Random(room)
    # Fragments for generating synthetic garbled text.
    fragments = [
        *string.punctuation,
        *"aJsStTÉΣİ " * 6,
        "\u030c",
        "7",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "long" * 4,
    ]
    for _ in range(4):
        assert_ids_match_tokenizer(
            encoder,
            tokenizer,
            ["".join(rng.choices(fragments, k=200)) for _ in range(40)],
        )
        assert encoder._known_words.nbytes + encoder._known_ids.nbytes <= room


@pytest.mark.parametrize("added", [[], ["Harbour"], ["ships!"]])
def test_supports_case_and_punctuation_sensitive_tokenizers(added):
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    if added:
        tokenizer.add_special_tokens(added)
    else:
        tokenizer.normalizer = None
    assert_ids_match_tokenizer(
        Encoder(tokenizer.to_str()),
        tokenizer,
        ["Harbour, harbour HARBOURS ships! Ships!"],
    )
