"""Subword encoding using a tokenizer file from the ``tokenizers`` library."""

import os
import string
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, chain, cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from readmeter.llm.tasks import to_binary, view_binary
from readmeter.llm.vocabulary import Vocabulary, Words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_REMEMBERED_BYTES = 2**25
WORDS_PER_CALL = 200
SEPARATOR = "~"

# The Latin, Greek and Cyrillic letters, and the punctuation that may follow them in a plain word.
LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
STOPS = ".,;:!?"
OTHER_SIGNS = "".join(char for char in string.punctuation if char not in STOPS)

_PROBE = " It's  12.5\tkm,\r\nüber\x0b- -\x0c'll ~ go. "


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Read a tokenizer file on the driver and broadcast it. The default file is read from ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


class _FastWordEncoder:
    """Encodes words made of ``letters`` by calling the tokenizer's model directly. Requires an end-of-word suffix.

    Normalisation and pre-tokenization take longer than the model itself. For plain words they reduce to a
    per-character substitution, using a translation table derived from the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype) -> None:
        def pre_tokenize(text: str) -> list[str]:
            return [
                piece
                for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                    normalise(text)
                )
            ]

        normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.letters = "".join(
            letter for letter in LETTERS if len(pre_tokenize(f"a{letter}a")) == 1
        )
        self.signs = "".join(
            char
            for char in STOPS + OTHER_SIGNS
            if pre_tokenize(f"a{char}") == pre_tokenize(f"a {char}")
        )
        self._ignores_case = pre_tokenize(string.ascii_uppercase) == pre_tokenize(
            string.ascii_lowercase
        )
        self._table = list(map(chr, range(ord(LETTERS[-1]) + 1)))
        for letter in self.letters:
            self._table[ord(letter)] = "".join(pre_tokenize(letter))
        self._unchanged = "".join(
            letter for letter in self.letters if self._table[ord(letter)] == letter
        )
        self._model = tokenizer.model
        self._id_type = id_type
        tokens = (
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(tokenizer.get_vocab_size())
        )
        suffix = tokenizer.model.end_of_word_suffix
        self._is_last = np.array([token.endswith(suffix) for token in tokens])

    def accepts(self, words: pa.Array) -> np.ndarray:
        return pc.binary_length(pc.utf8_ltrim(words, self.letters)).to_numpy() == 0

    def respell(self, words: pa.Array) -> pa.Array:
        """Normalise words without changing their ids, so variants share a cache entry: "Word," becomes "word ,"."""
        stems = pc.ascii_rtrim(words, self.signs)
        suffixes = pc.utf8_ltrim(words, self.letters)
        separated = pc.binary_join_element_wise(
            pc.ascii_lower(stems) if self._ignores_case else stems, suffixes, " "
        )
        return pc.if_else(
            pc.equal(pc.ascii_ltrim(suffixes, self.signs), ""), separated, words
        )

    def encode(self, words: Sequence[str]) -> pa.Array:
        pieces = (
            word.translate(self._table) if word.lstrip(self._unchanged) else word
            for word in words
        )
        ids = np.array(
            [
                token.id
                for tokens in map(self._model.tokenize, pieces)
                for token in tokens
            ],
            self._id_type,
        )
        return to_binary(ids, np.append(0, np.flatnonzero(self._is_last[ids]) + 1))


class Encoder:
    """Produces the same token ids as running the tokenizer on whole texts, without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently. It is then called only for words missing from
    the per-process cache, which is over ten times faster on prose. Each word's ids are cached as one binary value.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        self._id_type = np.min_scalar_type(
            max(self._tokenizer.get_vocab().values(), default=0)
        )
        self._separator = self._ids(SEPARATOR)
        per_word_ids = list(chain.from_iterable(map(self._ids, _PROBE.split())))
        self.by_word = len(self._separator) == 1 and self._ids(_PROBE) == per_word_ids
        self._known_words = Vocabulary()
        self._known_ids = pa.array([], pa.binary())
        self._plain = self._checked_shortcut()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts, each followed by ``end_id``, and their offsets. Null counts as empty."""
        packed = (
            self._recall(Words(texts))
            if self.by_word
            else self._each(texts.fill_null("").to_pylist())
        )
        ids, offsets = view_binary(packed, self._id_type)
        return np.insert(
            ids.astype(np.uint32), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _recall(self, words: Words) -> pa.Array:
        """Encode each text via the cache. Eviction drops the newest words, as frequent words tend to appear early."""
        word_indices, new_words = self._known_words.add(words)
        if len(new_words):
            self._known_ids = pa.concat_arrays(
                [self._known_ids, self._compose(new_words)]
            )
        ids = _pack_binary(self._known_ids.take(word_indices), words.edges)
        while self._known_words.nbytes + self._known_ids.nbytes > MAX_REMEMBERED_BYTES:
            self._known_words.keep_first(len(self._known_words) * 3 // 4)
            self._known_ids = self._known_ids[: len(self._known_words)]
        return ids

    def _compose(self, new_words: pa.Array) -> pa.Array:
        """Return the token ids of the newly indexed words, followed by those of any unseen parts they split into."""
        cache_size = len(self._known_ids)
        normalised = Words(self._plain.respell(new_words) if self._plain else new_words)
        part_indices, new_parts = self._known_words.add(normalised)
        is_new = part_indices >= cache_size
        cache_misses = np.flatnonzero(np.bincount(part_indices[is_new] - cache_size))
        order, encoded = self._learn(
            pa.concat_arrays([new_words, new_parts]).take(cache_misses)
        )
        positions = np.empty(len(new_words) + len(new_parts), np.int32)
        positions[cache_misses[order]] = cache_size + np.arange(len(cache_misses))
        part_indices[is_new] = positions[part_indices[is_new] - cache_size]
        all_ids = pa.concat_arrays([self._known_ids, *encoded])
        return pa.concat_arrays(
            [
                _pack_binary(all_ids.take(part_indices), normalised.edges),
                all_ids.take(positions[len(new_words) :]),
            ]
        )

    def _learn(self, words: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
        """Encode words, returning a permutation that puts plain words first and the token ids in that order."""
        texts = words.to_numpy(zero_copy_only=False)
        is_plain = np.zeros(len(words), bool)
        ids = []
        if self._plain:
            is_plain = self._plain.accepts(words)
            ids.append(self._plain.encode(texts[is_plain].tolist()))
        ids += map(self._together, batched(texts[~is_plain], WORDS_PER_CALL))
        return np.argsort(~is_plain, kind="stable"), ids

    def _checked_shortcut(self) -> _FastWordEncoder | None:
        """Return the fast-path encoder if it matches the tokenizer on every letter and punctuation mark, else None."""
        if not (
            self._tokenizer.pre_tokenizer
            and getattr(self._tokenizer.model, "end_of_word_suffix", None)
        ):
            return None
        fast_encoder = _FastWordEncoder(self._tokenizer, self._id_type)
        # Added tokens are matched first, so the fast path is unsafe if one could occur inside a plain word.
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not all(
            token.content.lstrip(fast_encoder.letters).lstrip(fast_encoder.signs)
            for token in added_tokens
        ):
            return None
        stems = [f"{letter}a{letter}" for letter in fast_encoder.letters]
        samples = [
            stem + suffix
            for stem, suffix in zip(
                stems, cycle(["", *fast_encoder.signs, fast_encoder.signs])
            )
        ]
        normalised = fast_encoder.respell(pa.array(samples, pa.string())).to_pylist()
        ids_match = fast_encoder.encode(stems) == self._each(stems) and self._each(
            normalised
        ) == self._each(samples)
        return fast_encoder if ids_match else None

    def _together(self, words: Sequence[str]) -> pa.Array:
        """Encode separator-delimited words in one call. Fall back to per-word calls if any yields the separator id."""
        ids = np.array(self._ids(f" {SEPARATOR} ".join((*words, ""))), self._id_type)
        is_separator = ids == self._separator[0]
        separator_positions = np.flatnonzero(is_separator)
        if len(separator_positions) != len(words):
            return self._each(words)
        return to_binary(
            ids[~is_separator],
            np.append(0, separator_positions - np.arange(len(words))),
        )

    def _each(self, texts: Sequence[str]) -> pa.Array:
        return pa.array(
            [np.array(self._ids(text), self._id_type).tobytes() for text in texts],
            pa.binary(),
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _pack_binary(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each segment of ``values`` into one binary value. The array must start at buffer offset zero."""
    _, offset_buffer, data_buffer = values.buffers()
    return to_binary(
        np.frombuffer(data_buffer, np.uint8),
        np.frombuffer(offset_buffer, np.int32, len(values) + 1)[offsets],
    )


@lru_cache(maxsize=1)
def get_encoder(tokenizer_json: str) -> Encoder:
    """Return the per-process encoder, whose word cache persists across tasks."""
    return Encoder(tokenizer_json)
