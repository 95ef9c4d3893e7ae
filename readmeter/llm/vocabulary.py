"""Incremental dictionary encoding of words within a task.

Arrow's ``dictionary_encode`` and ``index_in`` rebuild their hash table on every call, so the cost of a batch would grow
with the vocabulary. Here it depends only on the words in the batch.
"""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from readmeter.llm.tasks import splitmix64

KEY_BYTES = 16
BLOCK_WORDS = 2**17
LONG_WORD_OVERHEAD = 120
UNKNOWN = -1

_SPACE = ord(" ")
_MASKS = (np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8) * 255).view(np.uint64)
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)


class Words:
    """Texts split into words on ASCII whitespace. ``edges`` holds each text's word offsets; nulls have no words."""

    def __init__(self, texts: pa.Array) -> None:
        padded = pc.binary_join_element_wise(
            "", texts.cast(pa.string()).fill_null(""), " "
        )
        _, offsets, content = padded.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
        data = np.append(
            np.frombuffer(content, np.uint8, offsets[-1]),
            np.full(KEY_BYTES, _SPACE, np.uint8),
        )
        is_space = (data == _SPACE) | (data - ord("\t") <= ord("\r") - ord("\t"))
        self._cuts = np.flatnonzero(is_space[1:] != is_space[:-1])
        self._data = data[1:]
        self.edges = np.searchsorted(self._cuts, offsets) // 2

    def __len__(self) -> int:
        return len(self._cuts) // 2

    def take(self, indices: np.ndarray) -> pa.Array:
        if not len(indices):
            return pa.array([], pa.string())
        buffers = [None, pa.py_buffer(self._cuts), pa.py_buffer(self._data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_string(), len(self._cuts) - 1, buffers
        )
        return words_and_separators.take(2 * indices).cast(pa.string())

    def beginnings(self, block: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's ``KEY_BYTES``-byte prefix as two uint64 values, and the indices of longer words.

        Bytes are XORed so that space maps to zero. Words contain no spaces, so zero padding cannot cause collisions.
        """
        starts = self._cuts[0::2][block]
        lengths = self._cuts[1::2][block] - starts
        windows = np.ndarray(
            len(self._data) - KEY_BYTES + 1, f"V{KEY_BYTES}", self._data, strides=1
        )
        keys = (windows[starts].view(np.uint8) ^ _SPACE).view(np.uint64).reshape(-1, 2)
        keys &= _MASKS.take(lengths, axis=0, mode="clip")
        return keys, np.flatnonzero(lengths > KEY_BYTES)

    def hashes(self) -> np.ndarray:
        """Return a 32-bit hash of each full word, deterministic across processes."""
        keys, long_idx = self.beginnings(slice(None))
        keys[long_idx, 1] = list(
            map(
                zlib.crc32,
                self.take(long_idx).cast(pa.binary()).to_numpy(zero_copy_only=False),
            )
        )
        return splitmix64(keys @ _HASH_MULTIPLIERS).astype(np.uint32)


class Vocabulary:
    """Maps distinct words to sequential IDs from 0. Words are compared in full, so no two share an ID."""

    def __init__(self) -> None:
        self._size = 0
        self._keys = np.zeros((0, 2), np.uint64)
        self._long: dict[bytes, int] = {}
        self.keep_first(0)

    def __len__(self) -> int:
        return self._size

    @property
    def nbytes(self) -> int:
        """Memory used by the stored words in bytes, excluding spare capacity."""
        return self._size * (KEY_BYTES + 2 * self._slots.itemsize) + self._long_bytes

    def find(self, words: Words) -> np.ndarray:
        """Return the ID of each word, or ``UNKNOWN`` if it is not in the vocabulary."""
        return self._numbers(words, adding=False)

    def add(self, words: Words) -> tuple[np.ndarray, pa.Array]:
        """Insert unseen words. Return the ID of each input word, and the newly added words in ID order."""
        old_size = self._size
        ids = self._numbers(words, adding=True)
        new_idx = np.flatnonzero(ids >= old_size)
        index_by_id = np.empty(self._size - old_size, np.int64)
        index_by_id[ids[new_idx] - old_size] = new_idx
        return ids, words.take(index_by_id)

    def keep_first(self, count: int) -> None:
        """Truncate the vocabulary to the words with IDs below ``count``."""
        retained_serials = set(
            self._keys[:count][self._keys[:count, 0] == 0, 1].tolist()
        )
        self._long = {
            word: serial
            for word, serial in self._long.items()
            if serial in retained_serials
        }
        self._long_bytes = sum(map(len, self._long)) + LONG_WORD_OVERHEAD * len(
            self._long
        )
        self._size, self._last_serial = count, max(retained_serials, default=0)
        self._make_room(count)

    def _numbers(self, words: Words, adding: bool) -> np.ndarray:
        ids = np.empty(len(words), np.int32)
        for start in range(0, len(words), BLOCK_WORDS):
            block = slice(start, start + BLOCK_WORDS)
            keys, long_idx = words.beginnings(block)
            # No encoded prefix starts with zero, so a leading zero marks the key as a long word's serial number.
            keys[long_idx, 0], keys[long_idx, 1] = 0, self._serials(
                words.take(start + long_idx), adding
            )
            if adding and self._size + len(keys) >= len(self._keys):
                self._make_room(self._size + len(keys))
            ids[block] = self._look_up(keys, adding)
        return ids

    def _serials(self, words: pa.Array, adding: bool) -> np.ndarray:
        encoded = words.cast(pa.binary()).dictionary_encode()
        distinct = encoded.dictionary.to_pylist()
        for word in distinct:
            if adding and word not in self._long:
                self._long[word] = self._last_serial = self._last_serial + 1
                self._long_bytes += len(word) + LONG_WORD_OVERHEAD
        return np.array([self._long.get(word, 0) for word in distinct], np.uint64).take(
            encoded.indices.to_numpy()
        )

    def _look_up(self, keys: np.ndarray, adding: bool) -> np.ndarray:
        """Look up each key by linear probing, stopping at a match or an empty slot."""
        ids = np.empty(len(keys), np.int32)
        pending = np.arange(len(keys))
        slots = self._homes(keys)
        while len(keys):
            found_ids = self._slots.take(slots)
            if adding and len(empty_idx := np.flatnonzero(found_ids == UNKNOWN)):
                # When several keys collide on an empty slot, the last write wins.
                target_slots = slots[empty_idx]
                self._slots[target_slots] = empty_idx
                new_idx = empty_idx[self._slots[target_slots] == empty_idx]
                self._slots[slots[new_idx]] = np.arange(
                    self._size, self._size + len(new_idx)
                )
                self._keys[self._size : self._size + len(new_idx)] = keys.take(
                    new_idx, axis=0
                )
                self._size += len(new_idx)
                found_ids[empty_idx] = self._slots[target_slots]
            ids[pending] = found_ids
            is_mismatch = (self._keys.take(found_ids, axis=0) != keys).view(
                np.uint16
            ).ravel() != 0
            retry = np.flatnonzero(is_mismatch & (found_ids != UNKNOWN))
            keys = keys.take(retry, axis=0)
            pending = pending[retry]
            slots = (slots[retry] + 1) & (len(self._slots) - 1)
        return ids

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[:, 0] * _HASH_MULTIPLIERS[0] + keys[:, 1] * _HASH_MULTIPLIERS[1]
        return (hashes >> 65 - len(self._slots).bit_length()).view(np.int64)

    def _make_room(self, count: int) -> None:
        """Resize and rehash the table to hold ``count`` words at a load factor below 0.5."""
        keys = self._keys[: self._size]
        capacity = 1 << count.bit_length()
        self._keys, self._slots = np.zeros((capacity, 2), np.uint64), np.full(
            2 * capacity, UNKNOWN, np.int32
        )
        self._keys[: self._size] = keys
        # The last write wins, so insert in reverse: the earliest words tend to be frequent and get their home slots.
        pending = np.arange(self._size)[::-1]
        slots = self._homes(keys[::-1])
        while len(pending):
            is_empty = self._slots[slots] == UNKNOWN
            self._slots[slots[is_empty]] = pending[is_empty]
            retry = np.flatnonzero(self._slots[slots] != pending)
            pending = pending[retry]
            slots = (slots[retry] + 1) % len(self._slots)
