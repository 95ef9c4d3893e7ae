"""A bit-sliced index over one block of integer vectors.

See Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001). A slice is a bitmap with one bit of one
attribute for all rows. Inner products are computed by adding slices with AND, OR and XOR, 64 rows per machine word,
and the top-k rows are selected directly from the slices of the sum. Only their scores are decoded to integers.
"""

from dataclasses import dataclass

import numpy as np


def pack(bits: np.ndarray) -> np.ndarray:
    """Pack bits into bitmaps of 64-bit words along the last axis."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(bits, padding), axis=-1, bitorder="little")
    ).view("<u8")


def unpack(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


@dataclass(frozen=True)
class SlicedIndex:
    """A bit-sliced index. ``slices[bit, attribute]`` holds that bit of each row's offset from ``minima[attribute]``."""

    minima: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "SlicedIndex":
        minima = vectors.min(axis=0)
        deltas = np.ascontiguousarray((vectors - minima).T)
        bits = range(int(deltas.max(initial=1)).bit_length())
        return cls(minima, np.stack([pack((deltas & (1 << bit)) != 0) for bit in bits]))

    def top(
        self, queries: np.ndarray, allowed: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Return the query, row and exact score of each query's top ``k`` ``allowed`` rows. Earlier rows win ties."""
        sums = self._products(queries)
        confirmed, tied = np.zeros_like(allowed), allowed
        for digit in sums[::-1]:
            candidates = confirmed | (tied & digit)
            within_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) <= k
            confirmed = np.where(within_k, candidates, confirmed)
            tied = tied & np.where(within_k, ~digit, digit)

        # Rows that are still tied have identical scores, so fill the remaining slots in row order.
        selected = unpack(confirmed)
        for selected_mask, tied_mask in zip(selected, unpack(tied)):
            selected_mask[
                np.flatnonzero(tied_mask)[: k - np.count_nonzero(selected_mask)]
            ] = True
        query_idx, rows = np.nonzero(selected)
        digits = (sums[:, query_idx, rows // 64] >> (rows % 64).astype(np.uint64)) & 1
        scores = np.array(
            [1 << bit for bit in range(len(sums))], object
        ) @ digits.astype(object)
        exact_queries = queries.astype(object)
        constants = exact_queries @ self.minima.astype(object) + np.minimum(
            exact_queries, 0
        ).sum(axis=1) * (2 ** len(self.slices) - 1)
        return query_idx, rows, list(scores + constants[query_idx])

    def _products(self, queries: np.ndarray) -> np.ndarray:
        """Return the slices, lowest bit first, of each query's inner product with every row, up to a per-query constant.

        Each set bit of a query's component adds the attribute's slices, shifted by the bit position. A negative
        component adds their complement.
        """
        n_bits, n_attributes, n_words = self.slices.shape
        addends = np.concatenate(
            [self.slices, ~self.slices, np.zeros((n_bits, 1, n_words), np.uint64)],
            axis=1,
        )
        addend_idx = np.arange(n_attributes) + n_attributes * (queries < 0)
        magnitudes = np.abs(queries)
        idx_by_shift = []
        for shift in range(int(magnitudes.max(initial=1)).bit_length()):
            is_set = (magnitudes >> shift) & 1 == 1
            idx_by_shift.append(
                np.sort(np.where(is_set, addend_idx, 2 * n_attributes), axis=1).T[
                    : is_set.sum(axis=1).max()
                ]
            )

        digits = []
        carries = np.zeros((0, len(queries), n_words), np.uint64)
        while len(digits) < n_bits + len(idx_by_shift) - 1 or len(carries):
            bit = len(digits)
            column = [
                addends[bit - shift][idx]
                for shift, idx in enumerate(idx_by_shift)
                if 0 <= bit - shift < n_bits
            ]
            digit, carries = _carry_save_add(np.concatenate([carries, *column]))
            digits.append(digit)
        return np.stack(digits)


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the bitmaps of one bit position, three at a time. Return the sum bit and the next position's carries."""
    carries = [bitmaps[:0]]
    while len(bitmaps) > 2:
        third = len(bitmaps) // 3
        a = bitmaps[:third]
        b = bitmaps[third : 2 * third]
        c = bitmaps[2 * third : 3 * third]
        partial_sum = a ^ b
        carries.append((a & b) | (partial_sum & c))
        c ^= partial_sum
        bitmaps = bitmaps[2 * third :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps), np.concatenate(carries)
