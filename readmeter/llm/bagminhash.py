"""Bags of word shingles and their BagMinHash signatures, for one batch of texts at a time.

See Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets" (2018). Each element has a Poisson process for
every unit of weight, and each point of a process is assigned to a random component of the signature. A component keeps
the earliest point among the units present in the bag. Two bags then match on it with a probability of exactly
their weighted Jaccard similarity: the sum of the minimum counts over the sum of the maximum counts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from readmeter.llm.tasks import offsets, concat_ranges, splitmix64, split_words

_UNSET = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class Bags:
    """Multisets of 64-bit hashes. Bag ``n`` is the sorted ``hashes[edges[n]:edges[n + 1]]``, including duplicates."""

    hashes: np.ndarray
    edges: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        return np.diff(self.edges)

    def take(self, rows: np.ndarray) -> "Bags":
        return Bags(
            self.hashes[concat_ranges(self.edges[rows], self.weights[rows])],
            offsets(self.weights[rows]),
        )

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and count of each distinct element in each bag."""
        is_first = np.ones(len(self.hashes) + 1, bool)
        is_first[1:-1] = self.hashes[1:] != self.hashes[:-1]
        is_first[self.edges] = True
        run_starts = np.flatnonzero(is_first)
        return run_starts[:-1], np.diff(run_starts)

    def numbered(self) -> np.ndarray:
        """Return each hash plus its occurrence index, so that multiset intersection reduces to set intersection."""
        _, counts = self.counted()
        return self.hashes + concat_ranges(np.zeros_like(counts), counts).astype(
            np.uint64
        )


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> Bags:
    """Hash each text's lower-cased word shingles. A text shorter than a shingle has one; a wordless text has none."""
    words, word_edges = split_words(pc.utf8_lower(texts))
    encoded = words.dictionary_encode()
    vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    ).take(encoded.indices.to_numpy())

    # Zero-pad each text so that short texts still form a full shingle.
    padding = shingle_words - 1
    padded = np.insert(word_hashes, np.repeat(word_edges[1:], padding), 0)
    shingles = np.zeros(len(padded) - padding, np.uint64)
    for word_idx in range(shingle_words):
        shingles = splitmix64(shingles + padded[word_idx : word_idx + len(shingles)])
    lengths = np.diff(word_edges)
    weights = np.maximum(lengths - padding, lengths > 0)
    bags = Bags(
        shingles[
            concat_ranges(word_edges[:-1] + padding * np.arange(len(lengths)), weights)
        ],
        offsets(weights),
    )
    for start, end in zip(bags.edges, bags.edges[1:]):
        bags.hashes[start:end].sort()
    return bags


def compute_signatures(bags: Bags, size: int, horizon_scale: float = 1.0) -> np.ndarray:
    """Return a signature of ``size`` 32-bit values for each bag.

    Points are drawn only up to a time horizon by which every component most likely has one, as later points then have
    no effect. The few bags with unset components are retried with twice the ``horizon_scale``, which does not affect
    the signature values.
    """
    horizons = horizon_scale * size * (np.log(size) + 3) / np.maximum(bags.weights, 1)
    minima = np.full(len(horizons) * size, _UNSET)
    rows, seeds, times = _unit_processes(bags, horizons)
    _update_minima(minima, size, rows, seeds, times)
    n_drawn = 0
    while len(rows):
        block_size = n_drawn // 2 + 1
        points = splitmix64(
            seeds
            + splitmix64(np.arange(n_drawn, n_drawn + block_size, dtype=np.uint64))[
                :, None
            ]
        )
        arrivals = times + np.cumsum(_exponential_variates(points), axis=0)
        in_horizon = arrivals <= horizons.take(rows)
        accepted = np.flatnonzero(in_horizon)
        active = np.flatnonzero(in_horizon[-1])
        _update_minima(
            minima,
            size,
            np.tile(rows, block_size).take(accepted),
            points.take(accepted),
            arrivals.take(accepted),
        )
        rows = rows[active]
        seeds = seeds[active]
        times = arrivals[-1, active]
        n_drawn = n_drawn + block_size

    minima = minima.reshape(-1, size)
    signatures = minima.astype(np.uint32)
    incomplete = np.flatnonzero((minima == _UNSET).any(axis=1) & (bags.weights > 0))
    if len(incomplete):
        signatures[incomplete] = compute_signatures(
            bags.take(incomplete), size, 2 * horizon_scale
        )
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one 64-bit key per LSH band for each signature, seeded with the band index."""
    keys = splitmix64(np.arange(n_bands, dtype=np.uint64))
    for row in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = splitmix64(keys ^ row)
    return keys.view(np.int64)


def _unit_processes(
    bags: Bags, horizons: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bag index, seed and first arrival time of each unit of weight with a point within its bag's horizon.

    An element's units are not enumerated individually. The ranges 1 to 2, 2 to 4, 4 to 8 and so on each form one process
    with the sum of their rates. A process is split only if its point is within the horizon: a random bit assigns the
    point to one half, and the other half draws a later arrival. Halves above the element's count are pruned.
    """
    run_starts, counts = bags.counted()
    elements = bags.hashes.take(run_starts)
    rows = np.repeat(
        np.arange(len(horizons)), np.diff(np.searchsorted(run_starts, bags.edges))
    )
    seeds = splitmix64(elements)
    times = _exponential_variates(seeds)
    accepted = np.flatnonzero(times <= horizons.take(rows))
    units = [(rows[accepted], seeds[accepted], times[accepted])]

    repeated = np.flatnonzero(counts > 1)
    n_levels = np.frexp(counts[repeated] - 1)[1]
    element_idx = np.repeat(repeated, n_levels)
    lows = widths = 1 << concat_ranges(np.zeros_like(n_levels), n_levels)
    seeds = splitmix64(elements[element_idx] ^ splitmix64(lows.astype(np.uint64)))
    times = _exponential_variates(seeds) / widths
    while len(element_idx):
        is_active = (lows < counts[element_idx]) & (
            times <= horizons[rows[element_idx]]
        )
        is_unit, needs_split = is_active & (widths == 1), is_active & (widths > 1)
        units.append((rows[element_idx[is_unit]], seeds[is_unit], times[is_unit]))
        element_idx, lows, widths, seeds, times = (
            values[needs_split]
            for values in (element_idx, lows, widths // 2, seeds, times)
        )
        in_upper_half = (seeds & 1).astype(bool)
        child_seeds = splitmix64(seeds)
        sibling_seeds = splitmix64(~seeds)
        lows = np.concatenate(
            [lows + widths * in_upper_half, lows + widths * ~in_upper_half]
        )
        times = np.concatenate(
            [times, times + _exponential_variates(sibling_seeds) / widths]
        )
        element_idx, widths, seeds = (
            np.tile(element_idx, 2),
            np.tile(widths, 2),
            np.concatenate([child_seeds, sibling_seeds]),
        )
    return tuple(np.concatenate(parts) for parts in zip(*units))


def _exponential_variates(seeds: np.ndarray) -> np.ndarray:
    """Derive exponential variates from the upper 48 bits of each seed."""
    return -np.log(((seeds >> 16).view(np.int64) + 0.5) * 2.0**-48)


def _update_minima(
    minima: np.ndarray,
    size: int,
    rows: np.ndarray,
    points: np.ndarray,
    times: np.ndarray,
) -> None:
    """Keep the minimum packed (time, point hash) per component. A point's lowest 16 bits select its component."""
    components = (((points & 0xFFFF) * size) >> 16).view(np.int64)
    entries = (times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32) | (
        points & 0xFFFFFFFF
    )
    np.minimum.at(minima, rows * size + components, entries)
