"""Re-Pair compression of one shard of token ids (Larsson and Moffat, "Off-line dictionary-based compression", 2000).

Frequent pairs of adjacent symbols are replaced by new symbols until no frequent pair remains. The original algorithm
replaces one pair at a time. Here, each pass replaces every pair occurrence that is more frequent than the two pairs
overlapping it, so the pass can be fully vectorised.
"""

from dataclasses import dataclass

import numpy as np

from readmeter.llm.tasks import offsets, find_runs, splitmix64

# Storing a rule costs three integers, so it only saves space from the fourth occurrence.
MIN_PAIR_COUNT = 4
# Most passes touch few positions. Below this fraction of the sequence, the sparse code paths are faster.
FEW_PLACES = 1 / 32


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols and its production rules. Symbols below ``terminals`` are token ids.

    Nonterminal ``terminals + n`` produces the pair ``rules[n]`` and fully expands to ``lengths[n]`` ids.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, using ``lengths`` to skip symbols outside that range."""
        sizes = np.concatenate([np.ones(self.terminals, np.int64), self.lengths])
        bounds = offsets(sizes[self.sequence])
        is_partial = start > 0 or stop < bounds[-1]
        ids = np.empty(stop - start, np.uint32)
        symbols = self.sequence
        positions = bounds[:-1] - start
        while len(symbols):
            if is_partial:
                in_range = (positions < len(ids)) & (positions + sizes[symbols] > 0)
                symbols = symbols[in_range]
                positions = positions[in_range]
            is_terminal = symbols < self.terminals
            terminal_idx = np.flatnonzero(is_terminal)
            nonterminal_idx = np.flatnonzero(~is_terminal)
            ids[positions[terminal_idx]] = symbols[terminal_idx]
            left, right = self.rules.take(
                symbols[nonterminal_idx] - self.terminals, axis=0
            ).T
            positions = positions[nonterminal_idx]
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + sizes[left]])
        return ids


def compress(ids: np.ndarray, terminals: int) -> Grammar:
    """Compress ``ids`` (all below ``terminals``) until no pair occurs ``MIN_PAIR_COUNT`` times in the sequence."""
    sequence = ids.astype(np.uint32)
    sizes = np.ones(terminals, np.int64)
    rules = [np.empty((0, 2), np.uint32)]
    # An infrequent pair never becomes frequent, so its position is only revisited if a new symbol appears next to it.
    is_active = np.ones(len(sequence), bool)
    while True:
        skipped = _overlapping(sequence, is_active)
        is_active[skipped] = False
        positions, counts = _frequent_pairs(
            *_sorted_pairs(sequence, is_active, len(sizes))
        )
        if not len(counts):
            return Grammar(
                terminals, np.concatenate(rules), sizes[terminals:], sequence
            )
        replaced, rule_counts = _select_pairs(len(sequence), positions, counts)
        first = replaced[offsets(rule_counts)[:-1]]
        rules.append(np.stack([sequence[first], sequence[first + 1]], axis=1))
        sequence[replaced] = np.repeat(
            np.arange(len(sizes), len(sizes) + len(rule_counts), dtype=np.uint32),
            rule_counts,
        )
        sizes = np.concatenate([sizes, sizes[rules[-1]].sum(axis=1)])

        is_active = np.zeros(len(sequence), bool)
        keep_mask = np.ones(len(sequence), bool)
        is_active[positions] = is_active[skipped] = is_active[replaced - 1] = True
        keep_mask[replaced + 1] = False
        indexer = (
            keep_mask
            if len(replaced) < FEW_PLACES * len(sequence)
            else np.flatnonzero(keep_mask)
        )
        sequence = sequence[indexer]
        is_active = is_active[indexer]


def _overlapping(sequence: np.ndarray, is_active: np.ndarray) -> np.ndarray:
    """Return every second active position in each run of identical symbols, where pairs overlap."""
    repeat_positions = np.flatnonzero((sequence[:-1] == sequence[1:]) & is_active[:-1])
    indices = np.arange(len(repeat_positions))
    starts, lengths = find_runs(repeat_positions - indices)
    return repeat_positions[(indices - np.repeat(starts, lengths)) % 2 == 1]


def _sorted_pairs(
    sequence: np.ndarray, is_active: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded pairs at active positions in ascending order, along with their positions."""
    positions = np.flatnonzero(is_active[:-1])
    pairs = np.multiply(sequence.take(positions), num_symbols, dtype=np.int64)
    pairs += sequence[1:].take(positions)
    position_bits = len(sequence).bit_length()
    if (num_symbols * num_symbols).bit_length() + position_bits >= 64:
        order = np.argsort(pairs)
        return pairs[order], positions[order]
    # Sorting pairs and positions packed into one integer is several times faster than argsort.
    pairs <<= position_bits
    pairs |= positions
    pairs.sort()
    np.bitwise_and(pairs, (1 << position_bits) - 1, out=positions)
    pairs >>= position_bits
    return pairs, positions


def _frequent_pairs(
    pairs: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and occurrence counts of the frequent pairs. ``pairs`` must be sorted."""
    lag = MIN_PAIR_COUNT - 1
    matches_at_lag = pairs[lag:] == pairs[:-lag]
    is_frequent = np.zeros(len(pairs), bool)
    for shift in range(MIN_PAIR_COUNT):
        is_frequent[shift : shift + len(matches_at_lag)] |= matches_at_lag
    return positions[is_frequent], find_runs(pairs[is_frequent])[1]


def _select_pairs(
    length: int, positions: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions to replace and the number of replacements per selected pair.

    A pair is replaced where it outranks both neighbours, provided that happens at least ``MIN_PAIR_COUNT`` times.
    Ties are broken pseudo-randomly, so a repeated passage shrinks by a third per pass rather than by one symbol.
    """
    ranks = np.empty(len(counts), np.int32)
    tiebreakers = (splitmix64(np.arange(len(counts), dtype=np.uint64)) >> 40).astype(
        np.int64
    )
    ranks[np.argsort((counts << 24) | tiebreakers)] = np.arange(1, len(counts) + 1)
    rank_at = np.zeros(length + 1, np.int32)
    rank_at[1:][positions] = occurrence_ranks = np.repeat(ranks, counts)
    if len(positions) < FEW_PLACES * length:
        is_local_max = (occurrence_ranks > rank_at.take(positions)) & (
            occurrence_ranks > rank_at[2:].take(positions)
        )
    else:
        is_local_max = (
            (rank_at[1:-1] > rank_at[:-2]) & (rank_at[1:-1] > rank_at[2:])
        ).take(positions)
    rule_counts = np.add.reduceat(is_local_max, offsets(counts)[:-1], dtype=np.int32)
    is_selected = rule_counts >= MIN_PAIR_COUNT
    return (
        positions.compress(is_local_max & np.repeat(is_selected, counts)),
        rule_counts[is_selected],
    )
