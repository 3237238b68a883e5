"""An FM-index (compressed full-text index) over sequences of word ids, with batched pattern search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and Claude, Navarro and
Ordóñez, "The Wavelet Matrix" (2015).
"""

import numpy as np

from cartwake.llm.arrays import lengths_to_offsets, lengths_to_run_ids, ranges


class WaveletTree:
    """A wavelet matrix of integers below `limit`. Uses two bits per value per level and suits large alphabets."""

    def __init__(self, values: np.ndarray, limit: int):
        self._levels = []
        for bit in reversed(range(int(limit).bit_length())):
            is_set = (values >> bit) & 1 == 1
            bit_words = np.packbits(
                np.pad(is_set, (0, 32 - len(is_set) % 32)), bitorder="little"
            ).view("<u4")
            # Each block stores 32 bits in its low half and the popcount of all preceding bits in its high half.
            rank_blocks = (
                lengths_to_offsets(np.bitwise_count(bit_words))[:-1] << 32
            ) | bit_words
            self._levels.append(
                (bit, rank_blocks, len(is_set) - np.count_nonzero(is_set))
            )
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map `positions` to the leaves of `values`: the leaf offset plus the value's count before the position."""
        for bit, rank_blocks, num_zeros in self._levels:
            ranks = _rank1(rank_blocks, positions)
            positions = np.where(
                (values >> bit) & 1 == 1, num_zeros + ranks, positions - ranks
            )
        return positions

    def any_below(self, limits: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Check whether each interval has a value below its limit. `intervals` is a row of starts and a row of ends."""
        found = np.zeros(len(limits), bool)
        for bit, rank_blocks, num_zeros in self._levels:
            ranks = _rank1(rank_blocks, intervals)
            go_right = (limits >> bit) & 1 == 1
            left = intervals - ranks
            found |= go_right & (left[0] < left[1])
            intervals = np.where(go_right, num_zeros + ranks, left)
        return found


def _rank1(rank_blocks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    block = rank_blocks.take(positions >> 5)
    return (block >> 32) + np.bitwise_count(
        (block & ((1 << (positions & 31)) - 1)).view(np.uint64)
    )


class FMIndex:
    """An index of passages: runs of `symbols` with the given `lengths`, each with an age (e.g. its document's rank).

    Stores only wavelet trees of the Burrows-Wheeler transform and of the suffix ages, not the passages or their suffix
    array.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, ages: np.ndarray):
        # Terminate each passage with a sentinel symbol so that matches cannot cross passage boundaries.
        self._end_mark = int(symbols.max()) + 1
        text = np.insert(symbols, lengths_to_offsets(lengths)[1:], self._end_mark)
        suffix_array = _sort_suffixes(text, int(lengths.max()) + 1)
        self._size = len(text)
        self._age_limit = int(ages.max()) + 1
        self._preceding = WaveletTree(
            text[suffix_array - 1].astype(np.int32), self._end_mark + 1
        )
        self._ages = WaveletTree(
            np.repeat(ages, lengths + 1)[suffix_array].astype(np.int32), self._age_limit
        )
        alphabet = np.arange(self._end_mark + 1)
        self._leaf_to_row = lengths_to_offsets(np.bincount(text))[
            :-1
        ] - self._preceding.descend(alphabet, 0 * alphabet)

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        ages: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest suffix of each `symbols[start:end]` found in a passage with a lower age."""
        match_lengths = np.zeros(len(starts), np.int64)
        ages = np.minimum(ages, self._age_limit)
        active = np.flatnonzero(starts < ends)
        intervals = np.repeat([[0], [self._size]], len(active), axis=1)
        while len(active):
            position = ends[active] - match_lengths[active] - 1
            symbol = np.minimum(symbols[position], self._end_mark)
            intervals = (
                self._preceding.descend(symbol, intervals) + self._leaf_to_row[symbol]
            )
            has_match = (symbol != self._end_mark) & self._ages.any_below(
                ages[active], intervals
            )
            match_lengths[active] += has_match
            can_extend = has_match & (position > starts[active])
            active = active[can_extend]
            intervals = intervals.compress(can_extend, axis=1)
        return match_lengths

    def repeats(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        ages: np.ndarray,
        min_length: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find intervals that cover all matches of at least `min_length` symbols.

        Returns the pattern indices in ascending order, and the start and end offsets within each pattern.
        """
        suffix_lengths = self.matching_statistics(symbols, starts, ends, ages)
        # A fully matched pattern is already covered, so its prefixes need not be searched.
        prefix_counts = np.where(
            suffix_lengths == ends - starts,
            0,
            np.maximum(ends - starts - min_length, 0),
        )
        pattern_ids = lengths_to_run_ids(prefix_counts)
        match_ends = ranges(starts + min_length, prefix_counts)
        lengths = np.concatenate(
            [
                suffix_lengths,
                self.matching_statistics(
                    symbols, starts[pattern_ids], match_ends, ages[pattern_ids]
                ),
            ]
        )
        pattern_ids = np.concatenate([np.arange(len(starts)), pattern_ids])
        match_ends = np.concatenate([ends, match_ends]) - starts[pattern_ids]
        matches = np.flatnonzero(lengths >= min_length)
        matches = matches[np.argsort(pattern_ids[matches], kind="stable")]
        return (
            pattern_ids[matches],
            match_ends[matches] - lengths[matches],
            match_ends[matches],
        )


def _sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array ordered by the first `depth` symbols, since a search never compares more than that."""
    ranks, prefix_length = text, 1
    while True:
        bit_width = int(ranks.max() + 1).bit_length()
        keys = np.zeros(len(text), np.int64)
        for step in range(63 // bit_width):
            shifted_ranks = ranks[step * prefix_length :]
            keys <<= bit_width
            keys[: len(shifted_ranks)] |= shifted_ranks + 1
        prefix_length *= 63 // bit_width
        if prefix_length >= depth:
            return np.argsort(keys)
        ranks = np.unique(keys, return_inverse=True)[1]
