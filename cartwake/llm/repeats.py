"""Find all maximal repeats of any period in a text, in roughly O(n log n) time.

A repeat with period p covers two positions that are multiples of p, and the text matches for half a period before or
after them (Main and Lorentz, 1984). Hashing blocks of doubling size tests all such positions at once.
"""

from collections.abc import Iterator

import numpy as np

from cartwake.llm.arrays import ranges
from cartwake.llm.words import mixed


def find_maximal_repeats(text: str) -> list[tuple[int, int, int]]:
    """Return (start, end, smallest period) for each repeat that spans at least two periods and cannot be extended."""
    hashes = mixed(np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64))
    block_size = 1
    repeats, reversed_text = {}, text[::-1]
    for min_period in (1 << power for power in range((len(text) // 2).bit_length())):
        if min_period > 2 * block_size:
            hashes = mixed(mixed(hashes[:-block_size]) + hashes[block_size:])
            block_size = 2 * block_size
        # Skip block pairs inside a known repeat whose period fits in a block: they can only rediscover that repeat.
        repeat_ends = np.zeros(len(text), np.int64)
        for (start, end), period in repeats.items():
            if period <= block_size and end - start > min_period:
                repeat_ends[start] = max(repeat_ends[start], end)
        last_scanned = 0, 0
        for period, pos in _find_candidate_periods(
            hashes, block_size, min_period, np.maximum.accumulate(repeat_ends)
        ):
            if (period, pos + period) > last_scanned:
                start = pos - _common_prefix_length(
                    reversed_text, len(text) - pos - period, period
                )
                last_scanned = period, pos + period + _common_prefix_length(
                    text, pos, period
                )
                if last_scanned[1] - start >= 2 * period:
                    repeats.setdefault((start, last_scanned[1]), period)
    return sorted((*span, period) for span, period in repeats.items())


def _find_candidate_periods(
    hashes: np.ndarray, block_size: int, min_period: int, repeat_ends: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Return (period, position) pairs where a block adjacent to the position recurs one period later.

    Periods lie in [min_period, 2 * min_period), and each position is a multiple of its period.
    """
    periods = np.arange(min_period, min(2 * min_period, len(repeat_ends) // 2 + 1))
    counts = len(repeat_ends) // periods
    periods = np.repeat(periods, counts)
    positions = ranges(0, counts) * periods
    is_candidate = np.zeros(len(periods), bool)
    for block_starts in (positions, positions - block_size):
        left, right = np.clip(
            [block_starts, block_starts + periods], 0, len(hashes) - 1
        )
        is_candidate |= (
            (right - left == periods)
            & (hashes[left] == hashes[right])
            & (repeat_ends[left] < right + block_size)
        )
    return zip(
        periods[is_candidate].tolist(), positions[is_candidate].tolist(), strict=True
    )


def _common_prefix_length(text: str, start: int, distance: int) -> int:
    """Return the length of the longest common prefix of `text[start:]` and `text[start + distance:]`."""
    end, step = start, 1
    while step:
        matches = text[end : end + step] == text[end + distance : end + distance + step]
        end, step = (end + step, 2 * step) if matches else (end, step // 2)
    return end - start
