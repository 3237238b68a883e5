"""Index the lines, words or characters of texts using content-defined chunking and cached chunk summaries.

A rolling hash over the last few bytes picks chunk boundaries, so a passage is split the same way regardless of its
position (Xia et al., "FastCDC", 2016). The end offsets of each chunk's *units* are cached, keyed by the chunk's bytes.
A unit is located through prefix sums of the per-chunk counts, so only the chunk that contains it is inspected.
"""

import re
from bisect import bisect_left
from collections import OrderedDict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa

from cartwake.llm.arrays import to_byte_buffer

# A chunk ends at the first candidate boundary past the minimum size. Candidates are 256 bytes apart on average.
MIN_CHUNK_BYTES, MAX_CHUNK_BYTES = 64, 2_048
CACHE_BYTES = 16 << 20

# Gear hash: each byte maps to a random value that is shifted left once per later byte, giving a 16-byte window.
_GEAR = np.random.PCG64(0).random_raw(256).astype(np.uint16)
_WINDOW, _MARK_BELOW = 16, 1 << 8
_BYTES_PER_STEP = 1 << 18
# Approximate Python memory overhead per cache entry (excluding the chunk itself) and per stored end offset.
_ENTRY_BYTES, _END_BYTES = 250, 40
_SPACE = re.compile(r"\s+")

# A line includes its line feed, and a word its trailing whitespace. A text's leading whitespace counts as a word.
Unit = Literal["line", "word", "character"]


class Summary(NamedTuple):
    """A chunk's length and the end offsets of its units, both in code points."""

    length: int
    ends: Sequence[int]
    # Whether the chunk continues a unit that appears complete at the end of the previous chunk.
    prolongs: bool = False


def _summarize_lines(text: str) -> Summary:
    return Summary(
        len(text), tuple(accumulate([len(line) + 1 for line in text.split("\n")[:-1]]))
    )


def _words(text: str) -> Summary:
    return Summary(
        len(text),
        tuple(space.end() for space in _SPACE.finditer(text)),
        bool(_SPACE.match(text)),
    )


def _characters(text: str) -> Summary:
    return Summary(len(text), range(1, len(text) + 1))


_SUMMARIZERS = {"line": _summarize_lines, "word": _words, "character": _characters}


class ChunkCache:
    """LRU cache of chunk summaries, limited to roughly `max_bytes` of memory.

    Entries are keyed by the full chunk bytes, so a hash collision can never return the wrong summary.
    """

    def __init__(self, max_bytes: int = CACHE_BYTES, unit: Unit = "line"):
        if unit not in _SUMMARIZERS:
            raise ValueError(
                f"unit must be one of {', '.join(_SUMMARIZERS)}, not {unit!r}"
            )
        self._measure = _SUMMARIZERS[unit]
        self._summaries: OrderedDict[bytes, Summary] = OrderedDict()
        self._room = max_bytes
        self.hits = self.misses = 0

    def summary(self, chunk: bytes) -> Summary:
        if (cached := self._summaries.get(chunk)) is not None:
            self._summaries.move_to_end(chunk)
            self.hits += 1
            return cached
        self._summaries[chunk] = summary = self._measure(chunk.decode())
        self._room -= _estimate_entry_bytes(chunk, summary)
        self.misses += 1
        while self._room < 0:
            self._room += _estimate_entry_bytes(*self._summaries.popitem(last=False))
        return summary


def _estimate_entry_bytes(chunk: bytes, summary: Summary) -> int:
    return (
        _ENTRY_BYTES
        + len(chunk)
        + (0 if isinstance(summary.ends, range) else _END_BYTES * len(summary.ends))
    )


def _find_candidate_boundaries(data: np.ndarray) -> list[int]:
    """Return the offsets just past the bytes where the rolling hash is below the boundary threshold."""
    candidates = []
    for start in range(0, len(data), _BYTES_PER_STEP):
        overlap = min(start, _WINDOW - 1)
        hashes = _GEAR.take(data[start - overlap : start + _BYTES_PER_STEP])
        for shift in (1, 2, 4, 8):
            hashes[shift:] += hashes[:-shift] << shift
        offsets = np.flatnonzero(hashes[overlap:] < _MARK_BELOW) + start + 1
        # A short repeating pattern can produce a candidate on every repetition. Keep only the first.
        candidates += offsets[np.diff(offsets, prepend=-_WINDOW) >= _WINDOW].tolist()
    return candidates


def chunk_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield the chunks of each of the non-null UTF-8 `texts`, never splitting a multi-byte character."""
    data, offsets = to_byte_buffer(texts)
    candidates = [*_find_candidate_boundaries(data), len(data) + MIN_CHUNK_BYTES]
    data = data.tobytes()
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        chunks = []
        while start < stop:
            end = min(
                candidates[bisect_left(candidates, start + MIN_CHUNK_BYTES)],
                start + MAX_CHUNK_BYTES,
                stop,
            )
            while end < stop and data[end] & 0xC0 == 0x80:
                end += 1
            chunks.append(data[start:end])
            start = end
        yield chunks


class UnitIndex:
    """Index of a text's units, built from chunk summaries. The last unit ends with the text, even if incomplete."""

    def __init__(self, summaries: Sequence[Summary]):
        counts = [len(summary.ends) for summary in summaries]
        for index, (summary, next_summary) in enumerate(pairwise(summaries)):
            if next_summary.prolongs and summary.length in summary.ends[-1:]:
                counts[index] -= 1
        self._summaries = summaries
        self._starts = [0, *accumulate(summary.length for summary in summaries)]
        self._before = [0, *accumulate(counts)]
        self.count = self._before[-1] + (
            self.end_of(self._before[-1]) < self._starts[-1]
        )

    def end_of(self, n_units: int) -> int:
        """Return the total length of the first `n_units` units, in code points."""
        if n_units > self._before[-1]:
            return self._starts[-1]
        index = bisect_left(self._before, n_units) - 1
        return (
            self._starts[index]
            + self._summaries[index].ends[n_units - self._before[index] - 1]
            if n_units
            else 0
        )
