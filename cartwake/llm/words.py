"""Vectorized tokenization of text batches, with words stored as offsets into a shared buffer."""

import string
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from cartwake.llm.arrays import (
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    sliding_64bit_windows,
    list_lengths,
    to_list_array,
    lengths_to_run_ids,
    to_struct_array,
)

# A span of words, as word indices and code point offsets within its text. Ends are exclusive.
SPAN_SCHEMA = "struct<first_word: int, end_word: int, start: int, end: int>"

_SPACE = ord(" ")
# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: Iterable[int], lower: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and, if `lower` is set, A-Z to a-z."""
    table = bytearray(range(256))
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table.lower() if lower else table)


# Tokenization modes. Non-ASCII characters are always word characters and keep their case.
WHITESPACE_DELIMITED = _build_translation_table(string.whitespace.encode(), lower=False)
LOWER_WHITESPACE_DELIMITED = _build_translation_table(
    string.whitespace.encode(), lower=True
)
LOWER_ALPHANUMERIC = _build_translation_table(
    (code for code in range(128) if not chr(code).isalnum()), lower=True
)
LOWER_ALPHABETIC = _build_translation_table(
    (code for code in range(128) if not chr(code).isalpha()), lower=True
)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = (values ^ (values >> 32)) * _HASH_MULTIPLIER
    return values ^ (values >> 29)


class TokenizedTexts:
    """A batch of `texts` tokenized with `translation_table`. Words are indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        data, offsets = to_byte_buffer(texts)
        # Append a space to each text so that every word is followed by a separator.
        self._source = np.insert(data, offsets[1:], _SPACE)
        self._source_bounds = offsets + np.arange(len(offsets))
        self._spelt = self._source.tobytes().translate(translation_table)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(self._spelt, np.uint8) != _SPACE, prepend=False)
        )
        self._starts, self._ends = boundaries.reshape(-1, 2).T.copy()
        self.bounds = np.searchsorted(self._starts, self._source_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_run_ids(self.counts)

    @cached_property
    def room(self) -> np.ndarray:
        """The number of words from each word to the end of its text, including the word itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def joined(self) -> tuple[bytes, np.ndarray]:
        """A buffer of all words, each followed by one space, and their byte offsets."""
        normalized = np.frombuffer(self._spelt, np.uint8)
        keep_mask = normalized != _SPACE
        keep_mask[self._ends] = True
        return normalized[keep_mask].tobytes(), lengths_to_offsets(
            self._ends - self._starts + 1
        )

    def phrases(
        self, word_starts: np.ndarray, lengths: np.ndarray | int
    ) -> list[bytes]:
        """Return the space-joined n-grams of `lengths` words that begin at `word_starts`."""
        joined, offsets = self.joined
        return pieces(joined, offsets[word_starts], offsets[word_starts + lengths] - 1)

    @cached_property
    def _hashes(self) -> np.ndarray:
        sizes = self._ends - self._starts
        windows = sliding_64bit_windows(self._spelt, "<u8")
        hashes = mixed(
            windows[self._starts] << (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
        )
        long_ids = np.flatnonzero(sizes > 8)
        hashes[long_ids] = mixed(
            hashes[long_ids]
            + windows[self._ends[long_ids] - 8]
            + sizes[long_ids].astype(np.uint64)
        )
        oversized_ids = long_ids[sizes[long_ids] > 16]
        oversized_words = pieces(
            self._spelt, self._starts[oversized_ids], self._ends[oversized_ids]
        )
        hashes[oversized_ids] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, oversized_words), np.uint64
        )
        return hashes

    def window_hashes(self, length: int) -> np.ndarray:
        """Hash the n-gram of `length` words starting at each word. Hashes are valid only where `room >= length`."""
        hashes = self._hashes.copy()
        for shift in range(1, length):
            hashes *= _HASH_MULTIPLIER
            hashes[:-shift] += self._hashes[shift:]
        return mixed(hashes)

    def listed_spans(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert the `first_word` and `end_word` of each text's `spans` to batch-wide word indices."""
        offsets = np.repeat(self.bounds[:-1], list_lengths(spans))
        flat = spans.flatten()
        return (
            offsets + flat.field("first_word").to_numpy(),
            offsets + flat.field("end_word").to_numpy(),
        )

    def cut(
        self, word_starts: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, pa.ListArray, pa.Array]:
        """Remove possibly overlapping word spans, preserving the separators on both sides of each span.

        Return, per text, the removed word count, the merged spans and the remaining text (null if nothing was removed).
        """
        word_starts, word_ends = self._merged(word_starts, word_ends)
        text_ids = self.owners[word_starts]
        byte_starts = self._starts[word_starts]
        byte_ends = self._ends[word_ends - 1]
        span_counts = np.bincount(text_ids, minlength=len(self.counts))
        removed_counts = np.diff(
            lengths_to_offsets(word_ends - word_starts)[lengths_to_offsets(span_counts)]
        )

        continuations = np.flatnonzero(self._source & 0xC0 == 0x80)
        positions = np.stack([self._source_bounds[text_ids], byte_starts, byte_ends])
        text_start, start, end = positions - np.searchsorted(continuations, positions)
        word_offsets = self.bounds[text_ids]
        spans = to_struct_array(
            first_word=word_starts - word_offsets,
            end_word=word_ends - word_offsets,
            start=start - text_start,
            end=end - text_start,
        )

        run_lengths = np.diff(
            np.stack([byte_starts, byte_ends], axis=1).ravel(),
            prepend=0,
            append=len(self._source),
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        keep_mask[self._source_bounds[1:] - 1] = False
        offset_shifts = lengths_to_offsets(byte_ends - byte_starts)[
            lengths_to_offsets(span_counts)
        ] + np.arange(len(self.bounds))
        remaining = from_byte_buffer(
            self._source[keep_mask], self._source_bounds - offset_shifts
        )
        return (
            removed_counts,
            to_list_array(spans, span_counts),
            remaining.take(pa.array(np.arange(len(remaining)), mask=span_counts == 0)),
        )

    def _merged(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent spans within each text."""
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
            np.diff(self.owners[starts]) > 0
        )
        return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def pieces(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [
        data[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
