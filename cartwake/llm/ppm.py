"""Byte-level prediction by partial matching (PPM) with static counts, using escape method C with exclusions.

See Moffat, "Implementing the PPM Data Compression Scheme" (1990). An *n-gram* packs a byte and its preceding context
into one integer, with the predicted byte least significant. A *node* is an n-gram with a leading 1 bit that encodes
its length; shifting it right by one byte gives the node of its context.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartwake.llm.arrays import sliding_64bit_windows, find_runs
from cartwake.llm.words import LOWER_ALPHABETIC, TokenizedTexts

MAX_ORDER = 6
_GRAMS_PER_STEP = 1 << 21


def iter_ngrams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated n-grams of `texts` in bounded batches, along with the text offsets within each batch.

    Texts are lowercased, and digits, punctuation and whitespace are collapsed to single spaces because they say little
    about the language. The context at the start of each text is padded with spaces.
    """
    words = TokenizedTexts(pc.utf8_lower(texts), LOWER_ALPHABETIC)
    joined, word_offsets = words.joined
    text_offsets = word_offsets[words.bounds]
    windows = sliding_64bit_windows(b" " * order + joined, ">u8")
    for start in range(0, len(joined), _GRAMS_PER_STEP):
        end = min(start + _GRAMS_PER_STEP, len(joined))
        ngrams = (windows[start:end] >> 8 * (7 - order)).view(np.int64)
        for prefix_len in range(order, 0, -1):
            positions = text_offsets[:-1] + prefix_len - 1
            positions = positions[(start <= positions) & (positions < end)] - start
            padding = int.from_bytes(b" " * (order + 1 - prefix_len)) << 8 * prefix_len
            ngrams[positions] = (
                ngrams[positions] & ((1 << 8 * prefix_len) - 1) | padding
            )
        yield ngrams, np.clip(text_offsets, start, end) - start


def _nodes(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return the node for each n-gram's last byte with `order` bytes of context."""
    return ngrams & ((1 << 8 * (order + 1)) - 1) | 1 << 8 * (order + 1)


def _look_up(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


class ContextTree:
    """PPM node counts for one language. `nodes` must include every lower-order suffix of each node."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray, order: int):
        sort_indices = np.argsort(nodes)
        self._nodes = nodes[sort_indices]
        self._counts = counts[sort_indices]
        self._order = order
        run_starts, self._kinds = find_runs(self._nodes >> 8)
        self._contexts, self._totals = self._nodes[run_starts] >> 8, np.add.reduceat(
            self._counts, run_starts
        )
        # An escape excludes the symbols seen in that context. Precompute their counts in the next lower-order context.
        suffix_counts = np.zeros_like(self._counts)
        for length in range(1, order + 1):
            mask = self._nodes >> 8 * (length + 1) == 1
            suffix_counts[mask] = self._counts[
                np.searchsorted(self._nodes, _nodes(self._nodes[mask], length - 1))
            ]
        self._ruled_out = np.add.reduceat(suffix_counts, run_starts)
        self.bytes_seen = int(self._totals[0])

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_total, n_excluded = np.zeros((2, len(ngrams)), np.int64)
        for order in range(self._order, -1, -1):
            nodes = _nodes(ngrams[pending], order)
            context_idx, has_context = _look_up(self._contexts, nodes >> 8)
            node_idx, has_node = _look_up(self._nodes, nodes)
            n_symbols = has_context * self._kinds[context_idx] - n_excluded
            total = has_context * self._totals[context_idx] - excluded_total
            # Escaping costs no bits when the context has no symbols left after exclusion.
            frequency = np.where(
                has_node, self._counts[node_idx], np.maximum(n_symbols, 1)
            )
            bits[pending] += np.log2(np.maximum(total + n_symbols, 1) / frequency)
            pending = pending[~has_node]
            context_idx = context_idx[~has_node]
            has_context = has_context[~has_node]
            excluded_total = has_context * self._ruled_out[context_idx]
            n_excluded = has_context * self._kinds[context_idx]
        bits[pending] += np.log2(256 - n_excluded)
        return bits
