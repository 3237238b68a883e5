"""Byte-level BPE over Arrow batches using the `tokenizers` library: encoding, character offsets and decoding."""

import base64
import os
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from cartwake.llm.arrays import (
    from_byte_buffer,
    lengths_to_offsets,
    byte_sizes,
    to_byte_buffer,
    list_lengths,
    to_list_array,
    factorize,
    slices,
)
from cartwake.llm.kernels import (
    column,
    broadcast_model,
    to_kernel_text,
    with_kernel_columns,
)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Approximate memory limit for each worker's cache of token IDs by word.
_MEMO_BYTES = 32 << 20
# Grow the cache in this many blocks, since the allocator would retain much of the memory freed by full copies.
_CACHE_BLOCKS = 64
_CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.list_(pa.int32())})
_BYTES_PER_CALL = 1 << 14
# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_CHARACTER = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(256 + index)
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
_CHARACTER_TO_BYTE = {
    ord(character): byte for byte, character in _BYTE_TO_CHARACTER.items()
}
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_MARKERS = [0x80, 0x81, 0x9A, 0xC2]


class BytePairCodec:
    """A BPE tokenizer built from merge `ranks`, which also serve as token IDs. It has no special tokens.

    The standard byte-level pattern pre-tokenizes text into contractions, letters, digits, symbols and whitespace,
    and each segment is encoded independently. Token IDs match `tiktoken` for the same ranks and pattern.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        vocabulary = {
            token.decode("latin-1").translate(_BYTE_TO_CHARACTER): rank
            for token, rank in ranks.items()
        }
        merges = [
            (token[:split_idx], token[split_idx:])
            for token in sorted(vocabulary, key=vocabulary.get)
            for split_idx in range(1, len(token))
            if token[:split_idx] in vocabulary and token[split_idx:] in vocabulary
        ]
        self.tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.size = max(ranks.values()) + 1

        # Reserve one extra entry for unknown IDs.
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (self.size + 1)
        for token, rank in vocabulary.items():
            tokens[rank] = token.translate(_CHARACTER_TO_BYTE).encode("latin-1")
        self._tokens = pa.array(tokens, pa.large_binary())
        data, offsets = to_byte_buffer(self._tokens)
        is_continuation = data & 0xC0 == 0x80
        self._sizes = np.diff(offsets)
        self._starts_inside = is_continuation[offsets[:-1]]
        self._characters = np.diff(lengths_to_offsets(~is_continuation)[offsets])
        self._memo: list[pa.RecordBatch] = []

    @classmethod
    def from_file(cls, path: str | None = None) -> "BytePairCodec":
        """Load a file with one base64 token and rank per line; by default the multilingual one in `$TOKENIZER_DIR`."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS), "rb"
        ) as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in filter(None, map(bytes.split, lines))
                }
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null `texts` as token IDs. Only uncached words are passed to the tokenizer."""
        data, offsets = to_byte_buffer(texts)
        word_offsets = _find_word_boundaries(data, offsets)
        words, word_idx = factorize(from_byte_buffer(data, word_offsets))
        ids = self._ids_of(words).take(word_idx)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, offsets)), ids.values
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        cache = pa.Table.from_batches(self._memo, _CACHE_SCHEMA)
        word_idx = pc.index_in(cache["word"], words)
        hit_idx = word_idx.drop_null().to_numpy()
        positions = np.full(len(words), -1)
        positions[hit_idx] = np.arange(len(hit_idx))
        new_words = words.filter(positions < 0)
        positions[positions < 0] = len(hit_idx) + np.arange(len(new_words))
        id_batches = [
            self._tokenize(new_words[batch])
            for batch in slices(byte_sizes(new_words), _BYTES_PER_CALL)
        ]
        new_ids = pa.concat_arrays([pa.array([], cache["ids"].type), *id_batches])
        self._remember(pa.record_batch([new_words, new_ids], schema=_CACHE_SCHEMA))
        return pa.concat_arrays(
            [*cache["ids"].filter(word_idx.is_valid()).chunks, new_ids]
        ).take(positions)

    def _remember(self, block: pa.RecordBatch) -> None:
        if sum(cached_block.nbytes for cached_block in self._memo) > _MEMO_BYTES:
            # Evict the newer half, since the words seen first tend to be the most frequent.
            del self._memo[len(self._memo) // 2 :]
        if self._memo and self._memo[-1].nbytes < _MEMO_BYTES / _CACHE_BLOCKS:
            block = pa.concat_batches([self._memo.pop(), block])
        self._memo.append(block)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        data, offsets = to_byte_buffer(words)
        # The tokenizer is faster on fewer, longer inputs, so keep words joined where it would split them anyway.
        segments = (
            from_byte_buffer(
                data, np.setdiff1d(offsets, _find_word_boundaries(data, offsets[:0]))
            )
            .cast(pa.large_string())
            .to_pylist()
        )
        (encoding,) = self.tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        return to_list_array(
            ids, np.diff(np.searchsorted(lengths_to_offsets(self._sizes[ids]), offsets))
        )

    def offsets(self, ids: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each token's start and end offsets in code points. A partial character counts as the whole one."""
        flat_ids = ids.flatten().to_numpy()
        counts = list_lengths(ids)
        char_offsets = lengths_to_offsets(self._characters[flat_ids])
        row_starts = np.repeat(char_offsets[lengths_to_offsets(counts)[:-1]], counts)
        starts = char_offsets[:-1] - row_starts - self._starts_inside[flat_ids]
        ends = char_offsets[1:] - row_starts
        return to_list_array(starts.astype(np.int32), counts), to_list_array(
            ends.astype(np.int32), counts
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of IDs to bytes. Null and unknown IDs decode to U+FFFD, and null lists to empty bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        data, offsets = to_byte_buffer(
            self._tokens.take(
                np.where((flat_ids < 0) | (flat_ids > self.size), self.size, flat_ids)
            )
        )
        return from_byte_buffer(data, offsets[lengths_to_offsets(list_lengths(ids))])


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets where a text starts or ends, or whitespace follows non-whitespace. No pre-token spans these."""
    is_space = data <= ord(" ")
    word_ends = (
        np.flatnonzero(
            ((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) & ~is_space[1:-1]
        )
        + 2
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[word_ends] = ~np.isin(
        data[word_ends - 2], _MULTIBYTE_SPACE_MARKERS, kind="sort"
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def encode_texts(
    docs: DataFrame,
    codec: BytePairCodec,
    text: str = "text",
    offsets: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Add `token_ids` and, if `offsets` is set, the code point offsets `token_starts` and `token_ends`.

    `round_trip` also adds `id_bytes` (the IDs as little-endian 32-bit integers) and `decoded_bytes` (the decoded IDs).
    Each row is encoded independently without truncation. Null and empty texts yield empty lists, and an empty
    DataFrame yields no rows.
    """
    broadcast_codec = broadcast_model(docs.sparkSession, codec)

    def encode_batch(texts: pa.Array) -> dict:
        ids = broadcast_codec.value.encode(texts)
        results = {"token_ids": ids}
        if offsets:
            results["token_starts"], results["token_ends"] = (
                broadcast_codec.value.offsets(ids)
            )
        if round_trip:
            results["id_bytes"] = from_byte_buffer(
                ids.flatten().to_numpy().astype("<u4"),
                4 * lengths_to_offsets(list_lengths(ids)),
            )
            results["decoded_bytes"] = broadcast_codec.value.decode(ids)
        return results

    schema = "token_ids array<int>"
    schema += ", token_starts array<int>, token_ends array<int>" if offsets else ""
    schema += ", id_bytes binary, decoded_bytes binary" if round_trip else ""
    return with_kernel_columns(docs, encode_batch, schema, to_kernel_text(text))


def decode_ids(
    docs: DataFrame, codec: BytePairCodec, ids: str = "token_ids"
) -> DataFrame:
    """Decode token IDs, adding `decoded_bytes` and `decoded_text`.

    Each row's bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. Truncated
    characters become U+FFFD in the text, as do null and unknown IDs. A null list yields an empty string.
    Each row is decoded independently, and an empty DataFrame yields no rows.
    """
    broadcast_codec = broadcast_model(docs.sparkSession, codec)

    def decode_batch(token_ids: pa.ListArray) -> dict:
        return {"decoded_bytes": broadcast_codec.value.decode(token_ids)}

    decoded_df = with_kernel_columns(
        docs, decode_batch, "decoded_bytes binary", column(ids)
    )
    return decoded_df.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )
