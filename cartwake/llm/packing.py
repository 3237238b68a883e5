"""Pack token ids into fixed-length training sequences, stored as NumPy matrices.

Packing uses best-fit decreasing with a segment tree, following Ding et al., "Fewer Truncations Improve Language
Modeling" (2024). Each task tokenizes, packs and writes its own documents, avoiding a shuffle. A shard has four files:

    <shard>.ids.npy         sequences x length token ids, padded with the end-of-text id
    <shard>.resets.npy      bit-packed mask over the same matrix, set where position ids reset to 0
    <shard>.cu_seqlens.npy  cumulative segment lengths in row-major order; padding counts as a segment
    <shard>.sources.npy     each segment's document id and token offset within that document

The `manifest` Parquet table in the same directory lists the shards that belong to the output.
"""

import io
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from cartwake.errors import InputError
from cartwake.llm.arrays import (
    lengths_to_offsets,
    byte_sizes,
    list_lengths,
    to_list_array,
    lengths_to_run_ids,
    ranges,
    slices,
)
from cartwake.llm.bpe import BytePairCodec
from cartwake.llm.kernels import column, broadcast_model, to_kernel_text
from cartwake.session import get_shuffle_partitions
from cartwake.storage import Storage

SEQUENCE_LENGTH = 2048
SHARD_TOKENS = 4 << 20

_SLICE_BYTES = 4 << 20
# Token ids per batch sent to the JVM, which buffers them off-heap.
_BATCH_TOKENS = 1 << 18
# Sentinels: the offset of a padding segment, and the document id of a segment that has none.
_PADDING = -1
_NO_DOCUMENT = np.iinfo(np.int64).min
_MANIFEST_SCHEMA = pa.schema(
    [
        ("shard", pa.string()),
        *((name, pa.int64()) for name in ("documents", "sequences", "tokens")),
    ]
)
_SEQUENCES_SCHEMA = pa.schema(
    [
        ("shard", pa.string()),
        ("sequence", pa.int32()),
        ("n_tokens", pa.int32()),
        ("input_ids", pa.list_(pa.int32())),
        ("position_ids", pa.list_(pa.int32())),
        ("cu_seqlens", pa.list_(pa.int32())),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_offsets", pa.list_(pa.int64())),
    ]
)


class CapacityTree:
    """Segment tree that indexes open bins by remaining capacity for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._update(remaining)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fitting bin for `size` and return its id and remaining capacity, or None if none fits."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= size else 2 * node + 1
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        self._update(remaining)
        return bin_id, remaining

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._most_room[node] = remaining if self._bins[remaining] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id. Sizes must be from 1 to `capacity`; equal-sized items are placed in input order."""
    open_bins = CapacityTree(capacity)
    bin_ids = np.zeros(len(sizes), np.int64)
    n_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        bin_id, remaining = open_bins.take(size) or (n_bins, capacity)
        open_bins.put(bin_id, remaining - size)
        bin_ids[item], n_bins = bin_id, max(n_bins, bin_id + 1)
    return bin_ids


@dataclass(frozen=True)
class Shard:
    ids: np.ndarray
    resets: np.ndarray
    cu_seqlens: np.ndarray
    sources: np.ndarray

    @classmethod
    def pack(
        cls, doc_ids: pa.Array, token_ids: pa.ListArray, seq_len: int, eot_id: int
    ) -> "Shard":
        """Append `eot_id` to each document, split those longer than `seq_len`, and pack the segments."""
        sizes = list_lengths(token_ids)
        tokens = (
            token_ids.flatten().to_numpy().astype("<u2" if eot_id < 1 << 16 else "<u4")
        )
        tokens = np.insert(tokens, lengths_to_offsets(sizes)[1:], eot_id)
        sizes = sizes + 1
        segment_counts = -(-sizes // seq_len)
        doc_indices = lengths_to_run_ids(segment_counts)
        offsets = ranges(0, segment_counts) * seq_len
        starts = lengths_to_offsets(sizes)[doc_indices] + offsets
        sizes = np.minimum(sizes[doc_indices] - offsets, seq_len)
        rows = best_fit_decreasing(sizes, seq_len)

        ids = np.full((rows.max() + 1, seq_len), eot_id, tokens.dtype)
        filled = np.zeros(rows.max() + 1, np.int64)
        flat_starts = rows * seq_len
        for segment, (row, start, size) in enumerate(
            zip(rows.tolist(), starts.tolist(), sizes.tolist(), strict=True)
        ):
            ids[row, filled[row] : filled[row] + size] = tokens[start : start + size]
            flat_starts[segment] += filled[row]
            filled[row] += size

        padded_rows = np.flatnonzero(filled < seq_len)
        flat_starts = np.concatenate(
            [flat_starts, padded_rows * seq_len + filled[padded_rows]]
        )
        sources = np.stack(
            [doc_ids.fill_null(_NO_DOCUMENT).to_numpy()[doc_indices], offsets], axis=1
        )
        sources = np.concatenate(
            [sources, np.tile([_NO_DOCUMENT, _PADDING], (len(padded_rows), 1))]
        )
        resets = np.zeros(ids.shape, bool)
        order = np.argsort(flat_starts)
        resets.flat[flat_starts] = True
        return cls(
            ids,
            np.packbits(resets, axis=1),
            np.append(flat_starts[order], ids.size),
            sources[order],
        )

    def write(self, uri: str, prefix: str) -> str:
        """Write the shard and return its name, which is derived from its content so task retries are idempotent."""
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
        filesystem.create_dir(root)
        name = f"{prefix}-{xxhash.xxh3_64_hexdigest(self.ids, xxhash.xxh3_64_intdigest(self.sources))}"
        for field in fields(self):
            temp_path = posixpath.join(
                root, f".{name}.{TaskContext.get().taskAttemptId()}"
            )
            with filesystem.open_output_stream(temp_path) as stream:
                np.save(stream, getattr(self, field.name))
            filesystem.move(temp_path, posixpath.join(root, f"{name}.{field.name}.npy"))
        return name

    @classmethod
    def read(cls, uri: str, name: str) -> "Shard":
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)

        def load_array(field_name: str) -> np.ndarray:
            with filesystem.open_input_file(
                posixpath.join(root, f"{name}.{field_name}.npy")
            ) as stream:
                return np.load(io.BytesIO(stream.read()))

        return cls(*(load_array(field.name) for field in fields(cls)))

    def positions(self) -> np.ndarray:
        """Return each token's position within its segment."""
        columns = np.arange(self.ids.shape[1], dtype=np.int32)
        return columns - np.maximum.accumulate(
            np.unpackbits(self.resets, axis=1, count=len(columns)) * columns, axis=1
        )

    def sequences(self, with_positions: bool) -> dict:
        """Return the shard as columns with one row per sequence. Segment metadata excludes padding."""
        n_rows, seq_len = self.ids.shape
        is_content = self.sources[:, 1] != _PADDING
        rows, (doc_ids, offsets) = (
            self.cu_seqlens[:-1][is_content] // seq_len,
            self.sources[is_content].T,
        )
        ends = self.cu_seqlens[1:][is_content] - rows * seq_len
        segment_counts = np.bincount(rows, minlength=n_rows)
        row_lengths = np.full(n_rows, seq_len)
        return {
            "sequence": np.arange(n_rows),
            "n_tokens": ends[np.cumsum(segment_counts) - 1],
            "input_ids": to_list_array(self.ids.ravel(), row_lengths),
            "position_ids": (
                to_list_array(self.positions().ravel(), row_lengths)
                if with_positions
                else [None] * n_rows
            ),
            "cu_seqlens": to_list_array(
                np.insert(ends, lengths_to_offsets(segment_counts)[:-1], 0),
                segment_counts + 1,
            ),
            "doc_ids": to_list_array(
                pa.array(doc_ids, mask=doc_ids == _NO_DOCUMENT), segment_counts
            ),
            "doc_offsets": to_list_array(offsets, segment_counts),
        }


def write_packed(
    docs: DataFrame,
    codec: BytePairCodec,
    path: str,
    seq_len: int = SEQUENCE_LENGTH,
    key: str = "doc_id",
    text: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize and pack all rows into a new directory at `path`, and return the manifest of shard names and counts.

    Every document ends with the end-of-text id, the first id past the vocabulary. Documents that fit in `seq_len` are
    never split; longer ones are split into full sequences plus a remainder, so no tokens are dropped. A null or empty
    text yields only the end-of-text id. Rows with a duplicate or null integer `key` are packed like any other. Empty
    input produces an empty manifest.

    Each task packs about `shard_tokens` at a time, so which documents share a sequence depends on the partitioning.
    The manifest is committed last and lists only the shards of successful tasks.
    """
    if seq_len < 1:
        raise ValueError("a sequence needs room for at least one token")
    spark = docs.sparkSession
    storage = Storage(spark, path)
    if storage.exists(path):
        raise InputError(f"sequences are written to a new folder, but {path} exists")
    uri = storage.arrow_address(path)
    broadcast_codec = broadcast_model(spark, codec)
    eot_id = codec.size

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, (doc_ids, token_ids) in enumerate(
            _tokenize_batches(batches, broadcast_codec.value, shard_tokens)
        ):
            shard = Shard.pack(doc_ids, token_ids, seq_len, eot_id)
            name = shard.write(
                uri, f"{TaskContext.get().partitionId():06d}-{index:04d}"
            )
            manifest_row = (
                name,
                len(doc_ids),
                len(shard.ids),
                len(token_ids.flatten()) + len(doc_ids),
            )
            yield pa.record_batch(
                [[value] for value in manifest_row], schema=_MANIFEST_SCHEMA
            )
        pa.default_memory_pool().release_unused()

    input_df = docs.select(
        column(key).cast("long").alias("id"), to_kernel_text(text).alias("text")
    )
    input_df.mapInArrow(
        pack_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(f"{path}/manifest")
    return _manifest(spark, path)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], codec: BytePairCodec, shard_tokens: int
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Yield the document ids and token ids of consecutive rows, in groups of about `shard_tokens` tokens."""
    doc_ids, token_ids, n_tokens = [], [], 0
    for batch in batches:
        # A text's byte length is an upper bound on its token count.
        for row_slice in slices(
            byte_sizes(batch["text"]) + 1, min(_SLICE_BYTES, shard_tokens)
        ):
            doc_ids.append(batch["id"][row_slice])
            token_ids.append(codec.encode(batch["text"][row_slice]))
            n_tokens += len(token_ids[-1].values) + len(doc_ids[-1])
            if n_tokens >= shard_tokens:
                yield pa.concat_arrays(doc_ids), pa.concat_arrays(token_ids)
                doc_ids, token_ids, n_tokens = [], [], 0
    if n_tokens:
        yield pa.concat_arrays(doc_ids), pa.concat_arrays(token_ids)


def _manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{path}/manifest"
    )


def read_packed(
    spark: SparkSession, path: str, with_positions: bool = True
) -> DataFrame:
    """Read the output of `write_packed` as one row per sequence.

    The columns are `shard`, `sequence`, the padded `input_ids` and `position_ids`, `n_tokens` (excluding padding), and
    the segment metadata `cu_seqlens`, `doc_ids` and `doc_offsets`.
    """
    uri = Storage(spark, path).arrow_address(path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["shard"].to_pylist()):
            columns = Shard.read(uri, name).sequences(with_positions)
            rows = pa.record_batch(
                {"shard": [name] * len(columns["sequence"])} | columns,
                schema=_SEQUENCES_SCHEMA,
            )
            yield from (
                rows[row_slice]
                for row_slice in slices(list_lengths(rows["input_ids"]), _BATCH_TOKENS)
            )
        pa.default_memory_pool().release_unused()

    shard_names = (
        _manifest(spark, path)
        .select("shard")
        .repartition(get_shuffle_partitions(spark))
    )
    sequences = shard_names.mapInArrow(
        read_partition, from_arrow_schema(_SEQUENCES_SCHEMA)
    )
    return sequences if with_positions else sequences.drop("position_ids")
