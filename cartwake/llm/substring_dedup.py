"""Remove passages that already occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic in corpus size, so shards are partitioned by content:

1. A window's *anchor* is the minimum hash of its word n-grams, with n half the window size. Identical windows have the
   same anchor, and adjacent windows usually do. An anchor found in only one document cannot indicate a duplicate.
2. Documents are split into passages of consecutive windows that share an anchor, and passages are shuffled by anchor.
3. Each shard indexes its passages and then queries the index with them. Backward search computes their matching
   statistics against earlier documents, and matches of at least one full window are reported as intervals.

Hashes are only used for partitioning. The index compares the words themselves, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    dense_rank,
    expr,
    struct,
    when,
)

from cartwake.llm.arrays import (
    lengths_to_offsets,
    list_lengths,
    to_list_array,
    find_matching_pairs,
    factorize,
    lengths_to_run_ids,
    ranges,
    find_runs,
    to_struct_array,
)
from cartwake.llm.fm_index import FMIndex
from cartwake.llm.kernels import (
    column,
    flat_map_kernel,
    to_kernel_text,
    flatten_struct,
    with_struct,
)
from cartwake.llm.words import WHITESPACE_DELIMITED, SPAN_SCHEMA, TokenizedTexts, mixed
from cartwake.operators.columns import union_by_name, unique_column_name

WINDOW_WORDS = 13
SHARD_BYTES = 4 << 20
# An anchor in more documents than this is a hot key. Its windows are partitioned individually, each by its own hash.
HOT_KEY_DOCUMENTS = 1_000

_SLICE_BYTES = 2 << 20
# Maximum rows a slice sends to one partition for a single anchor or passage. Larger groups are salted.
_UNSALTED = 8
# Anchors are only used for partitioning, so 48 bits suffice, and the shifted-in zeros add no shuffle cost.
_UNUSED_BITS = 16

_ANCHOR_SCHEMA = "salt int, weight int, anchor long, id long"
_PASSAGE_SCHEMA = "route long, passage binary, holders array<struct<id: long, version: int, start: int>>"
_INTERVAL_SCHEMA = "id long, version int, first_word int, end_word int"
_REMOVAL_SCHEMA = f"n_words long, n_removed long, removed_spans array<{SPAN_SCHEMA}>, clean_text string"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    crowded_documents: int = HOT_KEY_DOCUMENTS,
) -> DataFrame:
    """Add `n_words`, `n_removed`, `removed_spans` and `clean_text`, the text with duplicate spans removed.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is part of `window`
    consecutive words that also occur in an input document with a smaller integer `key`. An empty input returns an
    empty DataFrame.

    All occurrences of a passage in its earliest document are therefore kept. Rows with the same key are not
    deduplicated against each other, and rows with a null key are never compared. Null, empty and short texts are
    unchanged. `shard_bytes` and the hot-key threshold `crowded_documents` only affect partitioning, not the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    # All three passes over the texts reuse one shuffle. Sorting keeps slices deterministic across task retries.
    keyed = docs.filter(column(key).isNotNull()).repartition(column(key))
    doc_texts = keyed.select(column(key).alias("id"), column(text).alias("text"))
    inputs = to_kernel_text("text"), col("id").cast("long")
    id_type = doc_texts.schema["id"].dataType

    find_anchors = partial(_build_anchor_rows, window, crowded_documents)
    anchors = flat_map_kernel(
        doc_texts.sortWithinPartitions("id"),
        find_anchors,
        _ANCHOR_SCHEMA,
        *inputs,
        slice_bytes=_SLICE_BYTES,
    )
    shared_anchors = (
        anchors.withColumn(
            "documents", F.sum("weight").over(Window.partitionBy("anchor", "salt"))
        )
        .filter("documents > 1")
        .groupBy(col("id").cast(id_type).alias("id"))
        .agg(
            collect_list("anchor").alias("shared"),
            collect_list(
                when(col("documents") > crowded_documents, col("anchor"))
            ).alias("crowded"),
        )
    )

    candidates = (
        doc_texts.join(shared_anchors, "id")
        .withColumn("version", _text_version("id", "text"))
        .sortWithinPartitions("id", "text")
    )
    inputs += col("version"), col("shared"), col("crowded")
    intervals = (
        flat_map_kernel(
            candidates,
            partial(_build_passage_rows, window),
            _PASSAGE_SCHEMA,
            *inputs,
            slice_bytes=_SLICE_BYTES,
        )
        .repartition("route")
        .sortWithinPartitions("route", expr("holders[0].id"))
        .mapInArrow(
            lambda batches: (
                _find_duplicate_intervals(window, shard)
                for shard in _split_into_shards(batches, shard_bytes)
            ),
            _INTERVAL_SCHEMA,
        )
    )

    spans_col, version_col, result_col = (
        unique_column_name(docs, name) for name in ("found", "version", "result")
    )
    by_document = intervals.groupBy(col("id").cast(id_type).alias(key))
    spans = by_document.agg(
        collect_list(struct("version", "first_word", "end_word")).alias(spans_col)
    )
    annotated = keyed.join(spans, key, "left").withColumn(
        version_col, _text_version(key, text)
    )
    annotated = union_by_name(docs.filter(column(key).isNull()), annotated)
    version_spans = F.filter(
        spans_col, lambda span: span["version"] == col(version_col)
    )
    annotated = with_struct(
        annotated,
        result_col,
        _remove_spans,
        _REMOVAL_SCHEMA,
        to_kernel_text(text),
        version_spans,
    ).drop(spans_col, version_col)
    clean_text = coalesce(col(result_col)["clean_text"], column(text))
    return flatten_struct(
        annotated.withColumn(
            result_col, col(result_col).withField("clean_text", clean_text)
        ),
        result_col,
    )


def _text_version(key: str, text: str) -> Column:
    """Return a version number that distinguishes different texts with the same key."""
    return dense_rank().over(Window.partitionBy(column(key)).orderBy(column(text)))


def _find_anchor_runs(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first word index, window count and anchor of each run of consecutive windows sharing an anchor."""
    ngram_size = (window + 1) // 2
    hashes = words.window_hashes(ngram_size).view(np.int64)
    anchors = hashes.copy()
    for shift in range(1, window - ngram_size + 1):
        np.minimum(anchors[:-shift], hashes[shift:], out=anchors[:-shift])
    window_starts = np.flatnonzero(words.room >= window)
    run_starts, window_counts = find_runs(
        anchors[window_starts], words.owners[window_starts]
    )
    return (
        window_starts[run_starts],
        window_counts,
        anchors[window_starts[run_starts]] << _UNUSED_BITS,
    )


def _build_anchor_rows(
    window: int, crowded_documents: int, texts: pa.Array, ids: pa.Array
) -> dict:
    """Build one row for each distinct anchor of each document.

    An anchor that is frequent within this slice is salted, and each of its rows is weighted to exceed the hot-key
    threshold. One row keeps salt 0, which also marks the anchor as hot for the documents in all other slices.
    """
    words = TokenizedTexts(texts, WHITESPACE_DELIMITED)
    word_offsets, _, anchors = _find_anchor_runs(words, window)
    order = np.argsort(anchors, kind="stable")
    anchors = anchors[order]
    doc_indices = words.owners[word_offsets[order]]
    distinct_indices, _ = find_runs(anchors, doc_indices)
    anchors = anchors[distinct_indices]
    doc_indices = doc_indices[distinct_indices]
    _, doc_counts = find_runs(anchors)
    is_frequent = np.repeat(doc_counts > _UNSALTED, doc_counts)
    salts = is_frequent * ranges(0, doc_counts)
    weights = 1 + is_frequent * crowded_documents
    # Sort by document because the ids compress much better in that order.
    order = np.argsort(doc_indices, kind="stable")
    return dict(
        anchor=anchors[order],
        salt=salts[order],
        weight=weights[order],
        id=ids.take(doc_indices[order]),
    )


def _build_passage_rows(
    window: int,
    texts: pa.Array,
    ids: pa.Array,
    versions: pa.Array,
    shared: pa.ListArray,
    crowded: pa.ListArray,
) -> dict:
    """Return the distinct passages of the `shared` anchors, with partition keys (`route`) and occurrences (`holders`)."""
    words = TokenizedTexts(texts, WHITESPACE_DELIMITED)
    word_offsets, window_counts, anchors = _find_anchor_runs(words, window)
    is_shared, is_hot = (
        pc.is_in(anchors, anchor_lists.flatten()).to_numpy(zero_copy_only=False)
        for anchor_lists in (shared, crowded)
    )
    # Periodic text can keep the same anchor indefinitely, so split long runs as well.
    max_windows = np.where(is_hot, 1, window)
    passage_counts = is_shared * -(-window_counts // max_windows)
    run_ids = lengths_to_run_ids(passage_counts)
    offsets_in_run = ranges(0, passage_counts) * max_windows[run_ids]
    word_offsets = word_offsets[run_ids] + offsets_in_run
    window_counts = np.minimum(
        window_counts[run_ids] - offsets_in_run, max_windows[run_ids]
    )
    partition_keys = np.where(
        is_hot[run_ids],
        words.window_hashes(window).view(np.int64)[word_offsets],
        anchors[run_ids],
    )
    passages, passage_codes = factorize(
        pa.array(
            words.phrases(word_offsets, window_counts + window - 1), pa.large_binary()
        )
    )

    order = np.argsort(passage_codes, kind="stable")
    word_offsets, partition_keys, doc_indices = (
        word_offsets[order],
        partition_keys[order],
        words.owners[word_offsets[order]],
    )
    occurrences = to_struct_array(
        id=ids.take(doc_indices),
        version=versions.take(doc_indices),
        start=word_offsets - words.bounds[doc_indices],
    )
    group_starts, group_sizes = find_runs(passage_codes[order])
    doc_ids = occurrences.field("id").to_numpy()
    partition_keys = partition_keys[group_starts]
    first_ids = doc_ids[group_starts]
    duplicate_counts = np.add.reduceat(
        doc_ids > np.repeat(first_ids, group_sizes), group_starts, dtype=np.int64
    )
    # If a passage has many later duplicates, move them to a salted key, with one occurrence from the earliest document.
    needs_salt = duplicate_counts > _UNSALTED
    passage_indices = np.concatenate(
        [np.arange(len(group_starts)), np.flatnonzero(needs_salt)]
    )
    output_starts = np.concatenate(
        [group_starts, (group_starts + group_sizes - duplicate_counts - 1)[needs_salt]]
    )
    output_counts = np.concatenate(
        [group_sizes - needs_salt * duplicate_counts, duplicate_counts[needs_salt] + 1]
    )
    salted_keys = mixed(
        (partition_keys[needs_salt] + first_ids[needs_salt]).view(np.uint64)
    ).view(np.int64)
    return dict(
        route=np.concatenate([partition_keys, salted_keys]),
        passage=passages.take(passage_indices),
        holders=to_list_array(
            occurrences.take(ranges(output_starts, output_counts)), output_counts
        ),
    )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split rows sorted by partition key (`route`) and earliest document id into shards.

    A key may continue into the next shard, so the earliest row of each of its passages is carried over.
    """
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= shard_bytes:
            shard = pa.concat_batches(pending)
            yield shard
            last_key_rows = shard.filter(pc.equal(shard["route"], shard["route"][-1]))
            _, first_indices = np.unique(
                factorize(last_key_rows["passage"])[1], return_index=True
            )
            pending = [last_key_rows.take(first_indices)]
            pending_bytes = 0
    if pending_bytes:
        yield pa.concat_batches(pending)


def _find_duplicate_intervals(window: int, shard: pa.RecordBatch) -> pa.RecordBatch:
    """Index a shard and return, for each passage occurrence, the intervals that also appear in an earlier document."""
    passages, passage_codes = factorize(shard["passage"])
    occurrences = shard["holders"].flatten()
    passage_codes = np.repeat(passage_codes, list_lengths(shard["holders"]))
    ids = occurrences.field("id").to_numpy()
    first_ids = np.full(len(passages), ids.max())
    np.minimum.at(first_ids, passage_codes, ids)
    _, first_id_ranks = np.unique(first_ids, return_inverse=True)

    words = pc.split_pattern(passages, " ")
    symbols = factorize(words.flatten())[1]
    lengths = list_lengths(words)
    index = FMIndex(symbols, lengths, first_id_ranks)
    bounds = lengths_to_offsets(lengths)

    # All occurrences of a passage in later documents have the same matches, so they share one query.
    queries, query_codes = np.unique(
        2 * passage_codes + (ids > first_ids[passage_codes]), return_inverse=True
    )
    passage_indices, is_later = np.divmod(queries, 2)
    query_indices, starts, ends = index.repeats(
        symbols,
        bounds[passage_indices],
        bounds[passage_indices + 1],
        first_id_ranks[passage_indices] + is_later,
        window,
    )
    occurrence_indices, interval_indices = find_matching_pairs(
        query_codes, query_indices
    )
    offsets = occurrences.field("start").to_numpy()[occurrence_indices]
    return pa.record_batch(
        {
            "id": ids[occurrence_indices],
            "version": occurrences.field("version").take(occurrence_indices),
            "first_word": (offsets + starts[interval_indices]).astype(np.int32),
            "end_word": (offsets + ends[interval_indices]).astype(np.int32),
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> dict:
    words = TokenizedTexts(texts, WHITESPACE_DELIMITED)
    n_removed, removed_spans, clean_text = words.cut(*words.listed_spans(spans))
    return dict(
        n_words=words.counts,
        n_removed=n_removed,
        removed_spans=removed_spans,
        clean_text=clean_text,
    )
