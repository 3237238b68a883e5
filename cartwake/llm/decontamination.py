"""Detect benchmark contamination in training documents and remove the matching spans or documents.

The benchmark's normalized word n-grams are broadcast as a hash set. Every document n-gram is looked up in the set,
and each hit is verified against the benchmark text. The corpus is never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from cartwake.llm.arrays import (
    list_lengths,
    to_list_array,
    find_matching_pairs,
    factorize,
    lengths_to_run_ids,
)
from cartwake.llm.kernels import (
    column,
    to_kernel_text,
    flatten_struct,
    with_struct_from_parts,
)
from cartwake.llm.words import LOWER_ALPHANUMERIC, SPAN_SCHEMA, TokenizedTexts, pieces
from cartwake.operators.columns import quoted, unique_column_name

WINDOW_WORDS = 10
# Indexing this much benchmark text takes about 100 MB.
PART_BYTES = 16 << 20

_HITS_SCHEMA = f"n_words long, n_hit long, hit_spans array<{SPAN_SCHEMA}>, item_ids array<string>, clean_text string"


class NgramIndex:
    """A hash index of benchmark word n-grams that also stores the text needed to verify hits."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, ngram_size: int):
        words = TokenizedTexts(texts, LOWER_ALPHANUMERIC)
        lengths = np.minimum(words.counts, ngram_size)[words.owners]
        starts = np.flatnonzero(words.room >= lengths)
        lengths = lengths[starts]
        hashes = np.zeros(len(starts), np.uint64)
        self._lengths = np.unique(lengths).tolist()
        for length in self._lengths:
            hashes[lengths == length] = words.window_hashes(length)[
                starts[lengths == length]
            ]

        order = np.argsort(hashes)
        starts, lengths = starts[order], lengths[order]
        self._text, offsets = words.joined
        self._starts = offsets[starts].astype(np.uint32)
        self._ends = (offsets[starts + lengths] - 1).astype(np.uint32)
        self._hashes = hashes[order]
        self._items = words.owners[starts].astype(np.int32)
        self._item_ids = item_ids
        # A prefilter with one flag per hash prefix rejects most n-grams with a single memory access.
        prefix_bits = min(len(hashes).bit_length() + 6, 25)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def scan(
        self,
        texts: pa.Array,
        prior_spans: pa.Array | None = None,
        prior_ids: pa.Array | None = None,
    ) -> dict:
        """Find the hits in each text and merge them with the spans and item IDs from previous benchmark shards."""
        words = TokenizedTexts(texts, LOWER_ALPHANUMERIC)
        spans = [
            (
                np.zeros((2, 0), np.int64)
                if prior_spans is None
                else words.listed_spans(prior_spans)
            )
        ]
        pairs = [np.zeros((0, 2), np.int64)]
        for length in self._lengths:
            starts, doc_item_pairs = self._occurrences(words, length)
            spans.append((starts, starts + length))
            pairs.append(doc_item_pairs)
        n_hit, hit_spans, clean_text = words.cut(*np.concatenate(spans, axis=1))
        doc_idx, item_idx = np.unique(np.concatenate(pairs), axis=0).T
        ids = self._item_ids.take(item_idx)
        if prior_ids is not None:
            doc_idx = np.concatenate(
                [doc_idx, lengths_to_run_ids(list_lengths(prior_ids))]
            )
            ids = pa.concat_arrays([ids, prior_ids.flatten()]).take(np.argsort(doc_idx))
        item_ids = to_list_array(ids, np.bincount(doc_idx, minlength=len(texts)))
        return dict(
            n_words=words.counts,
            n_hit=n_hit,
            hit_spans=hit_spans,
            item_ids=item_ids,
            clean_text=clean_text,
        )

    def carry(self, texts: pa.Array, *prior_hits: pa.Array) -> list[pa.Array]:
        """Run `scan` and return the spans and item IDs to pass to the next benchmark shard."""
        hits = self.scan(texts, *prior_hits)
        return [hits["hit_spans"], hits["item_ids"]]

    def _occurrences(
        self, words: TokenizedTexts, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word indices of verified n-grams of this `length` and their (document, item) pairs."""
        hashes = words.window_hashes(length)
        starts = np.flatnonzero(self._occupied[(hashes >> self._shift).view(np.int64)])
        is_indexed = (
            self._hashes.take(
                np.searchsorted(self._hashes, hashes[starts]), mode="clip"
            )
            == hashes[starts]
        )
        starts = starts[is_indexed & (words.room[starts] >= length)]

        ngrams, ngram_idx = factorize(
            pa.array(words.phrases(starts, length), pa.large_binary())
        )
        ngram_hashes = np.zeros(len(ngrams), np.uint64)
        ngram_hashes[ngram_idx] = hashes[starts]
        candidate_idx, entries = find_matching_pairs(ngram_hashes, self._hashes)
        indexed_ngrams = pa.array(
            pieces(self._text, self._starts[entries], self._ends[entries]),
            pa.large_binary(),
        )
        is_match = pc.equal(ngrams.take(candidate_idx), indexed_ngrams).to_numpy(
            zero_copy_only=False
        )
        verified_idx = candidate_idx[is_match]
        item_idx = self._items[entries[is_match]]

        doc_idx, doc_ngram_idx = np.unique(
            np.stack([words.owners[starts], ngram_idx]), axis=1
        )
        pair_idx, match_idx = find_matching_pairs(doc_ngram_idx, verified_idx)
        return starts[np.isin(ngram_idx, verified_idx)], np.stack(
            [doc_idx[pair_idx], item_idx[match_idx]], axis=1
        )


def find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    text: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans`, `item_ids` and `clean_text` (the text with hit spans removed).

    Words are delimited by ASCII punctuation, spaces and control characters, with A-Z lowercased. A word is a hit if
    it is part of a sequence matching `ngram_size` consecutive words of a benchmark item (`item_id`, `text`), or all
    of a shorter item. `item_ids` holds the distinct IDs of the matched items, sorted as strings.

    Rows are processed independently, so duplicate rows get identical results. Null and empty texts have no words and
    are left unchanged. Items with no words never match; items with a null ID can match but are omitted from
    `item_ids`. An empty DataFrame yields no rows.

    Each broadcast covers at most `part_bytes` of benchmark text plus one item. Larger benchmarks are sharded, which
    gives the same result and still takes a single pass over the documents.
    """
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    hits_col = unique_column_name(docs, "found")
    shards = _split_benchmark(benchmark, part_bytes)
    indexes = (
        NgramIndex(*(values.combine_chunks() for values in shard.columns), ngram_size)
        for shard in shards
    )
    scanned_df = with_struct_from_parts(
        docs,
        hits_col,
        indexes,
        NgramIndex.carry,
        NgramIndex.scan,
        _HITS_SCHEMA,
        to_kernel_text(text),
    )
    item_ids = sort_array(array_distinct(array_compact(col(hits_col)["item_ids"])))
    clean_text = coalesce(col(hits_col)["clean_text"], column(text))
    hits = (
        col(hits_col)
        .withField("item_ids", item_ids)
        .withField("clean_text", clean_text)
    )
    return flatten_struct(scanned_df.withColumn(hits_col, hits), hits_col)


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the benchmark items into size-bounded shards. Always produces at least one shard."""
    items_df = benchmark.select(
        col("item_id").cast("string"), to_kernel_text("text").alias("text")
    ).distinct()
    size, num_shards = octet_length("text") + zeroifnull(octet_length("item_id")), 1
    while True:
        shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
        (max_size,) = (
            items_df.groupBy(shard_id)
            .agg((F.sum(size) - F.max(size)).alias("size"))
            .agg(F.max("size"))
            .first()
        )
        if (max_size or 0) <= part_bytes:
            return (items_df.filter(shard_id == i).toArrow() for i in range(num_shards))
        num_shards = num_shards * max_size // part_bytes + 1


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    text: str = "text",
) -> DataFrame:
    """Drop the rows of `docs` in which `find_benchmark_hits` finds a hit, leaving the rest unchanged."""
    hits_df = find_benchmark_hits(
        docs.select(struct("*").alias("row"), column(text).alias("text")),
        benchmark,
        ngram_size,
    )
    return hits_df.filter("n_hit = 0").select("row.*")


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    text: str = "text",
) -> DataFrame:
    """Remove the spans found by `find_benchmark_hits` from each text, keeping all rows of `docs`."""
    hits_df = find_benchmark_hits(
        docs.select(struct("*").alias("row"), column(text).alias("text")),
        benchmark,
        ngram_size,
    )
    return hits_df.select(
        col("row").withField(quoted(text), col("clean_text")).alias("row")
    ).select("row.*")
