"""File layout for upserts: map batch keys to data files and rewrite the affected files.

Large tables are sorted lexicographically by one key column. An upsert rewrites files that contain a batch key and
compacts adjacent small files, so frequent small batches grow an existing file instead of each adding a new one.
The output is split wherever an untouched file begins, so that new key ranges do not span untouched files.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence, Set
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, struct, when

from cartwake.functions.lookups import collection_literal, search_sorted
from cartwake.operators.columns import quoted, unique_column_name
from cartwake.operators.packed_texts import with_texts_packed

# Rewritten files are split above this size. Files under a quarter of it are eligible for compaction.
TARGET_FILE_BYTES = 256 * 2**20


class StoredFile(NamedTuple):
    least: str
    greatest: str
    size: int
    path: str

    @property
    def end(self) -> str:
        """The exclusive upper bound of the file's key range."""
        return f"{self.greatest}\0"


def _key_as_string(key: str) -> Column:
    return expr(f"coalesce(string({quoted(key)}), '')")


def collect_file_stats(df: DataFrame, key: str) -> list[StoredFile]:
    """Collect the min/max key, size and path of each non-empty file in `df`. Only the key column is read."""
    key_str = _key_as_string(key)
    stats = df.groupBy("_metadata.file_path", "_metadata.file_size").agg(
        F.min(key_str), F.max(key_str)
    )
    return [
        StoredFile(min_key, max_key, size, unquote(path))
        for path, size, min_key, max_key in stats.collect()
    ]


def _find_index_range(sorted_keys: Sequence[str], start: str, end: str | None) -> range:
    """Return the indices of `sorted_keys` in [`start`, `end`). An `end` of None is unbounded."""
    return range(
        bisect_left(sorted_keys, start),
        len(sorted_keys) if end is None else bisect_left(sorted_keys, end),
    )


@dataclass
class _RewriteRange:
    """A key range from `start` that is rewritten as a unit because no untouched file begins within it."""

    start: str
    size: float = 0
    touched: int = 0


class BatchPlacement:
    """Maps `batch` rows to the key ranges of `files` by the first of `keys`, without opening those files.

    Keys are bucketed by rounding down to the nearest range boundary, so the state is bounded by the file count.
    """

    def __init__(
        self,
        files: Sequence[StoredFile],
        batch: DataFrame,
        keys: Sequence[str],
        file_bytes: int = TARGET_FILE_BYTES,
    ):
        self._files, self._file_bytes = files, file_bytes
        self._keys = keys
        bounds = sorted(
            {"", *(file.least for file in files), *(file.end for file in files)}
        )
        ranks = batch.select(_key_as_string(keys[0]).alias("text")).select(
            search_sorted("text", bounds).alias("rank")
        )
        self._rows = {
            bounds[rank - 1]: row_count
            for rank, row_count in ranks.groupBy("rank").count().collect()
        }
        self._places = sorted(self._rows)

    def __bool__(self) -> bool:
        return bool(self._rows)

    def files_in_range(self) -> list[StoredFile]:
        """Return the files whose key range includes a batch key."""
        return [
            file
            for file in self._files
            if _find_index_range(self._places, file.least, file.end)
        ]

    def small_neighbours(self, touched: Set[StoredFile]) -> set[StoredFile]:
        """Return the small files to compact: those adjacent to a batch key or to a large `touched` file.

        A key inside a small file's range selects that file and none of its neighbours.
        """
        threshold = self._file_bytes / 4
        small_in_range = {
            file for file in self.files_in_range() if file.size < threshold
        }
        uncovered_keys, cursor = [], 0
        for covered in (
            _find_index_range(self._places, file.least, file.end)
            for file in sorted(small_in_range)
        ):
            uncovered_keys += self._places[cursor : covered.start]
            cursor = max(cursor, covered.stop)
        uncovered_keys += self._places[cursor:]
        ends = ["", *sorted(file.end for file in self._files)]
        starts = ["", *sorted(file.least for file in self._files)]
        touched_bounds = {
            key
            for file in touched
            if file.size >= threshold
            for key in (file.least, file.end)
        } - {""}

        def is_adjacent(file: StoredFile) -> bool:
            # Extend the file's range on each side to the nearest boundary of another file.
            low = max(
                ends[bisect_right(ends, file.least) - 1],
                starts[max(bisect_left(starts, file.least) - 1, 0)],
            )
            next_idx = bisect_left(starts, file.end), bisect_right(ends, file.end)
            high = min(
                [
                    *starts[next_idx[0] : next_idx[0] + 1],
                    *ends[next_idx[1] : next_idx[1] + 1],
                ],
                default=None,
            )
            return (
                bool(_find_index_range(uncovered_keys, low, high))
                or low in touched_bounds
                or high in touched_bounds
            )

        return small_in_range | {
            file for file in self._files if file.size < threshold and is_adjacent(file)
        }

    def write(
        self,
        merge: Callable[..., DataFrame],
        output_dir: str,
        replaced: Set[StoredFile],
        touched: Set[StoredFile],
        batch_bytes: float,
    ) -> None:
        """Merge the batch with the `replaced` files and write the result sorted by key.

        `merge` is `merge_rows` bound to both inputs. One shuffle co-locates matching rows and partitions the output.
        Each rewrite range gets one output file per `touched` file, and more only if its size requires them.
        """
        ranges = self._stretches(
            replaced, touched, batch_bytes / sum(self._rows.values())
        )
        file_counts = [
            max(key_range.touched, math.ceil(key_range.size / self._file_bytes), 1)
            for key_range in ranges
        ]
        min_partitions = math.ceil(
            sum(key_range.size for key_range in ranges) / self._file_bytes
        )
        num_partitions = max(sum(file_counts) - len(file_counts) + 1, min_partitions)
        merged = merge()
        range_col, split_col, sort_col = (
            unique_column_name(merged, name) for name in ("stretch", "place", "text")
        )
        is_split = get(
            collection_literal([count > 1 for count in file_counts], "array<boolean>"),
            col(range_col),
        )
        keys = [quoted(key) for key in self._keys]

        def repartition_and_sort(df: DataFrame) -> DataFrame:
            partitioned = df.repartitionByRange(
                num_partitions, range_col, split_col
            ).withColumn(sort_col, _key_as_string(self._keys[0]))
            return partitioned.sortWithinPartitions(
                range_col, split_col, sort_col, *keys
            )

        def apply_layout(df: DataFrame) -> DataFrame:
            keyed = (
                df.withColumn(sort_col, _key_as_string(self._keys[0]))
                .withColumn(
                    range_col,
                    search_sorted(
                        sort_col, [key_range.start for key_range in ranges[1:]]
                    ),
                )
                .withColumn(split_col, when(is_split, struct(sort_col, *keys[1:])))
            )
            clustered = with_texts_packed(
                keyed.drop(sort_col), repartition_and_sort, used=self._keys
            )
            return clustered.select(
                *map(quoted, df.columns), range_col, split_col, sort_col
            )

        merge(arrange=apply_layout).drop(split_col, sort_col).write.partitionBy(
            range_col
        ).parquet(output_dir)

    def _stretches(
        self, replaced: Set[StoredFile], touched: Set[StoredFile], row_bytes: float
    ) -> list[_RewriteRange]:
        boundaries = [
            "",
            *sorted(file.least for file in self._files if file not in replaced),
        ]
        intervals = [
            (file.least, file.greatest, file.size, file in touched) for file in replaced
        ]
        intervals += [
            (key, key, row_count * row_bytes, False)
            for key, row_count in self._rows.items()
        ]
        ranges, max_key_seen = [], ""
        for min_key, max_key, size, is_touched in sorted(intervals):
            if (
                boundary := boundaries[bisect_right(boundaries, min_key) - 1]
            ) > max_key_seen or not ranges:
                ranges.append(_RewriteRange(boundary))
            ranges[-1].size += size
            ranges[-1].touched += is_touched
            max_key_seen = max(max_key_seen, max_key)
        return ranges
