"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Every anchor is scored against every row using exact integer arithmetic. Anchors and candidates are partitioned into the
cells of a grid. A task holds one cell's anchors in memory, streams its candidates in tiles, scores them with Strassen
matrix multiplication, and keeps only a bounded top-k heap per search. Spark merges the heaps from all cells. The first
pass finds the positives, which determine the score windows for the second pass. Nothing is collected or broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, lit

from cartwake.llm.arrays import (
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    list_lengths,
    to_list_array,
    lengths_to_run_ids,
    ranges,
    find_runs,
)
from cartwake.llm.kernels import column, flat_map_kernel
from cartwake.llm.strassen import LEAF_SIZE, multiply, find_overflows
from cartwake.operators.columns import aliased_columns, union_by_name
from cartwake.operators.keys import deduplicate_by_key, top_n_per_key
from cartwake.operators.skew import skew_join
from cartwake.session import materialize, get_shuffle_partitions

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
# Each vector is packed as integers of `width` bytes, using the smallest width that fits all its components.
_VECTORS_SCHEMA = "id long, label long, is_anchor boolean, width int, vector binary"
_HEAPS_SCHEMA = "anchor_id long, search int, ids array<long>, scores array<long>"


@dataclass(frozen=True)
class MiningSettings:
    # Each component x is quantised to floor(scale * x).
    scale: int = 256
    positives: int = 5
    negatives: int = 10
    # Inclusive bounds on a negative's score, as percentages of its positive's score.
    window_percent: tuple[int, int] = (30, 90)
    # These only affect partitioning, not results: the approximate maximum (anchors, candidates) per cell and per tile.
    cell_shape: tuple[int, int] = (32_768, 1 << 20)
    tile_shape: tuple[int, int] = (256, 1_024)
    leaf_size: int = LEAF_SIZE


class TopKHeaps:
    """Tracks the top `size` entries by score for each search, breaking ties by smaller id.

    Each heap is stored as a sorted row, so its root (the next entry to evict) is the last element. Pushing the entries
    of other heaps merges them, and the result is independent of insertion order.
    """

    def __init__(self, num_searches: int, size: int):
        self.scores = np.full((num_searches, size), _LOWEST)
        self.ids = np.full((num_searches, size), _HIGHEST)
        self.counts = np.zeros(num_searches, np.int64)

    def push(self, heap_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        updated_heaps = np.unique(heap_ids)
        size = self.scores.shape[1]
        existing = np.repeat(updated_heaps, self.counts[updated_heaps]), ranges(
            0, self.counts[updated_heaps]
        )
        heap_ids = np.r_[existing[0], heap_ids]
        scores = np.r_[self.scores[existing], scores]
        ids = np.r_[self.ids[existing], ids]
        order = np.lexsort((ids, ~scores, heap_ids))
        starts, counts = find_runs(heap_ids[order])
        self.counts[updated_heaps] = counts = np.minimum(counts, size)
        top_k = order[ranges(starts, counts)]
        slots = ranges(0, counts)
        self.scores[heap_ids[top_k], slots], self.ids[heap_ids[top_k], slots] = (
            scores[top_k],
            ids[top_k],
        )


def mine_hard_negatives(
    rows: DataFrame,
    settings: MiningSettings = MiningSettings(),
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    is_anchor: str = "is_anchor",
) -> DataFrame:
    """Mine training triples: anchor_id, positive_id, rank, negative_id, positive_score, negative_score, positive_rank.

    A row's score is the inner product of its scaled vector with the anchor's; shorter vectors are zero-padded. Rows are
    ranked by descending score, with ties broken by smaller id. An anchor's positives are the top-ranked other rows with
    the same integer `label`. For each positive, `rank` orders the top rows with a different label inside the score
    window. A positive with a score below zero has an empty window. Anchors and positives with no negatives are omitted.

    Rows are skipped if their id, label, vector or any component is null, or if a scaled component is non-finite or
    overflows int64. Pairs whose score overflows int64 are also skipped. Duplicate rows each count as a candidate, but
    anchors are deduplicated by id, keeping the smallest by label and vector. Other columns are not read. Empty input
    produces an empty DataFrame.
    """
    input_cols = (
        column(vector).cast("array<double>"),
        column(key).cast("long"),
        column(label).cast("long"),
    )
    valid_df = rows.filter(
        input_cols[0].isNotNull()
        & input_cols[1].isNotNull()
        & input_cols[2].isNotNull()
    )
    scaled_df = flat_map_kernel(
        valid_df,
        partial(_scale_vectors, settings.scale),
        _VECTORS_SCHEMA,
        *input_cols,
        column(is_anchor).eqNullSafe(True),
    )
    candidates = materialize(scaled_df, "vectors")
    anchors = deduplicate_by_key(
        candidates.filter("is_anchor"), ["id"], ["label", "width", "vector"]
    )
    row_counts = candidates.selectExpr("count_if(is_anchor)", "count(*)").first()
    grid_shape = _choose_grid_shape(
        row_counts, get_shuffle_partitions(rows.sparkSession), settings
    )

    unbounded_window = {"lows": array(lit(_LOWEST)), "highs": array(lit(_HIGHEST))}
    positives = _search_top_k(
        anchors.withColumns(unbounded_window),
        candidates,
        grid_shape,
        settings,
        same_label=True,
    )
    positives = materialize(
        positives.selectExpr("anchor_id", "rank - 1 AS search", "id", "score"),
        "positives",
    )

    positive_scores = positives.groupBy("anchor_id").agg(
        *aliased_columns(scores="sort_array(collect_list(struct(search, score))).score")
    )
    low, high = (
        f"CAST(score AS decimal(19)) * {percent} / 100"
        for percent in settings.window_percent
    )
    score_windows = positive_scores.selectExpr(
        "anchor_id AS id",
        f"transform(scores, score -> bigint(greatest({_LOWEST}, least(ceil({low}), {_HIGHEST})))) AS lows",
        f"transform(scores, score -> bigint(greatest({_LOWEST}, least(floor({high}), {_HIGHEST})))) AS highs",
    )
    negatives = _search_top_k(
        anchors.join(score_windows, "id"),
        candidates,
        grid_shape,
        settings,
        same_label=False,
    )
    positives = positives.toDF("anchor_id", "search", "positive_id", "positive_score")
    return positives.join(negatives, ["anchor_id", "search"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
        "search + 1 AS positive_rank",
    )


def build_training_examples(
    triples: DataFrame, docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Join `triples` to their texts: anchor_id, positive_id, `anchor`, `positive`, and `negatives` ordered by rank.

    `docs` is scanned once and filtered to the ids referenced by a triple. Skewed ids, such as a negative shared by many
    anchors, are spread across tasks. An id with no document gets a null text, and one with several gets the smallest.
    Triples are deduplicated, texts are not truncated, and other columns are not read. Empty `triples` produces an empty
    DataFrame.
    """
    pair_keys = ["anchor_id", "positive_id"]
    roles_df = triples.selectExpr(
        *pair_keys,
        "stack(3, -1, anchor_id, 0, positive_id, rank, negative_id) AS (place, id)",
    )
    roles_df = materialize(roles_df.distinct(), "example-roles")
    texts_df = (
        docs.select(column(key).cast("long"), column(text)).toDF("id", "text").dropna()
    )
    referenced_df = texts_df.join(
        materialize(roles_df.select("id").distinct(), "example-ids"), "id", "left_semi"
    )
    joined_df = skew_join(
        roles_df,
        materialize(
            deduplicate_by_key(referenced_df, ["id"], ["text"]), "example-texts"
        ),
        ["id"],
        pair_keys,
    )
    examples_df = joined_df.groupBy(*pair_keys).agg(
        *aliased_columns(texts="sort_array(collect_list(struct(place, text))).text")
    )
    negatives_expr = "slice(texts, 3, size(texts)) AS negatives"
    return examples_df.selectExpr(
        *pair_keys, "texts[0] AS anchor", "texts[1] AS positive", negatives_expr
    )


def _scale_vectors(
    scale: int,
    vectors: pa.ListArray,
    ids: pa.Array,
    labels: pa.Array,
    is_anchor: pa.Array,
) -> dict:
    lengths = list_lengths(vectors)
    row_indices = lengths_to_run_ids(lengths)
    with np.errstate(over="ignore"):
        values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False))
    widths = np.zeros(len(lengths), np.int32)
    for width in (8, 4, 2, 1):
        in_range = (-(2.0 ** (8 * width - 1)) <= values) & (
            values < 2.0 ** (8 * width - 1)
        )
        widths[np.bincount(row_indices[~in_range], minlength=len(lengths)) == 0] = width
    int64_bytes = (
        np.where(widths[row_indices] > 0, values, 0)
        .astype("<i8")
        .view(np.uint8)
        .reshape(-1, 8)
    )
    packed = from_byte_buffer(
        int64_bytes[np.arange(8) < widths[row_indices, None]],
        lengths_to_offsets(lengths * widths),
    )
    is_valid = widths > 0
    fields = {
        "id": ids,
        "label": labels,
        "is_anchor": is_anchor,
        "width": pa.array(widths),
        "vector": packed,
    }
    return {name: values.filter(is_valid) for name, values in fields.items()}


def _matrix(rows: pa.RecordBatch) -> np.ndarray:
    """Unpack the vectors packed by `_scale_vectors` into the rows of an int64 matrix, zero-padding shorter ones."""
    (data, offsets), widths = to_byte_buffer(rows["vector"]), rows["width"].to_numpy()
    lengths = np.diff(offsets) // widths
    matrix = np.zeros((len(rows), lengths.max()), np.int64)
    for width in np.unique(widths):
        mask = (widths == width)[:, None] & (
            np.arange(matrix.shape[1]) < lengths[:, None]
        )
        matrix[mask] = data[np.repeat(widths == width, np.diff(offsets))].view(
            f"<i{width}"
        )
    return matrix


def _choose_grid_shape(
    row_counts: tuple[int, int], num_tasks: int, settings: MiningSettings
) -> tuple[int, int]:
    """Choose the number of anchor and candidate groups needed to bound the cell size and keep `num_tasks` busy."""
    num_groups = [
        math.ceil(max(size, 1) / max_size)
        for size, max_size in zip(row_counts, settings.cell_shape, strict=True)
    ]
    # Each extra candidate group replicates every anchor and its heaps, which costs more than replicating a candidate.
    weights = 1 + settings.positives * settings.negatives // 8, 1
    while num_groups[0] * num_groups[1] < num_tasks:
        splittable_sides = [
            side
            for side in (0, 1)
            if row_counts[side] / num_groups[side] > 4 * settings.tile_shape[side]
        ]
        if not splittable_sides:
            break
        num_groups[
            max(
                splittable_sides,
                key=lambda side: weights[side] * row_counts[side] / num_groups[side],
            )
        ] += 1
    return num_groups[0], num_groups[1]


def _search_top_k(
    anchors: DataFrame,
    candidates: DataFrame,
    grid_shape: tuple[int, int],
    settings: MiningSettings,
    same_label: bool,
) -> DataFrame:
    """Return the `rank`, `id` and `score` of the top-k rows per anchor and `search`, scoring from `lows` to `highs`."""
    (grid_rows, grid_cols), size = grid_shape, (
        settings.positives if same_label else settings.negatives
    )
    first_in_row = f"pmod(hash(id), {grid_rows}) * {grid_cols}"
    # Partition candidates using their file row index, which spreads out duplicate rows and is deterministic on retry.
    first_in_column = f"int(pmod(_metadata.row_index + hash(id), {grid_cols}))"
    row_cells_expr = (
        f"explode(sequence({first_in_row}, {first_in_row} + {grid_cols - 1})) AS cell"
    )
    column_cells_expr = f"explode(sequence({first_in_column}, {grid_rows * grid_cols - 1}, {grid_cols})) AS cell"
    replicated_dfs = anchors.selectExpr(
        "*", "0 AS side", row_cells_expr
    ), candidates.selectExpr("*", "1 AS side", column_cells_expr)
    cells_df = (
        union_by_name(*replicated_dfs)
        .repartitionById(grid_rows * grid_cols, "cell")
        .sortWithinPartitions("cell", "side", "label")
    )
    heaps_df = cells_df.mapInArrow(
        partial(_search_cells, settings, same_label, size), _HEAPS_SCHEMA
    )
    entries_df = heaps_df.selectExpr(
        "anchor_id", "search", "inline(arrays_zip(ids, scores)) AS (id, score)"
    )
    return top_n_per_key(
        entries_df, ["anchor_id", "search"], [desc("score"), "id"], size, "rank"
    )


def _search_cells(
    settings: MiningSettings,
    same_label: bool,
    size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the top-k heaps for each cell. Input rows must be sorted by cell, with anchors first."""

    def split_into_tiles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start, count in zip(
            *find_runs(batch["cell"].to_numpy(), batch["side"].to_numpy()), strict=True
        ):
            tile_size = settings.tile_shape[batch["side"][start].as_py()]
            yield from (
                batch.slice(start + offset, min(tile_size, count - offset))
                for offset in range(0, count, tile_size)
            )

    for _, cell_tiles in groupby(
        (tile for batch in batches for tile in split_into_tiles(batch)),
        lambda tile: tile["cell"][0],
    ):
        anchor_tiles = []
        for tile in cell_tiles:
            if tile["side"][0].as_py() == 0:
                anchor_tiles.append(_AnchorTile(tile, size))
                continue
            tile = tile.sort_by("id")
            ids = tile["id"].to_numpy()
            labels = tile["label"].to_numpy()
            matrix = _matrix(tile)
            for anchor_tile in anchor_tiles:
                anchor_tile.score(ids, labels, matrix, same_label, settings.leaf_size)
        yield from (anchor_tile.found() for anchor_tile in anchor_tiles)


class _AnchorTile:
    """A tile of anchors, with one top-k heap per anchor and score window."""

    def __init__(self, rows: pa.RecordBatch, size: int):
        self._ids = rows["id"].to_numpy()
        self._labels = rows["label"].to_numpy()
        self._matrix = _matrix(rows)
        self._lows, self._highs = (
            rows[name].flatten().to_numpy() for name in ("lows", "highs")
        )
        self._owners = lengths_to_run_ids(list_lengths(rows["lows"]))
        self._searches = ranges(0, list_lengths(rows["lows"]))
        self._heaps = TopKHeaps(len(self._lows), size)

    def score(
        self,
        ids: np.ndarray,
        labels: np.ndarray,
        matrix: np.ndarray,
        same_label: bool,
        leaf_size: int,
    ) -> None:
        """Score a tile of candidates and update the heaps. The candidates must be sorted by id."""
        if not (
            is_eligible := ((self._labels[:, None] == labels) == same_label)
            & (self._ids[:, None] != ids)
        ).any():
            return
        scores = multiply(self._matrix, matrix, leaf_size)
        size = self._heaps.scores.shape[1]
        for pair in find_overflows(self._matrix, matrix, scores):
            is_eligible[pair] = False
        for search in range(self._searches.max() + 1):
            heap_ids = np.flatnonzero(self._searches == search)
            anchor_scores = scores[self._owners[heap_ids]]
            lows = np.maximum(self._lows[heap_ids], self._heaps.scores[heap_ids, -1])
            mask = (
                is_eligible[self._owners[heap_ids]]
                & (lows[:, None] <= anchor_scores)
                & (anchor_scores <= self._highs[heap_ids, None])
            )
            _keep_top_k(anchor_scores, mask, size)
            row_indices, candidate_indices = np.nonzero(mask)
            self._heaps.push(
                heap_ids[row_indices],
                anchor_scores[row_indices, candidate_indices],
                ids[candidate_indices],
            )

    def found(self) -> pa.RecordBatch:
        heaps = self._heaps
        is_occupied = np.arange(heaps.ids.shape[1]) < heaps.counts[:, None]
        ids, scores = (
            to_list_array(values[is_occupied], heaps.counts)
            for values in (heaps.ids, heaps.scores)
        )
        key_columns = {
            "anchor_id": self._ids[self._owners],
            "search": self._searches.astype(np.int32),
        }
        return pa.record_batch(key_columns | {"ids": ids, "scores": scores})


def _keep_top_k(scores: np.ndarray, mask: np.ndarray, size: int) -> None:
    """Limit `mask` in place to the top `size` entries per row by score, breaking ties by lowest column index."""
    if len(rows_to_trim := np.flatnonzero(np.count_nonzero(mask, axis=1) > size)):
        masked_scores = np.where(mask[rows_to_trim], scores[rows_to_trim], _LOWEST)
        threshold = np.partition(masked_scores, -size, axis=1)[:, -size, None]
        is_above = masked_scores > threshold
        is_tied = mask[rows_to_trim] & (masked_scores == threshold)
        mask[rows_to_trim] = is_above | is_tied & (
            is_tied.cumsum(axis=1) <= size - is_above.sum(axis=1, keepdims=True)
        )
