"""Exact string similarity matching that minimizes candidate pairs without missing a match.

A spelling's match key is its tokens in sorted order. Keys of lengths a and b whose longest common
subsequence (LCS) has length L have a similarity of 200 * L / (a + b).

Short keys can only be similar if they share a deletion variant, obtained by deleting at most two characters from each.
Grouping by deletion variant therefore matches them without generating or comparing any pairs.

Longer keys have too many deletion variants. They start in one bucket per pair of lengths, and buckets are split
recursively: the common prefix and suffix of a bucket's keys are stripped, and the remainder is indexed by positional
segments (`alignments.cut`). Spark iteratively splits the buckets that are too large for one task, and each task
continues splitting its own buckets locally. Candidate pairs are generated only in the final buckets and compared in
the same task. They are never shuffled: a bucket emits fewer links than it has keys.

When the allowed deletions cover nearly all differing characters, splitting cannot separate the keys. Such buckets are
compared pairwise, in tiles distributed across all tasks. The misspellings of a frequent town name form such a bucket,
but there the first match connects a key to the whole cluster, and the remaining comparisons are skipped.
"""

import math
import sys
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    expr,
    inline,
    lower,
    size,
    sort_array,
    split,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cartwake.functions.text import ColumnOrName, tidy
from cartwake.operators import alignments
from cartwake.operators.alignments import (
    Piece,
    to_code_points,
    compute_lcs_lengths,
    cut,
    find_candidate_pairs,
)
from cartwake.operators.columns import aliased_columns, union_by_name
from cartwake.operators.graph import with_connected_components
from cartwake.operators.skew import skew_join, with_group_aggregates
from cartwake.session import materialize, get_shuffle_partitions
from cartwake.sizing import has_small_input, materialize_if_needed

# Approximate maximum number of keys from each side of a bucket that a task processes at once.
TILE_KEYS = 8_192
# Each extra tile replicates and re-splits keys, so shrink tiles only to give each task a few, and not below this minimum.
_LEAST_TILE_KEYS, _TILES_PER_TASK = 2_048, 2

_ENTRY_TYPE = pa.struct([("row_count", pa.int64()), ("spelling", pa.string())])
_PIECE_TYPE = pa.struct(
    [
        ("starts", pa.list_(pa.int32())),
        ("losses", pa.list_(pa.int32())),
        ("needed", pa.int32()),
    ]
)
# A key assigned to a bucket. `copies` is an upper bound on its replication factor from the splits so far.
_MEMBER_SCHEMA = pa.schema(
    [
        ("bucket", pa.string()),
        ("side", pa.int32()),
        ("entry", _ENTRY_TYPE),
        ("key", pa.string()),
        ("pieces", pa.list_(_PIECE_TYPE)),
        ("copies", pa.float64()),
    ]
)
_LINKS_TYPE = pa.list_(pa.struct([("one", _ENTRY_TYPE), ("other", _ENTRY_TYPE)]))
_TILE_SCHEMA = pa.schema(
    [
        ("pairs_formed", pa.int64()),
        ("pairs_compared", pa.int64()),
        ("links", _LINKS_TYPE),
    ]
)
_ROWS_PER_BATCH = 2_000
_FIRST_BLOCK, _BLOCK_GROWTH = 32, 8

# Pickle the task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(alignments)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_spelling(column: ColumnOrName) -> Column:
    return lower(tidy(column))


def count_spellings(df: DataFrame, column: str, weight: str = "1") -> DataFrame:
    """Return each distinct non-blank `spelling` in `column` with its `row_count`, weighting each row by `weight`."""
    counts = df.groupBy(normalize_spelling(column).alias("spelling")).agg(
        expr(f"sum({weight}) AS row_count")
    )
    # Spellings are small but expensive to process downstream, so use all shuffle partitions regardless of data size.
    repartitioned = counts.repartition(
        get_shuffle_partitions(df.sparkSession), xxhash64("spelling")
    )
    return materialize(repartitioned, "spellings").where("spelling IS NOT NULL")


def with_canonical_spellings(counts: DataFrame, similarity: int) -> DataFrame:
    """Add `canonical`, the most frequent direct match, to `count_spellings` output. Ties go to the greatest string."""
    best_matches = (
        _find_neighbours(counts, similarity)
        .groupBy("spelling", "row_count")
        .agg(F.max("neighbour").alias("best"))
    )
    return best_matches.selectExpr(
        "spelling", "row_count", "best.spelling AS canonical"
    )


def spelling_changes(counts: DataFrame, similarity: int) -> DataFrame:
    """Return the `spelling` to `canonical` mapping for spellings that differ from their canonical form."""
    changes = (
        with_canonical_spellings(counts, similarity)
        .where("spelling != canonical")
        .select("spelling", "canonical")
    )
    # Materialize the mapping so the planner knows its size and can broadcast it if it is small, avoiding a shuffle.
    return materialize(changes, "spelling-changes")


def apply_spelling_changes(
    df: DataFrame, column: str, changes: DataFrame, spread_by: list[str]
) -> DataFrame:
    """Normalize `column` and apply the mapping from `spelling_changes`. Blank values become null."""
    joined = skew_join(
        df.withColumn(column, normalize_spelling(column)),
        changes.toDF(column, "canonical"),
        [column],
        spread_by,
    )
    return joined.withColumn(column, coalesce("canonical", column)).select(*df.columns)


def canonicalize_spellings(
    df: DataFrame, column: str, counts: DataFrame, similarity: int, spread_by: list[str]
) -> DataFrame:
    """Replace `column` with its canonical spelling according to `counts`. Blank values become null."""
    return apply_spelling_changes(
        df, column, spelling_changes(counts, similarity), spread_by
    )


def cluster_spellings(counts: DataFrame, similarity: int) -> DataFrame:
    """Cluster `count_spellings` output by transitive similarity, labelling each cluster with its most frequent spelling."""
    edges = _find_neighbours(counts, similarity).select(
        "spelling", "neighbour.spelling"
    )
    return with_group_aggregates(
        with_connected_components(counts, "spelling", edges, "cluster"),
        ["cluster"],
        ["spelling"],
        expr("max_by(spelling, struct(row_count, spelling)) AS canonical"),
        expr("count(*) AS cluster_spellings"),
        expr("sum(row_count) AS cluster_rows"),
    ).select("spelling", "canonical", "cluster_spellings", "cluster_rows")


def _find_neighbours(counts: DataFrame, similarity: int) -> DataFrame:
    """Return rows of `spelling`, `row_count` and a similar `neighbour` (row_count, spelling).

    The result omits some similar pairs, but includes each spelling's best neighbour and enough other
    links to connect every cluster.
    """
    if not 60 <= similarity < 100:
        raise ValueError(f"similarity must lie between 60 and 99, not {similarity}")
    keyed = _build_match_keys(counts)
    max_short_length = _max_short_key_length(similarity)
    long_links = (
        link_long_keys(counts, similarity)
        .select(inline("links"))
        .selectExpr("stack(2, one, other, other, one)")
    )
    self_links = keyed.where(f"size > {max_short_length}").select("entry", "entry")
    links = (
        _link_short_keys(keyed, similarity, max_short_length)
        .union(long_links)
        .union(self_links)
    )
    return links.select("entry.spelling", "entry.row_count", "neighbour")


def _build_match_keys(counts: DataFrame) -> DataFrame:
    keyed = counts.withColumn(
        "key", array_join(sort_array(split("spelling", r"(?U)\s+")), " ")
    )
    return keyed.selectExpr(
        "struct(row_count, spelling) AS entry", "key", "length(key) AS size"
    )


def _max_short_key_length(similarity: int) -> int:
    """Return the maximum key length for which the `similarity` threshold allows at most two deletions."""
    return (3 * (200 - similarity) - 1) // (200 - 2 * similarity)


def _link_short_keys(
    keyed: DataFrame, similarity: int, max_short_length: int
) -> DataFrame:
    """Link each short key to the best key of each length that shares a sufficiently long deletion variant."""
    max_deletions = f"size * {200 - 2 * similarity} DIV {200 - similarity}"
    variants = (
        keyed.where(f"size <= {max_short_length}")
        .selectExpr(
            "*", f"explode(sequence(0, IF({max_deletions} >= 1, size, 0))) AS cut"
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, IF({max_deletions} >= 2 AND cut > 0, cut - 1, 0))) AS second_cut",
        )
        .selectExpr("*", "IF(cut = 0, key, overlay(key, '', cut, 1)) AS rest")
        .selectExpr(
            "entry",
            "size",
            "IF(second_cut = 0, rest, overlay(rest, '', second_cut, 1)) AS remnant",
        )
    )
    # A window partition holds only the distinct spellings within two deletions of a variant, regardless of row counts.
    variant_window = Window.partitionBy("remnant")
    best_by_length = (
        expr(f"max(IF(size = length(remnant) + {deletions}, entry, NULL))").over(
            variant_window
        )
        for deletions in range(3)
    )
    return (
        variants.withColumn("best", array(*best_by_length))
        .selectExpr(
            "entry",
            "size",
            "length(remnant) AS shared",
            "posexplode(best) AS (cuts, neighbour)",
        )
        .where(
            f"neighbour IS NOT NULL AND 200 * shared >= {similarity} * (size + shared + cuts)"
        )
        .select("entry", "neighbour")
    )


def link_long_keys(
    counts: DataFrame, similarity: int, tile_keys: int = TILE_KEYS
) -> DataFrame:
    """Link similar spellings whose longer key exceeds the short-key limit. `tile_keys` only affects work distribution.

    Returns one row per tile, with its `links` (`one`, `other`) and the number of pairs generated and compared.
    """
    members = _bucket_by_length(_build_match_keys(counts), similarity)
    finalized = []
    num_splits = [
        _num_splits_expr(side, tile_keys, get_shuffle_partitions(counts.sparkSession))
        for side in ("longer", "shorter")
    ]
    tile_replication = expr(
        f"(longer * {num_splits[1]} + shorter * {num_splits[0]}) / (longer + shorter)"
    )
    needs_split = (size("pieces") > 0) & (tile_replication > col("copies"))
    while not has_small_input(counts) and not members.where(needs_split).isEmpty():
        finalized.append(members.where(~needs_split))
        members = _split_buckets(
            members.where(needs_split).withColumn("tile_copies", tile_replication)
        )

    tiles = (
        union_by_name(members, *finalized)
        .selectExpr(*_MEMBER_SCHEMA.names, f"array({', '.join(num_splits)}) AS parts")
        .selectExpr(
            "*",
            "pmod(hash(entry), parts[side]) AS own",
            "explode(sequence(0, parts[1 - side] - 1)) AS other",
        )
        .selectExpr(
            "concat_ws('/', bucket, IF(side = 0, own, other), IF(side = 0, other, own)) AS tile",
            "*",
        )
        .select("tile", "side", "entry", "key", "pieces")
        # Tiles are small but CPU-intensive, so use all shuffle partitions regardless of data size.
        .repartition(get_shuffle_partitions(counts.sparkSession), "tile")
        .sortWithinPartitions("tile", "entry")
    )
    return tiles.mapInArrow(
        partial(_link_tiles, similarity), from_arrow_schema(_TILE_SCHEMA)
    )


def _num_splits_expr(count_col: str, tile_keys: int, num_tasks: int) -> str:
    """Return SQL for the number of splits of a bucket side: enough to bound tile size and keep all tasks busy."""
    target_splits = math.isqrt(_TILES_PER_TASK * num_tasks)
    return f"int(greatest(ceil({count_col} / {tile_keys}), least(ceil({count_col} / {_LEAST_TILE_KEYS}), {target_splits})))"


def _bucket_by_length(keyed: DataFrame, similarity: int) -> DataFrame:
    """Assign each key to one bucket per compatible key length in the data, and add the key count of each side."""
    length_counts = materialize_if_needed(keyed.groupBy("size").count(), "key-sizes")
    min_match_length = (
        f"int(({similarity}L * size + {199 - similarity}) DIV {200 - similarity})"
    )
    bucket_sides = (
        length_counts.where(f"size > {_max_short_key_length(similarity)}")
        .selectExpr(
            "size",
            "count AS longer",
            f"explode(sequence({min_match_length}, size)) AS partner",
        )
        .join(length_counts.toDF("partner", "shorter"), "partner")
        .withColumn(
            "needed", expr(f"int(({similarity}L * (size + partner) + 199) DIV 200)")
        )
        .selectExpr(
            "concat_ws(',', size, partner) AS bucket",
            "array(struct(array(0, 0) AS starts, array(size - needed, partner - needed) AS losses, needed)) AS pieces",
            "1D AS copies",
            "longer",
            "shorter",
            "posexplode(array(size, partner)) AS (side, size)",
        )
    )
    return skew_join(
        keyed,
        materialize_if_needed(bucket_sides, "length-buckets"),
        ["size"],
        spread_by=["entry"],
        how="inner",
    ).drop("size")


def _split_buckets(members: DataFrame) -> DataFrame:
    """Split each bucket once without collecting it. A prefix common to its min and max strings is common to all."""
    segment = "substring(key, pieces[0].starts[side] + 1, pieces[0].needed + pieces[0].losses[side])"
    bounds = aliased_columns(
        heads=f"array(min({segment}), max({segment}))",
        tails=f"array(min(reverse({segment})), max(reverse({segment})))",
    )
    with_bounds = with_group_aggregates(members, ["bucket"], ["entry"], *bounds)
    repartitioned = with_bounds.repartition(
        get_shuffle_partitions(members.sparkSession), "entry"
    ).sortWithinPartitions("bucket")
    rebucketed = materialize(
        repartitioned.mapInArrow(_rebucket_batches, from_arrow_schema(_MEMBER_SCHEMA)),
        "cut-keys",
    )
    stats = aliased_columns(
        longer="count_if(side = 0)",
        shorter="count_if(side = 1)",
        is_mixed="min(entry) != max(entry)",
    )
    with_stats = with_group_aggregates(rebucketed, ["bucket"], ["entry"], *stats)
    return materialize(
        with_stats.where("longer > 0 AND shorter > 0 AND is_mixed").drop("is_mixed"),
        "buckets",
    )


def _group_consecutive_rows(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[Iterator[dict]]:
    return (
        rows
        for _, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(key)
        )
    )


def _rebucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rebucketed = chain.from_iterable(
        map(_rebucket_members, _group_consecutive_rows(batches, "bucket"))
    )
    return (
        pa.RecordBatch.from_pylist(list(rows), _MEMBER_SCHEMA)
        for rows in batched(rebucketed, _ROWS_PER_BATCH)
    )


def _rebucket_members(members: Iterator[dict]) -> Iterator[dict]:
    """Assign a subset of one bucket's members to child buckets, emitting one row per assignment."""
    first = next(members)
    piece, *remaining_pieces = (Piece(**fields) for fields in first["pieces"])
    piece = piece.without_stem(
        len(commonprefix(first["heads"])), len(commonprefix(first["tails"]))
    )
    members, replication = chain([first], members), first["copies"] * max(
        piece.fan_out(), 1
    )
    if replication > first["tile_copies"]:
        # Tiling replicates keys less than this split would, so mark the bucket as final.
        return (member | {"copies": math.inf} for member in members)
    branches = [
        (positions_by_side, [part._asdict() for part in pieces])
        for positions_by_side, pieces in cut(piece, remaining_pieces)
    ]
    return (
        member
        | {
            "bucket": f"{member['bucket']}/{branch_id}:{signature}",
            "pieces": pieces,
            "copies": replication,
        }
        for member in members
        for branch_id, (positions_by_side, pieces) in enumerate(branches)
        for signature in {
            "".join([member["key"][index] for index in positions])
            for positions in positions_by_side[member["side"]]
        }
    )


def _link_tiles(
    similarity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for members in map(list, _group_consecutive_rows(batches, "tile")):
        if all(
            sides := [
                [member for member in members if member["side"] == side]
                for side in (0, 1)
            ]
        ):
            buffer.append(_link_tile(similarity, *sides))
            buffer_size += 1 + len(buffer[-1]["links"])
        if buffer_size >= _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, _TILE_SCHEMA)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _TILE_SCHEMA)


def _link_tile(similarity: int, longer: list[dict], shorter: list[dict]) -> dict:
    """Link similar keys across the two sides of a tile. Each side must be sorted by entry.

    In descending entry order, each key is linked to the greatest matching entry in each connected component formed so
    far. This gives every key its best neighbour and avoids redundant links between connected keys. Candidates are
    compared in blocks of increasing size, skipping those in components that have already matched.
    """
    keys, other_keys = (
        to_code_points([member["key"] for member in side]) for side in (longer, shorter)
    )
    entries, other_entries = (
        [(*member["entry"].values(),) for member in side] for side in (longer, shorter)
    )
    candidate_masks = find_candidate_pairs(
        [keys, other_keys], [Piece(**fields) for fields in longer[0]["pieces"]]
    )
    components = np.arange(len(other_keys))
    links = []
    pairs_formed = 0
    pairs_compared = 0
    for entry, key, candidate_mask in zip(
        entries[::-1], keys[::-1], candidate_masks[::-1], strict=True
    ):
        # Equal-length keys appear on both sides, so consider only smaller entries to avoid duplicate pairs.
        end = (
            bisect_left(other_entries, entry)
            if len(key) == other_keys.shape[1]
            else None
        )
        candidates = np.flatnonzero(np.unpackbits(candidate_mask)[:end].view(bool))[
            ::-1
        ]
        linked_components = []
        block_size = _FIRST_BLOCK
        pairs_formed += len(candidates)
        while len(candidates):
            block = candidates[:block_size]
            candidates = candidates[block_size:]
            block_size = block_size * _BLOCK_GROWTH
            matches = block[
                200 * compute_lcs_lengths(key, other_keys[block])
                >= similarity * (len(key) + other_keys.shape[1])
            ]
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            links += [(entry, other_entries[index]) for index in matches[first_indices]]
            linked_components += matched_components.tolist()
            pairs_compared += len(block)
            if len(candidates) and len(matched_components):
                candidates = candidates[
                    ~np.isin(components[candidates], matched_components, kind="sort")
                ]
        if len(linked_components) > 1:
            components[np.isin(components, linked_components, kind="sort")] = (
                linked_components[0]
            )
    return {
        "pairs_formed": pairs_formed,
        "pairs_compared": pairs_compared,
        "links": links,
    }
