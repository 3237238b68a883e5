"""Group near-duplicate documents using SimHash fingerprints and BK-trees.

Distinct fingerprints are sharded so that any two within the Hamming radius share at least one shard (Manku et al.,
"Detecting Near-Duplicates for Web Crawling", 2007). Each task builds a BK-tree per shard and emits one edge per
grouped fingerprint instead of all pairs. Fingerprints and edges are never collected to the driver.

A large cluster of near duplicates produces oversized buckets, which are split into several shards. Searching each
shard independently connects most of the cluster, so only the fingerprints outside it are sent to the other shards.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, max_by, row_number, struct

from cartwake.llm.arrays import factorize, find_runs
from cartwake.llm.bk_trees import BKForest
from cartwake.llm.kernels import column, to_kernel_text, with_kernel_columns
from cartwake.llm.words import LOWER_WHITESPACE_DELIMITED, TokenizedTexts
from cartwake.operators.columns import (
    aliased_columns,
    union_by_name,
    unique_column_name,
)
from cartwake.operators.graph import with_connected_components
from cartwake.operators.skew import skew_join
from cartwake.session import materialize
from cartwake.sizing import materialize_if_needed, will_be_broadcast

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
# Target number of fingerprints per shard. Larger buckets are split.
SHARD_SIZE = 4096

_SHINGLES_PER_STEP = 1 << 16
_MEAN_BUCKET_SIZE = 256
_MAX_MASKS = 150


def with_fingerprints(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, text: str = "text"
) -> DataFrame:
    """Add a SimHash `fingerprint`: the bits set in more than half of the XXH64 hashes of the text's shingles.

    A shingle is `shingle` consecutive words, ASCII-lowercased and joined by spaces. Every occurrence is counted, and a
    shorter text forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle < 1:
        raise ValueError("a shingle needs at least one word")
    return with_kernel_columns(
        docs,
        partial(_compute_fingerprints, shingle),
        "fingerprint long",
        to_kernel_text(text),
    )


def _compute_fingerprints(shingle: int, texts: pa.Array) -> dict:
    words = TokenizedTexts(texts, LOWER_WHITESPACE_DELIMITED)
    lengths = np.minimum(words.counts, shingle)[words.owners]
    shingle_starts = np.flatnonzero(words.room >= lengths)
    votes = np.zeros((len(texts), 64), np.int64)
    for start in range(0, len(shingle_starts), _SHINGLES_PER_STEP):
        chunk = shingle_starts[start : start + _SHINGLES_PER_STEP]
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest,
                words.phrases(chunk, lengths[chunk]),
                repeat(SEED),
            ),
            "<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        run_starts, counts = find_runs(words.owners[chunk])
        for doc_index, offset, count in zip(
            words.owners[chunk[run_starts]].tolist(),
            run_starts.tolist(),
            counts.tolist(),
            strict=True,
        ):
            votes[doc_index] += (
                2 * bits[offset : offset + count].sum(axis=0, dtype=np.int32) - count
            )
    return {
        "fingerprint": np.packbits(votes > 0, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def group_near_duplicates(
    docs: DataFrame,
    shingle: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`. See `group_fingerprints`."""
    inputs = docs.select(column(key).alias("doc_id"), column(text).alias("text"))
    return group_fingerprints(
        materialize(with_fingerprints(inputs, shingle).drop("text"), "fingerprints"),
        radius,
    )


def group_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the smallest id in the row's connected component.

    Two fingerprints are connected if their Hamming distance is at most `radius`. Identical fingerprints, including
    duplicate rows, are searched once. Rows with a null id are never compared and get a null component. `shard_size`
    only affects partitioning, not the result.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    keyed = fingerprints.filter("doc_id IS NOT NULL")
    distinct = materialize(
        keyed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct-fingerprints",
    )
    masks = build_block_masks(radius, distinct.count())
    members = _assign_buckets(distinct, masks)
    shard_counts = members.groupBy("bucket").agg(
        ceil(F.count("*") / shard_size).alias("shards")
    )
    oversized_buckets = materialize(
        shard_counts.filter("shards > 1"), "overfull-buckets"
    )
    shard_id = expr("xxhash64(bucket, pmod(hash(bucket, fingerprint), shards))")
    shards = skew_join(
        members, oversized_buckets, ["bucket"], spread_by=["fingerprint"]
    ).withColumn("tree", shard_id)
    components = with_connected_components(
        distinct, "node", _find_tree_edges(shards, radius), "component_id"
    )

    if not oversized_buckets.isEmpty():
        groups = materialize(
            components.selectExpr("fingerprint", "component_id AS node"),
            "groups-within-shards",
        )
        oversized_bucket_members = skew_join(
            _assign_buckets(groups, masks),
            oversized_buckets,
            ["bucket"],
            ["fingerprint"],
            "inner",
        )
        edges = _find_tree_edges(
            pair_shards(
                materialize_if_needed(oversized_bucket_members, "crowded-buckets"),
                shard_size,
            ),
            radius,
        )
        merged_groups = with_connected_components(
            groups.select("node").distinct(), "node", edges, "component_id"
        )
        components = skew_join(
            groups, merged_groups, ["node"], spread_by=["fingerprint"]
        )

    labelled = skew_join(
        fingerprints, components.drop("node"), ["fingerprint"], spread_by=["doc_id"]
    )
    return labelled.selectExpr(
        "doc_id",
        "fingerprint",
        "IF(doc_id IS NULL, NULL, component_id) AS component_id",
    )


def build_block_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `radius` match under at least one mask.

    Bits are assigned round-robin to blocks, at most `radius` of which can differ. Each mask covers one combination of
    all but `radius` blocks. More blocks give more and wider masks, so blocks are added until the expected bucket size
    for `num_fingerprints` is small enough or the mask limit is reached.
    """
    num_blocks = radius + 1
    while (
        num_fingerprints >> (64 * (num_blocks - radius) // num_blocks)
        > _MEAN_BUCKET_SIZE
        and comb(num_blocks + 1, radius) <= _MAX_MASKS
    ):
        num_blocks += 1
    block_bits = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(selected_blocks)
        for selected_blocks in combinations(block_bits, num_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_buckets(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Explode each row into one row per mask, with a `bucket` shared by fingerprints that match under that mask."""
    bucket_exprs = ", ".join(
        f"xxhash64({mask_index}, fingerprint & {mask}L)"
        for mask_index, mask in enumerate(masks)
    )
    return fingerprints.selectExpr("*", f"explode(array({bucket_exprs})) AS bucket")


def pair_shards(members: DataFrame, shard_size: int) -> DataFrame:
    """Pair the shards of each `bucket` so that any two fingerprints from different groups (`node`) share a `tree`.

    The largest group in a bucket gets dedicated shards, which are never paired with each other. A bucket with a single
    group produces no trees.
    """
    shard_counts = (
        members.groupBy("bucket", "node")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("node", struct("count", "node")).alias("largest"),
            ceil(F.max("count") / shard_size).alias("inner_shards"),
            ceil((F.sum("count") - F.max("count")) / shard_size).alias("outer_shards"),
        )
    )
    shard_counts = materialize(shard_counts.filter("outer_shards > 0"), "bucket-cuts")
    inner_shard_expr = "outer_shards + pmod(hash(fingerprint), inner_shards)"
    outer_shard_expr = "pmod(hash(fingerprint), outer_shards)"
    paired_shards_expr = (
        "sequence(0, outer_shards + IF(node = largest, 0, inner_shards) - 1)"
    )
    return (
        skew_join(members, shard_counts, ["bucket"], ["fingerprint"], "inner")
        .selectExpr(
            "*",
            f"IF(node = largest, {inner_shard_expr}, {outer_shard_expr}) AS own",
            f"explode({paired_shards_expr}) AS other",
        )
        .filter("own != other")
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tree",
            "fingerprint",
            "node",
        )
    )


def _find_tree_edges(members: DataFrame, radius: int) -> DataFrame:
    """Search each `tree` and return an edge from every grouped `node` to its representative (`leader`)."""
    return (
        members.select("tree", "fingerprint", "node")
        .repartition("tree")
        .sortWithinPartitions("tree", "node")
        .mapInArrow(
            partial(_iter_edge_batches, radius),
            members.selectExpr("node", "node AS leader").schema,
        )
    )


def _iter_edge_batches(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from each grouped node in a tree to its leader. Rows sharing a node start in the same group."""
    for members in _rebatch_by_tree(batches):
        tree_ids = members["tree"].to_numpy()
        node_starts, counts = find_runs(tree_ids, factorize(members["node"])[1])
        forest = BKForest(members["fingerprint"].to_numpy(), find_runs(tree_ids)[1])
        leaders = forest.groups(radius, np.repeat(node_starts, counts))
        non_leaders = node_starts[leaders[node_starts] != node_starts]
        yield pa.record_batch(
            {
                "node": members["node"].take(non_leaders),
                "leader": members["node"].take(leaders[non_leaders]),
            }
        )


def _rebatch_by_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tree so that no tree spans multiple batches."""
    pending = []
    for batch in batches:
        members = pa.concat_batches([*pending, batch])
        tree_ids = members["tree"].to_numpy()
        if last_tree_start := int(np.searchsorted(tree_ids, tree_ids[-1])):
            yield members[:last_tree_start]
        pending = [members[last_tree_start:]]
    yield from pending


def drop_near_copies(
    docs: DataFrame,
    shingle: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unmodified row per near-duplicate group: the one with the smallest `key`. Null-key rows are kept.

    Ties on the key are broken by the text that sorts first. If the dropped and duplicated keys pass the planner's
    broadcast check, no other rows are shuffled. Otherwise, all rows are shuffled once.
    """
    groups = group_near_duplicates(docs, shingle, radius, key, text).filter(
        "doc_id IS NOT NULL"
    )
    key_flags = groups.groupBy("doc_id").agg(
        *aliased_columns(
            leads="bool_or(doc_id = component_id)", is_repeated="count(*) > 1"
        )
    )
    affected_keys = materialize(
        key_flags.filter("is_repeated OR NOT leads"), "dropped-ids"
    )
    row_number_col = unique_column_name(docs, "place")
    dedup_window = Window.partitionBy(column(key)).orderBy(column(text))

    def select_keys(condition: str) -> DataFrame:
        return affected_keys.filter(condition).select(col("doc_id").alias(key))

    def keep_first_per_key(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(row_number_col, row_number().over(dedup_window))
            .filter(col(row_number_col) == 1)
            .drop(row_number_col)
        )

    if not will_be_broadcast(affected_keys):
        # Rank before the join so that each task shuffles only one row per key, however many duplicates it has.
        deduplicated = keep_first_per_key(docs.filter(column(key).isNotNull()))
        return union_by_name(
            docs.filter(column(key).isNull()),
            deduplicated.join(select_keys("NOT leads"), key, "left_anti"),
        )
    unaffected = docs.join(select_keys("true"), key, "left_anti").select(
        *map(column, docs.columns)
    )
    return (
        unaffected
        if select_keys("leads").isEmpty()
        else union_by_name(
            unaffected,
            keep_first_per_key(docs.join(select_keys("leads"), key, "left_semi")),
        )
    )
