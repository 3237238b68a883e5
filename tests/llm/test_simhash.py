import random
from collections import Counter, defaultdict
from itertools import takewhile

import numpy as np
import pytest
import xxhash

from cartwake.llm.bk_trees import BKForest
from cartwake.llm.simhash import (
    build_block_masks,
    drop_near_copies,
    group_fingerprints,
    pair_shards,
    with_fingerprints,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hash_counts = Counter(xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hash_counts.items() if h >> bit & 1) > len(shingles)
    )


def reference_connected_components(fingerprints, radius):
    """Return the smallest index in each fingerprint's connected component, using all-pairs Hamming distances."""
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


def generate_clustered_fingerprints(seed):
    """Generate shuffled fingerprints with a dense cluster, a long chain, exact duplicates and random values."""
    rng = random.Random(seed)

    def flip_bits(value, num_flips, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_flips))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(flip_bits(chain[-1], rng.choice([4] * 12 + [5])))
    fingerprints = (
        chain
        + [flip_bits(centre, rng.randint(0, 7), 24) for _ in range(500)]
        + [0, 0, 15, 2**64 - 1]
    )
    fingerprints += [rng.getrandbits(64) for _ in range(200)]
    return np.array(rng.sample(fingerprints, len(fingerprints)), np.uint64)


def test_fingerprints_match_reference_simhash(spark):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(length, length) for length in range(1, 9)]
        + [generate_text(0, 500)]
    )
    actual = collect_by_id(with_fingerprints(documents(spark, texts).coalesce(1)))
    assert [
        actual[doc_id]["fingerprint"] % 2**64 for doc_id in range(len(texts))
    ] == [fingerprint(text) for text in texts]


@pytest.mark.parametrize("radius", [0, 1, 4, 9])
def test_bk_forest_pairs_and_components_match_brute_force_per_tree(radius):
    fingerprints = generate_clustered_fingerprints(radius)
    tree_sizes = np.array([1, 400, 364])
    forest = BKForest(fingerprints, tree_sizes)
    tree_ids = np.repeat(np.arange(3), tree_sizes)
    actual = [
        pair
        for batch in forest.within(np.arange(len(fingerprints)), radius)
        for pair in np.stack(batch, 1).tolist()
    ]
    adjacency = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius) & (
        tree_ids[:, None] == tree_ids
    )
    assert sorted(actual) == np.argwhere(adjacency).tolist()
    for members in (np.flatnonzero(tree_ids == tree_id) for tree_id in range(3)):
        assert (
            forest.groups(radius)[members].tolist()
            == members[
                reference_connected_components(fingerprints[members], radius)
            ].tolist()
        )


@pytest.mark.parametrize("count", [10, 10**8, 10**11])
def test_fingerprints_within_radius_share_a_blocking_key_at_any_corpus_size(count):
    rng = random.Random(count)
    masks = build_block_masks(4, count)
    assert all(count >> (mask % 2**64).bit_count() <= 1_024 for mask in masks)
    for _ in range(2_000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)


@pytest.mark.parametrize("shard_size", [4096, 25])
def test_components_match_reference_regardless_of_shard_size(spark, shard_size):
    fingerprints = generate_clustered_fingerprints(11)
    fingerprints_df = spark.createDataFrame(
        list(enumerate(fingerprints.view(np.int64).tolist())),
        "doc_id long, fingerprint long",
    )
    actual = collect_by_id(group_fingerprints(fingerprints_df, shard_size=shard_size))
    assert [
        actual[doc_id]["component_id"] for doc_id in range(len(fingerprints))
    ] == reference_connected_components(fingerprints, 4)


def test_pair_shards_pairs_large_component_with_other_nodes_but_not_itself(spark):
    # Bucket 0 has ten singletons and 1,990 members of one large component. Bucket 1 has only that component.
    members_df = spark.range(3_000).selectExpr(
        "id DIV 2000 AS bucket", "id AS fingerprint", "least(id, 10) AS node"
    )
    rows = pair_shards(members_df, shard_size=20).collect()
    trees_by_fingerprint = defaultdict(set)
    for row in rows:
        trees_by_fingerprint[row.fingerprint].add(row.tree)
    assert all(
        trees_by_fingerprint[singleton] & trees_by_fingerprint[other]
        for singleton in range(10)
        for other in range(2_000)
    )
    assert len(rows) == 1_990 + 10 * 100


def test_keeps_one_document_per_near_duplicate_group(spark):
    text = generate_text(1, 3_000)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (9, text.upper()),
        (None, text),
    ]
    rows += [(6, generate_text(2, 3_000)), (7, None), (8, " ")]
    assert Counter(
        row.doc_id for row in drop_near_copies(documents(spark, rows)).collect()
    ) == Counter([3, None, 6, 7])


def test_skewed_id_is_partially_deduplicated_before_shuffle(spark, as_if_large):
    ids_df = spark.range(300, numPartitions=3)
    deduped_df = drop_near_copies(
        ids_df.selectExpr(
            "IF(id % 3 = 0, 1000, id) AS doc_id", "sha1(string(id)) AS text"
        )
    )
    plan_lines = deduped_df._jdf.queryExecution().executedPlan().toString().splitlines()
    (limit_index,) = (
        i
        for i, line in enumerate(plan_lines)
        if "WindowGroupLimit" in line and "Partial" in line
    )
    upstream_lines = takewhile(
        lambda line: "Range" not in line, plan_lines[limit_index:]
    )
    assert not [line for line in upstream_lines if "Exchange" in line]
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        *(doc_id for doc_id in range(300) if doc_id % 3),
        1000,
    ]


def test_documents_with_unique_ids_are_not_shuffled_when_dropped_ids_can_be_broadcast(
    spark,
):
    deduped_df = drop_near_copies(
        documents(spark, [generate_text(seed // 2, 50) for seed in range(20)]).select(
            "text", "doc_id"
        )
    )
    assert (
        "hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(doc_id for _, doc_id in deduped_df.collect()) == list(range(0, 20, 2))
