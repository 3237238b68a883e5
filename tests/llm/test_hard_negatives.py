import math
import random
from operator import mul

import numpy as np
import pytest

from cartwake.llm import strassen
from cartwake.llm.hard_negatives import (
    TopKHeaps,
    MiningSettings,
    mine_hard_negatives,
    build_training_examples,
)

SCHEMA = "vec_id long, embedding array<double>, label int, is_anchor boolean"


def brute_force(rows, max_positives=5, max_negatives=10):
    def is_valid_row(vec_id, vector, label, _):
        return None not in (vec_id, vector, label) and all(
            x is not None and abs(256 * x) < 2**63 for x in vector
        )

    rows = [
        (row[0], [math.floor(256 * x) for x in row[1]], *row[2:])
        for row in rows
        if is_valid_row(*row)
    ]
    triples = []
    for anchor_id, (anchor_vector, anchor_label) in {
        vec_id: (vector, label)
        for vec_id, vector, label, is_anchor in rows
        if is_anchor
    }.items():
        scored = [
            (sum(map(mul, anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label, _ in rows
            if vec_id != anchor_id
        ]
        scored = sorted(
            (row for row in scored if -(2**63) <= row[0] < 2**63),
            key=lambda row: (-row[0], row[1]),
        )
        for positive_rank, (positive_score, positive_id, _) in enumerate(
            [row for row in scored if row[2] == anchor_label][:max_positives], 1
        ):
            candidates = [
                row
                for row in scored
                if row[2] != anchor_label
                and 30 * positive_score <= 100 * row[0] <= 90 * positive_score
            ]
            ranked = enumerate(candidates[:max_negatives], 1)
            triples += [
                (
                    anchor_id,
                    positive_id,
                    rank,
                    negative_id,
                    positive_score,
                    score,
                    positive_rank,
                )
                for rank, (score, negative_id, _) in ranked
            ]
    return sorted(triples)


@pytest.mark.parametrize(
    "shape",
    [(1, 1, 1, 1), (7, 9, 5, 5), (64, 33, 40, 17), (3, 4, 0, 6), (16, 16, 16, 16)],
)
@pytest.mark.parametrize("largest", [300, 2**63 - 1])
def test_strassen_matches_naive_product_including_int64_overflow(shape, largest):
    rng, (num_rows, num_columns, *widths) = np.random.default_rng(0), shape
    left, right = (
        rng.integers(-largest, largest, size)
        for size in zip((num_rows, num_columns), widths, strict=True)
    )
    exact_product = [
        [
            sum(x * y for x, y in zip(left_row, right_row))
            for right_row in right.tolist()
        ]
        for left_row in left.tolist()
    ]
    product = strassen.multiply(left, right, leaf_size=2)
    assert product.tolist() == [
        [(value + 2**63) % 2**64 - 2**63 for value in row] for row in exact_product
    ]
    expected_overflows = [
        (i, j)
        for i, row in enumerate(exact_product)
        for j, value in enumerate(row)
        if not -(2**63) <= value < 2**63
    ]
    assert strassen.find_overflows(left, right, product) == expected_overflows


def test_strassen_uses_seven_half_size_products_for_default_tile(monkeypatch):
    leaf_shapes, original_einsum = [], np.einsum
    monkeypatch.setattr(
        np,
        "einsum",
        lambda subscripts, left, right: leaf_shapes.append(left.shape)
        or original_einsum(subscripts, left, right),
    )
    strassen.multiply(
        *(np.ones((num_rows, 64), np.int64) for num_rows in MiningSettings().tile_shape)
    )
    assert leaf_shapes == [(128, 32)] * 7


def test_merging_partial_heaps_gives_global_top_k():
    rng = np.random.default_rng(1)
    entries = np.stack(
        [rng.integers(0, 5, 300), rng.integers(-3, 3, 300), rng.permutation(300)]
    )
    entries[:, 0] = 5, -(2**63), 2**63 - 1
    merged = TopKHeaps(7, 4)
    for batch in np.array_split(entries, 6, axis=1):
        (heaps := TopKHeaps(7, 4)).push(*batch)
        filled_mask = np.arange(4) < heaps.counts[:, None]
        merged.push(
            np.nonzero(filled_mask)[0],
            heaps.scores[filled_mask],
            heaps.ids[filled_mask],
        )
    for heap_index, count in enumerate(merged.counts):
        top_k = sorted(
            (-score, vec_id)
            for entry_heap, score, vec_id in entries.T.tolist()
            if entry_heap == heap_index
        )[:4]
        assert merged.ids[heap_index, :count].tolist() == [
            vec_id for _, vec_id in top_k
        ]


@pytest.mark.parametrize(
    "settings",
    [
        MiningSettings(),
        MiningSettings(cell_shape=(12, 200), tile_shape=(5, 37), leaf_size=2),
    ],
    ids=["one cell", "many cells"],
)
def test_triples_match_brute_force_with_ties_skew_and_edge_cases(spark, settings):
    rng = random.Random(2)
    rows = [
        (
            vec_id,
            [rng.randint(-3, 3) / 100 for _ in range(9)],
            vec_id % 4,
            vec_id % 23 == 0,
        )
        for vec_id in range(-50, 400)
    ]
    rows += [
        (vec_id, [0.01] * 9, vec_id % 2, vec_id == 500) for vec_id in range(400, 620)
    ] + rows[48:54]
    edge_cases = [
        None,
        [],
        [None],
        [math.nan],
        [math.inf, 1.0],
        [1e300],
        [0.02],
        [0.01] * 30,
        [-0.01, 3.0, 700.0],
        [0.0] * 9,
    ]
    edge_cases += [[1e7] * 9, [2e6] * 9, [1e6] * 9, [5e5] * 9, [4e5] * 9, [-1e15]]
    rows += [(1_000 + i, vector, i % 2, True) for i, vector in enumerate(edge_cases)]
    rows += [
        (None, [1.0], 0, True),
        (2_000, [1.0], None, True),
        (2_001, [1.0], 9, True),
        (2_002, [0.03], 0, None),
    ]
    embeddings_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), SCHEMA
    ).selectExpr("*", "1 AS id", "2 AS rank")
    actual = sorted(map(tuple, mine_hard_negatives(embeddings_df, settings).collect()))
    assert actual == brute_force(rows) and len(actual) > 1_000


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0, False)], [(1, [1.0], 0, True)]], ids=len
)
def test_returns_no_triples_without_rows_anchors_or_candidates(spark, rows):
    triples_df = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA))
    assert triples_df.collect() == [] and triples_df.dtypes[2] == ("rank", "int")


@pytest.mark.usefixtures("as_if_large")
def test_training_examples_join_texts_with_skewed_negative_and_edge_cases(spark):
    negatives_by_anchor = {
        anchor_id: [0, anchor_id + 2, anchor_id + 3][: 1 + anchor_id % 3]
        for anchor_id in range(1, 900)
    }
    rows = [
        (anchor_id, anchor_id + 1, *ranked)
        for anchor_id, negative_ids in negatives_by_anchor.items()
        for ranked in enumerate(negative_ids, 1)
    ]
    triples_df = spark.createDataFrame(
        rows + rows[:9], "anchor_id long, positive_id long, rank int, negative_id long"
    )
    texts = {doc_id: f"text {doc_id}" for doc_id in range(800)} | {
        3: None,
        4: "",
        5: "long " * 250_000,
    }
    docs = spark.createDataFrame(
        [*texts.items(), (6, "z"), (7, None), (None, "a")], "doc_id long, text string"
    )
    docs = docs.selectExpr("*", "1 AS id", "2 AS place", "3 AS anchor")
    assert sorted(map(tuple, build_training_examples(triples_df, docs).collect())) == [
        (
            anchor_id,
            anchor_id + 1,
            texts.get(anchor_id),
            texts.get(anchor_id + 1),
            [*map(texts.get, negative_ids)],
        )
        for anchor_id, negative_ids in negatives_by_anchor.items()
    ]
    assert build_training_examples(triples_df.limit(0), docs.limit(0)).collect() == []
