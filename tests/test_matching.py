"""Tests that compare the fuzzy matching, graph and basket operators with brute-force reference implementations."""

import random
import string
from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from cartwake.operators.alignments import (
    Piece,
    to_code_points,
    compute_lcs_lengths,
    find_candidate_pairs,
)
from cartwake.operators.baskets import find_frequent_pairs
from cartwake.operators.graph import resolve_chains, with_connected_components
from cartwake.operators.spellings import (
    with_canonical_spellings,
    count_spellings,
    link_long_keys,
    cluster_spellings,
)
from tests.builders import collect_sorted_rows, make_df


def longest_common_subsequence(left: str, right: str) -> int:
    lengths = [0] * (len(right) + 1)
    for left_char in left:
        previous = lengths.copy()
        for i, right_char in enumerate(right):
            lengths[i + 1] = (
                previous[i] + 1
                if left_char == right_char
                else max(previous[i + 1], lengths[i])
            )
    return lengths[-1]


def is_similar(first: str, second: str, similarity: int) -> bool:
    left, right = (" ".join(sorted(spelling.split())) for spelling in (first, second))
    threshold = similarity * (len(left) + len(right))
    return (
        200 * min(len(left), len(right)) >= threshold
        and 200 * longest_common_subsequence(left, right) >= threshold
    )


def reference_connected_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


@pytest.fixture(scope="module")
def misspellings() -> dict[str, int]:
    """Return row counts for synthetic names of varying length, with variants above and below the match threshold."""
    rng = random.Random(5)
    letters = "abcdeilmnorstنصر😀 "
    counts = {}
    for length in [*range(1, 25), 30, 41, 62, 72, 76, 110]:
        name = rng.choices(letters, k=length)
        for _ in range(9):
            variant = name.copy()
            for _ in range(rng.randint(0, 1 + length // 6)):
                pos = rng.randrange(len(variant) + 1)
                variant[pos : pos + rng.randint(0, 1)] = rng.choices(
                    letters, k=rng.randint(0, 1)
                )
            counts["".join(variant).strip() or "x"] = rng.randint(1, 4)
    return counts


def test_canonicalizes_example_town_names(spark):
    names = ["Alexandria"] * 3 + [
        " alexandrya",
        "nasr city",
        "City Nasr",
        "giza",
        "gize",
        "nan",
        None,
    ]
    counts_df = count_spellings(
        make_df(spark, "hub string", [(name,) for name in names]), "hub"
    )
    assert dict(
        collect_sorted_rows(
            with_canonical_spellings(counts_df, 90), "spelling", "canonical"
        )
    ) == {
        "alexandria": "alexandria",
        "alexandrya": "alexandria",
        "nasr city": "nasr city",
        "city nasr": "nasr city",
        "giza": "giza",
        "gize": "gize",
    }


def test_lcs_lengths_match_reference(misspellings):
    for left, right in [*pairwise(misspellings), ("", "a"), ("a", "")]:
        candidates = [
            right,
            *(spelling for spelling in misspellings if len(spelling) == len(right)),
        ]
        for batch in (candidates[:1], candidates):
            actual = compute_lcs_lengths(
                to_code_points([left])[0], to_code_points(batch)
            )
            assert actual.tolist() == [
                longest_common_subsequence(left, candidate) for candidate in batch
            ]


@pytest.mark.parametrize("letters", ["ab", "abcdefgh", string.ascii_lowercase])
def test_candidates_include_all_pairs_meeting_lcs_threshold(letters):
    rng, match_count = random.Random(letters), 0
    for _ in range(60):
        min_lcs, max_deletions = rng.randint(1, 70), sorted(
            rng.choices(range(6), k=2), reverse=True
        )
        stem = rng.choices(letters, k=min_lcs)

        def make_key(num_insertions: int, stem=stem) -> str:
            chars = [
                rng.choice(letters) if rng.random() < 1 / len(stem) else letter
                for letter in stem
            ]
            for _ in range(num_insertions):
                chars.insert(rng.randint(0, len(chars)), rng.choice(letters))
            return "".join(chars)

        sides = [
            to_code_points([make_key(deletions) for _ in range(25)])
            for deletions in max_deletions
        ]
        match_mask = np.array(
            [compute_lcs_lengths(key, sides[1]) >= min_lcs for key in sides[0]]
        )
        candidate_bitmap = find_candidate_pairs(
            sides, [Piece((0, 0), max_deletions, min_lcs)]
        )
        assert np.unpackbits(candidate_bitmap, axis=1, count=len(sides[1]))[
            match_mask
        ].all()
        match_count += match_mask.sum()
    assert match_count > 1_000


@pytest.mark.parametrize("letters", ["abc", "abcdefgh", "abcdefghijklmnopqrstuvwنصر😀"])
def test_candidates_include_all_similar_pairs_for_keys_with_shared_tokens(letters):
    rng, match_count = random.Random(letters), 0
    for _ in range(25):
        stems = [
            ["".join(rng.choices(letters, k=length)) for length in (1, 2, 5, 9)]
            for _ in range(2)
        ]
        stems[1][:2] = stems[0][:2]
        max_deletions, word_length = sorted(
            rng.choices(range(1, 7), k=2), reverse=True
        ), rng.randint(4, 12)
        base_words = [rng.choices(letters, k=word_length) for _ in range(80)]

        def make_key(num_insertions: int, stems=stems, base_words=base_words) -> str:
            # A new first letter can change the token's sort position, which puts the key in a different group.
            word = rng.choice(base_words).copy()
            for _ in range(num_insertions):
                word.insert(rng.randint(0, len(word)), rng.choice(letters))
            return " ".join(sorted([*rng.choice(stems), "".join(word)]))

        sides = [
            to_code_points(
                [make_key(deletions) for _ in range(rng.choice([10, 200, 300]))]
            )
            for deletions in max_deletions
        ]
        min_lcs = sides[0].shape[1] - max_deletions[0]
        match_mask = np.array(
            [compute_lcs_lengths(key, sides[1]) >= min_lcs for key in sides[0]]
        )
        candidate_bitmap = find_candidate_pairs(
            sides, [Piece((0, 0), max_deletions, min_lcs)]
        )
        assert np.unpackbits(candidate_bitmap, axis=1, count=len(sides[1]))[
            match_mask
        ].all()
        match_count += match_mask.sum()
    assert match_count > 1_000


@pytest.mark.parametrize("similarity", [75, 90])
def test_canonical_spellings_and_clusters_match_brute_force(
    spark, misspellings, similarity
):
    def pick_canonical(spellings) -> str:
        return max(spellings, key=lambda spelling: (misspellings[spelling], spelling))

    pairs = [
        pair for pair in combinations(misspellings, 2) if is_similar(*pair, similarity)
    ]
    neighbours = {
        spelling: {spelling}.union(*(pair for pair in pairs if spelling in pair))
        for spelling in misspellings
    }
    counts_df = make_df(
        spark, "spelling string, row_count bigint", list(misspellings.items())
    )
    canonical = collect_sorted_rows(
        with_canonical_spellings(counts_df, similarity), "spelling", "canonical"
    )
    assert canonical == sorted(
        (spelling, pick_canonical(matches)) for spelling, matches in neighbours.items()
    )
    assert collect_sorted_rows(cluster_spellings(counts_df, similarity)) == sorted(
        (
            spelling,
            pick_canonical(cluster),
            len(cluster),
            sum(map(misspellings.get, cluster)),
        )
        for spelling, cluster in reference_connected_components(
            misspellings, pairs
        ).items()
    )


def generate_name_variants(
    prefix: str, suffix_lengths, size: int, misspelt: float = 0
) -> dict[str, int]:
    """Return row counts for synthetic names that differ in the last word. `misspelt` is the prefix typo rate."""
    rng = random.Random(6)
    suffixes = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.choice(suffix_lengths)))
        for _ in range(size - 20)
    ]

    def make_name(suffix: str) -> str:
        typo_pos = (
            rng.randrange(len(prefix)) if rng.random() < misspelt else len(prefix)
        )
        return f"{prefix[:typo_pos]}{prefix[typo_pos + 1 :]} {suffix}"

    return {
        make_name(suffix): rng.randint(1, 3)
        for suffix in suffixes + [suffix[:-2] + "zz" for suffix in suffixes[:20]]
    }


def brute_force_similar_long_pairs(names) -> set[tuple[str, str]]:
    """Compare all names pairwise and return pairs with similarity >= 90 whose longer key exceeds 16 characters."""
    keys = {name: " ".join(sorted(name.split())) for name in names}
    pairs = set()
    for length in set(map(len, keys.values())):
        candidates = [name for name, key in keys.items() if len(key) == length]
        matrix = to_code_points([keys[name] for name in candidates])
        for name, key in keys.items():
            if len(key) >= max(length, 17):
                matches = np.flatnonzero(
                    20 * compute_lcs_lengths(to_code_points([key])[0], matrix)
                    >= 9 * (len(key) + length)
                )
                pairs |= {
                    (min(name, candidates[i]), max(name, candidates[i]))
                    for i in matches
                    if candidates[i] != name
                }
    return pairs


def assert_links_equivalent_to_all_pairs(
    tiles: list, similar_pairs: set, counts: dict[str, int]
) -> None:
    """Assert that all links are true matches and give the same best neighbours and clusters as `similar_pairs`."""

    def get_best_neighbours(pairs) -> dict:
        symmetric_pairs = [
            pair for left, right in pairs for pair in ((left, right), (right, left))
        ]
        return dict(
            sorted(symmetric_pairs, key=lambda pair: (counts[pair[1]], pair[1]))
        )

    links = {
        tuple(sorted(entry.spelling for entry in link))
        for tile in tiles
        for link in tile.links
    }
    assert (
        similar_pairs
        and links <= similar_pairs
        and get_best_neighbours(links) == get_best_neighbours(similar_pairs)
    )
    clusters = reference_connected_components(counts, links)
    assert all(clusters[left] is clusters[right] for left, right in similar_pairs)


@pytest.mark.parametrize(
    ("names", "pairs_per_name_or_link"),
    [
        (generate_name_variants("new cairo district", [6], 500), 1),
        (generate_name_variants("new cairo district", [6], 1_000), 1),
        (generate_name_variants("new cairo district", [6], 3_000), 1),
        (generate_name_variants("north gate", range(2, 9), 1_000), 1),
        (generate_name_variants("new cairo district", [6], 1_000, misspelt=0.2), 10),
        (generate_name_variants("new cairo district", [12], 1_000), 1),
        (generate_name_variants("tenth of ramadan industrial zone", [8], 1_000), 1),
        (generate_name_variants("tenth of ramadan industrial zone", [12], 2_000), 1),
        (
            generate_name_variants(
                "tenth of ramadan industrial zone south gate", [14], 2_000
            ),
            1,
        ),
        # A match allows deleting 14 of the 35 differing characters, so no index can prune these comparisons.
        (generate_name_variants("a" + "bcdefghijklmnop" * 7, [35], 500), 250),
    ],
    ids=[
        "500",
        "1000",
        "3000",
        "mixed lengths",
        "misspelt stems",
        "18+12",
        "32+8",
        "32+12",
        "43+14",
        "long stem",
    ],
)
def test_names_with_common_prefix_are_fully_matched_with_few_candidate_pairs(
    spark, names, pairs_per_name_or_link
):
    counts_df = count_spellings(
        make_df(spark, "hub string, n bigint", list(names.items())), "hub", "n"
    )
    tiles = link_long_keys(counts_df, 90).collect()
    similar_pairs = brute_force_similar_long_pairs(names)
    assert_links_equivalent_to_all_pairs(tiles, similar_pairs, names)
    assert sum(tile.pairs_formed for tile in tiles) <= pairs_per_name_or_link * (
        len(names) + len(similar_pairs)
    )


def test_oversized_buckets_are_split_in_spark_without_losing_links(spark, as_if_large):
    names = generate_name_variants(
        "new cairo district", [6], 1_500, misspelt=0.01
    ) | generate_name_variants("a" + "bcdefghijklmnop" * 7, [35], 40)
    counts_df = count_spellings(
        make_df(spark, "hub string, n bigint", list(names.items())), "hub", "n"
    )
    tiles_df = link_long_keys(counts_df, 90, tile_keys=30)
    assert any("/buckets-" in file for file in tiles_df.inputFiles())
    assert_links_equivalent_to_all_pairs(
        tiles_df.collect(), brute_force_similar_long_pairs(names), names
    )


def test_dense_cluster_emits_few_links(spark):
    town = "madinet el asher men ramadan"
    substitutions = product((*range(2, 7), *range(22, 28)), string.ascii_lowercase)
    names = {
        f"{town[:pos]}{letter}{town[pos + 1 :]}": pos % 4
        for pos, letter in substitutions
    }
    counts_df = count_spellings(
        make_df(spark, "hub string, n bigint", list(names.items())), "hub", "n"
    )
    tiles = link_long_keys(counts_df, 90).collect()
    similar_pairs = brute_force_similar_long_pairs(names)
    assert_links_equivalent_to_all_pairs(tiles, similar_pairs, names)
    assert (
        sum(len(tile.links) for tile in tiles)
        < 2 * len(names)
        < len(similar_pairs) / 50
    )


def test_many_misspellings_of_one_name_need_few_comparisons(spark):
    rng, names = random.Random(7), {}
    while len(names) < 1_200:
        town = list("tenthoframadanindustrialzonesouthgatewest")
        for _ in range(2 if len(names) % 50 else 4):
            town[rng.randrange(len(town))] = rng.choice(string.ascii_lowercase)
        names["".join(town)] = rng.randint(1, 3)
    counts_df = count_spellings(
        make_df(spark, "hub string, n bigint", list(names.items())), "hub", "n"
    )
    tiles = link_long_keys(counts_df, 90).collect()
    similar_pairs = brute_force_similar_long_pairs(names)
    assert_links_equivalent_to_all_pairs(tiles, similar_pairs, names)
    assert (
        sum(tile.pairs_compared for tile in tiles)
        < 60 * len(names)
        < len(similar_pairs) / 8
    )


def test_tiles_per_bucket_scale_with_shuffle_partitions(spark, configure):
    names = generate_name_variants("new cairo district", [6], 4_500)
    counts_df = count_spellings(
        make_df(spark, "hub string, n bigint", list(names.items())), "hub", "n"
    )
    similar_pairs = brute_force_similar_long_pairs(names)
    for num_partitions, expected_tiles in [(1, 1), (2, 4), (16, 9)]:
        configure("spark.sql.shuffle.partitions", num_partitions)
        tiles = link_long_keys(counts_df, 90).collect()
        assert len(tiles) == expected_tiles
        assert_links_equivalent_to_all_pairs(tiles, similar_pairs, names)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(900), 900)
    edges = [*pairwise(nodes[:150]), *((nodes[150], leaf) for leaf in nodes[150:700])]
    edges += [tuple(rng.choices(nodes[700:], k=2)) for _ in range(120)]
    edges_df = make_df(spark, "a int, b int", [*edges, *edges[:9], (None, nodes[0])])
    result_df = with_connected_components(
        make_df(spark, "node int", [(node,) for node in nodes]),
        "node",
        edges_df,
        "component",
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(component))
        for node, component in reference_connected_components(nodes, edges).items()
    )


def test_resolve_chains_handles_terminal_nodes_merges_and_cycles(spark):
    cyclic_edges = {200: 200, 201: 202, 202: 203, 203: 201, 204: 201, 205: 204}
    edges = dict(pairwise(range(41))) | {100: 20, 101: 20} | cyclic_edges
    expected_resolved = [(node, 40, 40 - node) for node in range(40)] + [
        (100, 40, 21),
        (101, 40, 21),
    ]
    result_df = resolve_chains(
        make_df(spark, "node int, next int", list(edges.items()))
    )
    assert collect_sorted_rows(result_df) == expected_resolved + [
        (node, None, None) for node in cyclic_edges
    ]


def test_frequent_pairs_match_brute_force_for_tiled_and_untiled_baskets(spark):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(40), rng.choice([0, 1, 2, 4, 5, 30])))
        for _ in range(40)
    ]
    baskets.append(list(range(300)))
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 3
    )
    df = make_df(spark, "id int, items array<int>", list(enumerate(baskets)))
    assert (
        collect_sorted_rows(find_frequent_pairs(df, min_baskets=3, tile_items=4))
        == expected
    )
