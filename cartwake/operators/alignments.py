"""Generate candidate key pairs within a bucket and compute their longest common subsequence (LCS) lengths.

A bucket has a longer side (0, left) and a shorter side (1, right), each with keys of a single length. A pair is similar
if its keys can be made equal within each side's deletion budget. The unmatched parts of the keys form a sequence of
*pieces*, each with its own share of that budget. `cut` splits the first piece to assign the keys to smaller buckets,
guaranteeing that every similar pair shares at least one of them. It is used both by Spark passes over very large
buckets and within a task that holds a small bucket.

Within a task, two more optimizations are affordable. Sorting a name's words shifts its distinguishing word among the
shared ones, so keys are first grouped into *families* with the same common words at the same positions, and the common
prefix and suffix are stripped per family. Also, when a piece's deletion budget is too large for selective segments, it
is indexed by the deletion variants of its prefix (`Piece.opening`).
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, combinations, count, product
from math import comb, inf, log2
from typing import NamedTuple

import numpy as np

_MAX_DELETION_VARIANTS = 128
# Approximate entropy per character of a name. A segment must carry more bits than it takes to encode its position.
_BITS_PER_CHAR = 3
# Buckets with at most this many pairs are not split further.
_SMALL_BUCKET_PAIRS = 16
# A task's splitting budget per key and the fixed cost per split, both measured in key copies.
_WORK_PER_KEY, _WORK_PER_CUT = 1_500, 1_000
# Minimum selective lengths of a segment and a prefix. A long enough prefix replaces segments that are too short.
_TELLING_SEGMENT, _TELLING_OPENING = 3, 4
# Limits on the deletion variants of a prefix: per key, per pair that could be pruned, and in total.
_READINGS_PER_KEY = 512
_READINGS_PER_PAIR = 8
_READINGS_AT_ONCE = 2**21
# Minimum family size and maximum family count. Keys outside the largest families are treated as ungrouped.
_LEAST_FAMILY, _MOST_FAMILIES = 16, 64
# Grouping by family only helps if a key matches at most this many families on average.
_MAX_FAMILY_MATCHES = 8
# Matches any character. The value is greater than every valid code point.
_WILDCARD = 0x110000
# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Piece(NamedTuple):
    """A key span in which `needed` characters must match, with a start and a deletion budget (`losses`) per side."""

    starts: Sequence[int]
    losses: Sequence[int]
    needed: int

    def places(self, side: int) -> range:
        return range(
            self.starts[side], self.starts[side] + self.needed + self.losses[side]
        )

    def without_stem(self, prefix_len: int, suffix_len: int) -> "Piece":
        """Strip the prefix and suffix shared by all keys. There is always an optimal alignment that matches them."""
        return Piece(
            [start + prefix_len for start in self.starts],
            self.losses,
            max(self.needed - prefix_len - suffix_len, 0),
        )

    def fan_out(self) -> int:
        """Return the maximum number of buckets `cut` assigns a key to, or 0 if the piece is not selective enough."""
        if (num_variants := self.remnants()) <= _MAX_DELETION_VARIANTS:
            return num_variants if self.needed else 0
        num_branches = (self.losses[0] + 1) * (self.losses[1] + 1)
        return (
            num_branches
            if self.segment_letters() >= max(1, log2(num_branches) / _BITS_PER_CHAR)
            else 0
        )

    def remnants(self) -> int:
        return comb(self.needed + max(self.losses), self.needed)

    def segment_letters(self) -> float:
        return len(self.places(0)) / (sum(self.losses) + 1)

    def opening(self, max_variants: float) -> "Piece":
        """Return the longest prefix with at most `max_variants` deletion variants, keeping the full deletion budget."""
        length = 0
        while (
            length < self.needed
            and self._replace(needed=length + 1).remnants() <= max_variants
        ):
            length += 1
        return self._replace(needed=length)


class Branch(NamedTuple):
    """One branch of a split: the character positions to compare per side (`readings`) and the remaining `pieces`.

    Keys share a bucket if they have the same characters at any of their side's position sequences.
    """

    readings: Sequence[Sequence[Sequence[int]]]
    pieces: Sequence[Piece]


def cut(piece: Piece, remaining: Sequence[Piece]) -> list[Branch]:
    """Return branches that cover every way a similar pair can match on `piece`.

    A short piece is expanded into its deletion variants. A long one is partitioned into segments.
    """
    if not piece.fan_out():
        return [Branch([[()], [()]], remaining)]
    if piece.remnants() <= _MAX_DELETION_VARIANTS:
        return [_branch_by_deletion_variants(piece, remaining)]
    return list(_branch_by_segments(piece, remaining))


def _branch_by_deletion_variants(piece: Piece, remaining: Sequence[Piece]) -> Branch:
    return Branch(
        [list(combinations(piece.places(side), piece.needed)) for side in (0, 1)],
        remaining,
    )


def _branch_by_segments(piece: Piece, remaining: Sequence[Piece]) -> Iterator[Branch]:
    """Yield the branches of a positional segment index, following Li et al., "Pass-Join" (2011).

    With d deletions in total, one of d + 1 segments is intact and preceded by exactly as many deletions as segments.
    Each allocation of those deletions between the sides fixes the segment's position in both keys and leaves two pieces
    with smaller deletion budgets.
    """
    length = len(piece.places(0))
    num_segments = sum(piece.losses) + 1
    for dels_before in product(*(range(budget + 1) for budget in piece.losses)):
        begin, end = (
            (sum(dels_before) + step) * length // num_segments - dels_before[0]
            for step in (0, 1)
        )
        if begin >= 0 and end <= piece.needed:
            offsets = [
                start + deleted
                for start, deleted in zip(piece.starts, dels_before, strict=True)
            ]
            dels_after = [
                budget - deleted
                for budget, deleted in zip(piece.losses, dels_before, strict=True)
            ]
            parts = Piece(piece.starts, dels_before, begin), Piece(
                [offset + end for offset in offsets], dels_after, piece.needed - end
            )
            next_pieces = [*remaining, *(part for part in parts if part.needed)]
            yield Branch(
                [[range(offset + begin, offset + end)] for offset in offsets],
                next_pieces,
            )


def find_candidate_pairs(
    sides: Sequence[np.ndarray], pieces: Sequence[Piece]
) -> np.ndarray:
    """Return a matrix of candidate pairs between two `sides` of keys encoded by `to_code_points`.

    Rows are bit-packed. Buckets are split largest first, until all are small or the work budget is exhausted.
    """
    candidates = np.zeros((len(sides[0]), -(-len(sides[1]) // 8)), np.uint8)
    tiebreaker = count()
    budget = _WORK_PER_KEY * sum(map(len, sides))
    buckets = sorted(
        (-len(left) * len(right), next(tiebreaker), pieces, [left, right])
        for left, right in _build_initial_buckets(sides, pieces)
    )
    while buckets:
        (_, _, pieces, members), branches = heapq.heappop(buckets), []
        if budget > 0:
            keys = [side[rows] for side, rows in zip(sides, members, strict=True)]
            branches, fan_out = _choose_best_split(pieces, keys)
            budget -= _WORK_PER_CUT + fan_out * sum(map(len, members))
        if budget <= 0 or not branches:
            right_mask = np.zeros(len(sides[1]), bool)
            right_mask[members[1]] = True
            candidates[members[0]] |= np.packbits(right_mask)
            continue
        rows, branch_ids, starts, left_sizes, right_sizes = _assign_buckets(
            keys, members, branches
        )
        is_small = left_sizes * right_sizes <= _SMALL_BUCKET_PAIRS
        pair_counts = left_sizes * right_sizes * is_small
        bucket_ids = np.repeat(np.arange(len(starts)), pair_counts)
        left, right = np.divmod(
            np.arange(len(bucket_ids))
            - (np.cumsum(pair_counts) - pair_counts)[bucket_ids],
            right_sizes[bucket_ids],
        )
        left, right = (
            rows[starts[bucket_ids] + left],
            rows[starts[bucket_ids] + left_sizes[bucket_ids] + right],
        )
        np.bitwise_or.at(
            candidates, (left, right // 8), (0x80 >> right % 8).astype(np.uint8)
        )
        for branch_id, start, num_left, num_right in np.column_stack(
            [branch_ids, starts, left_sizes, right_sizes]
        )[~is_small].tolist():
            members = [
                rows[start : start + num_left],
                rows[start + num_left : start + num_left + num_right],
            ]
            heapq.heappush(
                buckets,
                (
                    -num_left * num_right,
                    next(tiebreaker),
                    branches[branch_id].pieces,
                    members,
                ),
            )
    return candidates


def _choose_best_split(
    pieces: Sequence[Piece], keys: Sequence[np.ndarray]
) -> tuple[list[Branch], int]:
    """Choose how to split a bucket of `keys` within a task. Return the branches and the maximum fan-out per key."""
    stripped = (_strip_common_affixes(piece, keys) for piece in pieces)
    if not (pieces := [piece for piece in stripped if piece.needed]):
        return [], 0
    best, *remaining = sorted(pieces, key=lambda piece: piece.fan_out() or inf)
    if (
        best.remnants() > _MAX_DELETION_VARIANTS
        and best.segment_letters() < _TELLING_SEGMENT
    ):
        num_pairs = len(keys[0]) * len(keys[1])
        num_keys = len(keys[0]) + len(keys[1])
        prefix = best.opening(
            min(
                _READINGS_PER_KEY * num_keys,
                _READINGS_PER_PAIR * num_pairs,
                _READINGS_AT_ONCE,
            )
            / num_keys
        )
        if prefix.needed >= _TELLING_OPENING and _has_high_variation(prefix, keys):
            return [
                _branch_by_deletion_variants(
                    prefix, [*remaining, best.without_stem(prefix.needed, 0)]
                )
            ], prefix.remnants()
    return cut(best, remaining) if best.fan_out() else [], best.fan_out()


def _has_high_variation(piece: Piece, keys: Sequence[np.ndarray]) -> bool:
    """Check whether either side's keys differ at most positions of `piece`, unlike misspellings of a single name."""
    texts = (keys[side][:, piece.places(side)] for side in (0, 1))
    return any((side != side[::-1]).mean() > 0.5 for side in texts)


def _build_initial_buckets(
    sides: Sequence[np.ndarray], pieces: Sequence[Piece]
) -> list[list[np.ndarray]]:
    """Return each initial bucket's row indices per side. Every pair that matches on all `pieces` shares a bucket.

    A key is paired with a family only if it matches the family's template, which has a wildcard wherever the family's
    keys differ. Ungrouped keys are all paired with each other.
    """
    all_rows = [np.arange(len(side)) for side in sides]
    groups = ([], [])
    for side, (keys, other_keys) in enumerate([sides, sides[::-1]]):
        is_ungrouped = np.ones(len(keys), bool)
        match_budget = _MAX_FAMILY_MATCHES * len(other_keys)
        for rows in _find_key_families(keys):
            match_mask = _may_match_template(
                _outline(keys[rows]), side, other_keys, pieces
            )
            if (match_budget := match_budget - match_mask.sum()) < 0:
                return [all_rows]
            groups[side].append((rows, match_mask))
            is_ungrouped[rows] = False
        groups[side].append(
            (np.flatnonzero(is_ungrouped), np.ones(len(other_keys), bool))
        )
    buckets = (
        [left[left_mask[left]], right[right_mask[right]]]
        for (left, right_mask), (right, left_mask) in product(*groups)
    )
    return [bucket for bucket in buckets if all(map(len, bucket))]


def _find_key_families(keys: np.ndarray) -> list[np.ndarray]:
    """Return row indices for each large group of keys that differ only in rare words of equal length and position."""
    tokenized = [key.tobytes().decode("utf-32-le").split(" ") for key in keys]
    common_words = {
        word
        for word, frequency in Counter(chain(*tokenized)).items()
        if frequency >= _LEAST_FAMILY
    }
    rows_by_pattern = defaultdict(list)
    for row, words in enumerate(tokenized):
        if not common_words.isdisjoint(words):
            rows_by_pattern[
                tuple(word if word in common_words else len(word) for word in words)
            ].append(row)
    largest = heapq.nlargest(_MOST_FAMILIES, rows_by_pattern.values(), len)
    return [np.array(rows) for rows in largest if len(rows) >= _LEAST_FAMILY]


def _outline(keys: np.ndarray) -> np.ndarray:
    return np.where((keys == keys[0]).all(axis=0), keys[0], _WILDCARD)


def _may_match_template(
    template: np.ndarray, side: int, other_keys: np.ndarray, pieces: Sequence[Piece]
) -> np.ndarray:
    """Return a mask of the `other_keys` that could match `template`, from the opposite `side`, on all `pieces`."""
    match_mask = np.ones(len(other_keys), bool)
    for piece in pieces:
        texts = template[piece.places(side)], other_keys[:, piece.places(1 - side)]
        match_mask &= compute_lcs_lengths(*texts, _may_match_char) >= piece.needed
    return match_mask


def _may_match_char(letters: np.ndarray, letter: int) -> np.ndarray:
    return (letters == letter) | (letters == _WILDCARD) | (letter == _WILDCARD)


def _strip_common_affixes(piece: Piece, keys: Sequence[np.ndarray]) -> Piece:
    texts = [
        keys[side][:, piece.places(side).start : piece.places(side).stop]
        for side in (0, 1)
    ]
    prefix_len = min(_common_prefix_length(texts[0][0], side) for side in texts)
    return piece.without_stem(
        prefix_len,
        min(_common_prefix_length(texts[0][0, ::-1], side[:, ::-1]) for side in texts),
    )


def _common_prefix_length(text: np.ndarray, others: np.ndarray) -> int:
    min_length = min(len(text), others.shape[1])
    mismatches = (others[:, :min_length] != text[:min_length]).any(axis=0)
    return int(mismatches.argmax()) if mismatches.any() else min_length


def _assign_buckets(
    keys: Sequence[np.ndarray],
    members: Sequence[np.ndarray],
    branches: Sequence[Branch],
) -> tuple:
    """Return `members` sorted by new bucket, along with each bucket's branch index, start offset and size per side.

    Buckets are keyed by a hash of the selected characters. Collisions only add candidate pairs and never mix branches.
    """
    signatures, rows = [], []
    for side in (0, 1):
        branch_ids, variants = zip(
            *(
                (branch_id, positions)
                for branch_id, branch in enumerate(branches)
                for positions in branch.readings[side]
            )
        )
        hashes = np.zeros((len(keys[side]), len(variants)), np.uint64)
        for step in range(max(map(len, variants))):
            hashes = (
                hashes
                + keys[side][
                    :,
                    [
                        positions[min(step, len(positions) - 1)]
                        for positions in variants
                    ],
                ]
            ) * _HASH_MULTIPLIER
        signatures.append(
            ((hashes >> 24).astype(np.int64) * len(branches) + branch_ids).ravel()
        )
        rows.append(np.repeat(2 * members[side] + side, len(variants)))
    order = np.argsort(signatures := np.concatenate(signatures), kind="stable")
    signatures = signatures[order]
    rows = np.concatenate(rows)[order]
    is_start = np.diff(signatures, prepend=-1) != 0
    is_distinct = is_start | (np.diff(rows, prepend=-1) != 0)
    rows = rows[is_distinct]
    starts = np.flatnonzero(is_start[is_distinct])
    right_sizes = np.add.reduceat(rows & 1, starts)
    return (
        rows >> 1,
        signatures[is_start] % len(branches),
        starts,
        np.diff(starts, append=len(rows)) - right_sizes,
        right_sizes,
    )


def to_code_points(texts: Sequence[str]) -> np.ndarray:
    """Convert equal-length strings to a matrix of code points, with one row per string."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").reshape(
        len(texts), len(texts[0])
    )


def compute_lcs_lengths(
    text: np.ndarray, others: np.ndarray, match_fn: Callable = np.equal
) -> np.ndarray:
    """Compute the LCS length between `text` and each of `others`, all encoded by `to_code_points`.

    Follows Hyyrö, "Bit-Parallel LCS-length Computation Revisited" (2004). The bit vectors of `others` are packed into
    one large integer, each with a guard bit to absorb its carry, so a single addition updates them all.
    """
    length = others.shape[1]
    for _ in ("head", "tail"):
        prefix_len = _common_prefix_length(text, others)
        text, others = text[prefix_len:][::-1], others[:, prefix_len:][:, ::-1]
    lanes = np.zeros((len(others), others.shape[1] + 1), bool)

    def to_bitmask(flags: np.ndarray | bool) -> int:
        lanes[:, :-1] = flags
        return int.from_bytes(np.packbits(lanes, bitorder="little").tobytes(), "little")

    match_masks = {
        char: to_bitmask(match_fn(others, char)) for char in set(text.tolist())
    }
    unmatched = full_mask = to_bitmask(True)
    for char in text.tolist():
        matches = unmatched & match_masks[char]
        unmatched = ((unmatched + matches) | (unmatched ^ matches)) & full_mask
    packed = np.frombuffer(unmatched.to_bytes(lanes.size // 8 + 1, "little"), np.uint8)
    return length - np.count_nonzero(
        np.unpackbits(packed, count=lanes.size, bitorder="little").reshape(lanes.shape),
        1,
    )
