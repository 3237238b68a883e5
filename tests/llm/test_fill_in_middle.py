import hashlib
import random
import re

import pyarrow as pa
import pytest

from cartwake.llm import line_chunks
from cartwake.llm.fill_in_middle import Sentinels, restore_text, transform_for_infilling
from cartwake.llm.line_chunks import MAX_CHUNK_BYTES, ChunkCache, UnitIndex, chunk_texts
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"\S*+\s+|\S+",
    "character": r"(?s).",
}


def generate_multiline_text(seed: int, num_fragments: int) -> str:
    rng = random.Random(seed)
    return "".join(
        rng.choices(
            ["\n", "\r\n", "é", "漢字", "😀", "<", "S", generate_text(seed, 9), " "],
            k=num_fragments,
        )
    )


def reference_fim_transform(doc_id, text, fim_percent, unit):
    digest = hashlib.sha256(f"3:{doc_id}".encode()).hexdigest()
    units = re.findall(UNIT_PATTERNS[unit], text)
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= fim_percent:
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = (
        "".join(part) for part in (units[:start], units[start:end], units[end:])
    )
    fim_format, prompt = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if draws[3] % 100 < 50
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return len(units), fim_format, len(prefix), len(middle), f"{prompt}<M>{middle}"


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_unit_index_finds_end_offsets_across_chunks(unit):
    texts = [generate_multiline_text(seed, 3 * seed) for seed in range(150)] + [
        "\n" * 9_000,
        "😀" * 3_000,
        "ab\n" * 100_000,
    ]
    texts += [
        " " * 5_000 + "a" + "\u00a0" * 5_000 + "b",
        "a" * 2_047 + " b",
        "a" * 2_047 + "  b",
        "a" * 2_048 + " ",
    ]
    cache = ChunkCache(50_000, unit)
    for text, chunks in zip(texts, chunk_texts(pa.array(texts)), strict=True):
        assert b"".join(chunks) == text.encode() and all(
            len(chunk) < MAX_CHUNK_BYTES + 4 for chunk in chunks
        )
        unit_index = UnitIndex([cache.summary(chunk) for chunk in chunks])
        expected_ends = [
            match.end() for match in re.finditer(UNIT_PATTERNS[unit], text)
        ]
        assert [*map(unit_index.end_of, range(unit_index.count + 1))] == [
            0,
            *expected_ends,
        ]


def test_chunking_is_independent_of_other_texts_in_batch():
    text = generate_text(1, 5_000)
    (expected_chunks,) = chunk_texts(pa.array([text]))
    assert (
        list(chunk_texts(pa.array([generate_text(2, 77), text])))[1] == expected_chunks
        and 50 < len(expected_chunks) < 150
    )


def test_repeated_passage_hits_cache_at_any_offset_when_capacity_allows():
    texts = pa.array(
        [
            f"{generate_text(seed, seed)}\n{generate_text(0, 5_000)}"
            for seed in range(1, 21)
        ]
    )
    large_cache = ChunkCache()
    small_cache = ChunkCache(2_000)
    for chunks in chunk_texts(texts):
        assert [*map(large_cache.summary, chunks)] == [
            *map(small_cache.summary, chunks)
        ]
    assert large_cache.hits > 10 * large_cache.misses and small_cache.hits == 0


def test_chunk_cache_handles_hash_collisions():
    class CollidingBytes(bytes):
        def __hash__(self):
            return 0

    cache = ChunkCache()
    assert [
        cache.summary(CollidingBytes(chunk)).ends
        for chunk in (b"a\nb", b"ab\n", b"a\nb")
    ] == [(2,), (3,), (2,)]


@pytest.mark.parametrize(
    ("fim_percent", "memo_bytes", "unit"),
    [
        *((100, line_chunks.CACHE_BYTES, unit) for unit in UNIT_PATTERNS),
        (60, 0, "line"),
    ],
)
def test_fim_transform_matches_reference_and_round_trips(
    spark, fim_percent, memo_bytes, unit
):
    texts = (
        [generate_multiline_text(seed % 200, seed % 200 * 2) for seed in range(400)]
        + ["a <M> b\n", "<\nP>\n<", "\n"]
        + EDGE_CASE_TEXTS
    )
    transformed_df = transform_for_infilling(
        documents(spark, texts), 3, fim_percent, memo_bytes=memo_bytes, unit=unit
    )
    actual = collect_by_id(transformed_df.withColumn("restored", restore_text()))
    for doc_id, text in enumerate(texts):
        expected = reference_fim_transform(doc_id, text or "", fim_percent, unit)
        assert tuple(actual[doc_id].values()) == (doc_id, text, *expected, text or "")
    assert {row["form"] for row in actual.values()} == {
        "plain",
        "psm",
        "spm",
    } and f"n_{unit}s" in transformed_df.columns


def test_accepts_custom_sentinels_and_rejects_overlapping_ones(spark):
    sentinels = Sentinels("<fim_prefix>", "<fim_suffix>", "<fim_middle>")
    transformed_df = transform_for_infilling(
        documents(spark, [(None, "a <M>\nb\nc")]), fim_percent=100, sentinels=sentinels
    )
    assert transformed_df.select(
        transformed_df.form != "plain", restore_text(sentinels=sentinels)
    ).collect() == [(True, "a <M>\nb\nc")]
    for overlapping in (
        ("|p|", "|s|", "|m|"),
        ("<a>", "<a>", "<m>"),
        ("", "<s>", "<m>"),
    ):
        with pytest.raises(ValueError, match="overlap"):
            Sentinels(*overlapping)
