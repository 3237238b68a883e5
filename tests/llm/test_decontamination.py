import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cartwake.llm.decontamination import (
    NgramIndex,
    cut_contaminated_spans,
    drop_contaminated,
    find_benchmark_hits,
)
from cartwake.llm.words import TokenizedTexts
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

QUESTION = "Which of the following rivers flows through the oldest city in Café Land?"


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text, benchmark, ngram_size):
    ngram_index = {}
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in benchmark
    ):
        for start in range(max(len(item_words) - ngram_size + 1, bool(item_words))):
            ngram_index.setdefault(
                tuple(item_words[start : start + ngram_size]), set()
            ).add(item_id)
    words, hit_positions, matched_ids = tokenize_words(text), set(), set()
    for start in range(len(words)):
        for end in range(start + 1, min(start + ngram_size, len(words)) + 1):
            if item_ids := ngram_index.get(tuple(words[start:end])):
                hit_positions.update(range(start, end))
                matched_ids |= item_ids
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 400])
def test_hits_match_brute_force_regardless_of_benchmark_sharding(spark, part_bytes):
    rng = random.Random(1)
    benchmark = [
        (item_id, generate_text(item_id, rng.randint(3, 12), vocabulary=5))
        for item_id in range(30)
    ]
    benchmark += [
        (None, "nul inside"),
        (7, "ONE"),
        (7, "ONE"),
        (100, None),
        (101, " ?! "),
        (102, "again " * 9),
    ]
    texts = [
        generate_text(100 + seed, rng.randint(0, 90), vocabulary=5)
        for seed in range(150)
    ] + EDGE_CASE_TEXTS
    hits = collect_by_id(
        find_benchmark_hits(
            documents(spark, texts), items(spark, benchmark), 5, part_bytes=part_bytes
        )
    )
    for doc_id, text in enumerate(texts):
        row = hits[doc_id]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == brute_force(
            text, benchmark, 5
        )
        assert (
            sum(span["end_word"] - span["first_word"] for span in row["hit_spans"])
            == row["n_hit"]
        )
        assert len(tokenize_words(row["clean_text"])) == row["n_words"] - row["n_hit"]


def test_spans_use_code_point_offsets_and_matching_ignores_case_and_punctuation(spark):
    leaked_text = (
        "WHICH of the following rivers,\nflows through the oldest -- city in Café land"
    )
    docs = documents(
        spark, [f"Ünïcode 😀 first. {leaked_text}! Then more.", "clean", None]
    )
    benchmark = items(spark, [(1, QUESTION)])
    row = collect_by_id(find_benchmark_hits(docs, benchmark))[0]
    assert [row["text"][span["start"] : span["end"]] for span in row["hit_spans"]] == [
        leaked_text
    ]
    assert sorted(drop_contaminated(docs, benchmark).collect()) == [
        (1, "clean"),
        (2, None),
    ]
    cleaned_rows = sorted(cut_contaminated_spans(docs, benchmark).collect())
    assert cleaned_rows == [
        (0, "Ünïcode 😀 first. ! Then more."),
        (1, "clean"),
        (2, None),
    ]


def test_ngrams_do_not_cross_document_boundaries(spark):
    words = QUESTION.split()
    split_docs = documents(spark, [" ".join(words[:7]), " ".join(words[7:])]).coalesce(
        1
    )
    assert drop_contaminated(split_docs, items(spark, [(1, QUESTION)])).count() == 2


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(documents(spark, [QUESTION]), items(spark, [])).count() == 1
    )


def test_hits_are_verified_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts,
        "window_hashes",
        lambda words, length: np.zeros(len(words), np.uint64),
    )
    ngram_index = NgramIndex(
        pa.array(["a", "b"]), pa.array([QUESTION, "two words"]), 10
    )
    null_spans = pa.nulls(
        2, pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32())]))
    )
    hits = ngram_index.scan(
        pa.array([generate_text(1, 40), "just two words here"]), null_spans
    )
    assert hits["n_hit"].tolist() == [0, 2] and hits["item_ids"].to_pylist() == [
        [],
        ["b"],
    ]
