import random
import subprocess
import sys
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from cartwake.errors import InputError
from cartwake.llm import bpe
from cartwake.llm.bpe import decode_ids, encode_texts
from cartwake.llm.packing import best_fit_decreasing, read_packed, write_packed
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\x85",
    "\u2003",
    "\u3000",
    "\u1680",
    "\u205f",
    "\x1c",
]
TEXT_FRAGMENTS += [
    "'s",
    "'",
    "the",
    "é",
    "ß",
    "漢",
    "😀",
    "12",
    ".",
    "aaa",
    "<|endoftext|>",
]


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
        ).map("".join),
        max_size=4,
    )
)
def test_token_ids_and_offsets_match_reference_and_round_trip(
    codec, other_tokenizer, texts
):
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [
        other_tokenizer.encode_ordinary(text) for text in texts
    ]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]
    batch_starts, batch_ends = (
        offsets.to_pylist() for offsets in codec.offsets(token_ids)
    )
    for text, starts, ends in zip(texts, batch_starts, batch_ends, strict=True):
        assert (
            list(zip(starts, ends, strict=True)) == codec.tokenizer.encode(text).offsets
        )


def test_word_cache_eviction_does_not_change_token_ids(
    codec, other_tokenizer, monkeypatch
):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 2_000)
    for text in (generate_text(seed, 300, vocabulary=400) for seed in range(30)):
        assert codec.encode(pa.array([text])).to_pylist() == [
            other_tokenizer.encode_ordinary(text)
        ]


def test_codec_unpickles_without_cartwake_installed(codec):
    unpickle_script = "import pickle, sys; sys.modules['cartwake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(codec),
        check=True,
    )


def test_dataframe_encode_decode_round_trip_is_lossless(spark, codec, other_tokenizer):
    rows = collect_by_id(
        decode_ids(encode_texts(documents(spark, EDGE_CASE_TEXTS), codec), codec)
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert rows[doc_id]["token_ids"] == other_tokenizer.encode_ordinary(text or "")
        assert rows[doc_id]["decoded_text"] == (text or "")
        assert rows[doc_id]["token_ends"][-1:] == ([len(text)] if text else [])


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_character(
    spark, codec, other_tokenizer
):
    multibyte_ids, (letter_id,) = other_tokenizer.encode_ordinary(
        "𝔘"
    ), other_tokenizer.encode_ordinary("a")
    rows = list(
        enumerate(
            [
                multibyte_ids,
                [letter_id, *multibyte_ids[:-1]],
                [None, letter_id, -5, 10**6],
                None,
                [],
            ]
        )
    )
    decoded = collect_by_id(
        decode_ids(
            spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), codec
        )
    )
    assert [decoded[doc_id]["decoded_text"] for doc_id in range(5)] == [
        "𝔘",
        "a\ufffd",
        "\ufffda\ufffd\ufffd",
        "",
        "",
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_segment_tree_bin_packing_matches_naive_best_fit(case):
    capacity, sizes = case
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + size <= capacity), default=None
        )
        bin_loads.append(
            size
            if best_fit_load is None
            else size + bin_loads.pop(bin_loads.index(best_fit_load))
        )
    assert sorted(
        np.bincount(best_fit_decreasing(np.array(sizes, np.int64), capacity), sizes)
    ) == sorted(bin_loads)


def test_packing_preserves_all_tokens_and_splits_only_oversized_documents(
    spark, codec, other_tokenizer, tmp_path, monkeypatch
):
    monkeypatch.setattr("cartwake.llm.packing._BATCH_TOKENS", 1_000)
    rng = random.Random(2)
    output_dir = str(tmp_path / "packed")
    seq_len = 64
    texts = EDGE_CASE_TEXTS + [" a" * count for count in (62, 63, 64, 127)]
    texts += [generate_text(seed, rng.randint(1, 50)) for seed in range(400)]
    manifest = write_packed(
        documents(spark, texts).coalesce(2),
        codec,
        output_dir,
        seq_len,
        shard_tokens=9_000,
    ).collect()
    segments_by_doc = {}
    sequences = read_packed(spark, output_dir).collect()
    for row in sequences:
        assert len(row.input_ids) == seq_len and set(row.input_ids[row.n_tokens :]) <= {
            codec.size
        }
        assert row.cu_seqlens[0] == 0 and row.cu_seqlens[-1] == row.n_tokens
        for doc_id, offset, (start, end) in zip(
            row.doc_ids, row.doc_offsets, pairwise(row.cu_seqlens), strict=True
        ):
            assert row.position_ids[start:end] == list(range(end - start))
            segments_by_doc.setdefault(doc_id, {})[offset] = row.input_ids[start:end]
    for doc_id, text in enumerate(texts):
        token_ids = [*other_tokenizer.encode_ordinary(text or ""), codec.size]
        assert segments_by_doc[doc_id] == {
            offset: token_ids[offset : offset + seq_len]
            for offset in range(0, len(token_ids), seq_len)
        }
    assert len(manifest) > 2 and sum(shard.documents for shard in manifest) == len(
        texts
    )
    assert sum(shard.tokens for shard in manifest) > 0.98 * seq_len * len(sequences)
    token_matrix = np.load(
        Path(output_dir, f"{manifest[0].shard}.ids.npy"), mmap_mode="r"
    )
    assert (
        token_matrix.shape == (manifest[0].sequences, seq_len)
        and token_matrix.dtype == np.uint16
    )


def test_packing_keeps_duplicate_rows_and_null_ids_and_refuses_to_overwrite(
    spark, codec, tmp_path
):
    docs = documents(spark, [(1, "same"), (1, "same"), (None, "other")])
    output_dir = str(tmp_path / "packed")
    write_packed(docs, codec, output_dir)
    assert Counter(
        doc_id
        for row in read_packed(spark, output_dir).collect()
        for doc_id in row.doc_ids
    ) == {1: 2, None: 1}
    with pytest.raises(InputError):
        write_packed(docs, codec, output_dir)
