import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwake.llm.arrays import lengths_to_offsets
from cartwake.llm.fm_index import FMIndex
from cartwake.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


def documents_with_age_strategy(symbol_strategy):
    return st.lists(
        st.tuples(
            st.lists(symbol_strategy, min_size=1, max_size=30), st.integers(0, 6)
        ),
        min_size=1,
        max_size=8,
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    documents_with_age_strategy(st.integers(0, 2)),
    documents_with_age_strategy(st.integers(0, 4)),
)
def test_matching_statistics_match_brute_force(indexed_docs, query_docs):
    def flatten(passages):
        symbols, ages = zip(*passages, strict=True)
        return (
            np.concatenate(symbols),
            np.array([len(passage) for passage in symbols]),
            np.array(ages),
        )

    def longest_suffix_match_length(pattern, age):
        older_passages = [
            bytes(passage) for passage, indexed_age in indexed_docs if indexed_age < age
        ]
        return sum(
            any(bytes(pattern[start:]) in passage for passage in older_passages)
            for start in range(len(pattern))
        )

    symbols, lengths, ages = flatten(query_docs)
    actual = FMIndex(*flatten(indexed_docs)).matching_statistics(
        symbols, lengths_to_offsets(lengths)[:-1], lengths_to_offsets(lengths)[1:], ages
    )
    assert actual.tolist() == [
        longest_suffix_match_length(*query_doc) for query_doc in query_docs
    ]


def brute_force(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_id_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            min_id_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized:
        removed_indices = set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and min_id_by_ngram[tuple(words[start : start + window])] < doc_id
            ):
                removed_indices.update(range(start, start + window))
        yield doc_id, len(words), len(removed_indices), b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


def generate_overlapping_documents():
    """Generate documents with shuffled IDs that mix random text with excerpts from a few shared sources."""
    rng = random.Random(5)
    sources = [generate_text(seed, 60, vocabulary=40).split() for seed in range(4)]

    def generate_passage():
        start = rng.randrange(50)
        excerpt = " ".join(rng.choice(sources)[start : start + rng.randint(5, 40)])
        return rng.choice(
            [
                excerpt,
                generate_text(rng.random(), rng.randint(1, 40), rng.choice([2, 900])),
            ]
        )

    texts = [
        rng.choice([" ", "\n", " \t "]).join(
            generate_passage() for _ in range(rng.randint(1, 6))
        )
        for _ in range(300)
    ]
    texts += EDGE_CASE_TEXTS + ["again " * 13, "again " * 12] + texts[:1] * 40
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    boundary_id_rows = [(2**63 - 1, texts[3]), (-(2**63), texts[4])]
    return (
        rows
        + rows[:5]
        + boundary_id_rows
        + [(None, texts[1]), (rows[7][0], generate_text(77, 200))]
    )


@pytest.mark.parametrize(
    ("window", "work"),
    [(13, {}), (13, {"shard_bytes": 8_000, "crowded_documents": 4}), (4, {}), (1, {})],
)
def test_substring_dedup_matches_brute_force_regardless_of_sharding(
    spark, configure, as_if_large, window, work
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37 if work else 10_000)
    rows = generate_overlapping_documents()
    actual = remove_repeated_passages(documents(spark, rows), window, **work).collect()
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            b" ".join((row.clean_text or "").encode().split()),
        )
        for row in actual
    ) == Counter(brute_force(rows, window))


def test_keeps_passage_in_first_document_and_preserves_whitespace_in_later_ones(spark):
    passage = generate_text(1, 13)
    texts = [
        f"{passage} and {passage}",
        f"Größe\n\n{passage}\tend",
        passage.upper(),
        passage.rpartition(" ")[0],
    ]
    actual = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert [actual[doc_id]["clean_text"] for doc_id in range(4)] == [
        texts[0],
        "Größe\n\n\tend",
        texts[2],
        texts[3],
    ]
    assert actual[1]["removed_spans"] == [
        {"first_word": 1, "end_word": 14, "start": 7, "end": 7 + len(passage)}
    ]
