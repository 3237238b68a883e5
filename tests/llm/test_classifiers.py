import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from cartwake.llm import ppm
from cartwake.llm.byte_cnn import ByteCNN, NetworkSettings
from cartwake.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from cartwake.llm.quality import fit_quality_model, score_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

# Synthetic test sentences.
SENTENCES = {
    "de": "der schnelle braune fuchs springt über den faulen hund und läuft dann nach hause zurück",
    "el": "η γρήγορη καφέ αλεπού πηδά πάνω από τον τεμπέλη σκύλο",
    "en": "the quick brown fox jumps over the lazy dog and then the dog runs home through the woods",
}
FAST_NETWORK_SETTINGS = NetworkSettings(steps=60)


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(
        [*SENTENCES.items(), (None, "no label"), ("xx", None)],
        "lang string, text string",
    )


@pytest.fixture(scope="module")
def languages(labelled):
    return fit_language_model(labelled)


def reference_code_length(training_text, text, order=3):
    """Compute the code length in bits, one byte at a time, using PPM with escape method C and exclusions."""
    training_text, text = (
        b" " * order + value.encode() + b" " for value in (training_text, text)
    )
    context_counts = defaultdict(Counter)
    for pos in range(order, len(training_text)):
        for length in range(order + 1):
            context_counts[training_text[pos - length : pos]][training_text[pos]] += 1
    bits = 0
    for pos in range(order, len(text)):
        excluded = set()
        for length in range(order, -1, -1):
            counts = {
                byte: n
                for byte, n in context_counts[text[pos - length : pos]].items()
                if byte not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(text[pos], len(counts))
                    / (sum(counts.values()) + len(counts))
                )
            if text[pos] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("step", [1 << 21, 5])
def test_code_lengths_match_reference_ppm(languages, monkeypatch, step):
    monkeypatch.setattr(ppm, "_GRAMS_PER_STEP", step)
    texts = ["the lazy fox", "a", "b", "über den hund", "漢字 σκύλο zzz"]
    expected = [
        [reference_code_length(sentence, text) for sentence in SENTENCES.values()]
        for text in texts
    ]
    (only_shard,) = languages.parts()
    np.testing.assert_allclose(
        only_shard.code_lengths(pa.array(texts))[0], expected, atol=1e-5
    )


@pytest.mark.parametrize("part_nodes", [10**6, 200])
def test_each_context_is_in_one_shard_and_its_probabilities_sum_to_one(
    labelled, part_nodes
):
    shards = list(fit_language_model(labelled, part_nodes=part_nodes).parts())
    for language in SENTENCES:
        trees = [shard.trees[language] for shard in shards if language in shard.trees]
        for context in (b"the", b" de", b"   ", b"qqq", b"xxe"):
            (tree,) = (tree for branches, tree in trees if context[-1] in branches)
            ngrams = int.from_bytes(context) << 8 | np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


@pytest.mark.parametrize(("order", "part_nodes"), [(3, 120), (0, 40)])
def test_sharded_model_matches_unsharded_model(spark, labelled, order, part_nodes):
    docs = documents(
        spark, [*SENTENCES.values(), "the hund σκύλο", *EDGE_CASE_TEXTS]
    ).selectExpr("*", "7 AS costs")
    model = fit_language_model(labelled, order, part_nodes)
    predictions = collect_by_id(identify_languages(docs, model))
    assert predictions == collect_by_id(
        identify_languages(docs, fit_language_model(labelled, order))
    )
    for doc_id, text in enumerate(SENTENCES.values()):
        bits = predictions[doc_id]["bits_per_byte"] * (len(text.encode()) + 1)
        assert bits == pytest.approx(reference_code_length(text, text, order))
    assert len(model.spans) > 2


def test_sharded_model_handles_large_partitions_without_writing_documents(
    spark, labelled, monkeypatch
):
    monkeypatch.setattr("cartwake.llm.kernels.HELD_BYTES", 1)
    docs = documents(
        spark,
        [f"{generate_text(seed, 500)} {SENTENCES['de'] * 9_000}" for seed in range(6)],
    ).coalesce(1)
    model = fit_language_model(labelled, part_nodes=200)
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(scratch_dir.iterdir())
    assert (
        identify_languages(docs, model).select("lang_pred").collect() == [("de",)] * 6
    )
    file_sizes = [
        file.stat().st_size
        for folder in set(scratch_dir.iterdir()) - existing_dirs
        for file in folder.rglob("*")
    ]
    assert len(file_sizes) == len(model.spans) - 1 >= 3 and sum(file_sizes) < 200_000


def test_filter_keeps_selected_languages_and_relabels_rows(spark, languages):
    docs = documents(spark, ["the brown dog", "der Hund läuft", "σκύλο"]).selectExpr(
        "*", "'old' AS lang"
    )
    filtered_df = filter_by_language(
        docs, languages, languages=["el", "de"], found_as="lang"
    )
    assert sorted(filtered_df.collect()) == [
        (1, "der Hund läuft", "de"),
        (2, "σκύλο", "el"),
    ]


def test_texts_without_letters_are_undetermined_and_rejected(spark, languages):
    texts = [
        None,
        "",
        "12 … 😀 ?",
        "THE BROWN DOG!!",
        "Der Hund läuft",
        "ΣΚΎΛΟ",
        "the dog " * 30_000,
    ]
    docs = documents(spark, texts)
    predictions = collect_by_id(identify_languages(docs, languages))
    assert [predictions[doc_id]["lang_pred"] for doc_id in range(7)] == ["und"] * 3 + [
        "en",
        "de",
        "el",
        "en",
    ]
    assert [round(predictions[doc_id]["score"]) for doc_id in range(7)] == [0] * 3 + [
        1
    ] * 4
    assert sorted(collect_by_id(filter_by_language(docs, languages))) == [3, 4, 5, 6]


def test_unseen_script_is_rejected_despite_high_confidence(spark, languages):
    docs = documents(
        spark,
        [
            "これは日本語の文章です" * 5,
            "the brown dog is called ポチ " + "the brown dog " * 5,
        ],
    )
    assert collect_by_id(identify_languages(docs, languages))[0]["score"] > 0.5
    assert sorted(collect_by_id(filter_by_language(docs, languages))) == [1]


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark, labelled
):
    model = fit_language_model(labelled.limit(0))
    docs = documents(spark, ["words", "123", None])
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} == {
        "und"
    }
    assert filter_by_language(docs, model).collect() == [(0, "words")]


def test_forward_pass_matches_reference_implementation():
    network = ByteCNN(
        NetworkSettings(width=3, filters=4, traits=5, chunk_bytes=12, overlap_bytes=4)
    )
    for name in ("dense_bias", "output", "output_bias"):
        network.weights[name] += np.random.default_rng(1).normal(
            size=network.weights[name].shape
        )
    filters, dense, dense_bias, output, (output_bias,) = (
        weights.tolist() for weights in network.weights.values()
    )

    def extract_features(chunk: bytes) -> list[float]:
        pooled = [
            max(
                sum(filters[k][chunk[pos + k]][f] for k in range(3))
                for pos in range(10)
            )
            for f in range(4)
        ]
        return [
            max(0, dense_bias[j] + sum(pooled[f] * dense[f][j] for f in range(4)))
            for j in range(5)
        ]

    def predict_probability(text: str) -> float:
        data = text.encode().ljust(12, b"\xff")
        chunks = [data[start : start + 12] for start in range(0, len(data) - 12, 8)] + [
            data[-12:]
        ]
        features = list(zip(*map(extract_features, chunks), strict=True))
        pooled = [sum(feature) / len(chunks) for feature in features] + [
            max(feature) for feature in features
        ]
        return 1 / (
            1
            + math.exp(
                -output_bias - sum(x * w for x, w in zip(pooled, output, strict=True))
            )
        )

    texts = [
        generate_text(size, 99)[:size] for size in (0, 1, 11, 12, 13, 20, 21, 500)
    ] + ["ü😀漢" * 9]
    np.testing.assert_allclose(
        network.probabilities(pa.array(texts)),
        list(map(predict_probability, texts)),
        atol=1e-6,
    )


def test_training_uses_every_example_in_large_sample(monkeypatch):
    seen = set()
    monkeypatch.setattr(
        ByteCNN,
        "gradients",
        lambda network, texts, labels: seen.update(texts.to_pylist()) or {},
    )
    ByteCNN(FAST_NETWORK_SETTINGS).fit(
        pa.array(map(str, range(5_000))), np.zeros(5_000)
    )
    assert len(seen) == 5_000


def test_gradients_match_finite_differences():
    network = ByteCNN(
        NetworkSettings(filters=4, traits=3, chunk_bytes=24, overlap_bytes=4)
    )
    network.weights = {
        name: weights.astype(np.float64) for name, weights in network.weights.items()
    }
    network.weights["output"] += np.linspace(-1, 1, 6)
    network.weights["dense_bias"] += 0.5
    texts = pa.array([generate_text(1, 20), "short", ""])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    for name, gradient in network.gradients(texts, labels).items():
        direction = np.random.default_rng(0).normal(0, 1e-7, gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += direction
        assert (
            compute_loss() - loss_before
            == pytest.approx((gradient * direction).sum(), rel=1e-3, abs=1e-15)
            != 0
        )


def test_quality_model_detects_marker_anywhere_in_long_text(spark):
    def make_example(seed, num_words):
        words = generate_text(seed, num_words).split()
        words.insert(
            random.Random(seed).randrange(num_words), "w1" if seed % 2 else "$$$"
        )
        return " ".join(words)

    labels = [(doc_id, doc_id % 2) for doc_id in range(200)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 1),
        (3, 7),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    docs = documents(spark, [make_example(seed, 20 + 3 * seed) for seed in range(200)])
    model = fit_quality_model(docs, labels, settings=FAST_NETWORK_SETTINGS)
    clean_text = generate_text(-1, 5_000)
    predictions = collect_by_id(
        score_quality(
            documents(
                spark,
                [
                    clean_text,
                    clean_text + " $$$",
                    "$$$ " + clean_text,
                    *EDGE_CASE_TEXTS,
                ],
            ),
            model,
        )
    )
    assert [predictions[doc_id]["predicted"] for doc_id in range(3)] == [1, 0, 0]
    assert (
        all(0 <= row["score"] <= 1 for row in predictions.values())
        and predictions[3]["score"] == predictions[4]["score"]
    )
    refit_model = fit_quality_model(
        docs.repartition(5), labels.repartition(3), settings=FAST_NETWORK_SETTINGS
    )
    assert all(
        np.array_equal(weights, refit_model.weights[name])
        for name, weights in model.weights.items()
    )


def test_training_sample_respects_limits_and_empty_sample_gives_neutral_score(
    spark, monkeypatch
):
    docs = documents(spark, ["x" * 100] * 50 + ["y" * 5_000])
    labels = docs.selectExpr("doc_id", "1 AS quality")
    assert fit_quality_model(docs, labels.limit(0)).probabilities(
        pa.array(["any"])
    ).tolist() == [0.5]
    monkeypatch.setattr(ByteCNN, "fit", lambda network, texts, labels: len(texts))
    assert fit_quality_model(docs, labels, max_examples=20) == 20
    assert fit_quality_model(docs, labels, max_example_bytes=1_000) == 10
