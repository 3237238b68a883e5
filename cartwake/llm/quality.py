"""Score document quality with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents and has a fixed size of under 1 MB. Scoring reads
every byte of every document and requires no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from cartwake.llm.byte_cnn import ByteCNN, NetworkSettings
from cartwake.llm.kernels import (
    column,
    broadcast_model,
    to_kernel_text,
    with_kernel_columns,
)
from cartwake.session import materialize

MAX_EXAMPLES = 10_000
MAX_EXAMPLE_BYTES = 48 << 20
THRESHOLD = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    settings: NetworkSettings = NetworkSettings(),
) -> ByteCNN:
    """Train a binary classifier to predict `labels` using only the text of `docs`.

    The sample holds up to `max_examples` whole texts totalling at most `max_example_bytes`. Sampling is hash-based, so
    the model does not depend on partitioning. Null keys and labels other than 0 and 1 are ignored, multiple labels for
    a key are averaged, and rows are deduplicated. With no training examples, every text scores 0.5.
    """
    texts = docs.select(column(key).alias("id"), to_kernel_text(text).alias("text"))
    texts = texts.withColumns(
        {"size": octet_length("text"), "draw": xxhash64("id", "text")}
    )
    targets = labels.select(
        column(key).alias("id"), column(label).cast("double").alias("target")
    )
    targets = (
        targets.filter("target IN (0, 1)")
        .groupBy("id")
        .agg(avg("target").alias("target"))
    )

    candidates = (
        texts.drop("text")
        .filter(col("size") <= max_example_bytes)
        .join(targets, "id")
        .distinct()
    )
    candidates = materialize(candidates, "labelled-documents")
    # Hashes are uniform, so the smallest fall well within this fraction. Prefilter so tasks don't each send a full top-k.
    sample_fraction = min((2 * max_examples + 100) / max(candidates.count(), 1), 1)
    prefiltered = candidates.filter(col("draw") / 2.0**64 <= sample_fraction - 0.5)
    sampled_keys = prefiltered.orderBy("draw", "id").limit(max_examples).toArrow()
    sampled_keys = sampled_keys.filter(
        _fits_in_budget(sampled_keys["size"].to_pylist(), max_example_bytes)
    )
    # Fetch the texts in a second scan so that unsampled texts are never shuffled.
    broadcast_keys = broadcast(
        docs.sparkSession.createDataFrame(sampled_keys, candidates.schema)
    )
    sample = texts.join(broadcast_keys, ["id", "size", "draw"]).distinct().toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("id", "ascending")])
    return ByteCNN(settings).fit(
        sample["text"].combine_chunks(), sample["target"].to_numpy()
    )


def _fits_in_budget(sizes: list[int], budget: int) -> pa.BooleanArray:
    """Return a mask of the `sizes` that fit within `budget` when selected greedily in order."""
    fits = []
    for size in sizes:
        fits.append(size <= budget)
        budget -= size * fits[-1]
    return pa.array(fits, pa.bool_())


def score_quality(docs: DataFrame, model: ByteCNN, text: str = "text") -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if the score is at least 0.5, else 0).

    Scores depend only on the text. Null and empty texts both get the score of an all-padding chunk.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> dict:
        # Round off floating-point noise that depends on how the matrix multiplication is blocked.
        scores = np.round(model_broadcast.value.probabilities(texts), 10)
        return {"score": scores, "predicted": (scores >= THRESHOLD).astype(np.int32)}

    return with_kernel_columns(
        docs, score_batch, "score double, predicted int", to_kernel_text(text)
    )
