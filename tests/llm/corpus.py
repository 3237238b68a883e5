"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "ONE",
    "1234 … ?!",
    "nul\x00inside and\xa0a no-break\u2003space\x85here\x1f",
    "Ünï ÇÖDE ß İ ΣΟΦΟΣ K 𝔘𝔫𝔦 😀😀 漢字かな مرحبا",
    "x" * 70_000,
    "again " * 20_000,
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame from (`doc_id`, `text`) pairs, or from plain texts with their index as `doc_id`."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    return spark.createDataFrame(
        pa.table(
            [[doc_id for doc_id, _ in pairs], [text for _, text in pairs]],
            schema=schema,
        )
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
