"""From raw documents to token ids: language filter, exact and near deduplication, decontamination, tokenizing.

    spark-submit corpus_pipeline.py DATA OUTPUT [--languages en de] [--relabel]

Each stage is written as Parquet and read back by the next, so a lost executor costs one stage's tasks at most. Each
output is stored with a digest of its lineage: input files, options and code. A rerun with the same `OUTPUT` reuses
the stages whose digest is unchanged and recomputes the rest.

Every stage processes texts of any length without truncation, and returns an empty table for empty input. All but the
last preserve the input columns, regardless of their names.
"""

import argparse
import hashlib
import inspect
import os
import pkgutil
import sys
from collections.abc import Collection
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, sha2, size, xxhash64

from cartwake import llm
from cartwake.llm.bpe import MULTILINGUAL_RANKS, BytePairCodec, encode_texts
from cartwake.llm.decontamination import drop_contaminated
from cartwake.llm.exact_dedup import drop_exact_copies, lower_ascii
from cartwake.llm.kernels import to_kernel_text
from cartwake.llm.language_id import fit_language_model, filter_by_language
from cartwake.llm.queries import is_held_out, read_corpus_table
from cartwake.llm.simhash import drop_near_copies
from cartwake.session import build_session, new_scratch_path
from cartwake.sinks.tables import Table


def filter_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
    relabel: bool = False,
) -> DataFrame:
    """Drop documents that have no letters, or whose language is uncertain or matches none of the `lang` labels.

    If `languages` is set, keep only those languages. If `relabel` is set, overwrite `lang` with the detected language.
    Null and empty texts have no letters. Rows with a null `lang` or `doc_id` are classified but not used for training.
    Duplicate rows are all kept or all dropped.
    """
    model = fit_language_model(docs.filter(~is_held_out()))
    return filter_by_language(
        docs, model, languages=languages, found_as="lang" if relabel else None
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the one with the largest id.

    Null text is treated as empty, null ids rank last, and duplicate rows are reduced to one.
    """
    return drop_exact_copies(docs, "largest", lower_ascii)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster linked by a SimHash Hamming distance of at most four.

    Null texts and texts with no words form one cluster. At most one row per id is kept; rows with a null id are all kept.
    """
    return drop_near_copies(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, their digests, and whether they round-trip to the original text.

    Produces one row per input row, including duplicates. Null and empty texts have no tokens. `doc_id` is the only
    input column retained.
    """
    return encode_texts(
        docs, BytePairCodec.from_file(), offsets=False, round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        (col("decoded_bytes") == to_kernel_text("text").cast("binary")).alias(
            "lossless"
        ),
        "token_ids",
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("byte_bpe", tokenize),
]


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()


def _get_table_fingerprint(table: DataFrame) -> tuple:
    """Fingerprint `table` by its schema and each non-empty file's path, size and mtime. Reads no data columns."""
    files = table.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return (
        *files.agg(count("*"), bit_xor(xxhash64(*files.columns))).first(),
        table.schema.simpleString(),
    )


def _get_stage_inputs(spark: SparkSession, sf_dir: str) -> dict[str, object]:
    """Return each stage's dependencies other than its options and upstream stage. Thresholds are part of the code."""
    modules = [
        import_module(module_info.name)
        for module_info in pkgutil.iter_modules(llm.__path__, f"{llm.__name__}.")
    ]
    code = [inspect.getsource(module) for module in (sys.modules[__name__], *modules)]
    return {
        "language_id": (
            _get_table_fingerprint(read_corpus_table(spark, sf_dir, "documents")),
            code,
        ),
        "decontamination": _get_table_fingerprint(
            read_corpus_table(spark, sf_dir, "benchmark")
        ),
        "byte_bpe": Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS).read_bytes(),
    }


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    languages: Collection[str] | None = None,
    relabel: bool = False,
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing to `output_dir` or a new scratch directory.

    `languages` and `relabel` are passed to `filter_languages`.
    """
    inputs = _get_stage_inputs(spark, sf_dir) if output_dir else {}
    options = {
        "language_id": {
            "languages": languages and sorted(languages),
            "relabel": relabel,
        }
    }
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    lineage_digest = None
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = Table(spark, f"{output_dir}/{name}")
        lineage_digest = _digest(
            lineage_digest, name, inputs.get(name), options.get(name)
        )
        if stage_table.current().origin != lineage_digest:
            stage_table.replace(
                stage(spark, docs, sf_dir, **options.get(name, {})), lineage_digest
            )
        docs = stage_table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir",
        help="a folder that all executors share; it gets one table per stage",
    )
    parser.add_argument(
        "--languages",
        nargs="+",
        help="keep only documents that are found to be in one of these",
    )
    parser.add_argument(
        "--relabel",
        action="store_true",
        help="store the language that was found as lang",
    )
    arguments = parser.parse_args()
    run(
        build_session("corpus"),
        arguments.data_dir,
        arguments.output_dir,
        arguments.languages,
        arguments.relabel,
    )
