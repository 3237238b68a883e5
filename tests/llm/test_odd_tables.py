"""Test that every operator handles empty tables, nulls, duplicate rows, invalid UTF-8 and column name collisions."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from cartwake.llm.bpe import BytePairCodec, decode_ids, encode_texts
from cartwake.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_benchmark_hits,
)
from cartwake.llm.exact_dedup import drop_exact_copies, group_exact_copies
from cartwake.llm.fill_in_middle import transform_for_infilling
from cartwake.llm.html_extraction import extract_main_text, find_templates
from cartwake.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from cartwake.llm.packing import read_packed, write_packed
from cartwake.llm.quality import fit_quality_model, score_quality
from cartwake.llm.secret_scan import find_secrets, rank_frequent_words
from cartwake.llm.simhash import drop_near_copies
from cartwake.llm.substring_dedup import remove_repeated_passages
from cartwake.llm.url_filter import alias_links, drop_blocked, classify_urls, url_rules
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

OUTPUT_COLUMN_NAMES = [
    "SCORE",
    "kept",
    "keep_id",
    "n_words",
    "clean_text",
    "item_ids",
    "token_ids",
    "secrets",
    "fingerprint",
]
OUTPUT_COLUMN_NAMES += ["Host", "path", "rule", "verdict", "form", "fim_text"]
INTERNAL_COLUMN_NAMES = [
    "id",
    "word",
    "n",
    "key",
    "address",
    "_address",
    "row",
    "input_0",
    "a.b `c`",
]
INTERNAL_COLUMN_NAMES += [
    "_result",
    "_results",
    "_found",
    "_salt",
    "_size",
    "_host",
    "_place",
]


def benchmark(docs):
    return docs.sparkSession.createDataFrame(
        [(1, generate_text(1, 12))], "item_id long, text string"
    )


def make_rules_and_links(docs):
    return url_rules(docs.sparkSession, [("block", "a.example", "/2")]), alias_links(
        docs, html="text"
    )


ANNOTATORS = {
    "benchmark hits": lambda docs: find_benchmark_hits(docs, benchmark(docs)),
    "exact copies": group_exact_copies,
    "repeated passages": remove_repeated_passages,
    "tokens": lambda docs: encode_texts(
        docs, BytePairCodec.from_file(), round_trip=True
    ),
    "quality": lambda docs: score_quality(
        docs, fit_quality_model(docs, docs.filter("doc_id < 8"))
    ),
    "secrets": find_secrets,
    "secrets by the corpus's words": lambda docs: find_secrets(
        docs, rank_frequent_words(docs)
    ),
    "cut spans": lambda docs: cut_contaminated_spans(docs, benchmark(docs)),
    "decoded ids": lambda docs: decode_ids(
        encode_texts(docs, BytePairCodec.from_file()), BytePairCodec.from_file()
    ),
    "languages": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "main text": lambda docs: extract_main_text(
        docs, find_templates(docs, html="text"), html="text"
    ),
    "url verdicts": lambda docs: classify_urls(docs, *make_rules_and_links(docs)),
    "infilling": transform_for_infilling,
}
FILTERS = {
    "decontaminate": lambda docs: drop_contaminated(docs, benchmark(docs)),
    "drop blocked": lambda docs: drop_blocked(docs, *make_rules_and_links(docs)),
    "drop exact copies": drop_exact_copies,
    "drop near copies": drop_near_copies,
    "keep identified": lambda docs: filter_by_language(docs, fit_language_model(docs)),
}


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    rows = [
        *EDGE_CASE_TEXTS,
        (20, generate_text(1, 30)),
        (20, generate_text(1, 30)),
        (20, "same id"),
        (None, generate_text(1, 30)),
        (None, None),
    ]
    # Add a document larger than 1 MB and one containing a fake password.
    rows += [(21, generate_text(2, 200_000)), (22, "pwd: Xk2#again")]
    invalid_utf8_df = spark.sql("SELECT 30L, CAST(X'6F6B20FFC3' AS string)")
    docs = (
        documents(spark, rows)
        .union(invalid_utf8_df)
        .selectExpr(
            "*",
            "IF(doc_id % 4 = 0, NULL, 'en') AS lang",
            "IF(doc_id % 3 = 0, NULL, doc_id % 2) AS quality",
            "concat('http://a.example/', doc_id) AS url",
        )
    )
    path = str(tmp_path_factory.mktemp("odd-corpus") / "documents")
    docs.withColumns(
        dict.fromkeys(OUTPUT_COLUMN_NAMES + INTERNAL_COLUMN_NAMES, lit("mine"))
    ).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def results(odd):
    """Run the operators concurrently on the edge-case and empty tables, returning futures of their columns and rows."""

    def run_operator(operator):
        return [
            ((result_df := operator(docs)).columns, result_df.collect())
            for docs in (odd, odd.filter("doc_id = -1"))
        ]

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_operator, operator)
            for name, operator in (ANNOTATORS | FILTERS).items()
        }


@pytest.mark.parametrize("name", ANNOTATORS)
def test_annotator_preserves_rows_and_passthrough_columns(odd, results, name):
    (columns, rows), empty_result = results[name].result()
    assert empty_result == (columns, []) and len(
        {column.lower() for column in columns}
    ) == len(columns)
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in odd.collect()
    )
    assert {row[column] for row in rows for column in INTERNAL_COLUMN_NAMES} == {"mine"}


@pytest.mark.parametrize("name", FILTERS)
def test_filter_returns_unmodified_subset_of_rows(odd, results, name):
    (columns, rows), empty_result = results[name].result()
    assert columns == odd.columns and empty_result == (columns, [])
    assert rows and Counter(rows) < Counter(odd.collect())


@pytest.mark.parametrize("condition", ["true", "false"])
def test_every_row_is_packed(spark, odd, codec, tmp_path, condition):
    write_packed(odd.filter(condition), codec, output_dir := str(tmp_path / "packed"))
    assert (
        sum(
            row.doc_offsets.count(0) for row in read_packed(spark, output_dir).collect()
        )
        == odd.filter(condition).count()
    )
