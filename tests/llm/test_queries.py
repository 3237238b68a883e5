"""Integration tests for the corpus queries and pipeline on realistic data."""

import hashlib
import html
import re

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartwake.llm import queries, sql
from cartwake.sinks.tables import Table
from tests.compare import assert_same_rows
from tests.llm.corpus import collect_by_id, documents, generate_text
from tests.llm.test_simhash import reference_connected_components


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, sql.BENCHMARK_HITS_SQL),
        (queries.exact_duplicates, sql.EXACT_DEDUP_SQL),
        (queries.repeated_passages, sql.SUBSTRING_DEDUP_SQL),
        (queries.url_verdicts, sql.URL_VERDICTS_SQL),
        (queries.infilling_texts, sql.INFILLING_DIGESTS_SQL),
    ],
    ids=["benchmark hits", "equal texts", "repeats", "url verdicts", "infilling"],
)
def test_query_matches_duckdb_reference(spark, corpus_data, query, statement):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark", "pages"):
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{corpus_data}/{table_name}.parquet'"
        )
    assert_same_rows(query(spark, corpus_data), connection.sql(statement))


def test_token_digests_and_packed_counts_match_reference_tokenizer(
    spark, corpus_data, other_tokenizer
):
    actual = collect_by_id(queries.token_round_trip(spark, corpus_data))
    for row in read_parquet_rows(corpus_data, "documents"):
        token_ids = np.array(other_tokenizer.encode_ordinary(row["text"]), "<u4")
        digests = (
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256(row["text"].encode()).hexdigest(),
        )
        assert tuple(actual[row["doc_id"]].values()) == (
            row["doc_id"],
            len(token_ids),
            *digests,
            len(row["text"]),
        )
    packed_lengths = [
        length
        for (length,) in queries.packed_sequences(spark, corpus_data)
        .select("n_tokens")
        .collect()
    ]
    assert (
        sum(packed_lengths)
        == sum(row["n_tokens"] + 1 for row in actual.values())
        > 2_020 * len(packed_lengths)
    )


def test_packed_position_ids_reset_at_segment_boundaries(spark, corpus_data):
    rows = (
        queries.packed_sequences(spark, corpus_data)
        .select("position_ids", "cu_seqlens")
        .collect()
    )
    assert rows
    for position_ids, cu_seqlens in rows:
        assert position_ids == [
            position
            for length in np.diff([*cu_seqlens, 2_048])
            for position in range(length)
        ]


def test_near_duplicates_match_reference_connected_components(spark, corpus_data):
    rows = sorted(queries.near_duplicates(spark, corpus_data).collect())
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows)
    roots = reference_connected_components(
        np.array([int(row.fingerprint, 16) for row in rows], np.uint64), 4
    )
    assert [row.component_id for row in rows] == [rows[root].doc_id for root in roots]


@pytest.mark.parametrize(
    ("query", "table", "truth", "prediction"),
    [
        (queries.quality_scores, "labels", "quality", "predicted"),
        (queries.document_languages, "documents", "lang", "lang_pred"),
    ],
    ids=["quality", "language"],
)
def test_held_out_accuracy_exceeds_threshold(
    spark, corpus_data, query, table, truth, prediction
):
    predictions = collect_by_id(query(spark, corpus_data).filter("held_out"))
    labeled_rows = [
        row
        for row in read_parquet_rows(corpus_data, table)
        if row["doc_id"] in predictions
    ]
    is_correct = [
        row[truth] == predictions[row["doc_id"]][prediction] for row in labeled_rows
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) > 0.96


def test_secret_scan_detects_every_token_assignment(spark, corpus_data):
    actual = collect_by_id(queries.secret_spans(spark, corpus_data))
    assert sum(row["n_assign"] for row in actual.values()) > 0
    for row in read_parquet_rows(corpus_data, "documents"):
        scan_result = actual[row["doc_id"]]
        for match in re.finditer('token = "([0-9a-f]{40})"', row["text"]):
            assert (
                "assign:{0}:{2},hex:{1}:{2}".format(match.start(), *match.span(1))
                in scan_result["spans"]
            )
        base_spans = ",".join(
            span
            for span in scan_result["spans"].split(",")
            if not span.startswith("credential")
        )
        assert (
            scan_result["base_sha256"]
            == hashlib.sha256(base_spans.encode()).hexdigest()
        )


def test_assignment_spans_cover_full_match_and_sort_by_start_offset(spark, tmp_path):
    # These are fake credentials used only for testing.
    expected = {
        "😀 API_KEY' : 'mnopqrstuvwx'": "assign:2:26",
        "token=0123456789abcdef": "assign:0:22,hex:6:22",
        "AKIA0123456789TOKEN=mnopqrstuvwx": "access:0:19,assign:14:32",
        "pwd=token=Zq8kw2mXv7Lp": "assign:4:22,credential:4:22",
        "passwd=xxxxxxxxxxx": "",
        None: "",
    }
    documents(spark, list(expected)).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_id(queries.secret_spans(spark, str(tmp_path)))
    for doc_id, spans in enumerate(expected.values()):
        assert actual[doc_id]["spans"] == spans
        assert (
            actual[doc_id]["base_sha256"]
            == hashlib.sha256(spans.partition(",credential")[0].encode()).hexdigest()
        )
        assert all(
            actual[doc_id][f"n_{kind}"] == spans.count(kind)
            for kind in ("assign", "access", "hex")
        )


def test_extracted_page_text_matches_article_blocks(spark, corpus_data):
    actual = collect_by_id(queries.page_texts(spark, corpus_data), "page_id")
    for page in read_parquet_rows(corpus_data, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert (
            actual[page["page_id"]]["text"],
            actual[page["page_id"]]["n_chars"],
        ) == (text, len(text))


def test_each_pipeline_stage_drops_only_expected_documents(
    spark, corpus_data, tmp_path, monkeypatch
):
    tokenized = collect_by_id(corpus_pipeline.run(spark, corpus_data, str(tmp_path)))
    original = {
        row["doc_id"]: row for row in read_parquet_rows(corpus_data, "documents")
    }
    stage_outputs = [
        collect_by_id(Table(spark, f"{tmp_path}/{name}").read())
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        row == original[doc_id]
        for output in stage_outputs
        for doc_id, row in output.items()
    )
    language_filtered, exact_deduped, near_deduped, decontaminated = stage_outputs

    ids_with_letters = {
        doc_id for doc_id, row in original.items() if any(map(str.isalpha, row["text"]))
    }
    assert language_filtered.keys() <= ids_with_letters and len(
        language_filtered
    ) > 0.99 * len(ids_with_letters)
    max_id_by_text = {
        language_filtered[doc_id]["text"].encode().lower(): doc_id
        for doc_id in sorted(language_filtered)
    }
    assert exact_deduped.keys() == set(max_id_by_text.values())
    fingerprints = collect_by_id(queries.near_duplicates(spark, corpus_data))
    doc_ids = sorted(exact_deduped)
    roots = reference_connected_components(
        np.array(
            [int(fingerprints[doc_id]["fingerprint"], 16) for doc_id in doc_ids],
            np.uint64,
        ),
        4,
    )
    assert near_deduped.keys() == {doc_ids[root] for root in roots}
    hits = collect_by_id(queries.benchmark_contamination(spark, corpus_data))
    assert (
        decontaminated.keys()
        == {doc_id for doc_id in near_deduped if not hits[doc_id]["contaminated"]}
        == tokenized.keys()
    )
    assert (
        len(language_filtered)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
    )
    assert all(row["lossless"] for row in tokenized.values())

    # Every stage is checkpointed, so a rerun must not call any stage function.
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, corpus_data, str(tmp_path)).count() == len(
        tokenized
    )


@pytest.mark.parametrize("condition", ["doc_id < 30", "false"])
def test_pipeline_handles_nulls_duplicates_column_collisions_and_empty_input(
    spark, corpus_data, tmp_path, condition
):
    docs = queries.read_corpus_table(spark, corpus_data, "documents").filter(condition)
    edge_case_rows = [
        (-3, "", "en", "made up", 0),
        (-4, generate_text(1, 200_000), "en", "made up", 0),
    ]
    docs = docs.union(
        spark.createDataFrame(edge_case_rows, docs.schema).filter(condition)
    )
    null_exprs = [
        f"IF(doc_id % 7 = {i}, NULL, {column}) AS {column}"
        for i, column in enumerate(docs.columns)
    ]
    docs = docs.selectExpr(
        *null_exprs,
        "0 AS score",
        "0 AS kept",
        "0 AS n_hit",
        "0 AS token_ids",
        "0 AS component_id",
    )
    docs.union(docs).write.parquet(f"{tmp_path}/documents.parquet")
    queries.read_corpus_table(spark, corpus_data, "benchmark").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len({row.ids_sha256 for row in rows}) == len(rows) >= docs.count() // 2


def test_stage_checkpoint_is_invalidated_when_inputs_or_options_change(
    spark, tmp_path, monkeypatch
):
    def append_rows(table_name: str, num_rows: int) -> None:
        spark.range(num_rows).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/{table_name}.parquet"
        )

    def run_pipeline(**options) -> tuple[int, int]:
        stage_calls.clear()
        return corpus_pipeline.run(
            spark, str(tmp_path), f"{tmp_path}/out", **options
        ).count(), len(stage_calls)

    def passthrough_stage(spark, docs, sf_dir, **options):
        stage_calls.append(options)
        return docs

    stage_calls = []
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, passthrough_stage) for name, _ in corpus_pipeline.STAGES],
    )
    append_rows("documents", 20)
    append_rows("benchmark", 1)
    assert [run_pipeline(), run_pipeline()] == [(20, 5), (20, 0)]
    append_rows("documents", 180)
    assert run_pipeline() == (200, 5)
    append_rows("benchmark", 1)
    assert run_pipeline() == (200, 2)
    assert run_pipeline(languages=["en"]) == (200, 5) and stage_calls[0][
        "languages"
    ] == ["en"]


def test_language_stage_filters_and_relabels_selected_languages(spark, corpus_data):
    docs = queries.read_corpus_table(spark, corpus_data, "documents")
    filtered_df = corpus_pipeline.filter_languages(
        spark, docs, corpus_data, languages=["de"], relabel=True
    )
    assert filtered_df.columns == docs.columns
    assert filtered_df.groupBy("lang").count().collect() == [
        ("de", pytest.approx(docs.filter("lang = 'de'").count(), rel=0.1))
    ]
