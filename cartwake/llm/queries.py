"""Queries that run each corpus operator over a full table and return easily compared metrics and digests.

The data directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark` (item_id, text)
and `pages` (page_id, url, html), each stored as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
    try_element_at,
    zeroifnull,
)

from cartwake.llm.bpe import BytePairCodec, encode_texts
from cartwake.llm.decontamination import find_benchmark_hits
from cartwake.llm.exact_dedup import group_exact_copies, lower_ascii
from cartwake.llm.fill_in_middle import restore_text, transform_for_infilling
from cartwake.llm.html_extraction import extract_main_text, find_templates
from cartwake.llm.language_id import fit_language_model, identify_languages
from cartwake.llm.packing import read_packed, write_packed
from cartwake.llm.quality import fit_quality_model, score_quality
from cartwake.llm.secret_scan import KINDS, find_secrets, rank_frequent_words
from cartwake.llm.simhash import group_near_duplicates
from cartwake.llm.substring_dedup import remove_repeated_passages
from cartwake.llm.url_filter import ALLOW, BLOCK, alias_links, classify_urls, url_rules
from cartwake.session import new_scratch_path
from cartwake.sources.catalog import feed_path

# URL filter rules applied to the pages, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(feed_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out from training to evaluate model accuracy."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_hits(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id in each group as kept."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return group_exact_copies(documents, "largest", lower_ascii).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        _sha256(lower_ascii(coalesce("text", lit("")))).alias("text_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that appear in an earlier document, and summarize the remaining text."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace(coalesce("clean_text", lit("")), r"\s\s+|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token training sequences in the scratch directory and read them back."""
    path = new_scratch_path(spark, "sequences")
    write_packed(
        read_corpus_table(spark, data_dir, "documents"), BytePairCodec.from_file(), path
    )
    return read_packed(spark, path)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return encode_texts(documents, BytePairCodec.from_file(), round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256("id_bytes").alias("ids_sha256"),
        _sha256("decoded_bytes").alias("decoded_sha256"),
        zeroifnull(try_element_at("token_ends", lit(-1)))
        .cast("long")
        .alias("n_chars_covered"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model fitted on the training split."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(
        documents, fit_quality_model(documents, labels.filter(~is_held_out()))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and return counts by kind, a digest of fixed-format matches, and all spans.

    A span covers the full match, so for an assignment it starts at the name. Spans are sorted by start, then by kind.
    """
    documents = read_corpus_table(spark, data_dir, "documents")

    def format_spans(secrets_expr: str) -> Column:
        span = f"struct(it.match_start AS start, array_position(array{KINDS}, it.kind), it.end, it.kind)"
        spans = f"sort_array(transform({secrets_expr}, it -> {span}))"
        return expr(
            f"array_join(transform({spans}, it -> concat_ws(':', it.kind, it.start, it.end)), ',')"
        )

    *fixed_format_counts, heuristic_count = (
        expr(f"bigint(size(filter(secrets, it -> it.kind = '{kind}'))) AS n_{kind}")
        for kind in KINDS
    )
    return find_secrets(documents, rank_frequent_words(documents)).select(
        "doc_id",
        *fixed_format_counts,
        _sha256(format_spans("filter(secrets, it -> it.kind != 'credential')")).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
        heuristic_count,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model fitted on the training split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, find_templates(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )
    return extracted.select("page_id", "url", "text", "n_chars", "n_template_blocks")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by its own URL, falling back to the URLs it is an alias of."""
    pages = read_corpus_table(spark, data_dir, "pages")
    classified = classify_urls(pages, url_rules(spark, URL_RULES), alias_links(pages))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "alias_group", "blocked_by"
    )


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points, with digests of the transformed and restored text."""
    transformed = transform_for_infilling(
        read_corpus_table(spark, data_dir, "documents"), seed=7, fim_percent=100
    )
    return transformed.select(
        "doc_id",
        col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        _sha256("fim_text").alias("output_sha256"),
        _sha256(restore_text()).alias("restored_sha256"),
    )
