"""Build the review sheet used to check each order manually before packing."""

from pyspark.sql import DataFrame, Observation, SparkSession

from cartwake.functions.identifiers import phone_validation, sales_key
from cartwake.functions.text import tidy_collapsed
from cartwake.notices import log
from cartwake.operators.columns import aliased_columns, union_by_name
from cartwake.operators.keys import require_unique
from cartwake.operators.lists import (
    SMALL_GROUP_ROWS,
    get_first_occurrences,
    first_non_null,
    concat_distinct,
    collect_ordered_rows,
    split_by_group_size,
    with_row_sequence,
)
from cartwake.plans.warehouse.exports import (
    FEED_PREFIXES,
    validate_export_schema,
    forward_fill_transfer_headers,
    newest_exports,
    filter_rows_by_exports,
)
from cartwake.session import materialize
from cartwake.settings import DEFAULTS, Settings
from cartwake.sizing import materialize_if_needed
from cartwake.workspace import Workspace

_DOCUMENT_KEY = "source_document"
_LINE_COLUMNS = ("product", "quantity", "price_excl_tax", "price_incl_tax", "net_price")
_DISPLAY_COLUMNS = (
    "priority",
    "reference",
    "address",
    "source_location",
    "destination_location",
    "scheduled_date",
    "online_payment",
    "customer",
    *_LINE_COLUMNS,
    "order_count",
    "customer_street",
)


def review_cells(lines: DataFrame, settings: Settings) -> DataFrame:
    """Select the review columns with whitespace collapsed and headers forward-filled onto continuation lines."""
    cells = with_row_sequence(forward_fill_transfer_headers(lines, settings))
    return cells.select(
        "seq",
        *(
            tidy_collapsed(name).alias(name)
            for name in (_DOCUMENT_KEY, *_DISPLAY_COLUMNS)
        ),
    )


def summarize_documents(
    cells: DataFrame, group_size_threshold: int = SMALL_GROUP_ROWS
) -> DataFrame:
    """Aggregate `review_cells` per document: first non-null header values and newline-separated distinct line values."""
    header_aggs = [
        first_non_null(name) for name in _DISPLAY_COLUMNS if name not in _LINE_COLUMNS
    ]
    small_groups, large_groups = split_by_group_size(
        cells, _DOCUMENT_KEY, group_size_threshold
    )
    reduced_cells = union_by_name(
        small_groups,
        get_first_occurrences(
            large_groups, dict.fromkeys(_DISPLAY_COLUMNS, (_DOCUMENT_KEY,))
        ),
    )
    lines_agg = collect_ordered_rows(
        _LINE_COLUMNS, where=f"coalesce({', '.join(_LINE_COLUMNS)}) IS NOT NULL"
    )
    return (
        reduced_cells.groupBy(_DOCUMENT_KEY)
        .agg(*header_aggs, lines_agg.alias("lines"))
        .withColumns(concat_distinct("lines", _LINE_COLUMNS, separator="\n"))
        .select(_DOCUMENT_KEY, *_DISPLAY_COLUMNS)
    )


def with_sales_phone(documents: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the first non-null `phone` from a document's sales orders, and `phone_validation` for its first sales row.

    Sales are aggregated to one row per order before the join, so duplicates cannot cause fan-out.
    """
    keyed_sales = with_row_sequence(sales).withColumns(
        {"order_key": sales_key("order_reference"), "phone": tidy_collapsed("phone")}
    )
    phones = keyed_sales.groupBy("order_key").agg(
        first_non_null("phone"), *aliased_columns(first_phone="min_by(phone, seq)")
    )
    joined = documents.withColumn("order_key", sales_key(_DOCUMENT_KEY)).join(
        phones, "order_key", "left"
    )
    return joined.withColumn("phone_validation", phone_validation("first_phone")).drop(
        "order_key", "first_phone"
    )


def with_previous_review_marks(documents: DataFrame, notes: DataFrame) -> DataFrame:
    """Add `revision_completed`: the document's first non-null review mark on the last published sheet."""
    marks = notes.filter("sheet = 'review'").withColumns(
        {
            _DOCUMENT_KEY: tidy_collapsed("entry"),
            "revision_completed": tidy_collapsed("note"),
            "seq": notes["note_id"],
        }
    )
    return documents.join(
        marks.groupBy(_DOCUMENT_KEY).agg(first_non_null("revision_completed")),
        _DOCUMENT_KEY,
        "left",
    )


def publish_review(workspace: Workspace) -> DataFrame:
    """Build the review from the latest exports and publish it as the `review` report."""
    exports = materialize_if_needed(
        newest_exports(
            workspace.feed("export_files"), required_feeds=list(FEED_PREFIXES)
        ),
        "exports",
    )
    lines, sales = (
        filter_rows_by_exports(
            validate_export_schema(workspace.feed_as_found(name), name, [key]), exports
        )
        for name, key in (
            ("transfer_lines", _DOCUMENT_KEY),
            ("erp_orders", "order_reference"),
        )
    )
    input_metrics = Observation()
    output_metrics = Observation()
    metric_exprs = aliased_columns(rows="count(*)")
    cells = materialize(
        review_cells(lines, workspace.settings).observe(input_metrics, *metric_exprs),
        "review-cells",
    )
    documents = with_previous_review_marks(
        with_sales_phone(summarize_documents(cells), sales),
        workspace.feed("report_notes"),
    )
    review = materialize(documents.observe(output_metrics, *metric_exprs), "review")
    workspace.report("review").publish(
        require_unique(review, [_DOCUMENT_KEY], "the review")
    )
    log.info(
        "review: %d lines grouped into %d documents",
        input_metrics.get["rows"],
        output_metrics.get["rows"],
    )
    return review


def erp_review(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the order review sheet from transfers and sales, validating phones and preserving previous review marks."""
    return publish_review(Workspace.trial(spark, data_dir, settings))
