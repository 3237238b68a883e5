"""Select, validate and preprocess ERP exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, when

from cartwake.errors import DuplicateKeysError, MissingExportError
from cartwake.functions.identifiers import sales_key, warehouse_order_id
from cartwake.functions.text import blank_to_null, strip, tidy_collapsed
from cartwake.notices import describe_rows
from cartwake.operators.columns import (
    conform_to_schema,
    exclude_rows,
    aliased_columns,
    require_columns,
)
from cartwake.operators.keys import find_duplicate_keys
from cartwake.operators.ordered import fill_down
from cartwake.operators.skew import with_membership_flag
from cartwake.schemas import FEED_SCHEMAS
from cartwake.settings import DEFAULTS, Settings
from cartwake.sources.catalog import read_table

# File name prefix of each feed's exports.
FEED_PREFIXES = {
    "transfer": "Transfer (stock.picking)",
    "sale": "Sales Order (sale.order)",
}

# Columns that some exports populate only on the first line of a transfer.
TRANSFER_HEADER_COLUMNS = (
    "priority",
    "reference",
    "address",
    "source_location",
    "destination_location",
    "customer",
    "scheduled_date",
    "source_document",
)


def filter_erp_export_files(files: DataFrame) -> DataFrame:
    """Filter a file listing to ERP exports and add a `feed` column. Lock files match no prefix and are excluded."""
    file_name = col("file_name")
    feed = coalesce(
        *(
            when(file_name.startswith(prefix), feed)
            for feed, prefix in FEED_PREFIXES.items()
        )
    )
    return (
        files.filter(file_name.endswith(".xlsx"))
        .withColumn("feed", feed)
        .filter("feed IS NOT NULL")
    )


def newest_exports(files: DataFrame, required_feeds: Sequence[str] = ()) -> DataFrame:
    """Return the most recently modified export per folder and feed. Raise if a required feed has no files."""
    exports = filter_erp_export_files(files)
    if required_feeds:
        available_feeds = {
            row.feed for row in exports.select("feed").distinct().collect()
        }
        if missing := [feed for feed in required_feeds if feed not in available_feeds]:
            raise MissingExportError(f"no export found for feed: {', '.join(missing)}")
    return (
        exports.groupBy("folder", "feed")
        .agg(
            *aliased_columns(
                newest="max(struct(modified_at, file_name, file_id))",
                candidates="count(*)",
            )
        )
        .selectExpr(
            "folder",
            "feed",
            "newest.file_id",
            "newest.file_name",
            "newest.modified_at",
            "candidates",
        )
    )


def filter_rows_by_exports(df: DataFrame, exports: DataFrame) -> DataFrame:
    """Keep rows whose `file_id` is in `exports`, dropping rows from superseded files."""
    return (
        with_membership_flag(
            df, exports.select("file_id"), "picked", spread_by=["row_no"]
        )
        .filter("picked")
        .drop("picked")
    )


def validate_export_schema(
    df: DataFrame, feed_table: str, required_columns: Sequence[str]
) -> DataFrame:
    """Conform `df` to the feed schema, adding missing optional columns. Raise an error listing missing required ones."""
    return conform_to_schema(
        require_columns(df, ["file_id", "row_no", *required_columns], feed_table),
        FEED_SCHEMAS[feed_table],
    )


def forward_fill_transfer_headers(lines: DataFrame, settings: Settings) -> DataFrame:
    """Drop group-header rows and forward-fill the transfer header columns within each file."""
    return fill_down(
        exclude_rows(lines, "priority", settings.group_headers),
        TRANSFER_HEADER_COLUMNS,
        "file_id",
        "row_no",
    )


def order_profiles(lines: DataFrame, settings: Settings, *keys: str) -> DataFrame:
    """Count rows, blanks and fee lines per `keys` and order. All blank order ids are grouped as one order."""
    return lines.groupBy(
        *keys, warehouse_order_id("source_document").alias("order_id")
    ).agg(
        count("*").alias("row_count"),
        count_if(blank_to_null("source_document").isNull()).alias("blank_orders"),
        count_if(blank_to_null("product").isNull()).alias("blank_products"),
        count_if(strip("product") == settings.fee_product).alias("fee_lines"),
    )


def aggregate_order_profiles(profiles: DataFrame, *keys: str) -> DataFrame:
    """Sum the `order_profiles` metrics and count the orders per `keys`."""
    sum_exprs = {
        name: f"zeroifnull(sum({name}))"
        for name in profiles.drop("order_id", *keys).columns
    }
    return profiles.groupBy(*keys).agg(
        *aliased_columns(**sum_exprs, distinct_orders="count(*)")
    )


def find_duplicate_sales(sales: DataFrame, strict: bool = False) -> DataFrame:
    """Return the order keys duplicated within a sales export. In `strict` mode, raise if there are any."""
    keyed_sales = sales.withColumn("order_key", sales_key("order_reference")).filter(
        "order_key IS NOT NULL"
    )
    duplicates = find_duplicate_keys(
        keyed_sales,
        ["file_id", "order_key"],
        *aliased_columns(first_row="min(row_no)", last_row="max(row_no)"),
        count_distinct(tidy_collapsed("phone")).alias("phones"),
    )
    if strict and (details := describe_rows(duplicates.select("file_id", "order_key"))):
        raise DuplicateKeysError(f"sales exports repeat orders: {details}")
    return duplicates


def latest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest transfer and sales export in each ERP drop folder, ignoring lock files."""
    return newest_exports(
        read_table(spark, data_dir, "export_files"), required_feeds=list(FEED_PREFIXES)
    )


def fill_down_transfers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forward-fill transfer header columns onto continuation lines in ERP exports of any size."""
    return forward_fill_transfer_headers(
        read_table(spark, data_dir, "transfer_lines"), settings
    )


def profile_transfers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count blanks, fee lines and orders in each transfer export before it is loaded."""
    return aggregate_order_profiles(
        order_profiles(
            read_table(spark, data_dir, "transfer_lines"), settings, "file_id"
        ),
        "file_id",
    )


def duplicate_sales_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List duplicate order keys in each sales export before they cause join fan-out."""
    return find_duplicate_sales(read_table(spark, data_dir, "erp_orders"), strict)
