"""Apply the cleaning rules to raw carrier values, with a separate output for each field type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cartwake.carriers import (
    CARRIERS,
    Carrier,
    is_day_first,
    filter_by_carriers,
    resolve_by_carrier,
)
from cartwake.functions.classifiers import (
    map_carrier_status,
    classify_problem_by_code,
    classify_problem_by_keyword,
    product_by_alias,
    product_list,
)
from cartwake.functions.dates import parse_carrier_date
from cartwake.functions.free_dates import parse_date_tokens, tokenize_date
from cartwake.functions.identifiers import local_phone, phone_validation, repair_awb
from cartwake.functions.text import is_filled, strip
from cartwake.operators.columns import aliased_columns
from cartwake.operators.skew import skew_join
from cartwake.operators.spellings import (
    with_canonical_spellings,
    count_spellings,
    cluster_spellings,
)
from cartwake.rules import RuleBook
from cartwake.schemas import ROW_ORDER
from cartwake.settings import DEFAULTS, Settings
from cartwake.sources.catalog import read_rules, read_table

DATE_COLUMNS = ("date_shipped", "status_date")


def with_parsed_dates(
    rows: DataFrame, carriers: Sequence[Carrier] = CARRIERS
) -> DataFrame:
    """Parse the date columns. Expects trimmed date strings and a `carrier` column."""
    parsed_dates = {
        name: parse_carrier_date(name, is_day_first(name, col(name), carriers))
        for name in DATE_COLUMNS
    }
    return rows.withColumns(parsed_dates)


def recover_dates(rows: DataFrame) -> DataFrame:
    """Return one row per non-blank date value in an unknown format, with `recovered` as the parsed date or null."""
    unpivoted = filter_by_carriers(rows).unpivot(
        [*ROW_ORDER, "carrier"], list(DATE_COLUMNS), "field", "raw_text"
    )
    date_text = strip("raw_text")
    shipped_day_first, status_day_first = (
        is_day_first(name, date_text) for name in DATE_COLUMNS
    )
    day_first = col("day_first")
    return (
        unpivoted.withColumn(
            "day_first",
            when(col("field") == DATE_COLUMNS[0], shipped_day_first).otherwise(
                status_day_first
            ),
        )
        .filter(
            is_filled("raw_text") & parse_carrier_date(date_text, lit(False)).isNull()
        )
        .withColumn("tokens", tokenize_date("raw_text"))
        .select(
            *ROW_ORDER,
            "carrier",
            "field",
            "raw_text",
            parse_date_tokens("tokens", day_first).alias("recovered"),
        )
    )


def find_unmapped_statuses(
    rows: DataFrame,
    rules: RuleBook,
    carriers: Sequence[Carrier] = CARRIERS,
    weight: str = "1",
) -> DataFrame:
    """Return each carrier's unmapped statuses, with file counts and row counts weighted by the `weight` expression."""
    raw_statuses = (
        filter_by_carriers(rows, carriers)
        .filter(is_filled("status"))
        .withColumn("status", strip("status"))
    )
    mapped_status = resolve_by_carrier(
        lambda carrier: map_carrier_status("status", carrier.name, rules), carriers
    )
    return (
        raw_statuses.filter(mapped_status.isNull())
        .groupBy("carrier", "status")
        .agg(
            *aliased_columns(
                row_count=f"sum({weight})", file_count="count(DISTINCT file_id)"
            )
        )
    )


def categorize_reasons(rows: DataFrame, rules: RuleBook) -> DataFrame:
    """Return each distinct failure `reason` with its `row_count`, `category` and match type (`matched_by`)."""
    reason_counts = (
        rows.filter(is_filled("problem_reason"))
        .groupBy(strip("problem_reason").alias("reason"))
        .count()
    )
    return reason_counts.withColumns(
        {
            "by_code": classify_problem_by_code("reason", rules),
            "by_word": classify_problem_by_keyword("reason", rules),
        }
    ).selectExpr(
        "reason",
        "count AS row_count",
        "coalesce(by_code, by_word, reason) AS category",
        """CASE WHEN by_code IS NOT NULL THEN 'code' WHEN by_word IS NOT NULL THEN 'word' ELSE 'unmatched'
           END AS matched_by""",
    )


def parse_carrier_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse carrier-specific date formats and spreadsheet serial numbers into dates."""
    rows = filter_by_carriers(read_table(spark, data_dir, "carrier_rows"))
    return with_parsed_dates(
        rows.select(
            *ROW_ORDER, "carrier", *(strip(name).alias(name) for name in DATE_COLUMNS)
        )
    )


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse carrier dates that match no known format, such as those with month names, dots or Arabic digits."""
    return recover_dates(read_table(spark, data_dir, "carrier_rows"))


def unknown_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw statuses that have no mapping rule and would silently default to In Progress."""
    return find_unmapped_statuses(
        read_table(spark, data_dir, "carrier_rows"), read_rules(spark, data_dir)
    )


def classify_problem_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the carriers' failure codes and free-text reasons into standard categories."""
    return categorize_reasons(
        read_table(spark, data_dir, "carrier_rows"), read_rules(spark, data_dir)
    )


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize carrier and ERP phone numbers to local format and validate them against the international format."""
    carrier_phones, erp_phones = (
        read_table(spark, data_dir, name).select("phone")
        for name in ("carrier_rows", "erp_orders")
    )
    phone_counts = (
        carrier_phones.union(erp_phones)
        .toDF("raw_phone")
        .dropna()
        .groupBy("raw_phone")
        .agg(*aliased_columns(row_count="count(*)"))
    )
    return phone_counts.withColumns(
        {"phone": local_phone("raw_phone"), "validation": phone_validation("raw_phone")}
    )


def repair_awbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair tracking numbers corrupted by spreadsheet formatting and flag those that match a stored shipment."""
    rows = read_table(spark, data_dir, "carrier_rows").withColumnRenamed(
        "awb", "raw_awb"
    )
    repaired = rows.select(*ROW_ORDER, "raw_awb", repair_awb("raw_awb").alias("awb"))
    stored = read_table(spark, data_dir, "stored_shipments").selectExpr(
        "awb", "true AS found"
    )
    joined = skew_join(repaired, stored, ["awb"], ROW_ORDER)
    return joined.selectExpr(
        *ROW_ORDER, "raw_awb", "awb", "found IS NOT NULL AS is_stored"
    )


def clean_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map product aliases to catalogue names, treating each parcel description both as a single name and as a list."""
    rules = read_rules(spark, data_dir)
    return read_table(spark, data_dir, "carrier_rows").select(
        *ROW_ORDER,
        product_by_alias("product", rules).alias("whole_name"),
        product_list("product", rules).alias("product_list"),
    )


def unify_cities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map misspelt or reordered hub names to the most frequent similar spelling."""
    counts = count_spellings(read_table(spark, data_dir, "carrier_rows"), "hub")
    return with_canonical_spellings(counts, settings.spelling_similarity)


def city_spelling_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster hub spellings into connected components by similarity, producing an alias table for manual review."""
    counts = count_spellings(read_table(spark, data_dir, "carrier_rows"), "hub")
    return cluster_spellings(counts, settings.spelling_similarity)
