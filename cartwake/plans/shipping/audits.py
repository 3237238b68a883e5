"""Data quality checks to run on carrier exports before loading them into the shipment table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from cartwake.carriers import CARRIERS, Carrier, resolve_by_carrier
from cartwake.functions.identifiers import original_order_id, table_key
from cartwake.functions.shipments import is_closed
from cartwake.operators.columns import aliased_columns, union_by_name
from cartwake.operators.skew import skew_join
from cartwake.plans.shipping.exports import clean_cells, with_common_status
from cartwake.rules import RuleBook
from cartwake.schemas import ROW_ORDER
from cartwake.settings import DEFAULTS, Settings
from cartwake.sizing import materialize_if_needed
from cartwake.sources.catalog import read_rules, read_table

_SCIENTIFIC_NOTATION = r"\A([1-9])\.?([0-9]*)[eE]\+([0-9]+)\z"
_LONG_NUMBER = r"\A[1-9][0-9]*\z"


def restore_awbs(
    rows: DataFrame, shipments: DataFrame, carriers: Sequence[Carrier] = CARRIERS
) -> DataFrame:
    """Restore tracking numbers that a spreadsheet rounded to scientific notation, such as `9.7E+10`.

    Returns only the affected export rows. `candidates` counts the intact numbers, exported or stored, for the same
    order and carrier that round to the same value. `awb` is the match if there is exactly one, otherwise null.
    """
    join_keys = ["carrier", "order_id"]
    cleaned = clean_cells(rows, carriers).withColumn(
        "order_id", original_order_id("order_id")
    )
    shortened = cleaned.filter(col("awb").rlike(_SCIENTIFIC_NOTATION)).select(
        *ROW_ORDER,
        *join_keys,
        col("awb").alias("raw_awb"),
        regexp_replace("awb", _SCIENTIFIC_NOTATION, "$1$2").alias("leading_digits"),
        regexp_extract("awb", _SCIENTIFIC_NOTATION, 3)
        .try_cast("int")
        .alias("exponent"),
    )
    shortened = materialize_if_needed(shortened, "shortened-awbs")
    intact = union_by_name(
        cleaned.select(*join_keys, *ROW_ORDER, table_key("awb").alias("awb")),
        shipments.select(*join_keys, "awb"),
    )
    intact = intact.filter(col("awb").rlike(_LONG_NUMBER))
    # Round each intact number to every precision seen in its order's shortened numbers, so matching is an equi-join.
    precisions = shortened.select(
        *join_keys, length("leading_digits").alias("kept")
    ).distinct()
    # Round as a string to avoid overflow: rounding up turns trailing nines to zeros and increments the preceding digit.
    incremented_stem = "IF(stem = '', '1', left(stem, length(stem) - 1) || chr(ascii(right(stem, 1)) + 1))"
    rounded_columns = aliased_columns(
        leading_digits=f"IF(rounds_up, rpad({incremented_stem}, kept, '0'), left(awb, kept))",
        exponent="length(awb) - IF(rounds_up AND stem = '', 0, 1)",
    )
    candidates = (
        skew_join(
            intact, precisions, join_keys, spread_by=["awb", *ROW_ORDER], how="inner"
        )
        .filter("kept <= length(awb)")
        .selectExpr(
            "*",
            "substr(awb, kept + 1) >= '5' AS rounds_up",
            "trim(TRAILING '9' FROM left(awb, kept)) AS stem",
        )
        .groupBy(*join_keys, *rounded_columns)
        .agg(*aliased_columns(found="count(DISTINCT awb)", first_found="min(awb)"))
    )
    return skew_join(
        shortened, candidates, [*join_keys, "exponent", "leading_digits"], ROW_ORDER
    ).selectExpr(
        *ROW_ORDER,
        *join_keys,
        "raw_awb",
        "IF(found = 1, first_found, NULL) AS awb",
        "zeroifnull(found) AS candidates",
    )


def find_reopened_parcels(
    rows: DataFrame,
    shipments: DataFrame,
    rules: RuleBook,
    carriers: Sequence[Carrier] = CARRIERS,
) -> DataFrame:
    """Find parcels that are open in their last export row but closed in the shipment table or another export row.

    The merge keeps the last row regardless of its dates, so a late-arriving stale export can revert a delivery.
    """
    carrier_rank = resolve_by_carrier(carriers.index, carriers)
    exported = with_common_status(clean_cells(rows, carriers), rules, carriers).select(
        table_key("awb").alias("awb"),
        carrier_rank.alias("rank"),
        *ROW_ORDER,
        "carrier",
        "status",
    )
    # The stored row has a null rank, so it sorts before every export row.
    status_records = union_by_name(
        exported, shipments.filter(is_closed("status")).select("awb", "status")
    )
    ranked_status = struct("rank", *ROW_ORDER, "carrier", "status")
    return (
        status_records.filter("awb IS NOT NULL")
        .groupBy("awb")
        .agg(
            F.max(ranked_status).alias("winner"),
            F.max(when(is_closed("status"), ranked_status)).alias("closing"),
        )
        .filter("winner > closing")
        .selectExpr(
            "awb",
            "winner.carrier",
            "winner.file_id",
            "winner.status",
            "closing.status AS closed_status",
            "closing.file_id AS closed_in_file_id",
        )
    )


def restore_shortened_awbs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Restore tracking numbers rounded by a spreadsheet by matching them to intact numbers from the same order."""
    rows, shipments = (
        read_table(spark, data_dir, name)
        for name in ("carrier_rows", "stored_shipments")
    )
    return restore_awbs(rows, shipments, settings.carriers)


def reopened_shipments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the closed parcels that merging the exports would revert to an open status."""
    rows, shipments = (
        read_table(spark, data_dir, name)
        for name in ("carrier_rows", "stored_shipments")
    )
    return find_reopened_parcels(
        rows, shipments, read_rules(spark, data_dir), settings.carriers
    )
