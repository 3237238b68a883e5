"""Reconcile carrier-reported returns with the returns that staff booked on the delivery sheets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from cartwake.functions.dates import days_between, erp_time
from cartwake.functions.identifiers import repair_awb
from cartwake.operators.grids import rows_under_top_row
from cartwake.plans.deliveries.published import DELIVERY_SHEET
from cartwake.rules import RuleBook
from cartwake.settings import DEFAULTS, Settings
from cartwake.workspace import Workspace

_FINDING_EXPR = """
    CASE
        WHEN is_parcel IS NULL THEN 'unknown_parcel'
        WHEN status IS DISTINCT FROM 'Returned' THEN 'not_reported'
        WHEN booked_date IS NOT NULL THEN 'booked'
        WHEN is_listed THEN 'not_booked'
        ELSE 'not_listed'
    END AS finding
"""


def extract_booked_returns(grid: DataFrame, header_rules: RuleBook) -> DataFrame:
    """Return each repaired tracking number on the delivery sheets with its earliest return date, if any, as `booked_date`."""
    sheets = grid.filter(col("sheet") == DELIVERY_SHEET)
    headers = header_rules.rule_set("header", DELIVERY_SHEET)
    entries = rows_under_top_row(sheets, ["awb", "return_date"], headers)
    earliest_return_date = F.min(erp_time("return_date").cast("date")).alias(
        "booked_date"
    )
    return (
        entries.groupBy(repair_awb("awb").alias("awb"))
        .agg(earliest_return_date)
        .filter("awb IS NOT NULL")
    )


def build_return_findings(
    shipments: DataFrame, booked_returns: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per tracking number marked as returned in either input, with the audit result in `finding`.

    `days_waited` counts the days from the carrier's last status to the booking date, or to `as_of` if not yet booked.
    Tracking numbers are unique on both sides, so the join cannot be skewed.
    """
    parcel_columns = ["awb", "order_id", "carrier", "status", "status_date"]
    days_waited = days_between(
        "status_date", coalesce("booked_date", lit(as_of))
    ).alias("days_waited")
    return (
        shipments.selectExpr(*parcel_columns, "true AS is_parcel")
        .join(booked_returns.withColumn("is_listed", lit(True)), "awb", "full")
        .filter("status = 'Returned' OR booked_date IS NOT NULL")
        .select(*parcel_columns, "booked_date", expr(_FINDING_EXPR), days_waited)
    )


def audit_returned_parcels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check carrier-reported returns against the return dates on the delivery sheets to find unbooked returns."""
    workspace = Workspace.trial(spark, data_dir, settings)
    booked_returns = extract_booked_returns(
        workspace.feed("published_sheets"), workspace.header_rules
    )
    return build_return_findings(
        workspace.table("stored_shipments").read(), booked_returns, settings.loaded_on
    )
