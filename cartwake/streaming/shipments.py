"""Streaming jobs for carrier export rows.

These jobs count rows, so running totals are kept in Spark's state store, which counts each row exactly once.
Each batch writes cumulative totals rather than increments, which makes the writes idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from cartwake.carriers import filter_by_carriers
from cartwake.functions.identifiers import table_key
from cartwake.functions.orders import tracking_numbers
from cartwake.functions.text import blank_to_null, strip
from cartwake.operators.columns import aliased_columns, union_by_name
from cartwake.operators.skew import skew_join
from cartwake.plans.shipping.exports import with_common_status
from cartwake.plans.storefront.orders import with_order_id
from cartwake.session import materialize
from cartwake.streaming.runner import AVAILABLE_NOW, Pace, read_feed_stream, run_stream
from cartwake.workspace import Workspace


def follow_shipment_status(
    workspace: Workspace, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain the `status_board` table: each parcel's status from the latest export that contains it."""
    latest_statuses = (
        filter_by_carriers(read_feed_stream(workspace, "carrier_rows", pace))
        .withColumns(
            {"awb": table_key("awb"), "problem_reason": blank_to_null("problem_reason")}
        )
        .filter("awb IS NOT NULL")
        .groupBy("awb")
        .agg(
            *aliased_columns(
                last="max(struct(file_id, row_no, carrier, status))",
                sightings="count(*)",
                had_problem="count(problem_reason) > 0",
            )
        )
        .withColumns({"carrier": col("last.carrier"), "status": strip("last.status")})
        .transform(with_common_status, workspace.rules)
        .selectExpr(
            "awb", "carrier", "last.file_id", "status", "sightings", "had_problem"
        )
    )

    def process_batch(batch_workspace: Workspace, updates: DataFrame) -> None:
        batch_workspace.table("status_board").upsert(updates, ["awb"])

    return run_stream(workspace, "status_board", latest_statuses, process_batch, pace)


def follow_tracking_matches(
    workspace: Workspace, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain the `tracking_matches` table: each order's tracking numbers, joined to any carrier reports.

    Either side can arrive first, with unbounded delay. Both are therefore stored in `tracking_facts` (carrier
    rows with a null order id), and the tracking numbers affected by each batch are rejoined from that table.
    """
    order_tracking = with_order_id(
        read_feed_stream(workspace, "order_versions", pace)
    ).select(
        "order_id", "updated_at", explode(tracking_numbers("fulfillments")).alias("awb")
    )
    carrier_tracking = read_feed_stream(workspace, "carrier_rows", pace).select(
        "awb", "file_id"
    )
    totals = (
        union_by_name(order_tracking, carrier_tracking)
        .withColumn("awb", table_key("awb"))
        .filter("awb IS NOT NULL")
        .groupBy("awb", "order_id")
        .agg(
            *aliased_columns(
                announced_at="min(updated_at)",
                carrier_reports="count(file_id)",
                first_file_id="min(file_id)",
            )
        )
    )

    def process_batch(batch_workspace: Workspace, updates: DataFrame) -> None:
        updates = materialize(updates, "tracking-facts")
        history = batch_workspace.table("tracking_facts")
        history.upsert(updates, ["awb", "order_id"], match_nulls=True)
        facts = history.read_near(updates, "awb")
        order_facts = facts.filter("order_id IS NOT NULL").select(
            "awb", "order_id", "announced_at"
        )
        carrier_facts = facts.filter("order_id IS NULL").select(
            "awb", "carrier_reports", "first_file_id"
        )
        affected_awbs = (
            updates.select("awb").distinct().join(carrier_facts, "awb", "left")
        )
        matches = skew_join(
            order_facts, affected_awbs, ["awb"], spread_by=["order_id"], how="inner"
        ).selectExpr(
            "order_id",
            "awb",
            "announced_at",
            "zeroifnull(carrier_reports) AS carrier_reports",
            "first_file_id",
        )
        batch_workspace.table("tracking_matches").upsert(matches, ["order_id", "awb"])

    return run_stream(workspace, "tracking_matches", totals, process_batch, pace)


def stream_shipment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each parcel's latest status as carrier exports arrive."""
    return follow_shipment_status(Workspace.trial(spark, data_dir))


def stream_order_shipment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join storefront tracking numbers to the carrier stream, including those with no carrier report."""
    return follow_tracking_matches(Workspace.trial(spark, data_dir))
