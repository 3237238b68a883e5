"""Streaming jobs for storefront order versions. Their only state is the tables they maintain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cartwake.operators.columns import cast_decimals_to_double, aliased_columns
from cartwake.operators.skew import skew_join
from cartwake.plans.storefront.orders import get_latest_versions, with_order_id
from cartwake.plans.storefront.snapshot import order_rows
from cartwake.session import materialize
from cartwake.settings import DEFAULTS, Settings
from cartwake.sizing import materialize_if_needed
from cartwake.streaming.runner import AVAILABLE_NOW, Pace, read_feed_stream, run_stream
from cartwake.workspace import Workspace


def follow_order_versions(
    workspace: Workspace, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Keep the table `live_orders`: each order's flat row, from its current version."""

    def process_batch(batch_workspace: Workspace, versions: DataFrame) -> None:
        rows = order_rows(
            get_latest_versions(versions),
            batch_workspace.rules,
            batch_workspace.settings,
            "version_id",
        )
        batch_workspace.table("live_orders").upsert(
            rows, ["order_id"], newer_by=["updated_at", "version_id"]
        )

    return run_stream(
        workspace,
        "live_orders",
        read_feed_stream(workspace, "order_versions", pace),
        process_batch,
        pace,
    )


def follow_hourly_activity(
    workspace: Workspace, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain the `hourly_orders` table: distinct update and order counts per UTC hour and channel.

    Distinct counts are not additive, so deduplicated updates are stored in `order_updates` and used to
    recompute the hours affected by each batch. That table is sorted by hour, so only the files containing
    those hours are read.
    """
    update_keys = ["order_id", "updated_at", "source_name"]
    hour_start = expr(
        "CAST(date(updated_at) AS timestamp_ntz) + make_dt_interval(0, hour(updated_at))"
    )

    def process_batch(batch_workspace: Workspace, versions: DataFrame) -> None:
        history = batch_workspace.table("order_updates")
        updates = (
            with_order_id(versions)
            .groupBy(*update_keys)
            .agg(*aliased_columns(cancelled="count(cancelled_at) > 0"))
        )
        updates = materialize(updates.withColumn("hour_start", hour_start), "updates")
        # An update stays cancelled once any of its duplicates is marked as cancelled.
        history.upsert(
            updates,
            ["hour_start", *update_keys],
            newer_by=["cancelled"],
            match_nulls=True,
        )
        affected_hours = materialize_if_needed(
            updates.select("hour_start").distinct(), "touched-hours"
        )
        counts = (
            skew_join(
                history.read_near(affected_hours, "hour_start"),
                affected_hours,
                ["hour_start"],
                spread_by=update_keys,
                how="inner",
            )
            .groupBy("hour_start", "source_name", "order_id")
            .agg(*aliased_columns(updates="count(*)", cancelled="bool_or(cancelled)"))
            .groupBy("hour_start", "source_name")
            .agg(
                *aliased_columns(
                    updates="sum(updates)",
                    order_count="count(*)",
                    cancelled_orders="count_if(cancelled)",
                )
            )
        )
        batch_workspace.table("hourly_orders").upsert(
            counts, ["hour_start", "source_name"], match_nulls=True
        )

    return run_stream(
        workspace,
        "hourly_orders",
        read_feed_stream(workspace, "order_versions", pace),
        process_batch,
        pace,
    )


def stream_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the flattened order table from a stream of order versions, tolerating replays and late arrivals."""
    return cast_decimals_to_double(
        follow_order_versions(Workspace.trial(spark, data_dir, settings))
    )


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order activity per hour and channel from the update stream, ignoring redelivered versions."""
    return follow_hourly_activity(Workspace.trial(spark, data_dir))
