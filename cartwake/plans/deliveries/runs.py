"""The daily shipping and full refresh pipelines, from landed feeds to published reports.

Every stage is atomic and idempotent,
so an interrupted run can safely be restarted.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartwake.errors import InputError
from cartwake.notices import log
from cartwake.operators.columns import cast_decimals_to_double
from cartwake.plans.deliveries.reconciliation import (
    publish_deliveries,
    publish_order_deliveries,
    rebuild_deliveries,
)
from cartwake.plans.shipping.exports import write_shipment_file
from cartwake.plans.shipping.loads import merge_shipments
from cartwake.plans.storefront.loads import load_order_versions
from cartwake.plans.warehouse.consolidation import load_warehouse_orders
from cartwake.session import run_concurrently
from cartwake.settings import DEFAULTS, Settings
from cartwake.workspace import Workspace


@dataclass(frozen=True)
class Stages:
    """Flags selecting which stages of the daily shipping pipeline to run."""

    clean: bool = True
    merge: bool = True
    reconcile: bool = True
    publish: bool = True

    def __post_init__(self):
        if self.merge and not self.clean:
            raise InputError("shipments cannot be merged without cleaning the exports")
        if self.publish and not self.reconcile:
            raise InputError(
                "the delivery report cannot be published without reconciling"
            )


ALL_STAGES = Stages()


def run_shipping_day(
    workspace: Workspace, stages: Stages = ALL_STAGES
) -> DataFrame | None:
    """Clean the exports, merge them into the shipment table, reconcile, and publish the delivery report.

    Returns the deliveries if they were rebuilt.
    """
    if stages.clean:
        shipments = write_shipment_file(workspace, workspace.feed("carrier_rows"))
        log.info("clean: %d shipment rows", shipments.count())
        if stages.merge:
            log.info(
                "merge: %d parcels in the shipment table",
                merge_shipments(workspace, shipments).count(),
            )
    if not stages.reconcile:
        return None
    deliveries = rebuild_deliveries(workspace)
    delivery_count = deliveries.count()
    log.info("reconcile: %d deliveries", delivery_count)
    if stages.publish:
        log.info(
            "publish: %d rows in %s",
            delivery_count,
            publish_deliveries(workspace, deliveries).folder(),
        )
    return deliveries


def run_full_refresh(
    workspace: Workspace, orders_start: datetime | None = None
) -> DataFrame:
    """Load all three feeds, then rebuild and publish both delivery reports only if every load succeeds.

    `orders_start` overrides the incremental load bookmark, which does not yet exist on the first run.
    """
    run_concurrently(
        workspace.spark,
        lambda: load_order_versions(workspace, orders_start),
        lambda: load_warehouse_orders(workspace),
        lambda: merge_shipments(
            workspace, write_shipment_file(workspace, workspace.feed("carrier_rows"))
        ),
    )
    deliveries = rebuild_deliveries(workspace)
    _, order_deliveries = run_concurrently(
        workspace.spark,
        lambda: publish_deliveries(workspace, deliveries),
        lambda: publish_order_deliveries(workspace, deliveries),
    )
    return order_deliveries


def shipping_daily_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the daily shipping pipeline: clean the exports, merge them, reconcile with the warehouse, and publish."""
    return cast_decimals_to_double(
        run_shipping_day(Workspace.trial(spark, data_dir, settings))
    )


def full_refresh_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load all three feeds into their tables, then rebuild both delivery reports from the updated data."""
    return cast_decimals_to_double(
        run_full_refresh(Workspace.trial(spark, data_dir, settings))
    )
