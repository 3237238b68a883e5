"""Detect the changes a daily shipment load makes to the delivery report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from cartwake.operators.keys import merge_rows
from cartwake.plans.deliveries.reconciliation import reconcile
from cartwake.plans.shipping.exports import clean_exports, with_original_order_id
from cartwake.plans.shipping.loads import build_shipment_batch
from cartwake.session import materialize
from cartwake.settings import DEFAULTS, Settings
from cartwake.sizing import materialize_if_needed
from cartwake.sources.catalog import read_rules, read_table

# A delivery has changed if any compared column differs. Context columns only tell support staff whom to call and why.
_COMPARED_COLUMNS = ("status", "delivery_class", "ndr", "data_source")
_CONTEXT_COLUMNS = ("order_id", "carrier", "phone", "problem_reason")


def compare_reports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per added, removed or changed tracking number, with the compared columns from both reports."""

    def pack_as_struct(report: DataFrame, name: str) -> DataFrame:
        return report.filter("awb IS NOT NULL").select(
            "awb", struct(*_CONTEXT_COLUMNS, *_COMPARED_COLUMNS).alias(name)
        )

    change_condition = " OR ".join(
        f"old.{name} IS DISTINCT FROM new.{name}" for name in _COMPARED_COLUMNS
    )
    return (
        pack_as_struct(old_df, "old")
        .join(pack_as_struct(new_df, "new"), "awb", "full")
        .filter(change_condition)
        .selectExpr(
            "awb",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            *(f"coalesce(new, old).{name} AS {name}" for name in _CONTEXT_COLUMNS),
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in _COMPARED_COLUMNS
                for side in ("old", "new")
            ),
        )
    )


def changes_from_batch(
    warehouse: DataFrame, shipments: DataFrame, batch: DataFrame, settings: Settings
) -> DataFrame:
    """Compare the report before and after merging `batch`. Shipments outside the batch cannot change and are skipped."""
    affected = materialize_if_needed(
        shipments.join(batch, "awb", "left_semi"), "touched-parcels"
    )
    merged = merge_rows(affected, batch, ["awb"])
    return compare_reports(
        reconcile(warehouse, affected, settings), reconcile(warehouse, merged, settings)
    )


def delivery_report_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List what the landed exports will change in the delivery report: newly late, failed and closed parcels."""
    carrier_rows, warehouse, shipments = (
        read_table(spark, data_dir, name)
        for name in ("carrier_rows", "warehouse_orders", "stored_shipments")
    )
    # Skip hub name normalization because the report has no hub column.
    cleaned = with_original_order_id(
        clean_exports(carrier_rows, read_rules(spark, data_dir), settings)
    )
    return changes_from_batch(
        warehouse,
        shipments,
        materialize(build_shipment_batch(cleaned, settings), "batch"),
        settings,
    )
