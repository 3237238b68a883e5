"""Cash-on-delivery (COD) collection and reconciliation reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cartwake.functions.numbers import total
from cartwake.functions.shipments import is_closed
from cartwake.operators.columns import cast_decimals_to_double
from cartwake.plans.insights.facts import filter_outbound
from cartwake.sources.catalog import read_table


def cod_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum collected, forfeited and outstanding COD per carrier and ship date, with running totals."""
    status = col("status")
    daily_totals = (
        read_table(spark, data_dir, "stored_shipments")
        .filter("cod_value > 0 AND date_shipped IS NOT NULL")
        .groupBy("carrier", "date_shipped")
        .agg(
            count("*").alias("parcels"),
            total("cod_value", where=status.isin("Delivered", "Exchanged")).alias(
                "collected"
            ),
            total("cod_value", where=status.isin("Returned", "Lost")).alias(
                "forfeited"
            ),
            total("cod_value", where=~is_closed(status)).alias("outstanding"),
        )
    )
    # Each window partition has one row per day, regardless of the carrier's parcel volume.
    cumulative_window = Window.partitionBy("carrier").orderBy("date_shipped")
    running_totals = {
        f"running_{name}": F.sum(name).over(cumulative_window)
        for name in ("collected", "outstanding")
    }
    return cast_decimals_to_double(daily_totals.withColumns(running_totals))


def cod_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered orders whose collected COD differs from the amount due in the storefront."""
    collected_cod = (
        filter_outbound(read_table(spark, data_dir, "stored_shipments"), "Delivered")
        .groupBy("order_id")
        .agg(count("*").alias("parcels"), total("cod_value").alias("collected"))
    )
    expected_cod = (
        read_table(spark, data_dir, "stored_orders")
        .filter("final_price IS NOT NULL")
        .selectExpr("order_id", "IF(payment != 'COD', 0, final_price) AS expected")
    )
    mismatches = collected_cod.join(expected_cod, "order_id").filter(
        "collected != expected"
    )
    mismatch_type_expr = """
        CASE WHEN expected = 0 THEN 'nothing_due' WHEN collected = 0 THEN 'not_collected'
             WHEN collected > expected THEN 'over' ELSE 'under' END AS kind
    """
    amount_exprs = ("expected", "collected", "collected - expected AS difference")
    return cast_decimals_to_double(
        mismatches.selectExpr("order_id", "parcels", *amount_exprs, mismatch_type_expr)
    )
