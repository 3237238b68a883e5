"""Carrier delivery performance reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, isnotnull, rank

from cartwake.carriers import filter_by_carriers
from cartwake.functions.classifiers import problem_category
from cartwake.functions.dates import days_between, truncate_to_month
from cartwake.functions.identifiers import table_key
from cartwake.functions.text import is_filled, tidy
from cartwake.operators.columns import aliased_columns
from cartwake.operators.keys import deduplicate_by_key
from cartwake.operators.skew import rank_by_count
from cartwake.operators.spellings import count_spellings, canonicalize_spellings
from cartwake.plans.deliveries.reconciliation import read_deliveries
from cartwake.plans.insights.facts import filter_outbound
from cartwake.schemas import ROW_ORDER
from cartwake.settings import DEFAULTS, Settings
from cartwake.sources.catalog import read_rules, read_table


def carrier_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate delivery outcomes, on-time rate, failed attempts and cost by carrier and month."""
    return (
        read_deliveries(spark, data_dir, settings)
        .groupBy("carrier", truncate_to_month("report_date").alias("month"))
        .agg(
            *aliased_columns(
                parcels="count(*)",
                delivered="count_if(status = 'Delivered')",
                returned="count_if(status = 'Returned')",
                lost="count_if(status = 'Lost')",
                on_time="count_if(delivery_class = 'On Time')",
                delayed="count_if(delivery_class = 'Delayed')",
                failed_attempts="count(ndr)",
                on_time_rate="avg(CASE delivery_class WHEN 'On Time' THEN 1 WHEN 'Delayed' THEN 0 END)",
                mean_transit_days="avg(transit_days) FILTER (WHERE status = 'Delivered')",
                shipping_cost="double(sum(shipping_cost))",
            )
        )
    )


def hub_delivery_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank carriers by delivery rate within each destination town, after canonicalizing town names."""
    shipments = read_table(spark, data_dir, "stored_shipments")
    sla_days = settings.service_levels.on_time_days["Delivered"]
    # Pre-aggregate by raw spelling so that only the counts are joined to the spelling lookup table.
    raw_hub_counts = (
        filter_outbound(shipments, "Delivered", "Returned", "Lost")
        .filter(is_filled("hub") & isnotnull("carrier"))
        .groupBy("hub", "carrier")
        .agg(
            *aliased_columns(
                parcels="count(*)",
                delivered="count_if(status = 'Delivered')",
                on_time=f"count_if(status = 'Delivered' AND datediff(status_date, date_shipped) <= {sla_days})",
            )
        )
    )
    spelling_counts = count_spellings(shipments, "hub")
    return (
        canonicalize_spellings(
            raw_hub_counts,
            "hub",
            spelling_counts,
            settings.spelling_similarity,
            ["carrier"],
        )
        .groupBy("hub", "carrier")
        .agg(
            *aliased_columns(
                parcels="sum(parcels)",
                delivered="sum(delivered)",
                on_time="sum(on_time)",
            )
        )
        .withColumn("delivery_rate", expr("delivered / parcels"))
        .withColumn(
            "place",
            rank()
            .over(Window.partitionBy("hub").orderBy(desc("delivery_rate")))
            .cast("bigint"),
        )
    )


def failure_reason_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank delivery failure categories per carrier, counting each parcel once under its latest reported reason."""
    failure_reports = (
        filter_by_carriers(read_table(spark, data_dir, "carrier_rows"))
        .withColumns({"awb": table_key("awb"), "reason": tidy("problem_reason")})
        .filter("awb IS NOT NULL AND reason IS NOT NULL")
    )
    category = problem_category("reason", read_rules(spark, data_dir))
    category_counts = (
        deduplicate_by_key(failure_reports, ["carrier", "awb"], ROW_ORDER, keep="last")
        .groupBy("carrier", category.alias("category"))
        .agg(*aliased_columns(parcels="count(*)"))
    )
    ranked = rank_by_count(category_counts, "carrier", "category", "parcels")
    return ranked.selectExpr(
        "carrier", "category", "parcels", "parcels / group_total AS share", "place"
    )


def approx_transit_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 transit times per carrier and shipping month.

    Transit times are whole days, so a histogram is both exact and smaller than a quantile sketch.
    """
    histogram = (
        read_table(spark, data_dir, "stored_shipments")
        .filter("status = 'Delivered' AND status_date >= date_shipped")
        .withColumns(
            {
                "month": truncate_to_month("date_shipped"),
                "days": days_between("date_shipped", "status_date"),
            }
        )
        .groupBy("carrier", "month", "days")
        .count()
    )
    window = Window.partitionBy("carrier", "month")
    counts = {
        "arrived": F.sum("count").over(window.orderBy("days")),
        "sent": F.sum("count").over(window),
    }
    percentiles = {
        f"p{pct}": f"min(days) FILTER (WHERE 100 * arrived >= {pct} * sent)"
        for pct in (50, 90, 99)
    }
    return (
        histogram.withColumns(counts)
        .groupBy("carrier", "month")
        .agg(*aliased_columns(parcels="sum(count)", **percentiles))
    )
