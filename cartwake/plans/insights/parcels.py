"""Parcel reports: aging, backlog, status history, return chains and reshipments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lead, lit, struct, when

from cartwake.functions.dates import days_between
from cartwake.functions.identifiers import table_key
from cartwake.functions.numbers import total
from cartwake.functions.shipments import allowed_days, total_shipping_cost, is_closed
from cartwake.functions.text import is_filled, tidy
from cartwake.operators.columns import (
    cast_decimals_to_double,
    aliased_columns,
    union_by_name,
)
from cartwake.operators.graph import resolve_chains
from cartwake.operators.ordered import OrderedGroups
from cartwake.operators.skew import HotKeys, skew_join
from cartwake.plans.insights.facts import filter_outbound
from cartwake.schemas import ROW_ORDER
from cartwake.settings import DEFAULTS, Settings
from cartwake.sources.catalog import read_table


def rank_overdue_parcels(shipments: DataFrame, settings: Settings) -> DataFrame:
    """Rank each carrier's open parcels that are past their SLA by days overdue, then COD value, both descending."""
    age_days = days_between("date_shipped", lit(settings.loaded_on))
    output_cols = [
        "awb",
        "carrier",
        "order_id",
        "status",
        "problem_reason",
        "phone",
        "cod_value",
        "age_days",
        "days_over",
    ]
    overdue = (
        shipments.filter(~is_closed("status"))
        .withColumns(
            {
                "age_days": age_days,
                "days_over": age_days
                - allowed_days("shipment_type", settings.service_levels),
            }
        )
        .filter("days_over > 0")
        .selectExpr(
            *output_cols,
            "struct(-days_over, cod_value IS NULL, -cod_value, awb) AS turn",
            "1L AS queue_position",
        )
    )
    carrier_groups = OrderedGroups(["carrier"], ["turn"])
    ranked = carrier_groups.fold(
        carrier_groups.slice_hot(overdue), {"queue_position": "sum"}, include_own=True
    )
    return ranked.selectExpr(*output_cols, "queue_position")


def compute_daily_backlog(
    shipments: DataFrame, start_date: date, end_date: date, sla_days: int
) -> DataFrame:
    """Compute daily open parcels, overdue parcels and open COD per carrier from `start_date` through `end_date`.

    Uses a cumulative sum of dated deltas instead of exploding each parcel into one row per day.
    """
    start_expr = f"DATE '{start_date}'"
    end_exclusive_expr = f"DATE '{end_date}' + 1"
    has_required_dates = isnotnull("date_shipped") & (
        ~is_closed("status") | isnotnull("status_date")
    )
    intervals = (
        shipments.filter("carrier IS NOT NULL")
        .groupBy(
            "carrier",
            when(has_required_dates, col("date_shipped")).alias("opened"),
            when(has_required_dates & is_closed("status"), col("status_date"))
            .otherwise(expr(end_exclusive_expr))
            .alias("closed"),
        )
        .agg(*aliased_columns(parcels="count(*)", cash="zeroifnull(sum(cod_value))"))
        .selectExpr("*", f"opened + {sla_days + 1} AS late")
    )
    metric_cols = ("open_parcels", "overdue", "open_cod")
    # The first stacked row is a zero delta that makes every carrier's series begin at `start_date`.
    deltas = intervals.selectExpr(
        "carrier",
        f"""stack(5,
            true,            {start_expr}, 0L,       0L,       NULL,
            opened < closed, opened,  parcels,  0L,       cash,
            opened < closed, closed,  -parcels, 0L,       -cash,
            late < closed,   late,    0L,       parcels,  NULL,
            late < closed,   closed,  0L,       -parcels, NULL
        ) AS (applies, day, {", ".join(metric_cols)})""",
    ).filter(f"applies AND day < {end_exclusive_expr}")
    window = Window.partitionBy("carrier").orderBy("day")
    return (
        deltas.groupBy("carrier", expr(f"greatest(day, {start_expr}) AS day"))
        .agg(*(total(name).alias(name) for name in metric_cols))
        .withColumns({name: F.sum(name).over(window) for name in metric_cols})
        .withColumn("next_change", lead("day").over(window))
        .selectExpr(
            "carrier",
            f"explode(sequence(day, coalesce(next_change, {end_exclusive_expr}) - 1)) AS day",
            *metric_cols,
        )
    )


def build_status_intervals(
    carrier_rows: DataFrame, export_files: DataFrame
) -> DataFrame:
    """Collapse each parcel's consecutive same-status records into validity intervals, using export file timestamps."""
    status_records = carrier_rows.select(
        *ROW_ORDER, table_key("awb").alias("awb"), tidy("status").alias("status")
    ).dropna()
    timestamped = skew_join(
        status_records,
        export_files.selectExpr("file_id", "modified_at AS seen_at"),
        ["file_id"],
        ["row_no"],
        "inner",
    )
    awb_groups = OrderedGroups(["awb"], ["seen_at", *ROW_ORDER])
    sliced_records = awb_groups.slice_hot(
        timestamped, HotKeys.find(status_records, awb_groups.keys)
    )
    with_prev_status = awb_groups.fold(
        sliced_records.withColumn("before", col("status")), {"before": "last"}
    )
    with_change_flag = with_prev_status.selectExpr(
        "*", "status IS DISTINCT FROM before AS changed", "bigint(changed) AS step"
    )
    with_interval_id = awb_groups.fold(
        with_change_flag, {"step": "sum"}, include_own=True
    )
    # Each record belongs to its own interval. A status change is emitted twice so it also closes the previous one.
    interval_records = with_interval_id.selectExpr(
        "*", "explode(IF(changed AND step > 1, array(0, 1), array(0))) AS back"
    )
    return interval_records.groupBy("awb", expr("step - back AS step")).agg(
        *aliased_columns(
            status="max(status) FILTER (WHERE back = 0)",
            valid_from="min(seen_at)",
            valid_to="min(seen_at) FILTER (WHERE back = 1)",
            sightings="count_if(back = 0)",
        )
    )


def resolve_final_legs(shipments: DataFrame) -> DataFrame:
    """Resolve each parcel's final return leg and hop count, setting `loops` if its chain contains a cycle."""
    return_refs = shipments.select("awb", tidy("return_awb").alias("leg")).dropna()
    edges = skew_join(
        return_refs,
        shipments.selectExpr("awb AS leg"),
        ["leg"],
        spread_by=["awb"],
        how="inner",
    )
    final_legs = resolve_chains(edges.select("awb", "leg")).toDF(
        "awb", "final_awb", "hops"
    )
    statuses = shipments.selectExpr("awb AS final_awb", "status AS final_status")
    chains = skew_join(
        final_legs, statuses, ["final_awb"], spread_by=["awb"]
    ).withColumn("loops", isnull("final_awb"))
    return shipments.join(chains, "awb", "left").selectExpr(
        "awb",
        "IF(loops IS NULL, awb, final_awb) AS final_awb",
        "IF(loops IS NULL, status, final_status) AS final_status",
        "IF(loops IS NULL, 0, hops) AS hops",
        "loops IS TRUE AS loops",
    )


def summarize_reshipments(shipments: DataFrame) -> DataFrame:
    """Aggregate reshipment counts and outcomes by the returned parcel's carrier and failure reason.

    Each reshipment is attributed to its order's latest returned parcel with an earlier ship date.
    Ties are broken by the highest AWB.
    """
    outbound = filter_outbound(shipments).filter(
        is_filled("order_id") & isnotnull("date_shipped")
    )
    key_cols = ["order_id", "date_shipped", "awb"]
    failure = struct("awb", "carrier", tidy("problem_reason").alias("reason")).alias(
        "failure"
    )
    failures = outbound.filter("status = 'Returned'").select(
        *key_cols, lit(True).alias("is_failure"), failure
    )
    reshipments = outbound.filter("reshipping = 'Reshipped'").select(
        *key_cols,
        "cod_value",
        total_shipping_cost("shipping_cost", "flyers_cost").alias("cost"),
        *aliased_columns(is_failure="false", arrived="status = 'Delivered'"),
    )
    # Reshipments sort before failures within a day, so each is forward-filled with the last failure of an earlier day.
    order_groups = OrderedGroups(["order_id"], ["date_shipped", "is_failure", "awb"])
    events = order_groups.fold(
        order_groups.slice_hot(union_by_name(failures, reshipments)),
        {"failure": "last"},
        include_own=True,
    )
    per_failure_metrics = aliased_columns(
        resent="count_if(NOT is_failure)",
        arrived="count_if(arrived)",
        cost="sum(cost)",
        cash="sum(cod_value) FILTER (WHERE arrived)",
    )
    summary_metrics = aliased_columns(
        failures="count(*)",
        failures_resent="count_if(resent > 0)",
        reshipments="sum(resent)",
        delivered="sum(arrived)",
        success_rate="try_divide(sum(arrived), sum(resent))",
        reshipping_cost="zeroifnull(sum(cost))",
        cod_collected="zeroifnull(sum(cash))",
    )
    grouped_by_failure = events.filter("failure IS NOT NULL").groupBy(
        "failure.awb", "failure.carrier", "failure.reason"
    )
    return (
        grouped_by_failure.agg(*per_failure_metrics)
        .groupBy("carrier", "reason")
        .agg(*summary_metrics)
    )


def reshipment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reshipment deliveries, costs and collected COD by carrier and failure reason."""
    return cast_decimals_to_double(
        summarize_reshipments(read_table(spark, data_dir, "stored_shipments"))
    )


def open_shipment_aging(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each carrier's follow-up list of open parcels past their SLA, most overdue first."""
    return cast_decimals_to_double(
        rank_overdue_parcels(read_table(spark, data_dir, "stored_shipments"), settings)
    )


def daily_open_backlog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report open parcels, overdue parcels and outstanding COD per carrier and day."""
    shipments = read_table(spark, data_dir, "stored_shipments")
    sla_days = settings.service_levels.allowed_days["Outbound"]
    return cast_decimals_to_double(
        compute_daily_backlog(
            shipments, settings.deliveries_from, settings.loaded_on, sla_days
        )
    )


def shipment_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each parcel's status history from successive exports, since the shipment table keeps no history."""
    return build_status_intervals(
        read_table(spark, data_dir, "carrier_rows"),
        read_table(spark, data_dir, "export_files"),
    )


def shipment_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each parcel's chain of return legs to its final AWB and status."""
    return resolve_final_legs(read_table(spark, data_dir, "stored_shipments"))
