"""Forecast weekly unit demand per product.

Most products have too few sales to fit their own trend, so the forecast is top-down: extrapolate the shop's total and
allocate it by product share. Both the trend and the shares use all past weeks, exponentially weighted by recency.
"""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get

from cartwake.functions.lookups import collection_literal
from cartwake.notices import log
from cartwake.operators.columns import aliased_columns
from cartwake.plans.insights.facts import explode_sales_lines
from cartwake.session import materialize
from cartwake.settings import DEFAULTS, Settings
from cartwake.sources.catalog import read_table

# Half-lives of the exponentially decaying weights used for the shop's trend and for product shares.
TREND_HALF_LIFE_WEEKS = 13
SHARE_HALF_LIFE_WEEKS = 26


def _forecast_totals(history: Mapping[int, float], horizon: int) -> list[float]:
    """Forecast total units for `horizon` weeks from week 0. Gaps in `history` after the first sale count as zero."""
    weeks = np.arange(min(history, default=-1), 0)
    units = np.array([history.get(week, 0.0) for week in weeks])
    weights = 2 ** (weeks / TREND_HALF_LIFE_WEEKS)
    mean_week = np.average(weeks, weights=weights)
    mean_units = np.average(units, weights=weights)
    variance = np.average((weeks - mean_week) ** 2, weights=weights)
    slope = (
        np.average((weeks - mean_week) * (units - mean_units), weights=weights)
        / variance
        if len(weeks) > 1
        else 0
    )
    # Floor the forecast at half the weighted mean, since a downward trend could reach zero while sales continue.
    return np.maximum(
        mean_units + slope * (np.arange(horizon) - mean_week), mean_units / 2
    ).tolist()


def build_weekly_forecasts(
    orders: DataFrame, start_date: date, horizon: int = 4
) -> DataFrame:
    """Return actual, forecast and last observed week's units per SKU for `horizon` weeks from `start_date`.

    Only SKUs sold before `start_date` are included. Data from `start_date` onward is used only for the actual units.
    """
    week_offset = expr(
        f"floor(datediff(created_date, DATE '{start_date}') / 7) AS week"
    )
    weekly = (
        explode_sales_lines(orders)
        .groupBy("sku", week_offset)
        .agg(*aliased_columns(units="double(sum(quantity))"))
    )
    weekly = materialize(weekly.filter(f"week < {horizon}"), "weekly-units")
    weight_expr = (
        f"sum(units * pow(2, week / {SHARE_HALF_LIFE_WEEKS})) FILTER (WHERE week < 0)"
    )
    # Safe to collect: the result has at most one row per week.
    history = dict(weekly.filter("week < 0").groupBy("week").sum("units").collect())
    total_weight = sum(
        units * 2 ** (week / SHARE_HALF_LIFE_WEEKS)
        for week, units in sorted(history.items())
    )
    actuals_sql = ", ".join(
        f"zeroifnull(sum(units) FILTER (WHERE week = {week}))"
        for week in range(horizon)
    )
    return (
        weekly.groupBy("sku")
        .agg(
            *aliased_columns(
                weight=weight_expr,
                last_week_units="zeroifnull(sum(units) FILTER (WHERE week = -1))",
                actual=f"array({actuals_sql})",
            )
        )
        .filter("weight IS NOT NULL")
        .selectExpr("*", "posexplode(actual) AS (ahead, actual_units)")
        .withColumn(
            "shop_units",
            get(
                collection_literal(_forecast_totals(history, horizon), "array<double>"),
                "ahead",
            ),
        )
        .selectExpr(
            "sku",
            f"DATE '{start_date}' + 7 * ahead AS week_start",
            "actual_units",
            f"greatest(try_divide(weight, {total_weight}D) * shop_units, 0) AS forecast_units",
            "last_week_units",
        )
    )


def forecast_product_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each product's units for the next four weeks, to plan stock and picking."""
    forecasts = build_weekly_forecasts(
        read_table(spark, data_dir, "stored_orders"), settings.forecast_from
    )
    errors = (
        f"sum(abs({prediction_col} - actual_units))"
        for prediction_col in ("forecast_units", "last_week_units")
    )
    log.info(
        "demand: absolute error %s, against %s for the last week again",
        *forecasts.selectExpr(*errors).first(),
    )
    return forecasts.drop("last_week_units")
