"""Predict return risk and transit days for new parcels.

Both models are additive: every feature value, however rare, has its own effect, shrunk towards zero.
They are fitted by backfitting, with one aggregation per feature and iteration, so effects stay in a DataFrame and
feature cardinality is unbounded. Parcels with identical features are pre-aggregated and fitted as one weighted row.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    atanh,
    avg,
    coalesce,
    col,
    dayname,
    expr,
    lit,
    rint,
    tanh,
    try_divide,
    zeroifnull,
)

from cartwake.functions.dates import days_between
from cartwake.functions.text import blank_to_null, fold
from cartwake.notices import log
from cartwake.operators.columns import aliased_columns
from cartwake.operators.skew import skew_join, with_group_sums
from cartwake.plans.insights.facts import filter_outbound
from cartwake.session import materialize
from cartwake.settings import DEFAULTS, Settings
from cartwake.sources.catalog import read_table

_BACKFIT_ITERATIONS = 3
# Smoothing strength: at this many parcels, a phone number's return rate has the same weight as the shop's average.
_PHONE_PRIOR_PARCELS = 8


@dataclass(frozen=True)
class _ModelFamily:
    """The inverse link (`mean_of`) and link (`score_of`) functions between summed effects and predictions."""

    mean_of: Callable[[Column], Column]
    score_of: Callable[[Column], Column]
    # Shrinkage strength: the number of zero-effect pseudo-observations added to each feature value.
    prior_examples: int


_GAUSSIAN_FAMILY = _ModelFamily(
    lambda score: score, lambda mean: mean, prior_examples=3
)
# The epsilon prevents probabilities from rounding to exactly 0 or 1.
_BINOMIAL_FAMILY = _ModelFamily(
    lambda score: 0.5 + (0.5 - 1e-6) * tanh(score / 2),
    lambda mean: 2 * atanh(2 * mean - 1),
    30,
)


def _words(*names: str) -> dict[str, Column]:
    return {name: fold(blank_to_null(name)) for name in names}


def _destination_features() -> dict[str, Column]:
    """Build the destination feature from the order's province, falling back to the carrier's hub."""
    return {"destination": coalesce(*_words("city", "hub").values())}


def _join_orders(parcels: DataFrame, orders: DataFrame, *columns: str) -> DataFrame:
    return skew_join(
        parcels, orders.select("order_id", *columns), ["order_id"], spread_by=["awb"]
    )


def _predict(
    parcels: DataFrame,
    features: Mapping[str, Column],
    base_score: Column,
    family: _ModelFamily,
) -> DataFrame:
    """Fit `label` on the `is_past` rows and return `awb`, `label` and `prediction` for the holdout rows.

    `base_score` is a parcel's score before feature effects are added. Missing feature values form their own category.
    """
    feature_columns = (
        coalesce(value.cast("string"), lit("")).alias(name)
        for name, value in features.items()
    )
    examples = materialize(
        parcels.select(
            "awb", "label", "is_past", base_score.alias("start"), *feature_columns
        ),
        "examples",
    )
    group_keys = ["start", *features]
    effect_cols = {name: f"{name}_effect" for name in features}
    groups = examples.groupBy(*group_keys).agg(
        *aliased_columns(count="count_if(is_past)", total="sum(IF(is_past, label, 0))")
    )
    groups = materialize(groups, "kinds-of-example").withColumns(
        dict.fromkeys(effect_cols.values(), lit(0.0))
    )

    def predict_mean(exclude: str | None = None) -> Column:
        return family.mean_of(
            sum(
                (col(effect_cols[name]) for name in features if name != exclude),
                col("start"),
            )
        )

    for name in list(features) * _BACKFIT_ITERATIONS:
        sums = {
            "seen": col("count"),
            "observed": col("total"),
            "expected": col("count") * predict_mean(name),
        }
        expected_mean = try_divide("expected", "seen")
        smoothed_mean = (col("observed") + family.prior_examples * expected_mean) / (
            col("seen") + family.prior_examples
        )
        effect = zeroifnull(
            family.score_of(smoothed_mean) - family.score_of(expected_mean)
        )
        groups = (
            with_group_sums(groups, [name], group_keys, **sums)
            .withColumn(effect_cols[name], effect)
            .drop(*sums)
        )
    predictions = materialize(
        groups.select(*group_keys, predict_mean().alias("prediction")), "predictions"
    )
    return skew_join(
        examples.filter("NOT is_past"), predictions, group_keys, ["awb"]
    ).select("awb", "label", "prediction")


def score_return_risks(
    shipments: DataFrame, orders: DataFrame, settings: Settings
) -> DataFrame:
    """Return the `returned` outcome and predicted `risk` of closed parcels shipped on or after `scoring_from`."""
    parcels = (
        filter_outbound(shipments, "Delivered", "Returned")
        .filter("date_shipped IS NOT NULL")
        .withColumns(
            {
                "phone": blank_to_null("phone"),
                "label": expr("double(status = 'Returned')"),
            }
        )
        .withColumn("is_past", col("date_shipped") < lit(settings.scoring_from))
    )
    train_df = parcels.filter("is_past")
    example_count, return_count = train_df.agg(
        *aliased_columns(examples="count(*)", returns="zeroifnull(sum(label))")
    ).first()
    base_rate = (return_count + 1) / (example_count + 2)
    base_logit = math.log(base_rate / (1 - base_rate))

    phone_stats = train_df.groupBy("phone").agg(
        *aliased_columns(phone_parcels="count(*)", phone_returns="sum(label)")
    )
    # Leave-one-out encoding: exclude each training parcel from its phone's statistics to avoid target leakage.
    other_parcels = expr("zeroifnull(phone_parcels - int(is_past))")
    other_returns = expr("zeroifnull(phone_returns - IF(is_past, label, 0))")
    phone_rate = (other_returns + _PHONE_PRIOR_PARCELS * base_rate) / (
        other_parcels + _PHONE_PRIOR_PARCELS
    )
    # Bin the logit in steps of 0.25: precise enough for the model, and coarse enough to group similar parcels.
    phone_logit = (
        base_logit + rint(4 * (_BINOMIAL_FAMILY.score_of(phone_rate) - base_logit)) / 4
    )
    features = (
        _words("carrier", "confirmation", "source_name") | _destination_features()
    )
    features["cash"] = expr(
        "IF(cod_value > 0, string(rint(log2(cod_value))), string(cod_value IS NULL AND payment_type <=> 'COD'))"
    )
    enriched = skew_join(
        _join_orders(parcels, orders, "confirmation", "city", "source_name"),
        phone_stats,
        ["phone"],
        ["awb"],
    )
    return _predict(enriched, features, phone_logit, _BINOMIAL_FAMILY).selectExpr(
        "awb", "label = 1 AS returned", "prediction AS risk"
    )


def compute_transit_estimates(
    shipments: DataFrame, orders: DataFrame, settings: Settings
) -> DataFrame:
    """Return actual, predicted and training mean transit days for delivered parcels shipped on or after `scoring_from`."""
    parcels = (
        filter_outbound(shipments, "Delivered")
        .filter("status_date >= date_shipped")
        .withColumn("label", days_between("date_shipped", "status_date"))
        .withColumn("is_past", col("date_shipped") < lit(settings.scoring_from))
    )
    mean_days = lit(parcels.filter("is_past").agg(zeroifnull(avg("label"))).first()[0])
    features = (
        _destination_features()
        | _words("carrier")
        | {"weekday": dayname("date_shipped")}
    )
    return _predict(
        _join_orders(parcels, orders, "city"), features, mean_days, _GAUSSIAN_FAMILY
    ).select(
        "awb",
        *aliased_columns(
            actual_days="label", predicted_days="greatest(prediction, 0D)"
        ),
        mean_days.alias("mean_days"),
    )


def predict_return_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train on closed parcels to predict the probability that a new parcel is returned undelivered."""
    shipments, orders = (
        read_table(spark, data_dir, name)
        for name in ("stored_shipments", "stored_orders")
    )
    risks = materialize(score_return_risks(shipments, orders, settings), "risks")
    labelled = risks.withColumn("label", col("returned").cast("double"))
    parcel_count, return_rate, mean_risk = labelled.selectExpr(
        "count(*)", "avg(label)", "avg(risk)"
    ).first()
    if parcel_count:
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
        log.info(
            "return risk of %d parcels: AUC %.3f, mean risk %.3f, returned %.3f",
            parcel_count,
            auc,
            mean_risk,
            return_rate,
        )
    return risks


def predict_transit_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict a parcel's transit days from its carrier, destination and shipping weekday."""
    shipments, orders = (
        read_table(spark, data_dir, name)
        for name in ("stored_shipments", "stored_orders")
    )
    estimates = materialize(
        compute_transit_estimates(shipments, orders, settings), "estimates"
    )
    errors = (
        f"sqrt(avg(pow({prediction_col} - actual_days, 2)))"
        for prediction_col in ("predicted_days", "mean_days")
    )
    log.info(
        "transit days: RMSE %s, against %s for the past mean",
        *estimates.selectExpr(*errors).first(),
    )
    return estimates.drop("mean_days")
