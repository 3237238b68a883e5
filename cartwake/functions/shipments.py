"""Column expressions that classify shipments by status, delivery attempts and age."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from cartwake.functions.lookups import lookup
from cartwake.functions.numbers import null_to_zero
from cartwake.functions.text import ColumnOrName, to_column, is_filled
from cartwake.settings import ServiceLevels

IN_PROGRESS = "In Progress"
FAILED_ATTEMPT = "Failed Attempt"
# Terminal shipment statuses.
CLOSED_STATUSES = ("Delivered", "Returned", "Exchanged", "Lost")


def is_closed(status: ColumnOrName) -> Column:
    """Return whether the shipment has a terminal status. A null status counts as open."""
    return coalesce(to_column(status).isin(*CLOSED_STATUSES), lit(False))


def effective_status_date(
    status: ColumnOrName, status_date: ColumnOrName, today: date
) -> Column:
    """Return `status_date`, or `today` for in-progress shipments so they keep ageing between carrier updates."""
    return when(to_column(status) == IN_PROGRESS, lit(today)).otherwise(
        to_column(status_date)
    )


def payment_type(cod_value: ColumnOrName) -> Column:
    """Return `COD` if the cash-on-delivery amount is non-zero, otherwise `Paid`."""
    return when(to_column(cod_value) != 0, "COD").otherwise("Paid")


def total_shipping_cost(
    shipping_cost: ColumnOrName, flyers_cost: ColumnOrName
) -> Column:
    return null_to_zero(shipping_cost) + null_to_zero(flyers_cost)


def ndr_by_attempts(status: ColumnOrName, attempts: ColumnOrName) -> Column:
    """Flag a failed attempt by the carrier's definition: the shipment is not found or is pending after an attempt."""
    status = to_column(status)
    is_awaiting_reattempt = status.isin(IN_PROGRESS, "Order Created") & (
        to_column(attempts) > 0
    )
    return when((status == "Not Found") | is_awaiting_reattempt, FAILED_ATTEMPT)


def allowed_days(shipment_type: ColumnOrName, service_levels: ServiceLevels) -> Column:
    """Return the maximum days a shipment of this type may stay open, or null for types without an SLA."""
    return lookup(shipment_type, service_levels.allowed_days, "int")


def ndr_by_service_level(
    status: ColumnOrName,
    shipment_type: ColumnOrName,
    problem_reason: ColumnOrName,
    transit_days: ColumnOrName,
    service_levels: ServiceLevels,
) -> Column:
    """Flag a failed attempt by the shop's definition: an open shipment with an SLA has a problem or is overdue."""
    sla_days = allowed_days(shipment_type, service_levels)
    is_overdue = to_column(status).isin(IN_PROGRESS, "Not Found") & (
        to_column(transit_days) > sla_days
    )
    return when(
        ~is_closed(status)
        & sla_days.isNotNull()
        & (is_filled(problem_reason) | is_overdue),
        FAILED_ATTEMPT,
    )


def delivery_class(
    status: ColumnOrName, transit_days: ColumnOrName, service_levels: ServiceLevels
) -> Column:
    """Classify as `On Time`, `Delayed` or `Lost`; null if the status has no threshold or transit days are unknown."""
    is_late = to_column(transit_days) > lookup(
        status, service_levels.on_time_days, "int"
    )
    return (
        when(to_column(status) == "Lost", "Lost")
        .when(is_late, "Delayed")
        .when(~is_late, "On Time")
    )
