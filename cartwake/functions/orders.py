"""Column expressions for the status, contact, discount and fulfillment fields of nested storefront orders."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    bround,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    lower,
    nullif,
    sort_array,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from cartwake.functions.lookups import replace_values
from cartwake.functions.numbers import to_number
from cartwake.functions.text import (
    ColumnOrName,
    blank_to_null,
    to_column,
    empty_to_null,
    is_filled,
    strip,
    tidy,
)
from cartwake.rules import RuleBook

# Maps storefront financial statuses to the shop's payment statuses.
PAYMENT_STATUSES = {
    "paid": "paid",
    "fully_paid": "paid",
    "authorized": "paid",
    "partially_paid": "partially_paid",
    "partially_refunded": "partially_paid",
    "refunded": "refunded",
    "voided": "refunded",
    "pending": "unpaid",
}


def is_refunded(financial_status: ColumnOrName) -> Column:
    return lower(financial_status) == "refunded"


def fulfillment_status(
    status: ColumnOrName, financial_status: ColumnOrName, cancelled_at: ColumnOrName
) -> Column:
    """Return `cancelled` for cancelled or refunded orders, otherwise the lowercased status (default `unfulfilled`)."""
    is_cancelled = (
        is_refunded(strip(financial_status)) | to_column(cancelled_at).isNotNull()
    )
    return coalesce(
        when(is_cancelled, "cancelled"), lower(tidy(status)), lit("unfulfilled")
    )


def payment_status(financial_status: ColumnOrName) -> Column:
    return coalesce(
        replace_values(lower(tidy(financial_status)), PAYMENT_STATUSES), lit("unpaid")
    )


def get_contact_field(
    shipping: ColumnOrName, billing: ColumnOrName, field: str
) -> Column:
    """Return `field` from the shipping address, falling back to the billing address if it is null or empty."""
    return blank_to_null(
        coalesce(empty_to_null(to_column(shipping)[field]), to_column(billing)[field])
    )


def street(shipping: ColumnOrName, billing: ColumnOrName) -> Column:
    """Concatenate the shipping address lines, falling back to billing. The two addresses are never mixed."""

    def concat_lines(address: Column) -> Column:
        return strip(concat_ws(" ", address["address1"], address["address2"]))

    return blank_to_null(
        coalesce(
            empty_to_null(concat_lines(to_column(shipping))),
            concat_lines(to_column(billing)),
        )
    )


def discount_amount(
    current: ColumnOrName,
    original: ColumnOrName,
    subtotal: ColumnOrName,
    total: ColumnOrName,
    shipping_cost: Column,
) -> Column:
    """Return the current discount, falling back to the original, then the amount implied by the totals, then 0."""
    implied_discount = to_number(subtotal) - to_number(total) + shipping_cost
    return coalesce(
        to_number(current),
        to_number(original),
        greatest(bround(implied_discount, 2), lit(0)),
    )


def _flatten_tracking(fulfillments: ColumnOrName) -> Column:
    return flatten(array_compact(to_column(fulfillments)["tracking"]))


def _last_non_blank(values: Column) -> Column:
    return try_element_at(F.filter(values, is_filled), lit(-1))


def tracking_numbers(fulfillments: ColumnOrName) -> Column:
    """Return the raw tracking numbers of all fulfillments in order. The array is never null."""
    return coalesce(_flatten_tracking(fulfillments)["number"], array())


def concat_tracking_numbers(fulfillments: ColumnOrName) -> Column:
    """Return the distinct tracking numbers, sorted and joined with `, `, or null if there are none."""
    numbers = array_distinct(F.filter(tracking_numbers(fulfillments), is_filled))
    return nullif(array_join(sort_array(numbers), ", "), lit(""))


def fulfilled_at(fulfillments: ColumnOrName) -> Column:
    return array_max(to_column(fulfillments)["created_at"])


def get_shipping_company(fulfillments: ColumnOrName) -> Column:
    """Return the first company of the latest timestamped fulfillment that has one, else the last company listed."""

    def build_candidate(fulfillment: Column, index: Column) -> Column:
        created_at = fulfillment["created_at"]
        company = get(F.filter(fulfillment["tracking"]["company"], is_filled), 0)
        candidate = struct(
            created_at.alias("time"),
            (-index).alias("earliness"),
            company.alias("company"),
        )
        return when(created_at.isNotNull() & company.isNotNull(), candidate)

    latest = array_max(transform(fulfillments, build_candidate))
    return coalesce(
        latest["company"], _last_non_blank(_flatten_tracking(fulfillments)["company"])
    )


def extract_branch_number(fulfillments: ColumnOrName) -> Column:
    """Extract the trailing number from the last non-blank fulfillment location ID."""
    return substring_index(
        _last_non_blank(to_column(fulfillments)["location_id"]), "/", -1
    )


def lookup_branch_name(branch_number: ColumnOrName, rules: RuleBook) -> Column:
    """Look up the branch name, falling back to the branch number if no rule matches."""
    return coalesce(
        rules.rule_set("branch").label(branch_number), blank_to_null(branch_number)
    )
