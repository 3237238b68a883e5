"""Array expressions for order line items.

Pricing, bundle splitting and aggregation into lists all operate within a single order row,
so none of them requires a shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    expr,
    flatten,
    get,
    greatest,
    lit,
    regexp_count,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from cartwake.functions.classifiers import lookup_catalogue_name
from cartwake.functions.numbers import (
    NUMBER_TYPE,
    to_number_or_zero,
    null_to_zero,
    format_plain_number,
)
from cartwake.functions.text import (
    ColumnOrName,
    blank_to_null,
    to_column,
    empty_to_null,
    strip,
    tidy,
)
from cartwake.rules import RuleBook

# Result type of price times quantity, exact to six decimal places.
_AMOUNT_TYPE = "decimal(38,6)"
_BUNDLE_SIGN = "+"
_BUNDLE_PATTERN = r"\+"


def _effective_quantity(item: Column) -> Column:
    """Return the quantity after order edits, falling back to the original quantity."""
    return coalesce(item["current_quantity"], item["quantity"])


def get_item_quantities(line_items: ColumnOrName) -> Column:
    """Return each item's effective quantity. Fields are selected individually to allow nested schema pruning."""
    items = to_column(line_items)
    return zip_with(
        items["current_quantity"],
        items["quantity"],
        lambda current, original: coalesce(current, original),
    )


def count_exported_lines(line_items: ColumnOrName) -> Column:
    """Count the order's rows in a line export. An order with no lines still produces one row."""
    return greatest(size(array_remove(get_item_quantities(line_items), 0)), lit(1))


def order_lines(line_items: ColumnOrName) -> Column:
    """Drop zero-quantity items and return the rest as (sku, product, product_type, quantity, unit_price) structs."""
    return transform(
        F.filter(line_items, lambda item: ~_effective_quantity(item).eqNullSafe(0)),
        lambda item: struct(
            blank_to_null(item["sku"]).alias("sku"),
            blank_to_null(coalesce(empty_to_null(item["name"]), item["title"])).alias(
                "product"
            ),
            blank_to_null(item["product_type"]).alias("product_type"),
            _effective_quantity(item).alias("quantity"),
            to_number_or_zero(item["unit_price"]).alias("unit_price"),
        ),
    )


def lines_or_placeholder(
    lines: ColumnOrName, is_refunded: Column, is_cancelled: Column
) -> Column:
    """Return the `order_lines` array or, if empty, a zero-value placeholder with the reason, so no order is dropped."""
    reason = (
        when(is_refunded, "REFUNDED_ORDER")
        .when(is_cancelled, "CANCELLED_ORDER")
        .otherwise("EMPTY_ORDER")
    )
    placeholder = struct(
        expr("CAST(NULL AS string) AS sku"),
        reason.alias("product"),
        expr("CAST(NULL AS string) AS product_type"),
        expr("0L AS quantity"),
        expr(f"CAST(0 AS {NUMBER_TYPE}) AS unit_price"),
    )
    return when(size(lines) > 0, to_column(lines)).otherwise(array(placeholder))


def _line_total(unit_price: Column, quantity: Column) -> Column:
    return (unit_price * null_to_zero(quantity)).cast(_AMOUNT_TYPE)


def gross_value(line_items: ColumnOrName) -> Column:
    """Sum price times quantity over the line items, returning 0 if there are none."""
    totals = zip_with(
        to_column(line_items)["unit_price"],
        get_item_quantities(line_items),
        lambda price, quantity: _line_total(to_number_or_zero(price), quantity),
    )
    return null_to_zero(
        aggregate(totals, lit(0).cast(_AMOUNT_TYPE), lambda acc, total: acc + total)
    )


def final_price(
    gross: ColumnOrName, shipping_cost: ColumnOrName, discount: ColumnOrName
) -> Column:
    return greatest(
        to_column(gross) + to_column(shipping_cost) - to_column(discount), lit(0)
    )


def is_bundle(sku: ColumnOrName) -> Column:
    return to_column(sku).contains(_BUNDLE_SIGN).eqNullSafe(True)


def _count_bundle_parts(sku: ColumnOrName) -> Column:
    return regexp_count(sku, lit(_BUNDLE_PATTERN)) + 1


def parse_manual_totals(sku: ColumnOrName, total: ColumnOrName) -> Column:
    """Parse a manually entered `total` and allocate it across the `bundle_parts` of `sku`.

    A non-bundle SKU gets the total if it is numeric, else 0. For bundles, only digits and dots are parsed, so `EGP 90`
    becomes 90 and signs are dropped. A total such as `100 + 50` is allocated by position: blank entries are skipped,
    missing amounts default to 0, and extra amounts are ignored. Any other total is split evenly.
    """
    total = to_column(total)
    count = _count_bundle_parts(sku)

    def parse_amount(text: Column) -> Column:
        return to_number_or_zero(regexp_replace(text, "[^0-9.]+", "")).cast("double")

    amounts = transform(
        F.filter(split(total, _BUNDLE_PATTERN), lambda part: strip(part) != ""),
        parse_amount,
    )
    return (
        when(~is_bundle(sku), array(to_number_or_zero(total).cast("double")))
        .when(
            total.contains(_BUNDLE_SIGN),
            F.slice(concat(amounts, array_repeat(lit(0.0), count)), 1, count),
        )
        .otherwise(array_repeat(parse_amount(total) / count, count))
    )


def bundle_parts(sku: ColumnOrName) -> Column:
    """Split a bundle SKU such as `A + B` into trimmed SKUs. Blank parts become null."""
    return transform(split(sku, _BUNDLE_PATTERN), tidy)


def build_priced_lines(lines: ColumnOrName, rules: RuleBook) -> Column:
    """Enrich the output of `order_lines` with line totals and catalogue product names.

    Returns an array of (sku, product, product_type, quantity, item_total, is_bundle) structs.
    """
    return transform(
        lines,
        lambda line: _build_priced_line(
            sku=line["sku"],
            product=lookup_catalogue_name(line["sku"], line["product"], rules),
            product_type=line["product_type"],
            quantity=null_to_zero(line["quantity"]),
            item_total=_line_total(line["unit_price"], line["quantity"]).cast("double"),
            is_bundle=is_bundle(line["sku"]),
        ),
    )


def split_bundles(lines: ColumnOrName, rules: RuleBook) -> Column:
    """Replace each bundle in the output of `build_priced_lines` with its parts, placed after the non-bundle lines.

    Each part gets an equal share of the bundle's total and a quantity of 1, regardless of the quantity ordered.
    """

    def expand_bundle(bundle: Column) -> Column:
        skus = bundle_parts(bundle["sku"])
        part_count = _count_bundle_parts(bundle["sku"])
        return transform(
            skus,
            lambda sku: _build_priced_line(
                sku=sku,
                product=lookup_catalogue_name(sku, bundle["product"], rules),
                product_type=bundle["product_type"],
                quantity=expr("1L"),
                item_total=F.abs(bundle["item_total"]) / part_count,
                is_bundle=lit(True),
            ),
        )

    non_bundles = F.filter(lines, lambda line: ~line["is_bundle"])
    bundles = F.filter(lines, lambda line: line["is_bundle"])
    return concat(non_bundles, flatten(transform(bundles, expand_bundle)))


def _build_priced_line(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def line_lists(lines: ColumnOrName) -> dict[str, Column]:
    """Flatten priced lines into order-level columns.

    Returns four position-aligned, comma-separated lists, the first non-null product type and the first bundle flag.
    """
    lines = to_column(lines)

    def join_values(values: Column) -> Column:
        return empty_to_null(array_join(values, ", ", null_replacement=""))

    return {
        "is_bundle": get(lines["is_bundle"], 0),
        "product_type": get(array_compact(lines["product_type"]), 0),
        "sku": join_values(lines["sku"]),
        "product": join_values(lines["product"]),
        "quantity": join_values(lines["quantity"].cast("array<string>")),
        "item_total": array_join(
            transform(
                lines["item_total"], lambda amount: format_plain_number(amount, 4)
            ),
            ", ",
        ),
    }
