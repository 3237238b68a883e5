"""Per-carrier export configuration. Header and status mappings are defined in the rule table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, when

from cartwake.functions.text import ColumnOrName

# Shop-specific prefix that Bosta adds to order IDs.
SHOP_PREFIX = "myshop:"

_MATCH_ANY_DATE = ""
_SLASH_DATE_ONLY_PATTERN = r"\A\d+/\d+/\d+\z"


@dataclass(frozen=True)
class Carrier:
    name: str
    # Lowercase prefix of the carrier's export file names.
    file_prefix: str
    # Worksheet containing the shipments; defaults to the first sheet.
    data_sheet: str | None = None
    # Lowercase text identifying the header row below a banner, and the number of footer rows in such sheets.
    header_marker: str | None = None
    footer_rows: int = 0
    # Substrings to remove from order IDs and from return-leg tracking numbers.
    order_id_noise: tuple[str, ...] = ("#",)
    return_awb_noise: tuple[str, ...] = ()
    # Maps each date column to a regex matching the values to parse as day-first.
    day_first: Mapping[str, str] = field(default_factory=dict)
    # Maps the export's order type to a shipment type.
    shipment_types: Mapping[str, str] = field(default_factory=dict)
    # Whether a return can only be identified by another row referencing it as its next leg.
    links_return_legs: bool = False
    # Packaging fee per parcel.
    flyer_cost: int = 0


MYLERZ = Carrier(
    name="Mylerz",
    file_prefix="mylerz",
    header_marker="reference number",
    footer_rows=2,
    day_first={"date_shipped": _MATCH_ANY_DATE, "status_date": _MATCH_ANY_DATE},
)
ARAMEX = Carrier(
    name="Aramex",
    file_prefix="shipmentstatusreport",
    data_sheet="Detailed Data",
    return_awb_noise=(".0",),
    day_first={"status_date": _SLASH_DATE_ONLY_PATTERN},
    links_return_legs=True,
)
BOSTA = Carrier(
    name="Bosta",
    file_prefix="orders_export",
    order_id_noise=("#", SHOP_PREFIX),
    shipment_types={
        "CUSTOMER_RETURN_PICKUP": "Return Request",
        "EXCHANGE_return": "Exchange Request",
    },
    flyer_cost=7,
)

# If two carriers report the same tracking number, the one listed later takes precedence.
CARRIERS = (MYLERZ, ARAMEX, BOSTA)


def get_shop_carriers(prefix: str) -> tuple[Carrier, ...]:
    """Return the carrier configurations for a shop with a custom order ID `prefix`."""
    return MYLERZ, ARAMEX, replace(BOSTA, order_id_noise=("#", prefix))


def detect_carrier(
    file_name: ColumnOrName, carriers: Sequence[Carrier] = CARRIERS
) -> Column:
    """Return the name of the carrier whose file prefix matches `file_name`, or null."""
    lower_name = lower(file_name)
    first, *rest = carriers
    case_expr = when(lower_name.startswith(first.file_prefix), first.name)
    for carrier in rest:
        case_expr = case_expr.when(
            lower_name.startswith(carrier.file_prefix), carrier.name
        )
    return case_expr


def filter_by_carriers(
    df: DataFrame, carriers: Sequence[Carrier] = CARRIERS
) -> DataFrame:
    """Filter to rows whose `file_name` matches one of `carriers` and add a `carrier` column."""
    # Case-insensitive filters cannot be pushed down, but filtering on the first letter lets the scan skip row groups.
    initials = {
        case_fn(carrier.file_prefix[:1])
        for carrier in carriers
        for case_fn in (str.lower, str.upper)
    }
    df = df.filter(reduce(or_, map(col("file_name").startswith, sorted(initials))))
    return df.withColumn("carrier", detect_carrier("file_name", carriers)).filter(
        "carrier IS NOT NULL"
    )


def resolve_by_carrier(
    value_fn: Callable[[Carrier], object], carriers: Sequence[Carrier] = CARRIERS
) -> Column:
    """Build a CASE expression on the `carrier` column; `value_fn` returns each carrier's column or literal."""
    carrier_col = col("carrier")
    first, *rest = carriers
    case_expr = when(carrier_col == first.name, value_fn(first))
    for carrier in rest:
        case_expr = case_expr.when(carrier_col == carrier.name, value_fn(carrier))
    return case_expr


def is_day_first(
    date_column: str, text: Column, carriers: Sequence[Carrier] = CARRIERS
) -> Column:
    """Check whether the row's carrier uses day-first order for `text`, a trimmed value of `date_column`."""

    def build_condition(carrier: Carrier) -> Column | bool:
        pattern = carrier.day_first.get(date_column)
        return text.rlike(pattern) if pattern else pattern == _MATCH_ANY_DATE

    return resolve_by_carrier(build_condition, carriers)
