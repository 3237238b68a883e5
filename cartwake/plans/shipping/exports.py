"""Clean carrier export rows and combine them into a single shipment file.

All carriers are cleaned in a single scan; carrier-specific behavior is configured in their profiles.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from cartwake.carriers import (
    ARAMEX,
    BOSTA,
    CARRIERS,
    MYLERZ,
    Carrier,
    detect_carrier,
    filter_by_carriers,
    resolve_by_carrier,
)
from cartwake.functions.classifiers import map_carrier_status, problem_category
from cartwake.functions.identifiers import local_phone, original_order_id
from cartwake.functions.lookups import lookup
from cartwake.functions.numbers import to_number_or_zero
from cartwake.functions.shipments import (
    IN_PROGRESS,
    effective_status_date,
    ndr_by_attempts,
    payment_type,
)
from cartwake.functions.text import tidy, remove_substrings
from cartwake.notices import log, warn_if_any_rows
from cartwake.operators.columns import cast_decimals_to_double, conform_to_schema
from cartwake.operators.skew import skew_join
from cartwake.operators.spellings import (
    count_spellings,
    apply_spelling_changes,
    spelling_changes,
)
from cartwake.plans.shipping.cells import find_unmapped_statuses, with_parsed_dates
from cartwake.rules import RuleBook
from cartwake.schemas import (
    CARRIER_FIELDS,
    CARRIER_ROWS,
    MONEY,
    ROW_ORDER,
    STORED_SHIPMENTS,
)
from cartwake.session import materialize, run_concurrently
from cartwake.settings import DEFAULTS, Settings
from cartwake.sizing import materialize_if_needed
from cartwake.sources.catalog import read_rules, read_table
from cartwake.workspace import Workspace

# Shipment table columns populated from carrier exports.
EXPORT_COLUMNS = [
    name
    for name in STORED_SHIPMENTS.names
    if name not in ("reshipping", "flyers_cost", "shipping_cost")
]

_UNKNOWN_STATUS_WARNING = f"statuses without a rule are read as {IN_PROGRESS}"


def clean_cells(rows: DataFrame, carriers: Sequence[Carrier] = CARRIERS) -> DataFrame:
    """Filter export rows to `carriers`, strip padding and noise from text, convert blanks to null and parse numbers."""
    order_id = resolve_by_carrier(
        lambda carrier: remove_substrings("order_ref", *carrier.order_id_noise),
        carriers,
    )
    return_awb = resolve_by_carrier(
        lambda carrier: remove_substrings("return_awb", *carrier.return_awb_noise),
        carriers,
    )
    numeric_columns = {
        "attempts": to_number_or_zero("attempts").cast("bigint"),
        "cod_value": to_number_or_zero("cod_value"),
    }
    return (
        filter_by_carriers(conform_to_schema(rows, CARRIER_ROWS), carriers)
        .withColumns({"order_ref": order_id, "return_awb": return_awb})
        .withColumns(
            {name: tidy(name) for name in CARRIER_FIELDS if name not in numeric_columns}
            | numeric_columns
        )
        .withColumnRenamed("order_ref", "order_id")
    )


def with_common_status(
    rows: DataFrame, rules: RuleBook, carriers: Sequence[Carrier] = CARRIERS
) -> DataFrame:
    """Map trimmed carrier statuses to standard statuses, defaulting to In Progress when no rule matches."""
    mapped_status = resolve_by_carrier(
        lambda carrier: map_carrier_status("status", carrier.name, rules), carriers
    )
    return rows.withColumn("status", coalesce(mapped_status, lit(IN_PROGRESS)))


def clean_exports(rows: DataFrame, rules: RuleBook, settings: Settings) -> DataFrame:
    """Return one typed shipment row per export row for the carriers in `settings`, without deduplicating."""
    carriers = settings.carriers
    cleaned = mark_return_legs(clean_cells(rows, carriers), carriers)
    typed = with_common_status(with_parsed_dates(cleaned, carriers), rules, carriers)
    return_leg_type = when(col("is_return_leg"), "Return Request")
    mapped_type = resolve_by_carrier(
        lambda carrier: lookup("order_type", carrier.shipment_types), carriers
    )
    return typed.withColumns(
        {
            "phone": local_phone("phone"),
            "status_date": effective_status_date(
                "status", "status_date", settings.today
            ),
            "problem_reason": problem_category("problem_reason", rules),
            "payment_type": payment_type("cod_value"),
            "ndr": ndr_by_attempts("status", "attempts"),
            "shipment_type": coalesce(return_leg_type, mapped_type, lit("Outbound")),
        }
    ).selectExpr(*ROW_ORDER, *EXPORT_COLUMNS)


def mark_return_legs(
    rows: DataFrame, carriers: Sequence[Carrier] = CARRIERS
) -> DataFrame:
    """Add `is_return_leg`, which is true when the row's `awb` appears as a `return_awb` in the same export."""
    linking_carriers = [
        carrier.name for carrier in carriers if carrier.links_return_legs
    ]
    if not linking_carriers:
        return rows.withColumn("is_return_leg", lit(False))
    return_legs = (
        rows.filter(col("carrier").isin(linking_carriers))
        .selectExpr("carrier", "file_id", "return_awb AS awb")
        .distinct()
    )
    # Few rows reference a return leg, but the planner only has an accurate size estimate once they are materialized.
    return_flags = materialize_if_needed(
        return_legs.dropna(), "return-legs"
    ).withColumn("is_return_leg", lit(True))
    return skew_join(rows, return_flags, return_legs.columns, spread_by=["row_no"])


def with_original_order_id(shipments: DataFrame) -> DataFrame:
    return shipments.withColumn("order_id", original_order_id("order_id"))


def unify_exports(rows: DataFrame, rules: RuleBook, settings: Settings) -> DataFrame:
    """Run `clean_exports`, map reshipments to their original order id, add flyer costs and standardize hub names."""
    carriers = settings.carriers

    def build_shipments() -> DataFrame:
        flyers_cost = resolve_by_carrier(
            lambda carrier: carrier.flyer_cost, carriers
        ).cast(MONEY)
        return with_original_order_id(clean_exports(rows, rules, settings)).withColumn(
            "flyers_cost", flyers_cost
        )

    def build_hub_corrections() -> DataFrame:
        spelling_counts = count_spellings(
            filter_by_carriers(conform_to_schema(rows, CARRIER_ROWS), carriers), "hub"
        )
        return spelling_changes(spelling_counts, settings.spelling_similarity)

    cleaned, hub_corrections = run_concurrently(
        rows.sparkSession, build_shipments, build_hub_corrections
    )
    return apply_spelling_changes(cleaned, "hub", hub_corrections, list(ROW_ORDER))


def inspect_exports(workspace: Workspace, rows: DataFrame) -> dict[str, int]:
    """Log and return the row count per carrier, using a single pass over `rows`.

    The same pass produces the `unmatched_exports` and `unknown_statuses` tables, with a warning for each non-empty one.
    """
    carriers = workspace.settings.carriers
    status_counts = materialize(
        rows.groupBy("file_id", "file_name", "status").count(), "export-tally"
    )
    counts_with_carrier = status_counts.withColumn(
        "carrier", detect_carrier("file_name", carriers)
    )
    row_counts = dict(
        counts_with_carrier.filter("carrier IS NOT NULL")
        .groupBy("carrier")
        .sum("count")
        .collect()
    )
    log.info("export rows per carrier: %s", row_counts)
    unmatched_files = (
        counts_with_carrier.filter("carrier IS NULL")
        .select("file_id", "file_name")
        .distinct()
    )
    workspace.set_aside("unmatched_exports", unmatched_files, "files match no carrier")
    unmapped_statuses = find_unmapped_statuses(
        status_counts, workspace.rules, carriers, weight="count"
    )
    workspace.set_aside("unknown_statuses", unmapped_statuses, _UNKNOWN_STATUS_WARNING)
    return row_counts


def write_shipment_file(workspace: Workspace, rows: DataFrame) -> DataFrame:
    """Unify export `rows` and publish them as the `shipments` report. Skip publishing if no row matches a carrier."""
    rules = workspace.rules
    row_counts, shipments = run_concurrently(
        workspace.spark,
        lambda: inspect_exports(workspace, rows),
        lambda: materialize(
            unify_exports(rows, rules, workspace.settings), "shipments"
        ),
    )
    if row_counts:
        workspace.report("shipments").publish(shipments)
    return shipments


def _clean_carrier_export(
    spark: SparkSession, data_dir: str, settings: Settings, carrier: Carrier
) -> DataFrame:
    rows = read_table(spark, data_dir, "carrier_rows")
    rules = read_rules(spark, data_dir)
    profile = next(
        (
            configured
            for configured in settings.carriers
            if configured.name == carrier.name
        ),
        carrier,
    )
    warn_if_any_rows(
        find_unmapped_statuses(rows, rules, [profile]), _UNKNOWN_STATUS_WARNING
    )
    return cast_decimals_to_double(
        clean_exports(rows, rules, replace(settings, carriers=(profile,)))
    )


def clean_mylerz_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert Mylerz exports to typed shipment rows with standardized statuses, dates, phones and failure reasons."""
    return _clean_carrier_export(spark, data_dir, settings, MYLERZ)


def clean_aramex_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert Aramex exports to typed shipment rows, flagging parcels that are another parcel's return leg."""
    return _clean_carrier_export(spark, data_dir, settings, ARAMEX)


def clean_bosta_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert Bosta exports to typed shipment rows, classifying each parcel as outbound, return or exchange."""
    return _clean_carrier_export(spark, data_dir, settings, BOSTA)


def unify_shipments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Combine all carrier exports into one shipment file with flyer costs and standardized order ids and hub names."""
    workspace = Workspace.trial(spark, data_dir, settings)
    return cast_decimals_to_double(
        write_shipment_file(workspace, workspace.feed("carrier_rows"))
    )
