"""Run dates and business parameters.

Jobs never read the system clock: "today" is a setting, which makes runs reproducible.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from cartwake.carriers import CARRIERS, Carrier


@dataclass(frozen=True)
class ServiceLevels:
    """Delivery SLA thresholds, in days."""

    # Days after which an open parcel counts as a failed attempt, by shipment type.
    allowed_days: Mapping[str, int] = field(
        default_factory=lambda: {"Outbound": 3, "Exchange Request": 4}
    )
    # Days within which a parcel is on time, by status.
    on_time_days: Mapping[str, int] = field(
        default_factory=lambda: {
            "In Progress": 3,
            "OFR": 3,
            "Delivered": 3,
            "Returned": 3,
            "Exchanged": 5,
        }
    )


@dataclass(frozen=True)
class Settings:
    """Job configuration. Lookup values are defined in the rule table."""

    today: date = date(2026, 11, 15)
    # Last load date of the stored tables, used as the as-of date for aging open parcels.
    loaded_on: date = date(2026, 8, 3)
    # Start dates of the delivery report and the order-to-delivery report.
    deliveries_from: date = date(2026, 1, 1)
    orders_from: date = date(2025, 3, 1)
    # Start time (UTC) for storefront loads that do not use the bookmark.
    updates_from: datetime = datetime(2026, 8, 1)
    # Lookback applied to the bookmark so that updates racing the last poll are read again.
    bookmark_overlap: timedelta = timedelta(minutes=5)
    # Train/test split dates: models are trained on earlier data and evaluated on later data.
    scoring_from: date = date(2026, 6, 1)
    forecast_from: date = date(2026, 7, 6)

    time_zone: str = "Africa/Cairo"
    # Confirmed orders fulfilled today at or after this local hour ship with tomorrow's pickup.
    cutoff_hour: int = 14
    confirmed_tag: str = "order confirmed"
    counter_channels: tuple[str, ...] = ("pos", "shopify_pos")
    city_aliases: Mapping[str, str] = field(default_factory=lambda: {"Helwan": "Cairo"})

    # The ERP product that represents the delivery fee, and the priority values that identify group header rows.
    fee_product: str = "[BWA] Bosta Delivery"
    group_headers: tuple[str, ...] = ("Undefined (71)",)

    # Export format of each carrier. For duplicate tracking numbers, the later carrier takes precedence.
    carriers: tuple[Carrier, ...] = CARRIERS
    # Minimum similarity (0 to 100) for a fuzzy match between town names.
    spelling_similarity: int = 90
    service_levels: ServiceLevels = field(default_factory=ServiceLevels)


DEFAULTS = Settings()
