"""Date and timestamp expressions. All results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    convert_timezone,
    date_add,
    datediff,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    regexp_replace,
    substring,
    trunc,
    unix_micros,
    when,
)

from cartwake.functions.numbers import to_number
from cartwake.functions.text import ColumnOrName, to_column, strip

_SPREADSHEET_EPOCH = "1899-12-30"
_SERIAL_LIMIT = 100_000
_SECONDS_PER_DAY = 86_400

_YEAR = r"((?!0000)\d{4})"
_OPTIONAL_TIME = r"(?:(?: |, |T)(?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d)?)?"
# Year-month-day (groups 1 to 3), or day and month in either order followed by the year (groups 4, 6 and 7).
_NUMERIC_DATE = (
    rf"\A(?:{_YEAR}-(\d\d?)-(\d\d?)|(\d\d?)([/-])(\d\d?)\5{_YEAR}){_OPTIONAL_TIME}\z"
)
_DAY_FIRST = "$1$7-$2$6-$3$4"
_MONTH_FIRST = "$1$7-$2$4-$3$6"

_ISO_DATE = rf"\A{_YEAR}-\d\d-\d\d\z"
_ISO_DATE_OR_TIME = rf"\A{_YEAR}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"
_US_DATE = rf"\A(\d\d?)/(\d\d?)/{_YEAR}\z"
_ISO_INSTANT = rf"\A{_YEAR}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"


def _parse_serial_number(text: ColumnOrName) -> Column:
    """Parse `text` as a spreadsheet serial number, returning null if it is non-numeric or out of range."""
    number = to_number(text)
    return when((number >= 0) & (number < _SERIAL_LIMIT), number)


def parse_serial_date(text: ColumnOrName) -> Column:
    """Convert a spreadsheet serial number to a date: 46023 and 46023.7 both become 2026-01-01."""
    return date_add(
        expr(f"DATE '{_SPREADSHEET_EPOCH}'"), _parse_serial_number(text).cast("int")
    )


def serial_time(text: ColumnOrName) -> Column:
    """Convert a spreadsheet serial number to a timestamp, rounded to the nearest second."""
    seconds = F.round(_parse_serial_number(text) * _SECONDS_PER_DAY).cast("bigint")
    return expr(f"TIMESTAMP_NTZ '{_SPREADSHEET_EPOCH}'") + seconds.cast(
        "interval second"
    )


def parse_carrier_date(text: ColumnOrName, day_first: Column) -> Column:
    """Parse a trimmed carrier date in spreadsheet serial, year-month-day or year-last format.

    Year-last dates use the order given by `day_first`, swapping day and month if the result is invalid.
    An optional time component is dropped. Any other format returns null.
    """
    text = to_column(text)
    preferred = when(day_first, _DAY_FIRST).otherwise(_MONTH_FIRST)
    swapped = when(day_first, _MONTH_FIRST).otherwise(_DAY_FIRST)
    candidates = [
        regexp_replace(text, _NUMERIC_DATE, template).try_cast("date")
        for template in (preferred, swapped)
    ]
    return when(text.rlike(_NUMERIC_DATE), coalesce(*candidates)).otherwise(
        parse_serial_date(text)
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Trim and parse a `yyyy-MM-dd` date, returning null if invalid."""
    text = strip(text)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def _parse_us_date(text: Column) -> Column:
    return when(
        text.rlike(_US_DATE),
        regexp_replace(text, _US_DATE, "$3-$1-$2").try_cast("date"),
    )


def report_date(text: ColumnOrName) -> Column:
    """Parse a date from a published report (`yyyy-MM-dd` or `M/d/yyyy`), returning null if invalid."""
    return coalesce(parse_iso_date(text), _parse_us_date(strip(text)))


def erp_time(text: ColumnOrName) -> Column:
    """Parse an ERP timestamp (`yyyy-MM-dd HH:mm:ss`), returning null if invalid.

    Date-only values (`yyyy-MM-dd` or `M/d/yyyy`) are parsed as midnight.
    """
    text = strip(text)
    return when(
        text.rlike(_ISO_DATE_OR_TIME), text.try_cast("timestamp_ntz")
    ).otherwise(_parse_us_date(text).cast("timestamp_ntz"))


def utc_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string ending in `Z` or an offset into a UTC timestamp, returning null if invalid."""
    text = to_column(text)
    micros = unix_micros(when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp_ltz")))
    return expr("TIMESTAMP_NTZ '1970-01-01'") + expr("INTERVAL 1 MICROSECOND") * micros


def timestamp_ntz_literal(value: date) -> Column:
    """Build a `timestamp_ntz` literal from a naive datetime or a date (at midnight)."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_local_time(utc_timestamp: ColumnOrName, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in `time_zone`, accounting for daylight saving time."""
    return convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp)


def format_hour_minute(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `HH:mm`."""
    return substring(to_column(timestamp).cast("string"), 12, 5)


def week_name(date_col: ColumnOrName) -> Column:
    """Return the week-of-month label: `Week 1` for days 1 to 7, and so on. `Week 4` extends to month end."""
    week = ceil(dayofmonth(date_col) / 7)
    return concat(lit("Week "), when(week > 4, 4).otherwise(week))


def truncate_to_month(date_col: ColumnOrName) -> Column:
    return trunc(date_col, "month")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from `start` to `end`."""
    return datediff(end, start).cast("bigint")


def full_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of 24-hour periods from `start` to `end`, rounded down: -10 hours returns -1."""
    elapsed = to_column(end).cast("timestamp_ntz") - to_column(start).cast(
        "timestamp_ntz"
    )
    return floor(elapsed.cast("decimal(18,6)").cast("double") / _SECONDS_PER_DAY)


def derive_pickup_date(
    fulfilled_at: ColumnOrName, is_confirmed: Column, today: date, cutoff_hour: int
) -> Column:
    """Return the local fulfillment date, or the next day if a confirmed order missed today's cutoff."""
    fulfillment_date = to_column(fulfilled_at).cast("date")
    missed_cutoff = (
        is_confirmed
        & (fulfillment_date == lit(today))
        & (hour(fulfilled_at) >= cutoff_hour)
    )
    return when(missed_cutoff, date_add(fulfillment_date, 1)).otherwise(
        fulfillment_date
    )
