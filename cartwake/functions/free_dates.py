"""Parsing of free-form dates that do not match a known export format."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    regexp_replace,
    size,
    translate,
    when,
)

from cartwake.functions.lookups import lookup
from cartwake.functions.text import ColumnOrName, to_column

# Month names in English, Egyptian Arabic and Levantine Arabic, with alef variants normalized to bare alef.
MONTH_NAMES = (
    "jan january يناير",
    "feb february فبراير شباط",
    "mar march مارس اذار",
    "apr april ابريل نيسان",
    "may مايو ايار",
    "jun june يونيو يونيه حزيران",
    "jul july يوليو يوليه تموز",
    "aug august اغسطس اب",
    "sep sept september سبتمبر ايلول",
    "oct october اكتوبر",
    "nov november نوفمبر",
    "dec december ديسمبر",
)
_MONTHS = {
    name: number
    for number, names in enumerate(MONTH_NAMES, 1)
    for name in names.split()
}

_ZONE = r"(?:z\b|utc|gmt|ees?t)?(?:[+-]\d\d:?\d\d\z)?"
_TIME_OF_DAY = (
    r"t?\d\d?:\d\d(?::\d\d(?:\.\d+)?)?\s*(?:[ap]\.?m\b\.?|[صم]\b)?\s*" + _ZONE
)
_ARABIC_WEEKDAYS = "السبت|الاحد|الاثنين|الثلاثاء|الاربعاء|الخميس|الجمعة"
_WEEKDAY = rf"\b(?:(?:mon|tues?|wed(?:nes)?|thu(?:rs)?|fri|sat(?:ur)?|sun)(?:day)?|{_ARABIC_WEEKDAYS})\b"
_FILLER = r"(?<=\d)(?:st|nd|rd|th)\b|\b(?:of|on|at|the)\b"


def tokenize_date(text: ColumnOrName) -> Column:
    """Tokenize `text` into words and ASCII numbers, dropping times, weekdays and filler words."""
    normalized = translate(
        lower(text), "٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹أإآ", "01234567890123456789ااا"
    )
    cleaned = regexp_replace(
        normalized, f"(?U){_TIME_OF_DAY}|{_WEEKDAY}|{_FILLER}", " "
    )
    # Treat eight consecutive digits as a date without separators, with the year first or last.
    year_first = regexp_replace(
        cleaned, r"(?<!\d)((?:19|20)\d\d)(0[1-9]|1[0-2])(\d\d)(?!\d)", "$1 $2 $3"
    )
    delimited = regexp_replace(
        year_first, r"(?<!\d)(\d\d)(\d\d)((?:19|20)\d\d)(?!\d)", "$1 $2 $3"
    )
    return regexp_extract_all(delimited, lit(r"\p{L}+|\d+"), 0)


def parse_date_tokens(tokens: ColumnOrName, day_first: Column) -> Column:
    """Parse the output of `tokenize_date`, returning null unless exactly three tokens form a valid date.

    A month name or a leading four-digit year determines the field order. Otherwise the order given by
    `day_first` is tried first. Two-digit years are interpreted as 20xx.
    """
    tokens = to_column(tokens)
    first, second, third = (get(tokens, index) for index in range(3))

    def parse_day(token: Column) -> Column:
        return when(token.rlike(r"\A\d\d?\z"), token.cast("int"))

    def parse_month(token: Column) -> Column:
        return coalesce(lookup(token, _MONTHS, "int"), parse_day(token))

    def build_date(year: Column, month_token: Column, day_token: Column) -> Column:
        dash = lit("-")
        return concat(
            year, dash, parse_month(month_token), dash, parse_day(day_token)
        ).try_cast("date")

    trailing_year = when(third.rlike(r"\A(?:19|20)?\d\d\z"), lpad(third, 4, "20"))
    dmy_date = build_date(trailing_year, second, first)
    mdy_date = build_date(trailing_year, first, second)
    return when(
        size(tokens) == 3,
        coalesce(
            build_date(when(first.rlike(r"\A(?:19|20)\d\d\z"), first), second, third),
            when(day_first, dmy_date),
            mdy_date,
            dmy_date,
        ),
    )
