"""Example-based tests for the column functions. Phone numbers and malformed strings are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, lit

from cartwake.errors import InputError
from cartwake.functions import (
    classifiers,
    dates,
    identifiers,
    numbers,
    orders,
    shipments,
    text,
)
from cartwake.functions.free_dates import parse_date_tokens, tokenize_date
from cartwake.functions.lookups import lookup
from cartwake.rules import Rule, RuleBook, RuleSet
from cartwake.settings import ServiceLevels
from tests.builders import RULES, assert_expression_results, make_table_df

MARCH_4 = date(2026, 3, 4)
APRIL_3 = date(2026, 4, 3)
FAILED = "Failed Attempt"

SINGLE_STRING_CASES = {
    text.tidy: [
        ("\xa0\ta  b\n", "a  b"),
        (" NaN ", None),
        ("null", None),
        (" ", None),
        ("nana", "nana"),
    ],
    text.tidy_collapsed: [(" a\xa0\n b ", "a b"), ("None", None), (None, None)],
    text.fold: [(" Desk \t LAMP", "desk lamp")],
    text.list_members: [("b, a ,b,, nan", ["a", "b"]), ("", []), (None, None)],
    numbers.to_number: [
        ("\xa02.50 ", Decimal("2.5")),
        ("-1E2", Decimal(-100)),
        (".5", Decimal("0.5")),
        ("99999999999999.9", Decimal("99999999999999.9")),
        *(
            (invalid, None)
            for invalid in (
                "1e14",
                "1,250",
                "EGP 90",
                "12d",
                "nan",
                "Infinity",
                "٣",
                "",
                "1e999999999",
            )
        ),
    ],
    identifiers.storefront_order_id: [
        ("#10.05", "105"),
        (" #1001.0 ", "1001"),
        ("#", None),
    ],
    identifiers.warehouse_order_id: [("# 10#01 ", "1001"), ("#nan", None)],
    identifiers.sales_key: [("##S1#2", "S1#2"), (" #S  1", "S 1"), ("##", None)],
    identifiers.original_order_id: [
        ("RE_1001", "1001"),
        ("re_re_1", "re_1"),
        ("pre_1", "pre_1"),
        ("re_", None),
    ],
    identifiers.table_key: [
        (" 1.0 ", "1"),
        ("1.0.0", "1.0"),
        ("1.05", "1.05"),
        ("NaN", None),
    ],
    identifiers.repair_awb: [
        ("1.2345E+11", "123450000000"),
        ("1.99e+1", "19"),
        ("1e+18", "1E+18"),
        ("778.0", "778"),
        ("ab 12", "AB12"),
        ("0077", "0077"),
        ("none", None),
    ],
    identifiers.local_phone: [
        *(
            (phone, "01000000001")
            for phone in ("+20 100 000 0001", "01000000001", "1000000001", "000000001")
        ),
        *(
            (phone, None)
            for phone in (
                "00201000000001",
                "11000000001",
                "211000000001",
                "12345678",
                "none",
            )
        ),
        ("٠١٢٣٤٥٦٧٨٩", "0٠١٢٣٤٥٦٧٨٩"),
    ],
    identifiers.phone_validation: [
        (" +201000000001", "Valid"),
        *(
            (phone, "Invalid")
            for phone in ("+20 100 000 0001", "01000000001", "", None)
        ),
    ],
    dates.report_date: [
        ("2026-03-04", MARCH_4),
        (" 3/4/2026", MARCH_4),
        ("13/4/2026", None),
        ("2026", None),
    ],
    dates.erp_time: [
        ("2026-03-08 02:30:00", datetime(2026, 3, 8, 2, 30)),
        ("3/4/2026", datetime(2026, 3, 4)),
        *(
            (invalid, None)
            for invalid in (
                "2026-02-30",
                "2026-03-04 24:00:00",
                "2026-03-04\xa010:00:00",
                "soon",
            )
        ),
    ],
    dates.serial_time: [
        ("46023.5", datetime(2026, 1, 1, 12)),
        ("46023.999999", datetime(2026, 1, 2)),
        ("x", None),
    ],
    dates.utc_time: [
        ("2026-03-08T02:30:00Z", datetime(2026, 3, 8, 2, 30)),
        ("2026-03-08T02:30:00.5+02:00", datetime(2026, 3, 8, 0, 30, 0, 500_000)),
        ("2026-13-08T02:30:00Z", None),
    ],
}

SINGLE_STRING_CASES_WITH_RULES = {
    classifiers.problem_category: [
        ("A04 refused", "Wrong Address"),
        ("A99 refused", "Refused"),
        ("No answer, then REFUSED", "Refused"),
        ("x" * 50_000 + " (U13)", "No Answer"),
        *(
            (unmatched, unmatched)
            for unmatched in ("A99 A04", "a04", "نA04", "A045", None)
        ),
    ],
    classifiers.payment_class: [
        (None, "COD"),
        ("Wallet Cash", "COD"),
        ("Paymob card", "Paid - Credit card"),
        ("Paymob Native Checkout card", "Paid - Paymob"),
        ("Paid, pre-order", "Paid - Pre-Paid"),
        ("Express", "Paid - Express"),
    ],
    classifiers.product_by_alias: [
        (" KETT ", "Kettle"),
        ("desk\tlamp", "Lamp"),
        ("a kett ", "a kett "),
        ("", None),
    ],
    classifiers.product_list: [
        ("kett, غلاية,,Desk Lamp, mug", "Kettle , Desk Lamp , mug"),
        (" , ", None),
    ],
}


@pytest.mark.parametrize(
    "function", SINGLE_STRING_CASES, ids=lambda function: function.__name__
)
def test_single_string_function(spark, function):
    assert_expression_results(
        spark, function("cell"), "cell string", SINGLE_STRING_CASES[function]
    )


@pytest.mark.parametrize(
    "function", SINGLE_STRING_CASES_WITH_RULES, ids=lambda function: function.__name__
)
def test_single_string_classifier(spark, rules, function):
    assert_expression_results(
        spark,
        function("cell", rules),
        "cell string",
        SINGLE_STRING_CASES_WITH_RULES[function],
    )


def test_format_plain_number_omits_exponent_and_trailing_zeros(spark):
    cases = [
        ("2.0", "2"),
        ("2.50", "2.5"),
        ("1e7", "10000000"),
        ("1e-9", "0.000000001"),
        ("x", "0"),
        ("-0.0", "0"),
    ]
    assert_expression_results(
        spark,
        numbers.format_plain_number(numbers.to_number_or_zero("cell")),
        "cell string",
        cases,
    )


def test_parse_carrier_date_uses_preferred_day_month_order_with_fallback(spark):
    cases = [
        ("03/04/2026", True, APRIL_3),
        ("03/04/2026", False, MARCH_4),
        ("13-04-2026, 9:05:00", False, date(2026, 4, 13)),
        ("2026-3-4T10:00", True, MARCH_4),
        ("46023.9", True, date(2026, 1, 1)),
        *(
            (invalid, True, None)
            for invalid in (
                "20260101",
                "-1",
                "31/02/2026",
                "3/4/2026 24:00",
                "3/4/26",
                "4 Mar 2026",
            )
        ),
    ]
    assert_expression_results(
        spark,
        dates.parse_carrier_date("cell", col("day_first")),
        "cell string, day_first boolean",
        cases,
    )


def test_free_form_dates_round_trip_across_formats(spark):
    unambiguous_formats = (
        "%d %b %Y",
        "%B %d, %Y",
        "%a, %d-%b-%y %I:%M %p",
        "%Y/%m/%d",
        "%Y%m%d",
        "%d%b%Y",
        "%Y-%m-%dT%H:%M:%SZ",
    )
    formats = [
        (fmt, day_first) for fmt in unambiguous_formats for day_first in (True, False)
    ]
    formats += [
        ("%d.%m.%Y", True),
        ("%m.%d.%Y", False),
        ("%d/%m/%y %H:%M", True),
        ("%m%d%Y", False),
    ]
    timestamps = [
        datetime(2026, month, day, 15, 4)
        for month in range(1, 13)
        for day in (1, 12, 28)
    ]
    cases = [
        (ts.strftime(fmt), day_first, ts.date())
        for fmt, day_first in formats
        for ts in timestamps
    ]
    cases += [
        ("the 3rd of April 2026", False, APRIL_3),
        ("٣ أبريل ٢٠٢٦", False, APRIL_3),
    ]
    cases += [
        (invalid, True, None)
        for invalid in (
            "pending",
            "-",
            "31 Feb 2026",
            "Aug 2026",
            "3 boxes 2026",
            "1 2 3 4",
        )
    ]
    parsed_date = parse_date_tokens(tokenize_date("cell"), col("day_first"))
    assert_expression_results(
        spark, parsed_date, "cell string, day_first boolean", cases
    )


def test_local_time_follows_daylight_saving(spark):
    cases = [
        (datetime(2024, 1, 1, 12), "14:00"),
        (datetime(2024, 7, 1, 12), "15:00"),
        (None, None),
    ]
    assert_expression_results(
        spark,
        dates.format_hour_minute(dates.to_local_time("utc", "Africa/Cairo")),
        "utc timestamp_ntz",
        cases,
    )


def test_fourth_week_extends_to_month_end(spark):
    cases = [
        (date(2026, 1, day), f"Week {week}")
        for day, week in ((7, 1), (8, 2), (21, 3), (22, 4), (31, 4))
    ]
    assert_expression_results(
        spark, dates.week_name("day"), "day date", [*cases, (None, None)]
    )


def test_full_days_between_rounds_down(spark):
    start = datetime(2026, 1, 1, 10)
    cases = [
        (start, date(2026, 1, 5), 3),
        (start, date(2026, 1, 1), -1),
        (start, None, None),
    ]
    assert_expression_results(
        spark,
        dates.full_days_between("start", "end"),
        "start timestamp_ntz, end date",
        cases,
    )


def test_pickup_moves_to_next_day_only_for_todays_confirmed_orders_from_cutoff(spark):
    cases = [
        (datetime(2026, 3, 4, 14), True, date(2026, 3, 5)),
        (datetime(2026, 3, 4, 13, 59), True, MARCH_4),
        (datetime(2026, 3, 4, 14), False, MARCH_4),
        (datetime(2026, 3, 3, 14), True, date(2026, 3, 3)),
    ]
    pickup_date = dates.derive_pickup_date(
        "at", col("confirmed"), today=MARCH_4, cutoff_hour=14
    )
    assert_expression_results(
        spark, pickup_date, "at timestamp_ntz, confirmed boolean", cases
    )


def test_discount_uses_first_applicable_amount(spark):
    cases = [
        ("0", "50", "500", "510", Decimal(0)),
        ("", "50", None, None, Decimal(50)),
        (None, "x", "500", "510", Decimal(50)),
        (None, None, "500.125", "560", Decimal("0.12")),
        (None, None, "500", "600", Decimal(0)),
        (None, None, None, "510", Decimal(0)),
    ]
    discount = orders.discount_amount(
        "current", "original", "subtotal", "total", shipping_cost=lit(60)
    )
    assert_expression_results(
        spark,
        discount,
        "current string, original string, subtotal string, total string",
        cases,
    )


def test_confirmation_uses_rule_order_and_courier_uses_tag_order(spark, rules):
    tags = classifiers.clean_tags("tags")
    labels = array(
        classifiers.classify_confirmation_status(tags, rules),
        classifiers.get_courier_from_tags(tags, rules),
    )
    cases = [
        (
            ["No Answer", "via Aramex", " ORDER CONFIRMED ", "bosta"],
            ["Confirmed", "Aramex"],
        ),
        (["deposit"], ["POS", "Unknown"]),
        (["Pickup", "arcade"], ["pickup", "Unknown"]),
        (["contest", "TEST"], ["Test", "Unknown"]),
        ([None, "", " "], ["", "Unknown"]),
        (None, ["No Tag", "Unknown"]),
    ]
    assert_expression_results(spark, labels, "tags array<string>", cases)


def test_map_carrier_status_uses_only_given_carriers_rules(spark, rules):
    cases = [
        ("Undelivered", "OFR"),
        ("OFR", "OFR"),
        ("Lost", None),
        ("delivered", None),
        (None, None),
    ]
    assert_expression_results(
        spark,
        classifiers.map_carrier_status("cell", "Mylerz", rules),
        "cell string",
        cases,
    )


def test_flags_failed_attempts_by_count(spark):
    cases = [
        ("In Progress", 1, FAILED),
        ("Not Found", 0, FAILED),
        ("OFR", 2, None),
        ("In Progress", 0, None),
    ]
    assert_expression_results(
        spark,
        shipments.ndr_by_attempts("status", "attempts"),
        "status string, attempts int",
        cases,
    )


def test_flags_failed_attempts_by_service_level(spark):
    cases = [
        ("In Progress", "Outbound", None, 3, None),
        ("In Progress", "Outbound", None, 4, FAILED),
        ("In Progress", "Exchange Request", " ", 4, None),
        ("OFR", "Outbound", "Refused", None, FAILED),
        (None, "Outbound", "Refused", 0, FAILED),
        ("OFR", "Outbound", None, 9, None),
        ("Delivered", "Outbound", "Refused", 9, None),
        ("OFR", "Return Request", "Refused", 9, None),
    ]
    ndr_flag = shipments.ndr_by_service_level(
        "status", "type", "reason", "days", ServiceLevels()
    )
    assert_expression_results(
        spark, ndr_flag, "status string, type string, reason string, days int", cases
    )


def test_classifies_deliveries_by_status_and_transit_days(spark):
    cases = [
        ("Delivered", 3, "On Time"),
        ("Delivered", 4, "Delayed"),
        ("Exchanged", 5, "On Time"),
        ("Exchanged", 6, "Delayed"),
        ("Lost", None, "Lost"),
        ("Delivered", None, None),
        ("Out For Delivery", 1, None),
    ]
    assert_expression_results(
        spark,
        shipments.delivery_class("status", "days", ServiceLevels()),
        "status string, days int",
        cases,
    )


@pytest.mark.parametrize("size", [0, 3, 500])
def test_lookup_resolves_all_keys_for_any_mapping_size(spark, size):
    mapping = {f"مفتاح \"{number}' \\": number for number in range(size)}
    assert_expression_results(
        spark,
        lookup("key", mapping, "int"),
        "key string",
        [*mapping.items(), ("other", None), (None, None)],
    )


def test_first_matching_rule_applies_regardless_of_match_type(spark):
    rule_set = RuleSet(
        [
            Rule("abc", "barred", not_term="b"),
            Rule("ab", "exact"),
            Rule("a", "loose", "contains"),
            Rule("abc", "late"),
        ]
    )
    assert_expression_results(
        spark,
        rule_set.label("cell"),
        "cell string",
        [("ab", "exact"), ("abc", "loose"), ("b", None)],
    )


def test_rule_book_raises_when_table_exceeds_max_rules(spark):
    with pytest.raises(InputError, match="more than 5"):
        RuleBook.from_table(make_table_df(spark, "lookup_rules", *RULES), max_rules=5)
