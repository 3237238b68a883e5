"""Generate small random tables of edge-case values to cover combinations of nulls, ties and duplicates.

All values, including the malformed strings, are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from cartwake.schemas import TABLE_SCHEMAS
from tests.builders import (
    ARAMEX_FILE,
    BOSTA_FILE,
    HEADER_RULES,
    MYLERZ_FILE,
    RULES,
    SALES_FILE,
    SHEET_HEADERS,
    TRANSFER_FILE,
    make_order_node,
    page,
    make_page_body,
    make_sheet_grid,
)

NULL_LIKE_VALUES = [None, None, "", " ", "\xa0", "nan", "None", " NULL\n"]
WORDS = [
    "a",
    "b",
    "A",
    "a  b",
    "a b",
    "x, y",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "نص",
    "007",
    "back\\slash",
    "😀",
]
NUMBERS = ["1", "2", "2.0", "2.5", "-3", "0", "0.125", "10.005", "1e2", "+.5", "7."]
NUMBERS += ["1,250", "2 pcs", "12d", "1e14", "٣"]
ORDER_IDS = [str(number) for number in range(1, 41)]
AWBS = [f"77{number}" for number in range(40)]
EDGE_CASE_AWBS = [
    "771.0",
    "772.0.0",
    "773 .0",
    "7.74e+2",
    "7.759E+2",
    "ab 12",
    "1e+18",
    "0077",
    ".0",
    "nan.0",
    "n an",
]
PHONES = [
    "01000000001",
    "+201000000001",
    "1000000002",
    "000000003",
    "+20 100 000 0004",
    "00201000000001",
    "٠١٠٠٠٠٠٠٠٠",
]
HUBS = [
    "Alexandria",
    "alexandrya",
    "alexandryaa",
    "nasr city",
    "City Nasr",
    "nasr  city",
    "giza",
    "gize",
    "مدينة نصر",
]
LONG_HUBS = [
    "sixth of october city",
    "sixth of octobar city",
    "city of sixth octobre",
    "sixth october city",
]
REASONS = [
    "A04 refused",
    "A99 refused",
    "A99 A04",
    "a04",
    "(U13)",
    "xA04",
    "A04_",
    "نA04",
    "NO ANSWER",
    "gate locked",
]
DATE_TEXTS = [
    "46023",
    "46023.9",
    "03/04/2026",
    "3/4/2026 1:2",
    "13-04-2026",
    "04-13-2026, 23:59:59",
    "2026-3-4",
]
DATE_TEXTS += [
    "2026-03-04T10:00",
    "-1",
    "100000",
    "20260101",
    "31/02/2026",
    "03/04/2026 24:00",
    "03/04/26",
]
DATE_TEXTS += ["3/4-2026", "8 Aug 2026", "2026/03/04"]
ERP_TIMES = ["2026-03-08 02:30:00", "2026-03-08", "3/8/2026"]
ERP_TIMES += ["2026-02-30", "13/1/2026", "2026-3-8", "2026-03-08 25:00:00"]
STATUSES = [
    "Delivered",
    "Delivered",
    "Returned",
    "Returned",
    "Exchanged",
    "Lost",
    "In Progress",
    "OFR",
    "Not Found",
]
RAW_STATUSES = [
    "Delivered",
    "delivered",
    "Undelivered",
    "OFR",
    "Paid",
    "Data Received",
    "Lost",
    "Not Found",
    "On hold",
]
SKUS = ["K1", "L2", "k1", "X9", "K1+X9", "K1 + L2", "+", "L2++nan"]
PRODUCTS = [
    "[K1] Kettle",
    "[K1]  Kettle",
    "[ l2 ] Lamp",
    "[X9 no end",
    "[] x",
    "[BWA] Bosta Delivery",
    "Total",
]
TAGS = [
    "Order Confirmed",
    "no answer",
    "deposit",
    "pickup",
    "arcade",
    "Pickup arcade",
    "TEST",
    "contest",
]
TAGS += ["aramex bosta", "Aramex"]
FILE_NAMES = [
    MYLERZ_FILE,
    ARAMEX_FILE,
    BOSTA_FILE,
    ARAMEX_FILE.upper(),
    "download.xlsx",
]
# Timestamps near Cairo's DST transitions, the load start time and today's cutoff.
TIMES = [
    datetime(2026, 4, 23, 21, 30),
    datetime(2026, 4, 24, 20, 45),
    datetime(2026, 3, 8, 0, 30),
    datetime(2026, 8, 1),
    datetime(2026, 7, 31, 23, 59, 59),
    datetime(2026, 10, 29, 21, 30),
    datetime(2026, 11, 15, 11, 59),
    datetime(2026, 11, 15, 12),
]
DAYS = [date(2025, 2, 28), date(2025, 12, 31), date(2026, 7, 30), date(2026, 8, 3)]
DAYS += [date(2026, 1, day) for day in (1, 2, 4, 5, 7)]
AMOUNTS = [Decimal(text) for text in ("0.00", "10.00", "10.10", "20.00", "-5.00")]


class _RandomDataGenerator(random.Random):
    def maybe(self, values: list):
        return None if self.random() < 0.15 else self.choice(values)

    def text(self, values: list = WORDS) -> str | None:
        """Sample from `values`, occasionally adding whitespace or returning a null-like value instead."""
        if self.random() < 0.15:
            return self.choice(NULL_LIKE_VALUES)
        return self.choice(["{}"] * 7 + [" {}", "{}\xa0", "\t{}\n"]).format(
            self.choice(values)
        )

    def some(self, factory, max_size: int = 3) -> list | None:
        return self.maybe([[factory() for _ in range(self.randint(0, max_size))]])

    def slots(self, values: list) -> str | None:
        return self.maybe(
            [", ".join(self.text(values) or "" for _ in range(self.randint(1, 3)))]
        )

    def texts(self, table_name: str) -> dict:
        return {
            field.name: self.text()
            for field in TABLE_SCHEMAS[table_name]
            if field.dataType.simpleString() == "string"
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    versions = [_random_order_version(rng, version_id) for version_id in range(120)]
    stored_order_ids = [*ORDER_IDS[5:], *map(str, range(100, 200)), "nan", ""]
    warehouse_order_ids = [*ORDER_IDS, *map(str, range(180, 230)), " 7"]
    return {
        "lookup_rules": RULES,
        "order_versions": versions + versions[:15],
        "order_pages": _random_order_pages(rng),
        "export_files": _files(rng),
        "sheet_rows": [
            row
            for file_id in range(40)
            for sheet_no in (1, 2)
            for row in _random_sheet_rows(rng, file_id, sheet_no)
        ],
        "carrier_rows": [
            _random_carrier_row(rng, file_id, row_no)
            for file_id in range(15)
            for row_no in range(1, 21)
        ],
        "transfer_lines": [
            _random_transfer_line(rng, file_id, 5000 * step)
            for file_id in range(14)
            for step in range(1, 25)
        ],
        "erp_orders": [
            _random_sales_order(rng, file_id, row_no)
            for file_id in range(14)
            for row_no in range(1, 15)
        ],
        "report_notes": [_random_report_note(rng, note_id) for note_id in range(80)],
        "stored_orders": [
            _random_stored_order(rng, order_id) for order_id in stored_order_ids
        ],
        "stored_shipments": [
            _random_stored_shipment(rng, awb)
            for awb in [*AWBS, *map(str, range(700)), " 771", ""]
        ],
        "warehouse_orders": [
            _random_warehouse_order(rng, order_id) for order_id in warehouse_order_ids
        ],
        "header_rules": HEADER_RULES,
        "published_sheets": make_sheet_grid(
            *(_random_published_sheet(rng) for _ in range(60))
        ),
    }


def _random_document_ref(rng: _RandomDataGenerator) -> str:
    return rng.choice(["{}", "#{}", "#{}", "##{}", "# {}", "{}.0"]).format(
        rng.choice([*ORDER_IDS, "", "nan"])
    )


def _random_order_version(rng: _RandomDataGenerator, version_id: int) -> dict:
    def random_address() -> dict | None:
        phone = rng.text([*PHONES, *(f"0110000{number:04}" for number in range(60))])
        address_lines = {
            "address1": rng.text([f"{number} Nile St" for number in range(12)]),
            "address2": rng.text(),
        }
        locality = {
            "province": rng.text(["Helwan", "Giza"]),
            "city": rng.text(["Giza", "GIZA", "Tanta"]),
        }
        return rng.maybe(
            [{"name": rng.text(), "phone": phone, **address_lines, **locality}]
        )

    def random_line_item() -> dict | None:
        product_fields = {
            "name": rng.text(),
            "title": rng.text(),
            "sku": rng.text(SKUS),
            "product_type": rng.text(),
        }
        quantities = {
            "quantity": rng.maybe([0, 1, 2]),
            "current_quantity": rng.maybe([0, 1, 3, -1, None]),
        }
        return rng.maybe(
            [
                product_fields
                | quantities
                | dict.fromkeys(("unit_price", "discounted_total"), rng.text(NUMBERS))
            ]
        )

    def random_fulfillment() -> dict | None:
        tracking = rng.some(
            lambda: rng.maybe(
                [{"number": rng.text(AWBS + EDGE_CASE_AWBS), "company": rng.text()}]
            )
        )
        location_id = rng.text(["shop/Location/100", "100", "shop/Location/5"])
        return rng.maybe(
            [
                {
                    "created_at": rng.maybe(TIMES),
                    "tracking": tracking,
                    "location_id": location_id,
                }
            ]
        )

    amount_columns = (
        "subtotal_price",
        "total_price",
        "shipping_price",
        "total_discounts",
        "current_discounts",
    )
    gateways = [
        "Pocket Cash",
        "Paymob card",
        "Paymob Native Checkout card",
        "PrePaid",
        "pre",
        "دفع نقدي",
        "Voucher",
    ]
    return {
        "version_id": version_id,
        "order_name": rng.text([_random_document_ref(rng)]) or "",
        **{
            name: rng.choice(TIMES)
            for name in ("landed_at", "created_at", "updated_at")
        },
        "cancelled_at": rng.choice([None, None, None, TIMES[0]]),
        "fulfillment_status": rng.text(["FULFILLED", "UNFULFILLED", "Cancelled"]),
        "financial_status": rng.text(
            ["PAID", "REFUNDED", "voided", "PENDING", "PARTIALLY_REFUNDED", "EXPIRED"]
        ),
        "source_name": rng.text(["web", "pos", "shopify_pos", "POS"]),
        "gateways": rng.some(lambda: rng.text(gateways)),
        "discount_codes": rng.some(rng.text),
        "tags": rng.some(lambda: rng.text(TAGS)),
        "shipping_address": random_address(),
        "billing_address": random_address(),
        **{
            name: rng.text(NUMBERS + ["x"] * 20 * name.endswith("discounts"))
            for name in amount_columns
        },
        "line_items": rng.some(random_line_item),
        "fulfillments": rng.some(random_fulfillment),
    }


def _random_order_pages(rng: _RandomDataGenerator) -> list[dict]:
    pages = []
    for page_id in range(90):
        nodes = [
            make_order_node(_random_order_version(rng, 0))
            for _ in range(rng.randint(0, 3))
        ]
        nodes = [
            node | rng.choice([{}] * 8 + [{"updatedAt": "soon"}, {"createdAt": None}])
            for node in nodes
        ]
        page_no = rng.choice([page_id % 2 + 1] * 8 + [1, 3])
        error_fields = rng.choice(
            [{}] * 10 + [{"errors": None}, {"errors": []}, {"errors": "busy"}]
        )
        body = make_page_body(
            *nodes,
            has_next_page=rng.choice([page_no == 1] * 8 + [True, None]),
            **error_fields,
        )
        edge_case_bodies = [
            f" {body}\n",
            body[:-1],
            body + "}",
            body + body,
            f"[{body}]",
            "null",
            "{}",
            "",
            None,
        ]
        body = rng.choice([body] * 30 + edge_case_bodies)
        status = rng.choice([200] * 15 + [502, None])
        pages.append(
            page(
                page_id, body, poll_id=page_id // 2, page_no=page_no, http_status=status
            )
        )
    return pages


def _files(rng: _RandomDataGenerator) -> list[dict]:
    file_names = [TRANSFER_FILE, TRANSFER_FILE.replace(").", ") (2)."), SALES_FILE] * 4
    file_names += ["~$" + TRANSFER_FILE, TRANSFER_FILE.upper(), *FILE_NAMES]
    file_names += ["mylerz.pdf", "Orders_Export.XLS", "mylerz.xlsx "]
    folders = ["erp/a", "erp/b", "erp/c", "shipping/a", "inbox/a"]
    return [
        {
            "file_id": file_id,
            "folder": rng.choice(folders),
            "file_name": name,
            "modified_at": rng.choice(TIMES[:2]),
        }
        for file_id, name in enumerate(file_names, 1)
    ]


def _random_sheet_rows(
    rng: _RandomDataGenerator, file_id: int, sheet_no: int
) -> list[dict]:
    headers = [
        "Tracking Number",
        "Tracking\xa0Number",
        "Reference Number",
        "AWB",
        "Status",
        "status",
    ]
    headers += ["Date Shipped", "Status Date"]
    cell_values = [
        *EDGE_CASE_AWBS,
        "2026-01-05",
        "12/1/2025",
        "2025-11-30",
        "2026-1-5",
    ] * 3 + ["my REFERENCE number"]
    metadata = {
        "file_id": file_id,
        "sheet_no": sheet_no,
        "file_name": rng.choice(FILE_NAMES + [MYLERZ_FILE] * 3),
    }
    metadata["sheet"] = rng.choice(["Detailed Data", "Shipping Companies"])
    row_numbers = [
        row_no for row_no in range(1, rng.randint(2, 11)) if rng.random() < 0.85
    ]
    return [
        {
            **metadata,
            "row_no": row_no,
            "cells": rng.some(
                lambda: rng.text(headers if row_no in (1, 3) else cell_values), 7
            ),
        }
        for row_no in row_numbers
    ]


def _random_published_sheet(rng: _RandomDataGenerator) -> tuple[str, list]:
    sheet_name = rng.choice(
        ["Shopify Data", "Warehouse Shipping"] * 2 + ["review", "pick", "Pick"]
    )
    dates = [*ERP_TIMES, "2026-03-09", "2025-03-01", "2025-02-28"]
    values_by_header = {
        "OrderID": ORDER_IDS[:12],
        "AWB": AWBS[:15],
        "Created Date": dates,
        "Date": dates,
    }
    values_by_header |= {
        "Final Order Price": NUMBERS,
        "Transit Days": NUMBERS,
        "Return Date": dates,
        "A": PRODUCTS,
    }
    candidate_headers = [*SHEET_HEADERS.get(sheet_name, "ABCDEF"), "Other"]
    headers = rng.sample(
        candidate_headers, len(candidate_headers) - rng.choice([0, 0, 1])
    ) + [rng.choice(candidate_headers)]

    def random_row() -> list:
        cells = [rng.text(values_by_header.get(header, WORDS)) for header in headers]
        return rng.choice([cells] * 8 + [cells[:2], [], ["", None]])

    header_row = rng.maybe(
        [
            [
                rng.choice([header, f" {header}", header.replace(" ", "\xa0")])
                for header in headers
            ]
        ]
    )
    return sheet_name, [header_row, *(random_row() for _ in range(rng.randint(0, 14)))]


def _random_carrier_row(rng: _RandomDataGenerator, file_id: int, row_no: int) -> dict:
    return {
        "file_id": file_id,
        "row_no": row_no,
        "file_name": FILE_NAMES[file_id % len(FILE_NAMES)],
        "awb": rng.text(AWBS[:20] + EDGE_CASE_AWBS),
        "return_awb": rng.text(AWBS[:20] + EDGE_CASE_AWBS),
        "order_ref": rng.text(
            [
                rng.choice(["", "re_", "#RE_ ", "myshop:", "my#shop:re_re_"])
                + _random_document_ref(rng)
            ]
        ),
        "customer_name": rng.text(),
        "phone": rng.text(PHONES),
        "date_shipped": rng.text(DATE_TEXTS),
        "status": rng.text(RAW_STATUSES),
        "status_date": rng.text(DATE_TEXTS),
        "product": rng.slots(
            ["kett", "KETT", "Kettle", "غلاية", "desk lamp", "Desk  Lamp", "big kett"]
        ),
        "attempts": rng.text(NUMBERS),
        "problem_reason": rng.text(REASONS),
        "cod_value": rng.text(NUMBERS),
        "hub": rng.text(HUBS + LONG_HUBS),
        "order_type": rng.text(
            ["SEND", "CUSTOMER_RETURN_PICKUP", "EXCHANGE_return", "exchange_return"]
        ),
    }


def _random_transfer_line(rng: _RandomDataGenerator, file_id: int, row_no: int) -> dict:
    return rng.texts("transfer_lines") | {
        "file_id": file_id,
        "row_no": row_no,
        "source_document": rng.text([_random_document_ref(rng)]),
        "reference": rng.text(AWBS),
        "scheduled_date": rng.text(ERP_TIMES),
        "priority": rng.text(
            ["Normal"] * 6 + ["Undefined (71)", "Undefined  (71)", "Undefined (7)"]
        ),
        "product": rng.text(PRODUCTS),
        "quantity": rng.text(NUMBERS),
    }


def _random_sales_order(rng: _RandomDataGenerator, file_id: int, row_no: int) -> dict:
    overrides = {
        "order_reference": rng.text([_random_document_ref(rng)]),
        "phone": rng.text(PHONES),
    }
    return rng.texts("erp_orders") | {"file_id": file_id, "row_no": row_no, **overrides}


def _random_report_note(rng: _RandomDataGenerator, note_id: int) -> dict:
    sheet = rng.choice(["review", "pick"])
    entry = rng.text(
        [_random_document_ref(rng)] if sheet == "review" else PRODUCTS[1:] + ["gone"]
    )
    return {
        "note_id": note_id,
        "sheet": sheet,
        "entry": entry,
        "quantity": rng.text(NUMBERS),
        "note": rng.text(),
    }


def _random_stored_order(rng: _RandomDataGenerator, order_id: str) -> dict:
    return rng.texts("stored_orders") | {
        "order_id": order_id,
        "created_date": rng.maybe(DAYS),
        "updated_at": rng.maybe([*TIMES[:4], TIMES[3] + timedelta(minutes=5)]),
        "discount_amount": rng.maybe(AMOUNTS),
        "final_price": rng.maybe(AMOUNTS),
        "fulfillment_status": rng.text(
            ["fulfilled", "fulfilled", "fulfilled", "cancelled"]
        ),
        "fulfilled_date": rng.maybe(DAYS),
        "fulfillment_days": rng.maybe([0, 1, 5]),
        "phone": rng.text(PHONES[:2]),
        "branch": rng.maybe(["Main Depot", "5"]),
        "payment": rng.text(["COD", "Paid - Voucher"]),
        "source_name": rng.text(["web", "pos"]),
        "sku": rng.slots(SKUS[:3]),
        "quantity": rng.slots(NUMBERS),
        "item_total": rng.slots(NUMBERS),
    }


def _random_stored_shipment(rng: _RandomDataGenerator, awb: str) -> dict:
    return rng.texts("stored_shipments") | {
        "awb": awb,
        "reshipping": ["Reshipped", None, "Reshipped", "reshipped"][
            sum(awb.encode()) % 4
        ],
        "return_awb": rng.text([*AWBS, awb, "gone"]),
        "order_id": rng.text(ORDER_IDS),
        "phone": rng.text(PHONES[:2]),
        "date_shipped": rng.maybe(DAYS),
        "status": rng.text(STATUSES),
        "status_date": rng.maybe(DAYS),
        "attempts": rng.maybe([0, 1, 2]),
        "hub": rng.text(HUBS + LONG_HUBS),
        "shipment_type": rng.text(
            ["Outbound"] * 5 + ["Return Request", "Exchange Request"]
        ),
        "carrier": rng.maybe(["Bosta", "Aramex", ""]),
        **{
            name: rng.maybe(AMOUNTS)
            for name in ("cod_value", "flyers_cost", "shipping_cost")
        },
    }


def _random_warehouse_order(rng: _RandomDataGenerator, order_id: str) -> dict:
    scheduled_at = datetime.combine(rng.choice(DAYS), datetime.min.time()) + timedelta(
        hours=rng.choice([0, 10])
    )
    overrides = {
        "awb": rng.text(AWBS),
        "scheduled_at": rng.maybe([scheduled_at]),
        "status": rng.text(["Done", "Lost"]),
    }
    return rng.texts("warehouse_orders") | {"order_id": order_id, **overrides}
