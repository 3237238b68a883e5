"""Builders for small test inputs. All names, addresses, phone numbers and corrupted texts are synthetic."""

import io
import json
import zipfile
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwake.schemas import TABLE_SCHEMAS

NOON = datetime(2026, 9, 1, 12)
MYLERZ_FILE = "Mylerz_1.xlsx"
ARAMEX_FILE = "ShipmentStatusReport_1.xlsx"
BOSTA_FILE = "orders_export_1.xlsx"
TRANSFER_FILE = "Transfer (stock.picking).xlsx"
SALES_FILE = "Sales Order (sale.order).xlsx"


def _rules(
    rule_set: str, feed: str, match_kind: str, labels: dict[str, str], **conditions: str
) -> list[dict]:
    return [
        {
            "rule_set": rule_set,
            "feed": feed,
            "match_kind": match_kind,
            "term": term,
            "label": label,
            **conditions,
        }
        for term, label in labels.items()
    ]


_BACKFILL_HEADERS = {
    "AWB": "awb",
    "Status": "status",
    "Date Shipped": "date_shipped",
    "Number Of attempts": "attempts",
    "COD Value": "cod_value",
    "Reshipping - New": "reshipping",
}
_RULES_BY_PRIORITY = [
    *_rules(
        "status", "Mylerz", "equals", {"Delivered": "Delivered", "Undelivered": "OFR"}
    ),
    *_rules(
        "status",
        "Aramex",
        "equals",
        {"Paid": "Delivered", "Data Received": "Order Created", "Lost": "Lost"},
    ),
    *_rules(
        "status",
        "Bosta",
        "equals",
        {"Delivered": "Delivered", "Not Found": "Not Found"},
    ),
    *_rules("status", "Bosta", "equals", {"On hold": "In Progress"}),
    *_rules(
        "header",
        "Mylerz",
        "equals",
        {"Tracking Number": "awb", "Reference Number": "order_ref"},
    ),
    *_rules("header", "Mylerz", "equals", {"Status": "status"}),
    *_rules(
        "header",
        "Aramex",
        "equals",
        {"AWB": "awb", "Status": "status", "Destination City": "hub"},
    ),
    *_rules(
        "header",
        "Bosta",
        "equals",
        {"Tracking Number": "awb", "Delivery State": "status", "Type": "order_type"},
    ),
    *_rules("header", "Backfill", "equals", _BACKFILL_HEADERS),
    *_rules(
        "problem_code", "any", "equals", {"A04": "Wrong Address", "U13": "No Answer"}
    ),
    *_rules(
        "problem_word",
        "any",
        "contains",
        {"refused": "Refused", "no answer": "No Answer"},
    ),
    *_rules("problem_word", "any", "contains", {"address not clear": "Wrong Address"}),
    *_rules("payment", "any", "contains", {"cash": "COD", "نقدي": "COD"}),
    *_rules(
        "payment",
        "any",
        "contains",
        {"card": "Paid - Credit card"},
        not_term="native checkout",
    ),
    *_rules("payment", "any", "contains", {"pre": "Paid - Pre-Paid"}, and_term="paid"),
    *_rules("payment", "any", "contains", {"paymob": "Paid - Paymob"}),
    *_rules(
        "confirmation",
        "any",
        "contains",
        {"order confirmed": "Confirmed", "no answer": "No Answer"},
    ),
    *_rules(
        "confirmation",
        "any",
        "contains",
        {"arcade": "Pickup Arcade"},
        and_term="pickup",
    ),
    *_rules("confirmation", "any", "equals", {"test": "Test"}),
    *_rules("confirmation", "any", "contains", {"pos": "POS"}),
    *_rules("courier", "any", "contains", {"bosta": "Bosta", "aramex": "Aramex"}),
    *_rules("branch", "any", "equals", {"100": "Main Depot"}),
    *_rules(
        "sku", "any", "equals", {"K1": "Kettle", "L2": "Lamp", "K1+X9": "Starter Set"}
    ),
    *_rules(
        "product_alias",
        "any",
        "equals",
        {"kett": "Kettle", "غلاية": "Kettle", "desk  lamp": "Lamp"},
    ),
    *_rules(
        "product_alias",
        "any",
        "equals",
        {"kett": "Old Kettle", "desk lamp": "Desk Lamp"},
    ),
]
# Stored in reverse order so that priority can only come from `rule_id`.
RULES = [
    {"rule_id": rule_id, **rule} for rule_id, rule in enumerate(_RULES_BY_PRIORITY, 1)
][::-1]

SHEET_HEADERS = {
    "transfer": {
        "Source Document": "source_document",
        "Scheduled Date": "scheduled_date",
    }
    | {"Product": "product", "Qty": "quantity", "Paid": "online_payment"},
    "sale": {
        "Order Reference": "order_reference",
        "Order Date": "order_date",
        "Phone": "phone",
    },
    "Shopify Data": {
        "OrderID": "order_id",
        "Created Date": "created_date",
        "Final Order Price": "final_price",
    },
    "Warehouse Shipping": {"OrderID": "order_id", "Date": "report_date", "AWB": "awb"}
    | {
        "Transit Days": "transit_days",
        "Escalation - OPS": "escalation",
        "Return Date": "return_date",
    },
    "review": {"Source Document": "entry", "Revision Completed": "note"},
}
HEADER_RULES = [
    {"rule_id": rule_id, "feed": feed, "term": term, "label": label}
    for rule_id, (feed, term, label) in enumerate(
        (feed, *header)
        for feed, headers in SHEET_HEADERS.items()
        for header in headers.items()
    )
]


def make_arrow_table(schema: str | StructType, rows: Sequence[dict]) -> pa.Table:
    schema = TABLE_SCHEMAS[schema] if isinstance(schema, str) else schema
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_table_df(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Build a DataFrame with the declared schema of `table`; omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(table, rows), TABLE_SCHEMAS[table])


def make_df(spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    named_rows = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(schema, named_rows), schema)


def make_file_rows(*rows: dict, file_id: int = 1, **common_fields) -> list[dict]:
    """Add a shared `file_id` and a sequential `row_no` to `rows`."""
    return [
        {"file_id": file_id, "row_no": row_no, **common_fields, **row}
        for row_no, row in enumerate(rows, 1)
    ]


def make_sheet_grid(*sheets: tuple[str, Sequence[list | None]]) -> list[dict]:
    """Build cell grid records from (sheet name, rows) pairs, with one file per sheet."""
    return [
        {
            "file_id": file_id,
            "sheet_no": 1,
            "row_no": row_no,
            "sheet": name,
            "cells": cells,
        }
        for file_id, (name, rows) in enumerate(sheets, 1)
        for row_no, cells in enumerate(rows, 1)
        if cells is not None
    ]


def version(version_id: int, order_name: str, **fields) -> dict:
    timestamps = {"landed_at": NOON, "created_at": NOON, "updated_at": NOON}
    return {"version_id": version_id, "order_name": order_name, **timestamps, **fields}


def listed(file_id: int, file_name: str, **fields) -> dict:
    return {
        "file_id": file_id,
        "file_name": file_name,
        "folder": "inbox/a",
        "modified_at": NOON,
        **fields,
    }


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Append a Parquet file to each named table in `folder`."""
    for name, rows in tables.items():
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_expression_results(
    spark: SparkSession, expression: Column, schema_ddl: str, cases: Sequence[tuple]
) -> None:
    """Check `expression` against `cases`, each holding input values for `schema_ddl` and then the expected value."""
    input_df = make_df(spark, schema_ddl, [case[:-1] for case in cases])
    results = [row[0] for row in input_df.select(expression).collect()]
    assert [
        (*case[:-1], result) for case, result in zip(cases, results, strict=True)
    ] == list(cases)


def make_page_body(
    *nodes: dict, has_next_page: bool | None = False, **extra_fields
) -> str:
    orders = {
        "pageInfo": {"hasNextPage": has_next_page},
        "edges": [{"node": node} for node in nodes],
    }
    return json.dumps({**extra_fields, "data": {"orders": orders}})


def page(page_id: int, body: str | None, **fields) -> dict:
    fetch_metadata = {
        "poll_id": page_id,
        "page_no": 1,
        "fetched_at": NOON,
        "http_status": 200,
    }
    return {"page_id": page_id, "body": body, **fetch_metadata, **fields}


def make_order_node(order: dict) -> dict:
    """Convert an order version to an API response node."""

    def format_timestamp(value: datetime | None) -> str | None:
        return value and value.isoformat() + "Z"

    def make_money(amount: str | None) -> dict | None:
        return None if amount is None else {"shopMoney": {"amount": amount}}

    def make_line_item_edge(line: dict) -> dict:
        renamed_fields = {
            "currentQuantity": line.get("current_quantity"),
            "originalUnitPriceSet": make_money(line.get("unit_price")),
            "product": {"productType": line.get("product_type")},
        }
        return {
            "node": {
                name: line.get(name) for name in ("name", "title", "sku", "quantity")
            }
            | renamed_fields
        }

    def make_fulfillment(entry: dict) -> dict:
        location = {"id": entry.get("location_id")}
        return {
            "createdAt": format_timestamp(entry.get("created_at")),
            "trackingInfo": entry.get("tracking"),
            "location": location,
        }

    return {
        "name": order["order_name"],
        "createdAt": format_timestamp(order.get("created_at")),
        "updatedAt": format_timestamp(order.get("updated_at")),
        "cancelledAt": format_timestamp(order.get("cancelled_at")),
        "displayFulfillmentStatus": order.get("fulfillment_status"),
        "displayFinancialStatus": order.get("financial_status"),
        "sourceName": order.get("source_name"),
        "paymentGatewayNames": order.get("gateways"),
        "discountCodes": order.get("discount_codes"),
        "tags": order.get("tags"),
        "shippingAddress": order.get("shipping_address"),
        "billingAddress": order.get("billing_address"),
        "subtotalPriceSet": make_money(order.get("subtotal_price")),
        "totalPriceSet": make_money(order.get("total_price")),
        "totalShippingPriceSet": make_money(order.get("shipping_price")),
        "totalDiscountsSet": make_money(order.get("total_discounts")),
        "currentTotalDiscountsSet": make_money(order.get("current_discounts")),
        "lineItems": {
            "edges": [
                make_line_item_edge(line or {})
                for line in order.get("line_items") or []
            ]
        },
        "fulfillments": [
            make_fulfillment(entry or {}) for entry in order.get("fulfillments") or []
        ],
    }


_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_workbook(
    sheets: dict[str, Sequence[Sequence] | str], inline: bool = False
) -> bytes:
    """Build an `.xlsx` file with deliberately corrupt styles. Each sheet is given as rows of cells or raw row XML."""
    shared_strings: list[str] = []

    def render_cell(value, address: str) -> str:
        if value is None:
            return ""
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if inline:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(values: Sequence, row_no: int) -> str:
        cells = (
            render_cell(value, f"{chr(ord('A') + col_index)}{row_no}")
            for col_index, value in enumerate(values)
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        sheet_entries = []
        relationships = [
            f'<Relationship Id="s" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="sharedStrings.xml"/>'
        ]
        for index, (name, rows) in enumerate(sheets.items()):
            # Parts are numbered in reverse so that sheet order can only be resolved through the relationships.
            part = f"worksheets/sheet{len(sheets) - index}.xml"
            data = (
                rows
                if isinstance(rows, str)
                else "".join(render_row(values, n) for n, values in enumerate(rows, 1))
            )
            archive.writestr(
                f"xl/{part}",
                f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{data}</sheetData></worksheet>",
            )
            sheet_entries.append(f'<sheet name="{name}" r:id="r{index}"/>')
            relationships.append(
                f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="{part}"/>'
            )
        workbook_xml = f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{"".join(sheet_entries)}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{''.join(relationships)}</Relationships>",
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            f"<sst {_SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>",
        )
        archive.writestr("xl/styles.xml", '<styleSheet><color rgb="not a colour"')
    return buffer.getvalue()
