"""Explicit schemas for the landed feeds and stored tables. Schemas are never inferred from the data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
# Timestamps are timezone-naive: they are UTC unless a column is documented as local time.
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(12, 2)


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def texts(field_names: str) -> dict[str, DataType]:
    """Return string fields for `build_struct` from space-separated field names."""
    return dict.fromkeys(field_names.split(), STRING)


ADDRESS = build_struct(
    **texts("name phone province country address1 address2 city zip")
)
TRACKING = ArrayType(build_struct(number=STRING, company=STRING))

ORDER_VERSIONS = build_struct(
    version_id=LONG,
    landed_at=TIMESTAMP_NTZ,
    order_name=STRING,
    created_at=TIMESTAMP_NTZ,
    updated_at=TIMESTAMP_NTZ,
    cancelled_at=TIMESTAMP_NTZ,
    **texts("fulfillment_status financial_status source_name"),
    gateways=STRING_ARRAY,
    discount_codes=STRING_ARRAY,
    tags=STRING_ARRAY,
    shipping_address=ADDRESS,
    billing_address=ADDRESS,
    **texts(
        "subtotal_price total_price shipping_price total_discounts current_discounts"
    ),
    line_items=ArrayType(
        build_struct(
            **texts("name title sku"),
            quantity=LONG,
            current_quantity=LONG,
            **texts("unit_price discounted_total product_type"),
        )
    ),
    fulfillments=ArrayType(
        build_struct(created_at=TIMESTAMP_NTZ, tracking=TRACKING, location_id=STRING)
    ),
)

ORDER_PAGES = build_struct(
    page_id=LONG,
    poll_id=LONG,
    page_no=INT,
    fetched_at=TIMESTAMP_NTZ,
    http_status=INT,
    body=STRING,
)

EXPORT_FILES = build_struct(
    file_id=LONG,
    folder=STRING,
    file_name=STRING,
    modified_at=TIMESTAMP_NTZ,
    content=BinaryType(),
)

SHEET_ROWS = build_struct(
    file_id=LONG,
    sheet_no=INT,
    row_no=LONG,
    file_name=STRING,
    sheet=STRING,
    cells=STRING_ARRAY,
)

CARRIER_FIELDS = texts(
    "awb return_awb order_ref customer_name phone date_shipped status status_date product attempts "
    "problem_reason cod_value hub order_type"
)
CARRIER_ROWS = build_struct(
    file_id=LONG, row_no=LONG, file_name=STRING, **CARRIER_FIELDS
)

TRANSFER_FIELDS = texts(
    "source_document reference scheduled_date priority customer address source_location destination_location "
    "city customer_street status batch_transfer payment_type order_count invoiced online_payment net_price "
    "product quantity pricelist_item order_status price_excl_tax price_incl_tax"
)
TRANSFER_LINES = build_struct(file_id=LONG, row_no=LONG, **TRANSFER_FIELDS)

SALES_FIELDS = texts("order_reference order_date customer phone complete_address total")
ERP_ORDERS = build_struct(file_id=LONG, row_no=LONG, **SALES_FIELDS)

REPORT_NOTES = build_struct(note_id=LONG, **texts("sheet entry quantity note"))

LOOKUP_RULES = build_struct(
    rule_id=LONG, **texts("rule_set feed match_kind term and_term not_term label")
)

HEADER_RULES = build_struct(rule_id=LONG, **texts("feed term label"))

STORED_ORDERS = build_struct(
    order_id=STRING,
    created_date=DATE,
    **texts("week_name created_day created_hour"),
    updated_at=TIMESTAMP_NTZ,
    discount_code=STRING,
    discount_amount=MONEY,
    final_price=MONEY,
    fulfillment_status=STRING,
    fulfilled_date=DATE,
    fulfillment_hour=STRING,
    fulfillment_days=LONG,
    **texts(
        "customer_name phone city carrier confirmation branch payment payment_status source_name"
    ),
    is_bundle=BOOLEAN,
    **texts("product_type awb sku product quantity item_total"),
)

STORED_SHIPMENTS = build_struct(
    **texts("awb return_awb order_id customer_name phone"),
    date_shipped=DATE,
    status=STRING,
    status_date=DATE,
    product=STRING,
    attempts=LONG,
    **texts("problem_reason payment_type"),
    cod_value=MONEY,
    **texts("hub ndr shipment_type carrier reshipping"),
    flyers_cost=MONEY,
    shipping_cost=MONEY,
)

WAREHOUSE_ORDERS = build_struct(
    order_id=STRING,
    scheduled_at=TIMESTAMP_NTZ,
    **texts(
        "awb payment_type customer city status product quantity priority address source_location batch_transfer "
        "pricelist_item order_status order_count invoiced online_payment price_excl_tax price_incl_tax net_price"
    ),
)

DELIVERIES = build_struct(
    report_date=DATE,
    **texts("awb return_awb order_id"),
    date_shipped=DATE,
    status=STRING,
    status_date=DATE,
    shipping_cost=MONEY,
    transit_days=LONG,
    **texts("delivery_class phone quantity product"),
    attempts=LONG,
    **texts("problem_reason payment_type ndr"),
    cod_value=MONEY,
    **texts(
        "carrier shipment_type data_source order_status order_count invoiced online_payment price_excl_tax "
        "price_incl_tax net_price city"
    ),
)

FEED_SCHEMAS = {
    "order_versions": ORDER_VERSIONS,
    "order_pages": ORDER_PAGES,
    "export_files": EXPORT_FILES,
    "sheet_rows": SHEET_ROWS,
    "carrier_rows": CARRIER_ROWS,
    "transfer_lines": TRANSFER_LINES,
    "erp_orders": ERP_ORDERS,
    "report_notes": REPORT_NOTES,
    "lookup_rules": LOOKUP_RULES,
    "office_files": EXPORT_FILES,
    "published_sheets": SHEET_ROWS,
    "header_rules": HEADER_RULES,
}
STORED_TABLE_SCHEMAS = {
    "stored_orders": STORED_ORDERS,
    "stored_shipments": STORED_SHIPMENTS,
    "warehouse_orders": WAREHOUSE_ORDERS,
}
TABLE_KEYS = {
    "stored_orders": "order_id",
    "stored_shipments": "awb",
    "warehouse_orders": "order_id",
}
TABLE_SCHEMAS = FEED_SCHEMAS | STORED_TABLE_SCHEMAS

# Sort key for rows read from files: earlier files first, then row number within the file.
ROW_ORDER = ("file_id", "row_no")
