"""DuckDB reference queries for the shipping results under default settings. They favor readability over speed."""

from cartwake.functions.sql import (
    collapsed,
    distinct_in_order,
    label,
    number,
    phone,
    parse_report_date,
    replace_whitespace,
    normalize_stored_key,
    tidied,
    trim_whitespace,
    null_if_blank,
)
from cartwake.schemas import CARRIER_FIELDS

FILE_CARRIER = """CASE
    WHEN starts_with(lower(file_name), 'mylerz') THEN 'Mylerz'
    WHEN starts_with(lower(file_name), 'shipmentstatusreport') THEN 'Aramex'
    WHEN starts_with(lower(file_name), 'orders_export') THEN 'Bosta'
END"""
ROUTED_ROWS = (
    f"(SELECT *, {FILE_CARRIER} AS carrier FROM carrier_rows WHERE carrier IS NOT NULL)"
)


def normalize_status_sql(raw_status: str) -> str:
    by_term = label("status", f"feed = carrier AND term = {raw_status}")
    by_label = label("status", f"feed = carrier AND label = {raw_status}")
    return f"coalesce({by_term}, {by_label}, 'In Progress')"


def _similar_pairs_sql(table: str) -> str:
    """Build the `spellings` and `alike` CTEs, finding similar pairs by trying every key alignment within the edit limit."""
    return f"""
    spellings AS (
        SELECT lower({tidied("hub")}) AS spelling, count(*) AS row_count FROM {table} WHERE spelling IS NOT NULL
        GROUP BY 1
    ),
    keyed AS (
        SELECT spelling, array_to_string(list_sort(string_split({collapsed("spelling")}, ' ')), ' ') AS key
        FROM spellings
    ),
    alignments(one, other, left_over, right_over, edits_left) AS (
        SELECT a.spelling, b.spelling, a.key, b.key, (length(a.key) + length(b.key)) // 10 AS edits
        FROM keyed a, keyed b
        WHERE abs(length(a.key) - length(b.key)) <= edits
        UNION
        SELECT one, other, left_over[1 + skip_left:], right_over[1 + skip_right:],
            edits_left - abs(skip_left - skip_right)
        FROM alignments, (VALUES (1, 1), (1, 0), (0, 1)) steps(skip_left, skip_right)
        WHERE IF(skip_left = skip_right, left_over[1] = right_over[1], edits_left > 0)
    ),
    alike AS (SELECT DISTINCT one, other FROM alignments WHERE left_over = '' AND right_over = '')
    """


def canonical_hubs_sql(table: str) -> str:
    return f"""
    WITH RECURSIVE {_similar_pairs_sql(table)}
    SELECT a.spelling, a.row_count, first(b.spelling ORDER BY b.row_count DESC, b.spelling DESC) AS canonical
    FROM spellings a JOIN alike ON one = a.spelling JOIN spellings b ON other = b.spelling
    GROUP BY ALL
    """


CANONICAL_CITIES = canonical_hubs_sql("carrier_rows")

CITY_CLUSTERS = f"""
WITH RECURSIVE {_similar_pairs_sql("carrier_rows")},
linked(one, other) AS (FROM alike UNION SELECT linked.one, alike.other
    FROM linked JOIN alike ON linked.other = alike.one)
SELECT one AS spelling, first(other ORDER BY row_count DESC, other DESC) AS canonical,
    count(*) AS cluster_spellings, sum(row_count)::BIGINT AS cluster_rows
FROM linked JOIN spellings ON other = spelling
GROUP BY one
"""

PHONES = rf"""
SELECT phone AS raw_phone, count(*) AS row_count, {phone("phone")} AS phone,
    IF(regexp_full_match(replace({trim_whitespace("phone")}, '+', ''), '20\p{{Nd}}{{10}}'), 'Valid', 'Invalid') AS validation
FROM (SELECT phone FROM carrier_rows UNION ALL SELECT phone FROM erp_orders)
WHERE phone IS NOT NULL
GROUP BY phone
"""


def repair_awb_sql(raw_awb: str) -> str:
    expanded = rf"""coalesce(
        floor(try_cast(nullif(regexp_extract({trim_whitespace(raw_awb)}, '^\d+(\.\d+)?[eE]\+\d+$'), '') AS DECIMAL(38,
            20)))::VARCHAR,
        {trim_whitespace(raw_awb)}
    )"""
    return null_if_blank(
        f"upper({replace_whitespace(rf"regexp_replace({expanded}, '\.0$', '')", '')})"
    )


REPAIRED_AWBS = f"""
SELECT *, coalesce(awb IN (SELECT awb FROM stored_shipments), false) AS is_stored
FROM (SELECT file_id, row_no, awb AS raw_awb, {repair_awb_sql("awb")} AS awb FROM carrier_rows)
"""


def _carrier_date_sql(cell: str, day_first: str) -> str:
    date_text = rf"regexp_replace({trim_whitespace(cell)}, '( |, |T)([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d)?$', '')"
    as_day_first = f"try_strptime(replace({date_text}, '-', '/'), '%d/%m/%Y')"
    as_month_first = f"try_strptime(replace({date_text}, '-', '/'), '%m/%d/%Y')"
    return rf"""CASE
        WHEN {number(cell)} >= 0 AND {number(cell)} < 100000 THEN DATE '1899-12-30' + floor({number(cell)})::INT
        WHEN regexp_full_match({date_text}, '\d{{4}}-\d\d?-\d\d?') THEN try_strptime({date_text}, '%Y-%m-%d')::DATE
        WHEN regexp_full_match({date_text}, '\d\d?(/\d\d?/|-\d\d?-)\d{{4}}')
            THEN coalesce(IF({day_first}, {as_day_first}, NULL), {as_month_first}, {as_day_first})::DATE
    END"""


_ARAMEX_DAY_FIRST = f"carrier = 'Aramex' AND regexp_full_match({trim_whitespace('status_date')}, '[0-9/]+')"

CARRIER_DATES = f"""
SELECT file_id, row_no, carrier,
    {_carrier_date_sql("date_shipped", "carrier = 'Mylerz'")} AS date_shipped,
    {_carrier_date_sql("status_date", f"carrier = 'Mylerz' OR {_ARAMEX_DAY_FIRST}")} AS status_date
FROM {ROUTED_ROWS}
"""

UNKNOWN_STATUSES = f"""
SELECT carrier, wording AS status, count(*) AS row_count, count(DISTINCT file_id) AS file_count
FROM (SELECT *, {tidied("status")} AS wording FROM {ROUTED_ROWS})
WHERE wording IS NOT NULL AND {label("status", "feed = carrier AND wording IN (term, label)")} IS NULL
GROUP BY ALL
"""

PROBLEM_REASONS = rf"""
WITH reasons AS (
    SELECT {tidied("problem_reason")} AS reason, count(*) AS row_count FROM carrier_rows WHERE reason IS NOT NULL
    GROUP BY 1
),
coded AS (SELECT *, regexp_extract(reason, '(^|[^\pL\pN_])([AU]\p{{Nd}}{{2}})($|[^\pL\pN_])', 2) AS code FROM reasons),
matched AS (
    SELECT *, {label("problem_code", "term = code")} AS by_code,
        {label("problem_word", "contains(lower(reason), term)")} AS by_word
    FROM coded
)
SELECT reason, row_count, coalesce(by_code, by_word, reason) AS category,
    CASE WHEN by_code IS NOT NULL THEN 'code' WHEN by_word IS NOT NULL THEN 'word' ELSE 'unmatched' END AS matched_by
FROM matched
"""

PRODUCT_LISTS = f"""
WITH described AS (SELECT file_id, row_no, {null_if_blank("product")} AS product FROM carrier_rows),
pieces AS (
    SELECT file_id, row_no, place, {trim_whitespace("raw")} AS piece
    FROM described, unnest(string_split(product, ',')) WITH ORDINALITY AS split(raw, place)
),
lists AS (
    SELECT file_id, row_no,
        list(coalesce({label("product_alias", "term = lower(piece)")}, piece) ORDER BY place) AS names
    FROM pieces WHERE piece != '' GROUP BY file_id, row_no
)
SELECT file_id, row_no,
    coalesce({label("product_alias", f"lower({collapsed('term')}) = lower({collapsed('product')})")},
        product) AS whole_name,
    array_to_string({distinct_in_order("names")}, ' , ') AS product_list
FROM described LEFT JOIN lists USING (file_id, row_no)
"""

_CLEAN_ROWS = f"""
WITH cells AS (
    SELECT file_id, row_no, carrier,
        {", ".join(f"{tidied(name)} AS {name}" for name in ("awb", "customer_name", "product", "hub", "order_type"))},
        {tidied("IF(carrier = 'Aramex', replace(return_awb, '.0', ''), return_awb)")} AS return_awb,
        {tidied("replace(replace(order_ref, '#', ''), IF(carrier = 'Bosta', 'myshop:', ''), '')")} AS order_id,
        {phone("phone")} AS phone,
        {normalize_status_sql(trim_whitespace("status"))} AS status,
        {tidied("problem_reason")} AS reason,
        trunc(coalesce({number("attempts")}, 0))::BIGINT AS attempts,
        coalesce({number("cod_value")}, 0)::DOUBLE AS cod_value
    FROM {ROUTED_ROWS}
)
SELECT file_id, row_no, awb, return_awb, order_id, customer_name, phone, date_shipped, status,
    IF(status = 'In Progress', DATE '2026-11-15', status_date) AS status_date,
    product, attempts, category AS problem_reason, IF(cod_value = 0, 'Paid', 'COD') AS payment_type, cod_value, hub,
    IF(status = 'Not Found' OR status IN ('In Progress', 'Order Created') AND attempts > 0, 'Failed Attempt',
        NULL) AS ndr,
    CASE
        WHEN carrier = 'Aramex'
            AND EXISTS (FROM cells leg WHERE leg.file_id = cells.file_id AND leg.return_awb = cells.awb)
            THEN 'Return Request'
        WHEN carrier = 'Bosta' AND order_type = 'CUSTOMER_RETURN_PICKUP' THEN 'Return Request'
        WHEN carrier = 'Bosta' AND order_type = 'EXCHANGE_return' THEN 'Exchange Request'
        ELSE 'Outbound'
    END AS shipment_type,
    carrier
FROM cells JOIN ({CARRIER_DATES}) USING (file_id, row_no, carrier) LEFT JOIN ({PROBLEM_REASONS}) USING (reason)
"""

MYLERZ_SHIPMENTS = f"SELECT * FROM ({_CLEAN_ROWS}) WHERE carrier = 'Mylerz'"
ARAMEX_SHIPMENTS = f"SELECT * FROM ({_CLEAN_ROWS}) WHERE carrier = 'Aramex'"
BOSTA_SHIPMENTS = f"SELECT * FROM ({_CLEAN_ROWS}) WHERE carrier = 'Bosta'"

UNIFIED_SHIPMENTS = f"""
SELECT shipment.* REPLACE ({tidied("regexp_replace(order_id, '(?i)^re_', '')")} AS order_id, canonical AS hub),
    IF(carrier = 'Bosta', 7, 0)::DOUBLE AS flyers_cost
FROM ({_CLEAN_ROWS}) shipment LEFT JOIN ({canonical_hubs_sql(ROUTED_ROWS)}) ON spelling = lower(hub)
"""

MERGED_SHIPMENTS = f"""
WITH keyed AS (SELECT * REPLACE ({normalize_stored_key("awb")} AS awb) FROM ({UNIFIED_SHIPMENTS})),
batch AS (
    SELECT DISTINCT ON (awb) * EXCLUDE (file_id, row_no) FROM keyed WHERE awb IS NOT NULL
    ORDER BY list_position(['Mylerz', 'Aramex', 'Bosta'], carrier) DESC, file_id DESC, row_no DESC
)
SELECT * FROM stored_shipments ANTI JOIN batch USING (awb)
UNION ALL BY NAME
SELECT batch.*, reshipping, shipping_cost::DOUBLE AS shipping_cost FROM batch LEFT JOIN stored_shipments USING (awb)
"""

FILE_ROUTES = rf"""
SELECT file_id, file_name, carrier,
    CASE WHEN NOT is_workbook THEN 'ignored' WHEN carrier IS NULL THEN 'unmatched' ELSE 'routed' END AS outcome
FROM (
    SELECT *, regexp_matches(lower(file_name), '\.xlsx?$') AS is_workbook,
        IF(is_workbook, {FILE_CARRIER}, NULL) AS carrier
    FROM export_files
)
WHERE starts_with(folder, 'shipping/') OR starts_with(folder, 'inbox/')
"""

_DATA_SHEETS = f"""
data_rows AS (
    SELECT *, {FILE_CARRIER} AS carrier FROM sheet_rows
    WHERE carrier IS NOT NULL AND IF(carrier = 'Aramex', sheet = 'Detailed Data', sheet_no = 1)
),
header_rows AS (
    SELECT file_id, sheet_no, coalesce(min(row_no) FILTER (
        carrier = 'Mylerz' AND row_no > 1 AND len([cell FOR cell IN cells IF cell ILIKE '%reference number%']) > 0
    ), 1) AS row_no
    FROM data_rows GROUP BY ALL
),
headers AS (
    SELECT file_id, sheet_no, carrier, row_no AS header_row,
        [replace({tidied("cell")}, chr(160), ' ') FOR cell IN coalesce(cells, [])] AS header
    FROM data_rows JOIN header_rows USING (file_id, sheet_no, row_no)
)
"""

_CELL_BY_HEADER = """cells[(
    SELECT min(list_position(header, term)) FROM lookup_rules
    WHERE rule_set = 'header' AND feed = carrier AND label = '{0}'
)] AS {0}"""

PROMOTED_SHEETS = f"""
WITH {_DATA_SHEETS},
below AS (
    SELECT * FROM data_rows JOIN headers USING (file_id, sheet_no, carrier)
    WHERE row_no > header_row
    WINDOW same_sheet AS (PARTITION BY file_id, sheet_no)
    QUALIFY header_row = 1 OR count(*) OVER same_sheet <= 2 OR row_number() OVER (same_sheet ORDER BY row_no DESC) > 2
)
SELECT file_id, sheet_no, row_no, carrier, {", ".join(map(_CELL_BY_HEADER.format, CARRIER_FIELDS))} FROM below
"""

SHEET_CHECKS = f"""
WITH {_DATA_SHEETS},
expected AS (
    SELECT feed AS carrier, list(DISTINCT term) AS terms, list(term) FILTER (label = 'awb') AS required
    FROM lookup_rules WHERE rule_set = 'header' GROUP BY feed
)
SELECT file_id, sheet_no, carrier, header_row,
    list_sort([term FOR term IN terms IF NOT list_contains(header, term)]) AS missing,
    list_sort([cell FOR cell IN list_distinct(header) IF NOT list_contains(terms, cell)]) AS unknown,
    list_has_any(header, required) AS accepted
FROM headers JOIN expected USING (carrier)
"""


def _published_cell_sql(header: str) -> str:
    return tidied(f"line.cells[list_position(top.cells, '{header}')]")


PUBLISHED_SHIPMENTS = f"""
WITH cells AS (
    SELECT file_id, sheet_no, line.row_no,
        {_published_cell_sql("AWB")} AS awb, {_published_cell_sql("Return AWB")} AS return_awb, {_published_cell_sql("OrderID")} AS order_id,
        {_published_cell_sql("Phone")} AS phone, {_published_cell_sql("Date Shipped")} AS date_shipped, {_published_cell_sql("Status")} AS status,
        {_published_cell_sql("Status Date")} AS status_date, {_published_cell_sql("Shipping Company")} AS carrier
    FROM sheet_rows line JOIN sheet_rows top USING (file_id, sheet_no, sheet)
    WHERE sheet = 'Shipping Companies' AND top.row_no = 1 AND line.row_no > 1
),
typed AS (
    SELECT * REPLACE (
        {repair_awb_sql("awb")} AS awb, {repair_awb_sql("return_awb")} AS return_awb,
        {parse_report_date("date_shipped")}::DATE AS date_shipped, {parse_report_date("status_date")}::DATE AS status_date
    ) FROM cells
)
SELECT * FROM typed WHERE date_shipped >= DATE '2025-12-01' OR status_date >= DATE '2025-12-01'
"""

RESTORED_AWBS = rf"""
WITH exported AS ({UNIFIED_SHIPMENTS}),
shortened AS (
    SELECT file_id, row_no, carrier, order_id, awb AS raw_awb, split_part(lower(awb), 'e+', 2)::INT + 1 AS width,
        replace(split_part(lower(awb), 'e+', 1), '.', '') AS digits
    FROM exported WHERE regexp_full_match(awb, '[1-9]\.?\d*[eE]\+\d+')
),
intact AS (
    SELECT * FROM (
        SELECT carrier, order_id, {normalize_stored_key("awb")} AS awb FROM exported
        UNION
        SELECT carrier, order_id, awb FROM stored_shipments
    ) WHERE regexp_full_match(awb, '[1-9]\d*')
),
tried AS (
    SELECT *, ('1' || repeat('0', length(awb) - length(digits)))::HUGEINT AS unit,
        length(digits) <= least(length(awb), width)
            AND (try_cast(awb AS HUGEINT) + unit // 2) // unit * unit = rpad(digits, width, '0')::HUGEINT AS fits
    FROM shortened LEFT JOIN intact USING (carrier, order_id)
)
SELECT file_id, row_no, carrier, order_id, raw_awb,
    IF(count(*) FILTER (fits) = 1, min(awb) FILTER (fits), NULL) AS awb, count(*) FILTER (fits) AS candidates
FROM tried GROUP BY ALL
"""

REOPENED_SHIPMENTS = f"""
WITH sightings AS (
    SELECT {normalize_stored_key("awb")} AS awb, list_position(['Mylerz', 'Aramex', 'Bosta'], carrier) AS turn,
        file_id, row_no, carrier, status
    FROM ({_CLEAN_ROWS})
    UNION ALL BY NAME
    SELECT awb, 0 AS turn, status FROM stored_shipments
),
marked AS (SELECT *, status IN ('Delivered', 'Returned', 'Exchanged', 'Lost') AS closed FROM sightings),
winners AS (SELECT DISTINCT ON (awb) * FROM marked ORDER BY turn DESC, file_id DESC, row_no DESC),
closings AS (SELECT DISTINCT ON (awb) * FROM marked WHERE closed ORDER BY turn DESC, file_id DESC, row_no DESC)
SELECT awb, winners.carrier, winners.file_id, winners.status,
    closings.status AS closed_status, closings.file_id AS closed_in_file_id
FROM winners JOIN closings USING (awb) WHERE NOT winners.closed
"""
