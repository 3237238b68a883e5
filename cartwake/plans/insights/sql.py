"""DuckDB SQL reference queries for the reports under the default settings. They favor readability over performance."""

from cartwake.functions.sql import (
    collapsed,
    is_not_blank,
    members,
    number,
    phone,
    normalize_stored_key,
    tidied,
    null_if_blank,
)
from cartwake.plans.deliveries.sql import DELIVERIES
from cartwake.plans.shipping.sql import PROBLEM_REASONS, ROUTED_ROWS, canonical_hubs_sql
from cartwake.plans.storefront.sql import CURRENT_ORDERS

_NOT_CANCELLED = "fulfillment_status IS DISTINCT FROM 'cancelled'"
_SALES = f"""(
    SELECT *, date_trunc('month', created_date)::DATE AS month FROM stored_orders
    WHERE month IS NOT NULL AND {_NOT_CANCELLED}
)"""
_CLOSED = "coalesce(status IN ('Delivered', 'Returned', 'Exchanged', 'Lost'), false)"
_OUTBOUND = "(SELECT * FROM stored_shipments WHERE shipment_type = 'Outbound')"

CARRIER_SCORECARD = f"""
SELECT carrier, date_trunc('month', report_date)::DATE AS month, count(*) AS parcels,
    count(*) FILTER (status = 'Delivered') AS delivered, count(*) FILTER (status = 'Returned') AS returned,
    count(*) FILTER (status = 'Lost') AS lost, count(*) FILTER (delivery_class = 'On Time') AS on_time,
    count(*) FILTER (delivery_class = 'Delayed') AS delayed, count(ndr) AS failed_attempts,
    on_time / nullif(on_time + delayed, 0) AS on_time_rate,
    avg(transit_days) FILTER (status = 'Delivered') AS mean_transit_days, sum(shipping_cost) AS shipping_cost
FROM ({DELIVERIES}) GROUP BY 1, 2
"""

HUB_PERFORMANCE = f"""
SELECT *, delivered / parcels AS delivery_rate,
    rank() OVER (PARTITION BY hub ORDER BY delivered / parcels DESC) AS place
FROM (
    SELECT canonical AS hub, carrier, count(*) AS parcels, count(*) FILTER (status = 'Delivered') AS delivered,
        count(*) FILTER (status = 'Delivered' AND status_date - date_shipped <= 3) AS on_time
    FROM {_OUTBOUND} JOIN ({canonical_hubs_sql("stored_shipments")}) ON spelling = lower({tidied("hub")})
    WHERE status IN ('Delivered', 'Returned', 'Lost') AND carrier IS NOT NULL
    GROUP BY canonical, carrier
)
"""

FAILURE_RANKING = f"""
WITH last_reports AS (
    SELECT DISTINCT ON (carrier, parcel) carrier, {normalize_stored_key("awb")} AS parcel, {tidied("problem_reason")} AS reason
    FROM {ROUTED_ROWS} WHERE parcel IS NOT NULL AND reason IS NOT NULL ORDER BY file_id DESC, row_no DESC
)
SELECT carrier, category, count(*) AS parcels, count(*) / sum(count(*)) OVER (PARTITION BY carrier) AS share,
    rank() OVER (PARTITION BY carrier ORDER BY count(*) DESC) AS place
FROM last_reports JOIN ({PROBLEM_REASONS}) USING (reason) GROUP BY carrier, category
"""

OVERDUE_PARCELS = f"""
SELECT *, row_number() OVER (PARTITION BY carrier ORDER BY days_over DESC, cod_value DESC NULLS LAST, awb)
    AS queue_position
FROM (
    SELECT awb, carrier, order_id, status, problem_reason, phone, cod_value::DOUBLE AS cod_value,
        DATE '2026-08-03' - date_shipped AS age_days,
        age_days - CASE shipment_type WHEN 'Outbound' THEN 3 WHEN 'Exchange Request' THEN 4 END AS days_over
    FROM stored_shipments WHERE NOT {_CLOSED} AND days_over > 0
)
"""

DAILY_BACKLOG = f"""
WITH days AS (
    SELECT DISTINCT carrier, DATE '2026-01-01' + step::INT AS day
    FROM stored_shipments, generate_series(0, DATE '2026-08-03' - DATE '2026-01-01') steps(step)
    WHERE carrier IS NOT NULL
),
spans AS (SELECT *, IF({_CLOSED}, status_date, DATE '9999-01-01') AS closed_on FROM stored_shipments)
SELECT days.carrier, day, count(awb) AS open_parcels, count(*) FILTER (day - date_shipped > 3) AS overdue,
    coalesce(sum(cod_value), 0)::DOUBLE AS open_cod
FROM days LEFT JOIN spans ON days.carrier = spans.carrier AND date_shipped <= day AND closed_on > day
GROUP BY ALL
"""

STATUS_HISTORY = f"""
WITH sightings AS (
    SELECT {normalize_stored_key("awb")} AS awb, {tidied("status")} AS status, modified_at, file_id, row_no
    FROM carrier_rows JOIN export_files USING (file_id)
),
marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER (PARTITION BY awb ORDER BY modified_at, file_id, row_no)
        AS starts
    FROM sightings WHERE awb IS NOT NULL AND status IS NOT NULL
),
stepped AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY awb ORDER BY modified_at, file_id, row_no) AS step
    FROM marked)
SELECT awb, step, status, min(modified_at) AS valid_from,
    lead(min(modified_at)) OVER (PARTITION BY awb ORDER BY step) AS valid_to, count(*) AS sightings
FROM stepped GROUP BY awb, step, status
"""

SHIPMENT_CHAINS = f"""
WITH RECURSIVE links AS (
    SELECT awb, {tidied("return_awb")} AS leg FROM stored_shipments WHERE leg IN (SELECT awb FROM stored_shipments)
),
reached(origin, awb) AS (
    SELECT awb, awb FROM stored_shipments UNION SELECT origin, leg FROM reached JOIN links USING (awb)
),
ends AS (
    SELECT origin, min(awb) FILTER (leg IS NULL) AS final_awb, count(*) - 1 AS steps
    FROM reached LEFT JOIN links USING (awb) GROUP BY origin
)
SELECT origin AS awb, final_awb, status AS final_status, IF(final_awb IS NULL, NULL, steps) AS hops,
    final_awb IS NULL AS loops
FROM ends LEFT JOIN stored_shipments ON final_awb = stored_shipments.awb
"""

COD_POSITION = f"""
SELECT * REPLACE (collected::DOUBLE AS collected, outstanding::DOUBLE AS outstanding),
    (sum(collected) OVER so_far)::DOUBLE AS running_collected,
    (sum(outstanding) OVER so_far)::DOUBLE AS running_outstanding
FROM (
    SELECT carrier, date_shipped, count(*) AS parcels,
        sum(IF(status IN ('Delivered', 'Exchanged'), cod_value, 0)) AS collected,
        sum(IF(status IN ('Returned', 'Lost'), cod_value, 0))::DOUBLE AS forfeited,
        sum(IF({_CLOSED}, 0, cod_value)) AS outstanding
    FROM stored_shipments WHERE cod_value > 0 AND date_shipped IS NOT NULL GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY carrier ORDER BY date_shipped)
"""

COD_MISMATCHES = f"""
SELECT order_id, parcels, expected::DOUBLE AS expected, collected::DOUBLE AS collected,
    (collected - expected)::DOUBLE AS difference,
    CASE WHEN expected = 0 THEN 'nothing_due' WHEN collected = 0 THEN 'not_collected'
        WHEN collected > expected THEN 'over' ELSE 'under' END AS kind
FROM (
    SELECT order_id, IF(coalesce(payment, 'COD') = 'COD', final_price, 0) AS expected, count(*) AS parcels,
        sum(coalesce(cod_value, 0)) AS collected
    FROM stored_orders JOIN {_OUTBOUND} USING (order_id) WHERE status = 'Delivered' AND final_price IS NOT NULL
    GROUP BY ALL
)
WHERE expected != collected
"""

ORDER_MATCHES = f"""
SELECT order_id, sale.order_id IS NOT NULL AS in_storefront, pick.order_id IS NOT NULL AS in_warehouse,
    coalesce(len(statuses), 0) AS parcels,
    CASE WHEN NOT in_storefront THEN 'not_in_storefront'
        WHEN fulfillment_status = 'cancelled'
            THEN IF(list_contains(statuses, 'Delivered'), 'cancelled_but_delivered', 'cancelled')
        WHEN NOT in_warehouse THEN 'not_in_warehouse'
        WHEN parcels = 0 AND coalesce(source_name, '') NOT IN ('pos', 'shopify_pos') THEN 'not_shipped'
        ELSE 'matched' END AS finding
FROM stored_orders sale FULL JOIN warehouse_orders pick USING (order_id)
    FULL JOIN (SELECT order_id, list(status) AS statuses FROM stored_shipments GROUP BY 1) USING (order_id)
WHERE {is_not_blank("order_id")}
"""

ORDER_FUNNEL = f"""
SELECT confirmation, IF(coalesce(payment, 'COD') = 'COD', 'COD', 'Paid') AS payment_kind, count(*) AS placed,
    count(*) FILTER (order_id IN (SELECT order_id FROM warehouse_orders)) AS picked, count(statuses) AS shipped,
    count(*) FILTER (list_contains(statuses, 'Delivered')) AS delivered,
    count(*) FILTER (list_contains(statuses, 'Returned') AND NOT list_contains(statuses, 'Delivered')) AS returned,
    coalesce(sum(final_price) FILTER (list_contains(statuses, 'Delivered')), 0)::DOUBLE AS delivered_value
FROM stored_orders LEFT JOIN (SELECT order_id, list(status) AS statuses FROM {_OUTBOUND} GROUP BY 1) USING (order_id)
GROUP BY 1, 2
"""

REPEAT_ORDERS = f"""
SELECT order_id, lag(order_id) OVER line AS previous_order_id, phone, basket,
    created_date - lag(created_date) OVER line AS gap_days
FROM (SELECT *, array_to_string({members("sku")}, ', ') AS basket FROM {_SALES})
WHERE {is_not_blank("phone")} AND basket != ''
WINDOW line AS (PARTITION BY phone, basket ORDER BY created_date, order_id)
QUALIFY gap_days <= 1
"""

REVENUE_ROLLUP = f"""
SELECT (3 - bit_count(grouping(month, city, source_name)))::INT AS depth, month, city, source_name,
    count(*) AS order_count,
    coalesce(sum(final_price), 0)::DOUBLE AS revenue, coalesce(sum(discount_amount), 0)::DOUBLE AS discounts,
    sum(final_price)::DOUBLE / count(final_price) AS mean_order_value
FROM {_SALES} GROUP BY ROLLUP (month, city, source_name)
"""

DISCOUNT_CODES = f"""
WITH firsts AS (
    SELECT DISTINCT ON (phone) order_id FROM stored_orders WHERE {is_not_blank("phone")} AND created_date IS NOT NULL
    ORDER BY created_date, order_id
)
SELECT upper({tidied("discount_code")}) AS discount_code, count(*) AS order_count,
    count(DISTINCT {null_if_blank("phone")}) AS customers, count(*) FILTER (NOT ({_NOT_CANCELLED})) AS cancelled,
    count(*) FILTER (order_id IN (FROM firsts)) AS first_orders,
    coalesce(sum(final_price) FILTER ({_NOT_CANCELLED}), 0)::DOUBLE AS revenue,
    coalesce(sum(discount_amount) FILTER ({_NOT_CANCELLED}), 0)::DOUBLE AS discounts
FROM stored_orders GROUP BY 1
"""

BRANCH_SPEED = """
WITH done AS (SELECT * FROM stored_orders WHERE fulfilled_date IS NOT NULL AND fulfillment_days IS NOT NULL),
days AS (
    SELECT branch, fulfilled_date, count(*) AS order_count, count(*) FILTER (fulfillment_days = 0) AS within_a_day,
        max(fulfillment_days) AS max_days
    FROM done GROUP BY ALL
)
SELECT days.*, count(*) AS week_orders, avg(fulfillment_days) AS week_mean_days
FROM days JOIN done
    ON days.branch IS NOT DISTINCT FROM done.branch AND days.fulfilled_date - done.fulfilled_date BETWEEN 0 AND 6
GROUP BY ALL
"""

SALES_LINES = f"""
SELECT month, created_date, {tidied("piece")} AS sku,
    coalesce({number("string_split(quantity, ',')[slot]")}, 0) AS units,
    coalesce({number("string_split(item_total, ',')[slot]")}, 0) AS revenue
FROM {_SALES}, unnest(string_split(sku, ',')) WITH ORDINALITY AS slots(piece, slot) WHERE {is_not_blank("piece")}
"""

TOP_PRODUCTS = f"""
SELECT month, row_number() OVER (PARTITION BY month ORDER BY sum(revenue) DESC, sku) AS place, sku,
    sum(units)::DOUBLE AS units, sum(revenue)::DOUBLE AS revenue,
    sum(revenue)::DOUBLE / nullif(sum(sum(revenue)) OVER (PARTITION BY month), 0) AS share
FROM ({SALES_LINES}) GROUP BY month, sku QUALIFY place <= 10
"""

RETURN_RATES = f"""
WITH outcomes AS (
    SELECT DISTINCT ON (order_id) order_id, status, problem_reason FROM {_OUTBOUND}
    WHERE status IN ('Delivered', 'Returned')
    ORDER BY date_shipped DESC NULLS LAST, awb DESC
),
sold AS (SELECT unnest({members("sku")}) AS sku, status, problem_reason
    FROM stored_orders JOIN outcomes USING (order_id)),
reasons AS (
    SELECT DISTINCT ON (sku) sku, problem_reason AS top_reason FROM sold
    WHERE status = 'Returned' AND {is_not_blank("problem_reason")}
    GROUP BY sku, problem_reason ORDER BY count(*) DESC, problem_reason
)
SELECT sku, count(*) AS order_count, count(*) FILTER (status = 'Returned') AS returned,
    returned / order_count AS return_rate,
    top_reason
FROM sold LEFT JOIN reasons USING (sku) GROUP BY sku, top_reason
"""

PRODUCT_PAIRS = f"""
WITH sold AS (SELECT order_id, unnest({members("sku")}) AS sku FROM stored_orders WHERE {_NOT_CANCELLED}),
counted AS (SELECT *, count(*) OVER (PARTITION BY sku) AS orders FROM sold)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS together, a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM sold) / (a.orders * b.orders) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.orders, b.orders HAVING count(*) >= 3
"""

HOUSEHOLDS = f"""
WITH RECURSIVE contacts AS (
    SELECT order_id, {phone("address.phone")} AS phone, lower({collapsed("address.address1")}) AS street,
        lower({collapsed("address.city")}) AS town
    FROM {CURRENT_ORDERS}, unnest([shipping_address, billing_address]) addresses(address) WHERE phone IS NOT NULL
),
links AS (
    SELECT a.phone AS one, b.phone AS other FROM contacts a JOIN contacts b USING (order_id)
    UNION
    SELECT a.phone, b.phone
    FROM (SELECT DISTINCT phone, street, town FROM contacts) a JOIN contacts b USING (street, town)
),
linked(one, other)
    AS (FROM links UNION SELECT linked.one, links.other FROM linked JOIN links ON linked.other = links.one),
homes AS (SELECT one AS phone, min(other) AS household FROM linked GROUP BY one)
SELECT * FROM homes JOIN (
    SELECT household, count(DISTINCT phone) AS phones, count(DISTINCT order_id) AS order_count
    FROM homes JOIN contacts USING (phone) GROUP BY household
) USING (household)
"""

RETURN_HISTORY = f"""
SELECT sale.order_id, count(*) FILTER (status = 'Delivered') AS prior_delivered,
    count(*) FILTER (status = 'Returned') AS prior_returned,
    max(status_date) FILTER (status = 'Returned') AS last_return_date,
    prior_returned / nullif(prior_delivered + prior_returned, 0) AS return_share
FROM stored_orders sale LEFT JOIN {_OUTBOUND} parcel
    ON {null_if_blank("sale.phone")} = parcel.phone AND status_date < created_date
GROUP BY sale.order_id
"""

COHORTS = f"""
WITH bought AS (SELECT *, min(month) OVER (PARTITION BY phone) AS cohort FROM {_SALES} WHERE {is_not_blank("phone")}),
sizes AS (SELECT cohort, count(DISTINCT phone) AS founders FROM bought GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month) AS months_since, count(DISTINCT phone) AS customers,
    count(*) AS order_count,
    coalesce(sum(final_price), 0)::DOUBLE AS revenue, customers / min(founders) AS retention
FROM bought JOIN sizes USING (cohort) GROUP BY 1, 2
"""

CATALOGUE_GAPS = f"""
WITH used AS (
    SELECT 'sku' AS rule_set, {tidied("piece")} AS term
    FROM {CURRENT_ORDERS}, unnest(line_items) items(item), unnest(string_split(item.sku, '+')) pieces(piece)
    UNION ALL
    SELECT 'branch',
        string_split([entry.location_id FOR entry IN fulfillments IF {is_not_blank("entry.location_id")}][-1], '/')[-1]
    FROM {CURRENT_ORDERS}
    UNION ALL
    SELECT 'product_alias', lower({tidied("piece")}) FROM carrier_rows, unnest(string_split(product, ',')) pieces(piece)
),
known AS (
    SELECT rule_set, IF(rule_set = 'product_alias', lower(term), term) AS term FROM lookup_rules
    UNION ALL
    SELECT 'product_alias', lower(label) FROM lookup_rules WHERE rule_set IN ('sku', 'product_alias')
)
SELECT *, count(*) AS uses FROM used ANTI JOIN known USING (rule_set, term) WHERE {is_not_blank("term")} GROUP BY ALL
"""

RESHIPMENT_SUMMARY = f"""
WITH parcels AS (
    FROM stored_shipments WHERE shipment_type = 'Outbound' AND {is_not_blank("order_id")} AND date_shipped IS NOT NULL
),
failures AS (FROM parcels WHERE status = 'Returned'),
resent AS (
    SELECT DISTINCT ON (again.awb) again.*, failures.awb AS follows
    FROM parcels again
        JOIN failures ON failures.order_id = again.order_id AND failures.date_shipped < again.date_shipped
    WHERE again.reshipping = 'Reshipped' ORDER BY failures.date_shipped DESC, failures.awb DESC
)
SELECT failures.carrier, {tidied("failures.problem_reason")} AS reason, count(DISTINCT failures.awb) AS failures,
    count(DISTINCT follows) AS failures_resent, count(follows) AS reshipments,
    count(*) FILTER (resent.status = 'Delivered') AS delivered, delivered / nullif(reshipments, 0) AS success_rate,
    sum(coalesce(resent.shipping_cost, 0) + coalesce(resent.flyers_cost, 0))::DOUBLE AS reshipping_cost,
    coalesce(sum(resent.cod_value) FILTER (resent.status = 'Delivered'), 0)::DOUBLE AS cod_collected
FROM failures LEFT JOIN resent ON follows = failures.awb GROUP BY 1, 2
"""

LEAD_TIMES = f"""
WITH arrivals AS (
    SELECT DISTINCT ON (order_id) order_id, awb, carrier, status_date AS delivered
    FROM {_OUTBOUND} WHERE status = 'Delivered' AND status_date IS NOT NULL ORDER BY status_date, awb
),
stages AS (
    SELECT order_id, created_date, arrivals.awb, arrivals.carrier, scheduled_at::DATE - created_date AS warehouse_days,
        shipped - scheduled_at::DATE AS handover_days, delivered - shipped AS carrier_days,
        delivered - created_date AS total_days, [warehouse_days, handover_days, carrier_days] AS days
    FROM stored_orders JOIN arrivals USING (order_id) LEFT JOIN warehouse_orders USING (order_id)
        JOIN (SELECT order_id, min(date_shipped) AS shipped FROM {_OUTBOUND} GROUP BY 1) USING (order_id)
    WHERE created_date IS NOT NULL
)
SELECT * EXCLUDE (days),
    IF(list_count(days) = 3, ['warehouse', 'handover', 'carrier'][list_position(days, list_max(days))], NULL)
        AS slowest_stage
FROM stages
"""
