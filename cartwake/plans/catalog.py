"""Registry of read-only queries that can be published by name from the command line."""

from cartwake.plans.deliveries import changes, reconciliation, returns
from cartwake.plans.forecasts import demand
from cartwake.plans.forecasts import parcels as parcel_models
from cartwake.plans.insights import carriers, cash, customers, parcels, products, sales
from cartwake.plans.insights import orders as order_insights
from cartwake.plans.shipping import audits, cells, loads, sheets, suggestions
from cartwake.plans.storefront import checks, orders, pages
from cartwake.plans.warehouse import consolidation, exports, picking

_QUERIES = (
    sheets.route_carrier_files,
    sheets.check_sheet_columns,
    sheets.promote_sheet_headers,
    loads.load_published_report,
    cells.parse_carrier_dates,
    cells.parse_free_form_dates,
    cells.unknown_statuses,
    cells.classify_problem_reasons,
    cells.normalize_phones,
    cells.repair_awbs,
    cells.clean_product_lists,
    cells.unify_cities,
    cells.city_spelling_clusters,
    suggestions.suggest_problem_categories,
    audits.restore_shortened_awbs,
    audits.reopened_shipments,
    pages.audit_order_polls,
    orders.order_headers,
    orders.order_pricing,
    orders.order_fulfillments,
    orders.order_calendar,
    orders.classify_payments,
    orders.classify_order_tags,
    checks.order_mix,
    checks.order_value_distributions,
    checks.discount_stats,
    checks.order_change_log,
    exports.latest_export,
    exports.profile_transfers,
    exports.fill_down_transfers,
    exports.duplicate_sales_keys,
    consolidation.order_product_totals,
    consolidation.warehouse_order_conflicts,
    picking.pick_list,
    picking.approx_frequent_products,
    picking.ordered_versus_picked,
    reconciliation.latest_order_per_awb,
    changes.delivery_report_changes,
    returns.audit_returned_parcels,
    carriers.carrier_scorecard,
    carriers.hub_delivery_performance,
    carriers.failure_reason_ranking,
    carriers.approx_transit_percentiles,
    parcels.open_shipment_aging,
    parcels.daily_open_backlog,
    parcels.shipment_status_history,
    parcels.shipment_chains,
    parcels.reshipment_outcomes,
    cash.cod_position,
    cash.cod_mismatches,
    order_insights.three_way_order_match,
    order_insights.order_funnel,
    order_insights.order_lead_times,
    order_insights.suspected_duplicate_orders,
    sales.revenue_rollup,
    sales.discount_code_performance,
    sales.branch_fulfillment_speed,
    products.top_products_by_month,
    products.product_return_rates,
    products.products_bought_together,
    products.catalogue_gaps,
    customers.customer_identity_clusters,
    customers.customer_return_history,
    customers.customer_cohorts,
    customers.approx_distinct_customers,
    parcel_models.predict_return_risk,
    parcel_models.predict_transit_days,
    demand.forecast_product_demand,
)

REPORTS = {query.__name__: query for query in _QUERIES}
