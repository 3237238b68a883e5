"""Regression tests for the physical plan properties that matter at scale: scans, shuffles, pruning and pushdown."""

import re

import pytest

from cartwake.plans.deliveries.reconciliation import (
    read_deliveries,
    reconcile_deliveries,
)
from cartwake.plans.insights.carriers import carrier_scorecard
from cartwake.plans.insights.orders import three_way_order_match
from cartwake.plans.shipping.exports import clean_bosta_export, unify_exports
from cartwake.plans.shipping.loads import backfill_from_workbooks, scan_csv_exports
from cartwake.plans.shipping.sheets import scan_workbooks
from cartwake.plans.storefront.checks import discount_stats
from cartwake.plans.storefront.orders import (
    order_headers,
    order_pricing,
    read_current_orders,
)
from cartwake.plans.storefront.pages import audit_order_polls
from cartwake.plans.storefront.snapshot import order_rows
from cartwake.plans.warehouse.consolidation import (
    consolidate_orders,
    consolidate_warehouse,
)
from cartwake.plans.warehouse.exports import fill_down_transfers
from cartwake.plans.warehouse.review import erp_review
from cartwake.settings import DEFAULTS
from cartwake.sinks.tables import Table
from cartwake.sources.catalog import read_table
from cartwake.sources.csv_files import read_records
from tests.builders import SALES_FILE, TRANSFER_FILE, listed, make_file_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df) -> str:
        return df._jdf.queryExecution().simpleString()

    return explain


@pytest.fixture
def plans_run(spark, monkeypatch, plan_of) -> list[str]:
    """Capture the physical plan of every DataFrame written, collected or counted during the test."""
    plans, dataframe_cls = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df):
            plans.append(plan_of(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "write", property(capture_plan(dataframe_cls.write.fget))
    )
    for action_name in ("collect", "count"):
        monkeypatch.setattr(
            dataframe_cls,
            action_name,
            capture_plan(getattr(dataframe_cls, action_name)),
        )
    return plans


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_reconciliation_scans_and_shuffles_each_side_once(spark, odd_data, plan_of):
    plan = plan_of(read_deliveries(spark, odd_data, DEFAULTS))
    assert plan.count("FileScan") == count_shuffles(plan) == 2
    assert (
        "GreaterThanOrEqual(date_shipped,2026-01-01)" in plan
        and "GreaterThanOrEqual(scheduled_at," in plan
    )


@pytest.mark.parametrize("keys", [["awb"], ["id", "awb"]])
def test_upsert_into_large_table_shuffles_and_sorts_once(
    spark, tmp_path, plans_run, keys
):
    df = spark.range(0, 400, 1, 4).selectExpr(
        "id", "string(id) AS awb", "hex(id) AS status", "bin(id) AS hub"
    )
    table = Table(spark, str(tmp_path), rewrite_below=0)
    table.replace(df)
    table.upsert(df.filter("id % 2 = 0"), keys)
    (plan,) = (plan for plan in plans_run if "rangepartitioning" in plan)
    assert count_shuffles(plan) == plan.count("- Sort ") == 1


@pytest.mark.parametrize("query", [reconcile_deliveries, consolidate_warehouse])
def test_string_columns_are_packed_before_sorting_wide_rows(
    spark, odd_data, plans_run, query
):
    query(spark, odd_data)
    (plan,) = (plan for plan in plans_run if "rangepartitioning" in plan)
    assert re.search(r"Exchange rangepartitioning.*\n.*_joined#", plan)


def test_carrier_scorecard_prunes_unused_columns(spark, odd_data, plan_of):
    plan = plan_of(carrier_scorecard(spark, odd_data))
    assert not any(column in plan for column in ("product", "phone", "net_price"))


@pytest.mark.parametrize("query", [order_pricing, discount_stats, order_headers])
def test_order_queries_prune_unused_nested_fields(spark, odd_data, plan_of, query):
    plan = plan_of(query(spark, odd_data))
    assert not any(
        f"{field}:string" in plan
        for field in ("title", "product_type", "zip", "company")
    )


def test_order_table_drops_old_versions_before_its_only_shuffle(
    spark, odd_data, rules, plan_of
):
    plan = plan_of(order_rows(read_current_orders(spark, odd_data), rules, DEFAULTS))
    assert count_shuffles(plan) == 1 and "Generate" not in plan
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_export_cleaning_has_no_shuffle_and_three_way_match_has_one(
    spark, odd_data, plan_of
):
    assert count_shuffles(plan_of(clean_bosta_export(spark, odd_data))) == 0
    assert count_shuffles(plan_of(three_way_order_match(spark, odd_data))) == 1


def test_carrier_file_name_filter_is_pushed_down(spark, odd_data, plan_of):
    assert "StringStartsWith(file_name,o)" in plan_of(
        clean_bosta_export(spark, odd_data)
    )


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (consolidate_warehouse, {"transfer_lines": 3}),
        (erp_review, {"transfer_lines": 2, "review-cells": 3}),
    ],
)
def test_warehouse_jobs_scan_lines_at_most_three_times(
    spark, workspace_with, plans_run, query, scans
):
    lines = make_file_rows(
        *[{"source_document": "RESTOCK"}] * 1_001, {"source_document": "#1"}
    )
    exports = [listed(1, TRANSFER_FILE), listed(2, SALES_FILE)]
    query(spark, workspace_with(transfer_lines=lines, export_files=exports).data_dir)
    assert {
        name: len(re.findall(rf"Location: [^\]]*/{name}", "".join(plans_run)))
        for name in scans
    } == scans


@pytest.mark.parametrize(
    "query", [scan_csv_exports, scan_workbooks, backfill_from_workbooks]
)
def test_files_are_parsed_once_without_shuffling_binary_content(
    spark, shop_data, plans_run, query
):
    query(spark, shop_data).count()
    (ingestion_plan,) = (plan for plan in plans_run if "content#" in plan)
    assert (
        "Exchange" not in ingestion_plan
        and "".join(plans_run).count("MapInArrow read_files") == 1
    )


def test_forward_fill_partitions_by_file_and_slice(spark, odd_data, plan_of):
    first_shuffle = re.search(
        r"Exchange .*", plan_of(fill_down_transfers(spark, odd_data))
    ).group()
    assert re.search(r"hashpartitioning\(file_id\S+, _slice", first_shuffle)


def test_pages_are_parsed_once_and_reparsed_only_if_malformed(spark, odd_data, plan_of):
    assert plan_of(audit_order_polls(spark, odd_data)).count("from_json") == 2


def test_main_pipelines_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, odd_data, rules, plan_of
):
    pipeline_dfs = (
        unify_exports(read_table(spark, odd_data, "carrier_rows"), rules, DEFAULTS),
        order_rows(read_current_orders(spark, odd_data), rules, DEFAULTS),
        consolidate_orders(read_table(spark, odd_data, "transfer_lines")),
        read_records(read_table(spark, odd_data, "sheet_rows")),
    )
    for df in pipeline_dfs:
        assert not re.search(
            "EvalPython|MapInArrow|Cartesian|NestedLoop|SinglePartition", plan_of(df)
        )
