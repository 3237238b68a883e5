"""Tests for long-running streaming ingestion of raw API pages. All pages, including malformed ones, are synthetic."""

import os
import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cartwake.cli import main
from cartwake.errors import MissingExportError
from cartwake.operators.columns import cast_decimals_to_double
from cartwake.plans.storefront.loads import load_order_versions
from cartwake.session import materialize
from cartwake.sinks.tables import Table
from cartwake.sources.order_pages import failed_pages, parse_pages
from cartwake.sources.page_files import land_pages, read_page_folder
from cartwake.streaming import sql
from cartwake.streaming.pages import QUARANTINE_TABLE, run_live_storefront
from cartwake.streaming.runner import Pace, read_feed_stream, run_stream
from tests.builders import (
    NOON,
    make_table_df,
    make_order_node,
    page,
    make_page_body,
    collect_sorted_rows,
    version,
    write_tables,
)
from tests.compare import assert_same_rows, connect
from tests.odd_tables import generate_edge_case_tables

MINUTE = timedelta(minutes=1)


def make_single_order_body(order_name: str, **fields) -> str:
    return make_page_body(make_order_node(version(0, order_name, **fields)))


def test_ingestion_handles_out_of_order_pages_duplicates_and_crash(
    spark, workspace_with, tmp_path, monkeypatch
):
    tables = generate_edge_case_tables(seed=4)
    pages = random.Random(4).sample(tables["order_pages"], len(tables["order_pages"]))
    workspace = workspace_with(order_pages=pages, stored_orders=tables["stored_orders"])
    folder = tmp_path / "pages [1]"
    original_upsert = Table.upsert

    def upsert_and_crash(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise RuntimeError("power cut")

    land_pages(make_table_df(spark, "order_pages", *pages[:40]), str(folder))
    run_live_storefront(workspace, str(folder))
    for file in sorted(folder.glob("*.json")):
        file.with_stem(f"{file.stem} (1)").write_bytes(file.read_bytes())
        # This sentinel order would appear in the output if the file were reprocessed.
        file.write_text(make_single_order_body("#read twice"))
    land_pages(make_table_df(spark, "order_pages", *pages[40:]), str(folder))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "upsert", upsert_and_crash)
        run_live_storefront(workspace, str(folder), pace=Pace(files_per_batch=50))
    orders_df = run_live_storefront(
        workspace, str(folder), pace=Pace(files_per_batch=50)
    )

    expected = connect(workspace.data_dir).sql(sql.LIVE_STORED_ORDERS)
    assert_same_rows(cast_decimals_to_double(orders_df.drop("position")), expected)
    columns = "page_id", "poll_id", "page_no", "http_status", "reason"
    failed_df = failed_pages(parse_pages(workspace.feed("order_pages")))
    assert collect_sorted_rows(
        workspace.table(QUARANTINE_TABLE).read(), *columns
    ) == collect_sorted_rows(failed_df, *columns)


def test_arbitrarily_named_page_files_are_processed_once_regardless_of_age(
    workspace_with, tmp_path
):
    stored_orders = [
        {"order_id": "1", "updated_at": NOON + MINUTE, "city": "kept"},
        {"order_id": "2", "city": "gone"},
    ]
    workspace = workspace_with(
        stored_orders=stored_orders,
        order_versions=[version(1, "#3", source_name="feed")],
    )
    (folder := tmp_path / "pages").mkdir()
    cli_args = [
        workspace.data_dir,
        str(folder),
        "--output",
        workspace.output_dir,
        "--progress",
        str(tmp_path / "seen"),
    ]

    def write_page(file_name: str, body: str, age_seconds: int) -> None:
        (folder / file_name).write_text(body)
        os.utime(folder / file_name, (1_790_000_000 - age_seconds,) * 2)

    def collect_orders() -> list[tuple]:
        orders_df = workspace.table("stored_orders").read()
        return collect_sorted_rows(
            orders_df.selectExpr(
                "order_id", "city", "source_name", "page_id IS NOT NULL"
            )
        )

    write_page("a.json", make_single_order_body("#1", source_name="stale"), 3)
    write_page("b.JSON", make_single_order_body("#3", source_name="later page"), 2)
    write_page("cut off.json", make_single_order_body("#4")[:-9], 1)
    write_page("notes.txt", make_single_order_body("#5"), 1)
    assert main(["live-orders", *cli_args]) == 0
    write_page(
        "restored.json", make_single_order_body("#3", source_name="earlier page"), 10**7
    )
    write_page("c.json", make_single_order_body("#2", source_name="web"), 10**7)
    write_page("empty.json", "", 0)
    assert main(["live-orders", *cli_args]) == 0
    assert collect_orders() == [
        ("1", "kept", None, False),
        ("2", None, "web", True),
        ("3", None, "later page", True),
    ]
    assert (
        collect_sorted_rows(workspace.table(QUARANTINE_TABLE).read(), "reason")
        == [("not one complete JSON object",)] * 2
    )

    version_before = workspace.table("stored_orders").current()
    assert (
        main(["live-orders", *cli_args]) == 0
        and workspace.table("stored_orders").current() == version_before
    )
    load_order_versions(workspace, NOON)
    assert collect_orders()[2] == ("3", None, "feed", False)

    stream_args = [
        workspace.data_dir,
        "order-pages",
        "--output",
        workspace.output_dir,
        "--page-folder",
        str(folder),
    ]
    assert main(["stream", *stream_args]) == 0
    assert collect_sorted_rows(
        workspace.table("live_page_orders").read(), "order_id"
    ) == [("1",), ("2",), ("3",)]


def test_string_and_array_tags_give_same_confirmation_status(workspace_with, tmp_path):
    tag_inputs = [
        "No Answer, ORDER CONFIRMED ",
        ["No Answer", "ORDER CONFIRMED "],
        " , VIP",
        "",
    ]
    pages = [
        page(i, make_single_order_body(f"#{i}", tags=tags))
        for i, tags in enumerate(tag_inputs)
    ]
    workspace = workspace_with(order_pages=pages)
    land_pages(workspace.feed("order_pages"), folder := str(tmp_path / "pages"))
    orders_df = cast_decimals_to_double(
        run_live_storefront(workspace, folder).drop("position")
    )
    expected = [("0", "Confirmed"), ("1", "Confirmed"), ("2", "vip"), ("3", "No Tag")]
    assert collect_sorted_rows(orders_df, "order_id", "confirmation") == expected
    assert_same_rows(orders_df, connect(workspace.data_dir).sql(sql.LIVE_STORED_ORDERS))


def test_landed_pages_round_trip_with_ids_and_statuses(spark, tmp_path):
    pages_df = make_table_df(
        spark,
        "order_pages",
        page(-7, "نص", page_no=3),
        page(2**62, "", http_status=None),
    )
    assert land_pages(pages_df, str(tmp_path)) == 2
    assert_same_rows(
        read_page_folder(spark, str(tmp_path)).drop("fetched_at"),
        pages_df.drop("fetched_at"),
    )


def test_missing_folder_raises_and_empty_folder_preserves_orders(
    workspace_with, tmp_path
):
    workspace = workspace_with(stored_orders=[{"order_id": "1"}])
    with pytest.raises(MissingExportError):
        run_live_storefront(workspace, str(tmp_path / "pages"))
    (tmp_path / "pages").mkdir()
    assert collect_sorted_rows(
        run_live_storefront(workspace, str(tmp_path / "pages")), "order_id", "page_id"
    ) == [("1", None)]


def test_scratch_and_table_file_counts_stay_bounded_across_micro_batches(
    spark, workspace_with, in_one_task
):
    workspace = workspace_with()
    trigger = Pace(files_per_batch=1, versions_kept=3)
    file_counts = []
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_dirs = set(scratch_dir.iterdir())
    for page_id in range(50):
        write_tables(workspace.data_dir, order_pages=[page(page_id, "{}")])

    def apply_batch(batch_workspace, pages_df) -> None:
        batch_workspace.table("pages").upsert(
            materialize(pages_df, "pages"), ["page_id"]
        )
        scratch_files = [
            file
            for folder in set(scratch_dir.iterdir()) - initial_dirs
            for file in folder.rglob("*")
        ]
        file_counts.append(
            [
                len(scratch_files),
                len(list(Path(workspace.output_dir, "pages").rglob("*"))),
            ]
        )

    result_df = run_stream(
        workspace,
        "pages",
        read_feed_stream(workspace, "order_pages", trigger),
        apply_batch,
        trigger,
    )
    assert (
        result_df.count() == 50 and len(file_counts) > 50 and min(file_counts[-1]) > 0
    )
    assert (
        all(counts == file_counts[-1] for counts in file_counts[5:])
        and set(scratch_dir.iterdir()) == initial_dirs
    )
