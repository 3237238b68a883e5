"""The command line: one subcommand per job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, date, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from cartwake.carriers import SHOP_PREFIX, get_shop_carriers
from cartwake.errors import InputError
from cartwake.notices import log
from cartwake.plans.catalog import REPORTS
from cartwake.plans.database import pull_table, push_table
from cartwake.plans.deliveries.published import publish_joined_sheets
from cartwake.plans.deliveries.reconciliation import (
    publish_order_deliveries,
    rebuild_deliveries,
)
from cartwake.plans.deliveries.runs import Stages, run_full_refresh, run_shipping_day
from cartwake.plans.shipping.loads import backfill_from_folder
from cartwake.plans.shipping.sheets import load_workbook_folder, read_workbook_folder
from cartwake.plans.storefront.loads import load_order_versions, load_pages
from cartwake.plans.storefront.order_sheets import load_order_sheets
from cartwake.plans.storefront.snapshot import export_flat_lines, rebuild_line_table
from cartwake.plans.warehouse.consolidation import load_warehouse_orders
from cartwake.plans.warehouse.desk import republish_sheets, run_daily_erp_pipeline
from cartwake.plans.warehouse.exports import FEED_PREFIXES, newest_exports
from cartwake.plans.warehouse.pick_sheets import write_pick_sheets
from cartwake.plans.warehouse.workbooks import load_erp_folder, read_erp_folder
from cartwake.schemas import SHEET_ROWS, TABLE_KEYS
from cartwake.session import build_session
from cartwake.settings import DEFAULTS, Settings
from cartwake.sinks.retention import unused_paths
from cartwake.sources.database import Database
from cartwake.sources.folders import read_folder
from cartwake.sources.page_files import read_page_folder
from cartwake.streaming.orders import follow_hourly_activity, follow_order_versions
from cartwake.streaming.pages import follow_order_pages, run_live_storefront
from cartwake.streaming.runner import Pace
from cartwake.streaming.shipments import follow_shipment_status, follow_tracking_matches
from cartwake.workspace import Workspace

_STREAMS = {
    "orders": follow_order_versions,
    "order-pages": follow_order_pages,
    "hourly-orders": follow_hourly_activity,
    "shipment-status": follow_shipment_status,
    "tracking-matches": follow_tracking_matches,
}
_DATE_SETTINGS = (
    "today",
    "loaded_on",
    "deliveries_from",
    "orders_from",
    "scoring_from",
    "forecast_from",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 if it refuses its input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"cartwake {args.job}")
    try:
        workspace = Workspace(
            spark, args.data_dir, args.output or args.data_dir, _build_settings(args)
        )
        args.run(_with_raw_folders(workspace, args), args)
    except InputError as refusal:
        log.error("%s", refusal)
        return 1
    log.info("%s finished; its results are under %s", args.job, workspace.output_dir)
    return 0


def _build_settings(args: argparse.Namespace) -> Settings:
    today = args.today or datetime.now(ZoneInfo(DEFAULTS.time_zone)).date()
    given = {
        name: getattr(args, name) for name in _DATE_SETTINGS if getattr(args, name)
    }
    dates = {"today": today, "loaded_on": today, **given}
    return replace(DEFAULTS, carriers=get_shop_carriers(args.shop_prefix), **dates)


def _with_raw_folders(workspace: Workspace, args: argparse.Namespace) -> Workspace:
    if args.carrier_folder:
        workspace = workspace.with_feeds(
            carrier_rows=read_workbook_folder(workspace, args.carrier_folder)
        )
    if args.erp_folder:
        workspace = workspace.with_feeds(**read_erp_folder(workspace, args.erp_folder))
    if args.page_folder:
        workspace = workspace.with_feeds(
            order_pages=read_page_folder(workspace.spark, args.page_folder)
        )
    if args.sheets:
        workspace = workspace.with_feeds(
            published_sheets=workspace.spark.read.schema(SHEET_ROWS).parquet(
                *args.sheets
            )
        )
    return workspace


def _shipping_day(workspace: Workspace, args: argparse.Namespace) -> None:
    """Clean the carriers' exports, merge them into the shipment table, reconcile, and publish."""
    run_shipping_day(workspace, Stages(**dict.fromkeys(args.skip, False)))


def _unify_workbooks(workspace: Workspace, args: argparse.Namespace) -> None:
    """Turn a folder of raw carrier workbooks into one shipment file."""
    load_workbook_folder(workspace, args.folder)


def _backfill(workspace: Workspace, args: argparse.Namespace) -> None:
    """Load a folder of already clean shipment workbooks and CSV files into the shipment table."""
    backfill_from_folder(workspace, args.folder)


def _load_orders(workspace: Workspace, args: argparse.Namespace) -> None:
    """Upsert the orders updated since the bookmark into the order table."""
    load_order_versions(workspace, args.start)


def _load_pages(workspace: Workspace, args: argparse.Namespace) -> None:
    """Upsert the orders on raw API pages into the order table."""
    load_pages(workspace, args.start)


def _live_orders(workspace: Workspace, args: argparse.Namespace) -> None:
    """Keep the order table current from a folder of raw API pages, resuming where the last run stopped."""
    run_live_storefront(
        workspace, args.folder, args.table, args.progress, _build_stream_settings(args)
    )


def _order_sheets(workspace: Workspace, args: argparse.Namespace) -> None:
    """Turn a folder of all-text order sheets (OrderID, SKU, Item Total, Tags) into a table of priced lines."""
    load_order_sheets(workspace, args.folder)


def _export_lines(workspace: Workspace, args: argparse.Namespace) -> None:
    """Export recent orders as CSV, one row per line item."""
    export_flat_lines(workspace, args.start, args.applies_to)


def _line_table(workspace: Workspace, args: argparse.Namespace) -> None:
    """Rebuild the table of priced order lines, with bundles split."""
    rebuild_line_table(workspace)


def _load_warehouse(workspace: Workspace, args: argparse.Namespace) -> None:
    """Consolidate the newest transfer exports and upsert them into the warehouse table."""
    load_warehouse_orders(workspace, args.fill_down)


def _review(workspace: Workspace, args: argparse.Namespace) -> None:
    """Republish the review and pick sheets from the ERP feeds, keeping what people typed into them."""
    republish_sheets(workspace, workspace.feed("report_notes"))


def _erp_day(workspace: Workspace, args: argparse.Namespace) -> None:
    """Republish the review and pick sheets from a folder of raw ERP workbooks, keeping what people typed into them."""
    run_daily_erp_pipeline(workspace, args.folder, args.subfolders)


def _pick_sheets(workspace: Workspace, args: argparse.Namespace) -> None:
    """Write the pick list into every shared pick sheet, keeping its titles, remarks and layout."""
    write_pick_sheets(workspace)


def _newest_exports(workspace: Workspace, args: argparse.Namespace) -> None:
    """Report the newest transfer and sales export in a raw drop folder and in each of its subfolders."""
    files = read_folder(workspace.spark, args.folder, subfolders=True)
    workspace.report("newest_exports").publish(
        newest_exports(files, list(FEED_PREFIXES))
    )


def _load_erp(workspace: Workspace, args: argparse.Namespace) -> None:
    """Turn a folder of raw ERP workbooks into tables of transfer lines and sales orders."""
    load_erp_folder(workspace, args.folder)


def _order_deliveries(workspace: Workspace, args: argparse.Namespace) -> None:
    """Publish the order-to-delivery report from the tables as they are, or from the shared sheets."""
    if args.from_sheets:
        publish_joined_sheets(workspace)
    else:
        publish_order_deliveries(workspace, rebuild_deliveries(workspace))


def _refresh(workspace: Workspace, args: argparse.Namespace) -> None:
    """Apply all three feeds, then publish both delivery reports."""
    run_full_refresh(workspace, args.start)


def _stream(workspace: Workspace, args: argparse.Namespace) -> None:
    """Keep a table current from a feed, resuming where the last run stopped."""
    if args.followed_folder and args.name != "order-pages":
        raise InputError("only the stream order-pages can follow a folder of pages")
    source = {"folder": args.followed_folder} if args.followed_folder else {}
    _STREAMS[args.name](workspace, _build_stream_settings(args), **source)


def _report(workspace: Workspace, args: argparse.Namespace) -> None:
    """Publish one of the read-only queries as a CSV report."""
    query = REPORTS[args.name]
    offered = {"settings": workspace.settings, "strict": args.strict}
    options = {
        name: offered[name]
        for name in inspect.signature(query).parameters
        if name in offered
    }
    report = workspace.report(args.name).publish(
        query(workspace.spark, workspace.data_dir, **options)
    )
    log.info("published %s", report.folder())


def _unused_paths(workspace: Workspace, args: argparse.Namespace) -> None:
    """Report the folders and files that a table or report no longer reads. Nothing is removed."""
    unused = unused_paths(
        workspace.spark, f"{workspace.output_dir}/{args.name}", args.versions_kept
    )
    log.info("published %s", workspace.report("unused_paths").publish(unused).folder())


def _push_table(workspace: Workspace, args: argparse.Namespace) -> None:
    """Upsert a stored table into a relational table, in one commit."""
    push_table(workspace, args.name, _build_database(args), args.table)


def _pull_table(workspace: Workspace, args: argparse.Namespace) -> None:
    """Upsert the rows of a relational table from --deliveries-from on into a stored table."""
    pull_table(
        workspace, args.name, _build_database(args), args.table, args.date_columns
    )


def _build_stream_settings(args: argparse.Namespace) -> Pace:
    return Pace(args.every, args.files_per_batch, args.versions_kept)


def _build_database(args: argparse.Namespace) -> Database:
    properties = json.loads(args.connection.read_text())
    return Database(properties.pop("url", ""), properties)


def _utc(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartwake", description="Order-to-delivery jobs on Apache Spark."
    )
    parser.set_defaults(
        carrier_folder=None, erp_folder=None, page_folder=None, sheets=None
    )
    jobs = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add(
        run: Callable[[Workspace, argparse.Namespace], None], *raw_kinds: str
    ) -> argparse.ArgumentParser:
        job = jobs.add_parser(
            run.__name__.strip("_").replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        job.set_defaults(run=run)
        job.add_argument(
            "data_dir", help="the folder with the feeds and the stored tables"
        )
        job.add_argument("--output", help="write here, and leave data_dir as it is")
        job.add_argument(
            "--shop-prefix",
            default=SHOP_PREFIX,
            help="what a carrier writes before the shop's order ids",
        )
        for name in _DATE_SETTINGS:
            job.add_argument(
                f"--{name.replace('_', '-')}", type=date.fromisoformat, metavar="DATE"
            )
        for kind in raw_kinds:
            job.add_argument(
                f"--{kind}-folder",
                help=f"read raw {kind} files from here in place of the landed feed",
            )
        return job

    def add_start(
        job: argparse.ArgumentParser, required: bool
    ) -> argparse.ArgumentParser:
        job.add_argument(
            "--start",
            type=_utc,
            required=required,
            help="take orders from this time (UTC) on",
        )
        return job

    def add_sheets(job: argparse.ArgumentParser) -> argparse.ArgumentParser:
        job.add_argument(
            "--sheets",
            nargs="+",
            help="Parquet cell grids to read in place of published_sheets",
        )
        return job

    def add_pace(job: argparse.ArgumentParser) -> argparse.ArgumentParser:
        job.add_argument(
            "--every",
            help="keep running and look for new files at this interval, such as '1 minute'",
        )
        job.add_argument("--files-per-batch", type=int)
        job.add_argument(
            "--versions-kept",
            type=int,
            default=Pace.versions_kept,
            help="of those that this run writes",
        )
        return job

    def add_database(job: argparse.ArgumentParser) -> argparse.ArgumentParser:
        job.add_argument("name", choices=TABLE_KEYS)
        job.add_argument(
            "table", help="the table in the database, which has the same key"
        )
        job.add_argument(
            "--connection",
            type=Path,
            required=True,
            help="a JSON file with the JDBC url and properties",
        )
        return job

    stages = [stage.name for stage in fields(Stages)]
    add(_shipping_day, "carrier").add_argument(
        "--skip", nargs="+", choices=stages, default=[]
    )
    add(_unify_workbooks).add_argument("folder")
    add(_backfill).add_argument("folder")
    add_start(add(_load_orders), required=False)
    add_start(add(_load_pages, "page"), required=True)
    live = add_pace(add(_live_orders))
    live.add_argument("folder")
    live.add_argument("--table", default="stored_orders")
    live.add_argument(
        "--progress", help="the folder that remembers which pages were read"
    )
    add(_order_sheets).add_argument("folder")
    export = add_start(add(_export_lines), required=True)
    export.add_argument(
        "--applies-to", choices=("created_at", "updated_at"), default="updated_at"
    )
    add(_line_table)
    add(_load_warehouse, "erp").add_argument(
        "--fill-down", action="store_true", help="attach continuation lines"
    )
    add(_review, "erp")
    erp_day = add_sheets(add(_erp_day))
    erp_day.add_argument("folder")
    erp_day.add_argument(
        "--subfolders",
        action="store_true",
        help="take each subfolder as a drop folder too",
    )
    add_sheets(add(_pick_sheets, "erp"))
    add(_newest_exports).add_argument("folder")
    add(_load_erp).add_argument("folder")
    followed = add_sheets(add(_order_deliveries))
    followed.add_argument(
        "--from-sheets", action="store_true", help="keep what people added to them"
    )
    add_start(add(_refresh, "carrier", "erp"), required=False)
    stream = add_pace(add(_stream))
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--page-folder",
        dest="followed_folder",
        help="follow raw pages here in place of the feed",
    )
    report = add(_report)
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    report.add_argument(
        "--strict", action="store_true", help="let a check fail on what it finds"
    )
    unused = add(_unused_paths)
    unused.add_argument(
        "name",
        help="a table such as stored_orders, or a report such as reports/deliveries",
    )
    unused.add_argument(
        "--versions-kept",
        type=int,
        default=Pace.versions_kept,
        help="how many must stay readable",
    )
    add_database(add(_push_table))
    add_database(add(_pull_table)).add_argument(
        "--date-columns", nargs="+", required=True
    )
    return parser
