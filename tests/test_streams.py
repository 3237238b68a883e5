"""However a feed is shuffled, cut into batches, stopped and replayed, each stream ends with the same table."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from cartwake.operators.columns import cast_decimals_to_double
from cartwake.sinks.tables import Table
from cartwake.streaming import sql
from cartwake.streaming.orders import follow_hourly_activity, follow_order_versions
from cartwake.streaming.pages import follow_order_pages
from cartwake.streaming.runner import Pace
from cartwake.streaming.shipments import follow_shipment_status, follow_tracking_matches
from cartwake.workspace import Workspace
from tests.builders import RULES, collect_sorted_rows, write_tables
from tests.compare import assert_same_rows, connect
from tests.odd_tables import generate_edge_case_tables

STREAMS = {
    follow_order_versions: sql.LIVE_ORDERS,
    follow_order_pages: sql.LIVE_PAGE_ORDERS,
    follow_hourly_activity: sql.HOURLY_ORDERS,
    follow_shipment_status: sql.STATUS_BOARD,
    follow_tracking_matches: sql.TRACKING_MATCHES,
}


@pytest.mark.parametrize("follow", STREAMS, ids=lambda follow: follow.__name__)
def test_a_stream_resumes_after_a_crash_between_its_write_and_its_checkpoint(
    spark, tmp_path, monkeypatch, follow
):
    tables = generate_edge_case_tables(seed=3)
    draw = random.Random(3)
    streamed = ("order_versions", "order_pages", "carrier_rows")
    feeds = {name: draw.sample(tables[name], len(tables[name])) for name in streamed}
    workspace = Workspace(
        spark,
        write_tables(tmp_path / "data", lookup_rules=RULES),
        str(tmp_path / "output"),
    )
    upsert = Table.upsert
    if follow in (follow_hourly_activity, follow_tracking_matches):
        # These two read their history back, so they take the path on which only some of its files are opened.
        monkeypatch.setattr("cartwake.sinks.tables.REWRITE_BELOW_BYTES", 0)

    def land(part: int) -> None:
        write_tables(
            workspace.data_dir, **{name: rows[part::3] for name, rows in feeds.items()}
        )

    def upsert_and_crash(*args, **options):
        upsert(*args, **options)
        raise RuntimeError("power cut")

    land(0)
    follow(workspace)
    land(1)
    land(2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "upsert", upsert_and_crash)
        follow(workspace, Pace(files_per_batch=1))
    table = follow(workspace, Pace(files_per_batch=1))

    assert_same_rows(
        cast_decimals_to_double(table).drop("position"),
        connect(workspace.data_dir).sql(STREAMS[follow]),
    )
    if follow is follow_order_pages:
        quarantined = collect_sorted_rows(
            workspace.table("quarantined_pages").read(), "page_id"
        )
        assert len(quarantined) == len(set(quarantined))
        assert set(quarantined) > {
            (page["page_id"],)
            for page in feeds["order_pages"]
            if page["http_status"] != 200
        }


def test_a_stream_over_an_empty_folder_gives_an_empty_table(spark, tmp_path):
    (tmp_path / "carrier_rows.parquet").mkdir()
    board = follow_shipment_status(
        Workspace.trial(spark, write_tables(tmp_path, lookup_rules=RULES))
    )
    assert "sightings" in board.columns and board.isEmpty()
