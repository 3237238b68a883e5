"""Tests that skew handling distributes hot-key rows across tasks without changing results."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, last, rank, spark_partition_id

from cartwake.operators.ordered import OrderedGroups, fill_down, sort_and_number
from cartwake.operators.skew import (
    HotKeys,
    with_membership_flag,
    rank_by_count,
    skew_join,
)
from tests.builders import (
    ARAMEX_FILE,
    NOON,
    TRANSFER_FILE,
    listed,
    collect_sorted_rows,
    make_df,
    write_tables,
)
from tests.compare import assert_same_rows, connect
from tests.odd_tables import generate_edge_case_tables

HOT_KEY_ROW_COUNT = 1_500
MINUTE = timedelta(minutes=1)


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed DataFrame where a third of the rows have the key `hot` and another third have a null key."""
    rng = random.Random(7)
    keys = ["hot", None] * HOT_KEY_ROW_COUNT + [
        f"k{rng.randrange(400)}" for _ in range(HOT_KEY_ROW_COUNT)
    ]
    rows = [
        (key, row_id, rng.choice([None, None, None, row_id % 17]))
        for row_id, key in enumerate(keys)
    ]
    return make_df(spark, "key string, id int, value int", rng.sample(rows, len(rows)))


def test_detects_only_hot_keys(facts):
    assert collect_sorted_rows(
        facts.filter(HotKeys.find(facts, ["key"]).rows).select("key").distinct()
    ) == [(None,), ("hot",)]
    assert not HotKeys.find(facts, ["id"])


def test_estimates_hot_key_shares_from_sample_of_large_table(spark, monkeypatch):
    monkeypatch.setattr("cartwake.operators.skew._ESTIMATE_FROM_BYTES", 100_000)
    hot_keys = HotKeys.find(
        spark.range(1_000_000).selectExpr("IF(id % 3 = 0, 0, id) AS key"), ["key"]
    )
    assert list(hot_keys.shares.values()) == [pytest.approx(1 / 3, abs=0.02)]


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_salted_join_matches_regular_join(spark, facts, as_if_large, how):
    lookup_df = make_df(
        spark,
        "key string, label int",
        [("hot", 1), ("k1", 2), ("unused", 3), (None, 4)],
    )
    assert_same_rows(
        skew_join(facts, lookup_df, ["key"], ["id"], how),
        facts.join(lookup_df, "key", how),
    )


def test_full_join_with_broadcast_lookup_matches_regular_join(spark, facts, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 1_000)
    lookup_df = make_df(
        spark, "key string, label int", [("hot", 1), ("unused", 3), (None, 4)]
    )
    assert_same_rows(
        skew_join(facts, lookup_df, ["key"], ["id"], "full"),
        facts.join(lookup_df, "key", "full"),
    )


def test_salted_join_distributes_hot_keys_across_partitions(
    spark, facts, as_if_large, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    joined_df = skew_join(
        facts, make_df(spark, "key string, label int", [("hot", 1)]), ["key"], ["id"]
    )
    rows_per_partition = Counter(
        partition_id
        for partition_id, _ in joined_df.select(spark_partition_id(), "label").collect()
    )
    assert max(rows_per_partition.values()) < HOT_KEY_ROW_COUNT / 2


@pytest.mark.parametrize("members", [[], [3], [3, 5, 99]])
def test_membership_flag_is_consistent_across_list_and_join_strategies(
    spark, facts, as_if_large, members
):
    df = facts.selectExpr("id", "bigint(coalesce(value, 3)) AS value")
    members_df = make_df(spark, "value bigint", [(member,) for member in members])
    flagged_df = with_membership_flag(
        df, members_df, "member", spread_by=["id"], listed_at_most=1
    )
    assert collect_sorted_rows(flagged_df) == [
        (row_id, value, value in members) for row_id, value in collect_sorted_rows(df)
    ]


@pytest.mark.parametrize("include_own", [False, True])
def test_sliced_running_aggregates_match_single_window(facts, include_own):
    df = facts.selectExpr(
        "key", "id", "value AS total", "value AS peak", "value AS latest"
    )
    groups = OrderedGroups(["key"], ["id"])
    sliced_df = groups.slice_hot(df)
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < HOT_KEY_ROW_COUNT / 2
    )

    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    )
    aggregates = {
        "total": F.sum("total"),
        "peak": F.max("peak"),
        "latest": last("latest", ignorenulls=True),
    }
    actual_df = groups.fold(
        sliced_df, {"total": "sum", "peak": "max", "latest": "last"}, include_own
    )
    assert_same_rows(
        actual_df.drop("_slice"),
        df.withColumns({name: agg.over(window) for name, agg in aggregates.items()}),
    )


@pytest.mark.parametrize("block_rows", [1, 4, 1000])
def test_fill_down_crosses_blocks_but_not_files(spark, block_rows):
    rng = random.Random(3)
    positions = [
        (file_id, row_no)
        for file_id in (1, 2)
        for row_no in range(1, 90)
        if rng.random() < 0.7
    ]
    rows = [
        (
            *position,
            *(rng.choice([f" v{position}", *[None, " ", "nan"] * 4]) for _ in "ab"),
        )
        for position in positions
    ]
    expected, last_values = [], {}
    for file_id, row_no, *cells in rows:
        last_values |= {
            (file_id, index): cell
            for index, cell in enumerate(cells)
            if cell and "v" in cell
        }
        expected.append(
            (
                file_id,
                row_no,
                last_values.get((file_id, 0)),
                last_values.get((file_id, 1)),
            )
        )
    df = make_df(
        spark, "file int, row bigint, a string, b string", rng.sample(rows, len(rows))
    )
    assert (
        collect_sorted_rows(fill_down(df, ["a", "b"], "file", "row", block_rows))
        == expected
    )


def test_rows_are_numbered_across_partitions(facts, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = sort_and_number(facts, [desc("id")], "position")
    assert numbered_df.rdd.getNumPartitions() > 1
    row_count = 3 * HOT_KEY_ROW_COUNT
    assert [(row.position, row.id) for row in numbered_df.collect()] == [
        (n, row_count - n) for n in range(1, row_count + 1)
    ]


def test_rank_by_count_matches_window_rank(facts, as_if_large):
    counts_df = facts.selectExpr(
        "string(id % 2) AS group", "id", "coalesce(value, 1) AS n"
    )
    window = Window.partitionBy("group")
    expected_columns = {
        "place": rank().over(window.orderBy(desc("n"))),
        "group_total": F.sum("n").over(window),
    }
    assert_same_rows(
        rank_by_count(counts_df, "group", "id", "n"),
        counts_df.withColumns(expected_columns),
    )


@pytest.fixture(scope="module")
def skewed_data(tmp_path_factory):
    """Write edge-case tables where a single order, shipment, phone, document and file account for most rows."""
    tables = generate_edge_case_tables(seed=2)
    rng = random.Random(2)
    hot_key_overrides = {
        "order_versions": lambda n: {
            "version_id": n,
            "order_name": "#1",
            "updated_at": NOON + n // 2 * MINUTE,
        },
        "carrier_rows": lambda n: {
            "file_id": 1,
            "row_no": n,
            "file_name": ARAMEX_FILE,
            "awb": "771",
        },
        "transfer_lines": lambda n: {
            "file_id": 99,
            "row_no": 10 * n,
            "source_document": "RESTOCK",
        },
        "stored_orders": lambda n: {
            "order_id": f"o{n}",
            "phone": "01000000001",
            "sku": "K1, L2",
        },
        "stored_shipments": lambda n: {
            "awb": f"p{n}",
            "order_id": "7",
            "phone": "01000000001",
            "carrier": "Bosta",
        },
    }
    for name, make_overrides in hot_key_overrides.items():
        tables[name] += [
            rng.choice(tables[name]) | make_overrides(n)
            for n in range(1000, 1000 + 2 * HOT_KEY_ROW_COUNT)
        ]
    tables["export_files"].append(listed(99, TRANSFER_FILE, folder="erp/catch-up"))
    return write_tables(tmp_path_factory.mktemp("skewed"), **tables)
