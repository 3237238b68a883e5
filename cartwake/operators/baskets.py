"""Count item co-occurrences across baskets, with bounded work per row regardless of basket size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    sort_array,
)

from cartwake.operators.columns import aliased_columns
from cartwake.operators.skew import skew_join
from cartwake.session import materialize

TILE_ITEMS = 32


def find_frequent_pairs(
    baskets: DataFrame, min_baskets: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_baskets` baskets.

    `baskets` has two columns: a unique ID and a sorted array of distinct items. The result has `item_a` < `item_b`,
    their co-occurrence count (`together`) and each item's basket count (`baskets_a`, `baskets_b`).
    Pairs are aggregated map-side, so only partial counts are shuffled.
    """
    baskets = baskets.toDF("basket", "items")
    item_counts = (
        baskets.select(explode("items").alias("item"))
        .groupBy("item")
        .agg(count("*").alias("baskets"))
    )
    frequent_items = materialize(
        item_counts.filter(f"baskets >= {min_baskets}"), "frequent-items"
    )
    small_baskets = baskets.filter(f"size(items) BETWEEN 2 AND {tile_items}")
    tiles = small_baskets.selectExpr(
        "items AS rows", "items AS columns", "true AS diagonal"
    ).union(
        _split_into_tiles(
            baskets.filter(f"size(items) > {tile_items}"),
            frequent_items.select("item"),
            tile_items,
        )
    )
    pairs = (
        tiles.selectExpr("posexplode(rows) AS (row, one)", "columns", "diagonal")
        .selectExpr(
            "one",
            "explode(IF(diagonal, slice(columns, row + 2, size(columns)), columns)) AS other",
        )
        .groupBy(
            least("one", "other").alias("item_a"),
            greatest("one", "other").alias("item_b"),
        )
        .agg(count("*").alias("together"))
        .filter(f"together >= {min_baskets}")
    )
    pairs = skew_join(
        pairs,
        frequent_items.toDF("item_a", "baskets_a"),
        ["item_a"],
        spread_by=["item_b"],
    )
    pairs = skew_join(
        pairs,
        frequent_items.toDF("item_b", "baskets_b"),
        ["item_b"],
        spread_by=["item_a"],
    )
    return pairs.select("item_a", "item_b", "together", "baskets_a", "baskets_b")


def _split_into_tiles(
    large_baskets: DataFrame, frequent_items: DataFrame, tile_items: int
) -> DataFrame:
    """Partition each large basket's item-by-item matrix into tiles that are distributed across tasks.

    Items below the minimum support are dropped first, since they cannot be part of a frequent pair.
    """
    items = large_baskets.selectExpr(
        "basket",
        f"int(ceil(size(items) / {tile_items})) AS bands",
        "explode(items) AS item",
    )
    bands = (
        skew_join(items, frequent_items, ["item"], spread_by=["basket"], how="inner")
        .groupBy("basket", "bands", expr("pmod(hash(item), bands) AS band"))
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    return (
        bands.selectExpr(
            "basket", "band", "items", "explode(sequence(0, bands - 1)) AS other_band"
        )
        .groupBy(
            "basket",
            least("band", "other_band").alias("low"),
            greatest("band", "other_band").alias("high"),
        )
        .agg(
            *aliased_columns(
                rows="min_by(items, band)",
                columns="max_by(items, band)",
                sides="count(*)",
            )
        )
        # Drop off-diagonal tiles that have only one side because the other band is empty.
        .filter("low = high OR sides = 2")
        .selectExpr("rows", "columns", "low = high AS diagonal")
    )
