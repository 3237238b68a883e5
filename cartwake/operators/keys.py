"""Deduplication, uniqueness checks and upserts for keyed tables."""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc, expr, lit, row_number

from cartwake.errors import DuplicateKeysError
from cartwake.functions.identifiers import table_key
from cartwake.functions.text import ColumnOrName
from cartwake.notices import describe_rows
from cartwake.operators.columns import (
    quoted,
    require_columns,
    union_by_name,
    unique_column_name,
)

Keep = Literal["first", "last"]
KEPT = "kept"


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, ordered by `order_by` and numbered from 1 in `rank_col`.

    Spark applies the limit in each map task before the shuffle (`WindowGroupLimit`),
    so even a heavily skewed key shuffles only `n` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        f"{rank_col} <= {n}"
    )


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    keep: Keep = "first",
) -> DataFrame:
    """Keep the first or last row per key, ordered by `order_by`. Nulls sort before all other values."""
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    order_by = order_by if keep == "first" else [desc(column) for column in order_by]
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def prepare_merge_batch(
    batch: DataFrame, key: str, order_by: Sequence[ColumnOrName], keep: Keep = "last"
) -> DataFrame:
    """Normalize the batch's keys to their stored format, drop blank keys and deduplicate by key.

    `order_by` is evaluated on the raw key column, so it can choose between values that normalize to the same key.
    """
    require_columns(batch, [key], "the batch")
    keyed = batch.withColumn("_key", table_key(key)).filter("_key IS NOT NULL")
    return (
        deduplicate_by_key(keyed, ["_key"], order_by, keep)
        .withColumn(key, col("_key"))
        .drop("_key")
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the duplicate keys with their `occurrences` and any additional `aggregates`."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("occurrences"), *aggregates)
        .filter("occurrences > 1")
    )


def require_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Return `df` if its keys are unique; otherwise raise a `DuplicateKeysError` that reports duplicates."""
    if duplicates := describe_rows(find_duplicate_keys(df, keys)):
        raise DuplicateKeysError(f"{table_name} repeats keys: {duplicates}")
    return df


def build_join_condition(
    keys: Sequence[str], left_alias: str, right_alias: str, match_nulls: bool = False
) -> Column:
    """Build an equi-join condition on `keys` between two aliased tables, null-safe if `match_nulls` is set."""
    operator = "<=>" if match_nulls else "="
    return expr(
        " AND ".join(
            f"{left_alias}.{quoted(key)} {operator} {right_alias}.{quoted(key)}"
            for key in keys
        )
    )


def is_up_to_date(newer_by: Sequence[str]) -> str:
    """Return a SQL predicate checking that the row aliased `new` is at least as recent as the one aliased `old`."""
    old_cols, new_cols = (
        ", ".join(f"{alias}.{quoted(name)}" for name in newer_by)
        for alias in ("old", "new")
    )
    return f"struct({new_cols}) >= struct({old_cols})" if newer_by else "true"


def merge_rows(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    newer_by: Sequence[str] = (),
    match_nulls: bool = False,
    action: str | None = None,
    arrange: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Upsert `batch` into `stored`. Keys must be unique in both inputs, so the join cannot be skewed.

    A match overwrites every column present in the batch, including with nulls, and preserves the other columns.
    With `newer_by`, a stored row that is strictly newer by those columns is left unchanged.
    `action` names an additional column that records whether each row was inserted, updated or kept.

    Use `arrange` when the result needs a specific physical layout. It receives the union of both inputs and must add
    columns derived only from the keys, partition by them, and sort by them in order and then by the keys. Rows are then
    merged within their partitions, with no further shuffle or sort, and the added columns are retained.
    """
    require_columns(batch, keys, "the batch")
    require_columns(stored, batch.columns, "the table")
    upsert_condition = f"new._present AND {is_up_to_date(newer_by)}"
    batch_cols = set(batch.columns)
    if arrange:
        joined = _full_join_as_structs(stored, batch, keys, match_nulls, arrange)
        layout_cols = joined.drop("old", "new").columns
    else:
        old_rows, new_rows = (
            df.withColumn("_present", lit(True)) for df in (stored, batch)
        )
        joined = old_rows.alias("old").join(
            new_rows.alias("new"),
            build_join_condition(keys, "old", "new", match_nulls),
            "full",
        )
        layout_cols = []
    action_expr = f"CASE WHEN old._present IS NULL THEN 'inserted' WHEN {upsert_condition} THEN 'updated' ELSE '{KEPT}' END"
    return joined.selectExpr(
        *(
            (
                f"IF({upsert_condition}, new.{quoted(name)}, old.{quoted(name)}) AS {quoted(name)}"
                if name in batch_cols
                else f"old.{quoted(name)}"
            )
            for name in stored.columns
        ),
        *([f"{action_expr} AS {quoted(action)}"] if action else []),
        *map(quoted, layout_cols),
    )


def _full_join_as_structs(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    match_nulls: bool,
    arrange: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the full outer join as `old` and `new` structs, along with the columns added by `arrange`."""
    is_new = unique_column_name(stored, "is_new")
    combined = union_by_name(
        stored.withColumn(is_new, lit(False)), batch.withColumn(is_new, lit(True))
    )
    arranged = arrange(combined)
    layout_cols = [quoted(name) for name in arranged.drop(*combined.columns).columns]
    key_window = f"OVER (PARTITION BY {', '.join([*layout_cols, *map(quoted, keys)])})"
    can_match = (
        "true"
        if match_nulls
        else " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    )
    old_struct, new_struct = (
        f"struct({', '.join(map(quoted, df.columns))}, true AS _present)"
        for df in (stored, batch)
    )
    pairs = arranged.selectExpr(
        *layout_cols,
        f"IF({is_new}, NULL, {old_struct}) AS old",
        f"IF({is_new}, {new_struct}, first(IF({is_new} AND {can_match}, {new_struct}, NULL), true) {key_window}) AS new",
        f"{is_new} AND {can_match} AND NOT min({is_new}) {key_window} AS is_taken",
    )
    return pairs.filter("NOT is_taken").drop("is_taken")
