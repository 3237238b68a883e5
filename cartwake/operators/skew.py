"""Joins and group aggregations that stay balanced under key skew.

A single reseller, town, standing ERP document or backfill file can account for a third of a table.
These hot keys are detected with a fixed-size sketch, and only their rows are salted across multiple tasks.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from cartwake.functions.lookups import lookup
from cartwake.operators.columns import quoted, union_by_name, unique_column_name
from cartwake.session import materialize, get_shuffle_partitions
from cartwake.sizing import (
    has_small_input,
    estimate_input_bytes,
    materialize_if_needed,
    will_be_broadcast,
)

# Keys with fewer rows are not worth salting, regardless of their share of the table.
_MIN_HOT_ROWS = 500
_MAX_HOT_KEYS = 5_000
# Estimate key frequencies from a sample of about this size to keep sketches small on very large tables.
_ESTIMATE_FROM_BYTES = 2**30
# Salts are hash-partitioned, so balancing needs many per task: with 100, task loads differ by about 10%.
_SALTS_PER_TASK = 100
_MAX_INLINE_MEMBERS = 5_000


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"


@dataclass(frozen=True)
class HotKeys:
    """Keys that would each fill more than half of an average shuffle partition. Null can be a hot key.

    They only affect how work is distributed: false positives and false negatives do not change results.
    """

    keys: Sequence[str]
    # Estimated fraction of rows for each hot key, indexed by key hash.
    shares: Mapping[int, float]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys in one scan of the key columns. Each task emits one sketch, and no rows are shuffled."""
        max_keys = min(2 * get_shuffle_partitions(df.sparkSession), _MAX_HOT_KEYS)
        if _ESTIMATE_FROM_BYTES < (input_bytes := estimate_input_bytes(df)) < math.inf:
            df = df.sample(_ESTIMATE_FROM_BYTES / input_bytes, seed=0)
        sketch = (
            f"approx_top_k({_key_hash(keys)}, {max_keys}, {max(16 * max_keys, 1024)})"
        )
        top_keys, row_count = df.selectExpr(sketch, "count(*)").first()
        threshold = max(row_count / max_keys, _MIN_HOT_ROWS)
        return cls(
            keys,
            {
                key_hash: count / row_count
                for key_hash, count in top_keys
                if count >= threshold
            },
        )

    def __bool__(self) -> bool:
        return bool(self.shares)

    @property
    def rows(self) -> Column:
        """A predicate that matches rows with a hot key."""
        return F.expr(
            f"{_key_hash(self.keys)} IN ({', '.join(f'{key_hash}L' for key_hash in self.shares)})"
        )

    def parts(self, total_salts: int) -> Column:
        """Return the number of salts for the row's key: its share of `total_salts` if it is hot, otherwise 1."""
        salt_counts = {
            str(key_hash): math.ceil(share * total_salts)
            for key_hash, share in self.shares.items()
        }
        return when(
            self.rows,
            lookup(F.expr(f"string({_key_hash(self.keys)})"), salt_counts, "int"),
        ).otherwise(1)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: Literal["inner", "left", "full"] = "left",
) -> DataFrame:
    """Compute `left.join(right, keys, how)`, where `left` may be skewed and `right` may be of any size.

    Hot-key rows in `left` are salted using the `spread_by` columns, which should distinguish rows within a key.
    Only the hot-key rows in `right` are replicated. The salt is a hash, so it is deterministic across task retries.
    Hot key detection scans the key columns of `left`, so use `materialize_if_needed` if it is expensive to compute.
    """
    keys = list(keys)
    if has_small_input(left):
        return left.join(right, keys, how)
    can_broadcast = will_be_broadcast(right)
    # A full outer join cannot be broadcast, so it needs skew handling even when the right side is small.
    hot_keys = None if can_broadcast and how != "full" else HotKeys.find(left, keys)
    if not hot_keys:
        return left.join(right, keys, how)
    if how != "full":
        return _salted_join(left, right, hot_keys, spread_by, how)
    left_joined = (
        left.join(right, keys, "left")
        if can_broadcast
        else _salted_join(left, right, hot_keys, spread_by, "left")
    )
    return union_by_name(
        left_joined, right.join(left.select(*keys).distinct(), keys, "left_anti")
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    hot_keys: HotKeys,
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    num_salts = hot_keys.parts(
        _SALTS_PER_TASK * get_shuffle_partitions(left.sparkSession)
    )
    salt_col = unique_column_name(left, "salt")
    salted = left.withColumn(
        salt_col, pmod(F.expr(_key_hash(spread_by)), num_salts).cast("int")
    )
    replicated = right.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*hot_keys.keys, salt_col], how).drop(salt_col)


def with_membership_flag(
    df: DataFrame,
    members: DataFrame,
    flag_col: str,
    spread_by: Sequence[str],
    listed_at_most: int = _MAX_INLINE_MEMBERS,
) -> DataFrame:
    """Add `flag_col`, marking rows whose value is in `members`, a single column of unique, non-null integers.

    Small sets are inlined as an IN predicate, which avoids a join and allows predicate pushdown. Larger sets are joined.
    """
    (column,) = members.columns
    member_rows = members.take(listed_at_most + 1)
    if len(member_rows) <= listed_at_most:
        values = ", ".join(f"{value}L" for (value,) in member_rows)
        return df.withColumn(
            flag_col,
            F.expr(f"{quoted(column)} IN ({values})" if member_rows else "false"),
        )
    # Materialize the members so the planner knows their size and can broadcast them if they fit.
    flags = materialize(members, "members").withColumn(flag_col, lit(True))
    return (
        skew_join(df, flags, [column], spread_by)
        .withColumn(flag_col, isnotnull(flag_col))
        .select(*df.columns, flag_col)
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level `aggregates` (by non-null `keys`) to each row without shuffling a whole group into one task."""
    df = materialize_if_needed(df, "grouped")
    return skew_join(df, df.groupBy(*keys).agg(*aggregates), keys, spread_by)


def with_group_sums(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str], **exprs: Column
) -> DataFrame:
    """Add group sums via `with_group_aggregates`. Small inputs use a window, so chained calls stay in one simple plan."""
    if has_small_input(df):
        return df.withColumns(
            {
                name: F.sum(expr).over(Window.partitionBy(*keys))
                for name, expr in exprs.items()
            }
        )
    return with_group_aggregates(
        df, keys, spread_by, *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )


def rank_by_count(
    df: DataFrame, group_col: str, item_col: str, count_col: str
) -> DataFrame:
    """Add `place`, each item's rank within its group by descending `count_col`, and `group_total`. Ties share a rank.

    The window runs over distinct counts only; a group with a total of n has at most sqrt(2n) of them.
    """
    df = materialize_if_needed(df, "counts")
    group_window = Window.partitionBy(group_col)
    preceding_window = group_window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        df.groupBy(group_col, count_col)
        .agg(F.count("*").alias("_items"))
        .select(
            group_col,
            count_col,
            (zeroifnull(F.sum("_items").over(preceding_window)) + 1).alias("place"),
            F.sum(col(count_col) * col("_items"))
            .over(group_window)
            .alias("group_total"),
        )
    )
    return skew_join(df, ranks, [group_col, count_col], spread_by=[item_col]).select(
        *df.columns, "place", "group_total"
    )
