"""Order-dependent aggregates: first values, and distinct values in order of first occurrence.

Ordering always comes from a `seq` column, never from the physical row order.

Building a list requires collecting a group's rows, which is only safe for groups of bounded size.
`split_by_group_size` separates out the large groups, and `get_first_occurrences` reduces them to their
distinct values, which the result must hold anyway. Small groups skip this pre-aggregation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from cartwake.operators.columns import aliased_columns, quoted
from cartwake.operators.skew import with_membership_flag

# Maximum number of rows per group to collect without pre-aggregation.
SMALL_GROUP_ROWS = 1_000


def with_row_sequence(df: DataFrame) -> DataFrame:
    """Add `seq`, which encodes file_id and row_no as one number. Unlike a struct, it can be aggregated without a sort."""
    return df.withColumn(
        "seq", F.expr(f"CAST(file_id AS decimal(19,0)) * {10**19} + row_no")
    )


def split_by_group_size(
    df: DataFrame,
    key: str,
    max_rows: int = SMALL_GROUP_ROWS,
    group_sizes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into groups of at most `max_rows` rows and larger groups. Null keys form a group too.

    Pass `group_sizes` to save a scan if each key's `row_count` is already known. Groups are identified by hash;
    a collision can only classify a small group as large, which is harmless.
    """
    group_hash = xxhash64(key).alias("_group")
    if group_sizes is None:
        large_groups = (
            df.groupBy(group_hash)
            .count()
            .filter(f"count > {max_rows}")
            .select("_group")
        )
    else:
        large_groups = (
            group_sizes.filter(f"row_count > {max_rows}").select(group_hash).distinct()
        )
    flagged = with_membership_flag(
        df.select("*", group_hash), large_groups, "_large", spread_by=["seq"]
    )
    return flagged.filter("NOT _large").drop("_group", "_large"), flagged.filter(
        "_large"
    ).drop("_group", "_large")


def get_first_occurrences(
    df: DataFrame, keys_by_column: Mapping[str, Sequence[str]], **aggregates: str
) -> DataFrame:
    """Return one row per string column and distinct value, with its first `seq` and the other columns set to null.

    `keys_by_column` maps each column to the grouping keys within which its values are deduplicated. `aggregates` are
    grouped by all of those keys and returned in separate rows. Everything is computed in a single pass.
    """
    field_indices = {name: index for index, name in enumerate(keys_by_column, 1)}
    values = ", ".join(["''" if aggregates else "NULL", *map(quoted, field_indices)])
    exploded = df.selectExpr(
        "*", f"posexplode(array({values})) AS (_field, _value)"
    ).filter("_value IS NOT NULL")
    keys = list(
        dict.fromkeys(
            key for column_keys in keys_by_column.values() for key in column_keys
        )
    )

    def build_key_expr(key: str) -> str:
        indices = [
            0,
            *(
                index
                for name, index in field_indices.items()
                if key in keys_by_column[name]
            ),
        ]
        return f"IF(_field IN ({', '.join(map(str, indices))}), {quoted(key)}, NULL)"

    agg_exprs = {
        name: f"{aggregate} FILTER (WHERE _field = 0)"
        for name, aggregate in aggregates.items()
    }
    value_exprs = {
        name: f"IF(_field = {index}, _value, NULL)"
        for name, index in field_indices.items()
    }
    return (
        exploded.groupBy(
            *aliased_columns(**{key: build_key_expr(key) for key in keys}),
            "_field",
            "_value",
        )
        .agg(*aliased_columns(seq="min(seq)", **agg_exprs))
        .select(*keys, "seq", *aggregates, *aliased_columns(**value_exprs))
    )


def first_non_null(column: str) -> Column:
    """Aggregate `column` to its first non-null value by `seq`, keeping the column name."""
    return F.expr(
        f"min_by({quoted(column)}, seq) FILTER (WHERE {quoted(column)} IS NOT NULL) AS {quoted(column)}"
    )


def collect_ordered_rows(columns: Sequence[str], where: str = "true") -> Column:
    """Aggregate `columns` of the rows matching `where` into an array of structs sorted by `seq`."""
    return F.expr(
        f"sort_array(collect_list(struct(seq, {', '.join(map(quoted, columns))})) FILTER (WHERE {where}))"
    )


def concat_distinct(
    array_col: str, columns: Sequence[str], separator: str = ", "
) -> dict[str, Column]:
    """For each of `columns` in `array_col`, concatenate its distinct non-null values in order; null if there are none."""
    concat_exprs = {
        name: f"array_join(array_distinct({array_col}.{quoted(name)}), {separator!r})"
        for name in columns
    }
    return {name: F.expr(f"nullif({expr}, '')") for name, expr in concat_exprs.items()}
