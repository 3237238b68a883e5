"""Exact deduplication of documents by text, using only built-in DataFrame functions.

Rows are shuffled once, on a 128-bit hash of their normalised text. Rows with the same hash are then compared byte for
byte, so a hash collision never merges different texts.
"""

import string
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    count,
    desc_nulls_last,
    explode,
    isnull,
    length,
    lit,
    lower,
    md5,
    octet_length,
    pmod,
    row_number,
    sequence,
    translate,
    unhex,
    when,
)

from cartwake.llm.kernels import column
from cartwake.operators.columns import union_by_name, unique_column_name
from cartwake.operators.skew import HotKeys
from cartwake.session import get_shuffle_partitions

# Salts are hash-partitioned across tasks, so many salts per task are needed to balance the load.
_SALTS_PER_TASK = 100


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # `lower` is many times faster than `translate` and is equivalent for ASCII-only text.
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def md5_bytes(text: Column) -> Column:
    return unhex(md5(text))


def group_exact_copies(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: Callable[[Column], Column] = lambda text: text,
    key: str = "doc_id",
    text: str = "text",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Group rows by normalised text and add the `keep_id`, `group_size` and `kept` columns.

    Exactly one row per group is marked `kept`: the one with the smallest or largest `key`, depending on `keep`. Null
    keys sort last. Duplicate rows each count towards the group size, and at most one of them is kept. Null and empty
    texts form one group. Empty input produces an empty DataFrame.

    Skewed groups are salted across multiple tasks. Their size and retained key are pre-aggregated and replicated to
    each salt bucket as one extra row.
    """
    agg_fn, sort_fn = {
        "smallest": (F.min, asc_nulls_last),
        "largest": (F.max, desc_nulls_last),
    }[keep]
    hash_col, salt_col, body_col, size_col = (
        unique_column_name(docs, name) for name in ("digest", "salt", "body", "size")
    )
    normalised = normalise(coalesce(column(text), lit("")))
    df = docs.withColumn(hash_col, content_hash(normalised))

    hot_keys = HotKeys.find(df, [hash_col])
    num_salts = (
        hot_keys.parts(_SALTS_PER_TASK * get_shuffle_partitions(docs.sparkSession))
        if hot_keys
        else lit(1)
    )
    hot_totals_df = (
        df.filter(hot_keys.rows if hot_keys else lit(False))
        .groupBy(hash_col, normalised.alias(body_col))
        .agg(agg_fn(column(key)).alias(key), count("*").alias(size_col))
        .withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
    )
    df = union_by_name(
        df.withColumn(salt_col, pmod(F.hash(column(key)), num_salts)), hot_totals_df
    ).repartition(hash_col, salt_col)

    ordered_window = Window.partitionBy(hash_col, salt_col, body_col).orderBy(
        asc_nulls_first(size_col), sort_fn(column(key))
    )
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    keep_id = agg_fn(column(key)).over(group_window)
    output_columns = {
        "keep_id": keep_id,
        "group_size": coalesce(
            F.max(size_col).over(group_window), count("*").over(group_window)
        ),
        "kept": (row_number().over(ordered_window) == 1)
        & column(key).eqNullSafe(keep_id),
    }
    df = df.withColumn(
        body_col, coalesce(body_col, normalised).cast("binary")
    ).withColumns(output_columns)
    return df.filter(isnull(size_col)).drop(hash_col, salt_col, body_col, size_col)


def drop_exact_copies(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: Callable[[Column], Column] = lambda text: text,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, returning the rows that `group_exact_copies` marks as kept, unchanged."""
    aliases = {name: f"column_{position}" for position, name in enumerate(docs.columns)}
    grouped_df = group_exact_copies(
        docs.toDF(*aliases.values()), keep, normalise, aliases[key], aliases[text]
    )
    return grouped_df.filter("kept").select(*aliases.values()).toDF(*aliases)
