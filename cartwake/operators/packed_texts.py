"""Pack string columns to reduce the size of wide rows during a shuffle or sort.

Spark stores an eight-byte offset and length for each string value and pads the value to a multiple of eight bytes.
With many short strings, this overhead is a large part of the row and compresses poorly. Pass-through string columns
are therefore concatenated into a single column.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType

from cartwake.operators.columns import quoted, unique_column_name

# SQL expressions for the control characters used as the field separator and the null marker.
_SEPARATOR, _NULL = "char(31)", "char(30)"


def with_texts_packed(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], used: Collection[str]
) -> DataFrame:
    """Pack the string columns not in `used`, apply `transform`, then unpack them.

    `transform` must preserve every column and must not read string columns other than those in `used`. Columns it
    adds come first in the result. Packing is lossless: rows whose strings contain either control character or invalid
    UTF-8 cannot be split reliably, so they fall back to an array column.
    """
    string_cols = [
        field.name
        for field in df.schema
        if field.dataType == StringType() and field.name not in used
    ]
    if len(string_cols) < 2:
        result_df = transform(df)
        return result_df.select(
            *map(quoted, [*result_df.drop(*df.columns).columns, *df.columns])
        )
    packed_col = unique_column_name(df, "joined")
    fallback_col = unique_column_name(df, "listed")
    cols_sql = ", ".join(map(quoted, string_cols))
    concat_sql = f"concat_ws({_SEPARATOR}, {', '.join(f'coalesce({quoted(name)}, {_NULL})' for name in string_cols)})"
    has_marker_sql = " OR ".join(
        f"contains(concat_ws('', {cols_sql}), {marker})"
        for marker in (_SEPARATOR, _NULL)
    )
    packed_df = df.withColumn(
        packed_col, expr(f"IF({has_marker_sql}, NULL, try_validate_utf8({concat_sql}))")
    )
    result_df = transform(
        packed_df.withColumn(
            fallback_col, expr(f"IF({packed_col} IS NULL, array({cols_sql}), NULL)")
        ).drop(*string_cols)
    )
    split_df = result_df.withColumn(
        packed_col, expr(f"split({packed_col}, {_SEPARATOR})")
    )
    unpack_exprs = {
        name: f"coalesce(nullif({packed_col}[{index}], {_NULL}), {fallback_col}[{index}]) AS {quoted(name)}"
        for index, name in enumerate(string_cols)
    }
    added_cols = result_df.drop(packed_col, fallback_col, *df.columns).columns
    return split_df.selectExpr(
        *(unpack_exprs.get(name, quoted(name)) for name in [*added_cols, *df.columns])
    )
