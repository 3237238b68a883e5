"""CSV reports with string-only columns, fully overwritten on every run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
)

from cartwake.errors import InputError
from cartwake.functions.numbers import format_plain_number
from cartwake.operators.columns import quoted
from cartwake.sinks.versions import Version, VersionLog

# RFC 4180 in UTF-8, preserving whitespace and line breaks inside cells.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def render_cells(df: DataFrame, list_separator: str = "|") -> DataFrame:
    """Format all columns as strings: ISO dates and times, plain numbers and joined arrays. Nulls are preserved."""

    def format_column(field: StructField):
        value = col(quoted(field.name))
        if isinstance(field.dataType, ArrayType):
            return array_join(value.cast("array<string>"), list_separator)
        if isinstance(field.dataType, DecimalType | DoubleType | FloatType):
            return format_plain_number(value)
        return value.cast("string")

    return df.withColumns(
        {
            field.name: format_column(field)
            for field in df.schema
            if field.dataType != StringType()
        }
    )


class Report:
    """A report at `path`, stored in input row order as one CSV file per partition, each with a header."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._log = VersionLog(spark, path)

    def folder(self) -> str | None:
        """Return the current version's directory, or None if the report has never been published."""
        version = self._log.latest()
        return version.paths[0] if version else None

    def publish(self, df: DataFrame, headers: Sequence[str] | None = None) -> "Report":
        """Create or fully overwrite the report, even if `df` is empty.

        `headers` overrides the column names in the header row, one per column, and may contain blanks or duplicates.
        """
        base = self._log.latest() or Version()
        output_dir = self._log.new_folder(base)
        formatted = render_cells(df)
        (formatted.toDF(*headers) if headers else formatted).write.options(
            **_CSV_OPTIONS, quoteAll=True
        ).csv(output_dir)
        self._log.commit(base, [output_dir], formatted.schema)
        return self

    def read(self) -> DataFrame:
        """Read the published report. Empty cells are returned as empty strings."""
        version = self._log.latest()
        if version is None:
            raise InputError(f"there is no report at {self._log.path}")
        reader = self._spark.read.schema(version.schema).options(
            **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
        )
        return reader.csv(list(version.paths)).fillna("")
