"""Locate and read the feeds and stored tables in a data directory.

A feed is a Parquet file or directory named `<name>.parquet`. A stored table is seeded from such a file and,
from its first load onward, is kept in the versioned directory `<name>/`.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwake.errors import MissingExportError
from cartwake.rules import RuleBook
from cartwake.schemas import FEED_SCHEMAS, STORED_TABLE_SCHEMAS, STRING, build_struct
from cartwake.sinks.tables import Table
from cartwake.sinks.versions import Version
from cartwake.storage import Storage


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def get_stored_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Return the named stored table, which is empty if it has never been loaded and has no seed file."""
    storage = Storage(spark, data_dir)
    seed_path = feed_path(data_dir, name)
    paths = [storage.absolute(seed_path)] if storage.exists(seed_path) else []
    if not paths and not storage.exists(data_dir):
        raise MissingExportError(f"there is no folder {data_dir}")
    return Table(
        spark,
        f"{data_dir}/{name}",
        Version(paths=paths, schema=STORED_TABLE_SCHEMAS[name]),
    )


def resolve_feed_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    """Return a feed's declared schema, with `tags` as a string instead of an array if the files store it that way."""
    declared_schema = FEED_SCHEMAS[name]
    path = feed_path(data_dir, name)
    if "tags" not in declared_schema.names or not Storage(spark, path).exists(path):
        return declared_schema
    try:
        inferred_types = dict(spark.read.parquet(path).dtypes)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # No file has landed yet.
        return declared_schema
    type_overrides = {"tags": STRING} if inferred_types.get("tags") == "string" else {}
    return build_struct(
        **{field.name: field.dataType for field in declared_schema} | type_overrides
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed or stored table with its declared schema."""
    if name in STORED_TABLE_SCHEMAS:
        return (
            get_stored_table(spark, data_dir, name)
            .read()
            .selectExpr(*STORED_TABLE_SCHEMAS[name].names)
        )
    return spark.read.schema(resolve_feed_schema(spark, data_dir, name)).parquet(
        feed_path(data_dir, name)
    )


def read_feed_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a feed with the schema inferred from its files, so jobs can reject it if columns are missing."""
    path = feed_path(data_dir, name)
    if not Storage(spark, path).exists(path):
        raise MissingExportError(f"{name} is missing from {data_dir}")
    return spark.read.parquet(path)


def read_rules(spark: SparkSession, data_dir: str) -> RuleBook:
    return RuleBook.from_table(read_table(spark, data_dir, "lookup_rules"))
