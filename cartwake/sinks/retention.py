"""Find unreferenced table and report files for a retention policy to clean up. This module deletes nothing.

File age is not a safe criterion: upserts leave most files in place, so even the oldest file may still be in use.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, regexp_extract, substring_index

from cartwake.errors import InputError
from cartwake.operators.columns import aliased_columns
from cartwake.operators.skew import with_group_aggregates
from cartwake.sinks.versions import VersionLog
from cartwake.sources.folders import list_files

_VERSION_FOLDER_PATTERN = "v([0-9]{8,})-[0-9a-f]+"
_VERSION_PARENT_PATTERN = re.compile(rf"(?s)\A.*/(?={_VERSION_FOLDER_PATTERN}(/|\Z))")


def unused_paths(spark: SparkSession, path: str, versions_kept: int) -> DataFrame:
    """List paths under `path` not referenced by the last `versions_kept` versions, with file counts and sizes.

    A fully unreferenced version directory is listed as one path; otherwise its unused files are listed individually.
    Writes always start from the current version, so listed paths are never needed again and concurrent writes are safe.
    Directories of retained versions and in-progress writes are excluded, as are paths not named by this library.
    Readers of older versions and shallow copies that share the table's files are not detected.
    """
    if versions_kept < 1:
        raise InputError("at least the current version must be kept")
    log = VersionLog(spark, path)
    if not (retained := log.recent(versions_kept)):
        raise InputError(f"there is no table or report at {log.path}")
    # Manifests list version directories or files in them. Paths are only canonical from that directory onward.
    relative_paths = {
        _VERSION_PARENT_PATTERN.sub("", entry)
        for version in retained
        for entry in version.paths
    }
    referenced = spark.createDataFrame(
        pa.table({"stored_name": pa.array(sorted(relative_paths), pa.string())})
    )
    version_number = regexp_extract(
        "stored_name", rf"\A{_VERSION_FOLDER_PATTERN}/", 1
    ).try_cast("bigint")
    old_files = (
        list_files(spark, log.path, subfolders=True)
        .filter(version_number <= retained[-1].number - versions_kept)
        .withColumn("folder", substring_index("stored_name", "/", 1))
        .join(referenced.toDF("folder"), "folder", "left_anti")
        .join(referenced.withColumn("is_read", lit(True)), "stored_name", "left")
    )
    return (
        with_group_aggregates(
            old_files,
            ["folder"],
            ["stored_name"],
            *aliased_columns(files_read="count(is_read)"),
        )
        .filter("is_read IS NULL")
        .groupBy(
            concat(
                lit(f"{log.path}/"), expr("IF(files_read = 0, folder, stored_name)")
            ).alias("path")
        )
        .agg(*aliased_columns(files="count(*)", bytes="sum(size)"))
    )
