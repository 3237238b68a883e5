"""Read and write folders of raw API pages: one `.json` file per response, containing the unmodified body.

Response metadata is encoded in the file name as underscore-separated fields, in any order:

    poll-12_no-3_id-4711_http-200.json

All fields are optional, and unknown fields are ignored. `http-none` means the request got no response, and a missing
status defaults to 200. A page without an id is assigned one that increases with its modification time. Producers should
write to a dot-prefixed temporary file and then rename it, so readers never see a partially written page.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, regexp_extract

from cartwake.sources.folders import (
    file_suffix,
    list_files,
    read_folder,
    require_folder,
    with_contents,
    write_contents,
)

# By default, Spark ignores files over a week older than the latest file, but late pages must always be processed.
_MAX_FILE_AGE = "36500d"


def land_pages(pages: DataFrame, folder: str) -> int:
    """Write rows of the `order_pages` feed as files in `folder`, from the executors, and return the row count.

    Each file is written atomically, so a stream can read the folder concurrently. A null body produces an empty file.
    """
    name_parts = "'poll-' || poll_id, 'no-' || page_no, 'id-' || page_id, 'http-' || coalesce(string(http_status), 'none')"
    files = pages.selectExpr(
        f"concat_ws('_', {name_parts}) || '.json' AS stored_name",
        "binary(nvl(body, '')) AS content",
    )
    return write_contents(files, folder).count()


def _files_to_pages(files: DataFrame, fallback_id: Column) -> DataFrame:
    """Convert rows of file_name, modified_at and content to the `order_pages` feed schema."""

    def extract_field(label: str, pattern: str = "-?[0-9]+") -> Column:
        return nullif(
            regexp_extract(
                "file_name", rf"(?:\A|_){label}-({pattern})(?![0-9A-Za-z])", 1
            ),
            lit(""),
        )

    return files.select(
        coalesce(extract_field("id").try_cast("bigint"), fallback_id).alias("page_id"),
        coalesce(extract_field("poll").try_cast("bigint"), lit(1)).alias("poll_id"),
        coalesce(
            extract_field("no").try_cast("int"), fallback_id.try_cast("int")
        ).alias("page_no"),
        col("modified_at").alias("fetched_at"),
        coalesce(extract_field("http", "-?[0-9]+|none"), lit("200"))
        .try_cast("int")
        .alias("http_status"),
        col("content").cast("string").alias("body"),
    )


def _is_page_file() -> Column:
    return file_suffix("file_name") == ".json"


def _generate_id_from_mtime() -> Column:
    """Generate an id independent of other files: the mtime in milliseconds, followed by a 21-bit file name hash."""
    mtime_ms = "timestampdiff(MILLISECOND, TIMESTAMP_NTZ '1970-01-01', modified_at)"
    return expr(f"shiftleft({mtime_ms}, 21) | pmod(xxhash64(file_name), {1 << 21})")


def read_page_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all pages in `folder` with the `order_pages` feed schema. Pages without an id are numbered oldest first."""
    return _files_to_pages(
        with_contents(read_folder(spark, folder).filter(_is_page_file())),
        col("file_id"),
    )


def read_page_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream pages from `folder`, reading each once. Spark emits no row for an empty file; see `list_empty_pages`."""
    require_folder(spark, folder)
    reader = spark.readStream.format("binaryFile").options(
        pathGlobFilter="*.[jJ][sS][oO][nN]", maxFileAge=_MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    reader = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    files = reader.load(re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", folder)).selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, unix_millis(modificationTime) * 0.001) AS modified_at",
        "content",
    )
    return _files_to_pages(files, _generate_id_from_mtime())


def list_empty_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pages in `folder` that have no body, using the listing alone without opening any files."""
    files = list_files(spark, folder).filter(_is_page_file() & (col("size") == 0))
    return _files_to_pages(
        files.withColumn("content", lit(None).cast("binary")), _generate_id_from_mtime()
    )
