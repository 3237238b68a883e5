"""Write raw export files to a landing folder and list them as one row per file.

A listing holds file locations, never file contents. The task that parses a file reads its bytes, so filtering, joining
or repartitioning a listing shuffles no content. Listing and file id assignment also run on the executors.
"""

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import suppress
from itertools import batched
from typing import Literal

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    expr,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cartwake.errors import InputError, MissingExportError
from cartwake.functions.text import ColumnOrName
from cartwake.operators.columns import union_by_name
from cartwake.operators.ordered import sort_and_number
from cartwake.session import materialize, get_shuffle_partitions
from cartwake.storage import Storage

_LISTING_NAME = "_listing"
_LISTING_SCHEMA = "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, stored_name string"
# Schema of a directory entry. `modified_at` and `size` are null for subfolders.
_ENTRY_SCHEMA = pa.schema(
    {
        "below": pa.string(),
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size": pa.int64(),
    }
)
_ENTRIES_PER_BATCH = 10_000


def file_suffix(file_name: ColumnOrName) -> Column:
    """Return the lowercase file extension including the dot, or an empty string if there is none."""
    return regexp_extract(lower(file_name), r"\.[a-z0-9]+\z", 0)


def land_files(files: DataFrame, folder: str) -> str:
    """Write each non-null `content` of a file listing to a new `folder`, from the executors.

    Files are stored by id because names may be duplicated or unsafe. A listing, written last to the same folder,
    records the original names, including those of files without content. Each file is written atomically, so failed
    or retried tasks are safe.
    """
    storage = Storage(files.sparkSession, folder)
    if storage.exists(folder):
        raise InputError(f"files are landed in a new folder, but {folder} exists")
    folder = storage.absolute(folder)
    stored_name = when(
        isnotnull("content"), concat("file_id", file_suffix("file_name"))
    ).alias("stored_name")
    named_files = files.select(
        "file_id", "folder", "file_name", "modified_at", stored_name, "content"
    )
    write_contents(named_files, folder).write.parquet(f"{folder}/{_LISTING_NAME}/files")
    return folder


def write_contents(files: DataFrame, folder: str) -> DataFrame:
    """Return `files` without `content`. Evaluating it writes each file atomically to `folder` as its `stored_name`."""
    storage = Storage(files.sparkSession, folder)
    storage.make_folder(folder)
    root_uri = storage.arrow_address(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            non_null_rows = batch.filter(batch["content"].is_valid())
            for name, content in zip(
                non_null_rows["stored_name"].to_pylist(),
                non_null_rows["content"],
                strict=True,
            ):
                temp_path = posixpath.join(root, f".{uuid.uuid4().hex}")
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, posixpath.join(root, name))
            yield batch.drop_columns("content")

    return files.mapInArrow(write_partition, files.drop("content").schema)


def require_folder(spark: SparkSession, folder: str) -> Storage:
    storage = Storage(spark, folder)
    if not storage.exists(folder):
        raise MissingExportError(f"there is no folder {folder}")
    return storage


def read_folder(
    spark: SparkSession,
    folder: str,
    numbered_by: Literal["age", "name"] = "age",
    subfolders: bool = False,
) -> DataFrame:
    """Return one row per file in `folder`: file_id, folder, file_name, modified_at, stored_name and location.

    Files written by `land_files` keep their ids and folders; `stored_name` is null for those without content. In any
    other folder, ids are assigned by modification time (oldest first) or by name. The listing is materialized, so
    files that arrive later do not change it.
    """
    storage = require_folder(spark, folder)
    if storage.exists(f"{folder}/{_LISTING_NAME}"):
        listing = spark.read.schema(_LISTING_SCHEMA).parquet(
            f"{folder}/{_LISTING_NAME}/files"
        )
    else:
        files = materialize(
            list_files(spark, folder, subfolders).drop("size"), "listing"
        )
        sort_columns = (
            ["modified_at", "stored_name"] if numbered_by == "age" else ["stored_name"]
        )
        listing = sort_and_number(files, sort_columns, "file_id")
    return listing.withColumn("location", lit(storage.arrow_address(folder)))


def list_files(spark: SparkSession, folder: str, subfolders: bool = False) -> DataFrame:
    """List each file's folder, file_name, modified_at, stored_name and size, skipping names starting with `.` or `_`.

    File systems list a folder's entries sequentially, so each folder is scanned by a single task. With `subfolders`,
    the traversal is breadth-first and each level's folders are distributed across all tasks.
    """
    root_uri = require_folder(spark, folder).arrow_address(folder)
    entries = _list_entries(spark.range(0, 1, 1, 1).selectExpr("'' AS below"), root_uri)
    parent_levels = []
    while (
        subfolders
        and not (entries := materialize(entries, "entries"))
        .where("size IS NULL")
        .isEmpty()
    ):
        parent_levels.append(entries)
        subfolder_paths = entries.where("size IS NULL").selectExpr(
            "below || file_name || '/' AS below"
        )
        entries = _list_entries(
            subfolder_paths.repartition(get_shuffle_partitions(spark), "below"),
            root_uri,
        )
    files = union_by_name(entries, *parent_levels).where("size IS NOT NULL")
    return files.select(
        concat(lit(folder), expr("left('/' || below, length(below))")).alias("folder"),
        "file_name",
        "modified_at",
        concat("below", "file_name").alias("stored_name"),
        "size",
    )


def _list_entries(folders: DataFrame, root_uri: str) -> DataFrame:
    """List the entries of `folders`, whose `below` column holds paths relative to `root_uri`."""

    def iter_local_entries(path: str) -> Iterator[tuple]:
        with os.scandir(path) as entries:
            for entry in entries:
                # A temporary file may be renamed between the listing and the stat call.
                with suppress(FileNotFoundError):
                    if entry.is_dir(follow_symlinks=False):
                        yield entry.name, None, None
                    elif entry.is_file():
                        yield entry.name, entry.stat().st_mtime_ns // 1000, entry.stat().st_size

    def iter_remote_entries(fs: pyarrow.fs.FileSystem, path: str) -> Iterator[tuple]:
        for entry in fs.get_file_info(pyarrow.fs.FileSelector(path)):
            yield entry.base_name, *(
                (entry.mtime_ns // 1000, entry.size) if entry.is_file else (None, None)
            )

    def is_visible(name: str, size: int | None) -> bool:
        # As in Spark, include partition directories even if the column name starts with an underscore.
        return not name.startswith("." if size is None and "=" in name else ("_", "."))

    def scan_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(root_uri)
        for subpath in (
            subpath for batch in batches for subpath in batch["below"].to_pylist()
        ):
            path = posixpath.join(root, subpath)
            entries = (
                iter_local_entries(path)
                if fs.type_name == "local"
                else iter_remote_entries(fs, path.rstrip("/"))
            )
            visible_entries = (
                (subpath, *entry)
                for entry in entries
                if is_visible(entry[0], entry[-1])
            )
            for rows in batched(visible_entries, _ENTRIES_PER_BATCH):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_ENTRY_SCHEMA))
                )

    return folders.mapInArrow(
        scan_folders, from_arrow_schema(_ENTRY_SCHEMA, prefer_timestamp_ntz=True)
    )


def with_contents(files: DataFrame) -> DataFrame:
    """Add each file's bytes to a listing as `content`. Each file must be small enough to fit in one binary value."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            fs, root = pyarrow.fs.FileSystem.from_uri(file["location"][0].as_py())
            with fs.open_input_file(
                posixpath.join(root, file["stored_name"][0].as_py())
            ) as stream:
                yield file.append_column(
                    "content", pa.array([stream.read()], pa.binary())
                )

    repartitioned = files.where("stored_name IS NOT NULL").repartition(
        get_shuffle_partitions(files.sparkSession)
    )
    return repartitioned.mapInArrow(
        read_partition,
        repartitioned.withColumn("content", lit(None).cast("binary")).schema,
    )
