"""Executor-side file parsing: each task opens raw files directly and streams their rows as Arrow batches."""

import csv
import io
import posixpath
from collections.abc import Iterator
from itertools import batched, chain, pairwise
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs

from cartwake.sources.xlsx import sheet_rows

# Each file's rows are followed by a summary row with a null `row_no`, the `row_count` and any `error` that ended parsing.
PARSED_ROW_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("sheet_no", pa.int32()),
        ("sheet", pa.string()),
        ("row_no", pa.int64()),
        ("cells", pa.list_(pa.string())),
        ("row_count", pa.int64()),
        ("error", pa.string()),
    ]
)
_ROWS_PER_BATCH = 5_000
# Sentinels that cannot occur in valid UTF-8: one escapes lone carriage returns for the CSV reader, the other marks EOF.
_LONE_RETURN, _END = "\ud800", "\ud801"


def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse the files in a listing into `PARSED_ROW_SCHEMA` batches. Each input row names the `sheet` to read.

    Corrupt content only stops parsing of that file. A file that cannot be opened fails the task, which Spark retries.
    """
    for file in (file for batch in batches for file in batch.to_pylist()):
        fs, root = pyarrow.fs.FileSystem.from_uri(file["location"])
        with fs.open_input_file(posixpath.join(root, file["stored_name"])) as stream:
            is_csv = file["stored_name"].lower().endswith(".csv")
            rows = (
                _iter_csv_rows(stream)
                if is_csv
                else _iter_workbook_rows(stream.read(), file["sheet"])
            )
            file_metadata = {"file_id": file["file_id"], "file_name": file["file_name"]}
            for batch in batched(_with_summary(rows), _ROWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(
                    [file_metadata | row for row in batch], PARSED_ROW_SCHEMA
                )


class _CorruptFileError(Exception):
    pass


def _with_summary(rows: Iterator[dict]) -> Iterator[dict]:
    summary = {"row_count": 0}
    try:
        for row in rows:
            summary["row_count"] += 1
            yield row
    except _CorruptFileError as error:
        summary["error"] = str(error)
    yield summary


def _iter_workbook_rows(content: bytes, sheet_name: str | None) -> Iterator[dict]:
    try:
        yield from sheet_rows(io.BytesIO(content), sheet_name)
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt archives raise too many exception types to list, and none of them should fail the job.
        raise _CorruptFileError(f"{type(error).__name__}: {error}") from error


def _iter_csv_rows(stream: BinaryIO) -> Iterator[dict]:
    """Yield CSV records, numbering the header as row 1. Records end at LF or CRLF, and empty lines are skipped."""
    csv.field_size_limit(2**31 - 1)
    lines = io.TextIOWrapper(stream, "utf-8-sig", newline="\n")
    escaped_lines = (
        line.replace("\r", _LONE_RETURN).replace(f"{_LONE_RETURN}\n", "\r\n")
        for line in lines
    )
    records = filter(None, csv.reader(chain(escaped_lines, [_END], [_END])))
    try:
        for row_no, (record, _) in enumerate(pairwise(records), 1):
            if record == [_END]:
                return
            cells = [cell.replace(_LONE_RETURN, "\r") or None for cell in record]
            yield {"sheet_no": 1, "row_no": row_no, "cells": cells}
    except UnicodeDecodeError as error:
        raise _CorruptFileError("not valid UTF-8") from error
    # An unterminated quoted field consumed both EOF sentinels.
    raise _CorruptFileError("ends inside quotes")
