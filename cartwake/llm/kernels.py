"""Run vectorized kernels over DataFrame text columns in slices of bounded byte size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwake.llm.arrays import byte_sizes, list_lengths, slices
from cartwake.operators.columns import prevent_inlining, quoted, unique_column_name
from cartwake.session import new_scratch_path
from cartwake.storage import Storage

# Takes one array per input column (non-null texts or token lists first) and returns one array per output column.
Kernel = Callable[..., Mapping[str, pa.Array | np.ndarray | list]]

# Maximum bytes of text per kernel call. Only a single oversized text can exceed it.
SLICE_BYTES = 1 << 20
# Bytes of text a task buffers per pass over the model parts, to amortize the cost of loading them.
HELD_BYTES = 64 << 20


def column(name: str) -> Column:
    return F.col(quoted(name))


def to_kernel_text(name: str) -> Column:
    """Convert a column to the non-null, valid UTF-8 text that kernels expect."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def with_struct(
    df: DataFrame,
    name: str,
    kernel: Kernel,
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
    prepare: Callable[[Iterator[list]], Iterator[list]] = iter,
) -> DataFrame:
    """Add struct column `name` using a `kernel` that returns one row per input row. Only `inputs` leave the JVM.

    `prepare` preprocesses each task's input batches. It may rebatch them and append arrays for the kernel.
    """
    struct_type = StructType.fromDDL(schema)
    run_kernel = _make_sliced_runner(kernel, struct_type, slice_bytes)

    @arrow_udf(struct_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prepared = prepare(batch.flatten() for batch in batches)
        return (
            result.to_struct_array()
            for arrays in prepared
            for result in run_kernel(arrays)
        )

    return df.withColumn(
        name, prevent_inlining(compute(struct(*_alias_by_position(inputs))))
    )


def with_struct_from_parts(
    df: DataFrame,
    name: str,
    parts: Iterable[object],
    accumulate: Callable[..., list[pa.Array]],
    finalize: Kernel,
    schema: str,
    text: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like `with_struct`, for a model with one or more size-bounded `parts`. Runs in one pass without persisting rows.

    The last part is broadcast, and the others are written to shared scratch storage. Each task buffers texts and loads
    the stored parts sequentially. `accumulate(part, texts, *state)` returns the state arrays for the next part, and
    `finalize(part, texts, *state)` computes the result from the last part.
    """
    spark, part_uris, last_part = df.sparkSession, [], next(parts := iter(parts))
    for next_part in parts:
        part_uris.append(_store_part(spark, last_part))
        last_part = next_part
    broadcast_part = broadcast_model(spark, last_part)
    buffer_limit = HELD_BYTES

    def apply_stored_parts(buffer: list[list]) -> list[list]:
        for uri in part_uris:
            filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
            with filesystem.open_input_stream(path) as stream:
                part = pickle.loads(stream.read())
            buffer = [[arrays[0], *accumulate(part, *arrays)] for arrays in buffer]
            del part
        return buffer

    def prepare(batches: Iterator[list]) -> Iterator[list]:
        buffer, buffered_bytes = [], 0
        for texts in (
            batch[row_slice]
            for (batch,) in batches
            for row_slice in slices(byte_sizes(batch), slice_bytes)
        ):
            if buffered_bytes >= buffer_limit:
                yield from apply_stored_parts(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append([texts])
            buffered_bytes += texts.nbytes
        yield from apply_stored_parts(buffer) if buffer else ()

    def kernel(*arrays: pa.Array) -> Mapping:
        return finalize(broadcast_part.value, *arrays)

    return with_struct(
        df,
        name,
        kernel,
        schema,
        text,
        slice_bytes=slice_bytes,
        prepare=prepare if part_uris else iter,
    )


def _store_part(spark: SparkSession, part: object) -> str:
    storage = Storage(spark, folder := new_scratch_path(spark, "model-part"))
    storage.make_folder(folder)
    filesystem, path = pyarrow.fs.FileSystem.from_uri(
        uri := storage.arrow_address(f"{folder}/part")
    )
    with filesystem.open_output_stream(path) as stream:
        stream.write(cloudpickle.dumps(part))
    return uri


def with_kernel_columns(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like `with_struct`, but add each field as a top-level column."""
    name = unique_column_name(df, "results")
    return flatten_struct(
        with_struct(df, name, kernel, schema, *inputs, slice_bytes=slice_bytes), name
    )


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Flatten struct column `name` into top-level columns, replacing existing columns with the same names."""
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def flat_map_kernel(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `kernel` to `inputs`, allowing any number of output rows per input row."""
    struct_type = StructType.fromDDL(schema)
    run_kernel = _make_sliced_runner(kernel, struct_type, slice_bytes)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (result for batch in batches for result in run_kernel(batch.columns))

    return df.select(*_alias_by_position(inputs)).mapInArrow(compute, struct_type)


def _alias_by_position(inputs: tuple[Column, ...]) -> list[Column]:
    return [col.alias(f"input_{position}") for position, col in enumerate(inputs)]


def _make_sliced_runner(
    kernel: Kernel, struct_type: StructType, slice_bytes: int
) -> Callable[[list], Iterator[pa.RecordBatch]]:
    arrow_schema = to_arrow_schema(struct_type)

    def run_kernel(inputs: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        sizes = (
            list_lengths(inputs[0])
            if pa.types.is_list(inputs[0].type)
            else byte_sizes(inputs[0])
        )
        for row_slice in slices(sizes, slice_bytes):
            yield pa.RecordBatch.from_pydict(
                kernel(*(values[row_slice] for values in inputs)), arrow_schema
            )
        # Workers are reused across tasks, and Arrow's allocator would otherwise retain the largest batch's memory.
        pa.default_memory_pool().release_unused()

    return run_kernel


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object from this package so that each Python worker loads it once. Its size must be bounded."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object. Broadcasts use plain pickle, which stores classes by reference."""

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)
