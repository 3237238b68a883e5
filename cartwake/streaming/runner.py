"""Read feeds as streams and process them in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from cartwake.session import scratch_scope
from cartwake.sources.catalog import resolve_feed_schema
from cartwake.workspace import Workspace


@dataclass(frozen=True)
class Pace:
    """Trigger and retention settings. By default, a stream processes all available data and stops, like a batch job."""

    # Processing-time trigger interval, such as "1 minute". If set, the stream keeps running and polls for new files.
    every: str | None = None
    # Maximum number of files per feed in each micro-batch.
    files_per_batch: int | None = None
    # Number of versions written by this run to retain per table. Readers must finish within that many batches.
    versions_kept: int = 10


AVAILABLE_NOW = Pace()


def read_feed_stream(workspace: Workspace, feed_name: str, trigger: Pace) -> DataFrame:
    """Read a feed's Parquet files as a stream, using its declared schema."""
    reader = workspace.spark.readStream.schema(
        resolve_feed_schema(workspace.spark, workspace.data_dir, feed_name)
    )
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    # Use a glob pattern so the path can be either a single file or a folder.
    return reader.parquet(f"{workspace.data_dir}/{{{feed_name}.parquet}}")


def run_stream(
    workspace: Workspace,
    table_name: str,
    stream: DataFrame,
    process_batch: Callable[[Workspace, DataFrame], object],
    trigger: Pace,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Call `process_batch` on each micro-batch of new or changed rows, and return its target table `table_name`.

    Checkpoints are written to `checkpoint_dir`, by default a workspace folder named after the table, so a later run
    resumes where this one stopped. Per-batch data does not accumulate: scratch files are deleted after each batch,
    and tables in the workspace passed to `process_batch` expire the older versions written by this run.
    """
    workspace = replace(workspace, versions_kept=trigger.versions_kept)

    def process_in_scratch_scope(batch: DataFrame, _: int) -> None:
        with scratch_scope(workspace.spark):
            process_batch(workspace, batch)

    writer = stream.writeStream.outputMode("update").foreachBatch(
        process_in_scratch_scope
    )
    writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation",
        checkpoint_dir or f"{workspace.output_dir}/progress/{table_name}",
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    table = workspace.table(table_name)
    if not table.current().number:
        # No data has arrived yet, so process an empty batch to create the table.
        process_in_scratch_scope(workspace.spark.createDataFrame([], stream.schema), 0)
    return table.read()
