"""Spark session setup and shared scratch directory management."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cartwake.storage import TrackedStorage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SCOPED_SCRATCH: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)

_SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle in a later stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh compiles several hundred classes; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state grows with the number of parcels, so keep it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "cartwake",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended options. The library's results do not depend on them."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SESSION_OPTIONS, **(options or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs and return their results. Errors are raised after all finish."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, with_session(step)) for step in steps
        ]
    return [future.result() for future in futures]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the folder that all executors share, named by `spark.checkpoint.dir`.

    Only a local session may leave that setting out; it then gets a temporary folder that lasts as long as the process.
    """
    return f"{_SCOPED_SCRATCH.get() or _get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory for the block and delete it on exit, even on failure.

    The scope covers this thread and its `run_concurrently` steps. Write any data that must persist
    elsewhere before the block exits.
    """
    root = _get_scratch_root(spark)
    storage = TrackedStorage(spark, root)
    scratch_dir = storage.new_folder(f"{root}/scope")
    token = _SCOPED_SCRATCH.set(scratch_dir)
    try:
        yield
    finally:
        _SCOPED_SCRATCH.reset(token)
        storage.remove(scratch_dir)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
        or _get_local_scratch_dir(spark)
    )
    return root.rstrip("/")


def _get_local_scratch_dir(spark: SparkSession) -> str:
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    scratch_dir = tempfile.mkdtemp(prefix="cartwake-")
    atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(scratch_dir)
    return scratch_dir


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to the shared scratch directory as Parquet and read it back.

    Unlike caching, this survives executor loss, truncates the lineage, and gives the planner accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Use instead of `materialize` when partitioning and row order must be preserved."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(new_scratch_path(df.sparkSession, "checkpoints"))
    return df.checkpoint()
