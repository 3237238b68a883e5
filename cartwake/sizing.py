"""Size estimates from planner statistics, used to choose between a simple plan and a scalable one.

The estimates do not trigger Spark jobs or affect results.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from cartwake.session import materialize

# The value Spark reports for a source of unknown size.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_input_bytes(df: DataFrame) -> float:
    """Estimate the total input size of `df` in bytes, or return infinity if it is unknown."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    return size if size < _UNKNOWN_BYTES else math.inf


def has_small_input(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within the broadcast threshold, and so fits in one task."""
    return estimate_input_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate makes `df` eligible for a broadcast join."""
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= _get_broadcast_threshold(df.sparkSession)


def materialize_if_needed(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` for reuse, unless its input is small enough that recomputing is cheaper."""
    return df if has_small_input(df) else materialize(df, prefix)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
