"""Log job warnings and metrics through the `cartwake` logger."""

import logging

from pyspark.sql import DataFrame

from cartwake.session import new_scratch_path

log = logging.getLogger("cartwake")

# Maximum number of rows to include in a log line or error message.
MAX_EXAMPLES = 50


def describe_rows(df: DataFrame, path: str | None = None) -> str | None:
    """Format the rows of `df` as a single line, or return None if it is empty.

    Beyond `MAX_EXAMPLES` rows, the line is truncated and reports the total count and the `path` of the full data. If
    no `path` is given, the rows are written to a scratch Parquet directory.
    """
    sample = df.take(MAX_EXAMPLES + 1)
    parts = [
        ", ".join(f"{name}={value!r}" for name, value in row.asDict().items())
        for row in sample[:MAX_EXAMPLES]
    ]
    if len(sample) > MAX_EXAMPLES:
        if path is None:
            df.write.parquet(path := new_scratch_path(df.sparkSession, "notice"))
            df = df.sparkSession.read.parquet(path)
        parts.append(f"all {df.count()} are in {path}")
    return "; ".join(parts) or None


def warn_if_any_rows(df: DataFrame, message: str, path: str | None = None) -> None:
    """Log a warning if `df` is not empty."""
    if summary := describe_rows(df, path):
        log.warning("%s: %s", message, summary)


def log_metrics(metrics: DataFrame, label: str, path: str | None = None) -> None:
    """Log a DataFrame of metrics at INFO level."""
    log.info("%s: %s", label, describe_rows(metrics, path))
