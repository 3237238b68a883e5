"""The locations and settings that a job runs with."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cartwake.notices import log_metrics, warn_if_any_rows
from cartwake.operators.columns import conform_to_schema
from cartwake.rules import RuleBook
from cartwake.schemas import FEED_SCHEMAS, LOOKUP_RULES, STORED_TABLE_SCHEMAS
from cartwake.session import new_scratch_path
from cartwake.settings import DEFAULTS, Settings
from cartwake.sinks.reports import Report
from cartwake.sinks.tables import Table
from cartwake.sources.catalog import (
    read_feed_with_inferred_schema,
    read_table,
    get_stored_table,
)


@dataclass(frozen=True)
class Workspace:
    """Job context that reads feeds from `data_dir` and writes tables, reports and stream checkpoints to `output_dir`.

    If both are the same directory, loads update the stored tables that the read-only queries see.
    Otherwise, each stored table is seeded from the one in `data_dir`, which is left unchanged.
    If `versions_kept` is set, each table deletes its older versions, but only those written by this workspace instance.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    settings: Settings = DEFAULTS
    given_feeds: Mapping[str, DataFrame] = field(default_factory=dict)
    versions_kept: int | None = None
    _open_tables: dict[str, Table] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def trial(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> "Workspace":
        """Create a dry-run workspace: jobs run in full but write to a new scratch directory, not to `data_dir`."""
        return cls(spark, data_dir, new_scratch_path(spark, "trial"), settings)

    def with_feeds(self, **feeds: DataFrame) -> "Workspace":
        """Return a copy of this workspace with the named feeds overridden, e.g. by data read from raw files."""
        return replace(self, given_feeds={**self.given_feeds, **feeds})

    @cached_property
    def rules(self) -> RuleBook:
        return RuleBook.from_table(self.feed("lookup_rules"))

    @cached_property
    def header_rules(self) -> RuleBook:
        """Header mappings for the ERP workbooks and shared sheets, exposed as each feed's `header` rule set."""
        rules = self.feed("header_rules").selectExpr(
            "*", "'header' AS rule_set", "'equals' AS match_kind"
        )
        return RuleBook.from_table(conform_to_schema(rules, LOOKUP_RULES))

    def feed(self, name: str) -> DataFrame:
        """Read a feed with its declared schema."""
        if name in self.given_feeds:
            return conform_to_schema(self.given_feeds[name], FEED_SCHEMAS[name])
        return read_table(self.spark, self.data_dir, name)

    def feed_as_found(self, name: str) -> DataFrame:
        """Read a feed with its source schema, so that callers can reject it if columns are missing."""
        if name in self.given_feeds:
            return self.given_feeds[name]
        return read_feed_with_inferred_schema(self.spark, self.data_dir, name)

    def table(self, name: str) -> Table:
        if name in self._open_tables:
            return self._open_tables[name]
        seed = (
            get_stored_table(self.spark, self.data_dir, name).current()
            if name in STORED_TABLE_SCHEMAS
            else None
        )
        table = Table(
            self.spark,
            f"{self.output_dir}/{name}",
            seed,
            versions_kept=self.versions_kept,
        )
        # Cache the instance when retention is enabled: only the Table that wrote a version may delete it.
        return (
            self._open_tables.setdefault(name, table) if self.versions_kept else table
        )

    def report(self, name: str) -> Report:
        return Report(self.spark, f"{self.output_dir}/reports/{name}")

    def set_aside(
        self,
        name: str,
        rejected_df: DataFrame,
        reason: str,
        log_columns: Sequence[str] = ("*",),
    ) -> None:
        """Quarantine all of a job's rejected rows in the table `name`, and log a warning showing `log_columns`."""
        warn_if_any_rows(
            self.table(name).replace(rejected_df).select(*log_columns),
            reason,
            f"{self.output_dir}/{name}",
        )

    def keep_figures(self, name: str, metrics_df: DataFrame, subject: str) -> None:
        """Write all of a job's metrics to the table `name`, and log them."""
        log_metrics(
            self.table(name).replace(metrics_df), subject, f"{self.output_dir}/{name}"
        )
