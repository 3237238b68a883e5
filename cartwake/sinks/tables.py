"""Keyed Parquet tables with atomic upserts.

Large tables are sorted lexicographically by their first key column, and the manifest records each file's min/max key.
An upsert reads only the files whose range includes a batch key, plus adjacent small files.
"""

from collections.abc import Collection, Iterable, Sequence
from functools import partial
from itertools import repeat
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, lit
from pyspark.sql.types import StructField, StructType

from cartwake.errors import InputError
from cartwake.operators.columns import (
    conform_to_schema,
    quoted,
    require_columns,
    union_by_name,
)
from cartwake.operators.keys import (
    KEPT,
    is_up_to_date,
    merge_rows,
    build_join_condition,
)
from cartwake.session import materialize
from cartwake.sinks.layout import (
    TARGET_FILE_BYTES,
    BatchPlacement,
    StoredFile,
    collect_file_stats,
)
from cartwake.sinks.versions import Version, VersionLog
from cartwake.sizing import estimate_input_bytes

# Below this table size, a full rewrite is faster than finding the files that a batch touches.
REWRITE_BELOW_BYTES = 128 * 2**20


class Table:
    """A versioned table at `path`. Reads fall back to `seed` until the first write; seed files are never modified.

    If `versions_kept` is set, this instance deletes files it wrote once that many of its later versions omit them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed: Version | None = None,
        rewrite_below: int | None = None,
        file_bytes: int = TARGET_FILE_BYTES,
        versions_kept: int | None = None,
    ):
        self._spark = spark
        self._log = VersionLog(spark, path, versions_kept)
        self._seed = (
            Version(0, seed.paths, seed.schema, seed.ranges, seed.sizes)
            if seed
            else Version()
        )
        self._rewrite_below = (
            REWRITE_BELOW_BYTES if rewrite_below is None else rewrite_below
        )
        self._file_bytes = file_bytes

    def current(self) -> Version:
        return self._log.latest() or self._seed

    def read(self) -> DataFrame:
        """Read the current snapshot. It stays valid after later writes, as long as its version is retained."""
        return self._rows(self.current())

    def read_as_found(self) -> DataFrame:
        """Like `read`, but infer the schema of seed files instead of applying the declared one."""
        version = self.current()
        is_seed = version.number == 0 and version.paths
        return (
            self._spark.read.parquet(*version.paths) if is_seed else self._rows(version)
        )

    def replace(self, rows: DataFrame, origin: str | None = None) -> DataFrame:
        """Overwrite the table with `rows` and return the new snapshot. `origin` is stored with the version."""
        return self._write_whole(self.current(), rows, origin=origin)

    def read_near(self, batch: DataFrame, key: str) -> DataFrame:
        """Read the table, pruning files by the batch's `key` values. Returns a superset of the matching rows."""
        version = self.current()
        if key not in version.ranges:
            return self._rows(version)
        return self._rows_in(
            BatchPlacement(self._files(version, key), batch, [key]).files_in_range(),
            version.schema,
        )

    def upsert(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        newer_by: Sequence[str] = (),
        match_nulls: bool = False,
        action: str | None = None,
        new_columns: Collection[str] = (),
    ) -> DataFrame:
        """Upsert a batch with unique keys using `merge_rows` and return the new snapshot.

        Only files containing a batch key and adjacent small files are rewritten, sorted by key. Keys issued around
        the same time are clustered, so a batch of recent keys touches few files, and the file count grows only with
        table size. A table not yet sorted by key incurs one full rewrite first. Rows that are stale according to
        `newer_by` do not trigger a rewrite.

        The `action` column is returned but not added to the table schema. Any `new_columns` missing from the table
        are added from the batch and are null for all other rows.
        """
        require_columns(batch, keys, "the batch")
        base, key = self.current(), keys[0]
        schema = base.schema or batch.schema
        added = (
            StructField(name, batch.schema[name].dataType)
            for name in new_columns
            if name not in schema.names
        )
        schema = StructType([*schema, *added])
        if key not in base.ranges:
            target = self._rows(Version(paths=base.paths, schema=schema))
            if not base.paths or estimate_input_bytes(target) < self._rewrite_below:
                return self._write_whole(
                    base,
                    merge_rows(target, batch, keys, newer_by, match_nulls, action),
                    action,
                )

        batch, files = materialize(batch, "batch"), self._files(base, key)
        placement = BatchPlacement(files, batch, keys, self._file_bytes)
        matched = self._files_with_keys(
            placement.files_in_range(), schema, batch, keys, newer_by, match_nulls
        )
        touched = {file for file, is_changed in matched.items() if is_changed}
        if unchanged := matched.keys() - touched:
            batch = materialize(
                _anti_join_stored(
                    self._rows_in(unchanged, schema), batch, keys, match_nulls
                ),
                "batch",
            )
            placement = BatchPlacement(files, batch, keys, self._file_bytes)
        replaced = touched | placement.small_neighbours(touched)
        merge = partial(
            merge_rows,
            self._rows_in(replaced, schema),
            batch,
            keys,
            newer_by,
            match_nulls,
            action,
        )
        merged = merge()
        untouched = [file for file in files if file not in replaced]
        written = []
        if placement:
            placement.write(
                merge,
                output_dir := self._log.new_folder(base),
                replaced,
                touched,
                estimate_input_bytes(batch),
            )
            written = collect_file_stats(
                self._spark.read.schema(merged.schema).parquet(output_dir), key
            )

        files = sorted(untouched + written)
        version = self._log.commit(
            base,
            [file.path for file in files],
            merged.select(*map(quoted, schema.names)).schema,
            ranges={key: {file.path: [file.least, file.greatest] for file in files}},
            sizes=[file.size for file in files],
        )
        if action:
            untouched_rows = self._rows_in(untouched, schema).withColumn(
                action, lit(KEPT)
            )
            return union_by_name(self._rows_in(written, merged.schema), untouched_rows)
        return self._rows(version)

    def _write_whole(
        self,
        base: Version,
        rows: DataFrame,
        action: str | None = None,
        origin: str | None = None,
    ) -> DataFrame:
        output_dir = self._log.new_folder(base)
        rows.write.parquet(output_dir)
        self._log.commit(
            base,
            [output_dir],
            (rows.drop(action) if action else rows).schema,
            origin=origin,
        )
        return self._rows(Version(paths=[output_dir], schema=rows.schema))

    def _rows(self, version: Version) -> DataFrame:
        if version.schema is None:
            raise InputError(f"there is no table at {self._log.path}")
        if not version.paths:
            return conform_to_schema(
                self._spark.range(0).drop("id").limit(0), version.schema
            )
        return self._spark.read.schema(version.schema).parquet(*version.paths)

    def _rows_in(self, files: Iterable[StoredFile], schema: StructType) -> DataFrame:
        return self._rows(
            Version(paths=sorted(file.path for file in files), schema=schema)
        )

    def _files(self, version: Version, key: str) -> list[StoredFile]:
        """Get file stats from the manifest, or else by scanning `key`. Unknown sizes default to the target size."""
        if key not in version.ranges:
            return collect_file_stats(self._rows(version), key)
        sizes = version.sizes or repeat(self._file_bytes)
        return [
            StoredFile(*version.ranges[key][path], size, path)
            for path, size in zip(version.paths, sizes)
        ]

    def _files_with_keys(
        self,
        files: Sequence[StoredFile],
        schema: StructType,
        batch: DataFrame,
        keys: Sequence[str],
        newer_by: Sequence[str],
        match_nulls: bool,
    ) -> dict[StoredFile, bool]:
        """Map each file containing a batch key to whether the batch updates it. Reads only `keys` and `newer_by`."""
        if not files:
            return {}
        target = self._rows_in(files, schema)
        compare_cols = [*map(quoted, dict.fromkeys([*keys, *newer_by]))]
        require_columns(target, batch.columns, "the table")
        old = target.select(
            *compare_cols, col("_metadata.file_path").alias("_file")
        ).alias("old")
        matches = old.join(
            batch.select(*compare_cols).alias("new"),
            build_join_condition(keys, "old", "new", match_nulls),
        )
        by_file = matches.groupBy("_file").agg(bool_or(expr(is_up_to_date(newer_by))))
        changed_by_path = {
            unquote(path): is_changed for path, is_changed in by_file.collect()
        }
        return {
            file: changed_by_path[file.path]
            for file in files
            if file.path in changed_by_path
        }


def _anti_join_stored(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], match_nulls: bool
) -> DataFrame:
    """Return `batch` rows with no match in `target`. Semi-join first to avoid shuffling all target keys."""
    join_condition = build_join_condition(keys, "old", "new", match_nulls)
    matched = target.alias("old").join(batch.alias("new"), join_condition, "left_semi")
    return batch.alias("new").join(matched.alias("old"), join_condition, "left_anti")
