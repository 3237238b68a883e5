import random
import uuid
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from cartwake.errors import ConcurrentWriteError, MissingColumnsError
from cartwake.session import (
    materialize,
    new_scratch_path,
    scratch_scope,
    run_concurrently,
)
from cartwake.sinks.reports import Report
from cartwake.sinks.tables import Table
from cartwake.sinks.versions import Version, VersionLog
from cartwake.storage import TrackedStorage
from tests.builders import collect_sorted_rows, make_df
from tests.odd_tables import WORDS

KEY_VALUE_SCHEMA = "key string, value string"


def with_failing_task(df):
    """Return `df` with an injected error that fails one task during the write."""
    return df.repartition(2).withColumn(
        "value", expr("IF(key = 'b', raise_error('lost executor'), value)")
    )


def get_key_ranges(table: Table, key: str) -> list[list[str]]:
    return sorted(table.current().ranges[key].values())


def list_files_recursively(folder) -> list[Path]:
    return [path for path in Path(folder).rglob("*") if path.is_file()]


class TestTable:
    def test_upsert_rewrites_only_affected_files(self, spark, tmp_path):
        table = Table(spark, str(tmp_path / "a table"), rewrite_below=0)
        before_df = table.replace(
            spark.range(0, 40, 1, 4).selectExpr(
                "id", "CAST(1.5 AS decimal(12,2)) AS amount"
            )
        )
        batch_df = make_df(
            spark,
            "id bigint, amount decimal(32,18)",
            [(3, Decimal("0.125")), (99, None)],
        )
        after_df = table.upsert(batch_df, ["id"])
        assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 3
        expected = dict.fromkeys(range(40), Decimal("1.5")) | {
            3: Decimal("0.125"),
            99: None,
        }
        assert (
            collect_sorted_rows(after_df)
            == collect_sorted_rows(table.upsert(batch_df, ["id"]))
            == list(expected.items())
        )
        assert collect_sorted_rows(table.upsert(batch_df.limit(0), ["id"])) == list(
            expected.items()
        )
        assert before_df.count() == 40

    def test_upsert_of_recent_keys_skips_most_files_after_repeated_merges(
        self, spark, tmp_path
    ):
        def make_parcels(id_range, status):
            """Build parcels for two carriers with disjoint tracking number ranges."""
            ids_df = spark.range(id_range.start, id_range.stop, id_range.step)
            return ids_df.selectExpr(
                "concat(IF(id % 2 = 0, '3', '7'), 1000000 + id) AS awb",
                f"'{status}' AS status",
            )

        table = Table(spark, str(tmp_path), rewrite_below=0)
        table.replace(make_parcels(range(100_000), "old").repartition(32, "awb"))
        for id_range in (
            range(0, 100_000, 50),
            range(99_000, 100_400),
            range(100_000, 100_800),
        ):
            files_before = set(
                table.upsert(make_parcels(id_range, "merged"), ["awb"]).inputFiles()
            )
        recent_df = make_parcels(range(100_650, 100_850), "new")
        assert (
            len(files_before) >= 32
            and len(table.read_near(recent_df, "awb").inputFiles()) <= 3
        )
        after_df = table.upsert(recent_df, ["awb"], action="action")
        assert len(files_before - set(after_df.inputFiles())) <= 3
        assert dict(collect_sorted_rows(after_df.groupBy("action").count())) == {
            "inserted": 50,
            "updated": 150,
            "kept": 100_650,
        }
        assert collect_sorted_rows(
            table.read().filter("status = 'new'")
        ) == collect_sorted_rows(recent_df)

    def test_single_row_inserts_compact_small_files_and_keep_key_ranges_disjoint(
        self, spark, tmp_path, in_one_task
    ):
        def make_parcels(start: int, end: int):
            return spark.range(start, end, 1, 1).selectExpr(
                "string(id) AS awb", "sha2(string(id), 256) AS note"
            )

        # Seed two full files for each of two carriers. Files with up to about 50 rows count as small.
        table = Table(
            spark, str(tmp_path), rewrite_below=0, file_bytes=20_000, versions_kept=2
        )
        for start in (3_000_000, 3_000_200, 7_000_000, 7_000_200):
            full_files = set(
                table.upsert(make_parcels(start, start + 200), ["awb"]).inputFiles()
            )
        awbs = [
            carrier_base + offset
            for offset in range(400, 450)
            for carrier_base in (3_000_000, 7_000_000)
        ]
        for awb in awbs:
            result_df = table.upsert(make_parcels(awb, awb + 1), ["awb"])
        assert (
            len(full_files) == 4
            and full_files < set(result_df.inputFiles())
            and len(result_df.inputFiles()) <= 8
        )
        assert all(
            left[1] < right[0] for left, right in pairwise(get_key_ranges(table, "awb"))
        )
        assert result_df.count() == 900 and len(list(tmp_path.rglob("*.parquet"))) <= 9

        both_carriers_df = make_parcels(3_000_450, 3_000_451).union(
            make_parcels(7_000_450, 7_000_451)
        )
        table.upsert(both_carriers_df, ["awb"])
        assert all(
            left[1] < right[0] for left, right in pairwise(get_key_ranges(table, "awb"))
        )
        assert len(table.read_near(both_carriers_df, "awb").inputFiles()) == 2

    def test_random_upserts_preserve_rows_and_bound_file_count_by_table_size(
        self, spark, tmp_path
    ):
        rng, expected = random.Random(2), {}
        table = Table(
            spark, str(tmp_path), rewrite_below=0, file_bytes=16_000, versions_kept=1
        )
        for batch_size in (900, 300, 1, 5, 40, 1, 400, 3, 12, 1, 25, 2):
            keys = rng.sample(
                [None, "", "\0", "😀", "\uffff", *map(str, range(2_000))], batch_size
            )
            batch = {key: f"{rng.getrandbits(256):x}" for key in keys}
            result_df = table.upsert(
                make_df(spark, KEY_VALUE_SCHEMA, list(batch.items())).coalesce(1),
                ["key"],
                match_nulls=True,
            )
            expected |= batch
            assert (
                len(actual := collect_sorted_rows(result_df)) == len(expected)
                and dict(actual) == expected
            )
        file_sizes = table.current().sizes
        assert (
            len(list(tmp_path.rglob("*.parquet")))
            == len(file_sizes)
            <= 4 * sum(file_sizes) / 16_000 + 1
        )

    @pytest.mark.parametrize("rewrite_below", [0, None])
    def test_writer_expires_only_its_own_old_versions(
        self, spark, tmp_path, rewrite_below
    ):
        Table(spark, str(tmp_path)).replace(
            make_df(spark, KEY_VALUE_SCHEMA, [("a", "from an earlier run")])
        )
        initial_files = list_files_recursively(tmp_path)
        file_counts = []
        table = Table(
            spark, str(tmp_path), rewrite_below=rewrite_below, versions_kept=2
        )
        stale_version = table.current()
        for i in range(6):
            before_df = table.read()
            table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("b", str(i))]), ["key"])
            file_counts.append(len(list_files_recursively(tmp_path)))
        assert len(set(file_counts[2:])) == 1 and all(
            file.exists() for file in initial_files
        )
        assert collect_sorted_rows(before_df)[1] == ("b", "4") and collect_sorted_rows(
            Table(spark, str(tmp_path)).read()
        )[1] == ("b", "5")
        with pytest.raises(ConcurrentWriteError):
            VersionLog(spark, str(tmp_path)).commit(
                stale_version, [], stale_version.schema
            )

    @pytest.mark.parametrize("rewrite_below", [0, None])
    def test_schema_evolution_requires_declaring_new_columns(
        self, spark, tmp_path, rewrite_below
    ):
        table = Table(
            spark, str(tmp_path), rewrite_below=rewrite_below, file_bytes=1_000
        )
        table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", "old")]))
        batch_df = make_df(spark, f"{KEY_VALUE_SCHEMA}, page int", [("b", "new", 7)])
        with pytest.raises(MissingColumnsError, match="page"):
            table.upsert(batch_df, ["key"])
        table.upsert(batch_df, ["key"], new_columns=["page"])
        assert collect_sorted_rows(table.read()) == [
            ("a", "old", None),
            ("b", "new", 7),
        ]

    def test_finds_latest_version_with_and_without_oldest_log_entry(
        self, spark, tmp_path
    ):
        log = VersionLog(spark, str(tmp_path))
        version = Version()
        for _ in range(12):
            version = log.commit(
                version, [], make_df(spark, KEY_VALUE_SCHEMA, []).schema
            )
            assert log.latest() == version
        (tmp_path / "_versions" / "00000001.json").unlink()
        assert log.latest() == version

    def test_failed_write_preserves_previous_version(self, spark, tmp_path):
        table = Table(spark, str(tmp_path))
        table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", "old")]))
        batch_df = make_df(spark, KEY_VALUE_SCHEMA, [("a", "new"), ("b", "new")])
        with pytest.raises(PySparkException, match="lost executor"):
            table.upsert(with_failing_task(batch_df), ["key"])
        assert collect_sorted_rows(table.read()) == [("a", "old")]
        assert collect_sorted_rows(
            table.upsert(batch_df, ["key"])
        ) == collect_sorted_rows(batch_df)

    def test_second_concurrent_commit_fails(self, spark, tmp_path):
        log = VersionLog(spark, str(tmp_path))
        schema = make_df(spark, KEY_VALUE_SCHEMA, []).schema
        log.commit(Version(), ["first"], schema)
        with pytest.raises(ConcurrentWriteError):
            log.commit(Version(), ["second"], schema)
        assert log.latest().paths == ["first"]


class TestReport:
    def test_arbitrary_strings_round_trip(self, spark, tmp_path):
        texts = [
            *WORDS,
            " padded ",
            "\r",
            "#hash",
            '\\"',
            '""',
            "\\",
            "null",
            "x" * 100_000,
        ]
        report = Report(spark, str(tmp_path)).publish(
            make_df(spark, KEY_VALUE_SCHEMA, [(text, text) for text in [*texts, None]])
        )
        assert collect_sorted_rows(report.read()) == sorted(
            (text, text) for text in [*texts, ""]
        )

    def test_values_are_formatted_as_plain_strings(self, spark, tmp_path):
        schema = "day date, at timestamp_ntz, amount decimal(12,2), large double, tags array<string>, none int"
        row = (
            date(2026, 1, 2),
            datetime(2026, 3, 8, 2, 30),
            Decimal("7.50"),
            1e7,
            ["a", "b"],
            None,
        )
        actual = collect_sorted_rows(
            Report(spark, str(tmp_path)).publish(make_df(spark, schema, [row])).read()
        )
        assert actual == [
            ("2026-01-02", "2026-03-08 02:30:00", "7.5", "10000000", "a|b", "")
        ]

    def test_publish_replaces_previous_rows_and_header(self, spark, tmp_path):
        report = Report(spark, str(tmp_path)).publish(
            make_df(spark, KEY_VALUE_SCHEMA, [("a", "old")])
        )
        report.publish(make_df(spark, "other string", []))
        assert report.read().columns == ["other"] and report.read().isEmpty()
        assert [
            file.read_text()
            for file in Path(report.folder().removeprefix("file:")).glob("*.csv")
        ] == ['"other"\n']


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_spark, "x")


def test_scratch_scope_cleans_up_only_its_own_files(spark, tmp_path):
    def write_scratch_file() -> Path:
        return Path(
            materialize(spark.range(1), "numbers")
            .inputFiles()[0]
            .removeprefix("file://")
        )

    unscoped_file = write_scratch_file()
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file, write_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
        raise ZeroDivisionError
    assert (
        unscoped_file.exists()
        and write_scratch_file().exists()
        and not any(file.parents[1].exists() for file in scoped_files)
    )

    storage = TrackedStorage(spark, str(tmp_path))
    for path in (
        storage.absolute(str(tmp_path)),
        f"{storage.new_folder(f'{tmp_path}/own')}/..",
    ):
        with pytest.raises(ValueError, match="not made by this run"):
            storage.remove(path)


def test_stale_updates_do_not_rewrite_files(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), rewrite_below=0, file_bytes=4_000)
    schema = "key string, at long"
    table.replace(
        spark.range(100, 500, 1, 4).selectExpr("string(id) AS key", "id AS at")
    )
    files_before = set(table.read().inputFiles())
    stale_rows = [("150", 1), ("250", None), ("350", 349)]
    assert (
        set(
            table.upsert(
                make_df(spark, schema, stale_rows), ["key"], ["at"]
            ).inputFiles()
        )
        == files_before
        and len(files_before) == 4
    )

    mixed_df = make_df(
        spark, schema, [*stale_rows, ("351", 351), ("352", 999), ("3530", 1)]
    )
    merged_df = table.upsert(mixed_df, ["key"], ["at"], action="action")
    changed_rows = [
        ("351", 351, "updated"),
        ("352", 999, "updated"),
        ("3530", 1, "inserted"),
    ]
    unchanged_rows = [
        (str(key), key, "kept") for key in range(100, 500) if key not in (351, 352)
    ]
    assert collect_sorted_rows(merged_df) == sorted(changed_rows + unchanged_rows)
    assert len(files_before & set(table.read().inputFiles())) == 3
