"""Tests for listing table and report files that no retained version references."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from cartwake.cli import main
from cartwake.errors import InputError
from cartwake.sinks.retention import unused_paths
from cartwake.sinks.tables import Table
from tests.builders import collect_sorted_rows, make_df

KEY_VALUE_SCHEMA = "key string, value string"


def local(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def data_files(path: Path) -> set[Path]:
    return {path} if path.is_file() else set(path.rglob("part-*"))


def test_lists_exactly_the_files_unreferenced_by_retained_versions(spark, tmp_path):
    table = Table(
        spark, str(root := tmp_path / "a table"), rewrite_below=0, file_bytes=1
    )
    df = spark.range(149, 155, 1, 3).selectExpr("string(id) AS key", "'first' AS value")
    versions = [table.replace(df.limit(1)), table.replace(df)]
    versions += [
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("150", value)]), ["key"])
        for value in ("second", "third")
    ]
    written_files = data_files(root)
    for untracked_dir in ("v00000005-0123456789abcdef", "notes"):
        (root / untracked_dir).mkdir()
        (root / untracked_dir / "part-0").write_text(
            "a write under way, or somebody else's file"
        )
    files_before = data_files(root)

    # The first version's whole folder is unused. Each upsert replaced one file; its siblings are still referenced.
    for versions_kept, expected_folders, expected_files in [
        (1, 1, 2),
        (2, 1, 1),
        (9, 0, 0),
    ]:
        unused = {
            local(path): (num_files, size)
            for path, num_files, size in unused_paths(
                spark, str(root), versions_kept
            ).collect()
        }
        referenced_files = {
            local(file)
            for version in versions[-versions_kept:]
            for file in version.inputFiles()
        }
        assert set().union(*map(data_files, unused)) == written_files - referenced_files
        assert (
            sorted(path.is_file() for path in unused)
            == [False] * expected_folders + [True] * expected_files
        )
        for path, stats in unused.items():
            assert stats == (
                len(data_files(path)),
                sum(file.stat().st_size for file in data_files(path)),
            )
    assert data_files(root) == files_before


def test_lists_paths_orphaned_by_stream_restart(spark, tmp_path):
    last_folders = []
    for _ in range(2):
        table = Table(spark, str(tmp_path), versions_kept=1)
        for value in "abc":
            table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("key", value)]))
        last_folders += table.current().paths
    assert collect_sorted_rows(unused_paths(spark, str(tmp_path), 3), "path") == [
        (last_folders[0],)
    ]
    assert unused_paths(spark, str(tmp_path), 4).isEmpty()


def test_cli_lists_superseded_report_versions(spark, workspace_with):
    workspace = workspace_with()
    folders = [
        workspace.report("review")
        .publish(make_df(spark, KEY_VALUE_SCHEMA, [("key", value)]))
        .folder()
        for value in "ab"
    ]
    command = [
        "unused-paths",
        workspace.data_dir,
        "--output",
        workspace.output_dir,
        "--versions-kept",
        "1",
    ]
    assert main([*command, "reports/review"]) == 0
    assert collect_sorted_rows(workspace.report("unused_paths").read(), "path") == [
        (folders[0],)
    ]
    assert main([*command, "reports/missing"]) == 1


def test_current_version_must_be_retained(spark, tmp_path):
    with pytest.raises(InputError, match="current version"):
        unused_paths(spark, str(tmp_path), 0)
