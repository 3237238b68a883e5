"""Atomic dataset commits using versioned manifests.

Spark writes each version to its own directory. A version is committed when a small numbered manifest
listing its files appears in `_versions/`. If a job fails before then, the previous version stays current,
so readers never see a partial write. Long-running writers, such as streaming jobs, can expire their own old
versions as they commit. Other versions are left to a retention policy, which should delete manifests oldest first
and the data listed by `retention.unused_paths`.
"""

import json
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cartwake.errors import ConcurrentWriteError
from cartwake.storage import TrackedStorage

KeyRanges = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Version:
    number: int = 0
    # Data files and directories in this version.
    paths: Sequence[str] = ()
    schema: StructType | None = None
    # Min/max string values by column and then by file, where available.
    ranges: Mapping[str, KeyRanges] = field(default_factory=dict)
    # Size in bytes of each entry in `paths`, if known.
    sizes: Sequence[int] = field(default_factory=list)
    # Writer-defined identifier of the source data.
    origin: str | None = None


class VersionLog:
    """The commit log at `path`. Retains the last `versions_kept` versions committed by this instance (default: all)."""

    def __init__(
        self, spark: SparkSession, path: str, versions_kept: int | None = None
    ):
        if versions_kept is not None and versions_kept < 1:
            raise ValueError("at least the current version must be kept")
        self._storage = TrackedStorage(spark, path)
        self.path = self._storage.absolute(path)
        self._versions_kept = versions_kept
        self._own_versions = deque()
        # Marker file indicating that the manifest sequence may have gaps.
        self._gap_sign = f"{self.path}/_versions/has-gaps"

    def latest(self) -> Version | None:
        manifest = self._newest_manifest()
        return self._read(manifest) if manifest else None

    def recent(self, count: int) -> list[Version]:
        """Return the last `count` versions, oldest first, omitting any that have expired."""
        if not (latest := self.latest()):
            return []
        manifests = map(
            self._manifest, range(max(latest.number - count + 1, 1), latest.number)
        )
        return [*map(self._read, filter(self._storage.exists, manifests)), latest]

    def _read(self, manifest: str) -> Version:
        content = json.loads(self._storage.read_text(manifest))
        return Version(**content | {"schema": StructType.fromJson(content["schema"])})

    def _manifest(self, number: int) -> str:
        return f"{self.path}/_versions/{number:08d}.json"

    def _newest_manifest(self) -> str | None:
        """Find the latest manifest by exponential search from version 1, or by listing if the log may have gaps."""
        if not self._storage.exists(self._manifest(1)) or self._storage.exists(
            self._gap_sign
        ):
            return self._storage.last_match(f"{self.path}/_versions/*.json")
        number, step = 1, 1
        while step:
            found = self._storage.exists(self._manifest(number + step))
            number, step = (number + step, 2 * step) if found else (number, step // 2)
        return self._manifest(number)

    def new_folder(self, base: Version) -> str:
        return self._storage.new_folder(f"{self.path}/v{base.number + 1:08d}")

    def commit(
        self, base: Version, paths: Sequence[str], schema: StructType, **metadata
    ) -> Version:
        """Commit `paths` as the version after `base`. Raise `ConcurrentWriteError` if another writer committed first.

        `metadata` supplies the remaining `Version` fields.
        """
        version = Version(base.number + 1, list(paths), schema, **metadata)
        manifest = self._manifest(base.number + 1)
        content = json.dumps(vars(version) | {"schema": schema.jsonValue()})
        is_superseded = (
            self._storage.exists(self._gap_sign) and self._newest_manifest() > manifest
        )
        if is_superseded or not self._storage.write_new(manifest, content):
            raise ConcurrentWriteError(
                f"version {version.number} of {self.path} was written by another job"
            )
        if self._versions_kept:
            self._own_versions.append(version)
            if len(self._own_versions) > self._versions_kept:
                self._retire(self._own_versions.popleft(), self._own_versions[0])
        return version

    def _retire(self, expired: Version, oldest_retained: Version) -> None:
        """Delete the manifest of `expired`, then its files that this instance wrote and no retained version uses."""
        if not self._storage.exists(self._gap_sign):
            self._storage.write_new(self._gap_sign, "")
        self._storage.remove(self._manifest(expired.number))
        # One version may reference a whole directory while the next references only some of its files.
        referenced_dirs = set(map(self._storage.made_as, oldest_retained.paths))
        for path in set(expired.paths).difference(oldest_retained.paths):
            if (
                version_dir := self._storage.made_as(path)
            ) and path not in referenced_dirs:
                self._storage.remove(
                    path if version_dir in referenced_dirs else version_dir
                )
