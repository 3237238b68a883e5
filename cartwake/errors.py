"""Exceptions for invalid job input and write conflicts."""

from collections.abc import Sequence


class InputError(ValueError):
    """The input is invalid and cannot be processed."""


class MissingColumnsError(InputError):
    """A table is missing required columns."""

    def __init__(self, table: str, missing: Sequence[str]):
        super().__init__(f"{table} lacks required columns: {', '.join(missing)}")
        self.missing = list(missing)


class MissingExportError(InputError):
    """No export file was found for a feed."""


class DuplicateKeysError(InputError):
    """A key that must be unique occurs more than once."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. No changes were applied, so the job is safe to retry."""
