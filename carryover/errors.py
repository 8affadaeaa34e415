"""Exceptions and warnings raised by migration jobs."""

from collections.abc import Collection


class MigrationError(Exception):
    """A job aborted deliberately; its uncommitted writes are not published.

    ``load_ids`` identifies the failed loads, if known, so that the other loads can continue.
    """

    def __init__(self, message: str, load_ids: Collection[int] = ()):
        super().__init__(message)
        self.load_ids = load_ids


class MappingError(MigrationError):
    """A required lookup or mapping rule is missing."""


class ReconciliationError(MigrationError):
    """The written data does not reconcile with the source data."""


class LoadError(MigrationError):
    """A load is unknown, or belongs to another client or delivery."""


class CheckFailed(UserWarning):
    """A job completed and returned its results, but found problems that must be fixed."""
