"""Fault injection helpers that crash a job just before or after a commit."""

from contextlib import contextmanager

import pytest

from carryover.sources.warehouse import Warehouse


@contextmanager
def _crash_at_commit(table, commit_first):
    original_commit = Warehouse.commit

    def commit_with_failure(warehouse, *changes):
        should_fail = any(change.table == table for change in changes)
        if commit_first or not should_fail:
            original_commit(warehouse, *changes)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Warehouse, "commit", commit_with_failure)
        yield


def crash_before_commit(table):
    """Crash a job after it writes a table's rows but before it commits them."""
    return _crash_at_commit(table, commit_first=False)


def crash_after_commit(table):
    """Crash a stream after it commits a micro-batch but before it updates its checkpoint."""
    return _crash_at_commit(table, commit_first=True)
