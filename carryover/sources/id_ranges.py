"""Reserve ID ranges, so that assigning IDs to new rows never requires scanning existing rows.

A range is recorded in the ``id_range`` table by the commit that publishes its rows, and remains
even if those rows are withheld or withdrawn. Jobs that share an output therefore never allocate an
ID twice, and the highest ``last_id`` shows where the target's own sequence must resume.
"""

from __future__ import annotations

import threading
from collections.abc import Collection
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import functions as F

from carryover.runtime import collect_bookkeeping
from carryover.sources.records import write_records
from carryover.sources.warehouse import Warehouse, Write

ID_RANGE_TABLE = "id_range"
# Wildcard table name for a range shared by multiple tables.
ANY_TABLE = "*"

_ID_RANGE_SCHEMA = "table_name string, first_id bigint, last_id bigint"


class IdRange(NamedTuple):
    """An inclusive range of IDs, empty if ``last_id`` is less than ``first_id``."""

    table_name: str
    first_id: int
    last_id: int


class IdRanges:
    """Allocates IDs starting at ``first_id``, per table or from a single sequence if ``shared``."""

    def __init__(self, warehouse: Warehouse, first_id: int = 1, shared: bool = False):
        self._warehouse = warehouse
        self._first_id = first_id
        self._shared = shared
        self._lock = threading.Lock()
        self._reserved: set[IdRange] = set()

    def reserve(self, table: str, count: int) -> IdRange:
        """Reserve the next ``count`` IDs. Concurrent steps never receive overlapping ranges."""
        with self._lock:
            allocated = [
                *self._recorded,
                *[(r.table_name, r.last_id) for r in self._reserved],
            ]
            if not (self._shared or table == ANY_TABLE):
                allocated = [
                    (name, last_id)
                    for name, last_id in allocated
                    if name in (table, ANY_TABLE)
                ]
            next_id = max([self._first_id, *[last_id + 1 for _, last_id in allocated]])
            id_range = IdRange(table, next_id, next_id + count - 1)
            if count:
                self._reserved.add(id_range)
            return id_range

    def release(self, ranges: Collection[IdRange]) -> None:
        """Release ranges whose rows were not published, so that a retry leaves no gap."""
        with self._lock:
            self._reserved.difference_update(ranges)

    def skip_to(self, first_id: int) -> None:
        """Stop allocating IDs below ``first_id``, because they have been used elsewhere."""
        self._first_id = max(self._first_id, first_id)

    def records(self, ranges: Collection[IdRange]) -> list[Write]:
        """Write the non-empty ranges and return the changes to commit together with their rows."""
        non_empty = [r for r in ranges if r.first_id <= r.last_id]
        return (
            [
                write_records(
                    self._warehouse, ID_RANGE_TABLE, non_empty, _ID_RANGE_SCHEMA
                )
            ]
            if non_empty
            else []
        )

    @cached_property
    def _recorded(self) -> list[tuple[str, int]]:
        if not self._warehouse.has(ID_RANGE_TABLE):
            return []
        max_ids_df = (
            self._warehouse.read(ID_RANGE_TABLE)
            .groupBy("table_name")
            .agg(F.max("last_id"))
        )
        return collect_bookkeeping(max_ids_df, "tables")
