"""Copy-on-write access to the target system's rows. The original files are never modified."""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit

from carryover.filesystem import qualify_path
from carryover.functions.literals import null_safe_isin
from carryover.operators.conform import union_all
from carryover.runtime import collect_bookkeeping
from carryover.sources import layouts
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse, Write

TARGET = "target_rows"
ORIGINAL = "original_target_rows"
REFERENCE_COLUMNS = ("account_id", "contact_id", "parent_id")

# Minimum average row count for one folder per partition. Smaller partitions share files.
FOLDER_ROWS = 100_000

_PARTITION_KEY_SQL = "concat(table_name, '/', nvl(string(load_id), ''))"


class TargetPartition(NamedTuple):
    """The unit of rewrite: a table's rows from one load, or its staff-entered rows (no load)."""

    table_name: str
    load_id: int | None

    def __str__(self) -> str:
        return f"{self.table_name}/{'' if self.load_id is None else self.load_id}"


class IdBounds(NamedTuple):
    """High-water marks of the target's ids."""

    next_id: int
    highest_load: int | None
    highest_session: int | None


def count_rows_per_partition(rows: DataFrame) -> dict[TargetPartition, int]:
    """Return the row count of each target partition present in ``rows``."""
    counts = collect_bookkeeping(
        rows.groupBy(*TargetPartition._fields).count(), "parts of the target"
    )
    return {TargetPartition(table, load_id): count for table, load_id, count in counts}


class Target:
    """The target's tables, stored as one table with ``table_name`` as the discriminator.

    A partition is read from the source folder until a job changes it, and from the warehouse after
    that. A job therefore writes only the partitions it changes, and the next job sees the result.
    """

    def __init__(self, source: Source | None, warehouse: Warehouse):
        """Open the target. ``source`` is required only until the first change is committed."""
        self.warehouse = warehouse
        path = source and qualify_path(source.spark, source.path(TARGET))
        self._original = Write(
            ORIGINAL,
            path,
            layouts.TARGET_ROWS_SCHEMA,
            _PARTITION_KEY_SQL,
            external=True,
        )

    def stored_parts(self) -> set[TargetPartition]:
        """Return the partitions that jobs have written to the warehouse, including empty ones."""
        split_names = [name.rpartition("/") for name in self.warehouse.slices(TARGET)]
        return {
            TargetPartition(table, int(load_id) if load_id else None)
            for table, _, load_id in split_names
        }

    def rows(self, *tables: str) -> DataFrame:
        """Read the given tables, or all tables if none are given."""
        if not tables:
            return self._scan(None, lit(True))
        stored_partitions = [p for p in self.stored_parts() if p.table_name in tables]
        return self._scan(stored_partitions, null_safe_isin("table_name", tables))

    def of_parts(self, parts: Collection[TargetPartition]) -> DataFrame:
        """Read the given partitions, pushing the table and load filters down to the scans."""
        tables, load_ids = (
            {partition[index] for partition in parts} for index in (0, 1)
        )
        pushdown_filter = null_safe_isin("table_name", tables) & null_safe_isin(
            "load_id", load_ids
        )
        stored_partitions = self.stored_parts().intersection(parts)
        return self._scan(
            stored_partitions,
            pushdown_filter & null_safe_isin(_PARTITION_KEY_SQL, map(str, parts)),
        )

    def extent(self) -> IdBounds:
        """Return the next row id and the highest load and session ids referenced by any row."""
        session_id = greatest("create_session_id", "session_id")
        aggregates = (
            expr("nvl(max(row_id), 0) + 1"),
            F.max("load_id"),
            F.max(session_id),
        )
        return IdBounds(*self.rows().agg(*aggregates).first())

    def latest_load(self) -> int | None:
        """Return the highest load id that has an account row."""
        return self.rows("account").agg(F.max("load_id")).first()[0]

    def add(
        self,
        parts: Collection[TargetPartition],
        rows: DataFrame,
        partitioned: bool = False,
    ) -> Write:
        """Append rows to the given partitions, without committing."""
        return self._write(parts, rows, False, partitioned)

    def rewrite(
        self,
        parts: Collection[TargetPartition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> Write:
        """Rewrite partitions with ``transform``, without committing. No other partition is read."""
        df = self.of_parts(parts)
        partitioned = len(parts) > 1 and df.count() >= FOLDER_ROWS * len(parts)
        return self._write(parts, transform(df), True, partitioned)

    def removal(self, parts: Collection[TargetPartition]) -> Write:
        """Return a metadata-only change that truncates the given partitions."""
        return Write(
            TARGET,
            None,
            f"{layouts.TARGET_ROWS_SCHEMA}, part string",
            "part",
            _names(parts),
        )

    def commit(self, *changes: Write) -> None:
        """Commit the changes atomically."""
        with self.warehouse.as_one_commit():
            if not self.warehouse.has(ORIGINAL):
                self.warehouse.commit(self._original)
            overwritten_partitions = [
                c.values for c in changes if c.table == TARGET and c.replaces
            ]
            removals = [
                self.warehouse.removal(ORIGINAL, names)
                for names in overwritten_partitions
            ]
            self.warehouse.commit(*removals, *changes)

    def _scan(
        self, stored_partitions: Collection[TargetPartition] | None, wanted: Column
    ) -> DataFrame:
        """Union the original rows with the stored partitions (all if None) and apply ``wanted``."""
        warehouse = self.warehouse
        scans = [warehouse.read_back(*(warehouse.writes(ORIGINAL) or [self._original]))]
        if stored_partitions:
            scans.append(
                warehouse.read_slices(TARGET, "part", _names(stored_partitions))
            )
        elif stored_partitions is None and warehouse.has(TARGET):
            scans.append(warehouse.read(TARGET))
        return union_all(scans).drop("part").where(wanted)

    def _write(
        self,
        parts: Collection[TargetPartition],
        rows: DataFrame,
        replaces: bool,
        partitioned: bool,
    ) -> Write:
        keyed_df = rows.withColumn("part", expr(_PARTITION_KEY_SQL))
        values = _names(parts)
        return self.warehouse.write(
            TARGET, keyed_df, "part", values, replaces=replaces, partitioned=partitioned
        )


def _names(parts: Collection[TargetPartition]) -> list[str]:
    return sorted(map(str, parts))
