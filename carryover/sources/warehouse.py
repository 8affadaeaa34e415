"""Publish Parquet tables with atomic commits.

Overwriting in place deletes before it writes. Here rows always go to a new folder, can be validated
there, and become visible when one small commit file lists that folder. Committed data is never
deleted; :meth:`Warehouse.superseded_folders` lists what may be cleaned up.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from carryover import filesystem
from carryover.errors import MigrationError
from carryover.functions.literals import null_safe_isin
from carryover.operators.conform import union_all
from carryover.runtime import map_concurrently, create_local_df
from carryover.scratch import new_scratch_path

_WRITE_FOLDER_PATTERN = re.compile(r"/[0-9a-f]{32}$")


@dataclass(frozen=True)
class Write:
    """Metadata for one data folder of a table.

    Attributes:
        table: The table that the rows belong to.
        folder: The path relative to the root; None for a delete-only change.
        schema: The schema as DDL.
        key: The logical partition key, such as the client or load, by which rows are overwritten.
        values: The key values that this write covers, if known.
        replaces: Whether to overwrite earlier rows with these values (all if ``values`` is None).
        partitioned: Whether the folder has a subfolder per value.
        superseded: The key values that later writes have overwritten.
        external: Whether ``folder`` is the full path of data outside the root.
    """

    table: str
    folder: str | None
    schema: str
    key: str | None = None
    values: Sequence | None = None
    replaces: bool = True
    partitioned: bool = False
    superseded: Sequence = ()
    external: bool = False

    @property
    def slices(self) -> set:
        """The known key values that have not been superseded."""
        return set(self.values or ()).difference(self.superseded)


class Warehouse:
    """The published tables under one root folder. Only one application may write at a time."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the warehouse at ``root``, or create one in the session's scratch space."""
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")
        self._lock = threading.Lock()
        self._version = 0
        self._deferring = False
        self._writes: list[Write] = []
        file_names = (
            filesystem.list_names(spark, f"{self.root}/_commits") if root else []
        )
        commit_files = [name for name in file_names if name.endswith(".json")]
        if commit_files:
            self._version = int(commit_files[-1].removesuffix(".json"))
            commit_json = filesystem.read_text(spark, self._commit_path(self._version))
            self._writes = [Write(**fields) for fields in json.loads(commit_json)]

    def tables(self) -> list[str]:
        """Return the names of all published tables."""
        return sorted({write.table for write in self._writes})

    def writes(self, table: str) -> list[Write]:
        """Return the committed writes that make up a table, oldest first."""
        return [write for write in self._writes if write.table == table]

    def has(self, table: str) -> bool:
        """Return whether a table is published."""
        return bool(self.writes(table))

    def slices(self, table: str) -> set:
        """Return a table's active key values, including those written with no rows."""
        return set().union(
            *[write.slices for write in self.writes(table) if write.folder]
        )

    def read(self, table: str) -> DataFrame:
        """Read a table's current snapshot. Later commits do not affect the returned DataFrame."""
        if not self.has(table):
            raise MigrationError(f"no table {table!r} is published in {self.root}")
        return self.read_back(*self.writes(table))

    def read_slices(self, table: str, key: str, values: Collection) -> DataFrame:
        """Read the rows with the given key values, pruning other folders before file listing."""
        matching_writes = [
            w for w in self.writes(table) if w.values is None or w.slices & set(values)
        ]
        df = self.read_back(*matching_writes) if matching_writes else self.read(table)
        return df.where(null_safe_isin(key, values))

    def read_back(self, *writes: Write) -> DataFrame:
        """Read the given writes, committed or not. Compatible folders share one scan."""
        scan_groups = defaultdict(list)
        for write in writes:
            if write.folder:
                partitioned_folder = write.folder if write.partitioned else None
                scan_groups[
                    write.schema, tuple(write.superseded), partitioned_folder
                ].append(write)
        if not scan_groups:
            return create_local_df(self.spark, [], writes[-1].schema)
        return union_all(self._scan(group) for group in scan_groups.values())

    def write(
        self,
        table: str,
        rows: DataFrame,
        key: str | None = None,
        values: Iterable | None = None,
        *,
        replaces: bool = True,
        partitioned: bool = False,
    ) -> Write:
        """Write rows to a new folder. No reader sees them before :meth:`commit`."""
        folder = f"{quote(table, safe='')}/{uuid.uuid4().hex}"
        rows.write.parquet(
            f"{self.root}/{folder}", partitionBy=key if partitioned else None
        )
        key_values = None if values is None else list(values)
        return Write(
            table, folder, rows.schema.toDDL(), key, key_values, replaces, partitioned
        )

    def write_all(
        self, tables: Mapping[str, DataFrame], *args, **kwargs
    ) -> list[Write]:
        """Call :meth:`write` for several tables concurrently."""
        return map_concurrently(
            self.spark, lambda t: self.write(t, tables[t], *args, **kwargs), tables
        )

    def shared(self, table: str, values: Iterable, clone_table: str) -> list[Write]:
        """Return changes that shallow-clone the rows with these key values into ``clone_table``.

        Committed folders are immutable, so later changes to ``table`` do not affect the clone.
        """
        values = list(values)
        changes = [self.removal(table, values)]
        for write in self.writes(table):
            if write.values is None:
                raise MigrationError(
                    f"table {table} has rows that were not written by slice"
                )
            if matching_values := write.slices.intersection(values):
                excluded_values = [
                    value for value in write.values if value not in matching_values
                ]
                changes.append(
                    replace(write, superseded=excluded_values, replaces=False)
                )
        return [replace(change, table=clone_table) for change in changes]

    def removal(self, table: str, values: Iterable) -> Write:
        """Return a change that deletes a table's rows with the given key values."""
        latest_write = self.writes(table)[-1]
        return Write(table, None, latest_write.schema, latest_write.key, list(values))

    def commit(self, *changes: Write) -> None:
        """Apply the changes in order and commit them atomically."""
        with self._lock:
            writes = self._writes
            for change in changes:
                writes = [
                    *filter(None, (_apply_change(change, write) for write in writes)),
                    change,
                ]
            if not self._deferring:
                commit_json = json.dumps([asdict(write) for write in writes])
                path = self._commit_path(self._version + 1)
                if not filesystem.create_text_atomically(self.spark, path, commit_json):
                    raise MigrationError(
                        f"another application has committed to {self.root}"
                    )
                self._version += 1
            self._writes = writes

    @contextmanager
    def as_one_commit(self) -> Iterator[None]:
        """Group commits into a transaction, visible only to this instance until it succeeds."""
        previous_writes, was_deferring, self._deferring = (
            self._writes,
            self._deferring,
            True,
        )
        try:
            yield
        except BaseException:
            self._writes = previous_writes
            raise
        finally:
            self._deferring = was_deferring
        if self._writes is not previous_writes:
            self.commit()

    def publish(self, table: str, rows: DataFrame, *args, **kwargs) -> DataFrame:
        """Write and commit the rows, then return the updated table."""
        self.commit(self.write(table, rows, *args, **kwargs))
        return self.read(table)

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders, either superseded or orphaned by an interrupted job.

        The result includes the uncommitted folders of any job that is still writing.
        """
        writes_by_path = defaultdict(list)
        for write in self._writes:
            writes_by_path[self._path(write)].append(write)
        unreferenced = []
        folders = [
            folder
            for table in self._inside(self.root)
            for folder in self._inside(table)
        ]
        for folder in filter(_WRITE_FOLDER_PATTERN.search, folders):
            if folder not in writes_by_path:
                unreferenced.append(folder)
            elif writes_by_path[folder][0].partitioned:
                superseded = set.intersection(
                    *[set(map(str, w.superseded)) for w in writes_by_path[folder]]
                )
                partition_paths = self._inside(folder) if superseded else []
                unreferenced += [
                    path
                    for path in partition_paths
                    if unquote(path.rpartition("=")[2]) in superseded
                ]
        return unreferenced

    def _inside(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}" for name in filesystem.list_names(self.spark, folder)
        ]

    def _path(self, write: Write) -> str:
        return write.folder if write.external else f"{self.root}/{write.folder}"

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"

    def _scan(self, compatible_writes: Sequence[Write]) -> DataFrame:
        first_write = compatible_writes[0]
        df = self.spark.read.schema(first_write.schema).parquet(
            *map(self._path, compatible_writes)
        )
        superseded = list(first_write.superseded)
        if first_write.partitioned and "" in superseded:
            superseded.append(None)  # Spark stores an empty partition value as null.
        return (
            df.where(~null_safe_isin(first_write.key, superseded)) if superseded else df
        )


def _apply_change(change: Write, existing: Write) -> Write | None:
    """Apply a change to an existing write, returning None if it is fully superseded."""
    if existing.table != change.table or not change.replaces:
        return existing
    if change.values is None:
        return None
    overwritten_values = set(change.values)
    if existing.values is not None:
        if overwritten_values >= existing.slices:
            return None
        overwritten_values &= existing.slices
    superseded = sorted(overwritten_values.union(existing.superseded), key=repr)
    return replace(existing, key=change.key, superseded=superseded)
