"""Fingerprint each client's delivery by content, without a full scan of staging on every run.

A fingerprint is a sum of row hashes, so it can be computed from one checksum per file and client.
These checksums are stored alongside the loads. A retry, a resumed run or a run with corrected
rules therefore hashes nothing, and a run after a late delivery hashes only the new files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from carryover.functions.numbers import signed_total_sql
from carryover.functions.text import clean_text_sql, quoted
from carryover.operators.conform import union_all
from carryover.runtime import collect_bookkeeping, map_concurrently, create_local_df
from carryover.sources.layouts import STAGED_TABLES
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse, Write

FILE_CHECKSUM_TABLE = "staged_file_sum"

_FILE_VERSION_KEYS = ["table_name", "layout", "path", "size", "modified"]
_FILE_CHECKSUM_SCHEMA = """table_name string, layout bigint, path string, size bigint, modified bigint,
    client_code string, hash decimal(30, 0)"""
_FILE_METADATA_EXPRS = (
    "_metadata.file_path AS path",
    "_metadata.file_size AS size",
    "unix_micros(_metadata.file_modification_time) AS modified",
)
# A null path never matches a stored one, so a table supplied in place of files is always hashed.
_EMPTY_FILE_METADATA_EXPRS = ("string(NULL) AS path", "0L AS size", "0L AS modified")


class Fingerprints(NamedTuple):
    """Per-client fingerprints and the ``changes`` that persist file checksums for the next run."""

    by_client: Mapping[str | None, str]
    changes: Sequence[Write]


class _StagedTable:
    """A staged table, tracked by its file versions and current read schema."""

    def __init__(self, source: Source, table: str):
        self.name = table
        self._source = source
        self._stored = f"legacy_{table}"
        self._rows = source.stored(self._stored)
        self._file = (
            _EMPTY_FILE_METADATA_EXPRS
            if source.is_given(self._stored)
            else _FILE_METADATA_EXPRS
        )

    def versions(self) -> DataFrame:
        """Return one metadata row per file, without opening any file."""
        spark = self._source.spark
        path = self._source.path(self._stored)
        if self._file is _EMPTY_FILE_METADATA_EXPRS:
            return self._named(spark.range(1).selectExpr(*_EMPTY_FILE_METADATA_EXPRS))
        listing_df = spark.read.format("binaryFile").load(
            path, recursiveFileLookup=True
        )
        return self._named(listing_df.selectExpr(*_FILE_METADATA_EXPRS))

    def sums(self, min_modified: int, max_modified: int) -> DataFrame:
        """Compute the ``hash`` per file and client, reading only files modified in the given range."""
        hash_inputs = ", ".join(
            f"{name}, isnull({name})" for name in map(quoted, self._rows.columns)
        )
        row_hash = f"xxhash64('{self.name}', {hash_inputs}) AS hash"
        hashed_df = self._rows.selectExpr(*self._file, "client_code", row_hash)
        in_range_df = hashed_df.where(
            col("modified").between(min_modified, max_modified)
        )
        checksum = expr(signed_total_sql("hash", "1")).cast("decimal(30, 0)")
        return self._named(
            in_range_df.groupBy(in_range_df.columns[:-1]).agg(checksum.alias("hash"))
        )

    def _named(self, df: DataFrame) -> DataFrame:
        schema_hash = xxhash64(lit(self._rows.schema.simpleString()))
        return df.withColumns({"table_name": lit(self.name), "layout": schema_hash})


def _collect_client_fingerprints(checksums_df: DataFrame) -> dict[str | None, str]:
    client_code = expr(f"upper({clean_text_sql('client_code')})")
    totals_df = (
        checksums_df.where("hash IS NOT NULL")
        .groupBy(client_code)
        .agg(F.sum("hash").cast("string"))
    )
    return dict(collect_bookkeeping(totals_df, "clients"))


def fingerprint_clients(source: Source, warehouse: Warehouse) -> Fingerprints:
    """Hash each client's staged rows, independent of row order and distribution across files.

    A file counts as unchanged if its path, size, modification time and table schema are the same.
    For each table, all files modified between the earliest and latest new or changed file are read,
    so no file list is collected to the driver. Checksums of deleted files are ignored.
    """
    spark = source.spark
    tables = map_concurrently(
        spark, lambda table: _StagedTable(source, table), STAGED_TABLES
    )
    listing_df = union_all(table.versions() for table in tables)
    has_checksums = warehouse.has(FILE_CHECKSUM_TABLE)
    stored_df = (
        warehouse.read(FILE_CHECKSUM_TABLE)
        if has_checksums
        else create_local_df(spark, [], _FILE_CHECKSUM_SCHEMA)
    )
    changed_by_table = listing_df.join(
        stored_df, _FILE_VERSION_KEYS, "left_anti"
    ).groupBy("table_name")
    bounds_df = changed_by_table.agg(struct(F.min("modified"), F.max("modified")))
    time_ranges = dict(collect_bookkeeping(bounds_df, "tables"))
    reusable_df = stored_df.join(listing_df, _FILE_VERSION_KEYS, "left_semi")
    if not time_ranges:
        return Fingerprints(_collect_client_fingerprints(reusable_df), [])
    for name, time_range in time_ranges.items():
        needs_rehash = (col("table_name") == name) & col("modified").between(
            *time_range
        )
        reusable_df = reusable_df.where(~needs_rehash)
    rehashed_dfs = [
        table.sums(*time_ranges[table.name])
        for table in tables
        if table.name in time_ranges
    ]
    # Store the listing too, so that files without rows are also recorded as processed.
    checksums_df = union_all(
        [reusable_df.where("hash IS NOT NULL"), listing_df, *rehashed_dfs]
    )
    checksum_write = warehouse.write(
        FILE_CHECKSUM_TABLE, checksums_df.hint("rebalance")
    )
    return Fingerprints(
        _collect_client_fingerprints(warehouse.read_back(checksum_write)),
        [checksum_write],
    )
