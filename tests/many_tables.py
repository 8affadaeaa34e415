"""Helpers to build a model with many small tables and track how many each job scans."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrameWriter

from carryover.model import accounts
from carryover.model.build import Build, create_single_load_build
from carryover.settings import DEFAULTS
from carryover.sources.id_ranges import IdRanges
from tests.tables import write_tables

OWN = DEFAULTS.load_id
OTHER = DEFAULTS.load_id + 1
TABLE_NAMES = [f"extra{n:02d}" for n in range(30)]


def create_multi_table_build(spark, base_dir) -> Build:
    """Create a build with two accounts and 30 extra tables.

    Each extra table has two rows from the build's load and one from another load.
    """
    input_dir = write_tables(
        base_dir, legacy_accounts=[{"debt_code": debt_code} for debt_code in (1, 2)]
    )
    build = create_single_load_build(spark, input_dir, str(base_dir / "out"), DEFAULTS)
    build = replace(build, ids=IdRanges(build.warehouse, 1, shared=True)).run(
        accounts.accounts
    )
    df = spark.sql(
        f"""SELECT *, 1 AS record_status_id
        FROM VALUES ({OWN}L, -1.0), ({OWN}L, -4.0), ({OTHER}L, 9.0) AS stored(load_id, amount)"""
    )
    staged_write = build.warehouse.write(TABLE_NAMES[0], df, "load_id", [OWN, OTHER])
    build.warehouse.commit(*[replace(staged_write, table=name) for name in TABLE_NAMES])
    return build


def track_scan_counts(monkeypatch) -> list[int]:
    """Return a list that records the number of file scans in each subsequent Parquet write."""
    scan_counts = []
    original_write = DataFrameWriter.parquet

    def count_scans_and_write(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().optimizedPlan().toString()
        scan_counts.append(plan.count("] parquet"))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_scans_and_write)
    return scan_counts
