"""Tests that target inserts and row counts process tables in batches, never all in one stage."""

from dataclasses import replace

import pytest

from carryover.audit.census import IN_OUTPUT, take_census
from carryover.plans.handover import enter_loads
from carryover.sources.target import Target
from tests.comparison import rows
from tests.many_tables import (
    TABLE_NAMES,
    OTHER,
    OWN,
    track_scan_counts,
    create_multi_table_build,
)


def test_census_counts_tables_in_batches(spark, tmp_path, monkeypatch):
    build = create_multi_table_build(spark, tmp_path)
    scan_counts = track_scan_counts(monkeypatch)
    census_df = take_census(spark, build.source.folder, build.warehouse.root)
    output_df = census_df.where(
        (census_df.store == IN_OUTPUT) & census_df.table_name.isin(TABLE_NAMES)
    )
    assert set(
        rows(output_df.where("row_count > 0"), "table_name", "load_id", "row_count")
    ) == {
        (name, load_id, count)
        for name in TABLE_NAMES
        for load_id, count in ((OWN, 2), (OTHER, 1))
    }
    assert 0 < max(scan_counts) <= 6


@pytest.mark.parametrize("partitioned", [False, True])
def test_tables_are_inserted_in_batches_with_unique_row_ids(
    spark, tmp_path, monkeypatch, partitioned
):
    build = replace(create_multi_table_build(spark, tmp_path), partitioned=partitioned)
    target = Target(build.source, build.warehouse)
    scan_counts = track_scan_counts(monkeypatch)
    enter_loads(build, target)
    inserted = rows(target.rows(), "table_name", "load_id", "row_id")
    assert sorted(row[:2] for row in inserted) == sorted(
        2 * [(n, OWN) for n in ("account", *TABLE_NAMES)]
    )
    assert len({row_id for *_, row_id in inserted} - {None}) == 62
    assert 0 < max(scan_counts) <= 6
