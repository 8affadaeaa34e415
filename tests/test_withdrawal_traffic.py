"""Withdrawing a load counts rows in every table without scanning all tables in a single stage."""

from carryover.plans.rollback import withdraw_load
from carryover.sources.warehouse import Warehouse
from tests.comparison import rows
from tests.many_tables import (
    TABLE_NAMES,
    OTHER,
    OWN,
    track_scan_counts,
    create_multi_table_build,
)


def test_withdraw_load_limits_table_scans_per_job(spark, tmp_path, monkeypatch):
    root = create_multi_table_build(spark, tmp_path).warehouse.root
    scan_counts = track_scan_counts(monkeypatch)
    deleted_counts = dict(rows(withdraw_load(spark, root, OWN)))
    assert [deleted_counts[name] for name in ("account", *TABLE_NAMES)] == [2] * 31
    assert rows(Warehouse(spark, root).read(TABLE_NAMES[-1]), "load_id") == [(OTHER,)]
    assert 0 < max(scan_counts) <= 6
    assert withdraw_load(spark, root, OWN).isEmpty()
