"""Tests that the run report aggregates every built table without scanning all in one stage."""

from types import SimpleNamespace

from carryover.plans.gates import SUCCESS
from carryover.plans.measures import Measure
from carryover.plans.report import report_run
from carryover.runtime import create_local_df
from carryover.sources.layouts import STAGED_TABLES
from carryover.timing import Stopwatch
from tests.comparison import rows
from tests.many_tables import (
    TABLE_NAMES,
    OWN,
    track_scan_counts,
    create_multi_table_build,
)


def test_report_limits_table_scans_per_job(spark, tmp_path, monkeypatch):
    schema = "client_code string, status string, load_id bigint, message string"
    clients_df = create_local_df(spark, [("A", SUCCESS, OWN, None)], schema)
    run = SimpleNamespace(
        build=create_multi_table_build(spark, tmp_path),
        clients=lambda: clients_df,
        number=1,
    )
    measures = [
        Measure("owed", "total", None, (TABLE_NAMES[0], "amount")),
        Measure("usual", "mean", None, (TABLE_NAMES[-1], "amount"), kind="avg"),
    ]
    scan_counts = track_scan_counts(monkeypatch)
    report_df = report_run(run, measures, Stopwatch())
    table_stats_df = report_df.where(report_df.table_name.isin(TABLE_NAMES))
    assert sorted(
        rows(table_stats_df, "table_name", "rows_written", "total", "mean")
    ) == [
        (TABLE_NAMES[0], 2, -5, 0),
        *[(name, 2, 0, 0) for name in TABLE_NAMES[1:-1]],
        (TABLE_NAMES[-1], 2, 0, -2.5),
    ]
    # Apart from the staged tables, the final job scans only the table totals and step timings.
    assert 0 < max(scan_counts) <= len(STAGED_TABLES) + 2
