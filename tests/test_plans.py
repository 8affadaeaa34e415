"""Tests for the jobs' physical plans when tables are too large to broadcast."""

import re
from dataclasses import replace

import pytest

from carryover.audit.deliveries import read_note_extracts
from carryover.audit.retention import retention_flags
from carryover.model import entries, messages
from carryover.model.accounts import accounts
from carryover.model.build import Load, create_single_load_build
from carryover.model.parties import debtors
from carryover.operators.conform import conform_columns
from carryover.settings import DEFAULTS
from tests.tables import write_tables


@pytest.fixture
def plan(session_conf, capsys):
    session_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )

    def get_physical_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_retention_payment_scan_uses_predicate_pushdown_and_column_pruning(
    spark, rough_data, plan
):
    [scan] = [
        line
        for line in plan(retention_flags(spark, rough_data)).splitlines()
        if "legacy_payments" in line
    ]
    assert "GreaterThan(date_time_entered" in scan
    assert "struct<debt_code:bigint,date_time_entered:timestamp_ntz>" in scan


def test_migration_shuffles_entry_text_once_and_aggregates_only_retained_debts(
    spark, rough_data, plan
):
    loads = [Load(1, 1, "K4100"), Load(2, 2, "K4170")]
    build = replace(
        create_single_load_build(spark, rough_data, None, DEFAULTS), loads=loads
    ).run(accounts)
    for step, table in [
        (entries.note_entries, "notes"),
        (entries.treatment_entries, "activity"),
    ]:
        [output] = step(build)
        plan_above_scan = plan(output.rows).partition(f"legacy_{table}")[0]
        assert plan_above_scan.count("Exchange") == 1
        assert plan_above_scan.index("collect_list") < plan_above_scan.index(
            "SortMergeJoin"
        )


def test_files_are_decoded_once_and_not_shuffled(spark, rough_data, plan):
    physical_plan = plan(read_note_extracts(spark, rough_data))
    assert physical_plan.count("makeValid") == 1
    assert not re.search("Exchange|Python", physical_plan)


def test_retention_join_splits_skewed_account_partition(
    spark, tmp_path, plan, session_conf
):
    session_conf(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    data = write_tables(tmp_path, legacy_accounts=[{"debt_code": n} for n in range(50)])
    build = create_single_load_build(spark, data, None, DEFAULTS).run(debtors)
    activity_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id % 50, 7) AS debt_code", "id AS zid", "'IDENTITY' AS origin"
    )
    schema = build.source.staged("activity").schema
    source = build.source.with_staging(
        {"activity": conform_columns(activity_df, schema)}
    )
    [_, output] = messages.contact_events(replace(build, source=source))
    distinct_df = output.rows.distinct()
    assert len(distinct_df.collect()) == 40_000
    assert "skew=true" in plan(distinct_df)
