"""Tests for staging tables bucketed by debt, with automatic broadcast joins disabled."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import spark_partition_id

from carryover.codes.domains import CODED_TABLES
from carryover.model.accounts import accounts
from carryover.model.build import Load, list_model_tables, create_single_load_build
from carryover.plans.migration import build_model
from carryover.plans.preparation import (
    plan_debt_buckets,
    with_bucketed_crosswalk,
    with_scratch_staging,
)
from carryover.runtime import map_concurrently
from carryover.settings import Settings
from carryover.sources.source import Source
from tests.comparison import rows
from tests.shuffles import count_shuffled_rows
from tests.tables import write_tables
from tests.worked_example import TABLES

HOLDING = 7


@pytest.fixture
def build(spark, tmp_path, session_conf):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    debt_codes = [HOLDING if n % 2 else n % 300 for n in range(6000)] + [None] * 2000
    data = write_tables(
        tmp_path,
        legacy_accounts=[{"debt_code": debt} for debt in range(200)],
        legacy_payments=[
            {"debt_code": debt, "zid": n} for n, debt in enumerate(debt_codes)
        ],
        legacy_activity=[
            {"debt_code": n, "origin": ("SMS", "EMAIL")[n % 2]} for n in range(400)
        ],
    )
    base_build = create_single_load_build(spark, data, None, Settings(heavy_rows=50))
    return replace(base_build, loads=[Load(1, 1, "A")]).run(accounts)


def test_bucketed_crosswalk_join_avoids_shuffle_and_splits_skewed_key(build):
    buckets = plan_debt_buckets(build, CODED_TABLES)
    bucketed = with_bucketed_crosswalk(
        with_scratch_staging(build, CODED_TABLES, buckets), buckets
    )
    for run_join in (
        lambda b: b.migrated(b.staged("payments")),
        lambda b: b.migrated(b.events("SMS")),
        lambda b: b.migrated_accounts(),
    ):
        assert (
            "Exchange"
            not in run_join(bucketed)._jdf.queryExecution().executedPlan().toString()
        )
        assert count_shuffled_rows(run_join(build), "debt_code") > 0
        assert rows(run_join(bucketed), *run_join(build).columns) == rows(
            run_join(build)
        )
    payments_df = bucketed.migrated(bucketed.staged("payments")).withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = Counter(
        task for debt, task in rows(payments_df, "debt_code", "task") if debt == HOLDING
    )
    assert (
        len(rows_per_task) == buckets.count and max(rows_per_task.values()) < 3000 / 3
    )


def test_model_is_identical_with_and_without_bucketing(spark, tmp_path):
    source = Source(spark, write_tables(tmp_path, **TABLES))

    def collect_model_rows(settings):
        warehouse = build_model(source, None, settings).build.warehouse
        tables = {name: warehouse.read(name) for name in list_model_tables(warehouse)}
        tables = {
            name: df.drop("sms_id", "communication_id") for name, df in tables.items()
        }
        return {name: rows(df, *sorted(df.columns)) for name, df in tables.items()}

    bucketed_settings = Settings(bucket_accounts=0, heavy_rows=4)
    unbucketed, bucketed = map_concurrently(
        spark, collect_model_rows, [Settings(), bucketed_settings]
    )
    assert bucketed == unbucketed and len(unbucketed) == 53
