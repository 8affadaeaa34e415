"""Tables that grow with a migration must use shuffle joins, even if Spark would broadcast them."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from carryover.model import accounts, entries, ledger
from carryover.model.build import DEBT_KEY, create_single_load_build
from carryover.operators.notes import validate_history_sizes
from carryover.operators.ordering import _range_partition_and_sort
from carryover.plans import handover, migration
from carryover.settings import DEFAULTS
from carryover.sources.target import Target
from tests.comparison import rows
from tests.tables import write_tables


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory):
    data = write_tables(
        tmp_path_factory.mktemp("traffic"),
        legacy_accounts=[{"debt_code": debt} for debt in (1, 1, 2, None)],
        legacy_payments=[{"debt_code": debt} for debt in (1, 2, 2, 3, None)],
    )
    return create_single_load_build(spark, data, None, DEFAULTS).run(accounts.accounts)


@pytest.fixture
def beside_target(spark, tmp_path):
    """Build two accounts against a target that has two loads and already uses the first ID."""
    own_load = DEFAULTS.load_id
    other_load = DEFAULTS.load_id + 1
    existing_rows = [
        (1, other_load, 1),
        (11, other_load, 1),
        (12, other_load, None),
        (13, own_load, 1),
        (14, own_load, None),
    ]
    data = write_tables(
        tmp_path,
        legacy_accounts=[{"debt_code": debt} for debt in (1, 2)],
        target_rows=[
            {
                "table_name": "account",
                "row_id": row_id,
                "load_id": load_id,
                "debt_code": debt,
            }
            for row_id, load_id, debt in existing_rows
        ],
    )
    return create_single_load_build(spark, data, None, DEFAULTS).run(accounts.accounts)


def has_non_broadcast_join(df, capsys):
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    return "Join" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "step",
    [
        ledger.statement_invoices,
        entries.note_entries,
        accounts.account_names_and_contacts,
    ],
)
def test_step_joins_accounts_without_broadcast(build, step, capsys):
    [output] = step(build)
    assert has_non_broadcast_join(output.rows, capsys)


def test_recent_payments_are_not_broadcast(build, capsys):
    assert has_non_broadcast_join(build.kept_accounts(), capsys)


def test_parent_join_avoids_broadcast_and_fan_out(build, capsys):
    linked_df = build.link(build.staged("payments"), "account", DEBT_KEY)
    assert has_non_broadcast_join(linked_df, capsys)
    actual = rows(linked_df.fillna(0), "debt_code", "account_id")
    assert sorted(actual) == [(0, 0), (1, 1), (2, 3), (2, 3), (3, 0)]


def test_history_size_validation_does_not_broadcast_crosswalk(
    build, capsys, monkeypatch
):
    notes_df = build.staged("payments").selectExpr(*DEBT_KEY, "'called' AS text")
    captured_dfs = []
    owners = build.owners()
    monkeypatch.setattr(type(notes_df), "take", lambda df, _: captured_dfs.append(df))
    validate_history_sizes(notes_df, 100, owners)
    [validation_df] = captured_dfs
    assert has_non_broadcast_join(validation_df, capsys)


def test_small_sort_key_sample_balances_range_partitions(spark, build, many_partitions):
    assert (
        int(spark.conf.get("spark.sql.execution.rangeExchange.sampleSizePerPartition"))
        <= 20
    )
    keys_df = spark.range(80_000).selectExpr("IF(id % 2 = 0, 7, xxhash64(id)) AS key")
    partition_sizes = (
        _range_partition_and_sort(keys_df, ["key"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_sizes) == 8 and max(size for _, size in partition_sizes) <= 30_000
    )


def test_existing_target_debts_are_not_broadcast(
    spark, beside_target, capsys, monkeypatch
):
    monkeypatch.setattr(
        migration, "build_model", lambda *_: SimpleNamespace(build=beside_target)
    )
    result_df = migration.migrate_into_target(spark, beside_target.source.folder)
    assert has_non_broadcast_join(result_df, capsys)
    assert sorted(rows(result_df, "account_id", "is_new", "already_present")) == [
        (1, False, False),
        (11, False, False),
        (12, False, False),
        (13, True, True),
        (14, True, False),
    ]


def test_existing_target_ids_are_not_broadcast(beside_target, capsys, monkeypatch):
    def check_plan_and_collect(df, _):
        assert has_non_broadcast_join(df, capsys)
        return df.collect()

    monkeypatch.setattr(handover, "collect_bookkeeping", check_plan_and_collect)
    target = Target(beside_target.source, beside_target.warehouse)
    tables = {"account": beside_target.table("account")}
    assert handover._find_loads_with_id_conflicts(beside_target, target, tables) == {
        DEFAULTS.load_id
    }
