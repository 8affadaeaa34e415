"""ID range reservation and migration into a target that receives concurrent inserts."""

from functools import wraps

from carryover.audit.integrity import find_orphans
from carryover.model import entries
from carryover.plans.top_up import upsert_accounts
from carryover.runtime import map_concurrently
from carryover.settings import Settings
from carryover.sources.id_ranges import IdRanges
from carryover.sources.target import Target
from carryover.sources.warehouse import Warehouse
from tests.comparison import rows
from tests.interruptions import crash_before_commit
from tests.tables import write_part
from tests.three_clients import migrate, staged

TARGET_SETTINGS = Settings(into_target=True)
EXISTING_ROWS = [{"row_id": 100, "table_name": "account", "load_id": 7}]


def collect_ids(warehouse):
    ids = rows(Target(None, warehouse).rows(), "row_id")
    assert len(set(ids)) == len(ids)
    return ids


def test_ranges_never_overlap_and_only_committed_ranges_persist(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    allocator = IdRanges(warehouse, first_id=10, shared=True)
    reserved = map_concurrently(
        spark, lambda table: allocator.reserve(table, 5), "abcdefgh"
    )
    assert sorted(id_range.first_id for id_range in reserved) == list(range(10, 50, 5))
    allocator.release([allocator.reserve("a", 1000)])
    assert (
        allocator.reserve("a", 0).first_id
        == allocator.reserve("a", 1000).first_id
        == 50
    )
    warehouse.commit(*allocator.records(reserved))
    reopened = Warehouse(spark, tmp_path)
    assert IdRanges(reopened, shared=True).reserve("z", 1).first_id == 50
    per_table_allocator = IdRanges(reopened)
    assert per_table_allocator.reserve("z", 1).first_id == 1
    assert per_table_allocator.reserve("a", 1).first_id == reserved[0].last_id + 1


def test_upsert_during_migration_avoids_reserved_ranges(spark, tmp_path):
    data = staged(tmp_path, target_rows=EXISTING_ROWS)
    out = tmp_path / "out"
    with crash_before_commit("entry"):
        migrate(spark, data, out, settings=TARGET_SETTINGS)
    upsert_accounts(spark, data, out, Settings(load_id=50))
    build = migrate(spark, data, out, settings=TARGET_SETTINGS).build
    assert rows(build.table("account"), "account_id") == [
        (101,),
        (102,),
        (103,),
        (104,),
    ]
    assert len(collect_ids(build.warehouse)) == 1 + 4 + 16


def test_renumbers_only_loads_whose_ids_collide_with_live_target(spark, tmp_path):
    data = staged(tmp_path, target_rows=EXISTING_ROWS)
    out = tmp_path / "out"

    @wraps(entries.note_entries)
    def run_with_concurrent_insert(build):
        inserted_row = {"row_id": 102, "table_name": "entry", "account_id": 100}
        write_part(
            tmp_path / "target_rows.parquet",
            "target_rows",
            [*EXISTING_ROWS, inserted_row],
        )
        return entries.note_entries(build)

    run = migrate(
        spark, data, out, run_with_concurrent_insert, settings=TARGET_SETTINGS
    )
    assert set(run.statuses.values()) == {"success"}
    warehouse = Warehouse(spark, out)
    assert len(collect_ids(warehouse)) == 2 + 16
    accounts = rows(warehouse.read("account"), "debt_code", "account_id")
    assert accounts[::3] == [(1, 101), (4, 104)] and accounts[1][1] > 116
    target = Target(None, warehouse)
    assert (
        rows(target.rows("account").where("load_id > 7"), "debt_code", "row_id")
        == accounts
    )
    for df in (
        warehouse.read("cost"),
        target.rows("cost"),
        warehouse.read("debt_crosswalk"),
    ):
        assert set(rows(df, "debt_code", "account_id")) == set(accounts)
    assert find_orphans(spark, data, out).isEmpty()
