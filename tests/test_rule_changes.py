"""Tests for previewing rule or lookup changes, rerunning migrations, and comparing outputs."""

import shutil

import pytest
from pyspark.sql.functions import expr

from carryover.codes.drafts import preview_rule_changes, compute_rule_change_impact
from carryover.codes.sql import CODE_DECISIONS
from carryover.errors import CheckFailed, MappingError, MigrationError
from carryover.model import entries, ledger
from carryover.model.build import list_model_tables
from carryover.model.parties import build_debtors
from carryover.plans.comparison import compare_migrations
from carryover.plans.delivery import run_migration
from carryover.plans.reruns import list_outdated_loads
from carryover.settings import Settings
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse
from tests import test_migration as delivery
from tests.comparison import assert_matches_sql, rows
from tests.interruptions import crash_before_commit
from tests.tables import labels, rules
from tests.three_clients import (
    LABELS,
    RULES,
    make_failing_step,
    get_visible_load_ids,
    migrate,
    staged,
)

REPLACE_SETTINGS = Settings(replace_loads=True)
NEW_COST_RULES = [
    *rules("not_cost", ADM=None),
    *rules("cost_type", COL="Handling"),
    *RULES,
]
NEW_STATUS_RULES = [*rules("account_status", LIMBO="Tracing"), *NEW_COST_RULES]
GENERATED_ID_COLUMNS = (
    "load_id",
    "create_session_id",
    "account_id",
    "cost_id",
    "entry_id",
)


@pytest.fixture(scope="module")
def migrated(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("rules")
    migrate(spark, staged(base_dir), base_dir / "out")
    return base_dir / "out"


@pytest.fixture
def out(migrated, tmp_path):
    """Copy the output built with the original rules so that a test can modify it."""
    return shutil.copytree(migrated, tmp_path / "out")


def content(spark, out):
    warehouse = Warehouse(spark, out)
    return {
        table: rows(warehouse.read(table).drop(*GENERATED_ID_COLUMNS))
        for table in list_model_tables(warehouse)
    }


def get_table_writes(spark, out, *tables):
    warehouse = Warehouse(spark, out)
    return [
        warehouse.writes(table)
        for table in tables or ["load", *list_model_tables(warehouse)]
    ]


def test_outdated_loads_are_listed_and_rejected(spark, out, tmp_path):
    data = staged(tmp_path, mapping_rules=NEW_COST_RULES)
    initial_writes = get_table_writes(spark, out)
    assert rows(
        list_outdated_loads(spark, data, out), "load_id", "changed", "steps"
    ) == [
        (load_id, ["cost_type rules", "not_cost rules"], ["costs"])
        for load_id in (1, 2, 3)
    ]
    with pytest.warns(
        CheckFailed, match="built under other cost_type rules, not_cost rules"
    ):
        assert set(migrate(spark, data, out).statuses.values()) == {"refused"}
    assert get_table_writes(spark, out) == initial_writes


@pytest.mark.parametrize(
    ("changed", "loads"),
    [(NEW_COST_RULES, {1, 2, 3}), (NEW_STATUS_RULES, {4, 5, 6})],
    ids=["costs", "all"],
)
def test_rebuild_matches_fresh_run_and_skips_unaffected_tables(
    spark, out, tmp_path, changed, loads
):
    data = staged(tmp_path, mapping_rules=changed)
    initial_content = content(spark, out)
    non_cost_writes = get_table_writes(spark, out, "account", "entry")
    with crash_before_commit("cost"):
        migrate(spark, data, out, settings=REPLACE_SETTINGS)
    assert content(spark, out) == initial_content
    migrate(spark, data, out, settings=REPLACE_SETTINGS)
    migrate(spark, data, tmp_path / "fresh")
    assert content(spark, out) == content(spark, tmp_path / "fresh") != initial_content
    assert get_visible_load_ids(Warehouse(spark, out)) == loads
    assert (get_table_writes(spark, out, "account", "entry") == non_cost_writes) == (
        changed is NEW_COST_RULES
    )
    writes_after_rebuild = get_table_writes(spark, out)
    migrate(spark, data, out, settings=REPLACE_SETTINGS)
    assert get_table_writes(spark, out) == writes_after_rebuild


@pytest.mark.parametrize(
    ("changed", "loads"),
    [(NEW_COST_RULES, {1, 2, 3}), (NEW_STATUS_RULES, {4, 2, 6})],
    ids=["costs", "all"],
)
def test_failed_client_rebuild_preserves_previous_load(
    spark, out, tmp_path, changed, loads
):
    data = staged(tmp_path, mapping_rules=changed)
    warehouse_before = Warehouse(spark, out)
    migrate(
        spark,
        data,
        out,
        make_failing_step("B", ledger.costs),
        settings=REPLACE_SETTINGS,
    )
    warehouse_after = Warehouse(spark, out)
    assert get_visible_load_ids(warehouse_after) == loads
    for table in ("load", "load_progress", *list_model_tables(warehouse_after)):
        after_df, before_df = (
            wh.read(table).where("load_id = 2")
            for wh in (warehouse_after, warehouse_before)
        )
        assert rows(after_df) == rows(before_df), table
    assert rows(warehouse_after.read("cost").where("load_id != 2"), "cost_type_id") == [
        (2,),
        (2,),
    ]
    assert rows(list_outdated_loads(spark, data, out), "client_code") == [("B",)]


def test_changes_to_unused_rules_and_labels_do_not_invalidate_loads(
    spark, out, tmp_path
):
    new_client_labels = labels("entity", {"label": "D", "parent_id": 1}, first_id=9)
    renumbered_rules = [*rules("frequency", W="Weekly"), *RULES]
    data = staged(
        tmp_path,
        lookup_labels=[*LABELS, *new_client_labels],
        mapping_rules=renumbered_rules,
    )
    assert list_outdated_loads(spark, data, out).isEmpty()
    updated_labels = [
        {**label, "ref_id": 8} if label["label"] == "C" else label for label in LABELS
    ]
    outdated_df = list_outdated_loads(
        spark, staged(tmp_path, lookup_labels=updated_labels), out
    )
    assert rows(outdated_df, "client_code", "steps") == [
        ("C", ["accounts", "costs", "note_entries"])
    ]


def test_resumed_load_does_not_mix_rule_versions(spark, tmp_path):
    out = tmp_path / "out"
    migrate(spark, staged(tmp_path), out, make_failing_step("B", entries.note_entries))
    run = migrate(spark, staged(tmp_path, mapping_rules=NEW_COST_RULES), out)
    assert run.statuses == {"A": "refused", "B": "success", "C": "refused"}
    assert rows(run.build.table("cost"), "load_id", "cost_type_id") == [(2, 2)] * 2


def test_column_rule_change_invalidates_load_with_unchanged_files(spark, tmp_path):
    out = tmp_path / "out"
    run_migration(
        spark,
        delivery.write_input_extracts(tmp_path, delivery.FILES),
        out,
        clients=["B"],
    )
    reduced_rules = [rule for rule in delivery.RULES if rule["label"] != "debit_amts"]
    data = delivery.write_input_extracts(
        tmp_path, delivery.FILES, mapping_rules=reduced_rules
    )
    assert rows(list_outdated_loads(spark, data, out), "changed") == [
        (["column rules"],)
    ]
    rerun_df = run_migration(spark, data, out, REPLACE_SETTINGS, clients=["B"])
    assert rows(rerun_df, "status", "accounts", "total_debt") == [("success", 1, 0)]


def test_preview_shows_codes_and_amounts_affected_by_draft_rules(spark, tmp_path):
    data = staged(tmp_path / "data")
    draft = staged(tmp_path / "draft", mapping_rules=NEW_STATUS_RULES)
    assert rows(preview_rule_changes(spark, data, draft)) == [
        (client, *row)
        for client, debt_count in {"A": 1, "B": 2, "C": 1}.items()
        for row in [
            (
                "account_status",
                "LIMBO",
                "LIMBO",
                "unresolved",
                "Tracing",
                "alias",
                debt_count,
                None,
            ),
            (
                "cost_type",
                "ADM",
                "Fee",
                "mapped",
                None,
                "excluded",
                debt_count,
                2 * debt_count,
            ),
            (
                "cost_type",
                "COL",
                "Fee",
                "mapped",
                "Handling",
                "mapped",
                debt_count,
                5 * debt_count,
            ),
        ]
    ]
    assert preview_rule_changes(spark, data, data).isEmpty()
    unmapped_df = preview_rule_changes(
        spark, data, staged(tmp_path / "none", mapping_rules=[])
    )
    assert rows(unmapped_df, "draft_outcome") == [("unmapped",)] * 6
    with pytest.raises(MappingError, match="holds neither"):
        preview_rule_changes(spark, data, tmp_path)


def test_preview_matches_diff_of_code_decision_reports(spark, rough_data):
    source = Source(spark, rough_data)
    overrides = {
        "mapping_rules": source.declared("mapping_rules").where("rule_id % 2 = 0")
    }
    impact_df = compute_rule_change_impact(
        source, Source(spark, rough_data, overrides).codes
    )
    code_changes_df = (
        impact_df.where("amount IS NULL").groupBy(impact_df.columns[1:-2]).sum("cells")
    )
    statement = f"""
        WITH fewer AS (FROM mapping_rules WHERE rule_id % 2 = 0)
        SELECT domain, old_value, a.new_value present_value, a.outcome present_outcome,
               b.new_value draft_value, b.outcome draft_outcome, a.cells "sum(cells)"
        FROM ({CODE_DECISIONS}) a
        JOIN ({CODE_DECISIONS.replace("mapping_rules", "fewer")}) b USING (domain, old_value)
        WHERE a.new_value != b.new_value OR a.outcome != b.outcome"""
    assert not code_changes_df.isEmpty()
    assert_matches_sql(code_changes_df, statement, rough_data)


def test_comparison_detects_rule_changes_and_ignores_surrogate_keys(
    spark, migrated, tmp_path
):
    new_out = tmp_path / "later"
    migrate(
        spark,
        staged(tmp_path, mapping_rules=NEW_COST_RULES),
        new_out,
        settings=Settings(first_id=70),
    )
    comparison_rows = rows(compare_migrations(spark, new_out, migrated))
    non_empty_tables = {
        table for table, table_rows in content(spark, new_out).items() if table_rows
    }
    assert {row[1] for row in comparison_rows} == non_empty_tables
    diffs = [row for row in comparison_rows if row[4:] != (0, 0, [])]
    assert [row[:6] for row in diffs] == [
        (client, table, 2 * debt_count, debt_count, 2 * debt_count, debt_count)
        for client, debt_count in {"A": 1, "B": 2, "C": 1}.items()
        for table in ("cost", "staged_cost")
    ]
    with pytest.raises(MigrationError, match="no model"):
        compare_migrations(spark, new_out, tmp_path / "elsewhere")


def test_comparison_detects_swapped_values_duplicates_null_foreign_keys_and_new_columns(
    spark, migrated, out
):
    warehouse = Warehouse(spark, out)
    costs_df, notes_df, accounts_df = map(warehouse.read, ("cost", "entry", "account"))
    swap_expr = "CAST(IF(load_id = 1, 7 - amount, amount) AS decimal(18, 2))"
    modified_tables = {
        "cost": costs_df.withColumn("amount", expr(swap_expr)),
        "entry": notes_df.withColumn(
            "account_id", expr("IF(debt_code = 2, NULL, account_id)")
        ),
        "account": accounts_df.withColumn(
            "remark", expr("IF(load_id = 3, 'new', NULL)")
        ),
        "fee": costs_df.where("load_id = 3").union(costs_df.where("load_id = 3")),
    }
    warehouse.commit(*warehouse.write_all(modified_tables, "load_id", [1, 2, 3]))

    def get_diffs(*ignored_columns):
        diff_df = compare_migrations(spark, out, migrated, ignored_columns).where(
            "rows_added > 0"
        )
        return {row[:2]: row[2:] for row in rows(diff_df)}

    diffs = get_diffs()
    assert diffs.pop(("C", "fee"))[:4] == (0, 4, 0, 4)
    assert diffs == {
        ("A", "cost"): (2, 2, 2, 2, []),
        ("B", "entry"): (2, 2, 1, 1, ["account_id"]),
        ("C", "account"): (1, 1, 1, 1, ["remark"]),
    }
    assert set(get_diffs("amount", "remark")) == {("B", "entry"), ("C", "fee")}


@pytest.mark.parametrize("first_id", [1, 5000])
def test_party_contact_order_is_independent_of_surrogate_keys(
    spark, tmp_path, first_id
):
    party = {"debt_code": 1, "party_code": "1*1", "origin": "DEBTOR"}
    data = staged(
        tmp_path, legacy_parties=[{**party, "last_name": name} for name in "DBFACE"]
    )
    build_debtors(spark, data, tmp_path / "out", Settings(first_id=first_id))
    contacts = rows(
        Warehouse(spark, tmp_path / "out").read("contact"), "contact_id", "last_name"
    )
    assert [name for _, name in contacts] == list("ABCDEF")
