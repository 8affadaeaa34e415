"""End-to-end migrations: client isolation, reruns, resuming and referential integrity."""

import shutil
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import isnull

from carryover.errors import LoadError, MappingError, ReconciliationError
from carryover.model import catalog
from carryover.model.build import Lane, Load, iter_upstream_steps
from carryover.plans import migration, sql, staging
from carryover.plans.delivery import run_migration
from carryover.plans.loads import LoadRegister, Request
from carryover.plans.rehearsals import (
    rehearse_census,
    dry_run_links,
    rehearse_withdrawal,
)
from carryover.plans.resume import resume_loads
from carryover.plans.rollback import withdraw_load
from carryover.settings import Settings
from carryover.sources.extracts import Extracts
from carryover.sources.target import Target
from carryover.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, rows, run_sql
from tests.interruptions import crash_before_commit
from tests.tables import make_column_rules, files, labels, rules, write_tables

CLIENTS = [
    {"label": client, "parent_id": 1} for client in ("A", "B", "BROKEN", "COSTLY")
]
LABELS = [
    *labels("entity", "G", *CLIENTS),
    *labels("load", {"label": "A", "ref_id": 700}, first_id=40),
    *labels("account_status", "New", "Closed"),
    *labels("payment_method", "Cash", "Cheque"),
    *labels("user", "admin", "pat", "sam"),
]
DEBT_COLUMN_RULE = ("Debt", "debt_code", "bigint")
RULES = [
    *make_column_rules(
        "ACCOUNT_EXTRACT",
        DEBT_COLUMN_RULE,
        ("Group", "client_group", "string"),
        ("Owed", "debit_amts", "decimal"),
        ("Closed", "closed", "string"),
        ("Status", "ma_status", "string"),
        ("Op", "operator", "string"),
    ),
    *make_column_rules(
        "PAYMENTS",
        DEBT_COLUMN_RULE,
        ("No", "transaction_no", "string"),
        ("At", "date_time_entered", "timestamp"),
        ("Paid", "payment_amount", "decimal"),
        ("How", "payment_method", "string"),
    ),
    *make_column_rules("NOTES_EXTRACT", DEBT_COLUMN_RULE, ("Text", "text", "string")),
    *make_column_rules(
        "COSTS_EXTRACT",
        DEBT_COLUMN_RULE,
        ("Col", "chg_col", "decimal"),
        ("Zzz", "chg_zzz", "decimal"),
    ),
    *rules("account_status", CLS="Closed"),
    *rules("payment_method", CHQ="Cheque"),
    *rules("operator", P1="pat", PAT="sam"),
    *rules("cost_type", COL="Handling"),
]
HEADER = b"Debt,Group,Owed,Closed,Status,Op\n"

# These files, including the malformed one, are synthetic test data.
FILES = {
    "D_A_RC_ACCOUNT_EXTRACT.csv": HEADER + b"1,g,10,,c.l.s,P1\n2,G,20,1/1/2020\n",
    "D_A_RC_PAYMENTS.csv": b"Debt,No,At,Paid,How\n1,t1,,4,chq\n1,T1,,4,chq\n",
    "D_A_RC_NOTES_EXTRACT_0010.csv": b"Debt,Text\n1,last\n",
    "E_A_RC_NOTES_EXTRACT_0002.csv": b"Debt,Text\n1,first\n1,second\n",
    "D_A_RC_COSTS_EXTRACT.csv": b"Debt,Col\n1,-5\n2,6\n",
    "D_B_RC_ACCOUNT_EXTRACT.csv": HEADER + b"2,G,30,1/1/2020\n",
    "D_B_RC_PAYMENTS.csv": b"Debt,No,At,Paid\n2,T2,1/7/2025,3\n",
    "D_BROKEN_RC_ACCOUNT_EXTRACT.csv": HEADER + b"3,G\n",
    "D_BROKEN_RC_PAYMENTS.csv": b'Debt,No\n3,"cut, off\n',
    "D_COSTLY_RC_ACCOUNT_EXTRACT.csv": HEADER + b"4,G\n",
    "D_COSTLY_RC_COSTS_EXTRACT.csv": b"Debt,Zzz\n4,7\n",
    "D_STRANGER_RC_ACCOUNT_EXTRACT.csv": HEADER + b"5,G\n",
}
EXPECTED_OUTCOMES = [
    ("A", "success", 1, 10, 1, 1, 1),
    ("B", "success", 1, 30, 1, 0, 0),
    ("BROKEN", "staging_failed", 0, 0, 0, 0, 0),
    ("COSTLY", "unmapped_charges", 0, 0, 0, 0, 0),
    ("STRANGER", "unresolved_client", 0, 0, 0, 0, 0),
]
TARGET_SETTINGS = Settings(into_target=True)


def write_input_extracts(folder, contents, **tables):
    tables = {"lookup_labels": LABELS, "mapping_rules": RULES, **tables}
    return write_tables(folder, extract_files=files(contents), **tables)


def test_delivery_handles_crash_rerun_and_rollback(spark, tmp_path):
    data = write_input_extracts(tmp_path, FILES)
    out = tmp_path / "out"
    with crash_before_commit("payment"):
        run_migration(spark, data, out)
    loads_df = Warehouse(spark, out).read("load")
    assert rows(loads_df, "load_id", "complete") == [(41, False), (42, False)]
    assert rows(run_migration(spark, data, out, load_ids=[42])) == [
        EXPECTED_OUTCOMES[1]
    ]
    assert rows(run_migration(spark, data, out)) == EXPECTED_OUTCOMES
    published = Warehouse(spark, out)
    audit_columns = (
        "load_id",
        "create_session_id",
        "create_user_id",
        "record_status_id",
    )
    assert rows(
        published.read("account"),
        "debt_code",
        "status_id",
        "manager_id",
        *audit_columns,
    ) == [
        (1, 2, 2, 41, 701, 1, 1),
        (2, 1, 1, 42, 702, 1, 1),
    ]
    assert rows(published.read("bank_transaction"), "method_id") == [(None,), (2,)]
    assert rows(published.read("entry"), "entry") == [
        ("---  |  ---\r\nfirst second last",)
    ]
    assert set(rows(published.read("archive_catalog"), "client_code")) == {
        ("A",),
        ("B",),
    }
    assert rows(published.read("load"), "complete") == [(True,), (True,)]
    assert list(out.glob("_reports/*/client_code=COSTLY/*.csv"))
    stats_df = published.read("run_statistics").where(
        "client_code = 'A' AND total_debt > 0"
    )
    assert rows(stats_df, "stage", "rows_written", "total_debt") == [
        ("staging", 2, 30),
        ("target", 1, 10),
    ]

    assert rows(run_migration(spark, data, out)) == EXPECTED_OUTCOMES
    for table in ("load", "account", "payment", "entry", "cost", "archive_catalog"):
        assert Warehouse(spark, out).writes(table) == published.writes(table)

    assert ("cost", 1) in rows(withdraw_load(spark, out, 41))
    assert rows(Warehouse(spark, out).read("payment"), "load_id") == [(42,)]
    assert withdraw_load(spark, out, 41).isEmpty()
    with pytest.raises(LoadError):
        withdraw_load(spark, out, 43)


def test_rolled_back_load_id_is_not_reused(spark, tmp_path):
    def open_loads():
        registry = LoadRegister(Warehouse(spark, tmp_path / "out"))
        return registry.open(
            {"A": "files"}, Request("job", "data", Settings()), {}, [(40, 700)]
        )

    assert open_loads() == open_loads() == [Load(41, 701, "A")]
    withdraw_load(spark, tmp_path / "out", 41)
    assert open_loads() == [Load(42, 702, "A")]


def test_skewed_debt_note_lines_preserve_file_order(spark, tmp_path, many_partitions):
    settings = Settings(heavy_rows=1, newest_notes_first=False)
    run_migration(
        spark,
        write_input_extracts(tmp_path, FILES),
        tmp_path / "out",
        settings,
        clients=["A"],
    )
    entries_df = Warehouse(spark, tmp_path / "out").read("entry")
    assert rows(entries_df, "entry") == [("---  |  ---\r\nfirst second last",)]


def test_resume_rejects_changed_input_files(spark, tmp_path):
    with crash_before_commit("account"):
        run_migration(
            spark,
            write_input_extracts(tmp_path, FILES),
            tmp_path / "out",
            clients=["B"],
        )
    changed_data = write_input_extracts(tmp_path, {**FILES, "D_B_RC_PAYMENTS.csv": b""})
    with pytest.raises(LoadError, match="has changed"):
        run_migration(spark, changed_data, tmp_path / "out", load_ids=[41])


@pytest.mark.parametrize("names", [[], ["D_STRANGER_RC_ACCOUNT_EXTRACT.csv"]])
def test_delivery_without_valid_clients_writes_no_accounts(spark, tmp_path, names):
    data = write_input_extracts(tmp_path, {name: FILES[name] for name in names})
    assert rows(run_migration(spark, data, tmp_path / "out")) == EXPECTED_OUTCOMES[
        -1:
    ] * len(names)
    assert not Warehouse(spark, tmp_path / "out").has("account")


def test_strict_mode_rejects_alias_to_unknown_user(spark, tmp_path):
    data = write_input_extracts(
        tmp_path, {}, mapping_rules=rules("operator", XX="nobody")
    )
    with pytest.raises(MappingError, match="XX"):
        migration.migrate_staged_clients(spark, data, settings=Settings(strict=True))


def test_restaging_replaces_only_clients_in_delivery(spark, tmp_path):
    staging.stage_extracts(
        spark, write_input_extracts(tmp_path / "first", FILES), tmp_path / "out"
    )
    new_files = {
        "D_A_RC_NOTES_EXTRACT.csv": b"",
        "D_BROKEN_RC_PAYMENTS.csv": b"Debt,Paid\n3,1.005\n",
    }
    data = write_input_extracts(tmp_path / "later", new_files)
    assert rows(staging.restage_payments(spark, data, tmp_path / "out")) == [
        ("A", True, 2, 0, 0),
        ("B", False, 1, 1, 3),
        ("BROKEN", True, 0, 1, Decimal("1.01")),
    ]


def test_staging_publishes_nothing_when_rows_are_dropped(spark, tmp_path, monkeypatch):
    original_typed = Extracts.typed
    monkeypatch.setattr(
        Extracts, "typed", lambda *args: original_typed(*args).where("record_no = 1")
    )
    with pytest.raises(ReconciliationError):
        staging.stage_extracts(
            spark, write_input_extracts(tmp_path, FILES), tmp_path / "out"
        )
    assert Warehouse(spark, tmp_path / "out").tables() == []


def test_resume_requires_only_load_id(spark, tmp_path):
    accounts = [
        {"debt_code": 1, "closed": "2020-01-01"},
        {"debt_code": 2, "client_code": "B"},
    ]
    data = write_input_extracts(
        tmp_path, {}, legacy_accounts=accounts, legacy_payments=[{"debt_code": 1}] * 2
    )
    out = tmp_path / "out"
    original_settings = Settings(as_of=datetime(2020, 6, 1))
    with crash_before_commit("payment"):
        migration.publish_retained_rows(spark, data, out, original_settings)
    committed_writes = Warehouse(spark, out).writes("account")
    with pytest.raises(LoadError, match="no load 99"):
        resume_loads(spark, out, [99])
    with pytest.raises(LoadError, match="belongs to client A"):
        resume_loads(spark, out, [41], clients=["B"])
    with pytest.raises(LoadError, match="other settings"):
        migration.publish_retained_rows(spark, data, out, Settings(strict=True))
    for _ in range(2):
        assert rows(resume_loads(spark, out, [41])) == [
            ("A", "account", 1, 1),
            ("A", "activity", 0, 2),
            ("A", "invoice", 0, 1),
            ("A", "party", 0, 1),
            ("A", "payment", 2, 2),
        ]
    assert Warehouse(spark, out).writes("account") == committed_writes


@pytest.fixture(scope="module")
def model(spark, rough_data, tmp_path_factory):
    out = tmp_path_factory.mktemp("model")
    migration.migrate_full_model(spark, rough_data, out)
    return Warehouse(spark, out)


def test_all_foreign_keys_resolve_within_their_load(spark, model, rough_data):
    link_counts_df = dry_run_links(spark, rough_data, model.root, TARGET_SETTINGS)
    assert_matches_sql(link_counts_df, sql.MAIN_LINK_COUNTS, rough_data)
    warehouse = Warehouse(spark, model.root)
    assert "model links" not in warehouse.slices("failed_check")
    links = warehouse.read("link_count").collect()
    assert len(links) > 50
    assert [link for link in links if link.dangling or not link.linked] == []
    assert [
        link for link in links if link.column_name == "account_id" and link.unlinked
    ] == []


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (migration.migrate_into_target, sql.TARGET_ACCOUNTS),
        (migration.sign_off_migration, sql.SIGN_OFF_AMOUNTS),
        (rehearse_withdrawal, sql.ROWS_AFTER_WITHDRAWAL),
        (rehearse_census, sql.ROWS_IN_TARGET),
    ],
    ids=["target", "sign-off", "withdrawal", "census"],
)
def test_job_output_matches_reference_sql(
    spark, model, rough_data, tmp_path, job, statement
):
    out = shutil.copytree(model.root, tmp_path / "out")
    assert_matches_sql(
        job(spark, rough_data, out, TARGET_SETTINGS), statement, rough_data
    )


def assert_dependency_order(node, completed):
    """Assert each step of a step or lane runs once, after its parents; return all completed steps."""
    if callable(node):
        assert (
            completed.issuperset(iter_upstream_steps(node)) and node not in completed
        ), node.__name__
        return completed | {node}
    for wave in node.waves:
        members = [wave] if callable(wave) else wave
        new_steps = [
            step
            for member in members
            for step in assert_dependency_order(member, completed) - completed
        ]
        assert len(new_steps) == len(set(new_steps))
        completed = completed.union(new_steps)
    return completed


def test_step_dependencies_run_in_earlier_waves():
    for plan in (catalog.delivery_steps, catalog.core_steps, catalog.all_steps):
        assert assert_dependency_order(Lane(*plan(Settings())), set())


def test_model_ids_fill_reserved_ranges_above_max_target_id(model, rough_data):
    max_target_id = run_sql("SELECT max(row_id) FROM target_rows", rough_data)[0][
        0
    ].as_py()
    ranges = rows(model.read("id_range"), "first_id", "last_id", "table_name")
    assert ranges[0][2] == "account"
    assert [first for first, _, _ in ranges] == [
        max_target_id + 1,
        *[r[1] + 1 for r in ranges[:-1]],
    ]
    for table in (
        "account",
        "contact",
        "contact_detail",
        "address",
        "communication",
        "group_instance",
    ):
        ids = [row_id for (row_id,) in rows(model.read(table), f"{table}_id")]
        table_ranges = [
            range(first, last + 1) for first, last, name in ranges if name == table
        ]
        assert ids == [
            row_id for id_range in table_ranges for row_id in id_range
        ], table


def test_target_row_ids_are_unique_and_non_null(model):
    ids = rows(Target(None, model).rows(), "row_id")
    assert len(set(ids) - {(None,)}) == len(ids)


def test_entry_and_sms_ids_are_unique_and_non_null(model):
    for table in ("entry", "sms"):
        ids = rows(model.read(table), f"{table}_id")
        assert len(set(ids) - {(None,)}) == len(ids) > 0


def test_model_metrics_match_core_counts(model, rough_data):
    rows_written = {
        row[:2]: row[2]
        for row in rows(
            model.read("run_statistics"), "client_code", "table_name", "rows_written"
        )
    }
    for client in run_sql(sql.MIGRATED_CLIENTS, rough_data).to_pylist():
        counts = [
            rows_written.get((client["client_code"], t), 0)
            for t in ("account", "arrangement", "sms")
        ]
        assert counts == [
            client["accounts"],
            client["arrangements"],
            client["sms_messages"],
        ]


def test_model_is_finalized_after_audit_snapshots(model):
    unresolved_counts = [
        model.read(t).where(isnull("state_id")).count()
        for t in ("address", "address_history")
    ]
    assert unresolved_counts[0] < unresolved_counts[1]
    finalized_df = model.read("account").where(
        "account_name > '' AND last_contact IS NOT NULL"
    )
    assert not finalized_df.isEmpty()
