"""Check reports on the worked example and extra synthetic rows against hand-computed results."""

from datetime import datetime

import pytest

from carryover.audit.integrity import table_dependency_closure
from carryover.audit.losses import check_sibling_lists, find_misfiled_rows
from carryover.audit.retention import (
    audit_exclusions_by_status,
    exclusion_impact,
    portfolio_by_status,
)
from carryover.codes.domains import normalize_labels
from carryover.codes.review import check_mappings, top_unresolved_codes
from carryover.model.attributes import build_attribute_values
from carryover.model.contact_upkeep import build_audit_snapshots
from carryover.settings import DEFAULTS
from tests.comparison import rows
from tests.tables import labels, rules, write_tables
from tests.worked_example import TABLES


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("example"), **TABLES)
    return lambda job: rows(job(spark, data_dir))


def test_retention_reports_count_retained_and_excluded_rows(report):
    assert report(portfolio_by_status) == [
        ("A", 2, 2, 0, 200, 60, 140),
        ("B", 1, 1, 1, 50, 0, 50),
        ("C", 1, 1, 1, 0, 0, 0),
    ]
    closed_at = datetime(2020, 1, 1)
    assert report(audit_exclusions_by_status) == [
        ("A", "(null)", 1, 1, closed_at, closed_at)
    ]
    assert report(exclusion_impact) == [
        ("A", "notes", 3, 2, 1, 0),
        ("A", "payments", 4, 4, 0, 0),
        ("A", "treatments", 1, 1, 0, 0),
    ]


def test_reports_sibling_list_length_mismatches(report):
    assert report(check_sibling_lists) == [
        ("A", "balance_list", 1, 1, 0, 2, 0),
        ("A", "date_list", 1, 1, 0, 1, 0),
        ("A", "number_list", 1, 1, 0, 2, 0),
        ("A", "other_police_stations", 1, 1, 0, 2, 0),
        ("A", "paid_list", 1, 1, 0, 2, 0),
        ("A", "status_times", 2, 2, 0, 2, 0),
    ]


def test_reports_transitive_table_dependencies(report):
    assert report(table_dependency_closure) == [
        ("account_contact", 1, "contact", 0),
        ("allocation", 2, "account -> payment", 0),
        ("payment", 1, "account", 1),
    ]


def test_reports_misfiled_rows_and_orphans(spark, tmp_path):
    notes = [{"client_code": " b", "debt_code": debt} for debt in (1, 1, 2, None)]
    data_dir = write_tables(
        tmp_path, legacy_accounts=[{"debt_code": 1}], legacy_notes=notes
    )
    assert rows(find_misfiled_rows(spark, data_dir)) == [("B", "legacy_notes", 4, 2, 2)]


def test_reports_invalid_mappings_and_unresolved_codes(spark, tmp_path):
    garbled_label = "\u00a0paid \u2013\u00c2\u00a0full"
    data_dir = write_tables(
        tmp_path,
        lookup_labels=labels("account_status", "Open", "OPEN!"),
        mapping_rules=[
            *rules("account_status", O="open"),
            *rules("operator", XX="nobody"),
        ],
        legacy_accounts=[
            {"ma_status": code} for code in ("o", "zz", "ZZ", garbled_label, None)
        ],
        legacy_notes=[{"operator": "xx"}],
    )
    assert rows(
        check_mappings(spark, data_dir), "rule_id", "problem", "candidates", "fatal"
    ) == [
        (0, "ambiguous_target", 2, False),
        (1, "missing_target", 0, True),
    ]
    top_codes = rows(top_unresolved_codes(spark, data_dir).where("place = 1"))
    assert top_codes == [("account_status", 1, "ZZ", 2), ("operator", 1, "XX", 1)]
    normalized_row = rows(normalize_labels(spark, data_dir))[-1]
    assert normalized_row == (
        garbled_label,
        "paid \u2013\u00c2 full",
        "PAID - FULL",
        "PAIDFULL",
        1,
    )


def test_custom_field_is_stored_in_column_matching_its_type(spark, tmp_path):
    field_labels = {
        "agent_name": "Agent",
        "third_party_auth": "Consent",
        "absent": "Agent",
    }
    custom_values = {"agent_name": " X", "third_party_auth": 0}
    attributes = [{"label": label, "parent_id": 1} for label in ("Agent", "Consent")]
    data_dir = write_tables(
        tmp_path,
        lookup_labels=[
            *labels("attribute_group", "Extras"),
            *labels("attribute", *attributes),
        ],
        mapping_rules=[
            {**rule, "scope": "extras"} for rule in rules("attribute", **field_labels)
        ],
        legacy_accounts=[{"debt_code": 1, "debt_info": custom_values}],
    )
    assert rows(build_attribute_values(spark, data_dir)) == [
        (1, 1, 1, "X", None, None, None),
        (1, 1, 2, None, 0, None, None),
    ]


def test_audit_snapshots_include_all_loaded_contacts_but_only_active_details(
    spark, tmp_path
):
    target_rows = [
        {"table_name": "contact", "load_id": 7, "status_id": 2},
        {"table_name": "contact", "status_id": 1},
        {
            "table_name": "address",
            "load_id": 7,
            "status_id": 1,
            "contact_id": 99,
            "state": " vic",
        },
        {"table_name": "contact_detail", "load_id": 7, "status_id": 2},
    ]
    data_dir = write_tables(
        tmp_path, target_rows=[{"row_id": n, **r} for n, r in enumerate(target_rows)]
    )
    assert rows(build_audit_snapshots(spark, data_dir)) == [
        (0, "contact_audit", DEFAULTS.as_of, 7, 0, None, None, None, None),
        (2, "address_audit", DEFAULTS.as_of, 7, 99, None, None, " vic", None),
    ]
