"""Tests for legacy code mapping: precedence, fallbacks and error handling."""

import pytest

from carryover.codes import domains
from carryover.codes.charges import reconcile_cost_codes
from carryover.codes.codebook import Codebook
from carryover.codes.incident_types import classify_incident_types
from carryover.codes.users import map_operators
from carryover.errors import MappingError
from carryover.settings import Settings
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse
from tests.comparison import rows
from tests.tables import labels, rules, write_tables


def test_label_takes_precedence_over_alias_and_only_first_rule_applies(spark, tmp_path):
    data = write_tables(
        tmp_path,
        lookup_labels=labels("account_status", "Paid", "Closed", "CLOSED", "?"),
        mapping_rules=[
            *rules("account_status", PAID="Closed", CLS="closed", OLD="Missing"),
            *rules("account_status", OLD="Paid"),
        ],
        legacy_accounts=[
            {"ma_status": code} for code in ("paid", "c.l.s", "old", "?", " ")
        ],
    )
    decisions_df = domains.get_code_decisions(Source(spark, data)).where(
        "domain = 'account_status'"
    )
    assert rows(decisions_df, "old_value", "new_value", "outcome") == [
        (None, None, "blank"),
        ("?", "?", "unresolved"),
        ("c.l.s", "Closed", "alias"),
        ("old", "old", "unresolved"),
        ("paid", "Paid", "label"),
    ]


def test_canonical_staging_applies_mappings_and_is_idempotent(spark, rough_data):
    source = Source(spark, rough_data)
    canonical = domains.publish_canonical_staging(source, Warehouse(spark))
    before_df, after_df = (
        domains.get_code_decisions(src) for src in (source, canonical)
    )
    expected_df = before_df.groupBy("table_name", "domain", "new_value").sum("cells")
    assert rows(after_df, "table_name", "domain", "old_value", "cells") == rows(
        expected_df
    )
    assert after_df.where("old_value IS DISTINCT FROM new_value").isEmpty()


@pytest.mark.parametrize("parties", [[], [{"origin": "RELATED", "type_code": "zzz"}]])
def test_missing_fallback_label_raises_even_if_unused(spark, tmp_path, parties):
    data = write_tables(tmp_path, legacy_parties=parties)
    with pytest.raises(MappingError, match="Secondary Contact"):
        domains.canonicalize_codes(spark, data, tmp_path / "out")
    assert Warehouse(spark, tmp_path / "out").tables() == []


def test_operator_alias_takes_precedence_over_user_name(spark, tmp_path):
    users = labels(
        "user", "admin", "kim", {"label": "lee", "active": None}, "LEE", "lee"
    )
    data = write_tables(
        tmp_path,
        lookup_labels=users,
        mapping_rules=rules("operator", KIM="lee", XX="nobody"),
        legacy_notes=[
            {"operator": code} for code in ("kim", "Lee", "l.ee", "xx", None)
        ],
    )
    mapped_df = map_operators(spark, data, tmp_path / "out")
    assert rows(mapped_df, "operator_code", "user_id", "matched_by") == [
        ("KIM", 4, "alias"),
        ("L.EE", 1, "default"),
        ("LEE", 4, "name"),
        ("XX", 1, "default"),
    ]
    assert rows(Warehouse(spark, tmp_path / "out").read("operator_finding")) == [
        ("shared_name", None, "LEE", 4, False),
        ("unknown_user", "XX", "nobody", None, True),
    ]


def test_incident_rules_and_default_are_configurable(spark, tmp_path):
    causes = [{"cause_description": text} for text in ("hailstones", "fire")]
    data = write_tables(tmp_path, legacy_accounts=causes)
    classified_df = classify_incident_types(spark, data, [("hail", "Storm")], "Other")
    assert rows(classified_df, "incident_type") == [("Other",), ("Storm",)]


def test_strict_mode_raises_on_unmapped_nonzero_charges(spark, tmp_path):
    data = write_tables(tmp_path, legacy_costs=[{"chg_zzz": 7, "chg_col": 0}])
    with pytest.raises(MappingError, match="decision: ZZZ$"):
        reconcile_cost_codes(spark, data, settings=Settings(strict=True))


def test_join_fallback_for_large_domains_matches_in_memory_lookup(spark, rough_data):
    source = Source(spark, rough_data)
    join_source = source.with_staging({}, Codebook(source.declared, capacity=5))
    with pytest.raises(MappingError, match="too many entries"):
        join_source.codes.labels("account_status")

    def resolve_codes(src):
        accounts_df = src.staged("accounts", "worktype", "reason_closed")
        mapped_df = src.codes.look_up(accounts_df, "worktype", "product", "product_id")
        mapped_df = domains.with_label_id(
            mapped_df, src.codes, "reason_closed", "closure_reason", "id"
        )
        return (
            rows(mapped_df),
            rows(domains.get_code_decisions(src)),
            domains.find_missing_fallbacks(src.codes),
        )

    assert resolve_codes(join_source) == resolve_codes(source)
    label_filter = "domain != 'payment_method' OR label_id % 7 != 1"
    filtered_codes = Codebook(
        lambda name: source.declared(name).where(label_filter), capacity=5
    )
    topics = ("account_status labels", "payment_method labels")
    assert [
        filtered_codes.digest(topic) == join_source.codes.digest(topic)
        for topic in topics
    ] == [True, False]
