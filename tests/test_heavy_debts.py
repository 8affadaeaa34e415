"""The costlier skew handling for a holding account applies only to the load that contains it."""

from dataclasses import replace

from carryover.model.accounts import accounts
from carryover.model.build import Load, create_single_load_build
from carryover.model.entries import note_entries
from carryover.settings import Settings
from tests.tables import write_tables


def test_skewed_account_of_another_client_adds_no_extra_pass(spark, tmp_path, capsys):
    skewed_debt = {"debt_code": 1, "client_code": "A"}
    regular_debt = {"debt_code": 2, "client_code": "B"}
    notes = [{**debt, "text": "called"} for debt in [skewed_debt] * 30 + [regular_debt]]
    data = write_tables(
        tmp_path, legacy_accounts=[skewed_debt, regular_debt], legacy_notes=notes
    )
    base_build = create_single_load_build(spark, data, None, Settings(heavy_rows=2))
    [output] = note_entries(replace(base_build, loads=[Load(1, 1, "B")]).run(accounts))
    output.rows.explain()
    assert "Union" not in capsys.readouterr().out
    assert [(row.debt_code, row.source_rows) for row in output.rows.collect()] == [
        (2, 1)
    ]
