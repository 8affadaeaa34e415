"""Tests for consolidating note lines and treatment steps into per-debt histories."""

from datetime import datetime
from itertools import groupby
from itertools import groupby

import pytest

from carryover.errors import MappingError, ReconciliationError
from carryover.model import entries, sql
from carryover.model.build import create_single_load_build
from carryover.model.progress import PROGRESS_TABLE
from carryover.settings import DEFAULTS, Settings
from carryover.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, rows, run_sql
from tests.tables import labels, write_tables

FEBRUARY = datetime(2024, 2, 1, 9)
MARCH = datetime(2024, 3, 5, 10, 30)
ACCOUNT_TABLES = ["account", "debt_crosswalk", "id_range", PROGRESS_TABLE]

# Synthetic note lines.
NOTE_LINES = [
    ("9*1", FEBRUARY, "OP1", "debtor"),
    ("9", FEBRUARY, "OP1", "Called"),
    ("10", FEBRUARY, "OP1", "No answer"),
    ("11", FEBRUARY, "OP2", "SMS sent"),
    ("12", MARCH, None, "Paid"),
    ("13", None, "OP1", "x"),
    ("14", None, "OP1", "y"),
]
EXPECTED_HISTORY = """--- 05/03/2024 10:30 |  ---
Paid

--- 01/02/2024 09:00 | OP1 ---
Called debtor
No answer

--- 01/02/2024 09:00 | OP2 ---
SMS sent

---  | OP1 ---
x

---  | OP1 ---
y""".replace("\n", "\r\n")

TREATMENT_EVENTS = [
    {
        "debt_code": 1,
        "origin": "TREATMENT",
        "event_time": time,
        "treatment": {"step": step},
    }
    for step, time in enumerate([FEBRUARY, MARCH, None])
]


@pytest.fixture
def diary(tmp_path):
    notes = [
        dict(zip(("zid", "date_entered", "operator", "text"), line), debt_code=1)
        for line in NOTE_LINES
    ]
    accounts = [{"debt_code": 1}]
    return write_tables(
        tmp_path,
        legacy_notes=notes,
        legacy_accounts=accounts,
        legacy_activity=TREATMENT_EVENTS,
    )


def test_consolidate_notes_builds_expected_history(spark, diary):
    assert rows(entries.consolidate_notes(spark, diary)) == [
        (1, EXPECTED_HISTORY, MARCH, 5, 7)
    ]


def test_history_can_be_sorted_oldest_first(spark, diary):
    march, *february, undated_x, undated_y = EXPECTED_HISTORY.split("\r\n\r\n")
    result_df = entries.consolidate_notes(
        spark, diary, settings=Settings(newest_notes_first=False)
    )
    assert rows(result_df, "entry") == [
        ("\r\n\r\n".join([*february, march, undated_x, undated_y]),)
    ]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (entries.consolidate_notes, sql.NOTE_HISTORIES),
        (entries.fold_logical_notes, sql.LOGICAL_NOTES),
        (entries.build_treatment_entries, sql.TREATMENT_ENTRIES),
    ],
    ids=["histories", "notes", "treatments"],
)
def test_skewed_debts_split_across_tasks_match_reference_sql(
    spark, rough_data, many_partitions, job, statement
):
    assert_matches_sql(
        job(spark, rough_data, settings=Settings(heavy_rows=2)), statement, rough_data
    )


def test_concatenated_pages_equal_full_history(spark, rough_data, many_partitions):
    pages, split_pages = (
        rows(entries.page_note_histories(spark, rough_data, settings, page_size=1500))
        for settings in (DEFAULTS, Settings(heavy_rows=2))
    )
    assert pages == split_pages
    assert max(len(text) for _, _, text, _ in pages) < 1500 + 1100
    text_by_debt = {
        debt: "".join(page[2] for page in debt_pages)
        for debt, debt_pages in groupby(pages, lambda p: p[0])
    }
    histories = run_sql(sql.NOTE_HISTORIES, rough_data).to_pylist()
    assert text_by_debt == {
        history["debt_code"]: history["entry"] for history in histories
    }


@pytest.mark.parametrize(
    ("job", "folding", "parents"),
    [
        (entries.consolidate_notes, "fold_histories", []),
        (entries.build_note_entries, "fold_entries", ACCOUNT_TABLES),
    ],
)
@pytest.mark.parametrize("surviving", ["zid != '10'", "false"])
def test_aggregation_that_drops_lines_is_not_published(
    spark, diary, tmp_path, monkeypatch, job, folding, parents, surviving
):
    original_fold = getattr(entries, folding)
    monkeypatch.setattr(
        entries, folding, lambda df, *args: original_fold(df.where(surviving), *args)
    )
    with pytest.raises(ReconciliationError):
        job(spark, diary, tmp_path / "out")
    assert Warehouse(spark, tmp_path / "out").tables() == parents


def test_long_history_is_paginated_without_truncation(spark, tmp_path, many_partitions):
    notes = [
        {"debt_code": 1 + (n == 0), "zid": str(n), "text": f"line {n}"}
        for n in range(40)
    ]
    data = write_tables(
        tmp_path,
        legacy_accounts=[{"debt_code": 1}, {"debt_code": 2}],
        legacy_notes=notes,
        legacy_activity=TREATMENT_EVENTS * 10,
        lookup_labels=labels("entry_type", entries.TREATMENT_ENTRY_TYPE),
    )

    def build_entry_pages(settings):
        build = create_single_load_build(spark, data, None, settings)
        entry_df = build.run(entries.note_entries, entries.treatment_entries).table(
            "entry"
        )
        assert (
            entry_df.select("entry_id").dropna().distinct().count() == entry_df.count()
        )
        entry_rows = rows(entry_df, "entry_kind", "account_id", "page_no", "entry")
        return [
            [page[3] for page in pages]
            for _, pages in groupby(entry_rows, lambda row: row[:2])
        ]

    paginated = build_entry_pages(Settings(heavy_rows=5, entry_page_characters=200))
    assert [["".join(pages)] for pages in paginated] == build_entry_pages(DEFAULTS)
    assert [len(pages) > 1 for pages in paginated] == [True, False, True]
    assert max(len(page) for pages in paginated for page in pages) < 250


@pytest.mark.parametrize(
    "heavy_rows", [5, 1000], ids=["measured first", "found while folding"]
)
@pytest.mark.parametrize("job", [entries.consolidate_notes, entries.build_note_entries])
def test_history_at_length_limit_passes_and_over_limit_raises_with_debt_code(
    spark, tmp_path, job, heavy_rows
):
    notes = [{"debt_code": 77, "text": "x" * 20}] * 10 + [
        {"debt_code": 2, "text": "short"}
    ]
    accounts = [{"debt_code": 77}, {"debt_code": 2}]
    data = write_tables(tmp_path, legacy_accounts=accounts, legacy_notes=notes)
    length = len("---  |  ---\r\n") + 10 * 21 - 1

    def run_with_limit(limit, out=None):
        return job(
            spark,
            data,
            out,
            Settings(heavy_rows=heavy_rows, max_entry_characters=limit),
        )

    assert rows(run_with_limit(length), "debt_code", "source_rows") == [
        (2, 1),
        (77, 10),
    ]
    for limit in (length - 1, 199):
        with pytest.raises(
            Exception, match=f"history of debt 77 is longer than {limit} "
        ):
            run_with_limit(limit, tmp_path / "out")
    assert not {"entry", "note_history"} & set(
        Warehouse(spark, tmp_path / "out").tables()
    )


def test_treatments_are_not_written_without_entry_type(spark, diary, tmp_path):
    with pytest.raises(MappingError):
        entries.build_treatment_entries(spark, diary, tmp_path / "out")
    assert Warehouse(spark, tmp_path / "out").tables() == []


def test_treatment_consolidation_can_be_disabled(spark, tmp_path):
    data = write_tables(
        tmp_path,
        legacy_accounts=[{"debt_code": 1}],
        legacy_activity=TREATMENT_EVENTS,
        lookup_labels=labels("entry_type", "treatment-service entrytype"),
    )
    result_df = entries.build_treatment_entries(
        spark, data, settings=Settings(fold_notes=False)
    )
    assert rows(result_df, "entry", "entry_date") == [
        ("0" + " - " * 5, FEBRUARY),
        ("1" + " - " * 5, MARCH),
    ]
