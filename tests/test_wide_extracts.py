"""Tests for a 504-column extract. All values, including the malformed ones, are synthetic."""

import csv
import io
import random

import pytest

from carryover.operators.conform import AS_DELIVERED
from carryover.plans.staging import stage_extracts
from carryover.sources import extracts
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse
from tests.brute_force import ReferenceDelivery
from tests.comparison import sort_rows, rows
from tests.tables import make_column_rules, files, write_tables

COLUMN_TYPES = [
    ("string", 6),
    ("decimal",),
    ("timestamp",),
    ("string",),
    ("bigint",),
    (None, 0),
]
CELL_VALUES = [
    *["", "N/A", " ", "\u00a0x\t", 'a "long", text', "two\nlines", "é🙂" * 4],
    *["12", "12.0", "-1.005", "1e3", "$5", "9" * 20],
    *["31/12/2020 23:59", "2021-02-30", "0202-01-01"],
]


def delivery(data_dir, num_cols):
    """Write a two-file delivery in which the second file has missing and reordered columns."""
    rng = random.Random(num_cols)
    columns = [
        (f"Field {n}/x", f"c_{n}", *COLUMN_TYPES[n % len(COLUMN_TYPES)])
        for n in range(num_cols)
    ]
    headers = [column[0] for column in columns]
    contents = {}
    for file_index, file_headers in enumerate(
        [headers, [*rng.sample(headers, num_cols - 5), "Extra"]]
    ):
        buffer = io.StringIO()
        records = [rng.choices(CELL_VALUES, k=num_cols - n) for n in range(20)]
        csv.writer(buffer).writerows([file_headers, *records])
        contents[f"D_A_RC_WIDE_000{file_index}.csv"] = buffer.getvalue().encode()
    rules = make_column_rules("WIDE", *columns)
    return write_tables(data_dir, extract_files=files(contents), mapping_rules=rules)


def typed(spark, data_dir):
    return Source(spark, data_dir).extracts().typed("WIDE")


def test_staging_504_columns_matches_reference(spark, tmp_path):
    data_dir = delivery(tmp_path, 504)
    expected = ReferenceDelivery(data_dir)
    assert rows(stage_extracts(spark, data_dir, tmp_path / "out")) == list(
        expected.stage_extracts()
    )
    read_table = Warehouse(spark, tmp_path / "out").read
    records = [record for file in expected.files for record in file.typed]
    assert rows(read_table("staged_wide"), *records[0]) == sort_rows(
        map(dict.values, records)
    )
    assert rows(read_table("coercion_issue")) == sort_rows(
        expected.report_coercion_issues()
    )


def test_parse_expression_count_is_independent_of_column_count(
    spark, tmp_path, session_conf
):
    session_conf({"spark.sql.debug.maxToStringFields": "10000"})
    dfs = [
        typed(spark, delivery(tmp_path / str(num_cols), num_cols))
        for num_cols in (60, 504)
    ]
    baseline_plan, wide_plan = (
        df._jdf.queryExecution().optimizedPlan().toString() for df in dfs
    )
    for function in ("RLIKE", "regexp_replace", "regexp_extract", "trim"):
        assert 0 < baseline_plan.count(function) == wide_plan.count(function)


def test_per_column_and_per_type_casting_match(spark, tmp_path, monkeypatch):
    data_dir = delivery(tmp_path, 18)
    per_column_df = typed(spark, data_dir)
    monkeypatch.setattr(extracts, "NARROW_COLUMNS", 0)
    per_type_df = typed(spark, data_dir)
    assert (
        per_type_df.dtypes == per_column_df.dtypes
        and AS_DELIVERED in per_type_df.columns
    )
    assert rows(per_type_df) == rows(per_column_df)
