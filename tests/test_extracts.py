"""Tests for extract file jobs, using the standard library's CSV parser as a reference."""

import codecs
import csv
import io
import random

import pyarrow.parquet as pq
import pytest

from carryover.audit import deliveries
from carryover.audit.losses import check_file_sequences
from carryover.audit.sql import FILE_ROUTES
from carryover.plans import staging
from carryover.plans.delivery import report_table_statistics, run_migration
from carryover.settings import Settings
from carryover.sources import large_files
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse
from tests.brute_force import ReferenceDelivery
from tests.comparison import assert_matches_sql, sort_rows, rows
from tests.tables import make_column_rules, files, write_tables

NOTES_HEADER = b"Extended_Debt_Code,ZID,Text"

# All of these files, including the malformed ones, are synthetic test data.
EDGE_CASE_FILES = {
    "D_X_RC_NOTES_EXTRACT.csv": b"",
    "D_X_RC_NOTES_EXTRACT_0001.csv": codecs.BOM_UTF8,
    "D_X_RC_NOTES_EXTRACT_0002.csv": b"\r\n\n" + NOTES_HEADER,
    "D_X_RC_NOTES_EXTRACT_0003.csv": (
        NOTES_HEADER + b'\n1\n2,p,q,r\n3,N/A, NA\n""\n \n,,\n' + NOTES_HEADER + b",x"
    ),
    "D_X_RC_NOTES_EXTRACT_0004.csv": (
        b'Text,,Text,Unnamed: 3," ZID "\r\n"a\r\n\r\n""b"",",1,2,3,4\r\n'
    ),
    "D_X_RC_NOTES_EXTRACT_0005.csv": (
        NOTES_HEADER + b'\n1,5" pipe,x\n2,7" pipe,"a"b\nExtended_Debt_Code,ZID\n'
    ),
    "D_X_RC_Notes_Extract_0006_again.csv": NOTES_HEADER + b'\n1,1,"open\n2,2,shut',
    "D_X_RC_NOTES_EXTRACT_0007.csv": NOTES_HEADER
    + b'\n1,1,"'
    + b'long ""cell"", ' * 8000
    + b'"\n',
    "D_Y_RC_NOTES_EXTRACT.csv": b"\n"
    + NOTES_HEADER
    + b'\r\n\r\n1,1,"a,b\r\n1,1,a,b\n1,1,a,b\n2\n',
    "D_Z_RC_NOTES_EXTRACT.csv": codecs.BOM_UTF16_BE
    + "Text\n€ \U0001f600".encode("utf-16-be"),
    "D_Z_RC_NOTES_EXTRACT_0001.csv": ("Text" + "\n\u0a15\u4e00" * 5).encode("utf-16"),
    "D_Z_RC_NOTES_EXTRACT_0002.csv": b'Text\n\n\n\n5" pipe\n"never\nshut\nat\nall\r',
    "D_Z_RC_PAYMENTS.csv": (
        b"Debt_Code,Payment_Amount,Rev_Code\n1.0,1e1,\xa0"
        + b"\x96 " * 60
        + b"\n1.5,$1,\x81"
    ),
    "D__RC_PAYMENTS.csv": b"Debt_Code\n1\n",
    "D_007_RC_COSTS_EXTRACT.csv": b"Unnamed: 0,\n1,2\n",
    "D_a b+c%20'_RC_PAYMENTS.csv": b"Debt_Code\n1\n",
    "D_X_RC_PAYMENTS.CSV": b"Debt_Code\n1\n",
    "D_SRC_RC.csv": b"stray",
    "RC_0001.csv": b"stray",
}


def generate_random_csv(rng):
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, quoting=quoting, lineterminator="\r\n")
    header = rng.sample(
        ["Extended_Debt_Code", " ZID", "Text", "Text", "Operator", "", "a,b"], 4
    )
    tokens = ["a", "7", ",", '"', "\n", "\r\n", " ", "é", "NULL", "Text"]
    writer.writerow(header)
    for _ in range(rng.randint(0, 12)):
        cells = ["".join(rng.choices(tokens, k=rng.randint(0, 3))) for _ in range(5)]
        writer.writerow(header if rng.random() < 0.1 else cells[: rng.randint(1, 5)])
    content = buffer.getvalue() + rng.choice(["", "", "", '"'])
    return content.encode(rng.choice(["utf-8", "utf-8-sig", "utf-16", "cp1252"]))


@pytest.fixture(scope="module")
def dropped(spark, data_root, tmp_path_factory):
    """Write the sample extracts, rules and lookups, plus edge-case and random CSV files."""
    rng = random.Random(3)
    random_files = {
        f"D_R{n % 9}_RC_NOTES_EXTRACT_{n:04d}.csv": generate_random_csv(rng)
        for n in range(200)
    }
    names = ("extract_files", "mapping_rules", "lookup_labels")
    tables = {
        n: pq.read_table(data_root / "sf0.01" / f"{n}.parquet").to_pylist()
        for n in names
    }
    tables["extract_files"] += files({**EDGE_CASE_FILES, **random_files})
    return write_tables(tmp_path_factory.mktemp("dropped"), **tables)


@pytest.fixture(scope="module")
def delivery(dropped):
    return ReferenceDelivery(dropped)


@pytest.mark.parametrize(
    "job",
    [
        deliveries.detect_encodings,
        deliveries.read_note_extracts,
        deliveries.coerce_payment_extracts,
        deliveries.report_column_drift,
        deliveries.report_coercion_issues,
        deliveries.parse_mixed_dates,
        deliveries.staging_control_totals,
        run_migration,
        report_table_statistics,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference(spark, dropped, delivery, job):
    assert rows(job(spark, dropped)) == sort_rows(getattr(delivery, job.__name__)())


def test_edge_case_file_names_are_routed(spark, dropped):
    assert_matches_sql(
        deliveries.route_extract_files(spark, dropped), FILE_ROUTES, dropped
    )


def test_row_widths_use_raw_cell_values(spark, dropped, delivery):
    def profile_file(file):
        sizes = [
            [min(24, 2 * len(cell)) for cell in row if cell.strip()]
            for row in file.body
        ]
        widths = [100 + sum(cell_sizes) for cell_sizes in sizes]
        oversized_count = sum(width > 200 for width in widths)
        return (
            file.name,
            len(widths),
            max(widths, default=0),
            oversized_count,
            max(map(len, sizes), default=0),
        )

    profile_df = deliveries.profile_row_width(spark, dropped, floor=100, limit=200)
    assert rows(profile_df) == sort_rows(map(profile_file, delivery.files))


@pytest.fixture(scope="module")
def loose(delivery, tmp_path_factory):
    extracts_dir = tmp_path_factory.mktemp("loose")
    for name, content in delivery.dropped.items():
        (extracts_dir / name).write_bytes(content)
    return extracts_dir


@pytest.fixture
def in_parts(monkeypatch, session_conf):
    """Return settings that treat nearly every file as large and split it into three-line blocks."""
    monkeypatch.setattr(large_files, "BLOCK_LINES", 3)
    session_conf(
        {
            "spark.sql.files.maxPartitionBytes": "64k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    return Settings(whole_file_bytes=2)


@pytest.mark.parametrize(
    "job", [deliveries.read_note_extracts, deliveries.detect_encodings]
)
def test_files_read_in_blocks_match_reference(
    spark, dropped, delivery, loose, in_parts, job
):
    assert rows(job(spark, dropped, loose, in_parts)) == sort_rows(
        getattr(delivery, job.__name__)()
    )


def test_large_file_is_split_into_bounded_blocks(spark, dropped, tmp_path, in_parts):
    records = [f'{n},1,"line {n}\n""and"" the next"' for n in range(6000)]
    (tmp_path / "D_[X]_RC_NOTES_EXTRACT.csv").write_text(
        "\n".join([NOTES_HEADER.decode(), *records])
    )
    blocks_df = Source(spark, dropped).extracts(tmp_path, in_parts).split()
    blocks = rows(blocks_df, "record_offset", "records")
    assert [record for _, block in blocks for record in block] == records
    assert max(len(block) for _, block in blocks) <= 2


@pytest.mark.parametrize("large", [False, True], ids=["whole", "in parts"])
def test_staging_from_directory_writes_all_reports(
    spark, dropped, delivery, loose, tmp_path, large, request
):
    settings = request.getfixturevalue("in_parts") if large else Settings()
    report_df = staging.stage_extracts(
        spark, dropped, tmp_path / "out", loose, settings
    )
    assert rows(report_df) == sort_rows(delivery.stage_extracts())
    read_table = Warehouse(spark, tmp_path / "out").read
    assert rows(read_table("coercion_issue")) == sort_rows(
        delivery.report_coercion_issues()
    )
    drift_df = read_table("column_drift").drop("client_code")
    assert rows(drift_df) == sort_rows(delivery.report_column_drift())
    rejected_df = read_table("rejected_line").drop("client_code", "keyword")
    assert rows(rejected_df) == sort_rows(delivery.quarantine_bad_lines())


def test_malformed_files_are_recovered_unless_a_line_is_rejected(
    spark, dropped, delivery, tmp_path
):
    rejected_df = staging.quarantine_bad_lines(spark, dropped, tmp_path)
    assert rows(rejected_df) == sort_rows(delivery.quarantine_bad_lines())
    read_table = Warehouse(spark, tmp_path).read
    assert ("Y", "NOTES_EXTRACT", 3) in rows(read_table("failed_table"))
    recovered_df = read_table("recovered_record").where("client_code IN ('X', 'Y')")
    assert rows(recovered_df.selectExpr("record_no", "cells.Text")) == [
        (1, '"open'),
        (2, "shut"),
    ]


def test_files_are_combined_only_when_layouts_match(
    spark, dropped, delivery, tmp_path, many_partitions
):
    expected = sort_rows(delivery.check_file_layouts())
    assert rows(staging.check_file_layouts(spark, dropped, tmp_path)) == expected
    expected_positions = [
        (name, row_offset + record_no)
        for name, *_, group_ok, count, row_offset in expected
        if group_ok
        for record_no in range(1, count + 1)
    ]
    assert (
        rows(Warehouse(spark, tmp_path).read("combined_record"), "file_name", "row_no")
        == expected_positions
    )


def test_detects_missing_parts_and_duplicate_files(spark, tmp_path):
    parts = {"0001": b"Debt\n1", "0003": b"Debt\n1", "0004": b"Debt", "0006": b"Debt"}
    contents = {
        f"D_A_RC_PAYMENTS_{part}.csv": content for part, content in parts.items()
    }
    data = write_tables(
        tmp_path,
        extract_files=files({**contents, "D_B_RC_PAYMENTS.csv": b"Debt\n1"}),
        mapping_rules=make_column_rules("PAYMENTS", ("Debt", "debt_code", "bigint")),
    )
    assert rows(check_file_sequences(spark, data)) == [
        ("A", "PAYMENTS", 4, 1, 6, 2, 2),
        ("B", "PAYMENTS", 1, 0, 0, 0, None),
    ]


def test_null_tokens_can_be_kept_as_text(spark, tmp_path):
    data = write_tables(
        tmp_path,
        extract_files=files({"D_A_RC_DEBTOR.csv": b'Name\nNULL\n""\n'}),
        mapping_rules=make_column_rules("DEBTOR", ("Name", "last_name", "string")),
    )
    extracts = Source(spark, data).extracts(settings=Settings(null_tokens=False))
    assert rows(extracts.typed("DEBTOR"), "last_name") == [(None,), ("NULL",)]
