"""Number of input scans performed by the note entries step."""

from dataclasses import replace

from pyspark.sql.functions import udf

from carryover.model.accounts import accounts
from carryover.model.build import create_single_load_build
from carryover.model.entries import note_entries
from carryover.settings import Settings
from tests.comparison import rows
from tests.tables import write_tables


def test_all_checks_share_one_scan_in_addition_to_aggregation(spark, tmp_path):
    debts = [{"debt_code": debt} for debt in range(200)]
    notes = [{**debt, "text": "called"} for debt in debts * 3]
    data = write_tables(tmp_path, legacy_accounts=debts, legacy_notes=notes)
    build = create_single_load_build(spark, data, None, Settings(heavy_rows=2)).run(
        accounts
    )
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(
        lambda _: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    instrumented_df = build.source.staged("notes").where(count_reads_udf("line_no"))
    build = replace(
        build, source=build.source.with_staging({"notes": instrumented_df})
    ).run(note_entries)
    assert rows(build.table("entry"), "source_rows") == [(3,)] * len(debts)
    assert rows_read.value == 2 * len(notes)
