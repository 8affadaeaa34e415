"""Load a delivery of CSV extracts into typed staging tables, partitioned by client."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, count_if, expr, isnull, struct
from pyspark.sql.types import StructType

from carryover.errors import ReconciliationError
from carryover.functions.literals import null_safe_isin
from carryover.functions.numbers import MONEY, money_total
from carryover.operators.conform import conform_columns, union_all
from carryover.operators.joins import aggregate_per_key
from carryover.operators.ordering import with_running_total
from carryover.runtime import collect_bookkeeping, create_local_df, run_concurrently
from carryover.scratch import discarding_intermediates
from carryover.settings import DEFAULTS, Settings
from carryover.sources.extracts import (
    KEYWORDS,
    Extracts,
    staging_table,
    summarize_issues,
)
from carryover.sources.source import Source
from carryover.sources.staged_files import restore_empty_client
from carryover.sources.warehouse import Warehouse, Write
from carryover.timing import SPAN_SCHEMA, Span, timed

STAGING_REPORT = "staging_report"
STAGED_FILES = "staging_file"
REJECTED_LINES = "rejected_line"

_EXTRACT_KEYS = ["client_code", "keyword"]


def write_typed(extracts: Extracts, warehouse: Warehouse, keyword: str) -> Write:
    """Write a keyword's typed records, partitioned by client, without committing.

    Records are cast before the shuffle and then rebalanced by client into evenly sized tasks, to
    avoid writing many small files.
    """
    typed_df = extracts.typed(keyword).hint("rebalance", "client_code")
    return warehouse.write(
        staging_table(keyword), typed_df, "client_code", partitioned=True
    )


@discarding_intermediates()
def stage_files(
    extracts: Extracts, warehouse: Warehouse, keywords: Sequence[str] | None = None
) -> DataFrame:
    """Overwrite staging for each client in the delivery and return a report by client and keyword.

    A client's table is left empty if it has no file or any of its files has a rejected line.
    Rejected lines, schema drift and coercion issues are also published, even for failed tables,
    so that a single redelivery can fix every problem. Everything is committed atomically, and only
    after the staged row counts reconcile with the rows read.
    """
    spark, keywords = warehouse.spark, list(
        keywords or extracts.rules or KEYWORDS.values()
    )
    client_rows, parsed = run_concurrently(
        spark,
        lambda: collect_bookkeeping(
            extracts.files.select("client_code").distinct(), "clients"
        ),
        extracts.where(null_safe_isin("keyword", keywords)).parsed,
    )
    clients = [row.client_code for row in client_rows]
    inventory_df = parsed.inventory()
    failed_keys_df = (
        inventory_df.where("rejected_count > 0").select(*_EXTRACT_KEYS).distinct()
    )
    steps = [
        (staging_table(k), partial(write_typed, parsed, warehouse, k)) for k in keywords
    ]
    failed_keys, *results = run_concurrently(
        spark,
        lambda: collect_bookkeeping(failed_keys_df, "failed tables"),
        *[partial(timed, spark, table, step) for table, step in steps],
    )
    typed_writes, spans = zip(*results)
    staging_writes = [
        replace(
            write,
            values=clients,
            superseded=[client for client, k in failed_keys if k == keyword],
        )
        for keyword, write in zip(keywords, typed_writes)
    ]
    issues_df = union_all(
        extracts.coercion_issues(
            keyword, restore_empty_client(warehouse.read_back(write))
        )
        for keyword, write in zip(keywords, typed_writes)
    )
    staged_dfs = list(map(warehouse.read_back, staging_writes))
    reports = {
        STAGING_REPORT: _build_staging_report(
            inventory_df, staged_dfs, dict(zip(keywords, spans))
        ),
        STAGED_FILES: inventory_df.join(
            failed_keys_df, _EXTRACT_KEYS, "left_anti"
        ).drop("header"),
        REJECTED_LINES: parsed.rejected_lines(),
        "column_drift": extracts.column_drift(inventory_df),
        "coercion_issue": summarize_issues(issues_df),
    }
    report_writes = warehouse.write_all(reports, "client_code", clients)
    report_df = warehouse.read_back(report_writes[0])
    if mismatch := report_df.where("rows_written != IF(success, rows_read, 0)").first():
        raise ReconciliationError(
            f"staging does not hold the rows that were read: {mismatch}"
        )
    warehouse.commit(*staging_writes, *report_writes)
    return report_df


def _build_staging_report(
    inventory_df: DataFrame, staged_dfs: Sequence[DataFrame], spans: Mapping[str, Span]
) -> DataFrame:
    key_schema = StructType.fromDDL(
        "client_code string, keyword string, debt_code bigint"
    )
    written_df = union_all(
        conform_columns(restore_empty_client(df), key_schema) for df in staged_dfs
    )
    written_counts_df = written_df.groupBy(*_EXTRACT_KEYS).agg(
        count("*").alias("rows_written"),
        count_if(isnull("debt_code")).alias("rows_without_debt"),
    )
    read_counts_df = inventory_df.groupBy(*_EXTRACT_KEYS).agg(
        count("*").alias("files"),
        F.sum("record_count").alias("rows_read"),
        F.sum("rejected_count").alias("rows_rejected"),
        bit_xor("fingerprint").alias("fingerprint"),
    )
    counts_df = read_counts_df.join(written_counts_df, _EXTRACT_KEYS, "left").fillna(0)
    span_rows = [(keyword, *span) for keyword, span in spans.items()]
    timing_df = create_local_df(
        inventory_df.sparkSession, span_rows, f"keyword string, {SPAN_SCHEMA}"
    )
    return counts_df.join(timing_df, "keyword").selectExpr(
        *counts_df.columns, "rows_rejected = 0 AS success", *Span._fields
    )


def stage_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage a delivery and return the row count reconciliation for each client and table."""
    extracts = Source(spark, data_dir).extracts(drop_folder, settings)
    return stage_files(extracts, Warehouse(spark, output_dir)).drop(
        "fingerprint", *Span._fields
    )


def restage_payments(
    spark: SparkSession, data_dir: str, output_dir: str, drop_folder: str | None = None
) -> DataFrame:
    """Overwrite staged payments with a new delivery and return before/after counts per client."""
    source = Source(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    extracts = source.extracts(drop_folder)
    table = staging_table(KEYWORDS["payments"])
    schema = StructType.fromDDL(f"client_code string, payment_amount {MONEY}")
    before_df = restore_empty_client(warehouse.read(table))
    stage_files(extracts, warehouse, [KEYWORDS["payments"]])
    after_df = union_all(
        conform_columns(restore_empty_client(warehouse.read_back(write)), schema)
        for write in warehouse.writes(table)
    )
    tagged_dfs = [
        extracts.files.selectExpr("client_code", "1 AS delivered"),
        before_df.selectExpr("client_code", "1 AS before"),
        after_df.selectExpr("*", "1 AS after"),
    ]
    return (
        union_all(tagged_dfs)
        .groupBy("client_code")
        .agg(
            expr("count(delivered) > 0 AS replaced"),
            count("before").alias("rows_before"),
            count("after").alias("rows_after"),
            money_total("payment_amount").alias("amount_after"),
        )
    )


@discarding_intermediates()
def quarantine_bad_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Process files with malformed quoting and return the lines that still cannot be parsed.

    These lines are published to ``quarantined_line`` by source file, and their tables are listed in
    ``failed_table``. Records from malformed files with no rejected lines go to ``recovered_record``.
    """
    warehouse = Warehouse(spark, output_dir)
    malformed_extracts = (
        Source(spark, data_dir).extracts(drop_folder, settings).damaged()
    )
    rejected_df = malformed_extracts.rejected_lines()
    recovered_extracts = malformed_extracts.without(
        rejected_df.select("file_name").distinct()
    )
    tables = {
        "quarantined_line": rejected_df,
        "failed_table": rejected_df.groupBy(*_EXTRACT_KEYS).agg(
            count("*").alias("rows_rejected")
        ),
        "recovered_record": recovered_extracts.cells_by_header(),
    }
    warehouse.commit(*warehouse.write_all(tables))
    return warehouse.read("quarantined_line").drop(*_EXTRACT_KEYS)


@discarding_intermediates()
def check_file_layouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report whether each file has the same columns as the first file for its client and table.

    Where all of a table's files match, their records are published in order to ``combined_record``.
    """
    extracts = Source(spark, data_dir).extracts(drop_folder, settings).parsed()
    inventory_df = extracts.inventory().selectExpr(
        "file_name",
        *_EXTRACT_KEYS,
        "sequence_no",
        "array_sort(header) AS layout",
        "record_count",
    )
    files_df = inventory_df.where("layout IS NOT NULL")
    groups_df = aggregate_per_key(
        files_df,
        _EXTRACT_KEYS,
        F.min(struct("sequence_no", "file_name", "layout")).alias("first"),
        expr("min(layout) = max(layout) AS group_ok"),
    )
    cumulative_df = with_running_total(
        files_df, _EXTRACT_KEYS, ["sequence_no", "file_name"], "record_count", "so_far"
    )
    comparison_df = cumulative_df.join(groups_df, _EXTRACT_KEYS).selectExpr(
        "file_name",
        *_EXTRACT_KEYS,
        "first.file_name AS first_file",
        "layout = first.layout AS same_layout",
        "group_ok",
        "record_count",
        "so_far - record_count AS records_before",
    )
    warehouse = Warehouse(spark, output_dir)
    report_df = warehouse.publish("file_layout", comparison_df)
    valid_files_df = report_df.where("group_ok").select("file_name", "records_before")
    valid_extracts = replace(
        extracts, files=extracts.files.join(valid_files_df, "file_name")
    )
    records_df = valid_extracts.cells_by_header("records_before")
    combined_df = records_df.withColumn("row_no", expr("records_before + record_no"))
    warehouse.publish("combined_record", combined_df.drop("records_before"))
    return report_df
