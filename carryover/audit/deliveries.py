"""Inspect and profile delivered files without staging them.

Each job reads the files in ``drop_folder`` if one is given, otherwise the
``extract_files`` table in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from carryover.functions import charsets
from carryover.functions.dates import parse_mixed_date, format_iso_seconds
from carryover.functions.delimited import split_cells
from carryover.functions.numbers import parse_money
from carryover.functions.text import strip_sql
from carryover.operators.aggregate import control_totals
from carryover.operators.conform import conform_columns
from carryover.settings import DEFAULTS, Settings
from carryover.sources import layouts
from carryover.sources.drop_folder import route_files
from carryover.sources.extracts import KEYWORDS, get_declared_columns, summarize_issues
from carryover.sources.large_files import detect_large_file_encodings
from carryover.sources.source import Source

# The destination's row size limit and the fixed row overhead, in bytes. A cell takes two bytes
# per character, capped at the size of the pointer used when it is stored off-row.
ROW_LIMIT = 8060
ROW_FLOOR = 7850
CELL_POINTER_BYTES = 24

_NOTE_HEADERS = {
    "debt_code": "Extended_Debt_Code",
    "zid": "ZID",
    "date_entered": "Date_Entered",
    "operator": "Operator",
    "text": "Text",
}


def route_extract_files(
    spark: SparkSession,
    data_dir: str,
    drop_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse the database, client, staging table and sequence number from each extract's name."""
    source = Source(spark, data_dir)
    files_df = source.dropped_files(drop_folder, settings).where(
        "contains(file_name, 'RC_')"
    )
    return route_files(files_df, get_declared_columns(source.codes)).selectExpr(
        "file_name",
        "source_db",
        "client_code",
        "keyword",
        "sequence_no",
        "known",
        "size_bytes",
    )


def detect_encodings(
    spark: SparkSession,
    data_dir: str,
    drop_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Detect each file's encoding and flag files whose leading bytes alone could be misleading."""
    files_df = Source(spark, data_dir).dropped_files(drop_folder, settings)
    encodings_df = files_df.where("large_file IS NULL").select(
        "file_name",
        charsets.detect_encoding("content").alias("encoding"),
        charsets.has_byte_order_mark("content").alias("has_bom"),
        charsets.has_non_ascii_after_head("content").alias("late_non_ascii"),
    )
    return (
        encodings_df.union(detect_large_file_encodings(files_df))
        if drop_folder
        else encodings_df
    )


def read_note_extracts(
    spark: SparkSession,
    data_dir: str,
    drop_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the raw note extract records, without cleaning or type coercion."""
    extracts = Source(spark, data_dir).extracts(drop_folder, settings)
    cells_df = extracts.cells(KEYWORDS["notes"], _NOTE_HEADERS)
    return cells_df.select("file_name", "record_no", *_NOTE_HEADERS)


def coerce_payment_extracts(
    spark: SparkSession,
    data_dir: str,
    drop_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the payment extract records coerced to their staging types."""
    typed_df = (
        Source(spark, data_dir)
        .extracts(drop_folder, settings)
        .typed(KEYWORDS["payments"])
    )
    return conform_columns(typed_df, StructType.fromDDL(layouts.PAYMENTS)).select(
        "client_code",
        "debt_code",
        "zid",
        "date_time_entered",
        "payment_amount",
        "comm_amt",
        "payment_method",
        "transaction_no",
        "rev_code",
    )


def report_column_drift(
    spark: SparkSession,
    data_dir: str,
    drop_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report schema drift per file: missing declared columns and columns that will be dropped."""
    extracts = Source(spark, data_dir).extracts(drop_folder, settings)
    return extracts.column_drift(extracts.inventory()).drop("client_code")


def report_coercion_issues(
    spark: SparkSession,
    data_dir: str,
    drop_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the values that staging would truncate or set to null, per client and column."""
    return summarize_issues(
        Source(spark, data_dir).extracts(drop_folder, settings).lost_cells()
    )


def parse_mixed_dates(
    spark: SparkSession,
    data_dir: str,
    drop_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report how each distinct value in the extracts' timestamp columns is parsed."""
    cells_df = (
        Source(spark, data_dir).extracts(drop_folder, settings).long_cells("timestamp")
    )
    counts_df = cells_df.groupBy(col("value").alias("raw_value")).agg(
        count("value").alias("cells")
    )
    parsed_df = counts_df.where("cells > 0").withColumn(
        "time", parse_mixed_date("raw_value")
    )
    return parsed_df.select(
        "raw_value", format_iso_seconds("time").alias("parsed"), "cells"
    )


def staging_control_totals(
    spark: SparkSession,
    data_dir: str,
    drop_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute exact control totals per delivered money column, for sign-off against the source."""
    cells_df = (
        Source(spark, data_dir).extracts(drop_folder, settings).long_cells("decimal")
    )
    aggregations = {
        "value_count": "count",
        "total": "sum",
        "average": "avg",
        "minimum": "min",
        "maximum": "max",
    }
    return (
        cells_df.withColumn("amount", parse_money("value"))
        .groupBy("client_code", "keyword", "column_name")
        .agg(
            *control_totals(
                {name: (func, "amount") for name, func in aggregations.items()}
            )
        )
    )


def profile_row_width(
    spark: SparkSession,
    data_dir: str,
    drop_folder: str | None = None,
    floor: int = ROW_FLOOR,
    limit: int = ROW_LIMIT,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count records per file that may exceed the destination row size limit, without a shuffle."""
    is_populated = (
        f"cell >= '!' AND cell < '~' OR cell != '' AND {strip_sql('cell')} != ''"
    )
    populated_cells = (
        f"filter({split_cells('record', 'damaged')}, cell -> {is_populated})"
    )
    cell_sizes = f"transform({populated_cells}, cell -> least(2 * length(cell), {CELL_POINTER_BYTES}))"
    row_width = f"aggregate(cells, {floor}, (bytes, cell) -> bytes + cell)"
    extracts = Source(spark, data_dir).extracts(drop_folder, settings)
    profiles_df = (
        extracts.split()
        .selectExpr("file_name", f"transform(body, record -> {cell_sizes}) AS sizes")
        .selectExpr("*", f"transform(sizes, cells -> {row_width}) AS widths")
        .selectExpr(
            "file_name",
            "CAST(size(widths) AS bigint) AS row_count",
            "coalesce(array_max(widths), 0) AS widest",
            f"CAST(size(filter(widths, width -> width > {limit})) AS bigint) AS rows_over",
            "coalesce(array_max(transform(sizes, cells -> size(cells))), 0) AS most_populated",
        )
    )
    aggregations = {
        "row_count": F.sum,
        "widest": F.max,
        "rows_over": F.sum,
        "most_populated": F.max,
    }
    return extracts.per_file(profiles_df, aggregations)
