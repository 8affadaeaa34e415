"""Transfer tables between the warehouse and the target database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryover.runtime import create_local_df
from carryover.sources.jdbc import Database, bulk_append, read_table
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse


def import_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    url: str,
    database_table: str,
    split_on: str | None = None,
) -> DataFrame:
    """Save a database table or query result, such as lookup data, as a new input table."""
    source = Source(spark, data_dir)
    read_table(spark, Database(url), database_table, split_on).write.parquet(
        source.path(table)
    )
    return source.stored(table)


def export_table(
    spark: SparkSession, output_dir: str, table: str, url: str, database_table: str
) -> DataFrame:
    """Append a published table to a database table and report the row count and skipped columns."""
    result = bulk_append(
        Warehouse(spark, output_dir).read(table), Database(url), database_table
    )
    report_rows = [(table, result.rows, result.skipped_columns)]
    return create_local_df(
        spark, report_rows, "table_name string, rows bigint, skipped array<string>"
    )
