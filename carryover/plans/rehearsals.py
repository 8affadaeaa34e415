"""Cutover rehearsals that build the full model and verify foreign keys, row counts or rollback."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, explode, expr, lit

from carryover.audit.census import IN_TARGET, take_census
from carryover.audit.model import check_model_links
from carryover.operators.conform import union_all
from carryover.plans.figures import NOTE_ENTRIES, Figure
from carryover.plans.loads import LOAD_TABLE
from carryover.plans.migration import build_model
from carryover.plans.rollback import withdraw_load
from carryover.runtime import create_local_df
from carryover.settings import DEFAULTS, Settings
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse

# Foreign keys and tables included in rehearsal reports, with their display names.
REPORTED_LINKS = {
    "cost.account_id": "cost",
    "arrangement.account_id": "arrangement",
    "reminder.arrangement_id": "reminder",
    "sms.account_id": "sms",
    "complaint.account_id": "complaint",
    "attempt.account_id": "contact_attempt",
    "attempt.contact_id": "contact_attempt",
}
REPORTED_TABLES = {
    **{
        table: Figure(table)
        for table in ("account", "cost", "arrangement", "invoice", "sms")
    },
    "note_entry": NOTE_ENTRIES,
}
COUNTED_TABLES = (
    "account",
    "sms",
    "email",
    "letter",
    "call",
    "identity_check",
    "invoice",
)


def dry_run_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the model, check referential integrity, and return counts for the main foreign keys."""
    build = build_model(Source(spark, data_dir), output_dir, settings).build
    link_rows = [
        (link, table, link.partition(".")[2]) for link, table in REPORTED_LINKS.items()
    ]
    links_df = create_local_df(
        spark, link_rows, "link string, table_name string, column_name string"
    )
    if not build.loads:
        return links_df.selectExpr(
            "link", "0L AS linked", "0L AS unlinked", "0L AS dangling"
        )
    counts_df = check_model_links(spark, build.warehouse.root, settings)
    return links_df.join(counts_df, links_df.columns[1:]).select(
        "link", "linked", "unlinked", "dangling"
    )


def rehearse_census(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Migrate into the target, count its rows, and return per-client counts for the main tables."""
    run = build_model(
        Source(spark, data_dir), output_dir, replace(settings, into_target=True)
    )
    counts_df = take_census(spark, data_dir, run.build.warehouse.root)
    reported_df = counts_df.where(
        (col("store") == IN_TARGET) & col("table_name").isin(*COUNTED_TABLES)
    )
    return (
        run.clients()
        .join(reported_df, "load_id")
        .select("client_code", "table_name", "row_count")
    )


def _count_rows_per_load(warehouse: Warehouse, column_name: str) -> DataFrame:
    return union_all(
        metric.values(warehouse.read(metric.table), column_name).withColumn(
            "table_name", lit(table)
        )
        for table, metric in REPORTED_TABLES.items()
    )


def rehearse_withdrawal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the model, roll back the load with the most accounts, and count removed and remaining rows.

    If a load in the output was already rolled back, that rollback is repeated instead and removes
    no rows.
    """
    before = Warehouse(spark, output_dir)
    if (
        not before.has(LOAD_TABLE)
        or before.read(LOAD_TABLE).where("withdrawn").isEmpty()
    ):
        before = build_model(
            Source(spark, data_dir), output_dir, settings
        ).build.warehouse
    if not before.has(LOAD_TABLE):
        schema = "client_code string, table_name string, rows_removed bigint, rows_left bigint"
        return create_local_df(spark, [], schema)
    loads_df = before.read(LOAD_TABLE)
    load_sizes_df = loads_df.join(
        before.read("account").groupBy("load_id").count(), "load_id", "left"
    )
    selected_load = load_sizes_df.orderBy(
        desc("withdrawn"), desc("count"), "client_code"
    ).first()
    withdraw_load(spark, before.root, selected_load.load_id)
    dfs = [
        loads_df.select(
            "load_id", explode(lit(list(REPORTED_TABLES))).alias("table_name")
        ),
        _count_rows_per_load(before, "before"),
        _count_rows_per_load(Warehouse(spark, before.root), "after"),
    ]
    counts_df = (
        union_all(dfs)
        .groupBy("load_id", "table_name")
        .agg(
            expr("count(before) - count(after) AS rows_removed"),
            count("after").alias("rows_left"),
        )
    )
    return counts_df.join(loads_df, "load_id").select(
        "client_code", *counts_df.columns[1:]
    )
