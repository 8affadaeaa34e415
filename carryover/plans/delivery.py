"""The main job: load dropped files into target tables, then archive and report."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    when,
)

from carryover.codes.domains import CODED_TABLES
from carryover.functions.dates import moment
from carryover.functions.literals import null_safe_isin
from carryover.functions.numbers import MONEY, MONEY_TOTAL, money_total
from carryover.model import catalog
from carryover.model.entries import get_treatment_entry_type
from carryover.operators.conform import union_all
from carryover.plans.archive import archive_published
from carryover.plans.figures import DISTINCT_PAYMENTS, NOTE_ENTRIES, Figure
from carryover.plans.gates import SUCCESS, judge_clients
from carryover.plans.loads import LoadRegister, Request, undo_deferred
from carryover.plans.measures import MEASURES
from carryover.plans.report import STATISTICS_TABLE, TOTAL, report_run
from carryover.plans.reruns import review_loads
from carryover.plans.run import Run
from carryover.plans.staging import stage_files
from carryover.runtime import collect_bookkeeping, create_local_df, run_concurrently
from carryover.settings import DEFAULTS, Settings
from carryover.sources.extracts import Extracts, staging_table
from carryover.sources.source import Source
from carryover.sources.staged_files import ADDITIONAL_KEYWORDS, StagedFiles
from carryover.sources.warehouse import Warehouse
from carryover.timing import Stopwatch

DELIVERY_METRICS = {
    "accounts": Figure("account"),
    "total_debt": Figure("account", value="total_principal", kind=MONEY_TOTAL),
    "payments": DISTINCT_PAYMENTS,
    "note_entries": NOTE_ENTRIES,
    "costs": Figure("cost"),
}
# Target row counts reported for a delivery that has only the four basic extracts.
TARGET_ROW_METRICS = {
    "account": Figure("account"),
    "payment": DISTINCT_PAYMENTS,
    "note_entry": NOTE_ENTRIES,
    "cost": Figure("cost"),
}


def run_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    clients: Collection[str] | None = None,
    drop_folder: str | None = None,
    load_ids: Collection[int] | None = None,
    dropped_before: datetime | None = None,
) -> DataFrame:
    """Stage and validate dropped files, build the target tables, then archive and report.

    Lookups and rules are read from ``data_dir``, as are the files unless ``drop_folder`` is given.
    Accounts, payments, note entries and costs are always built. The full model is built if the
    rules declare additional extracts.

    Deliveries are identified by a content fingerprint, so reruns are idempotent. A client whose
    delivery or rules have changed is refused unless ``settings.replace_loads`` is set. Refusals and
    step failures do not block other clients. If ``load_ids`` is given, only those loads are
    resumed, using their original settings.
    """
    source = Source(spark, data_dir)
    registry = LoadRegister(Warehouse(spark, output_dir))
    if load_ids is not None:
        original_request, clients = registry.request_for(load_ids, clients)
        settings = original_request.settings
        dropped_before = original_request.dropped_before
        drop_folder = drop_folder or original_request.drop_folder
    request = Request.of(run_migration, source, settings, drop_folder, dropped_before)
    run, _ = _migrate_delivery(source, registry, request, clients, load_ids)
    return run.summary(DELIVERY_METRICS)


def report_table_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    clients: Collection[str] | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Migrate dropped files and return file counts, row counts and errors per client and table.

    Runs the same job as :func:`run_migration`, but returns the rows added to ``run_statistics``.
    Timings, monetary totals and messages are available in that table and each client's CSV file.
    """
    source = Source(spark, data_dir)
    registry = LoadRegister(Warehouse(spark, output_dir))
    request = Request.of(run_migration, source, settings, drop_folder)
    _, report_df = _migrate_delivery(source, registry, request, clients)
    table_name_expr = f"IF(stage = '{TOTAL}', stage, table_name) AS table_name"
    return report_df.selectExpr(
        "client_code", table_name_expr, "files", "rows_read", "rows_written", "error"
    )


def _migrate_delivery(
    source: Source,
    registry: LoadRegister,
    request: Request,
    clients: Collection[str] | None = None,
    resume_load_ids: Collection[int] | None = None,
) -> tuple[Run, DataFrame]:
    """Migrate a delivery and return the finished run and its report."""
    stopwatch = Stopwatch()
    warehouse = registry.warehouse
    settings = request.settings
    extracts = source.extracts(request.drop_folder, settings)
    if clients is not None:
        extracts = extracts.where(null_safe_isin("client_code", clients))
    if request.dropped_before:
        extracts = extracts.where(~_dropped_since(request.dropped_before))
    if is_full_model := not ADDITIONAL_KEYWORDS.isdisjoint(extracts.rules):
        get_treatment_entry_type(source.codes)

    # Refused clients keep the staging data that their existing load was built from.
    with warehouse.as_one_commit():
        staged_df = stage_files(extracts, warehouse)
        fingerprints, failed_extracts = _summarize_deliveries(staged_df)
        source = StagedFiles(warehouse, fingerprints).as_source(
            source, further=is_full_model
        )
        validation = judge_clients(source, fingerprints, failed_extracts)
        valid_fingerprints = {
            client: fingerprints[client] for client in validation.passed
        }
        review = review_loads(
            registry, valid_fingerprints, request, source.codes, resume_load_ids
        )
        if review.refused:
            undo_deferred(warehouse, "client_code", review.refused)
            zero_if_refused = when(null_safe_isin("client_code", review.refused), 0)
            staged_df = staged_df.withColumn(
                "rows_written", zero_if_refused.otherwise(col("rows_written"))
            )

    with Run.of_clients(source, registry, request, validation, review) as run:
        if is_full_model:
            run.migrate(catalog.all_steps(settings), CODED_TABLES)
        else:
            run.migrate(catalog.delivery_steps(settings), ["accounts", "payments"])
        _, report_df = run_concurrently(
            source.spark,
            lambda: _archive_staged_tables(run, extracts.rules),
            lambda: report_run(
                run,
                MEASURES,
                stopwatch,
                staged_df,
                None if is_full_model else TARGET_ROW_METRICS,
            ),
        )
    return run, report_df


def _dropped_since(start: datetime) -> Column:
    return coalesce(col("dropped_at") >= moment(start), lit(False))


def _summarize_deliveries(
    staged_df: DataFrame,
) -> tuple[dict[str, str], dict[str, list[str]]]:
    """Return each client's delivery fingerprint and its extracts with rejected lines."""
    summary_df = staged_df.groupBy("client_code").agg(
        F.hex(bit_xor("fingerprint")), expr("collect_list(IF(success, NULL, keyword))")
    )
    rows = collect_bookkeeping(summary_df, "clients")
    return {row[0]: row[1] for row in rows}, {row[0]: row[2] for row in rows}


def _archive_staged_tables(run: Run, keywords: Collection[str]) -> None:
    build = run.unfinished
    if loads := [
        (load.client_code, load.load_id, build.settings.as_of) for load in build.loads
    ]:
        archive_published(build.warehouse, list(map(staging_table, keywords)), loads)


def replace_late_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    drop_folder: str | None = None,
    late_from: datetime | None = None,
) -> DataFrame:
    """Reprocess all files for each client with a late-arriving file, replacing its previous load.

    A file is late if dropped at or after ``late_from``, which defaults to the midnight after the
    cutover. If the output has no migration yet, the on-time files are migrated first. Returns one
    row per client with a delivery, with its account counts before and after and its ``action``:
    ``replaced``, ``loaded`` (initial load), ``failed`` (any previous load remains current) or
    ``untouched``.
    """
    source = Source(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    registry = LoadRegister(warehouse)
    late_from = late_from or datetime.fromordinal(settings.as_of.toordinal() + 1)
    request = Request.of(run_migration, source, settings, drop_folder)
    if not warehouse.has(STATISTICS_TABLE):
        _migrate_delivery(source, registry, replace(request, dropped_before=late_from))

    def read_accounts(*columns: str) -> list[DataFrame]:
        if not warehouse.has("account"):
            return []
        return [warehouse.read("account").selectExpr("client_code", *columns)]

    files_df = source.extracts(drop_folder, settings).files
    late_flags_df = files_df.groupBy("client_code").agg(
        bool_or(_dropped_since(late_from))
    )
    is_late = dict(collect_bookkeeping(late_flags_df, "clients"))
    previous_loads, report_dfs, statuses = (
        registry.current(),
        read_accounts("1 AS before"),
        {},
    )
    if late_clients := [client for client in is_late if is_late[client]]:
        request = replace(request, settings=replace(settings, replace_loads=True))
        statuses = _migrate_delivery(source, registry, request, late_clients)[
            0
        ].statuses
    current_loads = registry.current()

    def get_action(client: str) -> str:
        if statuses.get(client, SUCCESS) != SUCCESS:
            return "failed"
        if current_loads.get(client) == previous_loads.get(client):
            return "untouched"
        return "replaced" if client in previous_loads else "loaded"

    actions = [(client, get_action(client), None, None, None) for client in is_late]
    schema = f"client_code string, action string, before int, after int, total_principal {MONEY}"
    report_dfs += read_accounts("1 AS after", "total_principal")
    report_dfs.append(create_local_df(spark, actions, schema))
    summary_df = (
        union_all(report_dfs)
        .groupBy("client_code")
        .agg(
            F.max("action").alias("action"),
            count("before").alias("accounts_before"),
            count("after").alias("accounts_after"),
            money_total("total_principal").alias("total_debt"),
        )
    )
    return summary_df.where("action IS NOT NULL")
