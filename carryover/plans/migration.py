"""Migration jobs for clients whose extracts are already staged."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from carryover.codes.domains import CODED_TABLES
from carryover.findings import report_findings
from carryover.functions.literals import null_safe_isin, sql_literal
from carryover.functions.numbers import MONEY_TOTAL, money_total
from carryover.model import catalog
from carryover.model.build import Step
from carryover.model.entries import get_treatment_entry_type
from carryover.model.progress import PROGRESS_TABLE
from carryover.operators.conform import union_all
from carryover.operators.joins import flag_matching, hint_shuffle_join
from carryover.plans.figures import DISTINCT_PAYMENTS, NOTE_ENTRIES, Figure
from carryover.plans.gates import SUCCESS, Judgement, judge_clients
from carryover.plans.loads import LoadRegister, Request
from carryover.plans.measures import (
    MEASURES,
    SIGN_OFF_MEASURES,
    STAGING,
    TARGET,
    Measure,
    build_metric_aggregates,
)
from carryover.plans.report import TIMING_COLUMNS, report_run
from carryover.plans.reruns import review_loads
from carryover.plans.run import Run
from carryover.plans.verdicts import migration_status
from carryover.runtime import collect_bookkeeping, create_local_df, run_concurrently
from carryover.settings import DEFAULTS, Settings
from carryover.sources.fingerprints import fingerprint_clients
from carryover.sources.source import Source
from carryover.sources.target import Target
from carryover.sources.warehouse import Warehouse
from carryover.timing import Stopwatch

log = logging.getLogger(__name__)

CORE_METRICS = {
    "accounts": Figure("account"),
    "parties": Figure("contact", "party_code IS NOT NULL", ("debt_code", "party_code")),
    "invoices": Figure("principal", "origin = 'INVOICE'"),
    "payments": DISTINCT_PAYMENTS,
    "arrangements": Figure("arrangement"),
    "note_entries": NOTE_ENTRIES,
    "sms_messages": Figure("sms"),
}

_STEP_REPORT_SCHEMA = (
    "client_code string, step string, published_rows bigint, finished_in_run int"
)


@contextmanager
def _open_run(
    job: Callable,
    source: Source,
    output_dir: str | None,
    settings: Settings,
    judge: Callable[[], Judgement],
) -> Iterator[Run]:
    """Open a run, identifying each client's delivery by a fingerprint of its staged rows."""
    registry = LoadRegister(Warehouse(source.spark, output_dir))
    request = Request.of(job, source, settings)
    compute_fingerprints = partial(fingerprint_clients, source, registry.warehouse)
    validation, fingerprints = run_concurrently(
        source.spark, judge, compute_fingerprints
    )
    deliveries = {
        client: fingerprints.by_client.get(client, "") for client in validation.passed
    }
    review = review_loads(registry, deliveries, request, source.codes)
    with Run.of_clients(source, registry, request, validation, review) as run:
        if fingerprints.changes:
            registry.warehouse.commit(*fingerprints.changes)
        yield run


def build_core(
    source: Source,
    output_dir: str | None,
    settings: Settings,
    clients: Collection[str] | None = None,
) -> Run:
    """Build the core tables for clients that pass validation and do not have them yet."""
    validate = partial(judge_clients, source, clients)
    with _open_run(
        migrate_staged_clients, source, output_dir, settings, validate
    ) as run:
        run.migrate(catalog.core_steps(settings), CODED_TABLES)
    return run


def migrate_staged_clients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    clients: Collection[str] | None = None,
) -> DataFrame:
    """Migrate the core tables of all staged clients and return published counts per client."""
    return build_core(Source(spark, data_dir), output_dir, settings, clients).summary(
        CORE_METRICS
    )


def build_model(
    source: Source,
    output_dir: str | None,
    settings: Settings,
    clients: Collection[str] | None = None,
    overrides: Sequence[Step] = (),
) -> Run:
    """Build all model tables for clients that pass validation and do not have them yet.

    Installation-specific steps in ``overrides`` replace the built-in steps of the same name.
    """
    source = source.with_custom_fields()
    get_treatment_entry_type(source.codes)
    validate = partial(judge_clients, source, clients)
    with _open_run(migrate_full_model, source, output_dir, settings, validate) as run:
        run.migrate(catalog.all_steps(settings), CODED_TABLES, overrides)
    return run


def migrate_full_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    clients: Collection[str] | None = None,
    find_target: bool = True,
) -> DataFrame:
    """Build the full relational model, load it into the target if one exists, and return a report.

    The report has per-client row counts and monetary totals for every staged and built table. If
    ``find_target`` is false, only the settings determine whether the model is loaded into the target.
    """
    stopwatch = Stopwatch()
    source = Source(spark, data_dir)
    if find_target:
        settings = replace(settings, into_target=source.has("target_rows"))
    run = build_model(source, output_dir, settings, clients)
    return report_run(run, MEASURES, stopwatch).drop(*TIMING_COLUMNS)


def apply_rules(
    source: Source,
    output_dir: str,
    settings: Settings,
    clients: Collection[str] | None = None,
) -> DataFrame:
    """Run :func:`apply_current_rules` against any source, such as one with draft rules."""
    build_model(source, output_dir, replace(settings, replace_loads=True), clients)
    metrics = {
        "accounts": Figure("account"),
        "default_status": Figure(
            "account", f"status_id = {settings.creation_status_id}"
        ),
        "costs": Figure("cost"),
        "cost_total": Figure("cost", value="amount", kind=MONEY_TOTAL),
    }
    return migration_status(source.spark, output_dir, metrics)


def apply_current_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
    clients: Collection[str] | None = None,
) -> DataFrame:
    """Rebuild stale data and retry blocked clients after rules or lookups have been corrected.

    Returns each client's status and the published metrics most sensitive to the rules: the number
    of accounts left with the default status, and the costs.
    """
    return apply_rules(Source(spark, data_dir), output_dir, settings, clients)


def migrate_into_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    clients: Collection[str] | None = None,
) -> DataFrame:
    """Append the clients' full model to a populated target and return all of the target's accounts.

    New accounts that share a debt code with an existing one are flagged ``already_present``, and
    the duplicate counts are logged.
    """
    source = Source(spark, data_dir)
    build = build_model(
        source, output_dir, replace(settings, into_target=True), clients
    ).build
    accounts_df = (
        Target(source, build.warehouse)
        .rows("account")
        .selectExpr("row_id AS account_id", "entity_id", "load_id", "debt_code")
        .withColumn("is_new", null_safe_isin("load_id", build.load_ids))
    )
    new_df = accounts_df.where("is_new")
    existing_df = accounts_df.where("NOT is_new")
    flagged_df = flag_matching(
        new_df, hint_shuffle_join(existing_df), ["debt_code"], "already_present"
    )
    duplicate_counts_df = (
        flagged_df.where("already_present")
        .groupBy("load_id")
        .agg(count_distinct("debt_code"))
    )
    client_by_load = {load.load_id: load.client_code for load in build.loads}
    for load_id, debt_count in sorted(
        collect_bookkeeping(duplicate_counts_df, "clients")
    ):
        log.warning(
            "the target already holds %d debts of client %s",
            debt_count,
            client_by_load[load_id],
        )
    return existing_df.withColumn("already_present", lit(False)).unionByName(flagged_df)


def sign_off_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    measures: Sequence[Measure] = MEASURES,
    signed: Collection[str] = tuple(measure.name for measure in SIGN_OFF_MEASURES),
) -> DataFrame:
    """Build the full model and reconcile each client's staged and migrated monetary totals.

    Returns one row per client and ``signed`` measure, taken from the run's published report of all
    ``measures``. Each blocked client is reported as a failed check, along with the reason.
    """
    stopwatch = Stopwatch()
    build_metric_aggregates(measures)
    run = build_model(Source(spark, data_dir), output_dir, settings)
    report_df = report_run(run, measures, stopwatch)
    failures = [
        f"{client}: {status}"
        for client, status in sorted(run.statuses.items())
        if status != SUCCESS
    ]
    report_findings(run.build.warehouse, "stopped clients", failures, settings)
    measure_structs = [
        f"""struct({sql_literal(measure.name)} AS measure,
            IF(stage = '{STAGING}' AND table_name = '{measure.staged[0]}', {measure.figure}, 0) AS staged,
            IF(stage = '{TARGET}' AND table_name = '{measure.built[0]}', {measure.figure}, 0) migrated)"""
        for measure in measures
        if measure.name in signed
    ]
    return (
        report_df.withColumn("stopped", col("status") != SUCCESS)
        .selectExpr(
            "client_code", "stopped", f"inline(array({', '.join(measure_structs)}))"
        )
        .groupBy("client_code", "measure", "stopped")
        .agg(
            money_total("staged").alias("staged"),
            money_total("migrated").alias("migrated"),
        )
    )


def publish_retained_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    clients: Collection[str] | None = None,
    steps: Sequence[Step] = catalog.RETAINED_ROW_STEPS,
) -> DataFrame:
    """Publish retained rows table by table without reshaping, using a separate load per client.

    Each step publishes the table of the same name. Returns, per client and step, the current
    published row count and the run that completed the step.
    """
    source = Source(spark, data_dir)
    if clients is None:
        clients_df = source.staged("accounts", "client_code").distinct()
        clients = [
            row.client_code for row in collect_bookkeeping(clients_df, "clients")
        ]
    accept_all = partial(Judgement, dict.fromkeys(clients, SUCCESS))
    with _open_run(
        publish_retained_rows, source, output_dir, settings, accept_all
    ) as run:
        run.migrate(steps)
    if not (build := run.build).loads:
        return create_local_df(spark, [], _STEP_REPORT_SCHEMA)
    published_df = union_all(
        build.table(step.__name__).select("load_id", lit(step.__name__).alias("step"))
        for step in steps
    )
    return (
        build.table(PROGRESS_TABLE)
        .join(
            published_df.groupBy("load_id", "step").count(), ["load_id", "step"], "left"
        )
        .join(run.clients(), "load_id")
        .selectExpr(
            "client_code",
            "step",
            "nvl(count, 0) published_rows",
            "run_no finished_in_run",
        )
    )
