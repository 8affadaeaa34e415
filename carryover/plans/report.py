"""Run report with one row per client, stage (staging or target) and table, plus client totals.

Each row has its own file count, row count, amounts and error. Its timing and job group come from
the step that wrote the table and are shared by all clients in the run. If several steps write to a
table, their durations are summed. The total row sums the file and row counts, but reports the
elapsed time of the whole run and omits amounts.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    grouping,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from carryover.functions.dates import moment
from carryover.functions.literals import typed_literal, sql_literal
from carryover.functions.numbers import MONEY_TOTAL, money_total
from carryover.model.build import list_model_tables
from carryover.model.progress import PROGRESS_TABLE
from carryover.operators.conform import union_all
from carryover.operators.reshape import unpivot_roles
from carryover.plans.figures import Figure
from carryover.plans.gates import REFUSED, STAGING_FAILED, SUCCESS
from carryover.plans.measures import (
    STAGING,
    TARGET,
    Measure,
    build_metric_aggregates,
    build_amount_expressions,
)
from carryover.plans.run import Run
from carryover.plans.verdicts import next_run_no
from carryover.runtime import MAX_TABLES_PER_JOB, create_local_df
from carryover.scratch import discarding_intermediates, materialize, materialize_each
from carryover.settings import DEFAULTS, Settings
from carryover.sources.extracts import KEYWORDS
from carryover.sources.layouts import STAGED_TABLES
from carryover.sources.source import Source
from carryover.sources.staged_files import ORIGIN_KEYWORDS
from carryover.sources.warehouse import Warehouse
from carryover.timing import SPAN_SCHEMA, Span, Stopwatch

STATISTICS_TABLE = "run_statistics"

# The forecast sums the same staged columns before and after retention, with a payment breakdown.
_FORECAST_METRICS = (
    "total_debt total_paid total_costs total_overpayments total_commission".split()
)
_FORECAST_AMOUNTS = {
    "accounts": {"total_debt": "debit_amts", "total_paid": "paid_amts"},
    "invoices": {"total_debt": "invoice_amount", "total_paid": "total_paid_amount"},
    "payments": {
        "total_paid": "allocated_principal",
        "total_costs": "allocated_cost",
        "total_overpayments": "allocated_overpayment",
        "total_commission": "comm_amt",
    },
}

TOTAL = "total"
# The columns that differ between two runs over the same input.
TIMING_COLUMNS = (*Span._fields, "rows_per_second")

_REPORT_KEYS = ("client_code", "stage", "table_name")
# Schema and aggregates for the details that a run reports in addition to row counts and amounts.
_DETAILS_SCHEMA = f"files bigint, rows_read bigint, rows_rejected bigint, {SPAN_SCHEMA}"
_DETAIL_TOTALS = (
    *[
        f"nvl(sum({name}), 0) AS {name}"
        for name in ("files", "rows_read", "rows_rejected")
    ],
    """struct(
        min(started_at) AS started_at,
        max(ended_at) AS ended_at,
        sum(duration_seconds) AS duration_seconds,
        listagg(job_group, ', ') WITHIN GROUP (ORDER BY job_group) AS job_group) AS span""",
)


def build_contributions(
    df: DataFrame, stage_expr: str, table: str, amounts: Mapping[str, str]
) -> DataFrame:
    """Return each row's contribution to its load or client. ``stage_expr`` is a SQL expression."""
    amount_exprs = [
        f"CAST({expr} AS {MONEY_TOTAL}) AS {name}" for name, expr in amounts.items()
    ]
    owner_key = "load_id" if "load_id" in df.columns else "client_code"
    key_exprs = (
        owner_key,
        f"{stage_expr} AS stage",
        f"{sql_literal(table)} AS table_name",
    )
    return df.selectExpr(*key_exprs, "1L AS row_count", *amount_exprs)


def _aggregate_contributions(
    df: DataFrame, group_keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate contributions into a row count and metric values for each group."""
    null_amounts = dict.fromkeys(aggregates, lit(None).cast(MONEY_TOTAL))
    grouped = union_all([df, df.limit(0).withColumns(null_amounts)]).groupBy(
        *group_keys
    )
    metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return grouped.agg(F.sum("row_count").alias("row_count"), *metric_cols)


def summarize(
    clients_df: DataFrame,
    stage_tables: Mapping[str, Collection[str]],
    contributions_df: DataFrame,
    aggregates: Mapping[str, Column],
    details_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per client, stage and table, plus a total row per client.

    The total omits amounts because they appear in several tables and would be double-counted. Every
    client gets a row for each table in ``stage_tables``, and for any others listed for it in
    ``details_df``, which holds a few records per report row.
    """
    dfs = [_aggregate_contributions(contributions_df, _REPORT_KEYS, aggregates)]
    if required_rows := [
        {"stage": stage, "table_name": name}
        for stage in stage_tables
        for name in stage_tables[stage]
    ]:
        dfs.append(
            unpivot_roles(clients_df, ["client_code"], required_rows).selectExpr(
                "*", "true wanted"
            )
        )
    if details_df is not None:
        dfs.append(details_df.selectExpr("*", "true AS wanted"))
    is_table_row = grouping("stage") == 0
    dtypes = dict(dfs[0].dtypes)
    return (
        union_all(dfs)
        .groupingSets([list(_REPORT_KEYS), ["client_code"]], *_REPORT_KEYS)
        .agg(
            F.expr("nvl(sum(row_count), 0) AS row_count"),
            *[
                when(
                    is_table_row, F.expr(f"nvl(max({name}), 0)").cast(dtypes[name])
                ).alias(name)
                for name in aggregates
            ],
            *map(F.expr, () if details_df is None else _DETAIL_TOTALS),
            F.max("wanted").alias("wanted"),
        )
        .where("wanted")
        .drop("wanted")
        .fillna({"stage": TOTAL, "table_name": "all"})
    )


def publish_report(
    warehouse: Warehouse, report_df: DataFrame, run_no: int
) -> DataFrame:
    """Append a run's report to the statistics table, save it as CSV per client, and read it back."""
    run_report_df = report_df.select(lit(run_no).alias("run_no"), "*")
    pending_write = warehouse.write(STATISTICS_TABLE, run_report_df, "run_no", [run_no])
    stored_df = warehouse.read_back(pending_write)
    report_dir = f"_reports/run-{run_no}-{uuid.uuid4().hex}"
    stored_df.write.partitionBy("client_code").csv(
        f"{warehouse.root}/{report_dir}", header=True
    )
    warehouse.commit(pending_write)
    return stored_df


def _build_table_contributions(
    run: Run,
    measures: Sequence[Measure],
    stage: str,
    table: str,
    df: DataFrame,
    label: str,
) -> DataFrame:
    return build_contributions(
        df,
        f"'{stage}'",
        label,
        build_amount_expressions(measures, run.build.source, stage, table),
    )


def _extract_contributions(
    run: Run, measures: Sequence[Measure], include_origins: bool
) -> Iterator[DataFrame]:
    """Yield each extract's amounts. Those with none are not read, as staging counted their rows."""
    extracts = [(keyword, table, "true") for table, keyword in KEYWORDS.items()]
    for table, origins in ORIGIN_KEYWORDS.items() if include_origins else ():
        extracts += [
            (keyword, table, f"origin = '{name}'") for name, keyword in origins.items()
        ]
    for keyword, table, predicate in extracts:
        if build_amount_expressions(measures, run.build.source, STAGING, table):
            extract_df = run.build.source.staged(table).where(predicate)
            yield _build_table_contributions(
                run, measures, STAGING, table, extract_df, keyword
            ).drop("row_count")


def _built_table_contributions(
    run: Run, measures: Sequence[Measure], label: str, metric: Figure
) -> Iterator[DataFrame]:
    table_df = run.build.table(metric.table)
    contributions_df = _build_table_contributions(
        run, measures, TARGET, metric.table, table_df.where(metric.where), label
    )
    if metric.distinct_on:
        yield build_contributions(
            metric.values(table_df, "n"), f"'{TARGET}'", label, {}
        )
    yield contributions_df.drop("row_count") if metric.distinct_on else contributions_df


def _aggregate_built_tables(
    run: Run, measures: Sequence[Measure], targets: Mapping[str, Figure]
) -> DataFrame:
    """Aggregate built tables per load. One job sees each whole group, so averages are exact."""
    aggregates = build_metric_aggregates(measures)
    batch_dfs = []
    for labels in batched(targets, MAX_TABLES_PER_JOB):
        contribution_dfs = [
            df
            for label in labels
            for df in _built_table_contributions(run, measures, label, targets[label])
        ]
        batch_dfs.append(
            _aggregate_contributions(
                union_all(contribution_dfs), ("load_id", *_REPORT_KEYS[1:]), aggregates
            )
        )
    return materialize_each(batch_dfs, "sums")


def _get_step_timings(run: Run, targets: Mapping[str, Figure]) -> DataFrame:
    label_by_table = typed_literal(
        {metric.table: label for label, metric in targets.items()},
        "map<string, string>",
    )
    steps_df = run.build.table(PROGRESS_TABLE).select(
        "*", explode("writes").alias("written")
    )
    key_cols = (
        lit(TARGET).alias("stage"),
        label_by_table[col("written")].alias("table_name"),
    )
    return steps_df.select("load_id", *key_cols, *Span._fields).where(
        "table_name IS NOT NULL"
    )


def _with_outcome(report_df: DataFrame, elapsed: Span) -> DataFrame:
    """Add error and timing columns. A client without a load gets the other clients' step timing."""
    run_span = struct(
        moment(elapsed.started_at).alias("started_at"),
        moment(elapsed.ended_at).alias("ended_at"),
        lit(elapsed.duration_seconds).alias("duration_seconds"),
        lit(None).cast("string").alias("job_group"),
    )
    latest_span = F.max("span").over(Window.partitionBy("stage", "table_name"))
    span = when(col("stage") == TOTAL, run_span).when(
        isnull("span.ended_at"), latest_span
    )
    has_rejects = f"stage = '{STAGING}' AND rows_rejected > 0"
    error_expr = f"""CASE WHEN {has_rejects} THEN '{STAGING_FAILED}'
        WHEN stage != '{STAGING}' OR status = '{REFUSED}' THEN nullif(status, '{SUCCESS}') END"""
    message_expr = f"IF({has_rejects}, rows_rejected || ' lines were rejected', nvl2(error, message, NULL))"
    return (
        report_df.withColumns(
            {"span": span.otherwise(col("span")), "error": F.expr(error_expr)}
        )
        .withColumn("message", F.expr(message_expr))
        .selectExpr("*", "error IS NULL AS success", "span.*")
        .withColumn("rows_per_second", try_divide("rows_written", "duration_seconds"))
        .drop("span")
    )


@discarding_intermediates()
def report_run(
    run: Run,
    measures: Sequence[Measure],
    watch: Stopwatch,
    staged: DataFrame | None = None,
    targets: Mapping[str, Figure] | None = None,
) -> DataFrame:
    """Publish the run report, computing target metrics from the stored tables.

    Staging rows cover the extracts in ``staged``, the run's staging report, and default to the
    source's typed tables. Target rows cover ``targets``, and default to every table that was built.
    """
    build = run.build
    clients_df = run.clients()
    is_full_model = targets is None
    if is_full_model:
        targets = {
            name: Figure(name)
            for name in list_model_tables(build.warehouse)
            if build.has(name)
        }
    schema = f"client_code string, stage string, table_name string, row_count bigint, {_DETAILS_SCHEMA}"
    empty_df = create_local_df(build.source.spark, [], schema)
    contribution_dfs = [empty_df]
    detail_dfs = [empty_df]
    stage_tables = {TARGET: targets}
    if staged is None:
        typed_dfs = {table: build.source.staged(table) for table in STAGED_TABLES}
        contribution_dfs += [
            _build_table_contributions(
                run, measures, STAGING, name, typed_dfs[name], name
            )
            for name in typed_dfs
        ]
        stage_tables[STAGING] = STAGED_TABLES
    else:
        contribution_dfs += _extract_contributions(run, measures, is_full_model)
        renamed_df = staged.withColumnsRenamed(
            {"keyword": "table_name", "rows_written": "row_count"}
        )
        detail_dfs.append(
            renamed_df.withColumn("stage", lit(STAGING)).select(empty_df.columns)
        )
    if build.loads:
        client_lookup_df = broadcast(clients_df.select("load_id", "client_code"))
        detail_dfs.append(
            _aggregate_built_tables(run, measures, targets).join(
                client_lookup_df, "load_id"
            )
        )
        detail_dfs.append(
            _get_step_timings(run, targets).join(client_lookup_df, "load_id")
        )
    aggregates = build_metric_aggregates(measures)
    summary_df = summarize(
        clients_df,
        stage_tables,
        union_all(contribution_dfs),
        aggregates,
        union_all(detail_dfs),
    )
    report_df = clients_df.join(summary_df, "client_code").withColumnRenamed(
        "row_count", "rows_written"
    )
    return publish_report(
        build.warehouse, _with_outcome(report_df, watch.span()), run.number
    )


@discarding_intermediates()
def run_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast each client's accounts, invoices and payments before and after retention."""
    watch = Stopwatch()
    source = Source(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    debts_df = source.debts(settings)
    invoices_df = source.staged("invoices").where("origin = 'INVOICE'")
    flagged_dfs = {
        "accounts": source.flagged_accounts(settings),
        "invoices": invoices_df.join(debts_df, "debt_code", "left"),
        "payments": source.staged("payments").join(debts_df, "debt_code", "left"),
    }
    stage_expr = "explode(IF(kept, array('staging', 'target'), array('staging')))"
    contribution_dfs = [
        build_contributions(df, stage_expr, name, _FORECAST_AMOUNTS[name])
        for name, df in flagged_dfs.items()
    ]
    clients_df = source.staged("accounts", "client_code").distinct()
    aggregates = {name: money_total(name) for name in _FORECAST_METRICS}
    report_df = summarize(
        clients_df,
        {STAGING: flagged_dfs, TARGET: flagged_dfs},
        union_all(contribution_dfs),
        aggregates,
    )
    materialized_df = materialize(report_df, "report")
    run_report_df = materialized_df.selectExpr(
        "*", f"{settings.load_id}L AS load_id", "true AS success"
    )
    timed_df = run_report_df.withColumn(
        "duration_seconds", lit(watch.span().duration_seconds)
    )
    return publish_report(warehouse, timed_df, next_run_no(warehouse)).select(
        report_df.columns
    )
