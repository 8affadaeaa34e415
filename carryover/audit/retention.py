"""Audit which accounts are retained or excluded and why, and reconcile them with the target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, isnull, lit

from carryover.codes.codebook import extract_label_ids
from carryover.functions.numbers import MONEY_TOTAL, money_total
from carryover.operators.aggregate import weighted_counts
from carryover.operators.conform import union_all
from carryover.operators.joins import flag_matching, lookup, aggregate_per_key
from carryover.operators.retention import RETENTION_CLAUSES
from carryover.plans.loads import LoadRegister
from carryover.settings import DEFAULTS, Settings
from carryover.sources.source import Source
from carryover.sources.target import Target
from carryover.sources.warehouse import Warehouse


def _get_accounts_with_status(source: Source, settings: Settings) -> DataFrame:
    """Return accounts with retention flags and the resolved ``status_id``/``status``, if any."""
    flagged_df = source.flagged_accounts(settings)
    resolved_df = source.codes.resolve(
        flagged_df, "ma_status", "account_status", "status_id"
    )
    return resolved_df.withColumnRenamed("status_id_label", "status")


def retention_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which retention clauses each account row meets and whether it is retained."""
    flagged_df = Source(spark, data_dir).flagged_accounts(settings)
    return flagged_df.select(
        "debt_code", "client_code", "closed_at", *RETENTION_CLAUSES, "kept"
    )


def portfolio_by_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the count and balance of retained accounts per client and status."""
    status_id = coalesce("status_id", lit(settings.creation_status_id)).alias(
        "status_id"
    )
    return (
        _get_accounts_with_status(Source(spark, data_dir), settings)
        .where("kept")
        .groupBy("client_code", status_id)
        .agg(
            count("*").alias("accounts"),
            count_if(isnull("status")).alias("defaulted"),
            money_total("debit_amts").alias("total_debt"),
            money_total("paid_amts").alias("total_paid"),
        )
        .withColumn("balance", expr("total_debt - total_paid").cast(MONEY_TOTAL))
    )


def audit_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count accounts per client and retention clause. Unmapped statuses are diagnostic only."""
    conditions = {
        **{name: name for name in (*RETENTION_CLAUSES, "kept")},
        "excluded": "NOT kept",
        "kept_unmapped": "kept AND status_id IS NULL",
        "excluded_unmapped": "NOT kept AND status_id IS NULL",
    }
    count_exprs = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    by_client = _get_accounts_with_status(Source(spark, data_dir), settings).groupBy(
        "client_code"
    )
    return by_client.agg(count("*").alias("staged_rows"), *count_exprs)


def audit_exclusions_by_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down excluded accounts by status, with never-paid counts and close date ranges."""
    status = expr("coalesce(upper(coalesce(status, ma_status)), '(null)') AS status")
    return (
        _get_accounts_with_status(Source(spark, data_dir), settings)
        .where("NOT kept")
        .groupBy("client_code", status)
        .agg(
            count("*").alias("excluded"),
            count_if(isnull("last_pay_date")).alias("never_paid"),
            F.min("closed_at").alias("oldest_closed"),
            F.max("closed_at").alias("newest_closed"),
        )
    )


def exclusion_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count migrated, excluded and orphaned notes, treatments and payments per client."""
    source = Source(spark, data_dir)
    child_dfs = {
        "notes": source.staged("notes"),
        "treatments": source.events("TREATMENT"),
        "payments": source.staged("payments"),
    }
    conditions = {
        "staged_rows": "true",
        "migrated_rows": "kept",
        "excluded_rows": "NOT kept",
        "orphan_rows": "kept IS NULL",
    }
    combined_df = union_all(
        df.selectExpr("client_code", f"'{child}' AS child", "debt_code")
        for child, df in child_dfs.items()
    )
    return (
        aggregate_per_key(combined_df, combined_df.columns, count("*").alias("n"))
        .join(source.debts(settings), "debt_code", "left")
        .groupBy("client_code", "child")
        .agg(*weighted_counts("n", conditions))
    )


def reconcile_population(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Reconcile retained accounts with each client's latest load, in both directions.

    Includes loads that were written to the target from ``output_dir``.
    """
    source = Source(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    target = Target(source, warehouse)
    current_loads = LoadRegister(warehouse).current()
    target_load_ids = {part.load_id for part in target.stored_parts()}
    latest_loads = extract_label_ids(source.codes.latest_loads())
    latest_loads |= {
        client: (load_id,)
        for client, load_id in current_loads.items()
        if load_id in target_load_ids
    }
    actual_df = target.rows("account")
    staged_df = lookup(
        source.flagged_accounts(settings),
        [col("client_code")],
        latest_loads,
        "load_id bigint",
    )
    return (
        flag_matching(staged_df, actual_df, ["load_id", "debt_code"], "present")
        .groupBy("client_code", "load_id")
        .agg(
            count("*").alias("staged_rows"),
            count_if("kept").alias("expected"),
            expr("count_if(kept AND NOT present) AS passed_but_missing"),
            expr("count_if(present AND NOT kept) AS excluded_but_present"),
        )
        .join(actual_df.groupBy("load_id").count(), "load_id", "left")
        .selectExpr(
            "client_code",
            "load_id",
            "staged_rows",
            "expected",
            "coalesce(count, 0) AS actual",
            "passed_but_missing",
            "excluded_but_present",
            "passed_but_missing + excluded_but_present = 0 AS reconciled",
        )
    )
