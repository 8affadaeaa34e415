"""Preflight checks that report each client's blockers and warnings before a migration is approved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    every,
    explode,
    expr,
    lit,
    sort_array,
    when,
)

from carryover.codes.charges import find_undecided_charges
from carryover.codes.clients import resolve_clients
from carryover.codes.domains import CODED_COLUMNS, get_code_decisions
from carryover.codes.review import find_mapping_problems
from carryover.errors import MappingError
from carryover.findings import report_findings
from carryover.functions.literals import typed_literal, null_safe_isin
from carryover.operators.conform import union_all
from carryover.runtime import collect_bookkeeping
from carryover.scratch import discarding_intermediates, materialize
from carryover.settings import DEFAULTS, Settings
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse

FINDINGS = "preflight_finding"
RESULTS = "preflight_result"

BLOCKING_CHECKS = ("entity", "charges", "rules")
# These domains have no fallback, so unmapped codes are migrated without a label.
WARNING_CHECKS = (
    "account_status",
    "payment_method",
    "arrangement_type",
    "frequency",
    "complaint_root",
)
# In these domains, a rule with a missing target label would lose a cost's type or an operator's user.
_REQUIRED_RULES = ("cost_type", "master_cost", "operator")


def _run_checks(source: Source, clients_df: DataFrame) -> DataFrame:
    """Return each ``offender`` per client and check, with its ``findings`` count and any ``amount``."""
    missing_entities_df = clients_df.where("NOT resolved").selectExpr(
        "client_code",
        "'entity' AS check_name",
        "client_code AS offender",
        "1L AS findings",
    )
    charges_df = find_undecided_charges(
        source.staged("costs"), source.codes
    ).selectExpr(
        "client_code",
        "'charges' AS check_name",
        "cost_code AS offender",
        "charged_rows AS findings",
        "charged_total AS amount",
    )
    rule_problems_df = find_mapping_problems(source).where(
        null_safe_isin("domain", _REQUIRED_RULES)
    )
    invalid_rules = [
        f"{rule.domain} rule {rule.rule_id}: {rule.code} to {rule.label}"
        for rule in collect_bookkeeping(
            rule_problems_df.where("problem = 'missing_target'"), "broken rules"
        )
    ]
    rules_df = clients_df.select(
        "client_code",
        explode(typed_literal(invalid_rules, "array<string>")).alias("offender"),
    ).selectExpr("*", "'rules' AS check_name", "1L AS findings")
    coded_columns = [
        column for column in CODED_COLUMNS if column.domain in WARNING_CHECKS
    ]
    unresolved_df = (
        get_code_decisions(source, coded_columns, by=["client_code"])
        .where("outcome = 'unresolved'")
        .groupBy(
            "client_code", expr("domain check_name"), expr("upper(old_value) offender")
        )
        .agg(F.sum("cells").alias("findings"))
    )
    known_clients_df = clients_df.selectExpr("client_code AS known")
    findings_df = union_all([missing_entities_df, charges_df, rules_df, unresolved_df])
    return findings_df.join(
        known_clients_df, expr("client_code <=> known"), "left_semi"
    )


@discarding_intermediates()
def preflight_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run all checks for every client with accounts and report which are ready to migrate.

    A missing entity, a charge on an unmapped code, or a cost or operator rule with a missing target
    label gives the verdict ``stop``. Unresolved codes give ``warn``. Counts are taken before
    retention filtering. Each offending code or rule is published to ``preflight_finding``, and each
    client that is not ready fails the check. Staging, loads and the target are not modified.
    """
    source = Source(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    staged_clients_df = source.staged("accounts", "client_code", "client_group")
    clients_df = materialize(
        resolve_clients(staged_clients_df, source.codes), "clients"
    )
    findings_write = warehouse.write(FINDINGS, _run_checks(source, clients_df))
    check_name_col = explode(lit([*BLOCKING_CHECKS, *WARNING_CHECKS])).alias(
        "check_name"
    )
    checks_df = union_all(
        [
            clients_df.select("client_code", check_name_col),
            warehouse.read_back(findings_write),
        ]
    )
    severity = when(null_safe_isin("check_name", BLOCKING_CHECKS), "stop").otherwise(
        "warn"
    )
    client_window = Window.partitionBy("client_code")
    verdicts_df = (
        checks_df.groupBy("client_code", "check_name")
        .agg(expr("nvl(sum(findings), 0) AS findings"))
        .withColumn("verdict", when(col("findings") == 0, "ok").otherwise(severity))
        .withColumn("ready", every(col("verdict") != "stop").over(client_window))
    )
    warehouse.commit(findings_write, warehouse.write(RESULTS, verdicts_df))
    results_df = warehouse.read(RESULTS)
    blockers_by_client = results_df.where("verdict = 'stop'").groupBy("client_code")
    blocked = collect_bookkeeping(
        blockers_by_client.agg(sort_array(collect_list("check_name"))), "clients"
    )
    problems = sorted(
        f"{client} is not ready: {', '.join(checks)}" for client, checks in blocked
    )
    report_findings(warehouse, "preflight", problems, settings, MappingError)
    return results_df
