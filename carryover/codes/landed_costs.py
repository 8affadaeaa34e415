"""Stage costs and reconcile the stored rows against the extract to detect dropped cost codes."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, when

from carryover.codes.charges import profile_charges, get_cost_types, join_cost_types
from carryover.findings import report_findings
from carryover.functions.literals import null_safe_isin
from carryover.functions.numbers import money_total
from carryover.operators.aggregate import fill_nulls_with_zero
from carryover.runtime import collect_bookkeeping
from carryover.settings import DEFAULTS, Settings
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse

STAGED_CHARGES = "staged_charge"

_CODE_KEY = ["client_code", "cost_code"]


def verify_landed_costs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage the charges in long format and reconcile them against the extract.

    A charge is staged if it has a debt and its code has both a cost type and a master cost. Existing
    staged charges are overwritten for each client in the extract. See :func:`check_staged_costs`.
    """
    source = Source(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    costs_df = source.staged("costs")
    mapped_cost_types = {
        code: ids
        for code, ids in get_cost_types(source.codes).items()
        if None not in ids
    }
    charges_df = join_cost_types(
        costs_df.where("debt_code IS NOT NULL"),
        mapped_cost_types,
        "debt_code",
        "client_code",
    )
    client_rows = collect_bookkeeping(
        costs_df.select("client_code").distinct(), "clients"
    )
    clients = [row.client_code for row in client_rows]
    warehouse.commit(
        warehouse.write(STAGED_CHARGES, charges_df, "client_code", clients)
    )
    return check_staged_costs(spark, data_dir, warehouse.root, settings=settings)


def check_staged_costs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    table: str = STAGED_CHARGES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile the extract's charges with a stored cost table, per client and cost code.

    The ``verdict`` is ``excluded`` for a non-cost code, ``lost`` if none of its rows were stored,
    ``partial`` if only some were, and ``landed`` otherwise. A lost code blocks its client and fails
    the check. The comparison is published as ``landed_cost_review``.
    """
    source = Source(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    landed_df = (
        warehouse.read(table)
        .groupBy(*_CODE_KEY)
        .agg(
            count("*").alias("landed_rows"), money_total("amount").alias("landed_total")
        )
    )
    comparison_df = profile_charges(source.staged("costs"), "client_code").join(
        landed_df, _CODE_KEY, "left"
    )
    verdict = (
        when(
            null_safe_isin("cost_code", source.codes.first_rules("not_cost")),
            "excluded",
        )
        .when(expr("landed_rows = 0"), "lost")
        .when(expr("landed_rows < charged_rows"), "partial")
        .otherwise("landed")
    )
    client_stopped = F.max(verdict == "lost").over(Window.partitionBy("client_code"))
    result_df = fill_nulls_with_zero(comparison_df, ["landed_rows", "landed_total"])
    result_df = result_df.withColumns(
        {"verdict": verdict, "client_stopped": client_stopped}
    )
    review_df = warehouse.publish("landed_cost_review", result_df)
    lost_by_client = defaultdict(list)
    for row in sorted(
        collect_bookkeeping(review_df.where("verdict = 'lost'"), "lost cost codes")
    ):
        charge_summary = f"{row.charged_rows} for {row.charged_total}"
        lost_by_client[row.client_code].append(f"{row.cost_code} ({charge_summary})")
    problems = [
        f"{client} lost its charges of {', '.join(lost_by_client[client])}"
        for client in lost_by_client
    ]
    report_findings(warehouse, "landed costs", problems, settings)
    return review_df
