"""Preview the impact of draft mapping rules or lookups before running a migration with them.

The code and charge columns in staging are scanned once and aggregated by client and code. Both
codebooks are applied to those aggregates, so a preview costs no more than a single code report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from carryover.codes.charges import profile_charges
from carryover.codes.codebook import Codebook, to_match_key
from carryover.codes.domains import get_code_decisions, with_decisions
from carryover.errors import MappingError
from carryover.operators.conform import union_all
from carryover.operators.joins import lookup
from carryover.scratch import materialize
from carryover.sources.source import Source

_DRAFT_TABLES = ("mapping_rules", "lookup_labels")
_CODE_KEY = ("client_code", "domain", "old_value")
_COMPARISON_COLUMNS = (
    "present_value",
    "present_outcome",
    "draft_value",
    "draft_outcome",
)


def _with_charge_decisions(rows: DataFrame, codes: Codebook) -> DataFrame:
    """Add the cost type of each charged code, and whether it is mapped, excluded or unmapped."""
    cost_types = {
        key: label.label for key, label in codes.by_match_key("cost_type").items()
    }
    decisions = {
        code: (cost_types.get(to_match_key(rule.label)), "mapped")
        for code, rule in codes.first_rules("cost_type").items()
    }
    decisions |= dict.fromkeys(codes.first_rules("not_cost"), (None, "excluded"))
    mapped_df = lookup(
        rows, [col("old_value")], decisions, "new_value string, outcome string"
    )
    return mapped_df.fillna("unmapped", ["outcome"])


def compute_rule_change_impact(source: Source, draft_codes: Codebook) -> DataFrame:
    """Compute the :func:`preview_rule_changes` report for a given source and draft codebook."""

    def diff_decisions(
        rows: DataFrame, add_decisions: Callable[[DataFrame, Codebook], DataFrame]
    ) -> DataFrame:
        for version, codes in {"present": source.codes, "draft": draft_codes}.items():
            renames = {"new_value": f"{version}_value", "outcome": f"{version}_outcome"}
            rows = add_decisions(rows, codes).withColumnsRenamed(renames)
        return rows.where(
            "NOT (present_value <=> draft_value AND present_outcome = draft_outcome)"
        )

    grouped_codes = get_code_decisions(source, by=["client_code"]).groupBy(*_CODE_KEY)
    charges_df = profile_charges(source.staged("costs"), "client_code").selectExpr(
        "client_code",
        "'cost_type' AS domain",
        "cost_code AS old_value",
        "charged_rows AS cells",
        "charged_total AS amount",
    )
    change_dfs = [
        diff_decisions(
            materialize(grouped_codes.agg(F.sum("cells").alias("cells")), "codes"),
            with_decisions,
        ),
        diff_decisions(materialize(charges_df, "charges"), _with_charge_decisions),
    ]
    return union_all(change_dfs).select(
        *_CODE_KEY, *_COMPARISON_COLUMNS, "cells", "amount"
    )


def preview_rule_changes(
    spark: SparkSession, data_dir: str, draft_dir: str
) -> DataFrame:
    """Report the codes and charge amounts that draft rules would map differently.

    The draft directory holds a complete ``mapping_rules`` table, ``lookup_labels`` table or both.
    Returns one row per client, domain and staged ``old_value`` whose label or outcome would change,
    with its ``cells`` count before retention is applied. Charges are listed under ``cost_type``
    with their ``amount``; an ``unmapped`` charge blocks its client. Other rule types, such as
    operator and column rules, are not previewed. Nothing is published.
    """
    draft_source = Source(spark, draft_dir)
    draft_tables = {
        name: draft_source.stored(name)
        for name in _DRAFT_TABLES
        if draft_source.has(name)
    }
    if not draft_tables:
        raise MappingError(f"{draft_dir} holds neither {' nor '.join(_DRAFT_TABLES)}")
    return compute_rule_change_impact(
        Source(spark, data_dir), Source(spark, data_dir, draft_tables).codes
    )
