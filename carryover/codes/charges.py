"""Profile charges by cost code, map codes to cost types and detect unmapped charges."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from carryover.codes.codebook import Codebook, to_match_key
from carryover.errors import MappingError
from carryover.findings import report_findings
from carryover.functions.literals import null_safe_isin
from carryover.functions.numbers import money_total
from carryover.operators.aggregate import fill_nulls_with_zero
from carryover.operators.joins import lookup
from carryover.operators.reshape import get_amount_columns_by_code, unpivot_amounts
from carryover.runtime import collect_bookkeeping, create_local_df
from carryover.settings import DEFAULTS, Settings
from carryover.sources.layouts import CHARGE_PREFIX
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse

DEFAULT_MASTER_COST = "Default Master Cost"

_REVIEW_SCHEMA = """cost_code string, undecided boolean, uncatalogued boolean, no_column boolean,
    overridden boolean, proposed_label string"""


def charges(
    costs_df: DataFrame, *id_cols: str, only: Collection[str] | None = None
) -> DataFrame:
    """Unpivot non-zero ``chg_<code>`` values into rows with ``cost_code`` and ``amount``.

    If ``only`` is given, the columns for all other codes are pruned from the read.
    """
    columns = get_amount_columns_by_code(costs_df, CHARGE_PREFIX)
    selected_cols = {
        code: name for code, name in columns.items() if only is None or code in only
    }
    return unpivot_amounts(costs_df, id_cols, selected_cols, "cost_code")


def profile_charges(
    costs_df: DataFrame, *by: str, only: Collection[str] | None = None
) -> DataFrame:
    """Count and sum charges, grouped by the ``by`` columns and cost code."""
    grouped = charges(costs_df, *by, only=only).groupBy(*by, "cost_code")
    return grouped.agg(
        count("*").alias("charged_rows"), money_total("amount").alias("charged_total")
    )


def _get_decided_codes(codes: Codebook) -> set[str]:
    return {*codes.first_rules("cost_type"), *codes.first_rules("not_cost")}


def find_undecided_charges(costs_df: DataFrame, codes: Codebook) -> DataFrame:
    """Summarize each client's charges for codes that are neither mapped nor excluded.

    Any such charge blocks the whole client, since a partial migration would understate its
    balances.
    """
    undecided = set(
        get_amount_columns_by_code(costs_df, CHARGE_PREFIX)
    ) - _get_decided_codes(codes)
    return profile_charges(costs_df, "client_code", only=undecided)


def get_cost_types(codes: Codebook) -> dict[str, tuple[int | None, int | None]]:
    """Return the cost type ID and master cost ID for each code that is migrated as a cost."""

    def get_label_id(domain: str, text: str | None) -> int | None:
        label = codes.by_match_key(domain).get(to_match_key(text))
        return label and label.label_id

    master_labels = {
        code: rule.label for code, rule in codes.first_rules("master_cost").items()
    }
    return {
        code: (
            get_label_id("cost_type", rule.label),
            get_label_id("master_cost", master_labels.get(code, DEFAULT_MASTER_COST)),
        )
        for code, rule in codes.first_rules("cost_type").items()
        if code not in codes.first_rules("not_cost")
    }


def join_cost_types(
    costs_df: DataFrame, types: Mapping[str, tuple], *id_cols: str
) -> DataFrame:
    """Return charges for the codes in ``types``, with their cost type and master cost IDs.

    ``types`` is the mapping returned by :func:`get_cost_types`.
    """
    schema = "cost_type_id bigint, master_cost_id bigint"
    return lookup(
        charges(costs_df, *id_cols, only=types), [col("cost_code")], types, schema
    )


def check_unmapped_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile charges per client and flag unmapped codes that would block its migration."""
    source = Source(spark, data_dir)
    decision = (
        when(
            null_safe_isin("cost_code", source.codes.first_rules("not_cost")),
            "excluded",
        )
        .when(
            null_safe_isin("cost_code", source.codes.first_rules("cost_type")), "mapped"
        )
        .otherwise("unmapped")
    )
    is_blocked = F.max(decision == "unmapped").over(Window.partitionBy("client_code"))
    profile_df = profile_charges(source.staged("costs"), "client_code")
    return profile_df.withColumns({"decision": decision, "client_stopped": is_blocked})


def reconcile_cost_codes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile the legacy cost catalog, the mapping rules and the extract's charge columns.

    The catalog label is proposed for codes that are neither mapped nor excluded; existing rules
    are never overridden. The result is published as ``cost_code_review``. The check fails if a
    code has charges but is neither mapped nor excluded; see :func:`report_findings`.
    """
    source = Source(spark, data_dir)
    costs_df = source.staged("costs")
    decided_codes = _get_decided_codes(source.codes)
    columns = get_amount_columns_by_code(costs_df, CHARGE_PREFIX)
    catalog, mapped_labels = (
        {code: rule.label for code, rule in source.codes.first_rules(domain).items()}
        for domain in ("cost_catalog", "cost_type")
    )

    def classify_code(code: str) -> tuple:
        old = catalog.get(code)
        new = mapped_labels.get(code)
        undecided = code in catalog and code not in decided_codes
        uncatalogued = code not in catalog and code not in decided_codes
        no_column = code in catalog and code not in columns
        overridden = bool(old and new and to_match_key(old) != to_match_key(new))
        return (
            code,
            undecided,
            uncatalogued,
            no_column,
            overridden,
            old if undecided else None,
        )

    flags_df = create_local_df(
        spark, map(classify_code, {*columns, *catalog, *decided_codes}), _REVIEW_SCHEMA
    )
    metric_cols = ["charged_rows", "charged_total"]
    joined_df = fill_nulls_with_zero(
        flags_df.join(profile_charges(costs_df), "cost_code", "left"), metric_cols
    )
    output_df = joined_df.select(*flags_df.columns[:-1], *metric_cols, "proposed_label")
    warehouse = Warehouse(spark, output_dir)
    review_df = warehouse.publish("cost_code_review", output_df)
    charged_rows = collect_bookkeeping(
        review_df.where("charged_rows > 0"), "cost codes"
    )
    unmapped = ", ".join(
        sorted({row.cost_code for row in charged_rows} - decided_codes)
    )
    problems = (
        [f"charged cost codes without a decision: {unmapped}"] if unmapped else []
    )
    report_findings(warehouse, "cost codes", problems, settings, MappingError)
    return review_df
