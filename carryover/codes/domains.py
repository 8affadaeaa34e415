"""Map legacy codes in staged tables to the target system's labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit, when

from carryover.codes.codebook import Codebook
from carryover.codes.users import rewrite_operators
from carryover.errors import MappingError, ReconciliationError
from carryover.functions.literals import sql_literal
from carryover.functions.text import (
    clean_text,
    clean_text_sql,
    match_key,
    normalize_label,
    quoted,
)
from carryover.operators.conform import union_all
from carryover.runtime import map_concurrently, run_concurrently
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CodedColumn:
    """A staged column or struct field with a domain's codes, optionally limited to one origin."""

    domain: str
    table: str
    path: str
    origin: str | None = None

    @property
    def value(self) -> str:
        """SQL expression for the cleaned code."""
        return clean_text_sql(self.path) if "." in self.path else self.path

    @property
    def applies(self) -> str:
        """SQL predicate for the rows in which this column holds the domain's codes."""
        return "true" if self.origin is None else f"origin = '{self.origin}'"


CODED_COLUMNS = (
    CodedColumn("account_status", "accounts", "ma_status"),
    CodedColumn("closure_reason", "accounts", "reason_closed"),
    CodedColumn("payment_method", "payments", "payment_method"),
    CodedColumn("payment_method", "arrangements", "payment_method"),
    CodedColumn("arrangement_type", "arrangements", "arrangement_type", "PLAN"),
    CodedColumn("frequency", "arrangements", "frequency", "PLAN"),
    CodedColumn("relationship", "parties", "type_code", "RELATED"),
    CodedColumn("complainant", "activity", "complaint.source", "COMPLAINT"),
    CodedColumn("complaint_root", "activity", "complaint.issue_1", "COMPLAINT"),
    CodedColumn("complaint_root", "activity", "complaint.issue_2", "COMPLAINT"),
    CodedColumn("complaint_root", "activity", "complaint.issue_3", "COMPLAINT"),
)
CODED_TABLES = tuple(dict.fromkeys(column.table for column in CODED_COLUMNS))

# Default labels for blank and unmapped codes, by domain.
BLANK_FALLBACKS = {"arrangement_type": "Payment Plan"}
UNMAPPED_FALLBACKS = {
    "closure_reason": "Other Reason - Please see notes",
    "relationship": "Secondary Contact",
    "complainant": "Unknown",
}


def with_label_id(
    rows: DataFrame, codes: Codebook, code_col: str, domain: str, id_col: str
) -> DataFrame:
    """Add ``id_col`` with each code's label ID, defaulting to the domain's fallback label."""
    value = col(code_col)
    if domain in BLANK_FALLBACKS:
        value = coalesce(value, lit(BLANK_FALLBACKS[domain]))
    resolved_df = codes.resolve(rows, value, domain, id_col)
    if domain not in UNMAPPED_FALLBACKS:
        return resolved_df
    fallback_id = when(
        isnotnull(code_col), codes.label_id(domain, UNMAPPED_FALLBACKS[domain])
    )
    return resolved_df.withColumn(id_col, coalesce(id_col, fallback_id))


def _fallback_label(domain_sql: str, value_sql: str) -> Column:
    def build_case(fallbacks: dict[str, str]) -> str:
        branches = " ".join(
            f"WHEN '{name}' THEN {sql_literal(text)}"
            for name, text in fallbacks.items()
        )
        return f"CASE {domain_sql} {branches} END"

    return expr(
        f"nvl2({value_sql}, {build_case(UNMAPPED_FALLBACKS)}, {build_case(BLANK_FALLBACKS)})"
    )


def rewrite_codes(rows: DataFrame, table: str, codes: Codebook) -> DataFrame:
    """Replace each staged code with its label or fallback, keeping the code if it has neither."""
    columns = {
        f"_code_{n}": column
        for n, column in enumerate(CODED_COLUMNS)
        if column.table == table
    }
    df = rows.selectExpr(
        "*", *[f"{column.value} AS {code}" for code, column in columns.items()]
    )
    rewritten_cols: dict[str, Column] = {}
    for code, column in columns.items():
        df = codes.resolve(df, code, column.domain, f"{code}_id")
        label = coalesce(
            f"{code}_id_label", _fallback_label(f"'{column.domain}'", code)
        )
        value = coalesce(when(expr(column.applies), label), code)
        name, _, field = column.path.partition(".")
        root_col = rewritten_cols.get(name, col(name))
        rewritten_cols[name] = root_col.withField(field, value) if field else value
    return df.withColumns(rewritten_cols).selectExpr(*map(quoted, rows.columns))


def get_code_decisions(
    source: Source,
    columns: Sequence[CodedColumn] = CODED_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the mapping outcome and occurrence count (``cells``) of each distinct code.

    Results are grouped by table, domain and the ``by`` columns. Each table is scanned once and
    aggregated before the lookups are applied.
    """

    def unpivot_codes(table: str) -> DataFrame:
        structs_sql = ", ".join(
            f"IF({c.applies}, struct('{c.domain}' AS domain, {c.value} AS old_value), NULL)"
            for c in columns
            if c.table == table
        )
        return source.staged(table).selectExpr(
            *by, f"'legacy_{table}' table_name", f"inline(array({structs_sql}))"
        )

    counts_df = (
        union_all(map(unpivot_codes, dict.fromkeys(column.table for column in columns)))
        .where("domain IS NOT NULL")
        .groupBy(*by, "table_name", "domain", "old_value")
        .agg(count("*").alias("cells"))
    )
    decisions_df = with_decisions(counts_df, source.codes, columns)
    return decisions_df.select(
        *by, "table_name", "domain", "old_value", "new_value", "outcome", "cells"
    )


def with_decisions(
    rows: DataFrame, codes: Codebook, columns: Sequence[CodedColumn] = CODED_COLUMNS
) -> DataFrame:
    """Resolve each ``old_value`` within its ``domain``, adding ``new_value`` and ``outcome``."""
    df = rows
    domains = dict.fromkeys(column.domain for column in columns)
    for domain in domains:
        domain_value = when(col("domain") == domain, col("old_value"))
        df = codes.resolve(df, domain_value, domain, domain)
    label = coalesce(*[f"{domain}_label" for domain in domains])
    match_type = when(match_key(label) == match_key("old_value"), "label").otherwise(
        "alias"
    )
    decision_cols = {
        "label": label,
        "via": when(label.isNotNull(), match_type),
        "fallback": _fallback_label("domain", "old_value"),
    }
    return df.withColumns(decision_cols).selectExpr(
        *rows.columns,
        "coalesce(label, fallback, old_value) AS new_value",
        "coalesce(via, nvl2(fallback, 'fallback', nvl2(old_value, 'unresolved', 'blank'))) outcome",
    )


def find_missing_fallbacks(codes: Codebook) -> dict[str, str]:
    """Return the fallback labels missing from the target system, keyed by domain."""
    fallbacks = {**BLANK_FALLBACKS, **UNMAPPED_FALLBACKS}.items()
    return {
        domain: label
        for domain, label in fallbacks
        if codes.id_of(domain, label) is None
    }


def publish_canonical_staging(
    source: Source,
    warehouse: Warehouse,
    tables: Sequence[str] = CODED_TABLES,
    map_operators: bool = False,
) -> Source:
    """Publish cleaned, mapped tables as ``canonical_<table>`` and return a source that reads them.

    Tables that combine several extracts are partitioned by origin, so each downstream builder
    reads only its own partition. With ``map_operators``, operator aliases are also applied, and
    the returned source does not apply them again. Notes always keep their original operators.
    """

    def write_table(table: str):
        observation = Observation()
        staged_df = source.staged(table).observe(observation, count("*").alias("rows"))
        df = rewrite_codes(staged_df, table, source.codes)
        if map_operators and "operator" in df.columns:
            df = rewrite_operators(df, source.codes)
        has_origin = "origin" in df.columns
        partition_col = "origin" if has_origin else None
        written = warehouse.write(
            f"canonical_{table}", df, partition_col, partitioned=has_origin
        )
        rows_in = observation.get["rows"]
        rows_out = warehouse.read_back(written).count()
        if rows_in != rows_out:
            raise ReconciliationError(
                f"rewriting codes turned {rows_in} {table} into {rows_out}"
            )
        return written

    codes = source.codes.without_rules("operator") if map_operators else source.codes
    warehouse.commit(*map_concurrently(source.spark, write_table, tables))
    canonical_dfs = {table: warehouse.read(f"canonical_{table}") for table in tables}
    return source.with_staging(canonical_dfs, codes)


def canonicalize_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map the staged codes of all domains to target labels and report each mapping outcome.

    The ``code_decision`` table holds the same report per staged table, including unresolved codes.
    The job fails before rewriting anything if a fallback label is missing from the target system,
    even if the current data does not need it.
    """
    source = Source(spark, data_dir).with_custom_fields()
    warehouse = Warehouse(spark, output_dir)
    if missing := find_missing_fallbacks(source.codes):
        raise MappingError(f"fallback labels missing from their lookups: {missing}")
    report_df, _ = run_concurrently(
        spark,
        lambda: warehouse.publish("code_decision", get_code_decisions(source)),
        lambda: publish_canonical_staging(source, warehouse),
    )
    return (
        report_df.fillna("", ["old_value"])
        .groupBy("domain", "old_value", "new_value", "outcome")
        .agg(F.sum("cells").alias("cells"))
    )


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each raw status, closure reason and payment method is cleaned and matched."""
    source = Source(spark, data_dir)
    account_values_df = source.declared("legacy_accounts").selectExpr(
        "explode(array(ma_status, reason_closed))"
    )
    values_df = account_values_df.union(
        source.declared("legacy_payments").select("payment_method")
    )
    counts_df = (
        values_df.toDF("raw_value")
        .where("raw_value IS NOT NULL")
        .groupBy("raw_value")
        .count()
    )
    return counts_df.select(
        "raw_value",
        clean_text("raw_value").alias("clean_text"),
        normalize_label("raw_value").alias("normalized"),
        match_key("raw_value").alias("match_key"),
        col("count").alias("cells"),
    )
