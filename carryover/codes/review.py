"""Validate the mapping rules and find unmapped codes before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, row_number

from carryover.codes.domains import CODED_COLUMNS, get_code_decisions
from carryover.codes.users import count_operator_rows, rewrite_operators
from carryover.functions.literals import null_safe_isin
from carryover.functions.text import clean_text, match_key
from carryover.sources.source import Source

ALIAS_DOMAINS = (
    *dict.fromkeys(column.domain for column in CODED_COLUMNS),
    "state",
    "cost_type",
    "master_cost",
    "operator",
)


def find_mapping_problems(source: Source) -> DataFrame:
    """Return one row per alias rule and problem. Only operator rule problems can be ``fatal``."""
    label_counts_df = (
        source.declared("lookup_labels")
        .groupBy(col("domain").alias("lookup"), match_key("label").alias("key"))
        .agg(count("*").alias("candidates"))
        .where("key != ''")
    )
    join_keys = {
        "lookup": expr("IF(domain = 'operator', 'user', domain)"),
        "key": match_key("label"),
    }
    rules_df = (
        source.declared("mapping_rules")
        .where(null_safe_isin("domain", ALIAS_DOMAINS))
        .withColumns(
            {"code": clean_text("code"), "label": clean_text("label"), **join_keys}
        )
        .join(label_counts_df, list(join_keys), "left")
    )
    problems_sql = """array_compact(array(
        IF(candidates IS NULL, 'missing_target', NULL),
        IF(candidates > 1, 'ambiguous_target', NULL),
        IF(length(label) > width, 'too_long', NULL)))"""
    return rules_df.withColumn("problem", explode(expr(problems_sql))).selectExpr(
        "rule_id",
        "problem",
        "domain",
        "code",
        "label",
        "coalesce(candidates, 0) AS candidates",
        "domain = 'operator' AND problem != 'ambiguous_target' AS fatal",
    )


def check_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List alias rules whose label is missing, ambiguous or too long for the staged column."""
    return find_mapping_problems(Source(spark, data_dir))


def top_unresolved_codes(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Rank the most frequent unmapped statuses, payment methods and operators."""
    source = Source(spark, data_dir)
    codes = source.codes
    columns = [
        c for c in CODED_COLUMNS if c.domain in ("account_status", "payment_method")
    ]
    unresolved_codes_df = get_code_decisions(source, columns).where(
        "outcome = 'unresolved'"
    )
    operators_df = rewrite_operators(
        count_operator_rows(source).selectExpr("*", "operator code"), codes
    )
    is_user = null_safe_isin("key", codes.by_match_key("user"))
    unmatched_operators_df = operators_df.withColumn(
        "key", match_key("operator")
    ).where(~is_user)
    frequency_window = Window.partitionBy("domain").orderBy(desc("row_count"), "code")
    return (
        unresolved_codes_df.selectExpr(
            "domain", "upper(old_value) AS code", "cells AS row_count"
        )
        .union(unmatched_operators_df.selectExpr("'operator'", "code", "row_count"))
        .groupBy("domain", "code")
        .agg(F.sum("row_count").alias("row_count"))
        .select(
            "domain",
            row_number().over(frequency_window).alias("place"),
            "code",
            "row_count",
        )
        .where(col("place") <= top)
    )
