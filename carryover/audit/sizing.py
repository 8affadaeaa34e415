"""Low-cost estimates of a delivery's data volume, using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    percentile_approx,
    upper,
)

from carryover.codes.users import OPERATOR_TABLES
from carryover.operators.conform import union_all
from carryover.sources.source import Source

# 2^15 HyperLogLog registers give a 0.6% standard error; the quantile rank error is 1/10,000.
SKETCH_BITS = 15
QUANTILE_ACCURACY = 10_000

_QUANTILES = {"p50_size": 0.5, "p90_size": 0.9, "p99_size": 0.99}


def _approx_count_distinct(column: Column | str) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(column, SKETCH_BITS))


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, and estimate distinct debts and operator codes, per table and client."""
    source = Source(spark, data_dir)
    keys = ("client_code", "debt_code", "operator")
    combined_df = union_all(
        source.staged(table, *keys).withColumn("source_table", lit(f"legacy_{table}"))
        for table in OPERATOR_TABLES
    )
    return combined_df.groupBy("source_table", "client_code").agg(
        count("*").alias("row_count"),
        count_if(isnull("debt_code")).alias("null_debt_rows"),
        _approx_count_distinct("debt_code").alias("debts"),
        _approx_count_distinct(upper("operator")).alias("operators"),
    )


def note_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles and the maximum of note characters per debt, by client."""
    notes_df = Source(spark, data_dir).staged("notes").where("debt_code IS NOT NULL")
    quantiles = percentile_approx("size", list(_QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        notes_df.groupBy("client_code", "debt_code")
        .agg(expr("sum(coalesce(length(text), 0)) AS size"))
        .groupBy("client_code")
        .agg(
            count("*").alias("debts"),
            F.max("size").alias("max_size"),
            quantiles.alias("sizes"),
        )
        .withColumns(
            {name: get("sizes", index) for index, name in enumerate(_QUANTILES)}
        )
        .drop("sizes")
    )
