"""Repair address states whose spelling does not match a lookup label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from carryover.codes.codebook import Codebook
from carryover.functions.text import clean_text
from carryover.runtime import run_concurrently
from carryover.sources.source import Source
from carryover.sources.target import TargetPartition, Target
from carryover.sources.warehouse import Warehouse


def repair_states(
    addresses_df: DataFrame, codes: Codebook, in_scope: Column
) -> DataFrame:
    """Backfill missing ``state_id`` values for the addresses in scope and add an ``outcome``.

    An exact label match sets only the id. A spelling variant or an alias also corrects the text.
    """
    needs_repair = coalesce(in_scope & isnull("state_id"), lit(False))
    df = addresses_df.withColumns(
        {"_lacking": needs_repair, "_state": when(needs_repair, clean_text("state"))}
    )
    df = codes.look_up(df, "_state", "state", "_exact_id")
    df = codes.resolve(df, "_state", "state", "_id")
    return df.withColumns(
        {
            "state": expr("nvl2(_exact_id, state, coalesce(_id_label, state))"),
            "state_id": coalesce("state_id", "_exact_id", "_id"),
            "outcome": expr(
                """CASE WHEN NOT _lacking THEN 'untouched' WHEN _exact_id IS NOT NULL THEN 'exact'
                    WHEN _id IS NOT NULL THEN 'repaired' ELSE 'unresolved' END"""
            ),
        }
    ).select(*addresses_df.columns, "outcome")


def repair_address_states(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_id: int | None = None,
) -> DataFrame:
    """Repair the address states of one load in the target, defaulting to the latest load.

    Counts of unresolved states are written to the ``unresolved_state`` table.
    """
    source = Source(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    target = Target(source, warehouse)
    load_id = target.latest_load() if load_id is None else load_id
    in_load = col("load_id") == load_id
    repaired_df = repair_states(target.rows("address"), source.codes, in_load)
    unresolved_df = (
        repaired_df.where("outcome = 'unresolved'").groupBy("load_id", "state").count()
    )

    def apply_repairs(addresses_df: DataFrame) -> DataFrame:
        return repair_states(addresses_df, source.codes, in_load).drop("outcome")

    writes = run_concurrently(
        spark,
        lambda: target.rewrite([TargetPartition("address", load_id)], apply_repairs),
        lambda: warehouse.write(
            "unresolved_state", unresolved_df, "load_id", [load_id]
        ),
    )
    target.commit(*writes)
    return repaired_df.select("row_id", "state", "state_id", "outcome")
