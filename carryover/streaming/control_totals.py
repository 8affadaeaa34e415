"""Streaming aggregation of payment control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, upper

from carryover.functions.text import clean_text
from carryover.operators.aggregate import control_totals
from carryover.runtime import create_local_df
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse
from carryover.streaming.batches import run_available_now, read_stream

TOTALS_TABLE = "payment_control_total"
STATE_PARTITIONS = 8

PAYMENT_METRICS = {
    "total_paid": ("sum", "allocated_principal"),
    "total_costs": ("sum", "allocated_cost"),
    "total_overpayments": ("sum", "allocated_overpayment"),
    "total_commission": ("sum", "comm_amt"),
    "average_payment": ("avg", "payment_amount"),
    "smallest_payment": ("min", "payment_amount"),
    "largest_payment": ("max", "payment_amount"),
}


def stream_control_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each client's totals with new payments, committing after every micro-batch.

    The state is a few exact sums per client. It needs no watermark, so no late row is dropped.
    """
    warehouse = Warehouse(spark, output_dir)
    totals = (
        read_stream(Source(spark, data_dir), "legacy_payments", files_per_batch)
        .groupBy(upper(clean_text("client_code")).alias("client_code"))
        .agg(count("*").alias("row_count"), *control_totals(PAYMENT_METRICS))
    )

    def write_totals(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.commit(warehouse.write(TOTALS_TABLE, batch_df))

    run_available_now(
        totals, warehouse, TOTALS_TABLE, write_totals, "complete", STATE_PARTITIONS
    )
    if not warehouse.has(TOTALS_TABLE):
        return create_local_df(spark, [], totals.schema.toDDL())
    return warehouse.read(TOTALS_TABLE)
