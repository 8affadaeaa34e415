"""Debt-level reconciliation of control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from carryover.functions.numbers import parse_money
from carryover.operators.aggregate import control_totals
from carryover.operators.conform import union_all
from carryover.operators.reshape import zip_explode
from carryover.sources.source import Source


def reconcile_debt_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the debts whose stated amounts do not match their invoices or non-reversed payments.

    The three tables are unioned and aggregated once, which avoids a potentially skewed join.
    """
    source = Source(spark, data_dir)
    invoices_df = source.staged("invoices")
    medical_items_df = zip_explode(
        invoices_df.where("origin = 'MEDICAL'"), {"item": "amount_list"}, remove="'"
    )
    unreversed_payments_df = source.staged("payments").where("rev_code IS NULL")
    amount_dfs = [
        source.staged("accounts").selectExpr(
            "debt_code", "1 AS account", "debit_amts", "paid_amts"
        ),
        invoices_df.where("origin = 'INVOICE'").select("debt_code", "invoice_amount"),
        medical_items_df.select(
            "debt_code", parse_money("item").alias("invoice_amount")
        ),
        unreversed_payments_df.select("debt_code", "payment_amount"),
    ]
    aggregations = {
        "stated_debt": ("max", "debit_amts"),
        "invoiced": ("sum", "invoice_amount"),
        "stated_paid": ("max", "paid_amts"),
        "received": ("sum", "payment_amount"),
    }
    return (
        union_all(amount_dfs)
        .where("debt_code IS NOT NULL")
        .groupBy("debt_code")
        .agg(expr("count(account) > 0 AS has_account"), *control_totals(aggregations))
        .where("stated_debt != invoiced OR stated_paid != received")
    )
