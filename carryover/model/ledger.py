"""Ledger tables: principals, invoices, costs, payments, allocations and account balances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, substring, upper, when

from carryover.codes.charges import (
    charges,
    get_cost_types,
    join_cost_types,
    find_undecided_charges,
)
from carryover.codes.users import with_user
from carryover.functions.literals import null_safe_isin
from carryover.functions.numbers import MONEY, MONEY_TOTAL, money_total
from carryover.functions.text import clean_reference, isin_ignore_case
from carryover.model.accounts import accounts
from carryover.model.build import (
    DEBT_KEY,
    OWNER_COLUMNS,
    Build,
    Output,
    after,
    create_single_load_build,
)
from carryover.model.lists import explode_typed_items
from carryover.operators.aggregate import merge_duplicates, require_equal_totals
from carryover.operators.conform import union_all
from carryover.operators.joins import aggregate_per_key, resolve_keys, hint_shuffle_join
from carryover.operators.reshape import unpivot_roles
from carryover.runtime import collect_bookkeeping, create_local_df
from carryover.settings import DEFAULTS, Settings

# Payment recipient IDs and allocation type IDs.
TO_TRUST, TO_CLIENT = 1, 2
PRINCIPAL, COST, OVERPAYMENT = 1, 2, 4

# Length of the invoice number prefix the target system uses to match payments to invoices.
REFERENCE_WIDTH = 30


@after(accounts)
def principals(build: Build) -> list[Output]:
    """Build one principal per standard invoice and per item in a medical row's parallel lists."""
    invoices = build.migrated(build.staged("invoices"))
    common_columns = (*OWNER_COLUMNS, "origin", "description")
    standard_df = invoices.where("origin = 'INVOICE'").selectExpr(
        *common_columns,
        "invoice_number AS reference",
        "invoice_date AS transaction_date",
        "invoice_amount AS amount",
        "coalesce(total_paid_amount, 0) AS paid",
        "coalesce(outstanding, 0) AS balance",
    )
    medical_df, issues = explode_typed_items(
        invoices.where("origin = 'MEDICAL' AND date_list IS NOT NULL"),
        amounts={
            "amount": "amount_list",
            "paid": "paid_list",
            "balance": "balance_list",
        },
        days={"transaction_date": "date_list"},
        texts={"reference": "number_list"},
    )
    combined_df = union_all(
        [standard_df, medical_df.select(*standard_df.columns, "position")]
    )
    rows = combined_df.withColumn("reference", clean_reference("reference"))
    sort_columns = ["debt_code", "origin", "transaction_date", "position"]
    return [Output("principal", build.number(rows, "principal", sort_columns)), issues]


@after(accounts)
def statement_invoices(build: Build) -> list[Output]:
    """Build one invoice per client statement line. The total is null, as the extract has none."""
    lines = build.migrated(
        build.staged("invoices").where("origin = 'STATEMENT'")
    ).selectExpr(
        *OWNER_COLUMNS,
        "client_code",
        "description",
        "invoice_date AS issue_date",
        "tran_key AS invoice_ref",
        f"CAST(NULL AS {MONEY}) AS invoice_total",
        "false AS reversed",
    )
    return [Output("invoice", lines)]


def _filter_charged_costs(build: Build, rows: DataFrame) -> DataFrame:
    """Return all charges except those whose code is excluded by a ``not_cost`` rule."""
    return charges(rows, *DEBT_KEY).where(
        ~null_safe_isin("cost_code", build.codes.first_rules("not_cost"))
    )


@after(accounts)
def costs(build: Build) -> list[Output]:
    """Build one cost per charge, excluding clients that have amounts on an unmapped cost code."""
    staged_df = build.staged("costs")
    cost_types = get_cost_types(build.codes)
    unmapped_df = find_undecided_charges(staged_df, build.codes)
    unmapped_rows = collect_bookkeeping(unmapped_df, "undecided charges")
    valid_df = staged_df.where(
        ~null_safe_isin("client_code", {row.client_code for row in unmapped_rows})
    )
    typed_costs = join_cost_types(valid_df, cost_types, *DEBT_KEY, "client_code")
    cost_dates = aggregate_per_key(
        build.staged("accounts"), DEBT_KEY, F.min("date_of_debt").alias("cost_date")
    )
    dated_costs = build.migrated(typed_costs).join(
        hint_shuffle_join(cost_dates), list(DEBT_KEY)
    )
    unmapped_report = create_local_df(
        build.source.spark, unmapped_rows, unmapped_df.schema.toDDL()
    )

    def validate_totals(written_df: DataFrame) -> None:
        reconciliation_exprs = ("load_id", "1 AS charges", "amount")
        expected_df = _filter_charged_costs(build, valid_df).selectExpr(
            *reconciliation_exprs
        )
        require_equal_totals(
            "staged costs", expected_df, written_df.selectExpr(*reconciliation_exprs)
        )

    return [
        Output("undecided_charge", build.with_load(unmapped_report)),
        Output("staged_cost", typed_costs, check=validate_totals),
        Output("cost", build.number(dated_costs, "cost", ["debt_code", "cost_code"])),
    ]


@after(accounts)
def bank_transactions(build: Build) -> list[Output]:
    """Derive bank transactions from payments, deduplicating after resolving the payment method."""
    rows = build.migrated(build.staged("payments"))
    projected_df = build.codes.resolve(
        rows, "payment_method", "payment_method", "method_id"
    ).selectExpr(
        "load_id",
        "client_code",
        "transaction_no",
        "coalesce(payment_amount, 0) AS amount",
        "description",
        "effective_date AS transaction_date",
        "date_time_entered AS created_at",
        "method_id",
    )
    transactions = build.number(
        merge_duplicates(projected_df), "bank_transaction", ["created_at"]
    )
    return [Output("bank_transaction", transactions)]


def _get_banked_payments(build: Build) -> DataFrame:
    """Return payments with a transaction number; the rest have no bank transaction and are not migrated."""
    return build.migrated(build.staged("payments").where("transaction_no IS NOT NULL"))


@after(bank_transactions)
def payments(build: Build) -> list[Output]:
    """Deduplicate payments and link each to one bank transaction by load and transaction number."""
    recipient_id = when(isin_ignore_case("payment_code", "PAYD"), TO_CLIENT).otherwise(
        TO_TRUST
    )
    projected_df = with_user(
        _get_banked_payments(build), build.codes, build.settings
    ).select(
        *OWNER_COLUMNS,
        "zid",
        "transaction_no",
        col("payment_amount").alias("amount"),
        col("comm_amt").alias("commission"),
        col("date_time_entered").alias("payment_date"),
        recipient_id.alias("payment_to_id"),
        isnotnull("rev_code").alias("reversed"),
        "user_id",
        clean_reference("invoice_ref").alias("invoice_ref"),
    )
    join_key = {"number": upper("transaction_no")}
    linked_df = build.link(
        merge_duplicates(projected_df),
        "bank_transaction",
        ["load_id"],
        derived=join_key,
    )
    return [Output("payment", build.number(linked_df, "payment", ["debt_code", "zid"]))]


def _invoice_key(reference: Column | str) -> Column:
    return substring(upper(clean_reference(reference)), 1, REFERENCE_WIDTH)


def _get_allocation_targets(build: Build) -> DataFrame:
    """Return the allocation targets: one principal per invoice number and one cost per debt."""
    principal_targets = build.table("principal").withColumn(
        "sought", _invoice_key("reference")
    )
    principal_targets = principal_targets.selectExpr(
        *DEBT_KEY,
        f"{PRINCIPAL} AS type_id",
        "sought",
        "sought AS allocated_to",
        "principal_id",
    )
    charges_df = charges(
        build.staged("costs"), *DEBT_KEY, only=build.codes.first_rules("cost_type")
    )
    min_cost_codes = charges_df.groupBy(*DEBT_KEY).agg(
        F.min("cost_code").alias("cost_code")
    )
    cost_targets = build.link(
        min_cost_codes, "cost", [*DEBT_KEY, "cost_code"]
    ).selectExpr(
        *DEBT_KEY,
        f"{COST} AS type_id",
        "'' AS sought",
        "cost_code AS allocated_to",
        "cost_id",
    )
    min_exprs = [
        F.min(name).alias(name) for name in ("allocated_to", "principal_id", "cost_id")
    ]
    return aggregate_per_key(
        union_all([principal_targets, cost_targets]),
        [*DEBT_KEY, "type_id", "sought"],
        *min_exprs,
    )


@after(principals, costs, payments)
def allocations(build: Build) -> list[Output]:
    """Allocate each non-zero payment component at most once to avoid double counting."""
    amount_columns = ("allocated_principal", "allocated_cost", "allocated_overpayment")
    payment_key = {"payment": expr("struct(zid, upper(transaction_no) AS number)")}
    deduplicated_df = (
        _get_banked_payments(build)
        .withColumns({**payment_key, "invoice": _invoice_key("invoice_ref")})
        .select(*OWNER_COLUMNS, "payment", "invoice", *amount_columns)
        .distinct()
    )
    published_payments = hint_shuffle_join(
        build.table("payment").withColumns(payment_key)
    )
    linked_df = resolve_keys(
        deduplicated_df, published_payments, [*DEBT_KEY, "payment"], "payment_id"
    )
    component_mappings = [
        {
            "type_id": PRINCIPAL,
            "amount": col("allocated_principal"),
            "sought": col("invoice"),
        },
        {"type_id": COST, "amount": col("allocated_cost"), "sought": ""},
        {"type_id": OVERPAYMENT, "amount": col("allocated_overpayment"), "sought": ""},
    ]
    allocations_df = (
        unpivot_roles(
            linked_df, [*OWNER_COLUMNS, "payment_id", "payment.zid"], component_mappings
        )
        .where("amount != 0")
        .join(
            hint_shuffle_join(_get_allocation_targets(build)),
            [*DEBT_KEY, "type_id", "sought"],
            "left",
        )
        .where(f"allocated_to IS NOT NULL OR type_id = {OVERPAYMENT}")
    )
    return [Output("allocation", allocations_df.drop("sought"))]


@after(allocations)
def account_totals(build: Build) -> list[Output]:
    """Compute each account's totals and balance from its ledger, alongside the legacy totals.

    Reversed payments are excluded. Overpayments are refundable, so they do not reduce the balance.
    If a debt's charges were withheld because its client has amounts on an unmapped cost code, it
    is flagged ``costs_withheld``, and its cost and balance are null rather than understated.
    """
    unreversed_payments = build.table("payment").where("NOT reversed")
    overpayments = build.table("allocation").where(f"type_id = {OVERPAYMENT}")
    ledger = {
        "total_principal": build.table("principal"),
        "total_cost": build.table("cost"),
        "total_payment": unreversed_payments,
        "total_overpayment": overpayments.join(
            hint_shuffle_join(unreversed_payments), "payment_id", "left_semi"
        ),
    }
    legacy_columns = {
        "stated_principal": col("total_principal"),
        "stated_payment": col("total_payment"),
    }
    legacy_totals = (
        build.table("account")
        .withColumns(legacy_columns)
        .select(*OWNER_COLUMNS, *legacy_columns)
    )
    postings = [
        rows.selectExpr(*OWNER_COLUMNS, f"amount AS {name}")
        for name, rows in ledger.items()
    ]
    aggregations = [
        money_total(name).alias(name) for name in (*ledger, *legacy_columns)
    ]
    balance = expr("total_principal + total_cost - total_payment + total_overpayment")
    withheld_costs = build.staged("costs").join(
        build.table("undecided_charge"), "client_code", "semi"
    )
    totals = (
        union_all(
            [
                legacy_totals,
                *postings,
                build.migrated(_filter_charged_costs(build, withheld_costs)),
            ]
        )
        .groupBy(*OWNER_COLUMNS)
        .agg(*aggregations, expr("count(cost_code) > 0 AS costs_withheld"))
        .withColumn("total_cost", expr("IF(costs_withheld, NULL, total_cost)"))
    )
    return [
        Output("account_total", totals.withColumn("balance", balance.cast(MONEY_TOTAL)))
    ]


def build_principals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the principals of standard and medical invoices."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        principals
    )
    return build.table("principal").select(
        "debt_code",
        "origin",
        "position",
        "reference",
        "description",
        "transaction_date",
        "amount",
        "paid",
        "balance",
    )


def build_statement_invoices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the statement lines of retained debts as invoices on their new accounts."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        statement_invoices
    )
    return build.table("invoice").select(
        "debt_code",
        "client_code",
        "description",
        "issue_date",
        "invoice_ref",
        "invoice_total",
        "reversed",
    )


def migrate_costs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish costs with their types. ``undecided_charge`` records why a client was excluded."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(costs)
    return build.table("cost").select(
        "client_code",
        "debt_code",
        "cost_code",
        "amount",
        "cost_type_id",
        "master_cost_id",
        "cost_date",
    )


def build_bank_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the bank transactions of retained debts."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        bank_transactions
    )
    return build.table("bank_transaction").select(
        "client_code",
        "transaction_no",
        "amount",
        "description",
        "transaction_date",
        "created_at",
        "method_id",
    )


def build_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the payments of retained debts, linked to their bank transactions."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        payments
    )
    return build.table("payment").select(
        "debt_code",
        "zid",
        "transaction_no",
        "amount",
        "commission",
        "payment_date",
        "payment_to_id",
        "reversed",
        "user_id",
        "invoice_ref",
    )


def build_allocations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the ledger tables and return each payment's allocations."""
    build = create_single_load_build(spark, data_dir, output_dir, settings)
    build.run([principals, costs, bank_transactions], allocations)
    return build.table("allocation").select(
        "debt_code", "zid", "type_id", "amount", "allocated_to"
    )


def recalculate_account_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish accounts, their ledger tables and the account totals recalculated from the ledger.

    The balance is null for accounts with withheld costs; see ``undecided_charge`` for the reasons.
    """
    build = create_single_load_build(spark, data_dir, output_dir, settings)
    build.run([principals, costs, bank_transactions], account_totals)
    return build.table("account_total").select(
        "account_id",
        "debt_code",
        "total_principal",
        "total_cost",
        "total_payment",
        "total_overpayment",
        "balance",
        "stated_principal",
        "stated_payment",
        "costs_withheld",
    )
