"""The retention rule that determines which accounts are eligible for migration.

The migration and its audits share these expressions so that they stay consistent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

from carryover.functions.dates import moment, parse_mixed_date
from carryover.operators.joins import (
    flag_matching,
    aggregate_per_key,
    hint_shuffle_join,
)
from carryover.settings import Settings

_ACCOUNT_CLAUSES = ("still_open", "closed_recently", "recent_last_pay")
RETENTION_CLAUSES = (*_ACCOUNT_CLAUSES, "recent_payment")


def _with_account_clause_flags(accounts: DataFrame, settings: Settings) -> DataFrame:
    closed_cutoff = moment(settings.as_of, settings.closed_months)
    payment_cutoff = moment(settings.as_of, settings.payment_months)
    return accounts.withColumn("closed_at", parse_mixed_date("closed")).withColumns(
        {
            "still_open": isnull("closed_at"),
            "closed_recently": coalesce(col("closed_at") > closed_cutoff, lit(False)),
            "recent_last_pay": coalesce(
                col("last_pay_date") > payment_cutoff, lit(False)
            ),
        }
    )


def _filter_recent_payments(payments: DataFrame, settings: Settings) -> DataFrame:
    payment_cutoff = moment(settings.as_of, settings.payment_months)
    return payments.where(col("date_time_entered") > payment_cutoff)


def with_retention_flags(
    accounts: DataFrame,
    payments: DataFrame,
    settings: Settings,
    debt_key: Sequence[str] = ("debt_code",),
) -> DataFrame:
    """Add ``closed_at``, one flag per retention clause, and ``kept``, true if any clause is met.

    An account with an unparseable close date is treated as open. Flags are never null, so negating
    one selects all remaining rows, including those where the comparison evaluated to null.
    """
    account_flags = _with_account_clause_flags(accounts, settings)
    flagged_df = flag_matching(
        account_flags,
        hint_shuffle_join(_filter_recent_payments(payments, settings)),
        debt_key,
        "recent_payment",
    )
    return flagged_df.withColumn("kept", expr(" OR ".join(RETENTION_CLAUSES)))


def compute_debt_retention(
    accounts: DataFrame,
    payments: DataFrame,
    settings: Settings,
    debt_key: Sequence[str] = ("debt_code",),
) -> DataFrame:
    """Return one row per debt in ``accounts``, with ``kept`` true if any of its rows is retained.

    Accounts and recent payments are unioned and aggregated once, saving a shuffle over a join.
    """
    account_flags = _with_account_clause_flags(accounts, settings).selectExpr(
        *debt_key, "true AS has_account", f"{' OR '.join(_ACCOUNT_CLAUSES)} AS kept"
    )
    payment_flags = _filter_recent_payments(payments, settings).selectExpr(
        *debt_key, "false AS has_account", "true AS kept"
    )
    all_flags = account_flags.union(payment_flags).where("debt_code IS NOT NULL")
    debts = aggregate_per_key(
        all_flags,
        debt_key,
        F.max("has_account").alias("has_account"),
        F.max("kept").alias("kept"),
    )
    return debts.where("has_account").drop("has_account")
