"""Build steps for settlement deals and payment plans, with their instalments and reminders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from carryover.codes.domains import with_label_id
from carryover.functions.text import isin_ignore_case
from carryover.model.accounts import accounts
from carryover.model.build import (
    OWNER_COLUMNS,
    Build,
    Output,
    after,
    create_single_load_build,
)
from carryover.model.lists import explode_typed_items
from carryover.operators.reshape import unpivot_roles
from carryover.settings import DEFAULTS, Settings

# IDs for arrangement statuses, reminder methods, and the payment method assigned to every deal.
RUNNING, PAID, FAILED = 1, 2, 4
BY_SMS, BY_EMAIL = 1, 2
DEAL_METHOD_ID = 1

_ARRANGEMENT_COLUMNS = ("arrangement_id", *OWNER_COLUMNS, "origin", "arrangement_date")


@after(accounts)
def arrangements(build: Build) -> list[Output]:
    """Build one arrangement per deal or plan, keeping its legacy schedule and reminder settings."""
    codes = build.codes
    df = build.migrated(
        build.staged("arrangements").where("origin IN ('DEAL', 'PLAN')")
    )
    df = with_label_id(df, codes, "arrangement_type", "arrangement_type", "type_id")
    df = with_label_id(df, codes, "payment_method", "payment_method", "method_id")
    df = with_label_id(df, codes, "frequency", "frequency", "frequency_id")
    is_deal = col("origin") == "DEAL"
    due_date = expr("CAST(IF(origin = 'DEAL', due_date, last_instal_date) AS date)")
    today = build.now.cast("date")
    is_failed = (
        due_date < today
        if build.settings.fail_overdue_arrangements
        else due_date > today
    )
    deal_overrides = {
        "type_id": codes.label_id("arrangement_type", "Deal"),
        "method_id": DEAL_METHOD_ID,
        "frequency_id": None,
    }
    status = (
        when(expr("amount <= total_paid"), PAID)
        .when(is_failed, FAILED)
        .otherwise(RUNNING)
    )
    projected = df.select(
        *_ARRANGEMENT_COLUMNS[1:],
        "amount",
        "total_paid",
        status.alias("status_id"),
        *[
            when(is_deal, value).otherwise(col(c)).alias(c)
            for c, value in deal_overrides.items()
        ],
        "no_instalments",
        "first_instal_date",
        "last_instal_date",
        "instalment_dates",
        "instalment_amounts",
        isin_ignore_case("sms_reminder", "Y").alias("sms_reminder"),
        "sms_mobile",
        isin_ignore_case("email_reminder", "Y").alias("email_reminder"),
        "email_address",
    )
    with_ids = build.number(projected, "arrangement", ["debt_code", "arrangement_date"])
    return [Output("arrangement", with_ids)]


@after(arrangements)
def instalments(build: Build) -> list[Output]:
    """Explode each arrangement's amount list into one instalment per item.

    The target system expects ``total_due_to_date`` to repeat the amount; it is not a running total.
    """
    exploded, issues = explode_typed_items(
        build.table("arrangement").where("instalment_dates IS NOT NULL"),
        amounts={"amount": "instalment_amounts"},
        days={"due_date": "instalment_dates"},
    )
    schedule = exploded.selectExpr(
        *_ARRANGEMENT_COLUMNS,
        "position",
        "amount",
        "due_date",
        "amount AS total_due_to_date",
    )
    return [Output("instalment", schedule), issues]


@after(arrangements)
def reminders(build: Build) -> list[Output]:
    """Build one reminder per arrangement and enabled method (SMS or email)."""
    methods = [
        {"method_id": BY_SMS, "wanted": col("sms_reminder"), "to": col("sms_mobile")},
        {
            "method_id": BY_EMAIL,
            "wanted": col("email_reminder"),
            "to": col("email_address"),
        },
    ]
    enabled = unpivot_roles(
        build.table("arrangement"), _ARRANGEMENT_COLUMNS, methods
    ).where("wanted")
    return [
        Output(
            "reminder", enabled.drop("wanted").withColumnRenamed("to", "destination")
        )
    ]


def build_arrangements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the deals and plans of retained debts with type, method, frequency and status."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        arrangements
    )
    return build.table("arrangement").select(
        "debt_code",
        "origin",
        "arrangement_date",
        "amount",
        "total_paid",
        "status_id",
        "type_id",
        "method_id",
        "frequency_id",
    )


def build_instalments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the instalment schedule of every arrangement."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        instalments
    )
    return build.table("instalment").select(
        "debt_code",
        "origin",
        "arrangement_date",
        "position",
        "amount",
        "due_date",
        "total_due_to_date",
    )


def build_reminders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the reminder settings of arrangements."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        reminders
    )
    return build.table("reminder").select(
        "debt_code", "origin", "arrangement_date", "method_id", "destination"
    )
