"""Build steps for the account table and its child tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    isnull,
    lit,
    upper,
)

from carryover.codes.clients import resolve_clients
from carryover.codes.domains import with_label_id
from carryover.codes.users import with_user
from carryover.functions.dates import parse_mixed_date
from carryover.model.build import (
    CROSSWALK,
    DEBT_KEY,
    OWNER_COLUMNS,
    Build,
    Output,
    after,
    create_single_load_build,
)
from carryover.operators.conform import union_all
from carryover.operators.joins import (
    select_best_match,
    find_missing_rows,
    lookup,
    aggregate_per_key,
    hint_shuffle_join,
    update_from,
)
from carryover.operators.ordering import assign_ids
from carryover.operators.reshape import zip_explode
from carryover.scratch import discarding_intermediates
from carryover.settings import DEFAULTS, Settings
from carryover.sources.source import Source
from carryover.sources.target import Target
from carryover.sources.warehouse import Warehouse

_ACCOUNT_CODE_COLUMNS = ("ma_status", "worktype", "reason_closed", "operator")


def _account_order() -> list[Column]:
    return [
        asc_nulls_last("client_code"),
        desc_nulls_last("last_pay"),
        asc_nulls_last("debt_code"),
    ]


def accounts(build: Build) -> list[Output]:
    """Build one account per retained row and a crosswalk from each debt to its first account.

    Each account belongs to its client's entity. It retains that entity's workflow and its own
    legacy result and status lists for downstream steps. Codes are resolved after ID assignment,
    which scans its input twice.
    """
    codes, settings = build.codes, build.settings
    retained = build.kept_accounts().selectExpr(
        *DEBT_KEY,
        "client_code",
        "account_no",
        "debit_amts AS total_principal",
        "paid_amts AS total_payment",
        "date_time_entered AS date_of_debt",
        "date_of_debt AS recovery_start",
        "closed_at AS close_date",
        "last_pay",
        "result_code",
        "result_date",
        "status_history",
        "status_times",
        *_ACCOUNT_CODE_COLUMNS,
    )
    with_ids = build.number(
        retained, "account", _account_order(), _ACCOUNT_CODE_COLUMNS
    )
    staged_clients = build.source.staged("accounts", "client_code", "client_group")
    entities = resolve_clients(staged_clients, codes).where("resolved")
    # Safe to broadcast: every resolved client is an entity in the size-checked codebook.
    df = with_ids.join(broadcast(entities), "client_code", "left")
    df = codes.resolve(df, "ma_status", "account_status", "status_id")
    df = codes.look_up(df, "worktype", "product", "product_id")
    df = with_label_id(
        df, codes, "reason_closed", "closure_reason", "closure_reason_id"
    )
    resolved = with_user(df, codes, settings).selectExpr(
        *[name for name in with_ids.columns if name not in _ACCOUNT_CODE_COLUMNS],
        f"coalesce(status_id, {settings.creation_status_id}) AS status_id",
        "entity_id",
        "workflow_id",
        "product_id",
        "closure_reason_id",
        "user_id AS manager_id",
    )
    by_debt = with_ids.where("debt_code IS NOT NULL").groupBy(*DEBT_KEY)
    crosswalk = by_debt.agg(F.min("account_id").alias("account_id"))
    return [Output("account", resolved), Output(CROSSWALK, crosswalk)]


@after(accounts)
def workflow_lines(build: Build) -> list[Output]:
    """Create each account's initial workflow line from its client entity's default workflow."""
    with_entity = build.table("account").where("entity_id IS NOT NULL")
    lines = with_entity.select(*OWNER_COLUMNS, "entity_id", "workflow_id", "status_id")
    return [Output("workflow_line", build.number_by_account(lines, "workflow_line"))]


@after(workflow_lines)
def status_history(build: Build) -> list[Output]:
    """Explode each account's status list into changes linked to its latest workflow line."""
    max_line_id = F.max("workflow_line_id").alias("workflow_line_id")
    lines = hint_shuffle_join(
        build.table("workflow_line").groupBy("account_id").agg(max_line_id)
    )
    df = (
        build.table("account")
        .where("debt_code IS NOT NULL")
        .join(lines, "account_id", "left")
    )
    exploded = zip_explode(
        df.drop("status_id"), {"status": "status_history", "time": "status_times"}
    )
    history = build.codes.look_up(
        exploded, "status", "account_status", "status_id"
    ).select(
        *OWNER_COLUMNS,
        "workflow_line_id",
        "position",
        coalesce("status_id", lit(build.settings.creation_status_id)).alias(
            "status_id"
        ),
        parse_mixed_date("time").alias("changed_at"),
    )
    return [Output("status_history", history)]


@after(accounts)
def account_outcomes(build: Build) -> list[Output]:
    """Build a one-second work record per account, plus an outcome and entry for mapped results."""
    timestamped = build.table("account").withColumn("closed_at", build.now)
    with_ids = build.number_by_account(timestamped, "work_record")
    matched = lookup(
        with_ids,
        [upper("result_code")],
        {
            key: (outcome.label_id, outcome.label, outcome.description)
            for key, outcome in build.codes.by_text("outcome").items()
        },
        "outcome_id bigint, outcome string, meaning string",
    ).where("outcome_id IS NOT NULL")
    work_records = with_ids.selectExpr(
        "work_record_id",
        *OWNER_COLUMNS,
        "closed_at - INTERVAL 1 SECOND AS opened_at",
        "closed_at",
    )
    entries = matched.withColumn(
        "entry_type_id", build.codes.label_id("entry_type", "Result")
    )
    entries = entries.selectExpr(
        *OWNER_COLUMNS,
        "'result' AS entry_kind",
        "entry_type_id",
        "concat('Result: ', outcome, ' - ', coalesce(meaning, '')) AS entry",
        "result_date AS entry_date",
        f"{build.settings.default_user_id}L AS user_id",
    )
    return [
        Output("work_record", work_records),
        Output(
            "work_outcome",
            matched.select("work_record_id", *OWNER_COLUMNS, "outcome_id"),
        ),
        Output("entry", build.number_by_account(entries, "entry")),
    ]


@after(accounts)
def treatment_plans(build: Build) -> list[Output]:
    """Build one plan header per debt and one line per collection step.

    The header comes from the debt's account row with the highest ``next_step_no``.
    """
    priority_order = [
        isnull("next_step_no"),
        expr("-CAST(next_step_no AS bigint)"),
        isnull("current_treatment"),
        "current_treatment",
    ]
    df = build.migrated_accounts().select(
        *OWNER_COLUMNS, "current_treatment", "next_step_no"
    )
    headers = build.number(
        select_best_match(df, DEBT_KEY, priority_order), "treatment_plan", DEBT_KEY
    )
    plans = hint_shuffle_join(headers.select(*OWNER_COLUMNS, "treatment_plan_id"))
    steps = build.events("TREATMENT").join(plans, list(DEBT_KEY))
    lines = steps.selectExpr(
        "treatment_plan_id",
        *OWNER_COLUMNS,
        "event_time AS treatment_date",
        "step",
        "code",
        "result",
    )
    return [Output("treatment_plan", headers), Output("treatment_line", lines)]


@after(accounts)
def account_names_and_contacts(build: Build) -> list[Output]:
    """Update each account with its first contact's name and its latest contact time."""
    org_name_sql = (
        "coalesce(last_name, '')" if build.settings.name_after_organisation else "''"
    )
    parties = (
        build.staged("parties")
        .where("origin IN ('DEBTOR', 'RELATED')")
        .selectExpr(
            *DEBT_KEY,
            "origin",
            "party_code",
            f"""IF(origin = 'DEBTOR' AND coalesce(abn, acn) IS NOT NULL, {org_name_sql},
            concat_ws('', first_name || ' ', last_name)) AS name""",
        )
    )
    names = select_best_match(
        parties, DEBT_KEY, ["origin", "party_code", "name"]
    ).select(*DEBT_KEY, "name")
    last_contacts = aggregate_per_key(
        build.events("CONTACT"), DEBT_KEY, F.max("event_time").alias("latest")
    )
    df = build.table("account")
    updated = update_from(
        df, hint_shuffle_join(names), DEBT_KEY, {"account_name": col("name")}
    )
    updated = update_from(
        updated,
        hint_shuffle_join(last_contacts),
        DEBT_KEY,
        {"last_contact": col("latest")},
    )
    return [Output("account", updated, updates=True)]


def build_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the retained accounts with their status, product, closure reason and manager."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        accounts
    )
    return build.table("account").select(
        "debt_code",
        "client_code",
        "account_no",
        "status_id",
        "product_id",
        "closure_reason_id",
        "manager_id",
        "total_principal",
        "total_payment",
        "date_of_debt",
        "recovery_start",
        "close_date",
    )


@discarding_intermediates()
def assign_account_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the IDs that retained accounts would receive, starting after the target's max ID."""
    source = Source(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    retained = source.flagged_accounts(settings).where("kept")
    df = retained.select("client_code", "last_pay", "debt_code")
    first_id = Target(source, warehouse).extent().next_id
    with_ids = assign_ids(df, "account_id", _account_order(), first_id)
    return warehouse.publish("account_crosswalk", with_ids)


def build_workflow_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the first workflow line of every account whose client has an entity."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        workflow_lines
    )
    return build.table("workflow_line").select(
        "debt_code", "entity_id", "workflow_id", "status_id"
    )


def build_status_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish each account's status change history."""
    build = create_single_load_build(spark, data_dir, output_dir, settings)
    history = build.run(status_history).table("status_history")
    return history.select("debt_code", "position", "status_id", "changed_at")


def build_account_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish work records; return those with a debt code, with their outcome and result entry."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        account_outcomes
    )
    outcomes = build.table("work_outcome").select("account_id", "outcome_id")
    entries = build.table("entry").where("entry_kind = 'result'")
    return (
        build.table("work_record")
        .where("debt_code IS NOT NULL")
        .join(outcomes, "account_id", "left")
        .join(entries.select("account_id", "entry", "entry_date"), "account_id", "left")
        .select(
            "debt_code", "opened_at", "closed_at", "outcome_id", "entry", "entry_date"
        )
    )


def build_treatment_plans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish treatment headers and lines, and return the headers left-joined to their lines."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        treatment_plans
    )
    line_columns = ("treatment_date", "step", "code", "result")
    headers = build.table("treatment_plan")
    join_key = ["treatment_plan_id"]
    lines = build.table("treatment_line").select(*join_key, *line_columns)
    # Avoid a single left join: Spark cannot split a skewed header's lines on its right side.
    with_lines = lines.join(headers, join_key).withColumn("has_line", lit(True))
    without_lines = find_missing_rows(headers, lines, join_key).withColumn(
        "has_line", lit(False)
    )
    plans = union_all([with_lines, without_lines])
    return plans.select(
        "debt_code", "current_treatment", "next_step_no", "has_line", *line_columns
    )


def finalize_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Set the name and last contact time on this load's accounts, and return them per debt."""
    build = create_single_load_build(spark, data_dir, output_dir, settings)
    finalized = build.run(account_names_and_contacts).table("account")
    debts = finalized.where("debt_code IS NOT NULL")
    return debts.select("debt_code", "account_name", "last_contact").distinct()
