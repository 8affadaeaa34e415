"""Build complaints, each with an account link, an initial history row and up to three issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, upper

from carryover.codes.codebook import Codebook, extract_label_ids
from carryover.codes.domains import with_label_id
from carryover.functions.text import classify_by_keyword
from carryover.model.accounts import accounts
from carryover.model.build import (
    OWNER_COLUMNS,
    Build,
    Output,
    after,
    create_single_load_build,
)
from carryover.operators.joins import lookup
from carryover.operators.reshape import unpivot_roles
from carryover.settings import DEFAULTS, Settings

# Maps keywords in a legacy complaint status to outcomes, highest precedence first.
OUTCOME_RULES = (("CLS", "Completed"), ("CLOSED", "Completed"), ("HOLD", "Pending"))
NO_CALLBACK = "No call back required"
OTHER_METHOD = "Other"

_POSITIONS = (1, 2, 3)
_ISSUE_COLUMNS = [
    f"{kind}_{position}" for position in _POSITIONS for kind in ("issue", "sub_issue")
]


@after(accounts)
def complaints(build: Build) -> list[Output]:
    """Build one complaint per row with a complainant. Flags are null when unknown."""
    codebook = build.codes
    events_df = build.migrated(build.events("COMPLAINT").where("source IS NOT NULL"))
    events_df = with_label_id(
        events_df, codebook, "source", "complainant", "complainant_id"
    )
    events_df = codebook.resolve(events_df, "issue_1", "complaint_root", "root_id")
    events_df = codebook.look_up(
        events_df, "received_via", "complaint_method", "method_id"
    )
    events_df = codebook.look_up(
        events_df, "priority", "complaint_priority", "priority_id"
    )
    transformed_df = events_df.withColumns(
        {
            "method_id": coalesce(
                "method_id", codebook.label_id("complaint_method", OTHER_METHOD)
            ),
            "outcome": classify_by_keyword("status", OUTCOME_RULES),
        }
    ).selectExpr(
        *OWNER_COLUMNS,
        "zid",
        "event_time AS received_at",
        "details",
        "complainant_id",
        "method_id",
        "root_id",
        "priority_id",
        "outcome <=> 'Completed' AS resolved",
        "IF(outcome = 'Completed', status_date, NULL) AS resolved_at",
        "outcome",
        f"upper(callback) != '{NO_CALLBACK.upper()}' AS callback",
        "CASE upper(impact) WHEN 'YES' THEN true WHEN 'NO' THEN false END AS impact",
        *_ISSUE_COLUMNS,
    )
    complaints_df = build.number(
        transformed_df, "complaint", ["debt_code", "received_at", "zid"]
    )
    history_df = complaints_df.selectExpr(
        "complaint_id",
        *OWNER_COLUMNS,
        "outcome",
        "coalesce(resolved_at, received_at) AS changed_at",
    )
    return [
        Output("complaint", complaints_df.drop(*_ISSUE_COLUMNS)),
        Output(
            "account_complaint", complaints_df.select("complaint_id", *OWNER_COLUMNS)
        ),
        Output("complaint_history", history_df),
        Output("complaint_issue", _resolve_issues(complaints_df, codebook)),
    ]


def _resolve_issues(complaints_df: DataFrame, codebook: Codebook) -> DataFrame:
    """Unpivot complaint issues and resolve their root cause and sub-issue ids.

    Sub-issue names are not unique across root causes, so the lookup key includes ``root_id``.
    """
    issue_mappings = [
        {"position": n, "issue": col(f"issue_{n}"), "sub_issue": col(f"sub_issue_{n}")}
        for n in _POSITIONS
    ]
    keyed_df = complaints_df.where("zid IS NOT NULL")
    issues_df = unpivot_roles(
        keyed_df, ["complaint_id", *OWNER_COLUMNS, "zid"], issue_mappings
    )
    resolved_df = codebook.resolve(issues_df, "issue", "complaint_root", "root_id")
    matched_df = resolved_df.where("root_id IS NOT NULL")
    sub_issue_ids = extract_label_ids(
        codebook.by_parent_and_text("complaint_sub_issue")
    )
    return (
        lookup(
            matched_df,
            [col("root_id"), upper("sub_issue")],
            sub_issue_ids,
            "sub_issue_id bigint",
        )
        .groupBy(*OWNER_COLUMNS, "zid", "position", "root_id", "sub_issue_id")
        .agg(F.min("complaint_id").alias("complaint_id"))
    )


def build_complaints(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish complaints for retained debts, with their lookup ids and resolution status."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        complaints
    )
    return build.table("complaint").select(
        "debt_code",
        "zid",
        "received_at",
        "details",
        "complainant_id",
        "method_id",
        "root_id",
        "priority_id",
        "resolved",
        "resolved_at",
        "outcome",
        "callback",
        "impact",
    )


def build_complaint_issues(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish complaints and return their issues by position."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        complaints
    )
    issues_df = build.table("complaint_issue")
    return issues_df.select("debt_code", "zid", "position", "root_id", "sub_issue_id")
