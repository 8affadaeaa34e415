"""Map legacy operator codes to users in the target system."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, nvl2

from carryover.codes.codebook import Codebook, Label, index_first_by, upper
from carryover.errors import MappingError
from carryover.findings import report_findings
from carryover.operators.aggregate import weighted_counts
from carryover.operators.conform import union_all
from carryover.operators.joins import lookup
from carryover.runtime import create_local_df
from carryover.settings import DEFAULTS, Settings
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse

OPERATOR_TABLES = ("accounts", "payments", "activity", "notes")

_FINDING_SCHEMA = "finding string, operator_code string, user_name string, user_id bigint, fatal boolean"


def index_users_by_name(codes: Codebook) -> dict[str, Label]:
    """Index users by uppercase name. For duplicates, prefer active users, then the lowest id."""
    ranked_users = sorted(codes.labels("user"), key=lambda user: not user.active)
    return index_first_by(ranked_users, lambda user: upper(user.label))


def with_user(df: DataFrame, codes: Codebook, settings: Settings) -> DataFrame:
    """Add the ``user_id`` for each row's ``operator`` and the match method as ``matched_by``.

    Unlike in other domains, punctuation is significant and an alias takes precedence over a
    direct match, because legacy initials can collide with another person's user name.
    """
    users = index_users_by_name(codes)
    candidates = {name: (name, "name") for name in users}
    candidates.update(
        {c: (upper(r.label), "alias") for c, r in codes.first_rules("operator").items()}
    )
    user_mapping = {
        code: (users[name].label_id, matched_by)
        for code, (name, matched_by) in candidates.items()
        if name in users
    }
    mapped_df = lookup(
        df, [F.upper("operator")], user_mapping, "user_id bigint, matched_by string"
    )
    return mapped_df.fillna(
        {"user_id": settings.default_user_id, "matched_by": "default"}
    )


def rewrite_operators(df: DataFrame, codes: Codebook) -> DataFrame:
    """Replace each aliased ``operator`` with the user name from its mapping rule."""
    aliases = {
        code: (True, rule.label) for code, rule in codes.first_rules("operator").items()
    }
    mapped_df = lookup(
        df, [F.upper("operator")], aliases, "_aliased boolean, _name string"
    )
    rewritten_df = mapped_df.withColumn(
        "operator", nvl2("_aliased", "_name", "operator")
    )
    return rewritten_df.drop("_aliased", "_name")


def count_operator_rows(source: Source) -> DataFrame:
    """Return the ``row_count`` per ``source_table`` and uppercase ``operator``."""
    return (
        union_all(source.counted(table, "operator") for table in OPERATOR_TABLES)
        .groupBy(
            col("table_name").alias("source_table"),
            F.upper("operator").alias("operator"),
        )
        .agg(*weighted_counts("row_count", {"row_count": "operator IS NOT NULL"}))
        .where("row_count > 0")
    )


def iter_operator_findings(codes: Codebook) -> Iterator[tuple]:
    """Yield findings for aliases to unknown users (fatal) and duplicate user names (non-fatal)."""
    users = index_users_by_name(codes)
    for code, rule in codes.first_rules("operator").items():
        if upper(rule.label) not in users:
            yield "unknown_user", code, rule.label, None, True
    name_counts = Counter(upper(user.label) for user in codes.labels("user"))
    for name, user in users.items():
        if name_counts[name] > 1:
            yield "shared_name", None, user.label, user.label_id, False


def map_operators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List every operator code in the extracts with the user it maps to.

    Invalid aliases and duplicate user names are published as ``operator_finding``. An alias to an
    unknown user is fatal for a migration and fails the check.
    """
    source = Source(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    findings = list(iter_operator_findings(source.codes))
    warehouse.commit(
        warehouse.write(
            "operator_finding", create_local_df(spark, findings, _FINDING_SCHEMA)
        )
    )
    problems = [
        f"{code} names an unknown user" for _, code, _, _, fatal in findings if fatal
    ]
    report_findings(warehouse, "operator aliases", problems, settings, MappingError)
    return with_user(count_operator_rows(source), source.codes, settings).selectExpr(
        "source_table",
        "operator AS operator_code",
        "row_count",
        "user_id",
        "matched_by",
    )
