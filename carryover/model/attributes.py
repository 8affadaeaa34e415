"""Convert account custom fields to attribute rows using the ``attribute`` mapping rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, inline

from carryover.codes.codebook import Codebook, Label, Rule, index_first_by, upper
from carryover.functions.literals import typed_literal
from carryover.model.accounts import accounts
from carryover.model.build import (
    DEBT_KEY,
    OWNER_COLUMNS,
    Build,
    Output,
    after,
    create_single_load_build,
)
from carryover.operators.conform import flatten_struct
from carryover.operators.joins import find_missing_rows
from carryover.operators.ordering import assign_ids
from carryover.operators.reshape import unpivot_attributes
from carryover.runtime import create_local_df
from carryover.settings import DEFAULTS, Settings


def _get_rules_with_group(codebook: Codebook) -> list[tuple[Rule, Label]]:
    """Return a (rule, group) pair for each attribute rule scoped to an active group."""
    active_groups = [
        group for group in codebook.labels("attribute_group") if group.active
    ]
    groups_by_name = index_first_by(active_groups, lambda group: upper(group.label))
    rules = [
        rule
        for rule in codebook.rules("attribute")
        if upper(rule.scope) in groups_by_name
    ]
    return [(rule, groups_by_name[upper(rule.scope)]) for rule in rules]


@after(accounts)
def attribute_groups(build: Build) -> list[Output]:
    """Build one instance of each configured group per debt, plus any missing client-group links.

    Only debts are sorted and numbered. Instance ids are derived from the debt number and the group
    index, which avoids sorting about a dozen times as many rows.
    """
    configured_groups = sorted(
        {
            (group.label_id, group.label)
            for _, group in _get_rules_with_group(build.codes)
        }
    )
    groups_array = typed_literal(
        [
            {"place": index, "group_id": group_id, "group_name": name}
            for index, (group_id, name) in enumerate(configured_groups)
        ],
        "array<struct<place int, group_id bigint, group_name string>>",
    )
    accounts_df = build.migrated_accounts()
    debts_df = assign_ids(
        accounts_df.select(*OWNER_COLUMNS).distinct(), "debt_no", DEBT_KEY, first=0
    )
    first_id = build.reserve(
        "group_instance", debts_df.count() * len(configured_groups)
    )
    instance_id_sql = f"{first_id}L + debt_no * {len(configured_groups)} + place"
    instances_df = debts_df.select("*", inline(groups_array)).selectExpr(
        f"{instance_id_sql} AS group_instance_id",
        *OWNER_COLUMNS,
        "group_id",
        "group_name",
    )
    clients_df = accounts_df.select("load_id", "client_code").distinct()
    links_df = clients_df.select("*", inline(groups_array)).drop("place", "group_name")
    if build.warehouse.has("client_attribute_group"):
        existing_df = build.warehouse.read("client_attribute_group")
        links_df = find_missing_rows(links_df, existing_df, ["client_code", "group_id"])
    return [
        Output("group_instance", instances_df.drop("account_id")),
        Output(
            "account_group_instance",
            instances_df.select("group_instance_id", *OWNER_COLUMNS),
        ),
        Output("client_attribute_group", links_df),
    ]


@after(accounts)
def attribute_values(build: Build) -> list[Output]:
    """Build a typed value for each account row and rule whose custom field is populated."""
    accounts_df = build.migrated_accounts()
    if "debt_info" not in accounts_df.columns:
        return []
    attribute_lookup = build.codes.by_parent_and_text("attribute")
    resolved_rules = [
        (upper(rule.code), group.label_id, attribute.label_id)
        for rule, group in _get_rules_with_group(build.codes)
        if (attribute := attribute_lookup.get((group.label_id, upper(rule.label))))
    ]
    rules_df = create_local_df(
        build.source.spark,
        resolved_rules,
        "field string, group_id long, attribute_id long",
    )
    fields_df = unpivot_attributes(
        flatten_struct(accounts_df.select(*OWNER_COLUMNS, "debt_info"), "debt_info"),
        OWNER_COLUMNS,
    )
    values_df = fields_df.withColumn("field", F.upper("field")).join(
        broadcast(rules_df), "field"
    )
    return [Output("attribute_value", values_df.drop("field"))]


def build_attribute_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish one instance of each configured attribute group for every retained debt."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        attribute_groups
    )
    return build.table("group_instance").select("debt_code", "group_id", "group_name")


def build_attribute_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the custom fields of retained accounts as attribute values."""
    build = create_single_load_build(spark, data_dir, output_dir, settings)
    build = replace(build, source=build.source.with_custom_fields()).run(
        attribute_values
    )
    return build.table("attribute_value").select(
        "debt_code",
        "group_id",
        "attribute_id",
        "value_string",
        "value_int",
        "value_decimal",
        "value_time",
    )
