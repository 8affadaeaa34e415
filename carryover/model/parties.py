"""Contacts and account links for debtors, their representatives and related parties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from carryover.codes.domains import with_label_id
from carryover.functions.dates import parse_mixed_date
from carryover.functions.text import isin_ignore_case
from carryover.model.accounts import accounts
from carryover.model.build import (
    OWNER_COLUMNS,
    PARTY_KEY,
    Build,
    Output,
    after,
    create_single_load_build,
)
from carryover.operators.aggregate import merge_duplicates
from carryover.operators.joins import select_best_match, hint_shuffle_join, update_from
from carryover.settings import DEFAULTS, Settings

# Contact type IDs in the target system.
ORGANISATION, PERSON, REPRESENTATIVE = 3, 4, 5

CONTACT_ORDER = ("party_code", "debt_code")

_CONTACT_TYPE = f"IF(is_person, {PERSON}, {ORGANISATION}) AS contact_type_id"
_LINK_COLUMNS = ("contact_id", *OWNER_COLUMNS, "party_code", "role")


def with_contact_id(build: Build, df: DataFrame) -> DataFrame:
    """Look up ``contact_id`` by party, adding ``holder`` to the join key if that column exists."""
    if "holder" in df.columns:
        return build.link(df, "contact", [*PARTY_KEY, "holder"])
    return build.link(df, "contact", PARTY_KEY, "holder = 'party'")


def create_contacts(build: Build, df: DataFrame, role: str) -> DataFrame:
    """Deduplicate rows and assign them contact IDs and the given role.

    A party's details are attached to its first contact, so ties are broken on data columns before
    ID columns. This keeps the result stable when a client is migrated again with different IDs.
    """
    holder = "representative" if role == "representative" else "party"
    tiebreak_columns = [name for name in df.columns if name not in CONTACT_ORDER]
    sort_columns = (
        *CONTACT_ORDER,
        *sorted(tiebreak_columns, key=lambda name: name.endswith("_id")),
    )
    with_ids_df = build.number(merge_duplicates(df), "contact", sort_columns)
    return with_ids_df.withColumns({"role": lit(role), "holder": lit(holder)})


@after(accounts)
def debtors(build: Build) -> list[Output]:
    """Build a contact and primary link per distinct debtor. Those with an ABN or ACN are organisations."""
    debtors_df = build.migrated(build.staged("parties").where("origin = 'DEBTOR'"))
    projected_df = debtors_df.withColumn(
        "is_person", expr("abn IS NULL AND acn IS NULL")
    ).selectExpr(
        *OWNER_COLUMNS,
        "party_code",
        "is_person",
        _CONTACT_TYPE,
        "IF(is_person, first_name, NULL) AS first_name",
        "IF(is_person, last_name, NULL) AS last_name",
        "IF(is_person, NULL, last_name) AS entity_name",
        "birth_date",
        "abn",
        "acn",
    )
    contacts_df = create_contacts(build, projected_df, "debtor")
    relationship_expr = f"{build.settings.debtor_relationship_id}L AS relationship_id"
    links_df = contacts_df.selectExpr(
        *_LINK_COLUMNS, relationship_expr, "true AS active"
    )
    return [Output("contact", contacts_df), Output("account_contact", links_df)]


@after(debtors)
def representatives(build: Build) -> list[Output]:
    """Build a contact and link per representative, and set the preferred one on the debtor's link."""
    represented_df = build.staged("parties").where(
        "origin = 'DEBTOR' AND party_code IS NOT NULL AND rep_name IS NOT NULL"
    )
    is_preferred = isin_ignore_case("contact_rep_first", "Yes") | isin_ignore_case(
        "mail_rep_first", "Yes"
    )
    start_date = coalesce(parse_mixed_date("rep_start"), build.now)
    engagement_columns = ("active", "inactive_at", "approach_first", "primary_since")
    representatives_df = (
        build.migrated(represented_df)
        .withColumn("ends", parse_mixed_date("rep_end"))
        .withColumn("inactive_at", when(col("ends") <= build.now, col("ends")))
        .withColumn("active", isnull("inactive_at"))
        .withColumn("approach_first", col("active") & is_preferred)
        .withColumn("primary_since", when(col("approach_first"), start_date))
        .selectExpr(
            *OWNER_COLUMNS,
            "party_code",
            "rep_name AS last_name",
            "rep_agency AS entity_name",
            *engagement_columns,
        )
    )
    with_ids_df = create_contacts(build, representatives_df, "representative")
    renamed_df = with_ids_df.withColumnRenamed("contact_id", "own_id")
    links_df = build.link(
        renamed_df, "contact", PARTY_KEY, "role = 'debtor'"
    ).selectExpr(
        "own_id AS contact_id",
        *_LINK_COLUMNS[1:],
        f"{build.settings.representative_relationship_id}L AS relationship_id",
        "contact_id AS represented_contact_id",
        *engagement_columns,
    )
    contacts_df = with_ids_df.drop(*engagement_columns).withColumn(
        "contact_type_id", lit(REPRESENTATIVE)
    )
    return [
        Output("contact", contacts_df),
        Output(
            "account_contact",
            _link_debtors_to_representatives(build, with_ids_df),
            updates=True,
        ),
        Output("account_contact", links_df),
    ]


def _link_debtors_to_representatives(
    build: Build, representatives_df: DataFrame
) -> DataFrame:
    """Return the loads' account links, pointing debtors to the representative to contact first.

    If representatives use the debtor's relationship ID, both would be the primary contact, so the
    debtor is demoted and its original relationship is preserved in ``former_relationship_id``.
    """
    settings = build.settings
    candidates_df = representatives_df.where("approach_first").selectExpr(
        *PARTY_KEY, "contact_id AS first_id", "primary_since AS first_since"
    )
    assignments = {
        "approach_contact_id": col("first_id"),
        "primary_since": col("first_since"),
    }
    relationship_ids = {
        settings.representative_relationship_id,
        settings.ad_hoc_relationship_id,
    }
    if relationship_ids == {settings.debtor_relationship_id}:
        assignments["relationship_id"] = lit(settings.demoted_relationship_id)
        assignments["former_relationship_id"] = col("relationship_id")
    preferred_df = hint_shuffle_join(
        select_best_match(candidates_df, PARTY_KEY, ["first_id"])
    )
    links_df = build.table("account_contact")
    return update_from(
        links_df, preferred_df, PARTY_KEY, assignments, where=col("role") == "debtor"
    )


@after(debtors)
def related_parties(build: Build) -> list[Output]:
    """Build a contact and relationship link per distinct guarantor, spouse or other related party."""
    parties_df = build.migrated(build.staged("parties").where("origin = 'RELATED'"))
    related_df = with_label_id(
        parties_df, build.codes, "type_code", "relationship", "relationship_id"
    )
    projected_df = related_df.withColumn("is_person", isnull("abn")).selectExpr(
        *OWNER_COLUMNS,
        "party_code",
        "first_name",
        "last_name",
        "birth_date",
        "is_person",
        _CONTACT_TYPE,
        "relationship_id",
    )
    contacts_df = create_contacts(build, projected_df, "related")
    links_df = contacts_df.selectExpr(
        *_LINK_COLUMNS, "relationship_id", "true AS active"
    )
    return [
        Output("contact", contacts_df.drop("relationship_id")),
        Output("account_contact", links_df),
    ]


def _join_contacts_to_links(build: Build, role: str, *link_columns: str) -> DataFrame:
    has_role = col("role") == role
    links_df = (
        build.table("account_contact")
        .where(has_role)
        .select("contact_id", *link_columns)
    )
    return build.table("contact").where(has_role).join(links_df, "contact_id")


def build_debtors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the debtors of retained debts as persons or organisations."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(debtors)
    return (
        build.table("contact")
        .where("role = 'debtor'")
        .select(
            "debt_code",
            "party_code",
            "is_person",
            "contact_type_id",
            "first_name",
            "last_name",
            "entity_name",
            "birth_date",
            "abn",
            "acn",
        )
    )


def build_representatives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish debtors' representatives with their engagement status."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        representatives
    )
    engagement_columns = ("active", "inactive_at", "approach_first", "primary_since")
    return _join_contacts_to_links(
        build, "representative", *engagement_columns
    ).selectExpr(
        "debt_code",
        "party_code",
        "last_name AS rep_name",
        "entity_name AS rep_agency",
        *engagement_columns,
    )


def build_related_parties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the related parties of retained debts with their relationship."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        related_parties
    )
    return _join_contacts_to_links(build, "related", "relationship_id").select(
        "debt_code",
        "party_code",
        "first_name",
        "last_name",
        "birth_date",
        "is_person",
        "contact_type_id",
        "relationship_id",
    )
