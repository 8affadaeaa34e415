"""Build phones, emails and addresses for debtors, related parties and representatives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    upper,
    when,
)

from carryover.functions.text import isin_ignore_case
from carryover.model.build import (
    OWNER_COLUMNS,
    Build,
    Output,
    after,
    create_single_load_build,
)
from carryover.model.parties import related_parties, representatives, with_contact_id
from carryover.operators.aggregate import merge_duplicates
from carryover.operators.conform import union_all
from carryover.operators.reshape import (
    explode_multivalue,
    split_positional,
    unpivot_roles,
    zip_explode,
)
from carryover.settings import DEFAULTS, Settings

# Contact detail type ids in the target system.
MOBILE, EMAIL, WORK, HOME = 2, 4, 5, 6
PHONE_TYPES = (MOBILE, WORK, HOME)

# The target system separates address lines with LF followed by CR, not CRLF.
_LINE_BREAK = "\n\r"
_HOLDER_COLUMNS = (*OWNER_COLUMNS, "party_code", "holder")


def create_contact_details(build: Build, df: DataFrame, origin: str) -> Output:
    """Resolve ``contact_id`` for contact details and assign their ids."""
    linked_df = with_contact_id(build, df)
    details_df = build.number(
        linked_df, "contact_detail", ["debt_code", "party_code", "type_id", "detail"]
    )
    return Output("contact_detail", details_df.withColumn("origin", lit(origin)))


def create_addresses(build: Build, df: DataFrame, origin: str) -> Output:
    """Resolve each address's state (exact match) and contact, and assign ids by ``preference``."""
    linked_df = with_contact_id(
        build, build.codes.look_up(df, "state", "state", "state_id")
    )
    addresses_df = build.number(
        linked_df, "address", ["debt_code", "party_code", "preference"]
    )
    return Output(
        "address", addresses_df.drop("preference").withColumn("origin", lit(origin))
    )


def _get_migrated_parties(build: Build) -> DataFrame:
    parties_df = build.staged("parties").where(
        "origin IN ('DEBTOR', 'RELATED') AND party_code IS NOT NULL"
    )
    return build.migrated(parties_df).withColumns(
        {
            "has_rep": expr("origin = 'DEBTOR' AND rep_name IS NOT NULL"),
            "rep_first": isin_ignore_case("contact_rep_first", "Yes"),
        }
    )


@after(representatives, related_parties)
def phones(build: Build) -> list[Output]:
    """Explode the parallel phone lists into one row per holder, number and phone type.

    Numbers with ``rep_flag`` set are assigned to the representative. A number from
    ``rep_home_phones`` is added only if the lists did not already assign it to the representative.
    Grouping by number with one flag per type applies this rule and deduplicates in one shuffle.
    """
    parties_df = _get_migrated_parties(build)
    list_columns = {
        "phone": "phone_numbers",
        "kind": "phone_types",
        "rep_flag": "phone_rep_flags",
        "preferred": "phone_preferred_flags",
    }
    exploded_df = (
        zip_explode(parties_df, list_columns)
        .withColumn("for_rep", expr("origin = 'DEBTOR' AND rep_flag <=> '1'"))
        .where("phone IS NOT NULL AND (has_rep OR NOT for_rep)")
        .selectExpr(
            *_HOLDER_COLUMNS[:-1],
            "IF(for_rep, 'representative', 'party') AS holder",
            "phone",
            f"CASE upper(kind) WHEN 'W' THEN {WORK} WHEN 'H' THEN {HOME} ELSE {MOBILE} END type_id",
            "preferred <=> '1' OR (for_rep AND rep_first) AS is_primary",
        )
    )
    rep_phones_df = explode_multivalue(
        parties_df.where("has_rep"), "rep_home_phones", "phone"
    )
    rep_phones_df = rep_phones_df.selectExpr(
        *_HOLDER_COLUMNS[:-1], "'representative' AS holder", "phone"
    )
    primary_flags = [
        expr(f"max(IF(type_id = {t}, is_primary, NULL)) AS as_{t}") for t in PHONE_TYPES
    ]
    by_number = union_all([exploded_df, rep_phones_df]).groupBy(
        *_HOLDER_COLUMNS, upper("phone").alias("detail")
    )
    numbers_df = by_number.agg(*primary_flags)
    has_no_type = isnull(coalesce(*[f"as_{type_id}" for type_id in PHONE_TYPES]))
    numbers_df = numbers_df.withColumn(
        f"as_{HOME}", when(has_no_type, False).otherwise(col(f"as_{HOME}"))
    )
    type_mappings = [{"type_id": t, "is_primary": col(f"as_{t}")} for t in PHONE_TYPES]
    phones_df = unpivot_roles(
        numbers_df, [*_HOLDER_COLUMNS, "detail"], type_mappings
    ).where("is_primary IS NOT NULL")
    return [create_contact_details(build, phones_df, "party")]


@after(representatives, related_parties)
def emails(build: Build) -> list[Output]:
    """Build deduplicated emails. A related party's value is a single address and is not split."""
    parties_df = _get_migrated_parties(build)

    def select_emails(holder: str, df: DataFrame, is_primary_sql: str) -> DataFrame:
        columns = (f"'{holder}' AS holder", "detail", f"{is_primary_sql} AS is_primary")
        return df.selectExpr(*_HOLDER_COLUMNS[:-1], *columns)

    debtor_emails_df = explode_multivalue(
        parties_df.where("origin = 'DEBTOR'"), "emails", "detail"
    )
    related_emails_df = parties_df.where("origin = 'RELATED' AND emails IS NOT NULL")
    rep_emails_df = explode_multivalue(
        parties_df.where("has_rep"), "rep_emails", "detail"
    )
    emails_df = union_all(
        [
            select_emails("party", debtor_emails_df, "false"),
            select_emails(
                "party",
                related_emails_df.withColumnRenamed("emails", "detail"),
                "false",
            ),
            select_emails("representative", rep_emails_df, "rep_first"),
        ]
    )
    deduplicated_df = merge_duplicates(emails_df, {"is_primary": F.max}).withColumn(
        "type_id", lit(EMAIL)
    )
    return [create_contact_details(build, deduplicated_df, "party")]


@after(related_parties)
def addresses(build: Build) -> list[Output]:
    """Parse positional lists into addresses. A related party's mailing address is typed as home."""
    address_mappings = [
        {"address_type": "home", "parts": col("street_address"), "preference": 1},
        {
            "address_type": expr("IF(origin = 'DEBTOR', 'mail', 'home')"),
            "parts": col("mailing_address"),
            "preference": 2,
        },
        {
            "address_type": "legal",
            "parts": expr("IF(origin = 'DEBTOR', legal_address, NULL)"),
            "preference": 3,
        },
    ]
    raw_df = unpivot_roles(
        _get_migrated_parties(build), [*OWNER_COLUMNS, "party_code"], address_mappings
    ).where("parts IS NOT NULL")
    locality_columns = ("suburb", "state", "postcode")
    street = concat_ws(_LINE_BREAK, coalesce("line1", lit("")), "line2", "line3")
    parsed_df = (
        split_positional(
            raw_df, "parts", ["line1", "line2", "line3", *locality_columns]
        )
        .where("coalesce(line1, suburb) IS NOT NULL")
        .select(
            *OWNER_COLUMNS,
            "party_code",
            "address_type",
            street.alias("address"),
            *locality_columns,
            "preference",
        )
    )
    return [
        create_addresses(
            build, merge_duplicates(parsed_df, {"preference": F.min}), "party"
        )
    ]


def build_phones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the phone numbers of parties and their representatives."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(phones)
    details_df = build.table("contact_detail").where(
        f"origin = 'party' AND type_id != {EMAIL}"
    )
    return details_df.selectExpr(
        "debt_code", "party_code", "holder", "type_id", "detail AS phone", "is_primary"
    )


def build_emails(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the email addresses of parties and their representatives."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(emails)
    details_df = build.table("contact_detail").where(
        f"origin = 'party' AND type_id = {EMAIL}"
    )
    return details_df.selectExpr(
        "debt_code", "party_code", "holder", "detail AS email", "is_primary"
    )


def build_addresses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the home, mail and legal addresses of parties."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        addresses
    )
    return (
        build.table("address")
        .where("origin = 'party'")
        .select(
            "debt_code",
            "party_code",
            "address_type",
            "address",
            "suburb",
            "state",
            "postcode",
            "state_id",
        )
    )
