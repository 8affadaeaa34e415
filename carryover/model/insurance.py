"""Insurance debt tables: parties by role, incidents, police reports and witnesses."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    substring,
    when,
)

from carryover.codes.incident_types import with_incident_type
from carryover.functions.text import CRLF, clean_text
from carryover.model.accounts import accounts
from carryover.model.build import (
    DEBT_KEY,
    OWNER_COLUMNS,
    Build,
    Output,
    after,
    create_single_load_build,
)
from carryover.model.contact_details import (
    EMAIL,
    HOME,
    MOBILE,
    WORK,
    create_addresses,
    create_contact_details,
)
from carryover.model.parties import create_contacts, related_parties, with_contact_id
from carryover.operators.aggregate import merge_duplicates
from carryover.operators.conform import flatten_struct
from carryover.operators.joins import aggregate_per_key, hint_shuffle_join
from carryover.operators.reshape import unpivot_roles, zip_explode
from carryover.settings import DEFAULTS, Settings

# Maximum length of an incident description or witness remark in the target system.
REMARK_WIDTH = 500


@dataclass(frozen=True)
class Role:
    """An insurance role: its struct column on the account row and its contact detail types."""

    struct: str
    tag: str
    contact_type_id: int
    slots: Mapping[str, int]
    names: tuple[str, ...] = ("name",)
    has_first_name: bool = False
    has_address: bool = True

    def field(self, name: str) -> Column:
        """Return the cleaned value of a field in the role's struct."""
        return clean_text(f"{self.struct}.{name}")

    @property
    def name(self) -> Column:
        """The party's name, or null if the role is not populated."""
        return coalesce(*map(self.field, self.names))


_DETAIL_TYPES_BY_FIELD = {"home_phone": HOME, "work_phone": WORK, "email": EMAIL}

INSURED = Role(
    "insured",
    "INS",
    21,
    {**_DETAIL_TYPES_BY_FIELD, "mobile": MOBILE},
    has_first_name=True,
)
ROLES = (
    INSURED,
    Role("insured_driver", "IPD", 17, _DETAIL_TYPES_BY_FIELD),
    Role("other_driver", "TPD", 18, {**_DETAIL_TYPES_BY_FIELD, "mobile": WORK}),
    Role("other_owner", "TPO", 19, _DETAIL_TYPES_BY_FIELD, has_first_name=True),
    Role(
        "insurer",
        "TPI",
        20,
        {"phone": HOME, "email": EMAIL},
        ("name", "code"),
        has_address=False,
    ),
)

_CLAIM_COLUMNS = (*OWNER_COLUMNS, "short_debt_code")
_LOCALITY_COLUMNS = ("suburb", "state", "postcode")


def _get_claims(build: Build) -> DataFrame:
    """Return migrated account rows with a non-null name for any role; most debts have none."""
    conditions = [
        f"{role.struct}.{name} IS NOT NULL" for role in ROLES for name in role.names
    ]
    return build.migrated_accounts().where(" OR ".join(conditions))


def _party_code(tag_expr: str) -> Column:
    return expr(f"concat(short_debt_code, '*', {tag_expr})")


@after(accounts)
def insurance_parties(build: Build) -> list[Output]:
    """Build one contact per named role. These parties are not debtors and get no account link."""
    role_mappings = [
        {
            "tag": role.tag,
            "contact_type_id": role.contact_type_id,
            "first_name": role.field("first_name") if role.has_first_name else None,
            "last_name": role.name,
        }
        for role in ROLES
    ]
    named_parties = unpivot_roles(
        _get_claims(build), _CLAIM_COLUMNS, role_mappings
    ).where("last_name IS NOT NULL")
    keyed_parties = named_parties.withColumn("party_code", _party_code("tag")).drop(
        "short_debt_code", "tag"
    )
    return [Output("contact", create_contacts(build, keyed_parties, "insurance"))]


@after(insurance_parties)
def insurance_details(build: Build) -> list[Output]:
    """Build one contact detail per populated phone or email field of a named role."""
    detail_mappings = [
        {
            "tag": role.tag,
            "type_id": type_id,
            "detail": col(f"{role.struct}.{field_name}"),
        }
        for role in ROLES
        for field_name, type_id in role.slots.items()
    ]
    named_role_tags = array(*[when(isnotnull(role.name), role.tag) for role in ROLES])
    claims = (
        _get_claims(build)
        .where("short_debt_code IS NOT NULL")
        .withColumn("named", named_role_tags)
    )
    details = (
        unpivot_roles(claims, [*_CLAIM_COLUMNS, "named"], detail_mappings)
        .withColumns({"detail": clean_text("detail"), "party_code": _party_code("tag")})
        .where("detail IS NOT NULL AND array_contains(named, tag)")
        .drop("named", "short_debt_code")
    )
    deduplicated_df = merge_duplicates(details, {"party_code": F.min}).withColumn(
        "is_primary", lit(False)
    )
    return [create_contact_details(build, deduplicated_df, "insurance")]


@after(insurance_parties)
def insurance_addresses(build: Build) -> list[Output]:
    """Build each named role's mailing address and link the incident address to the insured."""

    def build_mapping(
        role: Role, tag: str, address_type: str, struct: str, street: Column
    ) -> dict:
        return {
            "tag": tag,
            "address_type": address_type,
            "address": when(isnotnull(role.name), street),
            **{name: col(f"{struct}.{name}") for name in _LOCALITY_COLUMNS},
            "owner_tag": role.tag,
            "preference": 1 if tag == role.tag else 2,
        }

    def concat_address_lines(role: Role) -> Column:
        return concat(
            role.field("line1"), lit(CRLF), coalesce(role.field("line2"), lit(""))
        )

    mappings = [
        build_mapping(r, r.tag, "mail", r.struct, concat_address_lines(r))
        for r in ROLES
        if r.has_address
    ]
    mappings.append(
        build_mapping(INSURED, "INC", "home", "incident", clean_text("incident.place"))
    )
    addresses = (
        unpivot_roles(
            _get_claims(build).where("short_debt_code IS NOT NULL"),
            _CLAIM_COLUMNS,
            mappings,
        )
        .where("address IS NOT NULL")
        .withColumns(
            {
                "party_code": _party_code("owner_tag"),
                **{n: clean_text(n) for n in _LOCALITY_COLUMNS},
            }
        )
        .drop("short_debt_code", "owner_tag")
    )
    return [
        create_addresses(
            build, merge_duplicates(addresses, {"party_code": F.min}), "insurance"
        )
    ]


@after(insurance_parties)
def incidents(build: Build) -> list[Output]:
    """Build one incident and policy per distinct claim with an insured party and a location."""
    claims = flatten_struct(
        _get_claims(build).where(isnotnull(INSURED.name)), "incident"
    )
    claims = claims.where("short_debt_code IS NOT NULL AND place IS NOT NULL")
    policy_columns = ("insured_party", "policy_no", "registration", "claim_no")
    projected_df = (
        with_incident_type(claims, build.codes)
        .withColumn("description", substring("description", 1, REMARK_WIDTH))
        .withColumn("insured_party", _party_code(f"'{INSURED.tag}'"))
        .select(
            *OWNER_COLUMNS,
            "incident_type_id",
            "incident_date",
            "place",
            "description",
            *policy_columns,
        )
    )
    incidents_df = build.number(merge_duplicates(projected_df), "incident", DEBT_KEY)
    policies = incidents_df.selectExpr(
        "incident_id", *OWNER_COLUMNS, "insured_party party_code", *policy_columns[1:]
    )
    return [
        Output("incident", incidents_df.drop(*policy_columns)),
        Output("policy", with_contact_id(build, policies)),
    ]


def _get_incident_parties(build: Build, origin: str) -> DataFrame:
    """Return party rows for debts that have an incident, with each debt's lowest incident ID."""
    min_ids = [F.min(name).alias(name) for name in ("account_id", "incident_id")]
    parties = build.staged("parties").where(col("origin") == origin)
    return parties.join(
        hint_shuffle_join(
            aggregate_per_key(build.table("incident"), DEBT_KEY, *min_ids)
        ),
        list(DEBT_KEY),
    )


@after(incidents)
def police_reports(build: Build) -> list[Output]:
    """Build each debtor's police reports: the first at position 0, the rest from position 1."""
    debtors = _get_incident_parties(build, "DEBTOR")
    keys = (*OWNER_COLUMNS, "incident_id")
    first_reports = debtors.where("police_report IS NOT NULL").selectExpr(
        *keys, "0 AS position", "police_report AS file_number", "police_station"
    )
    list_columns = {
        "file_number": "other_police_reports",
        "police_station": "other_police_stations",
    }
    additional_reports = zip_explode(debtors, list_columns, remove="'").select(
        *keys, "position", *list_columns
    )
    return [Output("police_report", first_reports.union(additional_reports))]


@after(related_parties, incidents)
def witnesses(build: Build) -> list[Output]:
    """Build a witness per related party of a debt with an incident, regardless of relationship."""
    parties = _get_incident_parties(build, "RELATED").where("party_code IS NOT NULL")
    remark = substring("witness_statement", 1, REMARK_WIDTH).alias("remark")
    deduplicated_df = merge_duplicates(
        parties.select(*OWNER_COLUMNS, "incident_id", "party_code", remark)
    )
    return [Output("witness", with_contact_id(build, deduplicated_df))]


def build_insurance_parties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish a contact for each named role of an insurance debt."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        insurance_parties
    )
    contacts = build.table("contact").where("role = 'insurance'")
    return contacts.select(
        "debt_code", "party_code", "contact_type_id", "first_name", "last_name"
    )


def build_insurance_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the phone numbers and email addresses of insurance parties."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        insurance_details
    )
    details = build.table("contact_detail").where("origin = 'insurance'")
    return details.selectExpr("debt_code", "tag AS role", "type_id", "detail")


def build_insurance_addresses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the addresses of insurance parties and incidents."""
    build = create_single_load_build(spark, data_dir, output_dir, settings)
    addresses = build.run(insurance_addresses).table("address")
    return addresses.where("origin = 'insurance'").select(
        "debt_code", "tag", "address_type", "address", *_LOCALITY_COLUMNS
    )


def build_incidents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish incidents and policies, and return them joined on ``incident_id``."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        incidents
    )
    incident_columns = (
        "debt_code",
        "incident_type_id",
        "incident_date",
        "place",
        "description",
    )
    policies = build.table("policy").selectExpr(
        "incident_id",
        "party_code AS insured_party",
        "policy_no",
        "registration",
        "claim_no",
    )
    incidents_df = build.table("incident").select("incident_id", *incident_columns)
    return incidents_df.join(policies, "incident_id").drop("incident_id")


def build_police_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the police reports of migrated incidents."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        police_reports
    )
    reports = build.table("police_report")
    return reports.select("debt_code", "position", "file_number", "police_station")


def build_witnesses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the witnesses of migrated incidents with their statements."""
    build = create_single_load_build(spark, data_dir, output_dir, settings)
    witnesses_df = build.run(witnesses).table("witness")
    return witnesses_df.select("debt_code", "party_code", "remark")
