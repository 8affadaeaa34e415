"""Communication history: SMS messages, emails, letters, calls and identity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, upper

from carryover.codes.codebook import Codebook
from carryover.codes.users import with_user
from carryover.functions.text import isin_ignore_case
from carryover.model.build import (
    OWNER_COLUMNS,
    PARTY_KEY,
    Build,
    Output,
    after,
    create_single_load_build,
)
from carryover.model.parties import related_parties, with_contact_id
from carryover.operators.conform import union_all
from carryover.operators.joins import flag_matching, lookup, hint_shuffle_join
from carryover.settings import DEFAULTS, Settings

# SMS and print status IDs in the target system.
SMS_SENT, SMS_FAILED = 2, 5
NOT_PRINTED, PRINTED = 0, 3

# Legacy contact types: inbound and outbound calls, and the voice-response system.
PHONE_CALLS, VOICE_RESPONSE = ("I", "O"), "V"

_IDENTITY_RESULTS = ("check_type", "completed", "left_message", "wrong_number")
_COMMUNICATION_COLUMNS = (
    "communication_id",
    *OWNER_COLUMNS,
    "zid",
    "queued_at",
    "user_id",
)


def get_current_templates(codebook: Codebook) -> dict[str, tuple[int, int, int | None]]:
    """Map each uppercase code to the IDs of its template, latest active version and version's group."""
    latest_versions = {
        version.parent_id: version
        for version in codebook.labels("template_version")
        if version.active
    }
    return {
        code: (template.label_id, version.label_id, version.ref_id)
        for code, template in codebook.by_text("template").items()
        if (version := latest_versions.get(template.label_id))
    }


def get_posted_documents(build: Build) -> DataFrame:
    """Return document events, excluding link-only ones, with template IDs where available."""
    documents_df = build.events("DOCUMENT").where(
        ~isin_ignore_case("doc_link_via", "H")
    )
    template_schema = "template_id bigint, version_id bigint, document_group_id bigint"
    return lookup(
        documents_df,
        [upper("document_code")],
        get_current_templates(build.codes),
        template_schema,
    )


def _nullify_unknown_party(build: Build, df: DataFrame) -> DataFrame:
    """Set ``party_code`` to null when it does not match a party on the same debt."""
    flagged_df = flag_matching(
        df, hint_shuffle_join(build.staged("parties")), PARTY_KEY, "_known"
    )
    return flagged_df.withColumn(
        "party_code", expr("IF(_known, party_code, NULL)")
    ).drop("_known")


def _with_sender(build: Build, events_df: DataFrame) -> DataFrame:
    df = with_user(build.migrated(events_df), build.codes, build.settings)
    return df.withColumnRenamed("event_time", "queued_at")


def _create_communications(
    build: Build, df: DataFrame, channel: str
) -> tuple[DataFrame, Output]:
    with_ids_df = build.number(df, "communication")
    communications_df = with_ids_df.selectExpr(
        *_COMMUNICATION_COLUMNS, f"'{channel}' AS channel"
    )
    return with_ids_df, Output("communication", communications_df)


@after(related_parties)
def text_messages(build: Build) -> list[Output]:
    """Build SMS records, including for unknown parties, marked as sent unless they have an error."""
    messages_df = _with_sender(build, build.events("SMS")).selectExpr(
        *_COMMUNICATION_COLUMNS[1:],
        "party_code",
        "date_to_send",
        "mobile_phone",
        "message_text",
        "replace(source_tag, ',') AS sender",
        f"IF(error_message IS NULL, {SMS_SENT}, {SMS_FAILED}) AS status_id",
    )
    with_contact_df = with_contact_id(build, messages_df)
    return [Output("sms", build.number(with_contact_df, "sms", ["debt_code", "zid"]))]


@after(related_parties)
def email_messages(build: Build) -> list[Output]:
    """Build a communication per email event, plus an email record if it references a document."""
    events_df = _with_sender(build, build.events("EMAIL")).selectExpr(
        *_COMMUNICATION_COLUMNS[1:],
        "doc_hist_code",
        "party_code",
        "'Document' AS subject",
        "document_code AS body",
        "email_addr AS to_address",
        "fail_date IS NULL AS active",
    )
    with_ids_df, communication_output = _create_communications(
        build, events_df, "Email"
    )
    emails_df = with_contact_id(build, with_ids_df.where("doc_hist_code IS NOT NULL"))
    return [communication_output, Output("email", emails_df)]


@after(related_parties)
def letters(build: Build) -> list[Output]:
    """Build a communication per posted document, plus a document and letter if it has a template.

    Document groups, documents and letters are one-to-one with their communication and share its ID.
    """
    documents_df = _nullify_unknown_party(
        build, _with_sender(build, get_posted_documents(build))
    ).selectExpr(
        *_COMMUNICATION_COLUMNS[1:],
        "party_code",
        "template_id",
        "version_id",
        "document_group_id",
        "date_printed AS printed_at",
        "date_de_queued IS NULL AS active",
        f"IF(date_de_queued IS NULL, {PRINTED}, {NOT_PRINTED}) AS print_status_id",
        "skip_reason",
    )
    with_ids_df, communication_output = _create_communications(
        build, documents_df, "Letter"
    )
    key_columns = ("communication_id", *OWNER_COLUMNS)
    recipients_df = with_ids_df.where("party_code IS NOT NULL").select(
        *key_columns, "party_code"
    )
    templated_df = with_ids_df.where("version_id IS NOT NULL")
    # Alias the lookup value, because <table>_id is reserved for the table's primary key.
    groups_df = templated_df.selectExpr(
        *key_columns, "document_group_id AS template_group_id"
    )
    return [
        communication_output,
        Output("recipient", with_contact_id(build, recipients_df)),
        Output("document_group", groups_df),
        Output(
            "document",
            templated_df.select(
                *key_columns, "template_id", "version_id", "user_id", "active"
            ),
        ),
        Output("letter", templated_df),
    ]


@after(related_parties)
def contact_events(build: Build) -> list[Output]:
    """Build contact attempts and identity checks. An attempt's party is nullable."""
    event_columns = (*OWNER_COLUMNS, "origin", "zid", "event_time")
    attempts_df = _nullify_unknown_party(
        build, build.migrated(build.events("CONTACT"))
    ).select(
        *event_columns,
        "party_code",
        upper("contact_type").alias("contact_type"),
        "phone",
        "outcome",
        isin_ignore_case("contact_type", *PHONE_CALLS, VOICE_RESPONSE).alias("is_call"),
    )
    checks_df = build.migrated(build.events("IDENTITY")).select(
        *event_columns, *_IDENTITY_RESULTS
    )
    return [
        Output("contact_attempt", with_contact_id(build, attempts_df)),
        Output("identity_check", checks_df),
    ]


@after(contact_events)
def call_history(build: Build) -> list[Output]:
    """Build call records from contact attempts made by phone or voice response."""
    calls_df = build.table("contact_attempt").where("is_call")
    columns = (
        *OWNER_COLUMNS,
        "contact_id",
        "zid",
        "event_time",
        "contact_type",
        "phone",
        "outcome",
    )
    return [Output("call", calls_df.select(*columns))]


def build_sms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the SMS messages of retained debts with their status and sending user."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        text_messages
    )
    return build.table("sms").select(
        "debt_code",
        "zid",
        "party_code",
        "queued_at",
        "date_to_send",
        "mobile_phone",
        "message_text",
        "sender",
        "status_id",
        "user_id",
    )


def build_email_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the emails of retained debts, each with its communication record."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        email_messages
    )
    return build.table("email").select(
        "debt_code",
        "zid",
        "doc_hist_code",
        "party_code",
        "queued_at",
        "subject",
        "body",
        "to_address",
        "active",
        "user_id",
    )


def build_letters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish document history as letters using the latest active version of each template."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(letters)
    return build.table("letter").selectExpr(
        "debt_code",
        "zid",
        "party_code AS recipient",
        "template_id",
        "version_id",
        "document_group_id",
        "queued_at",
        "printed_at",
        "active",
        "print_status_id",
        "skip_reason",
        "user_id",
    )


def build_contact_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish contact attempts, calls and identity checks; return the union of attempts and checks."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        call_history
    )
    checks_df = build.table("identity_check").withColumn("is_call", lit(False))
    return union_all([build.table("contact_attempt"), checks_df]).select(
        "debt_code",
        "origin",
        "zid",
        "event_time",
        "party_code",
        "contact_type",
        "phone",
        "outcome",
        "is_call",
        *_IDENTITY_RESULTS,
    )
