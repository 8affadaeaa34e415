"""Build a cross-channel correspondence timeline per debt and party, and its aggregate counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from carryover.functions.text import isin_ignore_case
from carryover.model.build import (
    OWNER_COLUMNS,
    PARTY_KEY,
    Build,
    Output,
    after,
    create_single_load_build,
)
from carryover.model.messages import PHONE_CALLS, VOICE_RESPONSE, get_posted_documents
from carryover.model.parties import related_parties, with_contact_id
from carryover.operators.conform import union_all
from carryover.operators.joins import (
    keep_matching,
    aggregate_per_key,
    hint_shuffle_join,
)
from carryover.settings import DEFAULTS, Settings

ATTEMPTED, DELIVERED = 1, 2
CHANNELS = ("SMS", "Email", "Letter", "Phone", "IVR")

# Lookback windows, in days, over which collection rules limit unsolicited contact with a person.
CONTACT_WINDOWS = (7, 30)


def call_channel(type_column: str) -> Column:
    """Map a contact type to ``Phone`` or ``IVR``, or null if the attempt is not a call."""
    phone_channel = when(isin_ignore_case(type_column, *PHONE_CALLS), "Phone")
    return phone_channel.when(isin_ignore_case(type_column, VOICE_RESPONSE), "IVR")


@after(related_parties)
def correspondence(build: Build) -> list[Output]:
    """Combine the messages, letters and calls addressed to a known party of each debt.

    An email requires a matching document history row and inherits its ``solicited`` flag.
    """

    def normalize_events(
        df: DataFrame, channel: Column | str, is_delivered_sql: str
    ) -> DataFrame:
        return df.select(
            *PARTY_KEY,
            lit(channel).alias("channel"),
            "zid",
            "event_time",
            isin_ignore_case("solicited", "Y").alias("solicited"),
            expr(f"IF({is_delivered_sql}, {DELIVERED}, {ATTEMPTED}) AS status_id"),
        )

    documents_df = build.events("DOCUMENT").selectExpr(
        "load_id", "zid AS doc_hist_code", "solicited"
    )
    any_solicited = when(F.max(isin_ignore_case("solicited", "Y")), "Y").alias(
        "solicited"
    )
    join_keys = ["doc_hist_code", "load_id"]
    emails_df = build.events("EMAIL").drop("solicited")
    emails_df = emails_df.join(
        hint_shuffle_join(aggregate_per_key(documents_df, join_keys, any_solicited)),
        join_keys,
    )
    events_df = union_all(
        [
            normalize_events(build.events("SMS"), "SMS", "error_message IS NULL"),
            normalize_events(emails_df, "Email", "fail_date IS NULL"),
            normalize_events(
                get_posted_documents(build).where("version_id IS NOT NULL"),
                "Letter",
                "date_de_queued IS NULL",
            ),
            normalize_events(
                build.events("CONTACT"), call_channel("contact_type"), "false"
            ),
        ]
    ).where("zid IS NOT NULL AND channel IS NOT NULL")
    matched_df = keep_matching(
        events_df.distinct(), hint_shuffle_join(build.staged("parties")), PARTY_KEY
    )
    return [
        Output("correspondence", with_contact_id(build, build.migrated(matched_df)))
    ]


@after(correspondence)
def correspondence_counters(build: Build) -> list[Output]:
    """Aggregate contact counts and first and last contact times per party of a migrated debt.

    Parties that were never contacted get zero counts.
    """
    parties_df = build.migrated(build.staged("parties").where("party_code IS NOT NULL"))
    group_keys = (*OWNER_COLUMNS, "party_code")
    events_df = build.table("correspondence").select(
        *group_keys, "channel", "event_time", "solicited", "status_id"
    )

    def count_recent_unsolicited(days: int) -> Column:
        window_start = build.now - expr(f"INTERVAL {days} DAYS")
        in_window = (col("event_time") > window_start) & (
            col("event_time") <= build.now
        )
        return count_if(in_window & ~col("solicited")).alias(f"unsolicited_{days}_days")

    counters_df = (
        union_all([parties_df.select(*group_keys), events_df])
        .groupBy(*group_keys)
        .agg(
            count("channel").alias("total_count"),
            *[
                expr(f"count_if(channel = '{name}') AS {name.lower()}_count")
                for name in CHANNELS
            ],
            expr(f"count_if(status_id = {DELIVERED}) AS delivered_count"),
            expr("count_if(NOT solicited) AS unsolicited_count"),
            *map(count_recent_unsolicited, CONTACT_WINDOWS),
            F.min("event_time").alias("first_contact"),
            F.max("event_time").alias("last_contact"),
        )
    )
    return [Output("correspondence_counter", with_contact_id(build, counters_df))]


def build_correspondence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the correspondence timeline for every party of a retained debt."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        correspondence
    )
    return build.table("correspondence").select(
        "debt_code",
        "party_code",
        "channel",
        "zid",
        "event_time",
        "solicited",
        "status_id",
    )


def recalculate_correspondence_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the correspondence timeline and the per-party contact counters derived from it."""
    build = create_single_load_build(spark, data_dir, output_dir, settings)
    counters_df = build.run(correspondence_counters).table("correspondence_counter")
    return counters_df.select(
        "debt_code",
        "party_code",
        *[name for name in counters_df.columns if name.endswith(("_count", "_days"))],
        "first_contact",
        "last_contact",
    )
