"""Streaming messages and calls into the timeline of accounts that have already migrated."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import upper, when

from carryover.functions.text import clean_text, clean_text_sql
from carryover.model.correspondence import call_channel
from carryover.runtime import create_local_df
from carryover.scratch import materialize
from carryover.sources.source import Source
from carryover.sources.target import Target
from carryover.sources.warehouse import Warehouse
from carryover.streaming.batches import (
    BATCH_ID_COLUMN,
    MergedTable,
    run_available_now,
    read_stream,
)

TIMELINE_TABLE = "streamed_correspondence"

_EVENT_KEYS = ("account_id", "channel", "zid")
_TIMELINE_SCHEMA = (
    "account_id bigint, channel string, zid bigint, event_time timestamp_ntz"
)


def _get_earliest_events(versions: DataFrame) -> DataFrame:
    return versions.groupBy(*_EVENT_KEYS).agg(
        *[F.min(c).alias(c) for c in ("event_time", BATCH_ID_COLUMN)]
    )


def timeline(warehouse: Warehouse) -> MergedTable:
    """Return the timeline table, deduplicated by account, channel and legacy key."""
    return MergedTable(warehouse, TIMELINE_TABLE, _get_earliest_events)


def _materialize_target_keys(target: Target) -> tuple[DataFrame, DataFrame]:
    """Materialize the target's account and timeline keys for reuse across micro-batches."""
    accounts = (
        target.rows("account").selectExpr("row_id AS account_id", "debt_code").dropna()
    )
    channel = upper(clean_text("detail")).alias("detail")
    existing_keys = (
        target.rows("correspondence").select("account_id", "zid", channel).dropna()
    )
    return materialize(accounts, "accounts"), materialize(
        existing_keys.distinct(), "timeline"
    )


def find_new_events(
    activity: DataFrame, accounts: DataFrame, present: DataFrame
) -> DataFrame:
    """Join raw SMS and call events to accounts by debt code and return those not in ``present``."""
    origin = upper(clean_text("origin"))
    contact_channel = call_channel(clean_text_sql("contact.contact_type"))
    events = (
        activity.withColumn(
            "channel",
            when(origin == "SMS", "SMS").when(origin == "CONTACT", contact_channel),
        )
        .where("zid IS NOT NULL AND channel IS NOT NULL")
        .groupBy("debt_code", "channel", "zid")
        .agg(F.min("event_time").alias("event_time"))
        .join(accounts, "debt_code")
        .withColumn("detail", upper("channel"))
    )
    new_events = events.join(present, ["account_id", "zid", "detail"], "left_anti")
    return new_events.select(*_EVENT_KEYS, "event_time")


def stream_new_correspondence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge new activity into the timeline table and return the full table.

    A duplicate may arrive years later with an earlier event time, which rules out watermarking.
    """
    source = Source(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    get_target_keys = cache(lambda: _materialize_target_keys(Target(source, warehouse)))
    table = timeline(warehouse)
    activity = read_stream(source, "legacy_activity", files_per_batch)
    projected = activity.select("debt_code", "origin", "zid", "event_time", "contact")
    run_available_now(
        projected,
        warehouse,
        TIMELINE_TABLE,
        lambda batch_df, batch_id: table.add(
            find_new_events(batch_df, *get_target_keys()), batch_id
        ),
    )
    return (
        table.read().drop(BATCH_ID_COLUMN)
        if warehouse.has(TIMELINE_TABLE)
        else create_local_df(spark, [], _TIMELINE_SCHEMA)
    )
