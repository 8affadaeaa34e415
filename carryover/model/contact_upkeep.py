"""Contact post-processing: audit snapshots, address state repair and primary detail selection.

Each is available as a migration step and as a standalone job over existing target rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from carryover.codes.states import repair_states
from carryover.functions.dates import moment
from carryover.model.build import ACTIVE, Build, Output
from carryover.model.contact_details import EMAIL, PHONE_TYPES
from carryover.operators.conform import union_all
from carryover.operators.joins import aggregate_per_key, hint_shuffle_join, update_from
from carryover.runtime import map_concurrently
from carryover.settings import DEFAULTS, Settings
from carryover.sources.source import Source
from carryover.sources.target import Target, count_rows_per_partition
from carryover.sources.warehouse import Warehouse

AUDITED_TABLES = ("contact", "contact_detail", "address")
PRIMARY_DETAIL_COLUMNS = ("email_detail_id", "phone_detail_id", "address_id")


def with_primary_details(
    contacts_df: DataFrame, details_df: DataFrame, addresses_df: DataFrame
) -> DataFrame:
    """Set each contact's primary email, phone and address ids, selecting each independently.

    Emails and phones are ranked by ``is_primary`` (true, false, then null), with ties broken by
    lowest id. Addresses are ranked by lowest id only.
    """

    def select_detail_id(*type_ids: int) -> Column:
        type_filter = f"type_id IN ({', '.join(map(str, type_ids))})"
        rank_conditions = ("is_primary", "NOT is_primary", "true")
        min_id_exprs = [
            f"min(IF({type_filter} AND {condition}, contact_detail_id, NULL))"
            for condition in rank_conditions
        ]
        return expr(f"coalesce({', '.join(min_id_exprs)})")

    candidates_df = union_all(
        [
            details_df.select(
                "contact_id", "contact_detail_id", "type_id", "is_primary"
            ),
            addresses_df.select("contact_id", "address_id"),
        ]
    )
    aggregations = zip(
        PRIMARY_DETAIL_COLUMNS,
        [select_detail_id(EMAIL), select_detail_id(*PHONE_TYPES), F.min("address_id")],
    )
    primary_ids_df = aggregate_per_key(
        candidates_df,
        ["contact_id"],
        *[agg.alias(f"_{name}") for name, agg in aggregations],
    )
    assignments = {name: col(f"_{name}") for name in PRIMARY_DETAIL_COLUMNS}
    return update_from(
        contacts_df, hint_shuffle_join(primary_ids_df), ["contact_id"], assignments
    )


def audit_snapshots(build: Build) -> list[Output]:
    """Seed the audit tables with an initial snapshot of the contacts, details and addresses."""
    return [
        Output(
            f"{table}_history", build.table(table).withColumn("audit_time", build.now)
        )
        for table in AUDITED_TABLES
    ]


def address_states(build: Build) -> list[Output]:
    """Resolve address states that the exact-match lookup missed."""
    repaired_df = repair_states(build.table("address"), build.codes, lit(True))
    return [Output("address", repaired_df.drop("outcome"), updates=True)]


def primary_details(build: Build) -> list[Output]:
    """Set the primary email, phone and address for each contact in the build's loads."""
    input_dfs = [build.table(table) for table in AUDITED_TABLES]
    return [Output("contact", with_primary_details(*input_dfs), updates=True)]


def pick_primary_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update every migrated contact in the target with its primary email, phone and address."""
    target = Target(Source(spark, data_dir), Warehouse(spark, output_dir))

    def read_active_rows(table: str) -> DataFrame:
        active_df = target.rows(table).where(col("status_id") == ACTIVE)
        return active_df.selectExpr(
            f"row_id AS {table}_id", "contact_id", "type_id", "is_primary"
        )

    def update_contacts(df: DataFrame) -> DataFrame:
        contacts_df = df.withColumnRenamed("contact_id", "_own_reference")
        keyed_df = contacts_df.withColumn("contact_id", col("row_id"))
        updated_df = with_primary_details(
            keyed_df, read_active_rows("contact_detail"), read_active_rows("address")
        )
        return updated_df.drop("contact_id").withColumnRenamed(
            "_own_reference", "contact_id"
        )

    partition_counts = count_rows_per_partition(
        target.rows("contact").where("load_id IS NOT NULL")
    )
    target.commit(write := target.rewrite(partition_counts, update_contacts))
    return target.warehouse.read_back(write).selectExpr(
        "row_id AS contact_id", *PRIMARY_DETAIL_COLUMNS
    )


def build_audit_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish dated snapshots of the target's migrated contacts and active details and addresses."""
    warehouse = Warehouse(spark, output_dir)
    target = Target(Source(spark, data_dir), warehouse)

    def write_snapshot(table: str):
        is_contact = table == "contact"
        migrated_df = target.rows(table).where("load_id IS NOT NULL")
        snapshot_df = migrated_df.where(
            "true" if is_contact else f"status_id = {ACTIVE}"
        ).select(
            "row_id",
            lit(f"{table}_audit").alias("audit_table"),
            moment(settings.as_of).alias("audit_time"),
            "load_id",
            col("row_id" if is_contact else "contact_id").alias("contact_id"),
            "type_id",
            "detail",
            "state",
            "state_id",
        )
        return warehouse.write(f"{table}_audit", snapshot_df)

    writes = map_concurrently(spark, write_snapshot, AUDITED_TABLES)
    warehouse.commit(*writes)
    return warehouse.read_back(*writes)
