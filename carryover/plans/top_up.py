"""Idempotent incremental updates to a partially loaded target.

An update affects few of the target's accounts. A Bloom filter on its debt keys excludes the others
from every shuffle, and only loads that contain a changed account are rewritten.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from carryover.model.build import ACTIVE
from carryover.operators.bloom import KeyBloomFilter
from carryover.operators.conform import conform_columns, union_all
from carryover.operators.joins import find_missing_rows, update_from
from carryover.operators.ordering import assign_ids
from carryover.scratch import discarding_intermediates, materialize
from carryover.settings import DEFAULTS, Settings
from carryover.sources.id_ranges import IdRanges
from carryover.sources.layouts import TARGET_ROWS_SCHEMA
from carryover.sources.source import Source
from carryover.sources.target import TargetPartition, Target, count_rows_per_partition
from carryover.sources.warehouse import Warehouse, Write

_DEBT_KEYS = ["debt_code"]


class _AccountUpdate:
    """A conditional account update, matched on debt code and applied where ``differ`` is true."""

    def __init__(
        self, debts_df: DataFrame, assignments: Mapping[str, Column], differ: str
    ):
        self.debts = materialize(debts_df, "debts")
        self.filter = KeyBloomFilter(self.debts, _DEBT_KEYS)
        self._assign = {**assignments, "changed": lit(True)}
        self._differ = expr(differ)

    def applied(self, accounts_df: DataFrame) -> DataFrame:
        """Apply the update and return all accounts with a ``changed`` flag."""
        return self.filter.around(
            accounts_df.withColumn("changed", lit(False)),
            lambda candidates_df: update_from(
                candidates_df, self.debts, _DEBT_KEYS, self._assign, self._differ
            ),
        )

    def written(self, target: Target) -> list[Write]:
        """Rewrite the target partitions that contain a changed account, without committing."""
        changed_partitions = count_rows_per_partition(
            self.applied(target.rows("account")).where("changed")
        )
        if not changed_partitions:
            return []
        return [
            target.rewrite(
                changed_partitions, lambda df: self.applied(df).drop("changed")
            )
        ]


def _write_new_rows(
    target: Target, df: DataFrame, table: str, settings: Settings
) -> list[Write]:
    """Write new rows with audit columns, keeping any extra columns, then record their id range."""
    allocator = IdRanges(target.warehouse, target.extent().next_id, shared=True)
    id_ranges = []

    def reserve_ids(count: int) -> int:
        id_ranges.append(allocator.reserve(table, count))
        return id_ranges[-1].first_id

    numbered_df = assign_ids(df, "row_id", df.columns, reserve_ids).selectExpr(
        "*",
        f"'{table}' AS table_name",
        f"{settings.load_id}L AS load_id",
        f"{settings.session_id}L AS create_session_id",
        f"{ACTIVE} AS status_id",
    )
    schema = StructType.fromDDL(TARGET_ROWS_SCHEMA)
    extra_fields = [
        field for field in numbered_df.schema if field.name not in schema.names
    ]
    conformed_df = conform_columns(numbered_df, StructType([*schema, *extra_fields]))
    return [
        target.add([TargetPartition(table, settings.load_id)], conformed_df),
        *allocator.records(id_ranges),
    ]


@discarding_intermediates()
def insert_missing_complaints(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Insert staged complaints that are missing from migrated accounts and return the new rows."""
    source = Source(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    target = Target(source, warehouse)
    staged_df = source.events("COMPLAINT").where(
        "zid IS NOT NULL AND source IS NOT NULL"
    )
    staged_df = materialize(
        staged_df.selectExpr(*_DEBT_KEYS, "zid", "event_time received_at"), "complaints"
    )
    accounts_df = KeyBloomFilter(staged_df, _DEBT_KEYS).possible(target.rows("account"))
    candidates_df = staged_df.join(
        accounts_df.selectExpr("row_id AS account_id", *_DEBT_KEYS), _DEBT_KEYS
    )
    missing_df = find_missing_rows(
        candidates_df, target.rows("complaint"), ["account_id", "zid"]
    )
    output_columns = ["account_id", *staged_df.columns]
    writes = _write_new_rows(
        target, missing_df.select(output_columns), "complaint", settings
    )
    target.commit(*writes)
    return warehouse.read_back(writes[0]).select(output_columns)


def update_last_contact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set each active account's ``last_contact`` to its debt's latest staged contact attempt."""
    source = Source(spark, data_dir)
    target = Target(source, Warehouse(spark, output_dir))
    attempts_df = source.events("CONTACT").dropna(subset=[*_DEBT_KEYS, "event_time"])
    update = _AccountUpdate(
        attempts_df.groupBy(_DEBT_KEYS).agg(F.max("event_time").alias("latest")),
        {"last_contact": col("latest")},
        differ=f"status_id = {ACTIVE} AND latest IS DISTINCT FROM last_contact",
    )
    existing_df = target.rows("account").selectExpr(
        "row_id account_id",
        *_DEBT_KEYS,
        "last_contact previous_contact",
        "last_contact",
        "status_id",
    )
    target.commit(*update.written(target))
    return update.applied(existing_df).drop("status_id")


def upsert_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Insert retained debts missing from the target and update the principal of existing ones."""
    source = Source(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    target = Target(source, warehouse)
    retained_df = source.flagged_accounts(settings).where(
        "kept AND debt_code IS NOT NULL"
    )
    update = _AccountUpdate(
        retained_df.groupBy(_DEBT_KEYS).agg(F.max("debit_amts").alias("owed")),
        {"amount": col("owed")},
        differ="owed IS NOT NULL AND owed IS DISTINCT FROM amount",
    )
    existing_df = target.rows("account").selectExpr(
        "row_id AS existing_id", *_DEBT_KEYS, "amount"
    )
    missing_df = find_missing_rows(
        update.debts, update.filter.possible(existing_df), _DEBT_KEYS
    )
    insert_writes = _write_new_rows(
        target, missing_df.withColumnRenamed("owed", "amount"), "account", settings
    )
    target.commit(*update.written(target), *insert_writes)
    action_expr = "IF(changed, 'updated', 'unchanged') AS action"
    inserted_df = warehouse.read_back(insert_writes[0]).selectExpr(
        *_DEBT_KEYS, "amount", "'inserted' AS action"
    )
    return union_all(
        [
            update.applied(existing_df).selectExpr(*existing_df.columns, action_expr),
            inserted_df,
        ]
    )
