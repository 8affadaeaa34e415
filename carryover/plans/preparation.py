"""Per-migration scratch copies of the staged tables that many steps read.

Shared preprocessing runs once instead of in every step: cleaning text, remapping codes and
operators, assigning load IDs and adding retention flags to accounts. In large migrations the copies
are also bucketed by debt code, so steps can join to accounts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from carryover.codes.domains import rewrite_codes
from carryover.codes.users import rewrite_operators
from carryover.model.build import DEBT_KEY, STAGED_LOAD_COLUMN, Build
from carryover.operators.buckets import SlicedBucketSpec
from carryover.runtime import map_concurrently
from carryover.scratch import materialize, save_plainly


def plan_debt_buckets(build: Build, tables: Sequence[str]) -> SlicedBucketSpec:
    """Plan a bucket layout for the given staged tables that avoids skew from holding accounts."""
    staged_dfs = [build.source.staged(table, "debt_code") for table in tables]
    return SlicedBucketSpec.for_tables(
        staged_dfs, "debt_code", build.settings.heavy_rows
    )


def with_scratch_staging(
    build: Build, tables: Sequence[str], bucket_spec: SlicedBucketSpec | None = None
) -> Build:
    """Return a build that reads scratch copies of ``tables``, always made from the original values.

    Each builder reads only its own origin from a multi-origin table, so rows are partitioned by
    origin, or clustered by it within each bucket. Notes are not copied and keep their original
    operators.
    """
    source = build.source

    def copy_table(table: str) -> DataFrame:
        is_accounts = table == "accounts"
        df = (
            source.flagged_accounts(build.settings)
            if is_accounts
            else source.staged(table)
        )
        df = rewrite_codes(build.with_load(df), table, source.codes)
        if "operator" in df.columns:
            df = rewrite_operators(df, source.codes)
        df = df.withColumnRenamed("load_id", STAGED_LOAD_COLUMN)
        origin_columns = ["origin"] if "origin" in df.columns else []
        if bucket_spec:
            return bucket_spec.store_facts(
                df, ["debt_code", STAGED_LOAD_COLUMN], origin_columns
            )
        return materialize(
            df, table, partial(save_plainly, partition_by=origin_columns)
        )

    copies = dict(zip(tables, map_concurrently(source.spark, copy_table, tables)))
    scratch_source = source.with_staging(copies, source.codes.without_rules("operator"))
    return replace(build, source=scratch_source)


def with_bucketed_crosswalk(build: Build, bucket_spec: SlicedBucketSpec) -> Build:
    """Return the build with its account crosswalk bucketed like staging. Accounts must be published."""
    return replace(
        build, bucketed_crosswalk=bucket_spec.store_dimension(build.owners(), DEBT_KEY)
    )
