"""Join helpers that prevent row fan-out.

Legacy keys have duplicates on both sides, so the lookup side is first deduplicated by join key.
Any remaining skew is on the other side, where adaptive query execution can split it.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from carryover.functions.literals import typed_literal
from carryover.runtime import create_local_df

MAX_INLINE_ENTRIES = 48

_KEY_SEPARATOR = "\x00"


def aggregate_per_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for use as the unique side of a join.

    Spark splits a skewed join only if both sides come directly from a shuffle. Also grouping by
    the key hash prevents this aggregation from sharing its shuffle with the join.
    """
    hashed_df = df.withColumn("_key_hash", F.hash(*keys))
    if not aggregates:
        return hashed_df.select(*keys, "_key_hash").distinct().drop("_key_hash")
    return hashed_df.groupBy(*keys, "_key_hash").agg(*aggregates).drop("_key_hash")


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on a side that grows with the data, so neither side is broadcast.

    Spark plans each join independently, by compressed size, so a job with many joins can broadcast
    million-row tables through the driver dozens of times. With this hint, each task builds a hash
    table from its partition of this side, which also avoids sorting the other side. The input must
    have few columns and one row per key by the time it is joined.
    """
    return df.hint("shuffle_hash")


def select_best_match(
    candidates: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first candidate per key in ascending order, nulls first.

    Uses an aggregation rather than a window so that hot keys are reduced before the shuffle.
    """
    other_cols = [name for name in candidates.columns if name not in keys]
    best = min_by(struct(*other_cols), struct(*order_by)).alias("_best")
    return aggregate_per_key(candidates, keys, best).select(*keys, "_best.*")


def lookup(
    df: DataFrame,
    on: Sequence[Column],
    entries: Mapping[Hashable, Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` from a settings dictionary, with nulls for unmatched rows.

    Entry keys are strings, or tuples if ``on`` has several expressions. A small dictionary is
    inlined as a map literal. Spark searches those linearly, so a larger one uses a broadcast hash
    join. It was built in memory, so it is known to fit.
    """

    def encode_key(key: Hashable) -> str:
        return _KEY_SEPARATOR.join(map(str, key)) if len(on) > 1 else key

    key = reduce(lambda left, right: concat(left, lit(_KEY_SEPARATOR), right), on)
    if len(entries) > MAX_INLINE_ENTRIES:
        lookup_rows = [(encode_key(key), *values) for key, values in entries.items()]
        lookup_df = create_local_df(
            df.sparkSession, lookup_rows, f"_key string, {schema}"
        )
        result_df = df.withColumn("_key", key).join(
            broadcast(lookup_df), "_key", "left"
        )
        return result_df.drop("_key")
    names = [column.split()[0] for column in schema.split(",")]
    lookup_map = {
        encode_key(key): dict(zip(names, values)) for key, values in entries.items()
    }
    result_df = df.withColumn(
        "_found", typed_literal(lookup_map, f"map<string, struct<{schema}>>")[key]
    )
    return result_df.select("*", "_found.*").drop("_found")


def resolve_keys(
    children: DataFrame,
    parents: DataFrame,
    on: Sequence[str],
    id_column: str,
    how: str = "left",
) -> DataFrame:
    """Add the lowest id among the parents that share a child's legacy key."""
    parent_ids = aggregate_per_key(parents, on, F.min(id_column).alias(id_column))
    return children.join(parent_ids, list(on), how)


def keep_matching(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep the rows whose join key exists in ``other_df`` (left semi join)."""
    return df.join(aggregate_per_key(other_df, on), list(on), "left_semi")


def flag_matching(
    df: DataFrame, other_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null flag indicating whether each row's join key exists in ``other_df``."""
    keys_df = aggregate_per_key(other_df, on).withColumn(flag_col, lit(True))
    return df.join(keys_df, list(on), "left").withColumn(flag_col, isnotnull(flag_col))


def find_missing_rows(
    new_df: DataFrame, existing_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the new rows whose key does not exist yet (left anti join), keeping duplicates."""
    return new_df.join(aggregate_per_key(existing_df, on), list(on), "left_anti")


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, Column],
    where: Column | None = None,
) -> DataFrame:
    """Update the target rows that match ``source``, which must have one row per key.

    All assignments are evaluated against the pre-update values. Other rows and columns are
    unchanged. A column missing from the target is added, and is null for rows not updated.
    """
    joined_df = target.join(source.withColumn("_matched", lit(True)), list(on), "left")
    should_update = col("_matched") if where is None else col("_matched") & where
    updates = {
        name: when(should_update, value).otherwise(
            col(name) if name in target.columns else None
        )
        for name, value in assignments.items()
    }
    return joined_df.withColumns(updates).select(
        *dict.fromkeys([*target.columns, *assignments])
    )
