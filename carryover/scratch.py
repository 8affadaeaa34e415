"""Store intermediate tables in the session's checkpoint directory, shared by all executors."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from carryover import filesystem
from carryover.errors import MigrationError
from carryover.runtime import map_concurrently

_lock = threading.Lock()
_created_in_scope: ContextVar[list | None] = ContextVar("made_in_scope", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path without creating it."""
    return f"{_get_checkpoint_directory(spark).rstrip('/')}/carryover-{label}-{uuid.uuid4().hex}"


def _get_checkpoint_directory(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if not sc.master.startswith("local"):
            raise MigrationError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="carryover-"))
        return sc.getCheckpointDir()


def save_plainly(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a new directory as Parquet and read it back."""
    rows.write.parquet(
        folder, mode="errorifexists", partitionBy=list(partition_by) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(
    rows: DataFrame,
    label: str,
    save: Callable[[DataFrame, str], DataFrame] = save_plainly,
) -> DataFrame:
    """Write a DataFrame to a new scratch directory, as plain Parquet by default, and read it back.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, label)
    materialized_df = save(rows, folder)
    if (created_folders := _created_in_scope.get()) is not None:
        created_folders.append((spark, folder))
    return materialized_df


def materialize_each(dfs: Sequence[DataFrame], label: str) -> DataFrame:
    """Write same-schema DataFrames concurrently, one job each, and read them back in one scan."""

    def save_all(first_df: DataFrame, folder: str) -> DataFrame:
        spark = first_df.sparkSession
        map_concurrently(
            spark, lambda i: dfs[i].write.parquet(f"{folder}/{i}"), range(len(dfs))
        )
        return spark.read.schema(first_df.schema).parquet(
            folder, recursiveFileLookup=True
        )

    return materialize(dfs[0], label, save_all)


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """On exit, delete only the directories that :func:`materialize` created within this context.

    Use this for jobs that publish everything they need to keep before returning.
    """
    created_folders: list[tuple[SparkSession, str]] = []
    token = _created_in_scope.set(created_folders)
    try:
        yield
    finally:
        _created_in_scope.reset(token)
        for spark, folder in created_folders:
            fs, path = filesystem.get_fs_and_path(spark, folder)
            fs.delete(path, True)
