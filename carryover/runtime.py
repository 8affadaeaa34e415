"""Spark session setup and job execution helpers."""

from __future__ import annotations

import contextvars
import operator
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carryover.errors import MigrationError

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_BOOKKEEPING_ROWS = 200_000
MAX_CONCURRENT_JOBS = 8
# Each task reports metrics to the driver for every scan in its stage, not just its own.
# Driver traffic for a union therefore grows with the table count times the total task count.
MAX_TABLES_PER_JOB = 6

# These settings affect execution only, never query results.
_DEFAULT_SPARK_CONF = {
    # Builders join and then group on the debt key. By default, Spark reuses that partitioning
    # rather than adding a shuffle to split a partition skewed by a holding account.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cleaning a wide table generates a method that exceeds the JVM's JIT compilation limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each ordered row numbering collects three times this many full sort keys per shuffle partition.
    # This matches Spark's RDD sort sample size and still balances ranges to within about an eighth.
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "20",
    # Arrow batches use off-heap memory: one copy in the JVM and many times that in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Jobs return the same results on any other session."""
    builder = SparkSession.builder.appName("carryover").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Recording a Python call site per expression triples the time to build a plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A migration generates far more classes than the default codegen cache size of 100.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_default_conf(spark: SparkSession) -> None:
    """Apply the default Spark configuration without overriding values set on the session."""
    for key, value in _DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def collect_bookkeeping(rows: DataFrame, description: str) -> list[Row]:
    """Collect job metadata, such as rules or clients, raising if it exceeds the row limit."""
    collected_rows = rows.take(MAX_BOOKKEEPING_ROWS + 1)
    if len(collected_rows) > MAX_BOOKKEEPING_ROWS:
        raise MigrationError(
            f"more than {MAX_BOOKKEEPING_ROWS:,} {description} in one run"
        )
    return collected_rows


def to_arrow_table(rows: Iterable[Sequence], layout: StructType) -> pa.Table:
    """Convert metadata rows to an Arrow table with the given schema."""
    records = [dict(zip(layout.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(layout))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Convert metadata rows to a single-partition DataFrame that needs no Python worker."""
    parsed_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        to_arrow_table(rows, parsed_schema), parsed_schema
    ).coalesce(1)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an action on each item concurrently, so straggler tasks do not leave the cluster idle."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(action),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently and return their results in argument order."""
    return map_concurrently(spark, operator.call, actions)
