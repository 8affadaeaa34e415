"""Run streams with the available-now trigger and write their micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from carryover.sources import layouts
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse, Write

BATCH_ID_COLUMN = "batch_id"


def file_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file stream options. No file is skipped by age, as mtime may not be arrival time."""
    rate_limit = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    return {"maxFileAge": "36500d", **rate_limit}


def read_stream(
    source: Source, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a stream of its existing and new Parquet files."""
    reader = source.spark.readStream.schema(layouts.SCHEMAS_BY_TABLE[table])
    # The braces make the path a glob, which can match a single file as well as a folder.
    return reader.options(**file_options(files_per_batch)).parquet(
        source.path(f"{{{table}}}")
    )


def run_available_now(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Process all available data and stop. A later call resumes from the checkpoint.

    A stream writes a state file per shuffle partition and batch, and its partition count is fixed
    by the session's setting on first start. ``state_partitions`` lowers it for small state.
    """
    conf = stream_df.sparkSession.conf
    conf_key = "spark.sql.shuffle.partitions"
    writer = stream_df.writeStream.foreachBatch(on_batch).trigger(availableNow=True)
    checkpoint = f"{warehouse.root}/_checkpoints/{name}"
    with ExitStack() as stack:
        if state_partitions:
            stack.callback(conf.set, conf_key, conf.get(conf_key))
            conf.set(conf_key, state_partitions)
        query = writer.start(outputMode=output_mode, checkpointLocation=checkpoint)
    query.awaitTermination()


def write_batch(
    warehouse: Warehouse, table: str, df: DataFrame, batch_id: int
) -> Write:
    """Write a batch idempotently: once committed, it overwrites any earlier attempt."""
    batch_df = df.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("bigint"))
    return warehouse.write(table, batch_df, BATCH_ID_COLUMN, [batch_id])


def compact_batches(
    warehouse: Warehouse, table: str, order_by: Sequence[str], folders: int
) -> None:
    """Compact each tier with at least ``folders`` folders into sorted range partitions.

    Folders are tiered by batch count, so folder count and write amplification grow only
    logarithmically with the number of batches. Rows keep their batch id, so replay still works.
    """
    tier_size = 1
    while tier_size * folders <= len(warehouse.slices(table)):
        tier_writes = [
            w
            for w in warehouse.writes(table)
            if tier_size <= len(w.values) < tier_size * folders
        ]
        if len(tier_writes) >= folders:
            repartitioned_df = warehouse.read_back(*tier_writes).repartitionByRange(
                *order_by
            )
            batch_ids = sorted(
                batch_id for write in tier_writes for batch_id in write.slices
            )
            warehouse.publish(
                table,
                repartitioned_df.sortWithinPartitions(*order_by),
                BATCH_ID_COLUMN,
                batch_ids,
            )
        tier_size *= folders


@dataclass(frozen=True)
class MergedTable:
    """A keyed merge-on-read table whose upsert cost scales with batch size, not table size.

    Each batch appends new versions of the rows it changes. Reads apply ``merge`` to get one
    row per key, and the table is compacted every ``compact_after`` batches.
    """

    warehouse: Warehouse
    name: str
    merge: Callable[[DataFrame], DataFrame]
    compact_after: int = 16

    def add(self, df: DataFrame, batch_id: int, *other_writes: Write) -> None:
        """Commit a batch's rows, one per key, atomically with that batch's other writes."""
        warehouse = self.warehouse
        warehouse.commit(write_batch(warehouse, self.name, df, batch_id), *other_writes)
        if len(warehouse.writes(self.name)) > self.compact_after:
            warehouse.commit(warehouse.write(self.name, self.read(), BATCH_ID_COLUMN))

    def read(self) -> DataFrame:
        """Return the merged table, with one row per key."""
        versions_df = self.warehouse.read(self.name)
        return (
            self.merge(versions_df)
            if len(self.warehouse.writes(self.name)) > 1
            else versions_df
        )
