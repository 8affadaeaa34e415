"""Write small batches of job metadata records."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from carryover import filesystem
from carryover.runtime import to_arrow_table
from carryover.sources.warehouse import Warehouse, Write


def write_records(
    warehouse: Warehouse,
    table: str,
    rows: Iterable[Sequence],
    schema: str,
    key: str | None = None,
    values: Sequence | None = None,
    overwrite: bool = False,
) -> Write:
    """Write in-memory rows like :meth:`Warehouse.write`, but without running a Spark job."""
    folder = f"{table}/{uuid.uuid4().hex}"
    buffer = io.BytesIO()
    pq.write_table(to_arrow_table(rows, StructType.fromDDL(schema)), buffer)
    path = f"{warehouse.root}/{folder}/records.parquet"
    filesystem.write_bytes(warehouse.spark, path, buffer.getvalue())
    return Write(table, folder, schema, key, values, overwrite)
