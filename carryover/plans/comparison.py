"""Compare two migrations, such as a rehearsal and the cut-over, whose ids may differ.

A first pass sums hashes per client and column using map-side aggregation. Row hashes are shuffled
and matched only where those checksums differ, so identical data costs one scan and no row shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, xxhash64

from carryover.audit.loads import LINEAGE_COLUMNS
from carryover.errors import MigrationError
from carryover.functions.literals import null_safe_isin, sql_literal
from carryover.functions.numbers import signed_total_sql
from carryover.functions.text import quoted
from carryover.model.build import list_model_tables
from carryover.model.catalog import PARENT_TABLES
from carryover.operators.aggregate import fill_nulls_with_zero
from carryover.operators.conform import union_all
from carryover.operators.joins import lookup
from carryover.plans.loads import LoadRegister
from carryover.runtime import collect_bookkeeping, apply_default_conf
from carryover.scratch import materialize
from carryover.sources.warehouse import Warehouse

LOAD_METADATA_COLUMNS = (*LINEAGE_COLUMNS, "create_time")
NO_CLIENT = ""

_EARLIER, _LATER = -1, 1
_REPORT_KEYS = ["client_code", "table_name"]


def is_id_column(table: str, column: str) -> bool:
    """Return whether a column is the table's surrogate key or a foreign key."""
    return column in PARENT_TABLES or column == f"{table}_id"


class PublishedModel:
    """The published tables of one migration output, with a load-to-client mapping."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._warehouse = Warehouse(spark, output_dir)
        self.tables = list_model_tables(self._warehouse)
        if not self.tables:
            raise MigrationError(f"no model is published in {output_dir}")
        loads = LoadRegister(self._warehouse).current()
        self._clients = {str(load_id): (client,) for client, load_id in loads.items()}

    def rows(self, table: str) -> DataFrame:
        """Read a table and add a ``_client`` column looked up by load id."""
        df = self._warehouse.read(table)
        with_client_df = lookup(
            df, [col("load_id").cast("string")], self._clients, "_client string"
        )
        return with_client_df.fillna({"_client": NO_CLIENT})

    def cell_hashes(self, table: str, ignored_columns: Collection[str]) -> DataFrame:
        """Return each row's ``_client`` and a hash of each cell, preserving nulls.

        All non-null ids hash to the same value.
        """
        df = self.rows(table)

        def build_hash_expr(column: str) -> str:
            value = 0 if is_id_column(table, column) else quoted(column)
            return (
                f"nvl2({quoted(column)}, xxhash64({value}), NULL) AS {quoted(column)}"
            )

        columns = [
            column
            for column in df.columns
            if column not in {"_client", *ignored_columns}
        ]
        return df.selectExpr("_client", *map(build_hash_expr, columns))


def _hashed_rows(
    models: Mapping[int, PublishedModel], table: str, ignored_columns: Collection[str]
) -> DataFrame:
    """Union a table from both migrations, with a ``sign``, hashed ``cells`` and a row ``hash``."""
    combined_df = union_all(
        model.cell_hashes(table, ignored_columns).withColumn("_sign", lit(sign))
        for sign, model in models.items()
        if table in model.tables
    )
    columns = map(quoted, sorted(set(combined_df.columns) - {"_client", "_sign"}))
    cells_expr = f"struct({', '.join(f'nvl({name}, 0L) AS {name}' for name in columns)}) AS cells"
    key_exprs = ("_client AS client_code", f"{sql_literal(table)} AS table_name")
    return combined_df.selectExpr(*key_exprs, "_sign AS sign", cells_expr).withColumn(
        "hash", xxhash64("cells")
    )


def _aggregate_totals(rows: DataFrame) -> DataFrame:
    def build_mismatch_expr(value: str) -> str:
        return f"{signed_total_sql(value, 'sign')} != 0"

    changed_columns_sql = ", ".join(
        f"IF({build_mismatch_expr(f'cells.{quoted(name)}')}, {sql_literal(name)}, NULL)"
        for name in rows.schema["cells"].dataType.names
    )
    return rows.groupBy(*_REPORT_KEYS).agg(
        expr(f"count_if(sign = {_EARLIER}) AS earlier_rows"),
        expr(f"count_if(sign = {_LATER}) AS later_rows"),
        expr(f"array_compact(array({changed_columns_sql})) AS changed_columns"),
        expr(f"{build_mismatch_expr('hash')} AS differs"),
    )


def _count_unmatched_rows(rows: DataFrame) -> DataFrame:
    net_counts_df = rows.groupBy(*_REPORT_KEYS, "hash").agg(
        F.sum("sign").alias("balance")
    )
    return net_counts_df.groupBy(*_REPORT_KEYS).agg(
        expr("sum(greatest(-balance, 0)) AS rows_removed"),
        expr("sum(greatest(balance, 0)) AS rows_added"),
    )


def compare_migrations(
    spark: SparkSession,
    output_dir: str,
    earlier_dir: str,
    ignored_columns: Collection[str] = (),
) -> DataFrame:
    """Report differences from an earlier migration per client and table, modifying neither output.

    Rows are compared as multisets, excluding load metadata and ``ignored_columns``. Surrogate and
    foreign keys are compared only on whether they are null. A modified row counts in both
    ``rows_removed`` and ``rows_added``, and ``changed_columns`` lists the columns whose multisets
    of values differ. A table missing from one side is treated as empty, and a missing column as
    null. A client with no rows in a table gets no report row for it. Use ``compare_links`` to
    compare the rows that foreign keys reference.
    """
    apply_default_conf(spark)
    dirs_by_sign = {_EARLIER: earlier_dir, _LATER: output_dir}
    models = {sign: PublishedModel(spark, path) for sign, path in dirs_by_sign.items()}
    tables = sorted({table for model in models.values() for table in model.tables})
    hashed_dfs = {
        table: _hashed_rows(models, table, {*LOAD_METADATA_COLUMNS, *ignored_columns})
        for table in tables
    }
    totals_df = materialize(
        union_all(map(_aggregate_totals, hashed_dfs.values())), "totals"
    )
    changed_clients_df = (
        totals_df.where("differs").groupBy("table_name").agg(collect_set("client_code"))
    )
    candidate_dfs = [
        hashed_dfs[table].where(null_safe_isin("client_code", clients))
        for table, clients in collect_bookkeeping(changed_clients_df, "tables")
    ]
    row_hashes_df = union_all(
        df.drop("cells") for df in candidate_dfs or [hashed_dfs[tables[0]].limit(0)]
    )
    count_columns = ["earlier_rows", "later_rows", "rows_removed", "rows_added"]
    report_df = fill_nulls_with_zero(
        totals_df.join(_count_unmatched_rows(row_hashes_df), _REPORT_KEYS, "left"),
        count_columns,
    )
    client_expr = f"nullif(client_code, '{NO_CLIENT}') AS client_code"
    return report_df.selectExpr(
        client_expr, "table_name", *count_columns, "changed_columns"
    )
