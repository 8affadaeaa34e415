"""Compare the foreign key relationships (links) of two migrations whose surrogate keys may differ.

Comparing rows is not enough: a phone reassigned to another contact of the same debt still has a
``contact_id``. Each row is therefore reduced to a content hash, and each foreign key to the hash of
the row it references. Only these hashes and the IDs are materialized and shuffled.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, nullif

from carryover.functions.literals import null_safe_isin, sql_literal
from carryover.functions.text import quoted
from carryover.model.catalog import PARENT_TABLES
from carryover.operators.conform import union_all
from carryover.operators.joins import aggregate_per_key
from carryover.plans.comparison import (
    NO_CLIENT,
    LOAD_METADATA_COLUMNS,
    PublishedModel,
    is_id_column,
)
from carryover.runtime import apply_default_conf
from carryover.scratch import materialize

_TABLE_KEYS = ["client_code", "table_name"]
_COLUMN_KEYS = [*_TABLE_KEYS, "column_name"]
# The highest-cardinality join key comes first, since Spark sorts fastest when it has few ties.
_PARENT_KEYS = ["parent_id", "later", "client_code", "parent_table"]
_LINKS_TYPE = "array<struct<column_name string, parent_table string, parent_id bigint>>"
_UNSET, _DANGLING = 0, 1
_ALL_PARENT_TABLES = frozenset(PARENT_TABLES.values())


def _get_parent_tables(table: str, columns: Collection[str]) -> dict[str, str]:
    """Map each of a table's foreign key columns to its parent table."""
    foreign_keys = PARENT_TABLES.keys() - {f"{table}_id"}
    return {name: PARENT_TABLES[name] for name in columns if name in foreign_keys}


def _digests(
    model: PublishedModel, table: str, ignored_columns: Collection[str]
) -> DataFrame:
    """Return each row's ``id``, ``links``, debt code hash (``debt``) and non-ID ``content`` hash."""
    df, id_column = model.rows(table), f"{table}_id"
    column_names = sorted(set(df.columns) - {"_client", *ignored_columns})

    def build_hash_sql(columns: Collection[str]) -> str:
        cell_exprs = [
            f"nvl2({c}, xxhash64({sql_literal(c)}, {c}), NULL)"
            for c in map(quoted, columns)
        ]
        return f"xxhash64({', '.join([sql_literal(table), *cell_exprs])})"

    link_exprs = [
        f"struct('{name}', '{parent}', bigint({name}) AS id)"
        for name, parent in _get_parent_tables(table, column_names).items()
    ]
    return df.selectExpr(
        "_client AS client_code",
        f"{sql_literal(table)} AS table_name",
        f"bigint({quoted(id_column) if id_column in df.columns else 'NULL'}) AS id",
        f"{build_hash_sql([name for name in column_names if not is_id_column(table, name)])} AS content",
        f"{build_hash_sql({'debt_code'}.intersection(column_names))} AS debt",
        f"CAST(array({', '.join(link_exprs)}) AS {_LINKS_TYPE}) AS links",
    )


def _build_link_targets(digests_df: DataFrame, tables: Collection[str]) -> DataFrame:
    """Map each ID to ``leads_to``: its content hash if found on both sides, else its debt hash."""
    parents_df = digests_df.where(null_safe_isin("table_name", tables))
    join_keys = ["content", *_TABLE_KEYS]
    change_flags_df = aggregate_per_key(
        parents_df, join_keys, expr("min(later) = max(later) AS altered")
    )
    flagged_df = parents_df.join(
        change_flags_df.where("altered").hint("merge"), join_keys, "left"
    ).withColumnsRenamed({"table_name": "parent_table", "id": "parent_id"})
    return aggregate_per_key(
        flagged_df, _PARENT_KEYS, expr("min(IF(altered, debt, content)) AS leads_to")
    )


def _resolve_links(
    digests_df: DataFrame, parent_tables: Collection[str] = _ALL_PARENT_TABLES
) -> DataFrame:
    """Resolve each foreign key to ``leads_to``. Null keys are common, so they bypass the join."""
    links_df = digests_df.selectExpr("later", *_TABLE_KEYS, "content", "inline(links)")
    null_links_df = links_df.where("parent_id IS NULL").withColumn(
        "leads_to", lit(_UNSET)
    )
    targets_df = _build_link_targets(digests_df, parent_tables)
    resolved_df = links_df.where("parent_id IS NOT NULL").join(
        targets_df, _PARENT_KEYS, "left"
    )
    return union_all([null_links_df, resolved_df.fillna({"leads_to": _DANGLING})])


def _match_links(links_df: DataFrame) -> DataFrame:
    """Pair both sides' rows by content and count the pairs with an unchanged link (``stayed``).

    Links with equal counts on both sides match each other regardless of content, so they are
    aggregated map-side and only the remaining links are shuffled again.
    """
    return (
        links_df.groupBy("content", "leads_to", *_COLUMN_KEYS)
        .agg(expr("count_if(NOT later) AS was"), expr("count_if(later) AS now"))
        .withColumn("unsettled", expr("IF(was = now, NULL, content)"))
        .groupBy("unsettled", *_COLUMN_KEYS)
        .agg(
            expr("least(sum(was), sum(now)) AS paired"),
            expr("sum(least(was, now)) stayed"),
        )
    )


def compare_links(
    spark: SparkSession,
    output_dir: str,
    earlier_dir: str,
    ignored: Collection[str] = (),
) -> DataFrame:
    """Count rows whose parent changed since an earlier migration, per client and foreign key.

    ``rows_compared`` counts rows present in both migrations, disregarding IDs, load metadata and
    ``ignored`` columns; ``compare_migrations`` counts the rest. Duplicates are paired to minimize
    ``rows_moved``. A foreign key also counts as moved if it was set, cleared or left dangling.

    Rows with identical content are interchangeable. A modified parent is identified only by its
    debt code, so the change is not reported again for each child. Neither migration is modified.
    """
    apply_default_conf(spark)
    models = {
        False: PublishedModel(spark, earlier_dir),
        True: PublishedModel(spark, output_dir),
    }
    digests_df = union_all(
        _digests(model, table, {*LOAD_METADATA_COLUMNS, *ignored}).withColumn(
            "later", lit(is_later)
        )
        for is_later, model in models.items()
        for table in model.tables
    )
    parent_tables = {
        parent
        for model in models.values()
        for table in model.tables
        for parent in _get_parent_tables(table, model.rows(table).columns).values()
    }
    return (
        _match_links(_resolve_links(materialize(digests_df, "digests"), parent_tables))
        .groupBy(*_COLUMN_KEYS)
        .agg(
            expr("sum(paired) AS rows_compared"),
            expr("sum(paired - stayed) AS rows_moved"),
        )
        .withColumn("client_code", nullif("client_code", lit(NO_CLIENT)))
    )
