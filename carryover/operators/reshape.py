"""Explode pipe-delimited lists and unpivot wide column groups into rows, without shuffling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    replace,
    split,
    struct,
    when,
)

from carryover.functions.literals import typed_literal
from carryover.functions.numbers import MONEY
from carryover.functions.text import clean_text, quoted

LIST_SEPARATOR = r"\|"

# Maps each attribute value column to its SQL type and the source types it stores.
_VALUE_SLOTS = {
    "value_string": ("string", ("string",)),
    "value_int": ("int", ("boolean", "byte", "short", "integer")),
    "value_decimal": (MONEY, ("long", "float", "double", "decimal")),
    "value_time": ("timestamp_ntz", ("date", "timestamp", "timestamp_ntz")),
}


def zip_explode(
    df: DataFrame, list_cols: Mapping[str, str], remove: str = ""
) -> DataFrame:
    """Explode parallel lists into one row per element, with a 1-based ``position``.

    ``list_cols`` maps each output column to its source column. The first list sets the row count;
    shorter or null lists are padded with null and longer ones are truncated. The substring
    ``remove`` is removed before items are cleaned. An empty item is null but keeps its position.
    """

    def split_items(column: str) -> Column:
        return split(replace(column, lit(remove)) if remove else column, LIST_SEPARATOR)

    (first_name, first_source), *other_lists = list_cols.items()
    exploded_df = df.withColumns(
        {f"_{name}_items": split_items(source) for name, source in other_lists}
    )
    exploded_df = exploded_df.select(
        "*", posexplode(split_items(first_source)).alias("_index", "_item")
    )
    aligned_df = exploded_df.withColumns(
        {
            "position": expr("_index + 1"),
            first_name: F.col("_item"),
            **{name: get(f"_{name}_items", "_index") for name, _ in other_lists},
        }
    ).drop("_index", "_item", *[f"_{name}_items" for name, _ in other_lists])
    return aligned_df.withColumns({name: clean_text(name) for name in list_cols})


def explode_multivalue(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Explode a list into one row per non-blank item, with the cleaned item in ``output_col``."""
    return (
        zip_explode(df, {output_col: column})
        .where(isnotnull(output_col))
        .drop("position")
    )


def split_positional(
    df: DataFrame, column: str, output_cols: Sequence[str]
) -> DataFrame:
    """Split a list and assign its cleaned leading items to ``output_cols`` by position."""
    split_df = df.withColumn("_items", split(column, LIST_SEPARATOR))
    expanded_df = split_df.withColumns(
        {name: get("_items", index) for index, name in enumerate(output_cols)}
    )
    return expanded_df.withColumns(
        {name: clean_text(name) for name in output_cols}
    ).drop("_items")


def unpivot_roles(
    df: DataFrame,
    id_cols: Sequence[str],
    roles: Sequence[Mapping[str, Column | str | int | None]],
) -> DataFrame:
    """Unpivot repeating column groups into one row per group, in a single scan.

    Each role maps the same output column names to expressions or literals.
    """
    structs = [
        struct(*[lit(role[name]).alias(name) for name in roles[0]]) for role in roles
    ]
    return df.select(*id_cols, inline(array(*structs)))


def get_amount_columns_by_code(df: DataFrame, prefix: str) -> dict[str, str]:
    """Return the columns named ``<prefix><code>``, keyed by upper-cased code."""
    amount_cols = [name for name in df.columns if name.lower().startswith(prefix)]
    return {name[len(prefix) :].upper(): name for name in amount_cols}


def unpivot_amounts(
    df: DataFrame,
    id_cols: Sequence[str],
    cols_by_code: Mapping[str, str],
    code_col: str,
) -> DataFrame:
    """Unpivot money columns, keyed by code, into one ``amount`` row per non-zero value."""
    amounts = f"CAST(array({', '.join(map(quoted, cols_by_code.values()))}) AS array<{MONEY}>)"
    exploded_df = df.selectExpr(*id_cols, f"posexplode({amounts}) AS (_index, amount)")
    code_expr = get(typed_literal(list(cols_by_code), "array<string>"), "_index").alias(
        code_col
    )
    return exploded_df.where("amount != 0").select(*id_cols, code_expr, "amount")


def unpivot_attributes(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot non-id columns into one row per non-null ``field``, with typed value columns."""

    def build_attribute(name: str, kind: str) -> Column:
        value_col = next(
            (col for col, (_, kinds) in _VALUE_SLOTS.items() if kind in kinds), None
        )
        values = [
            expr(
                f"CAST({quoted(name) if col == (value_col or 'value_string') else 'NULL'} AS {sql_type})"
            )
            for col, (sql_type, _) in _VALUE_SLOTS.items()
        ]
        return when(isnotnull(quoted(name)), struct(lit(name), *values))

    fields = [field for field in df.schema if field.name not in id_cols]
    attributes = array(
        *[build_attribute(field.name, field.dataType.typeName()) for field in fields]
    )
    unpivoted_df = df.select(*id_cols, inline(attributes).alias("field", *_VALUE_SLOTS))
    return unpivoted_df.where("field IS NOT NULL")
