"""Conform DataFrames to a declared schema by cleaning, aligning and casting their columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, length, lit, substring, when
from pyspark.sql.types import StringType, StructField, StructType

from carryover.functions.dates import parse_mixed_date_sql
from carryover.functions.numbers import parse_integer_sql, parse_money_sql
from carryover.functions.text import clean_text_sql, quoted

AS_DELIVERED = "as_delivered"
TRUNCATED = "truncated"

_UNLIMITED_WIDTH = 2**31 - 1
_PARSERS = {
    "bigint": parse_integer_sql,
    "decimal": parse_money_sql,
    "timestamp": parse_mixed_date_sql,
}
_ISSUES_BY_KIND = {
    "bigint": "bad_number",
    "decimal": "bad_number",
    "timestamp": "bad_date",
}
_KINDS_BY_SPARK_TYPE = {
    "integer": "bigint",
    "long": "bigint",
    "decimal": "decimal",
    "date": "timestamp",
    "timestamp_ntz": "timestamp",
}


@dataclass(frozen=True)
class DeclaredColumn:
    """A staging column definition: source header, name, data type and maximum text width."""

    header: str
    name: str
    kind: str | None = "string"
    width: int | None = None

    @property
    def issue(self) -> str:
        """The issue code reported when type coercion loses data in this column."""
        return _ISSUES_BY_KIND.get(self.kind, TRUNCATED)

    def typed(self, text_col: str) -> Column:
        """Coerce a cleaned string column to the declared type or width."""
        if self.kind in _PARSERS:
            return expr(_PARSERS[self.kind](text_col))
        return (
            F.col(text_col)
            if self.width is None
            else substring(text_col, 1, self.width)
        )


def detect_coercion_issue(text_col: str, kind_col: str, width_col: str) -> Column:
    """Return a cleaned value's coercion issue, if any, using the type and width in its row."""
    issue = when(isnull(text_col), None)
    for kind, parse in _PARSERS.items():
        parse_failed = expr(f"{parse(text_col)} IS NULL")
        issue = issue.when(
            F.col(kind_col) == kind, when(parse_failed, _ISSUES_BY_KIND[kind])
        )
    return issue.when(length(text_col) > F.col(width_col), TRUNCATED)


def clean_columns(df: DataFrame, upper: Collection[str] = ()) -> DataFrame:
    """Clean every top-level string column, and upper-case those named in ``upper``."""

    def build_clean_sql(name: str) -> str:
        sql = clean_text_sql(quoted(name))
        return f"{f'upper({sql})' if name in upper else sql} AS {quoted(name)}"

    return df.selectExpr(
        [
            (
                build_clean_sql(field.name)
                if isinstance(field.dataType, StringType)
                else quoted(field.name)
            )
            for field in df.schema
        ]
    )


def flatten_struct(df: DataFrame, struct_col: str, prefix: str = "") -> DataFrame:
    """Flatten a struct into prefixed top-level columns, cleaning its string fields."""
    fields = {}
    for field in df.schema[struct_col].dataType:
        path = f"{quoted(struct_col)}.{quoted(field.name)}"
        is_string = isinstance(field.dataType, StringType)
        fields[prefix + field.name] = clean_text_sql(path) if is_string else path
    other_cols = [
        quoted(name) for name in df.columns if name != struct_col and name not in fields
    ]
    return df.selectExpr(
        *other_cols, *[f"{sql} AS {quoted(name)}" for name, sql in fields.items()]
    )


def coerce_types(cells: DataFrame, columns: Sequence[DeclaredColumn]) -> DataFrame:
    """Clean string columns and coerce them to their declared types without dropping rows.

    Invalid numbers and dates become null and overlong text is truncated. The ``as_delivered``
    struct keeps the cleaned text of only those values, so they can be recovered.
    """
    if not columns:
        return cells
    names = [quoted(column.name) for column in columns]
    text_cols = [f"_text_{index}" for index in range(len(columns))]
    other_cols = [name for name in map(quoted, cells.columns) if name not in names]
    clean_exprs = [
        f"{clean_text_sql(name)} AS {text}" for name, text in zip(names, text_cols)
    ]
    typed_exprs = {
        column.name: column.typed(text) for column, text in zip(columns, text_cols)
    }
    typed_df = cells.selectExpr(*other_cols, *clean_exprs).withColumns(typed_exprs)
    loss_exprs = [
        f"IF({name} {'IS NULL' if column.kind in _PARSERS else f'!= {text}'}, {text}, NULL) {name}"
        for column, name, text in zip(columns, names, text_cols)
    ]
    return typed_df.selectExpr(
        *other_cols, *names, f"struct({', '.join(loss_exprs)}) AS {AS_DELIVERED}"
    )


def coerce_array(
    df: DataFrame, cells: str, columns: Sequence[DeclaredColumn]
) -> DataFrame:
    """Coerce an array with one element per declared column, as :func:`coerce_types` would.

    That function generates cleaning and parsing code per column, which for hundreds of columns
    takes longer to compile than to run. This one groups values into one array per type, so the plan
    has one cleaner and parser per type and only an array lookup per column.
    """
    indices_by_kind = defaultdict(list)
    for index, column in enumerate(columns):
        indices_by_kind[column.kind if column.kind in _PARSERS else "string"].append(
            index
        )
    text_exprs, value_exprs, loss_exprs, element_refs = [], [], [], {}
    for kind, indices in indices_by_kind.items():
        selected = f"transform(array({', '.join(map(str, indices))}), i -> {cells}[i])"
        cleaned = f"IF(cell IS NULL, NULL, {clean_text_sql('cell')})"
        text_exprs.append(f"transform({selected}, cell -> {cleaned}) AS _texts_{kind}")
        if kind in _PARSERS:
            parsed = f"IF(text IS NULL, NULL, {_PARSERS[kind]('text')})"
            typed = f"transform(_texts_{kind}, text -> {parsed})"
            is_lossy = "value IS NULL"
        else:
            widths = [
                _UNLIMITED_WIDTH if columns[i].width is None else columns[i].width
                for i in indices
            ]
            truncate_args = f"array({', '.join(map(str, widths))}), (text, width) -> substr(text, 1, width)"
            typed = f"zip_with(_texts_{kind}, {truncate_args})"
            is_lossy = "value != text"
        value_exprs.append(f"{typed} AS _values_{kind}")
        compare_args = f"_texts_{kind}, _values_{kind}, (text, value) -> IF({is_lossy}, text, NULL)"
        loss_exprs.append(f"zip_with({compare_args}) AS _lost_{kind}")
        element_refs |= {
            index: f"{kind}[{position}]" for position, index in enumerate(indices)
        }

    def unpack_arrays(prefix: str) -> list[str]:
        return [
            f"{prefix}_{element_refs[i]} AS {quoted(col.name)}"
            for i, col in enumerate(columns)
        ]

    other_cols = list(map(quoted, df.drop(cells).columns))
    return (
        df.selectExpr(*other_cols, *text_exprs)
        .selectExpr("*", *value_exprs)
        .selectExpr("*", *loss_exprs)
        .selectExpr(
            *other_cols,
            *unpack_arrays("_values"),
            f"struct({', '.join(unpack_arrays('_lost'))}) AS {AS_DELIVERED}",
        )
    )


def conform_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform a DataFrame to ``schema``, adding missing columns as null and dropping extras.

    String columns with a numeric, date or timestamp target type are parsed by the staging rules.
    """
    source_types = dict(df.dtypes)

    def conform_field(field: StructField) -> Column | str:
        name = quoted(field.name)
        kind = _KINDS_BY_SPARK_TYPE.get(field.dataType.typeName())
        if source_types.get(field.name) == field.dataType.simpleString():
            return name
        value = F.col(name) if field.name in source_types else lit(None)
        if kind and source_types.get(field.name) == "string":
            value = expr(_PARSERS[kind](name))
        return value.try_cast(field.dataType).alias(field.name)

    return df.select(*map(conform_field, schema))


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null.

    The unions form a balanced tree because Spark re-analyses the whole subplan of each union.
    """
    first, *rest = parts = list(parts)
    if not rest:
        return first
    mid = len(parts) // 2
    return union_all(parts[:mid]).unionByName(
        union_all(parts[mid:]), allowMissingColumns=True
    )
