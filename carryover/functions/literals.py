"""Build single constant expressions from configured lists and mappings of any size."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def typed_literal(value: list | dict, schema: str) -> Column:
    """Return a list or mapping as a typed literal. Spark constant-folds it before the job runs."""
    return from_json(lit(json.dumps(value)), schema)


def sql_literal(value: int | str) -> str:
    """Format an integer or string as a safely escaped SQL literal."""
    if isinstance(value, int):
        return f"{value}L"
    return "'" + re.sub(r"[^\w ]", lambda match: f"\\U{ord(match[0]):08x}", value) + "'"


def null_safe_isin(column: str, values: Iterable[int | str | None]) -> Column:
    """Check whether a column's value is in ``values``, which may include None. Never null."""
    values = list(values)
    in_list = ", ".join(sql_literal(value) for value in values if value is not None)
    predicate = (
        f"{column} IS NOT NULL AND {column} IN ({in_list})" if in_list else "false"
    )
    return expr(f"{predicate} OR {column} IS NULL" if None in values else predicate)
