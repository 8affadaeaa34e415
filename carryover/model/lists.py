"""Parse lists of amounts and dates, and report items that fail to parse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from carryover.functions.dates import parse_mixed_date
from carryover.functions.numbers import parse_money
from carryover.model.build import OWNER_COLUMNS, Output
from carryover.operators.reshape import unpivot_roles, zip_explode


def explode_typed_items(
    rows: DataFrame,
    amounts: Mapping[str, str],
    days: Mapping[str, str],
    texts: Mapping[str, str] | None = None,
) -> tuple[DataFrame, Output]:
    """Explode parallel lists into typed columns, with the first amount list determining the rows.

    Apostrophes used for spreadsheet escaping are stripped. An item that still fails to parse as a
    number or date becomes null rather than failing the load, and is reported in ``list_issue``.
    """
    parsed_columns = {
        **{name: parse_money(name) for name in amounts},
        **{name: parse_mixed_date(name).cast("date") for name in days},
    }
    list_columns = {**amounts, **days, **(texts or {})}
    items = zip_explode(rows, list_columns, remove="'")
    issue_mappings = [
        {"list_name": list_columns[name], "item": when(isnull(value), col(name))}
        for name, value in parsed_columns.items()
    ]
    issues = unpivot_roles(items, [*OWNER_COLUMNS, "position"], issue_mappings).where(
        "item IS NOT NULL"
    )
    return items.withColumns(parsed_columns), Output("list_issue", issues)
