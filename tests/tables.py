"""Helpers to build test input directories. All names, numbers and text here are synthetic."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carryover.sources import layouts

SCHEMAS = {
    **layouts.SCHEMAS_BY_TABLE,
    "legacy_accounts": f"""{layouts.ACCOUNTS_SCHEMA},
        debt_info struct<agent_name string, third_party_auth int>""",
    "legacy_costs": """debt_code bigint, client_code string, chg_deb decimal(18,2),
        chg_col decimal(18,2), chg_adm decimal(18,2), chg_zzz decimal(18,2)""",
}

_NON_NULLABLE_COLUMNS = {
    "legacy_arrangements": """amount arrangement_date debt_code first_instal_date instalment_amounts
        instalment_dates last_instal_date no_instalments sms_reminder total_paid""",
    "mapping_rules": "code",
}
_ALWAYS_POPULATED_COLUMNS = (
    "client_code origin line_no row_id table_name domain label_id rule_id".split()
)
_TABLES_WITH_UNIQUE_ROWS = (
    "legacy_notes",
    "target_rows",
    "lookup_labels",
    "mapping_rules",
)
_MISMATCHABLE_KEYS = (
    "debt_code client_code zid party_code account_id contact_id parent_id".split()
)
_FALLBACK_DOMAINS = (
    "arrangement_type",
    "closure_reason",
    "relationship",
    "complainant",
)


def labels(domain: str, *entries: str | dict, first_id: int = 1) -> list[dict]:
    """Build active label rows with sequential IDs; each entry is a label or a dict of fields."""
    label_fields = [
        entry if isinstance(entry, dict) else {"label": entry} for entry in entries
    ]
    return [
        {"domain": domain, "label_id": label_id, "active": True, **fields}
        for label_id, fields in enumerate(label_fields, first_id)
    ]


def rules(domain: str, **label_by_code: str | None) -> list[dict]:
    """Build alias rules that map codes to labels for a domain."""
    return [
        {"domain": domain, "code": code, "label": label}
        for code, label in label_by_code.items()
    ]


def make_column_rules(keyword: str, *columns: tuple) -> list[dict]:
    """Build column rules scoped to ``keyword`` from (header, name, kind[, width]) tuples."""
    fields = ("code", "label", "kind", "width")
    return [
        {"domain": "column", "scope": keyword, **dict(zip(fields, c))} for c in columns
    ]


def files(contents: dict[str, bytes]) -> list[dict]:
    """Build ``extract_files`` rows from a mapping of file name to content."""
    dropped_at = datetime(2025, 7, 1)
    return [
        {"file_name": n, "dropped_at": dropped_at, "content": c}
        for n, c in contents.items()
    ]


def write_part(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file. Omitted columns without a default are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    rows_with_defaults = [
        {"client_code": "A", "rule_id": n, "line_no": n, **row}
        for n, row in enumerate(rows)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows_with_defaults, schema), path)


def write_tables(output_dir: Path, **rows: list[dict]) -> str:
    """Write every input table to ``output_dir``. Tables are empty unless rows are provided."""
    for table_name in SCHEMAS:
        write_part(
            output_dir / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(output_dir)


def write_perturbed_tables(sample_dir: Path, output_dir: Path, seed: int) -> str:
    """Copy sample tables, injecting nulls, mismatched keys, text noise and duplicate rows."""
    rng = random.Random(seed)

    def perturb_text(text: str) -> str:
        return rng.choice(
            [text.lower(), f"\u2003{text}\t", f"\u00a0{text.swapcase()} \r\n"]
        )

    def perturb_row(row: dict, required_columns: list[str], rate: float) -> dict:
        perturbed = dict(row)
        for column, value in row.items():
            if column not in required_columns and rng.random() < rate:
                perturbed[column] = None
            elif isinstance(value, dict):
                perturbed[column] = perturb_row(value, [], rate)
            elif isinstance(value, str) and column not in (
                "table_name",
                "domain",
                "scope",
                "kind",
            ):
                if value.isascii() and rng.random() < rate:
                    perturbed[column] = perturb_text(value)
        return perturbed

    for table_name in SCHEMAS:
        table = pq.read_table(sample_dir / f"{table_name}.parquet")
        rows = table.to_pylist()
        required_columns = [
            *_ALWAYS_POPULATED_COLUMNS,
            *_NON_NULLABLE_COLUMNS.get(table_name, "").split(),
        ]
        if table_name in ("lookup_labels", "mapping_rules"):
            protected_domains = (*_FALLBACK_DOMAINS, "column")
            rows = [
                (
                    row
                    if row["domain"] in protected_domains
                    else perturb_row(row, required_columns, 0.02)
                )
                for row in rows
            ]
        elif table_name != "extract_files":
            if table_name not in _TABLES_WITH_UNIQUE_ROWS:
                rows += rng.sample(rows, len(rows) // 5)
            rows = [perturb_row(row, required_columns, 0.04) for row in rows]
            for row in rows:
                for key in _MISMATCHABLE_KEYS:
                    if key in row and rng.random() < 0.02:
                        row[key] = rng.choice(rows)[key]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)
