"""Round-trip tests that export staged tables as CSV and re-ingest them, for every extract type."""

import csv
import io
from collections import defaultdict

import pyarrow as pa
import pytest

from carryover.functions.dates import parse_mixed_date, format_iso_seconds
from carryover.plans.delivery import run_migration
from carryover.sources import layouts
from carryover.sources.extracts import KEYWORDS
from carryover.sources.source import Source
from carryover.sources.staged_files import (
    CUSTOM_FIELDS,
    INSURANCE,
    ORIGIN_KEYWORDS,
    StagedFiles,
)
from carryover.sources.warehouse import Warehouse
from tests.brute_force import clean
from tests.comparison import diff_rows
from tests.tables import make_column_rules, files, write_tables

TYPE_PREDICATES = {
    "bigint": pa.types.is_integer,
    "decimal": pa.types.is_decimal,
    "timestamp": pa.types.is_temporal,
}


def convert_to_extracts(tables):
    """Split staged tables into one table per extract, using the mapped column names."""
    accounts = tables["accounts"].flatten()
    key_cols = ["debt_code", "client_code"]
    custom_cols = [
        name for name in accounts.column_names if name.startswith("debt_info.")
    ]
    role_cols = [
        name
        for name in accounts.column_names
        if "." in name and name not in custom_cols
    ]
    extracts = {KEYWORDS[name]: tables[name] for name in ("payments", "costs")}
    extracts[KEYWORDS["accounts"]] = accounts.drop_columns([*custom_cols, *role_cols])
    extracts[INSURANCE] = accounts.select([*key_cols, *role_cols])
    extracts[CUSTOM_FIELDS] = flatten_struct(
        accounts.select([*key_cols, *custom_cols]), "debt_info"
    )
    for name, keywords in ORIGIN_KEYWORDS.items():
        for origin, keyword in keywords.items():
            origin_rows = tables[name].filter(
                [value == origin for value in tables[name]["origin"].to_pylist()]
            )
            struct_name = layouts.EVENT_DETAILS.get(origin)
            extracts[keyword] = flatten_struct(
                origin_rows.drop_columns("origin").flatten(), struct_name
            )
    return extracts


def flatten_struct(table, struct_name):
    selected = table.select(
        [c for c in table.column_names if c.rpartition(".")[0] in ("", struct_name)]
    )
    return selected.rename_columns(
        [name.rpartition(".")[2] for name in selected.column_names]
    )


def build_extract_inputs(extracts):
    contents, rules = {}, []
    for keyword, table in extracts.items():
        schema = table.drop_columns("client_code").schema
        dtypes = [
            next(
                (dtype for dtype, matches in TYPE_PREDICATES.items() if matches(t)),
                "string",
            )
            for t in schema.types
        ]
        rules += make_column_rules(keyword, *zip(schema.names, schema.names, dtypes))
        rows_by_client = defaultdict(list)
        for row in table.to_pylist():
            rows_by_client[row.pop("client_code")].append(row.values())
        for client, records in rows_by_client.items():
            buffer = io.StringIO()
            csv.writer(buffer).writerows([schema.names, *records])
            contents[f"D_{client}_RC_{keyword}.csv"] = buffer.getvalue().encode(
                "utf-8-sig"
            )
    return {"extract_files": files(contents), "mapping_rules": rules}


def clean_table(table):
    def clean_row(row):
        return {name: clean(v) if isinstance(v, str) else v for name, v in row.items()}

    return pa.Table.from_pylist(list(map(clean_row, table.to_pylist())), table.schema)


@pytest.fixture(scope="module")
def staged(spark, data_root):
    """Sample data for two clients, with deduplicated accounts and CSV-safe timestamp precision."""
    source = Source(spark, data_root / "sf0.01").with_custom_fields()
    tables = {
        name: source.staged(name).where(
            "client_code IN ('K4107', 'K4128') AND debt_code > 0"
        )
        for name in layouts.STAGED_TABLES
        if name != "notes"
    }
    tables["accounts"] = tables["accounts"].dropDuplicates(["debt_code"])
    truncated_timestamp = parse_mixed_date(format_iso_seconds("date_time_entered"))
    tables["payments"] = tables["payments"].withColumn(
        "date_time_entered", truncated_timestamp
    )
    return {name: df.toArrow() for name, df in tables.items()}


@pytest.fixture(scope="module")
def migrated(spark, data_root, staged, tmp_path_factory):
    delivery_dir = tmp_path_factory.mktemp("delivery")
    sample = Source(spark, data_root / "sf0.01")
    tables = build_extract_inputs(convert_to_extracts(staged))
    aliases_df = (
        sample.declared("mapping_rules").where("domain != 'column'").drop("rule_id")
    )
    tables["mapping_rules"] += aliases_df.toArrow().to_pylist()
    tables["lookup_labels"] = sample.declared("lookup_labels").toArrow().to_pylist()
    run_migration(spark, write_tables(delivery_dir, **tables), delivery_dir / "out")
    return Warehouse(spark, delivery_dir / "out")


def test_staged_tables_round_trip_through_csv(spark, staged, migrated):
    source = StagedFiles(migrated, ["K4107", "K4128"]).as_source(
        Source(spark, "unused"), True
    )
    for name, table in staged.items():
        diff = diff_rows(
            source.staged(name).toArrow().flatten(), clean_table(table.flatten())
        )
        assert not diff, name


def test_full_delivery_populates_model_tables(migrated):
    for table in (
        "contact_detail",
        "attribute_value",
        "policy",
        "instalment",
        "letter",
        "allocation",
    ):
        assert not migrated.read(table).isEmpty(), table
