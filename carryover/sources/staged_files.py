"""Read staged extracts as the legacy tables that the builders expect.

The ``column`` rules map an extract's columns to those of its destination table. For activity
extracts they may also map to fields of the details struct, and for the insurance extract they use
the form ``<struct>.<field>``. Every column of the custom-field extract is a custom field.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, upper
from pyspark.sql.types import StructField, StructType

from carryover.functions.literals import null_safe_isin
from carryover.functions.numbers import MONEY
from carryover.functions.text import quoted
from carryover.operators.conform import AS_DELIVERED, conform_columns, union_all
from carryover.operators.joins import select_best_match
from carryover.operators.reshape import get_amount_columns_by_code
from carryover.runtime import create_local_df
from carryover.sources import layouts
from carryover.sources.extracts import KEYWORDS, staging_table
from carryover.sources.layouts import CHARGE_PREFIX
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse

# Extract keywords by table and origin, for tables that are fed by several extracts.
ORIGIN_KEYWORDS = {
    "parties": {"DEBTOR": "DEBTOR", "RELATED": "RELATEDPARTY"},
    "invoices": {
        "INVOICE": "DRDBINVOICE",
        "MEDICAL": "DRMEDINV",
        "STATEMENT": "STATEMENT",
    },
    "arrangements": {"DEAL": "DEAL", "PLAN": "ARRANGEMENT"},
    "activity": {
        "SMS": "SMS",
        "EMAIL": "EMAIL_EXTRACT",
        "DOCUMENT": "DOCHIST_EXTRACT",
        "CONTACT": "DEBT_CONTACTS",
        "IDENTITY": "POI",
        "TREATMENT": "TREATMENT",
        "COMPLAINT": "COMPLAINT_EXTRACT",
    },
}
# The keywords of the extracts that add columns to a debt's account rows.
CUSTOM_FIELDS = "DRDEBTINFO"
INSURANCE = "DRINSURANCE"

ADDITIONAL_KEYWORDS = {CUSTOM_FIELDS, INSURANCE}.union(
    *map(dict.values, ORIGIN_KEYWORDS.values())
)

_DEBT_KEYS = ("debt_code", "client_code")
_RECORD_POSITION_COLUMNS = ("sequence_no", "file_name", "record_no")
_KEY_SCHEMA = "debt_code bigint, client_code string"
_LINE_NO_FIELD = "line_no struct<sequence_no int, file_name string, record_no bigint>"


@dataclass(frozen=True)
class StagedFiles:
    """The extracts staged in a warehouse for a set of clients."""

    warehouse: Warehouse
    clients: Collection[str]

    def as_source(self, source: Source, further: bool = False) -> Source:
        """Return a source backed by these files, with debts keyed by debt and client code.

        It includes accounts, payments, notes and costs. ``further`` adds the remaining tables.
        """
        tables = {
            "accounts": self._accounts(further),
            "payments": self._conformed(KEYWORDS["payments"], layouts.PAYMENTS),
            "notes": self._conformed(
                KEYWORDS["notes"],
                layouts.NOTES_SCHEMA.replace("line_no bigint", _LINE_NO_FIELD),
            ),
            "costs": self._costs(),
        }
        if further:
            tables.update({table: self._of_origins(table) for table in ORIGIN_KEYWORDS})
        return source.with_staging(
            tables, source.codes.without_rules("column"), _DEBT_KEYS
        )

    def _records(self, keyword: str) -> DataFrame:
        """Read an extract's records, with their position in the delivery as ``line_no``."""
        table = staging_table(keyword)
        if not self.warehouse.has(table):
            return create_local_df(
                self.warehouse.spark, [], f"{_KEY_SCHEMA}, {_LINE_NO_FIELD}"
            )
        client_records_df = restore_empty_client(self.warehouse.read(table)).where(
            null_safe_isin("client_code", self.clients)
        )
        return client_records_df.withColumn(
            "line_no", F.struct(*_RECORD_POSITION_COLUMNS)
        ).drop(*_RECORD_POSITION_COLUMNS, "keyword", AS_DELIVERED)

    def _conformed(self, keyword: str, schema_ddl: str) -> DataFrame:
        return conform_columns(self._records(keyword), StructType.fromDDL(schema_ddl))

    def _costs(self) -> DataFrame:
        df = self._records(KEYWORDS["costs"]).drop("line_no")
        charge_fields = [
            f"{quoted(name)} {MONEY}"
            for name in get_amount_columns_by_code(df, CHARGE_PREFIX).values()
        ]
        base_schema = StructType.fromDDL(", ".join([_KEY_SCHEMA, *charge_fields]))
        return conform_columns(
            df, StructType([*base_schema, *df.drop(*base_schema.names).schema])
        )

    def _accounts(self, further: bool) -> DataFrame:
        """Read accounts. ``further`` joins each debt's first insurance and custom-field record."""
        accounts_df = self._conformed(KEYWORDS["accounts"], layouts.ACCOUNTS_SCHEMA)
        if not further:
            return accounts_df
        key_schema = StructType.fromDDL(f"{_KEY_SCHEMA}, {_LINE_NO_FIELD}")
        role_fields = [
            field
            for field in accounts_df.schema
            if isinstance(field.dataType, StructType)
        ]
        structs_by_keyword = {
            INSURANCE: {f"{field.name}.": field for field in role_fields}
        }
        if custom_schema := self._records(CUSTOM_FIELDS).drop(*key_schema.names).schema:
            structs_by_keyword[CUSTOM_FIELDS] = {
                "": StructField("debt_info", custom_schema)
            }
        accounts_df = accounts_df.drop(*[field.name for field in role_fields])
        for keyword, structs_by_prefix in structs_by_keyword.items():
            first_df = select_best_match(
                _nest_columns(self._records(keyword), key_schema, structs_by_prefix),
                _DEBT_KEYS,
                ["line_no"],
            )
            accounts_df = accounts_df.join(
                first_df.drop("line_no"), list(_DEBT_KEYS), "left"
            )
        return accounts_df

    def _of_origins(self, table: str) -> DataFrame:
        schema = StructType.fromDDL(layouts.SCHEMAS_BY_TABLE[f"legacy_{table}"])

        def read_origin(origin: str, keyword: str) -> DataFrame:
            details = (
                {"": schema[layouts.EVENT_DETAILS[origin]]}
                if table == "activity"
                else {}
            )
            return _nest_columns(
                self._records(keyword).withColumn("origin", lit(origin)),
                schema,
                details,
            )

        df = union_all(read_origin(*entry) for entry in ORIGIN_KEYWORDS[table].items())
        return df.withColumns({c: upper(c) for c in df.columns if c == "party_code"})


def restore_empty_client(staged_df: DataFrame) -> DataFrame:
    """Restore empty client codes parsed from file names, which partitioning stores as null."""
    return staged_df.fillna("", ["client_code"])


def _nest_columns(
    df: DataFrame, schema: StructType, structs_by_prefix: dict[str, StructField]
) -> DataFrame:
    """Conform rows to a schema and nest the ``<prefix><field>`` columns into structs."""
    flat_fields = {field.name: field for field in schema}
    struct_columns: dict[str, Column] = {}
    for prefix, struct in structs_by_prefix.items():
        for field in struct.dataType:
            flat_fields.setdefault(
                prefix + field.name, StructField(prefix + field.name, field.dataType)
            )
        columns = [
            col(quoted(prefix + name)).alias(name) for name in struct.dataType.names
        ]
        struct_columns[struct.name] = F.struct(*columns)
    conformed_df = conform_columns(df, StructType(list(flat_fields.values())))
    return conformed_df.withColumns(struct_columns).select(
        *dict.fromkeys([*schema.names, *struct_columns])
    )
