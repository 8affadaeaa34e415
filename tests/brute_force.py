"""Pure Python reference implementations of text, number, date and CSV parsing."""

from __future__ import annotations

import codecs
import csv
import io
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow.parquet as pq

from carryover.functions.delimited import NULL_TOKENS

HEAD_BYTES = 262_144
CENT = Decimal("0.01")


def clean(text):
    return (text or "").replace("\u00a0", " ").strip() or None


def date(text):
    time_pattern = r"(?:[ T](?P<hour>\d\d):(?P<minute>\d\d)(?::(?P<second>\d\d))?)?"
    date_patterns = [
        r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)",
        r"(?P<day>\d\d?)/(?P<month>\d\d?)/(?P<year>\d{4})",
        r"(?P<day>\d\d?)-(?P<month>\d\d?)-(?P<year>\d{4})",
    ]
    for date_pattern in date_patterns:
        if match := re.fullmatch(date_pattern + time_pattern, text or "", re.ASCII):
            try:
                return datetime(
                    **{part: int(n) for part, n in match.groupdict("0").items()}
                )
            except ValueError:
                return None
    return None


def _parse_number(text):
    is_numeric = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text or "", re.ASCII
    )
    return Decimal(text) if is_numeric and Decimal(text).copy_abs() < 10**20 else None


def money(text):
    value = _parse_number(text)
    rounded = None if value is None else value.quantize(CENT, ROUND_HALF_UP)
    return rounded if rounded is not None and abs(rounded) < 10**16 else None


def integer(text):
    value = _parse_number(text)
    is_integer = value is not None and value == value.to_integral_value()
    return int(value) if is_integer and -(2**63) <= value < 2**63 else None


PARSERS = {"bigint": integer, "decimal": money, "timestamp": date}


def encoding(content):
    if not content or content.startswith(codecs.BOM_UTF8):
        return "utf-8"
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return "utf-16"
    try:
        codecs.getincrementaldecoder("utf-8")().decode(
            content[:HEAD_BYTES], final=len(content) < HEAD_BYTES
        )
    except UnicodeDecodeError:
        return "cp1252"
    return "cp1252" if content[:HEAD_BYTES].isascii() else "utf-8"


@dataclass
class ReferenceFile:
    """A recognized extract file, parsed with the standard library's CSV reader."""

    name: str
    client: str
    keyword: str
    sequence: int
    content: bytes
    rules: list[dict]

    def __post_init__(self):
        charset = encoding(self.content).replace("utf-8", "utf-8-sig")
        text = self.content.decode(charset, errors="replace")
        has_unbalanced_quotes = text.count('"') % 2
        lines = re.split("\r?\n", text) if has_unbalanced_quotes else []
        unquoted = [line.split(",") for line in lines if line]
        parsed = unquoted if has_unbalanced_quotes else csv.reader(io.StringIO(text))
        rows = [row for row in parsed if row]
        self.header = [name.strip() for name in rows[0]] if rows else None
        self.body = rows[1:]
        self.kept = {}
        for index, name in enumerate(self.header or []):
            if name and not name.startswith("Unnamed"):
                self.kept.setdefault(name, index)
        self.rejects = [
            (self.name, line_no, line, len(self.header), line.count(",") + 1)
            for line_no, line in enumerate(lines, 1)
            if line.count(",") >= len(self.header)
        ]
        self.records = []
        for row in self.body:
            cells = {
                name: row[index] if index < len(row) else ""
                for name, index in self.kept.items()
            }
            is_header = all(cell.strip() == name for name, cell in cells.items())
            if not is_header and not (
                has_unbalanced_quotes and len(row) > len(self.header)
            ):
                self.records.append(
                    {n: c for n, c in cells.items() if c not in ("", *NULL_TOKENS)}
                )
        self.typed = [
            {
                rule["label"]: typed(clean(record.get(rule["code"])), rule)
                for rule in self.rules
            }
            for record in self.records
        ]


def typed(text, rule):
    return (
        PARSERS[rule["kind"]](text)
        if rule["kind"] in PARSERS
        else text and text[: rule["width"]]
    )


class ReferenceDelivery:
    """The extract files in a data directory and the expected output of each job that reads them."""

    def __init__(self, data_dir):
        def read_table(name):
            return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

        self.rules = read_table("mapping_rules")
        self.labels = read_table("lookup_labels")
        self.dropped = {
            row["file_name"]: row["content"] for row in read_table("extract_files")
        }
        self.tables = defaultdict(list)
        for name, content in self.dropped.items():
            parts = name.removesuffix(".csv").split("_")
            suffix_parts = parts[parts.index("RC") + 1 :] if "RC" in parts else []
            numeric_indices = [
                i for i, part in enumerate(suffix_parts) if re.fullmatch(r"\d{4}", part)
            ]
            keyword = "_".join(
                suffix_parts[: min(numeric_indices, default=None)]
            ).upper()
            rules = [
                r
                for r in self.rules
                if r["domain"] == "column" and r["scope"] == keyword
            ]
            if rules and name.endswith(".csv"):
                sequence = int(parts[-1]) if re.fullmatch(r"\d{4}", parts[-1]) else 0
                file = ReferenceFile(name, parts[1], keyword, sequence, content, rules)
                self.tables[file.client, keyword].append(file)
        self.files = [file for files in self.tables.values() for file in files]

    def _cells(self):
        for file in self.files:
            for rule in file.rules:
                for record in file.records:
                    if text := clean(record.get(rule["code"])):
                        yield file, rule, text

    def detect_encodings(self):
        boms = (codecs.BOM_UTF8, codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)
        for name, data in self.dropped.items():
            has_late_non_ascii = data[:HEAD_BYTES].isascii() and not data.isascii()
            yield name, encoding(data), data.startswith(boms), has_late_non_ascii

    def read_note_extracts(self):
        headers = ("Extended_Debt_Code", "ZID", "Date_Entered", "Operator", "Text")
        for file in self.files:
            for record_no, record in enumerate(
                file.records if file.keyword == "NOTES_EXTRACT" else [], 1
            ):
                yield file.name, record_no, *map(record.get, headers)

    def quarantine_bad_lines(self):
        return [line for file in self.files for line in file.rejects]

    def report_column_drift(self):
        for file in self.files:
            if file.header is not None:
                missing = {
                    rule["label"]
                    for rule in file.rules
                    if rule["code"] not in file.kept
                }
                extra = set(file.kept) - {rule["code"] for rule in file.rules}
                yield from [(file.name, "missing", name) for name in missing]
                yield from [(file.name, "extra", name) for name in extra]

    def check_file_layouts(self):
        for table, files in self.tables.items():
            files = sorted(
                (f for f in files if f.header), key=lambda f: (f.sequence, f.name)
            )
            schema_matches = [set(file.kept) == set(files[0].kept) for file in files]
            for i, file in enumerate(files):
                row_offset = sum(len(previous.records) for previous in files[:i])
                yield file.name, *table, files[0].name, schema_matches[i], all(
                    schema_matches
                ), len(file.records), row_offset

    def coerce_payment_extracts(self):
        columns = (
            """debt_code zid date_time_entered payment_amount comm_amt payment_method
            transaction_no rev_code""".split()
        )
        for file in self.files:
            if file.keyword == "PAYMENTS":
                yield from [
                    (file.client, *map(record.get, columns)) for record in file.typed
                ]

    def report_coercion_issues(self):
        issues = {
            "bigint": "bad_number",
            "decimal": "bad_number",
            "timestamp": "bad_date",
        }
        invalid_values = defaultdict(list)
        for file, rule, text in self._cells():
            value = typed(text, rule)
            if value is None or (rule["kind"] not in issues and value != text):
                issue = issues.get(rule["kind"], "truncated")
                invalid_values[file.client, file.keyword, rule["label"], issue].append(
                    text
                )
        return [
            (*key, len(texts), len(set(texts)), min(texts))
            for key, texts in invalid_values.items()
        ]

    def parse_mixed_dates(self):
        text_counts = Counter(
            text for _, rule, text in self._cells() if rule["kind"] == "timestamp"
        )
        return [
            (text, date(text) and date(text).isoformat(" "), n)
            for text, n in text_counts.items()
        ]

    def staging_control_totals(self):
        for table, files in self.tables.items():
            for name in [
                rule["label"] for rule in files[0].rules if rule["kind"] == "decimal"
            ]:
                values = [
                    r[name] for file in files for r in file.typed if r[name] is not None
                ]
                mean_cents = Fraction(sum(values)) * 100 / max(len(values), 1)
                mean = int(abs(mean_cents) + Fraction(1, 2)) * (
                    CENT if mean_cents > 0 else -CENT
                )
                min_max = min(values, default=0), max(values, default=0)
                yield *table, name, len(values), sum(values), mean, *min_max

    def stage_extracts(self):
        for table, files in self.tables.items():
            records = [record for file in files for record in file.typed]
            rejected_count = sum(len(file.rejects) for file in files)
            staged_records = [] if rejected_count else records
            null_debt_count = sum(
                record.get("debt_code") is None for record in staged_records
            )
            yield *table, len(files), len(records), rejected_count, len(
                staged_records
            ), null_debt_count, not rejected_count

    def run_migration(self):
        return [
            (client, *self._migrated(client))
            for client in {file.client for file in self.files}
        ]

    def report_table_statistics(self):
        for client, status, accounts, _, payments, notes, costs in self.run_migration():
            error = None if status == "success" else status
            stats = [
                (
                    keyword,
                    file_count,
                    rows_read,
                    rows_written,
                    None if succeeded else "staging_failed",
                )
                for table_client, keyword, file_count, rows_read, _, rows_written, _, succeeded in self.stage_extracts()
                if table_client == client
            ]
            target_counts = {
                "account": accounts,
                "payment": payments,
                "note_entry": notes,
                "cost": costs,
            }
            stats += [
                (table, 0, 0, count, error) for table, count in target_counts.items()
            ]
            yield from [(client, *row) for row in stats]
            yield client, "total", *[
                sum(row[i] for row in stats) for i in (1, 2, 3)
            ], error

    def _migrated(self, client):
        def get_records(keyword):
            return [
                record
                for file in self.tables.get((client, keyword), [])
                for record in file.typed
            ]

        def get_codes(domain):
            return {
                clean(rule["code"]).upper()
                for rule in self.rules
                if rule["domain"] == domain
            }

        entities = {
            row["label_id"]: row for row in self.labels if row["domain"] == "entity"
        }
        names = {
            entity_id: (clean(entity["label"]) or "").upper()
            for entity_id, entity in entities.items()
        }
        client_groups = {
            names.get(e["parent_id"])
            for entity_id, e in entities.items()
            if names[entity_id] == client.upper()
        }
        accounts = get_records("ACCOUNT_EXTRACT")
        payments = get_records("PAYMENTS")
        charges = [
            (record["debt_code"], name[4:].upper())
            for record in get_records("COSTS_EXTRACT")
            for name, amount in record.items()
            if name.startswith("chg_")
            and amount
            and name[4:].upper() not in get_codes("not_cost")
        ]
        if not any(
            a["client_group"] and a["client_group"].upper() in client_groups
            for a in accounts
        ):
            return "unresolved_client", 0, 0, 0, 0, 0
        if any(file.rejects for file in self.files if file.client == client):
            return "staging_failed", 0, 0, 0, 0, 0
        if {code for _, code in charges} - get_codes("cost_type"):
            return "unmapped_charges", 0, 0, 0, 0, 0
        closure_cutoff = datetime(2024, 6, 15, 12)
        payment_cutoff = datetime(2025, 1, 15, 12)
        recently_paid_debts = {
            p["debt_code"]
            for p in payments
            if (p["date_time_entered"] or payment_cutoff) > payment_cutoff
        }
        eligible_accounts = [
            account
            for account in accounts
            if (date(account["closed"]) or datetime.max) > closure_cutoff
            or (account["last_pay_date"] or payment_cutoff) > payment_cutoff
            or account["debt_code"] in recently_paid_debts - {None}
        ]
        debt_codes = {account["debt_code"] for account in eligible_accounts} - {None}
        eligible_payments = [
            p for p in payments if p["transaction_no"] and p["debt_code"] in debt_codes
        ]
        return (
            "success",
            len(eligible_accounts),
            sum(account["debit_amts"] or 0 for account in eligible_accounts),
            len(
                {
                    (p["debt_code"], p["zid"], p["transaction_no"].upper())
                    for p in eligible_payments
                }
            ),
            len(
                {note["debt_code"] for note in get_records("NOTES_EXTRACT")}
                & debt_codes
            ),
            sum(debt_code in debt_codes for debt_code, _ in charges),
        )
