"""Target system lookup labels and migration mapping rules.

Both are manually maintained reference data, so they are collected to the driver once, subject to a
row limit, and each lookup dictionary is resolved before any job runs. Domains that exceed the limit
stay in their table and are resolved with a join. Labels may be duplicated with different spellings
and rules may conflict: the lowest label ID and the first rule take precedence.

A *topic* identifies one domain's labels or rules, such as ``cost_type rules``.
"""

from __future__ import annotations

import copy
import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import datetime
from functools import cached_property
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from carryover.errors import MappingError
from carryover.functions.literals import null_safe_isin
from carryover.functions.text import (
    NOT_IN_KEYS,
    NO_BREAK_SPACE,
    WHITE_SPACE,
    clean_text,
    match_key,
)
from carryover.operators.joins import select_best_match, lookup
from carryover.runtime import MAX_BOOKKEEPING_ROWS, collect_bookkeeping

Entry = TypeVar("Entry")


class Label(NamedTuple):
    """A row of ``lookup_labels``."""

    label_id: int
    domain: str
    label: str | None
    description: str | None
    parent_id: int | None
    ref_id: int | None
    active: bool | None
    created_at: datetime | None


class Rule(NamedTuple):
    """A row of ``mapping_rules``."""

    rule_id: int
    domain: str
    scope: str | None
    code: str | None
    label: str | None
    kind: str | None
    width: int | None


def upper(text: str | None) -> str:
    """Uppercase text for case-insensitive comparison, treating None as an empty string."""
    return (text or "").upper()


def to_match_key(text: str | None) -> str:
    """Normalize a label or code to its match key."""
    return re.sub(NOT_IN_KEYS, "", upper(text))


def index_first_by(
    entries: Iterable[Entry], key: Callable[[Entry], Hashable]
) -> dict[Hashable, Entry]:
    """Index the first entry for each key. Empty keys never match, so they are skipped."""
    return {key(entry): entry for entry in reversed(list(entries)) if key(entry)}


def _strip_fields(entry: Entry, *fields: str) -> Entry:
    texts = {
        name: (getattr(entry, name) or "").replace(NO_BREAK_SPACE, " ")
        for name in fields
    }
    return entry._replace(
        **{name: text.strip(WHITE_SPACE) or None for name, text in texts.items()}
    )


def _hash_entries(entries: Iterable) -> str:
    return hashlib.sha256(repr(list(entries)).encode()).hexdigest()[:16]


class _CachedLookupTable:
    """A label or rule table that caches as many domains as fit within ``capacity`` rows."""

    def __init__(
        self, read: Callable[[], DataFrame], kind: type, texts: tuple, capacity: int
    ):
        self._read = read
        self._kind = kind
        self._texts = texts
        self._capacity = capacity
        self._digests: dict[str, str] = {}

    @cached_property
    def _domains(self) -> dict[str, list | None]:
        """Cleaned entries per domain, sorted by ID.

        If the table exceeds the cache capacity, the largest domains map to None.
        """
        df, large_domains = self._read(), []
        rows = df.take(self._capacity + 1)
        if len(rows) > self._capacity:
            row_counts = dict(
                collect_bookkeeping(df.groupBy("domain").count(), "domains")
            )
            while sum(row_counts.values()) > self._capacity:
                large_domains.append(max(sorted(row_counts), key=row_counts.get))
                del row_counts[large_domains[-1]]
            rows = df.where(~null_safe_isin("domain", large_domains)).take(
                self._capacity
            )
        entries_by_domain = defaultdict(list)
        for row in sorted(rows, key=lambda row: row[0]):
            entries_by_domain[row.domain].append(
                _strip_fields(self._kind(*row), *self._texts)
            )
        return {**entries_by_domain, **dict.fromkeys(large_domains)}

    def is_large(self, domain: str) -> bool:
        return self._domains.get(domain, []) is None

    def entries(self, domain: str) -> list:
        if self.is_large(domain):
            raise MappingError(f"domain {domain} has too many entries for this use")
        return self._domains.get(domain, [])

    def rows(self, domain: str) -> DataFrame:
        cleaned_cols = {name: clean_text(name) for name in self._texts}
        return self._read().where(col("domain") == domain).withColumns(cleaned_cols)

    def digest(self, domain: str) -> str:
        """Return a hash of the domain's entries.

        Rule IDs only define order, so renumbering cached rules does not change the hash.
        """
        if domain not in self._digests:
            if self.is_large(domain):
                checksum_sql = (
                    "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(20, 0)))"
                )
                content = self.rows(domain).selectExpr(checksum_sql).first()
            else:
                first_field = 1 if self._kind is Rule else 0
                content = [entry[first_field:] for entry in self.entries(domain)]
            self._digests[domain] = _hash_entries(content)
        return self._digests[domain]


class Codebook:
    """Lazily loaded lookup labels and mapping rules."""

    def __init__(
        self, read: Callable[[str], DataFrame], capacity: int = MAX_BOOKKEEPING_ROWS
    ):
        text_cols = ("label", "description")
        self._labels = _CachedLookupTable(
            lambda: read("lookup_labels"), Label, text_cols, capacity
        )
        self._rules = _CachedLookupTable(
            lambda: read("mapping_rules"), Rule, ("code", "label"), capacity
        )
        self._applied: frozenset[str] = frozenset()
        self._consulted: set[str] = set()

    def without_rules(self, domain: str) -> Codebook:
        """Return a copy that skips a domain's rules, for data they were already applied to."""
        clone = copy.copy(self)
        clone._applied = self._applied | {domain}
        return clone

    @property
    def complete(self) -> Codebook:
        """A copy with all rules enabled, for data that has not been rewritten."""
        clone = copy.copy(self)
        clone._applied = frozenset()
        return clone

    def watched(self, topics: set[str]) -> Codebook:
        """Return a copy that records every accessed or already applied topic in ``topics``."""
        clone = copy.copy(self)
        clone._consulted = topics
        topics.update(f"{domain} rules" for domain in self._applied)
        return clone

    def digest(self, topic: str, client: str | None = None) -> str:
        """Return a hash of the topic's entries.

        For entity labels, passing ``client`` limits the hash to that client's entities and their
        groups, so adding a new client does not change the hashes of the others.
        """
        if topic == "entity labels" and client is not None:
            return _hash_entries(self._filings.get(upper(client), ()))
        domain, _, kind = topic.rpartition(" ")
        return (self._labels if kind == "labels" else self._rules).digest(domain)

    @cached_property
    def _filings(self) -> dict[str, list[tuple[Label, Label | None]]]:
        """``(entity, parent)`` pairs grouped by uppercased entity name."""
        by_id = {entity.label_id: entity for entity in self._labels.entries("entity")}
        by_name = defaultdict(list)
        for entity in by_id.values():
            by_name[upper(entity.label)].append((entity, by_id.get(entity.parent_id)))
        return by_name

    def labels(self, domain: str) -> list[Label]:
        """Return the domain's cleaned labels, sorted by ID."""
        self._consulted.add(f"{domain} labels")
        return self._labels.entries(domain)

    def rules(self, domain: str) -> list[Rule]:
        """Return the domain's cleaned rules, sorted by ID."""
        self._consulted.add(f"{domain} rules")
        return [] if domain in self._applied else self._rules.entries(domain)

    def first_rules(self, domain: str) -> dict[str, Rule]:
        """Return the first rule for each uppercased code."""
        return index_first_by(self.rules(domain), lambda rule: upper(rule.code))

    def by_text(self, domain: str) -> dict[str, Label]:
        """Index labels by uppercased text, keeping the lowest ID per key."""
        return index_first_by(self.labels(domain), lambda label: upper(label.label))

    def by_parent_and_text(self, domain: str) -> dict[tuple[int, str], Label]:
        """Index labels by parent ID and uppercased text, keeping the lowest ID per key."""
        child_labels = [
            label
            for label in self.labels(domain)
            if label.label and label.parent_id is not None
        ]
        return index_first_by(
            child_labels, lambda label: (label.parent_id, upper(label.label))
        )

    def by_match_key(self, domain: str) -> dict[str, Label]:
        """Index labels by match key, keeping the lowest ID per key."""
        return index_first_by(
            self.labels(domain), lambda label: to_match_key(label.label)
        )

    def resolutions(self, domain: str) -> dict[str, Label]:
        """Map each match key to its label, either directly or through an alias.

        Direct matches take precedence over aliases. An alias is dropped if its first rule does not
        reference an existing label.
        """
        direct = self.by_match_key(domain)
        alias_rules = index_first_by(
            self.rules(domain), lambda rule: to_match_key(rule.code)
        )
        aliased = {
            key: direct.get(to_match_key(rule.label))
            for key, rule in alias_rules.items()
        }
        return {key: label for key, label in {**aliased, **direct}.items() if label}

    def id_of(self, domain: str, text: str) -> int | None:
        """Return the ID of the label matching ``text`` case-insensitively, or None."""
        if self._labels.is_large(domain):
            matches_df = self._label_rows(domain).where(F.upper("label") == upper(text))
            return matches_df.agg(F.min("label_id")).first()[0]
        label = self.by_text(domain).get(upper(text))
        return label and label.label_id

    def label_id(self, domain: str, text: str) -> Column:
        """Return a label's ID as a literal column, which is null if the label does not exist."""
        return lit(self.id_of(domain, text)).cast("bigint")

    def look_up(
        self, df: DataFrame, value: Column | str, domain: str, id_col: str
    ) -> DataFrame:
        """Add ``id_col`` with the ID of the label matching ``value`` case-insensitively."""
        if self._labels.is_large(domain):
            lookup_df = self._label_rows(domain).selectExpr(
                "upper(label) _key", f"label_id {id_col}"
            )
            return _shuffle_join(
                df, F.upper(value), select_best_match(lookup_df, ["_key"], [id_col])
            )
        return lookup(
            df,
            [F.upper(value)],
            extract_label_ids(self.by_text(domain)),
            f"{id_col} bigint",
        )

    def resolve(
        self, df: DataFrame, value: Column | str, domain: str, id_col: str
    ) -> DataFrame:
        """Resolve ``value`` to a label, adding its ID as ``id_col`` and text as ``<id_col>_label``."""
        if self._labels.is_large(domain) or self._rules.is_large(domain):
            lookup_df = self._resolution_rows(domain).toDF(
                "_key", id_col, f"{id_col}_label"
            )
            return _shuffle_join(df, match_key(value), lookup_df)
        mapping = {
            key: (label.label_id, label.label)
            for key, label in self.resolutions(domain).items()
        }
        return lookup(
            df, [match_key(value)], mapping, f"{id_col} bigint, {id_col}_label string"
        )

    def _label_rows(self, domain: str) -> DataFrame:
        self._consulted.add(f"{domain} labels")
        return self._labels.rows(domain)

    def _resolution_rows(self, domain: str) -> DataFrame:
        """Return :meth:`resolutions` as a DataFrame of ``key``, ``label_id`` and ``label``."""
        self._consulted.add(f"{domain} rules")
        key = match_key("label").alias("key")
        labels_df = (
            self._label_rows(domain).select(key, "label_id", "label").where("key != ''")
        )
        direct_df = select_best_match(labels_df, ["key"], ["label_id"])
        rules_df = self._rules.rows(domain).select(
            match_key("code").alias("code"), key, "rule_id"
        )
        aliases_df = select_best_match(
            rules_df.where("code != ''"), ["code"], ["rule_id"]
        ).join(direct_df, "key")
        candidates_df = direct_df.selectExpr("*", "false AS is_alias").union(
            aliases_df.selectExpr("code", "label_id", "label", "true")
        )
        return select_best_match(candidates_df, ["key"], ["is_alias"]).drop("is_alias")

    def latest_loads(self) -> dict[str, Label]:
        """Return the target load with the highest ID for each uppercased client code."""
        return index_first_by(
            reversed(self.labels("load")), lambda load: upper(load.label)
        )


def _shuffle_join(df: DataFrame, join_key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join with a shuffle, so adaptive query execution can split skewed partitions."""
    return df.withColumn("_key", join_key).join(lookup_df, "_key", "left").drop("_key")


def extract_label_ids(labels: dict[Hashable, Label]) -> dict[Hashable, tuple[int]]:
    """Map each key to a one-element tuple containing its label's ID."""
    return {key: (label.label_id,) for key, label in labels.items()}
