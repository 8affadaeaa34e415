"""Validation checks that a client must pass before any of its data is published."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from carryover.codes.charges import find_undecided_charges
from carryover.codes.clients import resolve_clients
from carryover.codes.domains import find_missing_fallbacks
from carryover.codes.review import find_mapping_problems
from carryover.runtime import collect_bookkeeping, map_concurrently
from carryover.sources.source import Source

SUCCESS = "success"
UNRESOLVED_CLIENT = "unresolved_client"
STAGING_FAILED = "staging_failed"
UNMAPPED_CHARGES = "unmapped_charges"
BLOCKED_STATUSES = (UNRESOLVED_CLIENT, STAGING_FAILED, UNMAPPED_CHARGES)
# A client that passes validation can still have an outdated load or fail in a step.
REFUSED, STEP_FAILED = "refused", "step_failed"
FAILED_STATUSES = (REFUSED, STEP_FAILED)


@dataclass(frozen=True)
class Judgement:
    """The results of client validation.

    Attributes:
        statuses: The status of each client's first failed check, or success.
        entities: The entity ID of each resolved client.
        account_rows: The account row count of each client that has accounts.
        problems: Fatal rule errors and missing fallback labels, which are not client-specific.
        causes: A human-readable failure reason for each blocked client.
    """

    statuses: Mapping[str, str]
    entities: Mapping[str, int] = field(default_factory=dict)
    account_rows: Mapping[str, int] = field(default_factory=dict)
    problems: Sequence[str] = ()
    causes: Mapping[str, str] = field(default_factory=dict)

    @property
    def passed(self) -> list[str]:
        """The clients that passed validation."""
        return [client for client, status in self.statuses.items() if status == SUCCESS]


def judge_clients(
    source: Source,
    clients: Collection[str] | None = None,
    rejected_in: Mapping[str, Collection[str]] | None = None,
) -> Judgement:
    """Validate the given clients, or by default all clients that have accounts.

    ``rejected_in`` maps each client to the extracts that had lines rejected during staging.
    """
    accounts_df = source.staged("accounts", "client_code", "client_group")
    checks = {
        "clients": resolve_clients(accounts_df, source.codes),
        "charged codes": find_undecided_charges(source.staged("costs"), source.codes),
        "mapping problems": find_mapping_problems(source).where("fatal"),
    }
    client_rows, unmapped_charges, fatal_rules = map_concurrently(
        source.spark,
        lambda check_name: collect_bookkeeping(checks[check_name], check_name),
        checks,
    )
    problems = [
        f"operator rule {rule.rule_id} for {rule.code}: {rule.problem}"
        for rule in fatal_rules
    ]
    problems += [
        f"no label {label!r}" for label in find_missing_fallbacks(source.codes).values()
    ]
    entities = {row.client_code: row.entity_id for row in client_rows if row.resolved}
    unmapped_codes = defaultdict(list)
    for row in unmapped_charges:
        unmapped_codes[row.client_code].append(row.cost_code)

    def validate_client(client: str) -> tuple[str, str | None]:
        if client not in entities:
            return (
                UNRESOLVED_CLIENT,
                "no entity of its name is filed under any of its groups",
            )
        if extracts := (rejected_in or {}).get(client):
            return (
                STAGING_FAILED,
                f"lines were rejected in {', '.join(sorted(extracts))}",
            )
        if codes := unmapped_codes.get(client):
            return (
                UNMAPPED_CHARGES,
                f"nothing is decided for cost codes {', '.join(sorted(codes))}",
            )
        return SUCCESS, None

    account_counts = {row.client_code: row.account_rows for row in client_rows}
    results = {
        name: validate_client(name)
        for name in (account_counts if clients is None else clients)
    }
    statuses = {client: status for client, (status, _) in results.items()}
    causes = {client: cause for client, (_, cause) in results.items() if cause}
    return Judgement(statuses, entities, account_counts, problems, causes)
