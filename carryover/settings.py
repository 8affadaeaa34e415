"""Configuration for a migration run."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import datetime

# Settings that affect job execution only, never the output rows.
_OPERATIONAL_FIELDS = (
    "strict",
    "replace_loads",
    "max_entry_characters",
    "heavy_rows",
    "whole_file_bytes",
    "partition_accounts",
    "bucket_accounts",
)


@dataclass(frozen=True)
class Settings:
    """Run parameters. No transformation reads the system clock, so output is reproducible.

    Attributes:
        as_of: The cutover timestamp, used everywhere in place of the current time.
        closed_months: Accounts closed within this many months are still migrated.
        payment_months: Accounts with a payment within this many months are still migrated.
        load_id: The load id for a builder run on its own. Migrations create their own loads.
        session_id: The session id for that load.
        first_id: The starting id for new rows.
        into_target: Insert migrated rows into the target. All tables then allocate ids from the
            target's shared range: accounts first, then the other tables as their steps run.
        default_user_id: The user recorded as creating rows, and the fallback for unknown operators.
        creation_status_id: The fallback for a missing or unknown account status.
        debtor_relationship_id: The relationship between an account and its primary debtor.
        representative_relationship_id: The relationship for a debtor's representative.
        ad_hoc_relationship_id: The target system's relationship for an informal representative.
        demoted_relationship_id: The relationship assigned to a debtor when a representative becomes
            primary. This only happens when the three relationship ids above are equal.
        fail_overdue_arrangements: Mark unpaid arrangements as failed once they are overdue.
            The default follows the legacy rule, which marks those that are not yet due.
        name_after_organisation: Use an organisation's name as its account name instead of leaving
            the name empty.
        fold_notes: Aggregate each debt's rows into one note history and one treatment history
            instead of one entry per row.
        newest_notes_first: Sort note histories from newest to oldest.
        entry_page_characters: Split histories into pages of about this many characters, one entry
            per page. 0 disables pagination.
        max_entry_characters: The maximum length of an unpaginated history. Exceeding it fails the
            client and reports the debt. The default keeps every value within Spark's 2 GB limit.
        null_tokens: Parse values such as ``NA`` and ``None`` as null rather than as text.
        strict: Raise when a check fails, instead of recording the failure and issuing a warning.
        replace_loads: Rebuild a load whose delivery, settings or rules have changed, instead of
            rejecting its client.
        heavy_rows: The skew threshold. A debt with more rows than this may be aggregated across
            multiple tasks, and one with ten times as many always is.
        whole_file_bytes: Standalone files larger than this are split and read by multiple tasks.
        partition_accounts: Partition output by load when loads average at least this many accounts.
            Smaller loads share files to avoid writing many small files.
        bucket_accounts: Bucket staging tables by debt when a migration has at least this many
            accounts. Below that, each step shuffles its own rows to join the crosswalk.
    """

    as_of: datetime = datetime(2025, 7, 15, 12, 0)
    closed_months: int = 13
    payment_months: int = 6
    load_id: int = 1
    session_id: int = 1
    first_id: int = 1
    into_target: bool = False
    default_user_id: int = 1
    creation_status_id: int = 1
    debtor_relationship_id: int = 1
    representative_relationship_id: int = 11
    ad_hoc_relationship_id: int = 12
    demoted_relationship_id: int = 9
    fail_overdue_arrangements: bool = False
    name_after_organisation: bool = False
    fold_notes: bool = True
    newest_notes_first: bool = True
    entry_page_characters: int = 0
    max_entry_characters: int = 500_000_000
    null_tokens: bool = True
    strict: bool = False
    replace_loads: bool = False
    heavy_rows: int = 200_000
    whole_file_bytes: int = 64 << 20
    partition_accounts: int = 100_000
    bucket_accounts: int = 1_000_000

    def deciding(self) -> dict[str, object]:
        """Return the settings that affect the output rows."""
        return {
            name: value
            for name, value in asdict(self).items()
            if name not in _OPERATIONAL_FIELDS
        }


DEFAULTS = Settings()
