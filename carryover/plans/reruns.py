"""Decide how a migration handles existing loads, using only persisted state."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carryover.codes.codebook import Codebook
from carryover.errors import LoadError
from carryover.model.progress import Staleness, find_stale_steps
from carryover.plans.loads import LoadRegister, Request
from carryover.runtime import create_local_df
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse

_OUTDATED_LOADS_SCHEMA = """client_code string, load_id bigint, changed array<string>, steps array<string>,
    tables array<string>"""


@dataclass(frozen=True)
class LoadReview:
    """Rerun decisions for the clients that passed validation.

    Attributes:
        deliveries: The delivery fingerprint of each accepted client.
        refused: The reason each remaining client was refused.
        replaced: The ID of the load to replace, keyed by client.
        stale: The loads that are kept but need some steps rerun.
    """

    deliveries: Mapping[str, str]
    refused: Mapping[str, str]
    replaced: Mapping[str, int]
    stale: Mapping[int, Staleness]


def review_loads(
    registry: LoadRegister,
    deliveries: Mapping[str, str],
    request: Request,
    codebook: Codebook,
    resume_load_ids: Collection[int] | None = None,
) -> LoadReview:
    """Find existing loads whose delivery, job, settings or rules differ from the current ones.

    Loading a client twice would duplicate its debts, and continuing under new rules would mix two
    rule sets. An affected client is refused unless the request asks to replace loads, or its load
    is quarantined and so was never published. After a rule change only the stale steps are rerun,
    unless the load is already in the target. Loads in ``resume_load_ids`` must resume unchanged.
    """
    existing_loads = {
        record.load_id: record for record in registry.of_clients(deliveries)
    }
    reasons = {}
    for load_id, record in existing_loads.items():
        if record.delivery != deliveries[record.client_code]:
            reasons[load_id] = "came from a delivery that has changed"
        elif not request.builds_like(Request.from_json(record.request)):
            reasons[load_id] = "began as another job or with other settings"
    matching_loads = {
        existing_id: record.client_code
        for existing_id, record in existing_loads.items()
        if existing_id not in reasons
    }
    staleness_by_load = find_stale_steps(registry.warehouse, matching_loads, codebook)
    for load_id, staleness in staleness_by_load.items():
        reasons[load_id] = (
            f"was built under other {', '.join(sorted(staleness.topics))}"
        )
    if resume_load_ids is not None and existing_loads.keys() - reasons.keys() != set(
        resume_load_ids
    ):
        details = "; ".join(
            f"load {load_id} {reason}" for load_id, reason in reasons.items()
        )
        raise LoadError(
            f"cannot resume {sorted(resume_load_ids)}: {details or 'a client now fails a gate'}"
        )

    refused, replaced, stale = {}, {}, {}
    for load_id, reason in reasons.items():
        record, staleness = existing_loads[load_id], staleness_by_load.get(load_id)
        in_target = record.complete and request.settings.into_target
        if not (request.settings.replace_loads or record.held):
            hint = "withdraw it, or ask to replace loads"
            refused[record.client_code] = f"load {load_id} {reason}; {hint}"
        elif staleness and not staleness.throughout and not in_target:
            stale[load_id] = staleness
        else:
            replaced[record.client_code] = load_id
    accepted = {
        client: deliveries[client] for client in deliveries if client not in refused
    }
    return LoadReview(accepted, refused, replaced, stale)


def list_outdated_loads(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """List the loads that are stale under the current rules and lookups. This is read-only.

    Each row reports what has ``changed`` and the ``steps`` and ``tables`` that depend on it.
    """
    warehouse = Warehouse(spark, output_dir)
    client_by_load = {
        load_id: client for client, load_id in LoadRegister(warehouse).current().items()
    }
    rows = [
        (
            client_by_load[load_id],
            load_id,
            sorted(staleness.topics),
            sorted(staleness.steps),
            sorted(staleness.tables),
        )
        for load_id, staleness in find_stale_steps(
            warehouse, client_by_load, Source(spark, data_dir).codes
        ).items()
    ]
    return create_local_df(spark, rows, _OUTDATED_LOADS_SCHEMA)
