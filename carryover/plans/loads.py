"""Load registry that tracks the load ID and completion status of each client's delivery."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import functions as F

from carryover.errors import LoadError
from carryover.filesystem import qualify_path
from carryover.model.build import QUARANTINE_PREFIX, Load, list_model_tables
from carryover.runtime import collect_bookkeeping
from carryover.settings import Settings
from carryover.sources.records import write_records
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse, Write

LOAD_TABLE = "load"


@dataclass(frozen=True)
class Request:
    """Migration parameters, stored with each load so it can be resumed from its ID alone."""

    job: str
    data_dir: str
    settings: Settings
    drop_folder: str | None = None
    dropped_before: datetime | None = None

    @classmethod
    def of(
        cls,
        job: Callable,
        source: Source,
        settings: Settings,
        drop_folder: str | None = None,
        dropped_before: datetime | None = None,
    ) -> Request:
        """Create a request for a job, with qualified paths independent of the working directory."""
        drop_path = (
            qualify_path(source.spark, str(drop_folder)) if drop_folder else None
        )
        data_dir = qualify_path(source.spark, source.folder)
        return cls(job.__name__, data_dir, settings, drop_path, dropped_before)

    @classmethod
    def from_json(cls, text: str) -> Request:
        """Deserialize a request from JSON."""
        payload = json.loads(text)
        payload["settings"]["as_of"] = datetime.fromisoformat(
            payload["settings"]["as_of"]
        )
        if payload.get("dropped_before"):
            payload["dropped_before"] = datetime.fromisoformat(
                payload["dropped_before"]
            )
        return cls(**{**payload, "settings": Settings(**payload["settings"])})

    def to_json(self) -> str:
        """Serialize the request to JSON."""
        return json.dumps(asdict(self), default=str)

    def builds_like(self, other: Request) -> bool:
        """Return whether both requests produce the same rows, so one can resume the other's load."""
        return (self.job, self.settings.deciding()) == (
            other.job,
            other.settings.deciding(),
        )


class LoadRecord(NamedTuple):
    """A row of the load registry. A ``held`` load has failed and its rows are quarantined."""

    load_id: int
    session_id: int
    client_code: str | None
    delivery: str
    request: str
    complete: bool = False
    withdrawn: bool = False
    entity_id: int | None = None
    held: bool = False


_LOAD_SCHEMA = """load_id bigint, session_id bigint, client_code string, delivery string,
    request string, complete boolean, withdrawn boolean, entity_id bigint, held boolean"""


class LoadRegister:
    """Manages a warehouse's ``load`` table, in which each client has at most one active load."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._records: dict[int, LoadRecord] = {}
        if warehouse.has(LOAD_TABLE):
            active_rows = collect_bookkeeping(
                warehouse.read(LOAD_TABLE).where("NOT withdrawn"), "clients"
            )
            self._records = {row.load_id: LoadRecord(*row) for row in active_rows}

    def current(self) -> dict[str | None, int]:
        """Return the active load ID for each client."""
        return {record.client_code: record.load_id for record in self._standing()}

    def of_clients(self, clients: Collection[str]) -> list[LoadRecord]:
        """Return the active loads of the given clients, sorted by load ID."""
        return sorted(
            record for record in self._standing() if record.client_code in clients
        )

    def open(
        self,
        deliveries: Mapping[str, str],
        request: Request,
        entity_ids: Mapping[str, int],
        used_ids: Iterable[tuple[int | None, int | None]],
    ) -> list[Load]:
        """Return each client's active load, creating one under its entity if none exists.

        New load and session IDs start above the highest in this registry and in ``used_ids``.
        """
        used_ids = [(0, 0), *used_ids]
        if self.warehouse.has(LOAD_TABLE):
            used_ids += (
                self.warehouse.read(LOAD_TABLE)
                .agg(F.max("load_id"), F.max("session_id"))
                .collect()
            )
        max_load_id, max_session_id = (
            max(ids[i] or 0 for ids in used_ids) for i in (0, 1)
        )
        new_clients = sorted(
            deliveries.keys() - self.current().keys(), key=lambda client: client or ""
        )
        new_records = [
            LoadRecord(
                max_load_id + n,
                max_session_id + n,
                client,
                deliveries[client],
                request.to_json(),
            )
            for n, client in enumerate(new_clients, start=1)
        ]
        self._store(
            [
                record._replace(entity_id=entity_ids.get(record.client_code))
                for record in new_records
            ]
        )
        records = self.of_clients(deliveries)
        return [
            Load(record.load_id, record.session_id, record.client_code)
            for record in records
        ]

    def unfinished(self, loads: Sequence[Load]) -> list[Load]:
        """Filter the given loads to those not marked complete."""
        return [load for load in loads if not self._records[load.load_id].complete]

    def complete(self, load_ids: Collection[int]) -> None:
        """Mark loads complete. This is the final operation of a migration."""
        self._store(self._changed(load_ids, complete=True))

    def reopen(self, load_ids: Collection[int]) -> None:
        """Mark loads incomplete because they have steps to rerun."""
        self._store(self._changed(load_ids, complete=False))

    def hold(self, load_ids: Collection[int]) -> None:
        """Quarantine failed loads by moving their rows in each model table to ``quarantined_<table>``.

        Uses a single commit and copies no rows. Progress is kept, so a retry skips completed steps.
        """
        destinations = {
            table: QUARANTINE_PREFIX + table
            for table in list_model_tables(self.warehouse)
        }
        self._store(
            self._changed(load_ids, held=True), *self._moved(load_ids, destinations)
        )

    def release(self, load_ids: Collection[int]) -> None:
        """Restore any quarantined rows of the given loads to the model so the loads can resume."""
        quarantined_ids = [
            load_id for load_id in load_ids if self._records[load_id].held
        ]
        quarantine_tables = [
            table
            for table in self.warehouse.tables()
            if table.startswith(QUARANTINE_PREFIX)
        ]
        destinations = {
            table: table.removeprefix(QUARANTINE_PREFIX) for table in quarantine_tables
        }
        self._store(
            self._changed(quarantined_ids, held=False),
            *self._moved(quarantined_ids, destinations),
        )

    def reinstate(self, load_ids: Collection[int]) -> None:
        """Revert the given loads to their published state within a deferred commit."""
        published = LoadRegister(undo_deferred(self.warehouse, "load_id", load_ids))
        self._records.update(
            {load_id: published._records[load_id] for load_id in load_ids}
        )

    def request_for(
        self, load_ids: Collection[int], clients: Collection[str] | None
    ) -> tuple[Request, list[str]]:
        """Return the loads' shared request and their clients, which must be in ``clients`` if given."""
        if unknown_ids := set(load_ids) - {
            record.load_id for record in self._standing()
        }:
            raise LoadError(
                f"there is no load {min(unknown_ids)} in {self.warehouse.root}"
            )
        records = [self._records[load_id] for load_id in load_ids]
        for record in records:
            if clients is not None and record.client_code not in clients:
                raise LoadError(
                    f"load {record.load_id} belongs to client {record.client_code}"
                )
        if len({record.request for record in records}) != 1:
            raise LoadError(
                "name at least one load, and only loads that were opened alike"
            )
        return Request.from_json(records[0].request), [
            record.client_code for record in records
        ]

    def knows(self, load_id: int) -> bool:
        """Return whether the load was ever registered in this warehouse."""
        return load_id in self.warehouse.slices(LOAD_TABLE)

    def tables_of(self, load_ids: Collection[int]) -> list[str]:
        """Return the tables that any of the given loads has published to."""
        return [
            table
            for table in self.warehouse.tables()
            if table != LOAD_TABLE
            and self.warehouse.writes(table)[-1].key == "load_id"
            and self.warehouse.slices(table).intersection(load_ids)
        ]

    def withdraw(self, load_ids: Collection[int]) -> None:
        """Delete the loads' rows in one commit. Registry records are kept so IDs are never reused."""
        removals = [
            self.warehouse.removal(table, load_ids)
            for table in self.tables_of(load_ids)
        ]
        active_records = [
            record for record in self._standing() if record.load_id in load_ids
        ]
        self._store(
            [record._replace(withdrawn=True) for record in active_records], *removals
        )

    def _standing(self) -> list[LoadRecord]:
        return [record for record in self._records.values() if not record.withdrawn]

    def _changed(self, load_ids: Collection[int], **fields: bool) -> list[LoadRecord]:
        return [self._records[load_id]._replace(**fields) for load_id in load_ids]

    def _moved(
        self, load_ids: Collection[int], destinations: Mapping[str, str]
    ) -> Iterator[Write]:
        for table, destination in destinations.items():
            if present_ids := sorted(
                self.warehouse.slices(table).intersection(load_ids)
            ):
                yield from self.warehouse.shared(table, present_ids, destination)
                yield self.warehouse.removal(table, present_ids)

    def _store(self, records: Sequence[LoadRecord], *changes: Write) -> None:
        load_ids = [record.load_id for record in records]
        if records:
            registry_write = write_records(
                self.warehouse,
                LOAD_TABLE,
                records,
                _LOAD_SCHEMA,
                "load_id",
                load_ids,
                True,
            )
            changes += (registry_write,)
        if changes:
            self.warehouse.commit(*changes)
        self._records.update(zip(load_ids, records))


def undo_deferred(warehouse: Warehouse, key: str, values: Collection) -> Warehouse:
    """Roll back deferred changes for the given key values and return the published warehouse."""
    published = Warehouse(warehouse.spark, warehouse.root)
    for table in warehouse.tables():
        if warehouse.writes(table)[-1].key != key:
            continue
        if published.has(table):
            warehouse.commit(*published.shared(table, values, table))
        else:
            warehouse.commit(warehouse.removal(table, values))
    return published
