"""What a builder step works with, and how its tables are published under their loads.

A step is a function from a :class:`Build` to the tables that it adds or updates. Its tables and
its progress record are committed together, and a step that a load has recorded is not run again,
so a replay adds nothing and an interrupted migration continues where it stopped.

Every row keeps its legacy keys and gets the new ids of its parents. A step declares the steps that
build those, and they run first, so builders give linked rows in whatever order they are called.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from carryover.codes.codebook import Codebook
from carryover.functions.dates import moment
from carryover.functions.literals import null_safe_isin
from carryover.model.isolation import Failure, isolate_failing_loads
from carryover.model.progress import Progress, Trace
from carryover.operators.buckets import SLICE_COLUMN
from carryover.operators.joins import resolve_keys, hint_shuffle_join
from carryover.operators.ordering import assign_ids
from carryover.runtime import map_concurrently, create_local_df
from carryover.scratch import discarding_intermediates
from carryover.settings import Settings
from carryover.sources.id_ranges import IdRanges
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse, Write
from carryover.timing import timed

log = logging.getLogger(__name__)

ACTIVE = 1
CROSSWALK = "debt_crosswalk"
# The prefix of the tables that hold the rows of failed loads.
QUARANTINE_PREFIX = "quarantined_"
# The column in which a migration's own copy of staging has each row's load.
STAGED_LOAD_COLUMN = "_load"
_STATUS_COLUMN = "record_status_id"

DEBT_KEY = ("debt_code", "load_id")
PARTY_KEY = (*DEBT_KEY, "party_code")
OWNER_COLUMNS = ("load_id", "account_id", "debt_code")


@dataclass(frozen=True)
class Load:
    """The unit that is published, resumed and rolled back: one client's rows, or everyone's."""

    load_id: int
    session_id: int
    client_code: str | None = None
    for_all_clients: bool = False


@dataclass(frozen=True)
class Output:
    """Rows for a table.

    Attributes:
        table: The table's name.
        rows: The rows, each with its ``load_id``.
        updates: Whether they take the place of the loads' present rows instead of joining them.
        check: Given the rows as read back; by raising, it keeps the whole step unpublished.
    """

    table: str
    rows: DataFrame
    updates: bool = False
    check: Callable[[DataFrame], None] | None = None


Step = Callable[["Build"], Sequence[Output]]


class Lane:
    """Waves that follow each other at their own pace, beside the other members of a wave."""

    def __init__(self, *waves: Wave):
        self.waves = waves


# One step, or steps and lanes that run side by side.
Wave = Step | Sequence[Step | Lane]


def after(*parents: Step) -> Callable[[Step], Step]:
    """Declare the steps whose tables a step reads or refers to."""

    def declare(step: Step) -> Step:
        step.parents = parents
        return step

    return declare


def iter_upstream_steps(step: Step) -> Iterator[Step]:
    """The steps that must precede a step, each after its own; some may come twice."""
    for parent in getattr(step, "parents", ()):
        yield from iter_upstream_steps(parent)
        yield parent


def list_model_tables(warehouse: Warehouse) -> list[str]:
    """The published tables that builder steps have made."""
    stamped = [
        name
        for name in warehouse.tables()
        if _STATUS_COLUMN in warehouse.writes(name)[-1].schema
    ]
    return [name for name in stamped if not name.startswith(QUARANTINE_PREFIX)]


@dataclass(frozen=True)
class Build:
    """Staging on its way into a warehouse, under some loads.

    With ``partitioned``, each load has folders of its own. The ``basis`` is recorded with every
    step; a load is not continued on another one. ``bucketed_crosswalk`` is the crosswalk in the
    layout of staging, where that is bucketed.
    """

    source: Source
    warehouse: Warehouse
    loads: Sequence[Load]
    settings: Settings
    ids: IdRanges
    partitioned: bool = False
    basis: str = ""
    bucketed_crosswalk: DataFrame | None = None
    trace: Trace = field(default_factory=Trace)

    @property
    def codes(self) -> Codebook:
        """The lookups and mapping rules."""
        return self.source.codes

    @property
    def load_ids(self) -> list[int]:
        """The ids of the loads."""
        return [load.load_id for load in self.loads]

    @property
    def now(self) -> Column:
        """The cut-over moment."""
        return moment(self.settings.as_of)

    def staged(self, table: str) -> DataFrame:
        """The loads' rows of a staged table, each with its ``load_id``."""
        return self.with_load(self.source.staged(table))

    def events(self, origin: str) -> DataFrame:
        """The loads' activity of one origin, each row with its ``load_id``."""
        return self.with_load(self.source.events(origin))

    def with_load(self, rows: DataFrame) -> DataFrame:
        """Keep the rows of clients that have a load, and add its ``load_id``."""
        if STAGED_LOAD_COLUMN in rows.columns:
            own = rows.where(null_safe_isin(STAGED_LOAD_COLUMN, self.load_ids))
            return own.withColumnRenamed(STAGED_LOAD_COLUMN, "load_id")
        if self.loads and self.loads[0].for_all_clients:
            return rows.selectExpr("*", f"{self.loads[0].load_id}L AS load_id")
        return rows.join(self._load_table, expr("client_code <=> _client")).drop(
            "_client"
        )

    def kept_accounts(self) -> DataFrame:
        """The account rows that retention keeps, repeats and those without a debt included."""
        accounts = self.source.staged("accounts")
        if STAGED_LOAD_COLUMN not in accounts.columns:
            accounts = self.source.flagged_accounts(self.settings)
        return self.with_load(accounts.where("kept"))

    def migrated_accounts(self) -> DataFrame:
        """The kept account rows that have a debt, with that debt's ``account_id``."""
        return self.migrated(self.kept_accounts())

    def owners(self) -> DataFrame:
        """One row per debt that migrates, with the ``account_id`` of its first account."""
        return self.table(CROSSWALK).select(*OWNER_COLUMNS)

    def migrated(self, rows: DataFrame) -> DataFrame:
        """The rows whose debt migrates, with that debt's ``account_id``."""
        if self.bucketed_crosswalk is None or SLICE_COLUMN not in rows.columns:
            return rows.join(hint_shuffle_join(self.owners()), list(DEBT_KEY))
        self.trace.reads.add(CROSSWALK)
        return rows.join(
            hint_shuffle_join(self.bucketed_crosswalk), [*DEBT_KEY, SLICE_COLUMN]
        ).drop(SLICE_COLUMN)

    def has(self, table: str) -> bool:
        """Whether these loads have built a table."""
        return bool(self.loads) and self.warehouse.slices(table).issuperset(
            self.load_ids
        )

    def table(self, name: str) -> DataFrame:
        """The loads' published rows of a table."""
        self.trace.reads.add(name)
        return self.warehouse.read_slices(name, "load_id", self.load_ids)

    def link(
        self,
        rows: DataFrame,
        parent: str,
        on: Sequence[str],
        where: str = "true",
        derived: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add ``<parent>_id``: the lowest among that table's rows with the same legacy key.

        ``derived`` names further parts of the key, which are worked out on both sides.
        """
        derived = dict(derived or {})
        parents = hint_shuffle_join(
            self.table(parent).where(where).withColumns(derived)
        )
        linked = resolve_keys(
            rows.withColumns(derived), parents, [*derived, *on], f"{parent}_id"
        )
        return linked.drop(*derived)

    def reserve(self, table: str, count: int) -> int:
        """The first of so many consecutive ids that no other row of a table will ever have."""
        self.trace.id_ranges.append(reserved := self.ids.reserve(table, count))
        return reserved.first_id

    def number(
        self,
        rows: DataFrame,
        table: str,
        order_by: Sequence[Column | str] = (),
        codes: Sequence[str] = (),
    ) -> DataFrame:
        """Give a table's new rows their ``<table>_id``. The result is stored, so cheap to reuse.

        An order costs a sort of the whole rows, and is needed only where the lowest id is chosen.
        Ids, and the ``codes`` that rules rewrite, settle a tie only after all other content. So a
        client who is migrated again under another load or corrected rules keeps those choices.
        """
        changing = [*codes, *[name for name in rows.columns if name.endswith("_id")]]
        return assign_ids(
            rows, f"{table}_id", order_by, partial(self.reserve, table), changing
        )

    def number_by_account(self, rows: DataFrame, table: str) -> DataFrame:
        """Number at most one row per account in order, with gaps but without a shuffle."""
        offset = self.reserve(table, len(self._account_ids)) - self._account_ids.start
        return rows.selectExpr(f"account_id + {offset}L AS {table}_id", "*")

    def run(
        self,
        *waves: Wave,
        failures: dict[int, Failure] | None = None,
        overrides: Sequence[Step] = (),
    ) -> Build:
        """Run the steps, and before them their parents, that the loads have not finished.

        Steps and lanes listed together run side by side. They must not number or update the same
        table, nor have a parent in each other. ``overrides`` stand in for the steps of their names.

        Given ``failures``, a load for which a step fails is entered there and takes no further
        step, while the others go on. Otherwise the error is raised.
        """
        progress = Progress(self.warehouse, self.load_ids, self.basis)
        stand_ins = {step.__name__: step for step in overrides}

        def run_step(step: Step) -> None:
            skipped = progress.finished[step.__name__].union(list(failures or ()))
            if pending := [
                load_id for load_id in self.load_ids if load_id not in skipped
            ]:
                self._finish(
                    stand_ins.get(step.__name__, step), pending, progress, failures
                )

        def run_member(member: Step | Lane) -> None:
            if callable(member):
                return run_step(member)
            for wave in member.waves:
                members = [wave] if callable(wave) else wave
                for step in filter(callable, members):
                    for ancestor in iter_upstream_steps(step):
                        run_step(ancestor)
                map_concurrently(self.source.spark, run_member, members)

        run_member(Lane(*waves))
        return self

    def _finish(
        self,
        step: Step,
        load_ids: Sequence[int],
        progress: Progress,
        failures: dict[int, Failure] | None,
    ) -> None:
        name = step.__name__
        by_id = dict(zip(self.load_ids, self.loads))

        def attempt(some: Sequence[int]) -> list[Write]:
            log.info("running step %s for %d loads", name, len(some))
            return self._attempt(step, [by_id[load_id] for load_id in some], progress)

        def keep(changes: list[Write]) -> None:
            self.warehouse.commit(*changes)

        def fails_without_rows() -> bool:
            try:
                self._attempt(step, [Load(-1, -1, f"nobody {uuid.uuid4()}")], progress)
            except Exception:
                return True
            return False

        if failures is None:
            keep(attempt(load_ids))
        else:
            for load_id, error in isolate_failing_loads(
                load_ids, attempt, keep, fails_without_rows
            ).items():
                log.error("step %s failed for load %d", name, load_id, exc_info=error)
                failures.setdefault(load_id, Failure.of(name, error))
        progress.finished[name].update(load_ids)

    @discarding_intermediates()
    def _attempt(
        self, step: Step, loads: Sequence[Load], progress: Progress
    ) -> list[Write]:
        """Write and check a step's tables for some loads. Returns the changes that publish them."""
        spark = self.source.spark
        trace = Trace(step.__name__)
        watched = self.source.with_staging({}, self.codes.watched(trace.topics))
        build = replace(self, source=watched, loads=loads, trace=trace)

        def write() -> list[Write]:
            return map_concurrently(
                spark, build._write, map(build._stamped, step(build))
            )

        try:
            written, span = timed(spark, trace.step, write)
        except Exception:
            self.ids.release(trace.id_ranges)
            raise
        clients = {load.load_id: load.client_code for load in loads}
        record = progress.record(trace, span, clients, self.codes)
        return [*written, *self.ids.records(trace.id_ranges), record]

    def _stamped(self, output: Output) -> Output:
        if output.updates:
            return output
        sessions = ", ".join(
            f"{load.load_id}L, {load.session_id}L" for load in self.loads
        )
        stamps = {
            "create_session_id": expr(f"map({sessions})[load_id]"),
            "create_user_id": expr(f"{self.settings.default_user_id}L"),
            "create_time": self.now,
            _STATUS_COLUMN: lit(ACTIVE),
        }
        return replace(output, rows=output.rows.withColumns(stamps))

    def _write(self, output: Output) -> Write:
        self.trace.writes.add(output.table)
        written = self.warehouse.write(
            output.table,
            output.rows,
            "load_id",
            self.load_ids,
            replaces=output.updates,
            partitioned=self.partitioned,
        )
        if output.check:
            output.check(self.warehouse.read_back(written))
        return written

    @cached_property
    def _account_ids(self) -> range:
        ends = (
            self.table("account")
            .selectExpr("min(account_id)", "max(account_id) + 1")
            .first()
        )
        return range(*[end or 0 for end in ends])

    @cached_property
    def _load_table(self) -> DataFrame:
        """Broadcast, since the loads are a bounded list that is already in memory."""
        rows = [(load.load_id, load.client_code) for load in self.loads]
        return broadcast(
            create_local_df(self.source.spark, rows, "load_id bigint, _client string")
        )


def create_single_load_build(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: Settings
) -> Build:
    """A build that puts every client's rows under the one load named in the settings.

    Builders that share an output share their steps, as long as settings and input files stay.
    """
    source = Source(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    load = Load(settings.load_id, settings.session_id, for_all_clients=True)
    basis = str([settings.deciding(), output_dir and source.listing_hash()])
    ids = IdRanges(warehouse, settings.first_id)
    return Build(source, warehouse, [load], settings, ids, basis=basis)
