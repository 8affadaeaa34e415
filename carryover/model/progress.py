"""Track each load's completed steps and their dependencies, and invalidate them when rules change.

Dependencies are captured at runtime rather than declared. Each step's progress record stores the
tables it read and wrote, along with digests of the lookups and rules it used.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Row
from pyspark.sql.functions import expr

from carryover.codes.codebook import Codebook
from carryover.errors import LoadError
from carryover.functions.literals import null_safe_isin
from carryover.runtime import collect_bookkeeping
from carryover.sources.id_ranges import IdRange
from carryover.sources.records import write_records
from carryover.sources.warehouse import Warehouse, Write
from carryover.timing import SPAN_SCHEMA, Span

PROGRESS_TABLE = "load_progress"

_PROGRESS_SCHEMA = f"""load_id bigint, step string, run_no int, basis string, reads array<string>,
    writes array<string>, consulted array<struct<topic string, digest string>>, {SPAN_SCHEMA}"""


@dataclass
class Trace:
    """The tables, codebook topics and ID ranges used so far by one attempt at a step."""

    step: str = ""
    reads: set[str] = field(default_factory=set)
    writes: set[str] = field(default_factory=set)
    topics: set[str] = field(default_factory=set)
    id_ranges: list[IdRange] = field(default_factory=list)


class Progress:
    """Track the ``finished`` steps and the next run number for a set of loads."""

    def __init__(self, warehouse: Warehouse, load_ids: Collection[int], basis: str):
        """Read saved progress, raising ``LoadError`` if a load started with a different ``basis``."""
        self._warehouse, self._basis, steps = warehouse, basis, []
        if warehouse.slices(PROGRESS_TABLE).intersection(load_ids):
            by_step = warehouse.read_slices(
                PROGRESS_TABLE, "load_id", load_ids
            ).groupBy("step", "basis")
            summary_df = by_step.agg(
                expr("collect_set(load_id) loads"), expr("max(run_no) run_no")
            )
            steps = collect_bookkeeping(summary_df, "steps")
        if any(step.basis != basis for step in steps):
            raise LoadError(
                f"loads {load_ids} began with other settings or input; withdraw them first"
            )
        self.finished = defaultdict(set, {step.step: set(step.loads) for step in steps})
        self.run_no = 1 + max((step.run_no for step in steps), default=0)

    def record(
        self,
        trace: Trace,
        span: Span,
        client_by_load: Mapping[int, str | None],
        codebook: Codebook,
    ) -> Write:
        """Return the write that marks a step as finished for the given loads."""
        step_fields = (
            trace.step,
            self.run_no,
            self._basis,
            sorted(trace.reads),
            sorted(trace.writes),
        )
        topics = sorted(trace.topics)
        rows = [
            (
                load_id,
                *step_fields,
                [(topic, codebook.digest(topic, client)) for topic in topics],
                *span,
            )
            for load_id, client in client_by_load.items()
        ]
        return write_records(
            self._warehouse,
            PROGRESS_TABLE,
            rows,
            _PROGRESS_SCHEMA,
            "load_id",
            list(client_by_load),
        )


@dataclass(frozen=True)
class Staleness:
    """The parts of a load that must be rebuilt.

    Attributes:
        topics: The lookups and rules that have changed since the load's steps used them.
        steps: The steps that used those topics, plus their transitive dependents.
        tables: The tables written by the stale steps.
        throughout: Whether every finished step is stale.
    """

    topics: frozenset[str]
    steps: frozenset[str]
    tables: frozenset[str]
    throughout: bool


def _compute_staleness(
    records: Sequence[Row], client: str | None, codebook: Codebook
) -> Staleness:
    """Find steps whose lookups or rules changed and propagate staleness through their output tables.

    A load's rows in a table are deleted together, so every step that reads or writes it is stale too.
    """
    changes_by_step = {
        record.step: {
            topic
            for topic, digest in record.consulted
            if codebook.digest(topic, client) != digest
        }
        for record in records
    }
    stale_steps, affected_steps = set(), {
        step for step in changes_by_step if changes_by_step[step]
    }
    stale_tables: set[str] = set()
    while affected_steps - stale_steps:
        stale_steps |= affected_steps
        stale_tables = {
            table
            for record in records
            if record.step in stale_steps
            for table in record.writes
        }
        affected_steps = {
            record.step
            for record in records
            if stale_tables.intersection(record.reads + record.writes)
        }
    topics = frozenset().union(*changes_by_step.values())
    return Staleness(
        topics,
        frozenset(stale_steps),
        frozenset(stale_tables),
        stale_steps == changes_by_step.keys(),
    )


def find_stale_steps(
    warehouse: Warehouse, client_by_load: Mapping[int, str | None], codebook: Codebook
) -> dict[int, Staleness]:
    """Return staleness by load ID for the given loads whose lookups or rules have changed."""
    if not warehouse.slices(PROGRESS_TABLE).intersection(client_by_load):
        return {}
    by_trace = warehouse.read_slices(PROGRESS_TABLE, "load_id", client_by_load).groupBy(
        "step", "reads", "writes", "consulted"
    )
    records = defaultdict(list)
    for record in collect_bookkeeping(
        by_trace.agg(expr("collect_set(load_id) loads")), "steps"
    ):
        for load_id in record.loads:
            records[load_id].append(record)
    results = {
        load_id: _compute_staleness(records[load_id], client_by_load[load_id], codebook)
        for load_id in records
    }
    return {
        load_id: staleness for load_id, staleness in results.items() if staleness.steps
    }


def invalidate_steps(
    warehouse: Warehouse, staleness_by_load: Mapping[int, Staleness]
) -> None:
    """Delete the stale steps' output rows and progress records in one commit so that they rerun."""
    if not staleness_by_load:
        return
    load_groups = defaultdict(list)
    for load_id, staleness in staleness_by_load.items():
        load_groups[staleness].append(load_id)
    stale_filters = [
        null_safe_isin("load_id", load_groups[s]) & null_safe_isin("step", s.steps)
        for s in load_groups
    ]
    valid_df = warehouse.read_slices(
        PROGRESS_TABLE, "load_id", staleness_by_load
    ).where(~reduce(or_, stale_filters))
    removals = [
        warehouse.removal(table, load_groups[s])
        for s in load_groups
        for table in s.tables
    ]
    warehouse.commit(
        warehouse.write(PROGRESS_TABLE, valid_df, "load_id", staleness_by_load),
        *removals,
    )
