"""Orchestrate a migration run over multiple clients, with one load per client.

Each step processes all clients together, so forty small clients use the cluster as fully as one
large one. Clients remain isolated: no row references another load, a client that fails validation
gets no load, and one that fails later is quarantined while the others complete.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import replace

from pyspark.sql import DataFrame

from carryover.errors import LoadError, MappingError
from carryover.findings import report_findings
from carryover.model.accounts import accounts
from carryover.model.build import CROSSWALK, Build, Step, Wave
from carryover.model.isolation import Failure
from carryover.model.progress import invalidate_steps
from carryover.plans.figures import Figure, with_metrics
from carryover.plans.gates import (
    FAILED_STATUSES,
    REFUSED,
    STEP_FAILED,
    SUCCESS,
    Judgement,
)
from carryover.plans.handover import enter_loads
from carryover.plans.loads import LoadRegister, Request
from carryover.plans.preparation import (
    plan_debt_buckets,
    with_bucketed_crosswalk,
    with_scratch_staging,
)
from carryover.plans.reruns import LoadReview
from carryover.plans.rollback import clear_from_target
from carryover.plans.verdicts import ClientOutcome, next_run_no, write_outcomes
from carryover.runtime import create_local_df
from carryover.scratch import discarding_intermediates
from carryover.sources.id_ranges import IdRanges
from carryover.sources.source import Source
from carryover.sources.target import Target

_CLIENT_STATUS_SCHEMA = "client_code string, status string, load_id bigint, session_id bigint, message string"


def _prepare_build(
    source: Source,
    registry: LoadRegister,
    request: Request,
    validation: Judgement,
    review: LoadReview,
) -> Build:
    """Create a build with one load per accepted client, clearing any stale output first."""
    settings = request.settings
    warehouse = registry.warehouse
    id_allocator = IdRanges(warehouse, settings.first_id, shared=settings.into_target)
    used_ids = [(load.label_id, load.ref_id) for load in source.codes.labels("load")]
    if settings.into_target:
        extent = Target(source, warehouse).extent()
        id_allocator.skip_to(extent.next_id)
        used_ids.append((extent.highest_load, extent.highest_session))
    registry.withdraw(list(review.replaced.values()))
    loads = registry.open(review.deliveries, request, validation.entities, used_ids)
    registry.release([load.load_id for load in loads])
    registry.reopen(review.stale)
    invalidate_steps(warehouse, review.stale)
    account_count = sum(
        validation.account_rows.get(client, 0) for client in review.deliveries
    )
    partitioned = account_count >= settings.partition_accounts * len(loads)
    return Build(source, warehouse, loads, settings, id_allocator, partitioned)


class Run:
    """Tracks each client's status and a ``build`` over the loads that have not failed."""

    def __init__(
        self,
        build: Build,
        registry: LoadRegister,
        validation: Judgement,
        review: LoadReview,
    ):
        self.build = build
        self.number = next_run_no(build.warehouse)
        self.statuses = {
            **validation.statuses,
            **dict.fromkeys(review.refused, REFUSED),
        }
        causes = {**validation.causes, **review.refused}
        self._causes = {
            client: Failure(None, cause) for client, cause in causes.items()
        }
        self._register = registry
        self._review = review
        self._account_rows = validation.account_rows

    @classmethod
    @contextmanager
    def of_clients(
        cls,
        source: Source,
        registry: LoadRegister,
        request: Request,
        validation: Judgement,
        review: LoadReview,
    ) -> Iterator[Run]:
        """Get or create the accepted clients' loads, and complete the successful ones on exit.

        Steps normally commit individually so an interrupted run can be resumed. A run that changes
        an existing load commits atomically, so the previous version stays current until then.
        Failed clients are reported last, as a failed check, once all others are complete.
        """
        settings = request.settings
        warehouse = registry.warehouse
        report_findings(
            warehouse, "mapping rules", validation.problems, settings, MappingError
        )
        with (
            warehouse.as_one_commit()
            if review.replaced or review.stale
            else nullcontext()
        ):
            build = _prepare_build(source, registry, request, validation, review)
            yield (run := cls(build, registry, validation, review))
            with warehouse.as_one_commit():
                outcomes = run._complete(request)
        errors = [
            f"{outcome.client_code}: {outcome.error}"
            for outcome in outcomes
            if outcome.reason in FAILED_STATUSES
        ]
        report_findings(warehouse, "failed clients", errors, settings, LoadError)

    @property
    def unfinished(self) -> Build:
        """The build restricted to incomplete loads."""
        return replace(self.build, loads=self._register.unfinished(self.build.loads))

    @discarding_intermediates()
    def migrate(
        self,
        waves: Sequence[Wave],
        coded_tables: Sequence[str] = (),
        overrides: Sequence[Step] = (),
    ) -> None:
        """Rewrite ``coded_tables``, run the remaining steps, and quarantine failed loads."""
        build, failures = self.unfinished, {}
        if not build.loads:
            return
        if coded_tables:
            account_count = sum(
                self._account_rows.get(load.client_code, 0) for load in build.loads
            )
            buckets = (
                plan_debt_buckets(build, coded_tables)
                if account_count >= build.settings.bucket_accounts
                else None
            )
            build = with_scratch_staging(build, coded_tables, buckets)
            if buckets:
                build.run(accounts, failures=failures, overrides=overrides)
            if buckets and len(failures) < len(build.loads):
                build = with_bucketed_crosswalk(build, buckets)
        build.run(*waves, failures=failures, overrides=overrides)
        if failures:
            self._set_aside(failures)

    def clients(self) -> DataFrame:
        """Return each ``client_code`` with its ``status`` and either its load or a ``message``."""
        ids_by_client = {
            load.client_code: (load.load_id, load.session_id)
            for load in self.build.loads
        }
        rows = [
            (
                client,
                status,
                *ids_by_client.get(client, (None, None)),
                self._cause(client).message,
            )
            for client, status in self.statuses.items()
        ]
        return create_local_df(self.build.source.spark, rows, _CLIENT_STATUS_SCHEMA)

    def summary(self, metrics: Mapping[str, Figure]) -> DataFrame:
        """Return each client's status and load metrics, which are 0 for unsuccessful clients."""
        clients_df, build = self.clients(), self.build

        def read_table(table: str) -> DataFrame | None:
            return build.table(table) if build.has(table) else None

        return with_metrics(
            clients_df.select("client_code", "status"), clients_df, metrics, read_table
        )

    def _cause(self, client: str) -> Failure:
        return self._causes.get(client, Failure(None, None))

    def _set_aside(self, failures: Mapping[int, Failure]) -> None:
        """Quarantine failed initial loads. If a client had a previous load, restore it unchanged."""
        to_quarantine = []
        to_withdraw = []
        to_restore = []
        for load in self.build.loads:
            if load.load_id not in failures:
                continue
            self.statuses[load.client_code] = STEP_FAILED
            self._causes[load.client_code] = failures[load.load_id]
            if load.client_code in self._review.replaced:
                to_withdraw.append(load.load_id)
                to_restore.append(self._review.replaced[load.client_code])
            else:
                (
                    to_restore if load.load_id in self._review.stale else to_quarantine
                ).append(load.load_id)
        self._register.hold(to_quarantine)
        self._register.withdraw(to_withdraw)
        if to_restore:
            self._register.reinstate(to_restore)
        successful_loads = [
            load for load in self.build.loads if load.load_id not in failures
        ]
        self.build = replace(self.build, loads=successful_loads)

    def _complete(self, request: Request) -> list[ClientOutcome]:
        build = self.unfinished
        replaced = self._review.replaced
        migrated_clients = {load.client_code for load in build.loads}
        clear_from_target(
            build.warehouse,
            [
                replaced[client_code]
                for client_code in migrated_clients & replaced.keys()
            ],
        )
        if build.settings.into_target and build.has(CROSSWALK):
            enter_loads(build, Target(build.source, build.warehouse))
        self._register.complete(build.load_ids)
        current_loads = self._register.current()
        request_json = request.to_json()

        def build_outcome(client: str, status: str) -> ClientOutcome:
            if status == SUCCESS:
                outcome = (
                    "migrated" if client in migrated_clients else "unchanged",
                    None,
                )
            else:
                outcome = ("failed" if status in FAILED_STATUSES else "stopped", status)
            details = (current_loads.get(client), *self._cause(client), request_json)
            return ClientOutcome(client, self.number, *outcome, *details)

        outcomes = [
            build_outcome(*client_status) for client_status in self.statuses.items()
        ]
        build.warehouse.commit(write_outcomes(build.warehouse, self.number, outcomes))
        return outcomes
