"""Resume an interrupted or partially failed migration from the state stored in its warehouse."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list

from carryover.plans.delivery import run_migration
from carryover.plans.gates import STEP_FAILED
from carryover.plans.loads import LoadRegister, Request
from carryover.plans.migration import (
    migrate_full_model,
    migrate_staged_clients,
    publish_retained_rows,
)
from carryover.plans.verdicts import get_latest_outcomes, migration_status
from carryover.runtime import collect_bookkeeping
from carryover.sources.warehouse import Warehouse


def _rerun_request(
    spark: SparkSession, output_dir: str, request: Request, clients: Collection[str]
) -> DataFrame:
    file_options = {
        "drop_folder": request.drop_folder,
        "dropped_before": request.dropped_before,
    }
    jobs = (
        partial(run_migration, **file_options),
        partial(migrate_full_model, find_target=False),
        partial(migrate_staged_clients),
        partial(publish_retained_rows),
    )
    job = next(job for job in jobs if job.func.__name__ == request.job)
    return job(spark, request.data_dir, output_dir, request.settings, clients)


def resume_loads(
    spark: SparkSession,
    output_dir: str,
    load_ids: Collection[int],
    clients: Collection[str] | None = None,
) -> DataFrame:
    """Resume interrupted loads with their original job, input and settings.

    Completed steps are skipped. Unknown loads and loads of clients not in ``clients`` are rejected.
    """
    request, load_clients = LoadRegister(Warehouse(spark, output_dir)).request_for(
        load_ids, clients
    )
    if request.job == run_migration.__name__:
        return run_migration(spark, request.data_dir, output_dir, load_ids=load_ids)
    return _rerun_request(spark, output_dir, request, load_clients)


def retry_failed_clients(spark: SparkSession, output_dir: str) -> DataFrame:
    """Retry the clients whose latest outcome is a step failure, using their original requests.

    A quarantined load resumes from the failed step. Returns every client's status after the retry.
    """
    failed_df = get_latest_outcomes(Warehouse(spark, output_dir)).where(
        col("reason") == STEP_FAILED
    )
    clients_by_request_df = failed_df.groupBy("request").agg(
        collect_list("client_code")
    )
    for request_json, clients in collect_bookkeeping(clients_by_request_df, "requests"):
        _rerun_request(spark, output_dir, Request.from_json(request_json), clients)
    return migration_status(spark, output_dir)
