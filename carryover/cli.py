"""Command-line interface. Each job is a subcommand with options derived from its parameters."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import warnings
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame

import carryover
from carryover import audit, codes, model, plans, streaming
from carryover.errors import CheckFailed, MigrationError
from carryover.plans.gates import FAILED_STATUSES, BLOCKED_STATUSES
from carryover.runtime import build_session
from carryover.scratch import discarding_intermediates
from carryover.settings import Settings

log = logging.getLogger(__name__)

REFUSED, CLIENTS_STOPPED, CHECK_FAILED = 1, 3, 4

_OPTIONS = {
    "data_dir": ("--data", {"help": "folder of the input tables"}),
    "output_dir": ("--output", {"help": "folder of the published tables"}),
    "drop_folder": ("--drop-folder", {"help": "folder of loose CSV files"}),
    "cold_dir": ("--cold", {"help": "folder of the cold archive"}),
    "draft_dir": ("--draft", {"help": "folder of draft rules or lookups"}),
    "earlier_dir": ("--earlier", {"help": "folder of an earlier migration's tables"}),
    "ignored": (
        "--ignore",
        {"action": "append", "help": "a column to leave out; may be repeated"},
    ),
    "clients": (
        "--client",
        {"action": "append", "help": "only this client; may be repeated"},
    ),
    "load_id": ("--load", {"type": int, "help": "the load to work on"}),
    "load_ids": (
        "--load",
        {"type": int, "action": "append", "help": "a load; may be repeated"},
    ),
    "dry_run": (
        "--dry-run",
        {"action": "store_true", "help": "report, but change nothing"},
    ),
    "dropped_before": (
        "--dropped-before",
        {"type": datetime.fromisoformat, "metavar": "TIME"},
    ),
    "late_from": ("--late-from", {"type": datetime.fromisoformat, "metavar": "TIME"}),
    "older_than_days": ("--older-than-days", {"type": int}),
    "files_per_batch": ("--files-per-batch", {"type": int}),
    "page_size": ("--page-size", {"type": int, "help": "characters per page"}),
    "top": ("--top", {"type": int, "help": "codes per domain"}),
    "floor": ("--floor", {"type": int, "help": "bytes of a row without text"}),
    "limit": ("--limit", {"type": int, "help": "bytes that a row may have"}),
    "table": ("--table", {"help": "a published table"}),
    "url": ("--url", {"help": "JDBC URL of the database"}),
    "split_on": (
        "--split-on",
        {"help": "an integer column by which to share the read"},
    ),
    "database_table": ("--database-table", {"help": "the table in the database"}),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in the job packages that take ``spark`` and return a DataFrame."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, model, codes, audit, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and _is_job(job)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and next(iter(signature.parameters), None) == "spark"
        and signature.return_annotation == "DataFrame"
    )


def _add_settings(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("settings")
    for setting in fields(Settings):
        value_type = type(setting.default)
        arg_kwargs = {"type": value_type, "metavar": "N"}
        if value_type is datetime:
            arg_kwargs = {"type": datetime.fromisoformat, "metavar": "TIME"}
        group.add_argument(
            f"--{setting.name.replace('_', '-')}",
            dest=f"settings.{setting.name}",
            help=f"default: {setting.default}",
            **(
                {"action": argparse.BooleanOptionalAction}
                if value_type is bool
                else arg_kwargs
            ),
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="carryover", description=carryover.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
            allow_abbrev=False,
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "settings":
                _add_settings(subparser)
            elif parameter.name in _OPTIONS:
                flag, arg_kwargs = _OPTIONS[parameter.name]
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, dest=parameter.name, required=required, **arg_kwargs
                )
        subparser.add_argument(
            "--save", default=None, help="write the result to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows of the result to print"
        )
    return parser


@discarding_intermediates()
def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return its exit code.

    Returns 0 on success, 1 on a migration error, 3 if any client was blocked or failed, and 4 if a
    check failed.
    """
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carryover").setLevel(logging.INFO)
    options = vars(_build_parser().parse_args(argv))
    job, save_path, show_limit = (options.pop(name) for name in ("job", "save", "show"))
    overrides = {
        name.partition(".")[2]: options.pop(name)
        for name in list(options)
        if "." in name
    }
    if overrides:
        options["settings"] = Settings(**overrides)
    try:
        with warnings.catch_warnings(
            record=True, action="always", category=CheckFailed
        ) as caught:
            result = job(build_session(), **options)
    except MigrationError as error:
        log.error("%s", error)
        return REFUSED
    if save_path:
        result.write.parquet(save_path)
        result = result.sparkSession.read.parquet(save_path)
    result.show(show_limit, truncate=60)
    has_client_status = {"client_code", "status"}.issubset(result.columns)
    if (
        has_client_status
        and not result.where(
            result.status.isin(*BLOCKED_STATUSES, *FAILED_STATUSES)
        ).isEmpty()
    ):
        return CLIENTS_STOPPED
    return (
        CHECK_FAILED
        if any(warning.category is CheckFailed for warning in caught)
        else 0
    )
