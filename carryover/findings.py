"""Report failed checks while still letting jobs return their diagnostic rows."""

from __future__ import annotations

import logging
import warnings
from collections.abc import Sequence

from carryover.errors import CheckFailed, MigrationError, ReconciliationError
from carryover.runtime import create_local_df
from carryover.settings import Settings
from carryover.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FAILED_CHECKS = "failed_check"


def report_findings(
    warehouse: Warehouse,
    check_name: str,
    problems: Sequence[str],
    settings: Settings,
    error_class: type[MigrationError] = ReconciliationError,
) -> None:
    """Overwrite the check's rows in the ``failed_check`` table with ``problems`` and report them.

    Each problem is issued as a :class:`CheckFailed` warning, which the CLI reflects in its exit
    status. With ``settings.strict``, they are raised as one ``error_class`` exception instead.
    """
    if problems or check_name in warehouse.slices(FAILED_CHECKS):
        rows = [(check_name, problem) for problem in problems]
        problems_df = create_local_df(
            warehouse.spark, rows, "check_name string, problem string"
        )
        warehouse.commit(
            warehouse.write(FAILED_CHECKS, problems_df, "check_name", [check_name])
        )
    if problems and settings.strict:
        raise error_class("; ".join(problems))
    for problem in problems:
        log.error("%s: %s", check_name, problem)
        warnings.warn(CheckFailed(f"{check_name}: {problem}"), stacklevel=3)
