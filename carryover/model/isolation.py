"""Isolate the loads that fail a step so the step can complete for the remaining loads."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple, TypeVar

Result = TypeVar("Result")

_MAX_MESSAGE_LENGTH = 2000


class Failure(NamedTuple):
    """A client's migration failure: the failed step (None if none was reached) and the cause."""

    step: str | None
    message: str | None

    @classmethod
    def of(cls, step: str, error: Exception) -> Failure:
        """Create a failure from an exception's type and message, omitting the JVM stack trace."""
        summary = str(error).strip().split("\n\tat ")[0][:_MAX_MESSAGE_LENGTH]
        return cls(step, f"{type(error).__name__} in step {step}: {summary}")


def isolate_failing_loads(
    load_ids: Sequence[int],
    run_batch: Callable[[Sequence[int]], Result],
    on_success: Callable[[Result], None],
    fails_on_empty_input: Callable[[], bool],
) -> dict[int, Exception]:
    """Run all loads as one batch, isolate any failures and return the errors by load ID.

    An error that carries ``load_ids`` is attributed to those loads. Otherwise the batch is bisected
    in order down to a single load, so one failing load among n takes at most 2 log n extra
    attempts, which together process twice the batch size. A transient error that clears on retry
    is therefore not attributed to any load.

    If the work also fails on empty input, the error is not load-specific and is re-raised.
    ``on_success`` receives the result of each successful attempt; its errors also propagate.
    """
    errors: dict[int, Exception] = {}
    is_global_failure = cache(fails_on_empty_input)

    def run_or_bisect(batch: Sequence[int], known_to_fail: bool = False) -> None:
        if not batch:
            return
        if len(batch) == 1 or not known_to_fail:
            try:
                result = run_batch(batch)
            except Exception as error:
                failed_ids = set(getattr(error, "load_ids", ())).intersection(batch)
                if not failed_ids and is_global_failure():
                    raise
                if failed_ids or len(batch) == 1:
                    errors.update(dict.fromkeys(failed_ids or batch, error))
                    return run_or_bisect(
                        [load_id for load_id in batch if load_id not in errors]
                    )
            else:
                return on_success(result)
        midpoint = len(batch) // 2
        prior_error_count = len(errors)
        run_or_bisect(batch[:midpoint])
        run_or_bisect(batch[midpoint:], known_to_fail=len(errors) == prior_error_count)

    run_or_bisect(load_ids)
    return errors
