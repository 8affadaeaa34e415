"""Utilities for timing job steps and tagging each with a job group in Spark's logs."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from typing import NamedTuple, TypeVar

from pyspark.sql import SparkSession

Result = TypeVar("Result")

SPAN_SCHEMA = """started_at timestamp_ntz, ended_at timestamp_ntz, duration_seconds double,
    job_group string"""

_GROUP = "spark.jobGroup.id"
_DESCRIPTION = "spark.job.description"


class Span(NamedTuple):
    """The UTC start and end times, duration and Spark job group of an operation."""

    started_at: datetime
    ended_at: datetime
    duration_seconds: float
    job_group: str | None = None


class Stopwatch:
    """A monotonic timer that starts on creation. System clock changes do not affect durations."""

    def __init__(self) -> None:
        self._started_at = datetime.now(UTC).replace(tzinfo=None)
        self._tick = time.monotonic()

    def span(self, job_group: str | None = None) -> Span:
        """Return the span from the timer's start until now."""
        elapsed = timedelta(seconds=time.monotonic() - self._tick)
        ended_at = self._started_at + elapsed
        return Span(self._started_at, ended_at, elapsed.total_seconds(), job_group)


def timed(
    spark: SparkSession, label: str, work: Callable[[], Result]
) -> tuple[Result, Span]:
    """Run ``work`` in its own Spark job group and return its result and timing span.

    If the caller has already set a job group, reuse it so that cancelling it still stops all jobs.
    """
    sc, stopwatch = spark.sparkContext, Stopwatch()
    original_properties = {
        name: sc.getLocalProperty(name) for name in (_GROUP, _DESCRIPTION)
    }
    job_group = (
        original_properties[_GROUP] or f"carryover {label} {uuid.uuid4().hex[:8]}"
    )
    sc.setLocalProperty(_GROUP, job_group)
    sc.setLocalProperty(_DESCRIPTION, label)
    try:
        return work(), stopwatch.span(job_group)
    finally:
        for name, value in original_properties.items():
            sc.setLocalProperty(name, value)
