"""The daily job on a schedule: a failure stops the rest of its day.

The tasks of a day run in order. A day without files, a failed rule of severity
``error`` and an error of the quality gate each fail their task, after its report
is written. The day's later tasks then do not run and change nothing; what the
earlier ones wrote stays, and the next day runs as usual. Every attempt writes
down how each task ended, then raises one failure with the number of errors.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import assertions, gate
from tidemark.plans.context import Catalog
from tidemark.plans.ingest import MissingExtract
from tidemark.plans.run import STEPS, DailyJob
from tidemark.sources.tables import new_folder, write_version

TASKS = ("extract", *STEPS)
OUTCOME = "run_date date, task string, state string, errors bigint"


class DayFailed(RuntimeError):
    """Raised once for a day whose task failed; ``outcomes`` has all its tasks."""

    def __init__(self, message: str, outcomes: list[tuple]):
        super().__init__(message)
        self.outcomes = outcomes


def run_task(job: DailyJob, date, task: str) -> None:
    """Run one task; raise when its result must stop the day."""
    if task == "extract":
        if date not in job.dates():
            raise MissingExtract(f"no extract file for {date}")
        return
    getattr(job, task)(date)
    if task == "test":
        assertions.enforce(job._table(date, "test"))
    if task == "validate":
        gate.enforce(job._table(date, "validate"))


def run_scheduled_day(job: DailyJob, date) -> list[tuple]:
    """Run a day's tasks and write their outcomes: ``(run_date, task, state,
    errors)`` with state 'success', 'failed' or 'upstream_failed'. Raises
    :class:`DayFailed` when a task failed. Run again, finished tasks are not
    repeated and failed ones are judged anew."""
    outcomes, failure = [], None
    for task in TASKS:
        if failure:
            outcomes.append((date, task, "upstream_failed", 0))
            continue
        try:
            run_task(job, date, task)
            outcomes.append((date, task, "success", 0))
        except (MissingExtract, assertions.AssertionFailure, gate.GateFailure) as raised:
            failure = raised
            outcomes.append((date, task, "failed", raised.errors))
    write_version(job.spark.createDataFrame(outcomes, OUTCOME).coalesce(1), f"{job.root}/outcomes/{date}")
    if failure:
        raise DayFailed(f"{date} stopped with {failure.errors} errors: {failure}", outcomes) from failure
    return outcomes


def scheduled_days(spark: SparkSession, folder: str, days: int = 3, root: str | None = None) -> DataFrame:
    """Run the ``days`` days after the last loaded extract; return how every task
    of each ended."""
    job = DailyJob(spark, Catalog(spark, folder), root or new_folder(spark, "schedule"))
    job.seed()
    outcomes = []
    for i in range(1, days + 1):
        try:
            outcomes += run_scheduled_day(job, job.catalog.last_date + timedelta(days=i))
        except DayFailed as failed:
            outcomes += failed.outcomes
    return spark.createDataFrame(outcomes, OUTCOME)
