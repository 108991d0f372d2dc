"""Daily pipeline: landing CSV, validation, staging, quality gate, star schema, marts, archive.

Every task overwrites its output and reads only its input and the output of upstream tasks. This
makes tasks idempotent, so it is safe to retry a task, resume a stopped run or rerun a date.
"""

import logging
import time
from collections.abc import Callable
from contextlib import suppress
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType

from trackmart.clock import run_time_for_date
from trackmart.operators.aggregates import row_counts, sum_or_zero
from trackmart.plans import intake
from trackmart.plans.deliveries import NoDeliveryError, write_receipt
from trackmart.plans.journal import RunJournal
from trackmart.quality.gate import QualityGateError, enforce_gate
from trackmart.schemas import build_schema
from trackmart.session import run_concurrently
from trackmart.sources import files
from trackmart.sources.landing import list_drop_dates
from trackmart.sources.tables import create_local_dataframe
from trackmart.warehouse.build import build_marts, build_star
from trackmart.warehouse.catalog import register_tables
from trackmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)

TASKS = (
    "extract_and_validate",
    "load_staging",
    "quality_gate",
    "star_schema",
    "marts",
    "archive",
)

RUN_REPORT_SCHEMA = build_schema(
    "drop_date",
    total_rows=LongType(),
    valid_rows=LongType(),
    rejected_rows=LongType(),
    staging_rows=LongType(),
    failed_check=StringType(),
    artist_rows=LongType(),
    album_rows=LongType(),
    fact_rows=LongType(),
    daily_rows=LongType(),
    monthly_rows=LongType(),
    published_streams=LongType(),
    archived=BooleanType(),
)

DELIVERY_REPORT_SCHEMA = build_schema(
    run_date=DateType(),
    outcome=StringType(),
    valid_rows=LongType(),
    published_on=DateType(),
    fact_rows=LongType(),
    archived_rows=LongType(),
)

FailureHandler = Callable[[str, date, Exception], None]


class TaskFailedError(RuntimeError):
    """Raised when a task still fails after being retried."""

    def __init__(self, task: str, run_date: date):
        super().__init__(f"task {task} failed in the run of {run_date}")
        self.task = task
        self.run_date = run_date


def log_failure(task: str, run_date: date, error: Exception) -> None:
    """Log an error with the task name and run date. This is the default failure handler."""
    log.error("task %s failed in the run of %s: %s", task, run_date, error)


class DailyRun:
    """A pipeline run for one date. Each entry in `TASKS` is a method that returns its outcome."""

    def __init__(
        self,
        warehouse: Warehouse,
        landing_dir: str,
        run_date: date,
        corrected: DataFrame | None = None,
    ):
        self.warehouse = warehouse
        self.landing_dir = landing_dir
        self.run_date = run_date
        self.corrected = corrected
        self.journal = RunJournal(warehouse, run_date)

    def extract_and_validate(self) -> dict[str, Any]:
        """Validate the drop and route its rows to the cleansed and dead-letter outputs."""
        return intake.extract_and_validate(
            self.warehouse, self.landing_dir, self.run_date, self.corrected
        )

    def load_staging(self) -> dict[str, Any]:
        """Overwrite staging with the cleansed rows."""
        return {"staging_rows": intake.load_staging(self.warehouse, self.run_date)}

    def quality_gate(self) -> dict[str, Any]:
        """Run the quality checks on staging, expecting the row count recorded by validation."""
        valid_rows = self.journal.outcomes["extract_and_validate"]["valid_rows"]
        return enforce_gate(self.warehouse.staging.read(), valid_rows)

    def star_schema(self) -> dict[str, Any]:
        """Rebuild the dimension and fact tables."""
        run_time = run_time_for_date(self.run_date)
        build_star(self.warehouse, self.warehouse.staging.read(), run_time)
        return {"run_time": run_time.isoformat()}

    def marts(self) -> dict[str, Any]:
        """Rebuild both marts and refresh the catalog entries."""
        build_marts(self.warehouse)
        register_tables(self.warehouse)
        return {"namespace": self.warehouse.marts_namespace}

    def archive(self) -> dict[str, Any]:
        """Archive the drop and delete the intermediate files written by this run's first task."""
        warehouse = self.warehouse
        run_date = self.run_date
        extract_outcome = self.journal.outcomes.get("extract_and_validate")
        if extract_outcome is None:
            return {
                "archived": intake.archive_drop(warehouse, self.landing_dir, run_date)
            }
        intake.archive_parsed_drop(warehouse, run_date)
        write_receipt(warehouse, extract_outcome["delivery"], run_date)
        files.remove_working_folder(
            warehouse.spark, warehouse.cleansed.partition_path(run_date)
        )
        files.remove_working_folder(
            warehouse.spark, intake.parsed_folder(warehouse, run_date)
        )
        return {"archived": True}

    def tasks_still_done(self) -> tuple[str, ...]:
        """Return the completed tasks a resumed run can skip, given the current state of staging.

        Staging is reloaded if it is missing, empty or was overwritten by another run date. If it
        contains only this run's rows but the row count is wrong, the quality gate is rerun.
        """
        completed_tasks = tuple(self.journal.outcomes)
        if "load_staging" not in completed_tasks or "marts" in completed_tasks:
            return completed_tasks
        if self.warehouse.staging.exists():
            is_current_run = F.col("_loaded_at") == run_time_for_date(self.run_date)
            total_rows, run_rows = (
                self.warehouse.staging.read()
                .agg(F.count("*"), F.count_if(is_current_run))
                .first()
            )
            if (
                total_rows
                == run_rows
                == self.journal.outcomes["load_staging"]["staging_rows"]
            ):
                return completed_tasks
            if total_rows == run_rows > 0:
                return TASKS[: TASKS.index("quality_gate")]
        return TASKS[: TASKS.index("load_staging")]


def run_daily(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    run_date: date,
    *,
    resume: bool = False,
    stop_after: str = TASKS[-1],
    corrected: DataFrame | None = None,
    namespace: str | None = None,
    retry_delay_seconds: float = 0,
    on_failure: FailureHandler = log_failure,
) -> None:
    """Run the tasks for one date in order, up to and including `stop_after`.

    With `resume`, tasks marked as completed in the journal are skipped. A failing task is retried
    once and then raises `TaskFailedError`. A failed quality check raises `QualityGateError` and
    leaves the published tables unchanged. In both cases, `on_failure` is called first. The first
    task fails before writing anything if the drop is missing or another run date has published it.

    To publish rejected rows that were fixed manually, rerun their date and pass them as
    `corrected`.
    """
    run = DailyRun(
        Warehouse(spark, warehouse_dir, namespace), landing_dir, run_date, corrected
    )
    journal = run.journal
    selected_tasks = TASKS[: TASKS.index(stop_after) + 1]
    if not resume:
        journal.record_start()
    elif (completed_tasks := run.tasks_still_done()) != tuple(journal.outcomes):
        journal.record_start(keeping=completed_tasks)

    for task in selected_tasks:
        if task in journal.outcomes:
            continue
        try:
            outcome = _with_one_retry(getattr(run, task), retry_delay_seconds)
        except Exception as error:
            is_gate_failure = isinstance(error, QualityGateError)
            journal.record_failure(
                task, str(error), error.check_name if is_gate_failure else None
            )
            on_failure(task, run_date, error)
            if is_gate_failure:
                raise
            raise TaskFailedError(task, run_date) from error
        journal.record_outcome(task, outcome)


def _with_one_retry(
    task: Callable[[], dict[str, Any]], delay_seconds: float
) -> dict[str, Any]:
    try:
        return task()
    except QualityGateError:
        # Quality checks are deterministic, so a retry on the same rows would fail again.
        raise
    except Exception as error:
        log.warning("retrying in %s seconds after: %s", delay_seconds, error)
    time.sleep(delay_seconds)
    return task()


def build_run_report(warehouse: Warehouse, run_date: date) -> dict[str, Any]:
    """Build a `RUN_REPORT_SCHEMA` record from the journal and the currently published tables."""
    journal = RunJournal(warehouse, run_date)
    task_metrics = {
        name: value
        for outcome in journal.outcomes.values()
        for name, value in outcome.items()
    }
    metrics = {
        "drop_date": run_date,
        "failed_check": journal.failure.get("check_name"),
        "archived": False,
        **task_metrics,
        **_get_published_metrics(warehouse),
    }
    return {name: metrics.get(name) for name in RUN_REPORT_SCHEMA.names}


def _get_published_metrics(warehouse: Warehouse) -> dict[str, int]:
    tables = {
        "artist_rows": warehouse.dim_artist,
        "album_rows": warehouse.dim_album,
        "daily_rows": warehouse.daily_top_artists,
        "monthly_rows": warehouse.monthly_genre_trends,
    }
    table_dfs = {name: table.or_empty().read() for name, table in tables.items()}
    fact_aggs = (
        F.count("*").alias("fact_rows"),
        sum_or_zero("stream_count").alias("published_streams"),
    )
    counts, fact_metrics = run_concurrently(
        warehouse.spark,
        lambda: dict(row_counts(table_dfs).collect()),
        lambda: warehouse.fact_streams.or_empty()
        .read()
        .agg(*fact_aggs)
        .first()
        .asDict(),
    )
    return counts | fact_metrics


def validate_drops(
    spark: SparkSession, landing_dir: str, warehouse_dir: str
) -> DataFrame:
    """Run only the first task for every dated drop and return the row counts per drop.

    That task touches no shared state, so the drops run concurrently. Each run can be resumed later.
    """

    def validate_drop(run_date: date) -> dict[str, Any]:
        run_daily(spark, landing_dir, warehouse_dir, run_date, stop_after=TASKS[0])
        journal = RunJournal(Warehouse(spark, warehouse_dir), run_date)
        return {"drop_date": run_date, **journal.outcomes[TASKS[0]]}

    runs = (
        partial(validate_drop, run_date)
        for run_date in list_drop_dates(spark, landing_dir)
    )
    reports = create_local_dataframe(
        spark, run_concurrently(spark, *runs), RUN_REPORT_SCHEMA
    )
    return reports.select("drop_date", "total_rows", "valid_rows", "rejected_rows")


def refresh_warehouse(
    spark: SparkSession, landing_dir: str, warehouse_dir: str, **options: Any
) -> DataFrame:
    """Process every dated drop, oldest first, and return one report row per run.

    A drop that fails the quality gate is reported and does not block later drops. `options` are
    passed to `run_daily`.
    """
    reports = []
    for run_date in list_drop_dates(spark, landing_dir):
        with suppress(QualityGateError):
            run_daily(spark, landing_dir, warehouse_dir, run_date, **options)
        reports.append(build_run_report(Warehouse(spark, warehouse_dir), run_date))
    return create_local_dataframe(spark, reports, RUN_REPORT_SCHEMA)


def publish_pending_drop(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    run_date: date,
    **options: Any,
) -> dict[str, Any]:
    """Run the pipeline for one date and return a `DELIVERY_REPORT_SCHEMA` record.

    The `outcome` is `published`, `gate_failed` or `no_delivery`. The last two are also reported to
    `on_failure`; any other failure is raised. Metrics reflect the stored tables. `options` are
    passed to `run_daily`.
    """
    try:
        run_daily(spark, landing_dir, warehouse_dir, run_date, **options)
        outcome = "published"
    except QualityGateError:
        outcome = "gate_failed"
    except TaskFailedError as error:
        if not isinstance(error.__cause__, NoDeliveryError):
            raise
        outcome = "no_delivery"
    warehouse = Warehouse(spark, warehouse_dir)
    tables = {"fact_rows": warehouse.fact_streams, "archived_rows": warehouse.archive}
    counts = row_counts(
        {name: table.or_empty().read() for name, table in tables.items()}
    )
    published_dates = map(date.fromisoformat, warehouse.archive.partition_names())
    return {
        "run_date": run_date,
        "outcome": outcome,
        "valid_rows": RunJournal(warehouse, run_date)
        .outcomes.get(TASKS[0], {})
        .get("valid_rows"),
        "published_on": max(published_dates, default=None),
        **dict(counts.collect()),
    }
