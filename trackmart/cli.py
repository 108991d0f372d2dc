"""Command-line interface: `python -m trackmart <command>`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from trackmart.clock import run_time_for_date
from trackmart.plans import daily
from trackmart.plans.supplier_files import SupplierIngest
from trackmart.quality.audits import run_integrity_tests, reconcile_warehouse
from trackmart.quality.gate import QualityGateError
from trackmart.registry import JOBS
from trackmart.schemas import TRACK_CHANGES_SCHEMA
from trackmart.session import build_session
from trackmart.sources.landing import read_corrections
from trackmart.warehouse import build, reports
from trackmart.warehouse.catalog import run_sql
from trackmart.warehouse.incremental import apply_changes
from trackmart.warehouse.store import Warehouse

REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "top_tracks": lambda warehouse: reports.top_tracks(build.read_star(warehouse)),
    "top_artists": lambda warehouse: reports.top_artists(
        build.read_daily_mart(warehouse)
    ),
    "genre_growth": lambda warehouse: reports.genre_growth(
        warehouse.monthly_genre_trends.read()
    ),
    "artist_match_rate": lambda warehouse: reports.fk_match_rate(
        warehouse.fact_streams.read(), warehouse.dim_artist.read()
    ),
    "row_counts": build.layer_row_counts,
    "key_tests": lambda warehouse: run_integrity_tests(build.read_star(warehouse)),
    "play_totals": reconcile_warehouse,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trackmart").setLevel(logging.INFO)
    try:
        options.command(options)
    except (QualityGateError, daily.TaskFailedError):
        # The run has already reported the failure.
        return 1
    return 0


def _cmd_daily(options: argparse.Namespace) -> None:
    spark = build_session()
    daily.run_daily(
        spark,
        options.landing,
        options.warehouse,
        options.date,
        resume=options.resume,
        stop_after=options.stop_after,
        corrected=(
            read_corrections(spark, options.corrected) if options.corrected else None
        ),
        namespace=options.namespace,
        retry_delay_seconds=options.retry_delay,
    )
    report = daily.build_run_report(Warehouse(spark, options.warehouse), options.date)
    print(json.dumps(report, default=str))


def _cmd_ingest(options: argparse.Namespace) -> None:
    job = SupplierIngest(Warehouse(build_session(), options.warehouse), options.date)
    _write_or_show(job.ingest(options.landing), options)


def _cmd_merge(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.warehouse, options.namespace)
    changes = warehouse.spark.read.schema(TRACK_CHANGES_SCHEMA).parquet(options.changes)
    apply_changes(warehouse, changes, run_time_for_date(options.date))


def _cmd_sql(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.warehouse, options.namespace)
    _write_or_show(run_sql(warehouse, options.statement), options)


def _cmd_report(options: argparse.Namespace) -> None:
    _write_or_show(
        REPORTS[options.name](Warehouse(build_session(), options.warehouse)), options
    )


def _cmd_job(options: argparse.Namespace) -> None:
    job, kwargs = JOBS[options.name], {}
    if options.warehouse:
        kwargs["warehouse_dir"] = options.warehouse
    if options.date:
        kwargs["run_time"] = run_time_for_date(options.date)
    if unsupported := kwargs.keys() - inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.name} takes no {' and no '.join(sorted(unsupported))}"
        )
    _write_or_show(job(build_session(), options.data, **kwargs), options)


def _cmd_list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trackmart")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    landing, warehouse, namespace, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    landing.add_argument("landing", help="folder of delivered CSV files")
    warehouse.add_argument("warehouse", help="root folder of the warehouse")
    namespace.add_argument(
        "--namespace", help="SQL name of the warehouse (default: its folder's)"
    )
    output.add_argument("--output", help="write the result to this new Parquet folder")
    output.add_argument("--show", type=int, default=25, help="rows to print otherwise")

    run = add_command(
        "daily",
        _cmd_daily,
        "take one date's drop from CSV to the marts",
        landing,
        warehouse,
        namespace,
    )
    run.add_argument("date", type=date.fromisoformat, help="run date, YYYY-MM-DD")
    run.add_argument(
        "--resume", action="store_true", help="skip the tasks that have finished"
    )
    run.add_argument("--stop-after", choices=daily.TASKS, default=daily.TASKS[-1])
    run.add_argument(
        "--corrected", help="dead-letter CSV, fixed by hand, to add to the drop"
    )
    run.add_argument(
        "--retry-delay", type=float, default=300, help="seconds before the one retry"
    )

    ingest = add_command(
        "ingest", _cmd_ingest, "load new supplier files", landing, warehouse, output
    )
    ingest.add_argument(
        "--date", type=date.fromisoformat, help="date of files in no dated folder"
    )

    merge = add_command(
        "merge",
        _cmd_merge,
        "merge changes into the fact and the marts",
        warehouse,
        namespace,
    )
    merge.add_argument("changes", help="Parquet file or folder of the change feed")
    merge.add_argument("date", type=date.fromisoformat, help="run date, YYYY-MM-DD")

    sql = add_command(
        "sql",
        _cmd_sql,
        "query the warehouse's tables by name",
        warehouse,
        namespace,
        output,
    )
    sql.add_argument(
        "statement", help="Spark SQL; {core} and {marts} stand for the namespaces"
    )

    report = add_command(
        "report",
        _cmd_report,
        "run a standard report on the warehouse",
        warehouse,
        output,
    )
    report.add_argument("name", choices=REPORTS)

    job = add_command(
        "job", _cmd_job, "run a ready-made job on a folder of Parquet tables", output
    )
    job.add_argument("name", choices=JOBS, metavar="name", help="as listed by `jobs`")
    job.add_argument("data", help="folder of input tables")
    job.add_argument(
        "--warehouse", help="where the job stores its tables (default: scratch space)"
    )
    job.add_argument(
        "--date", type=date.fromisoformat, help="run date, for jobs that stamp rows"
    )

    add_command("jobs", _cmd_list_jobs, "list the ready-made jobs")
    return parser
