"""Command-line entry point for the batch and streaming jobs."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.plans.audit import (
    Ledger,
    JobOutcome,
    cross_join_jobs,
    open_ledger,
    run_audited,
)
from erario.plans.catch_up import RetryPolicy, fail_abandoned_runs, upsert_due
from erario.plans.dispatch import job_for_message
from erario.plans.extract import archive_sheets, quarantine
from erario.plans.loads import (
    JOBS,
    RELOAD_JOBS,
    UPSERT_JOBS,
    Job,
    LatestUpsert,
    YearUpsert,
    backfill,
    get_job,
)
from erario.plans.reconciled import load_reconciled
from erario.session import configure_shuffle_partitions, get_or_create_session
from erario.sinks.warehouse import Warehouse
from erario.sources.catalog import catalog
from erario.sources.folders import Roots, look_up_files
from erario.sources.stores import open_store
from erario.sources.tables import (
    look_up_workbooks,
    read_sheet_rows,
    read_table,
    stream_table,
)
from erario.statements import STATEMENTS
from erario.streaming import health, ingest, spending, uploads
from erario.streaming.runner import StreamConfig

# Placeholder entity recorded in the ledger when a run finds no files and no entity was specified.
ANY_BODY = "*"

# Maximum number of failed entities listed in a job's report; the ledger has the full list.
MAX_FAILURES_SHOWN = 20

# Streaming jobs that need no file store, as name -> (input table, job).
MONITORS = {
    "arrival-counts": ("notifications", uploads.count_arrivals),
    "upload-bursts": ("notifications", uploads.track_bursts),
    "filing-completeness": ("notifications", uploads.track_completeness),
    "job-health": ("ledger_entries", health.watch_jobs),
    "spending-totals": ("expenditure_lines", spending.total_spending),
}

_STATEMENT_NAMES = [statement.name for statement in STATEMENTS]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its outcome as JSON lines and return the exit status."""
    options = _build_parser().parse_args(argv)
    return (
        options.command(Warehouse(get_or_create_session(), options.warehouse), options)
        or 0
    )


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder or JDBC URL of the target tables"
    )

    source_parser = argparse.ArgumentParser(add_help=False)
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", metavar="FOLDER", help="data folder that holds workbooks.parquet"
    )
    source_group.add_argument(
        "--folder", action="append", help="tree with one subfolder per body; repeatable"
    )
    source_group.add_argument(
        "--body",
        action="append",
        nargs=2,
        metavar=("NAME", "FOLDER"),
        help="one body's tree",
    )

    ledger_parser = argparse.ArgumentParser(add_help=False)
    ledger_parser.add_argument(
        "--ledger", help="folder or JDBC URL of the run ledger (default: the warehouse)"
    )

    load_parser = argparse.ArgumentParser(add_help=False, parents=[ledger_parser])
    load_parser.add_argument(
        "--strict", action="store_true", help="load nothing if any file is rejected"
    )
    load_parser.add_argument(
        "--prefix",
        action="append",
        default=[],
        type=_parse_statement_prefix,
        metavar="STATEMENT=PREFIX",
        help="where a statement's files lie within each body's tree, empty for a flat folder; repeatable",
    )

    audit_parser = argparse.ArgumentParser(add_help=False, parents=[load_parser])
    audit_parser.add_argument(
        "--registry",
        metavar="FOLDER",
        help="data folder whose entities are all expected to file",
    )
    audit_parser.set_defaults(entity=None)

    entity_parser = argparse.ArgumentParser(add_help=False)
    entity_parser.add_argument(
        "--entity", action="append", help="load only this body; repeatable"
    )

    timeout_parser = argparse.ArgumentParser(add_help=False)
    timeout_parser.add_argument(
        "--patience",
        type=lambda hours: timedelta(hours=float(hours)),
        default=RetryPolicy.patience,
        metavar="HOURS",
        help="how long a run may stay open before it counts as abandoned (default: %(default)s)",
    )

    stream_parser = argparse.ArgumentParser(add_help=False)
    stream_parser.add_argument(
        "--checkpoint", required=True, help="shared folder for the stream's progress"
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
    )

    parser = argparse.ArgumentParser(
        prog="erario", description="Load public-finance statements with Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[*parents, warehouse_parser], help=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    job_group = add_command(
        "run", _run, source_parser, audit_parser
    ).add_mutually_exclusive_group()
    job_group.add_argument("--job", choices=list(JOBS))
    job_group.add_argument(
        "--message", help='an upload notification or {"pipeline": JOB}, as JSON'
    )
    add_command("reload-all", _reload_all, source_parser, audit_parser)
    add_command("upsert-all", _upsert_all, source_parser, audit_parser, entity_parser)
    add_command(
        "upsert-due", _upsert_pending, source_parser, load_parser, timeout_parser
    ).add_argument(
        "--attempts",
        type=int,
        default=RetryPolicy.attempts,
        help="runs for an unchanged file (default: %(default)s)",
    )
    add_command("close-abandoned", _fail_stale_runs, ledger_parser, timeout_parser)
    year_parser = add_command(
        "load-year", _load_year, source_parser, audit_parser, entity_parser
    )
    year_parser.add_argument("year", type=int)
    year_parser.add_argument(
        "--statement",
        action="append",
        choices=_STATEMENT_NAMES,
        help="default: all; repeatable",
    )
    add_command("load-reconciled", _load_reconciled).add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="data folder or warehouse that holds sheet_rows",
    )
    add_command("backfill", _backfill, source_parser)
    add_command("validate", _validate, source_parser)
    add_command("archive", _archive, source_parser)
    add_command("watch", _watch, source_parser, stream_parser).add_argument(
        "--notifications",
        metavar="FOLDER",
        help="load what notifications.parquet in this folder announces",
    )
    add_command("retry-set-aside", _retry_deferred_files, source_parser)
    monitor_parser = add_command("monitor", _monitor, stream_parser)
    monitor_parser.add_argument("name", choices=list(MONITORS))
    monitor_parser.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="data folder with the input table",
    )
    return parser


def _run(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """run one load job under the ledger, chosen by name, by message or by spark.erario.defaultJob"""
    try:
        job = (
            get_job(options.job)
            if options.job
            else job_for_message(warehouse.spark, options.message)
        )
    except ValueError as error:
        raise SystemExit(str(error)) from None
    return _run_jobs([job], warehouse, options)


def _reload_all(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """run the three full reloads under the ledger"""
    return _run_jobs(RELOAD_JOBS, warehouse, options)


def _upsert_all(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """run the three upserts of the latest year under the ledger"""
    return _run_jobs(UPSERT_JOBS, warehouse, options)


def _upsert_pending(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """upsert the latest year of just the bodies whose file the ledger does not show as loaded"""
    jobs = _with_prefixes(UPSERT_JOBS, options)
    store_df = _store(warehouse.spark, options)
    policy = RetryPolicy(datetime.now(UTC), options.patience, options.attempts)
    return _report_runs(
        *upsert_due(
            jobs,
            store_df,
            warehouse,
            _get_ledger(warehouse, options),
            policy,
            options.strict,
        )
    )


def _fail_stale_runs(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """record the runs that have stayed open for too long as failed"""
    closed_df = fail_abandoned_runs(
        _get_ledger(warehouse, options),
        RetryPolicy(datetime.now(UTC), options.patience),
    )
    for job_name, count in sorted(closed_df.groupBy("job_name").count().collect()):
        _print_json(job=job_name, closed=count)


def _load_year(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """load or correct one year under the ledger, and leave all others alone"""
    statements = [
        s for s in STATEMENTS if s.name in (options.statement or _STATEMENT_NAMES)
    ]
    return _run_jobs(
        [YearUpsert(statement, year=options.year) for statement in statements],
        warehouse,
        options,
    )


def _load_reconciled(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """load each year whose three newest sheets agree, and list the others in the held_years table"""
    years_df = load_reconciled(
        read_sheet_rows(warehouse.spark, options.tables), warehouse
    )
    for outcome, count in sorted(years_df.groupBy("outcome").count().collect()):
        _print_json(outcome=outcome, years=count)


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """load the years that are on file but not in the tables"""
    for statement, counts in backfill(
        _store(warehouse.spark, options), warehouse
    ).totals.items():
        _print_json(dataset=statement.name, **counts._asdict())


def _validate(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """check every statement workbook and write the unusable ones to the quarantine table"""
    rejected_df = quarantine(_store(warehouse.spark, options), warehouse)
    for dataset, reason, count in sorted(
        rejected_df.groupBy("dataset", "reason").count().collect()
    ):
        _print_json(dataset=dataset, reason=reason, files=count)


def _archive(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """decode new and changed workbooks into the sheet_rows table of a folder warehouse"""
    _print_json(
        sheet_rows=archive_sheets(_store(warehouse.spark, options), warehouse).count()
    )


def _watch(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """keep the statement tables up to date as workbooks arrive"""
    spark = warehouse.spark
    config = StreamConfig(options.checkpoint, options.every)
    if options.notifications:
        notifications_df = stream_table(spark, options.notifications, "notifications")
        query = ingest.ingest_notified(
            notifications_df, warehouse, config, _build_lookup(options)
        )
    elif options.tables:
        query = ingest.ingest_files(
            stream_table(spark, options.tables, "workbooks"), warehouse, config
        )
    else:
        query = ingest.ingest_folders(_get_roots(options), warehouse, config)
    query.awaitTermination()


def _retry_deferred_files(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """load the notified files that were missing or rejected when their message came"""
    outcome = F.coalesce("reason", F.lit("resolved"))
    for name, count in sorted(
        ingest.retry_quarantined(warehouse, _build_lookup(options))
        .groupBy(outcome)
        .count()
        .collect()
    ):
        _print_json(outcome=name, records=count)


def _monitor(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """keep one monitoring table up to date"""
    table, job = MONITORS[options.name]
    stream_df = stream_table(warehouse.spark, options.tables, table)
    job(
        stream_df, warehouse, StreamConfig(options.checkpoint, options.every)
    ).awaitTermination()


def _run_jobs(
    jobs: Sequence[Job], warehouse: Warehouse, options: argparse.Namespace
) -> int:
    jobs = _with_prefixes(jobs, options)
    store_df = _store(warehouse.spark, options)
    ledger = _get_ledger(warehouse, options)
    if options.entity:
        store_df = store_df.filter(
            reduce(
                Column.__or__,
                (F.col("doc_id").startswith(f"{name}/") for name in options.entity),
            )
        )
    return _report_runs(
        *run_audited(
            jobs,
            store_df,
            warehouse,
            ledger,
            options.strict,
            _get_expected_runs(jobs, store_df, options),
        )
    )


def _report_runs(outcomes: Sequence[JobOutcome], entries_df: DataFrame) -> int:
    """Print a summary of each job. Return exit status 1 if the ledger records a failure for any entity, else 0."""
    failures_df = entries_df.filter(F.col("status") == "fail")
    failure_counts = dict(failures_df.groupBy("job_name").count().collect())
    for outcome in outcomes:
        name = outcome.job.name
        summary = outcome.extraction.totals[outcome.job.statement]._asdict()
        if name in failure_counts:
            job_failures_df = (
                failures_df.filter(F.col("job_name") == name)
                .orderBy("entity")
                .select("entity", "reason")
            )
            summary |= {
                "bodies_failed": failure_counts[name],
                "failures": dict(job_failures_df.take(MAX_FAILURES_SHOWN)),
            }
        if outcome.error:
            summary["error"] = str(outcome.error)
        _print_json(job=name, ok=name not in failure_counts, **summary)
    return int(bool(failure_counts))


def _get_expected_runs(
    jobs: Sequence[Job], store_df: DataFrame, options: argparse.Namespace
) -> DataFrame:
    """Return the runs that are expected even if their input file is missing.

    Runs are expected for the entities named on the command line, or otherwise for those in the registry. An entity
    that files any statement is also expected to file the latest year of the others. A job that would have no runs
    gets a placeholder run so that its failure is recorded.
    """

    def create_entities_df(names: list[str]) -> DataFrame:
        return store_df.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(names)).alias("entity")
        )

    if entity_names := options.entity or [name for name, _ in options.body or []]:
        return cross_join_jobs(create_entities_df(entity_names), jobs)
    files_df = catalog(store_df, {job.statement: job.folder for job in jobs})
    entities_df = files_df.select("entity").filter(
        F.lit(all(isinstance(job, LatestUpsert) for job in jobs))
    )
    if options.registry:
        entities_df = entities_df.union(
            read_table(store_df.sparkSession, options.registry, "entities").select(
                "entity"
            )
        )
    jobs_without_runs = (
        [job for job in jobs if job.statement.own(files_df).isEmpty()]
        if entities_df.isEmpty()
        else []
    )
    return (
        cross_join_jobs(create_entities_df([ANY_BODY]), jobs_without_runs)
        if jobs_without_runs
        else cross_join_jobs(entities_df, jobs)
    )


def _store(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store_df = open_store(
        spark,
        "table" if options.tables else "folders",
        options.tables or _get_roots(options),
    )
    configure_shuffle_partitions(store_df)
    return store_df


def _build_lookup(options: argparse.Namespace) -> ingest.FileLookup:
    return (
        partial(look_up_workbooks, options.tables)
        if options.tables
        else partial(look_up_files, _get_roots(options))
    )


def _get_ledger(warehouse: Warehouse, options: argparse.Namespace) -> Ledger:
    return open_ledger(Warehouse(warehouse.spark, options.ledger or warehouse.location))


def _with_prefixes(jobs: Sequence[Job], options: argparse.Namespace) -> list[Job]:
    return [
        replace(job, prefix=dict(options.prefix).get(job.statement.name))
        for job in jobs
    ]


def _parse_statement_prefix(text: str) -> tuple[str, str]:
    name, separator, prefix = text.partition("=")
    if not separator or name not in _STATEMENT_NAMES:
        raise argparse.ArgumentTypeError(
            f"expected one of {', '.join(_STATEMENT_NAMES)}, then = and the prefix"
        )
    return name, prefix


def _get_roots(options: argparse.Namespace) -> Roots:
    return options.folder or dict(options.body)


def _print_json(**fields: object) -> None:
    print(json.dumps(fields))
