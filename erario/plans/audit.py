"""Run load jobs with an audit trail: for each entity, write a start and a closing entry to the run ledger."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.definition import TableDefinition
from erario.execution import broadcast_if_small, materialize, run_concurrently
from erario.functions.cases import case_when
from erario.operators.membership import semi_join
from erario.operators.ordering import aggregate_preceding, running_sum
from erario.plans.extract import (
    ExtractionCounts,
    Extraction,
    file_count_aggregates,
    read_sheets,
    materialize_sheets,
)
from erario.plans.loads import (
    JOBS,
    RELOAD_JOBS,
    UPSERT_JOBS,
    Job,
    LoadRejectedError,
    select_files_for_jobs,
    create_scratch_warehouse,
)
from erario.plans.run_log import Step, format_log_line, parse_log_steps
from erario.sinks.folder import ParquetFolder
from erario.sinks.locations import is_jdbc_url
from erario.sinks.table import Table
from erario.sinks.warehouse import Warehouse
from erario.sources.catalog import catalog
from erario.sources.tables import get_column_types, read_table, read_workbooks
from erario.statements import STATEMENTS

# Closing entries also record extraction counts, the latest fiscal year, the failure reason and the entity's row count.
LEDGER = TableDefinition(
    get_column_types("ledger_entries")
    | dict.fromkeys(ExtractionCounts._fields, "bigint")
    | {"fiscal_year": "int", "reason": "string", "rows_stored": "bigint"},
    key=("entry_id",),
    sort_by=("entity",),
)

Ledger = Table | ParquetFolder

_ENTITY_JOB_KEY = ["entity", "job_name"]

# The log message template for each step, followed by the columns that fill its placeholders.
_STEP_MESSAGES = {
    Step.STARTED: ["Run started"],
    Step.REGISTERED: ["Registered as run %d", "run_id"],
    Step.SEARCHING: ["Looking for workbooks"],
    Step.FOUND: ["Picked %d files, up to %d", "files", "fiscal_year"],
    Step.READING: ["Reading"],
    Step.READ: ["Read %d rows", "rows_in"],
    Step.TRANSFORMING: ["Transforming"],
    Step.TRANSFORMED: [
        "Made %d lines; %d files rejected",
        "rows_out",
        "files_rejected",
    ],
    Step.OPENING: ["Opening the table"],
    Step.LOADING: ["Loading"],
    Step.SUCCEEDED: ["Run succeeded"],
}


@dataclass
class JobOutcome:
    """The steps a job reached, with timestamps. ``extraction`` is None if it failed before classifying its sheets."""

    job: Job
    reached: dict[Step, datetime] = field(default_factory=dict)
    extraction: Extraction | None = None
    error: Exception | None = None


def open_ledger(warehouse: Warehouse) -> Ledger:
    """Open the run ledger. In a folder it is a plain append-only Parquet table, so it can be read as a stream."""
    if is_jdbc_url(warehouse.location):
        return warehouse.table("ledger_entries", LEDGER)
    return ParquetFolder(
        warehouse.spark, f"{warehouse.location}/ledger_entries.parquet", LEDGER
    )


def get_next_run_ids(entries: DataFrame, entity_jobs: DataFrame) -> DataFrame:
    """Return the ``next_run_id`` for each entity and job in either input, starting at 1 if it has no history."""
    history = entries.select(*_ENTITY_JOB_KEY, "run_id").unionByName(
        entity_jobs, allowMissingColumns=True
    )
    return history.groupBy(*_ENTITY_JOB_KEY).agg(
        (F.zeroifnull(F.max("run_id")) + 1).alias("next_run_id")
    )


def cross_join_jobs(entities: DataFrame, jobs: Iterable[Job]) -> DataFrame:
    """Return every combination of ``entity`` and ``job_name``."""
    return entities.select(
        "entity", F.explode(F.lit([job.name for job in jobs])).alias("job_name")
    )


def assign_id_slots(runs: DataFrame) -> DataFrame:
    """Add ``lane``, the index of the job's statement, and ``place``, the run's zero-based position in that lane."""
    index = case_when(
        (F.col("job_name") == name, STATEMENTS.index(job.statement))
        for name, job in JOBS.items()
    )
    order = [*_ENTITY_JOB_KEY, "run_id"]
    return aggregate_preceding(
        runs.withColumn("lane", index), ["lane"], order, place=running_sum(F.lit(1))
    )


def entry_id(last_id: int, turn: int) -> Column:
    """Generate an id above ``last_id`` for a run's start entry (``turn=1``) or closing entry (``turn=2``).

    Requires the columns added by :func:`assign_id_slots`. Each statement has its own interleaved id sequence,
    so processes loading different statements cannot generate the same id.
    """
    num_statements = len(STATEMENTS)
    return (
        last_id // num_statements + 2 * F.col("place") + turn
    ) * num_statements + F.col("lane")


def run_audited(
    jobs: Sequence[Job],
    workbooks: DataFrame,
    warehouse: Warehouse,
    ledger: Ledger,
    strict: bool = False,
    expected: DataFrame | None = None,
    only: DataFrame | None = None,
) -> tuple[list[JobOutcome], DataFrame]:
    """Run jobs for different statements on a single read of the workbooks; return outcomes and new ledger entries.

    Each entity with files gets its own run, which fails if the files produce no lines. Each row of ``expected`` also
    gets a run, which fails if it has no files. If a job rejects its input, all its runs fail. Any other error also
    fails them, and is re-raised after the ledger is written. Runs left open by an earlier process are not modified.
    If ``only`` is given, files whose ``doc_id`` is not in it are skipped.
    """
    if len({job.statement.name for job in jobs}) < len(jobs):
        raise ValueError("Jobs that run together must load different statements")
    outcomes = [JobOutcome(job) for job in jobs]
    _record_step(Step.STARTED, *outcomes)
    settings = {
        "strict": strict,
        "application": warehouse.spark.sparkContext.applicationId,
    }
    config = case_when(
        (F.col("job_name") == job.name, json.dumps(settings | job.settings))
        for job in jobs
    )
    last_id = ledger.greatest("entry_id") or 0
    files = catalog(workbooks, {job.statement: job.folder for job in jobs})
    candidate_files = (
        files
        if only is None
        else files.join(only.select("doc_id"), "doc_id", "left_semi")
    )
    runs = _plan_runs(jobs, candidate_files, expected, ledger)

    def append(entries: DataFrame, turn: int) -> None:
        audit_cols = {
            "entry_id": entry_id(last_id, turn),
            "logged_at": F.current_timestamp(),
            "config": config,
        }
        ledger.append(entries.withColumns(audit_cols).drop("place", "lane"))

    append(runs.withColumn("status", F.lit("start")), turn=1)
    _record_step(Step.REGISTERED, *outcomes)
    _try_run_jobs(outcomes, files, candidate_files, warehouse, strict)
    append(
        reduce(
            DataFrame.unionByName,
            (_build_closing_entries(runs, outcome, warehouse) for outcome in outcomes),
        ),
        turn=2,
    )

    for outcome in outcomes:
        if _failed_unexpectedly(outcome):
            raise outcome.error
    is_current_job = F.col("job_name").isin([job.name for job in jobs])
    return outcomes, ledger.read().filter(
        is_current_job & (F.col("entry_id") > last_id)
    )


def _plan_runs(
    jobs: Sequence[Job], files: DataFrame, expected: DataFrame | None, ledger: Ledger
) -> DataFrame:
    """Return one row per job and entity, with its ``run_id`` and its position (``place``) among the job's runs."""
    job_name = case_when(
        (F.col("dataset") == job.statement.name, job.name) for job in jobs
    )
    entity_jobs = files.select("entity", job_name.alias("job_name"))
    if expected is not None:
        entity_jobs = entity_jobs.unionByName(expected)
    entity_jobs = broadcast_if_small(entity_jobs.dropna().distinct())
    runs = get_next_run_ids(semi_join(ledger.read(), entity_jobs), entity_jobs)
    return materialize(assign_id_slots(runs.withColumnRenamed("next_run_id", "run_id")))


def _record_step(
    step: Step, *outcomes: JobOutcome, error: Exception | None = None
) -> None:
    now = datetime.now(UTC)
    for outcome in outcomes:
        outcome.reached[step], outcome.error = now, error


def _failed_unexpectedly(outcome: JobOutcome) -> bool:
    return outcome.error is not None and not isinstance(
        outcome.error, LoadRejectedError
    )


def _try_run_jobs(
    outcomes: list[JobOutcome],
    files: DataFrame,
    candidate_files: DataFrame,
    warehouse: Warehouse,
    strict: bool,
) -> None:
    try:
        _record_step(Step.SEARCHING, *outcomes)
        selected_files = select_files_for_jobs(
            [outcome.job for outcome in outcomes], candidate_files
        )
        _record_step(Step.FOUND, *outcomes)
        _record_step(Step.READING, *outcomes)
        with materialize_sheets(read_sheets(files, selected_files)) as sheets:
            _record_step(Step.READ, *outcomes)
            run_concurrently(
                warehouse.spark,
                *(
                    partial(_try_run_job, outcome, sheets, warehouse, strict)
                    for outcome in outcomes
                ),
            )
    except Exception as error:
        _record_step(Step.FAILED, *outcomes, error=error)


def _try_run_job(
    outcome: JobOutcome, sheets: DataFrame, warehouse: Warehouse, strict: bool
) -> None:
    job = outcome.job
    try:
        _record_step(Step.TRANSFORMING, outcome)
        outcome.extraction = job.transform(sheets)
        job.admit(outcome.extraction, warehouse, strict)
        _record_step(Step.TRANSFORMED, outcome)
        _record_step(Step.OPENING, outcome)
        warehouse.lines(job.statement).create()
        _record_step(Step.LOADING, outcome)
        job.write(outcome.extraction, warehouse)
        _record_step(Step.SUCCEEDED, outcome)
    except Exception as error:
        _record_step(Step.FAILED, outcome, error=error)


def _build_closing_entries(
    runs: DataFrame, outcome: JobOutcome, warehouse: Warehouse
) -> DataFrame:
    entries = runs = runs.filter(F.col("job_name") == outcome.job.name)
    if outcome.extraction:
        counts = file_count_aggregates(F.struct("rows_in", "rows_out", "reason"))
        reasons = F.when(
            counts["rows_out"] == 0,
            F.array_join(F.sort_array(F.collect_set("reason")), ", "),
        )
        metrics = counts | {"fiscal_year": F.max("fiscal_year"), "reason": reasons}
        stats = (
            outcome.extraction.files()
            .groupBy("entity")
            .agg(*(expr.alias(name) for name, expr in metrics.items()))
        )
        entries = entries.join(stats, "entity", "left").fillna(0, list(counts))
        entries = entries.withColumn(
            "reason", F.when(F.col("files") == 0, "no_file").otherwise(F.col("reason"))
        )
    # After an unexpected error the target table may be unavailable, which must not block the ledger write.
    if not _failed_unexpectedly(outcome):
        stored = warehouse.lines(outcome.job.statement).read_matching(
            runs.select("entity")
        )
        stored = stored.groupBy("entity").agg(F.count("*").alias("rows_stored"))
        entries = entries.join(stored, "entity", "left").fillna(0, ["rows_stored"])
    entries = entries.unionByName(
        LEDGER.no_rows(warehouse.spark), allowMissingColumns=True
    )
    if outcome.error:
        entries = entries.fillna(
            {"reason": "error" if _failed_unexpectedly(outcome) else "refused"}
        )
    status = F.when(F.col("reason").isNull(), "success").otherwise("fail")
    return entries.withColumns({"status": status, "logs": _format_run_log(outcome)})


def _format_run_log(outcome: JobOutcome) -> Column:
    """Build an entity's run log from the steps that the entity reached, using the job-level timestamps."""
    fails_at = {Step.FOUND: F.col("files") == 0, Step.READ: F.col("rows_in") == 0}
    fails_at[Step.TRANSFORMED] = F.col("rows_out") == 0
    failed_step = case_when(
        (cond, step.value) for step, cond in fails_at.items()
    ).otherwise(Step.FAILED.value)
    lines = [
        F.when(
            failed_step > step.value,
            format_log_line(outcome.reached[step], step, F.format_string(*message)),
        )
        for step, message in _STEP_MESSAGES.items()
        if step in outcome.reached
    ]
    ended_at = max(outcome.reached.values())
    reason = (
        F.lit(f"{type(outcome.error).__name__}: {outcome.error}")
        if outcome.error
        else F.col("reason")
    )
    failures = [
        (cond, outcome.reached.get(step, ended_at)) for step, cond in fails_at.items()
    ]
    failures.append((F.col("reason").isNotNull(), ended_at))
    return F.concat_ws(
        "\n",
        *lines,
        case_when(
            (cond, format_log_line(ts, Step.FAILED, reason)) for cond, ts in failures
        ),
    )


def copy_ledger(warehouse: Warehouse, data_dir: str) -> Ledger:
    """Seed a new warehouse's ledger with the entries in ``data_dir`` and return it."""
    ledger = open_ledger(warehouse)
    ledger.append(read_table(warehouse.spark, data_dir, "ledger_entries"))
    return ledger


def audited_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three full reloads against a copy of the ledger and return the new entries."""
    warehouse = Warehouse.scratch(spark)
    _, entries = run_audited(
        RELOAD_JOBS,
        read_workbooks(spark, data_dir),
        warehouse,
        copy_ledger(warehouse, data_dir),
    )
    return entries.select(
        *_ENTITY_JOB_KEY, "run_id", "status", *ExtractionCounts._fields
    )


def audited_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three upserts for every entity that is registered or has files, on copies of the tables and the ledger.

    Returns the new ledger entries with their logged steps. An entity without a file is recorded as failed.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    workbooks = read_workbooks(spark, data_dir)
    entities = (
        read_table(spark, data_dir, "entities")
        .select("entity")
        .union(catalog(workbooks).select("entity"))
    )
    ledger = copy_ledger(warehouse, data_dir)
    _, entries = run_audited(
        UPSERT_JOBS,
        workbooks,
        warehouse,
        ledger,
        expected=cross_join_jobs(entities, UPSERT_JOBS),
    )
    steps = F.array_join(
        parse_log_steps(F.col("logs"))["step"].cast("array<string>"), ","
    ).alias("log_steps")
    summary_cols = ["fiscal_year", "reason", "rows_in", "rows_out", "rows_stored"]
    return entries.select(*_ENTITY_JOB_KEY, "run_id", "status", *summary_cols, steps)


def next_run_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next run id for every entity and job, including jobs that have never run."""
    entity_jobs = cross_join_jobs(
        read_table(spark, data_dir, "entities"), JOBS.values()
    )
    return get_next_run_ids(read_table(spark, data_dir, "ledger_entries"), entity_jobs)
