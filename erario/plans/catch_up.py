"""Incremental loads driven by the run ledger: load only out-of-date entities and close abandoned runs.

Upserting all entities decodes every latest workbook, even though few have changed since the last upsert. These jobs
check the ledger and the file listing first, so the bytes read scale with the backlog rather than the size of the store.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.execution import (
    broadcast_if_small,
    materialize,
    materialize_and_count,
    materialize_and_measure,
)
from erario.functions.cases import case_when
from erario.plans import audit
from erario.plans.audit import LEDGER, Ledger, JobOutcome
from erario.plans.loads import JOBS, UPSERT_JOBS, LatestUpsert, create_scratch_warehouse
from erario.plans.run_log import Step, format_log_line
from erario.reports.runs import RUN_KEY, pair_run_entries
from erario.sinks.warehouse import Warehouse
from erario.sources import catalog
from erario.sources.catalog import FILING_KEY, DEFAULT_FOLDERS, Folders
from erario.sources.tables import read_table, read_workbooks

DUE_STATES = ("new", "changed", "retry")

_DATASET_ENTITY_KEY = ["dataset", "entity"]


@dataclass(frozen=True)
class RetryPolicy:
    """Open runs started more than ``patience`` before ``now`` are abandoned. ``attempts`` is the limit per file."""

    now: datetime
    patience: timedelta = timedelta(hours=6)
    attempts: int = 3

    @classmethod
    def at_end_of(cls, entries: DataFrame) -> "RetryPolicy":
        """Return the default policy as of the last ledger entry, so results do not depend on the current time."""
        last_logged_micros = entries.agg(F.unix_micros(F.max("logged_at"))).first()[0]
        return cls(
            datetime.fromtimestamp(0, UTC)
            + timedelta(microseconds=last_logged_micros or 0)
        )

    def is_abandoned(self) -> Column:
        """Return a predicate matching abandoned runs in the output of :func:`erario.reports.runs.pair_run_entries`."""
        return (F.col("outcome") == "open") & (
            F.col("started_at") < F.lit(self.now - self.patience)
        )


def backlog(
    store: DataFrame,
    entries: DataFrame,
    policy: RetryPolicy,
    folders: Folders = DEFAULT_FOLDERS,
) -> DataFrame:
    """Return the latest file per entity and statement with its first matching ``state``. File contents are not read.

    - ``current``: a successful run started at or after the file's ``modified_at``.
    - ``running``: a run is open and not abandoned.
    - ``given_up``: all allowed attempts since ``modified_at`` failed or were abandoned. Correcting the file resets them.
    - ``retry``: some attempts failed or were abandoned, but the limit has not been reached.
    - ``changed``: the entity was last loaded before the file's ``modified_at``.
    - ``new``: the entity has never been loaded.

    ``loaded_at`` is the start time of the last successful run. Both upserts and reloads count. Runs for a specific
    year or from other folders are excluded because they never considered the latest file.
    """
    files = catalog.catalog(store, folders)
    latest_filings = catalog.filter_latest_years(catalog.deduplicate_filings(files))
    latest_files = materialize(
        files.join(latest_filings, "doc_id", "left_semi").select(
            *FILING_KEY, "doc_id", "modified_at"
        )
    )

    outcome = F.col("outcome")
    started_since_modified = F.col("started_at") >= F.col("modified_at")
    run_history = (
        pair_run_entries(entries.filter(_is_default_scope(folders)))
        .withColumn("dataset", _dataset_of_job())
        .join(
            broadcast_if_small(
                latest_files.select(*_DATASET_ENTITY_KEY, "modified_at")
            ),
            _DATASET_ENTITY_KEY,
        )
        .groupBy(*_DATASET_ENTITY_KEY)
        .agg(
            F.max(F.when(outcome == "success", F.col("started_at"))).alias("loaded_at"),
            F.count_if(
                started_since_modified & ((outcome == "fail") | policy.is_abandoned())
            ).alias("attempts"),
            F.bool_or((outcome == "open") & ~policy.is_abandoned()).alias("is_running"),
        )
    )
    state = (
        F.when(F.col("loaded_at") >= F.col("modified_at"), "current")
        .when(F.col("is_running"), "running")
        .when(F.col("attempts") >= policy.attempts, "given_up")
        .when(F.col("attempts") > 0, "retry")
        .when(F.col("loaded_at").isNotNull(), "changed")
        .otherwise("new")
    )
    return (
        latest_files.join(run_history, _DATASET_ENTITY_KEY, "left")
        .fillna({"attempts": 0})
        .withColumn("state", state)
        .drop("is_running")
    )


def upsert_due(
    jobs: Sequence[LatestUpsert],
    store: DataFrame,
    warehouse: Warehouse,
    ledger: Ledger,
    policy: RetryPolicy,
    strict: bool = False,
) -> tuple[list[JobOutcome], DataFrame]:
    """Call :func:`erario.plans.audit.run_audited` on only the files whose :func:`backlog` state is in ``DUE_STATES``.

    Jobs with no due files are skipped, so nothing is written when no files are due.
    """
    file_states = backlog(
        store, ledger.read(), policy, {job.statement: job.folder for job in jobs}
    )
    due_files, due_counts = materialize_and_measure(
        file_states.filter(F.col("state").isin(*DUE_STATES)),
        **{
            job.name: F.count_if(F.col("dataset") == job.statement.name) for job in jobs
        },
    )
    if due_jobs := [job for job in jobs if due_counts[job.name]]:
        return audit.run_audited(
            due_jobs, store, warehouse, ledger, strict, only=due_files
        )
    return [], LEDGER.no_rows(warehouse.spark)


def fail_abandoned_runs(ledger: Ledger, policy: RetryPolicy) -> DataFrame:
    """Mark all abandoned runs of the six load jobs as failed in a single append and return the new entries.

    Abandoned runs are missing from failure counts until they are marked. If a run's process is still alive and
    closes the run later, the later entry takes precedence.
    """
    max_entry_id = ledger.greatest("entry_id") or 0
    abandoned_runs = pair_run_entries(
        ledger.read().filter(F.col("job_name").isin(*JOBS))
    ).filter(policy.is_abandoned())
    abandoned_runs, abandoned_count = materialize_and_count(
        abandoned_runs.select(*RUN_KEY)
    )
    if not abandoned_count:
        return LEDGER.no_rows(ledger.spark)
    failure_columns = {
        "entry_id": audit.entry_id(max_entry_id, turn=2),
        "logged_at": F.lit(policy.now),
        "status": F.lit("fail"),
        "reason": F.lit("abandoned"),
        "logs": format_log_line(
            policy.now.astimezone(UTC),
            Step.FAILED,
            F.lit(f"Still open after {policy.patience}"),
        ),
    }
    entries = materialize(
        LEDGER.conform(
            audit.assign_id_slots(abandoned_runs)
            .withColumns(failure_columns)
            .drop("place", "lane")
        )
    )
    ledger.append(entries)
    return entries


def _dataset_of_job() -> Column:
    return case_when(
        (F.col("job_name") == name, job.statement.name) for name, job in JOBS.items()
    )


def _is_default_scope(folders: Folders) -> Column:
    """Match entries whose config has no year and whose prefix is unset or equals the statement's folder."""
    expected_folder = case_when(
        (_dataset_of_job() == statement.name, folder)
        for statement, folder in folders.items()
    )
    year, prefix = (
        F.get_json_object("config", f"$.{setting}") for setting in ("year", "prefix")
    )
    return year.isNull() & (F.coalesce(prefix, expected_folder) == expected_folder)


def load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load state of each entity's latest workbook as of the last ledger entry."""
    entries = read_table(spark, data_dir, "ledger_entries")
    return backlog(
        read_table(spark, data_dir, "workbooks"),
        entries,
        RetryPolicy.at_end_of(entries),
    )


def audited_due_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the due files from :func:`load_backlog` into copies of the tables and return the new ledger entries."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    store = read_workbooks(spark, data_dir)
    ledger = audit.copy_ledger(warehouse, data_dir)
    _, entries = upsert_due(
        UPSERT_JOBS, store, warehouse, ledger, RetryPolicy.at_end_of(ledger.read())
    )
    return entries.select(
        *RUN_KEY,
        "status",
        "fiscal_year",
        "reason",
        "rows_in",
        "rows_out",
        "rows_stored",
    )


def close_abandoned_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the abandoned runs in a copy of the ledger and return all runs from that copy."""
    ledger = audit.copy_ledger(Warehouse.scratch(spark), data_dir)
    closed_runs = fail_abandoned_runs(
        ledger, RetryPolicy.at_end_of(ledger.read())
    ).select(*RUN_KEY, F.lit(True).alias("abandoned"))
    return (
        pair_run_entries(ledger.read())
        .drop("starts")
        .join(closed_runs, list(RUN_KEY), "left")
        .fillna({"abandoned": False})
    )
