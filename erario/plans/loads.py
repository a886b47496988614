"""Load jobs: reload all years, upsert the latest or a specific year, or backfill missing years."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.execution import materialize, run_concurrently
from erario.functions.money import finite
from erario.operators.loads import PERIOD_KEY, filter_latest_loads
from erario.plans.extract import (
    Extraction,
    classify_sheets,
    extract,
    open_file_reports,
    read_sheets,
    materialize_sheets,
)
from erario.plans.maintenance import adopt_lines
from erario.sinks.loader import require_valid_keys
from erario.sinks.table import Table
from erario.sinks.warehouse import Warehouse
from erario.sources import catalog
from erario.sources.catalog import FILING_KEY
from erario.sources.stores import open_store
from erario.sources.tables import read_table, read_workbooks
from erario.statements import BALANCE, EXPENDITURE, REVENUE, STATEMENTS, Statement

_LOG = logging.getLogger(__name__)


class LoadRejectedError(RuntimeError):
    """Raised when a job's input fails validation, before any lines are written."""


@dataclass(frozen=True)
class Job(ABC):
    """A load job for one statement. Reads files under ``prefix``, which defaults to the statement's folder."""

    statement: Statement
    prefix: str | None = None
    suffix: ClassVar[str]

    @property
    def name(self) -> str:
        return self.statement.job_prefix + self.suffix

    @property
    def folder(self) -> str:
        """The prefix with a trailing slash. An empty prefix means the files are directly in the entity's folder."""
        if self.prefix is None:
            return self.statement.folder
        return f"{self.prefix.rstrip('/')}/" if self.prefix.strip("/") else ""

    @property
    def settings(self) -> dict[str, object]:
        return {"prefix": self.folder}

    def run(
        self, store: DataFrame, warehouse: Warehouse, strict: bool = False
    ) -> Extraction:
        extraction = self.prepare(store)
        self.admit(extraction, warehouse, strict)
        self.write(extraction, warehouse)
        return extraction

    def prepare(self, store: DataFrame) -> Extraction:
        """Select, read and transform the job's files without writing to the warehouse."""
        files = catalog.catalog(store, {self.statement: self.folder})
        return self.transform(read_sheets(files, self.choose(files)))

    def choose(self, files: DataFrame) -> DataFrame:
        """Select the catalogued files to load."""
        return self._choose(catalog.deduplicate_filings(self.statement.own(files)))

    def transform(self, sheets: DataFrame) -> Extraction:
        return classify_sheets(sheets, [self.statement])

    def admit(
        self, extraction: Extraction, warehouse: Warehouse, strict: bool = False
    ) -> None:
        """Raise if the extraction fails validation. Rejected files are skipped, or fail the load if ``strict``.

        A rejected load leaves the statement's table unchanged but still records each file's rejection reason.
        """
        if rejection_reason := self._objection(extraction, strict):
            open_file_reports(warehouse, self.statement).merge(extraction.rejects())
            raise LoadRejectedError(rejection_reason)

    def write(self, extraction: Extraction, warehouse: Warehouse) -> None:
        """Write the lines, then the file reports, so no file is reported as loaded before its lines are stored."""
        self._store(extraction, warehouse.lines(self.statement))
        extraction.record(warehouse)

    def _objection(self, extraction: Extraction, strict: bool) -> str | None:
        counts = extraction.totals[self.statement]
        if not counts.files:
            return f"No {self.statement.name} workbook was found for {self.settings}"
        if strict and counts.files_rejected:
            example = extraction.rejects().first()
            return f"{counts.files_rejected} files were rejected, such as {example.doc_id} ({example.reason})"
        return None

    @abstractmethod
    def _choose(self, resolved: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _store(self, extraction: Extraction, table: Table) -> None: ...


class FullReload(Job):
    """Overwrites the table with all entities and years. If a file is skipped, that entity's year is removed."""

    suffix = "bulk"

    def _choose(self, resolved: DataFrame) -> DataFrame:
        return resolved

    def _objection(self, extraction: Extraction, strict: bool) -> str | None:
        no_lines_message = f"None of the {self.statement.name} workbooks gives a line"
        return super()._objection(extraction, strict) or (
            None if extraction.totals[self.statement].rows_out else no_lines_message
        )

    def _store(self, extraction: Extraction, table: Table) -> None:
        table.reload(
            *self.statement.defer_keys(extraction.lines(self.statement, "row_idx"))
        )


class Upsert(Job):
    """Replaces one year per entity with the lines from its file, deleting lines that are no longer present.

    If an entity's file is rejected, its existing rows are kept and the file appears in the result's ``rejects()``.
    """

    suffix = "single"

    def _store(self, extraction: Extraction, table: Table) -> None:
        lines = extraction.lines(self.statement)
        require_valid_keys(lines, self.statement.table.key)
        table.merge(lines, PERIOD_KEY)


class LatestUpsert(Upsert):
    """Upserts each entity's latest year."""

    def _choose(self, resolved: DataFrame) -> DataFrame:
        return catalog.filter_latest_years(resolved)


@dataclass(frozen=True)
class YearUpsert(Upsert):
    """Upserts the given ``year``, even if later years exist."""

    year: int = field(kw_only=True)

    @property
    def settings(self) -> dict[str, object]:
        return super().settings | {"year": self.year}

    def _choose(self, resolved: DataFrame) -> DataFrame:
        return resolved.filter(F.col("fiscal_year") == self.year)


UPSERT_JOBS = tuple(map(LatestUpsert, STATEMENTS))
RELOAD_JOBS = tuple(map(FullReload, STATEMENTS))
JOBS = {job.name: job for job in UPSERT_JOBS + RELOAD_JOBS}


def get_job(name: str | None) -> Job:
    if name not in JOBS:
        raise ValueError(f"Unknown job {name!r}; choose from {', '.join(JOBS)}")
    return JOBS[name]


def backfill(store: DataFrame, warehouse: Warehouse) -> Extraction:
    """Append years that have a workbook but are missing from the tables, leaving loaded years unchanged."""
    files = catalog.catalog(store)
    missing_filings = catalog.deduplicate_filings(files).join(
        stored_filings(warehouse), FILING_KEY, "left_anti"
    )
    extraction = extract(files, materialize(missing_filings.select("doc_id")))
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.lines(s).append, extraction.lines(s)) for s in STATEMENTS),
    )
    extraction.record(warehouse)
    return extraction


def load_year(
    store: DataFrame,
    warehouse: Warehouse,
    year: int,
    statements: Sequence[Statement] = STATEMENTS,
    prefixes: Mapping[Statement, str] | None = None,
) -> DataFrame:
    """Load one year of the given statements in a single pass over the store and return the file reports.

    If a statement has no file for that year, a warning is logged and the other statements are still loaded.
    """
    jobs = [
        YearUpsert(statement, (prefixes or {}).get(statement), year=year)
        for statement in statements
    ]
    files = catalog.catalog(store, {job.statement: job.folder for job in jobs})

    def run_job(job: Job, sheets: DataFrame) -> DataFrame:
        extraction = job.transform(sheets)
        try:
            job.admit(extraction, warehouse)
            job.write(extraction, warehouse)
        except LoadRejectedError as error:
            _LOG.warning("%s", error)
        return extraction.files()

    with materialize_sheets(
        read_sheets(files, select_files_for_jobs(jobs, files))
    ) as sheets:
        reports = run_concurrently(
            warehouse.spark, *(partial(run_job, job, sheets) for job in jobs)
        )
    return reduce(DataFrame.unionByName, reports)


def select_files_for_jobs(jobs: Sequence[Job], files: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of every catalogued file selected by any of the jobs."""
    return materialize(
        reduce(
            DataFrame.unionByName, (job.choose(files).select("doc_id") for job in jobs)
        )
    )


def summarize_filings(get_lines: Callable[[Statement], DataFrame]) -> DataFrame:
    """Return the number of ``lines`` and the accrued total per filing for all three statements."""

    def summarize(statement: Statement) -> DataFrame:
        filings = get_lines(statement).groupBy(
            F.lit(statement.name).alias("dataset"), *PERIOD_KEY
        )
        return filings.agg(
            F.count("*").alias("lines"),
            F.sum(finite(statement.accrued())).alias("devengado"),
        )

    return reduce(DataFrame.unionByName, map(summarize, STATEMENTS))


def stored_filings(warehouse: Warehouse) -> DataFrame:
    """Apply :func:`summarize_filings` to the warehouse's statement tables."""
    return summarize_filings(lambda statement: warehouse.lines(statement).read())


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and seed its three tables with the latest load of each filing in ``data_dir``."""
    warehouse = Warehouse.scratch(spark)
    latest_lines = {
        s: filter_latest_loads(read_table(spark, data_dir, s.table_name))
        for s in STATEMENTS
    }
    run_concurrently(
        spark,
        *(
            partial(adopt_lines, lines, s, warehouse)
            for s, lines in latest_lines.items()
        ),
    )
    return warehouse


def _run_on_copy(spark: SparkSession, data_dir: str, job: Job) -> DataFrame:
    """Run a job against a scratch copy of its table, leaving the original in ``data_dir`` unchanged."""
    warehouse = Warehouse.scratch(spark)
    existing_lines = read_table(spark, data_dir, job.statement.table_name)
    if isinstance(job, Upsert):
        existing_lines = filter_latest_loads(existing_lines)
    extraction, _ = run_concurrently(
        spark,
        partial(job.prepare, read_workbooks(spark, data_dir)),
        partial(adopt_lines, existing_lines, job.statement, warehouse),
    )
    job.admit(extraction, warehouse)
    job.write(extraction, warehouse)
    return warehouse.lines(job.statement).read()


def balance_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the budget balance table rebuilt from the workbooks of all entities and years."""
    return _run_on_copy(spark, data_dir, FullReload(BALANCE))


def expenditure_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expenditure table rebuilt from the workbooks of all entities and years."""
    return _run_on_copy(spark, data_dir, FullReload(EXPENDITURE))


def revenue_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue table rebuilt from the workbooks of all entities and years."""
    return _run_on_copy(spark, data_dir, FullReload(REVENUE))


def balance_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the budget balance table after upserting each entity's latest workbook."""
    return _run_on_copy(spark, data_dir, LatestUpsert(BALANCE))


def expenditure_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expenditure table after upserting each entity's latest workbook."""
    return _run_on_copy(spark, data_dir, LatestUpsert(EXPENDITURE))


def revenue_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue table after upserting each entity's latest workbook."""
    return _run_on_copy(spark, data_dir, LatestUpsert(REVENUE))


def backfill_missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored filings after a backfill, with ``doc_id`` set for the backfilled ones."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return _filings_with_source_file(
        warehouse, backfill(read_workbooks(spark, data_dir), warehouse).files()
    )


def load_chosen_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored filings after loading 2023 from the default folders and 2025 from their ``listo`` siblings.

    ``doc_id`` is set for the filings that were loaded.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    store = open_store(spark, "table", data_dir)
    listo_prefixes = {
        statement: statement.folder.replace("/raw/", "/listo/")
        for statement in STATEMENTS
    }
    reports = load_year(store, warehouse, 2023).unionByName(
        load_year(store, warehouse, 2025, prefixes=listo_prefixes)
    )
    return _filings_with_source_file(warehouse, reports)


def _filings_with_source_file(warehouse: Warehouse, reports: DataFrame) -> DataFrame:
    loaded_files = reports.filter(F.col("reason").isNull()).select(
        *FILING_KEY, "doc_id"
    )
    return (
        stored_filings(warehouse)
        .join(loaded_files, FILING_KEY, "left")
        .select(*FILING_KEY, "doc_id", "lines", "devengado")
    )
