"""Monitor the run ledger for repeated job failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from erario.definition import TableDefinition
from erario.execution import broadcast_if_small, materialize
from erario.reports.runs import RUN_KEY, pair_run_entries
from erario.sinks.warehouse import Warehouse
from erario.streaming.runner import StreamConfig, for_each_update, run_stream_job

ALERT_AFTER_FAILURES = 2

_JOB_FIELDS = {"entity": "string", "job_name": "string"}
RUNS = TableDefinition(
    {**_JOB_FIELDS, "run_id": "bigint", "outcome": "string", "ended_at": "timestamp"},
    key=RUN_KEY,
    sort_by=("entity",),
)
JOB_HEALTH = TableDefinition(
    {
        **_JOB_FIELDS,
        "succeeded": "bigint",
        "failed": "bigint",
        "still_open": "bigint",
        "last_success_at": "timestamp",
        "failures_since": "bigint",
        "alert": "boolean",
    },
    key=tuple(_JOB_FIELDS),
)


def watch_jobs(
    entries: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Incrementally update the ``runs`` and ``job_health`` tables.

    A late entry can turn a job's last success into a failure, so the health of each job in a batch is
    recomputed from its full run history.
    """
    runs_table = warehouse.table("runs", RUNS)
    health_table = warehouse.table("job_health", JOB_HEALTH)

    def update_health(updates: DataFrame) -> None:
        runs_table.merge(updates)
        health_table.merge(
            materialize(
                compute_job_health(
                    runs_table.read_matching(updates.select(*_JOB_FIELDS))
                )
            )
        )

    return for_each_update(
        pair_run_entries(entries).select(*RUNS.columns), update_health, schedule
    )


def compute_job_health(runs: DataFrame) -> DataFrame:
    """Count each job's runs by outcome and its failures since the last success."""
    succeeded = F.col("outcome") == "success"
    failed = F.col("outcome") == "fail"
    last_success = (
        runs.filter(succeeded)
        .groupBy(*_JOB_FIELDS)
        .agg(F.max("ended_at").alias("last_success_at"))
    )
    after_last_success = F.col("last_success_at").isNull() | (
        F.col("ended_at") > F.col("last_success_at")
    )
    return (
        runs.join(broadcast_if_small(last_success), list(_JOB_FIELDS), "left")
        .groupBy(*_JOB_FIELDS, "last_success_at")
        .agg(
            F.count_if(succeeded).alias("succeeded"),
            F.count_if(failed).alias("failed"),
            F.count_if(F.col("outcome") == "open").alias("still_open"),
            F.count_if(failed & after_last_success).alias("failures_since"),
        )
        .withColumn("alert", F.col("failures_since") >= ALERT_AFTER_FAILURES)
    )


def stream_job_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full ledger and return the health of each entity's jobs."""
    warehouse = run_stream_job(spark, data_dir, "ledger_entries", watch_jobs)
    return warehouse.table("job_health", JOB_HEALTH).read()
