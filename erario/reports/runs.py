"""Reports on the run ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions import dates
from erario.operators import ordering
from erario.plans.run_log import Step, parse_log_steps
from erario.sources import notifications
from erario.sources.tables import read_notifications, read_table
from erario.statements import first_matching_dataset

RUN_KEY = ("entity", "job_name", "run_id")


def pair_run_entries(entries_df: DataFrame) -> DataFrame:
    """Aggregate batch or streaming ledger entries into one row per run. The latest terminal entry sets the outcome."""
    status = F.col("status")
    terminal_entry = F.when(
        status.isin("success", "fail"), F.struct("logged_at", "entry_id", "status")
    )
    return (
        entries_df.groupBy(*RUN_KEY)
        .agg(
            F.count_if(status == "start").alias("starts"),
            F.min(F.when(status == "start", F.col("logged_at"))).alias("started_at"),
            F.max(terminal_entry).alias("closing"),
        )
        .select(
            *RUN_KEY,
            "starts",
            "started_at",
            F.col("closing.logged_at").alias("ended_at"),
            F.coalesce("closing.status", F.lit("open")).alias("outcome"),
        )
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and duration of every run, including unfinished runs and run ID collisions."""
    duration_seconds = dates.seconds_between(F.col("started_at"), F.col("ended_at"))
    runs_df = pair_run_entries(read_table(spark, data_dir, "ledger_entries"))
    return runs_df.withColumns(
        {"seconds": duration_seconds, "collided": F.col("starts") > 1}
    )


def run_stage_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute durations and failure counts per job and step from the stored logs.

    Consecutive log lines are paired within each row, so only partial aggregates per step are shuffled.
    """
    duration_ms = F.zeroifnull(F.col("next.at") - F.col("line.at"))
    return (
        read_table(spark, data_dir, "ledger_entries")
        .select("job_name", parse_log_steps(F.col("logs")).alias("line"))
        .withColumn("next", F.slice("line", 2, F.array_size("line")))
        .select("job_name", F.inline(F.arrays_zip("line", "next")))
        .groupBy("job_name", F.col("line.step").alias("step"))
        .agg(
            F.count("*").alias("lines"),
            F.sum(duration_ms).alias("total_ms"),
            F.max(duration_ms).alias("max_ms"),
            F.count_if(F.col("next.step") == Step.FAILED.value).alias("failures_after"),
        )
    )


def arrival_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency between each upload and the next successful load of its statement.

    This is a forward as-of join: uploads and runs are unioned and scanned newest first, tracking the earliest
    run seen so far, so each upload matches at most one run.
    """
    upload_cols = ["event_id", "record_idx", "entity", "dataset", "sent_at"]
    uploads_df = notifications.statement_uploads(
        read_notifications(spark, data_dir)
    ).select(*upload_cols)
    loads_df = (
        pair_run_entries(read_table(spark, data_dir, "ledger_entries"))
        .filter(F.col("outcome") == "success")
        .select(
            "entity",
            first_matching_dataset(
                lambda s: F.col("job_name").startswith(s.job_prefix)
            ).alias("dataset"),
            F.col("started_at").alias("sent_at"),
            F.struct("started_at", "job_name", "run_id", "ended_at").alias("run"),
        )
        .dropna()
    )
    timeline_df = ordering.aggregate_preceding(
        uploads_df.distinct().unionByName(loads_df, allowMissingColumns=True),
        ["entity", "dataset"],
        [F.desc("sent_at"), F.asc_nulls_last("run"), "event_id", "record_idx"],
        load=ordering.running_min(F.col("run")),
    )
    delay = dates.seconds_between(F.col("sent_at"), F.col("load.ended_at")).alias(
        "delay_seconds"
    )
    return timeline_df.filter(F.col("run").isNull()).select(
        *upload_cols, "load.job_name", "load.run_id", delay
    )
