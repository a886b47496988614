"""Route incoming messages to load jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.cases import case_when
from erario.plans.loads import JOBS, UPSERT_JOBS, Job, get_job
from erario.sources import notifications
from erario.sources.tables import read_notifications

DEFAULT_JOB_SETTING = "spark.erario.defaultJob"


def resolve_target_jobs(messages: DataFrame) -> DataFrame:
    """Resolve the ``target`` job for each message.

    An upload in the first record triggers the upsert for its statement. Otherwise, use the job named in the
    payload, falling back to the session's ``spark.erario.defaultJob``.
    """
    default_job = F.lit(messages.sparkSession.conf.get(DEFAULT_JOB_SETTING, None))
    object_key = F.col("object_key")
    job_from_key = case_when(
        (object_key.startswith(job.statement.folder), job.name) for job in UPSERT_JOBS
    )
    requested_job = F.nullif(F.col("requested_job"), F.lit(""))
    chosen_by = (
        F.when(job_from_key.isNotNull(), "key")
        .when(requested_job.isNotNull(), "payload")
        .otherwise("default")
    )
    return (
        notifications.parse_messages(messages)
        .withColumn("object_key", notifications.uploaded_key(F.get("records", 0)))
        .select(
            "event_id",
            F.coalesce(job_from_key, requested_job, default_job).alias("target"),
            chosen_by.alias("chosen_by"),
        )
        .withColumn("accepted", F.coalesce(F.col("target").isin(*JOBS), F.lit(False)))
    )


def job_for_message(spark: SparkSession, payload: str | None) -> Job:
    """Return the job for a single message. An unknown job name raises an error listing the valid names."""
    message = spark.range(1, numPartitions=1).select(
        F.col("id").alias("event_id"), F.lit(payload).cast("string").alias("payload")
    )
    return get_job(resolve_target_jobs(message).first().target)


def dispatch_invocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target job for each incoming message and whether that job is registered."""
    return resolve_target_jobs(read_notifications(spark, data_dir)).distinct()
