"""Data quality checks on the file store."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.execution import broadcast_if_small, materialize
from erario.functions.money import differ
from erario.operators.loads import LOAD_KEY, filter_latest_loads
from erario.plans.extract import extract
from erario.plans.loads import summarize_filings
from erario.sources import catalog, notifications
from erario.sources.catalog import FILING_KEY
from erario.sources.tables import read_notifications, read_table, read_workbooks
from erario.statements import STATEMENTS


def ignored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads skipped by file discovery, with the reason for each."""
    object_key = F.col("object_key")
    reason = (
        F.when(F.col("folder_dataset").isNull(), "outside_prefix")
        .when(catalog.dataset_from_filename(object_key).isNotNull(), "other_statement")
        .otherwise("bad_name")
    )
    return (
        catalog.describe_files(read_table(spark, data_dir, "workbooks"))
        .filter(F.col("dataset").isNull())
        .withColumn("folder_dataset", catalog.dataset_from_folder(object_key))
        .select("doc_id", "entity", "folder_dataset", reason.alias("reason"))
    )


def identical_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate workbooks, such as last year's file re-uploaded under a new year.

    File contents are hashed during the scan, so only the digests are shuffled.
    """
    digests_df = materialize(
        catalog.catalog(read_table(spark, data_dir, "workbooks"))
        .filter(F.length("content") > 0)
        .select(
            "doc_id", *FILING_KEY, "modified_at", F.sha2("content", 256).alias("digest")
        )
    )
    digest_groups_df = digests_df.groupBy("digest").agg(
        F.min(F.struct("modified_at", "doc_id"))["doc_id"].alias("first_doc_id"),
        F.count("*").alias("copies"),
        (F.min("fiscal_year") < F.max("fiscal_year")).alias("spans_years"),
    )
    duplicates_df = broadcast_if_small(digest_groups_df.filter(F.col("copies") > 1))
    return digests_df.join(duplicates_df, "digest").drop("digest", "modified_at")


def load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source files with loaded tables to flag years never loaded, loaded repeatedly or missing a file."""
    loaded_dfs = (
        read_table(spark, data_dir, statement.table_name).select(
            F.lit(statement.name).alias("dataset"), *LOAD_KEY
        )
        for statement in STATEMENTS
    )
    source_files_df = catalog.file_catalog(spark, data_dir).select(
        *FILING_KEY, F.lit(None).alias("load_id")
    )
    state = (
        F.when(F.col("loads") == 0, "not_loaded")
        .when(F.col("files") == 0, "no_file")
        .when(F.col("loads") > 1, "loaded_repeatedly")
        .otherwise("loaded")
    )
    return (
        reduce(DataFrame.unionByName, loaded_dfs, source_files_df)
        .groupBy(*FILING_KEY)
        .agg(
            F.count_if(F.col("load_id").isNull()).alias("files"),
            F.count_distinct("load_id").alias("loads"),
            F.count("load_id").alias("stored_rows"),
        )
        .withColumn("state", state)
    )


def reload_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the three full reloads and report which filings would be added, changed or lost.

    A filing counts as changed if its line count or accrued total would differ. ``reason`` explains why the
    selected file produces no lines.
    """
    extraction = extract(
        catalog.catalog(read_workbooks(spark, data_dir)),
        catalog.file_resolve(spark, data_dir),
    )
    stored_df = summarize_filings(
        lambda statement: filter_latest_loads(
            read_table(spark, data_dir, statement.table_name)
        )
    )
    old_count = F.col("old_lines")
    new_count = F.col("new_lines")
    effect = (
        F.when(old_count.isNull(), "added")
        .when(new_count.isNull(), "lost")
        .when(
            (old_count != new_count)
            | differ(F.col("old_devengado"), F.col("new_devengado")),
            "changed",
        )
        .otherwise("unchanged")
    )
    return (
        stored_df.toDF(*FILING_KEY, "old_lines", "old_devengado")
        .join(
            summarize_filings(extraction.lines).toDF(
                *FILING_KEY, "new_lines", "new_devengado"
            ),
            FILING_KEY,
            "full",
        )
        .withColumn("effect", effect)
        .join(
            extraction.files().select(*FILING_KEY, "doc_id", "reason"),
            FILING_KEY,
            "left",
        )
        .withColumn(
            "reason",
            F.when(F.col("doc_id").isNull(), "no_file").otherwise(F.col("reason")),
        )
    )


def unnotified_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statement files with no notification since their last modification, meaning no load was triggered."""
    last_notified_df = (
        notifications.statement_uploads(read_notifications(spark, data_dir))
        .groupBy(notifications.routed_doc_id().alias("doc_id"))
        .agg(F.max("sent_at").alias("last_notified_at"))
    )
    return (
        catalog.file_catalog(spark, data_dir)
        .select("doc_id", *FILING_KEY, "modified_at")
        .join(last_notified_df, "doc_id", "left")
        .filter(
            F.col("last_notified_at").isNull()
            | (F.col("last_notified_at") < F.col("modified_at"))
        )
    )
