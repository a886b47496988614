"""Discover statement workbooks in a file store using only their paths.

A file store is a DataFrame of ``doc_id`` (``<entity>/<object key>``), ``modified_at``,
``size_bytes``, and either the ``content`` or its location. This module never reads file content.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.cases import case_when
from erario.sources.tables import read_table
from erario.statements import STATEMENTS, Statement, first_matching_dataset

# Identifies a filing: one entity's statement for one fiscal year.
FILING_KEY = ["dataset", "entity", "fiscal_year"]

# Maps each statement to the folder prefix to search for its files. A prefix is empty or ends in a slash.
Folders = Mapping[Statement, str]
DEFAULT_FOLDERS = {statement: statement.folder for statement in STATEMENTS}


def dataset_from_folder(key: Column) -> Column:
    """Infer the dataset from an object key's folder prefix (case-sensitive)."""
    return first_matching_dataset(lambda statement: key.startswith(statement.folder))


def dataset_from_filename(key: Column) -> Column:
    """Infer the dataset from an object key's file name, ignoring its folder."""
    return first_matching_dataset(
        lambda statement: key.rlike(_key_pattern("", statement))
    )


def describe_keys(objects: DataFrame, folders: Folders = DEFAULT_FOLDERS) -> DataFrame:
    """Add ``dataset``, ``fiscal_year`` and ``is_exact``, parsed from the ``object_key`` of each statement file."""
    key = F.col("object_key")
    year = F.substring(key, -len("2024.xlsx"), 4)
    canonical_keys = [
        F.concat(F.lit(folder + s.file_stem), year, F.lit(".xlsx"))
        for s, folder in folders.items()
    ]
    return objects.withColumns(
        {
            "dataset": case_when(
                (key.rlike(_key_pattern(folder, s)), s.name)
                for s, folder in folders.items()
            ),
            "fiscal_year": year.try_cast("int"),
            "is_exact": key.isin(*canonical_keys),
        }
    )


def _key_pattern(folder: str, statement: Statement) -> str:
    return rf"(?s)\A{re.escape(folder)}(?:.*/)?(?i:{re.escape(statement.file_stem)}[0-9]{{4}}\.xlsx)\z"


def describe_files(
    store_df: DataFrame, folders: Folders = DEFAULT_FOLDERS
) -> DataFrame:
    """Split ``doc_id`` into ``entity`` and ``object_key`` and apply :func:`describe_keys`."""
    entity = F.substring_index("doc_id", "/", 1)
    key = F.substr("doc_id", F.length(entity) + 2)
    return describe_keys(
        store_df.withColumns({"entity": entity, "object_key": key}), folders
    )


def catalog(store_df: DataFrame, folders: Folders = DEFAULT_FOLDERS) -> DataFrame:
    """Return a store's statement files, with their filing key and whether they are at the canonical path."""
    other_columns = [name for name in store_df.columns if name != "doc_id"]
    files_df = describe_files(store_df, folders).filter(F.col("dataset").isNotNull())
    return files_df.select("doc_id", *FILING_KEY, "is_exact", *other_columns)


def deduplicate_filings(files_df: DataFrame) -> DataFrame:
    """Select one file per filing, preferring the canonical path and then the lowest ``doc_id``."""
    sort_key = F.struct(~F.col("is_exact"), "doc_id")
    return files_df.groupBy(*FILING_KEY).agg(
        F.min(sort_key)["doc_id"].alias("doc_id"),
        F.bool_or("is_exact").alias("is_exact"),
        F.count("*").alias("candidates"),
    )


def filter_latest_years(filings_df: DataFrame) -> DataFrame:
    """Keep the latest fiscal year for each statement and entity. Expects one file per filing."""
    latest_year = F.max("fiscal_year").over(Window.partitionBy("dataset", "entity"))
    return (
        filings_df.withColumn("latest", latest_year)
        .filter(F.col("fiscal_year") == F.col("latest"))
        .drop("latest")
    )


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the statement workbooks in the file store, without validating their content."""
    files_df = catalog(read_table(spark, data_dir, "workbooks"))
    return files_df.select(
        "doc_id", *FILING_KEY, "is_exact", "size_bytes", "modified_at"
    )


def file_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preferred workbook for each statement, entity and fiscal year."""
    return deduplicate_filings(file_catalog(spark, data_dir))


def latest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workbooks that the next incremental loads would read."""
    return filter_latest_years(file_resolve(spark, data_dir))


def available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the available years for each statement and entity, and count the years missing in between."""
    first_year = F.array_min("on_file")
    latest_year = F.array_max("on_file")
    year_count = F.size("on_file")
    return (
        file_catalog(spark, data_dir)
        .groupBy("dataset", "entity")
        .agg(F.sort_array(F.collect_set("fiscal_year")).alias("on_file"))
        .select(
            "dataset",
            "entity",
            F.array_join(F.col("on_file").cast("array<string>"), ",").alias("years"),
            first_year.alias("first_year"),
            latest_year.alias("latest_year"),
            year_count.alias("year_count"),
            (latest_year - first_year + 1 - year_count).alias("missing_years"),
        )
    )
