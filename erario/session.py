"""Spark session configuration tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.execution import is_single_process

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
WORKBOOK_BYTES_PER_TASK = 64 * 1024 * 1024
MAX_PARTITIONS = 200_000

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Sheet rows are expensive to process relative to their size, so allow small partitions to keep all cores busy.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Optimize skewed joins even when that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Most joins attach a small aggregate to many lines; a shuffled hash join avoids sorting those lines.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Inferred filters would re-evaluate the path and cell regexes on the other side of each join.
    "spark.sql.constraintPropagation.enabled": "false",
    # The plans contain large expressions; these three settings make them cheaper to build, explain and compile.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Streams accept arbitrarily late data, so their state must be able to grow beyond the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_or_create_session() -> SparkSession:
    """Return the active session, or create one with the master, resources and work directory from ``spark-submit``."""
    builder = SparkSession.builder.appName("erario").config(
        map=SETTINGS | ROCKSDB_STATE_SETTINGS
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    if is_single_process(spark):
        _set_default_conf(
            spark, SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism
        )
    return spark


def configure_shuffle_partitions(store_df: DataFrame) -> None:
    """Scale the initial shuffle partition count to the file store's size; AQE coalesces small shuffles."""
    spark = store_df.sparkSession
    num_partitions = (
        store_df.agg(F.sum("size_bytes")).first()[0] or 0
    ) // WORKBOOK_BYTES_PER_TASK
    if num_partitions > int(spark.conf.get(SHUFFLE_PARTITIONS)):
        _set_default_conf(
            spark,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            min(num_partitions, MAX_PARTITIONS),
        )


def local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        SHUFFLE_PARTITIONS: str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("erario").master(f"local[{cores}]")
    return builder.config(
        map=SETTINGS | local_settings | dict(settings or {})
    ).getOrCreate()


def _set_default_conf(spark: SparkSession, key: str, value: int) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
