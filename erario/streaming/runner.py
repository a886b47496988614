"""Helpers for running streaming queries that merge micro-batches into tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from erario.definition import TableDefinition
from erario.execution import materialize_and_count
from erario.sinks.warehouse import Warehouse
from erario.sources.tables import stream_table

_SALT_BUCKETS = 256


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval``, the query processes all available input and stops. When restarted with the same
    ``checkpoint``, it resumes where it left off.
    """

    checkpoint: str
    interval: str | None = None


BatchHandler = Callable[[DataFrame], None]
StreamJob = Callable[[DataFrame, Warehouse, StreamConfig], StreamingQuery]


def first_sightings(stream: DataFrame, *key: str) -> DataFrame:
    """Deduplicate a stream by ``key`` (default: all columns), no matter how late duplicates arrive.

    Streaming deduplication has no map-side combine, so a salted pass runs first to reduce skew from hot keys.
    """
    key = list(key or stream.columns)
    salted = stream.withColumn("_salt", F.floor(F.rand(seed=0) * _SALT_BUCKETS))
    return salted.dropDuplicates([*key, "_salt"]).drop("_salt").dropDuplicates(key)


def for_each_batch(
    stream: DataFrame, handler: BatchHandler, config: StreamConfig
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch. It must be idempotent because batches are replayed after a failure."""
    # Micro-batches belong to a cloned session with adaptive query execution disabled. A union inherits its left
    # side's session, so a union with an empty DataFrame from the original session restores skew join handling.
    rebind_session = (
        TableDefinition(dict(stream.dtypes)).no_rows(stream.sparkSession).unionByName
    )
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", config.checkpoint)
        .trigger(**trigger)
        .foreachBatch(lambda batch, _: handler(rebind_session(batch)))
        .start()
    )


def for_each_update(
    aggregates: DataFrame, handler: BatchHandler, config: StreamConfig
) -> StreamingQuery:
    """Call ``handler`` on a stateful stream's updated rows, materialized so that state is updated only once."""

    def process_batch(batch: DataFrame) -> None:
        updates, count = materialize_and_count(batch)
        if count:
            handler(updates)

    return for_each_batch(aggregates, process_batch, config)


def run_stream_job(
    spark: SparkSession, data_dir: str, table_name: str, job: StreamJob
) -> Warehouse:
    """Run a streaming job over an entire input table and return the scratch warehouse it wrote to."""
    warehouse = Warehouse.scratch(spark)
    config = StreamConfig(f"{warehouse.location}/checkpoint")
    job(stream_table(spark, data_dir, table_name), warehouse, config).awaitTermination()
    return warehouse
