"""Streaming aggregations over upload notifications."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from erario.definition import TableDefinition
from erario.execution import broadcast_if_small, materialize
from erario.functions import dates
from erario.sinks.warehouse import Warehouse
from erario.sources import catalog, notifications
from erario.statements import STATEMENTS
from erario.streaming.runner import (
    StreamConfig,
    first_sightings,
    for_each_update,
    run_stream_job,
)

BURST_GAP_SECONDS = 30 * 60

_COUNT_COLUMNS = ("records", "messages", "entity_count")
_SPAN_FIELDS = {"first_at": "timestamp", "last_at": "timestamp", "records": "bigint"}

ARRIVAL_COUNTS = TableDefinition(
    {"sent_on": "date", "dataset": "string", **dict.fromkeys(_COUNT_COLUMNS, "bigint")},
    key=("sent_on", "dataset"),
)
FILING_COMPLETENESS = TableDefinition(
    {
        "entity": "string",
        "fiscal_year": "int",
        **{f"{statement.name}_at": "timestamp" for statement in STATEMENTS},
        "complete_at": "timestamp",
    },
    key=("entity", "fiscal_year"),
)
_SLOT_KEY_FIELDS = {"entity": "string", "slot": "bigint", "object_key": "string"}
UPLOAD_SLOTS = TableDefinition(
    _SLOT_KEY_FIELDS | _SPAN_FIELDS, key=tuple(_SLOT_KEY_FIELDS)
)
UPLOAD_BURSTS = TableDefinition(
    {"entity": "string", **_SPAN_FIELDS, "objects": "bigint"},
    key=("entity", "first_at"),
)


def count_arrivals(
    messages: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Update ``arrival_counts`` with distinct record, message and entity counts per day and statement.

    Streaming does not support distinct counts, so each record is exploded into three identifiers (record,
    message and entity), which are deduplicated and then counted. This also handles redelivered messages.
    """
    group_cols = {
        "sent_on": dates.utc_day(F.col("sent_at")),
        "dataset": F.coalesce("dataset", F.lit("unrouted")),
    }
    identifiers = F.array(
        F.concat_ws("/", "event_id", "record_idx"),
        F.col("event_id").cast("string"),
        "entity",
    )
    counts = (
        notifications.route_notifications(messages)
        .withColumns(group_cols)
        .select(*group_cols, F.posexplode(identifiers).alias("kind", "mark"))
        .dropna()
        .transform(first_sightings)
        .groupBy(*group_cols)
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(name)
                for kind, name in enumerate(_COUNT_COLUMNS)
            )
        )
    )
    return for_each_update(
        counts, warehouse.table("arrival_counts", ARRIVAL_COUNTS).merge, schedule
    )


def track_completeness(
    messages: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Update ``filing_completeness`` with each statement's first notification time per entity and year."""
    first_sent_at = {
        f"{s.name}_at": F.min(F.when(F.col("dataset") == s.name, F.col("sent_at")))
        for s in STATEMENTS
    }
    all_filed = F.forall(
        F.array(*first_sent_at), lambda timestamp: timestamp.isNotNull()
    )
    completeness = (
        catalog.describe_keys(notifications.statement_uploads(messages))
        .filter(F.col("dataset").isNotNull())
        .groupBy(*FILING_COMPLETENESS.key)
        .agg(*(expr.alias(name) for name, expr in first_sent_at.items()))
        .withColumn("complete_at", F.when(all_filed, F.greatest(*first_sent_at)))
    )
    return for_each_update(
        completeness,
        warehouse.table("filing_completeness", FILING_COMPLETENESS).merge,
        schedule,
    )


def track_bursts(
    messages: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Update ``upload_bursts`` by sessionizing each entity's uploads on gaps of more than 30 minutes.

    The stream aggregates uploads into 30-minute slots, so no slot can span two bursts. Each entity's bursts
    are then recomputed from its slots, starting at the earliest burst the batch can affect, so a late
    upload can merge two bursts.
    """
    slots_table = warehouse.table("upload_slots", UPLOAD_SLOTS)
    bursts_table = warehouse.table("upload_bursts", UPLOAD_BURSTS)

    def update_bursts(updates: DataFrame) -> None:
        slots_table.merge(updates)
        entities = updates.select("entity")
        earliest = updates.groupBy("entity").agg(F.min("first_at").alias("changed_at"))
        exceeds_gap = (
            dates.seconds_between(F.col("last_at"), F.col("changed_at"))
            > BURST_GAP_SECONDS
        )
        unaffected = (
            bursts_table.read_around(entities)
            .join(earliest, "entity")
            .filter(exceeds_gap)
            .drop("changed_at")
        )
        cutoffs = earliest.join(
            unaffected.groupBy("entity").agg(F.max("last_at").alias("horizon")),
            "entity",
            "left",
        )
        history = slots_table.read_around(entities).join(
            broadcast_if_small(cutoffs), "entity"
        )
        recomputed = _sessionize_uploads(
            history.filter("horizon IS NULL OR first_at > horizon")
        )
        bursts_table.merge(materialize(unaffected.unionByName(recomputed)), ["entity"])

    slot_aggregates = (
        notifications.statement_uploads(messages)
        .transform(first_sightings, "event_id", "record_idx")
        .withColumn("slot", F.floor(F.unix_seconds("sent_at") / BURST_GAP_SECONDS))
        .groupBy(*_SLOT_KEY_FIELDS)
        .agg(F.min("sent_at"), F.max("sent_at"), F.count("*"))
        .toDF(*_SLOT_KEY_FIELDS, *_SPAN_FIELDS)
    )
    return for_each_update(slot_aggregates, update_bursts, schedule)


def _sessionize_uploads(slots: DataFrame) -> DataFrame:
    """Group slots into bursts. Each entity's window has at most one row per 30 minutes, regardless of upload volume."""
    time_bounds = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    entity_window = Window.partitionBy("entity").orderBy("slot")
    gap = dates.seconds_between(F.lag("last_at").over(entity_window), F.col("first_at"))
    burst_ids = (
        slots.groupBy("entity", "slot")
        .agg(*time_bounds)
        .withColumn("opens", gap > BURST_GAP_SECONDS)
        .select(
            "entity", "slot", F.count_if("opens").over(entity_window).alias("burst")
        )
    )
    return (
        slots.join(broadcast_if_small(burst_ids), ["entity", "slot"])
        .groupBy("entity", "burst")
        .agg(
            *time_bounds,
            F.sum("records").alias("records"),
            F.count_distinct("object_key").alias("objects"),
        )
        .drop("burst")
    )


def stream_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all notifications and return upload counts per day and statement."""
    warehouse = run_stream_job(spark, data_dir, "notifications", count_arrivals)
    return warehouse.table("arrival_counts", ARRIVAL_COUNTS).read()


def stream_filing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all notifications and return when each entity had filed all three statements for a year."""
    warehouse = run_stream_job(spark, data_dir, "notifications", track_completeness)
    return warehouse.table("filing_completeness", FILING_COMPLETENESS).read()


def stream_upload_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all notifications and return each entity's upload bursts. Each burst needs only one load."""
    warehouse = run_stream_job(spark, data_dir, "notifications", track_bursts)
    return warehouse.table("upload_bursts", UPLOAD_BURSTS).read()
