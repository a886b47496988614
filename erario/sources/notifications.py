"""Parse JSON notifications that report uploads or request a job by name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.sources.catalog import dataset_from_folder
from erario.sources.tables import read_notifications

UPLOAD_SOURCE = "aws:s3"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# For a string-typed field, Spark's JSON reader returns the contents of a JSON string but the raw JSON of any other
# value. To distinguish the two, every string in the payload, including field names, is prefixed with a marker.
_STRING_MARKER = "_"
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'


def parse_messages(notifications: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``records`` and ``requested_job``; both are null if the payload is malformed.

    Records remain JSON strings until a field is extracted, so a bad value in another field cannot affect parsing.
    """
    marked_payload = F.regexp_replace(
        "payload", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1'
    )
    # Spark's JSON readers ignore any text after the first value. Wrapping the payload in an array with a
    # sentinel element detects such trailing text. The sentinel's field name is unmarked, so no payload can spoof it.
    wrapped_payload = F.concat(F.lit("["), marked_payload, F.lit(',{"seal":true}]'))
    schema = f"array<struct<{_STRING_MARKER}Records: string, {_STRING_MARKER}pipeline: string, seal: boolean>>"
    message = F.when(F.get("parsed", 1)["seal"], F.get("parsed", 0))
    fields = {
        "records": F.from_json(message[f"{_STRING_MARKER}Records"], "array<string>"),
        "requested_job": _get_json_string(message[f"{_STRING_MARKER}pipeline"]),
    }
    parsed_df = notifications.withColumn(
        "parsed", F.from_json(wrapped_payload, schema, _STRICT_JSON_OPTIONS)
    )
    return parsed_df.withColumns(fields).drop("payload", "parsed")


def uploaded_key(record: Column) -> Column:
    """Return the URL-decoded object key of an upload record, preserving any ``%`` that is not a valid escape."""
    key = F.when(_is_upload(record), _get_json_string(record, "s3", "object", "key"))
    return F.try_url_decode(F.regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25"))


def route_notifications(notifications: DataFrame) -> DataFrame:
    """Explode messages into one row per record, with its ``entity``, ``object_key`` and ``dataset``.

    A message without records produces one row with ``record_idx`` -1. The transformation is stateless, so it also
    works on streams; the caller must deduplicate redeliveries.
    """
    record = F.col("record")
    return (
        parse_messages(notifications)
        .select(
            "event_id",
            "sent_at",
            F.posexplode_outer("records").alias("position", "record"),
        )
        .select(
            "event_id",
            "sent_at",
            F.coalesce("position", F.lit(-1)).alias("record_idx"),
            F.when(
                _is_upload(record), _get_json_string(record, "s3", "bucket", "name")
            ).alias("entity"),
            uploaded_key(record).alias("object_key"),
        )
        .withColumn("dataset", dataset_from_folder(F.col("object_key")))
    )


def statement_uploads(notifications: DataFrame) -> DataFrame:
    """Return the routed records that have both an ``entity`` and a ``dataset``."""
    return route_notifications(notifications).filter(
        F.col("entity").isNotNull() & F.col("dataset").isNotNull()
    )


def routed_doc_id() -> Column:
    """Build the ``doc_id`` of a routed record; null if ``entity`` or ``dataset`` is missing."""
    return F.when(
        F.col("dataset").isNotNull(), F.concat("entity", F.lit("/"), "object_key")
    )


def route_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each object in the notifications to its statement, deduplicating redeliveries."""
    return (
        route_notifications(read_notifications(spark, data_dir))
        .drop("sent_at")
        .distinct()
    )


def _is_upload(record: Column) -> Column:
    return _get_json_string(record, "eventSource") == UPLOAD_SOURCE


def _get_json_string(value: Column, *path: str) -> Column:
    """Extract the string at a field path in marker-prefixed JSON; null if the value is not a string."""
    for field_name in path:
        value = F.from_json(value, f"{_STRING_MARKER}{field_name} string")[
            _STRING_MARKER + field_name
        ]
    strings = F.filter(F.array(value), lambda text: text.startswith(_STRING_MARKER))
    return F.substr(F.get(strings, 0), F.lit(len(_STRING_MARKER) + 1))
