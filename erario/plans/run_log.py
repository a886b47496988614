"""Format and parse the run logs stored in the ledger."""

from datetime import datetime
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a log line prefix, e.g. "2026-01-13 09:03:48,010 - job - INFO - 210 | ".
_LOG_LINE_PATTERN = (
    r"(?md)^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}"
    r" - [^ \n]++ - [^ \n]++ - [0-9]{3}(?= \| )"
)


class Step(IntEnum):
    """Step codes used in log lines, in execution order."""

    STARTED = 100
    REGISTERED = 105
    SEARCHING = 115
    FOUND = 120
    READING = 200
    READ = 210
    TRANSFORMING = 300
    TRANSFORMED = 310
    OPENING = 400
    LOADING = 410
    SUCCEEDED = 499
    FAILED = 500


def format_log_line(logged_at: datetime, step: Step, message: Column) -> Column:
    """Format a log line for the row's ``job_name``."""
    level = "ERROR" if step is Step.FAILED else "INFO"
    timestamp = logged_at.strftime("%Y-%m-%d %H:%M:%S,%f")[:-3]
    return F.format_string(
        f"{timestamp} - %s - {level} - {step:d} | %s", "job_name", message
    )


def parse_log_steps(log_text: Column) -> Column:
    """Parse the valid lines of a log into an array of structs with ``at`` (epoch milliseconds) and ``step``."""

    def parse_line(line: Column) -> Column:
        timestamp = F.concat(
            F.translate(F.substring(line, 1, 23), ",", "."), F.lit("Z")
        ).try_cast("timestamp")
        return F.struct(
            F.unix_millis(timestamp).alias("at"),
            F.substring(line, -3, 3).cast("int").alias("step"),
        )

    parsed_lines = F.transform(
        F.regexp_extract_all(log_text, F.lit(_LOG_LINE_PATTERN), 0), parse_line
    )
    return F.filter(parsed_lines, lambda line: line["at"].isNotNull())
