"""Date expressions for Spanish sheet titles and stored statement lines. Invalid dates become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions.text import SPACE, WORD, extract_or_null

# Spanish month names in calendar order.
MONTHS = "enero,febrero,marzo,abril,mayo,junio,julio,agosto,septiembre,octubre,noviembre,diciembre"

# Match dates ("31 de marzo de 2023" or "31 de marzo 2023") and closing phrases ("al 31 de marzo de 2023").
_DATE = rf"([0-9]{{1,2}}) de ({WORD}++)(?: de)? ([0-9]{{4}})"
_CLOSING = f"{SPACE}++".join(
    ["(?i)al", "([0-9]{1,2})", "de", f"({WORD}++)", "de", "([0-9]{4})"]
)

_SECONDS_PER_DAY = 86_400


def extract_date_phrase(text: Column) -> Column:
    """Extract the first Spanish date phrase in lower case, or null if there is none."""
    return extract_or_null(F.lower(text), _DATE, 0)


def parse_date_phrase(phrase: Column) -> Column:
    """Parse an :func:`extract_date_phrase` result as a date, or null if the month is unrecognized."""
    day, month, year = _extract_date_parts(phrase, _DATE)
    return _try_make_date(year, month, day)


def parse_quarter(phrase: Column) -> Column:
    """Parse an :func:`extract_date_phrase` result as a quarter such as ``2023_Q1``, defaulting to ``unknown``."""
    _, month, year = _extract_date_parts(phrase, _DATE)
    return F.coalesce(
        F.concat(year, F.lit("_Q"), F.ceil(month / 3).cast("string")), F.lit("unknown")
    )


def extract_closing_phrase(text: Column) -> Column:
    """Extract the first ``al D de MONTH de YYYY`` phrase, or null if there is none."""
    return extract_or_null(text, _CLOSING, 0)


def parse_closing_date(phrase: Column) -> Column:
    """Parse an :func:`extract_closing_phrase` result as a date.

    Statements are annual, so an unrecognized month defaults to December.
    """
    day, month, year = _extract_date_parts(phrase, _CLOSING)
    return _try_make_date(year, F.coalesce(month, F.lit(12)), day)


def year_end(year: Column) -> Column:
    """Return 31 December of the given year."""
    return F.when(year.between(1, 9999), F.make_date(year, F.lit(12), F.lit(31)))


def iso_date(text: Column) -> Column:
    """Parse a string in strict ``YYYY-MM-DD`` format as a date."""
    return F.when(text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text).try_cast(
        "date"
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def _extract_date_parts(phrase: Column, pattern: str) -> tuple[Column, Column, Column]:
    day, month_name, year = (
        F.regexp_extract(phrase, pattern, group) for group in (1, 2, 3)
    )
    return day, F.nullifzero(F.find_in_set(F.lower(month_name), F.lit(MONTHS))), year


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    dash = F.lit("-")
    return F.when(
        year != "0000", F.concat(year, dash, month.cast("string"), dash, day)
    ).try_cast("date")
