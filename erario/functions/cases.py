"""Build CASE expressions from (condition, value) pairs."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Return the value for the first matching condition, or null if none matches."""
    first, *rest = cases
    result = F.when(*first)
    for condition, value in rest:
        result = result.when(condition, value)
    return result
