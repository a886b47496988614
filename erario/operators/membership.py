"""Filter tables with large rows by key at scan time, before any shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_BITS = 21
_HASHES_PER_KEY = 3
_MAX_PUSHDOWN_VALUES = 64


def semi_join(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the rows that match ``lookup`` on all its columns. Materialize ``lookup`` first if it is expensive.

    If its first column has few distinct values, they are also pushed down to the source as a predicate, so that
    Parquet can skip pages using their statistics and a database returns only matching rows.
    """
    first_col = lookup.columns[0]
    values = [
        value
        for (value,) in lookup.select(first_col)
        .distinct()
        .take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    prefiltered = (
        rows.filter(F.col(first_col).isin(values))
        if len(values) <= _MAX_PUSHDOWN_VALUES
        else rows
    )
    return prefiltered.join(lookup, lookup.columns, "left_semi").select(*rows.columns)


def probably_among(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` is in ``lookup``, with a false positive rate of about 1.5% at ten million keys.

    Uses a blocked Bloom filter stored as a table of 64-bit words. Regardless of the number of keys, it has at most
    2**21 rows of 16 bytes, so it can always be broadcast.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(2**_WORD_BITS))
    positions = (
        F.shiftright(key_hash, _WORD_BITS + 6 * n).bitwiseAND(63).cast("int")
        for n in range(_HASHES_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in positions
        ),
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_marks")
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_marks").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")
