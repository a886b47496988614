"""Embedding validation, normalization and sizing helpers."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.arrays import list_array_to_matrix

# Number of scalar values per block in blockwise vector comparisons, regardless of dimension.
BLOCK_VALUES = 2**20
MOST_FITTED_LENGTHS = 4
# Maximum copies of the vector table shuffled per pass. Small tables may exceed this, up to _MIN_VALUES_PER_PASS.
_COPIES_PER_PASS = 2
_MIN_VALUES_PER_PASS = 2**24


def is_valid_embedding() -> Column:
    """Return whether a row has a ``vec_id`` and a non-zero ``embedding`` whose components are all finite."""
    vector = F.col("embedding")
    # NaN sorts above every number, so the min and max are both finite only if all components are.
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    has_no_nulls = F.col("vec_id").isNotNull() & ~F.exists(
        vector, lambda component: component.isNull()
    )
    return F.coalesce(
        has_no_nulls & (max_abs > 0) & (max_abs < float("inf")), F.lit(False)
    )


def most_common_dimensions(valid_df: DataFrame) -> tuple[list[int], bool]:
    """Return the most common dimensions among valid embeddings, and whether other dimensions exist.

    Only vectors of the same dimension can be compared, so a separate model is fitted for each returned dimension.
    Vectors of any other dimension fall back to brute-force comparison within that dimension.
    """
    dimension_counts = (
        valid_df.groupBy(F.size("embedding").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
    )
    dimensions = [row.length for row in dimension_counts.take(MOST_FITTED_LENGTHS + 1)]
    return dimensions[:MOST_FITTED_LENGTHS], len(dimensions) > MOST_FITTED_LENGTHS


def embeddings_to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert embeddings of equal dimension to a matrix with one row per embedding."""
    return list_array_to_matrix(embeddings, len(embeddings[0]))


def count_shuffle_passes(num_copies: float, num_values: int) -> int:
    """Return the number of passes needed to shuffle ``num_copies`` copies of a table of ``num_values`` scalars."""
    return max(
        ceil(
            num_copies
            * num_values
            / max(_COPIES_PER_PASS * num_values, _MIN_VALUES_PER_PASS)
        ),
        1,
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the rows, which must be non-zero. Rescaling first avoids overflow and underflow when squaring."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
