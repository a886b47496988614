"""Exact edit distance join: find labels at most two edits apart without comparing all pairs."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.execution import materialize_and_count, store

MAX_EDITS = 2
_NUM_SEGMENTS = MAX_EDITS + 1


def link_close_labels(
    labels: DataFrame, group: str, max_block_size: int = 128
) -> DataFrame:
    """Return edges (``a``, ``b``) between ``node`` ids of a group whose ``label`` values are within ``MAX_EDITS``.

    Two edits leave one of three segments intact, so labels are blocked by segment and compared only within a block.
    Removing the shared segment preserves their edit distance. A block with more than ``max_block_size`` indexed labels
    is therefore split repeatedly by the segments of the remaining text, until it is small enough or its indexed
    labels differ in at most two positions.
    """
    roles = [(True, 0), *((False, diff) for diff in range(MAX_EDITS + 1))]
    role = F.inline(
        F.array(
            *(
                F.struct(F.lit(indexed).alias("owns"), F.lit(diff).alias("shorter"))
                for indexed, diff in roles
            )
        )
    )
    indexed_length = F.length("rest") - F.col("shorter")
    members = (
        labels.select("node", group, "label", F.col("label").alias("rest"), role)
        .filter(indexed_length >= 0)
        .withColumn("block", F.xxhash64(group, indexed_length))
    )
    final_blocks = []
    while True:
        members = _split_by_segment(members)
        sizes = (
            members.filter(F.col("owns") & (F.length("rest") > MAX_EDITS))
            .groupBy("block")
            .count()
        )
        oversized, num_oversized = materialize_and_count(
            sizes.filter(F.col("count") > max_block_size).select("block")
        )
        if not num_oversized:
            return _compare_members(
                reduce(DataFrame.unionByName, final_blocks, members), group
            )
        final_blocks.append(members.join(oversized, "block", "left_anti"))
        members = store(
            members.join(oversized, "block", "left_semi").distinct(), "crowded-labels"
        )


def _split_by_segment(members: DataFrame) -> DataFrame:
    """Assign each member to one sub-block per segment of its ``rest``, and remove that segment from ``rest``.

    Indexed members (``owns``) emit their own segments. The others probe for indexed labels with ``shorter`` fewer
    characters, at every position where an unedited segment of such a label can occur (Pass-Join, Li et al. 2011).
    """
    segment = F.col("segment")
    shift = F.col("shift")
    length_diff = F.col("shorter")
    start, end = (
        ((F.length("rest") - length_diff) * (segment + i) / _NUM_SEGMENTS).cast("int")
        + shift
        for i in (0, 1)
    )
    is_valid_shift = F.when(F.col("owns"), shift == 0).otherwise(
        F.abs(length_diff - shift) <= MAX_EDITS - segment
    )
    sub_block_cols = {
        "block": F.xxhash64("block", "segment", _part(start, end)),
        "rest": F.concat(_part(F.lit(0), start), _part(end, F.length("rest"))),
    }
    return (
        members.withColumn("segment", F.explode(F.lit(list(range(_NUM_SEGMENTS)))))
        .withColumn("shift", F.explode(F.sequence(-segment, segment)))
        .filter(is_valid_shift & (start >= 0) & (end <= F.length("rest")))
        .withColumns(sub_block_cols)
        .select(*members.columns)
    )


def _compare_members(members: DataFrame, group: str) -> DataFrame:
    indexed_labels = (
        members.filter("owns")
        .select("block", group, "node", "label")
        .toDF("block", group, "b", "other")
    )
    is_ordered_pair = (F.col("shorter") > 0) | (F.col("label") > F.col("other"))
    return (
        members.filter(~F.col("owns"))
        .join(indexed_labels, ["block", group])
        .filter(is_ordered_pair & (F.levenshtein("label", "other", MAX_EDITS) >= 0))
        .select(F.col("node").alias("a"), "b")
    )


def _part(start: Column, end: Column) -> Column:
    return F.col("rest").substr(start + 1, end - start)
