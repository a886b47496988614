"""BPE encoding and decoding for texts of any length.

Long texts are recursively split in half, at arbitrary character positions, into short leaves that Spark encodes in
parallel. The leaves are then merged pairwise up the same tree. The tokens around each split point are re-encoded
in a window that doubles in size until its tokens match both sides.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.execution import store
from erario.llm.frames import unnest_columns, set_aside, sanitize_text, text_udf
from erario.llm.tokenizer import SAFE_BOUNDARY_PATTERN, TOKEN_DTYPE, ByteLevelBpe

_INITIAL_WINDOW = 8


def encode(docs: DataFrame, bpe: ByteLevelBpe, leaf_chars: int = 2**15) -> DataFrame:
    """Add an ``ids`` column with the token IDs of ``text``, packed as little-endian unsigned 32-bit integers.

    For any ``leaf_chars``, the result is identical to encoding the unsplit text. Only texts longer than
    ``leaf_chars`` are shuffled. Null or empty text produces no tokens and duplicate rows are preserved. Other
    columns pass through unchanged, including nulls, except that an existing ``ids`` column is overwritten.
    """
    spark = docs.sparkSession
    bpe_broadcast = spark.sparkContext.broadcast(bpe)
    nested = set_aside(docs)
    text = sanitize_text("row.text")
    is_long = F.length(text) > leaf_chars

    long_docs = store(
        nested.filter(is_long).withColumn("tree", F.monotonically_increasing_id()),
        "long-texts",
    )
    split_udf = text_udf(
        spark, lambda texts: _split_into_leaves(texts, leaf_chars), "array<string>"
    )
    leaves = long_docs.select(
        "tree", F.posexplode(split_udf(text)).alias("leaf", "text")
    ).repartition("tree", "leaf")
    merged_ids = (
        leaves.select(
            "tree",
            "leaf",
            _encode_column(spark, bpe_broadcast, F.col("text")).alias("ids"),
        )
        .groupBy("tree")
        .applyInArrow(
            lambda encoded: _join_leaves(bpe_broadcast.value, encoded),
            "tree bigint, ids binary",
        )
    )
    short_encoded = unnest_columns(
        nested.filter(~is_long), ids=_encode_column(spark, bpe_broadcast, text)
    )
    return short_encoded.union(
        unnest_columns(long_docs.join(merged_ids, "tree"), ids=F.col("ids"))
    )


def decode(encoded: DataFrame, bpe: ByteLevelBpe) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, keeping special tokens. Null ``ids`` decode to an empty string."""
    bpe_broadcast = encoded.sparkSession.sparkContext.broadcast(bpe)
    decode_udf = text_udf(
        encoded.sparkSession, lambda ids: bpe_broadcast.value.decode(ids), "string"
    )
    return encoded.withColumn("decoded", decode_udf("ids"))


def _encode_column(spark: SparkSession, bpe: Broadcast, text: Column) -> Column:
    return text_udf(spark, lambda texts: bpe.value.encode(texts), "binary")(text)


def _split_into_leaves(texts: pa.Array, leaf_chars: int) -> pa.Array:
    def split_text(text: str) -> list[str]:
        middle = len(text) // 2
        return (
            [text]
            if len(text) <= leaf_chars
            else split_text(text[:middle]) + split_text(text[middle:])
        )

    return pa.array(map(split_text, texts.to_pylist()), pa.list_(pa.string()))


def _join_leaves(bpe: ByteLevelBpe, leaves: pa.Table) -> pa.Table:
    def merge_parts(parts: list[bytes]) -> np.ndarray:
        if len(parts) == 1:
            return np.frombuffer(parts[0], TOKEN_DTYPE)
        middle = len(parts) // 2
        return concat_token_ids(
            bpe, merge_parts(parts[:middle]), merge_parts(parts[middle:])
        )

    ids = merge_parts(leaves.sort_by("leaf")["ids"].to_pylist())
    return pa.table({"tree": leaves["tree"][:1], "ids": [ids.tobytes()]})


def concat_token_ids(
    bpe: ByteLevelBpe, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the token IDs of two concatenated texts, given the token IDs of each.

    A side matches the re-encoded window when their tokens are identical up to a stable boundary. No token depends on
    text beyond such a boundary, so the result is exact. A side that is fully inside the window does not need to match.
    """
    width = _INITIAL_WINDOW
    while True:
        start = _find_char_boundary(bpe, left, max(len(left) - width, 0), step=-1)
        end = _find_char_boundary(bpe, right, min(width, len(right)), step=1)
        window = bpe.ids_of(
            (bpe.bytes_of(left[start:]) + bpe.bytes_of(right[:end])).decode()
        )
        left_matches = start == 0 or _has_stable_boundary(
            bpe, _common_prefix(window, left[start:])
        )
        right_matches = end == len(right) or _has_stable_boundary(
            bpe, _common_prefix(window[::-1], right[:end][::-1])[::-1]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], window, right[end:]])
        width *= 2


def _find_char_boundary(
    bpe: ByteLevelBpe, ids: np.ndarray, index: int, step: int
) -> int:
    """Return the nearest token index in the direction of ``step`` that falls on a UTF-8 character boundary."""
    while (
        0 < index < len(ids) and bpe.bytes_of(ids[index : index + 1])[0] & 0xC0 == 0x80
    ):
        index += step
    return index


def _common_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    size = min(len(a), len(b))
    return a[:size][np.logical_and.accumulate(a[:size] == b[:size])]


def _has_stable_boundary(bpe: ByteLevelBpe, ids: np.ndarray) -> bool:
    return (
        SAFE_BOUNDARY_PATTERN.search(bpe.bytes_of(ids).decode(errors="ignore"))
        is not None
    )
