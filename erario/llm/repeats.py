"""Exact substring deduplication of a corpus using suffix arrays.

A *window* is a substring of the minimum duplicate length. A single suffix array over the whole corpus would need
one pass per byte of the longest text, all on one machine. The corpus is therefore first partitioned into small
collections of short strings, such that equal windows are co-located:

1. Each window has an *anchor* (minimizer): its fixed-length substring with the smallest hash. Consecutive windows
   with the same anchor form a *fragment*. Equal windows have equal anchors.
2. Fragments are shuffled by anchor, as positions and hashes only. A fragment with a unique anchor has no duplicates.
   Among fragments with the same anchor and XXH3 digest, the earliest is kept and the rest are removed entirely.
3. The remaining fragments are joined with their bytes and partitioned by anchor into collections. Each collection's
   suffixes are sorted column by column (:mod:`erario.llm.bwt`), making equal windows adjacent with a long common prefix.
4. Skewed anchors, which have too many fragments for one collection, are processed recursively with longer anchors.
   At the last level an anchor is a whole window, so its fragments are all identical.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from erario.execution import store
from erario.llm.arrays import SpanHashes, to_bytes_and_offsets, mix_hashes
from erario.llm.bwt import sort_suffixes
from erario.llm.frames import prepare_workers, unnest_columns, set_aside
from erario.llm.packed import Buckets, Layout, Values
from erario.operators.membership import probably_among

_DOCUMENT_KEY = ["doc_id", "variant"]
_TEXT_KEY = [*_DOCUMENT_KEY, "origin"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
_SPAN_SCHEMA = "doc_id bigint, variant int, start int, size int"
_FRAGMENT_DTYPES = {
    "doc_id": "<i8",
    "variant": "<i4",
    "start": "<i4",
    "size": "<i4",
    "origin": "<i4",
    "anchor": "<i8",
}
_PACKET_LAYOUT = Layout("bucket", **_FRAGMENT_DTYPES, digest="<u8", lane="<u4")

_ANCHOR_LENGTH_RATIOS = (1 / 3, 0.9, 1)
_SEGMENT_WINDOWS = 2**16
_POSITION_MASK = np.uint32(2 * _SEGMENT_WINDOWS - 1)
_BATCH_FRAGMENTS = 2**19
_ROWS_PER_SALT = 16
_MIN_COLLECTION_SIZE = 256


def remove_repeats(
    docs: DataFrame, length: int = 100, collection_size: int = 2048
) -> DataFrame:
    """Remove each byte of ``text`` covered by a substring of ``length`` UTF-8 bytes that also starts earlier.

    Occurrences are ordered by ``doc_id``, then by offset. Substrings are matched against the original input, may
    overlap, and never cross documents. Every row is returned with two extra columns, which replace any of the same
    name: ``removed``, the maximal removed spans as ``start`` and ``end`` byte offsets, and ``kept``, the remaining
    bytes. A span may begin or end inside a character; see :func:`decode_retained_text`.

    Null text is treated as empty. Rows with the same id and text count as one document and get the same result;
    different texts with the same id are ordered by hash. Rows with a null id are excluded from matching and keep
    their text. Texts are never truncated, and empty input gives empty output.
    ``collection_size``, the number of fragments sorted together, bounds task memory and does not affect the result.
    """
    if not 2 <= length <= _SEGMENT_WINDOWS:
        raise ValueError(f"length must be from 2 to {_SEGMENT_WINDOWS}")
    prepare_workers(docs.sparkSession)
    key_columns = {"doc_id": F.col("doc_id").cast("bigint"), "variant": F.hash("text")}
    texts = docs.select(
        *(column.alias(name) for name, column in key_columns.items()),
        F.col("text").cast("binary"),
    )
    anchor_lengths = sorted({ceil(length * ratio) for ratio in _ANCHOR_LENGTH_RATIOS})
    # A literal 0 would be constant-folded out of some shuffle keys but not others, shuffling the texts twice.
    origin = F.least(F.octet_length("text"), F.lit(0))
    spans = _find_repeated_spans(
        texts.dropna().withColumn("origin", origin),
        length,
        anchor_lengths,
        collection_size,
    )
    span_bounds = spans.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list(F.col("start") + F.col("size"))).alias("ends"),
    )
    annotated = set_aside(docs, **key_columns).join(span_bounds, _DOCUMENT_KEY, "left")
    annotated = annotated.select(
        "row",
        F.coalesce("row.text", F.lit("")).cast("binary").alias("body"),
        F.coalesce(_merge_spans(F.col("starts"), F.col("ends")), F.array()).alias(
            "removed"
        ),
    )
    hex_slices = F.transform(
        _bind_once(
            F.col("body"), lambda body: _slices_between_spans(body, F.col("removed"))
        ),
        lambda part: F.hex(part),
    )
    retained_bytes = F.when(F.size("removed") == 0, F.col("body")).otherwise(
        F.unhex(F.array_join(hex_slices, ""))
    )
    return unnest_columns(annotated, removed=F.col("removed"), kept=retained_bytes)


def decode_retained_text(deduplicated: DataFrame) -> DataFrame:
    """Replace ``text`` in the output of :func:`remove_repeats` with the characters whose bytes were all retained."""
    removed = F.col("removed")

    def decode_intact_characters(body: Column) -> Column:
        def align_to_char_boundary(offset: Column, step: int) -> Column:
            candidates = [offset + step * distance for distance in range(4)]
            continuation_flags = [
                F.substr(body, pos + 1, F.lit(1)).between(
                    F.lit(b"\x80"), F.lit(b"\xbf")
                )
                for pos in candidates
            ]
            return F.coalesce(
                *(
                    F.when((pos >= 0) & ~flag, pos)
                    for pos, flag in zip(candidates, continuation_flags)
                ),
                offset,
            )

        def expand_span(span: Column) -> Column:
            return F.struct(
                align_to_char_boundary(span["start"], -1).alias("start"),
                align_to_char_boundary(span["end"], 1).alias("end"),
            )

        return F.array_join(
            _slices_between_spans(body, F.transform(removed, expand_span)).cast(
                "array<string>"
            ),
            "",
        )

    retained_text = _bind_once(F.col("text").cast("binary"), decode_intact_characters)
    return deduplicated.withColumn(
        "text", F.when(F.size(removed) == 0, F.col("text")).otherwise(retained_text)
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind a value to a lambda variable. If the optimizer inlined it, the whole text would be copied for every span."""
    return F.transform(F.array(value), func)[0]


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given their independently sorted start and end offsets."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _slices_between_spans(body: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(body))
    return F.zip_with(
        starts, ends, lambda start, end: F.substr(body, start + 1, end - start)
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_lengths: list[int], collection_size: int
) -> DataFrame:
    """Return spans covering exactly the windows seen earlier. ``origin`` is the offset of ``text`` in its document."""
    anchor_length, *remaining_lengths = anchor_lengths
    estimated_fragments = (
        2
        * (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
        // (length - anchor_length + 2)
    )
    buckets = Buckets.for_keys(
        texts.sparkSession, estimated_fragments, _BATCH_FRAGMENTS // 2
    )
    split_texts = partial(
        _fragment_texts, length=length, anchor_length=anchor_length, buckets=buckets
    )
    packets = texts.mapInArrow(split_texts, _PACKET_LAYOUT.ddl).groupBy("bucket")
    shared = packets.applyInArrow(
        _deduplicate_fragments,
        f"{_SPAN_SCHEMA}, origin int, anchor bigint, is_copy boolean",
    )
    shared = store(shared, "shared-fragments")
    spans = shared.where("is_copy").select(*_POSITION_KEY, "size")
    candidates = store(
        _with_fragment_bytes(shared.where(~F.col("is_copy")), texts), "rival-fragments"
    )
    count = candidates.count()
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_collections = max(
        ceil(count / collection_size),
        min(count // _MIN_COLLECTION_SIZE, 2 * parallelism),
        1,
    )
    collection_id = F.pmod(F.xxhash64("anchor"), F.lit(num_collections))

    skewed_anchors = store(
        candidates.groupBy("anchor").count().where(F.col("count") > collection_size),
        "crowded-anchors",
    )
    if remaining_lengths and not skewed_anchors.isEmpty():
        skewed_fragments = (
            candidates.join(skewed_anchors, "anchor", "left_semi")
            .select(*_POSITION_KEY, "content")
            .toDF(*_TEXT_KEY, "text")
        )
        skewed_fragments = store(skewed_fragments, "crowded-fragments")
        spans = spans.unionByName(
            _find_repeated_spans(
                skewed_fragments, length, remaining_lengths, collection_size
            )
        )
        candidates = candidates.join(skewed_anchors, "anchor", "left_anti")
    collections = candidates.withColumn("collection", collection_id).groupBy(
        "collection"
    )
    repeated_spans = collections.applyInArrow(
        lambda fragments: _find_repeats_in_collection(fragments, length), _SPAN_SCHEMA
    )
    return spans.unionByName(store(repeated_spans, "repeated-spans"))


def _fragment_texts(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int, buckets: Buckets
) -> Iterator[pa.RecordBatch]:
    """Split texts into fragments. Long texts are processed in segments to keep the working arrays small."""
    for batch in batches:
        data, offsets = to_bytes_and_offsets(batch["text"])
        parts, count = [], 0
        for row, text in enumerate(np.split(data, offsets[1:-1])):
            for offset in range(0, len(text) - length + 1, _SEGMENT_WINDOWS):
                starts, *rest = _compute_fragments(
                    text[offset : offset + _SEGMENT_WINDOWS + length - 1],
                    length,
                    anchor_length,
                )
                parts.append((np.full(len(starts), row), starts + offset, *rest))
                count += len(starts)
                if count >= _BATCH_FRAGMENTS:
                    yield _build_packets(batch, parts, buckets)
                    parts, count = [], 0
        if parts:
            yield _build_packets(batch, parts, buckets)


def _build_packets(
    texts: pa.RecordBatch, parts: list[tuple[np.ndarray, ...]], buckets: Buckets
) -> pa.RecordBatch:
    """Pack fragments by salted anchor to avoid hot keys. Each salt (``lane``) gets a few fragments per batch."""
    rows, starts, sizes, anchors, digests = map(np.concatenate, zip(*parts))
    salts = (
        pd.Series(anchors).groupby(anchors, sort=False).cumcount().to_numpy(np.uint32)
        // _ROWS_PER_SALT
    )
    fragments = {name: texts[name].to_numpy()[rows] for name in _TEXT_KEY} | {
        "size": sizes,
        "digest": digests,
    }
    fragments |= {
        "start": fragments["origin"] + starts,
        "anchor": anchors.view(np.int64),
        "lane": salts,
    }
    return buckets.packets(_PACKET_LAYOUT, 0, _salted_keys(fragments), fragments)


def _salted_keys(fragments: Values) -> np.ndarray:
    return mix_hashes(
        mix_hashes(fragments["anchor"].view(np.uint64)) + fragments["lane"]
    )


def _compute_fragments(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return the start offsets, sizes, anchor hashes and content digests of one string's fragments."""
    anchors = SpanHashes(data).of_length(anchor_length)
    # Pack the position into the low bits so that each window's minimum identifies its leftmost smallest anchor.
    minima = ((anchors >> 32).astype(np.uint32) & ~_POSITION_MASK) | np.arange(
        len(anchors), dtype=np.uint32
    )
    covered = 1
    anchors_per_window = length - anchor_length + 1
    while covered < anchors_per_window:
        step = min(covered, anchors_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    boundaries = np.flatnonzero(minima[1:] != minima[:-1]) + 1
    starts = np.concatenate([[0], boundaries])
    ends = np.concatenate([boundaries + (length - 1), [len(data)]])
    text = data.tobytes()
    digests = [
        xxh3_64_intdigest(text[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return (
        starts,
        ends - starts,
        anchors[minima[starts] & _POSITION_MASK],
        np.array(digests, np.uint64),
    )


def _deduplicate_fragments(packets: pa.Table) -> pa.Table:
    """Return exact duplicates of earlier fragments (``is_copy``) and candidates that may share a window with another.

    An anchor uses additional salts only if its first is full. Each salted group then emits its own earliest fragments.
    """
    fragments = _PACKET_LAYOUT.joined(packets)
    group_ids, keys = pd.factorize(_salted_keys(fragments))
    group_sizes = np.bincount(group_ids)
    shared_indices = np.flatnonzero(
        (group_sizes[group_ids] > 1) | (fragments["lane"] > 0)
    )
    order = [
        fragments[name][shared_indices] for name in reversed(["digest", *_POSITION_KEY])
    ]
    order = shared_indices[np.lexsort([*order, group_ids[shared_indices]])]
    fragments, group_ids = {
        name: values[order] for name, values in fragments.items()
    }, group_ids[order]

    def matches_previous(*names: str) -> np.ndarray:
        return np.all(
            [fragments[name] == np.roll(fragments[name], 1) for name in names], axis=0
        )

    is_duplicate = (np.diff(group_ids, prepend=-1) == 0) & matches_previous("digest")
    distinct_counts = np.bincount(group_ids[~is_duplicate], minlength=len(keys))
    is_candidate = (
        (distinct_counts[group_ids] > 1)
        | (group_sizes[group_ids] >= _ROWS_PER_SALT)
        | (fragments["lane"] > 0)
    )
    output_mask = np.where(
        is_duplicate, ~matches_previous(*_POSITION_KEY), is_candidate
    )
    return pa.table(
        {name: fragments[name] for name in _FRAGMENT_DTYPES} | {"is_copy": is_duplicate}
    ).filter(output_mask)


def _with_fragment_bytes(fragments: DataFrame, texts: DataFrame) -> DataFrame:
    fragments_by_text = fragments.groupBy(*_TEXT_KEY).agg(
        F.collect_set(F.struct("anchor", "start", "size")).alias("wanted")
    )

    def add_content(fragment: Column) -> Column:
        content = F.substr(
            "text", fragment["start"] - F.col("origin") + 1, fragment["size"]
        )
        return fragment.withField("content", content)

    joined = (
        probably_among(texts, fragments, "doc_id")
        .dropDuplicates(_TEXT_KEY)
        .join(fragments_by_text, _TEXT_KEY)
    )
    return joined.select(*_DOCUMENT_KEY, F.inline(F.transform("wanted", add_content)))


def _find_repeats_in_collection(fragments: pa.Table, length: int) -> pa.Table:
    """Return the spans of windows that duplicate an earlier window in the same collection."""
    fragments = fragments.sort_by([(name, "ascending") for name in _POSITION_KEY])
    data, offsets = to_bytes_and_offsets(fragments["content"])
    suffix_array, lcp = sort_suffixes(data, offsets)
    # Fragments are in corpus order, so a window's first occurrence has the smallest position.
    is_repeated = np.ones(len(data), bool)
    is_repeated[np.minimum.reduceat(suffix_array, np.flatnonzero(lcp < length))] = False

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    fragment_indices = np.searchsorted(offsets, run_starts, side="right") - 1
    starts = (
        fragments["start"].to_numpy()[fragment_indices]
        + run_starts
        - offsets[fragment_indices]
    )
    spans = {
        "start": starts.astype(np.int32),
        "size": (run_ends - run_starts + length - 1).astype(np.int32),
    }
    return pa.table(
        {name: fragments[name].take(fragment_indices) for name in _DOCUMENT_KEY} | spans
    )
