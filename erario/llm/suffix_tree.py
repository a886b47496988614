"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is the add-one smoothed unigram distribution of the training words. A context assigns a discounted probability
to each frequent successor and backs off to the next shorter context for the rest. It is retained if its distribution
diverges significantly from the shorter context's, and a token is predicted by the longest retained context before it.

Every suffix of a retained context is retained, so the log probability of a token is the root's plus one *gain* for
each retained context before it.

The full tree is about as large as its corpus, and joining texts with it costs more than building it. Each subtree is
therefore built in the task that scores with it (:mod:`erario.llm.contexts`):

1. Texts are tokenized once, into blocks. Sampling identifies the most frequent contexts, which form the *head*.
2. Each block counts the words that follow each head context. The counts are aggregated by word and returned to the
   blocks with an id for each frequent word, and the blocks are scored with the head.
3. Each token is shuffled to its context's subtree as a few integers. The resulting gains are summed per text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from math import ceil, log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.execution import store
from erario.llm.arrays import (
    chunk_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from erario.llm.contexts import (
    CONTEXT_STATS,
    ROOT,
    Head,
    compute_context_stats,
    grow_subtrees,
    extend_context,
    positions_in_text,
    smooth_counts,
)
from erario.llm.frames import ScratchTables, prepare_workers
from erario.llm.packed import Buckets, Layout
from erario.llm.words import TokenizedTexts

_END_TOKEN = 0
_MIN_COUNT = 2

# The token sampling interval and the maximum number of head contexts.
_PROBE_INTERVAL = 512
_MAX_HEAD_CONTEXTS = 2**20

# Blocks and tokens take several times the space of the texts, so large corpora are shuffled in multiple
# passes (waves), each of which releases its files before the next starts.
_SHUFFLE_PASSES = 2
_LEAST_WAVE_TOKENS = 2**24

# Rows are shuffled from a source block (``sender``) to a ``bucket`` and back. This sentinel sender marks head rows.
_HEAD = -1

# Each text is stored as a leading end token (used only as context), its words, and its own end token.
_TEXT_DTYPES = {
    "doc_ids": "<i8",
    "unnamed": "?",
    "trains": "?",
    "scored": "?",
    "lengths": "<i8",
}
_PROBE_DTYPES = {"probe_keys": "<i8", "probe_suffixes": "<i8", "probe_depths": "<i8"}
_TOKENIZED_LAYOUT = Layout(
    "sender",
    "tokens",
    "train_tokens",
    **_TEXT_DTYPES,
    words="<i4",
    hashes="<i8",
    **_PROBE_DTYPES,
)
_REPORT_LAYOUT = Layout("bucket", "sender", hash="<i8", context="<i4", seen="<i4")
# Head gains assume every head context is retained. Gains of contexts that may be pruned are also tracked per text.
_SUM_DTYPES = (
    _TEXT_DTYPES
    | dict.fromkeys(("known", "log_counts", "gains", "doubted_gains"), "<f8")
    | {"doubted": "<i8"}
)
_GAIN_LAYOUT = Layout("bucket", "sender", text="<i4", gain="<f8", needed="<i4")
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, gain double"
)


@dataclass(frozen=True)
class SuffixTree:
    """Configuration for a suffix tree with contexts of up to ``depth`` words.

    An n-gram is frequent if it occurs at least twice, regardless of corpus size. For a smaller model, set ``min_share``
    to also require a minimum fraction of the tokens. A context is retained if its log-likelihood gain (its count
    times its Kullback-Leibler divergence from its suffix) reaches ``min_divergence`` nats per frequent successor.
    Every suffix of a retained context is also retained.

    ``bucket_tokens``, the number of tokens whose subtrees are built together, bounds task memory and does not affect
    the result.
    """

    depth: int = 3
    min_share: float = 0.0
    min_divergence: float = 1.0
    bucket_tokens: int = 2**19

    def score(self, docs: DataFrame, learn_from: Column | DataFrame) -> DataFrame:
        """Score each row's ``text`` with a tree trained on ``learn_from``: another table, or a filter on ``docs``.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, and two log10
        probabilities: ``score`` under the tree and ``base_score`` under its root alone. Tokens are the words with
        A-Z lower-cased, followed by one end token; a null or empty text has only the end token. Texts of any length,
        duplicate rows and rows with a null id are trained on and scored normally, and a null condition is false. Other
        columns are ignored. Empty input gives empty output, and without training data every token is unknown.
        """
        prepare_workers(docs.sparkSession)
        with ScratchTables() as scratch:
            tokenized = _with_split_flags(docs, learn_from).mapInArrow(
                partial(_tokenize, depth=self.depth), _TOKENIZED_LAYOUT.ddl
            )
            tokenized = scratch.store(tokenized, "tokenized-texts")
            run = _Run.planned(self, tokenized)
            partial_counts = run.buckets.scatter(tokenized, run.report, _REPORT_LAYOUT)
            head_counts = scratch.store(
                run.buckets.gather("bucket", partial_counts, run.add_up, run.counts),
                "head-counts",
            )
            run, blocks = run.tested(head_counts.where(F.col("sender") == _HEAD)), []
            for wave in range(run.waves):
                inputs = (
                    df.where(F.col("sender") != _HEAD).where(run.is_in(wave))
                    for df in (tokenized, head_counts)
                )
                blocks.append(
                    scratch.store(
                        run.buckets.meet(*inputs, run.number, run.numbered),
                        "numbered-texts",
                    )
                )
            scratch.release(tokenized, head_counts)

            blocks = reduce(DataFrame.union, blocks)
            gains = [
                scratch.store(run.subtree_gains(blocks, wave), "subtree-gains")
                for wave in range(run.waves)
            ]
            scores = store(
                run.scores(blocks, reduce(DataFrame.union, gains)), "text-scores"
            )
        base_score = F.col("log_counts") - F.col("n_tokens") * log10(
            run.head.value.counts[ROOT]
        )
        train_tokens = F.lit(run.train_tokens).cast("bigint")
        output_columns = {
            "train_tokens": train_tokens,
            "base_score": base_score,
            "score": base_score + F.col("gain"),
        }
        return scores.withColumns(output_columns).drop("log_counts", "gain")


def _with_split_flags(docs: DataFrame, learn_from: Column | DataFrame) -> DataFrame:
    """Return all texts with ``trains`` and ``scored`` flags, and a unique ``sender`` usable as a block id."""

    def select_texts(
        df: DataFrame, doc_id: Column, is_train: Column, is_scored: bool
    ) -> DataFrame:
        columns = (
            doc_id.cast("bigint"),
            F.coalesce("text", F.lit("")),
            is_train.eqNullSafe(True),
            F.lit(is_scored),
        )
        return df.select(*columns).toDF("doc_id", "text", "trains", "scored")

    if isinstance(learn_from, Column):
        texts = select_texts(docs, F.col("doc_id"), learn_from, True)
    else:
        texts = select_texts(docs, F.col("doc_id"), F.lit(False), True).union(
            select_texts(learn_from, F.lit(0), F.lit(True), False)
        )
    return texts.withColumn("sender", F.monotonically_increasing_id())


def _tokenize(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        tokenized = TokenizedTexts(pc.ascii_lower(batch["text"]))
        sender = batch["sender"][0].as_py()
        lengths = tokenized.counts + 2
        hashes = np.append(tokenized.hashes.view(np.int64), _END_TOKEN)
        words = np.full(lengths.sum(), len(tokenized.vocabulary), np.int32)
        words[np.arange(len(tokenized.ids)) + 2 * tokenized.owners + 1] = tokenized.ids

        positions = np.random.default_rng(sender).integers(
            len(words), size=ceil(len(words) / _PROBE_INTERVAL)
        )
        keys = np.zeros((depth + 1, len(positions)), np.int64)
        starts = lengths_to_offsets(lengths)
        for length in range(1, depth + 1):
            keys[length] = extend_context(
                keys[length - 1], hashes[words.take(positions - length, mode="clip")]
            )
        max_depths = (
            positions - starts[starts.searchsorted(positions, side="right") - 1]
        )
        in_bounds = np.arange(depth)[:, None] < max_depths
        probes = dict(
            zip(
                _PROBE_DTYPES,
                (keys[1:][in_bounds], keys[:-1][in_bounds], in_bounds.nonzero()[0] + 1),
            )
        )
        texts = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_null(),
            batch["trains"],
            batch["scored"],
            lengths,
        )
        texts = dict(zip(_TEXT_DTYPES, texts)) | {"words": words, "hashes": hashes}
        train_tokens = (lengths - 1) @ np.asarray(batch["trains"])
        yield _TOKENIZED_LAYOUT.row(
            sender=sender,
            tokens=len(words),
            train_tokens=train_tokens,
            **texts,
            **probes,
        )


@dataclass(frozen=True)
class _Run:
    """Shared state for the steps of one scoring run. Methods that take Arrow data run on executors."""

    tree: SuffixTree
    tokens: int
    train_tokens: int
    buckets: Buckets
    head: Broadcast

    @classmethod
    def planned(cls, tree: SuffixTree, tokenized: DataFrame) -> "_Run":
        """Plan a run whose head holds the contexts that would fill half a bucket. Sampling error only affects load balance."""
        spark = tokenized.sparkSession
        layout = Layout(**_PROBE_DTYPES)
        tokens, train_tokens = (
            tokenized.groupBy().sum("tokens", "train_tokens").fillna(0).first()
        )
        buckets = Buckets.for_keys(spark, tokens, tree.bucket_tokens)
        probe_counts = buckets.unpack(tokenized, layout).groupBy(*layout.names).count()
        frequent = probe_counts.where(
            F.col("count") * _PROBE_INTERVAL >= tree.bucket_tokens / 2
        )
        # A context is never sampled more often than its suffix, so this order keeps every selected context's suffix.
        frequent = (
            frequent.orderBy(F.desc("count"), "probe_depths")
            .limit(_MAX_HEAD_CONTEXTS)
            .toArrow()
        )
        keys, suffixes, depths = (
            np.append(0, column)
            for column in frequent.sort_by("probe_depths").columns[:3]
        )
        head = Head(keys, pd.Index(keys).get_indexer(suffixes), depths)
        return cls(
            tree, tokens, train_tokens, buckets, spark.sparkContext.broadcast(head)
        )

    @property
    def waves(self) -> int:
        return _SHUFFLE_PASSES if self.tokens > _LEAST_WAVE_TOKENS else 1

    def is_in(self, wave: int) -> Column:
        return F.pmod(F.xxhash64("sender"), F.lit(self.waves)) == wave

    @property
    def min_count(self) -> int:
        return max(_MIN_COUNT, ceil(self.tree.min_share * self.train_tokens))

    @property
    def _whole(self) -> str:
        """An integer dtype wide enough for every count and word id. Each bucket assigns at most one id per two tokens."""
        return "<i4" if self.tokens + self.buckets.count < 2**31 else "<i8"

    @property
    def counts(self) -> Layout:
        stat_dtypes = dict.fromkeys(CONTEXT_STATS, "<f8")
        return Layout(
            "bucket",
            "sender",
            seen=self._whole,
            number=self._whole,
            context="<i8",
            **stat_dtypes,
        )

    @property
    def numbered(self) -> Layout:
        return Layout(
            "sender",
            **_SUM_DTYPES,
            words=self._whole,
            contexts=self._context,
            counts=self._whole,
        )

    @property
    def _context(self) -> np.dtype:
        return np.min_scalar_type(len(self.head.value.keys))

    @property
    def _earlier(self) -> list[str]:
        return [f"earlier_{distance}" for distance in range(1, self.tree.depth + 1)]

    @property
    def _tokens(self) -> Layout:
        int_dtypes = dict.fromkeys(["word", "count", *self._earlier], self._whole)
        return Layout(
            "bucket",
            "sender",
            text="<i4",
            trains="?",
            context=self._context,
            **int_dtypes,
        )

    def report(self, blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each block's training counts (``seen``) for every word that follows a head context."""
        for block in _TOKENIZED_LAYOUT.each(blocks):
            ngrams = self.head.value.sequences(
                block["lengths"], block["words"], block["hashes"]
            )
            is_train, hashes = (
                np.repeat(block["trains"], block["lengths"]),
                block["hashes"][ngrams.words],
            )
            counts = sum(
                np.bincount(ids[is_train[positions]], minlength=len(hashes))
                for positions, ids in ngrams.uses
            )
            columns = {"hash": hashes, "context": ngrams.contexts, "seen": counts}
            yield self.buckets.packets(_REPORT_LAYOUT, block["sender"], hashes, columns)

    def add_up(self, packets: pa.Table) -> Iterator[pa.RecordBatch]:
        """Emit total counts and frequent-word ids for each sender, followed by statistics for the head contexts."""
        head = self.head.value
        partials = _REPORT_LAYOUT.joined(packets)
        bucket = packets["bucket"][0].as_py()
        words = pd.factorize(partials["hash"])[0]
        head_size = len(head.keys)
        pair_ids, pairs = pd.factorize(words * head_size + partials["context"])
        counts = np.bincount(pair_ids, partials["seen"])
        contexts = pairs % head_size
        frequent_words = np.flatnonzero((contexts == ROOT) & (counts >= self.min_count))
        word_ids = np.zeros(len(pairs), np.int64)
        word_ids[frequent_words] = (
            np.arange(len(frequent_words)) * self.buckets.count + bucket + 1
        )
        yield self.counts.answers(
            packets,
            _REPORT_LAYOUT.sizes(packets, "hash"),
            seen=counts[pair_ids],
            number=word_ids[pair_ids],
        )

        frequent = np.flatnonzero(
            counts >= np.where(contexts == ROOT, 1, self.min_count)
        )
        context_ids = contexts[frequent]
        suffixes = pd.Index(pairs).get_indexer(
            pairs[frequent] - context_ids + head.suffixes[context_ids]
        )
        stats = compute_context_stats(
            context_ids,
            smooth_counts(counts[frequent], context_ids),
            smooth_counts(counts[suffixes], contexts[suffixes]),
            head_size,
        )
        stats["count"] = np.bincount(contexts, counts, head_size)
        observed = np.flatnonzero(stats["count"])
        yield self.counts.row(
            bucket=bucket,
            sender=_HEAD,
            context=observed,
            **{name: values[observed] for name, values in stats.items()},
        )

    def tested(self, head_stats: DataFrame) -> "_Run":
        """Return a copy of this run with the divergence test applied to the head contexts."""
        stats_df = self.buckets.unpack(
            head_stats, Layout(context="<i8", **dict.fromkeys(CONTEXT_STATS, "<f8"))
        )
        totals = stats_df.groupBy("context").sum(*CONTEXT_STATS).toArrow()
        stats = np.zeros((len(CONTEXT_STATS), len(self.head.value.keys)))
        stats[:, totals["context"].to_numpy()] = totals.columns[1:]
        head = self.head.value.tested(
            dict(zip(CONTEXT_STATS, stats)), self.tree.min_divergence
        )
        return replace(self, head=head_stats.sparkSession.sparkContext.broadcast(head))

    def number(self, blocks: pa.Table, responses: pa.Table) -> Iterator[pa.RecordBatch]:
        """Score a block with the head, and assign each position its word id and longest head context."""
        head = self.head.value
        for block in _TOKENIZED_LAYOUT.each([blocks]):
            ngrams = head.sequences(block["lengths"], block["words"], block["hashes"])
            received = self.buckets.received(
                self.counts, responses, block["hashes"][ngrams.words], "seen", "number"
            )
            (counts, word_ids), text_indices = received, lengths_to_parent_indices(
                block["lengths"]
            )
            smoothed = smooth_counts(counts, ngrams.contexts)
            frequent = np.flatnonzero(counts >= self.min_count)
            gains = head.verdicts.gains(
                ngrams.contexts,
                frequent,
                smoothed[frequent],
                smoothed[ngrams.suffixes[frequent]],
            )
            longest_ngrams = block["words"].astype(np.int64)
            for positions, ngram_ids in ngrams.uses[1:]:
                longest_ngrams[positions] = ngram_ids

            sum_by_text = partial(np.bincount, minlength=len(block["lengths"]))
            starts = lengths_to_offsets(block["lengths"] - 1)
            for name, values in {
                "known": np.sign(counts),
                "log_counts": np.log10(counts + 1.0),
            }.items():
                block[name] = np.add.reduceat(values[ngrams.uses[0][1]], starts[:-1])
            positions, ngram_ids = (
                np.concatenate(arrays)[len(arrays[0]) :] for arrays in zip(*ngrams.uses)
            )
            prunable = np.flatnonzero(
                ~head.verdicts.diverges[ngrams.contexts][ngram_ids]
            )
            pairs = (
                text_indices[positions[prunable]] * len(head.keys)
                + ngrams.contexts[ngram_ids[prunable]]
            )
            pair_ids, block["doubted"] = pd.factorize(pairs)
            block["doubted_gains"] = np.bincount(pair_ids, gains[ngram_ids[prunable]])
            block |= {
                "gains": sum_by_text(text_indices[positions], gains[ngram_ids]),
                "words": word_ids[block["words"]],
            }
            yield self.numbered.row(
                contexts=ngrams.contexts[longest_ngrams],
                counts=counts[longest_ngrams],
                **block,
            )

    def subtree_gains(self, blocks: DataFrame, wave: int) -> DataFrame:
        """Return each block's per-text gains from one wave of subtrees, and the head contexts ``needed`` by them."""
        tokens = self.buckets.scatter(
            blocks, partial(self.send_tokens, wave=wave), self._tokens
        )
        return self.buckets.gather(
            "sender",
            self.buckets.gather("bucket", tokens, self.grow, _GAIN_LAYOUT),
            _merge_sender_packets,
            _GAIN_LAYOUT,
        )

    def send_tokens(
        self, blocks: Iterator[pa.RecordBatch], wave: int
    ) -> Iterator[pa.RecordBatch]:
        for block in self.numbered.each(blocks):
            words = block["words"]
            depths = self.head.value.depths.astype(np.int16)[block["contexts"]]
            remaining_depths = (
                np.minimum(positions_in_text(block["lengths"]), self.tree.depth).astype(
                    np.int16
                )
                - depths
            )
            preceding_words = words.take(
                np.arange(len(words)) - depths - 1, mode="clip"
            )
            positions = np.flatnonzero((remaining_depths > 0) & (preceding_words > 0))
            subtree_keys = extend_context(
                block["contexts"][positions].astype(np.int64),
                preceding_words[positions].astype(np.int64),
            )
            order, buckets, sizes = self.buckets.dealt(subtree_keys, wave, self.waves)
            positions = positions[order]
            text_indices = lengths_to_parent_indices(block["lengths"])[positions]
            context_starts = positions - depths[positions]
            remaining_depths = remaining_depths[positions]
            columns = {
                "text": text_indices,
                "trains": block["trains"][text_indices],
                "context": block["contexts"][positions],
            }
            columns |= {"word": words[positions], "count": block["counts"][positions]}
            for distance, name in enumerate(self._earlier, start=1):
                columns[name] = words.take(context_starts - distance, mode="clip") * (
                    remaining_depths >= distance
                )
            yield self._tokens.rows(
                sizes, bucket=buckets, sender=block["sender"], **columns
            )

    def grow(self, packets: pa.Table) -> Iterator[pa.RecordBatch]:
        tokens = self._tokens.joined(packets)
        packet_offsets = lengths_to_offsets(self._tokens.sizes(packets, "text"))
        preceding_words = [tokens[name] for name in self._earlier]
        gains, required = grow_subtrees(
            tokens,
            preceding_words,
            self.head.value,
            self.min_count,
            self.tree.min_divergence,
        )
        is_text_start = np.diff(tokens["text"], prepend=-1) != 0
        is_text_start[packet_offsets[:-1]] = True
        starts = np.flatnonzero(is_text_start)
        text_gains = {
            "text": tokens["text"][starts],
            "gain": np.add.reduceat(gains, starts),
        }
        yield _GAIN_LAYOUT.answers(
            packets, np.diff(starts.searchsorted(packet_offsets)), **text_gains
        )
        yield _GAIN_LAYOUT.row(
            bucket=0,
            sender=_HEAD,
            needed=required[~self.head.value.verdicts.diverges[required]],
        )

    def scores(self, blocks: DataFrame, gains: DataFrame) -> DataFrame:
        """Add the subtree gains to each text and subtract the gains of pruned head contexts."""
        required = self.buckets.unpack(
            gains.where(F.col("sender") == _HEAD), Layout(needed="<i4")
        ).toArrow()["needed"]
        is_pruned = blocks.sparkSession.sparkContext.broadcast(
            ~self.head.value.retained(required.to_numpy())
        )
        layout = Layout("sender", **_SUM_DTYPES)

        def finalize_scores(block_sums: pa.Table, block_gains: pa.Table) -> pa.Table:
            (block,), text_gains = layout.each([block_sums]), _GAIN_LAYOUT.joined(
                block_gains
            )
            text_indices, contexts = np.divmod(block["doubted"], len(is_pruned.value))
            adjustments = np.append(
                text_gains["gain"], -block["doubted_gains"] * is_pruned.value[contexts]
            )
            columns = {
                "doc_id": pa.array(block["doc_ids"], mask=block["unnamed"]),
                "n_tokens": block["lengths"] - 1,
                "n_known": block["known"].astype(np.int64),
                "log_counts": block["log_counts"],
                "gain": block["gains"]
                + np.bincount(
                    np.append(text_gains["text"], text_indices),
                    adjustments,
                    len(block["gains"]),
                ),
            }
            return pa.table(columns).filter(block["scored"])

        gains_by_block = gains.where(F.col("sender") != _HEAD).groupBy("sender")
        return (
            blocks.select(*layout.names)
            .groupBy("sender")
            .cogroup(gains_by_block)
            .applyInArrow(finalize_scores, _SCORE_SCHEMA)
        )


def _merge_sender_packets(packets: pa.Table) -> Iterator[pa.RecordBatch]:
    """Merge one sender's packets from all buckets into a single row."""
    columns = _GAIN_LAYOUT.joined(packets)
    gains = np.bincount(columns["text"], columns["gain"])
    sender = packets["sender"][0].as_py()
    yield _GAIN_LAYOUT.row(
        bucket=0,
        sender=sender,
        text=np.arange(len(gains)),
        gain=gains,
        needed=np.unique(columns["needed"]),
    )
