"""Resolve key conflicts between batches in order, within a task. This module imports nothing else from the package."""

from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa

_BATCHES_PER_CHUNK = 10_000


class Claim(NamedTuple):
    """A batch's claim on a key. ``is_last`` is true if no later batch claims that key."""

    dispute: int
    batch: int
    key: bytes
    is_last: bool


def accept_in_turn(
    parts: Iterator[pa.RecordBatch], max_held: int
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`accepted_batches` to each conflict group (``dispute``).

    Expects :class:`Claim` rows sorted by ``dispute`` and ``batch``.
    """
    claims = chain.from_iterable(
        map(Claim, *record_batch.to_pydict().values()) for record_batch in parts
    )
    accepted_by_group = (
        accepted_batches(group, max_held)
        for _, group in groupby(claims, attrgetter("dispute"))
    )
    for batch_ids in batched(
        chain.from_iterable(accepted_by_group), _BATCHES_PER_CHUNK
    ):
        yield pa.record_batch({"batch": pa.array(batch_ids, pa.int64())})


def accepted_batches(claims: Iterable[Claim], max_held: int) -> Iterator[int]:
    """Yield the ids of the batches that share no key with an earlier accepted batch.

    A key is released after its last claim, so a conflict chain of any length keeps few keys in memory at a time.
    Stops after yielding the first accepted batch that would push the number of held keys above ``max_held``.
    """
    held_keys: set[bytes] = set()
    for batch_id, batch_claims in groupby(claims, attrgetter("batch")):
        has_conflict = False
        within_limit = True
        pending_keys = []
        for claim in batch_claims:
            has_conflict |= claim.key in held_keys
            if claim.is_last:
                held_keys.discard(claim.key)
            elif len(held_keys) + len(pending_keys) < max_held:
                pending_keys.append(claim.key)
            else:
                within_limit = False
        if not has_conflict:
            yield batch_id
            if not within_limit:
                return
            held_keys.update(pending_keys)
