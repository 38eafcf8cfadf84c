"""Values passed from every member to those they list, again and again.

Members are dealt to parts by a hash of their id. A part keeps who lists its
members and where its own members' values are needed, both as arrays of
positions, so that a step moves only the values: one byte for each member and
each part in which they list someone. What rounding to a byte leaves over is
kept and sent in a later step, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.session import ship_package

ENTRIES = 1_000_000  # list entries in a part, on average

# A value is a sign and one of 127 sizes, eight to each halving, below the largest value; 0 is nothing.
LEVELS = np.zeros(256)
LEVELS[1:128] = 2.0 ** (np.arange(-126, 1) / 8)
LEVELS[:128:-1] = -LEVELS[1:128]


class Part(NamedTuple):
    """Members of one part, and their places in lists."""

    ids: np.ndarray
    lists: np.ndarray  # how many others each member lists
    needed: dict[int, np.ndarray]  # for each part, the members who list someone there
    giver: np.ndarray  # for each entry that names a member here: which of the values sent here counts
    taker: np.ndarray  # and for whom


class Asked(NamedTuple):
    """Members whose values another part needs, and how many they list there."""

    part: int
    users: np.ndarray
    counts: np.ndarray


class Sent(NamedTuple):
    """Rounded values from one part to another."""

    part: int
    top: float
    codes: np.ndarray


def rounded(values: np.ndarray) -> tuple[float, np.ndarray]:
    """The largest size of ``values``, and for each value its place in ``LEVELS``."""
    sizes = np.abs(values)
    top = float(sizes.max(initial=0.0))
    places = np.full(len(values), -1.0)
    np.log2(sizes / (top or 1.0), out=places, where=sizes > top * LEVELS[1])
    places = np.where(sizes > top * LEVELS[1], 127 + np.rint(8 * places), 0)
    return top, (np.sign(values) * places).astype(np.int8)


def part_of(ids: np.ndarray, parts: int) -> np.ndarray:
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def _deal(batches: Iterable[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Entries as pairs of ids, packed for the part of the listed member; every member also lists themselves."""
    for batch in batches:
        owners, lists = batch.column(0).to_numpy(), batch.column(1)
        friends, users = lists.flatten(), owners[pc.list_parent_indices(lists).to_numpy()]
        known = friends.is_valid().to_numpy(zero_copy_only=False)
        pairs = np.stack([np.append(users[known], owners), np.append(friends.drop_null().to_numpy(), owners)])
        to = part_of(pairs[1], parts)
        order = np.argsort(to, kind="stable")
        found, starts = np.unique(to[order], return_index=True)
        packed = [piece.tobytes() for piece in np.split(pairs[:, order], starts[1:], axis=1)] if len(found) else []
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(packed, pa.binary())], ["part", "pairs"])


def _gather(items: Iterable, parts: int) -> Iterator:
    """A part without its members' own lists, and what it asks of each part."""
    dealt = list(items)
    if not dealt:
        return
    users, friends = np.concatenate([np.frombuffer(pairs, np.int64).reshape(2, -1) for _, pairs in dealt], axis=1)
    ids = np.unique(friends)
    users, friends = users[users != friends], friends[users != friends]
    order = np.lexsort((friends, users, part_of(users, parts)))
    users, friends = users[order], friends[order]
    new_user = np.diff(users, prepend=users[:1] - 1) != 0
    once = new_user | (np.diff(friends, prepend=friends[:1] - 1) != 0)
    users, friends, new_user = users[once], friends[once], new_user[once]
    starts = np.flatnonzero(new_user)
    givers, counts = users[starts], np.diff(starts, append=len(users))
    found, bounds = np.unique(part_of(givers, parts), return_index=True)
    asked = zip(found.tolist(), np.split(givers, bounds[1:]), np.split(counts.astype(np.int32), bounds[1:]))
    taker = np.searchsorted(ids, friends).astype(np.int32)
    giver = (np.cumsum(new_user) - 1).astype(np.int32)
    yield dealt[0][0], (Part(ids, np.zeros(len(ids)), {}, giver, taker), list(asked))


def _ask(item: tuple) -> list:
    part, (_, asked) = item
    return [(other, Asked(part, users, counts)) for other, users, counts in asked]


def _complete(items: Iterable) -> Iterator:
    """A part with its members' lists, from what the others ask."""
    key, own, asked = None, None, []
    for key, value in items:
        if isinstance(value, Asked):
            asked.append(value)
        else:
            own = value[0]
    if own is not None:
        needed = {a.part: np.searchsorted(own.ids, a.users).astype(np.int32) for a in asked}
        lists = np.zeros(len(own.ids))
        for a in asked:
            lists[needed[a.part]] += a.counts
        yield key, own._replace(lists=lists, needed=needed)


def in_parts(adj: DataFrame) -> RDD:
    """``part, Part`` for all members of ``user_id, friends``; each part is one partition."""
    ship_package(adj.sparkSession)
    entries = adj.agg(F.sum(F.greatest(F.size("friends"), F.lit(0)))).first()[0] or 0
    parts = entries // ENTRIES + 1
    dealt = adj.where("user_id IS NOT NULL").select("user_id", "friends").mapInArrow(partial(_deal, parts=parts), "part bigint, pairs binary")
    gathered = dealt.rdd.map(tuple).partitionBy(parts, int).mapPartitions(partial(_gather, parts=parts), True).persist()
    return gathered.union(gathered.flatMap(_ask).partitionBy(parts, int)).mapPartitions(_complete, True).persist()


class Influence(NamedTuple):
    """Influences in a part after a step, and what is to be passed on in the next."""

    influence: np.ndarray
    left: np.ndarray  # change that isn't passed on yet
    change: float
    spread: float  # influence that goes to everyone alike: of those who list nobody, and what is left
    top: float
    codes: dict[int, np.ndarray]  # rounded values for each part that needs some


def _ready(part: Part, influence: np.ndarray, change: np.ndarray) -> Influence:
    lists = part.lists > 0
    top, codes = rounded(np.divide(change, part.lists, out=np.zeros(len(change)), where=lists))
    left = np.where(lists, change - LEVELS[codes] * top * part.lists, 0.0)
    spread = float(influence[~lists].sum() + left.sum())
    return Influence(influence, left, float(np.abs(change).sum()), spread, top, {other: codes[places] for other, places in part.needed.items()})


def even_influence(part: Part, members: int) -> Influence:
    """Everyone has the same influence, and has passed on nothing yet."""
    even = np.full(len(part.ids), 1 / members)
    return _ready(part, even, even)


def _send(item: tuple) -> list:
    key, now = item
    return [(other, Sent(key, now.top, codes)) for other, codes in now.codes.items()]


def _take(items: Iterable, follow: float, spread_each: float) -> Iterator:
    """Influences after the values sent here have come in."""
    key, part, now, sent = None, None, None, []
    for key, value in items:
        if isinstance(value, Sent):
            sent.append(value)
        elif isinstance(value, Part):
            part = value
        else:
            now = value
    if part is not None:
        given = np.concatenate([np.zeros(0), *(LEVELS[s.codes] * s.top for s in sorted(sent, key=lambda s: s.part))])
        change = follow * (spread_each + np.bincount(part.taker, given[part.giver], len(part.ids)))
        yield key, _ready(part, now.influence + change, now.left + change)


def passed_on(parts: RDD, now: RDD, follow: float, spread_each: float) -> RDD:
    """``part, Influence`` after one more step; ``spread_each`` is the change of what everyone gets alike."""
    sent = now.flatMap(_send).partitionBy(parts.getNumPartitions(), int)
    return parts.union(now).union(sent).mapPartitions(partial(_take, follow=follow, spread_each=spread_each), True)


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``user_id, influence`` rows from packed arrays."""
    for batch in batches:
        for ids, values in zip(*(column.to_pylist() for column in batch.columns)):
            columns = [pa.array(np.frombuffer(ids, np.int64)), pa.array(np.frombuffer(values, np.float64))]
            yield pa.RecordBatch.from_arrays(columns, ["user_id", "influence"])
