"""Runs of words that repeat with a fixed period, as in "la la la la" or a list pasted over and over.

A run is a stretch of words that equals itself shifted by its period and can't
be extended. In a suffix order, the start of a run and the place one period
later share all of the run but its first period, and no other suffix that
shares as much starts between them. So classes of suffixes are united by
decreasing length of their common prefixes, as Kruskal's algorithm unites trees
by weight: whenever two places become neighbours in a united class and are no
further apart than their common prefix is long, they lie one period apart.

Only documents in which some words recur in the same order are examined that way:
a run can't be without such words, and most documents have none.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.session import ship_package

BLOCK_BYTES = 1 << 21  # texts examined together
FEW = 64  # so many places are put into an ordered set one by one


class Run(NamedTuple):
    start: int
    length: int
    period: int


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all suffixes in lexical order, and the common prefix of each with the one before it.

    Ranks of windows of 1, 2, 4, ... words are made until all differ; the same
    ranks then measure the prefixes, from the widest window down.
    """
    n, width = len(words), 1
    ranks = [np.unique(words, return_inverse=True)[1]]
    while ranks[-1].max() < n - 1:
        following = np.zeros(n, np.int64)
        following[:-width] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + following, return_inverse=True)[1])
        width *= 2
    order = np.argsort(ranks[-1])
    a, b = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 2, -1, -1):
        rank = np.append(ranks[level], -1)
        same = (rank[a] == rank[b]) << level
        a += same
        b += same
    return order, a - order[:-1]


def repeated_runs(words: np.ndarray, least_length: int, least_periods: int) -> list[Run]:
    """All runs of ``words`` (numbers), by start and then period."""
    if len(words) < 2:
        return []
    order, prefixes = suffix_order(words)
    needed = least_prefix(least_length, least_periods)
    edges = np.flatnonzero(prefixes >= needed)
    edges = edges[np.argsort(-prefixes[edges], kind="stable")]
    places: dict[int, list[int]] = {}  # the class of each place, in ascending order
    runs = []

    def neighbours(i: int, j: int, shared: int) -> None:
        period = j - i
        if period + shared >= max(least_length, least_periods * period) and (i == 0 or words[i - 1] != words[j - 1]):
            runs.append(Run(i, period + shared, period))

    for shared, i, j in zip(prefixes[edges].tolist(), order[edges].tolist(), order[edges + 1].tolist()):
        large, small = places.setdefault(i, [i]), places.setdefault(j, [j])
        if len(large) < len(small):
            large, small = small, large
        last = -1
        for k, place in enumerate(small):
            at = bisect_left(large, place)
            if at and large[at - 1] > last:
                neighbours(large[at - 1], place, shared)
            if at < len(large) and (k + 1 == len(small) or large[at] < small[k + 1]):
                neighbours(place, large[at], shared)
            places[place], last = large, place
        if len(small) < FEW:
            for place in small:
                insort(large, place)
        else:
            large += small
            large.sort()
    return sorted(runs, key=lambda run: (run.start, run.period))


def least_prefix(least_length: int, least_periods: int) -> int:
    """Words that the start of any run shares with the place one period later."""
    return min(max(least_length, least_periods * period) - period for period in range(1, least_length + 1))


def with_recurring_words(words: np.ndarray, ends: np.ndarray, width: int) -> set[int]:
    """The documents, numbered in ``ends`` order, in which some ``width`` words recur; by a hash, so perhaps a few more."""
    if len(words) <= width:
        return set()
    document = np.searchsorted(ends, np.arange(len(words) - width + 1), side="right")
    hashes = np.zeros(len(document), np.uint64)
    for k in range(width):
        hashes = (hashes + words[k : k + len(document)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    inside = np.arange(len(document)) + width <= ends[document]
    marked = np.sort((document.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24))[inside])
    return set((marked[1:][marked[1:] == marked[:-1]] >> np.uint64(40)).tolist())


def examine(texts: list[bytes], least_length: int, least_periods: int) -> Iterator[tuple[int, list[Run], bytes]]:
    """Number of words, runs, and the text with each run cut to its first period, for each text."""
    split = [text.split() for text in texts]  # at ASCII white space
    numbers: dict[bytes, int] = {}
    ends = np.cumsum([len(words) for words in split])
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for text in split for w in text), np.int64, ends[-1])
    recurring = with_recurring_words(words, ends, least_prefix(least_length, least_periods))
    for k, own in enumerate(split):
        runs = repeated_runs(words[ends[k] - len(own) : ends[k]], least_length, least_periods) if k in recurring else []
        if runs:
            kept = np.ones(len(own), bool)
            for run in runs:
                kept[run.start + run.period : run.start + run.length] = False
            yield len(own), runs, b" ".join(compress(own, kept.tolist()))
        else:
            yield len(own), runs, b" ".join(own)


def blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``BLOCK_BYTES``."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_runs(
    docs: DataFrame, least_length: int = 6, least_periods: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id_column``, ``n_words``, ``runs`` and ``collapsed`` of every row's whole text.

    Words are what ASCII white space separates, numbered from 0. ``runs`` holds
    every stretch with smallest period p that no neighbouring word extends and
    that has at least ``least_length`` and ``least_periods`` * p words, as
    (start, length, period) by start and period. ``collapsed`` is the text
    without the words of each run after its first period, joined by single
    spaces. One output row per input row: a null or blank text has no words, no
    runs and an empty collapsed text, repeated rows and null ids are kept, and
    other columns are ignored.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    run = pa.struct([(name, pa.int64()) for name in Run._fields])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in blocks(batch.column("text").to_pylist()):
                sizes, runs, collapsed = zip(*examine(block, least_length, least_periods))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(at, len(block)),
                        pa.array(sizes, pa.int64()),
                        pa.array([[r._asdict() for r in found] for found in runs], pa.list_(run)),
                        pa.array(collapsed, pa.binary()),
                    ],
                    ["id", "n_words", "runs", "collapsed"],
                )
                at += len(block)

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed binary"
    found = rows.mapInArrow(find, schema).withColumn("collapsed", F.col("collapsed").cast("string"))
    return found.withColumnRenamed("id", id_column)
