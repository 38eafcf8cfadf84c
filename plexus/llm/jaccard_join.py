"""Join of texts whose sets of five-word shingles have a high Jaccard similarity.

Candidates come from a MinHash LSH forest. Every distinct text has a signature,
cut into one label per tree; in each tree, texts sorted by label form a prefix
trie. Texts are candidates when they share a prefix in some tree. The prefix
starts at full length and is shortened until pairs at the threshold meet with
the target probability. Inside a shared prefix, signatures are compared, which
groups the candidates; only a spanning forest leaves a task, never all pairs.

The texts of every group are then compared exactly. Exact copies count as one
text with a weight. Groups larger than a block are compared block by block, so
that no task holds more than two blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.llm.components import connected_components, local_components
from plexus.llm.worker import worker_tool
from plexus.session import ship_package, work_dir

SHINGLE_WORDS = 5
TREES = 16
LABEL = 6  # signature values in a label
RECALL = 0.999
PREFIX_ROWS = 20_000
BLOCK_ROWS = 2_048
BLOCK_SHINGLES = 2_000_000
STRIP = 128  # rows of a table of links that are looked at together
PIECE = 1 << 20


class Shingler:
    """Hashes of all runs of so many words, by differences of one running sum over the bytes."""

    def __init__(self, words: int = SHINGLE_WORDS, values: int = TREES * LABEL, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        odd = lambda n: draw.integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)
        self.words, self.letters, self.factors, self.mixer = words, odd(256), odd(values), odd(1)[0]
        base = int(odd(1)[0])
        self.powers = np.cumprod(np.r_[np.uint64(1), np.full(PIECE, base, np.uint64)])
        self.inverse = np.cumprod(np.r_[np.uint64(1), np.full(PIECE, pow(base, -1, 1 << 64), np.uint64)])

    def piece(self, raw: np.ndarray) -> np.ndarray:
        ends = np.r_[np.flatnonzero(raw == 32), len(raw)]
        starts = np.r_[0, ends[:-1] + 1]
        run = min(self.words, len(ends)) - 1
        starts, ends = starts[: len(starts) - run], ends[run:]
        sums = np.r_[np.uint64(0), np.cumsum(self.letters[raw] * self.powers[: len(raw)])]
        found = (sums[ends] - sums[starts]) * self.inverse[starts]
        return (found ^ (found >> np.uint64(31))) * self.mixer

    def shingles(self, text: str) -> np.ndarray:
        """Distinct shingle hashes, sorted. A text of fewer words is one shingle."""
        words = text.split()
        raw = " ".join(words).encode("utf-8", "replace")
        if len(raw) < PIECE:
            return np.unique(self.piece(np.frombuffer(raw, np.uint8)))
        parts, step = [], PIECE // 64
        for i in range(0, max(1, len(words) - self.words + 1), step):
            part = " ".join(words[i : i + step + self.words - 1]).encode("utf-8", "replace")
            if len(part) < PIECE:
                parts.append(self.piece(np.frombuffer(part, np.uint8)))
            else:  # very long words: hash each run by itself
                runs = (" ".join(words[j : j + self.words]) for j in range(i, min(i + step, max(1, len(words) - self.words + 1))))
                parts.append(np.array([int.from_bytes(hashlib.blake2b(r.encode("utf-8", "replace"), digest_size=8).digest()) for r in runs], np.uint64))
        return np.unique(np.concatenate(parts))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """For each factor, 16 bits of the least product with a shingle."""
        least = np.full(len(self.factors), np.iinfo(np.uint64).max)
        for i in range(0, len(shingles), 1024):
            np.minimum(least, (shingles[i : i + 1024, None] * self.factors).min(0), out=least)
        return (least * self.mixer >> np.uint64(48)).astype(np.uint16)


def shingler() -> Shingler:
    return worker_tool(Shingler)


def key_of(text: str) -> bytes:
    """Equal for texts of the same words."""
    return hashlib.blake2b(" ".join(text.split()).encode("utf-8", "replace"), digest_size=16).digest()


def prefix_length(similarity: float, recall: float, trees: int = TREES, longest: int = LABEL) -> int:
    """The longest prefix with which a pair of that similarity meets in some tree with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def signature_groups(signatures: np.ndarray, starts: np.ndarray, least: float) -> np.ndarray:
    """For each row the first row it is joined to by estimated similarities, inside the groups that begin at ``starts``.

    Neighbours in trie order are compared first, for all groups at once. What is
    still apart in a group is compared row by row with the rest of the group.
    """
    n = len(signatures)
    alike = (signatures[1:] == signatures[:-1]).mean(1) >= least if n > 1 else np.empty(0, bool)
    alike[starts[1:] - 1] = False
    root = np.maximum.accumulate(np.where(np.r_[True, ~alike], np.arange(n), 0))
    ends = np.r_[starts[1:], n]
    for start, end in zip(starts, ends):
        if root[end - 1] == start:
            continue
        left = np.arange(start, end)
        while len(left):
            first, waiting = left[0], [left[0]]
            left = left[1:]
            while waiting and len(left):
                close = (signatures[left] == signatures[waiting.pop()]).mean(1) >= least
                waiting += left[close].tolist()
                root[left[close]] = first
                left = left[~close]
            root[first] = first
    return root


def link_strips(sets: list[np.ndarray], least: float, split: int | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Which of ``sets`` have a Jaccard similarity of ``least``: a first row and a table of so many rows by all columns at a time.

    Columns are all sets, and a pair is marked once, with its later set as the
    column. With ``split``, rows are the sets before it and columns those from it on.
    """
    sizes = np.array([len(s) for s in sets])
    left, right = (slice(None), slice(None)) if split is None else (slice(split), slice(split, None))
    rows = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    columns = np.concatenate([np.searchsorted(values, s).astype(np.int32) for s in sets])
    del values
    shared = counts > 1
    rows, columns = rows[shared[columns]], (np.cumsum(shared, dtype=np.int32) - 1)[columns[shared[columns]]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    del order
    common = np.zeros((len(sizes[left]), len(sizes[right])), np.float32)
    width = max(64, (1 << 21) // len(sets))
    for low in range(0, int(shared.sum()), width):
        i, j = np.searchsorted(columns, (low, low + width))
        has = np.zeros((len(sets), min(width, int(shared.sum()) - low)), np.float32)
        has[rows[i:j], columns[i:j] - low] = 1
        common += has[left] @ has[right].T
    for i in range(0, len(common), STRIP):
        # common / (all - common) >= least, with a little room for rounding
        enough = common[i : i + STRIP].astype(float) * (1 + least) >= least * (sizes[left][i : i + STRIP, None] + sizes[right]) - 1e-6
        yield i, enough if split is not None else np.triu(enough, i + 1)


def link_counts(sets: list[np.ndarray], copies: np.ndarray, least: float, split: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each set the ``copies`` of those linked to it, and the first set that links lead to; links are never listed all at once."""
    links, root, offset = np.zeros(len(sets), np.int64), np.arange(len(sets)), split or 0
    for first, linked in link_strips(sets, least, split):
        links[first : first + len(linked)] += linked @ copies[offset:]
        links[offset:] += copies[first : first + len(linked)] @ linked
        a, b = np.nonzero(linked)
        root = local_components(len(sets), np.r_[a + first, np.arange(len(sets))], np.r_[b + offset, root])
    return links, root


def join_similar(
    docs: DataFrame,
    least: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    recall: float = RECALL,
    prefix_rows: int = PREFIX_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Links between texts whose five-word shingles have a Jaccard similarity of ``least``.

    One row per row of ``docs``: ``id_column``, ``text_id`` (the smallest id with
    the same words), ``n_links`` (other rows linked to it directly, copies
    included) and ``class_id`` (the smallest id that links lead to). Words are
    what white space separates. A text of fewer than five words is one shingle,
    so it links with equal ones only; null, empty and blank texts link with each
    other. Ids must be whole numbers; a row with a null id is left out.

    The texts of a prefix shared by more than ``prefix_rows`` are dealt into
    parts, and every two parts are grouped together, so that no pair is missed.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "shingles")
    ship_package(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = shingler()
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            signatures, sizes = [], []
            for text in texts:
                found = tool.shingles(text)
                signatures.append(tool.signature(found).tobytes())
                sizes.append(len(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(key_of, texts), pa.binary()), pa.array(signatures, pa.binary()), pa.array(sizes, pa.int64())],
                ["id", "text_key", "signature", "shingles"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(sign, f"id {kind}, text_key binary, signature binary, shingles long").write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    texts.groupBy("text_key").agg(
        F.min("id").alias("text_id"), F.count("*").alias("copies"), F.any_value("signature").alias("signature"), F.any_value("shingles").alias("shingles")
    ).write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")

    # Candidates: a small row per text and tree, with a hash of the tree and the prefix of its label.
    length, label = 2 * prefix_length(least, recall), 2 * LABEL
    prefixes = [F.xxhash64(F.lit(tree), F.substring("signature", tree * label + 1, length)) for tree in range(TREES)]
    in_trees = classes.select("text_id", F.posexplode(F.array(*prefixes)).alias("tree", "prefix"))
    shared = in_trees.groupBy("prefix").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / prefix_rows)
    met = (
        in_trees.join(shared, "prefix").withColumn("part", F.pmod(F.xxhash64("text_id", "tree"), parts))
        # With several parts, each meets every other one, and there its own texts meet too.
        .withColumn("other", F.explode(F.filter(F.sequence(F.lit(0).cast("long"), parts - 1), lambda i: (parts == 1) | (i != F.col("part")))))
        .select("tree", "prefix", "text_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    # An estimate from so many values is off by more than 4.5 deviations once in 100,000 pairs.
    close = least - 4.5 * (least * (1 - least) / (TREES * LABEL)) ** 0.5

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def joined(table: pa.Table) -> pa.RecordBatch:
            ids = table["text_id"].to_numpy()
            signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(ids), -1)
            roots = signature_groups(signatures, np.flatnonzero(boundaries(table)), close)
            apart = ids != ids[roots]
            return pa.RecordBatch.from_arrays([pa.array(ids[apart], pa.int64()), pa.array(ids[roots][apart], pa.int64())], ["a", "b"])

        def boundaries(table: pa.Table) -> np.ndarray:
            keys = table["bucket"].to_numpy()
            return np.r_[True, keys[1:] != keys[:-1]]

        for batch in batches:
            if not len(batch):
                continue
            # The last group of a batch may go on in the next one.
            table = pa.Table.from_batches([*held, batch])
            last = int(np.flatnonzero(boundaries(table))[-1])
            if last:
                yield joined(table.slice(0, last))
            held = table.slice(last).to_batches()
        if held:
            yield joined(pa.Table.from_batches(held))

    met = met.join(classes, "text_id").select(
        F.xxhash64("prefix", "low", "high").alias("bucket"),
        F.substring("signature", F.col("tree") * label + 1, F.lit(label)).alias("label"), "text_id", "signature",
    )
    pairs = met.repartition("bucket").sortWithinPartitions("bucket", "label").mapInArrow(group, "a long, b long")
    groups = connected_components(pairs)

    # Exact comparison of every group, in pairs of blocks.
    blocks = groups.join(classes, F.col("node") == F.col("text_id")).groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / block_rows), F.ceil(F.sum("shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    members = (
        groups.join(blocks, "component").join(classes, F.col("node") == F.col("text_id")).join(rows, F.col("node") == F.col("id"))
        .withColumn("block", F.pmod(F.xxhash64("text_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            "block", "text_id", "copies", "text_key", "text",
        )
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, high = int(group["low"].iloc[0]), int(group["high"].iloc[0])
        # Rows that repeat an id have the class of their own text only, and once.
        texts = group["text"].fillna("")
        group = group[texts.map(key_of) == group["text_key"]].drop_duplicates("text_id").sort_values(["block", "text_id"])
        split = int((group["block"] == low).sum()) if low < high else None
        ids, copies = group["text_id"].to_numpy(), group["copies"].to_numpy()
        links, first = link_counts([shingler().shingles(t or "") for t in group["text"]], copies, least, split)
        return pd.DataFrame({"text_id": ids, "links": links, "joins": ids[first]})

    members.groupBy("component", "low", "high").applyInPandas(compare, "text_id long, links long, joins long").write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links").where("links > 0")
    found = links.groupBy("text_id").agg(F.sum("links").alias("links"))
    joined = connected_components(links.select(F.col("text_id").alias("a"), F.col("joins").alias("b")))
    by_text = (
        classes.join(found, "text_id", "left").join(joined.withColumnRenamed("node", "text_id"), "text_id", "left")
        .select("text_key", "text_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "text_id").alias("class_id"))
    )
    return texts.select("id", "text_key").join(by_text, "text_key").select(F.col("id").alias(id_column), "text_id", "n_links", "class_id")
