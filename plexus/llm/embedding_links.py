"""Near-duplicate embeddings through navigable small-world graphs.

Distinct vectors are dealt into shards, and each shard gets a hierarchical
navigable small-world graph. Every vector then queries every shard. A query
walks the graph with a beam of the best vectors seen; a beam that is full of
links is widened, and so are all beams of a shard until an audit finds enough
of the links of a sample, among them one made for each sampled vector at the
least similarity. Found pairs are verified in double precision, and components
are the union of all links.

Exact copies share one vector in the graphs. A task counts the links of a batch
of queries at a time and keeps a spanning forest of them, never all pairs. What
a task holds is bounded by the sizes of a shard and a block of queries.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plexus.llm.components import connected_components, local_components
from plexus.session import ship_package, work_dir

LINKS = 16  # neighbours that a vector chooses; it keeps up to twice as many
LEVEL_SHARE = 16  # each level has one in so many vectors of the level below
SHARD_ROWS = 100_000
LEAST_SHARDS = 4
BLOCK_ROWS = 8192
FEW_BLOCKS = 8  # up to so many blocks of queries are small; more only come with full ones
FULL_BLOCK_ROWS = 65_536
PIECE_BYTES = 4 << 20  # a graph travels in rows of this size
BATCH = 256
SEEN = 1 << 25  # marks of vectors seen by a batch of queries
AUDITED = 512
RECALL = 0.98


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors, searched in batches."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray]) -> None:
        self.vectors = vectors
        self.levels = levels  # neighbours by vector, -1 for none; level 0 first
        self.top = np.arange(min(len(vectors), 64))  # where every search starts; on all levels

    @classmethod
    def build(cls, vectors: np.ndarray, beam: int = 48) -> SmallWorld:
        """Vectors must come in random order: the first ones form the upper levels."""
        n, height = len(vectors), 0
        while n // LEVEL_SHARE**height > 1024:
            height += 1
        graph = cls(vectors, [])
        for level in range(height, -1, -1):
            size = n // LEVEL_SHARE**level
            graph.levels.insert(0, np.full((size, 2 * LINKS), -1, np.int32))
            done = 0
            while done < size:
                # Batches double with the graph; inside a batch all pairs are compared.
                new = np.arange(done, min(size, done + min(512, max(64, done))))
                near = vectors[new] @ vectors[new].T
                np.fill_diagonal(near, -2)
                mates = np.argsort(-near, axis=1)[:, : min(beam // 2, len(new))]
                ids, sims = new[mates], np.take_along_axis(near, mates, 1)
                if done:
                    found, found_sims = graph.search(vectors[new], beam, limit=done)
                    ids, sims = np.hstack([ids, found]), np.hstack([sims, found_sims])
                graph.link(new, *graph.diverse(ids, sims, LINKS))
                done = new[-1] + 1
        return graph

    def diverse(self, ids: np.ndarray, sims: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """``most`` of each row's candidates: first those nearer to the row's vector than to one already chosen, then the nearest."""
        order = np.argsort(-sims, axis=1)
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        points = self.vectors[ids]
        between = points @ points.transpose(0, 2, 1)
        chosen = np.zeros(ids.shape, bool)
        for i in range(ids.shape[1]):
            closest = np.where(chosen, between[:, i], -2).max(1)
            chosen[:, i] = (ids[:, i] >= 0) & (sims[:, i] > -2) & (closest < sims[:, i]) & (chosen.sum(1) < most)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :most]
        return np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)

    def link(self, new: np.ndarray, ids: np.ndarray, sims: np.ndarray) -> None:
        """Link ``new`` to ``ids`` in both directions on the lowest level; full lists keep diverse neighbours."""
        table = self.levels[0]
        table[new, : ids.shape[1]] = ids
        rows, cols = np.nonzero(ids >= 0)
        to, back = ids[rows, cols], new[rows]
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        heads, first, counts = np.unique(to, return_index=True, return_counts=True)
        for i in range(0, len(heads), 2048):
            h, c = heads[i : i + 2048], counts[i : i + 2048]
            extra = np.full((len(h), c.max()), -1, np.int64)
            r = np.repeat(np.arange(len(h)), c)
            at = np.arange(c.sum())
            extra[r, at - np.repeat(np.cumsum(c) - c, c)] = back[first[i] + at]
            extra[(extra[:, :, None] == table[h][:, None, :]).any(2)] = -1
            both = np.hstack([table[h], extra])
            order = np.argsort(both < 0, axis=1, kind="stable")
            both = np.take_along_axis(both, order, 1)
            full = (both >= 0).sum(1) > table.shape[1]
            table[h[~full]] = both[~full][:, : table.shape[1]]
            if full.any():
                sims_full = np.einsum("nd,nkd->nk", self.vectors[h[full]], self.vectors[both[full]])
                kept, _ = self.diverse(both[full], np.where(both[full] >= 0, sims_full, -2), table.shape[1])
                table[h[full]] = kept

    def search(self, queries: np.ndarray, beam: int, limit: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` vectors found for each query, best first, and their similarities (-2 for none).

        ``limit``: the lowest level has links among so many first vectors only.
        """
        top = self.top[: limit or None]
        sims = queries @ self.vectors[top].T
        best = np.argsort(-sims, axis=1)[:, : min(8, len(top))]
        ids, sims = top[best], np.take_along_axis(sims, best, 1)
        for level in range(len(self.levels) - 1, -1, -1):
            ids, sims = self.walk(self.levels[level], queries, ids, sims, 8 if level else beam)
        return ids, sims

    def walk(self, table: np.ndarray, queries: np.ndarray, ids: np.ndarray, sims: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        n, start = len(queries), min(ids.shape[1], beam)
        beam_ids, beam_sims = np.full((n, beam), -1, np.int64), np.full((n, beam), -2, np.float32)
        beam_ids[:, :start], beam_sims[:, :start] = ids[:, :start], sims[:, :start]
        opened, seen = beam_ids < 0, np.zeros((n, len(table)), bool)
        r, c = np.nonzero(beam_ids >= 0)
        seen[r, beam_ids[r, c]] = True
        at_once = max(4, beam // 16)
        while not opened.all():
            r, c = np.nonzero(~opened & (np.cumsum(~opened, axis=1) <= at_once))
            opened[r, c] = True
            near = table[beam_ids[r, c]]
            rows = np.repeat(r, near.shape[1])
            keys = np.unique((rows * len(table) + near.ravel())[near.ravel() >= 0])
            rows, near = np.divmod(keys, len(table))
            new = ~seen[rows, near]
            rows, near = rows[new], near[new]
            if not len(rows):
                continue
            seen[rows, near] = True
            found = np.einsum("nd,nd->n", queries[rows], self.vectors[near])
            better = found > beam_sims[rows, -1]
            rows, near, found = rows[better], near[better], found[better]
            if not len(rows):
                continue
            touched, counts = np.unique(rows, return_counts=True)
            place = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
            line = np.repeat(np.arange(len(touched)), counts)
            more_ids, more_sims = np.full((len(touched), counts.max()), -1, np.int64), np.full((len(touched), counts.max()), -2, np.float32)
            more_ids[line, place], more_sims[line, place] = near, found
            all_ids, all_sims = np.hstack([beam_ids[touched], more_ids]), np.hstack([beam_sims[touched], more_sims])
            all_open = np.hstack([opened[touched], more_ids < 0])
            order = np.argsort(-all_sims, axis=1, kind="stable")[:, :beam]
            beam_ids[touched], beam_sims[touched] = np.take_along_axis(all_ids, order, 1), np.take_along_axis(all_sims, order, 1)
            opened[touched] = np.take_along_axis(all_open, order, 1)
        return beam_ids, beam_sims

    def links(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of ``link_batches``."""
        pairs = list(self.link_batches(queries, least, beam))
        return tuple(np.concatenate(side) for side in zip(*pairs)) if pairs else (np.empty(0, int), np.empty(0, int))

    def link_batches(self, queries: np.ndarray, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, vector) with a similarity of ``least``, by batches of queries; beams full of such pairs are doubled."""
        waiting = np.arange(len(queries))
        while len(waiting):
            full = []
            batch = max(8, min(BATCH * 64 // beam, SEEN // len(self.vectors)))
            for i in range(0, len(waiting), batch):
                part = waiting[i : i + batch]
                ids, sims = self.search(queries[part], beam)
                more = (sims[:, -1] >= least) & (beam < len(self.vectors))
                r, c = np.nonzero((sims >= least) & ~more[:, None])
                yield part[r], ids[r, c]
                full.append(part[more])
            waiting, beam = np.concatenate(full), 2 * beam

    def audited_beam(self, least: float, recall: float, beam: int = 16) -> int:
        """The first beam, doubling, that finds enough links of a sample of the shard's vectors.

        The sample may have few links in the shard, or none. So each of its
        vectors is also looked for from outside the graph, as vectors of other
        shards do: by a query that is only just linked to it and leans towards
        another vector. A vector's match with itself counts nowhere.
        """
        chosen = np.unique(np.linspace(0, len(self.vectors) - 1, AUDITED).astype(int))
        sample, true = self.vectors[chosen], 0
        for i in range(0, len(chosen), 64):
            near = sample[i : i + 64] @ self.vectors.T >= least
            near[np.arange(len(near)), chosen[i : i + 64]] = False
            true += int(near.sum())
        aside = np.roll(sample, 1, axis=0)
        aside = aside - np.einsum("nd,nd->n", aside, sample)[:, None] * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-3)
        outside = unit(least * sample + max(0.0, 1 - least**2) ** 0.5 * aside).astype(np.float32)

        def enough(beam: int) -> bool:
            a, b = self.links(outside, least - 1e-5, beam)
            if (chosen[a] == b).sum() < recall * len(chosen):
                return False
            a, b = self.links(sample, least, beam)
            return (chosen[a] != b).sum() >= recall * true

        while beam < len(self.vectors) and not enough(beam):
            beam *= 2
        return beam


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def matrix(column: pd.Series, kind: type = float) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


def link_embeddings(
    vectors: DataFrame, least: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding", recall: float = RECALL
) -> DataFrame:
    """Links between vectors whose cosine is at least ``least``.

    One row per input row: ``id_column``, ``n_links`` (other rows linked to it
    directly) and ``component_id`` (the smallest id that links lead to, its own
    included). No pair below ``least`` is linked; of the others, at least about
    ``recall`` are found. Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, as do vectors of different lengths.
    Ids must be whole numbers; rows repeated with their id count as copies.
    Every vector queries every shard, so the work grows with rows times shards.
    """
    spark, path = vectors.sparkSession, work_dir(vectors.sparkSession, "vectors")
    ship_package(spark)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    given = vectors.schema[vector_column].dataType
    kind = np.float32 if isinstance(given, T.ArrayType) and isinstance(given.elementType, T.FloatType) else float  # holds them exactly

    @F.pandas_udf("binary")
    def packed(v: pd.Series) -> pd.Series:
        return v.map(lambda x: np.asarray(x, kind).tobytes())

    rows.where(usable).select("id", packed("v").alias("v")).write.parquet(f"{path}/rows")
    known = spark.read.parquet(f"{path}/rows")
    known.groupBy("v").agg(F.min("id").alias("class"), F.count("*").alias("copies")).write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes").where(F.col("class").isNotNull())
    n = classes.count()
    shards = max(LEAST_SHARDS, -(-n // SHARD_ROWS))
    # Each block of queries gets a copy of every graph.
    blocks = max(1, min(FEW_BLOCKS, -(-n // BLOCK_ROWS)), -(-n // FULL_BLOCK_ROWS))
    dealt = classes.select("class", "copies", "v", F.octet_length("v").alias("length"), F.pmod(F.xxhash64("v"), F.lit(shards)).alias("shard"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        # In the order of a hash, so that the upper levels are a random sample.
        group = group.iloc[np.argsort(pd.util.hash_array(group["class"].to_numpy()), kind="stable")]
        exact = matrix(group["v"], kind)
        graph = SmallWorld.build(unit(exact.astype(float)).astype(np.float32))
        held = io.BytesIO()
        np.savez(held, exact=exact, ids=group["class"], copies=group["copies"], beam=graph.audited_beam(least, recall), **{f"level{i}": t for i, t in enumerate(graph.levels)})
        view = held.getbuffer()
        pieces = [bytes(view[i : i + PIECE_BYTES]) for i in range(0, len(view), PIECE_BYTES)]
        return pd.DataFrame({"length": group["length"].iloc[0], "shard": group["shard"].iloc[0], "piece": range(len(pieces)), "graph": pieces})

    dealt.groupBy("length", "shard").applyInPandas(build, "length int, shard long, piece int, graph binary").write.parquet(f"{path}/graphs")
    graphs = spark.read.parquet(f"{path}/graphs").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = dealt.select(
        "class", "v", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1))).alias("shard"),
        F.pmod(F.xxhash64("v", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
    )

    def query(graphs: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(graphs) or not len(queries):
            return pd.DataFrame({"class": [], "links": [], "joins": []}, dtype="int64")
        held = np.load(io.BytesIO(b"".join(graphs.sort_values("piece")["graph"])))
        there, ids, copies = held["exact"], held["ids"], held["copies"]
        levels = [held[f"level{i}"] for i in range(sum(k.startswith("level") for k in held))]
        graph = SmallWorld(unit(there.astype(float)).astype(np.float32), levels)
        asking, own = matrix(queries["v"], kind), queries["class"].to_numpy()
        nodes, places = np.unique(np.concatenate([own, ids]), return_inverse=True)
        root, links = np.arange(len(nodes)), np.zeros(len(own), np.int64)
        # Single precision may be off in the seventh digit; the exact test follows.
        for a, b in graph.link_batches(unit(asking.astype(float)).astype(np.float32), least - 1e-5, int(held["beam"])):
            a, b = a[own[a] != ids[b]], b[own[a] != ids[b]]
            if not len(a):
                continue
            true = np.einsum("nd,nd->n", unit(asking[a].astype(float)), unit(there[b].astype(float))) >= least
            a, b = a[true], b[true]
            np.add.at(links, a, copies[b])
            root = local_components(len(nodes), places[a], places[len(own) + b], root)
        counts = pd.DataFrame({"class": own[links > 0], "links": links[links > 0], "joins": own[links > 0]})
        joined = root != np.arange(len(nodes))
        return pd.concat([counts, pd.DataFrame({"class": nodes[joined], "links": 0, "joins": nodes[root[joined]]})])

    keys = ["length", "shard", "block"]
    graphs.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(query, "class long, links long, joins long").write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    found = links.groupBy("class").agg(F.sum("links").alias("links"))
    joined = connected_components(links.select(F.col("class").alias("a"), F.col("joins").alias("b")))
    by_class = (
        classes.join(found, "class", "left").join(joined.withColumnRenamed("node", "class"), "class", "left")
        .select("v", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "class").alias("component_id"))
    )
    linked = known.join(by_class, "v").select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("id", id_column)
