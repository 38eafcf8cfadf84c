"""The k best partners of every row by a score of their vectors.

Both sides are cut into blocks and every pair of blocks is scored as one matrix
product in a task, which returns k partners per row. The partial lists are then
ranked once more. No pair of rows leaves a task unless it is among the k best of
its block, and memory depends on the block sizes alone.

One side is expected to be a catalogue: the work grows with the product of both
sides, and the other side is sent once per block of the catalogue.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CATALOGUE_ROWS = 8192
STRIP, WIDTH = 128, 2048  # rows and entries that are scored at once
FIRST = 1024  # entries of a catalogue that are ranked for each row; later ones must reach the k-th best so far
LEAST_BLOCKS = 16  # so that a small table with one block of a catalogue keeps several tasks busy


def best_partners(
    rows: DataFrame, catalogue: DataFrame, k: int, score: Callable[[np.ndarray, np.ndarray], np.ndarray],
    block_rows: int = 50_000, catalogue_rows: int = CATALOGUE_ROWS,
) -> DataFrame:
    """``id, rank, partner_id, score``: the ``k`` entries of ``catalogue`` with the highest score for each row.

    ``rows`` has ``id``, ``vector`` and ``excluded`` (ids that can't be its
    partners); ``catalogue`` has ``id`` and ``vector``. ``score`` maps two
    matrices to the scores of all pairs of their rows. Ranks count from 1, ties
    go to the smaller id, and rows have fewer partners if no more are left.
    """
    parts = max(1, -(-catalogue.count() // catalogue_rows))
    row_blocks = max(-(-LEAST_BLOCKS // parts), -(-rows.count() // block_rows))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asking = rows.select("id", "vector", "excluded", F.pmod(F.xxhash64("id"), F.lit(row_blocks)).alias("block"), each(parts).alias("part"))
    offered = catalogue.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"), each(row_blocks).alias("block"))

    def best(asking: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"id": [], "partner_id": [], "score": []}).astype({"id": "int64", "partner_id": "int64"})]
        if not len(asking) or not len(offered):
            return found[0]
        offered = offered.sort_values("id")
        ids, vectors = offered["id"].to_numpy(), np.stack(offered["vector"].tolist())
        for at in range(0, len(asking), STRIP):
            part = asking.iloc[at : at + STRIP]
            own = np.stack(part["vector"].tolist())
            taken = np.repeat(np.arange(len(part)), part["excluded"].map(len))
            excluded = np.concatenate(part["excluded"].tolist()).astype("int64")
            places = np.minimum(np.searchsorted(ids, excluded), len(ids) - 1)
            here = ids[places] == excluded
            taken, places = taken[here], places[here]
            r, c, values, last = np.empty(0, int), np.empty(0, int), np.empty(0), None
            low, width = 0, max(FIRST, k)
            while low < len(ids):
                scores = score(own, vectors[low : low + width])
                here = (places >= low) & (places < low + width)
                scores[taken[here], places[here] - low] = -np.inf
                if not low:
                    n = min(k, scores.shape[1])
                    last = -np.partition(-scores, n - 1, axis=1)[:, n - 1]
                new_r, new_c = np.divmod(np.flatnonzero(scores >= last[:, None]), scores.shape[1])
                new = scores[new_r, new_c]
                fit = np.isfinite(new)
                r, c, values = np.r_[r, new_r[fit]], np.r_[c, new_c[fit] + low], np.r_[values, new[fit]]
                order = np.lexsort((c, -values, r))  # catalogue entries stand in order of id
                r, c, values = r[order], c[order], values[order]
                place = np.arange(len(r)) - np.searchsorted(r, r)
                last[r[place == k - 1]] = values[place == k - 1]
                r, c, values = r[place < k], c[place < k], values[place < k]
                low, width = low + width, WIDTH
            found.append(pd.DataFrame({"id": part["id"].to_numpy()[r], "partner_id": ids[c], "score": values}))
        return pd.concat(found)

    partial = asking.groupBy("block", "part").cogroup(offered.groupBy("block", "part")).applyInPandas(best, "id long, partner_id long, score double")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "partner_id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= k).select("id", "rank", "partner_id", "score")


def closest(vectors: DataFrame, k: int = 10, block_rows: int = 1024) -> DataFrame:
    """``id, rank, partner_id, distance``: the ``k`` other rows at the smallest Euclidean distance.

    ``vectors`` has ``id`` and ``vector``. Distances of whole numbers are exact, so
    equal distances are ties.
    """

    def nearness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.minimum(2 * (a @ b.T) - (a * a).sum(1)[:, None] - (b * b).sum(1), 0)

    found = best_partners(vectors.withColumn("excluded", F.array("id")), vectors, k, nearness, block_rows)
    return found.select("id", "rank", "partner_id", F.sqrt(F.abs("score")).alias("distance"))
