"""Quality scores of documents, learnt from labelled ones.

Each text becomes a vector of statistics (shares of character classes, word and
line repetition, lengths). Random Fourier features of that vector approximate a
Gaussian kernel, so that ridge regression on them is a smooth non-linear
classifier. Its normal equations are sums over rows: every task sums its own,
the sums are added in groups, and only matrices of fixed size reach the driver.
Isotonic regression then turns the raw score into the share of good documents
among labelled ones that score alike.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plexus.session import ship_package, work_dir

FEATURES = 256
BINS = 2000
SUM_GROUPS = 32


def character_classes() -> np.ndarray:
    """For each byte: 0 lower case, 1 upper case, 2 digit, 3 space, 4 sentence mark, 5 symbol, 6 part of other letters."""
    kinds = np.full(256, 5)
    kinds[128:] = 6
    for kind, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n", b".,;:'\"-()?")):
        kinds[list(members)] = kind
    return kinds


CLASSES = character_classes()
STATISTICS = (
    "length", "lower", "upper", "digit", "space", "sentence", "symbol", "other", "bytes_entropy", "word_length",
    "distinct_words", "top_word", "repeated_next", "symbol_words", "upper_words", "line_length", "distinct_lines", "short_words",
)


def text_statistics(text: str) -> list[float]:
    """The statistics of one whole text; all but the length are 0 for an empty one."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    words = text.split()
    if not words:
        return [math.log1p(len(raw))] + [0.0] * (len(STATISTICS) - 1)
    bytes_ = np.bincount(raw, minlength=256)
    shares = np.bincount(CLASSES, weights=bytes_, minlength=7) / len(raw)
    used = bytes_[bytes_ > 0] / len(raw)
    counts, n = Counter(words), len(words)
    lines = text.split("\n")
    return [
        math.log1p(len(raw)),
        *shares,
        float(-(used * np.log2(used)).sum()),
        len(text) / n,
        math.log(len(counts)) / math.log(n + 1),
        max(counts.values()) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        sum(c for w, c in counts.items() if not w[-1].isalnum() and w[-1] not in ".,;:'\"-()?!") / n,
        sum(c for w, c in counts.items() if len(w) > 1 and w.isupper()) / n,
        math.log1p(n / len(lines)),
        len(set(lines)) / len(lines),
        sum(c for w, c in counts.items() if len(w) < 4) / n,
    ]


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``statistics`` (array of doubles) of every row's whole text; a null text counts as empty."""

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(text_statistics)

    return docs.select(F.col(id_column), statistics(F.col(text_column).cast("string")).alias("statistics"))


@dataclass
class QualityModel:
    """A fitted scorer; all parts have a size fixed by the parameters."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # raw scores at which the calibrated score changes
    levels: np.ndarray  # the calibrated scores, one more than steps

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, and the constant 1."""
        x = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(x @ self.directions + self.phases) * math.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.steps, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` in weighted squares (pooling of violators)."""
    pools: list[list[float]] = []  # value, weight, length
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            u, x, m = pools[-1]
            pools[-1] = [(u * x + v * w) / (x + w), x + w, m + n]
    return np.repeat([v for v, _, _ in pools], [int(n) for _, _, n in pools])


def summed_in_tasks(rows: DataFrame, shape: tuple[int, ...], per_batch) -> np.ndarray:
    """The sum of ``per_batch(batch)`` over all batches of ``rows``, added in tasks and then in groups of them."""

    def in_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for batch in batches:
            if len(batch):
                total += per_batch(batch)
        yield pd.DataFrame({"total": [total.tobytes()]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"total": [reduce(np.add, map(np.frombuffer, group["total"])).tobytes()]})

    sums = rows.mapInPandas(in_task, "total binary").groupBy(F.spark_partition_id() % SUM_GROUPS).applyInPandas(add, "total binary")
    return sum((np.frombuffer(r["total"]) for r in sums.collect()), np.zeros(math.prod(shape))).reshape(shape)


def fit_quality(
    labelled: DataFrame, features: int = FEATURES, ridge: float = 1e-2, width: float = 6.0, bins: int = BINS, seed: int = 0
) -> QualityModel:
    """Fit on ``statistics`` and ``label`` (0 or 1) of every labelled row.

    Three quarters of the rows, chosen by a hash of their statistics, give the
    ridge weights and the rest the calibration. Rows with a null label are left
    out. Without any labelled row every score is 0.5.
    """
    rows = labelled.where(F.col("label").isNotNull()).select("statistics", F.col("label").cast("double").alias("label"))
    rows = rows.withColumn("calibrates", F.pmod(F.xxhash64("statistics"), F.lit(4)) == 0)
    matrix = lambda batch: np.array(batch["statistics"].tolist(), float).reshape(len(batch), -1)
    size = len(STATISTICS)

    moments = summed_in_tasks(rows, (3, size), lambda b: np.stack([matrix(b).sum(0), (matrix(b) ** 2).sum(0), np.full(size, len(b))]))
    n = np.maximum(moments[2], 1)
    mean = moments[0] / n
    scale = np.sqrt(np.maximum(moments[1] / n - mean**2, 0)) + 1e-3
    draw = np.random.default_rng(seed)
    model = QualityModel(
        mean, scale, draw.normal(size=(size, features)) / width, draw.uniform(0, 2 * math.pi, features),
        np.zeros(features + 1), np.array([0.0]), np.array([0.5]),
    )
    if not moments[2, 0]:
        return model

    def products(batch: pd.DataFrame) -> np.ndarray:
        z = model.features(matrix(batch))
        return np.column_stack([z.T @ z, z.T @ batch["label"].to_numpy()])

    equations = summed_in_tasks(rows.where("not calibrates"), (features + 1, features + 2), products)
    model.weights = np.linalg.solve(equations[:, :-1] + ridge * np.eye(features + 1), equations[:, -1])

    def histogram(batch: pd.DataFrame) -> np.ndarray:
        at = np.clip((model.raw(matrix(batch)) + 0.5) / 2 * bins, 0, bins - 1).astype(int)
        return np.stack([np.bincount(at, minlength=bins), np.bincount(at, weights=batch["label"], minlength=bins)])

    count, good = summed_in_tasks(rows.where("calibrates"), (2, bins), histogram)
    used = np.flatnonzero(count)
    if len(used):
        # Half a document of the other kind keeps the ends off 0 and 1.
        values, weights = good[used] / count[used], count[used]
        model.steps = (used + 0.5) / bins * 2 - 0.5
        model.levels = np.clip(isotonic(values, weights), 0.5 / (weights.sum() + 1), 1 - 0.5 / (weights.sum() + 1))
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, may_learn: Column | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id_column`` and ``score`` (0 to 1, higher is better) of every document.

    ``labels`` has ``id_column`` and ``quality`` (0 or 1); ``may_learn`` says
    which of its rows the model may see. Scores depend on the text alone. Null
    and empty texts get the score of an empty text, repeated rows equal scores,
    and other columns are ignored. The texts are read once: their statistics are
    written beside the session's checkpoints and serve the fit and the scores.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "statistics")
    ship_package(spark)
    document_statistics(docs, id_column, text_column).write.parquet(path)
    stats = spark.read.parquet(path)
    known = labels.where(F.lit(True) if may_learn is None else may_learn).select(id_column, F.col("quality").alias("label"))
    model = fit_quality(stats.join(known, id_column).select("statistics", "label"))

    @F.pandas_udf("double")
    def score(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array(statistics.tolist(), float).reshape(len(statistics), -1)))

    return stats.select(id_column, score("statistics").alias("score"))
