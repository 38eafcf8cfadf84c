"""Bounded-memory frequency summaries that merge across partitions.

``heavy_hitters`` keeps a Misra-Gries summary of at most ``capacity`` counters
per task (the mergeable form of Agarwal et al., PODS 2012): each task folds
its Arrow batches into the summary and emits it; one aggregation adds the
summaries. Every estimate is at most the true count and at least the true
count minus n / (capacity + 1), where n is the number of rows, and every key
whose count exceeds n / (capacity + 1) is present.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fold(summary: pd.Series, counts: pd.Series, capacity: int) -> pd.Series:
    merged = summary.add(counts, fill_value=0)
    if len(merged) > capacity:
        cut = merged.nlargest(capacity + 1).iloc[-1]
        merged = merged - cut
        merged = merged[merged > 0]
    return merged


def heavy_hitters(df: DataFrame, key: str, capacity: int = 1000) -> DataFrame:
    """``<key>, n_est``: underestimated counts of the frequent keys of ``df``.

    Null keys are ignored. Memory per task is O(capacity) whatever the number
    of distinct keys; the merge step sees at most capacity rows per task.
    """
    key_type = df.schema[key].dataType
    out_schema = T.StructType([T.StructField(key, key_type), T.StructField("n_est", T.DoubleType())])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="float64")
        for batch in batches:
            counts = batch[key].dropna().value_counts().astype("float64")
            summary = _fold(summary, counts, capacity)
        yield pd.DataFrame({key: summary.index.to_numpy(), "n_est": summary.to_numpy(dtype="float64")})

    partial = df.select(key).mapInPandas(summarise, out_schema)
    return partial.groupBy(key).agg(F.sum("n_est").alias("n_est"))
