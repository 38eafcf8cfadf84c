"""Global shuffle of a data set into shards, in two passes over external storage.

The first pass scatters the records with seeded hashes: the shard by the
record's key alone, and inside the shard a bucket small enough for one task's
memory. The second pass shuffles every bucket in memory (Fisher-Yates, seeded
by shard and bucket) and writes it. Buckets are uniform samples of their shard,
so reading them one after another reads the shard in random order.

The shard of a key is the one whose hash with the key is highest (rendezvous
hashing). With one more shard, a record either stays or moves into the new one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from plexus.session import ship_package, work_dir

BUCKET_BYTES = 64 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard, from 0, that ``key`` and the number of shards decide."""
    draws = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.struct(F.xxhash64(F.lit(seed), s, key).alias("draw"), s.alias("shard")),
    )
    return F.array_max(draws)["shard"]


def shuffle_into_shards(
    docs: DataFrame,
    shards: int,
    key: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    path: str | None = None,
) -> DataFrame:
    """Write ``docs`` as shuffled shards and return what was written.

    The result has the columns of ``docs`` in a struct ``record``, with ``shard``
    and ``slot``, the place in the shard, without gaps from 0. The files lie in
    one folder per shard under ``path``, by default a new folder beside the
    session's checkpoints; each holds ``bucket`` and ``place`` to be read in order.

    Buckets hold about ``bucket_bytes`` of text. The bucket comes from the row's
    position in its input partition as well as its key, so that rows with equal
    keys, which must share a shard, still spread over its buckets. Rows with a
    null key share a shard; null texts weigh nothing; repeated rows are all kept.
    The same input, read in the same partitions, gives the same shards and slots.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = path or work_dir(spark, "shards")
    total = docs.agg(F.sum(F.octet_length(F.col(text_column).cast("string")))).first()[0] or 0
    buckets = max(1, -(-total // (bucket_bytes * shards)))
    scattered = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("record"),
        shard_of(F.col(key), shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key), F.monotonically_increasing_id()), F.lit(buckets)).alias("bucket"),
        F.xxhash64(F.col(key), F.col(text_column)).alias("content"),
    )

    def shuffle(group: pa.Table) -> pa.Table:
        shard, bucket = group["shard"][0].as_py(), group["bucket"][0].as_py()
        # Rows arrive in any order; the draw starts from one that their content gives.
        by_content = np.argsort(group["content"].to_numpy(), kind="stable")
        order = by_content[np.random.default_rng([seed, shard, bucket]).permutation(len(group))]
        return group.drop(["content"]).take(pa.array(order)).append_column("place", pa.array(np.arange(len(group)), pa.int64()))

    schema = T.StructType([*scattered.drop("content").schema, T.StructField("place", T.LongType())])
    shuffled = scattered.groupBy("shard", "bucket").applyInArrow(shuffle, schema)
    shuffled.write.partitionBy("shard").parquet(path)

    written = spark.read.schema(schema).parquet(path)
    sizes = written.groupBy("shard", "bucket").agg(F.count("*").alias("size"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    return written.join(starts, ["shard", "bucket"]).select("record", "shard", (F.col("start") + F.col("place")).alias("slot"))
