"""Mixing of sources to target weights by entropy balancing.

Document rates are chosen as close as possible, in relative entropy over words,
to taking everything once, under the constraint that every source contributes
its target number of words. The optimum is exponentially tilted: the rate of a
document is exp(t) with one multiplier t per source. The multipliers maximise a
convex dual whose gradient and Hessian are sums over documents; documents of a
source share them, so Spark sums words once per source and the Newton steps run
on those sums, for all sources in parallel.

Rates are rounded to whole copies. Inside a source, documents are taken in
order of size and the extra copies are spaced evenly, which leaves an error of
at most one document's size; the smallest documents then make up for it.

Everything is SQL functions: one pass reads the texts, and after it only ids,
sources and sizes move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WORD = r"[^\x20\x09-\x0D]+"
MAX_RATE = 3.0
NEWTON_STEPS = 60
SPREAD = 64  # parts that the running sums of one source are cut into


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_rate: float = MAX_RATE) -> DataFrame:
    """``target`` words for each row of ``sizes`` (``source``, ``source_size``).

    Sources in order of code point, null last, get the weights in turn and share
    all words by them. A target stops at ``max_rate`` times its source's size and
    the excess is shared again by weight. That ends with a common level L such
    that every target is the lower of its stop and weight x L; with the sources
    in order of stop / weight, L follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    by_stop = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").isNull(), "source")
    below, everything = by_stop.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("stop").over(below), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(below), F.lit(0.0))
    )
    return (
        weighted.withColumn("stop", F.col("source_size") * F.lit(float(max_rate)))
        .withColumns({"level": level, "turn": F.row_number().over(by_stop)})
        # The level that counts is that of the first source which doesn't reach its stop.
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("stop"), F.struct("turn", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least("stop", F.coalesce(F.col("weight") * F.col("level"), F.col("stop"))).alias("target"))
    )


def tilted_rate(size: Column, target: Column, max_rate: float) -> Column:
    """exp(t) where t maximises t x target - size x exp(t), by Newton steps."""
    step = lambda t, _: t - 1 + target / size * F.exp(-t)
    t = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step)
    return F.when((size > 0) & (target > 0), F.least(F.exp(t), F.lit(float(max_rate)))).otherwise(F.lit(0.0))


def running_sums(rows: DataFrame, order: list[str], **values: Column) -> DataFrame:
    """Sums of ``values`` over the rows before each row in its source, in ``order``.

    A source may hold a large share of all rows, so its rows are first dealt by
    size into parts; sums run inside the parts and over the parts' totals.
    """
    inside = Window.partitionBy("source", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("source", "part").agg(*(F.sum(v).alias(f"all_{n}") for n, v in values.items()))
    over = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("source").alias("of"), F.col("part").alias("at"), *(F.coalesce(F.sum(f"all_{n}").over(over), F.lit(0)).alias(f"to_{n}") for n in values)
    )
    summed = rows.withColumns({f"in_{n}": F.coalesce(F.sum(v).over(inside), F.lit(0)) for n, v in values.items()})
    joined = summed.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    return joined.withColumns({n: F.col(f"in_{n}") + F.col(f"to_{n}") for n in values}).drop(
        "of", "at", *(f"{p}_{n}" for p in ("in", "to") for n in values)
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_rate: float = MAX_RATE,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How many copies of each document a mix with the given source weights takes.

    One row per input row: ``id_column``, ``size`` (words), ``source_size``,
    ``target`` (its source's words), ``rate`` and ``copies``, which is at most
    ``max_rate`` rounded up. Null or empty texts have size 0 and are taken once
    if their source has a target, which costs no words; documents of a null
    source form one source. The result depends only on the rows, not on their
    order or partitions; rows that are equal in id and size are interchangeable.
    """
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"), word_count(F.col(text_column)).alias("size")
    ).checkpoint()  # the texts are read once; the steps below run over three small columns
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = source_targets(sizes, weights, max_rate).withColumn(
        "rate", tilted_rate(F.col("source_size"), F.col("target"), max_rate)
    )
    # A rate within a billionth of a whole number is that number.
    whole = F.floor(F.col("rate") + 1e-9)
    rates = rates.select(
        F.col("source").alias("of"), "source_size", "target", "rate", whole.alias("base"), F.greatest(F.col("rate") - whole, F.lit(0.0)).alias("part_rate")
    )
    # Parts follow the size, in steps of a quarter, so that sums can run over them in turn.
    part = F.floor(F.log2(F.col("size") + 1) * 4) * SPREAD + F.pmod(F.xxhash64("id"), F.lit(SPREAD))
    rated = rows.join(rates, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("part", part)
    order = ["size", F.xxhash64("id"), "id"]

    spaced = running_sums(rated, order, before=F.lit(1))
    extra = F.floor((F.col("before") + 1) * F.col("part_rate") + 0.5) - F.floor(F.col("before") * F.col("part_rate") + 0.5)
    spaced = spaced.withColumn("extra", F.when(F.col("part_rate") > 0, extra).otherwise(F.lit(0))).checkpoint()

    taken = spaced.groupBy("source").agg(F.sum(F.col("size") * (F.col("base") + F.col("extra"))).alias("so_far"), F.first("target").alias("goal"))
    missing = taken.select(F.col("source").alias("of"), (F.col("goal") - F.col("so_far")).alias("missing"))
    open_ = spaced.join(missing, F.col("source").eqNullSafe(F.col("of"))).drop("of", "before")
    # What can still be added (no extra copy yet) or taken back, from the smallest document on.
    movable = F.when(F.when(F.col("missing") > 0, F.col("extra") == 0).otherwise(F.col("extra") == 1) & (F.col("part_rate") > 0), F.col("size")).otherwise(F.lit(0))
    fixed = running_sums(open_.withColumn("movable", movable), order, moved=F.col("movable"))
    moves = (F.col("movable") > 0) & (F.col("moved") + F.col("movable") / 2 <= F.abs("missing"))
    copies = F.col("base") + F.when(moves, 1 - F.col("extra")).otherwise(F.col("extra"))
    return fixed.select(F.col("id").alias(id_column), "size", "source_size", "target", "rate", copies.cast("int").alias("copies"))
