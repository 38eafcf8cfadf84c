"""Phrases whose words occur together far more often than apart, by language.

Occurrences are counted once, at full length: every word of a text opens a
window of the words after it, padded where its piece of text ends. ROLLUP then
sums the windows by ever shorter prefixes, which gives the occurrences of every
phrase of each length without listing them length by length.

Most windows occur once and can't matter. Two passes before count the pairs,
then the triples of neighbouring words by hash, and set a bit for each that is
frequent; windows end before a pair or triple without its bit. A bit shared by
two of them only leaves some window longer than needed. The bits take at most
16 MB a pass, which go to all tasks.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BREAKS = ".,;:!?\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FILTER_BITS = 27  # frequent pairs and triples are marked in tables of 2 to this number of bits
DEALT = 64  # parts in which the best phrases of one language are first looked for
WORDS = ("w1", "w2", "w3", "w4")


def word_windows(docs: DataFrame, text_column: str, lang_column: str) -> DataFrame:
    """``lang`` and for every word the window ``w1`` to ``w4`` that it opens, null beyond the end of its piece."""
    plain = F.translate(F.col(text_column).cast("string"), UPPER + "\t" + BREAKS, LOWER + " " + "\n" * len(BREAKS))
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit("und"))
    pieces = docs.select(lang.alias("lang"), F.explode(F.split(plain, "\n")).alias("piece"))
    words = pieces.select("lang", F.trim("piece").alias("piece")).where("piece != ''").select("lang", F.split("piece", " +").alias("w"))
    later = [F.slice("w", k + 1, F.size("w")) for k in range(1, len(WORDS))]
    return words.select("lang", F.inline(F.arrays_zip("w", *later))).toDF("lang", *WORDS)


def frequent_runs(windows: DataFrame, words: int, least: int) -> DataFrame:
    """``cell`` and ``bits``: a table of bits, set where first ``words`` words with that hash occur ``least`` times or more."""
    hashed = windows.where(F.col(WORDS[words - 1]).isNotNull()).select(F.xxhash64("lang", *WORDS[:words]).alias("run"))
    often = hashed.groupBy("run").count().where(F.col("count") >= least)
    return often.groupBy(cell(F.col("run")).alias("cell")).agg(F.bit_or(bit(F.col("run"))).alias("bits"))


def cell(run: Column) -> Column:
    return F.shiftrightunsigned(run, 64 - FILTER_BITS + 6)


def bit(run: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), run.bitwiseAND(63).cast("int"))


def without_rare_runs(windows: DataFrame, words: int, frequent: DataFrame) -> DataFrame:
    """The windows, ended before the last word of the first run of ``words`` that has no bit in ``frequent``."""
    for k in range(words - 1, len(WORDS)):
        run = F.when(F.col(WORDS[k]).isNotNull(), F.xxhash64("lang", *WORDS[k - words + 1 : k + 1]))
        marked = windows.withColumn("run", run).withColumn("cell", cell(F.col("run"))).join(F.broadcast(frequent), "cell", "left")
        stays = F.coalesce(F.col("bits").bitwiseAND(bit(F.col("run"))) != 0, F.lit(False))
        windows = marked.select("lang", *WORDS[:k], *(F.when(stays, F.col(w)).alias(w) for w in WORDS[k:]))
    return windows


def phrase_counts(windows: DataFrame) -> DataFrame:
    """``lang``, ``words`` (their number), ``phrase`` and ``f``, its occurrences; with no words, all words of the language."""
    longest = windows.groupBy("lang", *WORDS).agg(F.count("*").alias("n"))
    summed = longest.rollup("lang", *WORDS).agg(F.sum("n").alias("f"), F.grouping_id().alias("level"))
    # A prefix that ends in padding is no phrase; grouping_id has one bit for each word that is summed over.
    whole = F.lit(False)
    for k, level in enumerate(accumulate((2**i for i in range(len(WORDS))), initial=0)):
        words = len(WORDS) - k
        whole |= (F.col("level") == level) & (F.col(WORDS[words - 1]).isNotNull() if words else F.lit(True))
    words = len(WORDS) - F.bit_count("level")
    return summed.where(whole).select("lang", words.cast("int").alias("words"), F.concat_ws(" ", *WORDS).alias("phrase"), "f")


def part(phrase: str, first: Column | int, words: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, words), " ")


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with the counts ``l`` and ``r`` of the parts left and right of their weakest cut, and its ``score``."""
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("left", part("phrase", 1, F.col("cut"))).withColumn("right", part("phrase", F.col("cut") + 1, F.col("words")))
    side = lambda name, f: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    known = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
    score = F.expr("(2000000BD * f) div (cast(l AS decimal(20, 0)) + r)")
    weakest = known.groupBy("lang", "phrase", "f").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    return weakest.select("lang", "phrase", "f", "weakest.l", "weakest.r", "weakest.score")


def within_longer(phrases: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``longest``: the most occurrences of a longer phrase that holds it."""
    longer = phrases.where("words > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = longer.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
    return inner.groupBy("lang", part("phrase", F.col("first"), F.col("length")).alias("phrase")).agg(F.max("f").alias("longest"))


def collocations(
    docs: DataFrame, least: int = 30, best: int = 2000, covered_percent: int = 80, text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """The ``best`` phrases of 2 to 4 words of every language: ``lang``, ``rank``, ``phrase``, ``f``, ``l``, ``r``, ``n``, ``score``.

    A to Z count as lower case; words end at blanks and tabs, and no phrase
    reaches over ``. , ; : ! ?`` or a line break. A phrase occurs ``f`` times,
    at least ``least``. Its score is 2,000,000 f / (l + r), where ``l`` and
    ``r`` count the parts of the cut with the lowest score. Phrases are left out
    when a longer one that holds them has ``covered_percent`` or more of their
    occurrences. ``n`` is the number of words of the language. Order: score,
    then f, both descending, then phrase.

    Null languages are taken together as ``und``; null and empty texts hold no
    words, repeated rows count each time, and other columns are ignored.
    """
    windows = word_windows(docs, text_column, lang_column)
    for words in (2, 3):
        windows = without_rare_runs(windows, words, frequent_runs(windows, words, least).checkpoint())
    counts = phrase_counts(windows).where((F.col("f") >= least) | (F.col("words") == 0)).checkpoint()
    phrases = counts.where("words > 1")
    kept = (
        scored(phrases, counts.where("words > 0"))
        .join(within_longer(phrases), ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("longest").cast("decimal(20, 0)") < covered_percent * F.col("f").cast("decimal(20, 0)"), F.lit(True)))
    )
    order = [F.desc("score"), F.desc("f"), F.col("phrase")]
    for within in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(DEALT))], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*within).orderBy(*order))).where(F.col("rank") <= best)
    total = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return kept.join(F.broadcast(total), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "f", "l", "r", "n", "score")
