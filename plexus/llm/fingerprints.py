"""Fingerprints of texts that follow the edit distance (order MinHash).

A text is a sequence of k-mers, each numbered by how often it occurred before,
so that repetition counts. Their hashes fall into buckets. In every bucket the
two least hashes are selected, put back into the order they have in the text,
and hashed together. Two texts agree in a bucket when they share both k-mers in
the same order, so moved text lowers the likeness as edits do.

K-mers are of units: words between white space, and single characters where a
script doesn't separate words or a word is very long. What is a unit depends on
the characters beside it only, so an edit changes few k-mers, whatever the
length and the script of the text. Everything is one expression of SQL functions
over a text column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

KMER = 4
BUCKET_BITS = 6
PLACE_BITS = 30  # the low bits of a packed k-mer say where it stands in the text
# Scripts without spaces between words: Thai to Myanmar, Khmer, kana, ideographs and their extensions.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
LONG_WORD = 32
SPACE = r" \t\r\n"
UNIT = rf"(?<![^{SPACE}])[^{SPACE}{UNSPACED}]{{1,{LONG_WORD}}}(?![^{SPACE}])|[^{SPACE}]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def packed(hashed: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftright(hashed, PLACE_BITS), PLACE_BITS).bitwiseOR(place.cast("long"))


def high(value: Column) -> Column:
    return F.shiftright(value, PLACE_BITS)


def place(value: Column) -> Column:
    return value.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def bucket(value: Column) -> Column:
    return F.shiftright(value, 64 - BUCKET_BITS)


def occurrence(kmers: Column, at: Column) -> Column:
    """How many entries before ``at`` in the sorted ``kmers`` are the same k-mer."""
    same = high(F.get(kmers, at))

    def halve(range_: Column, _: Column) -> Column:
        middle = F.shiftright(range_["low"] + range_["high"], 1)
        below = high(F.get(kmers, middle)) < same
        return F.struct(
            F.when(below, F.least(middle + 1, range_["high"])).otherwise(range_["low"]).alias("low"),
            F.when(below, range_["high"]).otherwise(middle).alias("high"),
        )

    steps = F.sequence(F.lit(0), F.ceil(F.log2(at + 1)).cast("int"))
    first = F.aggregate(steps, F.struct(F.lit(0).alias("low"), at.alias("high")), halve)["high"]
    return F.when((at > 0) & (high(F.get(kmers, at - 1)) == same), at - first).otherwise(F.lit(0))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: an array of at most 64 integers, one per bucket with a k-mer.

    A null text counts as empty. An empty text has the empty unit and a blank one
    its characters, so every text has a fingerprint, and equal texts have equal ones.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    # Where all units are words, splitting at white space gives the same ones sooner.
    special = text.rlike(rf"[{UNSPACED}]|[^{SPACE}]{{{LONG_WORD + 1}}}")
    trimmed = F.trim(text, F.lit(" \t\r\n"))
    units = F.when(special, F.regexp_extract_all(text, F.lit(UNIT), F.lit(0))).when(trimmed == "", F.split(text, ""))
    units = units.otherwise(F.split(trimmed, rf"[{SPACE}]+"))
    hashes = F.transform(units, lambda u: F.xxhash64(u))

    def kmers(h: Column) -> Column:
        following = lambda i: [F.get(h, i + n) for n in range(1, KMER)]
        return F.sort_array(F.transform(h, lambda x, i: packed(F.xxhash64(x, *following(i)), i)))

    def numbered(k: Column) -> Column:
        return F.sort_array(F.transform(k, lambda x, i: packed(F.xxhash64(high(x), occurrence(k, i)), place(x))))

    def least_two(n: Column) -> Column:
        return F.filter(n, lambda x, i: (i < 2) | (bucket(F.get(n, i - 2)) != bucket(x)))

    def tuples(s: Column) -> Column:
        def one(x: Column, i: Column) -> Column:
            after = F.get(s, i + 1)
            pair = F.when(bucket(after) != bucket(x), F.xxhash64(high(x)))
            pair = pair.when(place(x) < place(after), F.xxhash64(high(x), high(after)))
            pair = F.when(after.isNull(), F.xxhash64(high(x))).otherwise(pair.otherwise(F.xxhash64(high(after), high(x))))
            # The bucket stands in the high bits, the hash of the tuple in the others.
            value = F.shiftleft(bucket(x), 32 - BUCKET_BITS).bitwiseOR(F.shiftrightunsigned(pair, 32 + BUCKET_BITS))
            return F.when((i == 0) | (bucket(F.get(s, i - 1)) != bucket(x)), value.cast("int"))

        return F.filter(F.transform(s, one), lambda v: v.isNotNull())

    return let(let(let(let(hashes, kmers), numbered), least_two), tuples)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: about the share of k-mers that the texts have in common.

    Both k-mers of a bucket must agree, hence the root.
    """
    buckets = lambda f: F.transform(f, lambda v: F.shiftright(v, 32 - BUCKET_BITS))
    return F.sqrt(F.size(F.array_intersect(a, b)) / F.size(F.array_union(buckets(a), buckets(b))))


def fingerprint_text(fingerprint_: Column) -> Column:
    """A fingerprint as a string of eight hexadecimal digits per bucket."""
    return F.array_join(F.transform(fingerprint_, lambda v: F.lpad(F.hex(v.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")
