"""Fingerprints against a plain order MinHash, and likeness of texts and their copies."""

from __future__ import annotations

import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from plexus.llm.fingerprints import fingerprint, likeness

UNSPACED = "฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff"


def hashed(*values: str | int) -> int:
    """Chained 64-bit hash of texts or of 64-bit integers, signed."""
    seed = 42
    for value in values:
        raw = value.encode() if isinstance(value, str) else value.to_bytes(8, "little", signed=True)
        seed = xxhash.xxh64_intdigest(raw, seed)
    return seed - (1 << 64) if seed >> 63 else seed


def plain_fingerprint(text: str | None) -> set[int]:
    text, units = text or "", []
    for word in re.split("[ \t\r\n]+", text.strip(" \t\r\n")) if text.strip(" \t\r\n") else [text]:
        whole = text.strip(" \t\r\n") and len(word) <= 32 and not re.search(f"[{UNSPACED}]", word)
        units += [word] if whole or not word else list(word)
    hashes = [hashed(u) for u in units]
    seen: Counter = Counter()
    buckets: dict[int, list] = {}
    for place in range(len(hashes)):
        kmer = hashed(*hashes[place : place + 4]) >> 30
        number = chained(kmer, seen[kmer])
        seen[kmer] += 1
        buckets.setdefault(number >> 58, []).append((number >> 30, place))
    found = set()
    for bucket, kmers in buckets.items():
        two = sorted(sorted(kmers)[:2], key=lambda k: k[1])
        pair = hashed(*(k for k, _ in two)) % (1 << 64)
        value = (bucket << 26 | pair >> 38) % (1 << 32)
        found.add(value - (1 << 32) if value >> 31 else value)
    return found


def chained(kmer: int, occurrence: int) -> int:
    """Hash of a 64-bit and then a 32-bit integer."""
    first = xxhash.xxh64_intdigest(kmer.to_bytes(8, "little", signed=True), 42)
    both = xxhash.xxh64_intdigest(occurrence.to_bytes(4, "little"), first)
    return both - (1 << 64) if both >> 63 else both


def test_equal_to_a_plain_order_minhash(spark, odd_texts):
    draw = random.Random(9)
    made = ["".join(draw.choice("ab cd e\n 日本ก") for _ in range(draw.randint(0, 400))) for _ in range(60)]
    texts = [t for t in odd_texts if len(t or "") < 5000] + made + ["x" * 32 + " y " + "z" * 33, " lead and trail\n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", fingerprint(F.col("text"))).collect()
    for i, got in rows:
        assert set(got) == plain_fingerprint(texts[i]) and len(set(got)) == len(got), repr(texts[i])


def test_likeness_is_near_the_common_share(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(4000)]
    signs = "".join(map(chr, draw.sample(range(0x4E00, 0x9000), 3000)))
    short = " ".join(words[:26]) + "xy"  # 157 characters
    cases = [
        (short, short + " ab", 0.75, 1.0),
        (" ".join(words), " ".join(words[:3000] + words[:1000][::-1]), 0.45, 0.85),
        (signs, signs[:2000] + " ".join(words[:200]), 0.4, 0.85),  # ideographs whose last third becomes words
        (signs, signs[:1000] + "x" + signs[1000:], 0.9, 1.0),
        ("q" * 20 + "".join(words[:400]), "".join(words[:400]), 0.8, 1.0),  # one very long word
        (" ".join(words[:2000]), " ".join(words[2000:]), 0.0, 0.15),
    ]
    df = spark.createDataFrame([(i, a, b) for i, (a, b, _, _) in enumerate(cases)], "i int, a string, b string")
    for i, near in df.select("i", likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect():
        assert cases[i][2] <= near <= cases[i][3], (i, near)
