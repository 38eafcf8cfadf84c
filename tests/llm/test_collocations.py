"""Phrases and their scores against plain counting."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import pytest

from plexus.llm.collocations import collocations

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_collocations(rows: list[tuple], least: int, best: int) -> list[tuple]:
    """The same phrases from a count of every phrase of every length."""
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    often = {p: f for p, f in counts.items() if len(p) > 2 and f >= least}
    covered = {
        (p[0], *p[i : i + k])
        for p, f in often.items() for k in range(2, len(p) - 1) for i in range(1, len(p) - k + 1)
        if 100 * f >= 80 * counts[(p[0], *p[i : i + k])]
    }
    found: dict[str, list] = {}
    for (lang, *words), f in often.items():
        if (lang, *words) in covered:
            continue
        parts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * f // (a + b), k, a, b) for k, (a, b) in enumerate(parts))
        found.setdefault(lang, []).append((-score, -f, " ".join(words).encode(), left, right))
    return [
        (lang, rank, phrase.decode(), -f, left, right, total[lang], -score)
        for lang, phrases in found.items() for rank, (score, f, phrase, left, right) in enumerate(sorted(phrases)[:best], 1)
    ]


def frame(spark, rows):
    return spark.createDataFrame([(t, lang, "x", 1) for t, lang in rows], "text string, lang string, phrase string, f int")


@pytest.mark.parametrize("best", [5, 2000])
def test_phrases_equal_plain_counts(spark, odd_texts, best):
    draw = random.Random(8)
    some = lambda: "".join(draw.choice(["New", "new", "york", "of", "é", "É", "the"]) + draw.choice([" "] * 9 + ["\t", ", ", ".\n", "  "]) for _ in range(40))
    rows = [(some(), draw.choice(["en", "en", "fr", None, "und"])) for _ in range(400)] + [(t, "en") for t in odd_texts] * 2
    got = [tuple(r) for r in collocations(frame(spark, rows), least=12, best=best).collect()]
    assert sorted(got) == sorted(plain_collocations(rows, 12, best))
    assert len(got) >= 15


def test_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    rows = [tuple(r) for r in docs.select("text", "lang").collect()]
    got = [tuple(r) for r in collocations(docs).collect()]
    assert sorted(got) == sorted(plain_collocations(rows, 30, 2000)) and got


def test_no_rows(spark):
    assert collocations(frame(spark, [])).count() == 0
    assert collocations(frame(spark, [(None, None), ("", "en")])).count() == 0
