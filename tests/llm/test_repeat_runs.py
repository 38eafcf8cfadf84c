"""Repeated runs against a plain search for every period."""

from __future__ import annotations

import random

import numpy as np

from plexus.llm.repeat_runs import find_runs, repeated_runs


def plain_runs(words: list, least_length: int, least_periods: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(least_length, least_periods * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    draw = random.Random(5)
    found = 0
    for _ in range(3000):
        letters = draw.choice([1, 2, 2, 3, 5])
        some = lambda most: [draw.randrange(letters) for _ in range(draw.randint(0, most))]
        words = some(30) if draw.random() < 0.4 else some(6) + some(5) * draw.randint(1, 8) + some(6)
        limits = draw.choice([(6, 4), (6, 4), (2, 2), (3, 3), (10, 2)])
        runs = [tuple(run) for run in repeated_runs(np.array(words, np.int64), *limits)]
        assert runs == plain_runs(words, *limits), (words, limits)
        found += len(runs)
    assert found > 1000


def test_runs_of_texts(spark, odd_texts):
    texts = odd_texts + ["go " * 7 + "now", "a b\tc\na b c a  b c a b c d", "x" + " a b" * 3, "p q r s " * 4 + "p q r s t " * 4]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "u " * 6, 1, "x"), (0, None, 1, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs int, id string")
    got = find_runs(df).collect()
    assert len(got) == len(rows)
    seen = {r.doc_id: r for r in got}
    split = lambda t: (t or "").encode().split()
    for i, text in enumerate(texts):
        words = split(text)
        assert seen[i].n_words == len(words)
        if len(words) > 1000:  # one word over and over
            assert [tuple(r) for r in seen[i].runs] == [(0, len(words), 1)] and seen[i].collapsed == "word"
            continue
        runs = plain_runs(words, 6, 4)
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert [tuple(r) for r in seen[i].runs] == runs
        assert seen[i].collapsed.encode() == b" ".join(w for k, w in enumerate(words) if k not in dropped)
    assert seen[len(odd_texts)].collapsed == "go now"
    assert seen[None].collapsed == "u"
    assert find_runs(df.limit(0)).count() == 0
