"""The similarity join against comparing all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from plexus.llm import jaccard_join
from plexus.llm.components import connected_components, local_components
from plexus.llm.jaccard_join import Shingler, join_similar, prefix_length


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def all_pairs(texts: list[str | None], least: float) -> tuple[list[int], list[int]]:
    """Links per text and the first text of its component."""
    sets = [shingles(t) for t in texts]
    by_shingle: dict = {}
    for i, s in enumerate(sets):
        for shingle in s:
            by_shingle.setdefault(shingle, []).append(i)
    links, pairs = [0] * len(texts), []
    for i, s in enumerate(sets):
        for j, common in Counter(j for x in s for j in by_shingle[x] if j != i).items():
            if common >= least * (len(s) + len(sets[j]) - common):
                links[i] += 1
                pairs.append((i, j))
    a, b = np.array(pairs).reshape(-1, 2).T
    return links, local_components(len(texts), a, b).tolist()


def variants() -> list[str | None]:
    """Made-up texts: unrelated ones, chains of edits, copies, and odd rows."""
    draw = random.Random(5)
    words = ["w" + str(i) for i in range(3000)]
    texts: list[str | None] = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(80)]
    for start in range(6):
        chain = texts[start].split() + draw.choices(words, k=60)
        for _ in range(25):
            chain[draw.randrange(len(chain))] = draw.choice(words)
            texts.append(" ".join(chain))
    return [*texts, texts[3], texts[3], texts[90], None, "", "  \n ", "one", "one", "one two", "long " * 5000, "long " * 5001, "é" * 3_000_000]


@pytest.mark.parametrize("limits", [{}, {"block_rows": 7, "prefix_rows": 5}])
def test_links_and_classes_equal_all_pairs(spark, limits):
    texts = variants()
    df = spark.createDataFrame([(10 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_links string")
    got = {r["doc_id"] // 10: r for r in join_similar(df, **limits).collect()}
    links, roots = all_pairs(texts, 0.8)
    assert len(got) == len(texts)
    assert [got[i]["n_links"] for i in range(len(texts))] == links
    assert [got[i]["class_id"] // 10 for i in range(len(texts))] == roots


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")]
    got = join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_links"], r["class_id"]) for r in got) == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]
    assert join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shingles_of_long_texts_do_not_depend_on_pieces():
    tool = Shingler()
    text = " ".join(f"word{i % 70_000}" for i in range(150_000))
    assert len(tool.shingles(text)) == 70_000


def test_prefixes_shorten_until_the_target_recall():
    assert prefix_length(0.8, 0.5) == 6
    assert prefix_length(0.8, 0.999) == 4
    assert prefix_length(0.5, 0.9999) == 1


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(200)] + [(500, 501), (7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(path, "a long, b long")).collect())
    assert found == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_common_prefixes_lose_no_pair(spark, monkeypatch):
    # One tree and a short prefix, so that made-up texts with a common opening meet there or nowhere.
    for name, value in {"TREES": 1, "LABEL": 96, "prefix_length": lambda *_: 1}.items():
        monkeypatch.setattr(jaccard_join, name, value)
    opening, texts = " ".join(f"d{i}" for i in range(60)), []
    for n in range(40):
        own = " ".join(f"t{n}w{i}" for i in range(60))
        texts += [f"{opening} {own}", f"{opening} {own} more{n}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole, dealt = (sorted(map(tuple, join_similar(df, prefix_rows=rows).collect())) for rows in (1000, 5))
    assert dealt == whole and sum(row[2] for row in whole) > 40
