"""Licence notices in texts, found by a trained paragraph classifier.

A multinomial logistic regression over sparse word n-grams tells licence
families from each other and from unknown text. It is trained on variations of
well-known notices (cut, surrounded by prose) against paragraphs of the corpus,
notices with their words out of order, and notices of licences that don't exist:
with another name or version. Its probabilities are calibrated on held-out
paragraphs, which gives the class of unknown text a meaning of its own.

Every passage that repeats enough of some notice is put to the classifier, so a
paragraph can name several licences. The classifier says which family it is, if
any; a notice of that family must then confirm it.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.session import ship_package

UNKNOWN = "unknown"
NGRAMS = (2, 3)
WINDOW = 48  # words; longer paragraphs are read in windows that overlap by half
VARIATIONS = 40
PROSE_DOCUMENTS = 200
PROSE_PARAGRAPHS = 2000

# Notices by which texts name their licence, by family.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT license. See the LICENSE file for details.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ),
    "BSD": (
        "This project is released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "Apache-1.1": (
        "Licensed under the Apache Software License, Version 1.1.",
        "Licensed under the Apache License, Version 1.1.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "You can redistribute this library and/or modify it under the terms of the GNU Lesser General Public License",
        "free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-NC-SA": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-ND": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "EPL-2.0": (
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    "MPL-1.1": (
        "Licensed under the Mozilla Public License, version 1.1.",
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
    ),
    "public-domain": (
        "Released into the public domain under CC0 1.0.",
        "This is free and unencumbered software released into the public domain.",
    ),
}
# Words that tell licences apart; with others in their place, a notice is of no known licence.
NAMES = frozenset(
    "mit apache bsd gnu general affero lesser mozilla eclipse isc cc by creative commons attribution "
    "sharealike noncommercial noderivatives unencumbered domain cc0".split()
)
NEAR = 3  # words on both sides of a passage that the classifier also sees
PARAGRAPH = re.compile(r"\S[^\n]*(?:\n[^\S\n]*\S[^\n]*)*")
WORD = re.compile(r"(?:[A-Za-z0-9]|[^\x00-\x7f\s])+")  # the places of what words_of returns
CLOSING = ".,;:!?)\"'"  # belongs to the word before it
SEPARATORS = {c: " " for c in range(128) if not chr(c).isalnum()}


def words_of(text: str) -> list[str]:
    return text.lower().translate(SEPARATORS).split()


def ngrams(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + n]) for n in NGRAMS for i in range(len(words) - n + 1)}


def renamed(words: list[str], family: str, draw: random.Random) -> list[str] | None:
    """A notice of no known licence: some of its name replaced, or its version where the family has one."""
    of_version = [i for i, w in enumerate(words) if w.isdigit()] if family[-1].isdigit() else []
    of_name = [i for i, w in enumerate(words) if w in NAMES]
    if of_version and draw.random() < 0.5:
        changed = {of_version[0]: str(draw.randint(3, 9))}
    elif of_name:
        changed = {i: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for i in draw.sample(of_name, draw.randint(1, len(of_name)))}
    else:
        return None
    return [changed.get(i, w) for i, w in enumerate(words)]


def variations(prose: list[list[str]], seed: int = 0) -> Iterator[tuple[list[str], str]]:
    """Training paragraphs, as words, with their family."""
    draw = random.Random(seed)
    for family, notices in NOTICES.items():
        for words in map(words_of, notices):
            for _ in range(VARIATIONS):
                cut = words[: max(5, draw.randint(len(words) * 3 // 4, len(words)))]
                around = draw.choice(prose)[: draw.choice((0, 0, 5, 15, 30))] if prose else []
                yield (cut + around if draw.random() < 0.5 else around + cut), family
                other = renamed(words, family, draw)
                if other:
                    yield (other + around if draw.random() < 0.5 else around + other), UNKNOWN
            for _ in range(VARIATIONS // 2):
                yield draw.sample(words, len(words)), UNKNOWN
    yield from ((words, UNKNOWN) for words in prose)


@dataclass
class LicenceModel:
    """Weights of the n-grams of all notices, by class; the last class is unknown text."""

    classes: list[str]
    index: dict[tuple[str, ...], int]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0

    @cached_property
    def known_words(self) -> frozenset[str]:
        return frozenset(w for gram in self.index for w in gram)

    @cached_property
    def notices(self) -> dict[str, list[set[tuple[str, ...]]]]:
        return {family: [ngrams(words_of(n)) for n in notices] for family, notices in NOTICES.items()}

    def columns(self, grams: set[tuple[str, ...]]) -> list[int]:
        return sorted(self.index[g] for g in grams if g in self.index)

    def logits(self, columns: list[int]) -> np.ndarray:
        return self.bias + self.weights[:, columns].sum(1)

    def probabilities(self, columns: list[int]) -> np.ndarray:
        powers = self.sharpness * self.logits(columns)
        shares = np.exp(powers - powers.max())
        return shares / shares.sum()

    def likeness(self, family: str, grams: set[tuple[str, ...]]) -> float:
        """The largest share of a notice of the family that ``grams`` repeat."""
        return max(len(notice & grams) / len(notice) for notice in self.notices[family])

    @cached_property
    def shares(self) -> tuple[list[tuple[str, set[tuple[str, ...]]]], np.ndarray]:
        """All notices, and what share of each (row) an n-gram of the index (column) makes up."""
        notices = [(family, grams) for family, several in self.notices.items() for grams in several]
        table = np.zeros((len(notices), len(self.index)))
        for row, (_, grams) in zip(table, notices):
            row[self.columns(grams)] = 1 / len(grams)
        return notices, table

    def find(self, words: list[str], least_probability: float, least_likeness: float) -> list[Notice]:
        """All notices in a paragraph, in order."""
        notices, table = self.shares
        repeated: dict[int, list[list[int]]] = {}
        for start in range(0, max(1, len(words) - WINDOW // 2), WINDOW // 2):
            window = words[start : start + WINDOW]
            # Without two notice words the window has no n-gram of the model.
            if sum(map(self.known_words.__contains__, window)) < 2:
                continue
            columns = self.columns(ngrams(window))
            if columns:
                for i in np.flatnonzero(table[:, columns].sum(1) >= least_likeness - 1e-9).tolist():
                    stretches = repeated.setdefault(i, [])
                    if stretches and start <= stretches[-1][1]:
                        stretches[-1][1] = start + len(window)
                    else:
                        stretches.append([start, start + len(window)])
        found = []
        for i, stretches in repeated.items():
            for start, end in stretches:
                for first, last, _, covered in passages(words, start, end, notices[i][1], least_likeness):
                    passage = ngrams(words[max(0, first - NEAR) : last + NEAR])
                    chances = self.probabilities(self.columns(passage))
                    family, probability = self.classes[int(chances.argmax())], float(chances.max())
                    if family == UNKNOWN or probability < least_probability:
                        continue
                    likeness = self.likeness(family, passage)
                    if likeness >= least_likeness - 1e-9:
                        found.append(Notice(first, last, family, probability, likeness, covered))
        return settled(found)


@dataclass
class Notice:
    """A notice from word ``start`` to before word ``end``; ``covered`` are the words that it shares with a known one."""

    start: int
    end: int
    family: str
    probability: float
    likeness: float
    covered: set[int]


def passages(words: list[str], start: int, end: int, notice: set[tuple[str, ...]], least: float) -> list[tuple[int, int, float, set[int]]]:
    """The tightest places between two words that repeat a share of ``least`` of a notice; they don't overlap."""
    hits = [(i, i + n, gram) for i in range(start, end) for n in NGRAMS if i + n <= end and (gram := tuple(words[i : i + n])) in notice]
    spans = []
    for at, (first, _, _) in enumerate(hits):
        seen, last, best = set(), first, None
        for _, stop, gram in (hits[k] for k in range(at, len(hits))):
            if stop - first > WINDOW:
                break
            seen.add(gram)
            last = max(last, stop)
            likeness = len(seen) / len(notice)
            # Words in between cost a little, so that a notice doesn't reach for its like far away.
            if likeness >= least - 1e-9 and (best is None or likeness - (last - first) / 200 > best[0]):
                best = (likeness - (last - first) / 200, first, last, likeness, at)
        if best:
            spans.append(best)
    chosen: list[tuple[int, int, float, set[int]]] = []
    taken: set[int] = set()
    for _, first, last, likeness, at in sorted(spans, key=lambda s: (-s[0], s[1])):
        if taken.isdisjoint(range(first, last)):
            taken.update(range(first, last))
            inside = takewhile(lambda hit: hit[0] < last, (hits[k] for k in range(at, len(hits))))
            chosen.append((first, last, likeness, {w for i, stop, _ in inside if stop <= last for w in range(i, stop)}))
    return chosen


def settled(found: list[Notice]) -> list[Notice]:
    """Overlapping notices of a family as one; of two families that claim mostly the same words, the one with more likeness."""
    merged: list[Notice] = []
    for one in sorted(found, key=lambda f: (f.family, f.start)):
        last = merged[-1] if merged else None
        if last and last.family == one.family and one.start < last.end:
            last.end = max(last.end, one.end)
            last.covered |= one.covered
            last.probability, last.likeness = max(last.probability, one.probability), max(last.likeness, one.likeness)
        else:
            merged.append(one)
    kept: list[Notice] = []
    owners: dict[int, list[Notice]] = {}
    for one in sorted(merged, key=lambda f: (-f.likeness, -f.probability, f.start)):
        rivals = {id(r): r for w in one.covered for r in owners.get(w, ())}.values()
        if all(2 * len(one.covered & r.covered) <= min(len(one.covered), len(r.covered)) for r in rivals):
            kept.append(one)
            for w in one.covered:
                owners.setdefault(w, []).append(one)
    return sorted(kept, key=lambda f: (f.start, f.end))


def fit_licences(spark: SparkSession, prose: list[str], seed: int = 0) -> LicenceModel:
    """Train on the notices and on ``prose``, paragraphs that should mostly be without one."""
    classes = [*NOTICES, UNKNOWN]
    grams = sorted({g for notices in NOTICES.values() for n in notices for g in ngrams(words_of(n))})
    model = LicenceModel(classes, {g: i for i, g in enumerate(grams)}, np.zeros((len(classes), len(grams))), np.zeros(len(classes)))
    # Paragraphs that repeat most of a notice are no examples of ordinary prose.
    plain = [w for w in map(words_of, prose) if w and max(model.likeness(f, ngrams(w)) for f in NOTICES) < 0.5]
    rows = [(model.columns(ngrams(words)), classes.index(family)) for words, family in variations(plain, seed)]
    random.Random(seed).shuffle(rows)
    held = len(rows) // 4
    vectors = [(float(y), Vectors.sparse(len(grams), columns, [1.0] * len(columns))) for columns, y in rows[held:]]
    fitted = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=60, standardization=False).fit(
        spark.createDataFrame(vectors, ["label", "features"]).coalesce(1)
    )
    model.weights, model.bias = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()

    def loss(sharpness: float) -> float:
        model.sharpness = sharpness
        return -sum(np.log(model.probabilities(columns)[y] + 1e-12) for columns, y in rows[:held])

    model.sharpness = min((0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0), key=loss)
    return model


def scan_licences(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    least_probability: float = 0.5,
    least_likeness: float = 0.6,
    prose_documents: int = PROSE_DOCUMENTS,
    prose_paragraphs: int = PROSE_PARAGRAPHS,
) -> DataFrame:
    """Licence notices in every row's whole text, paragraph by paragraph.

    A paragraph is all lines up to a blank one, as notices are often wrapped. One
    row per notice, however many a paragraph has: ``id_column``, ``start`` and
    ``end`` (code points, end exclusive), ``family``, ``probability`` and
    ``likeness`` (the share of a notice of the family that it repeats). Null and
    empty texts and those without a notice have no rows; repeated rows have
    their own. As examples of prose the model sees up to ``prose_paragraphs``
    paragraphs from the beginnings of up to ``prose_documents`` different texts,
    chosen by a hash; the scan itself reads every text whole.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    # The draws are found first, so that tasks send the driver numbers, not texts.
    draws = rows.where("text is not null").select(F.xxhash64("text").alias("draw"), F.substring("text", 1, 20_000).alias("text"))
    drawn = [row["draw"] for row in draws.select("draw").distinct().orderBy("draw").limit(prose_documents).collect()]
    sample = draws.where(F.col("draw").isin(drawn)).dropDuplicates(["draw"]).orderBy("draw").collect()
    prose = [line for row in sample for line in row["text"].split("\n") if line.strip()][:prose_paragraphs]
    model = fit_licences(docs.sparkSession, prose)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                for paragraph in PARAGRAPH.finditer(text or ""):
                    notices = model.find(words_of(paragraph[0]), least_probability, least_likeness)
                    places = [m.span() for m in WORD.finditer(text, *paragraph.span())] if notices else []
                    for n in notices:
                        end = places[n.end - 1][1]
                        while end < paragraph.end() and text[end] in CLOSING:
                            end += 1
                        found.append((i, places[n.start][0], end, n.family, n.probability, n.likeness))
            at, *columns = zip(*found) if found else [()] * 6
            types = (pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(at, pa.int32())), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["id", "start", "end", "family", "probability", "likeness"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start int, end int, family string, probability double, likeness double"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_column)
