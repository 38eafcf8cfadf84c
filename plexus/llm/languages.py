"""The language of every word of a text, and so of the text, by a linear-chain conditional random field.

A word speaks for a language by its affixes and the other character n-grams
inside it, and by its entry in the lexicon of words seen in training. The
languages of neighbouring words speak for each other by learned transitions.
The forward-backward algorithm joins both into a probability of each language
for each word, also where a text changes from one language to another.

Training data are texts with one language each. To learn how long languages
last in mixed texts, their pieces are chained in random order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plexus.session import ship_package

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
TABLE_BITS = 17
BLOCK_CHARS = 1 << 22  # characters of text examined together
SAMPLE_TEXTS = 500  # at most, of each language, for training
PIECE_WORDS = 60  # at most, from one place of a text
RESCALE = 8  # steps after which probabilities are brought back to a sum of 1


@dataclass
class Features:
    """Hashed features of words: those of word i are ``table_rows[first[i]:first[i + 1]]``."""

    table_rows: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Features:
        joined = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        ends = np.cumsum(sizes)
        word, rest = np.repeat(np.arange(len(words)), sizes), np.repeat(ends, sizes) - np.arange(len(joined))
        mixed = joined * np.uint64(0x9E3779B97F4A7C15)
        found, owner = [], []
        gram = mixed.copy()
        for width in (2, 3, 4):  # with the blanks around a word, these hold its affixes
            gram = (gram[:-1] ^ (gram[:-1] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + mixed[width - 1 :]
            inside = rest[: len(gram)] >= width
            found.append(gram[inside])
            owner.append(word[: len(gram)][inside])
        # The lexicon entry: all characters with their places.
        places = np.uint64(2) * (np.arange(len(joined), dtype=np.uint64) - np.repeat(ends - sizes, sizes).astype(np.uint64)) + np.uint64(1)
        found.append(np.add.reduceat((mixed ^ (mixed >> np.uint64(29))) * places, ends - sizes) if len(words) else mixed)
        owner.append(np.arange(len(words)))
        rows, owner = np.concatenate(found), np.concatenate(owner)
        rows = ((rows ^ (rows >> np.uint64(32))) * np.uint64(0x94D049BB133111EB) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        return cls(rows[order], np.searchsorted(owner[order], np.arange(len(words) + 1)))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum of ``weights`` over the features of each word."""
        return np.add.reduceat(weights[self.table_rows], self.first[:-1]) if len(self.table_rows) else np.zeros((0, weights.shape[1]))


class Chains:
    """Places of the words of many texts, first words first, so that one step handles a word of every text."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        self.active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
        self.offsets = np.concatenate([[0], np.cumsum(self.active)])
        rank = np.empty(len(lengths), np.int64)
        rank[order] = np.arange(len(lengths))
        step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.place = self.offsets[step] + np.repeat(rank, lengths)  # of each word, the texts one after another

    def forward_backward(self, emission: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words in order of place: the evidence up to each word, and that after it."""
        before, after, back = emission.copy(), np.ones_like(emission), transition.T.copy()
        steps = list(zip(self.offsets[:-2].tolist(), self.offsets[1:-1].tolist(), self.active[1:].tolist()))
        for k, (last, now, n) in enumerate(steps):
            joint = before[last : last + n] @ transition
            if k % RESCALE == 0:
                joint /= joint.sum(1, keepdims=True)
            before[now : now + n] *= joint
        for k, (last, now, n) in enumerate(reversed(steps)):
            joint = (after[now : now + n] * emission[now : now + n]) @ back
            if k % RESCALE == 0:
                joint /= joint.sum(1, keepdims=True)
            after[last : last + n] = joint
        return before, after


@dataclass
class LanguageModel:
    """Weights of hashed features and of transitions, for each language."""

    languages: list[str]
    weights: np.ndarray
    transition: np.ndarray  # logarithms; rows lead to columns

    def emission(self, features: Features) -> np.ndarray:
        scores = features.scores(self.weights)
        return np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30))

    def probabilities(self, texts: list[list[str]]) -> np.ndarray:
        """A row for every word of every text: the probability of each language."""
        numbers: dict[str, int] = {}
        kinds = np.array([numbers.setdefault(w, len(numbers)) for words in texts for w in words], np.int64)
        chains = Chains(np.array([len(words) for words in texts], np.int64))
        emission = np.empty((len(kinds), len(self.languages)))
        emission[chains.place] = self.emission(Features.of(list(numbers)))[kinds]
        before, after = chains.forward_backward(emission, np.exp(self.transition))
        joint = (before * after)[chains.place]
        return joint / joint.sum(1, keepdims=True)


def text_words(text: str) -> list[str]:
    """Its words in lower case; none without a letter, since numbers such as superscripts match too."""
    return WORD.findall(text.lower()) if any(map(str.isalpha, text)) else []


def fit_languages(samples: list[tuple[str, str]], rounds: int = 40, ridge: float = 1e-4, seed: int = 0) -> LanguageModel:
    """Fit on (text, language) pairs by adaptive gradient steps on the likelihood of all languages of all words."""
    draw = np.random.default_rng(seed)
    languages = sorted({language for _, language in samples})
    pieces: list[tuple[int, list[str]]] = []
    for text, language in samples:
        words = text_words(text)
        size = int(draw.integers(3, PIECE_WORDS + 1))
        at = int(draw.integers(0, max(1, len(words) - size + 1)))
        if words:
            pieces.append((languages.index(language), words[at : at + size]))
    model = LanguageModel(languages, np.zeros((1 << TABLE_BITS, len(languages))), np.zeros((len(languages),) * 2))
    if len(languages) < 2 or not pieces:
        return model
    draw.shuffle(pieces)
    chained = [pieces[i : i + 8] for i in range(0, len(pieces), 8)]
    numbers: dict[str, int] = {}
    kinds = np.array([numbers.setdefault(w, len(numbers)) for _, words in pieces for w in words], np.int64)
    truth = np.repeat([language for language, _ in pieces], [len(words) for _, words in pieces])
    chains = Chains(np.array([sum(len(words) for _, words in chain) for chain in chained], np.int64))
    features, total = Features.of(list(numbers)), len(kinds)
    used, features.table_rows = np.unique(features.table_rows, return_inverse=True)
    fitted, per_word = LanguageModel(languages, model.weights[used], model.transition), np.diff(features.first)
    starts = np.cumsum([0, *(sum(len(words) for _, words in chain) for chain in chained)])[:-1]
    follows = np.ones(total, bool)
    follows[starts] = False
    later = np.flatnonzero(follows)
    seen = np.zeros_like(model.transition)
    np.add.at(seen, (truth[later - 1], truth[later]), 1)
    steps = [np.full_like(fitted.weights, 1e-8), np.full_like(model.transition, 1e-8)]
    for _ in range(rounds):
        emission = np.empty((total, len(languages)))
        emission[chains.place] = fitted.emission(features)[kinds]
        moves = np.exp(fitted.transition)
        before, after = chains.forward_backward(emission, moves)
        expected = (before * after)[chains.place]
        expected /= expected.sum(1, keepdims=True)
        errors = -expected
        errors[np.arange(total), truth] += 1
        by_kind = np.stack([np.bincount(kinds, column, len(numbers)) for column in errors.T], 1)
        spread = np.repeat(by_kind, per_word, 0)
        slope = np.stack([np.bincount(features.table_rows, column, len(used)) for column in spread.T], 1) / total
        here, there = before[chains.place[later - 1]], (emission * after)[chains.place[later]]
        shares = moves * ((here / ((here @ moves) * there).sum(1, keepdims=True)).T @ there)
        slopes = [slope - ridge * fitted.weights / 100, (seen - shares) / total]
        for part, gradient, squares in zip((fitted.weights, fitted.transition), slopes, steps):
            squares += gradient**2
            part += 0.3 * gradient / np.sqrt(squares)
    model.weights[used] = fitted.weights
    return model


def training_sample(docs: DataFrame, may_learn: Column, texts: int, id_column: str, text_column: str, lang_column: str) -> list[tuple[str, str]]:
    """Up to ``texts`` documents of each language, drawn by a hash of the id; only their texts are fetched."""
    known = docs.where(may_learn & F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    named = known.select(F.col(id_column).alias("id"), F.col(lang_column).cast("string").alias("lang"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    drawn = named.withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts).select("id").distinct()
    rows = known.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.col(lang_column).cast("string").alias("lang"))
    return sorted((r.text, r.lang) for r in rows.join(F.broadcast(drawn), "id").select("text", "lang").collect())


def identify_languages(
    docs: DataFrame,
    may_learn: Column | None = None,
    sample_texts: int = SAMPLE_TEXTS,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """``id_column``, ``lang_pred``, ``score`` and ``parts`` of every row's whole text.

    The model learns from at most ``sample_texts`` documents of each value of
    ``lang_column``, among those that ``may_learn`` admits. ``lang_pred`` is the language
    of most words, each counted by its probabilities, and ``score`` its share.
    ``parts`` lists the stretches of words of one language, in order, as (words,
    lang). A text that is null or has no letter gets ``und``, a score of 0 and no
    parts, and so does every text if no row has a language. Results depend on the
    text alone; repeated rows and null ids are kept, other columns are ignored.
    """
    ship_package(docs.sparkSession)
    admitted = F.lit(True) if may_learn is None else may_learn
    model = fit_languages(training_sample(docs, admitted, sample_texts, id_column, text_column, lang_column))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    part = pa.struct([("words", pa.int64()), ("lang", pa.string())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = shared.value.languages
        for batch in batches:
            texts, at = batch.column("text"), 0
            sizes = np.cumsum([len(t) for t in map(pa.StringScalar.as_py, texts)])
            for block in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(sizes // BLOCK_CHARS)) + 1):
                found = list(text_languages(shared.value, [text_words(texts[int(i)].as_py()) for i in block])) if names else [(-1, 0.0, [])] * len(block)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(at, len(block)),
                        pa.array([names[best] if best >= 0 else UNKNOWN for best, _, _ in found], pa.string()),
                        pa.array([share for _, share, _ in found], pa.float64()),
                        pa.array([[{"words": n, "lang": names[k]} for n, k in parts] for _, _, parts in found], pa.list_(part)),
                    ],
                    ["id", "lang_pred", "score", "parts"],
                )
                at += len(block)

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    labelled = rows.mapInArrow(label, f"id {kind}, lang_pred string, score double, parts array<struct<words:long,lang:string>>")
    return labelled.withColumnRenamed("id", id_column)


def text_languages(model: LanguageModel, texts: list[list[str]]) -> Iterator[tuple[int, float, list[tuple[int, int]]]]:
    """For each text its main language (-1: none), that one's share, and the stretches (words, language)."""
    chances, at = model.probabilities(texts), 0
    for words in texts:
        own = chances[at : at + len(words)]
        at += len(words)
        if not words:
            yield -1, 0.0, []
            continue
        shares, labels = own.mean(0), own.argmax(1)
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(labels)) + 1, [len(words)]])
        yield int(shares.argmax()), float(min(shares.max(), 1.0)), list(zip(np.diff(cuts).tolist(), labels[cuts[:-1]].tolist()))
