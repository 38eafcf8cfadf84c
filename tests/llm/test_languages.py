"""Languages of words: the chain against all labellings, and accuracy on texts kept from training."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from plexus.llm.languages import Chains, fit_languages, identify_languages, text_languages, text_words


def test_chain_equals_the_sum_over_all_labellings():
    draw = np.random.default_rng(3)
    lengths = np.array([3, 1, 0, 5, 2])
    emission, transition = draw.uniform(0.1, 2, (lengths.sum(), 3)), draw.uniform(0.1, 2, (3, 3))
    chains = Chains(lengths)
    placed = np.empty_like(emission)
    placed[chains.place] = emission
    before, after = chains.forward_backward(placed, transition)
    got = (before * after)[chains.place]
    got /= got.sum(1, keepdims=True)
    start = 0
    for n in lengths:
        own, want = emission[start : start + n], np.zeros((n, 3))
        for labels in itertools.product(range(3), repeat=int(n)):
            weight = np.prod([own[i, k] for i, k in enumerate(labels)]) * np.prod([transition[a, b] for a, b in itertools.pairwise(labels)])
            want[np.arange(n), list(labels)] += weight
        assert got[start : start + n] == pytest.approx(want / want.sum(1, keepdims=True)) if n else True
        start += n


def test_mixed_text_is_split_where_the_language_changes(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("length(text) > 300").select("text", "lang").collect()
    texts = {lang: [r.text for r in rows if r.lang == lang] for lang in ("de", "fr")}
    model = fit_languages([(t, lang) for lang, own in texts.items() for t in own[2:]])
    first, second = text_words(texts["de"][0])[:60], text_words(texts["fr"][0])[:40]
    (_, share, parts), = text_languages(model, [first + second])
    assert [model.languages[k] for _, k in parts] == ["de", "fr"]
    assert parts[0][0] == pytest.approx(60, abs=3) and share == pytest.approx(0.6, abs=0.05)


def test_accuracy_on_texts_kept_from_training(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    got = {r.doc_id: r for r in identify_languages(docs, ~held).collect()}
    asked = [r for r in docs.where(F.col("lang").isNotNull()).collect() if zlib.crc32(str(r.doc_id).encode()) % 3 == 1 and r.text]
    assert np.mean([got[r.doc_id].lang_pred == r.lang for r in asked]) > 0.98
    # The language column of held-out rows takes no part.
    hidden = docs.withColumn("lang", F.when(~held, F.col("lang")))
    again = {r.doc_id: r for r in identify_languages(hidden, ~held).collect()}
    assert again == got


def test_odd_rows(spark, odd_texts):
    texts = odd_texts + ["²³ 12_3"]
    rows = [(i, t, "xx" if i % 2 else "yy", 1, "x") for i, t in enumerate(texts)] + [(None, "some text", None, 1, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int, id string")
    got = {r.doc_id: r for r in identify_languages(df).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(texts):
        letters = any(map(str.isalpha, text or ""))
        assert (got[i].lang_pred == "und") == (not letters), text
        assert 0 <= got[i].score <= 1 and sum(p.words for p in got[i].parts) == len(text_words(text or ""))
    assert identify_languages(df.limit(0)).count() == 0
    assert {r.lang_pred for r in identify_languages(df.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}
