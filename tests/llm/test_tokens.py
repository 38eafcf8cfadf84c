"""Token counts and packing against the tokenizers' own library."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plexus.llm.packing import pack_documents, pack_lengths
from plexus.llm.token_counts import TokenCounter, count_tokens


@pytest.fixture(scope="module")
def sample(data_root, odd_texts, spark):
    texts = [r.text for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").limit(300).collect()]
    return odd_texts + texts


def frame(spark, texts):
    """With other columns whose names clash with the results."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, length int, n_tokens string")


def test_counts_equal_the_library(spark, vocabulary, sample):
    library = Tokenizer.from_str(vocabulary("byte_bpe_50k.json"))
    want = [len(e.ids) for e in library.encode_batch([t or "" for t in sample], add_special_tokens=False)]
    got = {r.doc_id: r for r in count_tokens(frame(spark, sample), vocabulary("byte_bpe_50k.json")).collect()}
    assert [got[i].n_tokens for i in range(len(sample))] == want
    assert [got[i].n_bytes for i in range(len(sample))] == [len((t or "").encode()) for t in sample]


def test_counts_do_not_depend_on_chunks(vocabulary):
    draw = random.Random(3)
    counter = TokenCounter(vocabulary("byte_bpe_50k.json"))
    library = Tokenizer.from_str(vocabulary("byte_bpe_50k.json"))
    texts = ["".join(draw.choice("abcdeth  \n'.,ing1é$\t") for _ in range(draw.randint(1, 200))) for _ in range(500)]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert counter.count(text, draw.choice((1, 2, 7, 50))) == len(want.ids), repr(text)


def test_packing_holds_every_token_once(spark, vocabulary, sample):
    library = Tokenizer.from_str(vocabulary("word_bpe_49k.json"))
    want = {i: [*e.ids, 1] for i, e in enumerate(library.encode_batch([t or "" for t in sample], add_special_tokens=False))}
    rows = pack_documents(frame(spark, sample).coalesce(1), vocabulary("word_bpe_49k.json"), capacity=512).withColumn("crc", F.crc32("ids")).collect()
    documents, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.length, r.crc) == (len(documents.get(r.doc_id, [])), len(ids), zlib.crc32(r.ids))
        documents[r.doc_id] = documents.get(r.doc_id, []) + ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert documents == want
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist()
        assert sum(n for _, n in places) <= 512
    large = sum(r.length > 256 for r in rows)  # no two of them share a sequence
    assert len(sequences) <= 1.01 * max(large, sum(map(len, want.values())) / 512) + 1


def test_empty_table(spark, vocabulary):
    assert pack_documents(frame(spark, []), vocabulary("word_bpe_49k.json")).count() == 0
    assert count_tokens(frame(spark, []), vocabulary("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("kind", ["any", "halves", "large", "equal"])
def test_few_sequences_for_any_lengths(kind):
    draw = np.random.default_rng(1)
    lengths = {
        "any": draw.integers(1, 4097, 3000),
        "halves": draw.integers(1900, 2049, 1001),
        "large": draw.integers(2100, 4097, 500),
        "equal": np.full(999, 1365),
    }[kind]
    sequence, offset = pack_lengths(lengths, 4096)
    filled = np.bincount(sequence, lengths)
    assert filled.max() <= 4096
    best = max(-(-lengths.sum() // 4096), (lengths > 2048).sum(), 333 if kind == "equal" else 0, 501 if kind == "halves" else 0)
    assert len(filled) <= best * 1.03 + 1
