"""Mixing, sharding, fingerprints, quality, licences, personal data and embeddings on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from plexus.llm.components import local_components
from plexus.llm import embedding_links
from plexus.llm.embedding_links import SmallWorld, link_embeddings, unit
from plexus.llm.fingerprints import fingerprint, likeness
from plexus.llm.licenses import scan_licences
from plexus.llm.mixing import mix_sources
from plexus.llm.personal_data import KINDS, find_personal_data, fixed_spans, passes_luhn, redact
from plexus.llm.quality import isotonic, score_quality
from plexus.llm.sharding import shard_of, shuffle_into_shards


def frame(spark, texts, extra="shard string"):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], f"doc_id long, text string, {extra}")


def filled_targets(sizes: dict, weights=(5, 2, 1), most=3.0) -> dict:
    """Sharing by weight with stops, by repeating the rule."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    stopped: dict = {}
    while True:
        left = sum(sizes.values()) - sum(stopped.values())
        open_ = [s for s in order if s not in stopped]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = [s for s in open_ if share[s] > most * sizes[s] + 1e-9]
        if not above:
            return stopped | share
        stopped |= {s: most * sizes[s] for s in above}


def test_mix_meets_targets(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(["w"] * int(draw.lognormvariate(4, 1))), draw.choice(["b", "a", "é", None] + ["big"] * 8)) for i in range(4000)]
    rows += [(5000, None, "a"), (5001, "", "only empty"), (5002, "tiny source", "z"), (None, "x y", "a"), (7, rows[7][1], rows[7][2])]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    got = mix_sources(df).collect()
    assert len(got) == len(rows)
    sizes: dict = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    assert len(set(sizes.values())) == len(sizes)
    targets, by_size = filled_targets(sizes), {n: s for s, n in sizes.items()}
    taken: dict = {}
    for r in got:
        assert 0 <= r["copies"] <= 3
        source = by_size[r["source_size"]]
        assert r["target"] == pytest.approx(targets[source])
        taken[source] = taken.get(source, 0) + r["size"] * r["copies"]
    for source, words in taken.items():
        assert words == pytest.approx(targets[source], rel=0.01, abs=3), source
    again = mix_sources(df.repartition(7)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert mix_sources(df.limit(0)).count() == 0


def test_shards_hold_every_row_once(spark, odd_texts):
    df = frame(spark, odd_texts * 20).unionByName(frame(spark, ["copy"] * 50).withColumn("doc_id", F.lit(3).cast("long")))
    rows = shuffle_into_shards(df, 7, bucket_bytes=100_000).select("record.*", F.col("shard").alias("s"), "slot").collect()
    count = lambda rs: sorted((r["doc_id"], r["text"] or "") for r in rs)
    assert count(rows) == count(df.collect())
    for shard in {r["s"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["s"] == shard) == list(range(sum(r["s"] == shard for r in rows)))
    moves = spark.range(5000).select(shard_of(F.col("id"), 7).alias("a"), shard_of(F.col("id"), 8).alias("b")).collect()
    assert all(r.a == r.b or r.b == 7 for r in moves)
    assert 450 < sum(r.b == 7 for r in moves) < 800
    assert shuffle_into_shards(df.limit(0), 7).count() == 0


def test_shards_are_the_same_again(spark, odd_texts):
    df = frame(spark, [f"{t} {i}" for i, t in enumerate(odd_texts * 10) if len(t or "") < 1000])
    places = lambda: sorted(map(tuple, shuffle_into_shards(df.coalesce(1), 5).select("record.doc_id", "shard", "slot").collect()))
    default = spark.conf.get("spark.sql.shuffle.partitions")
    first = places()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    assert places() == first
    spark.conf.set("spark.sql.shuffle.partitions", default)


def test_fingerprints_follow_edits(spark, odd_texts):
    draw = random.Random(2)
    words = [f"word{i}" for i in range(500)]
    text = draw.choices(words, k=600)
    edited = lambda share: " ".join(draw.choice(words) if draw.random() < share else w for w in text)
    moved = " ".join(text[300:] + text[:300])
    texts = [" ".join(text), " ".join(text), edited(0.01), edited(0.05), edited(0.2), moved, " ".join(draw.choices(words, k=600))]
    rows = frame(spark, texts).select("doc_id", fingerprint(F.col("text")).alias("f"))
    first = rows.where("doc_id = 0").select(F.col("f").alias("g"))
    near = [r[0] for r in rows.join(first).orderBy("doc_id").select(likeness(F.col("f"), F.col("g"))).collect()]
    assert near[0] == near[1] == 1
    assert near[1] > near[2] > near[3] > near[4] > near[6]
    assert near[6] < 0.2 and 0.5 < near[5] < 1
    odd = [tuple(r.f) for r in frame(spark, odd_texts).select("doc_id", fingerprint(F.col("text")).alias("f")).orderBy("doc_id").collect()]
    assert all(odd) and odd[0] == odd[1] and odd[5] == odd[6] and len(set(odd)) == len(odd) - 2


def test_quality_is_learnt_from_text(spark, odd_texts):
    draw = random.Random(1)
    words = "the of and rain river stone light walking under table seven green quiet people letter".split()
    good = [" ".join(draw.choices(words, k=draw.randint(20, 200))) + "." for _ in range(300)]
    bad = [" ".join(w + draw.choice(("###", "$$$")) for w in draw.choices(words, k=draw.randint(20, 200))) for _ in range(150)]
    texts = good + bad + odd_texts
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(450)] + [(999_999, 1), (3, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(frame(spark, texts, "score string"), labels, F.col("doc_id") % 3 != 0).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    held = [i for i in range(0, 450, 3)]
    assert np.mean([(scores[i] >= 0.7) == (i < 300) for i in held]) > 0.97
    nothing = score_quality(frame(spark, texts[:5]), labels.limit(0)).collect()
    assert {r.score for r in nothing} == {0.5}
    assert isotonic(np.array([1.0, 3, 2, 2, 5]), np.ones(5)).tolist() == pytest.approx([1, 7 / 3, 7 / 3, 7 / 3, 5])


def test_licence_notices_are_found_in_prose(spark, odd_texts):
    prose = "The ferry was late and nobody on the pier seemed to mind the rain or the licence of the old captain."
    texts = [
        prose + "\nLicensed under the Apache License, Version 2.0.\n" + prose, "Released under the MIT License.", prose,
        "My driver's license, version of 2019, was under the public library desk.",
        "Copyright 2020 Someone. This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        prose * 30 + " This work is licensed under a Creative Commons Attribution 4.0 International License. " + prose * 30,
    ]
    rows = scan_licences(frame(spark, texts + odd_texts, "family string")).collect()
    assert {r.doc_id: r.family for r in rows} == {0: "Apache-2.0", 1: "MIT", 4: "GPL", 5: "CC-BY"}
    assert texts[0][rows[0].start : rows[0].end] == "Licensed under the Apache License, Version 2.0."
    assert scan_licences(frame(spark, [])).count() == 0


def test_a_paragraph_can_name_several_licences(spark):
    filler = "the rain fell on the pier and nobody there seemed to mind it at all " * 5
    several = f"Released under the MIT License. {filler}Licensed under CC BY 4.0. {filler}Released under the MIT License."
    dual = "Licensed under the MIT license and the Apache License, Version 2.0."
    rows = scan_licences(frame(spark, [several, dual])).orderBy("doc_id", "start").collect()
    assert [r.family for r in rows if r.doc_id == 0] == ["MIT", "CC-BY", "MIT"]
    assert several[rows[1].start : rows[1].end] == "Licensed under CC BY 4.0."
    assert sorted(r.family for r in rows if r.doc_id == 1) == ["Apache-2.0", "MIT"]


def test_wrapped_licence_texts_are_found(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:"""
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation, either version 3 of the License, or"""
    texts = [f"Copyright 2020 Someone\n\n{mit}\n\n{bsd}\n", gpl.format(""), gpl.format("Lesser ")]
    rows = scan_licences(frame(spark, texts)).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.family) for r in rows] == [(0, "MIT"), (0, "BSD"), (1, "GPL"), (2, "LGPL")]
    assert texts[0][rows[0].start : rows[0].end] == mit.split(" including")[0]


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if (
                kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) < 256 or kind == "phone" and 9 <= len(digits) <= 15
                or kind == "card" and 12 <= len(digits) <= 19 and passes_luhn(digits)
            ):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def test_fixed_formats_equal_plain_patterns():
    # Random strings of fragments; none is anyone's data.
    draw = random.Random(8)
    bits = ["@", ".", "a", "b.c", "1", "22", "-", " ", "+", "+1 ", "_", "4111111111111111", "1.2.3.4", "(555)", "é", "%"]
    for _ in range(20_000):
        text = "".join(draw.choices(bits, k=draw.randint(1, 40)))
        assert fixed_spans(text) == plain_spans(text), text
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert fixed_spans("1" * 500_000 + "a" * 500_000 + "@") == []


def test_contexts_lead_to_unknown_identifiers(spark, odd_texts):
    # Made-up contact lines: all but the last few numbers have a known format.
    texts = [f"Any questions? hotline +1 (204) 555-{1000 + i} is open" for i in range(40)]
    texts += ["Any questions? hotline 5550199 is open", "the year 1999 and the number 1234567 of stars"]
    rows = {r.doc_id: r for r in find_personal_data(frame(spark, texts + odd_texts, "fixed string")).collect()}
    assert len(rows) == len(texts + odd_texts)
    assert all([s["kind"] for s in rows[i]["fixed"]] == ["phone"] and not rows[i]["learnt"] for i in range(40))
    assert [(texts[40][s["start"] : s["end"]], s["kind"]) for s in rows[40]["learnt"]] == [("5550199", "like_phone")]
    assert not any(rows[i]["learnt"] or rows[i]["fixed"] for i in range(41, len(rows)))
    assert redact("a b c d", [(2, 3, "x"), (2, 5, "y"), (6, 7, "z")]) == "a <x> <z>" and redact(None, []) is None


def test_numbers_with_the_checksum_of_an_address_stay(spark):
    # A made-up address and a made-up number of the same length and CRC-32.
    texts = ["write to a0002360@example.com today", "the count was 88888888888880001934 in all"]
    rows = {r.doc_id: r for r in find_personal_data(frame(spark, texts)).collect()}
    assert [s["kind"] for s in rows[0]["fixed"]] == ["email"]
    assert not rows[1]["fixed"] and not rows[1]["learnt"]


def test_embedding_links_against_brute_force(spark):
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(60, 16))
    near = np.repeat(centres[:6], 70, axis=0) + 0.12 * draw.normal(size=(420, 16))
    vectors = np.vstack([centres, near, draw.normal(size=(900, 16)), np.repeat(centres[:1], 30, axis=0), 3 * centres[1:2]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0], [1.0, 2.0]]
    df = spark.createDataFrame(rows + [(10_000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in link_embeddings(df).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(got[10_000 + i].n_links == 0 and got[10_000 + i].component_id == 10_000 + i for i in range(len(odd)))
    links = np.array([got[i].n_links for i in range(len(rows))])
    assert (links <= linked.sum(1)).all() and links.sum() >= 0.98 * linked.sum()
    roots = local_components(len(rows), *np.nonzero(linked))
    assert np.mean([got[i].component_id == roots[i] for i in range(len(rows))]) > 0.99
    assert link_embeddings(df.limit(0)).count() == 0


def test_beams_widen_until_links_are_found():
    class Shallow(SmallWorld):
        """Narrow beams find a vector itself but nothing beside it."""

        def links(self, queries, least, beam):
            return np.nonzero(queries @ self.vectors.T >= (least if beam >= 64 else 0.999))

    vectors = unit(np.random.default_rng(3).normal(size=(3000, 32))).astype(np.float32)
    assert Shallow(vectors, []).audited_beam(0.9, 0.98) == 64
    assert SmallWorld.build(vectors[:1]).audited_beam(0.9, 0.98) == 16


def test_searches_hold_a_bounded_number_of_marks(monkeypatch):
    held = []

    class Watched(SmallWorld):
        def walk(self, table, queries, *rest):
            held.append(len(table) * len(queries))
            return super().walk(table, queries, *rest)

    vectors = unit(np.random.default_rng(4).normal(size=(2000, 8))).astype(np.float32)
    graph = Watched.build(vectors)
    monkeypatch.setattr(embedding_links, "SEEN", 40_000)
    held.clear()
    assert {(i, i) for i in range(2000)} <= {pair for a, b in graph.link_batches(vectors, 0.99, 64) for pair in zip(a.tolist(), b.tolist())}
    assert max(held) <= 40_000
