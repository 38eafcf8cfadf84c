"""Identifiers without a fixed format, found by the words beside them."""

from __future__ import annotations

from plexus.llm.personal_data import candidates, contexts, find_personal_data


def test_contexts_lead_to_numbers_in_groups_and_local_addresses(spark):
    # Made-up contact lines. Most numbers and addresses have a fixed format, the last ones don't.
    texts = [f"Call +1 (555) 010-{i:04d} now" for i in range(40)] + [f"mailto user{i}@example.com please" for i in range(40)]
    texts += ["Call 0171 555 019 now", "mailto root@localhost please", "Call everybody now", "mailto nobody please", "Take 12 of 0171 555 020 boxes"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(texts[r.doc_id][s.start : s.end], s.kind) for s in r.learnt] for r in find_personal_data(rows).collect()}
    assert got == {i: [] for i in range(len(texts))} | {80: [("0171 555 019", "like_phone")], 81: [("root@localhost", "like_email")]}


def test_beliefs_spread_until_nothing_is_new(spark):
    # Made-up numbers. Those of each step stand beside its word, and also beside the next one's, with as many new ones.
    number = lambda step, i: f"+1 (555) 010-{i:04d}" if step == 0 else f"{step}{i:03d}77777"
    beside = [(word, number(step, i)) for word in range(7) for step in (word, word + 1) for i in range(4)]
    texts = [f"step{word} {value}" for word, value in beside] + ["elsewhere 123456789"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learnt = {r.doc_id for r in find_personal_data(rows, min_trust=0.5, min_seeds=4).collect() if r.learnt}
    assert learnt == set(range(4, len(beside)))


def test_long_words_and_values_are_whole():
    text = f"{'w' * 500}: {'9' * 300}x, then"
    (start, end), = candidates(text, [])
    assert text[start:end] == "9" * 300 + "x"
    assert list(contexts(text, [(start, end, None)])) == [["before " + "w" * 500, "after then"]]
    assert list(candidates("a" * 300_000 + " " * 300_000 + "@ .. 1 2 3", [])) == [(600_001 - 1, 600_001)]
