"""Licence families told apart by the classifier, on notices that training doesn't hold."""

from __future__ import annotations

import pytest

from plexus.llm.licenses import fit_licences, words_of

PROSE = [
    "The ferry was late and nobody on the pier seemed to mind the rain or the licence of the old captain.",
    "We walked along the river under the old stone bridge and talked about the public library.",
]
AFFERO = """The program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
General Public License as published by the Free Software Foundation, either version 3 of the License, or later."""
CASES = [
    (AFFERO, {"AGPL"}),
    (AFFERO.replace("Affero\n", ""), {"GPL"}),
    ("The photos are licensed under CC BY-ND 4.0, the maps too.", {"CC-BY-ND"}),
    ("The book is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", {"CC-BY-ND"}),
    ("All of it is licensed under CC BY-NC-SA 4.0.", {"CC-BY-NC-SA"}),
    ("Licensed under the Apache License, Version 1.1 (the License)", {"Apache-1.1"}),
    ("It is licensed under the Apache License, Version 2.0, as before.", {"Apache-2.0"}),
    ("Now released under the ISC License, formerly by the council.", {"ISC"}),
    # Licences that don't exist: the notices are alike, so only the classifier can turn them down.
    ("Licensed under the Apache License, Version 7.0.", set()),
    ("Licensed under the Harbour Public License, version 2.0.", set()),
    ("Released under the Ferry License.", set()),
    (PROSE[0], set()),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_licences(spark, PROSE * 3)


@pytest.mark.parametrize("text,families", CASES)
def test_families(model, text, families):
    assert {n.family for n in model.find(words_of(text), 0.5, 0.6)} == families


def test_a_notice_must_confirm_the_family(model):
    words = words_of(CASES[2][0])
    assert model.find(words, 0.5, 0.6) and not model.find(words, 0.5, 1.01)
