from __future__ import annotations

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    """Content of a tokenizer file by name."""
    return lambda name: Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: empty, blank, of other scripts, repeated and very long."""
    return [
        None, "", " ", "\n\n", "a", "same text here", "same text here", "  two  spaces\t and\ttabs \n", "don't WE'LL 12345 x1y2",
        "日本語のテキスト、空白なし。", "é è ñ ß İ ΣΑΣ é", "👩‍👩‍👧 🎉🎉", "<|endoftext|> in <|startoftext|>text<|endoftext|>",
        "x" * 30_000, "word " * 20_000, "　wide space s", "\x1c\x1d\x85control",
    ]
