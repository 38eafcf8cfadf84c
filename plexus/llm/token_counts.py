"""Token counts of texts under a byte-level BPE vocabulary, without tokenizing them.

The vocabulary is compiled, as words need it, into a deterministic transducer
over bytes: a state is what has been read of the current word as far as it can
still matter, and each transition carries the change of the number of tokens.
Running a word through the transducer gives its token count exactly as merging
by rank would, in time linear in the word.

A text is read in chunks of fixed size. What a chunk does depends on how the
chunk before it ended, but only up to its first synchronising point (white
space after something else, where every word ends). Its state map is therefore
kept as that undecided head, the count of the decided part and the undecided
tail; maps compose associatively, and a scan over them gives the count of the
whole text in bounded memory.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.llm.worker import worker_tool
from plexus.session import ship_package

# Unicode white space, as the vocabulary's word pattern understands \s.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
BLOCKS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
CHUNK_CHARS = 1 << 20
MAX_STATES = 600_000  # the compiled part is dropped and rebuilt beyond this
MAX_BLOCKS = 800_000  # remembered blocks, likewise
MAX_BLOCK_CHARS = 64


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteTransducer:
    """Token counts of single words; transitions are worked out on first use.

    The last token of every prefix of a word is unique: it is the one token
    ending there that may stand after the last token of what precedes it. A
    state holds, for each suffix read so far that some token starts with, the
    last token before that suffix and how many tokens ago that was.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list) -> None:
        letters = byte_alphabet()
        raw = lambda token: bytes(letters[c] for c in token)
        special = {t for t in vocabulary if any(c not in letters for c in t)}
        self.tokens = {raw(t) for t in vocabulary if t not in special}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in merges)
        self.ranks = {(raw(a), raw(b)): i for i, (a, b) in enumerate(pairs)}
        self.prefixes = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.follows: dict[tuple[bytes | None, bytes], bool] = {}
        self.reset()

    def reset(self) -> None:
        start = (b"", ((0, None, 0),))
        self.states, self.ids, self.steps = [start], {start: 0}, {}

    def merged(self, parts: list[bytes]) -> list[bytes]:
        while len(parts) > 1:
            rank, i = min((self.ranks.get(p, 1 << 60), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2 :]]
        return parts

    def may_follow(self, last: bytes | None, token: bytes) -> bool:
        key = (last, token)
        if key not in self.follows:
            if len(self.follows) > MAX_STATES:
                self.follows.clear()
            both = [token] if last is None else [last, token]
            self.follows[key] = self.merged([bytes([b]) for b in b"".join(both)]) == both
        return self.follows[key]

    def step(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the change of the token count."""
        suffix, before = self.states[state]
        kept, emitted = [], None
        for size, last, ago in before:
            token = suffix[len(suffix) - size :] + bytes([byte])
            if emitted is None and token in self.tokens and self.may_follow(last, token):
                emitted = (token, 1 - ago)
            if token in self.prefixes:
                kept.append((size + 1, last, ago))
        token, change = emitted
        kept = [(size, last, ago + change) for size, last, ago in kept]
        longest = max((size for size, _, _ in kept), default=0)
        new = ((suffix + bytes([byte]))[len(suffix) + 1 - longest :], (*kept, (0, token, 0)))
        if new not in self.ids:
            self.ids[new] = len(self.states)
            self.states.append(new)
        self.steps[state << 8 | byte] = found = (self.ids[new], change)
        return found

    def count(self, word: bytes) -> int:
        if len(self.states) > MAX_STATES:
            self.reset()
        steps, state, tokens = self.steps, 0, 0
        for byte in word:
            state, change = steps.get(state << 8 | byte) or self.step(state, byte)
            tokens += change
        return tokens


class ChunkMap(NamedTuple):
    """What a chunk adds to a count, whatever precedes and follows it.

    ``decided`` is None for a chunk without a synchronising point; all of it is
    then in ``head``.
    """

    head: str
    decided: int | None
    tail: str


class TokenCounter:
    """Counts tokens as ``encode(text, add_special_tokens=False)`` of the vocabulary's library would."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        self.transducer = ByteTransducer(spec["model"]["vocab"], spec["model"]["merges"])
        added = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, added))) if added else None
        self.known: dict[str, int] = {}

    def block(self, text: str) -> int:
        found = self.known.get(text)
        if found is None:
            count = self.transducer.count
            found = sum(count(word.encode()) for word in WORDS.findall(text))
            if len(text) <= MAX_BLOCK_CHARS:
                if len(self.known) > MAX_BLOCKS:
                    self.known.clear()
                self.known[text] = found
        return found

    def blocks(self, text: str) -> int:
        return sum(map(self.block, BLOCKS.findall(text)))

    def chunk_map(self, chunk: str) -> ChunkMap:
        first, *rest = BLOCKS.findall(chunk)
        if not rest:
            return ChunkMap(first, None, "")
        return ChunkMap(first, sum(map(self.block, rest[:-1])), rest[-1])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.decided is None:
            return ChunkMap(a.head + b.head, b.decided, b.tail)
        if b.decided is None:
            return ChunkMap(a.head, a.decided, a.tail + b.head)
        return ChunkMap(a.head, a.decided + self.blocks(a.tail + b.head) + b.decided, b.tail)

    def plain(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        if len(text) <= chunk_chars:
            return self.blocks(text)
        maps = (self.chunk_map(text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars))
        whole = reduce(self.compose, maps)
        return self.blocks(whole.head) + (whole.decided or 0) + self.blocks(whole.tail)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        if self.special is None:
            return self.plain(text, chunk_chars)
        parts = self.special.split(text)
        return sum(self.plain(part, chunk_chars) for part in parts) + len(parts) - 1


def count_tokens(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file; it
    travels to the tasks with the code. One output row per input row: a null
    or empty text has no bytes and no tokens, repeated rows and null ids are
    kept, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_tool(TokenCounter, tokenizer_json)
        for batch in batches:
            texts = (t or "" for t in map(pa.StringScalar.as_py, batch.column("text")))
            sizes = [(len(t.encode()), counter.count(t)) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([b for b, _ in sizes], pa.int64()), pa.array([n for _, n in sizes], pa.int64())],
                ["id", "n_bytes", "n_tokens"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_column)
