"""Packing of documents into training sequences of a fixed number of tokens.

Bin packing by linear grouping. Large pieces are sorted by length and cut into
groups of equal cardinality, and every length is rounded up to the longest of
its group, which leaves a problem with few distinct sizes. For those sizes,
configurations (how many of each size share a sequence) are optimised one after
another, each used as often as the supply allows. The actual pieces then take
the places of their rounded sizes, and the small ones are put, longest first,
where they leave the least room.

Each task packs its own rows in windows of bounded memory, so nothing is
shuffled and no plan for the whole corpus is needed. A window of thousands of
documents loses at most about one sequence against an ideal packing.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.llm.worker import worker_tool
from plexus.session import ship_package

GROUPS = (24, 256)  # few groups suit many small pieces, many groups suit many large ones
WINDOW_TOKENS = 12_000_000  # 48 MB of token ids
MAX_WORDS = 600_000  # remembered words; all are dropped beyond this
MAX_WORD_CHARS = 64
OUTPUT_ROWS = 4096
TEXTS_AT_ONCE = 256
WORDS_AT_ONCE = 8192
PARTS_IN_TEXT = 256
# How some tokenizers split words, and the same for lower-case letters among the first 256 characters.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LETTERS, NUMBERS, SPACES = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
PARTS = re.compile(rf"[{LETTERS}]+|[{NUMBERS}]|'s|'t|'re|'ve|'m|'ll|'d|[^{SPACES}{LETTERS}{NUMBERS}]+")


def configurations(sizes: np.ndarray, supply: np.ndarray, capacity: int) -> Iterator[tuple[np.ndarray, int]]:
    """Configurations of few distinct sizes and how many sequences use each.

    Every configuration holds the largest size left and fills the rest as far as
    the sizes and their supply allow.
    """
    supply = supply.copy()
    while supply.any():
        first = int(np.flatnonzero(supply)[np.argmax(sizes[supply > 0])])
        room = capacity - int(sizes[first])
        left = supply.copy()
        left[first] -= 1
        # came[r]: the size that first completed a total of r.
        came, reached = np.full(room + 1, -1), np.zeros(room + 1, bool)
        reached[0] = True
        for i in np.flatnonzero(left):
            totals = np.flatnonzero(reached)
            for _ in range(int(left[i])):
                totals = totals[totals <= room - sizes[i]] + sizes[i]
                totals = totals[~reached[totals]]
                if not len(totals):
                    break
                reached[totals], came[totals] = True, i
        counts = np.zeros(len(sizes), np.int64)
        counts[first] = 1
        total = int(np.flatnonzero(reached)[-1])
        while total:
            counts[came[total]] += 1
            total -= int(sizes[came[total]])
        times = int((supply[counts > 0] // counts[counts > 0]).min())
        supply -= counts * times
        yield counts, times


def pack_lengths(lengths: np.ndarray, capacity: int, groups: tuple[int, ...] = GROUPS) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset in it for each length of 1 to ``capacity``, by the best number of groups."""
    return min((pack_in_groups(lengths, capacity, n) for n in groups), key=lambda packed: packed[0].max(initial=-1))


def pack_in_groups(lengths: np.ndarray, capacity: int, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Linear grouping of the large lengths into so many groups, then best fit of the small ones."""
    n = len(lengths)
    order = np.argsort(-lengths, kind="stable")
    large = order[: int((lengths > capacity // 8).sum())]
    sequence, offset = np.full(n, -1), np.zeros(n, np.int64)
    filled: list[int] = []
    if len(large):
        members = [list(g[::-1]) for g in np.array_split(large, min(groups, len(large)))]
        rounded = np.array([lengths[g].max() for g in members])
        for counts, times in configurations(rounded, np.array([len(g) for g in members]), capacity):
            places = np.repeat(np.arange(len(counts)), counts)
            for _ in range(times):
                at = 0
                for g in places:
                    piece = members[g].pop()
                    sequence[piece], offset[piece] = len(filled), at
                    at += int(lengths[piece])
                filled.append(at)
    # Open sequences by the room they have; the bits of `rooms` say which rooms occur.
    by_room: dict[int, list[int]] = {}
    rooms = 0
    for s, at in enumerate(filled):
        by_room.setdefault(capacity - at, []).append(s)
        rooms |= 1 << (capacity - at)
    for piece in order[len(large) :].tolist():
        size = int(lengths[piece])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            s = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, s = capacity, len(filled)
            filled.append(0)
        sequence[piece], offset[piece] = s, filled[s]
        filled[s] += size
        by_room.setdefault(room - size, []).append(s)
        rooms |= 1 << (room - size)
    return sequence, offset


class WordEncoder:
    """Token ids of texts whose tokenizer never joins characters across a space.

    Words are encoded once and remembered. Where the tokenizer ignores case and
    splits words as ``PARTS`` does, texts of Latin letters are taken apart the
    same way. Parts recur more often than words with their marks do, and many new
    ones are encoded as one text, which is cut again at the tokens that end a word.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, spec = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)
        self.known: dict[str, bytes] = {}
        self.added = [token["content"] for token in spec.get("added_tokens", [])]
        vocabulary, suffix = self.tokenizer.get_vocab(), spec["model"].get("end_of_word_suffix")
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        splits = [step.get("pattern") for step in (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])]
        upper, lower = self.encode_each(["ABCÉ", "abcé"])
        self.in_parts = bool(suffix) and {"Regex": SPLIT} in splits and upper == lower

    def encode_each(self, words: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes() for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def learn_words(self, new: list[str]) -> None:
        # The library's results are large, so only some words are encoded at once.
        for i in range(0, len(new), WORDS_AT_ONCE):
            some = new[i : i + WORDS_AT_ONCE]
            self.known.update(zip(some, self.encode_each(some)))

    def learn_parts(self, new: list[str]) -> None:
        for i in range(0, len(new), WORDS_AT_ONCE):
            some = [new[k : k + PARTS_IN_TEXT] for k in range(i, min(i + WORDS_AT_ONCE, len(new)), PARTS_IN_TEXT)]
            for parts, found in zip(some, self.tokenizer.encode_batch_fast([" ".join(p) for p in some], add_special_tokens=False)):
                ids = np.array(found.ids, "<u4")
                ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
                self.known.update(zip(parts, map(ids.tobytes().__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        split, in_parts = [], []
        for text in texts:
            plain = self.in_parts and is_latin(text) and not any(token in text for token in self.added)
            split.append(PARTS.findall(text.lower()) if plain else text.replace("\n", " ").split(" "))
            in_parts.append(plain)
        parts = set(chain.from_iterable(compress(split, in_parts))).difference(self.known)
        self.learn_parts(list(parts))
        words = set(chain.from_iterable(words for words, plain in zip(split, in_parts) if not plain)).difference(self.known)
        self.learn_words(list(words))
        out = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4") for words in split]
        for word in [w for w in parts | words if len(w) > MAX_WORD_CHARS]:
            del self.known[word]
        return out


def is_latin(text: str) -> bool:
    """Whether all characters are among the first 256, which no normalisation but that of case changes."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize every text and pack all of them into sequences of ``capacity`` tokens.

    A document is its token ids followed by ``end_id``. Only documents longer
    than ``capacity`` are cut, into pieces of that length and a last one that may
    be shorter. One row per piece: ``id_column``, ``piece`` (from 0), ``start``
    (the document's tokens before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``sequence_id`` and ``offset``. The pieces of a sequence
    follow each other without gaps from offset 0.

    The tokenizer must treat white space as a boundary and drop it. A null or
    empty text is a document of ``end_id`` alone; repeated rows and null ids are
    packed like any other; other columns are ignored. Sequences are never shared
    between tasks, so very small partitions should be coalesced first.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    names = ["id", "piece", "start", "length", "ids", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_tool(WordEncoder, tokenizer_json)
        next_sequence = TaskContext.get().partitionId() << 33
        ids, pieces, held = [], [], 0

        def window() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence, ids, pieces, held
            lengths = np.array([len(p[2]) for p in pieces])
            sequence, offset = pack_lengths(lengths, capacity)
            for i in range(0, len(pieces), OUTPUT_ROWS):
                part = pieces[i : i + OUTPUT_ROWS]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[i : i + OUTPUT_ROWS], id_type),
                        pa.array([p[0] for p in part], pa.int32()),
                        pa.array([p[1] for p in part], pa.int64()),
                        pa.array(lengths[i : i + OUTPUT_ROWS], pa.int64()),
                        pa.array([p[2].astype("<u4").tobytes() for p in part], pa.binary()),
                        pa.array(sequence[i : i + OUTPUT_ROWS] + next_sequence, pa.int64()),
                        pa.array(offset[i : i + OUTPUT_ROWS], pa.int64()),
                    ],
                    names,
                )
            next_sequence += int(sequence.max()) + 1
            ids, pieces, held = [], [], 0

        id_type = None
        for batch in batches:
            id_type = batch.column("id").type
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = [t or "" for t in part.column("text").to_pylist()]
                for key, tokens in zip(part.column("id").to_pylist(), encoder.encode_all(texts)):
                    tokens = np.append(tokens, np.uint32(end_id))
                    for piece, start in enumerate(range(0, len(tokens), capacity)):
                        ids.append(key)
                        pieces.append((piece, start, tokens[start : start + capacity]))
                    held += len(tokens)
                if held >= WINDOW_TOKENS:
                    yield from window()
        if pieces:
            yield from window()

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long"
    return rows.mapInArrow(pack, schema).withColumnRenamed("id", id_column)
