"""Personal data in texts: fixed formats, and what their contexts lead to.

E-mail and IP addresses, card and phone numbers have formats that rules can
find. They are the seeds of a bootstrap that finds identifiers no rule knows:
the words beside seeds are lexical patterns, the values seen beside those words
are instances, and both are scored on their graph in turn. A pattern is trusted
for a kind when nearly all distinct values beside it are believed to be of that
kind; a value beside a trusted pattern is then believed to be of it too, and
supports further patterns in the next round, until a round finds nothing new.

Tasks read each text once and write its spans and candidates to a table beside
the session's checkpoints. Scoring joins and groups that much smaller table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.session import ship_package, work_dir

KINDS = ("email", "ip", "card", "phone")
MIN_TRUST = 0.9  # share of a pattern's distinct values that are believed to be of its kind
MIN_SEEDS = 5  # and the least number of them
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive quantifiers keep long runs of digits linear; they match the same spans.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"[0-9]++((?:\.[0-9]++){3})?+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
EDGES = "\"'.,;:()[]<>=!?"
# Groups of digits, and other words with a digit or an @.
GROUP = r"[(+]?[0-9][0-9().-]*+"
VALUE = re.compile(rf"(?<!\S)(?:{GROUP}(?:\x20{GROUP})*(?![^\s{re.escape(EDGES)}])|[^\s0-9@]*+[0-9@]\S*+)")
TEXTS_AT_ONCE = 512


def passes_luhn(digits: str) -> bool:
    """The check digit of card numbers: every second digit from the right counts double."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, @ and a domain with a dot; a local part starts as early as it can."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            free = found.end()
            yield start, free
        at = text.find("@", free if found else at + 1)


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of everything in a fixed format, in order of start and then of ``KINDS``."""
    spans = [(s, e, 0) for s, e in find_emails(text)]
    for m in ADDRESS.finditer(text):
        if m[1] and all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split(".")):
            spans.append((*m.span(), 1))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((*m.span(), 2))
    for m in PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
            spans.append((*m.span(), 3))
    return [(s, e, KINDS[k]) for s, e, k in sorted(spans, key=lambda x: (x[0], x[2]))]


def candidates(text: str, spans: list[tuple[int, int, str]]) -> Iterator[tuple[int, int]]:
    """Words and groups of digits with five digits or more, and words with an @, that touch none of ``spans``."""
    taken = iter([*spans, (len(text) + 1, len(text) + 1, "")])
    start_taken, end_taken, _ = next(taken)
    for m in VALUE.finditer(text):
        value = m[0]
        start, end = m.start() + len(value) - len(value.lstrip(EDGES)), m.end() - len(value) + len(value.rstrip(EDGES))
        while end_taken <= start:
            start_taken, end_taken, _ = next(taken)
        if start < end <= start_taken and ("@" in value or sum(map(value.count, "0123456789")) >= 5):
            yield start, end


def contexts(text: str, spans: list[tuple[int, int, str | None]]) -> Iterator[list[str]]:
    """The lexical patterns of each span: the word before it and the word after it, up to the next span."""
    ends, starts = [0, *(end for _, end, _ in spans)], [*(start for start, _, _ in spans[1:]), len(text)]
    for (start, end, _), free, until in zip(spans, ends, starts):
        before, after = text[free:start].rsplit(None, 1)[-1:], text[end:until].lstrip(EDGES).split(None, 1)[:1]
        words = (("before", before), ("after", after))
        yield [f"{side} {w.strip().strip(EDGES).lower()}" for side, found in words for w in found if w.strip().strip(EDGES)]


def value_hash(value: str) -> int:
    """64 bits that tell values apart, as a signed number."""
    return int.from_bytes(blake2b(value.encode(), digest_size=8).digest(), "big", signed=True)


def believed_values(seen: DataFrame, min_trust: float, min_seeds: int) -> DataFrame:
    """``value`` and ``kind`` of values without a fixed format that trusted patterns lead to.

    ``seen`` has ``value``, ``kind`` (null for candidates) and ``patterns``. A
    value keeps the kind that it gets first.
    """
    edges = seen.select("value", "kind", F.explode("patterns").alias("pattern")).distinct().checkpoint()
    per_pattern = edges.groupBy("pattern").agg(F.count_distinct("value").alias("values")).where(F.col("values") >= min_seeds).checkpoint()
    pairs = edges.select("pattern", "value").distinct()
    asked = edges.where("kind is null").select("value", "pattern")
    seeds = edges.where("kind is not null").select("value", "kind").distinct()
    believed, learnt, new = seeds, seeds.limit(0), True
    while new:
        known = pairs.join(believed, "value").groupBy("pattern", "kind").agg(F.count("*").alias("known"))
        trusted = known.join(per_pattern, "pattern").where((F.col("known") >= min_seeds) & (F.col("known") >= min_trust * F.col("values")))
        # A value that patterns of several kinds lead to takes the kind with most known values.
        found = (
            asked.join(believed, "value", "left_anti").join(trusted.select("pattern", F.col("kind").alias("of"), "known"), "pattern")
            .groupBy("value").agg(F.max(F.struct("known", "of"))["of"].alias("kind")).checkpoint()
        )
        new = not found.isEmpty()
        believed, learnt = believed.unionByName(found), learnt.unionByName(found)
    return learnt


def find_personal_data(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_trust: float = MIN_TRUST,
    min_seeds: int = MIN_SEEDS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Personal data in every row's whole text.

    One row per input row: ``id_column``, the columns named in ``keep``,
    ``fixed`` (spans in fixed formats) and ``learnt`` (spans that contexts led
    to), both arrays of (start, end, kind) in code points, end exclusive, in
    order. Learnt spans never touch fixed ones; their kinds read
    ``like_email`` and so on. Null and empty texts have no spans; repeated rows
    and null ids are kept.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "personal-data")
    ship_package(spark)
    rows = docs.select(
        F.struct(F.col(id_column), *(F.col(c) for c in keep)).alias("record"), F.col(text_column).cast("string").alias("text")
    )
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
    sight = pa.struct([*span, ("value", pa.int64()), ("patterns", pa.list_(pa.string()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, len(b), TEXTS_AT_ONCE)):
            fixed, seen = [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                spans = fixed_spans(text)
                both = sorted([*spans, *((s, e, None) for s, e in candidates(text, spans))], key=lambda span: span[:2])
                fixed.append([dict(zip(("start", "end", "kind"), s)) for s in spans])
                seen.append(
                    [
                        {"start": s, "end": e, "kind": k, "value": value_hash(text[s:e]), "patterns": patterns}
                        for (s, e, k), patterns in zip(both, contexts(text, both))
                    ]
                )
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(range(row, row + len(batch)), pa.int64()), batch.column("record"),
                    pa.array(fixed, pa.list_(span)), pa.array(seen, pa.list_(sight)),
                ],
                ["row", "record", "fixed", "seen"],
            )
            row += len(batch)

    spans_type = "array<struct<start: int, end: int, kind: string>>"
    seen_type = "array<struct<start: int, end: int, kind: string, value: long, patterns: array<string>>>"
    record = rows.schema["record"].dataType.simpleString()
    rows.mapInArrow(find, f"row long, record {record}, fixed {spans_type}, seen {seen_type}").write.parquet(path)

    found = spark.read.parquet(path)
    sights = found.select("row", F.inline("seen"))
    believed = believed_values(sights, min_trust, min_seeds).withColumnRenamed("kind", "like")
    learnt = (
        sights.where("kind is null").join(believed, "value").groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end", F.concat(F.lit("like_"), "like").alias("kind")))).alias("learnt"))
    )
    return found.join(learnt, "row", "left").select("record.*", "fixed", F.coalesce("learnt", F.array().cast(spans_type)).alias("learnt"))


def redact(text: str | None, spans: list) -> str | None:
    """``text`` with every span replaced by its kind in angle brackets; of overlapping spans, one replacement covers all."""
    if not spans:
        return text
    parts, free = [], 0
    for span in sorted(spans):
        start, end, kind = span
        if start >= free:
            parts += [text[free:start], f"<{kind}>"]
        free = max(free, end)
    return "".join(parts) + text[free:]
