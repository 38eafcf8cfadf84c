"""The same people in two member lists, in spite of typing errors.

Comparing everyone with everyone is out of the question, and so is comparing all
who share a few letters: their number grows with the square of the lists. But of
two cards at most two edits apart, cut in the right places, either the first
parts or the last parts are at most one edit apart. Such parts become equal when
at most one character is left out of each. So every card gets a key for each of
these shortened parts, and cards with a key in common are compared. Half a card
is too common a key when the card is short; those are shortened as a whole, by
up to two characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plexus.session import ship_package

EDITS = 2
LAST_PART = 14  # characters: a date and the end of a name
SHORT = 20  # cards of up to so many characters are shortened as a whole


def _plain(name: str) -> Column:
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def person_cards(people: DataFrame, id_column: str) -> DataFrame:
    """``id_column, card``: first name, last name and birth date as one text; rows without one of them are left out.

    Dates are month/day/year or year-month-day, and become the latter.
    """
    born = F.col("date_of_birth")
    american = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
    part = lambda i: F.lpad(F.regexp_extract(born, american, i), 2, "0")
    date = F.when(born.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), born)
    date = date.when(born.rlike(american), F.concat_ws("-", F.regexp_extract(born, american, 3), part(1), part(2)))
    return people.select(id_column, F.concat(_plain("first_name"), F.lit(" "), _plain("last_name"), F.lit(" "), date).alias("card")).dropna().distinct()


def _shortened(text: str) -> set[str]:
    """``text`` itself, and without each one of its characters."""
    return {text} | {text[:i] + text[i + 1 :] for i in range(len(text))}


def card_keys(card: str, spare: int) -> set[str]:
    """The shortened parts of a card, marked by their kind.

    ``spare`` is 0 for one list. For the other it is ``EDITS``: it has the parts
    for every place where a card of the first list may have been cut.
    """
    keys, size = set(), len(card)
    if size <= SHORT + spare:
        keys |= {f"w{key}" for text in _shortened(card) for key in _shortened(text)}
    if size > SHORT - spare:
        # An edit in the first part leaves one for the last part, and the reverse.
        for at in range(size - LAST_PART - spare, size - LAST_PART + spare + 1):
            keys |= {f"f{key}" for key in _shortened(card[: max(at, 0)])}
        for at in range(size - LAST_PART - spare // 2, size - LAST_PART + spare // 2 + 1):
            keys |= {f"l{key}" for key in _shortened(card[max(at, 0) :])}
    return keys


def _keys(cards: DataFrame, spare: int) -> DataFrame:
    """``card, key``: a hash of every key of each card."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("card").to_pylist()
            for i in range(0, len(texts), 1000):
                rows = [(card, key) for card in texts[i : i + 1000] for key in card_keys(card, spare)]
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.string()) for side in zip(*rows)], ["card", "key"])

    parts = int(cards.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # cards are small, their keys are not
    distinct = cards.select("card").repartition(parts, "card").distinct()
    return distinct.mapInArrow(cut, "card string, key string").select("card", F.xxhash64("key").alias("key"))


def similar_cards(left: DataFrame, right: DataFrame) -> DataFrame:
    """``card, other, n_edits`` for texts of ``left`` and ``right`` (column ``card``) at most ``EDITS`` edits apart.

    ``right`` gets about four times as many keys a card, so it should be the shorter list.
    """
    ship_package(left.sparkSession)
    met = _keys(left, 0).hint("merge").join(_keys(right, EDITS).withColumnRenamed("card", "other"), "key")
    return met.select("card", "other", F.levenshtein("card", "other", EDITS).alias("n_edits")).where("n_edits >= 0").distinct()


def same_people(profiles: DataFrame, partners: DataFrame) -> DataFrame:
    """``user_id, partner_id, n_edits``: all pairs whose cards are at most ``EDITS`` edits apart."""
    ours, theirs = person_cards(profiles, "user_id").checkpoint(), person_cards(partners, "partner_id").checkpoint()
    pairs = similar_cards(ours, theirs)
    return ours.join(pairs, "card").join(theirs.withColumnRenamed("card", "other"), "other").select("user_id", "partner_id", "n_edits")
