"""People in two lists against comparing everyone with everyone."""

from __future__ import annotations

import random
import re

from plexus.operators.people import EDITS, card_keys, same_people
from plexus.plans import social


def card(first, last, born):
    if None in (first, last, born):
        return None
    if found := re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", born):
        born = f"{found[3]}-{int(found[1]):02d}-{int(found[2]):02d}"
    return f"{first.strip().lower()} {last.strip().lower()} {born}" if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", born) else None


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_pairs(ours, theirs):
    ours, theirs = ({(i, card(*rest)) for i, *rest in rows if card(*rest)} for rows in (ours, theirs))
    close = lambda a, b: abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2
    return sorted((i, k, edits(a, b)) for i, a in ours for k, b in theirs if close(a, b))


def test_made_up_people(spark):
    # Invented names with invented typing errors; some are shorter or more repetitive than any real one.
    draw = random.Random(11)
    names = ["Ana", "anna", "Zoë ", "", "  Jo", "Aaaaaaaa", "Maria", "李", "O'Neil", None]
    dates = ["1/2/1990", "1990-01-02", "1111-11-11", "11/11/1111", "1991-01-02", "02/01/1990", "1990-1-2", "n/a", None, "1990-01-02\n"]

    def someone():
        first, last, born = draw.choice(names), draw.choice(names), draw.choice(dates)
        if last and draw.random() < 0.5:
            at = draw.randrange(len(last))
            last = last[:at] + draw.choice(["", "x", last[at] * 2]) + last[at + 1 :]
        return first, last, born

    ours, theirs = ([(i, *someone()) for i in range(110)] for _ in range(2))
    columns = "first_name string, last_name string, date_of_birth string"
    got = same_people(
        spark.createDataFrame(ours + ours[:9], f"user_id bigint, {columns}"), spark.createDataFrame(theirs + theirs[:9], f"partner_id bigint, {columns}")
    )
    want = plain_pairs(ours, theirs)
    assert sorted(map(tuple, got.collect())) == want and {0, 1, 2} == {n for _, _, n in want}


def test_member_lists(spark, data_root):
    folder = "sf0.001"
    read = lambda name, key: [
        tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/{name}.parquet").select(key, "first_name", "last_name", "date_of_birth").collect()
    ]
    want = plain_pairs(read("profiles", "user_id"), read("partner_members", "partner_id"))
    assert sorted(map(tuple, social.same_person_profiles(spark, str(data_root / folder)).collect())) == want and want


def test_keys_meet_for_close_cards_only():
    # Made-up letters; every pair is at most two edits apart.
    draw = random.Random(3)
    for _ in range(5000):
        ours = theirs = "".join(draw.choice("ab1") for _ in range(draw.randint(12, 30)))
        for _ in range(2):
            at = draw.randrange(len(theirs) + 1)
            theirs = theirs[:at] + draw.choice(["", *"abx1"]) + theirs[at + draw.randrange(2) :]
        assert card_keys(ours, 0) & card_keys(theirs, EDITS)
    # Namesakes of one year were compared when lists were long; they need not be.
    assert not card_keys("maria lindqvist 1990-01-02", 0) & card_keys("maria sandstrom 1990-01-17", EDITS)
