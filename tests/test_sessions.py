"""Rating sessions from a stream equal a sorted scan, whatever the order and the batches."""

from __future__ import annotations

import random

from plexus.sources import schemas
from plexus.streaming import ratings as rs
from plexus.streaming.sessions import GAP_SECONDS, rating_sessions_stream, read_rating_sessions


def plain_sessions(rows):
    found = []
    for user in sorted({r[0] for r in rows}):
        times = sorted(ts for u, _, rating, ts in set(rows) if u == user and rating is not None and 0.5 <= rating <= 5)
        for i, ts in enumerate(times):
            if i and ts - times[i - 1] <= GAP_SECONDS:
                found[-1][2:] = [ts, found[-1][3] + 1]
            else:
                found.append([user, ts, ts, 1])
    return sorted(map(tuple, found))


def test_sessions_equal_a_sorted_scan(spark, tmp_path):
    draw = random.Random(6)
    day = 86_400
    rows = [(draw.randint(1, 5), draw.randint(1, 9), draw.choice([0.5, 4.0, None, 9.0]), draw.randint(0, 200) * day) for _ in range(150)]
    rows += rows[:20] + [(7, 1, 3.0, 0), (7, 2, 3.0, 14 * day), (7, 1, 3.0, 7 * day)]  # the last one joins two sessions
    for batches in (1, 5):
        draw.shuffle(rows)
        source, out, state = (str(tmp_path / f"{name}{batches}") for name in ("source", "out", "state"))
        for i in range(batches):
            spark.createDataFrame(rows[i::batches], schemas.RATINGS).coalesce(1).write.mode("append").parquet(source)
            # Each run is a restart from the checkpoint.
            query = rating_sessions_stream(rs.read_rating_stream(spark, source), out, state)
            query.awaitTermination()
            assert query.exception() is None
        assert sorted(map(tuple, read_rating_sessions(spark, out).collect())) == plain_sessions(rows)
