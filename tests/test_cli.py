"""The command-line runner."""

from __future__ import annotations

import pytest

from plexus.__main__ import main


def test_runs_a_job_into_a_new_folder(spark, data_root, tmp_path):
    out = tmp_path / "means"
    main(["films.movie_avg_ratings", str(data_root / "sf0.001"), "--out", str(out)])
    assert spark.read.parquet(str(out)).columns == ["movie_id", "avg_rating", "n_ratings"]


@pytest.mark.parametrize("name", ["nope.x", "films", "films._films", "films.missing"])
def test_rejects_unknown_jobs(name):
    with pytest.raises(SystemExit):
        main([name, "/nowhere"])
