"""Shared test helpers: DuckDB runs and result comparison."""

from __future__ import annotations

import datetime
import math
import os
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def data_root() -> Path:
    """Folder holding the sf0.001 / sf0.01 / sf0.1 / odd table folders."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck_rows(tables_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every ``<name>.parquet`` registered as view ``name``."""
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for path in sorted(Path(tables_dir).glob("*.parquet")):
            con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
        rel = con.execute(sql)
        names = [d[0] for d in rel.description]
        return names, rel.fetchall()
    finally:
        con.close()


def _norm(value, digits: int):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def normalised(rows, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_same_rows(df: DataFrame, expected_names: list[str], expected_rows: list[tuple], digits: int = 9) -> None:
    """Compare a Spark result with expected rows as multisets, floats rounded."""
    assert df.columns == expected_names, (df.columns, expected_names)
    got = normalised([tuple(r) for r in df.collect()], digits)
    want = normalised(expected_rows, digits)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
