"""Comparison helpers: DataFrames against DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = ("movies", "ratings", "movie_lines", "rating_lines", "contact_sheet")


def normalize(value):
    """Rows, structs, dicts and lists as hashable tuples; -0.0 as 0.0."""
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float) and value == 0.0:
        return 0.0
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return [normalize(r) for r in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [normalize(r) for r in df.collect()]


def assert_same_rows(df, data_dir: str, sql: str, ordered: bool = False) -> None:
    """The DataFrame holds exactly the statement's rows (as a multiset unless ``ordered``)."""
    got = spark_rows(df)
    want = duckdb_rows(data_dir, sql)
    if ordered:
        assert got == want
        return
    missing = Counter(want) - Counter(got)
    extra = Counter(got) - Counter(want)
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; missing {list(missing.items())[:3]}, "
        f"extra {list(extra.items())[:3]}"
    )
