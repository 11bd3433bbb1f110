"""Searching titles with mistakes, and the dense core of the log, against brute force."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cinerank.plans import ratings_core as core_module
from cinerank.plans.ratings_core import ratings_core
from cinerank.sources.tables import RATINGS_SCHEMA, read_ratings
from tests.helpers import spark_rows


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def plain(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if unicodedata.category(c) != "Mn")


def brute_core(rows: list[tuple], min_movies: int, min_users: int) -> list[tuple]:
    rows = [r for r in rows if r[2] is not None]
    while True:
        pairs = {r[:2] for r in rows}
        movies, users = Counter(u for u, _ in pairs), Counter(m for _, m in pairs)
        kept = [r for r in rows if movies[r[0]] >= min_movies and users[r[1]] >= min_users]
        if len(kept) == len(rows):
            return rows
        rows = kept


@pytest.mark.parametrize("folder,least", [("sf001", 5), ("odd", 3)])
def test_core_matches_brute_force(spark, request, folder, least):
    ratings = read_ratings(spark, request.getfixturevalue(folder))
    core = ratings_core(ratings, least, least)
    assert sorted(spark_rows(core)) == sorted(brute_core(spark_rows(ratings), least, least))


def test_core_follows_chains_and_is_stable(spark):
    chain = [(i, m, 3.0, 0) for i in range(8) for m in (i, i + 1)]
    block = [(u, m, 4.0, u) for u in (100, 101) for m in (200, 201)] + [(100, 200, 5.0, 9), (100, 201, None, 9)]
    core = ratings_core(spark.createDataFrame(chain + block, RATINGS_SCHEMA), 2, 2)
    assert sorted(spark_rows(core)) == sorted(block[:-1])
    assert sorted(spark_rows(ratings_core(core, 2, 2))) == sorted(block[:-1])
    assert ratings_core(core, 3, 2).count() == 0


def test_core_is_not_stored_again_for_every_step_of_a_chain(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(core_module, "fresh_folder", lambda *_: f"{tmp_path}/core")
    # A made-up block of 900 ratings that stay, and a chain that comes apart one user and movie at a time.
    block = [(u, m, 4.0, u) for u in range(100, 130) for m in range(200, 230)]
    chain = [(i, m, 3.0, 0) for i in range(8) for m in (i, i + 1)] + [(None, 200, 3.0, 0), (100, None, 3.0, 0)]
    core = ratings_core(spark.createDataFrame(block + chain, RATINGS_SCHEMA), 2, 2)
    assert sorted(spark_rows(core)) == sorted(block)
    stored = sum(pq.read_metadata(f).num_rows for f in tmp_path.rglob("*.parquet") if f.is_file())
    assert stored < 2 * len(block)


@pytest.mark.parametrize("sent", [0, 1_000_000])
def test_core_is_the_same_however_dropped_ids_travel(spark, sf001, monkeypatch, sent):
    monkeypatch.setattr(core_module, "SENT_IDS", sent)
    ratings = read_ratings(spark, sf001)
    assert sorted(spark_rows(ratings_core(ratings, 6, 4))) == sorted(brute_core(spark_rows(ratings), 6, 4))
