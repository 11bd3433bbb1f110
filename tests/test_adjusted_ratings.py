"""Adjusted scores against a direct solution of the whole system."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.plans.adjusted_ratings import adjusted_ratings, counts_in_buckets
from cinerank.sources.tables import read_ratings
from tests.helpers import spark_rows


def solved(rows: list[tuple], strength: float) -> dict[int, float]:
    rows = [r for r in rows if r[2] is not None]
    users, u = np.unique([r[0] for r in rows], return_inverse=True)
    movies, m = np.unique([r[1] for r in rows], return_inverse=True)
    values = np.array([r[2] for r in rows])
    system, right = np.eye(len(users) + len(movies)) * strength, np.zeros(len(users) + len(movies))
    m += len(users)
    for a in (u, m):
        np.add.at(right, a, values - values.mean())
        for b in (u, m):
            np.add.at(system, (a, b), 1)
    return dict(zip(movies.tolist(), np.linalg.solve(system, right)[len(users):] + values.mean(), strict=True))


@pytest.mark.parametrize("strength", [5.0])
def test_scores_match_the_exact_solution(spark, smallest, strength):
    ratings = read_ratings(spark, smallest)
    want = solved(spark_rows(ratings), strength)
    got = {r[0]: r[3] for r in spark_rows(adjusted_ratings(ratings, strength))}
    assert got.keys() == want.keys() and max(abs(got[k] - want[k]) for k in want) < 0.001


def test_no_ratings_give_no_scores(spark, smallest):
    assert adjusted_ratings(read_ratings(spark, smallest).limit(0)).count() == 0


def test_counts_are_joined_by_user_without_a_shuffle(spark, smallest, tmp_path):
    above = F.sum("rating").alias("above")
    counts = counts_in_buckets(read_ratings(spark, smallest), above, f"{tmp_path}/counts")
    by_user = counts.groupBy("userId").agg(F.sum("n").alias("n"))
    assert "Exchange" not in by_user._jdf.queryExecution().executedPlan().toString()
    assert by_user.agg(F.sum("n")).first()[0] == read_ratings(spark, smallest).count()
