"""The daily feed of changes to each genre's top list."""

from __future__ import annotations

import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from cinerank.plans.top_movies import top_movies
from cinerank.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, read_movies, read_ratings
from cinerank.streaming.list_changes import (
    MEANS_SCHEMA,
    TOP_10_CHANGES_SQL,
    apply_days,
    best_of_blocks,
    create_feed,
    list_changes,
    top_movies_changes_job,
)
from tests.conftest import data_root
from tests.helpers import assert_same_rows, spark_rows

DAY = 86400


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_matches_ranking_every_day(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_same_rows(top_movies_changes_job(spark, data_dir), data_dir, TOP_10_CHANGES_SQL)


def test_feed_in_parts_equals_the_feed_at_once_and_gives_the_last_lists(spark, smallest):
    movies, ratings = read_movies(spark, smallest), read_ratings(spark, smallest)
    parts, whole = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for folder in (parts, whole):
        create_feed(spark, folder)
    apply_days(spark, whole, movies, ratings, 3)
    edges = [0, 12000 * DAY, 12001 * DAY, 17003 * DAY, 2**40]
    for start, end in zip(edges, edges[1:], strict=False):
        apply_days(spark, parts, movies, ratings.where(F.col("timestamp").between(start, end - 1)), 3)
    feed = list_changes(spark, parts)
    assert sorted(spark_rows(feed)) == sorted(spark_rows(list_changes(spark, whole)))
    balance = F.sum(F.when(F.col("change") == "in", 1).otherwise(-1)).alias("listed")
    listed = feed.groupBy("genre", "movieId", "title", "year").agg(balance).where("listed != 0")
    assert {r.listed for r in listed.collect()} == {1}
    want = top_movies(movies, ratings, 3).select("genre", "title", "year")
    assert sorted(spark_rows(listed.select("genre", "title", "year"))) == sorted(spark_rows(want))


def test_small_feed_by_hand(spark, tmp_path):
    movies = spark.createDataFrame([(1, "A (2000)", "X"), (2, "B (2001)", "X|X"), (2, "B (2001)", "X"), (3, "C", "X")], MOVIES_SCHEMA)
    log = lambda *rows: spark.createDataFrame([(1, movie, rating, day * DAY + 5) for movie, rating, day in rows], RATINGS_SCHEMA)
    folder = f"{tmp_path}/feed"
    create_feed(spark, folder)
    apply_days(spark, folder, movies, log(), 1)
    assert list_changes(spark, folder).count() == 0
    apply_days(spark, folder, movies, log((1, 3.0, -1), (3, 5.0, 0), (2, 4.0, 2), (2, None, 9)), 1)
    apply_days(spark, folder, movies, log((2, 1.0, 5), (2, 5.0, 6)), 1)
    with pytest.raises(ValueError, match="already holds"):
        apply_days(spark, folder, movies, log((1, 5.0, 6)), 1)
    got = list_changes(spark, folder).select("day", "movieId", "change")
    assert sorted(spark_rows(got)) == [
        (date(1969, 12, 31), 1, "in"), (date(1970, 1, 3), 1, "out"), (date(1970, 1, 3), 2, "in"),
        (date(1970, 1, 6), 1, "in"), (date(1970, 1, 6), 2, "out"), (date(1970, 1, 7), 1, "out"), (date(1970, 1, 7), 2, "in"),
    ]


def test_entries_join_the_means_before_these_are_cut_into_blocks(spark):
    means = spark.createDataFrame([(1, 4.0, 1, 0, None)], MEANS_SCHEMA)
    entries = spark.createDataFrame([("Drama", 1, "A", 2000)], "genre string, movieId long, title string, year int")
    blocks = best_of_blocks(means, entries, 0, 6, 10)
    assert sorted((r["size"], r.block) for r in blocks.collect()) == [(0, 6), (1, 2), (2, 0)]
    plan = blocks._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Join")
