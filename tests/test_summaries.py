"""Charts, audiences and load audits that are answered from saved or counted summaries."""

from __future__ import annotations

import re
from datetime import date

import pytest

from cinerank.plans import audience, charts, insights, reconciliation
from cinerank.sources.tables import LINES_SCHEMA, MOVIES_SCHEMA, RATINGS_SCHEMA, read_movies, read_ratings
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

DAY = 86400


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_charts_match_reference_sql(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_same_rows(charts.monthly_charts_job(spark, data_dir), data_dir, charts.MONTHLY_CHARTS_10_OVER_12_MONTHS_SQL)


def test_previous_rank_needs_the_month_before(spark):
    movies = spark.createDataFrame([(1, "A (2000)", "X"), (2, "B (2001)", "X"), (2, "B (2001)", "X")], MOVIES_SCHEMA)
    log = [(1, 1, 4.0, 0), (1, 2, 5.0, 31 * DAY), (1, 1, 4.5, 90 * DAY), (2, 1, None, 120 * DAY), (1, 2, 1.0, -1)]
    totals = charts.monthly_totals(spark.createDataFrame(log, RATINGS_SCHEMA))
    got = charts.monthly_charts(movies, totals, n=10, months=1, min_ratings=1).select("month", "rank", "movieId", "previous_rank")
    assert sorted(spark_rows(got)) == [
        (date(1969, 12, 1), 1, 2, None), (date(1970, 1, 1), 1, 1, None), (date(1970, 2, 1), 1, 2, None), (date(1970, 4, 1), 1, 1, None),
    ]
    got = charts.monthly_charts(movies, totals, n=1, months=2, min_ratings=1).select("month", "movieId", "ratings", "previous_rank")
    assert sorted(spark_rows(got), key=lambda r: r[0]) == [
        (date(1969, 12, 1), 2, 1, None), (date(1970, 1, 1), 1, 1, None), (date(1970, 2, 1), 2, 1, None),
        (date(1970, 3, 1), 2, 1, 1), (date(1970, 4, 1), 1, 1, None), (date(1970, 5, 1), 1, 1, 1),
    ]
    whole = charts.chart_of_months(movies, totals, date(1969, 12, 5), date(1970, 5, 1), min_ratings=2)
    assert spark_rows(whole.select("rank", "movieId", "rating", "ratings").orderBy("rank")) == [(1, 1, 4.25, 2), (2, 2, 3.0, 2)]
    assert charts.monthly_charts(movies, totals.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_genre_audience_is_within_its_error(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    exact = duckdb_rows(data_dir, """
      WITH genres AS (SELECT DISTINCT movieId, genre FROM (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies)
                      WHERE trim(genre, ' ') <> '' AND genre <> '(no genres listed)'),
      log AS (SELECT *, year(make_timestamp(timestamp * 1000000)) AS y FROM ratings),
      years AS (SELECT unnest(generate_series(min(y), max(y))) AS y FROM log)
      SELECT genre, a.y, b.y, count(*), count(DISTINCT userId), list(rating)
      FROM years a JOIN years b ON a.y <= b.y JOIN log ON log.y BETWEEN a.y AND b.y JOIN genres USING (movieId)
      WHERE rating IS NOT NULL GROUP BY ALL""")
    got = {r[:3]: r[3:] for r in spark_rows(audience.genre_audience_job(spark, data_dir))}
    assert got.keys() == {r[:3] for r in exact}
    for *key, ratings, raters, values in exact:
        found = got[tuple(key)]
        assert found[0] == ratings and abs(found[1] - raters) <= max(1, 0.05 * raters)
        assert found[2] in values
        assert sum(v <= found[2] for v in values) >= 0.49 * ratings and sum(v >= found[2] for v in values) >= 0.49 * ratings


def test_one_span_equals_its_row_of_all_spans(spark, smallest):
    summaries = audience.yearly_summaries(read_movies(spark, smallest), read_ratings(spark, smallest))
    spans = audience.audience_of_all_spans(summaries, 1996, 2024).where("from_year = 2001 and to_year = 2009")
    one = audience.audience_between(summaries, 2001, 2009)
    assert sorted(spark_rows(spans.select(*one.columns))) == sorted(spark_rows(one))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_reconciliation_matches_reference_sql(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_same_rows(reconciliation.load_reconciliation_job(spark, data_dir), data_dir, reconciliation.LOAD_RECONCILIATION_SQL)


def test_load_reconciliation_lists_only_differences(spark):
    lines = lambda *texts: spark.createDataFrame(list(enumerate(texts)), LINES_SCHEMA)
    movie_lines = lines("movieId,title,genres", '1,"A, ""b"" (2000)",X\r', "2,B,", "3,C,X", "3,C,X", "4,cut short", "")
    rating_lines = lines("userId,movieId,rating,timestamp", "1,1,4,10", "1,2,,11", "1,3,5.0,12", "x,1,1.0,1")
    movies = spark.createDataFrame([(1, 'A, "b" (2000)', "X"), (2, "B", None), (3, "C", "X"), (4, "c", "X")], MOVIES_SCHEMA)
    ratings = spark.createDataFrame([(1, 1, 4.0, 10), (1, 2, None, 11), (1, 3, 4.5, 12)], RATINGS_SCHEMA)
    got = reconciliation.load_reconciliation(movie_lines, rating_lines, movies, ratings)
    assert set(spark_rows(got)) == {
        ("movies", None, 3, "C", "X", None, None, 2, 1),
        ("movies", None, 4, "c", "X", None, None, 0, 1),
        ("ratings", 1, 3, None, None, 5.0, 12, 1, 0),
        ("ratings", 1, 3, None, None, 4.5, 12, 0, 1),
    }


def plan_of(table) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


def test_a_users_ratings_are_brought_together_once(spark, smallest):
    plan = plan_of(insights.user_genre_profile_job(spark, smallest))
    assert len(re.findall(r"hashpartitioning\(userId", plan)) == 1


def test_totals_are_shuffled_before_they_are_multiplied(spark, smallest):
    plan = plan_of(charts.monthly_charts_job(spark, smallest))
    assert not re.search(r"hashpartitioning\(month#\d+, movieId", plan)


def test_records_are_dealt_out_before_they_are_counted(spark, smallest):
    plan = plan_of(reconciliation.load_reconciliation_job(spark, smallest))
    assert plan.index("partial_count") < plan.index("REPARTITION_BY_NUM")
