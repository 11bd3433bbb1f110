"""Operators and the flagship on small hand-made catalogues (made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cinerank.operators import ranking, scores
from cinerank.plans.rankings import top_movies_pooled
from cinerank.plans.top_movies import rating_order, top_movies

MOVIES = "movieId BIGINT, title STRING, genres STRING"
RATINGS = "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT"


def catalogue(spark):
    movies = spark.createDataFrame(
        [
            (1, "Alpha (2001)", "Drama|Comedy"),
            (2, "Beta (2001)", "Drama"),
            (3, "Gamma (2002)", "Drama|Drama"),
            (4, "Delta", "Drama"),  # no year: never ranked, even with the best rating
            (5, "Eps (2003)", "Comedy| Comedy|"),
            (6, "Zeta (2004)", "(no genres listed)"),
            (7, "Eta (2005)", None),
            (1, "Alpha (2001)", "Drama|Comedy"),  # exact repeat counts once
            (8, "Theta (2006)", "Western"),
            (9, "Iota (2006)", "Western"),  # orphan-free but unrated
        ],
        MOVIES,
    )
    ratings = spark.createDataFrame(
        [
            (1, 1, 4.0, 1), (2, 1, 3.0, 2),
            (1, 2, 3.5, 3),
            (1, 3, 3.5, 4),
            (1, 4, 5.0, 5),
            (1, 5, 2.0, 6), (2, 5, None, 7),
            (1, 6, 5.0, 8), (1, 7, 5.0, 9),
            (1, 8, 1.0, 10),
            (1, 99, 5.0, 11),  # rating of an unknown movie
            (2, 9, None, 12),  # only a NULL rating: unrated
        ],
        RATINGS,
    )
    return movies, ratings


def test_flagship_on_odd_rows(spark):
    movies, ratings = catalogue(spark)
    got = [tuple(r) for r in top_movies(movies, ratings, n=None).collect()]
    assert got == [
        (" Comedy", 1, "Eps", 2003, 2.0),
        ("Comedy", 1, "Alpha", 2001, 3.5),
        ("Comedy", 2, "Eps", 2003, 2.0),
        ("Drama", 1, "Gamma", 2002, 3.5),
        ("Drama", 2, "Alpha", 2001, 3.5),
        ("Drama", 3, "Beta", 2001, 3.5),
        ("Western", 1, "Theta", 2006, 1.0),
    ]


@pytest.mark.parametrize("n,expected", [(None, 7), (0, 7), (1, 4), (2, 6), (3, 7)])
def test_flagship_limits(spark, n, expected):
    movies, ratings = catalogue(spark)
    assert top_movies(movies, ratings, n=n).count() == expected


def test_negative_n_is_refused(spark):
    movies, ratings = catalogue(spark)
    with pytest.raises(ValueError):
        top_movies(movies, ratings, n=-1)


def test_filters(spark):
    movies, ratings = catalogue(spark)
    got = top_movies(movies, ratings, n=10, genres="Drama|Western", year_from=2001, year_to=2002, title_regex="^[AG]")
    assert [(r.genre, r.title) for r in got.collect()] == [("Drama", "Gamma"), ("Drama", "Alpha")]


def test_pooled_average_pools_same_titles(spark):
    movies = spark.createDataFrame([(1, "Twin (1999)", "Drama"), (2, "Twin (1999)", "Drama")], MOVIES)
    ratings = spark.createDataFrame([(1, 1, 5.0, 1), (1, 2, 2.0, 1), (2, 2, 2.0, 1)], RATINGS)
    pooled = top_movies_pooled(movies, ratings, n=10, genres=["Drama"], year_from=0, year_to=2030)
    assert [tuple(r) for r in pooled.collect()] == [("Drama", 1, "Twin", 1999, 3.0)]
    means = {r.movieId: r.rating for r in scores.avg_rating(ratings).collect()}
    assert means == {1: 5.0, 2: 2.0}
    assert top_movies_pooled(movies, ratings, n=0).count() == 0


def test_window_and_distributed_numbering_agree_on_a_hot_group(spark):
    # One group holds most rows; the distributed numbering must equal the window.
    rows = [("hot", i % 97, i) for i in range(3000)] + [(f"g{i % 7}", i % 5, i) for i in range(300)]
    df = spark.createDataFrame(rows, "g STRING, score INT, id INT").repartition(5)
    order = [F.col("score").desc(), F.col("id").asc()]
    fast = ranking.number_rows(df, order, ["g"], "rn")
    reference = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, fast.select("g", "id", "rn").collect())) == sorted(
        map(tuple, reference.select("g", "id", "rn").collect())
    )


def test_global_positions_are_dense_and_ordered(spark):
    df = spark.createDataFrame([(i, (i * 37) % 101) for i in range(500)], "id INT, v INT")
    got = ranking.global_positions(df, [F.col("v").asc(), F.col("id").asc()]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 501))
    assert [(r.v, r.id) for r in got] == sorted((r.v, r.id) for r in got)


def test_top_n_is_a_prefix_of_top_n_plus_one(spark):
    movies, ratings = catalogue(spark)
    two = {tuple(r) for r in top_movies(movies, ratings, n=2).collect()}
    three = {tuple(r) for r in top_movies(movies, ratings, n=3).collect()}
    assert two <= three


def test_large_limits_use_the_distributed_numbering(spark):
    df = spark.createDataFrame([("a", i) for i in range(50)], "g STRING, v INT")
    got = ranking.rank_within(df, ["g"], [F.col("v").desc()], "rank", limit=5000)
    assert sorted(r.rank for r in got.collect()) == list(range(1, 51))


def test_sort_by_request_repeats_a_repeated_genre(spark):
    ranked = spark.createDataFrame([("Drama", 1), ("Drama", 2), ("War", 1)], "genre STRING, rank INT")
    placed = ranking.sort_by_request(ranked, ["Drama", "Western", "Drama"])
    got = sorted(tuple(r) for r in placed.select("position", "genre", "rank").collect())
    assert got == [(1, "Drama", 1), (1, "Drama", 2), (3, "Drama", 1), (3, "Drama", 2)]


def test_top_k_breaks_ties_by_every_key(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 2.0), (3, 1.0)], "id INT, r DOUBLE")
    got = ranking.top_k(df, [F.col("r").desc(), F.col("id").asc()], 2).collect()
    assert [(r.position, r.id) for r in got] == [(1, 1), (2, 2)]


def test_rating_order_is_total(spark):
    cols = [c._jc.toString() for c in rating_order()]
    assert len(cols) == 4 and "movieId" in cols[-1]


def test_rounded_report_file(spark, sf001):
    import tempfile

    from cinerank.plans.rankings import top_movies_rounded_job
    from cinerank.sources.sinks import read_report

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/rounded"
    rows = top_movies_rounded_job(spark, sf001, report_dir=out, echo=False).collect()
    lines = [r.line for r in read_report(spark, f"{out}/report").collect()]
    assert lines[0] == "genre;title;year;rating"
    assert lines[1:] == [f"{r.genre}; {r.title}; {r.year}; {r.rating!r}" for r in rows]


def test_nested_lists_golden(spark):
    from cinerank.plans.rankings import top_movies_nested_lines

    # Catalogue lines and ratings reconstructed so the means are 48.5/17, 4.5/2 and 5.0.
    catalogue = [
        (5419, "Scooby-Doo (2002)", "Adventure|Children|Comedy|Fantasy|Mystery"),
        (7369, "Scooby-Doo 2: Monsters Unleashed (2004)", "Action|Adventure|Children|Comedy|Mystery"),
        (1, "Scooby-Doo! Curse of the Lake Monster (2010)", "Adventure|Children|Comedy|Mystery"),
        (2, "Scooby-Doo! Abracadabra-Doo (2010)", "Animation|Children|Mystery"),
        (3, "Scooby-Doo! and the Samurai Sword (2009)", "Animation|Children|Comedy"),
        (4, "Scooby-Doo! and the Loch Ness Monster (2004)", "Animation|Children|Comedy"),
        (5, "Scooby-Doo Goes Hollywood (1979)", "Animation|Children|Comedy"),
        (6, "Heat (1995)", "Action"),
    ]
    ratings = [(5419, 3.0)] * 16 + [(5419, 0.5), (7369, 2.0), (7369, 2.5)] + [(i, 5.0) for i in range(1, 7)]
    movie_lines = spark.createDataFrame([(f"{i},{t},{g}",) for i, t, g in catalogue], "value STRING")
    rating_lines = spark.createDataFrame([(f"1,{m},{r},0",) for m, r in ratings], "value STRING")
    got = top_movies_nested_lines(movie_lines, rating_lines, title_regex="Scooby", year_from=1895, year_to=2017, n=10)
    titles = {i: t.rsplit(" (", 1)[0] for i, t, _ in catalogue}
    ids_by_title = {v: k for k, v in titles.items()}
    result = {r.genre: [ids_by_title[m.title] for m in r.movies] for r in got.collect()}
    assert result == {
        "Action": [7369],
        "Adventure": [1, 5419, 7369],
        "Animation": [2, 3, 4, 5],
        "Children": [1, 2, 3, 4, 5, 5419, 7369],
        "Comedy": [1, 3, 4, 5, 5419, 7369],
        "Fantasy": [5419],
        "Mystery": [1, 2, 5419, 7369],
    }


def test_flagship_orders_ties_by_title_ascending(spark):
    movies = spark.createDataFrame(
        [
            (1, "Scooby-Doo! Curse of the Lake Monster (2010)", "Mystery"),
            (2, "Scooby-Doo! Abracadabra-Doo (2010)", "Mystery"),
        ],
        MOVIES,
    )
    ratings = spark.createDataFrame([(1, 1, 5.0, 0), (1, 2, 5.0, 0)], RATINGS)
    got = [r.title for r in top_movies(movies, ratings, n=10).collect()]
    assert got == ["Scooby-Doo! Abracadabra-Doo", "Scooby-Doo! Curse of the Lake Monster"]


def test_request_function_patterns(spark):
    from cinerank.plans import warehouse

    # A small serving table made up for the test.
    spark.createDataFrame(
        [
            ("Drama", "Ёлка", 1995, 4.0),
            ("drama", None, 1995, 5.0),
            ("Comedy", "Heat", 2001, 3.5),
            ("Docu-Drama", "Cold", 1999, 4.0),
            ("Comedy", "Late", 2020, 5.0),
        ],
        "genre STRING, title STRING, movie_year INT, rating FLOAT",
    ).createOrReplaceTempView("serving_test_rows")
    warehouse.create_database(spark, "srv_request_test")
    got = warehouse.answer_request(
        spark, "serving_test_rows", "DRAMA|^com|DRAMA", 1990, 2010, "ё|.", 10, serving="srv_request_test", echo=False
    )
    rows = sorted(map(tuple, got.select("position", "rank", "genre", "title").collect()))
    # Equal ratings: the later year ranks first; NULL titles and 2020 never match.
    assert rows == [
        (1, 1, "Docu-Drama", "Cold"),
        (1, 2, "Drama", "Ёлка"),
        (2, 1, "Comedy", "Heat"),
        (3, 1, "Docu-Drama", "Cold"),
        (3, 2, "Drama", "Ёлка"),
    ]
    assert spark.table("srv_request_test.response").count() == 0


def test_empty_inputs(spark):
    from cinerank.operators.filters import clamped_year_bounds
    from cinerank.plans.rankings import top_movies_rounded

    movies = spark.createDataFrame([], MOVIES)
    ratings = spark.createDataFrame([], RATINGS)
    assert top_movies(movies, ratings, n=10).count() == 0
    assert top_movies(movies, ratings, n=None).count() == 0
    assert top_movies_rounded(movies, ratings, "Drama|Comedy", n=5).count() == 0
    assert top_movies_pooled(movies, ratings).count() == 0
    empty = spark.createDataFrame([], "g STRING, v INT")
    assert ranking.number_rows(empty, [F.col("v").asc()], ["g"]).count() == 0
    assert ranking.top_k(empty, [F.col("v").asc()], 5).count() == 0
    assert clamped_year_bounds(None, None, 2024) == (1895, 2024)
    assert clamped_year_bounds(1990, 1980, 2024) == (1990, 2024)
    assert clamped_year_bounds(1800, 2000, 2024) == (1895, 2000)


def test_unbounded_ranks_keep_null_groups(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "g STRING, v INT")
    found = [sorted(map(str, ranking.rank_within(rows, ["g"], [F.col("v").asc()], limit=n).collect())) for n in (10, 5000, None)]
    assert len(found[0]) == 3 and found[0] == found[1] == found[2]


def test_year_to_zero_is_a_bound_and_blank_genres_mean_all(spark):
    movies, ratings = catalogue(spark)
    assert top_movies(movies, ratings, n=5, year_to=0).count() == 0
    assert top_movies(movies, ratings, n=5, genres="").count() == top_movies(movies, ratings, n=5).count() > 0


def test_long_quoted_titles_and_exact_ends(spark):
    from cinerank.functions.patterns import matches
    from cinerank.functions.titles import parse_title
    from cinerank.sources.lines import movie_line_valid

    line = '1,"' + "x" * 100_000 + '",Drama'
    assert spark.createDataFrame([(line,)], "l STRING").select(movie_line_valid(F.col("l"))).first()[0]
    titles = spark.createDataFrame([("Heat (1995)\n",)], "t STRING")
    for mode in ("span", "strip_all", "suffix", "strict"):
        assert titles.select(parse_title("t", mode)[1]).first()[0] is None
    accent = spark.createDataFrame([("Blue\u0301 sky",), ("Blues",)], "t STRING")
    assert [r[0] for r in accent.select(matches("t", "Blue", "leading_word")).collect()] == [True, False]
