"""Further catalogue reports built from the same entries and rating aggregates.

* ``top_movies_min_votes``: the flagship ranking restricted to movies with at least a
  given number of ratings, so a single five-star vote cannot top a genre.
* ``top_movies_weighted``: the flagship ranking on a vote-weighted mean pulled toward
  the genre's mean, so few votes rank by evidence rather than luck.
* ``top_movies_by_decade``: the flagship ranking per genre and release decade.
* ``user_genre_profile``: each user's most rated genres with their mean rating.
* ``genre_rating_summary``: per genre, how many rated movies it has, how many ratings
  they received and their pooled mean.
* ``rating_activity_by_year``: per genre and calendar year of the rating time, the
  number of ratings and their mean.

All three reduce the ratings log to one row per movie (or per movie and year) before
joining the catalogue, so the join and the genre aggregation never see single ratings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.genres import split_genres, usable_genres
from cinerank.operators.ranking import check_limit, rank_within
from cinerank.operators.scores import avg_rating, rating_sum_count
from cinerank.plans.top_movies import entries_with_means, filtered_entries, rating_order
from cinerank.sources.tables import read_movies, read_ratings


def movie_genre_pairs(movies: DataFrame) -> DataFrame:
    """``(movieId, genre)`` over usable tokens (no blanks, no marker), one per list token.

    A movie listed in several catalogue rows repeats its pairs; callers remove the
    repeats after joining on ``movieId``, where no further shuffle is needed.
    """
    return movies.select("movieId", F.explode(usable_genres(split_genres("genres"))).alias("genre"))


def top_movies_min_votes(
    movies: DataFrame,
    ratings: DataFrame,
    min_votes: int = 20,
    n: int | None = 10,
    genres: str | Iterable[str] | None = None,
    year_from: int | None = None,
    year_to: int | None = None,
    title_regex: str | None = None,
) -> DataFrame:
    """The flagship ranking over movies with at least ``min_votes`` non-NULL ratings.

    Returns ``(genre, rank, title, year, rating, votes)`` ordered by genre and rank.
    """
    limit = check_limit(n)
    sums = rating_sum_count(ratings.select("movieId", "rating")).where(F.col("rating_count") >= min_votes)
    means = sums.select("movieId", "rating", F.col("rating_count").alias("votes"))
    entries = filtered_entries(movies, genres, year_from, year_to, title_regex)
    rated = entries.join(means, "movieId").distinct()
    ranked = rank_within(rated, ["genre"], rating_order(), "rank", limit)
    return ranked.select("genre", "rank", "title", "year", "rating", "votes").orderBy("genre", "rank")


def top_movies_min_votes_job(
    spark: SparkSession,
    data_dir: str,
    min_votes: int = 20,
    n: int | None = 10,
    genres: str | Iterable[str] | None = None,
    year_from: int | None = 1980,
    year_to: int | None = 2015,
    title_regex: str | None = None,
) -> DataFrame:
    return top_movies_min_votes(
        read_movies(spark, data_dir), read_ratings(spark, data_dir), min_votes, n, genres, year_from, year_to, title_regex
    )


def top_movies_weighted(
    movies: DataFrame, ratings: DataFrame, prior_votes: int = 20, n: int | None = 10
) -> DataFrame:
    """Top ``n`` per genre on a vote-weighted mean: ``(genre, rank, title, year, rating, votes, weighted)``.

    ``weighted = (votes * rating + prior_votes * genre_mean) / (votes + prior_votes)``,
    where ``genre_mean`` pools every rating of the genre's rated entries. A movie with
    few votes is pulled toward its genre's mean; one with many keeps its own. The genre
    means come from one partially aggregated pass over the per-movie sums.
    """
    limit = check_limit(n)
    sums = rating_sum_count(ratings.select("movieId", "rating")).withColumnRenamed("rating_count", "votes")
    entries = filtered_entries(movies).join(sums, "movieId").distinct()
    genre_means = entries.groupBy("genre").agg(
        (F.sum("rating_sum") / F.sum("votes")).alias("genre_mean")
    )
    weighted = entries.join(genre_means, "genre").withColumn(
        "weighted",
        (F.col("votes") * F.col("rating") + F.lit(prior_votes) * F.col("genre_mean"))
        / (F.col("votes") + F.lit(prior_votes)),
    )
    order = [F.col("weighted").desc(), F.col("year").desc(), F.col("title").asc(), F.col("movieId").asc()]
    ranked = rank_within(weighted, ["genre"], order, "rank", limit)
    return ranked.select("genre", "rank", "title", "year", "rating", "votes", "weighted").orderBy("genre", "rank")


def top_movies_weighted_job(spark: SparkSession, data_dir: str, prior_votes: int = 20, n: int | None = 10) -> DataFrame:
    return top_movies_weighted(read_movies(spark, data_dir), read_ratings(spark, data_dir), prior_votes, n)


def top_movies_by_decade(movies: DataFrame, ratings: DataFrame, n: int | None = 10) -> DataFrame:
    """Top ``n`` movies per genre and release decade: ``(genre, decade, rank, title, year, rating)``.

    Entries and means follow the flagship; the decade is the release year rounded down
    to a multiple of ten.
    """
    limit = check_limit(n)
    means = avg_rating(ratings.select("movieId", "rating"))
    rated = entries_with_means(filtered_entries(movies), means)
    with_decade = rated.withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int"))
    ranked = rank_within(with_decade, ["genre", "decade"], rating_order(), "rank", limit)
    return ranked.select("genre", "decade", "rank", "title", "year", "rating").orderBy("genre", "decade", "rank")


def top_movies_by_decade_job(spark: SparkSession, data_dir: str, n: int | None = 10) -> DataFrame:
    return top_movies_by_decade(read_movies(spark, data_dir), read_ratings(spark, data_dir), n)


def user_genre_profile(movies: DataFrame, ratings: DataFrame, top: int | None = 3) -> DataFrame:
    """Each user's most rated genres: ``(userId, rank, genre, ratings, rating)``.

    Each non-NULL rating gets its movie's list of genres. Then a user's ratings are brought
    together once, to be summed per genre and ranked; genres are ranked per user
    by rating count desc, mean desc, name asc, keeping the first ``top`` (NULL or 0: all).
    """
    limit = check_limit(top)
    lists = movie_genre_pairs(movies).groupBy("movieId").agg(F.collect_set("genre").alias("genres"))
    rated = ratings.where(F.col("rating").isNotNull()).select("userId", "movieId", "rating").join(lists, "movieId")
    # Few users repeat within a task of the join, so sums made there would fill its memory and save little.
    # A user's ratings become one row for each genre, hence more tasks than usual.
    parts = 4 * int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_user = rated.select("userId", "rating", "genres").repartition(parts, "userId")
    per_genre = by_user.select("userId", "rating", F.explode("genres").alias("genre")).groupBy("userId", "genre").agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("rating")
    )
    order = [F.col("ratings").desc(), F.col("rating").desc(), F.col("genre").asc()]
    ranked = rank_within(per_genre, ["userId"], order, "rank", limit)
    return ranked.select("userId", "rank", "genre", "ratings", "rating")


def user_genre_profile_job(spark: SparkSession, data_dir: str, top: int | None = 3) -> DataFrame:
    return user_genre_profile(read_movies(spark, data_dir), read_ratings(spark, data_dir), top)


def genre_rating_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: rated movies, their non-NULL ratings and the pooled mean rating."""
    sums = rating_sum_count(ratings.select("movieId", "rating")).drop("rating")
    per_movie = movie_genre_pairs(movies).join(sums, "movieId").distinct()
    return per_movie.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("rating_count").alias("ratings"),
        (F.sum("rating_sum") / F.sum("rating_count")).alias("rating"),
    )


def genre_rating_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_rating_summary(read_movies(spark, data_dir), read_ratings(spark, data_dir))


def rating_activity_by_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre and UTC calendar year of the rating time: non-NULL ratings and their mean."""
    # The UTC calendar day of the epoch seconds, independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    year = F.year(day).alias("year")
    per_movie_year = (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("movieId", year)
        .agg(F.sum("rating").alias("s"), F.count("rating").alias("c"))
    )
    joined = movie_genre_pairs(movies).join(per_movie_year, "movieId").distinct()
    return joined.groupBy("genre", "year").agg(
        F.sum("c").alias("ratings"), (F.sum("s") / F.sum("c")).alias("rating")
    )


def rating_activity_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_activity_by_year(read_movies(spark, data_dir), read_ratings(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PAIRS = """
  SELECT DISTINCT movieId, genre FROM (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies)
  WHERE trim(genre, ' ') <> '' AND genre <> '(no genres listed)'"""

TOP_10_MIN_20_VOTES_1980_2015_SQL = r"""
WITH entries AS (
  SELECT DISTINCT movieId, title, year, genre FROM (
    SELECT movieId, trim(regexp_extract(title, '(?s)^(.*)\((?:\d{4}-)?(\d{4})\) *$', 1), ' ') AS title,
           CAST(NULLIF(regexp_extract(title, '(?s)^(.*)\((?:\d{4}-)?(\d{4})\) *$', 2), '') AS INTEGER) AS year,
           unnest(string_split(genres, '|')) AS genre
    FROM movies)
  WHERE year BETWEEN 1980 AND 2015 AND trim(genre, ' ') <> '' AND genre <> '(no genres listed)'),
means AS (SELECT movieId, sum(rating) / count(rating) AS rating, count(rating) AS votes
          FROM ratings GROUP BY movieId HAVING count(rating) >= 20)
SELECT genre, CAST(rn AS INTEGER) AS rank, title, year, rating, votes FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY rating DESC, year DESC, title, movieId) AS rn
  FROM entries JOIN means USING (movieId))
WHERE rn <= 10"""

GENRE_RATING_SUMMARY_SQL = f"""
SELECT p.genre, count(*) AS movies, sum(s.c) AS ratings, sum(s.s) / sum(s.c) AS rating
FROM ({_PAIRS}) p
JOIN (SELECT movieId, sum(rating) AS s, count(rating) AS c FROM ratings GROUP BY movieId HAVING count(rating) > 0) s
  USING (movieId)
GROUP BY p.genre"""

RATING_ACTIVITY_BY_YEAR_SQL = f"""
SELECT p.genre, CAST(y.year AS INTEGER) AS year, sum(y.c) AS ratings, sum(y.s) / sum(y.c) AS rating
FROM ({_PAIRS}) p
JOIN (SELECT movieId, year(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER)) AS year,
             sum(rating) AS s, count(rating) AS c
      FROM ratings WHERE rating IS NOT NULL GROUP BY ALL) y
  USING (movieId)
GROUP BY p.genre, y.year"""

TOP_10_PER_GENRE_AND_DECADE_SQL = r"""
WITH entries AS (
  SELECT DISTINCT movieId, title, year, genre FROM (
    SELECT movieId, trim(regexp_extract(title, '(?s)^(.*)\((?:\d{4}-)?(\d{4})\) *$', 1), ' ') AS title,
           CAST(NULLIF(regexp_extract(title, '(?s)^(.*)\((?:\d{4}-)?(\d{4})\) *$', 2), '') AS INTEGER) AS year,
           unnest(string_split(genres, '|')) AS genre
    FROM movies)
  WHERE year IS NOT NULL AND trim(genre, ' ') <> '' AND genre <> '(no genres listed)'),
means AS (SELECT movieId, avg(rating) AS rating FROM ratings GROUP BY movieId HAVING count(rating) > 0)
SELECT genre, decade, CAST(rn AS INTEGER) AS rank, title, year, rating FROM (
  SELECT *, CAST(floor(year / 10) * 10 AS INTEGER) AS decade,
         row_number() OVER (PARTITION BY genre, CAST(floor(year / 10) * 10 AS INTEGER)
                            ORDER BY rating DESC, year DESC, title, movieId) AS rn
  FROM entries JOIN means USING (movieId))
WHERE rn <= 10"""

USER_TOP_3_GENRES_SQL = f"""
SELECT userId, CAST(rn AS INTEGER) AS rank, genre, ratings, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ratings DESC, rating DESC, genre) AS rn
  FROM (SELECT r.userId, p.genre, sum(r.c) AS ratings, sum(r.s) / sum(r.c) AS rating
        FROM (SELECT userId, movieId, sum(rating) AS s, count(rating) AS c
              FROM ratings WHERE rating IS NOT NULL GROUP BY userId, movieId) r
        JOIN ({_PAIRS}) p USING (movieId)
        GROUP BY r.userId, p.genre))
WHERE rn <= 3"""

TOP_10_WEIGHTED_PRIOR_20_SQL = r"""
WITH entries AS (
  SELECT DISTINCT movieId, title, year, genre FROM (
    SELECT movieId, trim(regexp_extract(title, '(?s)^(.*)\((?:\d{4}-)?(\d{4})\) *$', 1), ' ') AS title,
           CAST(NULLIF(regexp_extract(title, '(?s)^(.*)\((?:\d{4}-)?(\d{4})\) *$', 2), '') AS INTEGER) AS year,
           unnest(string_split(genres, '|')) AS genre
    FROM movies)
  WHERE year IS NOT NULL AND trim(genre, ' ') <> '' AND genre <> '(no genres listed)'),
sums AS (SELECT movieId, sum(rating) AS s, count(rating) AS votes FROM ratings GROUP BY movieId HAVING count(rating) > 0),
rated AS (SELECT e.*, s.s, s.votes, s.s / s.votes AS rating FROM entries e JOIN sums s USING (movieId)),
genre_means AS (SELECT genre, sum(s) / sum(votes) AS genre_mean FROM rated GROUP BY genre),
weighted AS (
  SELECT r.*, (r.votes * r.rating + 20 * g.genre_mean) / (r.votes + 20) AS weighted
  FROM rated r JOIN genre_means g USING (genre))
SELECT genre, CAST(rn AS INTEGER) AS rank, title, year, rating, votes, weighted FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY weighted DESC, year DESC, title, movieId) AS rn
  FROM weighted)
WHERE rn <= 10"""
