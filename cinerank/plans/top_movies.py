"""The flagship job: top N movies of each genre by average user rating.

Plan shape (see ``explain``):

1. Ratings are aggregated to one mean per movie (partial aggregation in every map
   task, one shuffle on ``movieId``); only ``movieId`` and ``rating`` are read. With a
   filter, the ratings are first pruned to the candidate movies by a broadcast semi
   join whose id count is checked beforehand.
2. Catalogue rows are parsed (title/year), filtered on year and title, their genre
   lists cleaned and filtered *before* exploding into entries.
3. Entries join the means on ``movieId``; identical entries are removed after the
   join, where the rows are already partitioned by ``movieId`` (no extra shuffle).
4. Ranking by ``row_number`` within the genre; a bounded N is applied on both sides
   of the genre shuffle, so a hot genre never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.patterns import matches
from cinerank.operators.entries import genre_entries
from cinerank.operators.ranking import check_limit, rank_within
from cinerank.operators.scores import avg_rating, rated
from cinerank.sources.tables import read_movies, read_ratings


def rating_order() -> list[Column]:
    """Rank order: rating desc, year desc, title asc (code point), movieId asc."""
    return [F.col("rating").desc(), F.col("year").desc(), F.col("title").asc(), F.col("movieId").asc()]


def normalize_genre_request(genres: str | Iterable[str] | None) -> list[str] | None:
    """A genre request as a list of exact names; a string is split on ``|``. Empty means all."""
    if not genres:
        return None
    names = genres.split("|") if isinstance(genres, str) else list(genres)
    return names or None


def filtered_entries(
    movies: DataFrame,
    genres: str | Iterable[str] | None = None,
    year_from: int | None = None,
    year_to: int | None = None,
    title_regex: str | None = None,
    title_mode: str = "span",
) -> DataFrame:
    """Usable, dated entries ``(movieId, title, year, genre)`` passing the supplied filters.

    Filters given as NULL, and empty genres or patterns, are off. Entries may repeat; they
    are made distinct after the join with the means.
    """
    wanted = normalize_genre_request(genres)
    entries = genre_entries(movies, title_mode, wanted_genres=wanted, distinct=False)
    if year_from is not None:
        entries = entries.where(F.col("year") >= year_from)
    if year_to is not None:
        entries = entries.where(F.col("year") <= year_to)
    if title_regex:
        entries = entries.where(matches("title", title_regex, "search"))
    return entries


def rated_entries(
    movies: DataFrame,
    ratings: DataFrame,
    genres: str | Iterable[str] | None = None,
    year_from: int | None = None,
    year_to: int | None = None,
    title_regex: str | None = None,
    title_mode: str = "span",
) -> DataFrame:
    """Distinct usable entries ``(movieId, title, year, genre)`` with their mean ``rating``.

    Titles without a year, blank genres, the no-genres marker and unrated movies drop.
    """
    entries = filtered_entries(movies, genres, year_from, year_to, title_regex, title_mode)
    return entries_with_means(entries, avg_rating(ratings.select("movieId", "rating")))


def entries_with_means(entries: DataFrame, means: DataFrame) -> DataFrame:
    """Join entries to per-movie means (``movieId``, ``rating``); unrated movies drop.

    The distinct runs after the join, on rows already partitioned by ``movieId``.
    """
    return entries.join(rated(means), "movieId").distinct()


def rank_top(entries: DataFrame, n: int | None) -> DataFrame:
    """Rank rated entries per genre and keep the first ``n``, ordered by genre and rank."""
    ranked = rank_within(entries, ["genre"], rating_order(), "rank", check_limit(n))
    return ranked.select("genre", "rank", "title", "year", "rating").orderBy("genre", "rank")


def top_movies(
    movies: DataFrame,
    ratings: DataFrame,
    n: int | None = 10,
    genres: str | Iterable[str] | None = None,
    year_from: int | None = None,
    year_to: int | None = None,
    title_regex: str | None = None,
) -> DataFrame:
    """Top ``n`` movies per genre: ``(genre, rank, title, year, rating)`` ordered by genre, rank.

    ``n`` NULL or 0 means no limit; a negative ``n`` is refused.
    """
    check_limit(n)
    return rank_top(rated_entries(movies, ratings, genres, year_from, year_to, title_regex), n)


def top_movies_job(
    spark: SparkSession,
    data_dir: str,
    n: int | None = 10,
    genres: str | Iterable[str] | None = None,
    year_from: int | None = 1980,
    year_to: int | None = 2015,
    title_regex: str | None = None,
) -> DataFrame:
    """The flagship over the tables of ``data_dir`` (by default every genre, 1980 to 2015, top 10)."""
    return top_movies(read_movies(spark, data_dir), read_ratings(spark, data_dir), n, genres, year_from, year_to, title_regex)


def top_movies_recent_job(
    spark: SparkSession,
    data_dir: str,
    n: int | None = 10,
    rated_from: int | None = 1640995200,
    rated_to: int | None = 1704067199,
    **filters,
) -> DataFrame:
    """The ranking by the ratings given between two times, inclusive (by default 2022 and 2023 in
    UTC), to see what is rated well now rather than ever. ``filters`` as for :func:`top_movies`."""
    ratings = read_ratings(spark, data_dir)
    if rated_from is not None:
        ratings = ratings.where(F.col("timestamp") >= rated_from)
    if rated_to is not None:
        ratings = ratings.where(F.col("timestamp") <= rated_to)
    return top_movies(read_movies(spark, data_dir), ratings, n, **filters)


# DuckDB statement over views ``movies`` and ``ratings``: the top 10 entries per genre
# for years 1980 to 2015, every genre, no title filter.
TOP_10_PER_GENRE_1980_2015_SQL = r"""
WITH parsed AS (
  SELECT movieId,
         trim(regexp_extract(title, '^(.*)\((?:\d{4}-)?(\d{4})\) *$', 1), ' ') AS title,
         CAST(NULLIF(regexp_extract(title, '^(.*)\((?:\d{4}-)?(\d{4})\) *$', 2), '') AS INTEGER) AS year,
         genres
  FROM movies),
entries AS (
  SELECT DISTINCT movieId, title, year, genre
  FROM (SELECT movieId, title, year, unnest(string_split(genres, '|')) AS genre
        FROM parsed WHERE year IS NOT NULL)
  WHERE trim(genre, ' ') <> '' AND genre <> '(no genres listed)'),
means AS (SELECT movieId, avg(rating) AS rating FROM ratings GROUP BY movieId HAVING count(rating) > 0),
ranked AS (
  SELECT genre, title, year, rating,
         CAST(row_number() OVER (PARTITION BY genre ORDER BY rating DESC, year DESC, title, movieId) AS INTEGER) AS rank
  FROM entries JOIN means USING (movieId)
  WHERE year BETWEEN 1980 AND 2015)
SELECT genre, rank, title, year, rating FROM ranked WHERE rank <= 10 ORDER BY genre, rank
"""

# The same for all years, on the ratings given in 2022 and 2023.
TOP_10_RATED_2022_2023_SQL = TOP_10_PER_GENRE_1980_2015_SQL.replace(
    "FROM ratings", "FROM ratings WHERE timestamp BETWEEN 1640995200 AND 1704067199"
).replace("WHERE year BETWEEN 1980 AND 2015", "")
