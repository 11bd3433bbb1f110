"""The top-N-per-genre query as one parameterised Spark SQL statement, and SQL title functions.

Parameters are bound (``spark.sql(text, args=...)``), never pasted into the text, so a
pattern or a name can hold any character without changing the statement. With the
parameters constant, Catalyst folds the optional filters away and plans the
``rank <= :n`` cut as a group limit on both sides of the genre shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.functions.titles import LAST_YEAR_PATTERN, TRUNCATE_PATTERN
from cinerank.sources.tables import read_movies, read_ratings

TOP_MOVIES_STATEMENT = rf"""
WITH mean_ratings AS (
  SELECT movieId, AVG(rating) AS rating
  FROM ratings
  GROUP BY movieId
  HAVING COUNT(rating) > 0
),
parsed_movies AS (
  SELECT movieId,
         regexp_extract(title, r'(?s){TRUNCATE_PATTERN}', 1) AS title,
         CAST(NULLIF(regexp_extract(title, r'(?s){TRUNCATE_PATTERN}', 2), '') AS INT) AS year,
         genres
  FROM movies
),
movie_genres AS (
  SELECT movieId, title, year, genre
  FROM parsed_movies LATERAL VIEW explode(split(genres, '[|]', -1)) g AS genre
  WHERE year IS NOT NULL
    AND genre IS NOT NULL AND trim(genre) <> '' AND genre <> '(no genres listed)'
    AND (:genre_regex IS NULL OR :genre_regex = '' OR genre RLIKE :genre_regex)
    AND (:title_regex IS NULL OR :title_regex = '' OR title RLIKE :title_regex)
    AND (:year_from IS NULL OR year >= :year_from)
    AND (:year_to IS NULL OR year <= :year_to)
),
rated AS (
  -- Identical entries count once; removed after the join, on rows already
  -- partitioned by movieId.
  SELECT DISTINCT g.movieId, g.title, g.year, g.genre, r.rating
  FROM movie_genres g JOIN mean_ratings r ON g.movieId = r.movieId
),
ranked AS (
  SELECT genre, title, year, rating,
         row_number() OVER (PARTITION BY genre
                            ORDER BY rating DESC, year DESC, title, movieId) AS rank
  FROM rated
)
SELECT genre, rank, title, year, rating
FROM ranked
WHERE :n = 0 OR rank <= :n
ORDER BY genre, rank
"""


def top_movies_sql(
    spark: SparkSession,
    movies: DataFrame,
    ratings: DataFrame,
    n: int = 10,
    genre_regex: str | None = "Drama",
    year_from: int | None = 0,
    year_to: int | None = 2030,
    title_regex: str | None = None,
) -> DataFrame:
    """Register the inputs as temporary views and run :data:`TOP_MOVIES_STATEMENT`.

    ``n`` 0 means no limit. The title is the text before the last space-led ``(YYYY)``;
    rows without one drop. Genre and title patterns are searched case-sensitively.
    """
    if n is None or n < 0:
        raise ValueError(f"n must be 0 (no limit) or positive, got {n}")
    movies.createOrReplaceTempView("movies")
    ratings.createOrReplaceTempView("ratings")
    args = {
        "n": n,
        "genre_regex": genre_regex or "",
        "title_regex": title_regex or "",
        "year_from": year_from if year_from is not None else -(2**31),
        "year_to": year_to if year_to is not None else 2**31 - 1,
    }
    return spark.sql(TOP_MOVIES_STATEMENT, args=args)


def top_movies_sql_job(
    spark: SparkSession,
    data_dir: str,
    n: int = 10,
    genre_regex: str | None = "Drama",
    year_from: int | None = 0,
    year_to: int | None = 2030,
    title_regex: str | None = None,
) -> DataFrame:
    return top_movies_sql(
        spark, read_movies(spark, data_dir), read_ratings(spark, data_dir), n, genre_regex, year_from, year_to, title_regex
    )


# ---------------------------------------------------------------- SQL title functions

GET_YEAR_FUNCTION = rf"""
CREATE OR REPLACE TEMPORARY FUNCTION get_year(raw STRING) RETURNS INT
RETURN CAST(NULLIF(regexp_extract(raw, r'(?s){LAST_YEAR_PATTERN}', 1), '') AS INT)
"""

GET_TITLE_FUNCTION = rf"""
CREATE OR REPLACE TEMPORARY FUNCTION get_title(raw STRING) RETURNS STRING
RETURN trim(replace(
  CASE WHEN regexp_extract(raw, r'(?s){LAST_YEAR_PATTERN}', 1) <> ''
       THEN replace(raw, concat('(', regexp_extract(raw, r'(?s){LAST_YEAR_PATTERN}', 1), ')'), '')
       ELSE raw END,
  '"', ''))
"""


def register_title_functions(spark: SparkSession) -> None:
    """Register ``get_title(raw)`` and ``get_year(raw)`` for SQL and DataFrame code.

    ``get_year`` is the last ``(YYYY)`` anywhere in the raw title; ``get_title`` removes
    every copy of it, then every double quote, then outer spaces. They are SQL functions,
    so they are inlined into the plan and run as generated code; from DataFrame code call
    them with ``F.call_function("get_title", col)``.
    """
    spark.sql(GET_YEAR_FUNCTION)
    spark.sql(GET_TITLE_FUNCTION)


def sql_title_functions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue row through the registered SQL title functions."""
    register_title_functions(spark)
    read_movies(spark, data_dir).createOrReplaceTempView("catalogue")
    return spark.sql("SELECT movieId, get_title(title) AS title, get_year(title) AS year FROM catalogue")


# ---------------------------------------------------------------- reference SQL (DuckDB)

TOP_MOVIES_SQL_DRAMA_0_2030_SQL = r"""
WITH parsed AS (
  SELECT movieId, regexp_extract(title, '(?s)^(.+) \((\d{4})\)', 1) AS title,
         CAST(NULLIF(regexp_extract(title, '(?s)^(.+) \((\d{4})\)', 2), '') AS INTEGER) AS year, genres
  FROM movies),
entries AS (
  SELECT DISTINCT movieId, title, year, genre
  FROM (SELECT movieId, title, year, unnest(string_split(genres, '|')) AS genre FROM parsed WHERE year IS NOT NULL)
  WHERE trim(genre, ' ') <> '' AND genre <> '(no genres listed)'
    AND regexp_matches(genre, 'Drama') AND year BETWEEN 0 AND 2030),
means AS (SELECT movieId, avg(rating) AS rating FROM ratings GROUP BY movieId HAVING count(rating) > 0)
SELECT genre, CAST(rn AS INTEGER) AS rank, title, year, rating FROM (
  SELECT e.*, m.rating,
         row_number() OVER (PARTITION BY genre ORDER BY m.rating DESC, year DESC, title, movieId) AS rn
  FROM entries e JOIN means m USING (movieId))
WHERE rn <= 10"""

SQL_TITLE_FUNCTIONS_SQL = r"""
SELECT movieId,
  trim(replace(CASE WHEN y <> '' THEN replace(title, '(' || y || ')', '') ELSE title END, '"', ''), ' ') AS title,
  CAST(NULLIF(y, '') AS INTEGER) AS year
FROM (SELECT *, regexp_extract(title, '(?s)^.*\((\d{4})\)', 1) AS y FROM movies)"""
