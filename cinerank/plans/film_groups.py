"""Catalogue ids that stand for the same film.

A catalogue merged from several lists names one film under several ids. Pooling their
ratings needs one id per film, which these jobs find from the titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.config import fresh_folder
from cinerank.functions.titles import parse_title
from cinerank.functions.unicode import folded
from cinerank.operators.components import connected_components
from cinerank.sources.tables import read_movies


def same_film_groups(movies: DataFrame) -> DataFrame:
    """``(movieId, film_id)`` for every id; film_id is the smallest id of the film.

    Two ids are one film if a row of each has the same year (``span`` rule) and the same
    title, ignoring letter case and Unicode form. Matches chain through ids with several
    titles. Rows without a title or year match nothing.
    """
    title, year = parse_title(F.col("title"), "span")
    dated = movies.select("movieId", title.alias("title"), year.alias("year")).where("year is not null and title != ''")
    titles = dated.distinct().select("movieId", folded("title").alias("title"), "year")
    least = titles.groupBy("title", "year").agg(F.min("movieId").alias("b"), F.max("movieId").alias("last")).where("b != last")
    links = titles.join(least, ["title", "year"]).select(F.col("movieId").alias("a"), "b")
    films = connected_components(links, fresh_folder(movies.sparkSession, "film_groups"))
    ids = movies.select("movieId").distinct().join(films.toDF("movieId", "film_id"), "movieId", "left")
    return ids.select("movieId", F.coalesce("film_id", "movieId").alias("film_id"))


def same_film_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every catalogue id to its film."""
    return same_film_groups(read_movies(spark, data_dir))


SAME_FILM_GROUPS_SQL = r"""
WITH RECURSIVE titles AS (
  SELECT DISTINCT movieId, lower(nfc_normalize(trim(regexp_extract(title, '(?s)^(.*)\((?:\d{4}-)?(\d{4})\) *$', 1), ' '))) AS t,
         regexp_extract(title, '(?s)^(.*)\((?:\d{4}-)?(\d{4})\) *$', 2) AS y
  FROM movies),
links AS (
  SELECT DISTINCT a.movieId AS a, b.movieId AS b FROM titles a JOIN titles b USING (t, y) WHERE t <> '' AND y <> ''),
reached AS (
  SELECT DISTINCT movieId AS a, movieId AS b FROM movies
  UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS movieId, min(b) AS film_id FROM reached GROUP BY a"""
