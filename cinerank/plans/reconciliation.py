"""Auditing a load: which records do the exported lines and the loaded tables not hold equally often?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.sources.lines import movie_line_valid, parse_movie_rows, parse_rating_rows, strip_trailing_cr
from cinerank.sources.tables import read_table

RECORD = {"userId": "bigint", "movieId": "bigint", "title": "string", "genres": "string", "rating": "double", "timestamp": "bigint"}


def load_reconciliation(movie_lines: DataFrame, rating_lines: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every distinct record with another number of lines (in_file) than of table rows (in_table).

    Lines that are no records, headers included, are left out. Empty text equals NULL and
    numbers compare by value; equal contents give no rows. Records are dealt out before they are
    counted, as nearly all differ and those of one large file block could fill a task's memory.
    Each block deals its copies of a record to another task, so one that repeats very often does no harm.
    """
    whole = movie_lines.where(movie_line_valid(strip_trailing_cr("line")))
    sides = [
        ("movies", 1, parse_movie_rows(whole, "line").withColumnRenamed("movie_id", "movieId")),
        ("ratings", 1, parse_rating_rows(rating_lines, "line").toDF("userId", "movieId", "rating", "timestamp")),
        ("movies", 0, movies),
        ("ratings", 0, ratings),
    ]

    def record(table: DataFrame, name: str, kind: str):
        value = F.col(name) if name in table.columns else F.lit(None)
        return (F.nullif(value, F.lit("")) if kind == "string" else value).cast(kind).alias(name)

    both = None
    for source, in_file, table in sides:
        fields = (record(table, name, kind) for name, kind in RECORD.items())
        rows = table.select(F.lit(source).alias("source"), *fields, F.lit(in_file).alias("in_file"))
        both = rows if both is None else both.unionByName(rows)
    parts = int(both.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = both.repartition(parts, "source", *RECORD, F.spark_partition_id())
    counted = dealt.groupBy("source", *RECORD).agg(
        F.count_if(F.col("in_file") == 1).alias("in_file"), F.count_if(F.col("in_file") == 0).alias("in_table")
    )
    return counted.where("in_file != in_table")


def load_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the catalogue and the rating log of ``data_dir`` against their exported lines."""
    return load_reconciliation(*(read_table(spark, data_dir, t) for t in ("movie_lines", "rating_lines", "movies", "ratings")))


# DuckDB statement; a quoted field loses its quotes, and doubled quotes in it are one.
LOAD_RECONCILIATION_SQL = r"""
WITH fields AS (
  SELECT regexp_extract(regexp_replace(line, '\r$', ''),
    '^([+-]?\d+),("(?:[^"]|"")*"|[^",][^,]*|),("(?:[^"]|"")*"|[^",][^,]*|)$', ['id', 'title', 'genres']) AS f FROM movie_lines),
rating_fields AS (
  SELECT regexp_extract(regexp_replace(line, '\r$', ''),
    '^([+-]?\d+),([+-]?\d+),([+-]?(?:\d+\.?\d*|\.\d+)|),([+-]?\d+)$', ['u', 'm', 'r', 't']) AS f FROM rating_lines),
records AS (
  SELECT 'movies' AS source, NULL::BIGINT AS userId, f.id::BIGINT AS movieId,
         CASE WHEN f.title LIKE '"%' THEN replace(f.title[2:-2], '""', '"') ELSE f.title END AS title,
         CASE WHEN f.genres LIKE '"%' THEN replace(f.genres[2:-2], '""', '"') ELSE f.genres END AS genres,
         NULL::DOUBLE AS rating, NULL::BIGINT AS timestamp, 1 AS in_file, 0 AS in_table
  FROM fields WHERE f.id <> ''
  UNION ALL SELECT 'movies', NULL, movieId, title, genres, NULL, NULL, 0, 1 FROM movies
  UNION ALL SELECT 'ratings', f.u::BIGINT, f.m::BIGINT, NULL, NULL, NULLIF(f.r, '')::DOUBLE, f.t::BIGINT, 1, 0
  FROM rating_fields WHERE f.u <> ''
  UNION ALL SELECT 'ratings', userId, movieId, NULL, NULL, rating, timestamp, 0, 1 FROM ratings)
SELECT source, userId, movieId, NULLIF(title, '') AS title, NULLIF(genres, '') AS genres, rating, timestamp,
       CAST(sum(in_file) AS BIGINT) AS in_file, CAST(sum(in_table) AS BIGINT) AS in_table
FROM records GROUP BY ALL HAVING sum(in_file) <> sum(in_table)
"""
