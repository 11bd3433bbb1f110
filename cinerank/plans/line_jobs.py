"""Jobs over numbered raw lines of the catalogue and rating exports.

A numbered line table ``(line_no, line)`` is a text export read with each line's
position; the smallest number is the header line. Parsing and validation are native
column expressions, so every line is handled in generated code by the task that
reads it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.config import export_target
from cinerank.sources import lines as parse
from cinerank.sources.tables import read_table
from cinerank.sources.text import drop_header_lines, numbered_header, strip_trailing_cr


# Validated lines as stored: the partition columns come last.
CHECKED_SCHEMA = "line_no BIGINT, line STRING, source STRING, valid BOOLEAN"


def _body_without_header_copies(lines: DataFrame) -> DataFrame:
    """Lines (carriage return removed) except every copy of the header, as ``value``."""
    header = numbered_header(lines)
    text = lines.select(strip_trailing_cr("line").alias("value"))
    return drop_header_lines(text, header)


def movie_lines_regex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.parse_movie_lines_regex(_body_without_header_copies(read_table(spark, data_dir, "movie_lines")))


def rating_lines_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.parse_rating_lines(_body_without_header_copies(read_table(spark, data_dir, "rating_lines")))


def movie_lines_delimited_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional split of every catalogue line but the first."""
    lines = read_table(spark, data_dir, "movie_lines")
    first_no = lines.agg(F.min("line_no").alias("_h"))
    # The one-row table of the first line's number is broadcast to drop that line.
    body = lines.join(F.broadcast(first_no), F.col("line_no") == F.col("_h"), "left_anti")
    return parse.parse_movie_lines_delimited(body.select(F.col("line").alias("value")))


def validate_and_quarantine(
    movie_lines: DataFrame, rating_lines: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Validate both line tables and write the outcome below ``output_dir``.

    Writes ``checked`` (every non-header line with its flag, partitioned by source and
    flag, written once so the outputs below agree and each reads only its partitions),
    ``movies`` and ``ratings`` (valid lines as typed rows) and ``quarantine`` (bad lines
    with source, number and raw text). Returns the four tables read back.
    """
    spark = movie_lines.sparkSession
    checked = parse.validate_lines(movie_lines, "movies").unionByName(parse.validate_lines(rating_lines, "ratings"))
    checked.write.partitionBy("source", "valid").parquet(f"{output_dir}/checked")
    checked = spark.read.schema(CHECKED_SCHEMA).parquet(f"{output_dir}/checked")
    good_movies = checked.where((F.col("source") == "movies") & F.col("valid"))
    typed_movies = parse.parse_movie_rows(good_movies.select(F.col("line").alias("value"))).select(
        F.col("movie_id").alias("movieId"), "title", "genres"
    )
    good_ratings = checked.where((F.col("source") == "ratings") & F.col("valid"))
    typed_ratings = parse.parse_rating_rows(good_ratings.select(F.col("line").alias("value"))).select(
        F.col("user_id").alias("userId"),
        F.col("movie_id").alias("movieId"),
        "rating",
        F.col("time_stamp").alias("timestamp"),
    )
    bad = checked.where(~F.col("valid")).select("source", "line_no", "line")
    outputs = {"movies": typed_movies, "ratings": typed_ratings, "quarantine": bad}
    # The three writes read disjoint partitions of the checked lines; submitted from
    # separate threads they run as concurrent Spark jobs and share the executors.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        done = [pool.submit(df.write.parquet, f"{output_dir}/{name}") for name, df in outputs.items()]
        for future in done:
            future.result()
    tables = {name: spark.read.parquet(f"{output_dir}/{name}") for name in ("movies", "ratings", "quarantine")}
    return {"checked": checked, **tables}


def lines_validate_quarantine_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validation flags ``(source, line_no, valid)`` of every non-header line of both exports."""
    out = export_target(spark, "lines_validate_quarantine", output_dir)
    tables = validate_and_quarantine(
        read_table(spark, data_dir, "movie_lines"), read_table(spark, data_dir, "rating_lines"), out
    )
    return tables["checked"].select("source", "line_no", "valid")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_BODY = r"""
  SELECT line_no, regexp_replace(line, '\r$', '') AS value FROM {table}
  WHERE regexp_replace(line, '\r$', '') <> (SELECT regexp_replace(line, '\r$', '') FROM {table} ORDER BY line_no LIMIT 1)"""

MOVIE_LINES_REGEX_SQL = r"""
SELECT CAST(regexp_extract(value, '^(\d+),"?(.+[^"])"?,(.+)', 1) AS BIGINT) AS movieId,
       regexp_extract(value, '^(\d+),"?(.+[^"])"?,(.+)', 2) AS title,
       regexp_extract(value, '^(\d+),"?(.+[^"])"?,(.+)', 3) AS genres
FROM (""" + _BODY.format(table="movie_lines") + r""")
WHERE regexp_matches(value, '^(\d+),"?(.+[^"])"?,(.+)')"""

RATING_LINES_PARSE_SQL = r"""
SELECT CAST(split_part(value, ',', 2) AS BIGINT) AS movieId, CAST(split_part(value, ',', 3) AS DOUBLE) AS rating
FROM (""" + _BODY.format(table="rating_lines") + r""")
WHERE regexp_matches(split_part(value, ',', 2), '^[+-]?\d+$')
  AND regexp_matches(split_part(value, ',', 3), '^[+-]?(\d+\.?\d*|\.\d+)$')"""

MOVIE_LINES_DELIMITED_SQL = r"""
WITH body AS (
  SELECT replace(line, chr(13), '') AS l FROM movie_lines
  WHERE line_no > (SELECT min(line_no) FROM movie_lines))
SELECT CAST(split_part(l, ',', 1) AS BIGINT) AS movie_id,
       CASE WHEN strpos(l, ',') < length(l) - length(regexp_extract(l, '[^,]*$')) THEN
         substr(l, strpos(l, ',') + 1, length(l) - length(regexp_extract(l, '[^,]*$')) - strpos(l, ',') - 1)
       ELSE '' END AS title,
       regexp_extract(l, '[^,]*$') AS genres
FROM body
WHERE strpos(l, ',') > 0 AND regexp_matches(split_part(l, ',', 1), '^[+-]?\d+$')"""

LINES_VALIDATE_QUARANTINE_SQL = r"""
WITH m AS (
  SELECT line_no, regexp_replace(line, '\r$', '') AS l FROM movie_lines
  WHERE line_no > (SELECT min(line_no) FROM movie_lines)),
r AS (
  SELECT line_no, regexp_replace(line, '\r$', '') AS l FROM rating_lines
  WHERE line_no > (SELECT min(line_no) FROM rating_lines))
SELECT 'movies' AS source, line_no,
  regexp_matches(l, '^("(?:[^"]|"")*"|[^,"][^,]*|)(,("(?:[^"]|"")*"|[^,"][^,]*|)){2}$')
  AND regexp_matches(l, '^("?)[+-]?\d+("?),') AS valid
FROM m
UNION ALL
SELECT 'ratings', line_no,
  regexp_matches(l, '^[+-]?\d+,[+-]?\d+,(0\.5|[1-4]\.[05]|5\.0)?,[+-]?\d+$') AS valid
FROM r"""
