"""Ranking jobs over catalogue entries and their mean ratings.

All of them start from :func:`cinerank.plans.top_movies.rated_entries` (distinct usable
entries with the mean rating of their movie) or a close variant, and differ in the
order, the cut and the output shape.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.config import export_target
from cinerank.functions.genres import NO_GENRES, split_genres
from cinerank.functions.patterns import matches
from cinerank.functions.titles import parse_title
from cinerank.operators import filters, ranking, scores
from cinerank.plans.top_movies import rated_entries, rating_order, top_movies
from cinerank.sources import files, sinks
from cinerank.sources.lines import parse_movie_lines_regex, parse_rating_lines
from cinerank.sources.tables import read_movies, read_ratings
from cinerank.sources.text import drop_header_lines, first_line, read_lines


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return rated_entries(read_movies(spark, data_dir), read_ratings(spark, data_dir))


def rank_by_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry numbered within its genre by rating desc, year desc, title, movieId."""
    ranked = ranking.rank_within(_entries(spark, data_dir), ["genre"], rating_order(), "rn")
    return ranked.select("genre", "rn", "movieId", "title", "year", "rating")


def rank_by_title_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry numbered within its genre by title desc, year desc, movieId asc."""
    order = [F.col("title").desc(), F.col("year").desc(), F.col("movieId").asc()]
    ranked = ranking.rank_within(_entries(spark, data_dir), ["genre"], order, "rn")
    return ranked.select("genre", "rn", "movieId", "title", "year", "rating")


def top_n_per_genre_job(spark: SparkSession, data_dir: str, n: int | None = 3) -> DataFrame:
    """The first ``n`` entries of each genre (NULL or 0: all); ties at the cut are broken."""
    ranked = ranking.rank_within(_entries(spark, data_dir), ["genre"], rating_order(), "rank", n)
    return ranked.select("genre", "rank", "movieId", "title", "year", "rating")


def top_n_nested_job(spark: SparkSession, data_dir: str, n: int | None = 5) -> DataFrame:
    """One list per genre: its first ``n`` (title, year, rating) by all three descending."""
    return ranking.top_n_nested(_entries(spark, data_dir), n)


def top_k_global_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The best ``k`` entries overall by rating, year, title, genre and movieId."""
    order = [
        F.col("rating").desc(),
        F.col("year").desc(),
        F.col("title").asc(),
        F.col("genre").asc(),
        F.col("movieId").asc(),
    ]
    best = ranking.top_k(_entries(spark, data_dir), order, k, "position")
    return best.select("position", "genre", "movieId", "title", "year", "rating")


def sort_by_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated (movieId, title, year) with its position in one global rating order."""
    movies = read_movies(spark, data_dir)
    title, year = parse_title(F.col("title"), "span")
    parsed = movies.select("movieId", title.alias("title"), year.alias("year"))
    means = scores.rated(scores.avg_rating(read_ratings(spark, data_dir).select("movieId", "rating")))
    rows = parsed.join(means, "movieId").distinct()
    order = [
        F.col("rating").desc(),
        F.col("year").desc_nulls_last(),
        F.col("title").asc_nulls_first(),
        F.col("movieId").asc(),
    ]
    positioned = ranking.global_positions(rows, order, "position")
    return positioned.select("position", "movieId", "title", "year", "rating")


def sort_by_genre_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship ranking with a global position: genre ascending, then rank."""
    rows = top_movies(read_movies(spark, data_dir), read_ratings(spark, data_dir), 10, None, 1980, 2015)
    positioned = ranking.global_positions(rows, [F.col("genre").asc(), F.col("rank").asc()], "position")
    return positioned.select("position", "genre", "rank", "title", "year", "rating")


def sort_by_request_job(
    spark: SparkSession, data_dir: str, requested: Sequence[str] = ("Drama", "Western", "Drama"), n: int = 3
) -> DataFrame:
    """Each requested genre's first ``n`` entries, in request order; repeats repeat."""
    entries = rated_entries(read_movies(spark, data_dir), read_ratings(spark, data_dir), genres=list(requested))
    ranked = ranking.rank_within(entries, ["genre"], rating_order(), "rank", n)
    placed = ranking.sort_by_request(ranked, requested)
    return placed.select("position", "rank", "genre", "movieId", "title", "year", "rating").orderBy(
        "position", "rank"
    )


# ---------------------------------------------------------------- one-decimal ranking report


def top_movies_rounded(
    movies: DataFrame,
    ratings: DataFrame,
    genres: str | Sequence[str],
    n: int | None = None,
    year_from: int | None = None,
    year_to: int | None = None,
    title_regex: str | None = None,
) -> DataFrame:
    """Top ``n`` per requested genre on one-decimal means, genres in request order.

    Titles need a final ``(YYYY)`` and lose every ``(YYYY)``; a title pattern must match
    at the start of the cleaned title. Returns ``(position, genre, rank, title, year, rating)``.
    """
    requested = genres.split("|") if isinstance(genres, str) else list(genres)
    title, year = parse_title(F.col("title"), "strip_all")
    parsed = movies.select("movieId", title.alias("title"), year.alias("year"), "genres").where(
        F.col("year").isNotNull()
    )
    if year_from is not None:
        parsed = parsed.where(F.col("year") >= year_from)
    if year_to:
        parsed = parsed.where(F.col("year") <= year_to)
    if title_regex:
        parsed = parsed.where(matches("title", title_regex, "prefix"))
    wanted = F.array(*[F.lit(g) for g in requested if g != NO_GENRES])
    tokens = F.filter(F.array_distinct(split_genres("genres")), lambda g: F.array_contains(wanted, g))
    entries = parsed.select("movieId", "title", "year", F.explode(tokens).alias("genre"))
    means = scores.avg_rating_rounded(ratings.select("movieId", "rating"))
    rated = entries.join(means, "movieId").distinct()
    ranked = ranking.rank_within(rated, ["genre"], rating_order(), "rank", ranking.check_limit(n))
    placed = ranking.sort_by_request(ranked, requested)
    return placed.select("position", "genre", "rank", "title", "year", "rating")


def top_movies_rounded_job(
    spark: SparkSession,
    data_dir: str,
    genres: str = "Drama|Comedy",
    n: int | None = 5,
    year_from: int | None = 1990,
    year_to: int | None = 2000,
    title_regex: str | None = None,
    report_dir: str | None = None,
    echo: bool = True,
) -> DataFrame:
    """Ranks on rounded means and writes the semicolon report (header, then rows).

    The ranked rows are written once below the output folder; the report and the
    returned rows are both read from that copy, so the ranking is computed once.
    With ``echo`` the report (at most ``n`` rows per requested genre) is also printed.
    """
    rows = top_movies_rounded(
        read_movies(spark, data_dir), read_ratings(spark, data_dir), genres, n, year_from, year_to, title_regex
    )
    out = export_target(spark, "top_movies_rounded", report_dir)
    rows.write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    lines = sinks.report_lines(rows, [F.col("position"), F.col("rank")])
    sinks.write_report(lines, f"{out}/report")
    if echo:
        sinks.print_report(sinks.read_report(spark, f"{out}/report"))
    return rows.orderBy("position", "rank")


# ---------------------------------------------------------------- pooled-title ranking, CSV export

POOLED_SCHEMA = "rank INT, title STRING, year INT, rate DOUBLE, genre STRING"


def pooled_titles(
    movies: DataFrame,
    ratings: DataFrame,
    genres: Iterable[str] | None,
    year_from: int,
    year_to: int,
    title_regex: str | None,
) -> DataFrame:
    """``(genre, title, year, rate)`` with the ratings of same-titled movies pooled.

    The year is the last ``(YYYY)`` anywhere in the raw title; its copies and all double
    quotes are removed from the title. ``rate`` averages the ratings of every movie id
    sharing (genre, title, year).
    """
    title, year = parse_title(F.col("title"), "last")
    parsed = movies.select("movieId", title.alias("title"), year.alias("year"), "genres")
    parsed = parsed.where(F.col("year").between(year_from, year_to))
    if title_regex:
        parsed = parsed.where(matches("title", title_regex, "search"))
    tokens = split_genres("genres")
    if genres is not None:
        wanted = F.array(*[F.lit(g) for g in genres])
        tokens = F.filter(tokens, lambda g: F.array_contains(wanted, g))
    entries = parsed.select("movieId", "title", "year", F.explode(tokens).alias("genre"))
    return scores.pooled_avg(entries, ratings.select("movieId", "rating"))


def top_pooled(pooled: DataFrame, order: list[Column], n: int | None) -> DataFrame:
    """The first ``n`` pooled titles of each genre in the given order; ``n`` of 0 gives no rows."""
    if n is not None and n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    if n == 0:
        return pooled.limit(0).select("genre", F.lit(0).alias("rank"), "title", "year", "rate")
    return ranking.rank_within(pooled, ["genre"], order, "rank", n).select("genre", "rank", "title", "year", "rate")


def top_movies_pooled(
    movies: DataFrame,
    ratings: DataFrame,
    n: int | None = 10,
    genres: Iterable[str] | None = ("Drama",),
    year_from: int = 0,
    year_to: int = 2030,
    title_regex: str | None = None,
) -> DataFrame:
    """Top ``n`` per genre of same-titled movies pooled: ``(genre, rank, title, year, rate)``."""
    pooled = pooled_titles(movies, ratings, genres, year_from, year_to, title_regex)
    return top_pooled(pooled, [F.col("rate").desc(), F.col("year").desc(), F.col("title").asc()], n)


def top_movies_by_title(
    movies: DataFrame,
    ratings: DataFrame,
    n: int | None = 10,
    genres: Iterable[str] | None = ("Drama",),
    year_from: int = 0,
    year_to: int = 2030,
    title_regex: str | None = None,
) -> DataFrame:
    """The last ``n`` rated titles of each genre in title order, same-titled movies pooled."""
    pooled = pooled_titles(movies, ratings, genres, year_from, year_to, title_regex)
    return top_pooled(pooled, [F.col("title").desc(), F.col("year").desc()], n)


def top_movies_pooled_job(
    spark: SparkSession,
    data_dir: str,
    n: int | None = 10,
    genres: Iterable[str] | None = ("Comedy", "Drama"),
    year_from: int = 1990,
    year_to: int = 2000,
    title_regex: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Pooled ranking exported as CSV with one sub-folder per genre; returns the export read back."""
    rows = top_movies_pooled(
        read_movies(spark, data_dir), read_ratings(spark, data_dir), n, genres, year_from, year_to, title_regex
    )
    out = export_target(spark, "top_movies_pooled", output_dir)
    files.write_csv(rows, out, partition_by=["genre"])
    back = files.read_back_csv(spark, out, POOLED_SCHEMA)
    return back.select("genre", "rank", "title", "year", "rate")


def top_movies_by_title_job(
    spark: SparkSession,
    data_dir: str,
    n: int | None = 10,
    genres: Iterable[str] | None = ("Comedy", "Drama"),
    year_from: int = 1990,
    year_to: int = 2000,
    title_regex: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """The last titles of each genre, exported as a headed CSV folder; returns the export read back."""
    rows = top_movies_by_title(
        read_movies(spark, data_dir), read_ratings(spark, data_dir), n, genres, year_from, year_to, title_regex
    )
    out = export_target(spark, "top_movies_by_title", output_dir)
    files.write_csv(rows, out)
    return files.read_back_csv(spark, out, rows.schema)


# ---------------------------------------------------------------- ranked lists from text exports

NESTED_ELEMENT = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
    ]
)


def top_movies_nested_lines(
    movie_lines: DataFrame,
    rating_lines: DataFrame,
    title_regex: str | None = None,
    genre_regex: str | None = None,
    year_from: int | None = 1895,
    year_to: int | None = None,
    n: int | None = 10,
    current_year: int | None = None,
) -> DataFrame:
    """Each genre's top ``n`` as one ranked list, from raw catalogue and rating lines.

    ``movie_lines``/``rating_lines`` hold a ``value`` column of lines with their headers
    already removed. The title must start with whole words matching ``title_regex``; a
    genre token must match ``genre_regex`` at its start; years are clamped (floor 1895,
    a missing or inverted top becomes the current year). ``n`` below 1 keeps all.
    """
    movies = parse_movie_lines_regex(movie_lines)
    title, year = parse_title(F.col("title"), "span")
    lo, hi = filters.clamped_year_bounds(year_from, year_to, current_year)
    parsed = movies.select("movieId", title.alias("title"), year.alias("year"), "genres").where(
        F.col("year").between(lo, hi)
    )
    if title_regex:
        parsed = parsed.where(matches("title", title_regex, "leading_word"))
    tokens = split_genres("genres")
    if genre_regex:
        tokens = F.filter(tokens, lambda g: g.rlike("^(?:" + genre_regex + ")"))
    entries = parsed.select("movieId", "title", "year", F.explode(tokens).alias("genre"))
    sums = scores.rating_sum_count(parse_rating_lines(rating_lines))
    rated = entries.join(sums.select("movieId", "rating"), "movieId").distinct()
    return ranking.top_n_nested(rated, n)


def top_movies_nested_files(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    output_dir: str | None = None,
    **params,
) -> DataFrame:
    """Read both exports as plain text lines, rank, and save one text line per genre.

    Returns the saved lines parsed back into ``(genre, movies)``.
    """
    movie_lines = drop_header_lines(read_lines(spark, movies_path), first_line(spark, movies_path))
    rating_lines = drop_header_lines(read_lines(spark, ratings_path), first_line(spark, ratings_path))
    nested = top_movies_nested_lines(movie_lines, rating_lines, **params)
    out = export_target(spark, "top_movies_nested", output_dir)
    flat = nested.select("genre", F.posexplode("movies").alias("rank", "m")).select(
        "genre", "rank", "m.title", "m.year", "m.rating"
    )
    sinks.write_grouped_text(flat, out)
    back = sinks.read_grouped_text(spark, out)
    return back.select("genre", sinks.parse_grouped_line(F.col("line"), NESTED_ELEMENT).alias("movies"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Statements over views ``movies`` and ``ratings`` stating what the jobs above return
# with their default parameters.

_SPAN = r"'(?s)^(.*)\((?:\d{4}-)?(\d{4})\) *$'"
_ENTRIES = rf"""
  SELECT DISTINCT movieId, title, year, genre FROM (
    SELECT movieId, trim(regexp_extract(title, {_SPAN}, 1), ' ') AS title,
           CAST(NULLIF(regexp_extract(title, {_SPAN}, 2), '') AS INTEGER) AS year,
           unnest(string_split(genres, '|')) AS genre
    FROM movies)
  WHERE year IS NOT NULL AND trim(genre, ' ') <> '' AND genre <> '(no genres listed)'"""
_MEANS = "SELECT movieId, avg(rating) AS rating FROM ratings GROUP BY movieId HAVING count(rating) > 0"
_RATED = f"SELECT * FROM ({_ENTRIES}) JOIN ({_MEANS}) USING (movieId)"

RANK_BY_RATING_SQL = f"""
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY rating DESC, year DESC, title, movieId) AS INTEGER) AS rn,
       movieId, title, year, rating
FROM ({_RATED})"""

RANK_BY_TITLE_SQL = f"""
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY title DESC, year DESC, movieId) AS INTEGER) AS rn,
       movieId, title, year, rating
FROM ({_RATED})"""

TOP_3_PER_GENRE_SQL = f"""
SELECT * FROM (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY rating DESC, year DESC, title, movieId) AS INTEGER) AS rank,
         movieId, title, year, rating
  FROM ({_RATED}))
WHERE rank <= 3"""

TOP_5_NESTED_SQL = f"""
SELECT genre, list({{'title': title, 'year': year, 'rating': rating}} ORDER BY rating DESC, year DESC, title DESC) AS movies
FROM (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY rating DESC, year DESC, title DESC, movieId) AS rn
      FROM ({_RATED}))
WHERE rn <= 5 GROUP BY genre"""

TOP_20_GLOBAL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rating DESC, year DESC, title, genre, movieId) AS INTEGER) AS position,
       genre, movieId, title, year, rating
FROM ({_RATED}) ORDER BY position LIMIT 20"""

SORT_BY_RATING_SQL = rf"""
SELECT row_number() OVER (ORDER BY rating DESC, year DESC NULLS LAST, title ASC NULLS FIRST, movieId) AS position,
       movieId, title, year, rating
FROM (SELECT DISTINCT movieId,
        CASE WHEN regexp_extract(title, {_SPAN}, 2) <> '' THEN trim(regexp_extract(title, {_SPAN}, 1), ' ') ELSE title END AS title,
        CAST(NULLIF(regexp_extract(title, {_SPAN}, 2), '') AS INTEGER) AS year
      FROM movies) JOIN ({_MEANS}) USING (movieId)"""

_FLAGSHIP = f"""
SELECT genre, CAST(rn AS INTEGER) AS rank, title, year, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY rating DESC, year DESC, title, movieId) AS rn
  FROM ({_RATED}) WHERE year BETWEEN 1980 AND 2015)
WHERE rn <= 10"""

SORT_BY_GENRE_RANK_SQL = f"""
SELECT row_number() OVER (ORDER BY genre, rank) AS position, genre, rank, title, year, rating
FROM ({_FLAGSHIP})"""

SORT_BY_REQUEST_DRAMA_WESTERN_DRAMA_SQL = f"""
SELECT CAST(q.position AS INTEGER) AS position, CAST(t.rn AS INTEGER) AS rank, t.genre, t.movieId, t.title, t.year, t.rating
FROM (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY rating DESC, year DESC, title, movieId) AS rn
      FROM ({_RATED})) t
JOIN (VALUES (1, 'Drama'), (2, 'Western'), (3, 'Drama')) q(position, genre) ON t.genre = q.genre
WHERE t.rn <= 3"""

TOP_MOVIES_ROUNDED_DRAMA_COMEDY_SQL = r"""
WITH parsed AS (
  SELECT movieId,
         trim(regexp_replace(title, '\(\d{4}\)', '', 'g'), ' ') AS title,
         CAST(regexp_extract(title, '(?s)^(.+)\((\d{4})\)$', 2) AS INTEGER) AS year,
         genres
  FROM movies WHERE regexp_extract(title, '(?s)^(.+)\((\d{4})\)$', 2) <> ''),
entries AS (
  SELECT DISTINCT movieId, title, year, genre
  FROM (SELECT movieId, title, year, unnest(string_split(genres, '|')) AS genre FROM parsed)
  WHERE year BETWEEN 1990 AND 2000),
means AS (SELECT movieId, CAST(printf('%.1f', avg(rating)) AS DOUBLE) AS rating
          FROM ratings GROUP BY movieId HAVING count(rating) > 0),
ranked AS (
  SELECT e.*, m.rating,
         row_number() OVER (PARTITION BY genre ORDER BY m.rating DESC, year DESC, title, movieId) AS rn
  FROM entries e JOIN means m USING (movieId))
SELECT CAST(q.position AS INTEGER) AS position, r.genre, CAST(r.rn AS INTEGER) AS rank, r.title, r.year, r.rating
FROM ranked r JOIN (VALUES (1, 'Drama'), (2, 'Comedy')) q(position, genre) ON r.genre = q.genre
WHERE r.rn <= 5"""

TOP_MOVIES_POOLED_COMEDY_DRAMA_SQL = r"""
WITH parsed AS (
  SELECT movieId, y,
         trim(replace(CASE WHEN y <> '' THEN replace(title, '(' || y || ')', '') ELSE title END, '"', ''), ' ') AS title,
         genres
  FROM (SELECT *, regexp_extract(title, '(?s)^.*\((\d{4})\)', 1) AS y FROM movies)),
entries AS (
  SELECT DISTINCT movieId, title, CAST(NULLIF(y, '') AS INTEGER) AS year, unnest(string_split(genres, '|')) AS genre
  FROM parsed),
kept AS (SELECT * FROM entries WHERE year BETWEEN 1990 AND 2000 AND genre IN ('Comedy', 'Drama')),
sums AS (SELECT movieId, sum(rating) AS s, count(rating) AS c FROM ratings GROUP BY movieId HAVING count(rating) > 0),
pooled AS (SELECT genre, title, year, sum(s) / sum(c) AS rate FROM kept JOIN sums USING (movieId) GROUP BY genre, title, year)
SELECT genre, CAST(rn AS INTEGER) AS rank, title, year, rate FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY rate DESC, year DESC, title) AS rn FROM pooled)
WHERE rn <= 10"""

TOP_MOVIES_BY_TITLE_COMEDY_DRAMA_SQL = TOP_MOVIES_POOLED_COMEDY_DRAMA_SQL.replace(
    "ORDER BY rate DESC, year DESC, title", "ORDER BY title DESC, year DESC"
)
