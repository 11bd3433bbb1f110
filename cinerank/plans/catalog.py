"""Catalogue-level jobs: title parsing, row filters, genre lists, joins and aggregates.

Each ``*_job(spark, data_dir, ...)`` reads the Parquet tables of ``data_dir`` with
their declared schemas and returns a lazy DataFrame; keyword parameters default to
a typical request. The composable pieces live in :mod:`cinerank.operators` and
:mod:`cinerank.functions`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.genres import split_genres, token_at, token_count
from cinerank.functions.titles import parse_title
from cinerank.operators import filters, scores, sets
from cinerank.operators.entries import explode_genres
from cinerank.operators.ranking import collect_ranked
from cinerank.sources.tables import TABLES, read_movies, read_ratings, read_table


def parsed_movies(movies: DataFrame, mode: str = "span", keep: Sequence[str] = ("genres",)) -> DataFrame:
    """Catalogue rows with ``title`` and ``year`` parsed in ``mode`` (repeats kept)."""
    title, year = parse_title(F.col("title"), mode)
    return movies.select("movieId", title.alias("title"), year.alias("year"), *keep)


# ---------------------------------------------------------------- title parsing


def title_split(movies: DataFrame, mode: str) -> DataFrame:
    """``(movieId, raw_title, title, year)`` for every catalogue row."""
    title, year = parse_title(F.col("title"), mode)
    return movies.select("movieId", F.col("title").alias("raw_title"), title.alias("title"), year.alias("year"))


def title_year_strip_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_split(read_movies(spark, data_dir), "strip_all")


def title_year_suffix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_split(read_movies(spark, data_dir), "suffix")


def title_year_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_split(read_movies(spark, data_dir), "strict")


def title_year_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_split(read_movies(spark, data_dir), "span")


def title_year_last_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_split(read_movies(spark, data_dir), "last")


def title_year_truncate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_split(read_movies(spark, data_dir), "truncate")


# ---------------------------------------------------------------- year and title filters


def year_from_job(spark: SparkSession, data_dir: str, year_from: int = 1995) -> DataFrame:
    """Movies released in or after ``year_from``; a missing year fails."""
    return filters.year_from(parsed_movies(read_movies(spark, data_dir)), year_from)


def year_to_job(spark: SparkSession, data_dir: str, year_to: int = 1960) -> DataFrame:
    """Movies released in or before ``year_to``; a missing year passes."""
    return filters.year_to(parsed_movies(read_movies(spark, data_dir)), year_to)


def year_between_job(spark: SparkSession, data_dir: str, year_from: int = 1990, year_to: int = 2000) -> DataFrame:
    return filters.year_between(parsed_movies(read_movies(spark, data_dir)), year_from, year_to)


def year_range_clamped_job(
    spark: SparkSession,
    data_dir: str,
    year_from: int | None = None,
    year_to: int | None = 1890,
    current_year: int | None = 2024,
) -> DataFrame:
    """Year filter with a floor of 1895 and the current year for a missing or inverted top."""
    movies = parsed_movies(read_movies(spark, data_dir), keep=())
    return filters.year_range_clamped(movies, year_from, year_to, current_year)


def _title_filter_job(spark, data_dir, pattern, match_mode, title_mode="span") -> DataFrame:
    movies = parsed_movies(read_movies(spark, data_dir), title_mode, keep=())
    return filters.title_filter(movies, pattern, match_mode)


def title_search_job(spark: SparkSession, data_dir: str, pattern: str = "Moon|Fire [A-Z]") -> DataFrame:
    """Titles containing a match anywhere, case-sensitive."""
    return _title_filter_job(spark, data_dir, pattern, "search")


def title_search_nocase_job(spark: SparkSession, data_dir: str, pattern: str = "moon|ле|LÁ") -> DataFrame:
    """Titles containing a match anywhere, ignoring case in every script."""
    return _title_filter_job(spark, data_dir, pattern, "search_nocase")


def title_prefix_job(spark: SparkSession, data_dir: str, pattern: str = "Ka|Lo|Night") -> DataFrame:
    """Titles (final ``(YYYY)`` removed) starting with a match."""
    return _title_filter_job(spark, data_dir, pattern, "prefix", title_mode="suffix")


def title_leading_word_job(spark: SparkSession, data_dir: str, pattern: str = "Ka|Night|Blue") -> DataFrame:
    """Titles starting with whole words matching the pattern."""
    return _title_filter_job(spark, data_dir, pattern, "leading_word")


# ---------------------------------------------------------------- genre filters and lists


def genres_overlap_job(spark: SparkSession, data_dir: str, wanted: Sequence[str] = ("Western", "Film-Noir")) -> DataFrame:
    return filters.genres_overlap(read_movies(spark, data_dir), wanted)


def genres_equal_job(spark: SparkSession, data_dir: str, wanted: Sequence[str] = ("Comedy", "Drama")) -> DataFrame:
    return filters.genres_equal(read_movies(spark, data_dir), wanted)


def genre_in_job(spark: SparkSession, data_dir: str, names: Sequence[str] = ("Drama", "Comedy")) -> DataFrame:
    """Exploded rows whose token is one of ``names``; the list filters the array before exploding."""
    movies = read_movies(spark, data_dir)
    wanted = F.array(*[F.lit(n) for n in names])
    kept = F.filter(split_genres("genres"), lambda g: F.array_contains(wanted, g))
    return movies.select("movieId", "title", F.explode(kept).alias("genre"))


def genre_regex_job(spark: SparkSession, data_dir: str, pattern: str = "Dr|rom") -> DataFrame:
    """Exploded rows whose token matches ``pattern``, once per matching mode."""
    exploded = explode_genres(read_movies(spark, data_dir).select("movieId", "genres"))
    per_mode = [
        filters.genre_regex(exploded, pattern, mode).select(F.lit(mode).alias("mode"), "movieId", "genre")
        for mode in ("search", "search_nocase", "prefix")
    ]
    return sets.union_all(*per_mode)


def optional_filters_job(
    spark: SparkSession,
    data_dir: str,
    genres: Sequence[str] | None = (),
    year_from: int | None = 2010,
    year_to: int | None = 0,
    title_regex: str | None = "",
) -> DataFrame:
    """Entries (one per distinct token) filtered by the supplied, non-empty filters."""
    movies = parsed_movies(read_movies(spark, data_dir))
    entries = movies.select(
        "movieId", "title", "year", F.explode(F.array_distinct(split_genres("genres"))).alias("genre")
    )
    return filters.optional_filters(
        entries, genres=genres, year_from=year_from, year_to=year_to, title_regex=title_regex
    )


def drop_incomplete_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries without a missing year, a blank or NULL genre or the no-genres marker."""
    movies = parsed_movies(read_movies(spark, data_dir))
    return filters.drop_incomplete(explode_genres(movies, keep_null_list=True))


def split_genres_job(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = read_movies(spark, data_dir)
    return movies.select("movieId", "genres", split_genres("genres").alias("genre_list"))


def explode_genres_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_genres(read_movies(spark, data_dir))


def genre_token_at_job(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    movies = read_movies(spark, data_dir).where(F.col("genres").isNotNull())
    return movies.select(
        "movieId", token_count("genres").alias("token_count"), token_at("genres", n).alias("token")
    )


def token_positions(movies: DataFrame, k: int = 5, genres: str = "genres") -> DataFrame:
    """``(movieId, n, genre)`` for each of the first ``k`` tokens of every row."""
    first_k = F.slice(split_genres(genres), 1, k)
    return movies.where(F.col(genres).isNotNull()).select(
        "movieId", F.posexplode(first_k).alias("_pos", "genre")
    ).select("movieId", (F.col("_pos") + 1).cast("int").alias("n"), "genre")


def join_token_positions_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return token_positions(read_movies(spark, data_dir), k)


def distinct_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(movieId, title, year, genre)`` over tokens as written."""
    return sets.distinct_rows(explode_genres(parsed_movies(read_movies(spark, data_dir))))


# ---------------------------------------------------------------- projections


def project_ratings(ratings_text: DataFrame) -> DataFrame:
    """Ratings reduced to ``(movie_id BIGINT, rating DOUBLE)``; unconvertible values are NULL."""
    return ratings_text.select(
        F.col("movieId").try_cast("bigint").alias("movie_id"),
        F.col("rating").try_cast("double").alias("rating"),
    )


# ---------------------------------------------------------------- aggregates and joins


def avg_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.avg_rating(read_ratings(spark, data_dir))


def avg_rating_rounded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.avg_rating_rounded(read_ratings(spark, data_dir))


def rating_sum_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.rating_sum_count(read_ratings(spark, data_dir))


def join_avg_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.join_avg_rating(read_movies(spark, data_dir), read_ratings(spark, data_dir))


def join_raw_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating joined to each distinct (movie, genre token) pair of its movie.

    The join's shuffles are left to the planner (no user-fixed partitioning), so
    adaptive execution can split the hot movie's partition across several tasks.
    """
    pairs = explode_genres(read_movies(spark, data_dir).select("movieId", "genres")).distinct()
    joined = scores.join_raw_ratings(read_ratings(spark, data_dir), pairs)
    return joined.select("userId", "movieId", "genre", "rating", "timestamp")


def avg_by_title_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per (genre, title, year), pooling every movie id that shares them."""
    entries = explode_genres(parsed_movies(read_movies(spark, data_dir)))
    return scores.pooled_avg(entries, read_ratings(spark, data_dir))


def collect_by_genre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of a genre in one list sorted by title, then year (NULLs first)."""
    records = explode_genres(parsed_movies(read_movies(spark, data_dir)))
    return collect_ranked(records, "genre", ("title", "year"))


# ---------------------------------------------------------------- sets, previews, counts


def row_count_job(spark: SparkSession, data_dir: str, tables: Sequence[str] = TABLES) -> DataFrame:
    return sets.row_counts({name: read_table(spark, data_dir, name) for name in tables})


def preview_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return sets.preview(read_ratings(spark, data_dir), n)


def union_all_job(spark: SparkSession, data_dir: str, top_rating: float = 5.0, movie_id: int = 59) -> DataFrame:
    """Ratings with the top score, followed by every rating of one movie; duplicates kept."""
    ratings = read_ratings(spark, data_dir)
    a = ratings.where(F.col("rating") == top_rating)
    b = ratings.where(F.col("movieId") == movie_id)
    return sets.union_all(a, b)


def parquet_scan_job(spark: SparkSession, data_dir: str, table: str = "ratings") -> DataFrame:
    """A Parquet table with its stored schema, nothing cast or dropped."""
    return read_table(spark, data_dir, table, declared=False)



# ---------------------------------------------------------------- reference SQL (DuckDB)
# Statements over views named after the tables, stating what the jobs above return
# with their default parameters. Title and year fragments follow the span rule.

_SPAN = r"'(?s)^(.*)\((?:\d{4}-)?(\d{4})\) *$'"
_SPAN_YEAR = f"CAST(NULLIF(regexp_extract(title, {_SPAN}, 2), '') AS INTEGER)"
_SPAN_TITLE = f"CASE WHEN regexp_extract(title, {_SPAN}, 2) <> '' THEN trim(regexp_extract(title, {_SPAN}, 1), ' ') ELSE title END"
_SUFFIX = r"'(?s)^(.+)\((\d{4})\)$'"
_SUFFIX_YEAR = f"CAST(NULLIF(regexp_extract(title, {_SUFFIX}, 2), '') AS INTEGER)"
_SUFFIX_TITLE = f"CASE WHEN regexp_extract(title, {_SUFFIX}, 2) <> '' THEN trim(regexp_extract(title, {_SUFFIX}, 1), ' ') ELSE title END"
_PARSED = f"SELECT movieId, {_SPAN_TITLE} AS title, {_SPAN_YEAR} AS year, genres FROM movies"
_TOKENS = "SELECT m.*, unnest(string_split(genres, '|')) AS genre FROM movies m"

TITLE_YEAR_STRIP_ALL_SQL = rf"""
SELECT movieId, title AS raw_title,
  CASE WHEN regexp_extract(title, {_SUFFIX}, 2) <> ''
       THEN trim(regexp_replace(title, '\(\d{{4}}\)', '', 'g'), ' ') ELSE title END AS title,
  {_SUFFIX_YEAR} AS year
FROM movies"""

TITLE_YEAR_SUFFIX_SQL = f"SELECT movieId, title AS raw_title, {_SUFFIX_TITLE} AS title, {_SUFFIX_YEAR} AS year FROM movies"

TITLE_YEAR_STRICT_SQL = r"""
SELECT movieId, title AS raw_title,
  CASE WHEN regexp_extract(title, '(?s)^(.+) \((\d{4})\)$', 2) <> ''
       THEN regexp_extract(title, '(?s)^(.+) \((\d{4})\)$', 1) END AS title,
  CAST(NULLIF(regexp_extract(title, '(?s)^(.+) \((\d{4})\)$', 2), '') AS INTEGER) AS year
FROM movies"""

TITLE_YEAR_SPAN_SQL = f"SELECT movieId, title AS raw_title, {_SPAN_TITLE} AS title, {_SPAN_YEAR} AS year FROM movies"

TITLE_YEAR_LAST_SQL = r"""
SELECT movieId, title AS raw_title,
  trim(replace(CASE WHEN y <> '' THEN replace(title, '(' || y || ')', '') ELSE title END, '"', ''), ' ') AS title,
  CAST(NULLIF(y, '') AS INTEGER) AS year
FROM (SELECT *, regexp_extract(title, '(?s)^.*\((\d{4})\)', 1) AS y FROM movies)"""

TITLE_YEAR_TRUNCATE_SQL = r"""
SELECT movieId, title AS raw_title,
  regexp_extract(title, '(?s)^(.+) \((\d{4})\)', 1) AS title,
  CAST(NULLIF(regexp_extract(title, '(?s)^(.+) \((\d{4})\)', 2), '') AS INTEGER) AS year
FROM movies"""

YEAR_FROM_1995_SQL = f"SELECT * FROM ({_PARSED}) WHERE year >= 1995"
YEAR_TO_1960_SQL = f"SELECT * FROM ({_PARSED}) WHERE year <= 1960 OR year IS NULL"
YEAR_BETWEEN_1990_2000_SQL = f"SELECT * FROM ({_PARSED}) WHERE year BETWEEN 1990 AND 2000"
YEAR_CLAMPED_1895_2024_SQL = f"SELECT movieId, title, year FROM ({_PARSED}) WHERE year BETWEEN 1895 AND 2024"

TITLE_SEARCH_SQL = f"SELECT movieId, title, year FROM ({_PARSED}) WHERE regexp_matches(title, 'Moon|Fire [A-Z]')"
TITLE_SEARCH_NOCASE_SQL = f"SELECT movieId, title, year FROM ({_PARSED}) WHERE regexp_matches(title, '(?i)(?:moon|ле|LÁ)')"
TITLE_PREFIX_SQL = (
    f"SELECT movieId, {_SUFFIX_TITLE} AS title, {_SUFFIX_YEAR} AS year FROM movies "
    f"WHERE regexp_matches({_SUFFIX_TITLE}, '^(?:Ka|Lo|Night)')"
)
TITLE_LEADING_WORD_SQL = (
    f"SELECT movieId, title, year FROM ({_PARSED}) "
    r"WHERE regexp_matches(title, '^(?:Ka|Night|Blue)(?:[^\pL\pN\pM_]|$)')"
)

GENRES_OVERLAP_SQL = (
    "SELECT movieId, title, genres FROM movies "
    "WHERE list_has_any(string_split(genres, '|'), ['Western', 'Film-Noir'])"
)
GENRES_EQUAL_SQL = "SELECT movieId, title, genres FROM movies WHERE string_split(genres, '|') = ['Comedy', 'Drama']"
GENRE_IN_SQL = f"SELECT movieId, title, genre FROM ({_TOKENS}) WHERE genre IN ('Drama', 'Comedy')"
GENRE_REGEX_SQL = f"""
SELECT 'search' AS mode, movieId, genre FROM ({_TOKENS}) WHERE regexp_matches(genre, 'Dr|rom')
UNION ALL
SELECT 'search_nocase', movieId, genre FROM ({_TOKENS}) WHERE regexp_matches(genre, '(?i)(?:Dr|rom)')
UNION ALL
SELECT 'prefix', movieId, genre FROM ({_TOKENS}) WHERE regexp_matches(genre, '^(?:Dr|rom)')"""

OPTIONAL_FILTERS_2010_SQL = f"""
SELECT movieId, title, year, unnest(list_distinct(string_split(genres, '|'))) AS genre
FROM ({_PARSED}) WHERE year >= 2010"""

DROP_INCOMPLETE_SQL = f"""
SELECT movieId, title, year, genre FROM (
  SELECT movieId, title, year,
         unnest(CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END) AS genre
  FROM ({_PARSED}))
WHERE year IS NOT NULL AND genre IS NOT NULL AND trim(genre, ' ') <> '' AND genre <> '(no genres listed)'"""

SPLIT_GENRES_SQL = "SELECT movieId, genres, string_split(genres, '|') AS genre_list FROM movies"
EXPLODE_GENRES_SQL = f"SELECT movieId, title, genre FROM ({_TOKENS})"
GENRE_TOKEN_AT_2_SQL = """
SELECT movieId, CAST(length(genres) - length(replace(genres, '|', '')) + 1 AS INTEGER) AS token_count,
       coalesce(string_split(genres, '|')[2], '') AS token
FROM movies WHERE genres IS NOT NULL"""
JOIN_TOKEN_POSITIONS_5_SQL = """
SELECT movieId, CAST(n AS INTEGER) AS n, string_split(genres, '|')[n] AS genre
FROM movies, range(1, 6) r(n)
WHERE genres IS NOT NULL AND n <= len(string_split(genres, '|'))"""
DISTINCT_ROWS_SQL = f"SELECT DISTINCT movieId, title, year, unnest(string_split(genres, '|')) AS genre FROM ({_PARSED})"

AVG_RATING_SQL = "SELECT movieId, avg(rating) AS rating FROM ratings GROUP BY movieId"
RATING_SUM_COUNT_SQL = """
SELECT movieId, sum(rating) AS rating_sum, count(rating) AS rating_count, sum(rating) / count(rating) AS rating
FROM ratings GROUP BY movieId HAVING count(rating) > 0"""
AVG_RATING_ROUNDED_SQL = """
SELECT movieId, CAST(printf('%.1f', avg(rating)) AS DOUBLE) AS rating
FROM ratings GROUP BY movieId HAVING count(rating) > 0"""
JOIN_AVG_RATING_SQL = """
SELECT DISTINCT m.movieId, m.title, m.genres, r.rating
FROM movies m JOIN (SELECT movieId, avg(rating) AS rating FROM ratings GROUP BY movieId HAVING count(rating) > 0) r
  USING (movieId)"""
JOIN_RAW_RATINGS_SQL = """
SELECT r.userId, r.movieId, p.genre, r.rating, r.timestamp
FROM ratings r JOIN (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM movies) p USING (movieId)"""
AVG_BY_TITLE_SQL = f"""
SELECT e.genre, e.title, e.year, sum(s.rating_sum) / sum(s.rating_count) AS rate
FROM (SELECT DISTINCT movieId, title, year, unnest(string_split(genres, '|')) AS genre FROM ({_PARSED})) e
JOIN (SELECT movieId, sum(rating) AS rating_sum, count(rating) AS rating_count FROM ratings
      GROUP BY movieId HAVING count(rating) > 0) s USING (movieId)
GROUP BY e.genre, e.title, e.year"""
COLLECT_BY_GENRE_SQL = f"""
SELECT genre, list({{'title': title, 'year': year}} ORDER BY title NULLS FIRST, year NULLS FIRST) AS movies
FROM (SELECT title, year, unnest(string_split(genres, '|')) AS genre FROM ({_PARSED}))
GROUP BY genre"""

ROW_COUNT_SQL = """
SELECT 'movies' AS table_name, count(*) AS records FROM movies
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'movie_lines', count(*) FROM movie_lines
UNION ALL SELECT 'rating_lines', count(*) FROM rating_lines
UNION ALL SELECT 'contact_sheet', count(*) FROM contact_sheet"""
UNION_ALL_SQL = "SELECT * FROM ratings WHERE rating = 5.0 UNION ALL SELECT * FROM ratings WHERE movieId = 59"
PARQUET_SCAN_SQL = "SELECT * FROM ratings"
