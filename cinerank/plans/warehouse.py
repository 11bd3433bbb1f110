"""A staged catalogue warehouse in Spark's catalog: staging tables, views, a serving table.

The load is a full refresh: databases and typed Parquet tables are created if absent
and start empty in a new folder at each load, so running it twice leaves the same tables. The
serving table holds one row per movie and genre token with the movie's mean rating;
requests against it go through the SQL table function ``filter_movies``.

Databases are created under the shared work folder unless a location is given.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.config import checkpoint_root, fresh_folder
from cinerank.functions.titles import STRICT_PATTERN
from cinerank.operators.scores import avg_rating
from cinerank.sources.lines import parse_rating_rows
from cinerank.sources.sinks import REPORT_HEADER
from cinerank.sources.tables import table_path
from cinerank.sources.text import first_line, read_lines

STAGING_DB = "stg_movies"
SERVING_DB = "movies_db"

RAW_RATINGS_COLUMNS = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, time_stamp BIGINT"
RAW_MOVIES_COLUMNS = "movie_id BIGINT, title STRING, genres STRING"
SERVING_COLUMNS = "genre STRING, title STRING, movie_year INT, rating FLOAT"
RESPONSE_COLUMNS = "position INT, rank INT, genre STRING, title STRING, movie_year INT, rating FLOAT"


def strict_title_sql(raw: str) -> str:
    """SQL for the strict title rule: the text before a final ' (YYYY)', else NULL."""
    return f"CASE WHEN {raw} RLIKE r'(?s){STRICT_PATTERN}' THEN regexp_extract({raw}, r'(?s){STRICT_PATTERN}', 1) END"


def strict_year_sql(raw: str) -> str:
    """SQL for the year of the strict title rule, else NULL."""
    return f"CAST(NULLIF(regexp_extract({raw}, r'(?s){STRICT_PATTERN}', 2), '') AS INT)"


# ---------------------------------------------------------------- catalog objects


def create_database(spark: SparkSession, name: str, location_root: str | None = None) -> None:
    """Create database ``name`` if absent, stored below ``location_root`` (or the work folder)."""
    root = location_root or f"{checkpoint_root(spark)}/cinerank/warehouse"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{root}/{name}.db'")


def refresh_table(spark: SparkSession, name: str, columns: str) -> None:
    """Ensure a typed table exists and is empty, so the following load is idempotent.

    The table is moved to a new, empty folder; files of earlier loads are not touched.
    """
    external_table(spark, name, fresh_folder(spark, "tables"), columns=columns)


def insert_select(spark: SparkSession, table: str, columns: Sequence[str], rows: DataFrame) -> None:
    """Append ``rows`` to ``table`` through an explicit column list."""
    view = f"_insert_{table.replace('.', '_')}"
    rows.createOrReplaceTempView(view)
    cols = ", ".join(columns)
    spark.sql(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet", columns: str | None = None) -> None:
    """(Re)register ``name`` as an external table over the files at ``path``; data is never touched.

    An existing table of that name is replaced only if it is external too (dropping it
    removes metadata only); a managed table is refused rather than dropped.
    """
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} exists as a {kind.lower()} table; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")
    typed = f"({columns}) " if columns else ""
    spark.sql(f"CREATE TABLE {name} {typed}USING {fmt} LOCATION '{path}'")


def snapshot(spark: SparkSession, table: str, job: str) -> DataFrame:
    """Copy a table's current rows to a fresh folder and read them from there.

    A later refresh of the table then cannot change a result already handed out.
    """
    out = fresh_folder(spark, job)
    spark.table(table).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- staged loads from CSV exports


def rating_rows_from_file(spark: SparkSession, path: str) -> DataFrame:
    """Typed rating rows of a ratings export; the first line is skipped, bad lines give nothing."""
    lines = read_lines(spark, path)
    header = first_line(spark, path)
    # Header copies never parse as four integer/decimal fields, so dropping every
    # copy equals skipping the first line.
    body = lines.where(F.col("value") != F.lit(header)) if header is not None else lines
    return parse_rating_rows(body)


def movie_rows_first_per_id(spark: SparkSession, path: str) -> DataFrame:
    """Typed catalogue rows of a movies export, keeping the first line of each id.

    The file order of a row is (file, block offset, position in the task), which is
    ascending along every file; ``min_by`` keeps the earliest row per id with a
    partial aggregation in every task.
    """
    raw = (
        spark.read.options(header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .schema("movieId STRING, title STRING, genres STRING")
        .csv(path)
        .select("*", "_metadata.file_path", "_metadata.file_block_start")
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    typed = raw.where(F.col("movieId").rlike(r"^[+-]?\d+$")).select(
        F.col("movieId").try_cast("bigint").alias("movie_id"),
        "title",
        "genres",
        F.struct("file_path", "file_block_start", "_seq").alias("_order"),
    ).where(F.col("movie_id").isNotNull())
    first = typed.groupBy("movie_id").agg(F.min_by(F.struct("title", "genres"), "_order").alias("_row"))
    return first.select("movie_id", "_row.title", "_row.genres")


def load_raw_ratings(spark: SparkSession, path: str, staging: str = STAGING_DB) -> str:
    """Full refresh of ``<staging>.raw_ratings`` from a ratings export; returns the table name."""
    create_database(spark, staging)
    table = f"{staging}.raw_ratings"
    refresh_table(spark, table, RAW_RATINGS_COLUMNS)
    insert_select(spark, table, ["user_id", "movie_id", "rating", "time_stamp"], rating_rows_from_file(spark, path))
    return table


def load_raw_movies(spark: SparkSession, path: str, staging: str = STAGING_DB) -> str:
    """Full refresh of ``<staging>.raw_movies`` (one row per id, first in file order)."""
    create_database(spark, staging)
    table = f"{staging}.raw_movies"
    refresh_table(spark, table, RAW_MOVIES_COLUMNS)
    insert_select(spark, table, ["movie_id", "title", "genres"], movie_rows_first_per_id(spark, path))
    return table


def define_staging_views(spark: SparkSession, staging: str = STAGING_DB) -> None:
    """Replaceable views over the staging tables: normalised movies and mean ratings."""
    spark.sql(
        f"""CREATE OR REPLACE VIEW {staging}.normalize_movies AS
        SELECT movie_id, {strict_title_sql('title')} AS title,
               {strict_year_sql('title')} AS movie_year, genres
        FROM {staging}.raw_movies"""
    )
    spark.sql(
        f"""CREATE OR REPLACE VIEW {staging}.normalize_ratings AS
        SELECT movie_id, AVG(rating) AS rating FROM {staging}.raw_ratings GROUP BY movie_id"""
    )


def load_top_movies(spark: SparkSession, staging: str = STAGING_DB, serving: str = SERVING_DB) -> str:
    """Materialise ``<serving>.top_movies``: every rated movie with its genre string unsplit."""
    table = f"{serving}.top_movies"
    refresh_table(spark, table, SERVING_COLUMNS)
    spark.sql(
        f"""INSERT INTO {table} (genre, title, movie_year, rating)
        SELECT m.genres, m.title, m.movie_year, CAST(r.rating AS FLOAT)
        FROM {staging}.normalize_movies m JOIN {staging}.normalize_ratings r ON m.movie_id = r.movie_id
        WHERE r.rating IS NOT NULL"""
    )
    return table


def load_serving_movies(spark: SparkSession, serving: str = SERVING_DB) -> str:
    """Materialise ``<serving>.movies``: one row per top_movies row and genre token as written."""
    table = f"{serving}.movies"
    refresh_table(spark, table, SERVING_COLUMNS)
    spark.sql(
        f"""INSERT INTO {table} (genre, title, movie_year, rating)
        SELECT g, title, movie_year, rating
        FROM {serving}.top_movies LATERAL VIEW explode(split(genre, '[|]', -1)) t AS g"""
    )
    return table


def warehouse_load(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    staging: str = STAGING_DB,
    serving: str = SERVING_DB,
) -> str:
    """The whole staged load; returns the serving table's name.

    The two staging loads are independent and run as concurrent Spark jobs.
    """
    create_database(spark, staging)
    create_database(spark, serving)
    with ThreadPoolExecutor(max_workers=2) as pool:
        loads = [
            pool.submit(load_raw_movies, spark, movies_path, staging),
            pool.submit(load_raw_ratings, spark, ratings_path, staging),
        ]
        for load in loads:
            load.result()
    define_staging_views(spark, staging)
    load_top_movies(spark, staging, serving)
    return load_serving_movies(spark, serving)


def movie_warehouse_load_files(spark: SparkSession, movies_path: str, ratings_path: str, **names) -> DataFrame:
    """Run :func:`warehouse_load` and return a snapshot of the serving table."""
    return snapshot(spark, warehouse_load(spark, movies_path, ratings_path, **names), "movie_warehouse_load")


def table_full_refresh_files(spark: SparkSession, ratings_path: str, staging: str = STAGING_DB, runs: int = 2) -> DataFrame:
    """Load the ratings export ``runs`` times; the table holds one load's rows."""
    for _ in range(runs):
        table = load_raw_ratings(spark, ratings_path, staging)
    return snapshot(spark, table, "table_full_refresh")


# ---------------------------------------------------------------- views and inserts over Parquet tables


def staging_views_job(spark: SparkSession, data_dir: str, staging: str = "ratings_views_db") -> DataFrame:
    """Persistent and temporary views of the mean rating per movie; returns the view's rows."""
    create_database(spark, staging)
    external_table(spark, f"{staging}.ratings", table_path(data_dir, "ratings"))
    query = f"SELECT movieId AS movie_id, AVG(rating) AS rating FROM {staging}.ratings GROUP BY movieId"
    spark.sql(f"CREATE OR REPLACE VIEW {staging}.normalize_ratings AS {query}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW normalize_ratings AS {query}")
    return spark.table(f"{staging}.normalize_ratings")


def rated_movie_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalogue rows with a mean rating, strict title split, rating as FLOAT."""
    movies = spark.read.schema("movieId BIGINT, title STRING, genres STRING").parquet(table_path(data_dir, "movies"))
    ratings = spark.read.schema("movieId BIGINT, rating DOUBLE").parquet(table_path(data_dir, "ratings"))
    means = avg_rating(ratings).where(F.col("rating").isNotNull())
    # Repeated catalogue rows are removed after the join, on rows partitioned by movieId.
    rows = movies.join(means, "movieId").distinct()
    return rows.select(
        F.col("genres").alias("genre"),
        F.expr(strict_title_sql("title")).alias("title"),
        F.expr(strict_year_sql("title")).alias("movie_year"),
        F.col("rating").cast("float").alias("rating"),
    )


def insert_select_job(spark: SparkSession, data_dir: str, serving: str = "rated_titles_db") -> DataFrame:
    """Fill an emptied ``top_movies`` table by one insert naming its columns."""
    create_database(spark, serving)
    table = f"{serving}.top_movies"
    refresh_table(spark, table, SERVING_COLUMNS)
    insert_select(spark, table, ["genre", "title", "movie_year", "rating"], rated_movie_rows(spark, data_dir))
    return snapshot(spark, table, "insert_select")


# ---------------------------------------------------------------- the request function


def define_filter_function(spark: SparkSession, source: str, name: str = "filter_movies") -> None:
    """Register ``name(titles, year_min, year_max, genres, limit_films)`` as a SQL table function.

    It keeps rows of ``source`` whose title and genre contain a match of their pattern
    (any letter case, any script; NULL never matches) with the year in range, and returns
    the first ``limit_films`` by rating desc, year desc, title, genre with their rank.
    A constant limit is planned as a top-k, so only k rows per task are shuffled.
    """
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(
              titles STRING, year_min INT, year_max INT, genres STRING, limit_films INT)
        RETURNS TABLE (rank INT, genre STRING, title STRING, movie_year INT, rating FLOAT)
        RETURN SELECT rank, genre, title, movie_year, rating FROM (
          SELECT genre, title, movie_year, rating,
                 row_number() OVER (ORDER BY rating DESC, movie_year DESC, title, genre) AS rank
          FROM {source}
          WHERE regexp_like(title, concat('(?iu)', titles))
            AND regexp_like(genre, concat('(?iu)', genres))
            AND movie_year BETWEEN year_min AND year_max)
        WHERE rank <= limit_films"""
    )


def serving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving rows built from Parquet tables: one per rated catalogue row and token."""
    rows = rated_movie_rows(spark, data_dir)
    return rows.select(F.explode(F.split("genre", "[|]", -1)).alias("genre"), "title", "movie_year", "rating")


def sql_filter_function_job(
    spark: SparkSession,
    data_dir: str,
    titles: str = ".*",
    year_min: int = 1990,
    year_max: int = 2000,
    genres: str = "com",
    limit_films: int = 10,
) -> DataFrame:
    """Define ``filter_movies`` over the serving rows and call it with bound parameters."""
    serving_rows(spark, data_dir).createOrReplaceTempView("serving_movies")
    define_filter_function(spark, "serving_movies")
    return spark.sql(
        "SELECT * FROM filter_movies(:titles, :year_min, :year_max, :genres, :limit_films)",
        args={"titles": titles, "year_min": year_min, "year_max": year_max, "genres": genres, "limit_films": limit_films},
    )


def answer_request(
    spark: SparkSession,
    serving_table: str,
    genre_patterns: str = ".*",
    year_from: int = 0,
    year_to: int = 10000,
    title_pattern: str = ".*",
    n: int = 10,
    serving: str = SERVING_DB,
    echo: bool = True,
) -> DataFrame:
    """Answer a request: one call of ``filter_movies`` per ``|``-separated genre pattern.

    The calls' rows are appended to a response table with each pattern's position; the
    response is copied out, printed as a semicolon report when ``echo`` is set, and the
    response table is emptied. Returns the copied rows.
    """
    define_filter_function(spark, serving_table)
    response = f"{serving}.response"
    refresh_table(spark, response, RESPONSE_COLUMNS)
    patterns = genre_patterns.split("|")
    # One call of the function per pattern, appended together in one insert job.
    calls = " UNION ALL ".join(
        f"SELECT {i} AS position, * FROM filter_movies(:titles, :year_min, :year_max, :genre_{i}, :n)"
        for i in range(1, len(patterns) + 1)
    )
    args = {"titles": title_pattern, "year_min": year_from, "year_max": year_to, "n": n}
    args.update({f"genre_{i}": p for i, p in enumerate(patterns, start=1)})
    insert_select(
        spark, response, ["position", "rank", "genre", "title", "movie_year", "rating"], spark.sql(calls, args=args)
    )
    result = snapshot(spark, response, "response")
    if echo:
        # At most n rows per pattern.
        print(REPORT_HEADER)
        for row in result.orderBy("position", "rank").toLocalIterator():
            print("; ".join("" if v is None else str(v) for v in (row.genre, row.title, row.movie_year, row.rating)))
    refresh_table(spark, response, RESPONSE_COLUMNS)
    return result


def top_movies_warehouse_files(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    genre_patterns: str = "drama|^com",
    year_from: int = 1990,
    year_to: int = 2010,
    title_pattern: str = ".*",
    n: int = 10,
    echo: bool = True,
) -> DataFrame:
    """Load the warehouse from the two exports, then answer one request against it."""
    serving_table = warehouse_load(spark, movies_path, ratings_path)
    return answer_request(spark, serving_table, genre_patterns, year_from, year_to, title_pattern, n, echo=echo)



# ---------------------------------------------------------------- reference SQL (DuckDB)

_RATED_MOVIE_ROWS = r"""
  SELECT m.genres AS genre,
         CASE WHEN regexp_extract(m.title, '(?s)^(.+) \((\d{4})\)$', 2) <> ''
              THEN regexp_extract(m.title, '(?s)^(.+) \((\d{4})\)$', 1) END AS title,
         CAST(NULLIF(regexp_extract(m.title, '(?s)^(.+) \((\d{4})\)$', 2), '') AS INTEGER) AS movie_year,
         CAST(r.rating AS FLOAT) AS rating
  FROM (SELECT DISTINCT * FROM movies) m
  JOIN (SELECT movieId, avg(rating) AS rating FROM ratings GROUP BY movieId HAVING count(rating) > 0) r
    USING (movieId)"""

INSERT_SELECT_SQL = _RATED_MOVIE_ROWS

STAGING_VIEWS_SQL = "SELECT movieId AS movie_id, avg(rating) AS rating FROM ratings GROUP BY movieId"

SQL_FILTER_FUNCTION_COM_1990_2000_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rating DESC, movie_year DESC, title, genre) AS INTEGER) AS rank,
       genre, title, movie_year, rating
FROM (SELECT unnest(string_split(genre, '|')) AS genre, title, movie_year, rating FROM ({_RATED_MOVIE_ROWS}))
WHERE regexp_matches(title, '(?i).*') AND regexp_matches(genre, '(?i)com') AND movie_year BETWEEN 1990 AND 2000
ORDER BY rank LIMIT 10"""
