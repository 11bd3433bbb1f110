"""Monthly charts: the best rated movies of each genre over the last months.

The rating log is read once and reduced to one row per movie and month. Every chart, and a
ranking over any other range of months, comes from these saved totals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.config import export_target
from cinerank.functions.dates import utc_date
from cinerank.operators.entries import genre_entries
from cinerank.operators.ranking import rank_within
from cinerank.plans.top_movies import TOP_10_PER_GENRE_1980_2015_SQL, rating_order
from cinerank.sources.tables import read_movies, read_ratings

ENTRY = ["movieId", "title", "year", "genre"]


def monthly_totals(ratings: DataFrame) -> DataFrame:
    """Per movie and month (its first day): rating_sum and ratings, the number of non-null ones."""
    month = F.trunc(utc_date("timestamp"), "month").alias("month")
    total = F.coalesce(F.sum("rating"), F.lit(0.0)).alias("rating_sum")
    return ratings.groupBy("movieId", month).agg(total, F.count("rating").alias("ratings"))


def ranked_charts(movies: DataFrame, totals: DataFrame, n: int | None, min_ratings: int) -> DataFrame:
    """One chart per month and genre; ``totals`` may hold several rows per movie and month."""
    sums = totals.groupBy("month", "movieId").agg(F.sum("rating_sum").alias("rating_sum"), F.sum("ratings").alias("ratings"))
    means = sums.where(F.col("ratings") >= max(min_ratings, 1)).withColumn("rating", F.col("rating_sum") / F.col("ratings"))
    entries = genre_entries(movies).join(means.drop("rating_sum"), "movieId")
    return rank_within(entries, ["month", "genre"], rating_order(), "rank", n)


def chart_of_months(
    movies: DataFrame, totals: DataFrame, first: date, last: date, n: int | None = 10, min_ratings: int = 10
) -> DataFrame:
    """The chart of all whole months from ``first`` to ``last``: genre, rank, entry, rating and ratings."""
    inside = totals.where(F.trunc(F.lit(first), "month") <= F.col("month")).where(F.col("month") <= F.lit(last))
    chart = ranked_charts(movies, inside.withColumn("month", F.lit(first)), n, min_ratings)
    return chart.select("genre", "rank", "movieId", "title", "year", "rating", "ratings")


def monthly_charts(movies: DataFrame, totals: DataFrame, n: int | None = 10, months: int = 12, min_ratings: int = 10) -> DataFrame:
    """For every month from the first to the last in ``totals``: each genre's best ``n`` entries by
    the ratings of that month and the ``months`` - 1 before, with their rank a month earlier.

    A movie's total counts in every chart that covers its month, so no chart reads the log,
    and a movie with very many ratings is no larger than others.
    """
    latest = totals.agg(F.max("month")).first()[0]
    end = F.least(F.add_months("month", months - 1), F.lit(latest).cast("date"))
    # A movie's totals are brought together before they are multiplied, and its sums are made where they
    # are. Each of these tasks makes many rows of few, so there are more of them than usual.
    parts = 4 * int(totals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    covering = totals.where("ratings > 0").repartition(parts, "movieId").withColumn("month", F.explode(F.sequence("month", end, F.expr("interval 1 month"))))
    charts = ranked_charts(movies, covering, n, min_ratings)
    before = F.lag(F.struct("month", "rank")).over(Window.partitionBy(*ENTRY).orderBy("month"))
    charts = charts.withColumn("before", before)
    previous = F.when(F.col("before.month") == F.add_months("month", -1), F.col("before.rank"))
    return charts.select(
        "month", "genre", "rank", "movieId", "title", "year", "rating", "ratings", previous.alias("previous_rank")
    )


def monthly_charts_job(
    spark: SparkSession, data_dir: str, n: int | None = 10, months: int = 12, min_ratings: int = 10, totals_dir: str | None = None
) -> DataFrame:
    """Save the monthly totals in ``totals_dir`` (or a new folder) and make all charts from them."""
    out = export_target(spark, "monthly_totals", totals_dir)
    monthly_totals(read_ratings(spark, data_dir)).write.parquet(out)
    return monthly_charts(read_movies(spark, data_dir), spark.read.parquet(out), n, months, min_ratings)


# DuckDB statement: top 10 of each month over twelve months, movies with at least ten ratings.
MONTHLY_CHARTS_10_OVER_12_MONTHS_SQL = TOP_10_PER_GENRE_1980_2015_SQL.partition("means AS")[0] + r"""
log AS (SELECT movieId, rating, CAST(date_trunc('month', make_timestamp(timestamp * 1000000)) AS DATE) AS month FROM ratings),
totals AS (SELECT movieId, month, sum(rating) AS s, count(rating) AS c FROM log GROUP BY ALL),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM log),
means AS (
  SELECT m.month, movieId, sum(s) / sum(c) AS rating, CAST(sum(c) AS BIGINT) AS ratings
  FROM months m JOIN totals t ON t.month <= m.month AND t.month > m.month - INTERVAL 12 MONTH
  GROUP BY ALL HAVING sum(c) >= 10),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month, genre ORDER BY rating DESC, year DESC, title, movieId) AS INTEGER) AS rank
  FROM entries JOIN means USING (movieId)),
charts AS (SELECT * FROM ranked WHERE rank <= 10)
SELECT c.month, c.genre, c.rank, c.movieId, c.title, c.year, c.rating, c.ratings, p.rank AS previous_rank
FROM charts c LEFT JOIN charts p
  ON p.month = c.month - INTERVAL 1 MONTH AND (p.movieId, p.title, p.year, p.genre) = (c.movieId, c.title, c.year, c.genre)
"""
