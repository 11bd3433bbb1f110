"""How many different people rated a genre, and their median rating, over any span of years.

Neither number can be added up over years, so each genre and year keeps two small mergeable
sketches. A span is answered from them alone, without reading the rating log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.config import export_target
from cinerank.functions.dates import utc_date
from cinerank.functions.genres import split_genres, usable_genres
from cinerank.sources.tables import read_movies, read_ratings

#: 2^14 registers count different users with a standard error of 0.8 %.
USER_REGISTERS_LOG2 = 14
#: Size of the rating sketches: the rank of the median is off by less than 0.4 % in 99 of 100 cases.
RATING_SKETCH_SIZE = 800


def yearly_summaries(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre and UTC year: the number of non-null ratings, a sketch of users and one of ratings.

    A rating counts under every genre of any catalogue row of its movie, once each. The log is
    summarised per movie before it meets the genres, so it is never multiplied by them.
    """
    per_movie = ratings.where("rating is not null").groupBy("movieId", F.year(utc_date("timestamp")).alias("year")).agg(
        F.count("*").alias("ratings"),
        F.hll_sketch_agg("userId", USER_REGISTERS_LOG2).alias("users"),
        F.kll_sketch_agg_double("rating", RATING_SKETCH_SIZE).alias("scores"),
    )
    genres = movies.select("movieId", F.explode(usable_genres(split_genres("genres"))).alias("genre")).distinct()
    return genres.join(per_movie, "movieId").groupBy("genre", "year").agg(*merged())


def merged() -> list:
    """The aggregates that bring several summaries together."""
    return [
        F.sum("ratings").alias("ratings"),
        F.hll_union_agg("users").alias("users"),
        F.kll_merge_agg_double("scores").alias("scores"),
    ]


def estimates() -> list:
    """The numbers that a summary stands for."""
    return [
        "ratings",
        F.hll_sketch_estimate("users").alias("raters"),
        F.kll_sketch_get_quantile_double("scores", F.lit(0.5)).alias("median"),
    ]


def audience_between(summaries: DataFrame, from_year: int, to_year: int) -> DataFrame:
    """Per genre: ratings, raters and median of the years ``from_year`` to ``to_year``, inclusive."""
    inside = summaries.where(F.col("year").between(from_year, to_year))
    return inside.groupBy("genre").agg(*merged()).select("genre", *estimates())


def audience_of_all_spans(summaries: DataFrame, first: int, last: int) -> DataFrame:
    """The same for every span of years between ``first`` and ``last`` in which a genre was rated.

    For each starting year the summaries are merged one after the other; a merged one holds
    until the genre's next year with ratings.
    """
    starts = summaries.withColumn("from_year", F.explode(F.sequence(F.lit(first), F.col("year"))))
    by_year = Window.partitionBy("genre", "from_year").orderBy("year")
    so_far = by_year.rowsBetween(Window.unboundedPreceding, 0)
    running = starts.select(
        *("genre", "from_year", "year"),
        (F.coalesce(F.lead("year").over(by_year), F.lit(last + 1)) - 1).alias("until"),
        F.sum("ratings").over(so_far).alias("ratings"),
        F.hll_union_agg("users").over(so_far).alias("users"),
        F.kll_merge_agg_double("scores").over(so_far).alias("scores"),
    )
    found = running.select("genre", "from_year", "year", "until", *estimates())
    return found.select("genre", "from_year", F.explode(F.sequence("year", "until")).alias("to_year"), "ratings", "raters", "median")


def genre_audience_job(spark: SparkSession, data_dir: str, summaries_dir: str | None = None) -> DataFrame:
    """Save the yearly summaries in ``summaries_dir`` (or a new folder) and answer every span from them."""
    ratings = read_ratings(spark, data_dir)
    out = export_target(spark, "genre_audience", summaries_dir)
    yearly_summaries(read_movies(spark, data_dir), ratings).write.parquet(out)
    year = F.year(utc_date("timestamp"))
    first, last = ratings.agg(F.min(year), F.max(year)).first()
    return audience_of_all_spans(spark.read.parquet(out), first or 0, last or 0)
