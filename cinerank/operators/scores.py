"""Rating aggregates and the joins that attach them to catalogue rows.

Aggregates are always computed per ``movieId`` *before* joining to the catalogue.
The ratings log is the large table and one movie may hold a large share of it; a
``groupBy`` aggregates partially inside every map task, so a hot movie adds one
partial row per task to the shuffle instead of all of its ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.numbers import round_half_even_binary


def avg_rating(ratings: DataFrame, key: str = "movieId", value: str = "rating", out: str = "rating") -> DataFrame:
    """Unweighted mean of the non-NULL ratings per key (NULL when a key has none)."""
    return ratings.groupBy(key).agg(F.avg(value).alias(out))


def rating_sum_count(ratings: DataFrame, key: str = "movieId", value: str = "rating") -> DataFrame:
    """Mergeable ``rating_sum`` and ``rating_count`` per key and their quotient ``rating``.

    Only keys with at least one non-NULL rating appear.
    """
    agg = ratings.groupBy(key).agg(
        F.sum(value).alias("rating_sum"), F.count(value).alias("rating_count")
    )
    agg = agg.where(F.col("rating_count") > 0)
    return agg.withColumn("rating", F.col("rating_sum") / F.col("rating_count"))


def avg_rating_rounded(ratings: DataFrame, key: str = "movieId", value: str = "rating", places: int = 1) -> DataFrame:
    """Mean per key rounded half-even from its binary value; keys without a rating drop."""
    means = avg_rating(ratings, key, value, "_mean").where(F.col("_mean").isNotNull())
    return means.select(key, round_half_even_binary("_mean", places).alias(value))


def rated(means: DataFrame, value: str = "rating") -> DataFrame:
    """Keep only keys that have a mean."""
    return means.where(F.col(value).isNotNull())


def join_avg_rating(movies: DataFrame, ratings: DataFrame, key: str = "movieId") -> DataFrame:
    """Inner join of catalogue rows to their mean rating.

    Identical catalogue rows count once; movies without a non-NULL rating and ratings
    of unknown movies vanish. The mean is computed before the join, so the join sees
    one row per movie on the ratings side.
    """
    means = rated(avg_rating(ratings, key))
    return movies.join(means, key).distinct()


def join_raw_ratings(ratings: DataFrame, movie_genres: DataFrame, key: str = "movieId") -> DataFrame:
    """Many-to-many inner join of every rating to every (movie, genre) pair of its movie.

    The output grows with the hottest movie's rating count times its genre count.
    With adaptive execution on, Spark broadcasts the pair table when it is small
    at run time, and otherwise splits a skewed partition of the sort-merge join
    across several tasks.
    """
    return ratings.join(movie_genres, key)


def pooled_avg(
    entries: DataFrame,
    ratings: DataFrame,
    group: tuple[str, ...] = ("genre", "title", "year"),
    key: str = "movieId",
    out: str = "rate",
) -> DataFrame:
    """Mean rating of every movie sharing a group, each movie's ratings counted once.

    Equivalent to averaging the rows of a raw join of ratings and entries, but the
    ratings are first reduced to one (sum, count) row per movie, so the join and the
    second aggregation never see individual ratings. Repeated entries are removed
    after the join, where rows are already partitioned by ``key``.
    """
    sums = rating_sum_count(ratings, key).drop("rating")
    per_movie = entries.select(key, *group).join(sums, key).distinct()
    return per_movie.groupBy(*group).agg(
        (F.sum("rating_sum") / F.sum("rating_count")).alias(out)
    )
