"""The dense core of the rating log, for training and comparing recommenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.config import fresh_folder
from cinerank.sources.tables import read_ratings

#: Most ids of dropped users or movies that are sent to every executor; more are joined by a shuffle.
SENT_IDS = 1_000_000


def ratings_core(ratings: DataFrame, min_movies: int = 10, min_users: int = 10) -> DataFrame:
    """The non-null ratings of the largest set of users and movies that have enough of each other.

    Every user left has rated at least ``min_movies`` different movies that are left, every movie
    at least ``min_users`` different users. Rows are unchanged and repeats kept.

    Dropping one side can leave the other with too few, so both are checked in turn until nothing
    changes. The log is shuffled once, to drop the users with too few movies, and the rest is
    stored. From then on only the counts per user and per movie are kept up to date: they are
    lowered by the pairs of those just dropped.
    """
    spark, folder = ratings.sparkSession, fresh_folder(ratings.sparkSession, "ratings_core")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    rated = ratings.where("userId is not null and movieId is not null and rating is not null")
    user = Window.partitionBy("userId")
    before = F.lag("movieId").over(user.orderBy("movieId"))
    marked = rated.withColumn("first", before.isNull() | (before != F.col("movieId")))
    busy = marked.withColumn("movies", F.count_if("first").over(user)).where(F.col("movies") >= min_movies)
    rows = saved(busy.select("userId", "movieId", "rating", "timestamp", "first"), "rows")
    pairs = rows.where("first").select("userId", "movieId")

    least = {"userId": min_movies, "movieId": min_users}
    left = {key: saved(pairs.groupBy(key).count(), f"{key}0") for key in least}
    key, other, step = "movieId", "userId", 0
    while True:
        few = left[key].where(F.col("count") < least[key]).select(key)
        dropped = few.count()
        if not dropped:
            break
        left[key] = left[key].where(F.col("count") >= least[key])
        few = F.broadcast(few) if dropped <= SENT_IDS else few
        lost = pairs.join(few, key, "left_semi").groupBy(other).agg(F.count("*").alias("lost"))
        rest = F.col("count") - F.coalesce("lost", F.lit(0))
        step += 1
        left[other] = saved(left[other].join(lost, other, "left").select(other, rest.alias("count")), f"{other}{step}")
        key, other = other, key
    for key in least:
        rows = rows.join(left[key].select(key), key, "left_semi")
    return rows.select("userId", "movieId", "rating", "timestamp")


def ratings_core_job(spark: SparkSession, data_dir: str, min_movies: int = 10, min_users: int = 10) -> DataFrame:
    """The core of the rating log of ``data_dir``."""
    return ratings_core(read_ratings(spark, data_dir), min_movies, min_users)
