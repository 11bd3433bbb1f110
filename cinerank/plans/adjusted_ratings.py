"""Movie scores that allow for users who rate strictly or generously."""

from __future__ import annotations

import uuid
from math import sqrt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinerank.config import fresh_folder
from cinerank.sources.tables import read_ratings


def counts_in_buckets(ratings: DataFrame, above: Column, path: str) -> DataFrame:
    """Per user and movie the number of ratings, n, and ``above``, written to ``path`` in buckets
    of users, so that joining and grouping them by user needs no shuffle."""
    spark, name = ratings.sparkSession, f"rating_counts_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = ratings.repartition(buckets, "userId").groupBy("userId", "movieId").agg(F.count("*").alias("n"), above)
    pairs.write.bucketBy(buckets, "userId").option("path", path).saveAsTable(name)
    table = spark.table(name)
    # Only the name goes; the files of a table with a path of its own stay.
    spark.sql(f"DROP TABLE {name}")
    return table


def adjusted_ratings(ratings: DataFrame, strength: float = 5.0, tolerance: float = 0.0005) -> DataFrame:
    """Per movie: ratings and mean (of its non-null ratings), and adjusted, its score for an average user.

    Every user gets a leaning and every movie an offset from the overall mean, together those
    with the least squared error, plus ``strength`` times the sum of their squares. Users are
    eliminated from the equations, and what is left for the movies is solved by conjugate
    gradients. A step costs two joins with the counts per user and movie, and only the one with
    movies may shuffle them. It ends when the remaining residual proves that no score is off by
    more than ``tolerance``.
    """
    if strength <= 0:
        raise ValueError(f"strength must be positive, got {strength}")
    spark, folder = ratings.sparkSession, fresh_folder(ratings.sparkSession, "adjusted_ratings")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    counted = ratings.where("rating is not null")
    mean = counted.agg(F.avg("rating")).first()[0] or 0.0
    above = F.sum(F.col("rating") - mean).alias("above")
    pairs = counts_in_buckets(counted, above, f"{folder}/pairs")
    totals = [F.sum("n").alias("n"), F.sum("above").alias("above")]
    users = written(pairs.groupBy("userId").agg(*totals), "users")

    def of_users(leanings: DataFrame) -> DataFrame:
        """What the users' sums, each divided by the user's weight, add up to for every movie."""
        leaning = F.col("total") / (F.col("weight") + strength)
        return pairs.join(leanings, "userId").groupBy("movieId").agg(F.sum(F.col("n") * leaning).alias("through"))

    movies = pairs.groupBy("movieId").agg(*totals)
    through = of_users(users.select("userId", F.col("n").alias("weight"), F.col("above").alias("total")))
    left = F.col("above") - F.col("through")
    state = written(movies.join(through, "movieId").select(
        "movieId", "n", "above", F.lit(0.0).alias("offset"), left.alias("left"), (left / (F.col("n") + strength)).alias("step")
    ), "start")
    squares = F.sum(F.col("left") * F.col("left")), F.sum(F.col("left") * F.col("left") / (F.col("n") + strength))
    residual, weighted = state.agg(*squares).first()
    rounds = 0
    # The equations' smallest eigenvalue is at least ``strength``, which bounds the error by the residual.
    while sqrt(residual or 0.0) > tolerance * strength:
        sums = pairs.join(state.select("movieId", "step"), "movieId").groupBy("userId").agg(F.sum(F.col("n") * F.col("step")).alias("total"))
        through = of_users(sums.join(users.select("userId", F.col("n").alias("weight")), "userId"))
        image = ((F.col("n") + strength) * F.col("step") - F.col("through")).alias("image")
        seen = Observation()
        moved = state.join(through, "movieId").select(*state.columns, image)
        moved.observe(seen, F.sum(F.col("step") * F.col("image")).alias("energy")).write.parquet(f"{folder}/round{rounds}")
        moved = spark.read.schema(moved.schema).parquet(f"{folder}/round{rounds}")
        length = weighted / seen.get["energy"]
        state = moved.withColumn("offset", F.col("offset") + length * F.col("step")).withColumn("left", F.col("left") - length * F.col("image"))
        before = weighted
        residual, weighted = state.agg(*squares).first()
        onward = F.col("left") / (F.col("n") + strength) + weighted / before * F.col("step")
        state, rounds = state.withColumn("step", onward).drop("image"), rounds + 1
    return state.select(
        "movieId", F.col("n").alias("ratings"), (F.col("above") / F.col("n") + mean).alias("mean"), (F.col("offset") + mean).alias("adjusted")
    )


def adjusted_ratings_job(spark: SparkSession, data_dir: str, strength: float = 5.0) -> DataFrame:
    """Adjusted scores of all movies in the rating log of ``data_dir``."""
    return adjusted_ratings(read_ratings(spark, data_dir), strength)
