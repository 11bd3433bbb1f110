"""A saved table of every user's current rating of each movie, updated part by part.

The rating log arrives in parts, late and repeated rows included. An update reads the saved
table and the new part only. Which row wins depends on the rows alone, so the table is the
same however the log is cut, and applying a part twice changes nothing.

Every update saves a new version of the table beside the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinerank.sources.tables import RATINGS_SCHEMA
from cinerank.streaming.versions import last_version, save_version


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per user and movie: the latest non-null rating, the highest of several at that time."""
    newest = F.max(F.struct("timestamp", "rating")).alias("newest")
    found = ratings.where("rating is not null").groupBy("userId", "movieId").agg(newest)
    return found.select("userId", "movieId", "newest.rating", "newest.timestamp")


def create_table(spark: SparkSession, folder: str) -> None:
    """Start an empty table of current ratings in a new folder."""
    save_version(spark.createDataFrame([], RATINGS_SCHEMA), folder, 0)


def current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The saved table as of the last update: ``(userId, movieId, rating, timestamp)``."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(last_version(spark, folder)[1])


def apply_part(spark: SparkSession, folder: str, part: DataFrame) -> None:
    """Update the saved table with a further part of the rating log. One update runs at a time."""
    version, path = last_version(spark, folder)
    saved = spark.read.schema(RATINGS_SCHEMA).parquet(path)
    # The part is reduced before it meets the saved rows, which are unique already.
    save_version(latest_ratings(saved.unionByName(latest_ratings(part.select(*saved.columns)))), folder, version + 1)


def start_current_ratings(stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Apply every batch of a stream of ratings as a part. A batch that is repeated after a
    failure does no harm."""
    writer = stream.writeStream.foreachBatch(lambda part, _: apply_part(part.sparkSession, folder, part))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


CURRENT_RATINGS_SQL = """
SELECT userId, movieId, rating, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) AS rn
  FROM ratings WHERE rating IS NOT NULL)
WHERE rn = 1"""
