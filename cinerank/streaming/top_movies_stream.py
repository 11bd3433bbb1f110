"""The top-N-per-genre ranking kept current while ratings arrive as a stream.

Design:

* The catalogue is static; its usable entries are parsed once, written to the work
  folder and joined in every micro-batch.
* The ratings stream is aggregated by Spark's stateful streaming aggregation into a
  mergeable ``(rating_sum, rating_count)`` per movie; with a filtered request only the
  candidate movies' ratings reach the state (stream-static semi join). There is no event-time window and
  no watermark, so a late rating is never dropped: it simply updates its movie's
  totals whenever it arrives. The state is one row per movie, not per rating.
* Every micro-batch sees the updated totals (complete mode), turns them into means,
  ranks, and saves the ranking as the version of its batch id. A replayed batch saves the
  same ranking once more, so together with the query's checkpoint (offsets and state) a
  restart after a stop counts every rating exactly once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinerank.config import fresh_folder
from cinerank.plans.top_movies import entries_with_means, filtered_entries, rank_top
from cinerank.sources.tables import RATINGS_SCHEMA
from cinerank.streaming.versions import last_version, save_version


def rating_totals(ratings_stream: DataFrame) -> DataFrame:
    """Streaming per-movie totals of the non-NULL ratings seen so far."""
    return ratings_stream.groupBy("movieId").agg(
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_count")
    )


def read_ratings_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Ratings files arriving in ``folder`` as an append-only stream."""
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_top_movies_stream(
    movies: DataFrame,
    ratings_stream: DataFrame,
    output_dir: str,
    checkpoint_location: str,
    n: int | None = 10,
    genres: str | Iterable[str] | None = None,
    year_from: int | None = None,
    year_to: int | None = None,
    title_regex: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the continuously updated ranking; returns the running query.

    With ``available_now`` the query processes everything present, in as many batches as
    the source allows, and stops; otherwise it keeps running for new files.
    """
    # The static side is parsed once for all micro-batches. Ratings of movies
    # outside it stay in the totals: the catalogue may have grown at the next start.
    entries = filtered_entries(movies, genres, year_from, year_to, title_regex)
    parsed = fresh_folder(movies.sparkSession, "stream_entries")
    entries.write.parquet(parsed)
    entries = movies.sparkSession.read.schema(entries.schema).parquet(parsed)

    def publish(totals: DataFrame, batch_id: int) -> None:
        means = totals.where(F.col("rating_count") > 0).select(
            "movieId", (F.col("rating_sum") / F.col("rating_count")).alias("rating")
        )
        save_version(rank_top(entries_with_means(entries, means), n), f"{output_dir}/ranking", batch_id)

    writer = (
        rating_totals(ratings_stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_ranking(spark: SparkSession, output_dir: str) -> DataFrame:
    """The ranking published by the latest completed micro-batch."""
    return spark.read.parquet(last_version(spark, f"{output_dir}/ranking")[1])
