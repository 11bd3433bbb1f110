"""A daily feed of the movies that enter or leave each genre's all-time top N.

Copies of the lists follow by applying the changes of each day; nobody ranks the log again.
An update reads the ratings of further days and what the one before saved: each movie's totals
and the last lists.

A movie's mean only changes on days on which it is rated. In between it holds for a range of
days, which is cut into blocks of 1, 2, 4, ... days, as few as possible. Every block keeps the
best N entries of each genre, and larger blocks hand theirs down to the days they cover. So all
days are ranked at once, without a row for each movie and day, and no task gets a whole genre.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.config import fresh_folder
from cinerank.functions.dates import utc_date
from cinerank.operators.entries import genre_entries
from cinerank.operators.ranking import rank_within
from cinerank.plans.top_movies import TOP_10_PER_GENRE_1980_2015_SQL, rating_order
from cinerank.sources.tables import read_movies, read_ratings
from cinerank.streaming.versions import last_version, list_version, listed_versions

ENTRY = ["genre", "movieId", "title", "year"]
MEANS_SCHEMA = "movieId long, rating_sum double, ratings long, day int, until int"
LISTS_SCHEMA = "genre string, movieId long, title string, year int, day int"
CHANGES_SCHEMA = "day date, genre string, movieId long, title string, year int, change string"
#: Block sizes, as powers of two, that are handed down in one step.
STEP = 4


def running_means(ratings: DataFrame) -> DataFrame:
    """For rows (movieId, rating_sum, ratings, day): each movie's totals from ``day`` up to, not
    including, ``until``, which is null for the last ones."""
    daily = ratings.groupBy("movieId", "day").agg(F.sum("rating_sum").alias("rating_sum"), F.sum("ratings").alias("ratings"))
    by_day = Window.partitionBy("movieId").orderBy("day")
    total = lambda c: F.sum(c).over(by_day).alias(c)
    return daily.select("movieId", total("rating_sum"), total("ratings"), "day", F.lead("day").over(by_day).alias("until"))


def best_of_blocks(means: DataFrame, entries: DataFrame, first: int, last: int, n: int) -> DataFrame:
    """The best ``n`` entries of each genre and block: those whose mean holds for the whole block
    but not for the next larger one. Block b of size s covers 2**s days from day first + b * 2**s."""
    start, end = F.col("day") - first, F.coalesce("until", F.lit(last + 1)) - first
    held = means.select("movieId", (F.col("rating_sum") / F.col("ratings")).alias("rating"), start.alias("start"), end.alias("end"))
    # Joined before the blocks are made, so that only one row for each mean is shuffled by movie.
    held = held.join(entries, "movieId")
    sized = held.withColumn("size", F.explode(F.sequence(F.lit(0), F.floor(F.log2(F.col("end") - F.col("start"))).cast("int"))))
    sized = sized.withColumn("start", F.expr("shiftright(start + shiftleft(1, size) - 1, size)")).withColumn("end", F.expr("shiftright(end, size)"))
    # What is left over at either end does not fit into a block of twice the size.
    ends = F.array(F.when(F.col("start") % 2 == 1, F.col("start")), F.when(F.col("end") % 2 == 1, F.col("end") - 1))
    blocks = sized.where("start < end").select("rating", *ENTRY, "size", F.explode(ends).alias("block")).where("block is not null")
    return rank_within(blocks, ["genre", "size", "block"], rating_order(), "place", n).drop("place")


def lists_of_days(blocks: DataFrame, first: int, last: int, n: int) -> DataFrame:
    """Each genre's best ``n`` entries of every day from ``first`` to ``last``."""
    lists = None
    for size in range((last - first + 1).bit_length() // STEP * STEP, -1, -STEP):
        found = blocks.where(F.col("size").between(size, size + STEP - 1))
        found = found if lists is None else found.unionByName(lists)
        covered = F.expr(f"sequence(shiftleft(block, size - {size}), shiftleft(block + 1, size - {size}) - 1)")
        smaller = found.withColumn("block", F.explode(covered)).withColumn("size", F.lit(size))
        lists = rank_within(smaller, ["genre", "block"], rating_order(), "place", n).drop("place")
    return lists.select(*ENTRY, (F.col("block") + first).alias("day"))


def changes_between(lists: DataFrame, first: int, last: int) -> DataFrame:
    """Entries that are on only one of the lists of a day and of the day before, from ``first`` to ``last``."""
    by_day = Window.partitionBy(*ENTRY).orderBy("day")
    day, before, after = F.col("day"), F.lag("day").over(by_day), F.lead("day").over(by_day)
    change = lambda on, name: F.struct(F.date_from_unix_date(on).alias("day"), F.lit(name).alias("change"))
    came = F.when((day >= first) & ~before.eqNullSafe(day - 1), change(day, "in"))
    went = F.when((day < last) & ~after.eqNullSafe(day + 1), change(day + 1, "out"))
    found = lists.select(*ENTRY, F.array(came, went).alias("changes")).select(*ENTRY, F.explode("changes").alias("c"))
    return found.where("c is not null").select("c.day", *ENTRY, "c.change")


def create_feed(spark: SparkSession, folder: str) -> None:
    """Start an empty feed in a new folder."""
    for name, schema in (("means", MEANS_SCHEMA), ("lists", LISTS_SCHEMA), ("changes", CHANGES_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/start/{name}")
    list_version(spark, folder, 0, "start")


def apply_days(spark: SparkSession, folder: str, movies: DataFrame, part: DataFrame, n: int = 10) -> None:
    """Add the changes of the days in ``part``, all ratings of one or more further days, to the feed.

    Ratings without a value or time count nowhere. A part that reaches back to days already in
    the feed is refused, since its changes are out. Days without ratings change nothing, but a
    changed catalogue shows on the next day with ratings. One update runs at a time, always with
    the same ``n``.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    rated = part.where("rating is not null and timestamp is not null").select(
        "movieId", F.col("rating").alias("rating_sum"), F.lit(1).cast("long").alias("ratings"), F.unix_date(utc_date("timestamp")).alias("day")
    )
    first, last = rated.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return
    version, saved = last_version(spark, folder)
    means = spark.read.schema(MEANS_SCHEMA).parquet(f"{saved}/means")
    day = means.agg(F.max("day")).first()[0]
    if day is not None and first <= day:
        raise ValueError(f"the feed already holds day {day} after 1970-01-01; the part starts on day {first}")
    latest = means.where("until is null").select("movieId", "rating_sum", "ratings", F.lit(first).alias("day"))
    saved_lists = spark.read.schema(LISTS_SCHEMA).parquet(f"{saved}/lists").where(F.col("day") == day)

    name = f"days_{version + 1}_{uuid.uuid4().hex}"
    written = f"{folder}/{name}"
    running_means(rated.unionByName(latest)).write.parquet(f"{written}/means")
    means = spark.read.schema(MEANS_SCHEMA).parquet(f"{written}/means")
    best_of_blocks(means, genre_entries(movies), first, last, n).write.parquet(f"{written}/blocks")
    lists_of_days(spark.read.parquet(f"{written}/blocks"), first, last, n).write.parquet(f"{written}/lists")
    lists = spark.read.schema(LISTS_SCHEMA).parquet(f"{written}/lists")
    lists = lists.unionByName(saved_lists.withColumn("day", F.lit(first - 1)))
    changes_between(lists, first, last).write.parquet(f"{written}/changes")
    list_version(spark, folder, version + 1, name)


def list_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The whole feed: day, genre, movieId, title, year and change ('in' or 'out')."""
    paths = [f"{path}/changes" for path in listed_versions(spark, folder)]
    return spark.read.schema(CHANGES_SCHEMA).parquet(*paths)


def top_movies_changes_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The feed of a whole rating log: its history first, then its last day as a daily update."""
    folder = fresh_folder(spark, "top_movies_changes")
    movies, ratings = read_movies(spark, data_dir), read_ratings(spark, data_dir)
    create_feed(spark, folder)
    newest = ratings.where("rating is not null").agg(F.max("timestamp")).first()[0]
    if newest is not None:
        midnight = newest // 86400 * 86400
        apply_days(spark, folder, movies, ratings.where(F.col("timestamp") < midnight), n)
        apply_days(spark, folder, movies, ratings.where(F.col("timestamp") >= midnight), n)
    return list_changes(spark, folder)


# DuckDB statement: rank every entry on every day, then compare each day's top 10 with the day before.
TOP_10_CHANGES_SQL = TOP_10_PER_GENRE_1980_2015_SQL.partition("means AS")[0] + r"""
daily AS (SELECT movieId, timestamp // 86400 AS day, sum(rating) AS s, count(rating) AS c
          FROM ratings WHERE rating IS NOT NULL GROUP BY ALL),
means AS (SELECT movieId, day, sum(s) OVER w / sum(c) OVER w AS rating, lead(day) OVER w AS until
          FROM daily WINDOW w AS (PARTITION BY movieId ORDER BY day)),
days AS (SELECT unnest(range(min(day), max(day) + 1)) AS day FROM daily),
lists AS (
  SELECT d.day, genre, movieId, title, year
  FROM days d JOIN means m ON m.day <= d.day AND d.day < coalesce(m.until, 1000000) JOIN entries USING (movieId)
  QUALIFY row_number() OVER (PARTITION BY d.day, genre ORDER BY rating DESC, year DESC, title, movieId) <= 10),
changes AS (
  (SELECT *, 'in' AS change FROM (FROM lists EXCEPT SELECT day + 1, genre, movieId, title, year FROM lists))
  UNION ALL
  (SELECT *, 'out' AS change FROM (SELECT day + 1 AS day, genre, movieId, title, year FROM lists EXCEPT FROM lists)))
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, genre, movieId, title, year, change
FROM changes WHERE day <= (SELECT max(day) FROM days)
"""
