"""Streaming resume, and the physical plans of the main jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cinerank.plans.rankings import rank_by_rating_job
from cinerank.plans.top_movies import top_movies, top_movies_job
from cinerank.sources.tables import read_movies, read_ratings
from cinerank.streaming import top_movies_stream


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stream_resumes_without_double_counting(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ratings = read_ratings(spark, sf001)
    movies = read_movies(spark, sf001)
    # Split the log into six files of mixed timestamps; the first three arrive before a stop.
    parts = ratings.withColumn("_f", F.abs(F.xxhash64(*ratings.columns)) % 6)
    for i in range(6):
        parts.where(F.col("_f") == i).drop("_f").write.parquet(f"{work}/all/part={i}")
    for i in range(3):
        spark.read.parquet(f"{work}/all/part={i}").write.parquet(f"{work}/in/{i}")

    def run():
        stream = top_movies_stream.read_ratings_stream(spark, f"{work}/in/*", files_per_batch=1)
        q = top_movies_stream.start_top_movies_stream(
            movies, stream, f"{work}/out", f"{work}/ckpt", n=10, year_from=1980, year_to=2015
        )
        q.awaitTermination()

    run()
    for i in range(3, 6):
        spark.read.parquet(f"{work}/all/part={i}").write.parquet(f"{work}/in/{i}")
    run()
    got = sorted(map(tuple, top_movies_stream.current_ranking(spark, f"{work}/out").collect()))
    want = sorted(map(tuple, top_movies(movies, ratings, 10, None, 1980, 2015).collect()))
    assert got == want


def test_flagship_plan_prunes_and_limits_early(spark, sf001):
    plan = plan_text(top_movies_job(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "struct<movieId:bigint,rating:double>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_unbounded_ranking_does_not_window_by_genre(spark, sf001):
    plan = plan_text(rank_by_rating_job(spark, sf001))
    # No row_number over a whole genre: the only window left runs over the small table
    # of per-partition counts, ordered by partition.
    assert "row_number()" not in plan
    assert "windowspecdefinition(genre" not in plan or "_part" in plan.split("windowspecdefinition(genre", 1)[1][:80]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, rank_by_rating_job(spark, sf001).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(map(tuple, rank_by_rating_job(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_flagship_aggregates_ratings_partially_before_the_shuffle(spark, sf001):
    plan = plan_text(top_movies_job(spark, sf001))
    assert "partial_avg" in plan


def test_raw_join_splits_the_hot_movie(spark):
    from cinerank.plans.catalog import join_raw_ratings_job

    # A made-up catalogue whose movie 7 holds a third of all ratings.
    data_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(1000).select(
        F.col("id").alias("movieId"),
        F.concat(F.lit("Movie "), F.col("id").cast("string"), F.lit(" (2000)")).alias("title"),
        F.when(F.col("id") % 2 == 0, F.lit("Drama|Comedy")).otherwise(F.lit("War")).alias("genres"),
    ).write.parquet(f"{data_dir}/movies.parquet")
    spark.range(300000).select(
        (F.col("id") % 997).alias("userId"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 1000).alias("movieId"),
        ((F.col("id") % 10 + 1) / 2).alias("rating"),
        F.col("id").alias("timestamp"),
    ).write.parquet(f"{data_dir}/ratings.parquet")
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = join_raw_ratings_job(spark, data_dir)
        rows = df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    # Movie 7 is odd (one genre); even movies have two genres.
    expected = sum(2 if (7 if i % 3 == 0 else i % 1000) % 2 == 0 else 1 for i in range(300000))
    assert len(rows) == expected
    assert "SortMergeJoin(skew=true)" in plan


def test_warehouse_tables_do_not_cap_the_tasks(spark):
    import os

    from cinerank.plans import warehouse

    # Two tiny exports made up for the test.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{folder}/movies.csv")
    os.makedirs(f"{folder}/ratings.csv")
    with open(f"{folder}/movies.csv/part-0.txt", "w") as fh:
        fh.write('movieId,title,genres\n1,Heat (1995),Action|Crime\n2,"Cold, Hot (1990)",Drama\n1,Heat again (1996),War\n')
    with open(f"{folder}/ratings.csv/part-0.txt", "w") as fh:
        fh.write("userId,movieId,rating,timestamp\n1,1,4.0,10\n2,1,3.0,11\n1,2,,12\n3,2,5.0,13\n")
    serving = warehouse.warehouse_load(
        spark, f"{folder}/movies.csv", f"{folder}/ratings.csv", staging="stg_plan_test", serving="srv_plan_test"
    )
    rows = sorted(map(tuple, spark.table(serving).collect()))
    assert rows == [("Action", "Heat", 1995, 3.5), ("Crime", "Heat", 1995, 3.5), ("Drama", "Cold, Hot", 1990, 5.0)]
    joined = spark.sql(
        "SELECT m.genres, r.rating FROM stg_plan_test.normalize_movies m "
        "JOIN stg_plan_test.normalize_ratings r ON m.movie_id = r.movie_id"
    )
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" not in plan
