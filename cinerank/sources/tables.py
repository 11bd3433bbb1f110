"""The catalogue's tables: declared schemas and a reader for a folder of Parquet tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``. Reading
with the declared schema (instead of trusting whatever the files say) makes a job fail
fast on a layout change, and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CONTACTS_SCHEMA = T.StructType(
    [
        T.StructField("person_name", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("phone_number", T.DoubleType()),
    ]
)

SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "contact_sheet": CONTACTS_SCHEMA,
}

TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read table ``name`` from ``data_dir``; with ``declared`` the schema is enforced."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")
