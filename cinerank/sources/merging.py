"""Merging CSV exports whose columns changed over time into one typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.sources.files import inferred
from cinerank.sources.records import first_records, read_records

FIELD_OPTIONS = {"escape": '"', "nullValue": "\u0000", "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all headed CSV files in ``folder`` as text, and ``file``, the name of each one's file.

    Values go to columns by header name, wherever they stand in a file. Columns that a file
    lacks and empty fields are NULL. Columns come in the order in which files, by name, first
    have them. Files may differ in every column and are still read in one pass.
    """
    records = read_records(spark, folder)
    headers = first_records(records).withColumn("header", F.regexp_replace("header", "^\ufeff", ""))
    width = headers.agg(F.max(F.regexp_count("header", F.lit(",")) + 1)).first()[0]
    if width is None:
        raise ValueError(f"no header in {folder}")
    slots = ", ".join(f"c{i} string" for i in range(width))

    def fields(line: str):
        parsed = F.from_csv(line, slots, FIELD_OPTIONS)
        return F.array(*(parsed[f"c{i}"] for i in range(width)))

    headers = headers.select("file", "first", fields("header").alias("names"))
    placed = headers.select("file", F.posexplode("names").alias("at", "name")).where("name is not null")
    names = [r.name for r in placed.groupBy("name").agg(F.min(F.struct("file", "at")).alias("seen")).orderBy("seen").collect()]
    # One row for each file.
    body = records.join(F.broadcast(headers), "file").where(F.col("place") != F.col("first")).select("file", "names", fields("record").alias("values"))

    def value(name: str):
        at = F.array_position("names", F.lit(name)).cast("int")
        return F.nullif(F.get("values", at - 1), F.lit("")).alias(name)

    # Paths are escaped as in a URL, where a plus sign stands for itself.
    file = F.url_decode(F.replace(F.element_at(F.split("file", "/"), -1), F.lit("+"), F.lit("%2B")))
    return body.select(*map(value, names), file.alias("file"))


def merge_exports(spark: SparkSession, folder: str, output_path: str) -> DataFrame:
    """Write :func:`read_exports` as one Parquet data set and return it read back.

    A column has the one type that its values in all files fit: BIGINT, DOUBLE or STRING. An
    existing output raises, as does an export with a column named file.
    """
    text = read_exports(spark, folder)
    wide = {"int": "bigint"}
    kinds = {name: wide.get(kind, kind) for name, kind in inferred(text.drop("file")).dtypes}
    typed = [F.col(f"`{name.replace('`', '``')}`").cast(kind).alias(name) for name, kind in kinds.items()]
    text.select(*typed, "file").write.parquet(output_path)
    return spark.read.parquet(output_path)
