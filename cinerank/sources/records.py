"""CSV records whose fields may hold line breaks, read in parallel.

A file is read line by line, so it can be split among tasks anywhere. Whether a line break
ends a record depends on the quotes before it: each split counts its quotes, the counts are
carried forward from split to split, and every line then knows whether it starts inside a
quoted field. Only lines of records that span several are brought together again, and a split
without quotes is not looked at further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Markers that spreadsheets and statistics tools write for a missing value.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)


def read_records(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """The records of a CSV file or folder as written: file, place (in the file's order) and record.

    Only line feeds end a record, and with ``multiline`` only outside quotes: then a quote that
    is never closed takes in the rest of its file. A carriage return before a line feed is not
    part of the record. Blank lines between records are skipped. A missing path raises.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        F.regexp_count("value", F.lit('"')).alias("quotes"),
    )
    bare = F.regexp_replace("record", r"\r\z", "").alias("record")
    if not multiline:
        records = lines.select("file", "split", "line", F.col("value").alias("record"))
        return records.select("file", F.struct("split", "line").alias("place"), bare).where("trim(record) != ''")
    # One row for each split of a file.
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "split").agg(F.sum("quotes").alias("quotes"))
    splits = splits.select("file", "split", "quotes", F.coalesce(F.sum("quotes").over(before), F.lit(0)).alias("before"))
    plain = ((F.col("quotes") == 0) & (F.col("before") % 2 == 0)).alias("plain")
    placed = lines.join(F.broadcast(splits.select("file", "split", "before", plain)), ["file", "split"])
    here = Window.partitionBy("file", "split").orderBy("line")
    quoted = placed.where("not plain").withColumn(
        "open", (F.col("before") + F.sum("quotes").over(here) - F.col("quotes")) % 2 == 1
    )
    closed = (F.col("open").cast("int") + F.col("quotes")) % 2 == 0
    whole = placed.where("plain").select("file", "split", "line", F.col("value").alias("record")).unionByName(
        quoted.where(~F.col("open") & closed).select("file", "split", "line", F.col("value").alias("record"))
    )

    # Where the remaining lines start a record; the first lines of a split may continue one from before.
    pieces = quoted.where(F.col("open") | ~closed)
    start = F.when(~F.col("open"), F.struct("split", "line"))
    last = pieces.groupBy("file", "split").agg(F.max(start).alias("last"))
    earlier = last.select("file", "split", F.last("last", ignorenulls=True).over(before).alias("earlier"))
    begun = F.coalesce(F.last(start, ignorenulls=True).over(here), "earlier").alias("begun")
    pieces = pieces.join(earlier, ["file", "split"]).select("file", "split", "line", "value", begun)
    parts = F.array_sort(F.collect_list(F.struct("split", "line", "value")))
    joined = pieces.groupBy("file", "begun").agg(F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("record"))
    records = whole.unionByName(joined.select("file", "begun.split", "begun.line", "record"))
    return records.select("file", F.struct("split", "line").alias("place"), bare).where("trim(record) != ''")


def first_records(records: DataFrame) -> DataFrame:
    """The header of every file: file, first (its place) and header, found once and kept as a small table."""
    # Only numbers are compared: the smallest of texts or structs would have every task sort its lines.
    splits = records.groupBy("file", F.col("place.split").alias("split")).agg(F.min("place.line").alias("line"))
    firsts = F.broadcast(splits.groupBy("file").agg(F.min(F.struct("split", "line")).alias("first")))
    found = records.join(firsts, "file").where(F.col("place") == F.col("first")).select("file", "first", F.col("record").alias("header"))
    return records.sparkSession.createDataFrame(found.collect(), found.schema)


def read_record_fields(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = ("",), multiline: bool = True) -> DataFrame:
    """A headed CSV with every column as text. Each file's first record is its header; a field
    equal to one of ``null_tokens``, quoted or not, is NULL, as is a missing one."""
    records = read_records(spark, path, multiline)
    firsts = first_records(records)
    header = firsts.orderBy("file").select("header").first()
    if header is None:
        raise ValueError(f"no header in {path}")
    # Field names stand in for a schema while the header itself is parsed.
    options = {"escape": '"', "nullValue": "\u0000", "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    width = header[0].count(",") + 1
    slots = ", ".join(f"c{i} string" for i in range(width))
    first = spark.range(1).select(F.from_csv(F.lit(header[0].lstrip("﻿")), slots, options).alias("f")).first()["f"]
    names = [n for n in first if n is not None]
    fields = F.from_csv("record", ", ".join(f"c{i} string" for i in range(len(names))), options)
    # One row for each file: sent along, so that rows stay in order and in place.
    body = records.join(F.broadcast(firsts.select("file", "first")), "file").where(F.col("place") != F.col("first")).select(fields.alias("f"))
    value = lambda i: F.when(~F.col(f"f.c{i}").isin(*null_tokens), F.col(f"f.c{i}"))
    return body.select(*(value(i).alias(name) for i, name in enumerate(names)))
