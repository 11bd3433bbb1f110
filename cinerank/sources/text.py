"""Plain text sources: files read as lines, and the header conventions of CSV exports.

A line ends at a line feed; one carriage return before it is dropped, any other stays in
the text.
A file split into many blocks is read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file (or a folder of part files) as a ``value`` column."""
    return spark.read.text(path, lineSep="\n").withColumn("value", strip_trailing_cr("value"))


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of the first file (by name) below ``path``: the header of an export.

    Only the first block of that file is read; the value is one short string.
    """
    files = sorted(spark.read.text(path).inputFiles())
    if not files:
        return None
    row = read_lines(spark, files[0]).first()
    return None if row is None else row[0]


def drop_header_lines(lines: DataFrame, header: str | None, column: str = "value") -> DataFrame:
    """Drop every line equal to ``header`` (the header and all copies of it)."""
    if header is None:
        return lines
    return lines.where(F.col(column) != F.lit(header))


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a file except those equal to its first line; blank lines stay as ``''``."""
    return drop_header_lines(read_lines(spark, path), first_line(spark, path))


def strip_trailing_cr(line: Column | str) -> Column:
    """A line without one carriage return at its end."""
    line = F.col(line) if isinstance(line, str) else line
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def numbered_header(lines: DataFrame, line_no: str = "line_no", line: str = "line") -> str | None:
    """The line with the smallest number in a numbered line table (one value to the driver)."""
    row = lines.agg(F.min_by(strip_trailing_cr(line), F.col(line_no)).alias("h")).first()
    return None if row is None else row["h"]
