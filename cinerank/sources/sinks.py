"""Text and JSON outputs of rankings and genre indexes, and their readers.

Each writer has a matching reader, so a written folder can be checked by reading it
back as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_OPTIONS = {"ignoreNullFields": "false"}
REPORT_HEADER = "genre;title;year;rating"


def _text(c: Column) -> Column:
    """A value as report text: numbers in their shortest round-trip spelling, NULL empty."""
    return F.coalesce(c.cast("string"), F.lit(""))


#: Characters of a key that would end it or its line, and the sign that marks them.
KEY_SIGNS = {"%": "%25", "\t": "%09", "\n": "%0A", "\r": "%0D"}


def written_key(key: Column) -> Column:
    """A key as it stands before the tab of its line."""
    for sign, code in KEY_SIGNS.items():
        key = F.replace(key, F.lit(sign), F.lit(code))
    return key


def read_key(text: Column) -> Column:
    """The key that :func:`written_key` wrote."""
    for sign, code in reversed(KEY_SIGNS.items()):
        text = F.replace(text, F.lit(code), F.lit(sign))
    return text


# ---------------------------------------------------------------- grouped text lines


def grouped_lines(
    ranked: DataFrame,
    group: str = "genre",
    rank: str = "rank",
    fields: Sequence[str] = ("title", "year", "rating"),
) -> DataFrame:
    """One line per group: ``<group>\\t<JSON list of [field, ...] in rank order>``.

    The list is JSON, so any title reads back exactly. Each group's list is built by one
    task; callers pass rankings limited to a top N.
    """
    entries = F.collect_list(F.struct(F.col(rank), *[F.col(f) for f in fields]))
    ordered = F.transform(F.array_sort(entries), lambda s: F.struct(*[s[f].alias(f) for f in fields]))
    return ranked.groupBy(group).agg(ordered.alias("_list")).select(
        F.col(group).alias(group),
        F.concat(written_key(F.col(group)), F.lit("\t"), F.to_json("_list", JSON_OPTIONS)).alias("line"),
    )


def write_grouped_text(ranked: DataFrame, path: str, **kw) -> None:
    """Write :func:`grouped_lines` as a text folder, one line per group."""
    grouped_lines(ranked, **kw).select("line").write.text(path)


def read_grouped_text(spark: SparkSession, path: str, group: str = "genre") -> DataFrame:
    """The lines of a grouped text folder with the group each belongs to."""
    lines = spark.read.text(path)
    return lines.select(read_key(F.substring_index("value", "\t", 1)).alias(group), F.col("value").alias("line"))


def parse_grouped_line(line: Column, element: T.DataType) -> Column:
    """The list of a grouped line, parsed back into an array of ``element``."""
    body = F.substr(line, F.instr(line, "\t") + 1)
    return F.from_json(body, T.ArrayType(element))


# ---------------------------------------------------------------- semicolon report


def report_lines(rows: DataFrame, order: Sequence[Column], fields: Sequence[str] = ("genre", "title", "year", "rating")) -> DataFrame:
    """A semicolon report as ``(line_no, line)``: the header, then one line per row.

    Fields are joined by ``'; '``; numbers use their shortest round-trip spelling.
    The rows are a bounded result (a top N), so one ordered window numbers them.
    """
    spark = rows.sparkSession
    body = rows.select(
        (F.row_number().over(Window.orderBy(*order)) + 1).alias("line_no"),
        F.concat_ws("; ", *[_text(F.col(f)) for f in fields]).alias("line"),
    )
    header = spark.createDataFrame([(1, REPORT_HEADER)], "line_no INT, line STRING")
    return header.unionByName(body.select(F.col("line_no").cast("int"), "line"))


def write_report(lines: DataFrame, path: str) -> None:
    """Write report lines as one text file, header first."""
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A one-file report read back as ``(line_no, line)``."""
    lines = spark.read.text(path).withColumn("_i", F.monotonically_increasing_id())
    return lines.select(
        F.row_number().over(Window.orderBy("_i")).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def print_report(lines: DataFrame) -> None:
    """Print a bounded report's lines in order (streamed partition by partition)."""
    for row in lines.orderBy("line_no").toLocalIterator():
        print(row["line"])


# ---------------------------------------------------------------- key <TAB> value text


def write_keyed_text(df: DataFrame, path: str, key: str, value_fields: Sequence[str]) -> None:
    """One line per row: the key, a tab, then the value fields as a JSON object."""
    value = F.to_json(F.struct(*[F.col(f) for f in value_fields]), JSON_OPTIONS)
    df.select(F.concat(written_key(F.col(key)), F.lit("\t"), value).alias("value")).write.text(path)


def read_keyed_text(spark: SparkSession, path: str, key: str, value_schema: T.StructType | str) -> DataFrame:
    """Records written by :func:`write_keyed_text`: the key and the value's fields."""
    lines = spark.read.text(path)
    parsed = lines.select(
        read_key(F.expr("substring(value, 1, instr(value, '\t') - 1)")).alias(key),
        F.from_json(F.expr("substring(value, instr(value, '\t') + 1)"), value_schema).alias("_v"),
    )
    return parsed.select(key, "_v.*")


# ---------------------------------------------------------------- JSON documents


def write_json(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """One JSON document per row, NULLs written as ``null``."""
    writer = df.write.options(**JSON_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return spark.read.schema(schema).json(path)
