"""Parse raw catalogue and rating lines (CSV exports read as text) into typed rows.

Every parser is a native column expression over one line, so parsing runs in
generated code, one pass, in as many tasks as the file has blocks. Lines that do
not parse are skipped by the parsers, or kept and flagged by :func:`validate_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.sources.text import strip_trailing_cr

# Java regular expressions; \z anchors at the very end of the line (``$`` would also
# accept a trailing line terminator).
# An integer field (optional sign).
INT_FIELD = r"[+-]?\d+"
# A plain decimal number: 4, 4.5, 4. or .5
DECIMAL_FIELD = r"[+-]?(?:\d+\.?\d*|\.\d+)"
# One CSV field: quoted (inner quotes doubled), unquoted, or empty. The possessive groups
# match fields of any length without recursion.
CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*|)'
# A whole catalogue line: exactly three CSV fields.
MOVIE_LINE_3_FIELDS = f"^{CSV_FIELD}(?:,{CSV_FIELD}){{2}}\\z"
# Catalogue line: id, title (one outer quote pair stripped), genres; greedy title.
MOVIE_LINE_PATTERN = r'(?d)^(\d+),"?(.+[^"])"?,(.+)'
# The star ratings a rating line may carry, written exactly: 0.5, 1.0, 1.5, ... 5.0.
RATING_VALUES = r"(?:0\.5|[1-4]\.[05]|5\.0)"
# A rating line: user, movie, optional rating, time.
RATING_LINE_STRICT = f"^{INT_FIELD},{INT_FIELD},{RATING_VALUES}?,{INT_FIELD}\\z"
# Four fields: integer user, movie and time, an empty or decimal rating.
RATING_LINE_TYPED = f"^{INT_FIELD},{INT_FIELD},(?:{DECIMAL_FIELD})?,{INT_FIELD}\\z"
# An integer second field and a decimal third field (further fields are ignored).
RATING_FIELDS_2_3 = f"^[^,]*,{INT_FIELD},{DECIMAL_FIELD}(?:,|\\z)"

MOVIE_FIELDS_DDL = "movieId STRING, title STRING, genres STRING"
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int(field: Column) -> Column:
    return F.coalesce(field.rlike(f"^{INT_FIELD}\\z"), F.lit(False))


def is_decimal(field: Column) -> Column:
    return F.coalesce(field.rlike(f"^{DECIMAL_FIELD}\\z"), F.lit(False))


def csv_fields(line: Column | str, ddl: str = MOVIE_FIELDS_DDL) -> Column:
    """Parse one CSV line into a struct of string fields (missing fields NULL)."""
    return F.from_csv(_c(line), ddl, CSV_OPTIONS)


def parse_movie_lines_regex(lines: DataFrame, line: str = "value") -> DataFrame:
    """``(movieId, title, genres)`` by the greedy line pattern; one outer title quote pair is
    stripped, inner commas and doubled quotes stay. Non-matching lines give no row."""
    text = strip_trailing_cr(line)
    matched = lines.select(text.alias("_l")).where(F.col("_l").rlike(MOVIE_LINE_PATTERN))
    return matched.select(
        F.regexp_extract("_l", MOVIE_LINE_PATTERN, 1).try_cast("bigint").alias("movieId"),
        F.regexp_extract("_l", MOVIE_LINE_PATTERN, 2).alias("title"),
        F.regexp_extract("_l", MOVIE_LINE_PATTERN, 3).alias("genres"),
    ).where(F.col("movieId").isNotNull())


def parse_movie_lines_delimited(lines: DataFrame, line: str = "value") -> DataFrame:
    """``(movie_id, title, genres)`` by position: id before the first comma, genres after the
    last, title between (empty when they are the same comma). Carriage returns are removed,
    quotes kept. Lines without a comma or with a non-integer id give no row."""
    l = lines.select(F.replace(_c(line), F.lit("\r"), F.lit("")).alias("_l"))
    l = l.select(
        "_l",
        F.instr("_l", ",").alias("_first"),
        (F.length("_l") - F.length(F.substring_index("_l", ",", -1))).alias("_last"),
    )
    head = F.substring_index("_l", ",", 1)
    title = F.when(
        F.col("_first") < F.col("_last"),
        F.substring("_l", F.col("_first") + 1, F.col("_last") - F.col("_first") - 1),
    ).otherwise(F.lit(""))
    return (
        l.where((F.col("_first") > 0) & is_int(head))
        .select(
            head.try_cast("bigint").alias("movie_id"),
            title.alias("title"),
            F.substring_index("_l", ",", -1).alias("genres"),
        )
        .where(F.col("movie_id").isNotNull())
    )


def parse_rating_lines(lines: DataFrame, line: str = "value") -> DataFrame:
    """``(movieId, rating)`` from the second and third comma fields; lines lacking an integer
    movie or a decimal rating give no row (``4.`` is 4.0).

    One regular expression checks the whole line in the filter; the line is split only
    for the rows that pass.
    """
    text = strip_trailing_cr(line)
    ok = lines.select(text.alias("_l")).where(F.col("_l").rlike(RATING_FIELDS_2_3))
    parts = F.split("_l", ",", -1)
    return ok.select(
        F.get(parts, 1).try_cast("bigint").alias("movieId"),
        F.get(parts, 2).try_cast("double").alias("rating"),
    ).where(F.col("movieId").isNotNull() & F.col("rating").isNotNull())


def parse_rating_rows(lines: DataFrame, line: str = "value") -> DataFrame:
    """Typed ``(user_id, movie_id, rating, time_stamp)`` from four-field rating lines.

    A line gives a row only with exactly four fields, integer user, movie and time, and
    an empty (NULL) or decimal rating. One regular expression checks the whole line.
    """
    text = strip_trailing_cr(line)
    ok = lines.select(text.alias("_l")).where(F.col("_l").rlike(RATING_LINE_TYPED))
    parts = F.split("_l", ",", -1)
    typed = ok.select(
        F.get(parts, 0).try_cast("bigint").alias("user_id"),
        F.get(parts, 1).try_cast("bigint").alias("movie_id"),
        F.when(F.get(parts, 2) != "", F.get(parts, 2).try_cast("double")).alias("rating"),
        F.get(parts, 3).try_cast("bigint").alias("time_stamp"),
    )
    return typed.where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("time_stamp").isNotNull()
    )


def parse_movie_rows(lines: DataFrame, line: str = "value") -> DataFrame:
    """Typed ``(movie_id, title, genres)`` from CSV catalogue lines; the id must be an integer,
    missing fields are NULL. Blank lines give nothing."""
    text = strip_trailing_cr(line)
    parsed = lines.select(text.alias("_l")).where(F.col("_l") != "").select(
        csv_fields("_l").alias("_f")
    )
    return parsed.where(is_int(F.col("_f.movieId"))).select(
        F.col("_f.movieId").try_cast("bigint").alias("movie_id"),
        F.col("_f.title").alias("title"),
        F.col("_f.genres").alias("genres"),
    ).where(F.col("movie_id").isNotNull())


def movie_line_valid(line: Column) -> Column:
    """Exactly three CSV fields with an integer first field."""
    first = F.from_csv(line, MOVIE_FIELDS_DDL, CSV_OPTIONS).getField("movieId")
    return F.coalesce(line.rlike(MOVIE_LINE_3_FIELDS) & is_int(first), F.lit(False))


def rating_line_valid(line: Column) -> Column:
    """Four comma fields: integer user and movie, an exact star value or empty, integer time."""
    return F.coalesce(line.rlike(RATING_LINE_STRICT), F.lit(False))


def validate_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Flag every line of a numbered line table ``(line_no, line)`` except its header.

    ``kind`` is ``movies`` or ``ratings``. Returns ``(source, line_no, line, valid)`` with
    the trailing carriage return removed from ``line``. The header is the line with the
    smallest number; it is neither valid nor flagged.
    """
    check = {"movies": movie_line_valid, "ratings": rating_line_valid}[kind]
    first_no = lines.agg(F.min("line_no").alias("_h"))
    text = strip_trailing_cr("line")
    # The one-row header table is broadcast; the anti join removes the header line.
    body = lines.join(F.broadcast(first_no), F.col("line_no") == F.col("_h"), "left_anti")
    return body.select(
        F.lit(kind).alias("source"),
        F.col("line_no"),
        text.alias("line"),
        check(text).alias("valid"),
    )
