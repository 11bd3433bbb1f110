"""Readers, writers and converters on small files written by the tests (made-up content)."""

from __future__ import annotations

import os
import tempfile

import pytest

from cinerank.sources import lines, sinks, text


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_text(path: str, content: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(content)
    return path


ODD_TITLES = [
    (1, 'He said "hi", twice (1999)', "Comedy|Drama"),
    (2, "  padded  ", None),
    (3, None, "Drama|"),
    (4, "Café (2001)", "Drama"),
    (5, "line\nbreak (2002)", "War"),
    (6, "", "Western"),
]


def test_text_scan_drops_every_header_copy(spark):
    path = write_text(scratch() + "/m.csv/part-0.txt", "id,t\r\n1,a\r\nid,t\n\n2,b\n")
    got = [r.value for r in text.text_scan(spark, os.path.dirname(path)).collect()]
    assert sorted(got) == ["", "1,a", "2,b"]


def test_line_validation_flags(spark):
    rows = [
        (0, "movieId,title,genres"),
        (1, '7,"A, b (1999)",Drama'),
        (2, "8,Plain,"),
        (3, "id9,Bad,Drama"),
        (4, "10,Cut"),
        (5, ""),
        (6, "movieId,title,genres"),
        (7, '11,"open quote,Drama'),
        (8, "12,t,g\r"),
    ]
    df = spark.createDataFrame(rows, "line_no BIGINT, line STRING")
    got = {r.line_no: r.valid for r in lines.validate_lines(df, "movies").collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False, 7: False, 8: True}
    ratings = spark.createDataFrame(
        [(0, "h"), (1, "1,2,3.5,9"), (2, "1,2,,9"), (3, "1,2,3.3,9"), (4, "1,2,4,9"), (5, "1,2,5.0,9,1")],
        "line_no BIGINT, line STRING",
    )
    got = {r.line_no: r.valid for r in lines.validate_lines(ratings, "ratings").collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: False}


def test_movie_line_parsers(spark):
    df = spark.createDataFrame(
        [('1,"A, ""b"" (1999)",Drama|War',), ("2,Plain (2000),Comedy\r",), ("x3,No,Drama",), ("4,only",)], "value STRING"
    )
    regex = sorted(tuple(r) for r in lines.parse_movie_lines_regex(df).collect())
    assert regex == [(1, 'A, ""b"" (1999)', "Drama|War"), (2, "Plain (2000)", "Comedy")]
    delimited = sorted(tuple(r) for r in lines.parse_movie_lines_delimited(df).collect())
    assert delimited == [(1, '"A, ""b"" (1999)"', "Drama|War"), (2, "Plain (2000)", "Comedy"), (4, "", "only")]


def test_keyed_text_round_trip(spark):
    out = scratch() + "/keyed"
    df = spark.createDataFrame([("Drama", 'Tab\there "q"', 1999), ("", None, None), ("War", "Café", 2001)],
                               "genre STRING, title STRING, year INT")
    sinks.write_keyed_text(df, out, "genre", ["title", "year"])
    back = sinks.read_keyed_text(spark, out, "genre", "title STRING, year INT")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_report_lines(spark):
    rows = spark.createDataFrame([("Drama", 1, "A", 1999, 10 / 3), ("Comedy", 1, "B; c", 2000, 4.0)],
                                 "genre STRING, rank INT, title STRING, year INT, rating DOUBLE")
    from pyspark.sql import functions as F

    got = [tuple(r) for r in sinks.report_lines(rows, [F.col("genre"), F.col("rank")]).orderBy("line_no").collect()]
    assert got == [
        (1, "genre;title;year;rating"),
        (2, "Comedy; B; c; 2000; 4.0"),
        (3, "Drama; A; 1999; 3.3333333333333335"),
    ]


def test_validate_and_quarantine_outputs(spark):
    from cinerank.plans.line_jobs import validate_and_quarantine

    movie_lines = spark.createDataFrame(
        [(0, "movieId,title,genres"), (1, '7,"A, ""b"" (1999)",Drama'), (2, "x8,Bad,War"), (3, "")],
        "line_no BIGINT, line STRING",
    )
    rating_lines = spark.createDataFrame(
        [(10, "userId,movieId,rating,timestamp"), (11, "1,7,4.5,100\r"), (12, "1,7,9.0,100"), (13, "2,7,,101")],
        "line_no BIGINT, line STRING",
    )
    out = validate_and_quarantine(movie_lines, rating_lines, scratch() + "/v")
    assert sorted(map(tuple, out["movies"].collect())) == [(7, 'A, "b" (1999)', "Drama")]
    assert sorted(map(tuple, out["ratings"].collect()), key=str) == sorted([(1, 7, 4.5, 100), (2, 7, None, 101)], key=str)
    assert sorted(map(tuple, out["quarantine"].collect())) == [
        ("movies", 2, "x8,Bad,War"), ("movies", 3, ""), ("ratings", 12, "1,7,9.0,100")
    ]
    assert out["checked"].count() == 6
