"""Column expressions on small hand-made rows (made up for the tests), including odd ones."""

from __future__ import annotations

import pytest

from cinerank.functions import genres, numbers, patterns, titles

# Every title shape the parsers must handle, with the (title, year) each mode gives.
TITLE_CASES = {
    "Heat (1995)": {
        "strip_all": ("Heat", 1995), "suffix": ("Heat", 1995), "strict": ("Heat", 1995),
        "span": ("Heat", 1995), "last": ("Heat", 1995), "truncate": ("Heat", 1995),
    },
    "Heat": {
        "strip_all": ("Heat", None), "suffix": ("Heat", None), "strict": (None, None),
        "span": ("Heat", None), "last": ("Heat", None), "truncate": ("", None),
    },
    "Heat (1995) ": {
        "strip_all": ("Heat (1995) ", None), "suffix": ("Heat (1995) ", None), "strict": (None, None),
        "span": ("Heat", 1995), "last": ("Heat", 1995), "truncate": ("Heat", 1995),
    },
    "Heat(1995)": {
        "strip_all": ("Heat", 1995), "suffix": ("Heat", 1995), "strict": (None, None),
        "span": ("Heat", 1995), "last": ("Heat", 1995), "truncate": ("", None),
    },
    "Heat (2006-2007)": {
        "strip_all": ("Heat (2006-2007)", None), "suffix": ("Heat (2006-2007)", None), "strict": (None, None),
        "span": ("Heat", 2007), "last": ("Heat (2006-2007)", None), "truncate": ("", None),
    },
    "Heat (1950) II (1995)": {
        "strip_all": ("Heat  II", 1995), "suffix": ("Heat (1950) II", 1995),
        "strict": ("Heat (1950) II", 1995), "span": ("Heat (1950) II", 1995),
        "last": ("Heat (1950) II", 1995), "truncate": ("Heat (1950) II", 1995),
    },
    "Heat (1995) uncut": {
        "strip_all": ("Heat (1995) uncut", None), "suffix": ("Heat (1995) uncut", None), "strict": (None, None),
        "span": ("Heat (1995) uncut", None), "last": ("Heat  uncut", 1995), "truncate": ("Heat", 1995),
    },
    '"Heat" II (1995)': {
        "strip_all": ('"Heat" II', 1995), "suffix": ('"Heat" II', 1995), "strict": ('"Heat" II', 1995),
        "span": ('"Heat" II', 1995), "last": ("Heat II", 1995), "truncate": ('"Heat" II', 1995),
    },
}


@pytest.mark.parametrize("mode", titles.MODES)
def test_title_modes_matrix(spark, mode):
    df = spark.createDataFrame([(t,) for t in TITLE_CASES] + [(None,)], "title STRING")
    title, year = titles.parse_title("title", mode)
    got = {r[0]: (r[1], r[2]) for r in df.select("title", title, year).collect()}
    for raw, expected in TITLE_CASES.items():
        assert got[raw] == expected[mode], (mode, raw)
    assert got[None] == (None, None)


def test_unknown_title_mode_is_refused():
    with pytest.raises(ValueError):
        titles.parse_title("title", "fuzzy")


def test_rounding_on_the_binary_value(spark):
    df = spark.createDataFrame([(3.15,), (3.25,), (4.45,), (2.75,), (3.0,), (4.96,), (None,)], "x DOUBLE")
    got = [r[0] for r in df.select(numbers.round_half_even_binary("x")).collect()]
    assert got == [3.1, 3.2, 4.5, 2.8, 3.0, 5.0, None]


def test_genre_splitting_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("Comedy|",), ("Drama",), (None,), ("a||b",)], "g STRING")
    got = df.select(
        genres.split_genres("g"), genres.token_count("g"), genres.token_at("g", 2)
    ).collect()
    assert [tuple(r) for r in got] == [
        (["Comedy", ""], 2, ""),
        (["Drama"], 1, ""),
        (None, None, None),
        (["a", "", "b"], 3, ""),
    ]


def test_usable_genres(spark):
    df = spark.createDataFrame([("Drama| |Drama|(no genres listed)|| Comedy|",)], "g STRING")
    got = df.select(genres.usable_genres(genres.split_genres("g"))).first()[0]
    assert got == ["Drama", " Comedy"]


@pytest.mark.parametrize(
    "mode,pattern,subject,expected",
    [
        ("search", "Fire [A-Z]", "Big Fire Moon", True),
        ("search", "moon", "Big Fire Moon", False),
        ("search_nocase", "ле", "ЛЕТО", True),
        ("search_nocase", "LÁ", "lámpa", True),
        ("prefix", "Ka|Lo", "Kalo", True),
        ("prefix", "Ka|Lo", "Big Lo", False),
        ("leading_word", "Ka|Night", "Kalo", False),
        ("leading_word", "Ka|Night", "Ka Lo", True),
        ("leading_word", "Night", "Nightё", False),
        ("leading_word", "Night", "Night-Blue", True),
    ],
)
def test_match_modes(spark, mode, pattern, subject, expected):
    df = spark.createDataFrame([(subject,), (None,)], "s STRING")
    got = [r[0] for r in df.select(patterns.matches("s", pattern, mode)).collect()]
    assert got == [expected, False]


def test_decomposed_accent_is_different_text(spark):
    decomposed = "Cafe\u0301"  # e followed by a combining acute accent
    composed = "Caf\u00e9"
    df = spark.createDataFrame([(decomposed,), (composed,)], "s STRING")
    got = [r[0] for r in df.select(patterns.matches("s", "CAF\u00c9", "search_nocase")).collect()]
    assert got == [False, True]


def test_sql_title_functions_from_sql_and_dataframes(spark):
    from pyspark.sql import functions as F

    from cinerank.plans.sql_query import register_title_functions

    register_title_functions(spark)
    df = spark.createDataFrame([('"Heat" (1995) uncut (1995)',), ("Plain",), (None,)], "raw STRING")
    via_df = df.select(F.call_function("get_title", "raw"), F.call_function("get_year", "raw")).collect()
    df.createOrReplaceTempView("raw_titles")
    via_sql = spark.sql("SELECT get_title(raw), get_year(raw) FROM raw_titles").collect()
    assert [tuple(r) for r in via_df] == [tuple(r) for r in via_sql] == [
        ("Heat  uncut", 1995),
        ("Plain", None),
        (None, None),
    ]
