"""Row filters on parsed catalogue rows and per-genre entries.

Every filter is a plain ``where`` on a native expression, so Catalyst pushes it as
far down as it can (into the Parquet scan for stored columns, below the genre
explode for title and year predicates).
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.genres import NO_GENRES, split_genres
from cinerank.functions.patterns import matches


def year_from_condition(lo: int, year: str = "year") -> Column:
    """Inclusive lower bound; a missing year fails."""
    return F.col(year) >= F.lit(lo)


def year_to_condition(hi: int, year: str = "year", keep_missing: bool = True) -> Column:
    """Inclusive upper bound; a missing year passes unless ``keep_missing`` is off."""
    cond = F.col(year) <= F.lit(hi)
    return (cond | F.col(year).isNull()) if keep_missing else F.coalesce(cond, F.lit(False))


def year_from(df: DataFrame, lo: int, year: str = "year") -> DataFrame:
    return df.where(year_from_condition(lo, year))


def year_to(df: DataFrame, hi: int, year: str = "year", keep_missing: bool = True) -> DataFrame:
    return df.where(year_to_condition(hi, year, keep_missing))


def year_between(df: DataFrame, lo: int, hi: int, year: str = "year") -> DataFrame:
    """Inclusive range on both ends; a missing year fails."""
    return df.where(F.col(year).between(lo, hi))


def title_filter(df: DataFrame, pattern: str, mode: str = "search", title: str = "title") -> DataFrame:
    """Keep rows whose title matches ``pattern`` in a ``functions.patterns`` mode."""
    return df.where(matches(title, pattern, mode))


def genres_overlap(df: DataFrame, wanted: Iterable[str], genres: str = "genres") -> DataFrame:
    """Keep a row once if any token of its genre string equals a wanted name exactly."""
    wanted_arr = F.array(*[F.lit(g) for g in wanted])
    return df.where(F.coalesce(F.arrays_overlap(split_genres(genres), wanted_arr), F.lit(False)))


def genres_equal(df: DataFrame, wanted: Sequence[str], genres: str = "genres") -> DataFrame:
    """Keep a row only if its token list equals ``wanted`` (same names, same order)."""
    wanted_arr = F.array(*[F.lit(g) for g in wanted])
    return df.where(F.coalesce(split_genres(genres) == wanted_arr, F.lit(False)))


def genre_in(df: DataFrame, names: Iterable[str], genre: str = "genre") -> DataFrame:
    """Keep exploded rows whose genre is one of ``names`` exactly."""
    return df.where(F.col(genre).isin(list(names)))


def genre_regex(df: DataFrame, pattern: str, mode: str = "search", genre: str = "genre") -> DataFrame:
    """Keep exploded rows whose genre matches ``pattern`` in a ``functions.patterns`` mode."""
    return df.where(matches(genre, pattern, mode))


def optional_conditions(
    genres: Iterable[str] | None = None,
    year_from: int | None = None,
    year_to: int | None = None,
    title_regex: str | None = None,
    genre: str = "genre",
    year: str = "year",
    title: str = "title",
    title_mode: str = "search",
) -> list[Column]:
    """The supplied filters as Columns; NULL or empty ones, and ``year_to`` 0, are off."""
    conds: list[Column] = []
    if genres:
        conds.append(F.col(genre).isin(list(genres)))
    if year_from is not None:
        conds.append(F.col(year) >= F.lit(year_from))
    if year_to:
        conds.append(F.col(year) <= F.lit(year_to))
    if title_regex:
        conds.append(matches(title, title_regex, title_mode))
    return conds


def optional_filters(df: DataFrame, **params) -> DataFrame:
    """AND together the supplied filters (see :func:`optional_conditions`)."""
    for cond in optional_conditions(**params):
        df = df.where(cond)
    return df


def drop_incomplete(df: DataFrame, year: str = "year", genre: str = "genre") -> DataFrame:
    """Drop entries without a year, with a NULL or blank genre, or with the no-genres marker."""
    g = F.col(genre)
    return df.where(F.col(year).isNotNull() & g.isNotNull() & (F.trim(g) != "") & (g != NO_GENRES))


def clamped_year_bounds(
    year_from: int | None, year_to: int | None, current_year: int | None = None, floor: int = 1895
) -> tuple[int, int]:
    """Bounds ``(lo, hi)``: lo is at least ``floor``; a missing or inverted hi is the current year."""
    lo = floor if year_from is None or year_from < floor else year_from
    if current_year is None:
        current_year = datetime.date.today().year
    hi = current_year if year_to is None or year_to < lo else year_to
    return lo, hi


def year_range_clamped(
    df: DataFrame,
    year_from: int | None,
    year_to: int | None,
    current_year: int | None = None,
    year: str = "year",
) -> DataFrame:
    """Inclusive year filter with bounds from :func:`clamped_year_bounds`."""
    lo, hi = clamped_year_bounds(year_from, year_to, current_year)
    return year_between(df, lo, hi, year)
