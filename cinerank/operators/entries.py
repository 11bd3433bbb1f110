"""Turn catalogue rows into per-genre entries.

A catalogue row carries one raw title and one ``|``-delimited genre string. Most
questions are asked per genre, so rows are exploded into entries
``(movieId, title, year, genre)``. Filters on the genre list run on the array
*before* the explode, so unwanted tokens never become rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.genres import split_genres, usable_genres
from cinerank.functions.titles import parse_title


def explode_genres(
    df: DataFrame,
    genres: str = "genres",
    out: str = "genre",
    keep_null_list: bool = False,
) -> DataFrame:
    """One row per row and per ``|``-token as written (repeats and empty tokens kept).

    A NULL genre string gives no row, or one row with a NULL genre when
    ``keep_null_list`` is set.
    """
    tokens = split_genres(genres)
    exploded = F.explode_outer(tokens) if keep_null_list else F.explode(tokens)
    cols = [c for c in df.columns if c != genres]
    return df.select(*cols, exploded.alias(out))


def genre_entries(
    movies: DataFrame,
    title_mode: str = "span",
    usable_only: bool = True,
    dated_only: bool = True,
    wanted_genres: Iterable[str] | None = None,
    distinct: bool = True,
) -> DataFrame:
    """Entries ``(movieId, title, year, genre)`` of a catalogue.

    * ``title_mode``: how the year is taken out of the raw title (see ``functions.titles``).
    * ``usable_only``: drop blank tokens and the no-genres marker, and count a name
      repeated within one list once.
    * ``dated_only``: drop titles without a year.
    * ``wanted_genres``: keep only these exact names (applied to the list before exploding).
    * ``distinct``: identical entries (e.g. from repeated catalogue rows) count once.
    """
    title, year = parse_title(F.col("title"), title_mode)
    parsed = movies.select("movieId", title.alias("title"), year.alias("year"), "genres")
    if dated_only:
        parsed = parsed.where(F.col("year").isNotNull())
    tokens = split_genres("genres")
    if usable_only:
        tokens = usable_genres(tokens)
    if wanted_genres is not None:
        wanted = F.array(*[F.lit(g) for g in wanted_genres])
        tokens = F.filter(tokens, lambda g: F.array_contains(wanted, g))
    entries = parsed.select("movieId", "title", "year", F.explode(tokens).alias("genre"))
    return entries.distinct() if distinct else entries
