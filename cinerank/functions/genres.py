"""Column expressions over the ``|``-delimited genre string of a catalogue row."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|"
# The catalogue's marker for a movie without genres.
NO_GENRES = "(no genres listed)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_genres(genres: Column | str, sep: str = SEPARATOR) -> Column:
    """Split at every separator, in order, keeping empty tokens (``'Comedy|'`` gives two)."""
    return F.split(_col(genres), re.escape(sep), -1)


def token_count(genres: Column | str, sep: str = SEPARATOR) -> Column:
    """Number of separators plus one (NULL for a NULL string)."""
    return F.size(split_genres(genres, sep))


def token_at(genres: Column | str, n: int, sep: str = SEPARATOR) -> Column:
    """The n-th token (1-based) as written; the empty string when there are fewer tokens."""
    return F.split_part(_col(genres), F.lit(sep), F.lit(n))


def is_blank_genre(genre: Column | str) -> Column:
    """True for NULL, empty and all-space names."""
    g = _col(genre)
    return g.isNull() | (F.trim(g) == "")


def usable_genres(genre_list: Column | str) -> Column:
    """A genre list without blanks, the no-genres marker and repeated names (first kept)."""
    lst = _col(genre_list)
    kept = F.filter(lst, lambda g: (F.trim(g) != "") & (g != NO_GENRES))
    return F.array_distinct(kept)
