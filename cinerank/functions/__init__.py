"""Column expressions (Column in, Column out), all native Spark SQL functions."""

from cinerank.functions.genres import (
    NO_GENRES,
    SEPARATOR,
    is_blank_genre,
    split_genres,
    token_at,
    token_count,
    usable_genres,
)
from cinerank.functions.numbers import round_half_even_binary
from cinerank.functions.patterns import MATCH_MODES, matches, regex_for
from cinerank.functions.titles import MODES as TITLE_MODES
from cinerank.functions.titles import parse_title, with_parsed_title

__all__ = [
    "NO_GENRES",
    "SEPARATOR",
    "MATCH_MODES",
    "TITLE_MODES",
    "is_blank_genre",
    "matches",
    "parse_title",
    "regex_for",
    "round_half_even_binary",
    "split_genres",
    "token_at",
    "token_count",
    "usable_genres",
    "with_parsed_title",
]
