"""Split a raw catalogue title such as ``Heat (1995)`` into a clean title and a year.

The catalogue keeps the release year inside the title. How forgiving the split is
differs between consumers, so each rule is a named mode:

=============  ===============================================================
mode           rule
=============  ===============================================================
``span``       a final ``(YYYY)`` or ``(YYYY-YYYY)`` followed only by spaces; the
               year is the last four digits, the title the trimmed text before it.
               Other titles keep their text and get no year. (default)
``strip_all``  a final ``(YYYY)`` with text before it and nothing after; then every
               ``(YYYY)`` anywhere is deleted and the result trimmed.
``suffix``     as ``strip_all`` but only that final ``(YYYY)`` is deleted.
``strict``     the title must end in a space and ``(YYYY)`` with text before; the
               title is the text before the space, untrimmed; otherwise both null.
``last``       the last ``(YYYY)`` anywhere is the year; every copy of it and every
               double quote are deleted, then the title is trimmed.
``truncate``   cut at the last space-led ``(YYYY)`` that has text before it; text
               after it is dropped; without one the title is empty and year null.
=============  ===============================================================

Every mode is plain ``regexp_extract``/``regexp_replace``/``replace``/``trim``, so the
parsing runs inside whole-stage generated code, never in Python. Trimming removes
spaces only, and all patterns are Java regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Group 1: the text before the year suffix, group 2: the (end) year.
SPAN_PATTERN = r"^(.*)\((?:\d{4}-)?(\d{4})\) *\z"
# A final "(YYYY)" with at least one character before it and nothing after.
FINAL_YEAR_PATTERN = r"^(.+)\((\d{4})\)\z"
# As above, with a space required before the parenthesis.
STRICT_PATTERN = r"^(.+) \((\d{4})\)\z"
# The last "(YYYY)" anywhere (greedy prefix).
LAST_YEAR_PATTERN = r"^.*\((\d{4})\)"
# The last space-led "(YYYY)" with text before it; the rest of the title is dropped.
TRUNCATE_PATTERN = r"^(.+) \((\d{4})\)"

MODES = ("span", "strip_all", "suffix", "strict", "last", "truncate")


def _year(digits: Column) -> Column:
    """Four captured digits as INT; the empty string of a failed match as NULL."""
    return F.when(digits != "", digits.cast("int"))


def parse_title(raw: Column | str, mode: str = "span") -> tuple[Column, Column]:
    """Return ``(title, year)`` Column expressions for one of the :data:`MODES`."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    # (?s) lets "." cross line breaks, so a title with an embedded newline is still one string.
    if mode == "span":
        digits = F.regexp_extract(raw, "(?s)" + SPAN_PATTERN, 2)
        title = F.when(digits != "", F.trim(F.regexp_extract(raw, "(?s)" + SPAN_PATTERN, 1))).otherwise(raw)
        return title, _year(digits)
    if mode in ("strip_all", "suffix"):
        digits = F.regexp_extract(raw, "(?s)" + FINAL_YEAR_PATTERN, 2)
        if mode == "strip_all":
            stripped = F.regexp_replace(raw, r"\(\d{4}\)", "")
        else:
            stripped = F.regexp_extract(raw, "(?s)" + FINAL_YEAR_PATTERN, 1)
        title = F.when(digits != "", F.trim(stripped)).otherwise(raw)
        return title, _year(digits)
    if mode == "strict":
        digits = F.regexp_extract(raw, "(?s)" + STRICT_PATTERN, 2)
        title = F.when(digits != "", F.regexp_extract(raw, "(?s)" + STRICT_PATTERN, 1))
        return title, _year(digits)
    if mode == "last":
        digits = F.regexp_extract(raw, "(?s)" + LAST_YEAR_PATTERN, 1)
        without_year = F.when(
            digits != "", F.replace(raw, F.concat(F.lit("("), digits, F.lit(")")), F.lit(""))
        ).otherwise(raw)
        title = F.trim(F.replace(without_year, F.lit('"'), F.lit("")))
        return title, _year(digits)
    if mode == "truncate":
        title = F.regexp_extract(raw, "(?s)" + TRUNCATE_PATTERN, 1)
        digits = F.regexp_extract(raw, "(?s)" + TRUNCATE_PATTERN, 2)
        return title, _year(digits)
    raise ValueError(f"unknown title mode {mode!r}; expected one of {MODES}")


def with_parsed_title(df, mode: str = "span", raw: str = "title", title: str = "title", year: str = "year"):
    """Add (or replace) ``title`` and ``year`` columns parsed from ``raw``."""
    title_col, year_col = parse_title(F.col(raw), mode)
    return df.withColumns({title: title_col, year: year_col})
