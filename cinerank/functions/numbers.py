"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_binary(x: Column | str, places: int = 1) -> Column:
    """Round a double to ``places`` decimals from its exact binary value, ties to even.

    This is the rounding users of Python's ``round`` expect: ``3.15`` is stored just
    below 3.15 and becomes 3.1, while ``2.75`` is an exact tie and becomes 2.8.
    Spark's ``round`` and ``bround`` work on the shortest decimal spelling instead
    (3.15 -> 3.2). ``format_number`` with a fixed pattern uses Java's DecimalFormat,
    which rounds the exact binary value half-even, so formatting and casting back
    gives the wanted double without leaving generated code.
    """
    x = F.col(x) if isinstance(x, str) else x
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", x, F.lit(pattern)).cast("double")
