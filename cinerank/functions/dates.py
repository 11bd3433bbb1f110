"""Calendar dates of log times, in UTC whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(seconds: str) -> Column:
    """The UTC date of a time in seconds since 1970."""
    return F.date_from_unix_date(F.floor(F.col(seconds) / 86400).cast("int"))
