"""Set operations, previews and record counts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate results by column name, keeping every duplicate."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (NULLs compare equal to NULLs)."""
    return df.distinct()


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any first ``n`` rows of a stage, for a look at the data."""
    return df.limit(n)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its name and its number of rows (repeats and all-NULL rows included)."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(name).alias("table_name"), "records"
        )
        for name, df in tables.items()
    ]
    return union_all(*counts)
