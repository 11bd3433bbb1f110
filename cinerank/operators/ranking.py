"""Ranking, ordering and top-k operators.

Two numbering strategies:

* **Bounded** (a top N with N up to ``WINDOW_LIMIT_MAX``): ``row_number`` over a window
  filtered by ``rn <= N``. Spark plans this as a ``WindowGroupLimit`` on both sides
  of the shuffle, so each map task forwards at most N rows per group and a hot
  group never lands whole in one task.
* **Unbounded** (number every row): a window partitioned by the group would put a
  hot group (one genre can hold a third of all entries) in a single task. Instead
  rows are range-partitioned on ``(group, order)`` so a large group spans many
  balanced partitions; each partition numbers its rows locally, and a small table
  of per-partition group counts, turned into running offsets, lifts the local
  numbers to global ones. The tagged rows are checkpointed to the shared
  checkpoint folder, so both passes see identical rows even if executors are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.config import ensure_checkpoint_dir

# Spark applies the group limit before the shuffle for N up to this many rows; the
# session's spark.sql.optimizer.windowGroupLimitThreshold overrides it.
WINDOW_LIMIT_MAX = 1000


def check_limit(n: int | None) -> int | None:
    """Normalise a top-N parameter: NULL or 0 mean no limit, negative is an error."""
    if n is None or n == 0:
        return None
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    return n


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    out: str = "rn",
) -> DataFrame:
    """Number every row 1, 2, ... in ``order`` within each ``group`` (all rows if none).

    Skew-safe and fully distributed; ``order`` should be total so numbers are stable.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    group_cols = [F.col(g) for g in group]
    keys = [*group_cols, *order]
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    # Range partitions are contiguous slices of the (group, order) sequence.
    tagged = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    gkey = list(group) if group else []
    stats = tagged.groupBy("_part", *gkey).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")
    )
    # Rows of the same group in earlier partitions come first.
    w = Window.partitionBy(*gkey).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        F.col("_part").alias("_in"),
        *(F.col(g).alias(f"_of_{i}") for i, g in enumerate(gkey)),
        "_first",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"),
    )
    # A group may be NULL, so groups are compared null-safely.
    same = F.col("_part") == F.col("_in")
    for i, g in enumerate(gkey):
        same &= tagged[g].eqNullSafe(F.col(f"_of_{i}"))
    joined = tagged.join(offsets, same).drop("_in", *(f"_of_{i}" for i in range(len(gkey))))
    numbered = joined.withColumn(out, F.col("_before") + F.col("_idx") - F.col("_first") + 1)
    return numbered.drop("_part", "_idx", "_first", "_before")


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    out: str = "rank",
    limit: int | None = None,
) -> DataFrame:
    """Number rows within each group in ``order``; keep ranks up to ``limit`` if given.

    Ties at the cut are broken by the order, never extended. The rank is an INT.
    """
    limit = check_limit(limit)
    threshold = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", str(WINDOW_LIMIT_MAX)))
    if limit is not None and limit <= threshold:
        w = Window.partitionBy(*group).orderBy(*order)
        return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= limit)
    numbered = number_rows(df, order, group, out).withColumn(out, F.col(out).cast("int"))
    if limit is not None:
        numbered = numbered.where(F.col(out) <= limit)
    return numbered


def global_positions(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Number every row 1, 2, ... in one total order across the whole DataFrame (BIGINT)."""
    return number_rows(df, order, (), out)


def top_k(df: DataFrame, order: Sequence[Column], k: int, out: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position 1..k.

    Planned as ``TakeOrderedAndProject``: every task keeps its own best k, so only
    k rows per task reach the final merge.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    best = df.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return best.withColumn(out, F.row_number().over(Window.orderBy(*order)))


def sort_by_request(
    ranked: DataFrame,
    requested: Sequence[str],
    genre: str = "genre",
    position: str = "position",
) -> DataFrame:
    """Attach the request position of each genre; a genre requested twice repeats its rows.

    The request list is a job parameter, so its table is small by construction and
    is broadcast.
    """
    spark = ranked.sparkSession
    req = spark.createDataFrame(
        [(i + 1, g) for i, g in enumerate(requested)], f"{position} INT, {genre} STRING"
    )
    return ranked.join(F.broadcast(req), genre)


def collect_ranked(
    df: DataFrame,
    group: str,
    fields: Sequence[str],
    descending: bool = False,
    out: str = "movies",
) -> DataFrame:
    """One row per group with its rows as a sorted array of ``struct(fields)``.

    The array is ordered by the struct fields in turn (NULLs first when ascending).
    An array is held by one task, so callers limit the rows per group first when
    groups can be large.
    """
    entries = F.collect_list(F.struct(*[F.col(f) for f in fields]))
    return df.groupBy(group).agg(F.sort_array(entries, asc=not descending).alias(out))


def top_n_nested(
    df: DataFrame,
    n: int | None,
    group: str = "genre",
    fields: Sequence[str] = ("rating", "year", "title"),
    out_fields: Sequence[str] = ("title", "year", "rating"),
    out: str = "movies",
) -> DataFrame:
    """One ranked list per group: the first ``n`` rows by ``fields`` all descending.

    ``n`` below 1 (or NULL) keeps the whole list. The limit runs before collecting, so
    for a bounded ``n`` each list holds at most n entries.
    """
    order = [F.col(f).desc() for f in fields]
    limit = n if n is not None and n >= 1 else None
    kept = rank_within(df, [group], order, "_rn", limit) if limit else df
    lists = collect_ranked(kept, group, fields, descending=True, out="_sorted")
    reordered = F.transform(
        "_sorted", lambda s: F.struct(*[s[f].alias(f) for f in out_fields])
    )
    return lists.select(group, reordered.alias(out))
