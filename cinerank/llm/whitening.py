"""Whitening embeddings with covariances found by polarisation.

Cov(a, b) = (Var(a + b) - Var(a) - Var(b)) / 2, so sums of squares are all that has to be
gathered: one for every dimension and one for the sum of every two. Entries are turned into
whole numbers first and taken from the nearest whole number to their mean, so these sums are
exact and do not depend on the order of rows or tasks; a covariance is rounded once, at the
end. The eigenvectors of the covariance turn vectors into uncorrelated components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: An entry c becomes the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Differences from the mean up to this size have squares that 64-bit sums can hold.
SMALL = 1 << 22
#: Components with a smaller share of the largest variance are rounding noise.
LEAST_SHARE = 1e-11
ROWS = 4096


def whole_numbers(column: pa.Array, size: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and entries as whole numbers, some rows at a time and of one length each.
    Null vectors and those with a null or non-finite entry are left out."""
    column = column.cast(pa.large_list(pa.float64()))
    offsets = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)  # null entries become NaN
    bad = np.append(0, np.cumsum(~np.isfinite(values)))
    sizes = np.diff(offsets)
    whole = column.is_valid().to_numpy(zero_copy_only=False) & (bad[offsets[1:]] == bad[offsets[:-1]]) & (sizes > 0)
    for n in np.unique(sizes[whole]) if size is None else [size]:
        rows = np.flatnonzero(whole & (sizes == n))
        for some in np.array_split(rows, -(-len(rows) // ROWS)) if len(rows) else ():
            entries = values[offsets[some][:, None] + np.arange(n)]
            yield some, np.floor(SCALE * entries).astype(np.int64) + SHIFT


@dataclass
class Whitening:
    """n vectors with sums per dimension, and the components of their covariance."""

    n: int = 0
    sums: list[int] = field(default_factory=list)
    variances: np.ndarray = field(default_factory=lambda: np.zeros(0))
    vectors: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    explained: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def __post_init__(self):
        self.centre = np.array([round(s / self.n) for s in self.sums], np.int64)
        self.rest = [s - self.n * int(c) for s, c in zip(self.sums, self.centre, strict=True)]

    def whitened(self, numbers: np.ndarray) -> np.ndarray:
        centred = numbers - self.centre - np.array(self.rest) / self.n
        return centred @ self.vectors / np.sqrt(self.variances)

    def deviations(self, numbers: np.ndarray) -> list[int | None]:
        """Per vector the exact sum of (n * entry - sum) squared; None if it exceeds 64 bits."""
        near = exact(numbers - self.centre)
        squares, mixed = (near * near).sum(1).astype(object), (near.astype(object) @ np.array(self.rest, object))
        found = self.n**2 * squares - 2 * self.n * mixed + sum(r * r for r in self.rest)
        return [v if v < 2**63 else None for v in found]


def exact(near: np.ndarray) -> np.ndarray:
    """Numbers whose squares can be summed without overflow: 64 bits where that is enough."""
    return near if np.abs(near).max(initial=0) < SMALL else near.astype(object)


def summed(vectors: DataFrame, part, size: int | None = None) -> list:
    """Add up ``part(numbers)``, a dictionary from (i, j) to whole numbers, over all vectors.
    Every task sends one row for each key, and Spark adds them up."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, numbers in whole_numbers(batch.column(0), size):
                key, sums = part(numbers)
                totals[key] = totals.get(key, 0) + sums.astype(object)
        for key, sums in totals.items():
            columns = [pa.array(np.full(len(sums), key)), pa.array(np.arange(len(sums)))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([Decimal(int(s)) for s in sums], pa.decimal128(38, 0))], ["size", "place", "total"]
            )

    found = vectors.mapInArrow(added, "size long, place long, total decimal(38,0)")
    return found.groupBy("size", "place").agg(F.sum("total").alias("total")).orderBy("size", "place").collect()


def learn(vectors: DataFrame, components: int = 32) -> Whitening:
    """Fit on all vectors of a one-column table. What reaches the driver depends on the
    number of dimensions only."""
    found = summed(vectors, lambda x: (x.shape[1], np.append(x.sum(0), len(x))))
    counts = {r["size"]: int(r["total"]) for r in found if r["place"] == r["size"]}
    if not counts:
        return Whitening()
    size = max(counts, key=lambda s: (counts[s], s))
    n, sums = counts[size], [int(r["total"]) for r in found if r["size"] == size][:-1]
    centred = Whitening(n, sums)
    first, second = np.triu_indices(size)

    def squares(numbers: np.ndarray) -> tuple[int, np.ndarray]:
        near = exact(numbers - centred.centre)
        pairs = (near[:, i:] + near[:, i : i + 1] for i in range(size))
        return size, np.concatenate([(p * p).sum(0) for p in pairs])

    totals = [int(r["total"]) for r in summed(vectors, squares, size)]
    # n squared times the variance of every sum of two dimensions; with itself, a dimension counts four times.
    spread = {
        (i, j): n * t - (centred.rest[i] + centred.rest[j]) ** 2
        for i, j, t in zip(first.tolist(), second.tolist(), totals, strict=True)
    }
    covariance = np.zeros((size, size))
    for (i, j), both in spread.items():
        covariance[i, j] = covariance[j, i] = (4 * both - spread[i, i] - spread[j, j]) / (8 * n * n)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > LEAST_SHARE * max(variances.max(), 0)]
    return Whitening(n, sums, variances[order], directions[:, order], variances[order] / max(np.trace(covariance), 1e-300))


def whiten(table: DataFrame, model: Whitening, vector: str = "embedding", id_column: str = "vec_id") -> DataFrame:
    """Per usable vector: the id, deviation (squared distance from the mean, n squared times,
    in whole numbers; null beyond 64 bits) and whitened, one number per component.

    Vectors that are null, empty, or hold a null or non-finite entry are left out, as are
    those of another length than the commonest (the longer of two). Repeated rows are
    vectors of their own; other columns are not read. Components without variance are left
    out, so equal vectors have none, and an empty table gives no rows.
    """

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, numbers in whole_numbers(batch.column(1), len(model.sums)) if model.n else ():
                white = model.whitened(numbers)
                ends = np.arange(0, white.size + 1, white.shape[1], dtype=np.int32) if white.size else np.zeros(len(rows) + 1, np.int32)
                columns = [pa.array(model.deviations(numbers), pa.int64()), pa.ListArray.from_arrays(ends, white.ravel())]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns], [id_column, "deviation", "whitened"])

    id_type = table.schema[id_column].dataType.simpleString()
    return table.select(id_column, vector).mapInArrow(turned, f"`{id_column}` {id_type}, deviation long, whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry by which the covariance of all whitened vectors differs from the identity."""
    k = len(model.variances)
    if not k:
        return 0.0

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            for _, numbers in whole_numbers(batch.column(0), len(model.sums)):
                white = model.whitened(numbers)
                total += np.vstack((white.T @ white, white.sum(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    found = vectors.mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.array([r["total"] for r in found.orderBy("place").collect()]).reshape(k + 1, k) / model.n
    return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max())


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten every embedding: one row per vector and component, up to 32 components."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    model = learn(table.select("embedding"))
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    rows = whiten(table, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        *("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened"),
        F.get(shares, "place").alias("explained"),
        F.lit(identity_error(table.select("embedding"), model)).alias("identity_error"),
    )
