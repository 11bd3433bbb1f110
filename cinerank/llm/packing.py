"""Packing documents into training sequences of a fixed token length.

Linear grouping: the lengths of the larger pieces are rounded up to the largest of their
group, groups holding equally many pieces; the few sizes that remain are packed by a
linear program over configurations (which sizes share a sequence); the actual pieces
take the places of their group; then small pieces go where they fit best.

The plan is made from the histogram of piece lengths alone, which has at most
``capacity`` rows whatever the corpus holds: equal sequences are planned once, with a
multiplicity. Pieces are then numbered within their length and look up their place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.config import fresh_folder
from cinerank.llm.arrays import blocks
from cinerank.llm.byte_pairs import coder
from cinerank.llm.token_counts import vocabulary_path

PIECES = "piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, capacity: int, vocabulary: str, end_id: int) -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids, each closed by ``end_id``; of a
    longer document only the first piece may be shorter than ``capacity``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(vocabulary)
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column(1)):
                first, last, texts = bpe.encode(data, offsets)
                sizes = last - first
                before = np.append(0, np.cumsum(sizes))
                ids = bpe.pool[np.repeat(first - before[:-1], sizes) + np.arange(before[-1])].astype("<u4")
                at = before[texts]
                lengths = np.diff(at) + 1
                counts = -(-lengths // capacity)
                doc = np.repeat(np.arange(end - row), counts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
                head = lengths - (counts - 1) * capacity
                start = np.where(piece == 0, 0, head[doc] + (piece - 1) * capacity)
                length = np.where(piece == 0, head[doc], capacity)
                closes = start + length == lengths[doc]
                tail = np.array([end_id], "<u4").tobytes()
                sums = np.fromiter(
                    (
                        zlib.crc32(tail, zlib.crc32(ids[a:b])) if c else zlib.crc32(ids[a:b])
                        for a, b, c in zip(at[doc] + start, at[doc] + start + length - closes, closes, strict=True)
                    ),
                    np.int64,
                    len(doc),
                )
                columns = [batch.column(0).take(pa.array(row + doc)), pa.array(piece.astype(np.int32))]
                columns += [pa.array(c.astype(np.int64)) for c in (start, length, sums)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])
        bpe.forget()  # the worker process may live on and do other work

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, {PIECES}")


def fullest(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to take for the greatest value within the capacity."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        gains = best[room - sizes[fits]] + values[fits]
        k = int(np.argmax(gains))
        best[room], taken[room] = (gains[k], fits[k]) if gains[k] > best[room - 1] else (best[room - 1], -1)
    counts, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            counts[taken[room]] += 1
            room -= int(sizes[taken[room]])
    return counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and their multiplicities that together hold the demand of each size.

    Column generation: a configuration enters the program while it is worth more than
    one sequence at the current prices. The solution is rounded down, and the few items
    left over are packed by the fullest configuration they still allow.
    """
    basis = np.diag((capacity // sizes).astype(float))
    for _ in range(40 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        entering = fullest(sizes, np.maximum(prices, 0), capacity)
        if entering @ prices <= 1 + 1e-7:
            break
        amounts, direction = np.linalg.solve(basis, np.stack((demand, entering), 1)).T
        ratios = np.where(direction > 1e-9, np.maximum(amounts, 0) / np.maximum(direction, 1e-9), np.inf)
        basis[:, int(np.argmin(ratios))] = entering
    left, chosen = demand.copy(), []
    amounts = np.linalg.solve(basis, demand.astype(float))
    for k in np.argsort(-amounts):
        config = np.rint(basis[:, k]).astype(np.int64)
        times = min(int(amounts[k] + 1e-6), int((left[config > 0] // config[config > 0]).min()))
        if times > 0:
            chosen.append((config, times))
            left -= config * times
    while left.any():
        config, room = np.zeros(len(sizes), np.int64), capacity
        for k in np.argsort(-sizes):
            config[k] = min(left[k], room // sizes[k])
            room -= int(config[k] * sizes[k])
        times = int((left[config > 0] // config[config > 0]).min())
        chosen.append((config, times))
        left -= config * times
    return chosen


class Slots:
    """Sequences alike in their free room, by room: (multiplicity, contents) with contents
    a tuple of (length, rank of the first sequence's piece, pieces a sequence)."""

    def __init__(self, capacity: int):
        self.by_room: list[list[tuple[int, tuple]]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, times: int, contents: tuple) -> None:
        if times:
            self.by_room[room].append((times, contents))


def split(times: int, first: int, contents: tuple) -> tuple[tuple, tuple]:
    """Contents of the first ``first`` of ``times`` alike sequences, and of the others."""
    return contents, tuple((length, rank + first * each, each) for length, rank, each in contents)


def plan(histogram: dict[int, int], capacity: int) -> list[np.ndarray]:
    """The plan with the fewest sequences over some choices of what counts as a large piece."""
    return min((grouped_plan(histogram, capacity, small=n) for n in (2, 3, 4)), key=lambda p: p[3].max(initial=0))


def grouped_plan(histogram: dict[int, int], capacity: int, groups: int = 24, small: int = 3) -> list[np.ndarray]:
    """Places for all pieces, as columns length, first rank, pieces a sequence, sequence, offset.

    Pieces of a length are meant in rank order; a row holds from its first rank on, up to
    the next row of that length. Pieces over ``capacity / small`` tokens count as large.
    """
    slots = Slots(capacity)
    used = dict.fromkeys(histogram, 0)
    large = np.array(sorted((n for n in histogram if capacity // small < n < capacity), reverse=True), np.int64)
    if capacity in histogram:
        slots.add(0, histogram[capacity], ((capacity, 0, 1),))
    if len(large):
        counts = np.array([histogram[int(n)] for n in large], np.int64)
        ends = np.cumsum(counts)
        # Equal-cardinality groups over the pieces in order of falling length.
        bounds = np.unique(np.linspace(0, ends[-1], min(groups, len(large)) + 1).astype(np.int64))
        demand = np.diff(bounds)
        sizes = large[np.searchsorted(ends, bounds[:-1], side="right")]
        sizes, which = np.unique(sizes, return_inverse=True)
        demand = np.bincount(which, demand).astype(np.int64)
        sizes, demand = sizes[::-1], demand[::-1]
        taken = np.cumsum(demand) - demand
        for config, times in configurations(sizes, demand, capacity):
            places = [taken[k] + i * times for k in np.flatnonzero(config) for i in range(config[k])]
            taken += config * times
            # Actual lengths: runs of sequences whose pieces have the same lengths throughout.
            breaks = {0, times}
            for p in places:
                inner = ends[np.searchsorted(ends, p, side="right") : np.searchsorted(ends, p + times)]
                breaks |= set((inner - p).tolist())
            breaks = sorted(b for b in breaks if 0 <= b <= times)
            for a, b in zip(breaks, breaks[1:], strict=False):
                contents = []
                for p in places:
                    k = int(np.searchsorted(ends, p + a, side="right"))
                    contents.append((int(large[k]), int(p + a - ends[k] + counts[k]), 1))
                slots.add(capacity - sum(c[0] for c in contents), b - a, tuple(contents))
    for length in sorted((n for n in histogram if n <= capacity // small), reverse=True):
        left = histogram[length]
        room = length
        while left:
            while room <= capacity and not slots.by_room[room]:
                room += 1
            if room > capacity:
                slots.add(capacity, -(-left // (capacity // length)), ())
                room = capacity
            times, contents = slots.by_room[room].pop()
            each = min(room // length, left)
            full = min(times, left // each)
            filled, rest = split(times, full, contents)
            slots.add(room - each * length, full, (*filled, (length, used[length], each)))
            slots.add(room, times - full, rest)
            used[length] += full * each
            left -= full * each
    rows, sequence = [], 0
    for room in slots.by_room:
        for times, contents in room:
            offset = 0
            for length, rank, each in contents:
                rows.append((length, rank, each, sequence, offset))
                offset += length * each
            sequence += times
    columns = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return list(columns.T)


def pack(docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. A
    null text is empty and packs as its closing id; repeated rows are packed each on
    their own; other columns are not read; an empty table gives no rows. Pieces are
    written once to the work folder, so tokens are encoded a single time.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "packing")
    cut_pieces(docs, capacity, vocabulary or vocabulary_path(), end_id).write.parquet(folder)
    # A length that most pieces share is numbered in many parts; their sizes give each part's first rank.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = spark.read.parquet(folder).withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = pieces.groupBy("length", "part").count()
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    firsts = sizes.select("length", "part", before.alias("first"))
    place = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("place", place).join(firsts, ["length", "part"])
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = ranked.select(*columns, (F.col("first") + F.col("place")).alias("rank"))
    return assign(ranked, plan(histogram, capacity))


def assign(ranked: DataFrame, places: list[np.ndarray]) -> DataFrame:
    """Replace ``rank`` (within the length) by sequence_id and offset, as planned."""
    lengths, ranks, each, sequences, offsets = places
    keys = lengths << 48 | ranks

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, length << 48 | rank, side="right") - 1
            nth = rank - ranks[at]
            found = [sequences[at] + nth // each[at], offsets[at] + nth % each[at] * length]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *map(pa.array, found)], [*batch.schema.names[:-1], "sequence_id", "offset"]
            )

    id_type = ranked.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(looked_up, f"doc_id {id_type}, {PIECES}, sequence_id long, offset long")


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into as few sequences of 2,048 tokens as the method finds."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"))
