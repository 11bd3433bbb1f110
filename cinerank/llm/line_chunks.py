"""Removing passages that repeat across documents, by runs of lines.

From every line the shortest run that reaches a fixed number of words is taken, forwards
and backwards. Such a run depends on no line outside it, and those within a passage of
that many words cover all of it, so an equal passage is found whole wherever it stands.
Shorter passages are found by content-defined chunks: a rolling hash over the hashes of
neighbouring lines decides where a chunk starts. What occurs more than once in the corpus
stays where it occurs first and is removed elsewhere, after digests of its bytes have been
compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.config import fresh_folder
from cinerank.llm.arrays import blocks, mixed, span_hashes, word_spans

#: One line in so many starts a new chunk.
LINES_A_CHUNK = 4
#: Least words of a chunk of several lines, and of a single line or a run of lines from any line on.
LEAST_WORDS, LONG_LINE = 20, 50
FILTER_BUCKETS = 1 << 22


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Chunks and runs long enough to remove: text, start, end (without the last line break), hash."""
    if not len(data):
        return (*[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64))
    starts = np.unique(np.concatenate((offsets[:-1], np.flatnonzero(data == 0x0A) + 1)))
    starts = starts[starts < len(data)]
    text = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.append(starts[1:], len(data))
    bare = ends - (data[ends - 1] == 0x0A)
    codes = data.astype(np.uint64) + np.uint64(1)
    lines = span_hashes(codes, starts, bare)
    counts = np.diff(np.searchsorted(word_spans(data, offsets)[0], np.append(starts, len(data))))
    long = counts >= LONG_LINE
    cut = mixed(lines + np.roll(lines, 1) * np.uint64(3)) % np.uint64(LINES_A_CHUNK) == 0
    cut |= long | np.roll(long, 1)
    cut |= np.append(True, text[1:] != text[:-1])[: len(cut)]
    first = np.flatnonzero(cut)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    words = np.add.reduceat(counts, first) if len(first) else counts
    keep = (words >= LONG_LINE) | (words >= LEAST_WORDS) & (last > first)
    line, before = np.arange(len(starts)), np.append(0, np.cumsum(counts))
    run_end = np.searchsorted(before, before[:-1] + LONG_LINE) - 1
    run_start = np.searchsorted(before, before[1:] - LONG_LINE, side="right") - 1
    first = np.concatenate((first[keep], line, run_start))
    last = np.concatenate((last[keep], run_end, line))
    inside = (first >= 0) & (last < len(starts))
    first, last = first[inside], last[inside]
    same = text[first] == text[last]
    first, last = np.divmod(np.unique(first[same] * len(starts) + last[same]), len(starts))
    return text[first], starts[first], bare[last], span_hashes(codes, starts[first], bare[last])


def repeated_chunks(docs: DataFrame, folder: str) -> DataFrame:
    """Chunks to remove: doc_id, start and end in bytes."""
    spark = docs.sparkSession

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(chunks(data, offsets)[3].view(np.int64))], ["hash"])

    counts = docs.select("text").mapInArrow(hashed, "hash long").groupBy("hash").count()
    # A filter of fixed size lets only what may repeat leave its task.
    bucket = F.col("hash").bitwiseAND(FILTER_BUCKETS - 1).cast("int").alias("k")
    hits = np.zeros(FILTER_BUCKETS, bool)
    hits[counts.where("count > 1").select(bucket).distinct().toArrow()["k"].to_numpy()] = True
    bits = spark.sparkContext.broadcast(np.packbits(hits))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in blocks(batch.column(1)):
                text, start, end, hashes = chunks(data, offsets)
                at = (hashes & np.uint64(FILTER_BUCKETS - 1)).astype(np.int64)
                hit = np.flatnonzero(bits.value[at >> 3] >> (7 - (at & 7)) & 1)
                text, start, end, hashes = (x[hit] for x in (text, start, end, hashes))
                digests = [blake2b(data[a:b], digest_size=16).digest() for a, b in zip(start, end, strict=True)]
                columns = [hashes.view(np.int64), start - offsets[text], end - offsets[text]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + text)), *map(pa.array, columns), pa.array(digests, pa.binary())],
                    ["doc_id", "hash", "start", "end", "digest"],
                )

    schema = "doc_id long, hash long, start long, end long, digest binary"
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut_out, schema).write.parquet(f"{folder}/passages")
    passages = spark.read.parquet(f"{folder}/passages")
    first = F.min(F.struct("doc_id", "start", "end", "digest")).alias("first")
    firsts = passages.groupBy("hash").agg(first, F.count("*").alias("n")).where("n > 1").select("hash", "first")
    firsts.write.parquet(f"{folder}/firsts")
    again = passages.join(spark.read.parquet(f"{folder}/firsts"), "hash")
    # In a text that repeats itself, what overlaps the first occurrence belongs to it.
    later = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") >= F.col("first.end"))
    return again.where(later & (F.col("digest") == F.col("first.digest"))).select("doc_id", again["start"], again["end"])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages removed from ``text``, and ``removed_chars``.

    Every passage of whole lines with at least 50 words is removed, and of those of two lines
    or more with at least 20 words the ones that form a chunk. The occurrence with the smallest doc_id, and the earliest within it, stays. All
    columns and rows are kept; a null text stays null; a text that was repeated as a whole
    becomes empty. ``doc_id`` must be a whole number; rows repeated with it are treated as
    one document. A column named removed_chars is replaced.
    """
    folder = fresh_folder(docs.sparkSession, "line_chunks")
    docs = docs.drop("removed_chars")
    names, at = docs.columns, docs.columns.index("text")
    spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    cuts = repeated_chunks(docs, folder).distinct().groupBy("doc_id").agg(spans.alias("cuts")).toDF("cut_id", "cuts")

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column(at).to_pylist(), np.zeros(len(batch), np.int64)
            for i, spans in enumerate(batch.column(len(names)).to_pylist()):
                if spans and texts[i] is not None:
                    raw, kept, done = texts[i].encode(), [], 0
                    for span in spans:
                        kept.append(raw[done : span["start"]])
                        done = max(done, span["end"] + (raw[span["end"] : span["end"] + 1] == b"\n"))
                    left = b"".join([*kept, raw[done:]]).decode()
                    removed[i], texts[i] = len(texts[i]) - len(left), left
            columns = [*batch.columns[: len(names)], pa.array(removed)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, [*names, "removed_chars"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    # The columns go by number while they are joined, as they may have any names.
    numbered = docs.toDF(*(f"c{i}" for i in range(len(names))))
    joined = numbered.join(cuts, numbered[f"c{names.index('doc_id')}"] == cuts["cut_id"], "left").drop("cut_id")
    return joined.mapInArrow(shortened, f"{schema}, removed_chars long")


def line_chunks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that occurred before: doc_id, text, removed_chars."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
