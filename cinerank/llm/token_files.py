"""Token ids of a corpus as Parquet files that can be read in part.

Documents are stored in order, their ids as a list column with a dictionary; numbers are
delta-encoded. Row groups and pages are kept small and carry an index of doc_id, so a reader
that asks for some documents skips the pages of all others, and one that only asks for
lengths or places never touches the tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.config import fresh_folder
from cinerank.llm.arrays import blocks, span_hashes, word_spans
from cinerank.llm.token_counts import vocabulary_path

VOCABULARY = "word_bpe_49k.json"
#: How the files are laid out: row groups of 32 MB, pages of at most 64 KB or 1,000 rows.
LAYOUT = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(64 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
}
SLOTS, POOL_IDS = 1 << 20, 1 << 22

_LETTER = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])
_MARK = np.isin(np.arange(256), [ord(c) for c in ".,;:!?"])


class WordEncoder:
    """Token ids of texts under a vocabulary of the ``tokenizers`` library that drops white
    space, so a text's ids are those of its words. Words met before are looked up."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        """Empty the table of known words, which keeps its memory bounded."""
        self.known, self.places = np.zeros(SLOTS, np.uint64), np.zeros((SLOTS, 2), np.int32)
        self.pool, self.pooled = np.zeros(2 * POOL_IDS, np.int32), 0

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts given as UTF-8 bytes, and where each text's ids start."""
        starts, ends, _ = word_spans(data, offsets)
        # A mark after a letter is a token of its own: apart from its word, both are met again more often.
        marks = np.flatnonzero(_LETTER[data[:-1]] & _MARK[data[1:]]) + 1
        starts, ends = (np.sort(np.concatenate((x, marks)), kind="stable") for x in (starts, ends))
        first = np.searchsorted(starts, offsets)
        hashes = span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)
        if self.pooled > POOL_IDS:
            self.forget()
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        places = self.places[slots]
        missed = np.flatnonzero(self.known[slots] != hashes)
        if len(missed):
            _, which, back = np.unique(hashes[missed], return_index=True, return_inverse=True)
            new = missed[which]
            raw = data.tobytes()
            words = [raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            end = self.pooled + np.cumsum(sizes)
            if end[-1] > len(self.pool):
                self.pool = np.concatenate((self.pool, np.zeros(end[-1], np.int32)))
            self.pool[self.pooled : end[-1]] = [i for ids in found for i in ids]
            spans = np.stack((end - sizes, end), 1).astype(np.int32)
            self.pooled = int(end[-1])
            places[missed] = spans[back]
            self.known[slots[new]], self.places[slots[new]] = hashes[new], spans
        sizes = places[:, 1] - places[:, 0]
        before = np.append(0, np.cumsum(sizes, dtype=np.int64))
        ids = self.pool[np.repeat(places[:, 0] - before[:-1], sizes) + np.arange(before[-1])]
        return ids, before[first]


@lru_cache(1)
def encoder(path: str) -> WordEncoder:
    """One encoder per process, so known words serve later batches."""
    return WordEncoder(path)


def write_tokens(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = 2) -> None:
    """Write the ids of every whole text, each closed by ``end_id``, in ascending order of doc_id.

    A null text is empty and stored as its closing id; repeated rows are stored each, side
    by side; other columns are not read; an empty table gives files without rows. No
    special tokens are added. ``folder`` must not exist yet.
    """
    path = vocabulary or vocabulary_path(name=VOCABULARY)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column(1)):
                ids, at = encoder(path).encode(data, offsets)
                ids, at = np.insert(ids, at[1:], end_id), at + np.arange(len(at))
                sizes = np.diff(at)
                tokens = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32)))
                columns = [pa.array(np.full(end - row, part, np.int32)), pa.array(place + at[:-1]), pa.array(sizes), tokens]
                place += int(at[-1])
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], *columns], ["doc_id", "part", "place", "n_tokens", "tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Rows with one doc_id are told apart by their text, so a task that runs again gives the same order.
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"doc_id {id_type}, part int, place long, n_tokens long, tokens array<int>"
    ordered.mapInArrow(encoded, schema).write.options(**LAYOUT).parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and tokens of written documents.
    Filters on doc_id and the choice of columns decide how much of the files is read."""
    stored = spark.read.parquet(folder)
    ids = F.sum("n_tokens")
    # One row for each task that wrote a file.
    parts = stored.groupBy("part").agg(ids.alias("ids"))
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    parts = parts.select("part", before.alias("before"))
    return stored.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "tokens"
    )


def checksums(tokens: DataFrame) -> DataFrame:
    """The rows of ``read_tokens`` with ids_crc32, the checksum of the ids as little-endian
    32-bit numbers, in place of the ids."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids, at = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], [*batch.schema.names[:3], "ids_crc32"])

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(summed, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokens of every document and report what the files hold."""
    folder = fresh_folder(spark, "token_files")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), folder)
    return checksums(read_tokens(spark, folder))
