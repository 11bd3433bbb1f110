"""Language-model scores from a probabilistic suffix tree.

A text is the sequence of its words and one end mark; the tree predicts it byte by byte.
Contexts of up to ``DEPTH`` bytes are candidates if they occur often enough. How often grows
more slowly than the corpus, so more text gives a larger tree, which still fits in memory.
A context is kept if its next-byte distribution diverges from that of its suffix. Scoring walks the tree as
an automaton, so each byte is predicted by the longest kept suffix of what stands before.

Beside it stands a baseline of single words with add-one smoothing. Words above a minimum
share (again a bounded number) are looked up where texts are read; all others by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.config import fresh_folder
from cinerank.llm.arrays import LOWER, blocks, key_counts, word_spans, words

DEPTH = 6
#: A context must occur CONTEXT_FACTOR * n ** CONTEXT_POWER times in n bytes: 1,000 times in 100 MB, 18,000 in 5 GB.
CONTEXT_FACTOR, CONTEXT_POWER = 1e-3, 0.75
#: Least share of all words for a word looked up in place.
WORD_SHARE = 2.0**-22
#: Least divergence from the suffix (nats a symbol), and weight of the suffix in smoothing.
DIVERGENCE = 0.002
SUFFIX_WEIGHT = 8.0
END = 0x0A


def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as symbols: lower-cased words, each closed by a blank, then an end mark; and where texts start."""
    starts, ends, first = word_spans(data, offsets)
    sizes = ends - starts
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.append(0, np.cumsum(sizes + 1))
    out = np.full(at[-1] + len(first) - 1, 0x20, np.uint8)
    source = np.arange(sizes.sum()) + np.repeat(starts - np.append(0, np.cumsum(sizes))[:-1], sizes)
    out[source + np.repeat(at[:-1] + text - starts, sizes)] = np.maximum(LOWER[data[source]], 1)
    text_ends = at[first[1:]] + np.arange(len(first) - 1)
    out[text_ends] = END
    return out, np.append(0, text_ends + 1)


def grams(stream: np.ndarray) -> np.ndarray:
    """Each symbol with the up to ``DEPTH`` before it as one number, the symbol in the lowest
    byte; contexts reach back to the last end mark, itself included."""
    padded = np.concatenate((np.full(DEPTH, END, np.uint8), stream))
    codes = stream.astype(np.int64)
    alive = np.ones(len(stream), bool)
    for back in range(1, DEPTH + 1):
        before = padded[DEPTH - back : len(padded) - back]
        codes |= np.where(alive, before, 0).astype(np.int64) << 8 * back
        alive &= before != END
    return codes


def counted(docs: DataFrame, of: str) -> DataFrame:
    """Counts over all texts (key, n) of word hashes (``of`` "words") or of ``grams``."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                yield words(data, offsets)[0].view(np.int64) if of == "words" else grams(symbols(data, offsets)[0])

    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, n in key_counts(keys(batches)):
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n.astype(np.int64))], ["key", "n"])

    return docs.select("text").mapInArrow(batched, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def frequent_contexts(counts: DataFrame) -> pa.Table:
    """Next-symbol counts (depth, gram, n) of all contexts that occur often enough."""
    depth = F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("depth")
    cut = F.expr("key & (shiftleft(1L, 8 * (depth + 1)) - 1)").alias("gram")
    by_depth = counts.select("n", "key", depth).where("depth = 0 or shiftright(key, 8 * depth) > 0")
    nexts = by_depth.groupBy("depth", cut).agg(F.sum("n").alias("n"))
    context = F.shiftright("gram", 8).alias("context")
    total = counts.agg((F.pow(F.sum("n"), F.lit(CONTEXT_POWER)) * CONTEXT_FACTOR).alias("least"))
    frequent = nexts.groupBy("depth", context).agg(F.sum("n").alias("all")).join(F.broadcast(total), F.expr("all >= least"))
    nexts = nexts.withColumn("context", F.shiftright("gram", 8))
    return nexts.join(frequent.select("depth", "context"), ["depth", "context"]).select("depth", "gram", "n").toArrow()


class SuffixTree:
    """The tree as an automaton: for every kept context and symbol the log10 probability and the next context."""

    def __init__(self, table: pa.Table):
        depth, gram, n = (table[c].to_numpy().astype(np.int64) for c in ("depth", "gram", "n"))
        seen = np.unique(gram[depth == 0])
        self.column = np.full(256, len(seen), np.int32)  # one column for all symbols never seen
        self.column[seen] = np.arange(len(seen))
        width = len(seen) + 1
        # The bytes of a context are never 0, so its number also tells its length.
        contexts = np.unique(np.append(gram >> 8, [0, END]))
        counts = np.zeros((len(contexts), width))
        np.add.at(counts, (np.searchsorted(contexts, gram >> 8), self.column[gram & 255]), n)
        lengths = sum((contexts >> 8 * i > 0).astype(np.int64) for i in range(DEPTH))
        suffix = np.searchsorted(contexts, contexts & (1 << 8 * np.maximum(lengths - 1, 0)) - 1)
        chances = np.empty_like(counts)
        chances[0] = (counts[0] + 1) / (counts[0].sum() + 256)
        keep = (lengths == 0) | (contexts == END)
        for size in range(1, DEPTH + 1):
            at = np.flatnonzero(lengths == size)
            known, total = chances[suffix[at]], counts[at].sum(1, keepdims=True)
            chances[at] = (counts[at] + SUFFIX_WEIGHT * known) / (total + SUFFIX_WEIGHT)
            keep[at] |= (chances[at] * np.log(chances[at] / known)).sum(1) > DIVERGENCE
        for size in range(DEPTH, 0, -1):  # a kept context needs its suffix, and the context it is entered from
            at = np.flatnonzero(keep & (lengths == size))
            keep[suffix[at]] = True
            keep[np.searchsorted(contexts, contexts[at] >> 8)] = True
        self.contexts = contexts[keep]
        self.logs = np.log10(chances[keep]).astype(np.float32)
        self.next = np.zeros((len(self.contexts), width), np.int32)
        for x in seen.tolist():
            following = self.contexts << 8 | x if x != END else np.full(len(self.contexts), END)
            state = np.zeros(len(self.contexts), np.int64)
            for size in range(1, DEPTH + 1):
                cut = following & (1 << 8 * size) - 1
                at = np.minimum(np.searchsorted(self.contexts, cut), len(self.contexts) - 1)
                state = np.where((self.contexts[at] == cut) & (cut >> 8 * (size - 1) > 0), at, state)
            self.next[:, self.column[x]] = state
        self.start = int(np.searchsorted(self.contexts, END))

    def score(self, stream: np.ndarray, starts: np.ndarray, lane: int = 1024) -> np.ndarray:
        """log10 probability of each text. The stream is walked in many lanes at once; a lane
        starts ``DEPTH`` symbols early, after which its context no longer depends on the start."""
        lanes = -(-len(stream) // lane)
        padded = np.full(DEPTH + lanes * lane, END, np.uint8)
        padded[DEPTH : DEPTH + len(stream)] = stream
        columns = self.column[padded]
        width, following, logs = self.next.shape[1], self.next.ravel(), self.logs.ravel()
        state = np.zeros(lanes, np.int64)
        found = np.empty((lane, lanes), np.float32)
        for step in range(-DEPTH, lane):
            at = state * width + columns[DEPTH + step :: lane][:lanes]
            if step >= 0:
                found[step] = logs[at]
            state = following[at]
        return np.add.reduceat(found.T.ravel()[: len(stream)], starts[:-1], dtype=np.float64)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every whole text with a model learned from the documents where ``training`` holds.

    Returns doc_id, held_out (not in training), n_tokens (words and one end mark), n_known
    (those met in training), train_tokens, base_score (log10 probability under single
    words with add-one smoothing) and score (under the tree). A null text is empty: its
    only token is the end. Repeated rows are scored each on their own; other columns are
    not read; without training documents all counts are 0 and bytes are equally likely.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "suffix_tree")
    docs = docs.select("doc_id", (~F.coalesce(training, F.lit(False))).alias("held_out"), "text")
    train = docs.where("not held_out")
    counted(train, "words").write.parquet(f"{folder}/words")
    vocabulary = spark.read.parquet(f"{folder}/words")
    n_train = train.count()
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = tokens + n_train, distinct + (n_train > 0)
    frequent = vocabulary.where(F.col("n") >= tokens * WORD_SHARE).orderBy("key").toArrow()
    tree = SuffixTree(frequent_contexts(counted(train, "grams")))
    model = spark.sparkContext.broadcast((frequent["key"].to_numpy(), frequent["n"].to_numpy(), tree))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, tree = model.value
        row_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column(2)):
                hashes, first = words(data, offsets)
                hashes = hashes.view(np.int64)
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                found = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                logs = np.where(found, np.log10(counts[at] + 1.0), 0) if len(known) else np.zeros(len(hashes))
                total = lambda values, cuts=first: np.diff(np.append(0, np.cumsum(values))[cuts])
                rest = pa.ListArray.from_arrays(np.append(0, np.cumsum(~found))[first].astype(np.int32), hashes[~found])
                out = [np.arange(row_id, row_id + end - row), np.diff(first) + 1, total(found) + (n_train > 0)]
                out += [total(logs) + np.log10(n_train + 1.0), tree.score(*symbols(data, offsets))]
                row_id += end - row
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], batch.column(1)[row:end], *map(pa.array, out), rest],
                    ["doc_id", "held_out", "row", "n_tokens", "n_known", "base", "score", "rest"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, held_out boolean, row long, n_tokens long, n_known long, base double, score double"
    docs.mapInArrow(scored, f"{schema}, rest array<long>").write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    rare = scores.select("row", F.explode("rest").alias("key")).join(vocabulary, "key")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("more_known"))
    scale = float(np.log10(tokens + distinct + 1))
    return scores.join(rare, "row", "left").select(
        *("doc_id", "held_out", "n_tokens"),
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
        "score",
    )


def suffix_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; those whose id falls in fold 2 of 7 are held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
