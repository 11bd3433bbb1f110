"""Grouping the spelling variants of a corpus with a bit-sliced index of letter positions.

Two words are near if one letter was inserted, deleted or replaced. For every position and
letter a bitset tells which words of the vocabulary have that letter there. A word is read
against these bitsets letter by letter: one recurrence keeps the set of words without an
error so far, and next to it those with one error, whose positions are shifted by one after
an insertion or deletion. Each step handles 64 words of the vocabulary at once.

Near words agree in their first or in their last letters, so the vocabulary is dealt out by
both, and every near pair is found in exactly one of the two places.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.config import fresh_folder

#: Least code points and occurrences of a word of the vocabulary.
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: A word's form must be so many times as frequent.
MORE_FREQUENT = 2
#: Words of the vocabulary for one more block in each length, and most words of a block; larger blocks are split.
BLOCK_WORDS, MOST_WORDS = 1 << 15, 1 << 13
#: Machine words that one step of the recurrences handles at once.
STEP = 1 << 17


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n over all texts. Words are runs of the letters A-Z, a-z and U+00C0 to
    U+00FF, A-Z in lower case; a null text has none."""
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    runs = F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


class PositionIndex:
    """Bitsets over words of Latin-1 letters: which of them have a letter at a position."""

    def __init__(self, words: list[str]):
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.width = -(-len(words) // 64)

    def bits(self, rows: np.ndarray, words: np.ndarray, height: int) -> np.ndarray:
        """A bitset for each row number, with the words given beside it."""
        table = np.zeros((height, self.width), np.uint64)
        np.bitwise_or.at(table, (rows, words >> 6), np.uint64(1) << (words & 63).astype(np.uint64))
        return table

    def at(self, position: int) -> np.ndarray:
        """The bitsets of all letters at a position."""
        words = np.flatnonzero(self.sizes > position) if position >= 0 else np.zeros(0, np.int64)
        return self.bits(self.letters[self.starts[words] + position], words, 256)

    def of_size(self, size: int) -> np.ndarray:
        words = np.flatnonzero(self.sizes == size)
        return self.bits(np.zeros(len(words), np.int64), words, 1)


def near_sets(queries: PositionIndex, rows: np.ndarray, index: PositionIndex, longest: int, head: int) -> tuple[np.ndarray, np.ndarray]:
    """For queries of one length the bitsets of near words, no two words of a pair being
    shorter than ``longest``; second, the words that share the first ``head`` letters."""
    size = int(queries.sizes[rows[0]])
    exact = np.full((len(rows), index.width), ~np.uint64(0))
    replaced, shorter, longer = np.zeros((3, *exact.shape), np.uint64)
    before, here, after = None, index.at(-1), index.at(0)
    same_head = exact
    for position in range(size):
        before, here, after = here, after, index.at(position + 1)
        letter = queries.letters[queries.starts[rows] + position]
        equal = here[letter]
        replaced = replaced & equal | exact & ~equal
        shorter = shorter & before[letter] | exact
        longer = (longer | exact) & after[letter]
        exact = exact & equal
        if position + 1 == head:
            same_head = exact
    if size < longest:
        return (longer | exact) & index.of_size(longest), same_head
    return replaced & index.of_size(size) | shorter & index.of_size(size - 1), same_head


def near_words(block: pa.Table) -> pa.Table:
    """For the words of a block that are looked up, their near words: how many, and the most frequent one."""
    longest, by_end = block["longest"][0].as_py(), block["by_end"][0].as_py()
    stored = block.filter(block["stored"]).sort_by([("n", "descending"), ("word", "ascending")])
    asked = block.filter(block["asked"])
    index, queries = PositionIndex(stored["word"].to_pylist()), PositionIndex(asked["word"].to_pylist())
    counts, best = np.zeros(len(asked), np.int64), np.zeros(len(asked), np.int64)
    for size in (longest - 1, longest) if index.width else ():
        of_size = np.flatnonzero(queries.sizes == size)
        for some in np.array_split(of_size, -(-len(of_size) * index.width // STEP)) if len(of_size) else ():
            found, same_head = near_sets(queries, some, index, longest, (longest - 1) // 2)
            found &= ~same_head if by_end else same_head
            counts[some] = np.bitwise_count(found).sum(1)
            # The index is in order of falling frequency: the lowest bit is the best word.
            first = (found != 0).argmax(1)
            lowest = found[np.arange(len(some)), first]
            best[some] = first * 64 + np.bitwise_count((lowest & (~lowest + np.uint64(1))) - np.uint64(1))
    hit = np.flatnonzero(counts)
    form = stored.select(["word", "n"]).take(pa.array(best[hit]))
    columns = [asked["word"].take(pa.array(hit)), pa.array(counts[hit]), form["word"], form["n"]]
    return pa.table(columns, names=["word", "n_near", "form", "form_n"])


def dealt_out(words: DataFrame, total: int) -> DataFrame:
    """The vocabulary in blocks that hold both words of every near pair: once by first and
    once by last letters, for each possible length of the longer word."""
    blocks = total // BLOCK_WORDS + 1
    placed = words.select(
        "word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longest")
    ).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("by_end"))
    shared = F.expr("if(by_end, right(word, int((longest - 1) / 2)), left(word, int((longest - 1) / 2)))")
    key = ["longest", "by_end", "block"]
    placed = placed.withColumn("block", F.pmod(F.xxhash64(shared), F.lit(blocks)))
    parts = F.ceil(F.count("*") / MOST_WORDS).cast("int").alias("parts")
    placed = placed.join(placed.groupBy(*key).agg(parts), key)
    # A large block becomes a square of cells: a word is stored in one row of them and looked up in one column.
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    placed = placed.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    stored = F.struct(F.col("own").alias("row"), F.col("other").alias("column"), F.lit(True).alias("stored"), (F.col("own") == F.col("other")).alias("asked"))
    asked = F.struct(F.col("other").alias("row"), F.col("own").alias("column"), F.lit(False).alias("stored"), F.lit(True).alias("asked"))
    cells = F.explode(F.when(F.col("own") == F.col("other"), F.array(stored)).otherwise(F.array(stored, asked)))
    return placed.select(*key, "word", "n", cells.alias("cell")).select(*key, "cell.*", "word", "n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The vocabulary of all texts with the form that each word is a variant of.

    Words have at least five letters and occur at least three times. Returns word, form
    (its most frequent near word, the first in code-point order of several, if at least
    twice as frequent; else null), root (the last word when forms are followed, the word
    itself if it has none), n, n_near (number of near words) and form_n. Null and empty
    texts add nothing, repeated rows count each time, columns other than ``text`` are not
    read, and a table without such words gives no rows.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "spelling_variants")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = written(word_counts(docs).where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT)), "words")
    cells = dealt_out(words, words.count()).groupBy("longest", "by_end", "block", "row", "column")
    near = cells.applyInArrow(near_words, "word string, n_near long, form string, form_n long")
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), "form")).alias("best")
    near = written(near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best), "near")
    joined = words.join(near, "word", "left")
    form = F.when(F.col("best.form_n") >= MORE_FREQUENT * F.col("n"), F.col("best"))
    joined = written(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("best")), "forms")

    # Each round follows twice as many steps; every step at least doubles the frequency, so few rounds are needed.
    roots, step = joined.where("best is not null").select("word", F.col("best.form").alias("root"), F.lit(True).alias("moved")), 0
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        roots, step = written(roots, f"roots{step}"), step + 1
    return joined.join(roots.select("word", "root"), "word", "left").select(
        *("word", "best.form"), F.coalesce("root", "word").alias("root"), "n", "n_near", "best.form_n"
    )
