"""Language identification with error-correcting output codes.

Every language has a codeword; one binary classifier per bit, on hashed byte n-grams,
says on which side of that bit a text falls. The language whose codeword costs the least
loss over all bits wins, so single bits may err; a close second marks the text ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.arrays import LOWER, blocks

UNDETERMINED = "und"
BUCKETS = 1 << 15
#: n-grams of a text beyond this number add no more evidence, as neighbours depend on each other.
INDEPENDENT = 32

#: Letters in lower case and bytes of other scripts; everything else is a blank.
_LETTERS = np.where([b >= 0x80 or chr(b).isalpha() for b in range(256)], LOWER, 0x20).astype(np.uint32)


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For n of 2 and 3 the bucket of the n-gram at each byte; BUCKETS where it leaves the text or is blank."""
    codes = _LETTERS[data]
    for n in (2, 3):
        keys = np.zeros(len(codes), np.uint32)
        for i in range(n):
            keys = keys << np.uint32(8)
            keys[: len(keys) - i] |= codes[i:]
        found = ((keys + np.uint32(n << 24)) * np.uint32(2654435761) >> np.uint32(17)).astype(np.int32)
        found[keys == (0x2020 if n == 2 else 0x202020)] = BUCKETS
        for i in range(1, n):
            found[np.maximum(offsets[1:] - i, offsets[:-1])[offsets[1:] > offsets[:-1]]] = BUCKETS
        yield found


def ngram_counts(docs: DataFrame) -> DataFrame:
    """n-gram counts per language over all given documents: lang, bucket, n. They are added
    up within each partition first, so the shuffle carries one row per bucket and task."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).dictionary_encode()
            which, names = langs.indices.to_numpy(), langs.dictionary.to_pylist()
            for row, end, data, offsets in blocks(batch.column(0)):
                owner = np.repeat(which[row:end] * (BUCKETS + 1), np.diff(offsets))
                for found in ngram_buckets(data, offsets):
                    sums = np.bincount(owner + found, minlength=len(names) * (BUCKETS + 1))
                    for name, part in zip(names, sums.reshape(len(names), -1), strict=True):
                        totals[name] = totals.get(name, 0) + part[:BUCKETS]
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(total[at])],
                ["lang", "bucket", "n"],
            )

    counts = docs.select("text", F.col("lang").cast("string")).mapInArrow(counted, "lang string, bucket int, n long")
    return counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language: every way to part the languages in two while there
    are few, else the best separated of some random codes."""
    if languages <= 5:
        bits = [b for b in product((1, -1), repeat=languages) if b[0] == 1 and -1 in b]
        return np.array(bits, float).reshape(-1, languages).T
    rng = np.random.default_rng(7)
    drawn = rng.choice([-1.0, 1.0], (200, languages, 10 * int(np.ceil(np.log2(languages)))))
    nearest = [np.max(c @ c.T - 1e9 * np.eye(languages)) + 1e9 * (np.abs(c.sum(0)) == languages).any() for c in drawn]
    return drawn[int(np.argmin(nearest))]


class LanguageModel:
    """Codewords, and per bit a weight for every n-gram bucket and for the bit as a whole."""

    def __init__(self, counts: pa.Table):
        names = counts["lang"].to_pylist()
        self.languages = sorted(set(names))
        table = np.zeros((len(self.languages), BUCKETS))
        table[[self.languages.index(n) for n in names], counts["bucket"].to_numpy()] = counts["n"].to_numpy()
        shares = (table + 0.5) / (table + 0.5).sum(1, keepdims=True) if names else table
        self.codes = codewords(len(self.languages)) if names else np.zeros((0, 0))
        self.weights, self.trust = [], []
        for code in self.codes.T:
            ahead, behind = shares[code > 0].mean(0), shares[code < 0].mean(0)
            odds = np.log(ahead / behind)
            self.weights.append(np.append(odds, 0.0))
            self.trust.append(((ahead - behind) * odds).sum())  # how far apart the two sides are
        self.trust = np.array(self.trust) / max(np.mean(self.trust), 1e-12) if self.trust else np.zeros(0)

    def chances(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text a share for every language, from the weighted losses of its codeword."""
        filled = np.flatnonzero(np.diff(offsets))
        margins = np.zeros((len(offsets) - 1, len(self.weights)))
        seen = np.zeros(len(offsets) - 1)
        if len(filled):
            for found in ngram_buckets(data, offsets):
                seen[filled] += np.add.reduceat(found < BUCKETS, offsets[filled], dtype=np.int64)
                for b, weights in enumerate(self.weights):
                    margins[filled, b] += np.add.reduceat(weights[found], offsets[filled])
        margins /= np.maximum(1, seen / INDEPENDENT)[:, None]
        losses = np.logaddexp(0, -margins[:, None, :] * self.codes) @ self.trust
        gains = np.exp(losses.min(1, keepdims=True) - losses)
        return gains / gains.sum(1, keepdims=True)


def has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    ascii_letters = np.append(0, np.cumsum((_LETTERS[data] != 0x20) & (data < 0x80)))
    found = ascii_letters[offsets[1:]] > ascii_letters[offsets[:-1]]
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode()))
    return found


def learn(docs: DataFrame) -> LanguageModel:
    """Fit on all documents with a language. The model's size depends on the number of languages only."""
    return LanguageModel(ngram_counts(docs.where(F.col("lang").isNotNull())).toArrow())


def identify(
    docs: DataFrame, model: LanguageModel, margin: float = 0.2, keep: tuple[str, ...] = ("doc_id",), within: str | None = None
) -> DataFrame:
    """The columns ``keep`` with lang_pred, score (0 to 1) and ambiguous. The text is the
    column of that name, or the field of that name ``within`` a kept column.

    Every whole text is read; texts without a letter, null texts, and all texts under a
    model that knows no language are ``und`` with score 0. A text is ambiguous if the
    second language comes within ``margin`` of the first. Ties go to the first language
    in alphabetical order.
    """

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores, close = [], [], []
            texts = pc.struct_field(batch.column(within), "text") if within else batch.column(len(keep))
            for row, end, data, offsets in blocks(texts):
                if not model.languages:
                    shares = np.zeros((end - row, 1))
                else:
                    shares = model.chances(data, offsets)
                known = has_letter(data, offsets) & bool(model.languages)
                best = shares.argmax(1)
                top = np.sort(np.column_stack((shares, np.zeros(len(shares)))), 1)
                langs += [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
                scores += np.where(known, top[:, -1], 0.0).tolist()
                close += (known & (top[:, -1] - top[:, -2] < margin)).tolist()
            out = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(close, pa.bool_())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], *out], [*keep, "lang_pred", "score", "ambiguous"]
            )

    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    schema = f"{kept}, lang_pred string, score double, ambiguous boolean"
    text = [] if within else [F.col("text").alias("_text")]
    return docs.select(*keep, *text).mapInArrow(identified, schema)


def fold(doc_id: str, folds: int) -> Column:
    """A stable fold number from the id, for holding documents out of training."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; documents of fold 0 of 5 are held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("held_out", fold("doc_id", 5) == 0)
    return identify(docs, learn(docs.where(~F.col("held_out"))), keep=("doc_id", "held_out"))
