"""Whitened embeddings, spelling variants and token files on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cinerank.llm import spelling_variants, token_files, whitening


def vectors() -> list[tuple]:
    """Made-up vectors with correlated entries, some repeated, and odd ones that do not count."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))
    rows = [(i, [float(np.float32(v)) for v in row]) for i, row in enumerate(base)] + [(7, [0.5] * 6)] * 50
    odd = [None, [], [1.0] * 5 + [None], [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    return rows + [(1000 + i, v) for i, v in enumerate(odd)]


def test_whitening_is_exact_and_gives_unit_covariance(spark):
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors()], "vec_id long, embedding array<float>, whitened string")
    table = table.repartition(5)
    model = whitening.learn(table.select("embedding"))
    numbers = [(i, [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v]) for i, v in vectors()[:450]]
    n, sums = len(numbers), [sum(c) for c in zip(*(v for _, v in numbers), strict=True)]
    assert (model.n, model.sums) == (n, sums)
    mean = [Fraction(s, n) for s in sums]
    covariance = [[float(sum((v[a] - mean[a]) * (v[b] - mean[b]) for _, v in numbers) / n) for a in range(6)] for b in range(6)]
    for variance, direction in zip(model.variances, model.vectors.T, strict=True):
        assert np.array(covariance) @ direction == pytest.approx(variance * direction, abs=1e-9 * np.trace(covariance))
    found = whitening.whiten(table, model).collect()
    want = Counter((i, sum((n * x - s) ** 2 for x, s in zip(v, sums, strict=True))) for i, v in numbers)
    assert Counter((r.vec_id, r.deviation) for r in found) == want
    white = np.array([r.whitened for r in found])
    assert white.T @ white / n == pytest.approx(np.eye(6), abs=1e-9)
    assert whitening.identity_error(table.select("embedding"), model) < 1e-9
    assert model.explained.sum() == pytest.approx(1)


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    for table in (same, same.limit(0)):
        model = whitening.learn(table.select("embedding"))
        assert [list(r.whitened) for r in whitening.whiten(table, model).collect()] == [[]] * model.n
        assert whitening.identity_error(table.select("embedding"), model) == 0
    huge = spark.createDataFrame([(1, [1e9]), (2, [-1e9])], "vec_id long, embedding array<double>")
    assert whitening.learn(huge.select("embedding")).variances == pytest.approx([(64e9) ** 2])


def near(a: str, b: str) -> bool:
    """One letter inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def grouped(texts: list[str | None]) -> set[tuple]:
    """The expected table, comparing all words with each other."""
    fold = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(fold)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    close = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in close.items() if vs}
    forms = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    rows = set()
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        rows.add((w, forms.get(w), root, n, len(close[w]), counts.get(forms.get(w))))
    return rows


def test_spelling_variants_equal_comparing_all_words(spark, monkeypatch):
    rng = random.Random(4)
    # Made-up words over few letters, so many are near each other; some hold letters that are not ASCII.
    words = ["".join(rng.choices("abÀé", k=rng.randint(4, 9))) for _ in range(500)] + ["a" * 300, "a" * 301, "b" + "a" * 300]
    often = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, often, k=60)) + "-Über1" for _ in range(150)] + ["x" + " aaaaa" * 50, None, "", "a" * 300, " ".join(words)]
    docs = spark.createDataFrame([(t, 1) for t in texts + texts[:20]], "text string, word int")
    want = grouped(texts + texts[:20])
    assert any(root != form for _, form, root, *_ in want if form)
    assert {tuple(r) for r in spelling_variants.spelling_variants(docs).collect()} == want
    # The same when blocks are small and have to be split.
    monkeypatch.setattr(spelling_variants, "MOST_WORDS", 20)
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", 100)
    assert {tuple(r) for r in spelling_variants.spelling_variants(docs).collect()} == want
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


def test_token_files_hold_the_tokenizer_ids(spark, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(6)
    # Made-up texts; the odd ones hold special strings, other scripts, combining marks and no words.
    odd = [None, "", " \n", "It's<|endoftext|>we'LL 1234 <|ENDOFTEXT|>", "é ́x y\x1cz ΣΑΣ İ 漢字 🎬🎬", "ab'\t" * 50_000]
    texts = odd + ["".join(rng.choices("abc 'S1.\nÉ", k=rng.randint(1, 400))) for _ in range(300)]
    rows = [(i * 37 % 997, t, "x") for i, t in enumerate(texts)] + [(5000, "twice", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string").repartition(4)
    folder = f"{tmp_path}/tokens"
    token_files.write_tokens(docs, folder)
    stored = token_files.read_tokens(spark, folder)
    start, want, sums = 0, [], []
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), ids))
        sums.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in stored.orderBy("start").collect()] == want
    assert [tuple(r) for r in token_files.checksums(stored).orderBy("start").collect()] == sums
    assert stored.where("doc_id = 37").select("tokens").count() == 1

    files = [pq.ParquetFile(f"{folder}/{f}") for f in os.listdir(folder) if f.endswith(".parquet")]
    columns = [f.metadata.row_group(0).column(i) for f in files if f.metadata.num_row_groups for i in range(5)]
    encodings = {c.path_in_schema: c.encodings for c in columns}
    assert "DELTA_BINARY_PACKED" in encodings["doc_id"] and "RLE_DICTIONARY" in encodings["tokens.list.element"]
    assert all(c.has_column_index and c.has_offset_index for c in columns)
    token_files.write_tokens(docs.limit(0), f"{tmp_path}/none")
    assert token_files.checksums(token_files.read_tokens(spark, f"{tmp_path}/none")).count() == 0
