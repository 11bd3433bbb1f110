"""Duplicates, repeated passages, benchmark passages, revisits and the pipeline on made-up rows."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinerank.llm import decontamination, line_chunks, near_duplicates, revisits

rng = random.Random(9)


def words(n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]


def changed(text: list[str], every: int) -> list[str]:
    return [w if i % every else w + "x" for i, w in enumerate(text, 1)]


@pytest.fixture(scope="module")
def made():
    """Invented texts: a document, its copy in capitals, near copies, and odd ones."""
    base = words(400)
    rows = [(1, " ".join(base)), (2, " ".join(base).upper()), (3, " ".join(changed(base, 90)))]
    rows += [(4, " ".join(changed(base, 10))), (5, None), (6, ""), (7, "one two"), (8, "ONE  two"), (9, "one")]
    return rows + [(i, " ".join(words(100))) for i in range(20, 60)]


def test_near_duplicates_match_all_pairs(spark, made):
    docs = spark.createDataFrame(made, "doc_id long, text string").withColumn("component", F.lit("x"))
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    sets = {}
    for i, text in made:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, min(len(w), 1)))}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_copies_that_link_only_through_their_original(spark):
    """Invented copies of one text, each with other words replaced: all are near the original, hardly any near another."""
    base = words(200)
    rows = [(0, " ".join(base))]
    for i in range(1, 10_001):
        places = set(rng.sample(range(5, 195), 5))
        rows.append((i, " ".join(w + str(i) if k in places else w for k, w in enumerate(base))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    assert near_duplicates.near_duplicates(docs).where("kept").count() == 1


def test_documents_meet_the_hubs_of_their_region_in_one_row(spark):
    """Made up: two documents of a region with three hubs, one of them of the first document's own component."""
    alike, other = bytes(24), bytes([255]) * 24
    crowded = spark.createDataFrame([(b"r", 1, alike), (b"r", 2, alike), (b"s", 3, alike)], "region binary, id long, sketch binary")
    hubs = [(b"r", 10, 11, alike), (b"r", 20, 21, alike), (b"r", 30, 31, other)]
    hubs = spark.createDataFrame(hubs, "region binary, of long, hub long, hub_sketch binary")
    components = spark.createDataFrame([(1, 10)], "id long, component long")
    found = near_duplicates.to_region_hubs(crowded, hubs, components, 0.75)
    assert sorted(map(tuple, found.collect())) == [(1, 21), (2, 11), (2, 21)]
    joined = near_duplicates.with_region_hubs(crowded, hubs, components)
    assert sorted(r.id for r in joined.collect()) == [1, 2]


def test_repeated_passages_stay_once(spark):
    passage, own = " ".join(words(60)), [" ".join(words(12)) for _ in range(6)]
    texts = [f"{own[0]}\n{passage}\n{own[1]}", f"{passage}\n{own[2]}", f"{own[3]}\n{own[4]}\n{passage}", passage, own[5], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("end", F.lit(1)).withColumn("cuts", F.lit("x"))
    docs = docs.withColumn("_cuts", F.lit(2))
    found = {r.doc_id: r.text for r in line_chunks.remove_repeated_lines(docs).collect()}
    assert found == {0: texts[0], 1: own[2], 2: f"{own[3]}\n{own[4]}\n", 3: "", 4: own[5], 5: None, 6: ""}


def test_repeated_passages_of_short_lines_are_removed_whole(spark):
    """Invented passages of 2 to 10 lines between other short lines, and a text that repeats one line."""
    rows, left = [], {}
    for i in range(90):
        count = 2 + i % 9
        passage = "\n".join(" ".join(words(-(-56 // count))) for _ in range(count))
        own = [" ".join(words(8)) for _ in range(4)]
        rows += [(i, f"{own[0]}\n{passage}\n{own[1]}"), (100 + i, f"{own[2]}\n{passage}\n{own[3]}")]
        left |= {i: rows[-2][1], 100 + i: f"{own[2]}\n{own[3]}"}
    line = " ".join(words(10))
    rows.append((300, "\n".join([line] * 20)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_chunks.remove_repeated_lines(docs).collect()}
    assert found.pop(300).split("\n")[:5] == [line] * 5
    assert found == left


def test_benchmark_passages_survive_replaced_words(spark):
    item = words(40)
    brief = words(7)
    texts = [words(50) + item + words(9), words(50) + changed(item, 9), item[10:28], words(200), item[:6]]
    texts += [words(9) + brief + words(9), words(9) + changed(brief, 4) + words(9)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item).upper()), (8, None), (9, "short"), (5, " ".join(brief))], "item_id long, text string")
    found = {r.doc_id: r.item_ids for r in decontamination.decontaminate(docs, bench).where("contaminated").collect()}
    assert found == {0: [7], 1: [7], 2: [7], 5: [5]}
    named = docs.withColumn("doc_id", F.concat(F.lit("d"), "doc_id"))
    assert decontamination.decontaminate(named, bench.limit(0)).where("not contaminated").count() == len(rows)


def test_parts_of_benchmark_items_are_found_as_by_brute_force(spark):
    """Invented texts holding 16 to 20 words of an item, 3 to 5 of them replaced."""
    item, rows, expected = words(40), [], set()
    for i in range(400):
        start, length = rng.randrange(20), rng.randint(16, 20)
        part = item[start : start + length]
        for k in rng.sample(range(length), rng.randint(3, 5)):
            part[k] += "x"
        rows.append((i, " ".join(words(20) + part + words(20))))
        equal = [a == b for a, b in zip(part, item[start:], strict=False)]
        if max(sum(equal[k : k + 16]) for k in range(length)) >= 12:
            expected.add(i)
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontamination.decontaminate(spark.createDataFrame(rows, "doc_id long, text string"), bench)
    assert 0 < len(expected) < 400
    assert {r.doc_id for r in found.where("contaminated").collect()} == expected


def test_long_text_that_repeats_a_benchmark_passage(spark):
    """Made up: 30,000 words with a hit at nearly every one. Together, copies of the text would not fit in memory."""
    item = words(30)
    docs = spark.createDataFrame([(1, " ".join(item * 1000)), (2, " ".join(words(90)))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontamination.decontaminate(docs, bench).collect()
    assert {r.doc_id: r.item_ids for r in found} == {1: [7], 2: []}


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda hour: datetime.datetime(2020, 1, 1, hour)
    old, new = {"ETag": "a", "Content-Type": "t"}, {"ETag": "b", "Content-Type": "t"}
    rows = [
        (1, "http://X.example/p?b=1&a=2", at(1), "response", old, "first"),
        (2, "https://x.example/p/?a=2&b=1#top", at(2), "revisit", {"etag": "a", "Date": "d", "Content-Type": "no"}, None),
        (3, "http://x.example/p?a=2&b=1", at(3), "response", new, "second"),
        (4, "http://x.example/p?a=2&b=1", at(4), "revisit", {"etag": "b"}, None),
        (5, "http://x.example/p?a=2&b=1", at(5), "revisit", {"etag": "a"}, None),
        (6, "http://x.example/p?a=2&b=1", at(6), "revisit", None, None),
        (7, "http://y.example/", at(6), "revisit", {"etag": "a"}, None),
        (8, None, None, "revisit", {"etag": "a"}, None),
        (9, "http://x.example/p?a=2&b=1", at(7), "revisit", {"etag": "W/b"}, None),
    ]  # made-up captures
    schema = "capture_id long, url string, captured_at timestamp, kind string, headers map<string,string>, payload string"
    found = {r.capture_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert revisits.resolve_revisits(spark.createDataFrame(rows * 2, schema)).count() == len(found)
    assert {i: (r.outcome, r.payload) for i, r in found.items()} == {
        2: ("resolved", "first"), 4: ("resolved", "second"), 5: ("changed", None), 6: ("unchecked", None),
        7: ("no response", None), 8: ("no response", None), 9: ("resolved", "second"),
    }
    assert found[2].headers == {"etag": "a", "date": "d", "content-type": "t"}


def test_pipeline_stages_keep_columns_and_clean_documents(spark, made, tmp_path):
    item = " ".join(words(30))
    rows = [(*r, "aa", "s", 1) for r in [*made, (70, "x " + item), (71, "12 34")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert packed >= {1, 7, 9, *range(20, 60)} and not packed & {2, 3, 5, 6, 8, 70, 71}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns


def test_language_stage_labels_documents_and_survives_without_labels(spark, made):
    texts = [(i, " ".join(rng.choices(["der", "und", "nicht"] if i % 2 else ["the", "and", "not"], k=40))) for i in range(40)]
    rows = [(i, t, None if i < 4 else ("de" if i % 2 else "en"), i) for i, t in texts] + [(90, "12 34", "en", 1), (91, None, "en", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score long")
    stage = corpus_pipeline.keep_known_languages
    found = {r.doc_id: r.lang for r in stage(spark, docs, "").collect()}
    assert found == {i: "de" if i % 2 else "en" for i in range(40)}
    assert stage(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").count() == 40
