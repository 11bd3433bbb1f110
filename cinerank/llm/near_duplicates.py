"""Near-duplicate documents with a MinHash forest.

Documents are sets of five-word shingles. Each tree of the forest sorts all documents by
a label of several MinHash values; documents next to each other share the longest prefix,
so the depth at which two meet adapts to how crowded their region is. Neighbours whose
sketches look alike are candidates, and a candidate only links two documents after their
full shingle sets have been compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.config import fresh_folder
from cinerank.llm.arrays import blocks, mixed, words
from cinerank.operators.components import connected_components

SHINGLE = 5
TREES, VALUES = 16, 6
#: Values that a tree sorts by: its own, then those of the next trees. More of them tell large groups apart.
DEPTH = 12
#: Shared values that make neighbours worth a look, and how many places apart they may stand.
LEAST_DEPTH, REACH = 2, 5
#: Sketches estimate the similarity with a standard error of 0.05; candidates may be this far below the limit.
SLACK = 0.25
#: Most central documents of a component that are offered to what its members were candidates for, and
#: components whose hubs are offered to a whole region at once.
HUBS = 6
#: Parts that the documents of a crowded region are dealt out to.
PARTS = 16
#: Buckets of the filter that keeps documents without a candidate out of the comparison.
FILTER_BUCKETS = 1 << 22

_rng = np.random.default_rng(11)
_PLACE = _rng.integers(1, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_FACTOR, _SHIFT = _rng.integers(0, 2**32, (2, TREES * VALUES), dtype=np.uint32)
_FACTOR |= np.uint32(1)


def shingle_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The distinct shingles of all texts in order: the text's number in 16 bits, 48 bits of hash.
    A text with fewer words than a shingle is one shingle."""
    hashes, first = words(data, offsets)
    counts = np.diff(first)
    windows = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), windows)
    at = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + first[text]
    total = hashes[at] * _PLACE[0] if len(at) else np.zeros(0, np.uint64)
    for j in range(1, SHINGLE):
        inside = at + j < first[text + 1]
        total += np.where(inside, hashes[np.where(inside, at + j, at)] * _PLACE[j], np.uint64(0))
    keys = np.sort(text.astype(np.uint64) << np.uint64(48) | mixed(total) >> np.uint64(16))
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, two hashes of the whole set, and its MinHash values."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column(1)):
                keys = shingle_keys(data, offsets)
                sizes = np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=end - row)
                filled = np.flatnonzero(sizes)
                starts = (np.cumsum(sizes) - sizes)[filled]
                bare = keys & np.uint64(2**48 - 1)
                low = bare.astype(np.uint32)
                values = np.zeros((end - row, TREES * VALUES), ">u4")
                sums = np.zeros((2, end - row), np.uint64)
                if len(filled):
                    for i, (factor, shift) in enumerate(zip(_FACTOR, _SHIFT, strict=True)):
                        values[filled, i] = np.minimum.reduceat(low * factor + shift, starts)
                    for i in (0, 1):
                        sums[i, filled] = np.add.reduceat(mixed(bare + np.uint64(i << 50)), starts)
                columns = [pa.array(sizes.astype(np.int64)), *map(pa.array, sums.view(np.int64))]
                columns.append(pa.array([v.tobytes() for v in values], pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], *columns], ["doc_id", "n_shingles", "set_a", "set_b", "signature"]
                )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(signed, schema)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long binaries as a byte matrix."""
    column = column.cast(pa.binary(width))
    return np.frombuffer(column.buffers()[1], np.uint8, len(column) * width, column.offset * width).reshape(-1, width)


def forest(distinct: DataFrame) -> DataFrame:
    """A row per tree and document: label (tree and the low halves of MinHash values), id, and
    a sketch of two bits from each of the document's values."""

    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column(1), TREES * VALUES * 4)
            low = values.reshape(len(values), -1, 4)[:, :, 3]
            sketch = pa.array([s.tobytes() for s in np.packbits(np.stack((low & 1, low >> 1 & 1), 2).reshape(len(low), -1), 1)])
            halves = values.reshape(len(values), -1, 4)[:, :, 2:]
            for tree in range(TREES):
                part = halves[:, np.arange(tree * VALUES, tree * VALUES + DEPTH) % (TREES * VALUES)].reshape(-1, DEPTH * 2)
                labels = np.concatenate((np.full((len(part), 1), tree, np.uint8), part), 1)
                columns = [pa.array([x.tobytes() for x in labels], pa.binary()), batch.column(0), sketch]
                yield pa.RecordBatch.from_arrays(columns, ["label", "id", "sketch"])

    return distinct.select("id", "signature").mapInArrow(planted, "label binary, id long, sketch binary")


def alikeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated similarity of the documents behind each two sketches."""
    differ = np.unpackbits(left ^ right, 1).reshape(len(left), TREES * VALUES, 2).any(2)
    return 1 - differ.mean(1) / 0.75  # unequal values still agree in a quarter of all cases


def neighbours(trees: DataFrame, similarity: float) -> DataFrame:
    """Candidates a < b with their estimated similarity. The few neighbours that fall in two
    partitions of one tree meet in the other trees."""
    least = similarity - SLACK

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            now = [matrix(batch.column(0), DEPTH * 2 + 1), batch.column(1).to_numpy(), matrix(batch.column(2), TREES * VALUES // 4)]
            labels, ids, sketches = (np.concatenate(x) for x in zip(before, now, strict=True)) if before else now
            depth = LEAST_DEPTH * 2 + 1
            for apart in range(1, REACH + 1):
                near = np.flatnonzero((labels[apart:, :depth] == labels[:-apart, :depth]).all(1))
                alike = alikeness(sketches[near], sketches[near + apart])
                near, alike = near[alike >= least], alike[alike >= least]
                ends = np.sort(np.stack((ids[near], ids[near + apart])), 0)
                yield pa.RecordBatch.from_arrays([*map(pa.array, ends), pa.array(alike)], ["a", "b", "alike"])
            before = [labels[-REACH:], ids[-REACH:], sketches[-REACH:]]

    ordered = trees.repartitionByRange("label", "id").sortWithinPartitions("label", "id")
    found = ordered.mapInArrow(met, "a long, b long, alike double").where("a != b")
    return found.groupBy("a", "b").agg(F.max("alike").alias("alike"))


def linked(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Of the pairs (a, b), those whose full shingle sets are similar enough."""
    percent = round(100 * similarity)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for row, end, data, offsets in blocks(batch.column(2)):
                left = shingle_keys(data, offsets)
                other = [shingle_keys(d, o) + np.uint64(r << 48) for r, _, d, o in blocks(batch.column(3)[row:end])]
                right = np.concatenate(other)
                both = np.sort(np.concatenate((left, right)))
                number = lambda keys, n=end - row: np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=n)
                shared = number(both[1:][both[1:] == both[:-1]])
                keep.append(100 * shared >= percent * (number(both) - shared))
            keep = pa.array(np.concatenate(keep)) if keep else pa.array([], pa.bool_())
            yield pa.RecordBatch.from_arrays([c.filter(keep) for c in batch.columns[:2]], ["a", "b"])

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(compared, "a long, b long")


def texts_of(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """id and text of the documents in ``pairs``, with some others: a filter of fixed size
    keeps most documents from being shuffled."""
    bucket = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BUCKETS)).cast("int")
    ids = pairs.select(bucket("a").alias("k")).union(pairs.select(bucket("b").alias("k"))).distinct().toArrow()
    wanted = np.zeros(FILTER_BUCKETS, bool)
    wanted[ids["k"].to_numpy()] = True
    bits = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            hit = pa.array((bits.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool))
            yield pa.RecordBatch.from_arrays([c.filter(hit) for c in batch.columns[:2]], ["id", "text"])

    read = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    return read.select("id", "text", bucket("id").alias("k")).mapInArrow(kept, "id long, text string")


def near_duplicates(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest doc_id reachable over links) and kept.

    Words are lower-cased in A-Z. Documents link if their shingle sets have at least
    ``similarity``; equal sets always do. Null texts and texts without a word have no
    shingles and link with nothing. ``doc_id`` must be a whole number, and unique for
    meaningful components; other columns are not read.

    Sets that occur more than once enter the forest once. Not every candidate is compared:
    first the best of each document, then all that still lie between components. Copies
    that each changed in other places often link only through their common original, which
    few of them met in a large group. So the most central documents of each component are
    compared with those that were close to one of its members, and with all that share a
    crowded region of a tree with them, again and again until no link is added.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "near_duplicates")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = written(signatures(docs), "signatures")
    whole = ["set_a", "set_b", "n_shingles"]
    first = F.min(F.struct("doc_id", "signature")).alias("first")
    sets = signed.where("n_shingles > 0").groupBy(*whole).agg(first, F.count("*").alias("copies"))
    sets = written(sets.select(*whole, "copies", "first.*"), "sets")
    sets = sets.withColumnRenamed("doc_id", "id")
    rest = written(neighbours(forest(sets), similarity), "candidates")
    texts = written(texts_of(rest, docs), "texts")

    best = F.max_by(F.struct("a", "b"), F.struct("alike", "a", "b")).alias("p")
    tried = rest.groupBy("a").agg(best).select("p.*").union(rest.groupBy("b").agg(best).select("p.*")).distinct()
    links = written(linked(tried, texts, similarity), "links0")
    components = connected_components(links, f"{folder}/components0")
    apart = written(between(rest, components).select("a", "b", "alike"), "apart")
    links = written(linked(apart.join(tried, ["a", "b"], "left_anti"), texts, similarity), "links1")
    components = connected_components(links.union(components), f"{folder}/components1")

    crowded = written(crowded_regions(forest(sets)), "crowded")
    compared, step = tried.union(apart.select("a", "b")), 2
    while True:
        # Candidates whose documents have come together since need no further look.
        apart = written(between(apart.select("a", "b"), components), f"apart{step}")
        central = written(hubs(rest, components, sets, similarity - SLACK), f"hubs{step}")
        in_regions = written(region_hubs(crowded, central, components), f"region_hubs{step}")
        offered = to_hubs(apart, central).union(to_region_hubs(crowded, in_regions, components, similarity))
        offered = written(offered.distinct().join(compared, ["a", "b"], "left_anti"), f"offered{step}")
        links = written(linked(offered, texts, similarity), f"links{step}")
        if links.isEmpty():
            break
        components = connected_components(links.union(components), f"{folder}/components{step}")
        compared, step = compared.union(offered), step + 1
    of_set = sets.join(components, "id", "left").select(*whole, F.coalesce("component", "id").alias("component"))
    of_set = written(of_set, "of_set")
    component = F.coalesce("component", "doc_id")
    return signed.join(of_set, whole, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def between(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs that lie between two components, which are given as ca and cb."""
    for side in ("a", "b"):
        named = components.select(F.col("id").alias(side), F.col("component").alias(f"c{side}"))
        pairs = pairs.join(named, side, "left").withColumn(f"c{side}", F.coalesce(f"c{side}", side))
    return pairs.where("ca != cb")


def hubs(found: DataFrame, components: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The central documents of each component: those with most exact copies, and among
    them those most like their neighbours."""
    ends = found.select(F.col("a").alias("id"), "alike").union(found.select("b", "alike"))
    central = ends.groupBy("id").agg(F.sum(F.col("alike") - least).alias("weight")).join(components, "id", "left")
    central = central.withColumn("component", F.coalesce("component", "id")).join(sets.select("id", "copies"), "id")
    by_weight = Window.partitionBy("component").orderBy(F.desc("copies"), F.desc("weight"), "id")
    return central.withColumn("place", F.row_number().over(by_weight)).where(F.col("place") <= HUBS).select("component", "id", "weight")


def to_hubs(apart: DataFrame, central: DataFrame) -> DataFrame:
    """For candidates that lie between the components ca and cb, each document with the other's hubs."""
    outside = apart.select(F.col("a").alias("x"), F.col("cb").alias("component")).union(apart.select("b", "ca"))
    pairs = outside.distinct().join(central, "component").where("x != id")
    return pairs.select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b")).distinct()


def crowded_regions(trees: DataFrame) -> DataFrame:
    """region, id and sketch where more documents share the first values of a tree than can all meet as neighbours."""
    placed = trees.select(F.substring("label", 1, LEAST_DEPTH * 2 + 1).alias("region"), "id", "sketch")
    crowded = placed.groupBy("region").count().where(F.col("count") > REACH + 1)
    return placed.join(crowded, "region", "left_semi")


def region_hubs(crowded: DataFrame, central: DataFrame, components: DataFrame) -> DataFrame:
    """The most central document of each component in a region, for the components with the
    heaviest ones. Documents without a link are central to nothing."""
    linked_ones = central.join(components.select("component").distinct(), "component", "left_semi")
    placed = crowded.join(linked_ones, "id")
    best = F.max(F.struct("weight", "id", "sketch")).alias("best")
    by_weight = Window.partitionBy("region").orderBy(F.desc("best.weight"), "best.id")
    heaviest = placed.groupBy("region", "component").agg(best).withColumn("place", F.row_number().over(by_weight))
    return heaviest.where(F.col("place") <= HUBS).select(
        "region", F.col("component").alias("of"), F.col("best.id").alias("hub"), F.col("best.sketch").alias("hub_sketch")
    )


def with_region_hubs(crowded: DataFrame, in_regions: DataFrame, components: DataFrame) -> DataFrame:
    """Each document of a region once: id, sketch, own (its component) and hubs, the list of all hubs
    there. Where every hub is of the document's own component, there is no row."""
    # A region may hold a large share of all documents: they are dealt out, and its few hubs go to every part.
    part = F.pmod(F.xxhash64("id"), F.lit(PARTS))
    named = crowded.join(components, "id", "left").withColumn("own", F.coalesce("component", "id")).withColumn("part", part)
    lists = in_regions.groupBy("region").agg(
        F.collect_list(F.struct("of", "hub", "hub_sketch")).alias("hubs"), F.min("of").alias("least"), F.max("of").alias("most")
    )
    everywhere = lists.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)).cast("array<bigint>")))
    return named.join(everywhere, ["region", "part"]).where("own != least or own != most").select("id", "sketch", "own", "hubs")


def to_region_hubs(crowded: DataFrame, in_regions: DataFrame, components: DataFrame, similarity: float) -> DataFrame:
    """Each document of a region with those hubs of other components whose sketches look like its own."""

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = TREES * VALUES // 4
        for batch in batches:
            lists = batch.column(3)
            row = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            of, hub, sketches = lists.flatten().flatten()
            near = np.flatnonzero(batch.column(2).to_numpy()[row] != of.to_numpy())
            near = near[alikeness(matrix(batch.column(1), width)[row[near]], matrix(sketches, width)[near]) >= similarity - SLACK]
            ends = batch.column(0).to_numpy()[row[near]], hub.to_numpy()[near]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(*ends)), pa.array(np.maximum(*ends))], ["a", "b"])

    return with_region_hubs(crowded, in_regions, components).mapInArrow(met, "a long, b long")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all near-duplicate documents; ``kept`` marks one document of each group."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
