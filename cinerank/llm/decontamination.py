"""Finding benchmark passages in training documents with spaced seeds.

A seed hashes some tokens of a short window and ignores the others, so replaced words do
not hide a passage from every mask. Seeds of all documents are joined with those of the
benchmark; both texts are compared token by token in every window that holds a shared seed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Places that count, for each mask. Wherever a quarter of a window's tokens is replaced, some mask fits between them.
MASKS = ((0, 1, 3, 4, 5), (0, 1, 3, 8, 9), (0, 1, 4, 6, 7), (0, 1, 2, 3, 6), (0, 4, 5, 6, 7))
#: Least tokens of an item that is searched for, and of one that is found with replaced words; shorter ones must occur whole.
LEAST_TOKENS, LEAST_SPACED = 5, 9
#: Tokens of a window (all of a shorter item), and how many of them must be equal.
WINDOW, EQUAL_SHARE = 16, 0.75
#: Benchmark tokens sent to every executor at once; a larger benchmark is searched in several parts.
PART_TOKENS = 500_000


def tokens(text: str) -> Column:
    """Hashes of the lower-cased words of a text; none for a null text."""
    plain = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\x0c\r"))
    return F.transform(F.split(plain, "[\\x20\\x09-\\x0D]+"), lambda w: F.xxhash64(w))


def seeds(table: DataFrame, words: str, masks: list[tuple[int, ...]]) -> DataFrame:
    """The table with a row for every token and mask: at, mask (its number) and seed."""
    at = table.select("*", F.posexplode(words).alias("at", "first"))
    later = lambda mask: (F.get(words, F.col("at") + p) for p in mask[1:])
    hashed = (F.struct(F.lit(n).alias("mask"), F.xxhash64("first", *later(m), F.lit(n)).alias("seed")) for n, m in enumerate(masks))
    return at.select(*table.columns, "at", F.explode(F.array(*hashed)).alias("s")).select(*table.columns, "at", "s.*")


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of doc_id and item_id that share a passage, with the best share of equal tokens."""
    size = F.size("item").cast("int")
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", tokens("text").alias("item")).where(size >= LEAST_TOKENS)
    total = items.agg(F.sum(size)).first()[0] or 0
    parts = -(-total // PART_TOKENS)
    short = sorted(r[0] for r in items.where(size < LEAST_SPACED).select(size).distinct().collect())
    masks = [*MASKS, *(tuple(range(n)) for n in short)]
    seeded = seeds(docs.select("doc_id", tokens("text").alias("words")), "words", masks)
    span = F.get(F.array(*(F.lit(mask[-1] + 1) for mask in masks)), "mask")

    def searched(part: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        marks = seeds(own, "item", masks).select("item_id", "seed", "mask", F.col("at").alias("place"), span.alias("span"), size.alias("size"))
        spaced = (F.col("mask") < len(MASKS)) & (F.col("size") >= LEAST_SPACED)
        whole = (F.col("mask") >= len(MASKS)) & (F.col("size") == F.col("span"))
        marks = marks.where("place + span <= size").where(spaced | whole).drop("mask")
        # No window with the seed reaches further than this, and a long text must not go along with each of its hits.
        before = F.least("at", F.lit(WINDOW - 1))
        around = F.slice("words", F.col("at") - before + 1, 2 * WINDOW - 1).alias("around")
        hits = seeded.join(F.broadcast(marks), "seed").select(*marks.columns, "doc_id", around, before.alias("before"))
        hits = hits.join(F.broadcast(own), "item_id")
        # The document is laid against the item; windows that hold the seed start between first and last.
        length = F.least(F.lit(WINDOW), "size")
        laid = hits.select(
            *("doc_id", "item_id", "around", "item"),
            F.greatest(F.lit(0), F.col("place") + F.col("span") - length).alias("first"),
            F.least("place", F.col("size") - length).alias("last"),
            (F.col("before") - F.col("place")).alias("shift"),
            length.alias("length"),
        )
        equal = "size(filter(sequence({0}, {1} + length - 1), i -> get(item, i) = get(around, i + shift))) / length"
        # Most seeds are shared by chance: there all windows together hold too few equal tokens.
        laid = laid.where(F.expr(equal.format("first", "last")) >= EQUAL_SHARE)
        best = F.expr(f"array_max(transform(sequence(first, last), s -> {equal.format('s', 's')}))")
        close = laid.select("doc_id", "item_id", best.alias("equal")).where(F.col("equal") >= EQUAL_SHARE)
        return close.groupBy("doc_id", "item_id").agg(F.max("equal").alias("equal"))

    item_type = benchmark.schema["item_id"].dataType
    none = docs.select("doc_id", F.lit(None).cast(item_type).alias("item_id"), F.lit(0.0).alias("equal")).limit(0)
    return reduce(DataFrame.union, map(searched, range(parts))) if parts else none


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, contaminated, and the item_ids found in it in order.

    A document is contaminated if at least three quarters of some 16 tokens in a row
    equal those of a benchmark item. Null and empty texts are clean; items with a null
    text or fewer than five tokens are not searched for, and those with fewer than nine
    only as a whole; an empty benchmark finds nothing; repeated rows get the same verdict; other columns are not read.
    """
    none = F.array().cast(f"array<{benchmark.schema['item_id'].dataType.simpleString()}>")
    found = overlaps(docs, benchmark).groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", none).alias("item_ids"),
    )


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark every document that holds a passage of the benchmark."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return decontaminate(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
