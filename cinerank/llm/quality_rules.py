"""Quality rules for documents, with cutoffs chosen under a bound on false rejections.

Simple counts of each text give four rates (signs, repeated lines, repeated phrases,
long words). Which rate is too high is decided from labelled documents: a cutoff is only
eligible if an exact binomial test shows that it rejects at most the permitted share of
good documents, in every stratum on its own and corrected for the number of tests made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.config import fresh_folder

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Rates a document can fail on: name, numerator, denominator.
RATES = {
    "symbols": ("n_symbols", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
}
#: Cutoffs tried for each rate; a document fails above the cutoff.
CUTOFFS = {
    "symbols": [0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5],
    "duplicate_lines": [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9],
    "repeated_words": [0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4],
    "word_length": [6.0, 7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0],
}


def text_counts(docs: DataFrame, *keep: str) -> DataFrame:
    """Counts of every whole text: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    ids = ["doc_id", *keep]
    read = docs.select(*ids, words.alias("words"), lines.alias("lines"))

    # Three-word windows as hashes, sorted together with their positions.
    joined = F.array_join("words", "")
    counted = read.select(
        *ids,
        F.size("words").cast("long").alias("n_words"),
        F.length(joined).cast("long").alias("word_chars"),
        (F.length(joined) - F.length(F.translate(joined, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.slice(
            F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))),
            1,
            F.greatest(F.size("words") - 2, F.lit(0)),
        ).alias("windows"),
    )
    sort = F.expr("sort_array(transform(windows, (h, i) -> struct(h as h, i as i)))")
    counts = [*ids, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    ordered = counted.select(*counts, sort.alias("ordered"))
    twice = F.expr(
        """array_sort(transform(
             filter(ordered, (w, k) -> w.h = get(ordered, k - 1).h or w.h = get(ordered, k + 1).h),
             w -> w.i))"""
    )
    found = ordered.select(*counts, twice.alias("at"))
    covered = F.expr(
        "aggregate(transform(at, (p, i) -> cast(least(3, coalesce(get(at, i + 1) - p, 3)) as bigint)), 0L, (total, n) -> total + n)"
    )
    return found.select(*counts, covered.alias("n_repeat_words"))


def rates() -> Column:
    """The document's rates as an array of (rate, value)."""
    return F.array(
        *(
            F.struct(F.lit(name).alias("rate"), F.coalesce(F.try_divide(a, b), F.lit(0.0)).cast("double").alias("value"))
            for name, (a, b) in RATES.items()
        )
    )


def binomial_tail(n: str, k: str, share: float) -> Column:
    """P(at most k of n) when each happens with probability ``share``, summed term by term."""
    return F.expr(
        f"""aggregate(
              sequence(0L, {k}), named_struct('term', {n} * ln(1 - {share}D), 'total', 0D),
              (s, i) -> named_struct(
                'term', s.term + ln(greatest({n} - i, 1) / (i + 1D)) + ln({share}D / (1 - {share}D)),
                'total', s.total + exp(s.term)),
              s -> s.total)"""
    )


def choose_cutoffs(labelled: DataFrame, max_false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """Cutoffs per stratum from rows with stratum, quality (1 good, 0 bad) and the counts.

    With probability 1 - ``error`` no stratum loses more than ``max_false_rejection`` of
    its good documents, all rates together: each rate gets an equal part of that share,
    and the error is divided by the number of strata, rates and cutoffs tried. Among
    the eligible cutoffs the one that best separates bad from good documents is taken;
    a stratum with too few labels gets none. Returns stratum and a map rate to cutoff.
    """
    share = max_false_rejection / len(RATES)
    tests = sum(map(len, CUTOFFS.values()))
    steps = F.create_map(*(x for name, steps in CUTOFFS.items() for x in (F.lit(name), F.array(*map(F.lit, steps)))))
    step = F.size(F.filter(steps[F.col("r.rate")], lambda c: c < F.col("r.value")))
    good, bad = F.sum((F.col("quality") == 1).cast("long")), F.sum((F.col("quality") == 0).cast("long"))
    counts = (
        labelled.select("stratum", "quality", F.explode(rates()).alias("r"))
        .select("stratum", "quality", F.col("r.rate").alias("rate"), step.alias("passed"))
        .groupBy("stratum", "rate", "passed")
        .agg(good.alias("good"), bad.alias("bad"))
    )
    # A document that exceeds j cutoffs is rejected by each of the first j.
    tried = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(max(map(len, CUTOFFS.values()))))).alias("j"))
    over = F.col("passed") >= F.col("j")
    sums = tried.groupBy("stratum", "rate", "j").agg(
        F.sum("good").alias("n_good"),
        F.sum("bad").alias("n_bad"),
        F.sum(F.when(over, F.col("good")).otherwise(0)).alias("lost"),
        F.sum(F.when(over, F.col("bad")).otherwise(0)).alias("caught"),
    )
    strata = labelled.agg(F.greatest(F.count_distinct("stratum"), F.lit(1)).alias("strata"))
    gain = F.try_divide("caught", "n_bad") - F.try_divide("lost", "n_good")
    hopeful = sums.where((F.col("j") > 0) & (F.col("lost") < F.col("n_good") * share) & (gain > 0))
    sure = (
        hopeful.withColumn("chance", binomial_tail("n_good", "lost", share))
        .join(F.broadcast(strata), F.col("chance") * F.col("strata") * tests <= error)
        .groupBy("stratum", "rate")
        .agg(F.max_by(F.element_at(steps[F.col("rate")], F.col("j")), F.struct(gain, "j")).alias("cutoff"))
    )
    return sure.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rate", "cutoff"))).alias("cutoffs"))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **limits: float) -> DataFrame:
    """Per document its counts, ``base_failed`` and ``kept``.

    base_failed: fewer than 50 words, or more than half of the words in three-word
    windows that occur twice or more. kept: not base_failed and no rate above the cutoff
    of the document's stratum. A null text counts as empty and fails; a null stratum is
    one of its own; documents without a label, and labels without a document or with a
    null quality, are fine; an empty table of labels sets no cutoff. Counts are written
    to the work folder once and serve both the choice of cutoffs and the verdicts.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "quality_rules")
    strata = docs.withColumn("stratum", F.coalesce(F.col(stratum).cast("string"), F.lit("")))
    text_counts(strata, "stratum").write.parquet(folder)
    counts = spark.read.parquet(folder)
    votes = labels.where("quality in (0, 1)").select("doc_id", "quality")
    cutoffs = choose_cutoffs(counts.join(votes, "doc_id"), **limits)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    above = F.exists(rates(), lambda r: F.coalesce(r["value"] > F.col("cutoffs")[r["rate"]], F.lit(False)))
    return counts.join(cutoffs, "stratum", "left").select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & ~above).alias("kept"),
    )


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document, learning the cutoffs from the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return judge(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
