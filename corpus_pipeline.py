"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept, written as Parquet and read again, so a lost
executor costs at most one stage. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.config import fresh_folder
from cinerank.llm.decontamination import overlaps
from cinerank.llm.language_id import UNDETERMINED, identify, learn
from cinerank.llm.line_chunks import remove_repeated_lines
from cinerank.llm.near_duplicates import near_duplicates
from cinerank.llm.packing import pack


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told (null texts and texts without a letter),
    and give those without a ``lang`` the predicted one. Without any labelled document there
    is nothing to predict, and only texts without a letter go."""
    model = learn(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs.select(F.struct("*").alias("row")), model, keep=("row",), within="row")
    lang = F.coalesce("row.lang", "lang_pred").alias("lang")
    return found.where(F.col("lang_pred") != UNDETERMINED).select(
        *(lang if name == "lang" else F.col("row")[name].alias(name) for name in docs.columns)
    )


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occurred before out of the texts, and drop texts of nothing else."""
    cut = remove_repeated_lines(docs).where(~((F.col("removed_chars") > 0) & F.col("text").rlike(r"^\s*$")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    others = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = overlaps(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return pack(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = fresh_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
