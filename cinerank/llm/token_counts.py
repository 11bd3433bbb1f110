"""Token counts of whole documents under a byte-level BPE vocabulary."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.byte_pairs import coder

VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A vocabulary file in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, limit: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > ``limit``).

    Counts equal the ``tokenizers`` library's with no special tokens added; a special
    string inside a text is one token. A null text counts as empty: 0 bytes, 0 tokens.
    Repeated rows give repeated results; other columns are not read. Documents are
    counted where they are read, without a shuffle.
    """
    path = vocabulary or vocabulary_path()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = coder(path).counts(batch.column(1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(n)], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = docs.select("doc_id", "text", size).mapInArrow(counted, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document and flag those beyond 1,024 tokens."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
