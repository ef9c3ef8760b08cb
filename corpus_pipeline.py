"""From raw documents to packed token sequences for language-model training.

Each stage takes the documents that the one before it kept, written as Parquet and read again, and
returns documents with the same columns; the last one returns token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm import decontaminate, language_id, line_dedup, near_dedup, packing
from stratiform.session import read_table, write_and_read


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, for which no language can be told."""
    model = language_id.LanguageModel.fit(docs)
    marked = language_id.identify(docs.withColumn("__row", F.struct("*")), model)
    return marked.where(F.col("language.lang") != language_id.UNKNOWN).select("__row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out runs of lines that stand in an earlier document; documents of which nothing is left go."""
    left = line_dedup.drop_repeated_lines(docs)
    return left.where(F.length(F.trim(F.translate("text", "\n", " "))) > 0).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, only the one with the smallest doc_id stays."""
    return near_dedup.drop_near_duplicates(docs, n_words=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words, or all words, of a test item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, each from one document."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", cut_repeated_lines),
    ("near deduplication", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stage(spark, docs, data_dir)
        if name != STAGES[-1][0]:
            docs = write_and_read(docs, f"pipeline-{name.replace(' ', '-')}")
    return docs
