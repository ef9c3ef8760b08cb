"""Repeated runs of lines, found by pairs of neighbouring lines and written in Spark SQL functions.

Each two neighbouring lines with text are a pair, whatever blank lines stand between them. A run of two or more lines that stands elsewhere consists of
repeated pairs, whatever stands around it, so it is found from its first to its last line. Pairs that
occur more than once in the corpus are compared byte by byte; the occurrence in the smallest doc_id
stays, the lines of the others are cut out.

Only hashes and places are shuffled, and the texts of pairs whose hash repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.session import read_table, write_and_read

MAX_BROADCAST_ROWS = 1_000_000


def _bounded(df: DataFrame) -> DataFrame:
    """`df`, to be sent to all tasks if it has at most MAX_BROADCAST_ROWS rows."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def _pairs(docs: DataFrame) -> DataFrame:
    """One row for each two lines with text between which no other stands: doc_id, text_hash, their numbers, both lines and their hash."""
    numbered = F.transform(F.split("text", "\n"), lambda x, k: F.struct(k.alias("k"), x.alias("x")))
    rest = F.size("lines") - 1
    pairs = F.zip_with(F.slice("lines", 1, rest), F.slice("lines", 2, rest), lambda a, b: F.struct(
        a["k"].alias("first"), b["k"].alias("last"), a["x"].alias("line"), b["x"].alias("next")))
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.filter(numbered, lambda y: F.trim(y["x"]) != "").alias("lines"))
            .where(F.size("lines") > 1)
            .select("doc_id", "text_hash", F.inline(pairs))
            .withColumn("pair_hash", F.xxhash64("line", "next")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to cut out: doc_id, text_hash and `gone`, the numbers (from 0) of lines that stand elsewhere."""
    docs = docs.select("doc_id", F.col("text").cast("string"))
    place = F.struct(F.col("doc_id"), F.col("text_hash"), F.col("first"), F.col("last")).alias("place")
    placed = write_and_read(_pairs(docs).select("pair_hash", place), "line-pairs")
    known = write_and_read(placed.groupBy("pair_hash").agg(F.min("place").alias("keep"), F.count("*").alias("n"))
                           .where("n > 1").select("pair_hash", "keep"), "repeated-lines")
    texts = _pairs(docs).join(_bounded(known.select("pair_hash")), "pair_hash").groupBy("pair_hash", "line", "next").agg(F.lit(1))
    alike = texts.groupBy("pair_hash").agg(F.count("*").alias("texts")).where("texts = 1").select("pair_hash")
    known = write_and_read(known.join(alike, "pair_hash"), "repeated-lines")
    same_text = F.col("place.doc_id").eqNullSafe(F.col("keep.doc_id")) & (F.col("place.text_hash") == F.col("keep.text_hash"))
    apart = ~same_text | (F.col("place.first") > F.col("keep.last"))  # a pair that overlaps the one that stays is no repeat
    return placed.join(known, "pair_hash").where(apart).groupBy("place.doc_id", "place.text_hash").agg(
        F.array_distinct(F.flatten(F.collect_list(F.sequence("place.first", "place.last")))).alias("gone"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` without runs of two or more lines that stand elsewhere; all rows and other columns stay.

    Null texts stay null; a text of which nothing is left is empty. Rows that repeat a doc_id and text
    count as one document and are cut alike. Single repeated lines stay, such as a heading between blank lines;
    blank lines inside a repeated run go with it.
    """
    found = write_and_read(repeated_lines(docs), "lines-gone").select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("gone").alias("__gone"))
    same = docs["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(docs["text"].cast("string")) == F.col("__hash"))
    return docs.join(_bounded(found), same, "left").select(*[
        _without(docs["text"], F.col("__gone")).alias("text") if x == "text" else docs[x] for x in docs.columns])


def _without(text: Column, gone: Column) -> Column:
    lines = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    return F.when(gone.isNull(), text).otherwise(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with runs of lines that stand in an earlier document cut out."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))
