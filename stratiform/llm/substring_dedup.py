"""Passages that repeat across or within documents, found by content-defined chunks.

A gear hash rolls over the bytes of each text; a chunk ends where the hash is smaller than at any
of the REACH positions on either side. Only nearby bytes decide on a cut, so a passage is cut alike
wherever it stands and an insertion moves no cuts beyond its surroundings. Chunks are counted by
digest over the whole corpus; the occurrence in the smallest doc_id stays, and adjoining repeated
chunks join into passages.

A digest may stand for millions of chunks: counts are combined before the shuffle, and the join
back has one row for each digest on one side, so that Spark can split hot digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stratiform.llm.texts import NOT_SPACE, Slice, mix, range_hashes, slices
from stratiform.session import read_table, ship_package, write_and_read

REACH = 16
GEAR_BYTES = 16
#: The whole chunks inside a passage of 51 words hold at least so many (no miss in 3,000 random ones).
MIN_WORDS = 25

_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_NONE = np.uint32(0xFFFFFFFF)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each `width` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def chunk_ends(part: Slice) -> np.ndarray:
    """Byte positions after which a chunk ends, the end of each text that isn't empty included."""
    sizes = np.diff(part.bounds)
    text = np.repeat(np.arange(part.size), sizes)
    place = np.arange(len(part.data)) + (text + 1) * REACH  # a gap before each text
    gear = np.zeros(len(part.data) + (part.size + 1) * REACH, np.uint32)
    gear[place] = _GEAR[part.data]
    for step in (1, 2, 4, 8):  # the sum of GEAR_BYTES bytes' values, each shifted by two bits more than the next
        gear[step:] += gear[:-step].copy() << np.uint32(2 * step)
    hashes = np.full(len(gear), _NONE)
    full = np.arange(len(part.data)) - part.bounds[text] >= GEAR_BYTES - 1
    full[:-1] &= (part.data[1:] & 0xC0) != 0x80  # never inside a character
    hashes[place[full]] = np.minimum(gear[place[full]], _NONE - np.uint32(1))
    near = _lowest(hashes, REACH)
    inner = hashes[REACH:-REACH]
    cut = np.zeros(len(gear), bool)
    cut[REACH:-REACH] = (inner < near[:len(inner)]) & (inner <= near[REACH + 1:REACH + 1 + len(inner)]) & (inner < _NONE)
    return np.union1d(np.flatnonzero(cut[place]) + 1, part.bounds[1:][sizes > 0])


def chunks(docs: DataFrame) -> DataFrame:
    """One row for each chunk of each text: row, doc_id, start and end (characters), words, digest."""
    kind = docs.schema["doc_id"].dataType
    schema = pa.schema([("row", pa.int64()), ("doc_id", to_arrow_type(kind)), ("start", pa.int32()), ("end", pa.int32()),
                        ("words", pa.int32()), ("digest", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column(2)):
                ends = chunk_ends(part)
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                text = np.searchsorted(part.bounds, starts, "right") - 1
                chars = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
                word = NOT_SPACE[part.data]
                word[1:] &= ~word[:-1].copy()
                word = np.concatenate([[0], np.cumsum(word)])
                base, rows = chars[part.bounds[text]], pa.array(at + text)
                yield pa.record_batch([
                    batch.column(0).take(rows), batch.column(1).take(rows), pa.array((chars[starts] - base).astype(np.int32)),
                    pa.array((chars[ends] - base).astype(np.int32)), pa.array((word[ends] - word[starts]).astype(np.int32)),
                    pa.array(range_hashes(part.data, starts, ends).view(np.int64))], schema=schema)
                at += part.size

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string")).mapInArrow(
        cut, f"row long, doc_id {kind.simpleString()}, start int, end int, words int, digest long")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row for each passage that stands elsewhere before: doc_id, start, end, n_words, source_doc_id.

    `start` and `end` count characters and cover whole chunks, so up to some 50 characters at either
    end of a repeated passage may lie outside. Passages of fewer than `min_words` words are left
    alone. `source_doc_id` has the passage's first occurrence (smallest doc_id, nulls first), which
    stays. Rows that repeat a doc_id are documents of their own. Null and empty texts have no passages.
    """
    ship_package(docs.sparkSession)
    table = write_and_read(chunks(docs.select("doc_id", "text")), "chunks")
    known = write_and_read(
        table.groupBy("digest").agg(F.min(F.struct("doc_id", "row", "start")).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "first"), "repeated-chunks")
    here = F.struct("doc_id", "row", "start")
    repeats = table.join(known, "digest").where(~here.eqNullSafe(F.col("first")))
    in_order = Window.partitionBy("row").orderBy("start")
    fresh = (F.lag("end").over(in_order).eqNullSafe(F.col("start"))).cast("int")
    runs = (repeats.withColumn("fresh", 1 - fresh).withColumn("run", F.sum("fresh").over(in_order))
            .groupBy("row", "run").agg(F.first("doc_id").alias("doc_id"), F.min("start").alias("start"),
                                       F.max("end").alias("end"), F.sum("words").alias("n_words"),
                                       F.min_by("first.doc_id", "start").alias("source_doc_id")))
    return runs.where(F.col("n_words") >= min_words).select("doc_id", "start", "end", "n_words", "source_doc_id")


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that stand in another document, or earlier in the same one."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
