"""Exact duplicates: texts that are the same when A-Z counts as a-z.

Documents arrive in batches. Every finished batch is an immutable snapshot: one row for each
distinct text digest, dealt into shards, and a static binary fuse filter for each shard. The
digests of a new batch are grouped among themselves, then screened by the filters of the
snapshots before it; only those that may be known are joined with the snapshot's exact rows.
Before groups of copies are reported, the bytes of their texts are compared.

Only digests (32 bytes a document) and the texts of found copies are shuffled. A group may hold
most of the rows: groups are counted before the shuffle, and joins keep single rows on one side.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from stratiform.llm.fuse_filter import FuseFilter
from stratiform.session import read_table, ship_package, write_and_read

SHARD_KEYS = 1_000_000
MAX_BROADCAST_KEYS = 20_000_000
GROUP = ["digest", "batch", "keep_id", "group_size"]


def _lowered(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes with A-Z as a-z; null is empty."""
    return [x.lower() for x in texts.fill_null("").cast(pa.large_binary()).to_pylist()]


def _keys(digests: list[bytes]) -> np.ndarray:
    """The first 8 bytes of each digest as a number: the key in filters."""
    return np.frombuffer(b"".join(x[:8] for x in digests), "<u8").astype(np.uint64)


@F.arrow_udf(BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each whole text, A-Z taken as a-z; null counts as empty."""
    return pa.array([hashlib.sha256(x).digest() for x in _lowered(texts)], pa.binary())


def _shard(shards: int) -> Column:
    """The shard of a digest, told by its bytes 8 to 11."""
    return (F.conv(F.hex(F.substring("digest", 9, 4)), 16, 10).cast("long") % shards).cast("int").alias("shard")


def _shards_for(keys: int) -> int:
    return 8 * max(1, -(-keys // SHARD_KEYS))


def _read_filter(x: Row | pd.Series) -> FuseFilter:
    return FuseFilter(int(x["seed"]), int(x["segment"]), int(x["segments"]), np.frombuffer(x["prints"], np.uint16))


def digest_groups(rows: DataFrame) -> DataFrame:
    """One row for each batch and digest: the largest doc_id and the number of rows."""
    return rows.groupBy("digest", "batch").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def build_filters(snapshot: DataFrame, shards: int) -> DataFrame:
    """A fuse filter for each shard of a snapshot's digests."""
    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        made = FuseFilter.build(_keys(rows.digest.tolist()))
        return pd.DataFrame({"shard": [key[0]], "seed": [made.seed], "segment": [made.segment],
                             "segments": [made.segments], "prints": [made.prints.tobytes()]})

    return (snapshot.select("digest", _shard(shards)).groupBy("shard")
            .applyInPandas(build, "shard int, seed int, segment int, segments int, prints binary"))


def screen(groups: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """Those of `groups` whose digest may be in the snapshot that `filters` belong to."""
    def test(rows: pd.DataFrame, made: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or made.empty:
            return rows[GROUP].iloc[:0]
        return rows.loc[_read_filter(made.iloc[0]).contains(_keys(rows.digest.tolist())), GROUP]

    return (groups.select(*GROUP, _shard(shards)).groupBy("shard").cogroup(filters.groupBy("shard"))
            .applyInPandas(test, groups.select(*GROUP).schema))


def compare_bytes(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """`copies` after comparing whole texts; unlike texts under one digest end the job.

    Texts that are no copies are held back by fuse filters over the digests of `copies`. Tasks build
    them, and they are sent to all tasks, at about 2.3 bytes a key, if they have at most
    MAX_BROADCAST_KEYS keys; beyond that the join sorts the texts out.
    """
    known, size = None, copies.count()
    shards = _shards_for(size)
    if size <= MAX_BROADCAST_KEYS:
        known = docs.sparkSession.sparkContext.broadcast(
            {x["shard"]: _read_filter(x) for x in build_filters(copies, shards).toLocalIterator()})

    def maybe_known(digests: list[bytes]) -> np.ndarray:
        keys, found = _keys(digests), np.zeros(len(digests), bool)
        own = np.frombuffer(b"".join(x[8:12] for x in digests), ">u4") % shards
        for shard, made in known.value.items():
            mine = own == shard
            found[mine] = made.contains(keys[mine])
        return found

    @F.arrow_udf("struct<digest: binary, bytes: binary>")
    def candidate(texts: pa.Array) -> pa.Array:
        lowered = _lowered(texts)
        digests = [hashlib.sha256(x).digest() for x in lowered]
        keep = maybe_known(digests) if known else np.ones(len(digests), bool)
        rows = [{"digest": d, "bytes": x} if k else None for d, x, k in zip(digests, lowered, keep, strict=True)]
        return pa.array(rows, pa.struct([("digest", pa.binary()), ("bytes", pa.binary())]))

    texts = (docs.select(candidate("text").alias("c")).where("c is not null").select("c.*")
             .groupBy("digest", "bytes").agg(F.lit(1).alias("one"))
             .groupBy("digest").agg(F.count("*").alias("texts")))
    alike = F.when(F.col("texts") == 1, F.col("group_size")).otherwise(F.raise_error(F.lit("unlike texts, one digest")))
    return copies.join(texts, "digest").select("digest", "keep_id", alike.alias("group_size"))


def exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """One row for each document: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the largest doc_id stays. The documents are taken as `batches` deliveries, each
    screened against the snapshots of those before it. Null texts count as empty. Rows that repeat
    a doc_id with an equal text are all counted and share one decision; a null doc_id never wins
    over another. An empty table gives an empty result; columns besides doc_id and text are not read.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")
    rows = write_and_read(docs.select("doc_id", text_digest("text").alias("digest"), batch.alias("batch")), "digests")
    shards = _shards_for(rows.count())
    found, snapshots = [], []
    for number in range(batches):
        groups = write_and_read(digest_groups(rows.where(F.col("batch") == number)), "snapshots")
        found.append(groups.where("group_size > 1").select(*GROUP))
        for snapshot, filters in snapshots:
            maybe = write_and_read(screen(groups, filters, shards), "screened")
            found.append(maybe.join(snapshot.select("digest"), "digest", "left_semi").select(*GROUP))
            found.append(snapshot.join(maybe.select("digest"), "digest", "left_semi").select(*GROUP))
        if number < batches - 1:
            snapshots.append((groups, write_and_read(build_filters(groups, shards), "filters")))
    parts = found[0]
    for part in found[1:]:
        parts = parts.unionByName(part)
    copies = write_and_read(parts.distinct().groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")), "copies")
    copies = write_and_read(compare_bytes(docs, copies), "copies")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(copies, "digest", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def mark_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of others, and which of each group stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
