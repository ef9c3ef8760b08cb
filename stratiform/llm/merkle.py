"""A Merkle manifest of a dataset: one root hash that vouches for every row, and for each row a witness.

Rows are the leaves. Those of a partition (here: a language) form a tree, and the roots of these trees form
the top one. A node is the SHA-256 hash of up to eight consecutive children, written as hex digits.

Leaves are appended from left to right. A node stays open until its run of eight is complete; then each leaf
below it gets the new siblings appended to its witness. One task does so for an aligned block of leaves. The
roots of the blocks are in turn appended to the next tree above, and so on, so a tree of any size takes a few
passes, each over 1/4096 of the rows of the one before.
"""

from __future__ import annotations

from binascii import hexlify, unhexlify
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stratiform.session import ship_package, write_and_read

FANOUT = 8
BLOCK_HEIGHT = 4


def row_digest(*columns: Column) -> Column:
    """The hash of a row: of each value its UTF-8 length, a colon and the value as text, `-` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


class OpenTree:
    """The open right edge of a tree of a given height, to which nodes are appended."""

    def __init__(self, height: int) -> None:
        self.height = height
        self.witnesses: list[bytearray] = []
        self.open: list[list[tuple[bytes, range]]] = [[] for _ in range(height + 1)]

    def append(self, digest: bytes) -> None:
        leaf = len(self.witnesses)
        self.witnesses.append(bytearray())
        self.open[0].append((digest, range(leaf, leaf + 1)))
        level = 0
        while level < self.height and len(self.open[level]) == FANOUT:
            self._close(level)
            level += 1

    def _close(self, level: int) -> None:
        """Put the run of a level under one node; its members are siblings from now on."""
        run, self.open[level] = self.open[level], []
        digests = [x for x, _ in run]
        for k, (_, leaves) in enumerate(run):
            siblings = unhexlify(b"".join(digests[:k] + digests[k + 1:]))
            for leaf in leaves:
                self.witnesses[leaf] += siblings
        self.open[level + 1].append((sha256(b"".join(digests)).hexdigest().encode(), range(run[0][1].start, run[-1][1].stop)))

    def root(self) -> bytes:
        """Close what is still open and return the top node."""
        for level in range(self.height):
            if self.open[level]:
                self._close(level)
        return self.open[self.height][0][0]


def height_of(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // FANOUT), height + 1
    return height


def _close_blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Add `witness` and `top` (the block's root) to sorted nodes, block by block; blocks are up to `most` levels high."""
    held: list[pa.RecordBatch] = []
    tree, now = OpenTree(0), None

    def closed() -> pa.RecordBatch:
        rows, top = pa.concat_batches(held), tree.root().decode()
        return pa.record_batch([*rows.columns, pa.array(map(bytes, tree.witnesses), pa.binary()), pa.array([top] * len(rows))],
                               [*rows.schema.names, "witness", "top"])

    for batch in batches:
        at = 0
        keys = zip(batch["tree"].to_pylist(), batch["block"].to_pylist(), strict=True)
        for key, rows in groupby(keys):
            size = len(list(rows))
            part, at = batch.slice(at, size), at + size
            if key != now:
                if held:
                    yield closed()
                held, now, tree = [], key, OpenTree(min(most, height_of(part["total"][0].as_py())))
            held.append(part)
            for digest in part["digest"].to_pylist():
                tree.append(digest.encode())
    if held:
        yield closed()


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add `index`, each node's place in its `tree` from 0 by `order`, and `total`, the tree's number of nodes.

    Nodes are sorted in ranges; the places before each range come from counts, so no tree is one task's work.
    """
    rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = write_and_read(rows.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33)), "sorted-nodes")
    parts = rows.groupBy("tree", "_part").agg(F.count("*").alias("_size"), F.min("_row").alias("_first"))
    tree = Window.partitionBy("tree")
    before = F.sum("_size").over(tree.orderBy("_part")) - F.col("_size")
    places = parts.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_size").over(tree).alias("total"))
    return rows.join(places, ["tree", "_part"]).withColumn("index", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def _rooted(nodes: DataFrame, height: int) -> DataFrame:
    """Numbered nodes with the `witness` and the root (`top`) of their tree, by blocks of `height` levels."""
    block = FANOUT ** height
    blocks = nodes.withColumn("block", F.expr(f"index div {block}"))
    schema = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in blocks.schema)
    closed = write_and_read(blocks.repartition("tree", "block").sortWithinPartitions("tree", "block", "index")
                            .mapInArrow(lambda batches: _close_blocks(batches, height), f"{schema}, witness binary, top string"), "witnesses")
    if closed.where(F.col("total") > block).isEmpty():
        return closed.drop("block")
    roots = closed.where(F.col("index") % block == 0).select(
        "tree", F.col("block").alias("index"), F.ceil(F.col("total") / block).alias("total"), F.col("top").alias("digest"))
    above = _rooted(roots, height).select("tree", F.col("index").alias("block"), F.col("witness").alias("_above"), F.col("top").alias("_top"))
    return (closed.join(above, ["tree", "block"]).withColumn("witness", F.concat("witness", "_above"))
            .withColumn("top", F.col("_top")).drop("block", "_above", "_top"))


def manifest(rows: DataFrame, partition: str, key: str, keep: list[str] | None = None,
             block_height: int = BLOCK_HEIGHT) -> DataFrame:
    """One row for each row of a dataset: `key`, leaf, subroot, root, witness and place, and the columns `keep`.

    `leaf` hashes all columns but those of `keep`. Leaves of equal `partition` (null is one, and first) form a
    tree, in order of `key`, nulls first; equal keys are ordered by leaf, so repeated rows do not change a hash.
    `witness` holds the siblings from the leaf up to the root, 32 bytes each; `place` holds what `folded_root`
    needs to put them together. A task closes blocks of 8**`block_height` leaves. An empty dataset has an empty manifest.
    """
    ship_package(rows.sparkSession)
    keep = keep or []
    name = F.coalesce(F.concat(F.lit("="), F.col(partition).cast("string")), F.lit(""))
    leaves = rows.select(name.alias("tree"), F.col(key).alias("key"), row_digest(*[rows[x] for x in rows.columns if x not in keep]).alias("digest"),
                         F.struct(F.lit(0).alias("_"), *keep).alias("kept"))
    below = _rooted(_numbered(leaves, ["key", "digest"]), block_height)
    trees = below.where("index = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
    above = _rooted(_numbered(trees, ["name"]), block_height).select(
        F.col("name").alias("tree"), F.col("witness").alias("_above"), F.col("top").alias("root"), F.col("index").alias("_index"), F.col("total").alias("_total"))
    place = F.array("index", "total", "_index", "_total")
    return below.join(above, "tree").select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("witness", "_above").alias("witness"), place.alias("place"), *[F.col("kept")[x].alias(x) for x in keep])


def witness_digest(witness: Column) -> Column:
    """The hash of all siblings, written as hex digits."""
    return F.sha2(F.lower(F.hex(witness)), 256)


def fold(leaf: str, witness: bytes, place: list[int]) -> str:
    """The root that a leaf and the siblings of its witness lead to."""
    digest, siblings, at = leaf.encode(), hexlify(witness), 0
    for index, total in zip(place[::2], place[1::2], strict=True):
        while total > 1:
            own, run = index % FANOUT, min(FANOUT, total - index // FANOUT * FANOUT)
            left, end = at + 64 * own, at + 64 * (run - 1)
            digest = sha256(siblings[at:left] + digest + siblings[left:end]).hexdigest().encode()
            index, total, at = index // FANOUT, -(-total // FANOUT), end
    return digest.decode()


@F.arrow_udf(StringType())
def folded_root(leaf: pa.Array, witness: pa.Array, place: pa.Array) -> pa.Array:
    """`fold` for columns: a row at hand is the one in the manifest if its digest leads to the manifest's root."""
    return pa.array(map(fold, leaf.to_pylist(), witness.to_pylist(), place.to_pylist()), pa.string())
