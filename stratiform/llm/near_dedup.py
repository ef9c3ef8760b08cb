"""Near duplicates: texts whose sets of word shingles overlap by a given percentage, and their groups.

1. Each text's shingles are hashed by one function; its SKETCH smallest values are its sketch.
2. Inverted lists: each two neighbouring values among the KEYED smallest ones are a key. Of the
   smallest values of the union of two similar texts most are common, so such texts share a key
   unless no two of KEYED neighbours are both common (about 2 in 10 million pairs at 85 %).
3. In every list, sketches of unions estimate the overlap. Texts that may be near each other, with
   a margin of over five standard errors, are joined into clusters.
4. Inside clusters the exact overlap of whole shingle sets decides on every pair of texts.

Texts with equal sets count as one from the start. Lists and clusters of any size are dealt into
blocks and each two blocks are compared; two blocks give at most one link a text, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm.components import connected_components
from stratiform.llm.texts import NOT_SPACE, mix, shingle_sets, slices, words
from stratiform.session import read_table, ship_package, write_and_read

KEYED = 24
SKETCH = 64
MARGIN = 25
LIST_BLOCK = 256
CLUSTER_BLOCK = 512
MAX_BROADCAST_ROWS = 2_000_000


def _code(shingles: np.ndarray) -> int:
    """One number for a whole set; 0 for the empty one."""
    return int(np.add.reduce(mix(shingles)).view(np.int64)) if len(shingles) else 0


def _keys(smallest: np.ndarray) -> np.ndarray:
    """Keys of neighbouring values; a single value is its own key."""
    return mix(smallest[:-1] * np.uint64(3) + smallest[1:]).view(np.int64) if len(smallest) > 1 else smallest.view(np.int64)


def sketch(n_words: int):
    """A function on texts: set size, a code of the set, keys for inverted lists, and the sketch."""
    kind = pa.struct([("n", pa.int64()), ("code", pa.int64()), ("keys", pa.list_(pa.int64())), ("sketch", pa.binary())])

    @F.arrow_udf("struct<n: bigint, code: bigint, keys: array<bigint>, sketch: binary>")
    def made(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            for x in shingle_sets(words(part, NOT_SPACE), n_words):
                out.append({"n": len(x), "code": _code(x), "keys": _keys(x[:KEYED]),
                            "sketch": (x[:SKETCH] >> np.uint64(32)).astype(np.uint32).tobytes()})
        return pa.array(out, kind)

    return made


def _roots(near: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first member that each one is connected to."""
    roots = np.arange(len(near))
    while True:
        new = np.minimum(roots, np.where(near, roots, len(near)).min(axis=1))
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def estimated(sketches: list[np.ndarray]) -> np.ndarray:
    """Overlap of each two sets from the sketch of their union: its smallest values up to where both are complete."""
    sizes = np.array([len(x) for x in sketches])
    values, at = np.unique(np.concatenate(sketches), return_inverse=True)
    member = np.zeros((len(sketches), len(values)), np.float32)
    member[np.repeat(np.arange(len(sketches)), sizes), at] = 1
    common = member @ member.T
    last = np.where(sizes < SKETCH, len(values) - 1, at[np.cumsum(sizes) - 1])
    below = np.cumsum(member, axis=1)[:, last]
    below = np.minimum(below, np.diag(below)[:, None])
    return common / np.maximum(1, below + below.T - common)


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The exact number of common values of each two sets (uint64, sorted, distinct)."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(x) for x in sets])
    values, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    counts = np.zeros((n, n), np.int64)
    frequent = np.flatnonzero(times > 16)
    for k in range(0, len(frequent), 4096):
        column = np.full(len(values), -1)
        column[frequent[k:k + 4096]] = np.arange(len(frequent[k:k + 4096]))
        some = column[at] >= 0
        member = np.zeros((n, 4096), np.float32)
        member[owner[some], column[at[some]]] = 1
        counts += (member @ member.T).astype(np.int64)
    some = (times[at] > 1) & (times[at] <= 16)
    order = np.argsort(at[some], kind="stable")
    value, holder = at[some][order], owner[some][order]
    for shift in range(1, 16):
        same = np.flatnonzero(value[shift:] == value[:-shift])
        if not len(same):
            break
        pairs = np.bincount(holder[same] * n + holder[same + shift], minlength=n * n).reshape(n, n)
        counts += pairs + pairs.T
    np.fill_diagonal(counts, [len(x) for x in sets])
    return counts


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Consecutive rows with equal first two columns."""
    held, key = [], None
    for batch in batches:
        for row in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if row[:2] != key and held:
                yield held
                held = []
            key = row[:2]
            held.append(row)
    if held:
        yield held


def _links(codes: np.ndarray, side: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    """Links that connect what `near` connects; those inside a block only where `side` (see _block_pairs) is odd."""
    block = side // 2
    inner, roots = _roots(near & (block[:, None] == block)), _roots(near)
    every = np.arange(len(roots))
    own, across = np.flatnonzero((inner != every) & (side % 2 == 1)), np.flatnonzero((inner == every) & (roots != every))
    return pa.record_batch({"a": codes[np.concatenate([inner[own], roots[across]])], "b": codes[np.concatenate([own, across])]})


def _block_pairs() -> Column:
    """Columns `pair` and `side`: a set's own block, by `code`, is compared with each other one of `blocks`.

    `side` is twice the own block, plus one in the single pair that gives the links inside that block.
    """
    own = F.pmod(F.xxhash64("code"), "blocks").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (x != own) | (F.col("blocks") == 1))
    return F.inline(F.transform(others, lambda x: F.struct(
        (F.least(x, own) * F.col("blocks") + F.greatest(x, own)).alias("pair"),
        (own * 2 + (x == (own + 1) % F.col("blocks")).cast("int")).alias("side"))))


def clusters(sketched: DataFrame, percent: int) -> DataFrame:
    """(node, root): sets that may overlap by `percent`, by inverted lists and estimates."""
    least = (percent - MARGIN) / 100

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _lists(batches):
            if len(rows) > 1:
                _, _, side, codes, sketches = zip(*rows, strict=True)
                near = estimated([np.unique(np.frombuffer(x, np.uint32)) for x in sketches]) >= least
                yield _links(np.array(codes), np.array(side), near)

    sets = write_and_read(sketched.where("n > 0").select("code", "keys", "sketch").dropDuplicates(["code"]), "sketches")
    posted = sets.select(F.explode("keys").alias("key"), "code").distinct()
    shared = write_and_read(posted.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
                            .select("key", F.ceil(F.col("size") / LIST_BLOCK).cast("int").alias("blocks")), "shared-keys")
    listed = write_and_read(posted.join(shared, "key"), "lists")
    rows = (listed.join(sets.select("code", "sketch"), "code").select("key", _block_pairs(), "code", "sketch")
            .repartition("key", "pair").sortWithinPartitions("key", "pair"))
    return write_and_read(connected_components(rows.mapInArrow(link, "a long, b long")), "clusters")


def confirmed_links(docs: DataFrame, found: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Links (a, b) between sets of a cluster that overlap by `percent`, enough to connect all that do.

    `found` has doc_id, code and cluster, one document for each set. Clusters are dealt into blocks
    of about CLUSTER_BLOCK texts and each two blocks are compared.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _lists(batches):
            _, _, side, codes, texts = zip(*{row[3]: row for row in rows}.values(), strict=True)
            sets = [x for part in slices(pa.array(texts, pa.large_string())) for x in shingle_sets(words(part, NOT_SPACE), n_words)]
            sizes = np.array([len(x) for x in sets])
            common = common_counts(sets)
            yield _links(np.array(codes), np.array(side), 100 * common >= percent * (sizes[:, None] + sizes - common))

    sizes = found.groupBy("cluster").agg(F.ceil(F.count("*") / CLUSTER_BLOCK).cast("int").alias("blocks"))
    found = write_and_read(found.join(sizes, "cluster"), "members")
    members = F.broadcast(found) if found.count() <= MAX_BROADCAST_ROWS else found
    same = docs["doc_id"].eqNullSafe(members["doc_id"]) & (F.xxhash64(docs["text"]) == members["text_hash"])
    return (docs.join(members, same).select("cluster", _block_pairs(), "code", "text")
            .repartition("cluster", "pair").sortWithinPartitions("cluster", "pair").mapInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: doc_id, text_hash, n_shingles, component_id and kept.

    Documents whose sets of distinct `n_words`-word shingles have an intersection of at least `percent`
    per cent of their union are linked; linked documents form a component, named by its smallest
    doc_id, which stays. Words stand between ASCII white space, A-Z counts as a-z. A text of fewer words
    is one shingle; null texts and texts without words are linked with nothing. A null doc_id names a
    component only if all its documents have none. Rows that repeat a doc_id share one decision.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.col("text").cast("string"))
    rows = write_and_read(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sketch(n_words)("text").alias("s"))
                          .select("doc_id", "text_hash", "s.*"), "sketched")
    sets = write_and_read(rows.where("n > 0").groupBy("code").agg(F.min(F.struct(
        F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")).select("code", "first.doc_id", "first.text_hash"), "sets")
    near = clusters(rows, percent)
    found = sets.join(near.select(F.col("node").alias("code"), F.col("root").alias("cluster")), "code")
    groups = connected_components(confirmed_links(docs, found, n_words, percent))
    named = sets.join(groups.withColumnRenamed("node", "code"), "code")
    least = write_and_read(named.groupBy("root").agg(F.min("doc_id").alias("component_id")), "components")
    grouped = named.join(least, "root").select("code", "component_id")
    alone = sets.join(grouped, "code", "left_anti").select("code", F.col("doc_id").alias("component_id"))
    names = write_and_read(grouped.unionByName(alone), "components")
    name = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(names, "code", "left").select("doc_id", "text_hash", F.col("n").alias("n_shingles"), name.alias("component_id"),
                                                   name.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles, one of which stays."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), n_words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents of which no near duplicate stays instead, each once, with all their columns."""
    found = near_duplicates(docs, n_words, percent).where("kept").groupBy("doc_id", "text_hash").count()
    found = write_and_read(found.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"),
                                        F.col("count").alias("__rows")), "kept")
    same = docs["doc_id"].eqNullSafe(found["__id"]) & (F.xxhash64(docs["text"].cast("string")) == found["__hash"])
    stay = docs.join(found, same)
    once = stay.where("__rows = 1").select(*[docs[x] for x in docs.columns])
    return once.unionByName(stay.where("__rows > 1").dropDuplicates(["__id", "__hash"]).select(*[docs[x] for x in docs.columns]))
