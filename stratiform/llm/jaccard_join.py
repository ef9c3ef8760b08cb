"""Similarity join of texts by the Jaccard index of their word n-grams, with the n-grams partitioned vertically.

All n-grams have one global order, that of their hashes. Cut into fragments, it cuts every text's set too:

1. Two sets that overlap by 85 % agree entirely in more than a third of their fragments, when a fragment
   holds two to four values. Sets that agree in one of the first POSTED fragments are compared by how many
   of MARKED fragments agree; those with a quarter or more are joined into clusters.
2. Inside clusters the sets are cut anew, into fragments that fit a task whatever the length of the texts.
   Each fragment's overlaps are counted on their own, without the pairs that already differ too much there,
   and the partial counts are summed for each pair. The sums decide.

Texts with equal sets count as one. Lists and clusters of any size are dealt into blocks, and each two blocks
are compared. A pair at 85 % has no common key with a probability of less than one in ten million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm.components import connected_components
from stratiform.llm.near_dedup import _block_pairs, _code, _links, _lists, common_counts
from stratiform.llm.texts import NOT_SPACE, mix, shingle_sets, slices, words
from stratiform.session import read_table, ship_package, write_and_read

POSTED = 24
MARKED = 64
LEAST_SHARE = 0.25
LIST_BLOCK = 256
CLUSTER_BLOCK = 512
FRAGMENT_VALUES = 500_000
MAX_BROADCAST_ROWS = 2_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _levels(size: int, percent: int) -> range:
    """For which powers of two a set, or a partner that is `percent` as large or small, is cut into fragments."""
    level = lambda n: max(3, int(np.log2(max(n, 1) / 2)))
    return range(level(size * percent / 100), level(size * 100 / percent) + 1)


def fragment_marks(values: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of what a sorted set holds in its first POSTED and MARKED fragments; empty ones have none."""
    posted, marked = [], []
    for level in _levels(len(values), percent):
        fragment = values >> np.uint64(64 - level)
        fragment = fragment[:np.searchsorted(fragment, MARKED)]
        starts = np.flatnonzero(np.diff(fragment, prepend=np.uint64(MARKED)))
        if len(starts):
            at = fragment[starts]
            marks = mix(np.add.reduceat(mix(values[:len(fragment)]), starts) + at * _STEP + np.uint64(level))
            posted.append(marks[at < POSTED])
            marked.append(marks)
    none = [np.zeros(0, np.uint64)]
    return np.concatenate(posted or none), np.concatenate(marked or none)


def describe(n_words: int, percent: int):
    """A function on texts: set size, a code of the set, the keys it is posted under, and its marks."""
    kind = pa.struct([("n", pa.int64()), ("code", pa.int64()), ("keys", pa.list_(pa.int64())), ("marks", pa.binary())])

    @F.arrow_udf("struct<n: bigint, code: bigint, keys: array<bigint>, marks: binary>")
    def described(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            for x in shingle_sets(words(part, NOT_SPACE), n_words):
                posted, marked = fragment_marks(x, percent)
                out.append({"n": len(x), "code": _code(x), "keys": posted.view(np.int64), "marks": (marked >> np.uint64(32)).astype(np.uint32).tobytes()})
        return pa.array(out, kind)

    return described


def alike(marks: list[np.ndarray]) -> np.ndarray:
    """Which sets agree in enough fragments to be compared in full."""
    sizes = np.array([len(x) for x in marks])
    values, at = np.unique(np.concatenate(marks), return_inverse=True)
    member = np.zeros((len(marks), len(values)), np.float32)
    member[np.repeat(np.arange(len(marks)), sizes), at] = 1
    return member @ member.T >= LEAST_SHARE * np.minimum(sizes[:, None], sizes)


def clusters(sets: DataFrame) -> DataFrame:
    """(node, root): sets that may be similar, from lists of sets that agree in a fragment."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _lists(batches):
            if len(rows) > 1:
                _, _, side, codes, marks = zip(*rows, strict=True)
                yield _links(np.array(codes), np.array(side), alike([np.frombuffer(x, np.uint32) for x in marks]))

    posted = sets.select(F.explode("keys").alias("key"), "code")
    shared = write_and_read(posted.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
                            .select("key", F.ceil(F.col("size") / LIST_BLOCK).cast("int").alias("blocks")), "shared-fragments")
    # In order of their codes, sets are linked to the smallest one, so that most links of a cluster form a star at once.
    rows = (posted.join(shared, "key").join(sets.select("code", "marks"), "code").select("key", _block_pairs(), "code", "marks")
            .repartition("key", "pair").sortWithinPartitions("key", "pair", "code"))
    return write_and_read(connected_components(rows.mapInArrow(link, "a long, b long")), "clusters")


def partial_overlaps(members: DataFrame, n_words: int, percent: int) -> DataFrame:
    """For each fragment and two blocks of a cluster, the overlaps of all pairs that it doesn't rule out.

    `members` has cluster, blocks, fragments, code, copies and text. A row holds the sets present (codes,
    sizes, copies, side) and the pairs: places in these lists, and common values in this fragment.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch["text"]):
                rows = batch.slice(done, part.size).drop_columns(["text"]).to_pylist()
                done, out = done + part.size, []
                for row, values in zip(rows, shingle_sets(words(part, NOT_SPACE), n_words), strict=True):
                    edges = np.array([(k << 64) // row["fragments"] for k in range(1, row["fragments"])], np.uint64)
                    out += [row | {"n": len(values), "fragment": k, "held": x.tobytes()} for k, x in enumerate(np.split(values, np.searchsorted(values, edges)))]
                yield pa.RecordBatch.from_pylist(out, segment_schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _lists(batches):
            (pair, _), rows = rows[0][:2], list({x[3]: x for x in rows}.values())
            _, _, side, codes, copies, sizes, held = zip(*rows, strict=True)
            sets, sizes = [np.frombuffer(x, np.uint64) for x in held], np.array(sizes)
            own, common = np.array([len(x) for x in sets]), common_counts(sets)
            # Sets that overlap by `percent` differ by at most this share of their sizes, in all fragments together.
            differ, total = own[:, None] + own - 2 * common, sizes[:, None] + sizes
            possible = (common > 0) & ((100 + percent) * differ <= (100 - percent) * total)
            a, b = np.nonzero(np.triu(possible, 1))
            yield pa.RecordBatch.from_pylist([{"pair": pair, "side": side, "codes": codes, "copies": copies, "sizes": sizes.tolist(), "a": a.astype(np.int32).tobytes(),
                                               "b": b.astype(np.int32).tobytes(), "common": common[a, b].astype(np.int32).tobytes()}], count_schema)

    columns = [(x, pa.int64()) for x in ("cluster", "blocks", "fragments", "code", "copies", "n", "fragment")]
    segment_schema = pa.schema([*columns, ("held", pa.binary())])
    count_schema = pa.schema([("pair", pa.string()), *[(x, pa.list_(pa.int64())) for x in ("side", "codes", "copies", "sizes")],
                              *[(x, pa.binary()) for x in ("a", "b", "common")]])
    cuts = members.select("cluster", "blocks", "fragments", "code", "copies", "text").mapInArrow(
        cut, f"{', '.join(f'{x} long' for x, _ in columns)}, held binary")
    dealt = cuts.select("cluster", _block_pairs(), "fragment", "code", "copies", "n", "held").select(
        F.concat_ws(" ", "cluster", "pair").alias("pair"), "fragment", "side", "code", "copies", "n", "held")
    return dealt.repartition("pair", "fragment").sortWithinPartitions("pair", "fragment", "code").mapInArrow(
        count, "pair string, side array<bigint>, codes array<bigint>, copies array<bigint>, sizes array<bigint>, a binary, b binary, common binary")


def summed_links(partial: DataFrame, percent: int) -> DataFrame:
    """Sum the partial overlaps of each pair: links (a, b) that connect all similar sets, and (a, a, links) counts."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _lists(batch.select(["pair", "pair", *batch.schema.names[1:]]) for batch in batches):
            known = {code: x for row in rows for code, *x in zip(row[3], row[2], row[4], row[5], strict=True)}
            codes = np.array(list(known))
            side, copies, sizes = np.array(list(known.values())).T
            place = {x: k for k, x in enumerate(known)}
            common = np.zeros((len(codes), len(codes)), np.int64)
            for row in rows:
                at = np.array([place[x] for x in row[3]])
                a, b, n = (np.frombuffer(x, np.int32) for x in row[6:])
                common[at[a], at[b]] += n
                common[at[b], at[a]] += n
            near = (common > 0) & (100 * common >= percent * (sizes[:, None] + sizes - common))
            found = _links(codes, side, near | np.eye(len(codes), dtype=bool))
            # Two sets of one block meet in several pairs of blocks; only one of these counts them.
            once = near & ((side[:, None] // 2 != side // 2) | (side % 2 == 1)[:, None])
            counts = once @ copies
            yield pa.record_batch({"a": found["a"], "b": found["b"], "links": pa.array(np.zeros(len(found), np.int64))})
            yield pa.record_batch({"a": codes[counts > 0], "b": codes[counts > 0], "links": counts[counts > 0]})

    return partial.repartition("pair").sortWithinPartitions("pair").mapInArrow(add, "a long, b long, links long")


def similar_texts(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: doc_id, n_shingles, component_id and links.

    Documents whose sets of distinct `n_words`-word n-grams have an intersection of at least `percent` per
    cent of their union are linked; `links` counts a document's partners, and linked documents form a
    component, named by its smallest doc_id. Words stand between ASCII white space, A-Z counts as a-z. A
    text of fewer words is one n-gram; null texts and texts without words are linked with nothing. A null
    doc_id names a component only if all its documents have none. Repeated rows are documents of their own.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.col("text").cast("string"))
    rows = write_and_read(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), describe(n_words, percent)("text").alias("s"))
                          .select("doc_id", "text_hash", "s.*"), "described")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    sets = write_and_read(rows.where("n > 0").groupBy("code").agg(
        first, F.count("*").alias("copies"), F.first("n").alias("n"), F.first("keys").alias("keys"), F.first("marks").alias("marks"))
        .select("code", "first.doc_id", "first.text_hash", "copies", "n", "keys", "marks"), "sets")
    near = clusters(sets)
    found = sets.select("code", "doc_id", "text_hash", "copies", "n").join(near.select(F.col("node").alias("code"), F.col("root").alias("cluster")), "code")
    sizes = found.groupBy("cluster").agg(F.ceil(F.count("*") / CLUSTER_BLOCK).alias("blocks"), F.sum("n").alias("values"))
    sizes = sizes.select("cluster", "blocks", F.ceil(2 * F.col("values") / F.col("blocks") / FRAGMENT_VALUES).alias("fragments"))
    members = write_and_read(found.join(sizes, "cluster").drop("n"), "members")
    members = F.broadcast(members) if members.count() <= MAX_BROADCAST_ROWS else members
    same = docs["doc_id"].eqNullSafe(members["doc_id"]) & (F.xxhash64(docs["text"]) == members["text_hash"])
    links = write_and_read(summed_links(partial_overlaps(docs.join(members, same), n_words, percent), percent), "links")
    named = sets.select("code", "doc_id", "copies").join(connected_components(links).withColumnRenamed("node", "code"), "code", "left")
    root = F.coalesce("root", "code")
    least = named.groupBy(root.alias("root")).agg(F.min("doc_id").alias("component_id"))
    partners = links.where("a = b").groupBy(F.col("a").alias("code")).agg(F.sum("links").alias("links"))
    named = named.withColumn("root", root).join(least, "root").join(partners, "code", "left")
    named = write_and_read(named.select("code", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "components")
    alone = F.col("n") == 0
    return rows.join(named, "code", "left").select("doc_id", F.col("n").alias("n_shingles"), F.when(alone, F.col("doc_id")).otherwise(
        F.col("component_id")).alias("component_id"), F.coalesce("links", F.lit(0)).alias("links"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share at least 85 % of their four-word n-grams, by component, with their number of links."""
    return similar_texts(read_table(spark, data_dir, "documents"), n_words=4, percent=85)
