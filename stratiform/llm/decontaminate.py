"""Benchmark decontamination: documents that repeat passages of test items.

Each task keeps a positional inverted index of the documents it holds: for every term that the
test items use, the ordered list of its positions. A phrase is looked up from its rarest term on:
the positions of the other terms, shifted by their offsets in the phrase, are intersected with
what is left. Which term is rarest is read from the index at hand. The index is split by document,
as search engines split theirs, so a frequent term or passage burdens no single task and nothing
but the results leaves a task.

The test items are a stated query set. They are sent to the tasks in blocks of at most
BLOCK_BYTES of text, and every block is held against all documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm.texts import ALPHANUMERIC, Slice, slices, words
from stratiform.session import read_table, ship_package

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20


@dataclass
class Phrases:
    """The windows of a block of test items.

    `windows` has an array (n, length) of term numbers for each phrase length, `owners` the item of
    each window, `terms` the sorted hashes of the terms.
    """

    items: list[str]
    terms: np.ndarray
    windows: list[np.ndarray]
    owners: list[np.ndarray]


def phrases(items: list[tuple[str, str | None]], window: int = WINDOW_WORDS) -> Phrases:
    """All runs of `window` consecutive words of each item; a shorter item is one phrase."""
    names = [name for name, _ in items]
    found: dict[int, list[np.ndarray]] = {}
    owners: dict[int, list[int]] = {}
    at = 0
    for part in slices(pa.array([text for _, text in items], pa.string())):
        listed = words(part, ALPHANUMERIC)
        for start, end in zip(listed.bounds[:-1], listed.bounds[1:], strict=True):
            length = int(min(window, end - start))
            for k in range(start, end - length + 1) if length else ():
                found.setdefault(length, []).append(listed.hashes[k:k + length])
                owners.setdefault(length, []).append(at)
            at += 1
    terms = np.unique(np.concatenate([x for lists in found.values() for x in lists])) if found else np.zeros(0, np.uint64)
    return Phrases(names, terms, [np.searchsorted(terms, np.stack(x)) for x in found.values()],
                   [np.array(x) for x in owners.values()])


@dataclass
class PositionalIndex:
    """Postings of a slice of documents: positions by term, each list in order."""

    codes: np.ndarray
    counts: np.ndarray
    firsts: np.ndarray
    span: int

    @staticmethod
    def build(terms: np.ndarray, positions: np.ndarray, n_terms: int, span: int) -> PositionalIndex:
        codes = np.sort(terms * span + positions)
        counts = np.bincount(terms, minlength=n_terms)
        return PositionalIndex(codes, counts, np.cumsum(counts) - counts, span)

    def find(self, windows: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window number, first and last position of every match.

        With `slop` 0 a match is the exact phrase. Otherwise it is a proximity match: every term
        stands at most `slop` words from where the phrase, laid along its rarest term, has it.
        """
        counts = self.counts[windows]
        which = np.flatnonzero(counts.min(axis=1) > 0)
        order = np.argsort(counts[which], axis=1, kind="stable")
        rarest = windows[which, order[:, 0]]
        many = self.counts[rarest]
        row = np.repeat(np.arange(len(which)), many)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
        anchor = self.codes[self.firsts[rarest[row]] + inner] % self.span
        low, high = anchor.copy(), anchor.copy()
        for k in range(1, windows.shape[1]):
            column = order[row, k]
            term = windows[which[row], column]
            place = anchor + column - order[row, 0]
            at = np.searchsorted(self.codes, term * self.span + place - slop)
            code = self.codes[np.minimum(at, len(self.codes) - 1)]
            hit = (at < len(self.codes)) & (code <= term * self.span + place + slop)
            seen = code % self.span
            row, anchor = row[hit], anchor[hit]
            low, high = np.minimum(low[hit], seen[hit]), np.maximum(high[hit], seen[hit])
        return which[row], low, high


def match_slice(part: Slice, wanted: Phrases, slop: int = 0) -> list[dict]:
    """For each text its number of words, its matched word ranges and the items they come from."""
    listed = words(part, ALPHANUMERIC)
    sizes = np.diff(listed.bounds)
    out = [{"n_words": n, "hits": [], "items": []} for n in sizes.tolist()]
    if not len(wanted.terms) or not len(listed.hashes):
        return out
    term = np.searchsorted(wanted.terms, listed.hashes)
    known = np.flatnonzero(wanted.terms[np.minimum(term, len(wanted.terms) - 1)] == listed.hashes)
    gap = max(x.shape[1] for x in wanted.windows) + 2 * slop + 1
    text_of = np.repeat(np.arange(part.size), sizes)
    shift = (np.arange(part.size) + 1) * gap  # keeps a phrase from running on into the next text
    place = np.arange(len(text_of)) + shift[text_of]
    index = PositionalIndex.build(term[known], place[known], len(wanted.terms), int(place[-1]) + 2 * gap)
    begins = listed.bounds[:-1] + shift
    for windows, owners in zip(wanted.windows, wanted.owners, strict=True):
        row, low, high = index.find(windows, slop)
        text = np.searchsorted(begins, low, "right") - 1
        for number in np.unique(text):
            mine = text == number
            flags = np.zeros(sizes[number] + 1, np.int64)
            np.add.at(flags, low[mine] - begins[number], 1)
            np.add.at(flags, high[mine] - begins[number] + 1, -1)
            edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(flags) > 0, [0]]).astype(np.int8)))
            out[number]["hits"] += [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
            out[number]["items"] += [wanted.items[k] for k in np.unique(owners[row[mine]])]
    return out


def _matcher(wanted: Broadcast, slop: int) -> Callable[[Column], Column]:
    ranges = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kind = pa.struct([("n_words", pa.int64()), ("hits", ranges), ("items", pa.list_(pa.string()))])

    @F.arrow_udf("struct<n_words: bigint, hits: array<struct<start: bigint, end: bigint>>, items: array<string>>")
    def match(texts: pa.Array) -> pa.Array:
        return pa.array([x for part in slices(texts) for x in match_slice(part, wanted.value, slop)], kind)

    return match


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """`docs` with n_words, hits (ranges of matched words) and items (matched item ids as strings).

    `items` has item_id and text. Case counts only beyond A-Z; words are runs of ASCII letters,
    digits and characters beyond ASCII. Null texts have no words, null item ids match as "null",
    repeated items count once. Columns of `docs` that are called n_words, hits or items are replaced.
    """
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        wanted = spark.sparkContext.broadcast(phrases([tuple(x) for x in own.collect()], window))
        found.append(_matcher(wanted, slop)(F.col("text").cast("string")).alias(f"__block{block}"))
    wide = docs.select(*[x for x in docs.columns if x not in ("n_words", "hits", "items")], *found)
    names = [x for x in wide.columns if x.startswith("__block")]
    joined = lambda field: F.flatten(F.array(*[F.col(f"{x}.{field}") for x in names]))
    return wide.withColumns({"n_words": F.col(f"{names[0]}.n_words"), "hits": joined("hits"),
                             "items": F.array_sort(F.array_distinct(joined("items")))}).drop(*names)


def hit_words() -> Column:
    """The number of words in any of the ranges `hits`."""
    inside = F.flatten(F.transform("hits", lambda x: F.sequence(x["start"], x["end"] - 1)))
    return F.size(F.array_distinct(inside)).cast("long")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats test items, and which ones."""
    found = find_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                          read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that repeat no passage of the test items, with their own columns only."""
    found = find_passages(docs.select("*", F.struct("*").alias("__row")), items)
    return found.where(F.size("hits") == 0).select("__row.*")
