"""How the tokens of two tokenizers line up over the same texts.

A byte-level BPE tokenizer (A) and a SentencePiece model (B) cut a text at different places. Where both
end a token, the text is cut into groups; the last tokens of a group are linked. Most groups hold one
token of each side with the same bytes. These need no pairs: a map from each A id to the B id of equal
bytes is made beforehand, and they are counted in a vector over A's vocabulary. Only the links of the
other groups are counted and shuffled as pairs.

Neither tokenizer merges across a single space between two words, so a text is aligned stretch by stretch,
and each task remembers the stretches that it has met. The links of each text are written once; counting
them and looking the counts up are two passes over that table.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stratiform.llm.packing import WORD_PATTERN
from stratiform.session import read_table, ship_package, write_and_read

TOKENIZER_A, TOKENIZER_B = "byte_bpe_50k.json", "piece_bpe_32k.model"
REMEMBERED = 500_000
BATCH_WORDS = 20_000
BATCH_TEXTS = 256

#: Where a text may be cut: a single space between two other characters.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_RARE_SPACE = re.compile(r"[^\S \n]")


def _bytes_of_a(file: str) -> tuple[list[bytes], set[int]]:
    """The bytes of each id, and the special ids.

    In the vocabulary a byte stands as itself if printable, else as the next free character from 256 on.
    """
    tokenizer = Tokenizer.from_file(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {k: x.content.encode() for k, x in tokenizer.get_added_tokens_decoder().items()}
    size = tokenizer.get_vocab_size()
    return [special[k] if k in special else bytes(byte_of[c] for c in tokenizer.id_to_token(k)) for k in range(size)], set(special)


def _bytes_of_b(model: SentencePieceProcessor) -> list[bytes]:
    pieces = [model.id_to_piece(k) for k in range(model.vocab_size())]
    return [bytes([int(x[3:5], 16)]) if model.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(pieces)]


class _Numbered(dict):
    """Numbers stretches in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Aligner:
    """Both tokenizers, and the stretches that they have aligned.

    For each known stretch there is a row of `numbers` (A tokens, B tokens, groups, and 1 if the tokens
    give its bytes back), its groups as text and its links as codes.
    """

    def __init__(self, file_a: str, file_b: str) -> None:
        self.model = SentencePieceProcessor(model_file=file_b)
        self.bytes_b = _bytes_of_b(self.model)
        self.bytes_a, special = _bytes_of_a(file_a)
        ranks = {x: k for k, x in enumerate(self.bytes_a) if k not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.size_a, self.size_b = (np.array([len(x) for x in y]) for y in (self.bytes_a, self.bytes_b))
        longest = max(len(self.bytes_a), len(self.bytes_b))
        self.names = [[f"{k}{mark}" for k in range(longest)] for mark in (",", "|", ";")]
        self.forget()

    def forget(self) -> None:
        self.known = _Numbered()
        self.texts: list[bytes] = []
        self.links: list[bytes] = []
        self.numbers = np.zeros((0, 4), np.int64)

    def learn(self, words: list[str]) -> None:
        """Align new stretches, each with a space before it."""
        ids_a, ids_b = [self.encoding.encode_ordinary(f" {x}") for x in words], self.model.encode(words, num_threads=1)
        same = self._given_back(words, ids_a, ids_b)
        ids_a, ids_b = ([x if ok else [] for x, ok in zip(ids, same, strict=True)] for ids in (ids_a, ids_b))
        a, b = (np.fromiter((k for x in ids for k in x), np.int64) for ids in (ids_a, ids_b))
        a_at, b_at = (np.cumsum([0, *map(len, ids)]) for ids in (ids_a, ids_b))
        # All stretches stand back to back, so one running count of bytes serves for both sides.
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        common, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        links = link_codes(a[last_a], b[last_b], len(self.bytes_b)).tobytes()
        group_at = np.searchsorted(last_a, a_at)
        self.numbers = np.concatenate([self.numbers, np.stack([np.diff(a_at), np.diff(b_at), np.diff(group_at), same], axis=1)])
        # A's tokens of a group, then B's; another mark follows the last one of each side.
        ids, side = np.concatenate([a, b]), np.concatenate([group_a * 2, group_b * 2 + 1])
        order = np.argsort(side, kind="stable")
        mark = np.where(np.diff(side[order], append=-1) != 0, 1 + side[order] % 2, 0)
        parts = [self.names[m][k] for m, k in zip(mark.tolist(), ids[order].tolist(), strict=True)]
        ends, at = (a_at + b_at).tolist(), (group_at * CODE.itemsize).tolist()
        self.texts += ["".join(parts[k:to]).encode() for k, to in zip(ends[:-1], ends[1:], strict=True)]
        self.links += [links[k:to] for k, to in zip(at[:-1], at[1:], strict=True)]

    def _given_back(self, words: list[str], ids_a: list[list[int]], ids_b: list[list[int]]) -> np.ndarray:
        joined = [b"".join([table[k] for x in ids for k in x]) for table, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b))]
        if joined[0] == joined[1] == "".join([f" {x}" for x in words]).encode():
            return np.ones(len(words), bool)
        one = lambda table, ids: b"".join([table[k] for k in ids])
        return np.array([one(self.bytes_a, x) == one(self.bytes_b, y) == f" {z}".encode() for x, y, z in zip(ids_a, ids_b, words, strict=True)])

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """For each text its numbers of A tokens, B tokens and groups, the hash of its groups, and its links."""
        if len(self.known) >= REMEMBERED:
            self.forget()
        rows = [list(map(self.known.__getitem__, self._stretches(x))) if x else [] for x in texts]
        new = list(islice(reversed(self.known), len(self.known) - len(self.texts)))[::-1]
        for k in range(0, len(new), BATCH_WORDS):
            self.learn(new[k:k + BATCH_WORDS])
        for at in rows:
            n_a, n_b, groups, same = self.numbers.take(np.array(at, np.int64), axis=0).sum(axis=0).tolist()
            if not at or same < len(at):
                yield 0, 0, 0, "", b""
            else:
                text = b"".join(map(self.texts.__getitem__, at))[:-1]
                yield n_a, n_b, groups, hashlib.sha256(text).hexdigest(), b"".join(map(self.links.__getitem__, at))

    @staticmethod
    def _stretches(text: str) -> list[str]:
        """Cut a text at single spaces between other characters; runs of white space stay whole."""
        plain = not (text[0].isspace() or text[-1].isspace() or "  " in text or " \n" in text or "\n " in text or _RARE_SPACE.search(text))
        return text.split(" ") if plain else _CUT.split(text)


@lru_cache(maxsize=1)
def _aligner(file_a: str, file_b: str) -> Aligner:
    """One for each Python worker, which runs several tasks."""
    return Aligner(file_a, file_b)


#: A link is stored as one number: its A id times the size of B's vocabulary, plus its B id.
CODE = np.dtype("<u4")


def link_codes(a: np.ndarray, b: np.ndarray, size_b: int) -> np.ndarray:
    return (a * size_b + b).astype(CODE)


def _codes(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All codes of a binary column, and where each row's begin."""
    values = links.to_pylist()
    return np.frombuffer(b"".join(values), CODE).astype(np.int64), np.cumsum([0, *map(len, values)]) // CODE.itemsize


def same_bytes(bytes_a: list[bytes], bytes_b: list[bytes]) -> np.ndarray:
    """For each A id the B id of equal bytes, or -1; of several the last one, as a piece stands behind the single bytes."""
    of_bytes = {x: k for k, x in enumerate(bytes_b)}
    return np.array([of_bytes.get(x, -1) for x in bytes_a])


def count_links(aligned: DataFrame, identity: np.ndarray, size_b: int) -> tuple[np.ndarray, np.ndarray]:
    """All distinct link codes in order, and how often each occurs.

    Of two linked tokens one ends with the other's bytes, so the two vocabularies bound the number of
    distinct links, whatever the number of texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, codes, times = np.zeros(len(identity), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for k in range(0, len(batch), BATCH_TEXTS):
                found, _ = _codes(batch.column(0).slice(k, BATCH_TEXTS))
                alone = identity[found // size_b] == found % size_b
                single += np.bincount(found[alone] // size_b, minlength=len(single))
                new, often = np.unique(found[~alone], return_counts=True)
                codes, at = np.unique(np.concatenate([codes, new]), return_inverse=True)
                times = np.bincount(at, np.concatenate([times, often]), len(codes)).astype(np.int64)
        used = np.flatnonzero(single)
        yield pa.record_batch({"a": used, "code": pa.nulls(len(used), pa.int64()), "n": single[used]})
        yield pa.record_batch({"a": pa.nulls(len(codes), pa.int64()), "code": codes, "n": times})

    found = write_and_read(aligned.select("links").mapInArrow(count, "a long, code long, n long"), "token-links")
    vector = found.where("a is not null").groupBy("a").agg(F.sum("n").alias("n")).toPandas().to_numpy(np.int64)
    pairs = found.where("code is not null").groupBy("code").agg(F.sum("n").alias("n")).toPandas().to_numpy(np.int64)
    codes = np.concatenate([vector[:, 0] * size_b + identity[vector[:, 0]], pairs[:, 0]])
    order = np.argsort(codes)
    return codes[order], np.concatenate([vector[:, 1], pairs[:, 1]])[order]


def align_tokenizers(docs: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """One row for each document: how the tokens of two tokenizers line up over a space and its text.

    n_a, n_b and n_groups count tokens and groups; n_links the links between last tokens, one a group;
    n_best those links whose pair is the most frequent one of its B id over all documents (ties count);
    count_sum adds up the links' pair counts. groups_sha256 is the hash of all groups as `a1,a2|b1;a3|b2`,
    `links` their codes. Texts that are null or empty, or that one side's tokens do not give back byte by
    byte, have zeros and an empty hash. Repeated rows count as often as they occur; other columns are not
    read. Both files must be readable on every executor; the sizes of the vocabularies multiply to less
    than 2**32.
    """
    ship_package(docs.sparkSession)
    bytes_a, bytes_b = _bytes_of_a(file_a)[0], _bytes_of_b(SentencePieceProcessor(model_file=file_b))
    size_b = len(bytes_b)
    if len(bytes_a) * size_b >= 1 << 32:
        raise ValueError("the vocabularies are too large for 32-bit link codes")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(file_a, file_b)
        for batch in batches:
            for k in range(0, len(batch), BATCH_TEXTS):
                ids, texts = (x.slice(k, BATCH_TEXTS) for x in batch.columns)
                yield pa.record_batch([ids, *map(list, zip(*aligner.align(texts.to_pylist()), strict=True))], schema=schema)

    kind = docs.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", to_arrow_type(kind)), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                        ("groups_sha256", pa.string()), ("links", pa.binary())])
    aligned = write_and_read(docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        align, f"doc_id {kind.simpleString()}, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"), "aligned-tokens")
    codes, counts = count_links(aligned, same_bytes(bytes_a, bytes_b), size_b)
    best = np.zeros(size_b, np.int64)
    np.maximum.at(best, codes % size_b, counts)

    @F.arrow_udf("struct<n_best: bigint, count_sum: bigint>")
    def look_up(links: pa.Array) -> pa.Array:
        out = []
        for k in range(0, len(links), BATCH_TEXTS):
            found, at = _codes(links.slice(k, BATCH_TEXTS))
            often = counts[np.searchsorted(codes, found)] if len(found) else np.zeros(0, np.int64)
            total, top = (np.concatenate([[0], np.cumsum(x)]) for x in (often, often == best[found % size_b]))
            out.append(np.stack([top[at[1:]] - top[at[:-1]], total[at[1:]] - total[at[:-1]]]))
        n_best, count_sum = np.concatenate(out, axis=1) if out else np.zeros((2, 0), np.int64)
        return pa.StructArray.from_arrays([pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64())], ["n_best", "count_sum"])

    return aligned.withColumn("found", look_up("links")).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "found.n_best", "found.count_sum", "groups_sha256", "links")


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE tokenizer and of a SentencePiece model line up in each document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents")
    return align_tokenizers(docs, os.path.join(folder, TOKENIZER_A), os.path.join(folder, TOKENIZER_B)).drop("links")
