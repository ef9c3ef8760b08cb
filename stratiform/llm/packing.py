"""Packing: token sequences for training, none of which holds parts of two documents.

A document of n tokens is cut into pieces whose lengths are powers of two, as n is written in
binary: whole sequences of the largest length first, then at most one piece of every smaller
length. Each piece is a sequence of its own without padding; sequences of one length form a
bucket, from which training batches are drawn.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from stratiform.session import read_table, ship_package

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
CACHED_WORDS = 400_000
BATCH_TOKENS = 1_000_000
TOKENIZER = "byte_bpe_50k.json"

#: How byte-level BPE cuts a text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def piece_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """`tokens` as a sum of powers of two, at most `longest` (itself a power of two) each."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in reversed(range(longest.bit_length())) if rest >> k & 1]


def _load(tokenizer_file: str) -> tiktoken.Encoding:
    """The tokenizer of a byte-level BPE file, whose ids number the merges in order.

    In the file each byte stands as one printable character: itself if it is printable, else the
    next free one from 256 on.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    special = {x.content: k for k, x in tokenizer.get_added_tokens_decoder().items()}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in word): k for word, k in tokenizer.get_vocab().items() if word not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def text_encoder(tokenizer_file: str) -> Callable[[str], bytes]:
    """A function from a text to its ids, as little-endian unsigned 32-bit numbers.

    Such a tokenizer never merges across the space before a word, so each distinct word is encoded
    once and remembered, which is several times faster than encoding whole texts. Texts with runs
    of white space or with a special token are encoded whole.
    """
    encoding = _load(tokenizer_file)
    special = encoding.special_tokens_set

    def encode(text: str) -> bytes:
        return np.array(encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    class Known(dict):
        def __missing__(self, word: str) -> bytes | None:
            if len(self) >= CACHED_WORDS:
                self.clear()
            regular = word and not (word[0].isspace() or word[-1].isspace())
            self[word] = ids = encode(" " + word) if regular else None
            return ids

    known = Known()

    def ids(text: str) -> bytes:
        first, *rest = text.split(" ")
        if first[-1:].isspace() or any(x in text for x in special):
            return encode(text)
        try:
            return encode(first) + b"".join(map(known.__getitem__, rest))
        except TypeError:  # a run of white space, for which there are no ids by word
            return encode(text)

    return ids


def pack(docs: DataFrame, tokenizer_file: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each sequence: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    `ids` holds the piece's token ids as little-endian unsigned 32-bit numbers; an end-of-text id
    closes each document, so an empty or null text gives one piece of one id. `sequence_id` is
    unique, `offset` is always 0 because no sequence holds two pieces. Repeated rows are packed as
    often as they occur. There is no shuffle; a task holds the ids of one batch of texts.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(tokenizer_file), np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                tokens, start = len(ids) // 4, 0
                for length in piece_lengths(tokens, longest):
                    rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], tokens))
                    start += length
                held += tokens
                if held >= BATCH_TOKENS:
                    yield pa.record_batch(list(map(list, zip(*rows, strict=True))), schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.record_batch(list(map(list, zip(*rows, strict=True))), schema=schema)

    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    schema = pa.schema([("doc_id", id_type), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64())])
    pieces = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long")
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences in one folder for each length, from which batches without padding are read."""
    packed.write.partitionBy("length").parquet(path)


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each token of the documents lies in the packed sequences, with a checksum of each piece."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack(read_table(spark, data_dir, "documents"), os.path.join(folder, TOKENIZER))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
