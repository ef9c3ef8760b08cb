"""Packing: every token lies in exactly one piece, and ids are the tokenizer's own."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from stratiform.llm.packing import TOKENIZER, pack, pack_documents, piece_lengths
from tests.llm.conftest import documents


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def test_lengths_are_powers_of_two():
    for tokens in [1, 2, 3, 2047, 2048, 2049, 9999]:
        lengths = piece_lengths(tokens)
        assert sum(lengths) == tokens
        assert all(x & (x - 1) == 0 and x <= 2048 for x in lengths)


def test_round_trip(spark):
    rows = [(1, "It's  a test\n\n of   white space. "), (2, None), (3, ""), (4, " lead"), (5, "tail\n"), (6, "a b  c"),
            (7, "stop<|endoftext|>here <|endoftext|> x"), (8, "wort für wort 12345 ñandú 漢字 🙂 don't"), (8, "again"),
            (9, "long words " * 20_000), (None, "no id"), (10, "a\r\nb\tc \x1c d")]
    exact = Tokenizer.from_file(tokenizer_file())
    pieces = defaultdict(list)
    got = pack(documents(spark, rows), tokenizer_file()).collect()
    for x in got:
        assert len(x.ids) == 4 * x.length
        pieces[x.doc_id, x.doc_tokens].append((x.start, bytes(x.ids)))
    assert len({x.sequence_id for x in got}) == len(got)
    joined = {k: np.frombuffer(b"".join(ids for _, ids in sorted(v)), "<u4").tolist() for k, v in pieces.items()}
    for doc_id, text in rows:
        ids = [*exact.encode(text or "", add_special_tokens=False).ids, 1]
        assert joined[doc_id, len(ids)] == ids


def test_whole_table(spark, small):
    got = pack_documents(spark, small).toPandas()
    assert (got.groupby("doc_id").length.sum() == got.groupby("doc_id").doc_tokens.first()).all()
    texts = dict(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect())
    exact = Tokenizer.from_file(tokenizer_file())
    for x in got[got.start == 0].head(50).itertuples():
        ids = [*exact.encode(texts[x.doc_id] or "", add_special_tokens=False).ids, 1][:x.length]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == x.ids_crc32
