"""Alignment of two tokenizers against whole texts encoded by each library."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from stratiform.llm import token_alignment
from stratiform.llm.token_alignment import TOKENIZER_A, TOKENIZER_B, align_tokenizers, tokenizer_alignment
from tests.llm.conftest import documents

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), x) for x in (TOKENIZER_A, TOKENIZER_B)]
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=FILES[1])


def ends(sizes):
    """The number of tokens up to each place where one ends."""
    return {end: k for k, end in enumerate(accumulate(sizes), 1)}


def groups(text, tokenizers):
    a, b = tokenizers
    if not text:
        return []
    # Every character of a byte-level token stands for one byte.
    encoded = a.encode(f" {text}", add_special_tokens=False)
    pieces = b.encode(text)
    spelt = [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode() for k in pieces]
    if b"".join(spelt) != f" {text}".encode():
        return []
    assert ByteLevel().decode(encoded.tokens) == f" {text}"
    ends_a, ends_b = ends(map(len, encoded.tokens)), ends(map(len, spelt))
    out, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        x, y = ends_a[end], ends_b[end]
        out.append((encoded.ids[i:x], pieces[j:y]))
        i, j = x, y
    return out


def expected(rows, tokenizers):
    found = [(i, groups(text, tokenizers)) for i, text in rows]
    counts = Counter((a[-1], b[-1]) for _, x in found for a, b in x)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    out = []
    for i, x in found:
        often = [(counts[a[-1], b[-1]], best[b[-1]]) for a, b in x]
        said = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in x)
        out.append((i, sum(len(a) for a, _ in x), sum(len(b) for _, b in x), len(x), len(x), sum(n == m for n, m in often),
                    sum(n for n, _ in often), hashlib.sha256(said.encode()).hexdigest() if x else ""))
    return sorted(out, key=str)


def test_texts_of_all_kinds(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "BATCH_TEXTS", 3)
    texts = ["hello wonderful worldly words", "two  spaces   and\ttabs \n lines\n\nend ", " begins with a space", "a b c d", "",
             None, " ", "\n", "naïve façade 東京タワー 🙂🙂 ﬁne", "<|endoftext|> is <s> plain </s>text", "holds ▁ the mark", "▁", "don't 123456 x",
             "hello hello hello", "word " * 3000, "é" * 5000, "\x00 \x85 \x1c x"]
    rows = [(k, x) for k, x in enumerate(texts)] + [(0, texts[0]), (99, "hello")]
    got = align_tokenizers(documents(spark, rows), *FILES)
    assert sorted((tuple(x) for x in got.select(COLUMNS).collect()), key=str) == expected(rows, tokenizers)


def test_given_documents(spark, small, odd, odd_documents, tokenizers):
    assert sorted((tuple(x) for x in tokenizer_alignment(spark, odd).collect()), key=str) == expected(odd_documents, tokenizers)


def test_empty_table_and_clashing_names(spark):
    assert align_tokenizers(documents(spark, []), *FILES).collect() == []
    more = documents(spark, [(1, "some text")]).selectExpr("*", "1 AS n_a", "'x' AS links", "2 AS found")
    assert [x.n_links for x in align_tokenizers(more, *FILES).collect()] == [2]
