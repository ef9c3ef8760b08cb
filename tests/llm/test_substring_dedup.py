"""Repeated passages: planted ones are found wherever they stand, clean documents are left alone."""

from __future__ import annotations

import random

from stratiform.llm.substring_dedup import find_repeated_passages, repeated_passages
from tests.llm.conftest import documents


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzäé", k=rng.randint(2, 9))) for _ in range(n))


def test_planted_passages(spark):
    rng = random.Random(5)
    passages = [prose(rng, 55) for _ in range(60)]
    rows, hot = [], prose(rng, 60)
    for k, passage in enumerate(passages):
        rows += [(10 * k + j, f"{prose(rng, rng.randint(0, 80))} {passage} {prose(rng, rng.randint(0, 80))}") for j in range(2)]
        rows.append((10 * k + 2, prose(rng, 150)))
    rows += [(1000 + k, f"{prose(rng, 30)} {hot} {prose(rng, 30)}") for k in range(300)]
    rows += [(2000, None), (2001, ""), (2002, "x"), (2003, "z" * 200_000), (None, prose(rng, 100))]
    got = repeated_passages(documents(spark, rows)).collect()
    texts = dict(rows)
    assert {x.doc_id for x in got if x.doc_id < 1000} == {10 * k + 1 for k in range(60)}
    assert {x.doc_id for x in got if x.doc_id >= 1000} == set(range(1001, 1300))
    for x in got:
        passage = texts[x.doc_id][x.start:x.end]
        assert passage in texts[x.source_doc_id]
        assert x.n_words >= 25


def test_copies_and_repeats_within_a_text(spark):
    rng = random.Random(6)
    text, twice = prose(rng, 200), prose(rng, 80)
    rows = [(1, text), (2, text), (2, text), (3, f"{twice} middle {twice}")]
    got = sorted((x.doc_id, x.source_doc_id, x.end - x.start > 300) for x in repeated_passages(documents(spark, rows)).collect())
    assert got == [(2, 1, True), (2, 1, True), (3, 3, True)]
    assert repeated_passages(documents(spark, [])).count() == 0


def test_odd_table(spark, odd):
    assert find_repeated_passages(spark, odd).count() > 0
