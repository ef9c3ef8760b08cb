"""The pipeline keeps clean documents and drops what each stage is there for."""

from __future__ import annotations

import random

import corpus_pipeline
from stratiform.session import read_table
from tests.llm.conftest import documents


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n))


def test_stages(spark, small):
    rng = random.Random(1)
    item = read_table(spark, small, "benchmark").first().text
    text = prose(rng, 120)
    rows = [(1, text), (2, text + " more"), (3, "123 ..."), (4, None), (5, f"{prose(rng, 50)} {item}"), *((k, prose(rng, 60)) for k in range(10, 40))]
    docs, left = documents(spark, rows), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, small)
        assert docs.columns == columns, name
        left.append({x.doc_id for x in docs.collect()})
    clean = {1, *range(10, 40)}
    assert left == [clean | {2, 5}, clean | {2, 5}, clean | {5}, clean]


def test_whole_run(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    assert 100 < packed.select("doc_id").distinct().count() < read_table(spark, odd, "documents").count()
