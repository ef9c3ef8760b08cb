"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from stratiform.llm import jaccard_join
from stratiform.llm.jaccard_join import fragment_marks, similar_documents, similar_texts
from tests.llm.conftest import documents
from tests.llm.test_near_dedup import WORD, edited


def expected(rows, n, percent):
    sets, root, links = [], list(range(len(rows))), [0] * len(rows)
    for _, text in rows:
        w = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set())

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)) and 100 * len(x & y) >= percent * len(x | y):
                root[find(a)] = find(b)
                links[a], links[b] = links[a] + 1, links[b] + 1
    names = {}
    for k, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            names[find(k)] = min(names.get(find(k), doc_id), doc_id)
    return sorted([(i, len(s), names.get(find(k)), links[k]) for k, ((i, _), s) in enumerate(zip(rows, sets, strict=True))], key=str)


def found(spark, rows, n=4, percent=85):
    return sorted((tuple(x) for x in similar_texts(documents(spark, rows), n, percent).collect()), key=str)


def test_similar_sets_agree_in_a_fragment():
    rng = np.random.default_rng(1)
    for size in [*range(6, 70), 100, 127, 150, 300, 1000, 5000]:
        for _ in range(20):
            values = rng.integers(0, 2**64, size, np.uint64)
            gone = int(size * 15 / 100)
            split = rng.integers(0, gone + 1)  # some values are missing from one set, the rest from the other
            a, b = (np.sort(np.setdiff1d(values, x)) for x in (values[:split], values[split:gone]))
            (keys_a, marks_a), (keys_b, marks_b) = fragment_marks(a, 85), fragment_marks(b, 85)
            assert len(np.intersect1d(keys_a, keys_b)), size
            assert len(np.intersect1d(marks_a, marks_b)) >= jaccard_join.LEAST_SHARE * min(len(marks_a), len(marks_b)), size


def test_planted_groups(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "LIST_BLOCK", 50)
    monkeypatch.setattr(jaccard_join, "CLUSTER_BLOCK", 60)
    monkeypatch.setattr(jaccard_join, "FRAGMENT_VALUES", 5000)
    rng = random.Random(4)
    prose = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    rows, common = [], prose(60)
    for size in (2, 3, 30, 300):
        base = prose(rng.randint(60, 200))
        rows += [(len(rows) + k, edited(rng, base, rng.choice([0, 0.01, 0.02, 0.03, 0.05]))) for k in range(size)]
    rows += [(len(rows) + k, f"{prose(rng.randint(20, 150))} {common}") for k in range(200)]
    rows += [(5000 + k, prose(k)) for k in range(9)] + [(5100 + k, " ".join(f"v{x}" for x in range(k))) for k in range(60)]
    rows += [(6000, "a b"), (6001, "A B"), (6002, None), (6003, " \n"), (6004, "a b c"), (None, "a b c"), (None, "no id"), (6004, "a b c")]
    rows += [(7000, long := prose(30_000)), (7001, edited(rng, long, 0.01)), (7002, edited(rng, long, 0.2))]
    assert found(spark, rows) == expected(rows, 4, 85)


def test_odd_table(spark, odd, odd_documents):
    assert sorted((tuple(x) for x in similar_documents(spark, odd).collect()), key=str) == expected(odd_documents, 4, 85)


def test_empty_table_and_clashing_names(spark):
    assert similar_texts(documents(spark, [])).collect() == []
    more = documents(spark, [(1, "x y z"), (2, "X y z")]).withColumns({x: F.lit(1) for x in ("code", "cluster", "keys", "text_hash", "links")})
    assert [tuple(x) for x in similar_texts(more).orderBy("doc_id").collect()] == [(1, 1, 1, 1), (2, 1, 1, 1)]
