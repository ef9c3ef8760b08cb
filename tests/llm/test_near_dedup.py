"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from stratiform.llm import near_dedup
from stratiform.llm.components import connected_components
from stratiform.llm.near_dedup import common_counts, drop_near_duplicates, near_duplicate_groups, near_duplicates
from tests.llm.conftest import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, n=3, percent=85):
    sets = []
    for _, text in rows:
        w = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set())
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if min(len(sets[a]), len(sets[b])) * 100 >= percent * max(len(sets[a]), len(sets[b]), 1):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    root[find(a)] = find(b)
    names = {}
    for k, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            names[find(k)] = min(names.get(find(k), doc_id), doc_id)
    return sorted([(i, len(s), names.get(find(k)), names.get(find(k)) == i) for k, ((i, _), s) in enumerate(zip(rows, sets, strict=True))], key=str)


def edited(rng, text, share):
    return " ".join(x if rng.random() > share else f"w{rng.randrange(10**6)}" for x in text.split(" "))


def test_components(spark):
    edges = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 400)] + [(7, 7), (500, 499)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {x.node: x.root for x in found.collect()} == \
        {k: 0 for k in range(51)} | {k: 100 for k in range(100, 400)} | {499: 499, 500: 499}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_common_counts():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 300, rng.integers(1, 200)).astype(np.uint64)) for _ in range(40)]
    sets += [np.unique(rng.integers(0, 9000, 100).astype(np.uint64)) for _ in range(9)]
    assert (common_counts(sets) == [[len(np.intersect1d(a, b)) if a is not b else len(a) for b in sets] for a in sets]).all()


def test_planted_groups(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    rows, common = [], prose(40)
    for size in (2, 3, 30, 700):
        base = prose(rng.randint(60, 200))
        rows += [(len(rows) + k, edited(rng, base, rng.choice([0, 0.01, 0.02, 0.03, 0.05]))) for k in range(size)]
    rows += [(len(rows) + k, f"{prose(rng.randint(20, 150))} {common}") for k in range(300)]
    rows += [(5000 + k, prose(k)) for k in range(8)] + [(5100 + k, prose(7 - k)) for k in range(7)]
    rows += [(6000, "a b"), (6001, "A B"), (6002, None), (6003, " \n"), (6004, "a b c"), (None, "a b c"), (None, "no id"), (6004, "a b c")]
    rows += [(7000, long := prose(30_000)), (7001, edited(rng, long, 0.01)), (7002, edited(rng, long, 0.2))]
    got = near_duplicates(documents(spark, rows), 3, 85).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert [x[:3] for x in sorted(map(tuple, got), key=str)] == [x[:3] for x in expected(rows)]


def test_near_copy_of_a_text_with_many_exact_copies(spark):
    rng = random.Random(5)
    rows = []
    for group in range(4):
        text = [f"w{rng.randrange(10**6)}" for _ in range(45)]
        near = [*text[:20], "other", *text[21:]]
        rows += [(group * 100_000 + k, " ".join(text)) for k in range(10_000)] + [(group * 100_000 + 50_000, " ".join(near))]
    got = near_duplicates(documents(spark, rows), 3, 85).where("doc_id % 100000 = 50000").collect()
    assert {x.doc_id: x.component_id for x in got} == {k * 100_000 + 50_000: k * 100_000 for k in range(4)}


def test_all_blocks_of_a_list_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LIST_BLOCK", 2)
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(45)) for _ in range(20)]
    rows = [(k, text) for k, text in enumerate(texts)] + [(100 + k, text.replace(text.split(" ")[20], "other")) for k, text in enumerate(texts)]
    rows += [(200 + k, edited(rng, texts[0], 0.02)) for k in range(30)]
    got = near_duplicates(documents(spark, rows), 3, 85).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_odd_table(spark, odd, odd_documents):
    got = near_duplicate_groups(spark, odd).collect()
    assert [x[:3] for x in sorted(map(tuple, got), key=str)] == [x[:3] for x in expected(odd_documents)]


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(100))
    rows = [(3, text), (2, text + " more"), (2, text + " more"), (5, "other words here and there now"), (None, "x"), (None, "y"), (8, None)]
    stay = drop_near_duplicates(documents(spark, rows))
    assert stay.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(((x.doc_id, x.text) for x in stay.collect()), key=str) == sorted(
        [(2, text + " more"), (5, rows[3][1]), (None, "x"), (None, "y"), (8, None)], key=str)
