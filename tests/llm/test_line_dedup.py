"""Repeated runs of lines: cut out everywhere but in the first document, other lines untouched."""

from __future__ import annotations

import random

from stratiform.llm.line_dedup import documents_without_repeated_lines, drop_repeated_lines
from tests.llm.conftest import documents


def lines(rng, n):
    return ["".join(rng.choices("abcdefgh ", k=30)) for _ in range(n)]


def test_shared_block(spark):
    rng = random.Random(2)
    shared = lines(rng, 30)
    own = {k: (lines(rng, rng.randint(0, 9)), lines(rng, rng.randint(0, 9))) for k in range(1, 200)}
    rows = [(k, "\n".join(a + shared + b)) for k, (a, b) in own.items()]
    rows += [(900, None), (901, ""), (902, "\n\n\n\n\n"), (903, "\n\n\n\n\n"), (904, "one"), (905, "one"), (None, "\n".join(lines(rng, 5)))]
    docs = documents(spark, rows)
    got = drop_repeated_lines(docs)
    assert got.columns == docs.columns
    texts = {x.doc_id: x.text for x in got.collect()}
    assert len(texts) == len(rows)
    assert texts[1] == rows[0][1]
    for k in range(2, 200):
        left = texts[k].split("\n")
        assert len(set(left) & set(shared)) < 20
        assert [x for x in left if x not in shared] == own[k][0] + own[k][1] or left == [""]
    assert all(texts[k] == dict(rows)[k] for k in (900, 901, 902, 903, 904, 905, None))


def test_short_runs(spark):
    rng = random.Random(4)
    rows, want = [], {}
    for n in (2, 3, 4, 5):
        for _ in range(10):
            run, k = lines(rng, n), len(rows)
            first, before, after = lines(rng, 3), lines(rng, rng.randint(0, 3)), lines(rng, rng.randint(1, 3))
            rows += [(k, "\n".join(first[:1] + run + first[1:])), (k + 1, "\n".join(before + run + after))]
            want |= {k: rows[k][1], k + 1: "\n".join(before + after)}
    rows += [(900, "a\na\na"), (901, "b\nb\nb\nb")]
    want |= {900: "a\na\na", 901: "b\nb"}
    assert {x.doc_id: x.text for x in drop_repeated_lines(documents(spark, rows)).collect()} == want


def test_blank_lines(spark):
    rows = [(1, "alpha one\n\nSummary\n\nfirst body"), (2, "beta two\n\nSummary\n\nsecond body"),
            (3, "x\n\nSummary\n \n\nfirst body\n\ny"), (4, "Summary\n\n"), (5, "\n\nSummary")]
    want = dict(rows) | {3: "x\n\n\ny"}
    assert {x.doc_id: x.text for x in drop_repeated_lines(documents(spark, rows)).collect()} == want


def brute_force(rows):
    """Cut every two neighbouring lines with text that stand in an earlier place."""
    first, out = {}, {}
    places = {k: [i for i, x in enumerate(text.split("\n")) if x.strip(" ")] for k, text in rows}
    for k, text in sorted(rows):
        all_lines, gone = text.split("\n"), set()
        for a, b in zip(places[k], places[k][1:]):
            kept = first.setdefault((all_lines[a], all_lines[b]), (k, b))
            if kept[0] != k or a > kept[1]:
                gone |= set(range(a, b + 1))
        out[k] = "\n".join(x for i, x in enumerate(all_lines) if i not in gone)
    return out


def test_against_brute_force(spark):
    rng = random.Random(8)
    rows = [(k, "\n".join(rng.choices(["", " ", "a", "b", "c", "d", f"own {k}"], k=rng.randint(1, 12)))) for k in range(300)]
    assert {x.doc_id: x.text for x in drop_repeated_lines(documents(spark, rows)).collect()} == brute_force(rows)


def test_repeated_rows_and_empty_table(spark):
    text = "\n".join(lines(random.Random(3), 40))
    got = {(x.doc_id, x.text == text) for x in drop_repeated_lines(documents(spark, [(1, text), (1, text), (2, text)])).collect()}
    assert got == {(1, True), (2, False)}
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_odd_table(spark, odd, odd_documents):
    assert documents_without_repeated_lines(spark, odd).count() == len(odd_documents)
