"""Languages: held-out accuracy, spans of mixed texts, and Viterbi paths against all paths."""

from __future__ import annotations

import itertools

import numpy as np

from stratiform.llm.language_id import LanguageModel, document_languages, identify, likeliest
from stratiform.session import read_table
from tests.llm.conftest import documents


def test_path_beats_every_other():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 5, 5, 6, 12])
    scores = rng.normal(0, 3, (12, 3)).astype(np.float32)
    path = likeliest(scores, bounds, 2.0)
    for a, b in itertools.pairwise(bounds):
        worth = lambda p, a=a: sum(scores[a + k, x] for k, x in enumerate(p)) - 2.0 * sum(x != y for x, y in itertools.pairwise(p))
        assert abs(worth(path[a:b]) - max(map(worth, itertools.product(range(3), repeat=b - a)))) < 1e-4


def test_held_out_accuracy(spark, odd):
    truth = {x.doc_id: x.lang for x in read_table(spark, odd, "documents").collect() if x.lang}
    got = [x for x in document_languages(spark, odd).collect() if x.held_out and x.doc_id in truth and x.lang_pred != "und"]
    assert len(got) > 200
    assert np.mean([truth[x.doc_id] == x.lang_pred for x in got]) > 0.97


def test_mixed_and_odd_texts(spark):
    english = "the cat and the dog were here with the others and then they went home "
    german = "der Hund und die Katze waren nicht zu Hause aber sie kamen spät zurück "
    russian = "это было давно и никто не помнит как это было "
    rows = [("en", english * 5), ("de", german * 5), ("ru", russian * 5)]
    model = LanguageModel.fit(spark.createDataFrame(rows, "lang string, text string"))
    docs = documents(spark, [(1, english * 3 + german), (2, None), (3, "123 !?"), (4, russian), (5, ""), (None, german * 4000)])
    got = {x.doc_id: x.language for x in identify(docs, model).collect()}
    assert [x.lang for x in got[1].spans] == ["en", "de"]
    assert (got[1].lang, got[4].lang, got[None].lang) == ("en", "ru", "de")
    assert {got[k].lang for k in (2, 3, 5)} == {"und"}
    assert 0.7 < got[1].score < 0.8
    nothing = LanguageModel.fit(spark.createDataFrame([], "lang string, text string"))
    assert {x.language.lang for x in identify(docs, nothing).collect()} == {"und"}
