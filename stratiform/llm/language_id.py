"""Language identification of whole texts, with spans for texts that mix languages.

Every word gets a score for each language from its letter triples. The script of a word narrows the
languages that it can belong to, and the Viterbi algorithm finds the likeliest sequence of languages
when each change of language costs SWITCH_COST. A text's language is the one that holds most letters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm.texts import Slice, mix, slices
from stratiform.session import read_table, ship_package

BUCKETS = 1 << 16
SWITCH_COST = 12.0
SAMPLE_PER_LANGUAGE = 1000
UNKNOWN = "und"

#: First code point of ranges of scripts; whatever lies between named scripts belongs to the one before.
SCRIPTS = {
    "Latin": 0x0000, "Greek": 0x0370, "Cyrillic": 0x0400, "Armenian": 0x0530, "Hebrew": 0x0590, "Arabic": 0x0600,
    "Devanagari": 0x0900, "Bengali": 0x0980, "Gurmukhi": 0x0A00, "Gujarati": 0x0A80, "Tamil": 0x0B80, "Telugu": 0x0C00,
    "Kannada": 0x0C80, "Malayalam": 0x0D00, "Thai": 0x0E00, "Tibetan": 0x0F00, "Georgian": 0x10A0, "Hangul Jamo": 0x1100,
    "Ethiopic": 0x1200, "Khmer": 0x1780, "Latin Extended": 0x1E00, "Greek Extended": 0x1F00, "Kana": 0x3040, "Han": 0x3400,
    "Hangul": 0xAC00, "Presentation forms": 0xF900,
}


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point the lower-case letter that it stands for (0: no letter), and its script."""
    lower = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            lower[code] = ord(char.lower()[0])
    return lower, np.searchsorted(list(SCRIPTS.values()), np.arange(0x110000), "right").astype(np.uint8) - 1


@dataclass
class Letters:
    """The letters of a slice of texts, and its words as runs of letters."""

    buckets: np.ndarray
    scripts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray
    text_start: np.ndarray


def letters(part: Slice) -> Letters:
    """Letter triples, hashed to BUCKETS, at each character, and the words of each text."""
    lower, script = _letters()
    codes = np.frombuffer(part.data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    chars = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])[part.bounds]
    inside = np.zeros(len(codes) + 2, np.uint32)
    inside[1:-1] = lower[codes]
    now = inside[1:-1] > 0
    before, after = now.copy(), now.copy()
    before[1:], before[:1] = now[:-1], False
    after[:-1], after[-1:] = now[1:], False
    edges = chars[1:-1]
    before[edges[edges < len(codes)]] = False
    after[edges[edges > 0] - 1] = False
    wide = inside.astype(np.uint64)
    code = wide[1:-1] + (wide[:-2] * before << np.uint64(21)) + (wide[2:] * after << np.uint64(42))
    starts = np.flatnonzero(now & ~before)
    return Letters((mix(code) >> np.uint64(48)).astype(np.int64), script[codes], starts, np.flatnonzero(now & ~after) + 1,
                   np.searchsorted(starts, chars), chars[:-1])


@dataclass
class LanguageModel:
    """Log probabilities of hashed letter triples, and the scripts that each language is written in."""

    languages: list[str]
    weights: np.ndarray
    allowed: np.ndarray

    @staticmethod
    def fit(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
        """Learn from the columns text and lang, whole texts of about `sample` rows of each language.

        The sample is drawn by a hash of the text. What is counted, at most BUCKETS + 32 numbers for
        each language, is all that reaches Spark's driver.
        """
        ship_package(docs.sparkSession)
        docs = docs.select(F.col("lang").cast("string"), F.col("text").cast("string")).where("lang is not null and text is not null")
        draw = (F.xxhash64("text").bitwiseAND(F.lit((1 << 31) - 1)) / float(1 << 31)).alias("draw")
        rows = docs.groupBy("lang").count().collect()
        shares = {x["lang"]: min(1.0, sample / x["count"]) for x in rows}
        if not shares:
            return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS), 0), bool))
        limit = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lang in batch.column(0).unique().to_pylist():
                    total = np.zeros(BUCKETS + len(SCRIPTS), np.int64)
                    for part in slices(batch.column(1).filter(pc.equal(batch.column(0), lang))):
                        found = letters(part)
                        inside = _inside(found)
                        total[:BUCKETS] += np.bincount(found.buckets[inside], minlength=BUCKETS)
                        total[BUCKETS:] += np.bincount(found.scripts[inside], minlength=len(SCRIPTS))
                    some = np.flatnonzero(total)
                    yield pa.record_batch({"lang": [lang] * len(some), "feature": some, "n": total[some]})

        counts = (docs.where(draw < limit).mapInArrow(count, "lang string, feature long, n long")
                  .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
        languages = sorted(shares)
        table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
        table[counts.feature, [languages.index(x) for x in counts.lang]] = counts.n
        triples, scripts = table[:BUCKETS] + 0.1, table[BUCKETS:]
        return LanguageModel(languages, np.log(triples / triples.sum(axis=0)).astype(np.float32),
                             scripts >= 0.01 * np.maximum(1, scripts.sum(axis=0)))

    def word_scores(self, found: Letters) -> np.ndarray:
        """A score of each word for each language, 0 for its best one."""
        inside = _inside(found)
        sizes = found.ends - found.starts
        scores = np.add.reduceat(self.weights[found.buckets[inside]], np.cumsum(sizes) - sizes, axis=0)
        allowed = self.allowed[found.scripts[found.starts]]
        scores[~allowed & allowed.any(axis=1, keepdims=True)] -= 1000
        return scores - scores.max(axis=1, keepdims=True)


def _inside(found: Letters) -> np.ndarray:
    """Positions of all letters."""
    sizes = found.ends - found.starts
    return np.arange(sizes.sum()) + np.repeat(found.starts - np.cumsum(sizes) + sizes, sizes)


def likeliest(scores: np.ndarray, bounds: np.ndarray, cost: float = SWITCH_COST) -> np.ndarray:
    """Viterbi paths: the best language of each word when every change costs `cost`.

    `bounds` tells where the words of each text begin. All texts advance together, word by word;
    the texts that still have words are always the first in order of length.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    firsts, lengths = bounds[:-1][order], sizes[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")
    stays, best = np.ones(scores.shape, bool), np.zeros(len(scores), np.int64)
    value = np.zeros((len(order), scores.shape[1]), np.float32)
    for step in range(longest):
        n = active[step]
        at, now = firsts[:n] + step, value[:n]
        if step:
            best[at] = now.argmax(axis=1)
            now -= now.max(axis=1, keepdims=True)
            stays[at] = now >= -cost
            np.maximum(now, -cost, out=now)
        now += scores[at]
    path = np.zeros(len(scores), np.int64)
    state = value.argmax(axis=1)
    for step in reversed(range(longest)):
        n = active[step]
        at = firsts[:n] + step
        path[at] = state[:n]
        state[:n] = np.where(stays[at, state[:n]], state[:n], best[at])
    return path


def _labeller(model: Broadcast) -> Callable[[Column], Column]:
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", spans)])

    @F.arrow_udf("struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>")
    def label(texts: pa.Array) -> pa.Array:
        known, out = model.value, []
        for part in slices(texts):
            found = letters(part)
            if not len(found.starts) or not known.languages:
                out += [{"lang": UNKNOWN, "score": 0.0, "spans": []}] * part.size
                continue
            path = likeliest(known.word_scores(found), found.first_word)
            sizes = found.ends - found.starts
            for at, to, base in zip(found.first_word[:-1], found.first_word[1:], found.text_start, strict=True):
                if at == to:
                    out.append({"lang": UNKNOWN, "score": 0.0, "spans": []})
                    continue
                held = np.bincount(path[at:to], sizes[at:to])
                cuts = np.concatenate([[at], np.flatnonzero(np.diff(path[at:to])) + at + 1, [to]])
                out.append({"lang": known.languages[held.argmax()], "score": float(held.max() / held.sum()), "spans": [
                    {"start": found.starts[a] - base, "end": found.ends[b - 1] - base, "lang": known.languages[path[a]]}
                    for a, b in zip(cuts[:-1], cuts[1:], strict=True)]})
        return pa.array(out, kind)

    return label


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with a column `language`: lang, score (its share of the letters) and spans by character.

    Null texts and texts without a letter are "und" with score 0. Ties go to the language that comes
    first by name. A column that is called `language` is replaced.
    """
    ship_package(docs.sparkSession)
    label = _labeller(docs.sparkSession.sparkContext.broadcast(model))
    return docs.withColumn("language", label(F.col("text").cast("string")))


def held_out() -> Column:
    """Every third document by a checksum of its id; those are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs.select("doc_id", "text"), LanguageModel.fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
