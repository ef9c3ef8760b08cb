"""Personal data: e-mail and IP addresses, card and phone numbers, and words that give them away.

The four kinds are found by pattern. Then the whole corpus tells how strongly a word reveals such a
value: with p the shares of distinct texts, a word w discloses a value v if v stands in more than half
of the texts with w, and their pointwise mutual information log2(p(v, w) / (p(v) p(w))) reaches
DISCLOSURE of the information in v itself, -log2 p(v). Words and values count wherever they stand in a
text. Each occurrence of such a word is marked as kind "term", also in texts without the value, and can
be replaced like the values. Counts are smoothed: p(v | w) is taken as if SMOOTHING more texts had the
word, and the value as often as any text. So words of a value of a single text are judged too, once the
corpus has some hundred texts; a word that no other text has then gives the value away.

All work is done by Spark SQL functions. Counts of words are added up in every task before they are
shuffled, and the most common words are dropped before texts meet the revealing ones, so that no task
receives all texts of a common word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.session import read_table, write_and_read

#: Possessive repeats and a check of the character before keep the search linear in very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WORD = r"\p{L}{3,}+"
DISCLOSURE = 0.8
SMOOTHING = 2
#: At most so many common words are broadcast, each as a hash of 8 bytes.
COMMON_WORDS = 50_000

SPANS = "array<struct<start: int, rank: int, end: int, kind: string, value: string>>"


def find(text: Column, pattern: str, kind: str, rank: int, wanted: Callable[[Column], Column] | None = None) -> Column:
    """All (wanted) matches from left to right, by character: an array of (start, rank, end, kind, value)."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(values))
    steps = F.zip_with(gaps, values, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def add(held: Column, step: Column) -> Column:
        first = held["at"] + step["gap"]
        last = first + F.length(step["value"])
        span = F.struct(first.alias("start"), F.lit(rank).alias("rank"), last.alias("end"), F.lit(kind).alias("kind"),
                        step["value"].alias("value"))
        found = F.concat(held["found"], F.array(span).cast(SPANS))
        if wanted is not None:
            found = F.when(wanted(step["value"]), found).otherwise(held["found"])
        return F.struct(last.alias("at"), found.alias("found"))

    return F.aggregate(steps, start, add, lambda held: held["found"])


def base_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, card and phone numbers of a text, in order."""
    digits = lambda x: F.regexp_replace(x["value"], "[^0-9]", "")
    checks = {
        "email": lambda x: F.lit(True),
        "ip": lambda x: F.forall(F.split(x["value"], r"\."), lambda part: part.cast("double") <= 255),
        "card": lambda x: F.length(digits(x)).between(14, 19) & F.call_function("luhn_check", digits(x)),
        "phone": lambda x: F.length(digits(x)).between(10, 15),
    }
    signs = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        spans = F.filter(find(text, pattern, kind, rank), checks[kind])
        found.append(F.when(signs.get(kind, F.lit(True)), spans).otherwise(F.array().cast(SPANS)))
    return F.array_sort(F.concat(*found))


def _word_hash(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def _words(text: Column) -> Column:
    """The distinct words of a text, as hashes."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), _word_hash))


def values_by_text(rows: DataFrame) -> DataFrame:
    """The values of each text: text_hash, `values` (id, with_value: the number of texts that have it).

    Values that stand in exactly the same texts are revealed by the same words, so they share one id.
    A long list of addresses in a single text counts as one value.
    """
    found = rows.select("text_hash", F.explode(F.array_distinct("base.value")).alias("value")).distinct()
    known = found.groupBy("value").agg(F.count("*").alias("with_value"), F.bit_xor(F.xxhash64("text_hash")).alias("id"))
    return found.join(known, "value").groupBy("text_hash").agg(F.collect_set(F.struct("id", "with_value")).alias("values"))


def judged_words(texts: DataFrame, values: DataFrame, total: int) -> DataFrame:
    """Revealing and common words: word (hash), with_word (number of texts), reveals.

    `texts` has text_hash and text, and `total` distinct texts. A word is judged by the value that most of
    its texts hold, the rarest one of several.
    """
    words = (texts.dropDuplicates(["text_hash"]).join(values, "text_hash", "left")
             .select("values", F.explode(_words(F.col("text"))).alias("word"))
             .select("word", F.posexplode_outer("values").alias("place", "value")))
    first = F.coalesce(F.col("place"), F.lit(0)) == 0  # a text with several values counts once
    best = F.struct(F.when(F.col("value").isNotNull(), F.col("n")).alias("both"), (-F.col("value.with_value")).alias("rare"))
    counts = (words.groupBy("word", "value").agg(F.count("*").alias("n"), F.count_if(first).alias("texts"))
              .groupBy("word").agg(F.sum("texts").alias("with_word"), F.max(best).alias("best")))
    share = F.lit(float(total)) / -F.col("best.rare")
    mutual = F.log2((F.col("best.both") * share + SMOOTHING) / (F.col("with_word") + SMOOTHING))
    reveals = (2 * F.col("best.both") > F.col("with_word")) & (mutual >= DISCLOSURE * F.log2(share)) & (share > 1)
    return (counts.select("word", "with_word", F.coalesce(reveals, F.lit(False)).alias("reveals"))
            .where(F.col("reveals") | (F.col("with_word") * 1000 > total)))


def revealing_terms(texts: DataFrame, judged: DataFrame) -> DataFrame:
    """The places of revealing words: text_hash, `terms`, for each distinct text that has some."""
    common = judged.where(~F.col("reveals")).orderBy(F.desc("with_word")).limit(COMMON_WORDS).select("word")
    marked = write_and_read(
        texts.select("text_hash", F.explode(_words(F.col("text"))).alias("word")).join(F.broadcast(common), "word", "left_anti")
        .join(judged.where("reveals").select("word"), "word", "left_semi")
        .groupBy("text_hash").agg(F.collect_set("word").alias("marked")), "marked-words")
    terms = find(F.col("text"), WORD, "term", 4, lambda word: F.array_contains("marked", _word_hash(word)))
    return texts.dropDuplicates(["text_hash"]).join(marked, "text_hash").select("text_hash", terms.alias("terms"))


def _outside_values(base: Column, terms: Column) -> Column:
    """All spans in order, without terms inside a value."""
    def add(held: Column, x: Column) -> Column:
        kept = (x["kind"] != "term") | (x["start"] >= held["at"])
        return F.struct(F.greatest(held["at"], x["end"]).alias("at"),
                        F.when(kept, F.concat(held["found"], F.array(x).cast(SPANS))).otherwise(held["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))
    return F.aggregate(F.array_sort(F.concat(base, terms)), start, add, lambda held: held["found"])


def personal_data(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, text_hash, `base` (patterns) and `spans` (with revealing words).

    Both are arrays of (start, rank, end, kind, value) in order of place, then kind; places count characters.
    Null texts count as empty and have none. Rows that repeat a doc_id are reported as often as they occur.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    rows = write_and_read(docs.select("doc_id", "text_hash", base_spans(F.col("text")).alias("base")), "personal-data")
    values = write_and_read(values_by_text(rows.where(F.size("base") > 0)), "values-by-text")
    if values.isEmpty():
        return rows.select("doc_id", "text_hash", "base", F.col("base").alias("spans"))
    texts = docs.select("text_hash", "text")
    judged = write_and_read(judged_words(texts, values, rows.select("text_hash").distinct().count()), "judged-words")
    terms = write_and_read(revealing_terms(texts, judged), "revealing-terms")
    spans = F.when(F.col("terms").isNull(), F.col("base")).otherwise(_outside_values(F.col("base"), F.col("terms")))
    return rows.join(terms, "text_hash", "left").select("doc_id", "text_hash", "base", spans.alias("spans"))


def listed(spans: str) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def sanitise(docs: DataFrame) -> DataFrame:
    """`docs` with each span of personal data replaced by its kind, such as [email]; null texts stay null."""
    found = write_and_read(personal_data(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"]), "found").select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("spans").alias("__spans"))
    text = docs["text"].cast("string")

    def replace(held: Column, x: Column) -> Column:
        new = F.concat(held["out"], F.substring(text, held["at"] + 1, x["start"] - held["at"]), F.lit("["), x["kind"], F.lit("]"))
        late = x["start"] >= held["at"]
        return F.struct(F.greatest(held["at"], x["end"]).alias("at"), F.when(late, new).otherwise(held["out"]).alias("out"))

    clean = F.aggregate("__spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace,
                        lambda held: F.concat(held["out"], F.substring(text, held["at"] + 1, F.length(text))))
    same = docs["doc_id"].eqNullSafe(found["__id"]) & (F.xxhash64(text) == found["__hash"])
    return docs.join(found, same, "left").select(*[
        F.when(F.col("__spans").isNull(), text).otherwise(clean).alias("text") if x == "text" else docs[x] for x in docs.columns])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, and how much of each kind."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    counts = [_count(kind) for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
