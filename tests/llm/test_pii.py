"""Personal data against the plain patterns; all addresses and numbers are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

from stratiform.llm.pii import personal_data, personal_data_spans, sanitise
from tests.llm.conftest import documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


def test_patterns(spark):
    texts = [None, "", "a@b.c_d@e.f x@y@z.com ..@a.b a@b..c", "1.2.3.4.5.6.7.8 999.1.1.1 12.3.4.5. 1.2.3", "🙂 é a.b+c@d-e.f.g 🙂 9.9.9.9",
             "4111 1111 1111 1111 and 4111-1111-1111-1112, 44657583828894374465758382", "+1 (663) 555-6869 +12 ++1 23 45 67 89 01 .",
             "x" * 10_000 + "@", "1" * 10_000, "a@b" + ".c" * 20_000, "+1 " * 5000]
    got = personal_data(documents(spark, list(enumerate(texts)))).collect()
    assert len(got) == len(texts)
    for x in got:
        assert [(s.start, s.rank, s.end, s.kind) for s in x.base] == expected(texts[x.doc_id]), texts[x.doc_id][:80]


def test_odd_table(spark, odd, odd_documents):
    got = sorted((str(x.doc_id), x.n_email, x.n_ip, x.n_card, x.n_phone, x.base_sha256) for x in personal_data_spans(spark, odd).collect())
    want = []
    for doc_id, text in odd_documents:
        spans = expected(text)
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        want.append((str(doc_id), *[sum(x[3] == kind for x in spans) for kind in PLAIN], hashlib.sha256(joined.encode()).hexdigest()))
    assert got == sorted(want)


def test_words_that_give_a_value_away(spark):
    rows = [(k, f"report {k} says that Zanzibor wrote from zed@example.org on day {k}") for k in range(6)]
    rows += [(10 + k, f"report {k} says that nobody wrote on day {k}") for k in range(200)] + [(500, None), (501, "Call +1 (663) 555-6869 now")]
    docs = documents(spark, rows)
    clean = {x.doc_id: x.text for x in sanitise(docs).collect()}
    assert clean[3] == "report 3 says that [term] wrote [term] [email] on day 3"
    assert clean[15] == rows[11][1]
    assert clean[500] is None and clean[501] == "Call [phone] now"


def test_name_beside_a_value_of_one_text(spark):
    rows = [(k, f"report {k} says that somebody wrote from home on day {k}") for k in range(1000)]
    rows += [(2000, "report 7 says that Zanzibor wrote from zed@example.org on day 7")]
    rows += [(3000 + k, f"report {k} says that Quillon wrote from quill@example.org on day {k}") for k in range(2)]
    clean = {x.doc_id: x.text for x in sanitise(documents(spark, rows)).collect()}
    assert clean[2000] == "report 7 says that [term] wrote from [email] on day 7"
    assert clean[3001] == "report 1 says that [term] wrote from [email] on day 1"
    assert clean[5] == rows[5][1]


def test_names_far_from_a_value_and_in_other_texts(spark):
    filler = "some words that many other texts have as well " * 8
    rows = [(k, f"report {k} {filler}") for k in range(1000)]
    rows += [(2000 + k, f"Zanzibor wrote. {filler} Answers go to zed@example.org.") for k in range(1)]
    rows += [(3000 + k, f"Quillon {k} wrote. {filler} Answers go to quill@example.net.") for k in range(4)]
    rows += [(4000, f"report {filler} quillon"), (4001, f"Answers {filler} wrote"), (4002, f"Answers go {filler} wrote to")]
    rows += [(5000 + k, f"Answers {k} go to those who wrote") for k in range(20)]
    clean = {x.doc_id: x.text for x in sanitise(documents(spark, rows)).collect()}
    assert clean[2000] == f"[term] wrote. {filler} Answers go to [email]."
    assert clean[3002] == f"[term] 2 wrote. {filler} Answers go to [email]."
    assert clean[4000] == f"report {filler} [term]"
    assert all(clean[k] == text for k, text in rows if k < 2000 or k > 4000)


def test_terms_against_plain_counts(spark):
    rng = random.Random(3)
    names = [f"name{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(300)]
    rows = []
    for k in range(600):
        words = [names[min(int(rng.paretovariate(0.6)), 299)] for _ in range(rng.randint(0, 12))]
        for user in rng.sample(range(40), rng.choice([0, 0, 0, 1, 2])):
            words += [f"user{user}@example.org"] + [f"owner{names[user][4:]}"] * rng.choice([0, 1, 1, 1, 2])
        rng.shuffle(words)
        rows += [(k, " ".join(words))] * rng.choice([1, 1, 1, 3])
    texts = {text for _, text in rows}
    words = {text: {w.lower() for w in re.findall(r"[A-Za-z]{3,}", text)} for text in texts}
    values = {text: set(re.findall(PLAIN["email"].replace("(", "(?:"), text)) for text in texts}
    with_value = Counter(v for found in values.values() for v in found)
    with_word = Counter(w for found in words.values() for w in found)
    both = Counter((w, v) for text in texts for w in words[text] for v in values[text])
    revealing = set()
    for word, n in with_word.items():
        best = max(((both[word, v], -with_value[v]) for v in with_value if both[word, v]), default=None)
        if best and 2 * best[0] > n:
            share = len(texts) / -best[1]
            if math.log2((best[0] * share + 2) / (n + 2)) >= 0.8 * math.log2(share):
                revealing.add(word)
    assert len(revealing) > 10
    for x in personal_data(documents(spark, rows)).collect():
        text = dict(rows)[x.doc_id]
        outside = re.sub(PLAIN["email"], lambda m: " " * len(m[0]), text)
        want = [m.start() for m in re.finditer(r"[A-Za-z]{3,}", outside) if m[0].lower() in revealing]
        assert [s.start for s in x.spans if s.kind == "term"] == want


def test_empty_table(spark):
    assert personal_data(documents(spark, [])).count() == 0
    assert sanitise(documents(spark, [])).count() == 0
