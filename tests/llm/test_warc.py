"""Derived archive records: links between records, digests, lengths and visible text."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import time

from stratiform.llm.warc import derive_records, page_derivatives, page_fields, visible_text
from stratiform.session import read_table

PAGE = """<!DOCTYPE html><html lang="fr"><head><title>Été &amp; hiver</title><style>p{}</style></head><body><!-- no -->
<script>var a = "<p>hidden</p>";</script><a href="/a?x=1&amp;y=2">one</a><a href='http://[bad'>two</a><p>1 &lt; 2<br>next   line</body>"""


def test_records(spark):
    rows = [("<urn:a>", "http://x.org/b/", "2020-01-01T00:00:00Z", PAGE, 1), ("<urn:b>", None, None, None, 2), ("<urn:c>", "u", None, "<!-- open", 3)]
    made = derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, payload string, refers_to int"))
    got = {(x.refers_to, x.warc_type): x for x in made.collect()}
    assert len(got) == 6
    assert got["<urn:a>", "conversion"].block == "Été & hiver\none two\n1 < 2\nnext line".replace("one two", "onetwo")
    assert got["<urn:a>", "metadata"].block == "title: Été & hiver\r\nlanguage: fr\r\noutlink: http://x.org/a?x=1&y=2\r\n"
    for x in got.values():
        head, _, rest = x.record.encode().partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = rest[:int(fields["Content-Length"])]
        assert rest[len(block):] == b"\r\n\r\n" and block.decode() == x.block
        assert fields["WARC-Block-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
        assert (fields["WARC-Refers-To"], fields["WARC-Record-ID"]) == (x.refers_to, x.record_id)
    assert len({x.record_id for x in got.values()}) == 6


def test_all_pages(spark, odd):
    pages, made = read_table(spark, odd, "pages"), page_derivatives(spark, odd)
    assert made.count() == 2 * pages.count()
    assert made.where("block rlike '<(p|script|div)'").count() == 0


def test_dates_and_headers(spark):
    rows = [("<urn:a>", "u", "x", "2020-01-01T00:00:00Z", "Content-Type: text/html\r\nServer: s\r\n"), ("<urn:b>", "u", "x", None, None)]
    made = derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, payload string, date string, headers string"),
                          dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc))
    got = {(x.refers_to, x.warc_type): x for x in made.collect()}
    assert all("\r\nWARC-Date: 2024-05-06T00:00:00Z\r\n" in x.record for x in got.values())
    assert "WARC-Refers-To-Date: 2020-01-01T00:00:00Z\r\n" in got["<urn:a>", "conversion"].record
    assert "WARC-Refers-To-Date" not in got["<urn:b>", "conversion"].record
    assert got["<urn:a>", "metadata"].block == "source-header: Content-Type: text/html\r\nsource-header: Server: s\r\n"
    assert derive_records(made.limit(0).selectExpr("record_id", "target_uri", "record AS payload")).collect() == []


def test_attributes_and_broken_tags():
    assert visible_text('<p title="a > b">x</p><p don\'t>it\'s < 5</p>') == "x\nit's < 5"
    assert page_fields("<HTML data-lang=de lang=fr><a class='x' HREF=/b>", "http://x.org/a") == "language: fr\r\noutlink: http://x.org/b\r\n"
    for part in ("<a ", "<title ", "<title>", '<a href="', "<html lang", "<a href='x' ", "</title", "<p =", "<!--", "<script ", "< ", "&amp"):
        page, start = part * (1_000_000 // len(part)), time.perf_counter()
        visible_text(page), page_fields(page, "http://x.org")
        assert time.perf_counter() - start < 10, part
