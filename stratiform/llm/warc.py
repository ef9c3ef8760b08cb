"""Derived web-archive records: metadata and plain text of archived HTML responses.

For every response two WARC/1.1 records are made, one of type metadata (title, language and links)
and one of type conversion (the visible text). Both name the response they refer to, carry its
address and, if known, its date, and have digests of their own block and of the source's payload. The
response's own headers are kept in the metadata.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import html
import re
import uuid
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.session import read_table, ship_package

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
#: A whole tag. An unquoted "<" starts the next one, so each character is read once, also where tags have no end.
_TAG = re.compile(r"""<(?:(/?)([a-z][a-z0-9]*)|[!?])((?:=\s*(?:"[^"]*"|'[^']*')|[^<>])*+)>?""", re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)\s*+(?:=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]++)))?""")
_TITLE_END = re.compile("</title", re.I)
_BLOCKS = {"p", "div", "br", "li", "ul", "ol", "h1", "h2", "h3", "h4", "h5", "h6", "tr", "table", "article", "section", "nav", "header", "footer",
           "title", "blockquote", "pre"}

_RECORD = pa.struct([("warc_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string()),
                     ("block_digest", pa.string()), ("source_digest", pa.string()), ("block", pa.string()), ("record", pa.string())])
RECORD = ("array<struct<warc_type: string, record_id: string, refers_to: string, target_uri: string, block_digest: string, "
          "source_digest: string, block: string, record: string>>")


def digest(block: bytes) -> str:
    """A labelled digest as WARC headers have it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def visible_text(page: str) -> str:
    """The text that a reader of the page sees, a line for each block, without empty lines."""
    text = _TAG.sub(lambda tag: "\n" if (tag[2] or "").lower() in _BLOCKS else "", _HIDDEN.sub(" ", page))
    return "\n".join(x for x in (" ".join(line.split()) for line in html.unescape(text).split("\n")) if x)


def _attribute(tag: re.Match, name: str) -> str | None:
    """The first value that a tag gives to an attribute."""
    return next((html.unescape("".join(x[1:])).strip() for x in _ATTRIBUTE.findall(tag[3]) if x[0].lower() == name), None)


def page_fields(page: str, address: str, headers: str = "") -> str:
    """Title, language and distinct link targets of a page and the headers it came with, as `name: value` lines."""
    page = _HIDDEN.sub(" ", page)
    title, language, targets = None, None, {}
    for tag in _TAG.finditer(page):
        name = "" if tag[1] else (tag[2] or "").lower()
        if name == "title" and title is None:
            end = _TITLE_END.search(page, tag.end())
            title = " ".join(html.unescape(page[tag.end():end.start()]).split()) if end else ""
        elif name == "html" and language is None:
            language = _attribute(tag, "lang")
        elif name == "a" and (target := _attribute(tag, "href")) is not None:
            targets[target] = None
    fields = [(name, value) for name, value in (("title", title), ("language", language)) if value]
    for target in targets:
        try:
            fields.append(("outlink", "".join(urljoin(address, target).split())))
        except ValueError:  # an address that can't be resolved, such as one with half a bracket
            continue
    fields += [("source-header", " ".join(x.split())) for x in headers.splitlines() if x.strip()]
    return "".join(f"{name}: {value}\r\n" for name, value in fields)


def derived(source_id: str, address: str, date: str, page: str, headers: str, made: str) -> list[dict]:
    """The metadata and the conversion record of one response."""
    source_digest, out = digest(page.encode()), []
    for kind, content, block in (("metadata", "application/warc-fields", page_fields(page, address, headers)),
                                 ("conversion", "text/plain; charset=utf-8", visible_text(page))):
        data = block.encode("utf-8", "replace")
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"
        headers = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": made, "WARC-Target-URI": address, "WARC-Refers-To": source_id,
                   "WARC-Refers-To-Target-URI": address, "WARC-Refers-To-Date": date, "WARC-Source-Payload-Digest": source_digest,
                   "WARC-Block-Digest": digest(data), "Content-Type": content, "Content-Length": len(data)}
        head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v != "")
        out.append({"warc_type": kind, "record_id": record_id, "refers_to": source_id, "target_uri": address, "block_digest": digest(data),
                    "source_digest": source_digest, "block": data.decode(), "record": f"{head}\r\n{data.decode()}\r\n\r\n"})
    return out


def derive_records(responses: DataFrame, made: dt.datetime | None = None) -> DataFrame:
    """Two rows for each response: its own columns but the payload, then those of a derived record.

    `responses` has record_id, target_uri, payload (HTML) and, if known, date and headers (lines of text).
    `record` is the whole record, ready to be written to a file; `made` (default: now) is its own date. A null
    payload or address counts as empty; a null date is left out. Equal responses give equal records.
    """
    ship_package(responses.sparkSession)
    stamp = (made or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    @F.arrow_udf(RECORD)
    def derive(ids: pa.Array, addresses: pa.Array, dates: pa.Array, pages: pa.Array, headers: pa.Array) -> pa.Array:
        rows = zip(ids, addresses, dates, pages, headers, strict=True)
        return pa.array([derived(*(x.as_py() or "" for x in row), stamp) for row in rows], pa.list_(_RECORD))

    names = ("record_id", "target_uri", "date", "payload", "headers")
    source = [F.coalesce(F.col(x).cast("string"), F.lit("")) if x in responses.columns else F.lit("") for x in names]
    own = [x for x in responses.columns if x not in (*names, *_RECORD.names)]
    return responses.select(*own, F.explode(derive(*source)).alias("__made")).select(*own, "__made.*")


def page_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and plain-text records of all archived pages, whose dates and headers are not known."""
    pages = read_table(spark, data_dir, "pages")
    name = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), "url"))
    source = F.format_string("<urn:uuid:%s>", F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"))
    return derive_records(pages.select("page_id", source.alias("record_id"), F.col("url").alias("target_uri"), F.col("html").alias("payload")))
