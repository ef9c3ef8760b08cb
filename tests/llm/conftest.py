"""Tables that the operators' tests share."""

from __future__ import annotations

import pytest

from stratiform.session import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """A documents table of (doc_id, text) rows."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_documents(spark, odd):
    """Documents with nulls and repeated rows, as the jobs and as plain Python see them."""
    table = read_table(spark, odd, "documents").select("doc_id", "text")
    return [tuple(x) for x in table.collect()]
