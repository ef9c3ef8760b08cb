"""Stata files written and read a slice at a time."""

from __future__ import annotations

import tempfile

import pandas as pd

from stratiform.sources import stata


def test_files_of_several_slices(spark, monkeypatch):
    monkeypatch.setattr(stata, "SLICE_ROWS", 7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        rows = spark.createDataFrame([(2**40 + k, "AT" if k % 3 else "BE", k % 4 or None, "ä" * (k % 5) or None) for k in range(100)],
                                     "id long, country string, code int, remark string")
        folder = f"{tempfile.mkdtemp(prefix='stata-')}/files"
        written = stata.write_stata_files(rows, f"file://{folder}", "country", {"code": {1: "one", 2: "two"}}, {"code": "A code"}).collect()
        assert sorted(map(tuple, written)) == [("AT.dta", 66), ("BE.dta", 34)]
        read = stata.read_stata_folder(spark, folder, rows.schema)
        assert read.schema["code"].metadata == {"label": "A code", "value_labels": {"1": "one", "2": "two"}}
        want = sorted((*r[:3], r[3] or "", f"{r[1]}.dta") for r in rows.collect())
        assert sorted(map(tuple, read.collect())) == want
        whole = pd.read_stata(f"{folder}/AT.dta", convert_categoricals=False)
        assert sorted(whole["id"]) == [r[0] for r in want if r[1] == "AT"]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
