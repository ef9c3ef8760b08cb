"""Dated exports: a rerun replaces only its own run date."""

from __future__ import annotations

import datetime as dt
import tempfile

from stratiform.sources.results import export_tables


def test_rerun_replaces_only_its_date(spark):
    root = tempfile.mkdtemp(prefix="export-")
    first = spark.createDataFrame([(1, 0.1234567), (2, None)], "k int, x double")
    second = spark.createDataFrame([(3, 2.5)], "k int, x double")
    export_tables({"t": first}, root, dt.date(2024, 1, 1))
    export_tables({"t": first}, root, dt.date(2024, 1, 2))
    manifest = export_tables({"t": second}, root, dt.date(2024, 1, 1)).collect()
    assert {(r["format"], r["rows"]) for r in manifest} == {("parquet", 1), ("csv", 1)}
    back = spark.read.parquet(f"{root}/parquet/t")
    assert sorted((str(r["run_date"]), r["k"]) for r in back.collect()) == [("2024-01-01", 3), ("2024-01-02", 1),
                                                                         ("2024-01-02", 2)]
    csv = spark.read.option("header", True).csv(f"{root}/csv/t").where("run_date = '2024-01-02'").collect()
    assert sorted((r["k"], r["x"]) for r in csv) == [("1", "0.123457"), ("2", None)]
