"""Loading, decoding, cleaning and the frequency tables."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stratiform.plans import study, survey
from stratiform.session import read_table
from tests.conftest import assert_same, duck


def test_variable_label_list_matches_sql(spark, odd):
    assert_same(survey.variable_label_list(spark, odd), duck(odd, survey.VARIABLE_LABEL_LIST_SQL))


def test_load_survey_decodes_and_keeps_rows(spark, odd):
    loaded = survey.load_survey(spark, odd)
    latest = duck(odd, "SELECT count(DISTINCT resp_id) AS n FROM responses")["n"][0]
    assert loaded.count() == latest
    meta = loaded.schema["isced"].metadata
    assert meta["levels"][0] == "primary education or less" and meta["ordered"] is True
    assert dict(loaded.dtypes)["female"] == "double"
    # codes without a label decode to null, never to text
    levels = {r["isced"] for r in loaded.select("isced").distinct().collect()}
    assert levels <= set(meta["levels"]) | {None}


def test_clean_survey_complete_cases(spark, odd):
    clean = survey.clean_survey(spark, odd)
    pdf = clean.toPandas()
    assert not pdf.isna().any().any()
    assert set(pdf["female"]) <= {"Male", "Female"}
    assert pdf["resp_id"].is_unique


def _title_words(s: str) -> str:
    out, start = [], True
    for ch in s:
        out.append(ch.upper() if start else ch.lower())
        start = ch in " -"
    return "".join(out)


def test_unlabelled_codes_brute_force(spark, odd):
    latest = duck(odd, "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY resp_id "
                       "ORDER BY edition DESC, received_at DESC) rn FROM responses) WHERE rn = 1")
    vl = duck(odd, "SELECT DISTINCT variable, code FROM value_labels")
    rows = []
    for var, g in vl.groupby("variable"):
        if var not in study.ANSWERS:
            continue
        counts = latest[var].dropna().astype(int).value_counts()
        for code, n in counts.items():
            if code not in set(g["code"]):
                rows.append((var, int(code), int(n)))
    expected = pd.DataFrame(rows, columns=["variable", "code", "n"])
    assert_same(survey.unlabelled_codes(spark, odd), expected)


def _check_approx_profile(approx: pd.DataFrame, exact: pd.DataFrame, values: dict[str, list]) -> None:
    got = approx.merge(exact, on="variable", suffixes=("", "_exact"))
    assert len(got) == len(exact) == len(approx)
    for _, r in got.iterrows():
        assert r["n_valid"] == r["n_valid_exact"] and r["n_missing"] == r["n_missing_exact"]
        assert abs(r["n_distinct"] - r["n_distinct_exact"]) <= 0.05 * r["n_distinct_exact"]
        for k in ("mean", "sd", "min", "max", "cv"):
            assert (pd.isna(r[k]) and pd.isna(r[f"{k}_exact"])) or r[k] == pytest.approx(r[f"{k}_exact"])
        v = sorted(x for x in values[r["variable"]] if x is not None and not pd.isna(x))
        if not v or isinstance(v[0], str):
            assert pd.isna(r["median"]) and pd.isna(r["iqr"])
            continue
        n = len(v)
        # the median must be an observed value whose rank lies within 1% of n of the exact rank
        ranks = [i for i, x in enumerate(v) if x == r["median"]]
        assert ranks and min(abs(i - 0.5 * (n - 1)) for i in ranks) <= 0.01 * n + 1


def test_clean_survey_matches_sql(spark, odd):
    assert_same(survey.clean_survey(spark, odd), duck(odd, survey.CLEAN_SURVEY_OUTPUT_SQL))


def test_gender_codes_come_from_current_records(spark, odd):
    """A superseded edition with an unknown gender code changes nothing."""
    rows = read_table(spark, odd, "responses")
    late = rows.where("resp_id is not null and female is not null").orderBy("resp_id").limit(1)
    stray = late.withColumn("edition", F.lit(0)).withColumn("female", F.lit(9)).select(*rows.columns)
    assert survey.gender_values(rows.unionByName(stray)) == survey.gender_values(rows) == [0, 1]
