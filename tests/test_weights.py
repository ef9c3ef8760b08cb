"""Weights of complete cases: target shares are met, and the weights are products of one factor per column."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from stratiform.operators.weighting import rake, representative_weights
from stratiform.plans import survey
from stratiform.plans.weights import WEIGHTED, weight_complete_cases
from tests.conftest import duck


@pytest.mark.parametrize("which", ["small", "odd"])
def test_weighted_shares_equal_those_of_everyone(spark, request, which):
    d = request.getfixturevalue(which)
    got = weight_complete_cases(spark, d).toPandas()
    clean = duck(d, survey.CLEAN_SURVEY_SQL)
    everyone = duck(d, survey.LOADED_SURVEY_SQL.replace("SELECT l.resp_id", "SELECT l.cntry, l.resp_id"))
    everyone["female"] = everyone["female"].map(dict(zip(sorted(everyone["female"].dropna().unique()), ["Male", "Female"])))
    keys = ["resp_id", *WEIGHTED]
    pd.testing.assert_frame_equal(got[keys].sort_values(keys).reset_index(drop=True),
                                  clean[keys].sort_values(keys).reset_index(drop=True), check_dtype=False)
    assert got["weight"].min() > 0 and got["weight"].sum() == pytest.approx(len(got))
    for c in WEIGHTED:
        target = everyone.loc[everyone[c].isin(got[c]), c].value_counts(normalize=True)
        weighted = got.groupby(c)["weight"].sum() / got["weight"].sum()
        np.testing.assert_allclose(weighted.sort_index(), target.sort_index(), rtol=1e-8)
    factors = np.column_stack([pd.get_dummies(got[c]).to_numpy(float) for c in WEIGHTED])
    fit = factors @ np.linalg.lstsq(factors, np.log(got["weight"]), rcond=None)[0]
    np.testing.assert_allclose(fit, np.log(got["weight"]), atol=1e-6)


def test_small_tables(spark):
    schema = "id int, a string, b string"
    part = spark.createDataFrame([(1, "x", "p"), (2, "y", "p"), (3, "y", "q")], schema)
    assert [r.weight for r in representative_weights(part, part, ["a", "b"]).collect()] == pytest.approx([1, 1, 1])
    whole = part.unionByName(spark.createDataFrame([(4, "x", None), (5, None, "z"), (6, "z", "p")], schema))
    got = {r.id: r.weight for r in representative_weights(part, whole, ["a", "b"]).collect()}
    assert got[1] == pytest.approx(1.5) and got[1] + got[2] == pytest.approx(2.25) and got[3] == pytest.approx(0.75)
    assert representative_weights(part.where("id > 9"), whole, ["a", "b"]).count() == 0


def test_shares_that_no_weights_meet():
    """Column values that always go together can't have different shares."""
    with pytest.raises(ValueError):
        rake(np.array([[0, 0], [1, 1]]), np.array([5.0, 5.0]), [np.array([0.5, 0.5]), np.array([0.3, 0.7])])
