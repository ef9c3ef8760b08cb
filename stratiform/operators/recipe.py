"""A fit-once, apply-anywhere feature recipe.

Steps, in order: ordered factors become their level index; nominal factors become one 0/1
column per level except the first (`column_level`); every predictor is centred on its
training mean and divided by its training sample sd; single-valued predictors are removed;
then, for each pair with |r| above a threshold (in column order, skipping removed columns),
the member with the larger mean absolute correlation with the others is removed, the
earlier one on ties. The outcome and key columns pass through unchanged.

Fitting is one Spark aggregate (counts of missing values, means, sds, ranges and all
pairwise covariances); the learned statistics are small and become literals of the
transform, which is a plain projection.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratiform.operators.correlation import Moments, gram_column, moments_from_gram
from stratiform.operators.labels import column_levels, level_index


def _safe(text: str) -> str:
    return re.sub(r"[^0-9A-Za-z]+", "_", text).strip("_") or "x"


@dataclass
class RecipeSpec:
    """What to encode how; levels come from column metadata unless given."""

    predictors: list[str]
    ordinal: list[str] = field(default_factory=list)
    nominal: list[str] = field(default_factory=list)
    levels: dict[str, list[str]] = field(default_factory=dict)
    corr_threshold: float = 0.8

    def with_levels_from(self, df: DataFrame) -> "RecipeSpec":
        levels = dict(self.levels)
        for c in self.ordinal + self.nominal:
            if c not in levels:
                found = column_levels(df, c)
                if found is None:
                    raise ValueError(f"column {c} has no factor levels")
                levels[c] = list(found)
        return RecipeSpec(self.predictors, self.ordinal, self.nominal, levels, self.corr_threshold)

    def encoded(self) -> list[tuple[str, Column]]:
        """(name, expression) of each predictor after level scoring and 0/1 coding."""
        out = []
        for c in self.predictors:
            if c in self.ordinal:
                out.append((c, level_index(c, self.levels[c])))
            elif c in self.nominal:
                for level in self.levels[c][1:]:
                    out.append((f"{c}_{_safe(level)}", (F.col(c) == F.lit(level)).cast("double")))
            else:
                out.append((c, F.col(c).cast("double")))
        return out


def range_columns(names: list[str]) -> list[Column]:
    """Aggregates of the first fitting pass: row count, missing counts, ranges and means."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, n in enumerate(names):
        aggs += [F.count_if(F.col(n).isNull()).alias(f"na{i}"), F.min(n).alias(f"lo{i}"),
                 F.max(n).alias(f"hi{i}"), F.avg(n).alias(f"m{i}")]
    return aggs


def decide(names: list[str], lo: list, hi: list, mom: Moments, threshold: float) -> dict[str, str | None]:
    """Which predictors to remove and why: 'zero_variance', 'correlated' or None (kept)."""
    reason: dict[str, str | None] = {}
    active = []
    for i, n in enumerate(names):
        if lo[i] is None or hi[i] is None or lo[i] == hi[i]:
            reason[n] = "zero_variance"
        else:
            reason[n] = None
            active.append(i)
    if len(active) > 1:
        r = np.abs(mom.corr()[np.ix_(active, active)])
        np.fill_diagonal(r, np.nan)
        mean_abs = np.nanmean(r, axis=0)
        removed: set[int] = set()
        for a in range(len(active)):
            for b in range(a + 1, len(active)):
                if a in removed or b in removed:
                    continue
                if np.isfinite(r[a, b]) and r[a, b] > threshold:
                    removed.add(b if mean_abs[b] > mean_abs[a] else a)
        for k in removed:
            reason[names[active[k]]] = "correlated"
    return reason


@dataclass
class FittedRecipe:
    """Learned statistics of a recipe; apply with `transform`, persist with `to_json`."""

    spec: RecipeSpec
    names: list[str]
    mean: list[float | None]
    sd: list[float | None]
    drop_reason: dict[str, str | None]

    @property
    def kept(self) -> list[str]:
        return [n for n in self.names if self.drop_reason[n] is None]

    def transform(self, df: DataFrame, keep: list[str], outcome: str | None = None,
                  strict: bool = True) -> DataFrame:
        """Prepared rows: `keep` columns, the kept scaled predictors, and the outcome unchanged.

        With `strict`, a missing predictor value fails the job with the column named.
        """
        enc = dict(self.spec.encoded())
        cols = [F.col(c) for c in keep]
        for i, n in enumerate(self.names):
            if self.drop_reason[n] is not None:
                continue
            scaled = (enc[n] - F.lit(self.mean[i])) / F.lit(self.sd[i])
            if strict:
                scaled = F.when(scaled.isNull(), F.raise_error(F.lit(f"predictor {n} has a missing value"))
                                ).otherwise(scaled)
            cols.append(scaled.alias(n))
        if outcome:
            cols.append(F.col(outcome))
        return df.select(*cols)

    def statistics(self) -> list[tuple[str, float | None, float | None, bool, str | None]]:
        return [(n, self.mean[i], self.sd[i], self.drop_reason[n] is None, self.drop_reason[n])
                for i, n in enumerate(self.names)]

    def to_json(self) -> str:
        return json.dumps({"spec": asdict(self.spec), "names": self.names, "mean": self.mean, "sd": self.sd,
                           "drop_reason": self.drop_reason})

    @classmethod
    def from_json(cls, text: str) -> "FittedRecipe":
        d = json.loads(text)
        return cls(RecipeSpec(**d["spec"]), d["names"], d["mean"], d["sd"], d["drop_reason"])


def fit_from_stats(spec: RecipeSpec, n: int, na: list, lo: list, hi: list, mom: Moments,
                   check_missing: bool = True) -> FittedRecipe:
    names = [n_ for n_, _ in spec.encoded()]
    if check_missing:
        for i, name in enumerate(names):
            if na[i]:
                raise ValueError(f"predictor {name} has {na[i]} missing values")
    reason = decide(names, lo, hi, mom, spec.corr_threshold)
    sd = mom.sd()
    return FittedRecipe(spec, names,
                        [None if np.isnan(v) else float(v) for v in mom.mean],
                        [None if np.isnan(v) else float(v) for v in sd], reason)


def fit_recipe(df: DataFrame, spec: RecipeSpec) -> FittedRecipe:
    """Learn the recipe on all rows of `df`: a pass for missing counts, ranges and means, and a
    pass for the centred cross products."""
    spec = spec.with_levels_from(df)
    names = [n for n, _ in spec.encoded()]
    encoded = df.select(*[e.alias(n) for n, e in spec.encoded()])
    first = encoded.agg(*range_columns(names)).collect()[0]
    p = len(names)
    na = [first[f"na{i}"] for i in range(p)]
    if any(na):
        bad = [names[i] for i in range(p) if na[i]]
        raise ValueError(f"predictor {bad[0]} has {na[names.index(bad[0])]} missing values")
    shift = [first[f"m{i}"] or 0.0 for i in range(p)]
    g = encoded.agg(gram_column(names, shift).alias("g")).collect()[0]["g"]
    mom = moments_from_gram(int(first["n"]), g, names, shift)
    return fit_from_stats(spec, int(first["n"]), na, [first[f"lo{i}"] for i in range(p)],
                          [first[f"hi{i}"] for i in range(p)], mom)
