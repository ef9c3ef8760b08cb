"""Weights that make a part of a table represent the whole, by raking (iterative proportional fitting)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest relative distance of a weighted share from its target.
TOLERANCE = 1e-9
MAX_ROUNDS = 100_000
#: Combinations of column values that the driver fits factors to; coded columns have far fewer.
MAX_CELLS = 1_000_000


def shares(df: DataFrame, columns: Sequence[str], levels: dict[str, list]) -> dict[str, np.ndarray]:
    """For each column the shares of its `levels` among the rows that hold one of them."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = {(r["column"], r["value"]): r["count"] for r in df.select(F.inline(cells)).where(
        F.concat_ws("\0", "column", "value").isin([f"{c}\0{v}" for c in columns for v in levels[c]])
        & F.col("value").isNotNull()).groupBy("column", "value").count().collect()}
    out = {}
    for c in columns:
        n = np.array([counts.get((c, v), 0) for v in levels[c]], float)
        out[c] = n / max(1.0, n.sum())
    return out


def rake(index: np.ndarray, counts: np.ndarray, targets: list[np.ndarray]) -> np.ndarray:
    """A positive weight for each cell, a product of one factor per column, that meets all target shares.

    Cell i holds `counts[i]` rows and the value number `index[i, k]` of column k. Weighted counts add
    up to the number of rows. Raises ValueError where no such weights exist.
    """
    total = counts.sum()
    weights = np.ones(len(counts))
    if any((t <= 0).any() for t in targets):
        raise ValueError("a value has no rows in the whole table, so no positive weight meets its share")
    for _ in range(MAX_ROUNDS):
        worst = 0.0
        for k, target in enumerate(targets):
            ratio = target * total / np.bincount(index[:, k], weights * counts, len(target))
            worst = max(worst, np.abs(1 / ratio - 1).max())
            weights = weights * ratio[index[:, k]]
        if not np.isfinite(weights).all() or (weights <= 0).any():
            break
        if worst <= TOLERANCE:
            return weights
    raise ValueError("no weights meet the shares of all columns")


def representative_weights(part: DataFrame, whole: DataFrame, columns: Sequence[str]) -> DataFrame:
    """`part` with column `weight`, by which each column's values have the same shares as in `whole`.

    Values that `part` doesn't have are left out of the shares of `whole`, nulls too; `part` has no nulls
    in `columns`, which both tables hold as text. Rows are only counted and joined by Spark: the driver
    sees one count for each combination of values.
    """
    columns = list(columns)
    cells = part.groupBy(*columns).count().limit(MAX_CELLS + 1).collect()
    if len(cells) > MAX_CELLS:
        raise ValueError(f"more than {MAX_CELLS} combinations of {columns}")
    if not cells:
        return part.withColumn("weight", F.lit(None).cast("double"))
    levels = {c: sorted({r[c] for r in cells}) for c in columns}
    index = np.array([[levels[c].index(r[c]) for c in columns] for r in cells])
    targets = shares(whole, columns, levels)
    weights = rake(index, np.array([r["count"] for r in cells], float), [targets[c] for c in columns])
    factors = part.sparkSession.createDataFrame(
        [(*[r[c] for c in columns], float(w)) for r, w in zip(cells, weights, strict=True)],
        ", ".join([*[f"`{c}` string" for c in columns], "weight double"]))
    return part.join(F.broadcast(factors), columns).select(*part.columns, "weight")


def share_errors(weighted: DataFrame, whole: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """For each column the largest relative distance between a weighted share and its target."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
    sums = weighted.select("weight", F.inline(cells)).groupBy("column", "value").agg(F.sum("weight").alias("w")).collect()
    levels = {c: sorted(r["value"] for r in sums if r["column"] == c) for c in columns}
    got = {(r["column"], r["value"]): r["w"] for r in sums}
    targets = shares(whole, columns, levels)
    out = {}
    for c in columns:
        w = np.array([got[c, v] for v in levels[c]])
        out[c] = float(np.abs(w / w.sum() / targets[c] - 1).max()) if len(w) else 0.0
    return out
