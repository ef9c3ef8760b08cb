"""Correlation operators.

Row-level data is only ever scanned by Spark aggregates (`covar_samp`, `regr_*`); what reaches
the driver is a p x p matrix of moments, which is what eigen-decompositions need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer

#: More columns than this have their products added up in blocks of BLOCK by BLOCK columns.
WIDE = 64
BLOCK = 128
MERGED = 64


@dataclass
class Moments:
    """Counts, means and the sample covariance matrix of complete rows."""

    names: list[str]
    n: int
    mean: np.ndarray
    cov: np.ndarray

    def sd(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.cov), 0.0, None))

    def corr(self) -> np.ndarray:
        """Pearson correlations; NaN where a variable is constant."""
        sd = self.sd()
        with np.errstate(divide="ignore", invalid="ignore"):
            r = self.cov / np.outer(sd, sd)
        r[~np.isfinite(r)] = np.nan
        np.fill_diagonal(r, np.where(sd > 0, 1.0, np.nan))
        return r


def gram_column(columns: list[str], shift: list[float]) -> Column:
    """One aggregate: the mean vector of shifted values and their pairwise products.

    Values are shifted by `shift` (their means, or a close estimate) before multiplying, so the
    covariances derived from the products do not suffer cancellation. A single vector
    aggregate (MLlib's Summarizer) keeps the plan small however many columns there are.
    """
    xs = [F.col(c).cast("double") - F.lit(float(k)) for c, k in zip(columns, shift)]
    prods = [xs[i] * xs[j] for i in range(len(xs)) for j in range(i, len(xs))]
    return Summarizer.mean(array_to_vector(F.array(*xs, *prods)))


def moments_from_gram(n: int, vector, columns: list[str], shift: list[float]) -> Moments:
    """Means and sample covariances from the output of `gram_column` over n rows."""
    p = len(columns)
    v = np.asarray(vector.toArray() if hasattr(vector, "toArray") else vector, dtype=float)
    d = v[:p]
    mean = d + np.asarray(shift, dtype=float)
    cov = np.full((p, p), np.nan)
    if n >= 2:
        k = p
        for i in range(p):
            for j in range(i, p):
                c = (v[k] - d[i] * d[j]) * n / (n - 1)
                cov[i, j] = cov[j, i] = c
                k += 1
        for i in range(p):
            cov[i, i] = max(cov[i, i], 0.0)
    return Moments(list(columns), n, mean, cov)


def _wide_moments(df: DataFrame, columns: list[str]) -> Moments:
    """`moments` for many columns: each task multiplies whole matrices and gives their products in
    blocks of BLOCK columns by BLOCK, which are added up in two steps, by MERGED groups of tasks first.

    No row holds more than BLOCK * BLOCK products; a task and the driver hold one matrix of all columns.
    """
    p = len(columns)
    rows = df.select(F.array(*[F.col(c).cast("double") for c in columns]).alias("x"))
    if rows.isEmpty():
        return Moments(list(columns), 0, np.zeros(p), np.full((p, p), np.nan))
    first = rows.agg(F.count(F.lit(1)).alias("n"), Summarizer.mean(array_to_vector("x")).alias("mean")).collect()[0]
    n, mean = int(first["n"]), first["mean"].toArray()
    if n < 2:
        return Moments(list(columns), n, mean, np.full((p, p), np.nan))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((p, p))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, p) - mean
            total += x.T @ x
        for i in range(0, p, BLOCK):
            for j in range(i, p, BLOCK):
                block = total[i:i + BLOCK, j:j + BLOCK].ravel()
                yield pa.record_batch({"i": pa.array([i]), "j": pa.array([j]), "products": pa.array([block], pa.list_(pa.float64()))})

    parts = rows.mapInArrow(multiply, "i long, j long, products array<double>").select(
        "i", "j", (F.spark_partition_id() % MERGED).alias("part"), array_to_vector("products").alias("products"))
    merged = parts.groupBy("i", "j", "part").agg(Summarizer.sum(F.col("products")).alias("products"))
    cov = np.zeros((p, p))
    for r in merged.groupBy("i", "j").agg(Summarizer.sum(F.col("products")).alias("products")).collect():
        block = r["products"].toArray().reshape(min(BLOCK, p - r["i"]), -1) / (n - 1)
        cov[r["i"]:r["i"] + BLOCK, r["j"]:r["j"] + BLOCK] = block
        cov[r["j"]:r["j"] + BLOCK, r["i"]:r["i"] + BLOCK] = block.T
    return Moments(list(columns), n, mean, cov)


def moments(df: DataFrame, columns: list[str]) -> Moments:
    """Means and covariances of `columns` over all rows of `df`: a pass for the means, one for
    the centred products. Beyond WIDE columns the products are added up in blocks."""
    if len(columns) > WIDE:
        return _wide_moments(df, columns)
    first = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(F.col(c).cast("double")).alias(f"m{i}")
                                                    for i, c in enumerate(columns)]).collect()[0]
    shift = [first[f"m{i}"] or 0.0 for i in range(len(columns))]
    row = df.agg(gram_column(columns, shift).alias("g")).collect()[0]
    return moments_from_gram(int(first["n"]), row["g"], columns, shift)


def _shift_means(df: DataFrame, columns: list[str]) -> list[float]:
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)]).collect()[0]
    return [row[f"m{i}"] or 0.0 for i in range(len(columns))]


def pairwise_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every ordered pair of distinct columns over pairwise-complete rows.

    Each row is unpivoted into one (i, j, a, b) cell per unordered pair and the cells are
    aggregated per pair with Spark's `covar_samp`, `count_if` and `var_samp`, which merge
    co-moments and so need no pass for the means. Partial aggregation keeps the shuffle at
    one row per pair per task. r is null when fewer than two rows have both values or
    either column is constant on them.
    """
    spark = df.sparkSession
    xs = [F.col(c).cast("double") for c in columns]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1, len(columns))]
    if not pairs:
        return spark.createDataFrame([], "x string, y string, n_pairs bigint, r double")
    cells = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), xs[i].alias("a"), xs[j].alias("b"))
                      for i, j in pairs])
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    stats = (df.select(F.inline(cells)).groupBy("i", "j").agg(
        F.count_if(both).alias("n_pairs"), F.covar_samp("a", "b").alias("cab"),
        F.var_samp(F.when(both, F.col("a"))).alias("va"), F.var_samp(F.when(both, F.col("b"))).alias("vb")))
    names = spark.createDataFrame([(i, j, columns[i], columns[j]) for i, j in pairs], "i int, j int, x string, y string")
    ok = (F.col("n_pairs") >= 2) & (F.col("va") > 0) & (F.col("vb") > 0)
    r = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("cab") / F.sqrt(F.col("va") * F.col("vb")))))
    joined = names.join(stats, ["i", "j"], "left").select(
        "x", "y", F.coalesce(F.col("n_pairs"), F.lit(0)).cast("long").alias("n_pairs"), r.alias("r"))
    return joined.select(F.inline(F.array(
        F.struct("x", "y", "n_pairs", "r"),
        F.struct(F.col("y").alias("x"), F.col("x").alias("y"), "n_pairs", "r"))))


def grouped_correlations(df: DataFrame, keys: list[str], columns: list[str], target: str) -> DataFrame:
    """Per group and column: Pearson r of the column with `target` over complete rows.

    One grouped pass computes a vector of means of shifted values, squares and products with
    the target, plus each column's range; r is null where the column or target is constant
    within the group.
    """
    names = list(columns) + [target]
    shift = _shift_means(df, names)
    xs = [F.col(c).cast("double") - F.lit(k) for c, k in zip(names, shift)]
    y = xs[-1]
    vec = array_to_vector(F.array(*xs, *[x * x for x in xs], *[x * y for x in xs[:-1]]))
    p = len(columns)
    stats = df.groupBy(*keys).agg(
        Summarizer.mean(vec).alias("_gram"),
        F.array(*[(F.min(c) == F.max(c)) for c in names]).alias("_const"))
    g = vector_to_array(F.col("_gram"))
    cells = []
    for i, c in enumerate(columns):
        ex, ey = g[i], g[p]
        vx, vy = g[p + 1 + i] - ex * ex, g[2 * p + 1] - ey * ey
        cov = g[2 * p + 2 + i] - ex * ey
        constant = F.col("_const")[i] | F.col("_const")[p]
        r = F.when(~constant & (vx > 0) & (vy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(vx * vy))))
        cells.append(F.struct(F.lit(c).alias("variable"), r.alias("r")))
    return stats.select(*keys, F.inline(F.array(*cells)))


def signed_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors (columns) of a symmetric matrix.

    Each vector is signed so that its largest-magnitude entry is positive.
    """
    values, vectors = np.linalg.eigh(matrix)
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    for k in range(vectors.shape[1]):
        i = int(np.argmax(np.abs(vectors[:, k])))
        if vectors[i, k] < 0:
            vectors[:, k] = -vectors[:, k]
    return values, vectors


def positions_by(names: list[str], keys: np.ndarray) -> dict[str, int]:
    """1-based positions of names by ascending key, ties by name."""
    order = sorted(range(len(names)), key=lambda i: (float(keys[i]), names[i]))
    return {names[i]: rank + 1 for rank, i in enumerate(order)}


def angular_positions(r: np.ndarray, names: list[str]) -> dict[str, int]:
    """Order of variables by the angle of their entries in the first two eigenvectors."""
    _, vec = signed_eigenvectors(np.nan_to_num(r))
    e1, e2 = vec[:, 0], vec[:, 1]
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arctan(e2 / e1) + np.where(e1 <= 0, np.pi, 0.0)
    return positions_by(names, angle)


def clustered_positions(r: np.ndarray, names: list[str]) -> dict[str, int]:
    """Order of variables along the first principal component of the absolute correlations."""
    a = np.abs(np.nan_to_num(r))
    np.fill_diagonal(a, 1.0)
    centred = a - a.mean(axis=0)
    cov = np.cov(centred, rowvar=False) if len(names) > 1 else np.zeros((1, 1))
    _, vec = signed_eigenvectors(np.atleast_2d(cov))
    return positions_by(names, centred @ vec[:, 0])
