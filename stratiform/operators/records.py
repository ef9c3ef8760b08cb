"""Keyed record operators: latest version per key, winners per key, exact ranks within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Tasks that sort the rows of one input split; rows take many times the memory of their Parquet form.
TASKS_PER_SPLIT = 4


def tasks_for(df: DataFrame, per_split: int = TASKS_PER_SPLIT) -> int | None:
    """How many tasks should sort the rows of `df`, a scan, or None if Spark's own number is enough.

    The session's number of shuffle partitions is fixed, so each partition, and the memory to sort it, would
    grow with the table. The number of input splits grows with it, too.
    """
    tasks = per_split * df.rdd.getNumPartitions()
    return tasks if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], tasks: int | None = None) -> DataFrame:
    """Keep, per key, the row that is greatest in `order` (compared left to right).

    Rows are dealt out by key first and sorted afterwards. Most keys have a single row, so choosing
    before the shuffle would drop little, and it would sort whole input splits, whose rows take many
    times the memory of their Parquet form. Rows equal in the key and `order` must be identical, or
    either may be kept. `tasks` is the number of tasks that share the work, Spark's own if not given.
    """
    newest = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    dealt = df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
    return dealt.withColumn("_place", F.row_number().over(newest)).where("_place = 1").drop("_place")


def order_hash(*cols: Column | str, seed: int) -> Column:
    """A 64-bit value, fixed by the given columns and seed, for repeatable random orders."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols], F.lit(seed))


def rank_within(df: DataFrame, keys: Sequence[str], order_value: Column, tie_break: str,
                name: str = "rank", bucket_bits: int = 8, total: str | None = None) -> DataFrame:
    """Exact 1-based row number within each key group, ordered by a 64-bit `order_value`.

    A plain `row_number()` window puts each group in one task, which a group holding a third
    of all rows cannot afford. Instead rows are split into 2**bucket_bits ordered sub-ranges of
    `order_value` (its top bits); a small count per (group, bucket) gives each bucket's offset,
    and row numbers are taken within buckets only. The result equals the plain window's.
    When `total` is given, the group's row count is added under that name.
    """
    keys = list(keys)
    d = df.withColumn("_h", order_value).withColumn("_b", F.shiftright(F.col("_h"), 64 - bucket_bits))
    counts = d.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.partitionBy(*keys).orderBy("_b")
    offsets = counts.select(*keys, "_b", (F.sum("_bn").over(w) - F.col("_bn")).alias("_off"),
                            *([F.sum("_bn").over(Window.partitionBy(*keys)).alias(total)] if total else []))
    d = d.join(offsets, on=[*keys, "_b"], how="inner")
    wb = Window.partitionBy(*keys, "_b").orderBy("_h", tie_break)
    return d.withColumn(name, (F.row_number().over(wb) + F.col("_off")).cast("long")).drop("_h", "_b", "_off")
