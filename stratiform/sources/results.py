"""Result tables at fixed places below the shared folder, one version per run date.

Each input folder has its own place, so results of two surveys never mix. Running a job again
on the same date replaces that date's version and no other.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from stratiform.functions.text import trimmed_number
from stratiform.session import shared_dir

Formats = dict[str, Callable[[str], Column]]


def today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def results_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the results computed from the tables in `data_dir` are kept."""
    source = data_dir.rstrip("/")
    digest = hashlib.sha256(source.encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "results", f"{os.path.basename(source)}-{digest}")


def dated_folder(folder: str, run_date: dt.date) -> str:
    """The partition folder of one run date; readers of `folder` see it as column `run_date`."""
    return os.path.join(folder, f"run_date={run_date.isoformat()}")


def text_view(df: DataFrame, formats: Formats | None = None, digits: int = 6) -> DataFrame:
    """A copy for readers: columns in `formats` as their text form, other fractional numbers
    rounded to `digits` places without trailing zeros, missing values empty."""
    formats = formats or {}
    cols = []
    for f in df.schema.fields:
        if f.name in formats:
            cols.append(formats[f.name](f.name).alias(f.name))
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(trimmed_number(F.col(f.name), digits).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_dated(df: DataFrame, folder: str, run_date: dt.date, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as the version of `run_date` and return the written rows, column metadata included."""
    path = dated_folder(folder, run_date)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_text(df: DataFrame, folder: str, run_date: dt.date, formats: Formats | None = None,
               partition_by: Sequence[str] = ()) -> None:
    """Write the readers' copy of `df` as CSV."""
    (text_view(df, formats).write.mode("overwrite").option("header", True).partitionBy(*partition_by)
     .csv(dated_folder(folder, run_date)))


def save_table(df: DataFrame, data_dir: str, name: str, run_date: dt.date | None = None) -> DataFrame:
    """Keep `df` as table `name` of the survey in `data_dir` and return the written rows.

    The returned rows are read from the written version, so they end with its replacement.
    """
    folder = os.path.join(results_folder(df.sparkSession, data_dir), "parquet", name)
    return write_dated(df, folder, run_date or today())


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The newest kept version of table `name`, or None if there is none."""
    folder = os.path.join(results_folder(spark, data_dir), "parquet", name)
    try:
        kept = spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = kept.agg(F.max("run_date")).first()[0]
    return kept.where(F.col("run_date") == F.lit(newest)).drop("run_date")


def save_report(df: DataFrame, data_dir: str, name: str, run_date: dt.date | None = None,
                formats: Formats | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like `save_table`, for short report tables: one file in the order of `df`, with a text
    copy beside it. `partition_by` gives each of its values a table of its own."""
    root = results_folder(df.sparkSession, data_dir)
    run_date = run_date or today()
    saved = write_dated(df.coalesce(1), os.path.join(root, "parquet", name), run_date, partition_by)
    write_text(saved, os.path.join(root, "csv", name), run_date, formats, partition_by)
    return saved


def export_tables(tables: dict[str, DataFrame], root: str, run_date: dt.date | None = None) -> DataFrame:
    """Write each table as Parquet and CSV under root/<format>/<name>/run_date=<date> and
    return a manifest with the written row counts (read back from the written files)."""
    run_date = run_date or today()
    spark = next(iter(tables.values())).sparkSession
    manifest = []
    for name, df in tables.items():
        saved = write_dated(df, os.path.join(root, "parquet", name), run_date)
        write_text(saved, os.path.join(root, "csv", name), run_date)
        text = spark.read.option("header", True).csv(dated_folder(os.path.join(root, "csv", name), run_date))
        manifest += [(name, "parquet", run_date, saved.count()), (name, "csv", run_date, text.count())]
    return spark.createDataFrame(manifest, "table_name string, format string, run_date date, rows bigint")
