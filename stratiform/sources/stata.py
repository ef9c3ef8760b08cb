"""Ingest of labelled Stata (.dta) files.

Spark lists the files, and each is decoded inside a Python task with pandas' Stata reader, a slice
of rows at a time: files are read in parallel, no task holds a whole one, and nothing passes through
the driver except the labels, which are one small row per label. Value labels and variable labels
become column metadata, and Parquet keeps them. Files are opened through Arrow, so a folder may lie
on a mounted disk, HDFS or an object store.

Stata files hold whole numbers above 2**31 only as doubles; ids are stored that way and cast
back on read.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from stratiform.session import ship_package, write_and_read

#: Rows of a file that a task decodes at once.
SLICE_ROWS = 50_000

LABEL_SCHEMA = "file_name string, variable string, kind string, code int, label string"


def _file_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _reader(path: str, **options) -> pd.io.stata.StataReader:
    files, place = FileSystem.from_uri(path)
    return pd.io.stata.StataReader(files.open_input_file(place), convert_categoricals=False, convert_missing=False,
                                   preserve_dtypes=False, **options)


def _read_rows(columns: list[str]):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["path"]):
            with _reader(path, chunksize=SLICE_ROWS) as slices:
                for frame in slices:
                    out = pd.DataFrame(index=frame.index)
                    for c in columns:
                        if c not in frame.columns:
                            out[c] = None
                        elif pd.api.types.is_numeric_dtype(frame[c]):
                            out[c] = frame[c].astype("float64")
                        else:
                            out[c] = frame[c].astype(object).where(frame[c].notna(), None)
                    out["file_name"] = _file_name(path)
                    yield out
    return read


def _read_labels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for path in (path for batch in batches for path in batch["path"]):
        rows = []
        with _reader(path) as reader:
            for var, label in reader.variable_labels().items():
                rows.append((_file_name(path), var, "variable", None, label))
            for name, mapping in reader.value_labels().items():
                for code, label in mapping.items():
                    rows.append((_file_name(path), name, "value", int(code), label))
        yield pd.DataFrame(rows, columns=["file_name", "variable", "kind", "code", "label"])


def read_stata_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read every `.dta` file of a folder into one table with `schema` plus `file_name`.

    Stored codes are kept; value-label sets named like a column, and variable labels, are
    attached to that column's metadata (`label`, `value_labels`). Labels that differ between
    files are an error.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.dta").load(folder).select("path")
    columns = [f.name for f in schema.fields]
    raw_schema = StructType([StructField(c, StringType() if isinstance(schema[c].dataType, StringType) else DoubleType())
                             for c in columns] + [StructField("file_name", StringType())])
    rows = files.mapInPandas(_read_rows(columns), raw_schema)
    labels = (files.mapInPandas(_read_labels, LABEL_SCHEMA)
              .groupBy("variable", "kind", "code").agg(F.collect_set("label").alias("labels")).collect())
    value_labels: dict[str, dict[str, str]] = {}
    var_labels: dict[str, str] = {}
    for r in labels:
        if len(r["labels"]) > 1:
            raise ValueError(f"files disagree on the {r['kind']} label of {r['variable']} {r['code']}: {r['labels']}")
        if r["kind"] == "variable":
            var_labels[r["variable"]] = r["labels"][0]
        else:
            value_labels.setdefault(r["variable"], {})[str(r["code"])] = r["labels"][0]
    out = []
    for f in schema.fields:
        meta = {"label": var_labels.get(f.name, "")}
        if f.name in value_labels:
            meta["value_labels"] = dict(sorted(value_labels[f.name].items(), key=lambda kv: int(kv[0])))
        out.append(F.col(f.name).cast(f.dataType).alias(f.name, metadata=meta))
    return rows.select(*out, "file_name")


def _sections(frame: pd.DataFrame, labels: dict) -> tuple[bytes, bytes, bytes]:
    """A Stata file of `frame` as what comes before its records, the records, and what follows them."""
    out = io.BytesIO()
    frame.to_stata(out, write_index=False, version=118, byteorder="little", **labels)
    raw = out.getvalue()
    places = np.frombuffer(raw, "<u8", 14, raw.index(b"<map>") + 5)
    first, end = int(places[9]) + len(b"<data>"), int(places[10]) - len(b"</data>")
    return raw[:first], raw[first:end], raw[end:]


def _sized(head: bytes, rows: int, shift: int) -> bytes:
    """`head` for a file of `rows` rows, whose later sections begin `shift` bytes further on."""
    n, at = head.index(b"<N>") + 3, head.index(b"<map>") + 5
    places = np.frombuffer(head, "<i8", 14, at).copy()
    places[10:] += shift
    return head[:n] + np.uint64(rows).tobytes() + head[n + 8:at] + places.tobytes() + head[at + 112:]


def write_stata_files(rows: DataFrame, folder: str, name_column: str, value_labels: dict[str, dict[int, str]],
                      variable_labels: dict[str, str]) -> DataFrame:
    """Write the rows of each value of `name_column` as one Stata file of that name; returns the files and their rows.

    Records are appended as they arrive, so a file may be larger than the memory of a task. Whole numbers are
    stored as doubles, so ids up to 2**53 stay exact and nulls stay missing.
    """
    ship_package(rows.sparkSession)
    rows = write_and_read(rows, "stata-rows")
    columns = rows.columns
    texts = [f.name for f in rows.schema.fields if isinstance(f.dataType, StringType)]
    widths = rows.agg(*[F.coalesce(F.max(F.octet_length(c)), F.lit(0)).alias(c) for c in texts]).first().asDict()
    sizes = {str(r[0]): r[1] for r in rows.groupBy(name_column).count().collect()}
    labels = {"value_labels": {c: v for c, v in value_labels.items() if c in columns},
              "variable_labels": {c: x[:80] for c, x in variable_labels.items() if c in columns}}

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        suffix = f".{TaskContext.get().taskAttemptId()}.part"
        opened = {}
        for pdf in batches:
            for name, part in pdf.groupby(pdf[name_column].map(str)):
                frame = pd.DataFrame({c: part[c].astype(object).where(part[c].notna(), "") if c in texts else part[c].astype("float64")
                                      for c in columns})
                # A last row of the widest texts gives the records of every batch the same width.
                widest = pd.DataFrame({c: ["x" * max(1, widths[c])] if c in texts else [0.0] for c in columns})
                head, records, tail = _sections(pd.concat([frame, widest], ignore_index=True), labels)
                width = len(records) // (len(frame) + 1)
                if name not in opened:
                    opened[name] = files.open_output_stream(f"{base}/{name}{suffix}"), tail
                    opened[name][0].write(_sized(head, sizes[name], width * sizes[name] - len(records)))
                opened[name][0].write(records[:-width])
        for name, (out, tail) in opened.items():
            out.write(tail)
            out.close()
            files.move(f"{base}/{name}{suffix}", f"{base}/{name}.dta")
            yield pd.DataFrame({"file_name": [f"{name}.dta"], "rows": [sizes[name]]})

    return rows.repartition(name_column).mapInPandas(write, "file_name string, rows long")
