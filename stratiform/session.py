"""Session helpers: table access and the shared folder for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Temporary folders of sessions that run in one process, by application.
_LOCAL_DIRS: dict[str, str] = {}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `name` from the folder `data_dir`."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Jobs write intermediate and result tables below it, so that a lost executor never takes
    a written table with it. On a cluster the setting must be present; a session that runs in
    one process, as in tests, gets a temporary folder where it is not.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path and spark.sparkContext.master.split("[")[0] == "local":
        path = _LOCAL_DIRS.setdefault(spark.sparkContext.applicationId, "") or tempfile.mkdtemp(prefix="stratiform-")
        _LOCAL_DIRS[spark.sparkContext.applicationId] = path
    if not path:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it to a shared folder")
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), purpose, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and return it with a short lineage.

    Used after wide, multi-stage plans that later stages reuse, so that a lost executor
    re-reads the checkpoint instead of recomputing the whole plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per application).

    Jobs that run Python on executors call this first. The package is zipped into a temporary
    file of the driver and added with `addPyFile`, the programmatic form of
    `spark-submit --py-files`: Spark itself sends it to every executor, so this works with any
    kind of shared folder.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="stratiform-"), "stratiform.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("stratiform", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def write_and_read(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as Parquet to a new folder below the shared folder and read it back.

    Later steps then start from the written rows: a lost executor costs no more than its own
    running tasks.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
