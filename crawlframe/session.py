"""Session helpers: shipping this package to executors and scratch folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``crawlframe`` importable in the Python workers of this session.

    The package is zipped once per Spark application and added with
    ``addPyFile``, so executors need no installation step.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="crawlframe-"), "crawlframe.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, files in os.walk(root):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    _shipped.add(app)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the session's shared checkpoint directory.

    Lineage cuts, stream checkpoints and materialised intermediate tables go
    under ``spark.checkpoint.dir`` so that every executor can reach them.
    When the setting is absent and Spark runs in local mode, a new local
    folder is made and registered; on a cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crawlframe-checkpoints-"))
        base = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df):
    """Cut lineage with a reliable checkpoint under the shared checkpoint folder.

    Used where one parse of the HTML feeds several downstream joins, so the
    Python step runs once per page instead of once per consumer.
    """
    work_dir(df.sparkSession, "checkpoint")
    return df.checkpoint(eager=True)


def store(df):
    """Cut lineage by writing ``df`` under the shared checkpoint folder and reading it back.

    For loops: a checkpoint also hands on what Spark infers about its
    columns, and after some turns planning that takes longer than the work.
    """
    path = work_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
