"""Dataset sinks and the shared working folder of a run."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_dataset(df: DataFrame, path: str) -> None:
    """Replace the dataset at ``path`` with ``df`` as unpartitioned Parquet."""
    df.write.mode("overwrite").parquet(path)


def replaced(df: DataFrame, path: str | None) -> DataFrame:
    """``df`` as written to ``path``, replacing the dataset there; without a path, ``df`` itself."""
    if path is None:
        return df
    write_dataset(df, path)
    return df.sparkSession.read.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a dataset at ``path``, on any file system, was written to its end."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir`` (the SparkContext's
    checkpoint directory). Only a local session without one gets a fresh
    private folder, so a cluster run never writes to a machine-local path.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="geomarts-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the work root for one run's output."""
    root = work_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can open a local path."""
    return path[5:] if path.startswith("file:") else path


def exists(path: str) -> bool:
    return os.path.exists(local_path(path))
