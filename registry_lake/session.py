"""Where jobs write: a shared folder named by the session.

Warehouse tables, load versions, stream checkpoints and quarantine tables are
written under the folder the cluster names in ``spark.checkpoint.dir``. Every
run takes a fresh sub-folder, so concurrent or repeated runs never share files.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster this must be set (``spark.checkpoint.dir``). A local-mode session
    without one gets a private folder, so tests and single-machine runs work.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="registry-lake-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return sc.getCheckpointDir() or _LOCAL_ROOTS[key]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "registry_lake", f"{job}-{uuid.uuid4().hex[:12]}")


def written_once(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder and return a scan of it.

    For rows that took long to compute, such as parsed documents, and are read more than once.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
