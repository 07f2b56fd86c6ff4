"""Session helpers: the shared folder for checkpoints, streaming state and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Folder that every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage; jobs fail early if it is unset.
    In local mode (tests, notebooks) an unset setting falls back to a fresh temporary folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if sc.master.startswith("local"):
        key = id(sc)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="tessera-")
            sc.setCheckpointDir(_LOCAL_ROOTS[key])
        return _LOCAL_ROOTS[key]
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique location under the shared root for one job's output or state."""
    return os.path.join(shared_root(spark), "tessera", f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(folder: str, table: str) -> str:
    """Location of one Parquet table inside a folder of tables."""
    return os.path.join(folder, f"{table}.parquet")


def read_table(spark: SparkSession, folder: str, table: str):
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(folder, table))
