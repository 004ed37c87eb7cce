"""Session helpers: the UTC clock and the shared scratch folder.

All event times are ``timestamp_ntz`` values holding UTC wall-clock time.  The
few expressions that pass through the zoned timestamp type (parsing text with
an offset, truncating to the second) are only exact in a UTC session, so every
job pins the session zone first.

Jobs that write tables (stores, ledgers, staging) keep them under the folder
the cluster names in ``spark.checkpoint.dir``: it is shared by all executors
and survives the loss of any of them.  A local session without that setting
gets a fresh temporary folder; a cluster session without it is refused.
"""

from __future__ import annotations

import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def pin_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC (expressions resolve their zone at analysis)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if a local session lacks one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors "
            "(HDFS, object store) before running jobs that keep state."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="silverline-ckpt-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not created)."""
    root = checkpoint_root(spark)
    return join_path(root, f"silverline-{label}-{uuid.uuid4().hex[:12]}")


def few_rows(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    """A few rows in one partition, handed to Spark as Arrow: writing them starts no Python in the tasks."""
    columns = schema.fieldNames()
    return spark.createDataFrame(pa.Table.from_pylist([{c: r.get(c) for c in columns} for r in rows]), schema).coalesce(1)


def join_path(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    out = base.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies directly in the folder ``path``; none if it does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(x.getPath().getName() for x in fs.listStatus(hpath)) if fs.exists(hpath) else []
