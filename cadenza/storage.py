"""Where jobs write, and how they read their inputs.

Stored tables go under a folder the caller names.  When the caller names
none, a job takes a fresh folder under the session's checkpoint directory,
the shared folder a cluster names in ``spark.checkpoint.dir``.  Only a local
session without that setting gets a folder on the local disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a fresh local folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="cadenza-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<source_dir>/<name>.parquet``, read with its declared schema."""
    from cadenza.schemas import SOURCE_SCHEMAS

    reader = spark.read
    if name in SOURCE_SCHEMAS:
        reader = reader.schema(SOURCE_SCHEMAS[name])
    return reader.parquet(os.path.join(source_dir, f"{name}.parquet"))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run the enclosed writes with one session setting changed."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as parquet and return the stored table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the session's checkpoint folder, its lineage cut (survives the loss
    of executors that computed it)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def write_counted(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as parquet and return the number of rows it added to the stored table."""
    from pyspark.sql.utils import AnalysisException

    spark = df.sparkSession
    before = 0
    if mode == "append":
        try:
            before = spark.read.parquet(path).count()
        except AnalysisException:
            before = 0
    df.write.mode(mode).parquet(path)
    return spark.read.parquet(path).count() - before


# ---------------------------------------------------------------- versioned tables

VERSION = "version="


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def versions(spark: SparkSession, root: str) -> list[int]:
    """The completely written versions of a table, oldest first."""
    if not path_exists(spark, root):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    found = [int(name[len(VERSION) :]) for name in names if name.startswith(VERSION)]
    return sorted(v for v in found if path_exists(spark, f"{version_path(root, v)}/_SUCCESS"))


def version_path(root: str, version: int) -> str:
    return table_path(root, f"{VERSION}{version}")


def write_version(df: DataFrame, root: str, version: int | None = None) -> DataFrame:
    """Write ``df`` as a version of the table at ``root``, by default the next one.

    Readers take the newest complete version, so they move to this one only when all of it is
    stored, and an interrupted write leaves them the one before.  Earlier versions stay."""
    if version is None:
        version = max(versions(df.sparkSession, root), default=-1) + 1
    return write_parquet(df, version_path(root, version))


def read_version(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of a table, of those ``before`` a version if given; None without any."""
    found = [v for v in versions(spark, root) if before is None or v < before]
    return spark.read.parquet(version_path(root, found[-1])) if found else None
