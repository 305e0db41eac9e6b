"""Reading and writing the service's tables.

Tables live as Parquet under one folder, ``<tables_dir>/<name>.parquet``.
Reads name the declared schema, so nothing is inferred and Catalyst can prune
columns and push filters into the scan.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .schemas import COURIERS, DELIVERIES, DINERS, ORDERS, OUTLETS, SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Tables:
    """The five tables, read lazily from one folder."""

    spark: SparkSession
    tables_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def diners(self) -> DataFrame:
        return self[DINERS]

    @property
    def outlets(self) -> DataFrame:
        return self[OUTLETS]

    @property
    def couriers(self) -> DataFrame:
        return self[COURIERS]

    @property
    def orders(self) -> DataFrame:
        return self[ORDERS]

    @property
    def deliveries(self) -> DataFrame:
        return self[DELIVERIES]


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. On a cluster it must be set, since a
    folder local to the driver is not visible to executors. A local-mode
    session without it gets a fresh folder of its own.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if value:
        return value
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    # the setting is fixed once the session runs; the context's checkpoint folder remembers this one
    value = tempfile.mkdtemp(prefix="order-insights-")
    spark.sparkContext.setCheckpointDir(value)
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context has no checkpoint folder yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(shared_dir(spark), "rdd"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once under the shared folder and read back, for results that several steps use."""
    path = os.path.join(new_run_dir(df.sparkSession, job), "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
