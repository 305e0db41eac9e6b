"""A keyed current-state table kept as numbered Parquet snapshots.

Plain Parquet has no ``MERGE``. A merge here reduces the incoming versions to
the newest per key, splits the newest committed snapshot by whether its key
is among the incoming ones, keeps the untouched rows as they are, re-picks
the newest version only for the touched keys, and writes the next snapshot.
The split is a semi and an anti join on the incoming keys: when the batch is
small, adaptive execution broadcasts its keys and the stored table is only
scanned and written, never shuffled; only touched keys meet in an aggregate.
A snapshot counts once its write has committed
(Spark writes ``_SUCCESS`` last), so a run stopped half-way leaves the table
as it was and a rerun produces the same content. Because the newest version
wins by its version column, applying batches in any order or more than once
gives the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import latest_per_key
from .tables import exists, list_dirs

PREFIX = "snapshot-"


def _committed(spark: SparkSession, table_dir: str) -> list[str]:
    names = [n for n in list_dirs(spark, table_dir) if n.startswith(PREFIX)]
    return [n for n in names if exists(spark, os.path.join(table_dir, n, "_SUCCESS"))]


def read_current(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """The newest committed snapshot, or None when the table has none yet."""
    names = _committed(spark, table_dir)
    if not names:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(os.path.join(table_dir, names[-1]))


def merge_latest(
    spark: SparkSession,
    table_dir: str,
    updates: DataFrame,
    key: str,
    version_col: str,
) -> str:
    """Merge ``updates`` into the table, keeping the newest version of each key.

    Stored rows of keys that the batch does not touch pass through an anti
    join; only touched keys are re-picked. Returns the path of the snapshot
    written.
    """
    names = _committed(spark, table_dir)
    current = read_current(spark, table_dir, updates.schema)
    incoming = latest_per_key(updates, key, version_col)
    if current is None:
        merged = incoming
    else:
        current = current.select(*updates.columns)
        keys = incoming.select(F.col(key).alias("_key"))
        same_key = current[key].eqNullSafe(keys["_key"])
        touched = current.join(keys, same_key, "left_semi")
        untouched = current.join(keys, same_key, "left_anti")
        merged = untouched.unionByName(latest_per_key(touched.unionByName(incoming), key, version_col))
    number = int(names[-1][len(PREFIX) :]) + 1 if names else 1
    target = os.path.join(table_dir, f"{PREFIX}{number:06d}")
    merged.write.mode("overwrite").parquet(target)
    return target
