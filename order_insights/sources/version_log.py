"""Received versions of keyed rows, each stored once, in folders by range of keys.

Tables built from versions (histories, daily totals) are updated batch by batch. What a batch changes depends on older
versions of the same keys, so these are kept here. Keys are serial numbers: new rows and corrections of recent ones fall
into the newest folders, and only those are read again.

The log is only ever appended to, and a version it already holds is not stored again. So batches can come in any order
and be repeated, and a batch whose run was stopped is completed by running it again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import exists

PART = "key_range"


class VersionLog:
    """The log in folder ``path``: rows of ``schema``, whose versions are told apart by ``key`` and ``version``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, version: str, keys_per_part: int = 1_000_000):
        self.spark, self.path, self.schema = spark, path, schema
        self.key, self.version, self.keys_per_part = key, version, keys_per_part

    def part_of(self, key: Column) -> Column:
        """The folder of a key; -1 for a null one."""
        return F.coalesce(F.floor(key / self.keys_per_part), F.lit(-1)).cast("int")

    def parts(self, rows: DataFrame) -> list[int]:
        """The folders that hold the keys of ``rows``: one for each million keys or so."""
        return [r[0] for r in rows.select(self.part_of(F.col(self.key))).distinct().collect()]

    def rows(self, parts: Iterable[int] | None = None) -> DataFrame:
        """All stored versions, or those in some folders, with their folder as ``key_range``."""
        schema = T.StructType([*self.schema.fields, T.StructField(PART, T.IntegerType())])
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(schema).parquet(self.path)
        return found if parts is None else found.where(F.col(PART).isin(list(parts)))

    def add(self, batch: DataFrame) -> list[int]:
        """Store the versions in ``batch`` that aren't there yet and return the folders of all its keys."""
        batch = batch.select(*self.schema.names)
        parts = self.parts(batch)
        fresh = batch.distinct()
        if exists(self.spark, self.path):
            known = self.rows(parts).select(F.col(self.key).alias("_key"), F.col(self.version).alias("_version"))
            same = F.col(self.key).eqNullSafe(F.col("_key")) & F.col(self.version).eqNullSafe(F.col("_version"))
            fresh = fresh.join(known, same, "left_anti")
        by_part(fresh.withColumn(PART, self.part_of(F.col(self.key)))).write.mode("append").partitionBy(PART).parquet(self.path)
        return parts


def file_of(*columns: str, files: int = 4) -> Column:
    """Which of a folder's few files a row goes to; rows that are equal in ``columns`` go to the same one."""
    return F.pmod(F.xxhash64(*columns), F.lit(files))


def by_part(rows: DataFrame, files: int = 4, part: str = PART, file: str | None = None) -> DataFrame:
    """Rows dealt so that each folder is written by a few tasks, as a few files: those that column ``file`` names, if given."""
    spread = F.col(file) if file else file_of(*[c for c in rows.columns if c != part], files=files)
    return rows.repartition(F.col(part), spread)


def replace_parts(rows: DataFrame, path: str, part: str = PART) -> None:
    """Write ``rows``, as dealt by ``by_part``, over the folders of ``path`` that they belong to; other folders stay untouched."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)
