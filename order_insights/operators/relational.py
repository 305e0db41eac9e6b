"""Relational building blocks shared by the analyses.

- ``top_ranked``: top ranks per group with ties kept (rank or dense rank).
- ``not_in_anti_join``: SQL ``x NOT IN (subquery)`` as a shuffled anti join plus a
  one-row NULL guard, instead of the broadcast nested loop Spark plans for it.
- ``null_safe_anti_join``: rows whose key has no match; NULL keys on the right are ignored.
- ``latest_per_key`` / ``earliest_per_key``: one version per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_ranked(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
    dense: bool = False,
) -> DataFrame:
    """Rows whose rank within their partition is at most ``n``; ties are kept.

    Filtering directly on the rank lets Catalyst insert a partial
    ``WindowGroupLimit`` before the shuffle.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by else Window.orderBy(*order_by)
    rank = F.dense_rank() if dense else F.rank()
    return df.withColumn(rank_col, rank.over(w)).where(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def null_safe_anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` equals no non-NULL ``right.key``."""
    keys = right.select(key).where(F.col(key).isNotNull()).distinct()
    return left.join(keys, on=key, how="left_anti")


def not_in_anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` where ``left.key NOT IN (SELECT key FROM right)``.

    Three-valued logic: if ``right`` holds a NULL key, no row qualifies; a NULL
    left key qualifies only when ``right`` is empty. The guard is a one-row
    scalar subquery, so ``right`` is shuffled once for the anti join and never
    broadcast.
    """
    stats = right.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(key).isNull()).alias("nulls"),
    )
    right_empty = stats.select(F.col("n") == 0).scalar()
    right_has_null = stats.select(F.col("nulls") > 0).scalar()
    anti = null_safe_anti_join(left, right, key)
    return anti.where(right_empty | (~right_has_null & F.col(key).isNotNull()))


def latest_per_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """The row with the greatest ``version_col`` for each ``key``.

    Rows equal in key and version are copies, so which one is kept does not
    matter; taking the greatest whole row keeps the result deterministic.
    """
    return _one_per_key(df, key, version_col, F.max)


def earliest_per_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """The row with the least ``version_col`` for each ``key``."""
    return _one_per_key(df, key, version_col, F.min)


def _one_per_key(df: DataFrame, key: str, version_col: str, pick) -> DataFrame:
    # An aggregate over a struct led by the version: the map-side partial
    # step reduces a hot key to one row per task before the shuffle, which a
    # row_number window over the key could not do.
    others = [c for c in df.columns if c not in (key, version_col)]
    best = pick(F.struct(F.col(version_col), *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(key).agg(best).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in [version_col, *others]]
    ).select(*df.columns)
