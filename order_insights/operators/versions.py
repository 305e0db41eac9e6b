"""What was known when: rows that arrive in versions, read as of a moment.

A version holds from its arrival until the next one of its key arrives. Copies (equal key and arrival) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_spans(rows: DataFrame, key: str, version: str, until: str = "known_until") -> DataFrame:
    """Each version once, with the moment from which it no longer holds; null for a key's latest.

    Copies are dropped before the shuffle by key, so a row re-sent very often costs no task more than others.
    """
    following = F.lead(version).over(Window.partitionBy(key).orderBy(version))
    spans = rows.distinct().withColumn(until, following)
    return spans.where(F.col(until).isNull() | (F.col(until) > F.col(version)))


def known_at(events: DataFrame, at: str, rows: DataFrame, key: str, version: str, value: Column) -> DataFrame:
    """``events`` with the version of their ``key`` known ``at`` their moment, and the latest of all.

    Adds ``known_since`` and ``known``, the arrival and ``value`` of the version current at that moment (one that arrives
    at that very moment counts), and ``latest``, the value of the newest version. All are null where there is none.

    Events and versions of a key are merged by time in one sorted pass, so no event is compared with all versions.
    Events without a key need no version and stay out of the shuffle.
    """
    columns = events.columns
    versions = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(version).alias("_at"), F.struct(F.col(version).alias("since"), value.alias("value")).alias("_version"))
    asked = events.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*columns).alias("_event"))
    merged = versions.distinct().unionByName(asked, allowMissingColumns=True)
    by_time = Window.partitionBy("_key").orderBy("_at", F.col("_event").isNotNull())  # versions before events of the same moment
    found = merged.select(
        "_event",
        F.last("_version", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_known"),
        F.last("_version", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_latest"),
    ).where(F.col("_event").isNotNull())
    with_key = found.select("_event.*", F.col("_known.since").alias("known_since"), F.col("_known.value").alias("known"), F.col("_latest.value").alias("latest"))
    return with_key.unionByName(events.where(F.col(key).isNull()), allowMissingColumns=True)
