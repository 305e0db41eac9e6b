"""Exact de-duplication through an extendible-hash index in the shared folder.

The index holds one entry for each distinct text: its 64-bit key, its digest, the document that stays and the number of
copies. Entries live in buckets that cover ranges of keys. A directory says which bucket holds a key. A bucket with more
entries than it may hold is split by the next bit of the key, which doubles the directory where needed, down to a 65,536th
of all keys.

The directory sends each text to the task that owns its bucket. There texts with equal keys are compared as a whole: equal
ones become one entry, and different ones are chained.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared import stored

#: Bits of the key that the directory can use at most; it then has 65,536 buckets.
MOST_BITS = 16
_SHARES = 8


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _cell(key: Column, bits: int = MOST_BITS) -> Column:
    return F.shiftrightunsigned(key, 64 - bits).cast("int")


def directory(keys: DataFrame, bucket_entries: int) -> DataFrame:
    """Which bucket holds each cell of keys: ``cell`` (the key's first bits), ``depth`` and ``bucket``.

    A bucket is the shortest prefix of the key with at most ``bucket_entries`` entries, or a single cell. Entries are
    counted once per cell; the counts of all shorter prefixes follow from those.
    """
    cells = keys.groupBy(_cell(F.col("key")).alias("cell")).agg(F.count("*").alias("n"))
    prefixes = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(MOST_BITS))).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftright(cell, {MOST_BITS} - depth)")
    )
    within = Window.partitionBy("depth", "prefix")
    fits = (F.sum("n").over(within) <= bucket_entries) | (F.col("depth") == MOST_BITS)
    return (
        prefixes.withColumn("fits", fits)
        .where("fits")
        .groupBy("cell")
        .agg(F.min("depth").alias("depth"))
        .withColumn("bucket", F.expr(f"shiftleft(1, depth) + shiftright(cell, {MOST_BITS} - depth)"))
    )


def _keyed(docs: DataFrame, key: Callable[[Column], Column]) -> DataFrame:
    text = normalised(docs["text"])
    return docs.select(docs["doc_id"].alias("doc_id"), text.alias("text")).select(
        "doc_id", key(F.col("text")).alias("key"), F.sha2("text", 256).alias("text_sha256"), "text"
    )


def build_index(spark: SparkSession, docs: DataFrame, bucket_entries: int = 10_000, key: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Write the index of ``docs`` (``doc_id``, ``text``) and return it.

    Columns: ``key``, ``text_sha256``, ``keep_id`` (smallest id of the equal texts), ``group_size``, ``bucket`` and
    ``chain`` (0, or the entry's place among different texts with the same key). ``key`` gives a text's 64-bit key.
    """
    rows = _keyed(docs, key)
    cells = directory(rows.select("key").distinct(), bucket_entries)
    # Copies in each of a few shares of the documents become one row, so a very common text sends its bucket only these.
    share = F.pmod(F.xxhash64("doc_id"), F.lit(_SHARES)).alias("share")
    combined = rows.groupBy("key", "text_sha256", "text", share).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    routed = combined.withColumn("cell", _cell(F.col("key"))).join(F.broadcast(cells), "cell").repartition("bucket")
    owned = routed.groupBy("bucket", "key", "text_sha256", "text").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("keep_id", "text_sha256")) - 1
    entries = owned.drop("text").withColumn("chain", chain).select("key", "text_sha256", "keep_id", "group_size", "bucket", "chain")
    return stored(spark, entries, "text-index")


def exact_copies(spark: SparkSession, docs: DataFrame, bucket_entries: int = 10_000, key: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row for each row of ``docs``: which document stays for its text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text with its white space
    folded). A null text equals an empty one. Of equal texts the smallest id stays; rows without an id stay only when
    no row of their text has one, and rows that repeat an id share its fate. An empty table gives no rows.
    """
    index = build_index(spark, docs, bucket_entries, key).select("key", "text_sha256", "keep_id", "group_size")
    rows = _keyed(docs, key).drop("text")
    return rows.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
