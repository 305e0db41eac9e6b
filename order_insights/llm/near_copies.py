"""Near-duplicate documents by SimHash fingerprints and an inverted index over their bytes.

Fingerprints that differ in at most three bits differ in at most three of their eight bytes, so at least five bytes
agree in place. The index files every distinct fingerprint under fourteen groups of four byte positions, chosen so that
whichever three bytes differ, some group avoids them all. Fingerprints found together have their matching bytes
counted, and pairs that reach the guaranteed number are compared bit by bit. Listing single bytes instead would put one
fingerprint in 256 on each list, which grows with the square of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .components import connected
from .shared import stored

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_SEED = 42
_MOST_BITS = 3
#: Groups of four byte positions whose numbers cancel out under XOR. Any three positions are in exactly one of them, and
#: what a group leaves out is a group too.
_POSITIONS = [q for q in combinations(range(8), 4) if q[0] ^ q[1] ^ q[2] ^ q[3] == 0]


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text with fewer words than a shingle
    takes is one shingle.
    """
    words = _WORD.findall((text or "").encode().lower())
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    shingles = map(b" ".join, zip(*(words[k : k + n] for k in range(words_per_shingle)), strict=True)) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, n, 1 << 15):
        bits = np.unpackbits(hashes[k : k + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint as a signed 64-bit number) of every row of ``docs``."""

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([fingerprint(t.as_py(), words_per_shingle) for t in b.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(computed, "doc_id bigint, print bigint")


def _close(a: np.ndarray, b: np.ndarray, most_bits: int) -> np.ndarray:
    """Whether fingerprints agree in enough bytes, and then differ in few enough bits."""
    differ = a ^ b
    if differ.ndim == 0 or not len(differ):
        return np.zeros(len(differ), dtype=bool)
    same_bytes = (np.ascontiguousarray(differ).view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    found = same_bytes >= 8 - most_bits
    found[found] = np.bitwise_count(differ[found]) <= most_bits
    return found


def _links(sizes: np.ndarray, prints: np.ndarray, ids: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all close fingerprints within each list; ``sizes`` are the lengths of the lists, in order.

    Short lists give every close pair. A long list is walked from neighbour to neighbour, which gives one link for each
    fingerprint reached instead of all pairs.
    """
    ends = np.repeat(np.cumsum(sizes), sizes)
    short = np.repeat(sizes <= 8, sizes)
    at = np.flatnonzero(short)
    for step in range(1, 8):
        at = at[at + step < ends[at]]
        hit = at[_close(prints[at], prints[at + step], most_bits)]
        yield ids[hit], ids[hit + step]
    for end, size in zip(np.cumsum(sizes)[sizes > 8], sizes[sizes > 8], strict=True):
        left, names = prints[end - size : end], ids[end - size : end]
        reached: list[tuple[np.uint64, int]] = []
        while len(left):
            if not reached:
                reached.append((left[0], names[0]))
                left, names = left[1:], names[1:]
            value, name = reached.pop()
            near = _close(left, value, most_bits)
            if near.any():
                yield np.full(int(near.sum()), name), names[near]
                reached += zip(left[near], names[near], strict=True)
                left, names = left[~near], names[~near]


def _compare(most_bits: int):
    """A function over rows sorted by list (``positions``, ``bytes``, ``part``) that returns links between ids."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 5), dtype=np.int64)

        def out(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            starts = np.flatnonzero(np.r_[True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1)])
            sizes = np.diff(np.r_[starts, len(rows)])
            found = list(_links(sizes, rows[:, 3].copy().view(np.uint64), rows[:, 4], most_bits))
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            held = np.concatenate([held, np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])])
            if not len(held):
                continue
            last = np.flatnonzero((held[:, :3] != held[-1, :3]).any(axis=1))
            if len(last):
                yield from out(held[: last[-1] + 1])
                held = held[last[-1] + 1 :]
        if len(held):
            yield from out(held)

    return linked


def close_links(prints: DataFrame, most_bits: int = _MOST_BITS, list_rows: int = 4096) -> DataFrame:
    """Links (``a``, ``b``) that connect all ids whose fingerprints differ in at most ``most_bits`` bits.

    ``prints`` has distinct fingerprints: ``print`` and ``id``. A list of the index longer than ``list_rows`` is dealt
    into parts of about that size, and every two parts meet in one task, so no task holds more than two parts.
    """
    if not 0 <= most_bits <= _MOST_BITS:
        raise ValueError(f"most_bits must be from 0 to {_MOST_BITS}")
    masks = [sum(0xFF << 8 * p for p in q) for q in _POSITIONS]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    filed = prints.select("print", "id", F.posexplode(F.array(*map(F.lit, signed))).alias("positions", "mask")).select(
        "positions", F.col("print").bitwiseAND(F.col("mask")).alias("bytes"), "print", "id"
    )
    listed = Window.partitionBy("positions", "bytes")
    parts = F.ceil(F.col("n") / list_rows).cast("int")
    own = F.expr("cast(pmod(xxhash64(print), parts) as int)")
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.least(k, "own") * F.col("parts") + F.greatest(k, "own"))
    return (
        filed.withColumn("n", F.count("*").over(listed))
        .where("n > 1")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .select("positions", "bytes", F.explode(meets).alias("part"), "print", "id")
        .repartition("positions", "bytes", "part")
        .sortWithinPartitions("positions", "bytes", "part")
        .mapInArrow(_compare(most_bits), "a bigint, b bigint")
    )


def near_copies(spark: SparkSession, docs: DataFrame, words_per_shingle: int = 3, most_bits: int = _MOST_BITS) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): its fingerprint and its group of near copies.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and ``component_id``, the smallest id reachable over
    links between fingerprints that differ in at most ``most_bits`` bits. Null, empty and blank texts share the
    fingerprint zero and are linked like others. Rows without an id belong to their group but never name it. An empty
    table gives no rows.
    """
    prints = stored(spark, fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("id"))
    links = close_links(distinct.where("id is not null"), most_bits)
    groups = distinct.join(connected(spark, links), F.col("id") == F.col("node"), "left").select(
        "print", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(groups, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
