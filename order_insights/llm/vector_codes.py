"""Short codes for vectors: product quantisation with integer codebooks and an exact search for the nearest entry.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry in a codebook for that
part. To find it, the entries are sorted once along each dimension, with a bit mask of the entries up to each place. The
distance to a first guess is the radius: whatever lies nearer is within it in every dimension. In each dimension the
entries within the radius are a range, whose mask is the difference of two stored ones. The masks of all dimensions ANDed
leave few candidates, which are compared exactly.

Codebooks are fitted to all vectors: each round Spark sums the parts by their nearest entry, in every task first, and only
those sums, as many as the codebooks have entries, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SMALL = 1 << 28  # up to here squared distances of parts fit 64 bits
_LARGEST = (1 << 63) - 1
Codebooks = list[list[list[int]]]  # part, entry, position


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_numbers(vectors: pa.Array, width: int, factor: int) -> np.ndarray:
    """floor(factor * x) for each component of usable vectors, a row each, with zeros after a shorter one's end.

    Numbers beyond 64 bits count as the nearest that fits. The type is int64 if distances can't overflow it, else object.
    """
    sizes = np.diff(vectors.offsets.to_numpy())
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype("f8") * factor)
    small = bool((np.abs(scaled) < _SMALL).all())
    out = np.zeros((len(vectors), width), np.int64 if small else object)
    values = scaled.astype(np.int64) if small else [max(-_LARGEST - 1, min(_LARGEST, int(x))) for x in scaled]
    out[np.arange(width) < sizes[:, None]] = values
    return out


class NearestEntry:
    """Exact search in one codebook of up to 64 entries."""

    def __init__(self, entries: list[list[int]]) -> None:
        small = all(abs(x) < _SMALL for e in entries for x in e)
        self.entries = np.array(entries, np.int64 if small else object)
        self._widest = int(np.argmax(self.entries.max(axis=0) - self.entries.min(axis=0)))
        order = np.argsort(self.entries, axis=0, kind="stable")
        self._sorted = np.take_along_axis(self.entries, order, axis=0)
        bits = np.left_shift(np.uint64(1), order.astype(np.uint64))
        self._upto = np.vstack([np.zeros_like(bits[:1]), np.bitwise_or.accumulate(bits, axis=0)])
        self._first = order[:, self._widest]

    def _distance(self, parts: np.ndarray, entry: np.ndarray) -> np.ndarray:
        apart = parts - entry
        return (apart * apart).sum(axis=1)

    def find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry for each row of ``parts``, the smallest of equally near ones, and its squared distance."""
        if self.entries.dtype == object:
            parts = parts.astype(object)
        guess = np.searchsorted(self._sorted[:, self._widest], parts[:, self._widest])
        nearest = self._first[np.minimum(guess, len(self.entries) - 1)]
        least = self._distance(parts, self.entries[nearest])
        if least.dtype == object:
            radius = np.array([isqrt(x) + 1 for x in least], object)
        else:
            radius = np.sqrt(least.astype("f8")).astype(np.int64) + 1
        within = np.full(len(parts), ~np.uint64(0))
        for d, (line, masks) in enumerate(zip(self._sorted.T, self._upto.T, strict=True)):
            low, high = np.searchsorted(line, parts[:, d] - radius), np.searchsorted(line, parts[:, d] + radius, side="right")
            within &= masks[high] ^ masks[low]
        for k, entry in enumerate(self.entries):
            rows = np.flatnonzero(within >> np.uint64(k) & np.uint64(1))
            distance = self._distance(parts[rows], entry)
            better = (distance < least[rows]) | (distance == least[rows]) & (k < nearest[rows])
            nearest[rows[better]], least[rows[better]] = k, distance[better]
        return nearest, least


def _split(codebooks: Codebooks) -> tuple[list[NearestEntry], int]:
    return [NearestEntry(c) for c in codebooks], len(codebooks[0][0])


def _sums(vectors: DataFrame, codebooks: Codebooks, factor: int) -> dict[tuple[int, int], tuple[int, list[int]]]:
    """How many parts are nearest to each entry, by part and entry, and the sums of their components."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, size = _split(codebooks)
        counts = np.zeros((len(search), len(codebooks[0])), np.int64)
        sums = np.zeros((*counts.shape, size), object)
        for b in batches:
            values = whole_numbers(b.column(0), size * len(search), factor)
            for p, s in enumerate(search):
                part = values[:, p * size : (p + 1) * size]
                nearest = s.find(part)[0]
                for k in np.unique(nearest):
                    rows = part[nearest == k]
                    counts[p, k] += len(rows)
                    sums[p, k] += rows.sum(axis=0).astype(object)
        p, k = np.nonzero(counts)
        totals = [[Decimal(int(x)) for x in sums[a, b]] for a, b in zip(p, k, strict=True)]
        columns = [pa.array(p, pa.int32()), pa.array(k, pa.int32()), pa.array(counts[p, k]), pa.array(totals, pa.list_(pa.decimal128(38, 0)))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "totals"])

    found = vectors.select("vector").mapInArrow(summed, "part int, entry int, n bigint, totals array<decimal(38,0)>")
    size = len(codebooks[0][0])
    total = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("totals")[d]) for d in range(size)]).alias("totals"))
    return {(r["part"], r["entry"]): (r["n"], [int(x) for x in r["totals"]]) for r in total.collect()}


def fit(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, factor: int = 4096) -> Codebooks | None:
    """Codebooks for the usable vectors of ``vectors`` (``vec_id``, ``embedding``); None if there are none.

    They start from the vectors with the ``entries`` smallest ids (ids that are null come last, and equal ids go by their
    vectors) and are refined in ``rounds`` passes over all vectors. Components count as floor(factor * x), and an entry
    becomes the floor of the mean of the parts nearest to it, or stays if there are none.
    """
    if not 0 < entries <= 64:
        raise ValueError("a codebook can have 1 to 64 entries")
    kept = vectors.select(vectors["vec_id"].alias("vec_id"), vectors["embedding"].alias("vector")).where(usable(F.col("vector")))
    start = kept.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").toArrow().column(0).combine_chunks()
    if not len(start):
        return None
    size = max(1, -(-kept.agg(F.max(F.size("vector"))).first()[0] // parts))
    first = whole_numbers(start, size * parts, factor)
    codebooks = [[[int(x) for x in row[p * size : (p + 1) * size]] for row in first] for p in range(parts)]
    for _ in range(rounds):
        for (p, k), (n, totals) in _sums(kept, codebooks, factor).items():
            codebooks[p][k] = [x // n for x in totals]
    return codebooks


def encoded(vector: Column, codebooks: Codebooks, factor: int = 4096) -> Column:
    """``code`` of a usable vector, two hexadecimal digits for each part, and ``error``, its squared distance from what the
    code stands for. An error beyond 64 bits is given as the largest number."""

    def codes(vectors: pa.Array) -> pa.Array:
        search, size = _split(codebooks)
        values = whole_numbers(vectors, size * len(search), factor)
        found = [s.find(values[:, p * size : (p + 1) * size]) for p, s in enumerate(search)]
        numbers = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
        errors = sum(least.astype(object) for _, least in found)
        errors = pa.array([min(int(x), _LARGEST) for x in errors], pa.int64())
        return pa.StructArray.from_arrays([pa.array([row.tobytes().hex() for row in numbers], pa.string()), errors], _CODE.names)

    return F.arrow_udf(codes, _CODE)(vector)


_CODE = T.StructType([T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])


def compress(vectors: DataFrame, codebooks: Codebooks | None, factor: int = 4096) -> DataFrame:
    """The usable rows of ``vectors`` with ``code`` and ``error`` in place of ``embedding``.

    Other columns stay, unless they have one of these two names. Repeated rows get equal codes. Without codebooks there
    were no usable rows, and there are none here.
    """
    others = [c for c in vectors.columns if c not in ("embedding", *_CODE.names)]
    if codebooks is None:
        return vectors.where(F.lit(False)).select(*others, F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error"))
    kept = vectors.where(usable(F.col("embedding")))
    return kept.select(*others, encoded(F.col("embedding"), codebooks, factor).alias("_found")).select(*others, "_found.*")
