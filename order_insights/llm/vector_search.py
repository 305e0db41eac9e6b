"""Exact top-k search by inner product with the threshold algorithm.

Vectors are dealt into blocks. In each block every dimension has a list of the vectors sorted by that component. A query
walks all lists at once from the end that raises its score, scores what it meets for the first time, and stops when a
vector that stands no higher on any list could not beat the k-th best so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EXACT = float(1 << 53)


def quantised(vector: Column, factor: int) -> Column:
    """floor(factor * x) of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


class SortedLists:
    """The vectors of one block (``ids``, ``values``: rows x dimensions) with their lists."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        self.ids, self.values = ids, values
        self._order = np.argsort(values, axis=0, kind="stable").T.copy()
        self._sorted = np.take_along_axis(values.T, self._order, axis=1)

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but ``own``, best first, ties to the smaller id."""
        n = len(self.ids)
        used = np.flatnonzero(query)
        rising, weights = query[used] > 0, query[used]
        waiting = self.ids != own
        best, scores = np.empty(0, np.int64), np.empty(0, self.values.dtype)
        depth, step = 0, max(k, 32)
        while depth < n and len(used):
            to = min(n, depth + step)
            met = np.zeros(n, dtype=bool)
            met[self._order[used[rising], n - to : n - depth]] = True
            met[self._order[used[~rising], depth:to]] = True
            new = np.flatnonzero(met & waiting)
            waiting[new] = False
            best, scores = _first(np.r_[best, self.ids[new]], np.r_[scores, self.values[new] @ query], k)
            bound = self._sorted[used, np.where(rising, n - to, to - 1)] @ weights
            if len(best) == k and scores[-1] > bound:
                return best, scores
            depth, step = to, 2 * step
        rest = np.flatnonzero(waiting)  # none, but for a query of zeros, which has no list to walk
        return _first(np.r_[best, self.ids[rest]], np.r_[scores, self.values[rest] @ query], k)


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > 4 * k:
        enough = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[enough], scores[enough]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(k: int):
    """A function over rows sorted by block, vectors before queries (``block``, ``query``, ``vec_id``, ``vector``)."""

    def matrix(vectors: pa.Array, width: int) -> np.ndarray:
        rows = vectors.to_pylist()
        out = np.zeros((len(rows), max([width, *map(len, rows)])), np.int64)
        for row, v in zip(out, rows, strict=True):
            row[: len(v)] = v
        return out

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, values = None, [], []
        lists: dict[str, SortedLists] = {}
        for batch in batches:
            blocks, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((blocks[1:] != blocks[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip(np.r_[0, changes], np.r_[changes, len(blocks)], strict=True):
                part_ids, part = batch.column(2)[a:b].to_numpy(), batch.column(3)[a:b]
                if blocks[a] != block:
                    block, ids, values, lists = blocks[a], [], [], {}
                if not asks[a]:
                    ids.append(part_ids)
                    values.append(matrix(part, 0))
                    continue
                if not ids:
                    continue
                width = max(v.shape[1] for v in values)
                asked = matrix(part, width)[:, :width]
                largest = max(float(np.abs(v).max(initial=0)) for v in values) * float(np.abs(asked).max(initial=0))
                kind = "f8" if largest * width < _EXACT else "i8"  # doubles are faster, and hold such sums exactly
                if kind not in lists:
                    joined = np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in values])
                    lists[kind] = SortedLists(np.concatenate(ids), joined.astype(kind))
                rows = []
                for own, q in zip(part_ids, asked.astype(kind), strict=True):
                    best, scores = lists[kind].top(q, own, k)
                    rows.append((np.full(len(best), own), best, scores.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows, strict=True)], ["query_id", "vec_id", "score"])

    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, factor: int = 256, block_rows: int | None = None) -> DataFrame:
    """The ``k`` vectors with the greatest integer inner product for each query, its own id left out.

    Both tables have ``vec_id`` and ``embedding``. Components count as floor(factor * x); a shorter vector ends in
    zeros. Rows without an id or a vector, or with a null or non-finite component, take no part. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to the smaller id, and a query with fewer than ``k``
    others gets them all. Without vectors or queries there are no rows.

    Each block of about ``block_rows`` vectors meets every query once. By default a 64th of the table is a block, but 8,192
    vectors at least and 131,072 at most, so that queries are copied to few blocks and a block's lists fit a task's memory.
    """

    def usable(df: DataFrame) -> DataFrame:
        return df.select(df["vec_id"].cast("bigint").alias("vec_id"), quantised(df["embedding"], factor).alias("vector")).where(
            "vec_id is not null and vector is not null"
        )

    n = vectors.count()
    blocks = max(1, -(-n // (block_rows or min(131_072, max(8192, n // 64)))))
    dealt = usable(vectors).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    asked = usable(queries).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    order = ["block", "query", "vec_id", "vector"]
    rows = dealt.withColumn("query", F.lit(False)).select(order).union(asked.withColumn("query", F.lit(True)).select(order))
    best = rows.repartition(blocks, "block").sortWithinPartitions("block", "query").mapInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
