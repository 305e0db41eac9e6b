import math
import random

import numpy as np
import pytest

from order_insights.llm import vector_codes


def _plain(rows, parts, entries, rounds, factor):
    """The same codes with Python's own whole numbers and every entry compared."""
    kept = [(i, [math.floor(factor * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0]))
    size = max(1, -(-max(len(v) for _, v in kept) // parts))
    kept = [(i, v + [0] * (size * parts - len(v))) for i, v in kept]
    cut = lambda v, p: v[p * size : (p + 1) * size]
    books = [[cut(v, p) for _, v in kept[:entries]] for p in range(parts)]

    def nearest(v, p):
        return min((sum((a - b) ** 2 for a, b in zip(cut(v, p), e, strict=True)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for _, v in kept:
                groups.setdefault(nearest(v, p)[1], []).append(cut(v, p))
            for k, members in groups.items():
                books[p][k] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    found = [(i, [nearest(v, p) for p in range(parts)]) for i, v in kept]
    return books, [(i, "".join(f"{k:02x}" for _, k in f), min(sum(d for d, _ in f), (1 << 63) - 1)) for i, f in found]


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_codes_equal_plain_arithmetic(spark, scale):
    r = random.Random(6)
    rows = [(k, [r.choice([r.gauss(0, scale), 0.0, -0.5]) for _ in range(12)]) for k in range(150)]
    rows += [(200, [1.0] * 12), (201, [1.0] * 12), (202, None), (203, [1.0, None]), (204, [math.nan] * 12), (205, [math.inf] * 12), (206, []), (207, [2.0]), (None, [0.25] * 12)]
    table = spark.createDataFrame([(i, v, "x", 1.5) for i, v in rows], "vec_id bigint, embedding array<double>, code string, other double").repartition(5)
    books = vector_codes.fit(table, parts=4, entries=6, rounds=3, factor=4096)
    out = vector_codes.compress(table, books)
    wanted, codes = _plain(rows, 4, 6, 3, 4096)
    assert books == wanted
    assert out.columns == ["vec_id", "other", "code", "error"]
    assert sorted(((r.vec_id, r.code, r.error) for r in out.collect()), key=str) == sorted(codes, key=str)


def test_ties_go_to_the_first_entry():
    search = vector_codes.NearestEntry([[5, 0], [0, 0], [0, 0], [2, 0]])
    nearest, distance = search.find(np.array([[0, 0], [1, 0], [100, 0], [-100, 3]]))
    assert nearest.tolist() == [1, 1, 0, 1] and distance.tolist() == [0, 1, 9025, 10009]


def test_no_usable_vectors_and_very_large_ones(spark):
    none = spark.createDataFrame([(1, None), (2, [math.nan])], "vec_id bigint, embedding array<float>")
    assert vector_codes.fit(none) is None
    assert vector_codes.compress(none, None).count() == 0
    large = spark.createDataFrame([(1, [1e30]), (2, [-1e30]), (3, [0.0])], "vec_id bigint, embedding array<double>")
    out = vector_codes.compress(large, vector_codes.fit(large, parts=1, entries=1)).collect()
    assert all(r.error == (1 << 63) - 1 for r in out[:2]) and len(out) == 3
