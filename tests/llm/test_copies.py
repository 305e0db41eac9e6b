import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from order_insights.llm import components, exact_copies, near_copies

ROWS = [
    (7, "one  two\tthree", "a"), (3, "one two three", "b"), (9, "one two\n\nthree", None), (4, "", "a"), (5, None, "a"), (6, " ", "a"),
    (1, "One two three", "a"), (2, "x" * 50_000, "a"), (8, "x" * 50_000, "a"), (None, "one two three", "a"), (10, "one two three", "a"),
]


def _docs(spark):
    return spark.createDataFrame(ROWS, "doc_id bigint, text string, key string")


def test_exact_copies(spark):
    out = {r.doc_id: r for r in exact_copies.exact_copies(spark, _docs(spark), bucket_entries=1).collect()}
    assert len(out) == len(ROWS)
    assert {k: r.keep_id for k, r in out.items()} == {7: 3, 3: 3, 9: 3, None: 3, 4: 4, 5: 4, 6: 6, 1: 1, 2: 2, 8: 2, 10: 10}
    assert (out[3].group_size, out[3].kept, out[7].kept, out[None].kept) == (4, True, False, False)
    assert out[9].text_sha256 == hashlib.sha256(b"one two three").hexdigest()
    assert exact_copies.exact_copies(spark, _docs(spark).limit(0)).count() == 0


def test_texts_with_equal_keys_are_told_apart(spark):
    plain = exact_copies.exact_copies(spark, _docs(spark)).collect()
    collided = exact_copies.exact_copies(spark, _docs(spark), key=lambda text: F.length(text).cast("bigint") % 2).collect()
    assert sorted(map(repr, plain)) == sorted(map(repr, collided))
    index = exact_copies.build_index(spark, _docs(spark), key=lambda text: F.lit(5).cast("bigint"))
    assert sorted(r.chain for r in index.collect()) == list(range(6)) and index.select("bucket").distinct().count() == 1


def test_copies_equal_a_plain_grouping(spark):
    r = random.Random(9)
    texts = [" ".join(r.choices(["a", "b", "c"], k=r.randint(0, 4))) + r.choice(["", " ", "\n\n"]) for _ in range(400)]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t), []).append(i)
    out = exact_copies.exact_copies(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), bucket_entries=3).collect()
    assert {x.doc_id: (x.keep_id, x.group_size) for x in out} == {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_directory_splits_overfull_buckets(spark):
    keys = spark.range(4000).selectExpr("xxhash64(id) as key")
    buckets = keys.withColumn("cell", exact_copies._cell(keys["key"])).join(exact_copies.directory(keys, 100), "cell").groupBy("bucket", "depth").count().collect()
    assert sum(r["count"] for r in buckets) == 4000 and max(r["count"] for r in buckets) <= 100
    assert sum(2.0 ** -r["depth"] for r in buckets) == 1  # the buckets' key ranges cover everything once


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, k) for k in range(6, 40)] + [(40, 5), (70, 70), (3, 2), (2, 3)]
    out = dict(components.connected(spark, spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert out == {**{k: 100 for k in range(101, 161)}, **{k: 5 for k in range(6, 41)}, 3: 2} | {k: v for k, v in out.items() if k == v}


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in [None, "", "one", "One TWO", "a b c d e", "É é a b c d", "a b c a b c a b c", *(t for _, t, _ in ROWS)]:
        assert near_copies.fingerprint(text) == _plain_fingerprint(text)


def test_close_links_find_every_component(spark):
    r = random.Random(4)
    prints = {r.getrandbits(64) for _ in range(300)}
    for base in list(prints)[:40]:
        for _ in range(12):
            base ^= sum(1 << b for b in r.sample(range(64), r.randint(1, 4)))
            prints.add(base)
    values = np.array(sorted(prints), dtype=np.uint64)
    table = spark.createDataFrame([(int(v), i) for i, v in enumerate(values.view(np.int64))], "print bigint, id bigint")
    for list_rows in (4096, 3):
        found = dict(components.connected(spark, near_copies.close_links(table, list_rows=list_rows)).collect())
        label = np.arange(len(values))
        for _ in range(len(values)):
            near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
            after = np.where(near, label[None, :], len(values)).min(axis=1)
            if (after == label).all():
                break
            label = after
        assert [found.get(i, i) for i in range(len(values))] == label.tolist()


def test_near_copies(spark):
    text = " ".join(f"w{k}" for k in range(400))
    rows = [(5, text, 1), (2, text + " more", 1), (9, " ".join(f"v{k}" for k in range(50)), 1), (4, None, 1), (3, "  ", 1), (None, text, 1)]
    out = {r.doc_id: r for r in near_copies.near_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string, id int")).collect()}
    assert {k: r.component_id for k, r in out.items()} == {5: 2, 2: 2, 9: 9, 4: 3, 3: 3, None: 2}
    assert out[4].fingerprint == "0" * 16 and len(out) == len(rows)
    assert near_copies.near_copies(spark, spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
