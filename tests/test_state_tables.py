"""Keyed snapshot tables: merges in any batches and order give the same current state."""

import datetime as dt

import pytest

from order_insights.sources.snapshots import merge_latest, read_current

SCHEMA = "k bigint, v string, at timestamp"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_merge_order_and_reruns_do_not_matter(spark, tmp_path):
    t0, t1, t2 = (dt.datetime(2024, 1, 1, h) for h in (1, 2, 3))
    a = [(1, "old", t0), (2, "only", t1)]
    b = [(1, "new", t2), (1, "old", t0), (3, None, t1)]
    forward, backward = str(tmp_path / "f"), str(tmp_path / "b")
    merge_latest(spark, forward, _rows(spark, a), "k", "at")
    merge_latest(spark, forward, _rows(spark, b), "k", "at")
    merge_latest(spark, backward, _rows(spark, b), "k", "at")
    merge_latest(spark, backward, _rows(spark, a), "k", "at")
    merge_latest(spark, backward, _rows(spark, a), "k", "at")  # a rerun
    got_f = sorted(read_current(spark, forward).collect())
    got_b = sorted(read_current(spark, backward).collect())
    assert got_f == got_b
    assert {r.k: r.v for r in got_f} == {1: "new", 2: "only", 3: None}


def test_null_keys_and_equal_versions_merge_to_one_row(spark, tmp_path):
    t0, t1 = dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 1, 2)
    a = [(None, "x", t0), (5, "b", t1), (6, "keep", t0)]
    b = [(None, "y", t1), (None, "y", t1), (5, "a", t1)]
    forward, backward = str(tmp_path / "f"), str(tmp_path / "b")
    for folder, batches in ((forward, (a, b)), (backward, (b, a))):
        for rows in batches:
            merge_latest(spark, folder, _rows(spark, rows), "k", "at")
    got_f = sorted(read_current(spark, forward).collect(), key=repr)
    got_b = sorted(read_current(spark, backward).collect(), key=repr)
    assert got_f == got_b
    assert sorted(((r.k, r.v) for r in got_f), key=repr) == sorted([(None, "y"), (5, "b"), (6, "keep")], key=repr)


def test_batched_merge_equals_one_pass(spark, data_root, tmp_path):
    import os

    from pyspark.sql import functions as F

    from order_insights.operators.relational import latest_per_key
    from order_insights.sources.tables import Tables

    orders = Tables(spark, os.path.join(data_root, "odd")).orders
    folder = str(tmp_path / "orders")
    for part in range(3):
        batch = orders.where(F.pmod(F.hash("order_id", "loaded_at"), F.lit(3)) == part)
        merge_latest(spark, folder, batch, "order_id", "loaded_at")
    got = read_current(spark, folder).collect()
    want = latest_per_key(orders, "order_id", "loaded_at").collect()
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_jobs_continue_in_a_lasting_folder(spark, data_root, tmp_path):
    import os

    from pyspark.sql import functions as F

    from order_insights import jobs
    from order_insights.sources.tables import Tables

    orders = Tables(spark, os.path.join(data_root, "odd")).orders.where("order_id is not null")
    cut = orders.agg(F.expr("percentile_approx(loaded_at, 0.5)")).first()[0]
    feed, state = str(tmp_path / "tables"), str(tmp_path / "state")
    # the feed holds the first half at the first run, and both at the second
    for part in (orders.where(F.col("loaded_at") <= F.lit(cut)), orders.where(F.col("loaded_at") > F.lit(cut))):
        part.coalesce(1).write.mode("append").parquet(os.path.join(feed, "food_orders.parquet"))
        current = jobs.current_orders_upsert(spark, feed, os.path.join(state, "current"))
        first = jobs.stream_first_order_versions(spark, feed, os.path.join(state, "first"))
        seen = Tables(spark, feed).orders
        for result, version in ((current, F.max), (first, F.min)):
            want = seen.groupBy("order_id").agg(version("loaded_at")).collect()
            assert sorted(result.select("order_id", "loaded_at").collect()) == sorted(want)
    assert len(os.listdir(os.path.join(state, "first", "checkpoint", "commits"))) >= 2
