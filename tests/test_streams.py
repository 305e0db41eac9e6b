"""Streaming jobs fed in several files, stopped and restarted: results equal the one-pass answers."""

import datetime as dt
import os
import re

from pyspark.sql import Window
from pyspark.sql import functions as F
from order_insights.sources.tables import Tables
from order_insights.streaming import  late_orders


def _split_feed(spark, tables_dir, folder, parts=3):
    """Write the order table as ``parts`` files in arrival (loaded_at) order, oldest first."""
    orders = Tables(spark, tables_dir).orders
    # a test-sized table: one window over all rows is fine here
    ranked = orders.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at")))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed_dir(spark, tmp_path, tables_dir):
    staging = str(tmp_path / "staging")
    feed = str(tmp_path / "feed")
    os.makedirs(feed)
    for i, p in enumerate(_split_feed(spark, tables_dir, staging), start=1):
        src = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
        os.link(os.path.join(p, src), os.path.join(feed, f"orders-{i}.parquet"))
        os.utime(os.path.join(feed, f"orders-{i}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    return feed


def _run(query):
    query.awaitTermination()


def _order_row(order_id, customer_id, day, clock, amount):
    return (order_id, customer_id, 1, "Dish", day, clock, "Delivered", amount, dt.datetime(2024, 1, 1))


def _split_table(spark, df, order_col, folder, name, parts=3):
    """Write ``df`` as ``parts`` single files in ``order_col`` order into ``folder``, oldest first."""
    # a test-sized table: one window over all rows is fine here
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    os.makedirs(folder, exist_ok=True)
    for i in range(1, parts + 1):
        staging = os.path.join(folder + "-staging", f"{name}-{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(staging)
        src = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        target = os.path.join(folder, f"{name}-{i}.parquet")
        os.link(os.path.join(staging, src), target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def test_each_late_order_alerts_once(spark, tmp_path):
    """Rows made up for the test, one stream run per row."""
    noon = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
    at = lambda minutes: noon + dt.timedelta(minutes=minutes)
    order = lambda o, minutes, status="Pending": {"order_id": o, "placed": {"loaded_at": at(minutes), "restaurant_id": 9}, "closed_at": at(minutes) if status == "Cancelled" else None, "orders": at(minutes)}
    report = lambda o, minutes, done=True: {"order_id": o, "closed_at": at(minutes) if done else None, "deliveries": at(minutes)}
    rows = [
        report(1, -500), order(1, 0), order(2, 0), order(3, 1), order(4, 2), order(5, 3),
        report(2, 60), report(3, 62), report(4, 63, done=False), order(5, 63, "Cancelled"),
        order(3, 64), order(6, 65), report(None, 200), order(4, 200), order(7, 201),
    ]  # 2 and 5 close at their last moment; 3 a minute late; 3 and 4 are sent again
    schema = "order_id bigint, placed struct<loaded_at: timestamp, restaurant_id: bigint>, closed_at timestamp, orders timestamp, deliveries timestamp"
    feed, out, ck = (str(tmp_path / part) for part in ("feed", "out", "ck"))
    os.makedirs(feed)
    alerts = []
    for row in rows:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(feed)
        _run(late_orders.late_order_alerts(spark.readStream.schema(schema).parquet(feed), out, ck))
        alerts.append(sorted(r.order_id for r in late_orders.read_alerts(spark, out).collect()))
    assert alerts[8] == [] and alerts[9] == alerts[12] == [3, 4] and alerts[13] == alerts[14] == [3, 4, 6]
