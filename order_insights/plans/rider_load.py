"""How many orders a rider carries at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import MICROS_PER_DAY, clock_micros, clock_micros_sql, placement_micros
from ..operators.deliveries import duration_us, is_delivered
from ..operators.relational import latest_per_key


def held_orders(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The span for which a rider has each order: ``rider_id``, ``order_id``, ``since`` and ``until`` (epoch microseconds).

    It lasts from the order's placement to its last hand-over by that rider. Spans without a length are left out.
    """
    placed = latest_per_key(orders.select("order_id", "order_date", "order_time", "loaded_at"), "order_id", "loaded_at").select(
        "order_id", placement_micros("order_date", "order_time").alias("since"), clock_micros("order_time").alias("placed_us")
    )
    columns = ("delivery_id", "order_id", "rider_id", "delivery_status", "delivery_time", "updated_at")
    done = latest_per_key(deliveries.select(*columns), "delivery_id", "updated_at").where(is_delivered() & F.col("rider_id").isNotNull())
    lasted = duration_us(F.col("placed_us"), clock_micros("delivery_time"))
    pairs = placed.join(done, "order_id").select("rider_id", "order_id", "since", (F.col("since") + lasted).alias("until"))
    return pairs.where("until > since").groupBy("rider_id", "order_id", "since").agg(F.max("until").alias("until"))


def rider_concurrent_orders(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per rider and UTC day: orders on hand, the most at one moment, and the first such moment.

    Each span is one event where it starts and one where it ends. A running sum over a day's events in order of time is
    the number on hand, so spans are never compared with each other. A span over midnight is cut there.
    """
    held = held_orders(orders, deliveries)
    day_of = lambda us: F.floor(us / F.lit(MICROS_PER_DAY))
    days = held.withColumn("day", F.explode(F.sequence(day_of(F.col("since")), day_of(F.col("until") - 1))))
    starts, ends = F.greatest("since", F.col("day") * MICROS_PER_DAY), F.least("until", (F.col("day") + 1) * MICROS_PER_DAY)
    events = days.select(
        "rider_id",
        "day",
        F.inline(F.array(F.struct(starts.alias("at"), F.lit(1).alias("taken"), F.lit(0).alias("given")), F.struct(ends.alias("at"), F.lit(0).alias("taken"), F.lit(1).alias("given")))),
    )
    moments = events.groupBy("rider_id", "day", "at").agg(F.sum("taken").alias("taken"), F.sum("given").alias("given"))
    on_hand = F.sum(F.col("taken") - F.col("given")).over(Window.partitionBy("rider_id", "day").orderBy("at"))
    most = F.max(F.struct(F.col("on_hand"), (-F.col("at")).alias("at"))).alias("most")
    return moments.withColumn("on_hand", on_hand).groupBy("rider_id", "day").agg(F.sum("taken").alias("orders"), most).select(
        "rider_id",
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        "orders",
        F.col("most.on_hand").alias("most_at_once"),
        F.timestamp_micros(-F.col("most.at")).alias("most_from"),
    )


# Reference SQL (DuckDB) over the raw tables: every span is compared with every other of its rider.

RIDER_CONCURRENT_ORDERS_SQL = f"""
WITH o AS (
  SELECT order_id, {clock_micros_sql('order_time')} AS p, epoch_us(CAST(order_date AS TIMESTAMP)) AS d
  FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
a AS (
  SELECT order_id, rider_id, delivery_status, {clock_micros_sql('delivery_time')} AS h
  FROM food_deliveries QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY updated_at DESC) = 1),
s AS (
  SELECT rider_id, order_id, d + p AS since, max(d + h + CASE WHEN h < p THEN 86400000000 ELSE 0 END) AS until
  FROM o JOIN a USING (order_id)
  WHERE rider_id IS NOT NULL AND delivery_status = 'Delivered' AND h <> p AND d IS NOT NULL GROUP BY 1, 2, 3),
days AS (
  SELECT *, greatest(since, day * 86400000000) AS f, least(until, (day + 1) * 86400000000) AS t
  FROM (SELECT *, unnest(generate_series(since // 86400000000, (until - 1) // 86400000000)) AS day FROM s)),
c AS (
  SELECT x.rider_id, x.day, x.f, count(*) AS n FROM (SELECT DISTINCT rider_id, day, f FROM days) x
  JOIN days y ON y.rider_id = x.rider_id AND y.day = x.day AND y.f <= x.f AND y.t > x.f GROUP BY 1, 2, 3)
SELECT c.rider_id, DATE '1970-01-01' + CAST(c.day AS INTEGER) AS day, any_value(k.orders) AS orders, max(n) AS most_at_once,
  make_timestamptz(min(f) FILTER (WHERE n = m)) AS most_from
FROM (SELECT *, max(n) OVER (PARTITION BY rider_id, day) AS m FROM c) c
JOIN (SELECT rider_id, day, count(*) AS orders FROM days GROUP BY 1, 2) k ON k.rider_id = c.rider_id AND k.day = c.day
GROUP BY 1, c.day
"""
