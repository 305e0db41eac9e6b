"""Alerts for orders that no delivery was reported for in time, raised while orders and deliveries stream in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.deliveries import is_delivered
from .batch_state import BatchState
from .order_streams import start_query

_WAITING_SCHEMA = T.StructType(
    [T.StructField("order_id", T.LongType()), T.StructField("restaurant_id", T.LongType()), T.StructField("deadline", T.TimestampType())]
)
_PROGRESS_SCHEMA = T.StructType([T.StructField("orders", T.TimestampType()), T.StructField("deliveries", T.TimestampType())])
_CHANGED_SCHEMA = T.StructType([*_WAITING_SCHEMA.fields, T.StructField("closed_at", T.TimestampType()), *_PROGRESS_SCHEMA.fields])


def late_order_events(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Both feeds as one stream: arrivals of orders, and what closes them (a delivery or a cancellation)."""
    placed = orders.select(
        "order_id",
        F.struct("loaded_at", "restaurant_id").alias("placed"),
        F.when(F.col("order_status") == "Cancelled", F.col("loaded_at")).alias("closed_at"),
        F.col("loaded_at").alias("orders"),
    )
    reported = deliveries.select("order_id", F.when(is_delivered(), F.col("updated_at")).alias("closed_at"), F.col("updated_at").alias("deliveries"))
    return placed.unionByName(reported, allowMissingColumns=True)


def late_order_alerts(
    events: DataFrame,
    out_dir: str,
    checkpoint: str,
    wait: dt.timedelta = dt.timedelta(minutes=60),
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Raise an alert for each order that neither a delivery nor a cancellation closed within ``wait`` of its arrival.

    Each feed must arrive in the order of its timestamps. The state store keeps for each order its first version and when it
    was closed, so a delivery counts however long before its order it came, and a re-sent order can't alert again.

    An order waits until both feeds have passed its deadline, as only then nothing can close it in time. The waiting ones
    are one snapshot per batch, which holds the last hour's open orders. A batch that is replayed writes the same alerts
    over its own, so a stop neither loses nor repeats one.
    """
    per_order = events.groupBy("order_id").agg(
        F.min("placed").alias("placed"), F.min("closed_at").alias("closed_at"), F.max("orders").alias("orders"), F.max("deliveries").alias("deliveries")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        state = BatchState(batch.sparkSession, out_dir)
        deadline = (F.col("placed.loaded_at") + F.lit(wait)).alias("deadline")
        state.write("changed", batch_id, batch.select("order_id", "placed.restaurant_id", deadline, "closed_at", "orders", "deliveries"))
        changed = batch.sparkSession.read.schema(_CHANGED_SCHEMA).parquet(state.path("changed", batch_id))

        before = state.read_before("progress", batch_id, _PROGRESS_SCHEMA)
        seen = changed.select("orders", "deliveries")
        reached = (seen if before is None else seen.union(before)).agg(F.max("orders").alias("orders"), F.max("deliveries").alias("deliveries"))
        state.write("progress", batch_id, reached)

        def passed(progress: DataFrame | None) -> F.Column:
            """Whether both feeds have passed the deadline; not before both have started."""
            if progress is None:
                return F.lit(False)
            both = F.when(F.col("orders").isNotNull() & F.col("deliveries").isNotNull(), F.least("orders", "deliveries"))
            return F.coalesce(F.col("deadline") < progress.select(both).scalar(), F.lit(False))

        now = passed(state.read_latest("progress", _PROGRESS_SCHEMA))
        ordered = changed.where("order_id is not null and deadline is not null")
        open_now = ordered.where("closed_at is null or closed_at > deadline").where(~passed(before)).select(*_WAITING_SCHEMA.names)
        waiting = state.read_before("waiting", batch_id, _WAITING_SCHEMA)
        if waiting is not None:
            open_now = open_now.union(waiting.join(ordered, "order_id", "left_anti"))
        state.write("alerts", batch_id, open_now.where(now))
        state.write("waiting", batch_id, open_now.where(~now))

    return start_query(per_order.writeStream.outputMode("update").foreachBatch(process), checkpoint, available_now, processing_time)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts raised so far: ``order_id``, ``restaurant_id`` and ``deadline``."""
    alerts = BatchState(spark, out_dir).read_all("alerts", _WAITING_SCHEMA)
    return alerts if alerts is not None else spark.createDataFrame([], _WAITING_SCHEMA)


# Reference SQL (DuckDB) for the result after both whole feeds, with default parameters.

LATE_ORDER_ALERTS_SQL = """
WITH o AS (
  SELECT order_id, arg_min(restaurant_id, loaded_at) AS restaurant_id, min(loaded_at) + INTERVAL 60 MINUTE AS deadline
  FROM food_orders WHERE order_id IS NOT NULL GROUP BY 1),
c AS (
  SELECT order_id, min(t) AS closed_at FROM (
    SELECT order_id, loaded_at AS t FROM food_orders WHERE order_status = 'Cancelled'
    UNION ALL SELECT order_id, updated_at FROM food_deliveries WHERE delivery_status = 'Delivered') GROUP BY 1)
SELECT o.order_id, restaurant_id, deadline FROM o LEFT JOIN c USING (order_id)
WHERE (closed_at IS NULL OR closed_at > deadline)
  AND deadline < (SELECT max(loaded_at) FROM food_orders) AND deadline < (SELECT max(updated_at) FROM food_deliveries)
"""
