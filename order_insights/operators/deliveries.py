"""Order-to-delivery building blocks.

Orders and deliveries are both fact tables; they meet on ``order_id`` in a
shuffled join. Where an analysis needs only per-order facts about deliveries
(how many attempts, whether any exists), the deliveries side is first reduced
to one row per ``order_id`` with a map-side partial aggregate, so the join
carries one narrow row per order instead of every attempt.

Durations are carried as whole microseconds (``duration_us``). Means are
computed as a sum of microseconds over a count, which is exact and does not
depend on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.clock import MICROS_PER_DAY, clock_micros
from ..sources.schemas import DELIVERED

MICROS_PER_MINUTE = 60_000_000.0


def is_delivered(status: Column | str = "delivery_status") -> Column:
    """Status exactly 'Delivered' (case and blanks count)."""
    c = F.col(status) if isinstance(status, str) else status
    return c == F.lit(DELIVERED)


def duration_us(order_us: Column, delivery_us: Column) -> Column:
    """Microseconds from order to hand-over, adding a day when the hand-over is earlier."""
    diff = delivery_us - order_us
    return F.when(diff < 0, diff + MICROS_PER_DAY).otherwise(diff)


def minutes(us: Column) -> Column:
    """Microseconds as fractional minutes (double)."""
    return us.cast("double") / MICROS_PER_MINUTE


def mean_minutes(sum_us: Column, count: Column) -> Column:
    """Mean minutes from a sum of microseconds and a count; NULL when the count is 0."""
    return F.when(count > 0, sum_us.cast("double") / (count.cast("double") * MICROS_PER_MINUTE))


def delivery_pairs(
    orders: DataFrame,
    deliveries: DataFrame,
    order_cols: list[str],
    delivered_only: bool = True,
) -> DataFrame:
    """Every pair of an order row and a delivery row with equal ``order_id``.

    With ``delivered_only`` the deliveries are first filtered to status
    exactly 'Delivered' (pushed into the scan). The result carries
    ``order_id``, the requested order columns, ``rider_id``,
    ``delivery_status``, ``order_us``, ``delivery_us`` and ``duration_us``.
    """
    d = deliveries.select("order_id", "rider_id", "delivery_status", "delivery_time")
    if delivered_only:
        d = d.where(is_delivered())
    cols = list(dict.fromkeys(["order_id", "order_time", *order_cols]))
    o = orders.select(*cols)
    pairs = o.join(d, on="order_id", how="inner")
    pairs = pairs.withColumn("order_us", clock_micros("order_time")).withColumn(
        "delivery_us", clock_micros("delivery_time")
    )
    return pairs.withColumn("duration_us", duration_us(F.col("order_us"), F.col("delivery_us")))


def attempts_per_order(deliveries: DataFrame) -> DataFrame:
    """``order_id, attempts``: delivery rows per non-NULL order id."""
    return deliveries.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("attempts"))


def with_delivery_flag(orders: DataFrame, deliveries: DataFrame, flag: str = "has_delivery") -> DataFrame:
    """Orders with a boolean telling whether any delivery row has the order's id.

    NULL delivery order ids are ignored; several attempts do not multiply rows.
    """
    ids = deliveries.where(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn(flag, F.lit(True))
    return orders.join(ids, on="order_id", how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def counted_delivery_pairs(
    orders: DataFrame,
    deliveries: DataFrame,
    order_cols: list[str],
    delivery_cols: list[str] | None = None,
) -> DataFrame:
    """Pairs of an order row and a 'Delivered' attempt, with equal rows counted instead of repeated.

    Order rows are first reduced to one row per (``order_id``, clock, ``order_cols``)
    and delivered attempts to one per (``order_id``, ``delivery_cols``, clock),
    each with its row count, by map-side partial aggregates. The join then
    carries each distinct combination once with ``pairs``, the number of row
    pairs it stands for: an order re-sent many times, or copied attempts,
    shuffle one row each rather than every copy, and the join no longer
    multiplies copies. Counts over pairs are ``sum(pairs)``; sums are
    ``sum(x * pairs)`` (see ``duration_sums``). The result carries
    ``order_id``, ``order_cols``, ``delivery_cols`` (default ``rider_id``),
    ``order_us``, ``delivery_us``, ``duration_us`` and ``pairs``.
    """
    delivery_cols = ["rider_id"] if delivery_cols is None else delivery_cols
    o = (
        orders.where(F.col("order_id").isNotNull())
        .select("order_id", clock_micros("order_time").alias("order_us"), *order_cols)
        .groupBy("order_id", "order_us", *order_cols)
        .agg(F.count(F.lit(1)).alias("_order_rows"))
    )
    d = (
        deliveries.where(F.col("order_id").isNotNull() & is_delivered())
        .select("order_id", *delivery_cols, clock_micros("delivery_time").alias("delivery_us"))
        .groupBy("order_id", *delivery_cols, "delivery_us")
        .agg(F.count(F.lit(1)).alias("_attempt_rows"))
    )
    pairs = o.join(d, on="order_id", how="inner")
    return pairs.select(
        "order_id",
        *order_cols,
        *delivery_cols,
        "order_us",
        "delivery_us",
        duration_us(F.col("order_us"), F.col("delivery_us")).alias("duration_us"),
        (F.col("_order_rows") * F.col("_attempt_rows")).alias("pairs"),
    )


def duration_sums(sum_col: str = "sum_us", count_col: str = "n_us") -> list[Column]:
    """Aggregates over counted pairs: total microseconds and the number of pairs with a duration."""
    has = F.col("duration_us").isNotNull()
    return [
        F.sum(F.col("duration_us") * F.col("pairs")).alias(sum_col),
        F.coalesce(F.sum(F.when(has, F.col("pairs"))), F.lit(0)).cast("bigint").alias(count_col),
    ]
