"""Estimates with a stated error: distinct customers, quantiles, heavy hitters.

These trade exactness for a bounded, mergeable aggregation state: each task
keeps a small sketch per group, and only sketches cross the network.

- Distinct customers per month use HyperLogLog sketches (``hll_sketch_agg``).
  Per restaurant small counts must be exact, so all of those are counted.
- Quantiles use Greenwald-Khanna summaries (``percentile_approx``).
- Heavy hitters count each dish exactly with a map-side partial aggregate and
  keep the top ones with a distributed top-k (per-partition heaps merged).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..operators.deliveries import delivery_pairs, minutes

# Sketch size (log2 of registers): 2^16 gives about 0.4% relative standard error, well inside a 2% bound.
MONTH_LG_K = 16
# A tenth of this puts the 0.99 quantile of some cities more than 5% off: the tail is thin.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_per_restaurant(orders: DataFrame) -> DataFrame:
    """Distinct customers per restaurant, counted exactly.

    Small restaurants need exact counts, and pairs of restaurant and customer
    combine before the shuffle, so one exact count serves restaurants of all sizes.
    """
    pairs = orders.where(F.col("restaurant_id").isNotNull()).select("restaurant_id", "customer_id").distinct()
    counts = pairs.groupBy("restaurant_id").agg(F.count("customer_id").cast("double").alias("distinct_customers"))
    return counts.select("restaurant_id", "distinct_customers")


def approx_monthly_active_customers(orders: DataFrame) -> DataFrame:
    """Estimated distinct ordering customers per month."""
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", MONTH_LG_K)).cast("double").alias("active_customers"))
    )


def approx_delivery_time_quantiles(orders: DataFrame, outlets: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile delivery minutes per city."""
    # percentile_approx skips NULL durations itself; filtering them before the
    # aggregate would push the clock parsing into the join condition as well
    pairs = delivery_pairs(orders, deliveries, ["restaurant_id"])
    with_city = pairs.join(outlets.select("restaurant_id", "city"), "restaurant_id", "inner")
    q = F.percentile_approx(minutes(F.col("duration_us")), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = with_city.groupBy("city").agg(q.alias("q"), F.count("duration_us").alias("n"))
    return per.where(F.col("n") > 0).select(
        "city",
        F.col("q")[0].alias("p50_minutes"),
        F.col("q")[1].alias("p90_minutes"),
        F.col("q")[2].alias("p99_minutes"),
    )


def heavy_hitter_dishes(orders: DataFrame, k: int = 20) -> DataFrame:
    """The top dishes by order rows: those counted at least as often as the k-th, at most 2k rows."""
    counts = (
        orders.where(F.col("order_item").isNotNull())
        .groupBy(F.col("order_item").alias("dish"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # distributed top-k: each partition keeps its best 2k, then those are merged
    top = counts.orderBy(F.col("n").desc(), F.col("dish").asc()).limit(2 * k)
    w = Window.orderBy(F.col("n").desc(), F.col("dish").asc())
    numbered = top.withColumn("_pos", F.row_number().over(w))
    kth = numbered.where(F.col("_pos") <= k).agg(F.min("n")).scalar()
    return numbered.where(F.col("n") >= kth).select("dish", F.col("n").cast("double").alias("estimated_orders"))
